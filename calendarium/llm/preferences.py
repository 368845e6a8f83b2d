"""Format preference pairs: the turns both conversations share as one prompt, then two masked completions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TURNS = 64


def rendered(role, text):
    """A turn as text: its role between markers, its words, an end marker."""
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("<|end|>\n"))


def format_preferences(chosen: DataFrame, rejected: DataFrame, pair: str = "pair_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Render pairs of conversations as prompt, chosen and rejected parts.

    Both tables have one row a turn.  The prompt is the longest run of first
    turns that are alike in role and text on both sides, rendered once; each
    completion is what follows on its side.  Returns (pair, part, block, text,
    trained, n_turns): `trained` lists the character ranges (start, end) of the
    assistant's words in a completion, all else is masked.  Parts of more
    than `BLOCK_TURNS` turns come in numbered blocks, so that no conversation
    has to fit in one row.  A null role or text counts as empty; of rows that
    repeat a turn number the least role and text stand for it; rows without a
    pair or turn are left out.  A pair with one side only has no prompt.
    """

    def side(rows: DataFrame) -> DataFrame:
        clean = rows.select(F.col(pair).alias("pair"), F.col(turn).alias("turn"), F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")).alias("said"))
        return clean.where("pair is not null and turn is not null").groupBy("pair", "turn").agg(F.min("said").alias("said"))

    turns = side(chosen).withColumnRenamed("said", "good").join(side(rejected).withColumnRenamed("said", "bad"), ["pair", "turn"], "full")
    parting = turns.where(~F.col("good").eqNullSafe(F.col("bad"))).groupBy("pair").agg(F.min("turn").alias("parts_at"))
    marked = turns.join(parting, "pair", "left").withColumn("shared", F.coalesce(F.col("turn") < F.col("parts_at"), F.lit(True)))
    parts = F.when(F.col("shared"), F.array(F.struct(F.lit("prompt").alias("part"), F.col("good").alias("said")))).otherwise(
        F.array(F.struct(F.lit("chosen").alias("part"), F.col("good").alias("said")), F.struct(F.lit("rejected").alias("part"), F.col("bad").alias("said")))
    )
    each = marked.select("pair", "turn", F.inline(parts)).where("said is not null")
    block = F.floor(F.col("turn") / BLOCK_TURNS)
    blocks = each.groupBy("pair", "part", block.alias("block")).agg(F.array_sort(F.collect_list(F.struct("turn", "said"))).alias("turns"))
    texts = F.transform("turns", lambda t: rendered(t["said"]["role"], t["said"]["text"]))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))

    def step(state, t):
        begin = state["at"] + F.length(t["said"]["role"]) + 5
        own = F.when(t["said"]["role"] == "assistant", F.array(F.struct(begin.alias("start"), (begin + F.length(t["said"]["text"])).alias("end")))).otherwise(F.array().cast("array<struct<start:int,end:int>>"))
        return F.struct((state["at"] + F.length(rendered(t["said"]["role"], t["said"]["text"]))).alias("at"), F.concat(state["found"], own).alias("found"))

    ranges = F.when(F.col("part") == "prompt", start["found"]).otherwise(F.aggregate("turns", start, step)["found"])
    return blocks.select(F.col("pair").alias(pair), "part", "block", F.array_join(texts, "").alias("text"), ranges.alias("trained"), F.size("turns").alias("n_turns"))
