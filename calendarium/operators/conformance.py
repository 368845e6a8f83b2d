"""Giving cleaned calendar rows their listed place, misspelt names included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calendarium.functions import standardise
from calendarium.schemas import CLEANED_COLUMNS


def nearest_names(names: DataFrame, listed: DataFrame, max_edits: int = 2) -> DataFrame:
    """(name, listed, edits): for each of `names.name` the one of `listed.listed` that is fewest edits away.

    Names more than ``max_edits`` insertions, deletions or replacements from any
    listed one, or equally near to several, are left out.

    Cut a listed name into one piece more than there may be edits, and one piece
    stays whole: it stands in the other name, moved by no more places than there are
    edits.  An equality join on such pieces finds all candidates.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    pieces = F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("piece")
    start = F.floor(F.col("piece") * F.col("size") / (max_edits + 1)).cast("int")
    length = F.floor((F.col("piece") + 1) * F.col("size") / (max_edits + 1)).cast("int") - start
    cut = listed.select("listed", F.length("listed").alias("size"), pieces).distinct()
    cut = cut.select("listed", "size", "piece", F.substring("listed", start + 1, length).alias("part"))

    own = F.length("name")
    sizes = F.explode(F.sequence(F.greatest(own - max_edits, F.lit(0)), own + max_edits)).alias("size")
    tried = names.select("name").distinct().select("name", sizes).select("name", "size", pieces)
    tried = tried.select("*", F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits))).alias("moved"))
    at = start + F.col("moved")
    tried = tried.where((at >= 0) & (at + length <= own)).select("name", "size", "piece", F.substring("name", at + 1, length).alias("part"))

    near = tried.join(cut, ["size", "piece", "part"]).withColumn("edits", F.levenshtein("name", "listed")).where(F.col("edits") <= max_edits)
    best = near.groupBy("name").agg(F.min(F.struct("edits", "listed")).alias("first"), F.max(F.struct(-F.col("edits"), "listed")).alias("last"))
    return best.where("first.listed = last.listed").select("name", "first.listed", "first.edits")


def conform_places(cleaned: DataFrame, places: DataFrame, max_edits: int = 2) -> DataFrame:
    """Cleaned rows with the spelling, locale and id of their listed place, and the edits between the names.

    Names are compared in standard form.  Of places that share a name, one with the row's locale goes
    first, then the smallest id.  A row without a place keeps its values; its place_id and edits are null.
    """
    known = places.select("place_id", "place_name", F.col("locale").alias("place_locale"), standardise(F.col("place_name")).alias("listed"))
    pairs = cleaned.select("locale_name", "locale").distinct()
    named = nearest_names(pairs.select(F.col("locale_name").alias("name")), known.select("listed"), max_edits)
    other_locale = ~standardise(F.col("place_locale")).eqNullSafe(F.col("locale"))
    chosen = (
        pairs.join(named, pairs["locale_name"] == named["name"])
        .join(known, "listed")
        .groupBy("locale_name", "locale")
        .agg(F.min_by(F.struct("place_id", "place_name", "place_locale", "edits"), F.struct(other_locale, "place_id")).alias("place"))
    )
    placed = {
        "locale_name": F.when(F.col("place").isNotNull(), F.col("place.place_name")).otherwise(F.col("locale_name")),
        "locale": F.when(F.col("place").isNotNull(), F.col("place.place_locale")).otherwise(F.col("locale")),
    }
    columns = [placed[c].alias(c) if c in placed else F.col(c) for c in CLEANED_COLUMNS]
    return cleaned.join(chosen, ["locale_name", "locale"], "left").select(*columns, "place.place_id", "place.edits")


def unknown_places(conformed: DataFrame) -> DataFrame:
    """Names without a listed place and how many rows give them."""
    return conformed.where("place_id is null").groupBy("locale_name").agg(F.count(F.lit(1)).alias("rows"))
