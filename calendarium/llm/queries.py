"""The training-data operators over a folder of tables, as functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calendarium.llm import contamination, language, license_scan, manifest, mixing, near_duplicates, neighbours, packing, personal_data, resampling, sharding, toxicity
from calendarium.llm.frames import held_out


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted on three quarters of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~held_out(F.col("doc_id"))))
    marked = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return language.identify(marked, model, keep=["doc_id", "held_out"])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a network fitted on labelled documents of three quarters of the keys.

    `predicted` cuts all scores at 0.3; `flagged` cuts them at the threshold
    calibrated for the document's language.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = toxicity.train(docs, _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    marked = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang", "text")
    scored = toxicity.flag(toxicity.score(marked, model, keep=["doc_id", "held_out", "lang"]), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "flagged")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten-word passages of the benchmark in every document, and the longest one shared with each item."""
    docs, items = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    found = contamination.find_passages(docs, items, keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
        "longest",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to weights 5, 2, 1 by source, 150 % of their words, no source over twice its own."""
    each = mixing.copies_by_row(mixing.plan_copies(_table(spark, data_dir, "documents")))
    return each.select(F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Put every document in a shard by its id, number the slots, and show where one more shard would put it."""
    text, key = F.col("text"), F.col("doc_id")
    placed = _table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(key, shards).alias("shard"),
        sharding.shard_of(key, shards + 1).alias("grown_shard"),
    )
    return sharding.number_slots(placed)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license phrases and notices in every document; score is the best coverage of any of them."""
    found = license_scan.scan(_table(spark, data_dir, "documents"), keep=["doc_id"])
    base = F.filter("found", lambda x: x["exact"])
    names = lambda spans: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))))
    starts = F.transform(base, lambda x: x["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        names(base).alias("base_labels"),
        names(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["coverage"])), F.lit(0.0)).alias("score"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document: five-word shingles, similarity 0.8 or more."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents")).select("doc_id", "class_id", "links")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to each whose id is divisible by 50, searched among all."""
    return neighbours.nearest_rows(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document: exact formats, and looser ones that boosted trees accept."""
    docs = _table(spark, data_dir, "documents")
    found = personal_data.personal_spans(docs, personal_data.train(docs), keep=["doc_id"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long")
    counts = [of_kind(kind).alias(f"n_{kind}") for kind in personal_data.KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("exact")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack the token ids of all documents into sequences of 1024; the vocabulary is a file, by default in TOKENIZER_DIR."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(_table(spark, data_dir, "documents"), file)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest all documents into one root, by language, and check every document against it.

    To show that changes are found, the text of about a third of them is put in lower case (A-Z)
    before it is checked; those of them that had capitals fail.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = _table(spark, data_dir, "documents").select(*columns)
    lowered = manifest.row_digest([F.translate("text", capitals, capitals.lower()) if c == "text" else F.col(c) for c in columns])
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    built = manifest.build_manifest(docs.withColumn("changed", F.when(changed, lowered)), columns, by="lang", order="doc_id", keep=["doc_id", "changed"])
    claims = built.leaves.join(built.trees.select("tree", "subroot"), "tree").withColumn("claim", F.coalesce("changed", "leaf"))
    found = manifest.prove(built, claims, ["doc_id", "leaf", "subroot"], "claim")
    return found.select("doc_id", "leaf", "subroot", F.lit(built.root).alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == F.lit(built.root)).alias("verified"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh all documents by their likeness to the benchmark's texts and draw a quarter of them."""
    drawn = resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
