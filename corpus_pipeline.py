"""Prepare a document table for training: five stages, each stored before the next.

Documents of no recognisable language go, one document of each group of
near-copies stays, documents that repeat benchmark passages go, sources are
mixed to their weights (a document may be repeated), and every copy gets the
shard of its id.  Each stage takes (spark, docs, data_dir) and keeps the columns
of docs; the last adds `shard`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calendarium.llm import contamination, language, mixing, near_duplicates, sharding
from calendarium.llm.frames import stored

SHARDS = 8


def _packed(docs: DataFrame) -> DataFrame:
    """Whole rows beside their text, so that columns added on the way clash with none of theirs."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("text"))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text or letters: no language can be told.

    If no document names its language there is nothing to learn from, and all stay.
    """
    model = language.train(docs)
    if not model.languages:
        return docs
    found = language.identify(_packed(docs), model, keep=["doc"])
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select("doc.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return near_duplicates.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return contamination.find_passages(_packed(docs), items, keep=["doc"]).where("n_hit = 0").select("doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gives its target of words."""
    return mixing.take_copies(docs, mixing.plan_copies(docs))


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard of each document's id, in place of any column `shard`."""
    return docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), SHARDS))


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_texts),
    ("benchmark", without_benchmark),
    ("source mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents of a folder of tables through all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
