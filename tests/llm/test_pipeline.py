"""The corpus pipeline on odd rows: nulls, empty and long texts, repeated rows and keys, clashing column names."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

KIND = "doc_id long, text string, lang string, source string, n_chars int"
CLASHING = ["key", "row", "place", "copies", "doc", "text_hash", "set_id", "component", "score", "lang_pred", "n_hit", "items", "size", "target"]


def prose(seed, size=60):
    return " ".join(np.random.default_rng(seed).choice([f"w{n}" for n in range(400)], size))


PASSAGE = prose(50, 12)
TEXTS = {
    0: None, 1: "", 2: "...", 3: prose(1), 4: prose(1), 5: prose(1) + " more", 6: f"{prose(2)} {PASSAGE} {prose(3)}",
    7: prose(4, 20_000), 8: "one", 9: "ein Wort",
}


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(n, text, "en", "books", 1) for n, text in TEXTS.items()] + [(3, prose(1), "en", "books", 1)] * 2
    rows += [(None, prose(5), None, None, None), (None, prose(6), "en", None, None), (8, prose(7), "en", "web", 1)]
    return spark.createDataFrame(rows, KIND).select("*", *[F.lit(7).alias(c) for c in CLASHING])


@pytest.fixture()
def folder(spark, workdir):
    spark.createDataFrame([("b1", PASSAGE), (None, None), ("b3", "")], "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")
    return workdir


def starts(rows):
    """Each row's id and first characters of its text."""
    return Counter((r.doc_id, (r.text or "")[:20]) for r in rows.collect())


def test_stages_decide_on_odd_rows(spark, documents, folder):
    stages = dict(corpus_pipeline.STAGES)
    everything = starts(documents)
    gone = {
        "language": Counter({(0, ""): 1, (1, ""): 1, (2, "..."): 1}),
        "near duplicates": Counter({(3, prose(1)[:20]): 2, (4, prose(1)[:20]): 1, (5, prose(1)[:20]): 1}),
        "benchmark": Counter({(6, prose(2)[:20]): 1}),
    }
    for name, dropped in gone.items():
        kept = stages[name](spark, documents, folder)
        assert kept.columns == documents.columns
        assert starts(kept) == everything - dropped, name


def test_all_stages_together(spark, documents, folder):
    documents.write.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*documents.columns, "shard"]
    rows = out.collect()
    assert {(r.doc_id, r.text) for r in rows} == {(n, TEXTS[n]) for n in (3, 7, 8, 9)} | {(None, prose(5)), (None, prose(6)), (8, prose(7))}
    assert all(0 <= r.shard < corpus_pipeline.SHARDS and r.key == 7 for r in rows)


def test_stages_accept_empty_tables_and_missing_languages(spark, documents, folder):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), folder).count() == 0, name
    unnamed = documents.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unnamed, folder).count() == documents.count()
