"""Find license notices by voting on the diagonals of shared word k-grams.

A k-gram of a document at word d that a template has at word t votes for the
diagonal d - t: the place where the template would begin.  A notice quoted
whole gathers all its votes on one diagonal; one with words added or left out
spreads them over neighbouring diagonals, which are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 3

# Label and words of phrases that name a license by themselves.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

# Label and opening words of common license notices.
NOTICES = [
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]


def words_of(text: Column) -> Column:
    """Words of a text, A-Z in lower case; none for null."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), capitals, capitals.lower()), F.lit(WORD), F.lit(0))


def template_grams(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """One row for each k-gram of each template; the templates are a fixed list, so the table is small."""
    rows = [F.struct(F.lit(n).alias("template"), F.lit(label).alias("label"), F.lit(n < len(phrases)).alias("exact"), F.split(F.lit(text), " ").alias("t_words")) for n, (label, text) in enumerate(phrases + notices)]
    table = spark.range(1).select(F.inline(F.array(*rows)))
    grams = table.select("*", F.explode(F.sequence(F.lit(0), F.size("t_words") - GRAM)).alias("t_at"))
    text = F.array_join(F.slice("t_words", F.col("t_at") + 1, F.lit(GRAM)), " ")
    return grams.select("template", "label", "exact", F.size("t_words").alias("t_size"), "t_at", text.alias("t_gram"), F.xxhash64(text).alias("t_hash"))


def scan(
    documents: DataFrame,
    text: str = "text",
    keep: list[str] | None = None,
    phrases: list[tuple[str, str]] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    gap: int = 3,
    least: float = 0.7,
) -> DataFrame:
    """Add n_words and `found`, the license texts in each document.

    `found` lists (label, exact, start, coverage): phrases that stand word
    for word, and notices of which neighbouring diagonals, at most `gap`
    words apart, together hold at least the share `least` of their words.  Every k-gram
    of every whole text meets the templates in the join; only matches, their
    words compared, and one head row for each document are shuffled, so no
    license, however common, and no repeated row makes a large group.  Null
    and empty texts have no words and an empty list.
    """
    kept = [c for c in (documents.columns if keep is None else keep) if c not in ("n_words", "found")]
    head = F.struct(*[F.col(f"`{c}`") for c in kept]) if kept else F.struct(F.lit(0))
    texts = documents.select(F.monotonically_increasing_id().alias("row"), head.alias("head"), words_of(F.col(f"`{text}`")).alias("words"))
    # Each k-gram goes on with its own words only: a row's size does not depend on its text's.
    first = F.struct(F.lit(-1).alias("at"), F.lit(None).cast("string").alias("gram"))
    each = F.transform(F.sequence(F.lit(0), F.size("words") - GRAM), lambda i: F.struct(i.alias("at"), F.concat_ws(" ", *[F.get("words", i + k) for k in range(GRAM)]).alias("gram")))
    every = F.when(F.size("words") >= GRAM, F.concat(F.array(first), each)).otherwise(F.array(first))
    # The head comes once for each text: beside the first row, which stands for no k-gram.
    counted = texts.select("row", F.struct("head", F.size("words").cast("long").alias("n_words")).alias("top"), "words")
    grams = counted.select("row", "top", F.inline(every))
    grams = grams.withColumn("hash", F.xxhash64("gram"))
    templates = F.broadcast(template_grams(documents.sparkSession, phrases, notices))
    is_head = F.col("at") == -1
    met = grams.join(templates, grams["hash"] == templates["t_hash"], "left").where(is_head | (F.col("t_gram") == F.col("gram")))
    votes = met.select(
        "row",
        F.when(is_head, F.col("top")).alias("top"),
        *["template", "label", "exact", "t_size", "t_at"],
        (F.col("at") - F.col("t_at")).alias("diagonal"),
    ).repartition("row")
    # Each row's votes are now in one place: the steps below need no further shuffle.
    lines = votes.groupBy("row", "template", "label", "exact", "t_size", "diagonal").agg(F.first("top", ignorenulls=True).alias("top"), F.collect_set("t_at").alias("seen"))
    by_place = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.when(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(by_place) > gap), 1).otherwise(0)
    groups = lines.withColumn("apart", apart).withColumn("group", F.sum("apart").over(by_place))
    spans = groups.groupBy("row", "template", "label", "exact", "t_size", "group").agg(
        F.first("top", ignorenulls=True).alias("top"), F.min("diagonal").alias("start"), F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen")
    )
    covered = F.size(F.array_distinct(F.flatten(F.transform("seen", lambda t: F.sequence(t, t + GRAM - 1))))) / F.col("t_size")
    span = F.struct("label", "exact", F.greatest("start", F.lit(0)).cast("long").alias("start"), F.col("coverage"))
    good = F.when(F.col("exact"), F.size("seen") == F.col("t_size") - GRAM + 1).otherwise(F.col("coverage") >= least)
    out = spans.withColumn("coverage", covered).groupBy("row").agg(
        F.first("top", ignorenulls=True).alias("top"), F.array_sort(F.collect_list(F.when(F.col("template").isNotNull() & good, span))).alias("found")
    )
    return out.select(*[F.col(f"top.head.`{c}`") for c in kept], "top.n_words", "found")
