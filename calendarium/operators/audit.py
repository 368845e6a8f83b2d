"""Audits of cleaning: what was removed, by which rule, and which copy won.

Every line is charged to the first rule it fails, in cleaning order:
missing, then duplicate, then corrupt date.  Because the date text is part
of the deduplication key, all copies of an entry share its validity, so a
group's survivor is dropped for a corrupt date exactly when the whole group
is.  That lets the audit count groups instead of ranking rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calendarium.functions import parse_date
from calendarium.operators.cleaning import (
    ORDER,
    dedup_keep_first,
    fill_defaults,
    missing_condition,
    null_tokens,
    order_struct,
)
from calendarium.schemas import DEDUP_KEY, VALUE_COLUMNS

AUDIT_COLUMNS = ("rows_read", "dropped_missing", "dropped_duplicate", "dropped_corrupt_date", "rows_kept")


def _tagged(raw: DataFrame) -> DataFrame:
    """Raw rows with null tokens replaced, defaults filled and a missing flag."""
    return fill_defaults(null_tokens(raw).withColumn("_missing", missing_condition()))


def cleaning_audit(raw: DataFrame, cleaned: DataFrame | None = None) -> DataFrame:
    """One row: rows read, dropped as missing, as duplicate, as corrupt date, and kept.

    One shuffle on the key with map-side partial counts, then a one-row
    total: missing rows fold into a single null-key group.  Where the cleaned
    table of these lines is stored already, ``cleaned``, its rows are the entries with a
    real date, so only the keys of other lines are shuffled.
    """
    t = _tagged(raw)
    if cleaned is not None:
        return _audit_beside(t, cleaned)
    key = [F.when(~F.col("_missing"), F.col(c)).alias(c) for c in DEDUP_KEY]
    groups = t.groupBy(F.col("_missing"), *key).agg(F.count(F.lit(1)).alias("n"))
    valid = parse_date(F.col("date")).isNotNull()
    present = ~F.col("_missing")
    return groups.agg(
        F.sum("n").alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col("_missing"), F.col("n"))), F.lit(0)).alias("dropped_missing"),
        F.coalesce(F.sum(F.when(present, F.col("n") - 1)), F.lit(0)).alias("dropped_duplicate"),
        F.count_if(present & ~valid).alias("dropped_corrupt_date"),
        F.count_if(present & valid).alias("rows_kept"),
    ).select(*[F.coalesce(F.col(c).cast("bigint"), F.lit(0)).alias(c) for c in AUDIT_COLUMNS])


def _audit_beside(tagged: DataFrame, cleaned: DataFrame) -> DataFrame:
    """The audit of tagged lines whose cleaned table is at hand."""
    corrupt = ~F.col("_missing") & parse_date(F.col("date")).isNull()
    key = [F.when(F.col("_corrupt"), F.col(c)).alias(c) for c in DEDUP_KEY]
    groups = tagged.withColumn("_corrupt", corrupt).groupBy("_missing", "_corrupt", *key).agg(F.count(F.lit(1)).alias("n"))
    counts = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col("_missing"), F.col("n"))), F.lit(0)).alias("dropped_missing"),
        F.count_if("_corrupt").alias("dropped_corrupt_date"),
    )
    both = counts.crossJoin(cleaned.agg(F.count(F.lit(1)).alias("rows_kept")))
    others = F.col("dropped_missing") + F.col("dropped_corrupt_date") + F.col("rows_kept")
    return both.withColumn("dropped_duplicate", F.col("rows_read") - others).select(*AUDIT_COLUMNS)


def survivors(raw: DataFrame) -> DataFrame:
    """First copies among the present rows, with their load and date validity."""
    t = _tagged(raw).where(~F.col("_missing"))
    return dedup_keep_first(t).withColumn("_valid", parse_date(F.col("date")).isNotNull())


def cleaning_audit_by_load(raw: DataFrame) -> DataFrame:
    """The cleaning audit per load; a duplicate is charged to the load of the losing line."""
    t = _tagged(raw)
    per_load = t.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("_missing")).alias("dropped_missing"),
        F.count_if(~F.col("_missing")).alias("_present"),
    )
    won = survivors(raw).groupBy("load_id").agg(
        F.count_if(~F.col("_valid")).alias("dropped_corrupt_date"),
        F.count_if(F.col("_valid")).alias("rows_kept"),
    )
    j = per_load.join(won, "load_id", "left").na.fill(0, ["dropped_corrupt_date", "rows_kept"])
    return j.select(
        "load_id",
        "rows_read",
        "dropped_missing",
        (F.col("_present") - F.col("dropped_corrupt_date") - F.col("rows_kept")).alias("dropped_duplicate"),
        "dropped_corrupt_date",
        "rows_kept",
    )


def duplicate_groups(raw: DataFrame) -> DataFrame:
    """Each raw key that occurs more than once, its size and the line that won.

    A plain aggregation: map-side partial counts and minima keep a hot key
    cheap.
    """
    t = _tagged(raw).where(~F.col("_missing"))
    g = t.groupBy(*DEDUP_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min_by(F.col("line_id"), order_struct(ORDER)).alias("kept_line_id"),
    )
    return g.where(F.col("rows") > 1).select(*DEDUP_KEY, "rows", "kept_line_id")


def classify_lines(raw: DataFrame) -> DataFrame:
    """Every line as stored, with the first rule it fails (``reason``, null when kept).

    ``kept_line_id`` names the survivor of a duplicate's group.  Present rows
    are joined to their group's survivor once: a row that is not the
    survivor is a duplicate, a survivor with an invalid date is corrupt.  A
    skewed key is split by adaptive execution's skew-join handling.  Values
    stay as stored, so the quarantine needs nothing else and the cleaned
    table reapplies the cheap per-row null-token and default steps.  A present row's
    key texts are those stored, but for a description that was filled in, so only
    that one travels beside its key.
    """
    raw_cols = [F.col(c).alias(f"_raw_{c}") for c in VALUE_COLUMNS]
    t = _tagged(raw.select("*", *raw_cols))
    stored = [F.col(f"_raw_{c}").alias(c) for c in VALUE_COLUMNS]
    missing = t.where(F.col("_missing")).select(
        "line_id", F.lit("missing").alias("reason"), F.lit(None).cast("bigint").alias("kept_line_id"), *stored
    )
    said = F.col("_raw_description")
    present = t.where(~F.col("_missing")).select(
        *ORDER,
        *DEDUP_KEY,
        *[F.col(f"_raw_{c}").alias(c) for c in VALUE_COLUMNS if c not in DEDUP_KEY],
        said.eqNullSafe(F.col("description")).alias("_as_stored"),
        F.when(said != F.col("description"), said).alias("_said"),
    )
    won = dedup_keep_first(present.select("line_id", *DEDUP_KEY, *ORDER[:-1])).select(
        *DEDUP_KEY,
        F.col("line_id").alias("_kept"),
        parse_date(F.col("date")).isNotNull().alias("_valid"),
    )
    joined = present.join(won, list(DEDUP_KEY), "inner")
    reason = F.when(F.col("line_id") != F.col("_kept"), F.lit("duplicate")).when(
        ~F.col("_valid"), F.lit("corrupt_date")
    )
    judged = joined.select(
        "line_id",
        reason.alias("reason"),
        F.when(F.col("line_id") != F.col("_kept"), F.col("_kept")).alias("kept_line_id"),
        *[F.when(F.col("_as_stored"), F.col(c)).otherwise(F.col("_said")).alias(c) if c == "description" else F.col(c) for c in VALUE_COLUMNS],
    )
    return missing.unionByName(judged)


def rejects_of(classified: DataFrame) -> DataFrame:
    """The quarantine from classified lines: removed lines with their values as stored."""
    return classified.where(F.col("reason").isNotNull()).select("line_id", "reason", "kept_line_id", *VALUE_COLUMNS)


def kept_of(classified: DataFrame) -> DataFrame:
    """The kept first copies from classified lines, with null tokens and defaults applied."""
    kept = classified.where(F.col("reason").isNull()).select("line_id", *VALUE_COLUMNS)
    return fill_defaults(null_tokens(kept))


def quarantine_rejects(raw: DataFrame) -> DataFrame:
    """Every line cleaning removes, with the first rule it failed and, for a copy, the line kept.

    The six value columns are returned exactly as stored.
    """
    return rejects_of(classify_lines(raw))
