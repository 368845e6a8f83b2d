"""Batch queries over the calendar tables in ``data_dir``.

Each function reads the tables it needs, runs one operator chain and
returns the result.  Queries whose job is to store a table write it under a
fresh folder of the session's checkpoint location and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calendarium.functions import (
    coerce_boolean,
    day_name,
    format_date,
    month_name,
    parse_date,
)
from calendarium.operators import agreement, audit, cleaning, loads, observance, profiling, reports
from calendarium.schemas import TEXT_COLUMNS, VALUE_COLUMNS
from calendarium.session import ensure_checkpoint_dir, new_run_location
from calendarium.sources.tables import read_events, read_loads, read_places, write_parquet

LINE_COLUMNS = ("line_id", *VALUE_COLUMNS)


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with null tokens of its six value columns made null."""
    return cleaning.null_tokens(read_events(spark, data_dir)).select(*LINE_COLUMNS)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose date, type, locale and locale_name are all present."""
    return cleaning.drop_missing(cleaning.null_tokens(read_events(spark, data_dir))).select(*LINE_COLUMNS)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present lines with description and transferred defaults filled."""
    raw = read_events(spark, data_dir)
    return cleaning.fill_defaults(cleaning.drop_missing(cleaning.null_tokens(raw))).select(*LINE_COLUMNS)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first line in reading order of each raw date, description and place."""
    return cleaning.first_copies(read_events(spark, data_dir)).select(*LINE_COLUMNS)


def drop_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """First copies whose date text is a real year-month-day date."""
    return cleaning.drop_invalid_dates(cleaning.first_copies(read_events(spark, data_dir))).select(*LINE_COLUMNS)


def parse_date_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's date text as stored and the day it names, or null."""
    ev = read_events(spark, data_dir)
    return ev.select("line_id", F.col("date").alias("date_text"), parse_date(F.col("date")).alias("parsed"))


def _valid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = read_events(spark, data_dir)
    return ev.select("line_id", parse_date(F.col("date")).alias("_d")).where(F.col("_d").isNotNull())


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and month of each line with a valid date."""
    return _valid_dates(spark, data_dir).select("line_id", F.year("_d").alias("year"), F.month("_d").alias("month"))


def date_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full English month and weekday names of each line with a valid date."""
    return _valid_dates(spark, data_dir).select(
        "line_id", month_name(F.col("_d")).alias("month_name"), day_name(F.col("_d")).alias("day_of_week")
    )


def format_date_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-padded ISO text of each line's valid date."""
    return _valid_dates(spark, data_dir).select("line_id", format_date(F.col("_d")).alias("iso"))


def coerce_boolean_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's transferred text as a boolean that is never null."""
    ev = read_events(spark, data_dir)
    return ev.select("line_id", coerce_boolean(F.col("transferred")).alias("transferred"))


def standardise_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four text columns of each line, stripped and title-cased."""
    t = cleaning.null_tokens(read_events(spark, data_dir), TEXT_COLUMNS)
    return cleaning.standardise_text(t.select("line_id", *TEXT_COLUMNS))


def cleaned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned calendar as a lazy plan (nothing written)."""
    return cleaning.clean_events(read_events(spark, data_dir))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw calendar, store the cleaned table and return it read back."""
    out = new_run_location(spark, "clean_events")
    return write_parquet(cleaned_events(spark, data_dir), f"{out}/holidays_cleaned")


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned table, build the summary from the stored rows, store it too."""
    out = new_run_location(spark, "monthly_summary")
    cleaned = write_parquet(cleaned_events(spark, data_dir), f"{out}/holidays_cleaned")
    return write_parquet(reports.monthly_summary(cleaned), f"{out}/holidays_summary")


def sort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly summary in year, month, type, locale order."""
    return reports.sort_summary(reports.monthly_summary(cleaned_events(spark, data_dir)))


def days_off_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places and days that are actually off, a moved holiday on its observed day only."""
    return reports.days_off_by_place(cleaned_events(spark, data_dir))


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_by_type(cleaned_events(spark, data_dir))


def count_by_locale(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_by_locale(cleaned_events(spark, data_dir))


def count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_by_year(cleaned_events(spark, data_dir))


def top_months(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return reports.top_months(cleaned_events(spark, data_dir), k)


def sample_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sample_reports(cleaned_events(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.cleaning_audit(read_events(spark, data_dir))


def cleaning_audit_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.cleaning_audit_by_load(read_events(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_groups(read_events(spark, data_dir))


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the quarantine beside the cleaned table and return the quarantine.

    The two tables are planned independently: keeping one shared
    classification of every line (persisted) measured slower than running
    the keep-first ranking twice.
    """
    out = new_run_location(spark, "quarantine")
    raw = read_events(spark, data_dir)
    write_parquet(cleaning.clean_events(raw), f"{out}/holidays_cleaned")
    return write_parquet(audit.quarantine_rejects(raw), f"{out}/holidays_rejects")


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_by_column(read_events(spark, data_dir))


def text_value_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.text_value_map(read_events(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.load_reconciliation(read_events(spark, data_dir), read_loads(spark, data_dir))


def place_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.place_conformance(cleaned_events(spark, data_dir), read_places(spark, data_dir))


def land_latest_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.land_latest_loads(read_events(spark, data_dir), read_loads(spark, data_dir))


def cleaned_by_year(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Store the cleaned table split by year and read back one year.

    The read filters on the partition column, so only that year's folder is
    scanned.
    """
    out = new_run_location(spark, "cleaned_by_year")
    stored = write_parquet(cleaned_events(spark, data_dir), f"{out}/holidays_cleaned", partition_by=["year"])
    one_year = stored.where(F.col("year") == year)
    return one_year.select(*[F.col(c).cast("int").alias(c) if c == "year" else F.col(c) for c in cleaning.CLEANED_COLUMNS])


def sender_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning audit summed per normalised sender."""
    return profiling.sender_audit(read_events(spark, data_dir), read_loads(spark, data_dir))


def backfill_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: kept rows, months touched, and months and rows reopening earlier months."""
    return profiling.backfill_by_load(read_events(spark, data_dir))


def summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every earlier and present state of the monthly summary, with the days on which it held."""
    return agreement.summary_history(read_events(spark, data_dir))


def agreed_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """What most senders say about each cleaned day, place and description."""
    return agreement.agreed_calendar(read_events(spark, data_dir), read_loads(spark, data_dir))


def moved_holidays(spark: SparkSession, data_dir: str, max_days: int = 7) -> DataFrame:
    """Moved holidays and observed days, each with the nearest date of its other half."""
    return observance.moved_holidays(cleaned_events(spark, data_dir), max_days)


def working_days_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days off and working days of every listed place and month; entries hold at all places below theirs."""
    ensure_checkpoint_dir(spark)
    return observance.working_days_by_place(cleaned_events(spark, data_dir), read_places(spark, data_dir))
