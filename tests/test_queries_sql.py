import pytest

from calendarium.plans import batch, expected_sql, history
from tests.sql_compare import assert_same

QUERIES = {
    "null_tokens": batch.null_tokens,
    "drop_missing": batch.drop_missing,
    "fill_defaults": batch.fill_defaults,
    "dedup_keep_first": batch.dedup_keep_first,
    "drop_invalid_dates": batch.drop_invalid_dates,
    "parse_date": batch.parse_date_query,
    "date_parts": batch.date_parts,
    "date_names": batch.date_names,
    "format_date": batch.format_date_query,
    "coerce_boolean": batch.coerce_boolean_query,
    "standardise_text": batch.standardise_text,
    "clean_events": batch.clean_events,
    "monthly_summary": batch.monthly_summary,
    "sort_summary": batch.sort_summary,
    "count_by_type": batch.count_by_type,
    "count_by_locale": batch.count_by_locale,
    "count_by_year": batch.count_by_year,
    "top_months": batch.top_months,
    "sample_reports": batch.sample_reports,
    "cleaning_audit": batch.cleaning_audit,
    "cleaning_audit_by_load": batch.cleaning_audit_by_load,
    "sender_audit": batch.sender_audit,
    "backfill_by_load": batch.backfill_by_load,
    "quarantine_rejects": batch.quarantine_rejects,
    "duplicate_groups": batch.duplicate_groups,
    "missing_by_column": batch.missing_by_column,
    "load_reconciliation": batch.load_reconciliation,
    "place_conformance": batch.place_conformance,
    "text_value_map": batch.text_value_map,
    "land_latest_loads": batch.land_latest_loads,
    "cleaned_by_year": batch.cleaned_by_year,
    "summary_history": batch.summary_history,
    "agreed_calendar": batch.agreed_calendar,
    "moved_holidays": batch.moved_holidays,
    "working_days_by_place": batch.working_days_by_place,
}

SLOW = {
    "entry_history": history.entry_history,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_statement(spark, data_root, scale, name):
    data_dir = f"{data_root}/{scale}"
    assert_same(QUERIES[name](spark, data_dir), data_dir, expected_sql.BY_QUERY[name])


@pytest.mark.parametrize("name", sorted(SLOW))
def test_incremental_matches_statement(spark, data_root, name):
    data_dir = f"{data_root}/sf0.001"
    assert_same(SLOW[name](spark, data_dir), data_dir, expected_sql.BY_QUERY[name])


def test_summary_counts_add_up(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    cleaned = batch.cleaned_events(spark, data_dir)
    summary = batch.sort_summary(spark, data_dir)
    assert summary.agg({"holiday_count": "sum"}).first()[0] == cleaned.count()
    audit = batch.cleaning_audit(spark, data_dir).first()
    assert audit.rows_read == audit.dropped_missing + audit.dropped_duplicate + audit.dropped_corrupt_date + audit.rows_kept
    assert audit.rows_kept == cleaned.count()


def test_cleaned_by_year_reads_one_partition_and_years_add_up(spark, data_root):
    from pyspark.sql import functions as F

    data_dir = f"{data_root}/sf0.001"
    one = batch.cleaned_by_year(spark, data_dir, 2016)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2016)" in plan
    cleaned = batch.cleaned_events(spark, data_dir)
    years = [r.year for r in cleaned.select("year").distinct().collect()]
    total = sum(batch.cleaned_by_year(spark, data_dir, y).count() for y in years)
    assert total == cleaned.count()
    assert one.count() == cleaned.where(F.col("year") == 2016).count()
