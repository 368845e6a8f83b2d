import re

import pytest

from calendarium.plans import batch

LAZY = [
    "null_tokens",
    "drop_missing",
    "fill_defaults",
    "dedup_keep_first",
    "drop_invalid_dates",
    "parse_date_query",
    "date_parts",
    "date_names",
    "format_date_query",
    "coerce_boolean_query",
    "standardise_text",
    "cleaned_events",
    "sort_summary",
    "count_by_type",
    "count_by_locale",
    "count_by_year",
    "top_months",
    "sample_reports",
    "cleaning_audit",
    "cleaning_audit_by_load",
    "sender_audit",
    "duplicate_groups",
    "missing_by_column",
    "text_value_map",
    "load_reconciliation",
    "place_conformance",
    "land_latest_loads",
    "backfill_by_load",
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_in_plans(spark, data_root, name):
    plan = plan_of(getattr(batch, name)(spark, f"{data_root}/sf0.001"))
    assert not re.search(r"Python|ArrowEval|BatchEval|MapInPandas|FlatMapGroupsInPandas", plan)


def test_narrow_queries_read_only_their_columns(spark, data_root):
    df = batch.date_parts(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().toString()
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s == "struct<line_id:bigint,date:string>" for s in schemas)


def test_audit_is_one_shuffle_and_a_total(spark, data_root):
    plan = plan_of(batch.cleaning_audit(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan or "partial_sum" in plan
