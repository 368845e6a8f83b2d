from pyspark.sql import functions as F

from calendarium.operators import audit, cleaning, reports
from calendarium.schemas import CLEANED_COLUMNS
from tests.fixtures import EDGE_CLEANED, EDGE_ROWS, EDGE_SUMMARY, LANDED, raw_frame


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_clean_events_edge_fixture(spark):
    cleaned = cleaning.clean_events(raw_frame(spark))
    assert tuple(cleaned.columns) == CLEANED_COLUMNS
    assert sorted_rows(cleaned) == sorted(EDGE_CLEANED, key=repr)


def test_summary_edge_fixture(spark):
    summary = reports.monthly_summary(cleaning.clean_events(raw_frame(spark)))
    assert sorted_rows(summary) == sorted(EDGE_SUMMARY, key=repr)


def test_audit_edge_fixture(spark):
    row = audit.cleaning_audit(raw_frame(spark)).first()
    assert tuple(row) == (14, 4, 2, 2, 6)


def test_first_copy_wins_even_when_other_columns_differ(spark):
    first = cleaning.first_copies(raw_frame(spark)).where(F.col("description") == "new year").first()
    assert (first.line_id, first.type, first.transferred) == (1, "holiday", "False")


def test_reading_order_across_loads_beats_line_ids(spark):
    import datetime as dt

    early = raw_frame(spark, [EDGE_ROWS[1]], load_id=7, landed_at=LANDED, first_id=900)
    late = raw_frame(spark, [EDGE_ROWS[0]], load_id=3, landed_at=LANDED + dt.timedelta(days=1), first_id=1)
    kept = cleaning.first_copies(late.unionByName(early)).collect()
    assert [r.line_id for r in kept] == [900]


def test_invalid_first_copy_does_not_let_a_later_copy_survive(spark):
    rows = [("2015-02-29", "Event", "Local", "Alba", "x", "False")] * 3
    assert cleaning.clean_events(raw_frame(spark, rows)).count() == 0
    assert tuple(audit.cleaning_audit(raw_frame(spark, rows)).first()) == (3, 0, 2, 1, 0)


def test_repartitioning_does_not_change_results(spark):
    raw = raw_frame(spark)
    a = sorted_rows(cleaning.clean_events(raw))
    b = sorted_rows(cleaning.clean_events(raw.repartition(7, "description")))
    assert a == b


def test_empty_input_gives_empty_typed_output(spark):
    empty = raw_frame(spark).limit(0)
    cleaned = cleaning.clean_events(empty)
    assert cleaned.count() == 0
    assert [f.dataType.simpleString() for f in cleaned.schema.fields] == [
        "date", "string", "string", "string", "string", "boolean", "int", "int", "string", "string"
    ]
    assert tuple(audit.cleaning_audit(empty).first()) == (0, 0, 0, 0, 0)


def test_quarantine_accounts_for_every_line(spark):
    raw = raw_frame(spark)
    q = audit.quarantine_rejects(raw)
    reasons = {r.line_id: (r.reason, r.kept_line_id) for r in q.collect()}
    assert reasons == {
        2: ("duplicate", 1),
        4: ("missing", None),
        5: ("missing", None),
        7: ("missing", None),
        9: ("duplicate", 8),
        10: ("corrupt_date", None),
        11: ("corrupt_date", None),
        14: ("missing", None),
    }
    stored = q.where(F.col("line_id") == 7).first()
    assert stored.locale_name == "NA"


def test_duplicate_groups_and_audit_law(spark):
    raw = raw_frame(spark)
    groups = audit.duplicate_groups(raw).collect()
    assert {(g.description, g.rows, g.kept_line_id) for g in groups} == {("new year", 2, 1), ("Unknown", 2, 8)}
    dup = audit.cleaning_audit(raw).first().dropped_duplicate
    assert sum(g.rows - 1 for g in groups) == dup


def test_audit_by_load_charges_the_losing_load(spark):
    import datetime as dt

    a = raw_frame(spark, [EDGE_ROWS[0]], load_id=1, landed_at=LANDED, first_id=1)
    b = raw_frame(spark, [EDGE_ROWS[1], EDGE_ROWS[3]], load_id=2, landed_at=LANDED + dt.timedelta(hours=1), first_id=10)
    by_load = {r.load_id: tuple(r)[1:] for r in audit.cleaning_audit_by_load(a.unionByName(b)).collect()}
    assert by_load == {1: (1, 0, 0, 0, 1), 2: (2, 1, 1, 0, 0)}


def test_reports_order_and_ties(spark):
    cleaned = cleaning.clean_events(raw_frame(spark))
    assert [tuple(r) for r in reports.count_by_type(cleaned).collect()] == [
        ("Holiday", 4), ("Event", 1), ("Work Day", 1)
    ]
    assert [tuple(r) for r in reports.count_by_locale(cleaned).collect()] == [
        ("National", 3), ("Local", 2), ("Regional", 1)
    ]
    assert [tuple(r) for r in reports.top_months(cleaned, 2).collect()] == [("January", 2), ("April", 1)]
    sample = [tuple(r) for r in reports.sample_reports(cleaned, 2).collect()]
    assert sample[:3] == [("by_type", "Holiday", 4), ("by_type", "Event", 1), ("by_type", "Work Day", 1)]
    assert sample[-2:] == [("top_months", "January", 2), ("top_months", "April", 1)]
    assert ("by_year", "2020", 6) in sample


def test_sort_summary_order(spark):
    summary = reports.monthly_summary(cleaning.clean_events(raw_frame(spark)))
    keys = [(r.year, r.month, r.type, r.locale) for r in reports.sort_summary(summary).collect()]
    assert keys == sorted(keys)


def test_plan_has_no_python_and_partitioned_windows(spark):
    plan = cleaning.clean_events(raw_frame(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WindowGroupLimit" in plan
    assert "SinglePartition" not in plan


def test_classified_lines_give_the_cleaned_table(spark):
    raw = raw_frame(spark)
    classified = audit.classify_lines(raw)
    kept = cleaning.standardise_text(cleaning.convert_types(audit.kept_of(classified))).select(*CLEANED_COLUMNS)
    assert sorted_rows(kept) == sorted_rows(cleaning.clean_events(raw))
    assert classified.count() == raw.count()


def test_the_audit_beside_a_stored_table_is_the_same(spark):
    for raw in (raw_frame(spark), raw_frame(spark).limit(0), raw_frame(spark, [*EDGE_ROWS, *EDGE_ROWS])):
        assert audit.cleaning_audit(raw, cleaning.clean_events(raw)).collect() == audit.cleaning_audit(raw).collect()
