import datetime as dt

from pyspark.sql import functions as F

from calendarium.operators import agreement, audit, cleaning, loads
from tests.fixtures import EDGE_ROWS, raw_frame


def test_latest_load_of_each_file_replaces_a_stopped_load(spark):
    t = dt.datetime(2020, 1, 1)
    manifest = spark.createDataFrame(
        [(1, "f.csv", t), (2, "f.csv", t + dt.timedelta(hours=1)), (3, "g.csv", t), (4, "F.csv", t)],
        "load_id bigint, src_file string, landed_at timestamp",
    )
    events = (
        raw_frame(spark, EDGE_ROWS[:2], load_id=1, first_id=1)
        .unionByName(raw_frame(spark, EDGE_ROWS[:4], load_id=2, first_id=10))
        .unionByName(raw_frame(spark, EDGE_ROWS[:1], load_id=3, first_id=20))
        .unionByName(raw_frame(spark, EDGE_ROWS[:1], load_id=4, first_id=30))
        .unionByName(raw_frame(spark, EDGE_ROWS[:1], load_id=5, first_id=40))
    )
    kept = loads.land_latest_loads(events, manifest)
    assert sorted({r.load_id for r in kept.collect()}) == [2, 3, 4]
    assert kept.count() == 6
    assert kept.groupBy("load_id", "line_no").count().where("count > 1").count() == 0


def test_a_hot_entry_with_a_third_of_the_rows(spark):
    hot = ("2016-05-01", "Holiday", "National", "Calvessia", "Labour Day", "False")
    rows = [hot] * 600 + [(f"2016-05-{1 + i % 28:02d}", "Event", "Local", "Alba", f"fair {i}", "0") for i in range(1200)]
    raw = raw_frame(spark, rows).repartition(6)
    a = audit.cleaning_audit(raw).first()
    assert (a.rows_read, a.dropped_duplicate, a.rows_kept) == (1800, 599, 1201)
    first = cleaning.first_copies(raw).where(F.col("description") == "Labour Day").collect()
    assert [r.line_id for r in first] == [1]
    q = audit.quarantine_rejects(raw)
    assert q.where(F.col("kept_line_id") == 1).count() == 599
    plan = cleaning.first_copies(raw)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_quarantined_copies_keep_descriptions_as_stored(spark):
    rows = [("2016-05-01", "Holiday", "Local", "Alba", text, "0") for text in ("Unknown", None, "NA", "Unknown")]
    q = audit.quarantine_rejects(raw_frame(spark, rows)).orderBy("line_id")
    assert [(r.line_id, r.kept_line_id, r.description) for r in q.collect()] == [(2, 1, None), (3, 1, "NA"), (4, 1, "Unknown")]
    # An entry's texts travel to its kept copy once, not once as stored and once more as its key.
    joined = audit.classify_lines(raw_frame(spark, rows))._jdf.queryExecution().optimizedPlan().toString().split("Join Inner")[1]
    assert "_raw_date" not in joined and "_raw_locale_name" not in joined


def test_votes_of_an_entry_are_brought_together_once(spark):
    manifest = spark.createDataFrame([(1, "ministry")], "load_id bigint, sender string")
    plan = agreement.agreed_calendar(raw_frame(spark), manifest)._jdf.queryExecution().executedPlan().toString()
    votes = [line for line in plan.split("== Initial Plan ==")[-1].splitlines() if "Exchange hashpartitioning(date" in line]
    assert len(votes) == 2
