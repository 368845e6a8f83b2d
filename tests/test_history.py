import datetime as dt

import pytest

from calendarium.plans import history
from tests.fixtures import raw_frame

MOMENTS = [dt.datetime(2020, 6, day, 12) for day in (1, 2, 2, 3, 4)]
# The state of one made-up entry in each of five loads; the second and third land at the same moment.
TYPES = ["Holiday", "Event", "holiday", "Bridge", "Holiday"]


@pytest.fixture()
def events(spark):
    loads = []
    for n, (moment, kind) in enumerate(zip(MOMENTS, TYPES), 1):
        lines = [("2020-01-01", "Other", "National", "Freedonia", "new year", "False"), ("2020-1-1", kind, "National", "Freedonia", "NEW YEAR ", "False")]
        lines += [("2020-05-01", "Event", "Local", "Alba", None, "no"), ("2020-02-30", "Event", "Local", "Alba", "no such day", "no")]
        loads.append(raw_frame(spark, lines, load_id=n, landed_at=moment, first_id=10 * n))
    out = loads[0]
    for load in loads[1:]:
        out = out.unionByName(load)
    return out


def test_history_keeps_each_change_and_survives_a_stop(spark, events, workdir):
    def stop(step):
        if step == "stored:3":
            raise InterruptedError(step)

    with pytest.raises(InterruptedError):
        history.keep_history(spark, events, workdir, on_step=stop)
    rows = history.keep_history(spark, events, workdir).orderBy("date", "valid_from").collect()
    # What the second load said was replaced at the same moment, so it never held.
    assert [(r.description, r.type, r.valid_from, r.valid_to) for r in rows] == [
        ("New Year", "Holiday", MOMENTS[0], MOMENTS[3]),
        ("New Year", "Bridge", MOMENTS[3], MOMENTS[4]),
        ("New Year", "Holiday", MOMENTS[4], None),
        ("Unknown", "Event", MOMENTS[0], None),
    ]
    history.take_in_load(spark, events.where("load_id = 5"), workdir, 5)
    assert history.versions(spark, workdir).orderBy("date", "valid_from").collect() == rows


def test_history_of_nothing_is_empty(spark, events, workdir):
    assert history.keep_history(spark, events.limit(0), workdir).count() == 0


def test_waiting_loads_are_taken_in_together_as_if_one_by_one(spark, events, workdir):
    for load_id in range(1, 6):
        single = history.keep_history(spark, events.where(f"load_id <= {load_id}"), f"{workdir}/single")
    together = history.keep_history(spark, events, f"{workdir}/together")
    assert sorted(map(str, together.collect())) == sorted(map(str, single.collect()))
    stored = [spark.read.parquet(f"{workdir}/{store}/changes").drop("_batch") for store in ("single", "together")]
    assert sorted(map(str, stored[0].collect())) == sorted(map(str, stored[1].collect()))
    assert {r["batch"] for r in spark.read.parquet(f"{workdir}/together/loads").collect()} == {1}
