"""Rows at their listed places, and the star built of them."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from calendarium.functions import standardise
from calendarium.operators import conformance
from calendarium.plans import batch, star
from calendarium.schemas import CLEANED_COLUMNS
from calendarium.sources.tables import read_places, write_parquet


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(name: str, listed: list[str], most: int):
    """The single listed name that is fewest edits away, and how many."""
    found = sorted((edits(name, other), other) for other in set(listed) if abs(len(name) - len(other)) <= most)
    if not found or found[0][0] > most or (len(found) > 1 and found[1][0] == found[0][0]):
        return None
    return found[0][1], found[0][0]


def test_nearest_names_match_brute_force(spark):
    # Made-up names: short ones, ties, accents and letters beyond the basic plane.
    listed = ["", "A", "Ab", "Río Alto", "Rio Alta", "Monte Verde", "Puerto 𝒜zul", "Calle Ávila", None]
    names = ["", "B", "Abc", "Abcde", "Río Alta", "Rio Alto", "Mnte Verd", "Monte  Verdes", "Monte Verdesa!", "Puerto zul", "xCalle vila", "Calle Avil", "x" * 5000, None]
    sides = [spark.createDataFrame([(v,) for v in values], f"{c} string") for values, c in ((names, "name"), (listed, "listed"))]
    for most in (0, 1, 2, 3):
        got = {r.name: (r.listed, r.edits) for r in conformance.nearest_names(*sides, most).collect()}
        plain = {n: nearest(n, [x for x in listed if x is not None], most) for n in names if n is not None}
        assert got == {n: found for n, found in plain.items() if found}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_conformed_rows_match_brute_force(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    places = read_places(spark, data_dir).select("*", standardise(F.col("place_name")).alias("name"), standardise(F.col("locale")).alias("level")).collect()
    names, expected, places_of = [p.name for p in places if p.name is not None], Counter(), {}
    for row in batch.cleaned_events(spark, data_dir).collect():
        pair = (row.locale_name, row.locale)
        if pair not in places_of:
            found = nearest(row.locale_name, names, 2)
            same = [p for p in places if found and p.name == found[0]]
            place = min(same, key=lambda p: (p.level != row.locale, p.place_id), default=None)
            places_of[pair] = (place.place_name, place.locale, place.place_id, found[1]) if place else (*pair, None, None)
        name, locale, place_id, changed = places_of[pair]
        expected[(*(row.asDict() | {"locale_name": name, "locale": locale}).values(), place_id, changed)] += 1
    got = star.conformed_calendar(spark, data_dir)
    assert got.columns == [*CLEANED_COLUMNS, "place_id", "edits"]
    assert Counter(tuple(r) for r in got.collect()) == expected


def test_star_adds_up_and_can_be_published_again(spark, data_root, workdir):
    data_dir = f"{data_root}/odd"
    conformed, places = star.conformed_calendar(spark, data_dir), read_places(spark, data_dir)
    first = Counter(tuple(r) for r in star.publish_star(conformed, places, workdir).collect())
    entries = star.publish_star(conformed, places, workdir)
    assert Counter(tuple(r) for r in entries.collect()) == first and max(first.values()) == 1

    keys = {p.place_id: n for n, p in enumerate(places.orderBy("place_id").collect(), 1)}
    plain, moved = Counter(), Counter()
    for r in conformed.collect():
        key = (r.date.year * 10000 + r.date.month * 100 + r.date.day, keys.get(r.place_id, 0), r.type)
        plain[key] += 1
        moved[key] += r.transferred
    assert {tuple(r)[:3]: (r.entries, r.moved) for r in entries.collect()} == {k: (n, moved[k]) for k, n in plain.items()}

    days = [r.date for r in spark.read.parquet(f"{workdir}/days").orderBy("date").collect()]
    years = [k[0] // 10000 for k in plain]
    assert days[0] == dt.date(min(years), 1, 1) and days[-1] == dt.date(max(years), 12, 31)
    assert len(days) == (days[-1] - days[0]).days + 1
    stored = spark.read.parquet(f"{workdir}/places")
    assert stored.count() == places.count() + 1
    assert stored.where("locale = 'Regional' and province <> place_name").count() == 0


def test_star_of_an_empty_calendar_and_of_lost_places(spark, data_root, workdir):
    conformed, places = star.conformed_calendar(spark, f"{data_root}/odd"), read_places(spark, f"{data_root}/odd")
    assert star.publish_star(conformed.limit(0), places, workdir).count() == 0
    kept = write_parquet(conformed.where("place_id is not null"), f"{workdir}/kept")
    with pytest.raises(ValueError, match="place_key None is in no dimension row"):
        star.publish_star(kept, places.limit(0), workdir)
