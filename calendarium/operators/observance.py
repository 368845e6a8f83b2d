"""When and where days are off: moved holidays beside their observed day, days off and working days by place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calendarium.functions import standardise
from calendarium.operators.reports import is_day_off


def moved_holidays(cleaned: DataFrame, max_days: int = 7) -> DataFrame:
    """Each moved holiday and each observed day of one, with the nearest date of its other half.

    A transferred entry was moved; a Transfer entry that is not itself transferred is
    observed.  They belong together at one place if they lie 1 to ``max_days``
    days apart and the observed description is the moved one or ends with it after a space.  On a
    tie the later date counts; without a partner ``other_date`` is null.

    Partners share their place, their description's last word and one of three
    neighbouring spans of ``max_days`` days, so an equality join finds them.
    """
    if max_days < 1:
        raise ValueError("max_days must be at least 1")
    role = F.when(F.col("transferred"), "moved").when(F.col("type") == "Transfer", "observed")
    entries = cleaned.select(role.alias("role"), "locale_name", "date", "description").where("role is not null").distinct()
    span = F.floor(F.unix_date("date") / max_days)
    keyed = entries.select("*", F.substring_index("description", " ", -1).alias("word"), span.alias("span"))
    moved = keyed.where("role = 'moved'").withColumn("span", F.explode(F.array(*[F.col("span") + d for d in (-1, 0, 1)])))
    m, o = moved.alias("m"), keyed.where("role = 'observed'").alias("o")
    apart = F.abs(F.datediff("m.date", "o.date"))
    named = (F.col("o.description") == F.col("m.description")) | F.endswith("o.description", F.concat(F.lit(" "), "m.description"))
    same = [F.col(f"m.{c}") == F.col(f"o.{c}") for c in ("locale_name", "word", "span")]
    pairs = m.join(o, [*same, apart.between(1, max_days), named])
    both = F.array(*[F.struct(f"{a}.role", f"{a}.locale_name", f"{a}.date", f"{a}.description", F.col(f"{b}.date").alias("other_date")) for a, b in ("mo", "om")])
    halves = pairs.select(F.inline(both)).unionByName(entries.withColumn("other_date", F.lit(None).cast("date")))
    distance = F.abs(F.datediff("other_date", "date"))
    nearest = F.when(F.col("other_date").isNotNull(), F.struct(distance, -F.unix_date("other_date")))
    return halves.groupBy("role", "locale_name", "date", "description").agg(F.min_by("other_date", nearest).alias("other_date"))


def place_closure(places: DataFrame) -> DataFrame:
    """(place_id, above): every listed place with itself and all places above it.

    Each round doubles the number of steps that are covered, so a tree of
    depth d takes about log2(d) rounds; places that lie above each other in a circle all cover each other.
    Needs a checkpoint folder.
    """
    own = places.select("place_id", F.col("place_id").alias("above"))
    up = places.where("parent_id is not null").select("place_id", F.col("parent_id").alias("above"))
    known = own.unionByName(up).distinct().checkpoint()
    size, last = known.count(), 0
    while size > last:
        higher = known.select(F.col("place_id").alias("above"), F.col("above").alias("higher"))
        known = known.join(higher, "above").select("place_id", F.col("higher").alias("above")).unionByName(up).distinct().checkpoint()
        size, last = known.count(), size
    return known


def special_days(cleaned: DataFrame, places: DataFrame) -> DataFrame:
    """(place_id, date, off, work): the days that entries make off or working days at each listed place.

    An entry counts at the places whose standardised name it gives and at all places below them.
    """
    work = ~F.col("transferred") & (F.col("type") == "Work Day")
    days = cleaned.groupBy("locale_name", "date").agg(F.max(is_day_off()).alias("off"), F.max(work).alias("work")).where("off or work")
    names = places.select(F.col("place_id").alias("above"), standardise(F.col("place_name")).alias("locale_name"))
    covered = names.join(place_closure(places), "above").select("place_id", "locale_name").distinct()
    return days.join(covered, "locale_name").groupBy("place_id", "date").agg(F.max("off").alias("off"), F.max("work").alias("work"))


def working_days_by_place(cleaned: DataFrame, places: DataFrame) -> DataFrame:
    """Days off and working days of every listed place in each month of every year that has entries.

    A day that is not off (see `special_days`) is a working day from Monday to Friday, and at a
    weekend if a Work Day entry that is not transferred counts there.
    """
    at_place = special_days(cleaned, places)
    weekend = F.weekday("date") >= 5
    changes = at_place.groupBy("place_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count_if("off").alias("days_off"),
        (F.count_if(~F.col("off") & weekend) - F.count_if(F.col("off") & ~weekend)).alias("more_work"),
    )
    # One number a year, so never more than the calendar has years.
    years = sorted(r["year"] for r in cleaned.select("year").distinct().collect())
    months = places.select("place_id", "place_name", F.explode(F.lit(years).cast("array<int>")).alias("year"))
    months = months.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    first = F.make_date("year", "month", F.lit(1))
    weekdays = F.size(F.filter(F.sequence(first, F.last_day(first)), lambda d: F.weekday(d) < 5)).cast("bigint")
    return months.join(changes, ["place_id", "year", "month"], "left").select(
        "place_id",
        "place_name",
        "year",
        "month",
        F.coalesce("days_off", F.lit(0)).cast("bigint").alias("days_off"),
        (weekdays + F.coalesce("more_work", F.lit(0))).alias("working_days"),
    )
