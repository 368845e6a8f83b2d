"""Orders and sales beside the calendar: due dates in working days, sales around holidays."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calendarium.operators.observance import special_days
from calendarium.operators.reports import is_day_off


def due_dates(orders: DataFrame, cleaned: DataFrame, places: DataFrame, working_days: int = 5) -> DataFrame:
    """Orders with `due`, the day of the given number of working days after `ordered` at the order's `place_id`.

    The day of the order does not count.  Orders without a day or a place are left out.  A
    day is a working day as `working_days_by_place` has it, in years without entries too.

    Working days are numbered once for each place, so an order only looks up
    its place and day: the work beyond that look-up does not grow with the orders.
    Needs a checkpoint folder.
    """
    if working_days < 1:
        raise ValueError("working_days must be at least 1")
    kept = [F.col(f"`{c}`") for c in orders.columns if c != "due"]
    asked = orders.select("place_id", "ordered").where("place_id is not null and ordered is not null").distinct().checkpoint()
    first, last = asked.agg(F.min("ordered"), F.max("ordered")).first()
    if first is None:
        return orders.select(*kept, F.lit(None).cast("date").alias("due")).where(F.lit(False))
    changes = special_days(cleaned, places).checkpoint()
    # Each day off after the last order can put its due date off by a working day.
    later = changes.where(F.col("off") & (F.col("date") > last)).select("date").distinct().count()
    end = last + dt.timedelta(days=7 * math.ceil((working_days + later) / 5))
    calendar = asked.select("place_id").distinct().select("place_id", F.explode(F.sequence(F.lit(first), F.lit(end))).alias("date"))
    calendar = calendar.join(changes, ["place_id", "date"], "left")
    works = ~F.coalesce("off", F.lit(False)) & ((F.weekday("date") < 5) | F.coalesce("work", F.lit(False)))
    number = F.sum(works.cast("int")).over(Window.partitionBy("place_id").orderBy("date"))
    days = calendar.select("place_id", "date", works.alias("works"), number.alias("number"))
    due = days.where("works").select("place_id", "number", F.col("date").alias("due"))
    found = days.select("place_id", F.col("date").alias("ordered"), (F.col("number") + working_days).alias("number")).join(due, ["place_id", "number"])
    return orders.select(*kept).join(found.drop("number"), ["place_id", "ordered"]).select(*kept, "due")


def sales_around_holidays(cleaned: DataFrame, sales: DataFrame, reach: int = 7) -> DataFrame:
    """Mean sales of the days around each national holiday, beside what those weekdays usually bring.

    `sales` has a `date` and an `amount`; rows without either do not count, and a day
    between the first and the last without sales counts as 0.  One row for each description and
    day_offset from -reach to reach that falls on such days; a day may count for several holidays.
    """
    if reach < 0:
        raise ValueError("reach must not be negative")
    daily = sales.where("date is not null and amount is not null").groupBy("date").agg(F.sum("amount").alias("amount"))
    span = daily.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    every = span.select(F.explode(F.sequence("first", "last")).alias("date")).join(daily, "date", "left")
    weekday = F.weekday("date").alias("weekday")
    # One row a day: as short as the calendar, however many sales there are.
    days = every.select("date", weekday, F.coalesce("amount", F.lit(0.0)).cast("double").alias("amount"))
    usual = days.groupBy("weekday").agg(F.avg("amount").alias("usual"))
    holidays = cleaned.where(is_day_off() & (F.col("locale") == "National")).select("description", "date").distinct()
    offsets = F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("day_offset")
    near = holidays.select("description", "date", offsets).withColumn("date", F.date_add("date", F.col("day_offset")))
    return (
        near.join(days.join(usual, "weekday"), "date")
        .groupBy("description", "day_offset")
        .agg(F.count(F.lit(1)).alias("days"), F.avg("amount").alias("sales"), F.avg("usual").alias("usual"))
    )
