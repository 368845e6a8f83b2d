"""Operators over loads: which landed file versions to keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_loads(loads: DataFrame) -> DataFrame:
    """load_id of the latest load of each source file (greatest landed_at, then load_id)."""
    w = Window.partitionBy("src_file").orderBy(F.desc("landed_at"), F.desc("load_id"))
    return loads.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).select("load_id")


def land_latest_loads(events: DataFrame, loads: DataFrame) -> DataFrame:
    """Lines of the latest load of each source file, so a resend replaces a stopped load.

    A semi join keeps the event columns unchanged and drops lines whose load
    is unknown.  The loads table is about one row per two thousand lines; the
    join strategy is left to adaptive execution, which broadcasts it only when
    its measured size is under the broadcast threshold.
    """
    return events.join(latest_loads(loads), "load_id", "left_semi").select(
        "line_id", "load_id", "line_no", "date", "type", "locale", "locale_name", "description", "transferred"
    )
