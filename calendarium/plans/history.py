"""A stored history of calendar entries: what was known of each entry at any past moment.

Each load adds one row for every entry whose state it changes and never
alters earlier rows; the end of a version is the beginning of the next one.
Loads must be taken in as they landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calendarium.operators import cleaning
from calendarium.plans.incremental import (
    StepHook,
    arrivals,
    key_part,
    last_batch,
    lines_of,
    load_order,
    loads_of,
    log_loads,
    logged_loads,
    read_or_empty,
    touched_parts,
)
from calendarium.session import new_run_location
from calendarium.sources.tables import read_events

ENTRY = ("date", "locale_name", "description")
STATE = ("type", "locale", "transferred")
SCHEMA = (
    "date date, locale_name string, description string, type string, locale string, transferred boolean, "
    "valid_from timestamp, _load_id bigint, _batch bigint, _part int"
)


def take_in_load(spark: SparkSession, lines: DataFrame, store: str, load_id: int) -> None:
    """Take in the lines of one load and log it; doing so again right after itself adds nothing."""
    batch = last_batch(logged_loads(spark, f"{store}/loads")) + 1
    store_changes(spark, lines, store, batch)
    log_loads(spark, f"{store}/loads", [load_id], batch)


def store_changes(spark: SparkSession, lines: DataFrame, store: str, batch: int) -> None:
    """Add the states that the lines of some loads give to entries, where they differ from the ones before.

    Loads count in the order in which they landed, and of each its last line of an entry.  Last known
    states are read from earlier batches, only from the parts of the store that hold the
    lines' entries.  Storing a batch again replaces it.
    """
    copies = cleaning.clean_copies(lines)
    given = copies.groupBy(*ENTRY, F.col("load_id").alias("_load_id")).agg(
        F.max_by(F.struct(*STATE), cleaning.order_struct()).alias("state"), F.max("landed_at").alias("valid_from")
    )
    parts = touched_parts(copies.select(key_part(ENTRY).alias("_part")))
    earlier = read_or_empty(spark, f"{store}/changes", SCHEMA).where(F.col("_part").isin(parts) & (F.col("_batch") < batch))
    known = earlier.select(*ENTRY, "_load_id", F.struct(*STATE).alias("state"), "valid_from", F.lit(False).alias("_new"))
    entry = Window.partitionBy(*ENTRY).orderBy("_new", "valid_from", "_load_id")
    states = given.withColumn("_new", F.lit(True)).unionByName(known).withColumn("before", F.lag("state").over(entry))
    changed = states.where(F.col("_new") & ~F.col("state").eqNullSafe(F.col("before")))
    rows = changed.select(*ENTRY, "state.*", "valid_from", "_load_id", key_part(ENTRY).alias("_part"))
    rows.write.mode("overwrite").partitionBy("_part").parquet(f"{store}/changes/_batch={batch}")


def versions(spark: SparkSession, store: str) -> DataFrame:
    """Every version of each entry with the moments from which and to which it held; `valid_to` is null for the newest.

    Of loads that landed at the same moment the last one counts.
    """
    changes = read_or_empty(spark, f"{store}/changes", SCHEMA).select(*ENTRY, F.struct(*STATE).alias("state"), "valid_from", "_load_id")
    entry = Window.partitionBy(*ENTRY).orderBy("valid_from", "_load_id")
    moment = F.struct("valid_from")
    last = changes.withColumn("after", F.lead(moment).over(entry)).where(~moment.eqNullSafe(F.col("after")))
    new = last.withColumn("before", F.lag("state").over(entry)).where(~F.col("state").eqNullSafe(F.col("before")))
    return new.select(*ENTRY, "state.*", "valid_from", F.lead("valid_from").over(entry).alias("valid_to"))


def keep_history(spark: SparkSession, events: DataFrame, store: str, on_step: StepHook = None) -> DataFrame:
    """Take in every load of ``events`` not yet taken in, as if one at a time as they landed; returns all versions.

    All waiting loads are taken in together.  They are logged once their rows are stored, so a run
    that stopped is completed by the next.
    """
    done = logged_loads(spark, f"{store}/loads")
    waiting = [i for i in load_order(loads_of(events)) if i not in done]
    if waiting:
        batch = last_batch(done) + 1
        store_changes(spark, lines_of(spark, events, waiting), store, batch)
        for load_id in waiting:
            if on_step is not None:
                on_step(f"stored:{load_id}")
        log_loads(spark, f"{store}/loads", waiting, batch)
    return versions(spark, store)


def entry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the loads of the events table into a new history, half-year by half-year as they landed, and return it."""
    store = new_run_location(spark, "entry_history")
    for landed in arrivals(read_events(spark, data_dir)):
        history = keep_history(spark, landed, store)
    return history
