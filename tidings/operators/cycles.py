"""Figures for each six-hourly collection cycle, kept up to date from new rows alone.

Every batch of rows is reduced to a few sums for each cycle it touches.  These
are stored, and the figures of all cycles follow from them, whichever batches a
cycle's rows came in.  Stored sums grow with time, not with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions import dates
from tidings.operators import quality
from tidings.schema import PARTITION_COLUMNS

#: A cycle's length, and how many cycles an article counts as recent after its event.
SECONDS = 6 * 60 * 60
RECENT = int(quality.LOOKBACK.total_seconds()) // SECONDS

_SUMS = ["total_records", "missing_fields_records", "short_titles_records", "invalid_dates_records", "n_fake", "n_not_fake", "n_unlabelled"]


def _cycle(instant: Column) -> Column:
    """The number of the cycle in which ``instant`` lies, counted from 1970."""
    return F.floor(F.unix_seconds(instant) / SECONDS)


def _start(cycle: str) -> Column:
    return F.timestamp_seconds(F.col(cycle) * SECONDS)


def partition_writes(rows: DataFrame) -> DataFrame:
    """Rows for each cycle of ``broker_ts`` and lake partition."""
    parts = dates.partition_values("event_date", "UTC")
    return rows.groupBy(_cycle(F.col("broker_ts")).alias("cycle"), *parts).agg(F.count("*").alias("n"))


def late_writes(writes: DataFrame) -> DataFrame:
    """What each cycle writes to lake partitions that an earlier one wrote, from stored ``partition_writes``."""
    writes = writes.groupBy("cycle", *PARTITION_COLUMNS).agg(F.sum("n").alias("n"))
    first = F.min("cycle").over(Window.partitionBy(*PARTITION_COLUMNS))
    late = F.col("cycle") > F.col("first")
    return (
        writes.withColumn("first", first)
        .groupBy("cycle")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("*").alias("n_partitions"),
            F.count_if(late).alias("n_rewritten"),
            F.sum(F.when(late, F.col("n")).otherwise(0)).alias("n_late_rows"),
        )
        .select(_start("cycle").alias("batch_start"), "n_rows", "n_partitions", "n_rewritten", "n_late_rows")
    )


def partial_metrics(rows: DataFrame) -> DataFrame:
    """The audit's sums for each cycle of ``broker_ts`` and cycle in which the event took place."""
    happened = _cycle(dates.event_instant("event_date")).alias("happened")
    sums = [c for c, name in zip(quality.metric_columns(), quality.METRIC_NAMES + ["", "", ""]) if name != "records_last_24h"]
    return rows.groupBy(_cycle(F.col("broker_ts")).alias("cycle"), happened).agg(*sums)


def audits(partials: DataFrame) -> DataFrame:
    """The audit of all rows stored by the end of each cycle, from stored ``partial_metrics``."""
    # An article enters the recent ones with its cycle and leaves them some cycles after its event.
    leaves = F.col("happened") + RECENT
    moves = F.array(
        F.struct("cycle", F.when(leaves > F.col("cycle"), F.col("total_records")).otherwise(0).alias("n")),
        F.struct(leaves.alias("cycle"), F.when(leaves > F.col("cycle"), -F.col("total_records")).otherwise(0).alias("n")),
    )
    recent = partials.where("happened is not null").select(F.inline(moves))
    recent = recent.groupBy("cycle").agg(F.sum("n").alias("records_last_24h"))
    per_cycle = partials.groupBy("cycle").agg(*[F.sum(c).alias(c) for c in _SUMS])
    joined = per_cycle.withColumn("n_new", F.col("total_records")).join(recent, "cycle", "full")
    so_far = Window.orderBy("cycle").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = joined.withColumns({c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in [*_SUMS, "records_last_24h"]})
    m = totals.where("n_new is not null").withColumn("raised", F.transform(quality.anomalies(totals), lambda a: a["rule"]))
    return m.select(
        _start("cycle").alias("cycle_start"),
        "n_new",
        F.when(F.size("raised") > 0, F.lit("WARNING")).otherwise(F.lit("SUCCESS")).alias("status"),
        *quality.METRIC_NAMES,
        quality.label_histogram(F.col("n_fake"), F.col("n_not_fake"), F.col("n_unlabelled")).alias("is_fake_distribution"),
        F.col("raised").alias("anomalies"),
    )
