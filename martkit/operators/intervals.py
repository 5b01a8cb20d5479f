"""Event counts over a forward-looking time window, computed without a range join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.numeric import MICROS_PER_SECOND, floor_to_multiple

# Wider buckets replicate a smaller fraction of the events, but produce larger window partitions.
_HORIZONS_PER_BUCKET = 4


def count_following_events(
    probes: DataFrame, events: DataFrame, key: str, time_col: str, horizon_seconds: int
) -> DataFrame:
    """Count events with the same key in (time, time + horizon_seconds] for each distinct probe.

    Returns ``key``, ``time_col``, ``probes`` (the probe count at that timestamp), ``events`` and
    ``first_wait_seconds``. Rows with a null key or timestamp are dropped.

    Rows are pre-aggregated by key and timestamp, so a frequent timestamp becomes a single row.
    They are then grouped into buckets a few horizons wide, and events in each bucket's first
    horizon are replicated to the previous bucket. A probe's count is the number of later events
    minus those beyond its horizon. Both are running sums within one key and bucket, so the cost
    is linear regardless of a key's event density.
    """
    horizon = horizon_seconds * MICROS_PER_SECOND
    combined = probes.select(key, time_col, F.lit(True).alias("is_probe")).union(
        events.select(key, time_col, F.lit(False))
    )
    timestamp_counts = (
        combined.dropna()
        .groupBy(key, F.unix_micros(time_col).alias("at"))
        .agg(
            F.count_if("is_probe").alias("probes"),
            F.count_if(~F.col("is_probe")).alias("own"),
        )
    )
    ts = F.col("at")
    shift = F.col("shift")
    bucket_width = _HORIZONS_PER_BUCKET * horizon
    bucket = floor_to_multiple(ts - shift, bucket_width)
    needs_replica = (F.col("own") > 0) & (bucket < floor_to_multiple(ts, bucket_width))
    exploded = timestamp_counts.withColumn("shift", F.explode(F.lit([0, horizon])))
    # Repartition here to keep the bucket column and derived window inputs out of the shuffle.
    exploded = exploded.filter((shift == 0) | needs_replica).repartition(key, bucket)

    desc_window = Window.partitionBy(key, "bucket").orderBy(F.desc("at"))
    later_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    beyond_horizon_window = desc_window.rangeBetween(
        Window.unboundedPreceding, -horizon - 1
    )
    event_counts = exploded.withColumn("bucket", bucket).withColumns(
        {
            "events": F.coalesce(F.sum("own").over(later_window), F.lit(0))
            - F.coalesce(F.sum("own").over(beyond_horizon_window), F.lit(0)),
            "next_event": F.min(F.when(F.col("own") > 0, ts)).over(later_window),
        }
    )
    wait_seconds = F.when(
        F.col("events") > 0, (F.col("next_event") - ts) / MICROS_PER_SECOND
    )
    return event_counts.filter("probes > 0 AND shift = 0").select(
        key,
        F.timestamp_micros(ts).alias(time_col),
        "probes",
        "events",
        wait_seconds.alias("first_wait_seconds"),
    )
