"""Datasets, labels and holdout splits for supervised models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.numeric import seconds_between
from martkit.sources.fleets import YELLOW

MAX_CLASSES = 1000


def last_digit_at_least(id_col: str, digit: int) -> Column:
    """Return a deterministic split flag: true if the id's last digit is at least ``digit``."""
    return F.abs(F.col(id_col) % 10) >= digit


def as_label(index: Column, num_classes: int, name: str = "label") -> Column:
    """Build a label column with class count metadata, saving each estimator a scan to infer it."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    return index.cast("double").alias(name, metadata=metadata)


def class_sizes(train_df: DataFrame, label_col: str) -> dict:
    """Count rows per label, sorted by label. Classes are capped, since each adds to model size."""
    sizes = train_df.groupBy(label_col).count().take(MAX_CLASSES + 1)
    if not 0 < len(sizes) <= MAX_CLASSES:
        raise ValueError(
            f"{label_col} must have from 1 to {MAX_CLASSES} classes to learn from"
        )
    return dict(sorted(sizes))


def priced_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yellow taxi trips with a plausible distance and fare."""
    return YELLOW.trips(spark, data_dir).filter(
        "trip_distance > 0 AND trip_distance <= 100 AND fare_amount > 0 AND fare_amount <= 200"
    )


def trips_with_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `priced_trips` with a plausible duration, added as a ``minutes`` column."""
    minutes = seconds_between("pickup_ts", "dropoff_ts") / 60
    trips = priced_trips(spark, data_dir).withColumn("minutes", minutes)
    return trips.filter("minutes > 0 AND minutes <= 180")
