"""Streaming Welch's t-test comparing two vendors' mean tips over all files seen so far."""

from __future__ import annotations

import math
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.distributions import student_t_p_value
from martkit.functions.numeric import is_finite
from martkit.reporting import create_empty_df, create_local_df
from martkit.storage import SharedPath
from martkit.streaming.sinks import BatchLog

_SAMPLES_SCHEMA = """file_date date, n_a bigint, n_b bigint, mean_a double, mean_b double,
    variance_a double, variance_b double"""


class Moments(NamedTuple):
    """Mergeable summary statistics for a sample (Chan, Golub and LeVeque, 1983)."""

    n: int = 0
    mean: float = 0.0
    squares: float = 0.0
    least: float = math.inf
    greatest: float = -math.inf

    def merge(self, other: Moments) -> Moments:
        n = self.n + other.n
        delta = other.mean - self.mean
        return Moments(
            n,
            self.mean + delta * other.n / n,
            self.squares + other.squares + delta * delta * self.n * other.n / n,
            min(self.least, other.least),
            max(self.greatest, other.greatest),
        )

    def describe(self) -> tuple[int, float | None, float | None]:
        """Return the count, mean and sample variance, which is exactly zero for constant values."""
        m2 = self.squares if self.least < self.greatest else 0.0
        return (
            self.n,
            self.mean if self.n else None,
            m2 / (self.n - 1) if self.n > 1 else None,
        )


def welch_tests(samples: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Run Welch's t-test per row, from ``n``, ``mean`` and ``variance`` suffixed with _a and _b."""
    se_sq_a, se_sq_b = (
        F.try_divide(f"variance_{suffix}", f"n_{suffix}") for suffix in "ab"
    )
    dof_denominator = se_sq_a**2 / (F.col("n_a") - 1) + se_sq_b**2 / (F.col("n_b") - 1)
    is_testable = se_sq_a + se_sq_b > 0
    t_statistic = (F.col("mean_a") - F.col("mean_b")) / F.sqrt(se_sq_a + se_sq_b)
    p_value = student_t_p_value(F.col("t_statistic"), F.col("degrees_of_freedom"))
    return (
        samples.withColumn("t_statistic", F.when(is_testable, t_statistic))
        .withColumn(
            "degrees_of_freedom",
            F.when(is_testable, (se_sq_a + se_sq_b) ** 2 / dof_denominator),
        )
        .withColumn("p_value", F.when(is_testable, p_value))
        .withColumn("significant", F.col("p_value") < alpha)
        .drop("variance_a", "variance_b")
    )


class TipComparison:
    """A sink that appends one t-test per monthly file. Files must arrive whole and in date order."""

    def __init__(self, folder: SharedPath, vendors: tuple[int, int]) -> None:
        self.log = BatchLog(
            folder, welch_tests(create_empty_df(folder.spark, _SAMPLES_SCHEMA)).schema
        )
        self._vendors = vendors

    def add(self, trips: DataFrame, batch_id: int) -> None:
        if self.log.has(batch_id):
            return
        tip = F.col("tip_amount")
        summaries = (
            trips.filter(is_finite(tip) & F.col("vendorid").isin(*self._vendors))
            .groupBy("file_date", "vendorid")
            .agg(
                F.count(tip),
                F.avg(tip),
                F.var_pop(tip) * F.count(tip),
                F.min(tip),
                F.max(tip),
            )
        )
        running_moments = [
            Moments(*saved) for saved in self.log.state.get("moments", [(), ()])
        ]
        samples = []
        # Collects only two summary rows per monthly file.
        for file_date, file_rows in groupby(
            sorted(summaries.collect()), key=lambda row: row[0]
        ):
            for _, vendor, *moments in file_rows:
                index = self._vendors.index(vendor)
                running_moments[index] = running_moments[index].merge(Moments(*moments))
            sizes, means, variances = zip(
                *(moments.describe() for moments in running_moments)
            )
            samples.append((file_date, *sizes, *means, *variances))
        results = welch_tests(
            create_local_df(trips.sparkSession, samples, _SAMPLES_SCHEMA)
        )
        self.log.append(results, batch_id, moments=running_moments)
