"""Trip feature engineering: binning, categorical encoding, imputation and feature selection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.distributions import chi_square_p_value
from martkit.functions.numeric import finite_or_null, is_finite
from martkit.jobs import job
from martkit.operators.bags import stack
from martkit.operators.joins import skew_aware_lookup_join
from martkit.operators.ranking import (
    exact_quantile,
    rank_values,
    running_totals,
    with_row_index,
)
from martkit.reporting import create_local_df
from martkit.sources.fleets import YELLOW
from martkit.storage import output_folder, materialize, write_and_read

CATEGORY_COLUMNS = ("payment_type", "pulocationid", "store_and_fwd_flag")
TIPPING_FEATURES = ("vendorid", "payment_type", "passenger_count", "pulocationid")
# P-values below this threshold are floating-point noise and are ranked as ties.
_MIN_P_VALUE = 1e-12


def _bucket_index(column: str, splits: Iterable[float]) -> Column:
    return sum(
        ((F.col(column) >= split).cast("int") for split in set(splits)), F.lit(0)
    )


@job
def distance_bins(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.5,
    splits: Sequence[float] = (1, 3, 10),
    quantile_bins: int = 3,
) -> DataFrame:
    """Bin each distinct yellow trip distance by threshold, explicit splits and quantiles."""
    trips = YELLOW.read(spark, data_dir).filter(is_finite("trip_distance"))
    distances = rank_values(trips, "trip_distance")
    probabilities = (Fraction(i, quantile_bins) for i in range(1, quantile_bins))
    quantiles = F.array(*[exact_quantile("trip_distance", p) for p in probabilities])
    return distances.select(
        "trip_distance",
        F.col("copies").alias("trips"),
        (F.col("trip_distance") > threshold).cast("int").alias("above_threshold"),
        _bucket_index("trip_distance", splits).alias("given_bin"),
        _bucket_index("trip_distance", distances.agg(quantiles).first()[0]).alias(
            "quantile_bin"
        ),
    )


def _unpivot_categories(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    string_df = df.select(
        *id_cols, *[F.col(column).cast("string") for column in columns]
    )
    return string_df.unpivot(list(id_cols), list(columns), "column_name", "category")


class CategoryIndex:
    """A mapping of each column's categories to zero-based indices, by descending frequency.

    ``table`` holds ``column_name``, ``category``, ``count``, ``category_index`` and the
    ``width`` of the one-hot vector, which drops the last category.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str]) -> None:
        self.columns = columns
        counts = (
            _unpivot_categories(rows, columns)
            .dropna()
            .groupBy("column_name", "category")
            .count()
        )
        ordered = with_row_index(
            counts, ["column_name", F.desc("count"), "category"], "position"
        )
        index_ranges = ordered.groupBy("column_name").agg(
            F.min("position").alias("first"),
            (F.count("*") - 1).cast("int").alias("width"),
        )
        indexed = ordered.join(index_ranges, "column_name").selectExpr(
            "column_name",
            "category",
            "count",
            "int(position - first) AS category_index",
            "width",
        )
        self.table = materialize(indexed).frame

    def _of(self, column: str) -> DataFrame:
        return self.table.filter(F.col("column_name") == column).drop("column_name")

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add ``<column>_index`` and ``<column>_one_hot`` for each column, preserving nulls.

        The one-hot vector is sparse: a struct of its size and non-zero indices.
        """
        index = F.col("category_index")
        active_indices = F.when(index < F.col("width"), F.array(index)).otherwise(
            F.array()
        )
        sparse_vector = F.struct(
            F.col("width").alias("size"), active_indices.alias("ones")
        )
        one_hot = F.when(index.isNotNull(), sparse_vector)
        for column in self.columns:
            keyed = rows.withColumn("_category", F.col(column).cast("string"))
            lookup = self._of(column).withColumnsRenamed(
                {"category": "_category", "count": "_rows"}
            )
            rows = skew_aware_lookup_join(
                keyed, lookup, ["_category"], "_rows", "left"
            ).select(
                *rows.columns,
                index.alias(f"{column}_index"),
                one_hot.alias(f"{column}_one_hot"),
            )
        return rows

    def decode(self, rows: DataFrame, column: str) -> DataFrame:
        """Add ``<column>_decoded``, the category string for ``<column>_index``."""
        join_condition = F.col(f"{column}_index") == F.col("category_index")
        return rows.join(self._of(column).drop("count"), join_condition, "left").select(
            *rows.columns, F.col("category").alias(f"{column}_decoded")
        )

    def check_reversible(self, encoded: DataFrame) -> None:
        """Raise ``ValueError`` if any index does not decode to its original value."""

        def find_mismatches(column: str) -> DataFrame:
            decoded = self.decode(
                encoded.select(column, f"{column}_index").distinct(), column
            )
            return decoded.filter(f"NOT (string({column}) <=> {column}_decoded)")

        if mismatch_count := stack(map(find_mismatches, self.columns)).count():
            raise ValueError(
                f"{mismatch_count} indexes don't map back to their categories"
            )


@job
def category_encoding(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = CATEGORY_COLUMNS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write yellow trips with indexed, one-hot encoded categories and return the lookup table."""
    trips = YELLOW.read(spark, data_dir)
    encoder = CategoryIndex(trips, columns)
    folder = output_folder(spark, output_dir, "encoded")
    encoder.check_reversible(write_and_read(encoder.encode(trips), folder))
    return encoder.table.selectExpr(
        "column_name",
        "category",
        "count AS trips",
        "category_index",
        "transform(array_repeat(0, width), (zero, i) -> int(i = category_index)) AS one_hot",
    )


@job
def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing yellow trip distances with the mean and passenger counts with the median."""
    trips = YELLOW.trips(spark, data_dir).select(
        "pickup_ts",
        finite_or_null("trip_distance").alias("miles"),
        finite_or_null("passenger_count").alias("people"),
    )
    # Sum distances alongside the passenger count histogram to get both statistics in one scan.
    histogram = trips.groupBy("people").agg(
        F.count("people").alias("copies"),
        F.sum("miles").alias("miles_sum"),
        F.count("miles").alias("miles_count"),
    )
    mean, median = (
        running_totals(histogram, "people", ["copies"])
        .agg(
            F.try_divide(F.sum("miles_sum"), F.sum("miles_count")),
            exact_quantile("people", Fraction(1, 2)),
        )
        .first()
    )
    return trips.select(
        "pickup_ts",
        F.coalesce("miles", F.lit(mean)).alias("trip_distance"),
        F.coalesce("people", F.lit(median)).alias("passenger_count"),
        F.isnull("miles").alias("distance_missing"),
        F.isnull("people").alias("passengers_missing"),
    )


def chi_square_tests(
    rows: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    """Run Pearson's chi-square test of each feature against the boolean ``label_col``.

    Null is treated as its own category.
    """
    # Adding 0.0 normalizes -0.0 to 0.0, so both fall in the same category.
    double_cols = {
        name: F.col(name) + 0.0 for name, dtype in rows.dtypes if dtype == "double"
    }
    contingency = (
        _unpivot_categories(rows.withColumns(double_cols), features, [label_col])
        .groupBy(F.col("column_name").alias("feature"), "category")
        .agg(F.count("*").alias("n"), F.count_if(label_col).alias("hits"))
    )
    base_rates = contingency.groupBy("feature").agg(
        F.expr("sum(hits) / sum(n) AS share")
    )
    # With a binary label, both cells of a category deviate equally from their expected counts.
    term = "try_divide(pow(hits - n * share, 2), n * share * (1 - share)) AS term"
    placeholders = create_local_df(
        rows.sparkSession, [(name,) for name in features], "feature string"
    )
    results = (
        stack(
            [
                contingency.join(base_rates, "feature").selectExpr("feature", term),
                placeholders,
            ]
        )
        .groupBy("feature")
        .agg(
            F.expr("coalesce(sum(term), 0D) AS statistic"),
            F.expr("int(greatest(count(term) - 1, 0)) AS degrees_of_freedom"),
        )
    )
    p_value = chi_square_p_value(F.col("statistic"), F.col("degrees_of_freedom"))
    return results.withColumn("p_value", p_value)


@job
def chi_square_selection(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = TIPPING_FEATURES,
    keep: int = 1,
) -> DataFrame:
    """Test categorical features for association with tipping and flag the top ``keep``."""
    trips = YELLOW.read(spark, data_dir).filter(is_finite("tip_amount"))
    labelled = trips.withColumn("tipped", F.col("tip_amount") > 0)
    results = chi_square_tests(labelled, features, "tipped")
    p_value = F.when(F.col("p_value") < _MIN_P_VALUE, 0.0).otherwise(F.col("p_value"))
    # An unpartitioned window is safe here: there is only one row per feature.
    rank_window = Window.orderBy(p_value, F.desc("statistic"), "feature")
    return results.withColumn("selected", F.row_number().over(rank_window) <= keep)
