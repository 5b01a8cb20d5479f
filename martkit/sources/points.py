"""Load labelled points for model training, and read and write them in LIBSVM format."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.vectors import is_valid_vector
from martkit.jobs import job
from martkit.operators.bags import bag_checksum
from martkit.sources.tables import read_table
from martkit.storage import SharedPath, output_folder

DIMENSIONS = 10


def read_valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled points whose ``features`` consist of exactly ten finite values."""
    return read_table(spark, data_dir, "labeled_points").filter(
        is_valid_vector("features", DIMENSIONS)
    )


def write_libsvm(examples: DataFrame, folder: SharedPath) -> None:
    """Write rows with a non-null ``label`` and a ``features`` array to a new LIBSVM directory."""
    vector = array_to_vector("features").alias("features")
    examples.select(F.col("label").cast("double"), vector).write.format("libsvm").save(
        folder.uri
    )


def read_libsvm(folder: SharedPath, num_features: int) -> DataFrame:
    """Read LIBSVM files into ``label`` and ``features`` columns.

    Specifying ``num_features`` avoids an extra pass over the data to infer it.
    """
    examples = folder.spark.read.format("libsvm").load(
        folder.uri, numFeatures=num_features
    )
    return examples.select("label", vector_to_array("features").alias("features"))


@job
def points_libsvm_export(
    spark: SparkSession,
    data_dir: str,
    label: str = "class_label",
    output_dir: str | None = None,
) -> DataFrame:
    """Export labelled points as LIBSVM for other ML tools, and verify the round trip per class."""
    points = read_valid_points(spark, data_dir).filter(F.isnotnull(label))
    examples = points.select(F.col(label).alias("label"), "features")
    folder = output_folder(spark, output_dir, "libsvm")
    write_libsvm(examples, folder)

    def summarise_by_label(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.col("label").cast("int").alias("label")).agg(
            F.count("*").alias(name),
            bag_checksum(["features"]).alias(f"{name}_checksum"),
        )

    export_stats = summarise_by_label(read_libsvm(folder, DIMENSIONS), "read_back")
    comparison = summarise_by_label(examples, "written").join(
        export_stats, "label", "full"
    )
    return comparison.selectExpr(
        "label",
        "written",
        "read_back",
        "written_checksum <=> read_back_checksum AS unchanged",
    )
