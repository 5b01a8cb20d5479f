"""Cross-tabulations of two columns whose categories are discovered at runtime."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.numeric import finite_or_null
from martkit.jobs import job
from martkit.operators.joins import null_safe_join
from martkit.operators.ranking import repeat_rows, with_row_index
from martkit.sources.fleets import YELLOW
from martkit.storage import SharedPath, output_folder, materialize

PANEL_COLUMNS = 1000


class Crosstab:
    """Row counts and sums of finite ``summed`` values, grouped by ``row`` and ``pivot``.

    Every distinct value, including null, is a category. Categories are kept in DataFrames, so
    there is no limit on cardinality.
    """

    def __init__(self, rows: DataFrame, row: str, pivot: str, summed: str) -> None:
        by_cell = rows.groupBy(
            F.col(row).alias("row_value"), F.col(pivot).alias("column_value")
        )
        amount = F.sum(finite_or_null(F.col(summed).cast("double"))).alias("amount")
        self._cells = materialize(
            by_cell.agg(F.count("*").alias("count"), amount)
        ).frame
        pivot_values = self._cells.select("column_value").distinct()
        self._columns = materialize(
            with_row_index(pivot_values, ["column_value"], "number")
        )

    def long_form(self) -> DataFrame:
        """Return ``row_value``, ``column_value``, ``count`` and ``amount`` for every cell.

        Empty cells are included.
        """
        row_values = self._cells.select("row_value").distinct()
        repeated = repeat_rows(
            row_values.withColumn("n", F.lit(max(self._columns.rows, 1))), "n"
        )
        grid = repeated.withColumnRenamed("copy", "number").join(
            self._columns.frame, "number"
        )
        keys = ["row_value", "column_value"]
        return null_safe_join(grid.select(keys), self._cells, keys, "left").fillna(
            0, "count"
        )

    def write_wide(
        self, output_dir: SharedPath, panel_columns: int = PANEL_COLUMNS
    ) -> None:
        """Write in wide format: one row per row value and one column named for each pivot value.

        Pivot columns are split in ascending order across ``count/panel-0``, ``count/panel-1``,
        etc., with at most ``panel_columns`` per table. Sums use the same layout under ``amount/``.
        """
        row_values = self._cells.select("row_value").distinct()
        for panel in range(math.ceil(self._columns.rows / panel_columns)):
            pivot_values = self._columns.frame.filter(
                F.expr(f"number div {panel_columns}") == panel
            )
            names = _unique_column_names(
                dict(
                    pivot_values.selectExpr("number", "string(column_value)").collect()
                )
            )
            cells = null_safe_join(self._cells, pivot_values, ["column_value"]).groupBy(
                "row_value"
            )
            entry = F.struct("number", F.struct("count", "amount"))
            cell_maps = cells.agg(
                F.map_from_entries(F.collect_list(entry)).alias("cells")
            )
            panel_rows = materialize(
                null_safe_join(row_values, cell_maps, ["row_value"], "left")
            )
            for measure, default in (("count", "0L"), ("amount", "NULL")):
                cell_exprs = (
                    f"coalesce(cells[{index}L].{measure}, {default})" for index in names
                )
                wide_df = panel_rows.frame.selectExpr("row_value", *cell_exprs)
                panel_path = output_dir / f"{measure}/panel-{panel}"
                wide_df.toDF("row_value", *names.values()).write.parquet(panel_path.uri)
            panel_rows.release()


def _unique_column_names(values: dict[int, str | None]) -> dict[int, str]:
    """Append the column index to names that collide under Spark's case-insensitive resolution."""
    names = {
        index: "null" if value is None else value
        for index, value in sorted(values.items())
    }
    counts = Counter(name.lower() for name in [*names.values(), "row_value", ""])
    return {
        i: f"{name} ({i})" if counts[name.lower()] > 1 else name
        for i, name in names.items()
    }


@job
def trip_crosstab(
    spark: SparkSession,
    data_dir: str,
    row: str = "pulocationid",
    pivot: str = "dolocationid",
    summed: str = "total_amount",
    output_dir: str | None = None,
) -> DataFrame:
    """Return yellow trip counts and revenue by origin and destination; also write wide tables."""
    crosstab = Crosstab(YELLOW.read(spark, data_dir), row, pivot, summed)
    crosstab.write_wide(output_folder(spark, output_dir, "crosstab"))
    return crosstab.long_form().withColumnRenamed("count", "trips")
