"""Dense, ordered surrogate ids without a single-partition window.

The rows are range-partitioned and sorted by (group, order) and saved once,
so partition layout is fixed.  A small per-partition count table gives each
partition its starting offset within each group; a row's index is that
offset plus its position inside the partition.  The count table has one row
per (partition, group) present, so it stays small when groups are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tastebase.session import cut_lineage


def ordered_index(df: DataFrame, order_col: str, group_cols: tuple[str, ...] = (), name: str = "idx",
                  size_name: str | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row within its group, by ``order_col``.

    ``size_name`` adds the number of rows of the group as well.
    """
    laid_out = cut_lineage(df.sort(*group_cols, order_col)
                           .withColumn("_pid", F.spark_partition_id())
                           .withColumn("_mono", F.monotonically_increasing_id()))
    counts = (laid_out.groupBy(*group_cols, "_pid")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    sizes = []
    if size_name:
        offsets = offsets.withColumn(size_name, F.sum("_n").over(Window.partitionBy(*group_cols)))
        sizes = [size_name]
    joined = laid_out.join(offsets.select(*group_cols, "_pid", "_offset", "_first", *sizes), [*group_cols, "_pid"])
    return joined.withColumn(name, F.col("_offset") + (F.col("_mono") - F.col("_first")) + 1) \
        .drop("_pid", "_mono", "_offset", "_first")


def assign_ids(batch: DataFrame, order_col: str, start_after: int) -> DataFrame:
    """Give batch rows ids ``start_after + 1, start_after + 2, ...`` in ``order_col`` order."""
    return ordered_index(batch, order_col, name="_k").withColumn("id", F.col("_k") + F.lit(start_after)).drop("_k")


def max_id(df: DataFrame, col: str = "id") -> int:
    """Largest value of an id column (0 for an empty table): one scalar to the driver."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0
