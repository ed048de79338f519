"""Consecutive row numbers in a global sort order, without a single-partition window.

A bare ``Window.orderBy`` sends every row to one task. Instead the rows are
range-partitioned on the sort key and sorted within each partition; each row
gets its position inside its partition, and a per-partition offset (one row per
partition, so its size is bounded by the partition count) is added to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelweave.session import checkpoint


def number_rows(
    df: DataFrame,
    order_by: list[str | Column],
    name: str = "row_no",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: zero-based row number in ascending ``order_by`` order.

    Rows equal in every key get consecutive numbers in an unspecified order; a
    row id is added as the last sort key so that a heavily repeated key is spread
    over several range partitions instead of filling one. The range-partitioned
    rows are checkpointed because range boundaries are sampled, so the numbering
    must be computed from one materialised copy.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    keys = [*order_by, "_tie"]
    ranged = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
    )
    return count_off(ranged, name).select(*cols, name)


def count_off(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: consecutive numbers from zero, in the order that the rows are in."""
    cols = df.columns
    ranged = checkpoint(
        df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    )
    per_part = ranged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0")
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid", "_m0", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    return ranged.join(F.broadcast(offsets), "_pid").select(
        *cols, (F.col("_off") + F.col("_mid") - F.col("_m0")).cast("bigint").alias(name)
    )
