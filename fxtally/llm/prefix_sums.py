"""Prefix sums (running totals) over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def exclusive_prefix_sum(
    value_col: str, group_cols: Sequence[str], order_by: Sequence[str | Column]
) -> Column:
    """Sum ``value_col`` over the preceding rows in each group. Each group must fit in a single task."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def with_exclusive_prefix_sum(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Like ``exclusive_prefix_sum``, for groups split into ranges of ``order_by`` by a ``block`` column.

    Each block is summed independently, so the group-wide window processes only one total per block.
    """
    block_keys = [*group_cols, "block"]
    block_totals = df.groupBy(*block_keys).agg(F.sum(value_col).alias("_total"))
    offsets = block_totals.select(
        *block_keys,
        exclusive_prefix_sum("_total", group_cols, ["block"]).alias("_base")
    )
    local_sums = df.withColumn(
        output_col, exclusive_prefix_sum(value_col, block_keys, order_by)
    )
    return (
        local_sums.join(offsets, block_keys)
        .withColumn(output_col, F.col(output_col) + F.col("_base"))
        .drop("_base", "block")
    )
