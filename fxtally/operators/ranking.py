"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxtally.workspace import materialize


def with_rank(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a 1-based global row number ordered by ``order_by``, which should have no ties.

    Rows are range-partitioned, numbered within each partition and offset by the preceding partitions'
    row counts. Sampling the range bounds reads ``df`` a second time, so it should be materialized.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    preceding_count = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = (
        partitioned.groupBy("_range")
        .count()
        .select("_range", preceding_count.alias("_earlier"))
    )
    local_rank = F.row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    return partitioned.join(offsets, "_range").select(
        *df.columns, (F.col("_earlier") + local_rank).alias(output_col)
    )
