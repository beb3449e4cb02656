"""Partition by id range to co-locate the rows of each id while keeping partition sizes bounded.

When most ids are unique, partial aggregation does not reduce the shuffle, yet each task still
buffers or spills all of its input. Repartitioning first avoids that step. Adjacent ids stay
together, so shuffle and table files compress well if the input was also clustered by id.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxtally.operators.sizing import fits_broadcast, estimate_task_count
from fxtally.operators.skew import get_hot_key_threshold, estimate_size_and_hot_keys

RANGE_COLUMN = "_range"
_RANGE_BITS = 10
# Isolating a skewed range costs an extra scan, so allow up to this multiple of the hot key threshold.
_SKEW_FACTOR = 5


@dataclass(frozen=True)
class IdRangePartitioner:
    """Partitions a table by ranges of its integer ``key``. ``crowded`` holds the hashes of skewed ranges."""

    key: str
    tasks: int
    crowded: list[int]

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that can be repartitioned directly and rows in skewed ranges."""
        is_skewed = (
            F.xxhash64(_range_id(self.key)).isin(self.crowded)
            if self.crowded
            else F.lit(False)
        )
        return df.filter(~is_skewed), df.filter(is_skewed)

    def deal(self, df: DataFrame) -> DataFrame:
        """Add and repartition by ``RANGE_COLUMN``. Aggregates and windows keyed on it need no further shuffle."""
        return df.withColumn(RANGE_COLUMN, _range_id(self.key)).repartition(
            self.tasks, RANGE_COLUMN
        )


def build_id_range_partitioner(df: DataFrame, key: str) -> IdRangePartitioner | None:
    """Build a partitioner from the size and skew of ``df``, or return None if it is too small to benefit."""
    if fits_broadcast(df):
        return None
    spark = df.sparkSession
    size, hot_keys = estimate_size_and_hot_keys(
        df.select(_range_id(key).alias(RANGE_COLUMN)), [RANGE_COLUMN]
    )
    skewed_ranges = [
        key_hash
        for key_hash, count in hot_keys.items()
        if count > _SKEW_FACTOR * get_hot_key_threshold(spark)
    ]
    return (
        IdRangePartitioner(key, estimate_task_count(spark, size), skewed_ranges)
        if size
        else None
    )


def _range_id(key: str) -> Column:
    return F.shiftright(key, _RANGE_BITS)
