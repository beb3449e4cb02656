"""Data skew detection: find hot keys, which have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.schemas import quoted

HOT_KEY_ROWS_SETTING = "spark.fxtally.heavyKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 10_000
# Expected sample size for a key at the threshold, enough to estimate its row count within a few percent.
_SAMPLES_PER_HOT_KEY = 1000

# Row counts by key hash (see ``fingerprint``).
HotKeys = dict[int, int]


def fingerprint(keys: Sequence[str]) -> Column:
    """Return a non-null 64-bit hash of the key columns. Collisions are possible."""
    return F.xxhash64(*keys)


def is_hot_key(keys: Sequence[str], hot_keys: HotKeys) -> Column:
    """Return a predicate matching rows whose key is in ``hot_keys``, which must not be empty."""
    return F.expr(
        f"xxhash64({', '.join(map(quoted, keys))}) IN ({', '.join(map(str, hot_keys))})"
    )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> HotKeys:
    """Estimate the row count (or sum the ``weight`` column) per key and return the hot keys.

    At most the 10,000 largest are returned, so any other key is within the threshold or accounts for
    less than 1/10,000 of the table. The result is only used to choose between equivalent query plans.
    It can therefore be computed from any table with a similar key distribution, such as the input
    before cleaning, and from a random sample, which keeps the shuffle negligible.
    """
    df, size_expr = (df, F.sum(weight)) if weight else _sample_keys(df, keys)
    return _collect_hot_keys(
        df.groupBy(fingerprint(keys).alias("fingerprint")).agg(size_expr.alias("size"))
    )


def estimate_size_and_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[int, HotKeys]:
    """Estimate the total row count and the hot keys (see ``find_hot_keys``) in a single pass.

    The row count is reported as 0 if it does not exceed the hot key threshold.
    """
    sample_df, size_expr = _sample_keys(df, keys)
    fingerprints_df = sample_df.select(fingerprint(keys).alias("fingerprint"))
    sizes = _collect_hot_keys(
        fingerprints_df.rollup("fingerprint").agg(size_expr.alias("size"))
    )
    return sizes.pop(None, 0), sizes


def _sample_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Column]:
    scale_factor = max(
        get_hot_key_threshold(df.sparkSession) // _SAMPLES_PER_HOT_KEY, 1
    )
    return (
        df.select(*keys).sample(1 / scale_factor, seed=0),
        F.count("*") * scale_factor,
    )


def _collect_hot_keys(sizes_df: DataFrame) -> HotKeys:
    hot_keys_df = sizes_df.filter(
        F.col("size") > get_hot_key_threshold(sizes_df.sparkSession)
    )
    top_keys_df = hot_keys_df.orderBy(F.desc("size")).limit(MAX_HOT_KEYS)
    return {row["fingerprint"]: row["size"] for row in top_keys_df.collect()}
