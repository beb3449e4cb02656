"""Deterministic deduplication, independent of input order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.operators.sizing import fits_broadcast, estimate_task_count
from fxtally.operators.skew import is_hot_key, estimate_size_and_hot_keys
from fxtally.schemas import quoted


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    count_as: str | None = None,
    summed: Sequence[str] = (),
) -> DataFrame:
    """Keep the first row per key by ``order_by``, breaking ties on the other columns in schema order.

    All columns sort ascending with nulls first, and null keys are grouped like any other value.
    ``count_as`` names an optional column for the key's input row count. The ``summed`` columns are
    excluded from the ordering and summed over all rows of the key.

    Implemented as an aggregate, so partial aggregation runs before the shuffle: even a heavily
    skewed key shuffles only one row per input partition.
    """
    return _deduplicate("min", df, keys, order_by, count_as, summed)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the last row per key, using the same ordering as ``keep_first``."""
    return _deduplicate("max", df, keys, order_by, count_as, ())


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows of a materialized table, keeping partition sizes bounded.

    A plain ``distinct`` is limited to the session's shuffle partition count. This repartitions by
    ``key`` with a count that scales with the input. Only hot keys are deduplicated beforehand.
    """
    size, hot_keys = (
        (0, {}) if fits_broadcast(df) else estimate_size_and_hot_keys(df, [key])
    )
    if not size:
        return df.distinct()
    if hot_keys:
        is_hot = is_hot_key([key], hot_keys)
        df = df.filter(~is_hot).unionByName(df.filter(is_hot).distinct())
    return df.repartition(
        estimate_task_count(df.sparkSession, size), quoted(key)
    ).distinct()


def _deduplicate(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None,
    summed: Sequence[str],
) -> DataFrame:
    if not keys or isinstance(keys, str) or isinstance(order_by, str):
        raise ValueError(
            "keys and order_by are lists of column names, with at least one key"
        )
    non_sort_cols = [*keys, *summed]
    sort_cols = [
        quoted(name)
        for name in dict.fromkeys([*order_by, *df.columns])
        if name not in non_sort_cols
    ]
    aggregated = df.groupBy(*map(quoted, keys)).agg(
        F.expr(f"{agg_func}(struct({', '.join(sort_cols)})) AS _winner"),
        F.expr("count(*) AS _rows"),
        *(F.expr(f"sum({name}) AS {name}") for name in map(quoted, summed)),
    )
    return aggregated.selectExpr(
        *[
            quoted(name) if name in non_sort_cols else f"_winner.{quoted(name)}"
            for name in df.columns
        ],
        *([f"_rows AS {quoted(count_as)}"] if count_as else []),
    )
