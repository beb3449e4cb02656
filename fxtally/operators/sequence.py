"""Skew-aware row number, lag and lead per key.

A window sends all rows of a key to one task, and adaptive query execution cannot split it. This
module splits each hot key into blocks that follow the sort order and applies the window within
each block. A second window over the block summaries (size, first value and last value) gives each
block its row offset and the adjacent blocks' boundary values. Every other key is a single block,
so all rows share one shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxtally.functions.periods import epoch_seconds
from fxtally.operators.skew import (
    HotKeys,
    find_hot_keys,
    get_hot_key_threshold,
    is_hot_key,
)
from fxtally.workspace import ParquetCheckpointer

# The largest blocks span 2^22 values, about four million.
_BLOCK_BITS = 22
_TARGET_BLOCK_COUNT = 1024
_FIRST_BLOCK = -(2**63)
# These columns are never null, so the window and the subsequent join share one shuffle and sort.
_BLOCK_KEYS = ["_key", "_keyless", "_block"]


@dataclass(frozen=True)
class Ordering:
    """Window specification: partition by ``key`` and order by ``columns``, ascending with nulls first.

    ``block`` is the block id, a non-null bigint that is non-decreasing in that order.
    """

    key: str
    columns: Sequence[str]
    block: Column


def order_by_day_and_id(
    spark: SparkSession, key: str, columns: Sequence[str], heavy: HotKeys
) -> Ordering:
    """Build an ordering whose first two ``columns`` are a date and an id, with blocks sized for the hot keys.

    Blocks stay within the hot key threshold, unless the input is so large that this would create too many.
    """
    rows_per_block = max(
        get_hot_key_threshold(spark),
        max(heavy.values(), default=0) // _TARGET_BLOCK_COUNT,
        1,
    )
    bits = min(rows_per_block.bit_length() - 1, _BLOCK_BITS)
    return Ordering(key, columns, day_and_id_block(columns[0], columns[1], bits))


def day_and_id_block(date_col: str, id_col: str, bits: int = _BLOCK_BITS) -> Column:
    """Return the block id for rows ordered by a date with a four-digit year, then by a 64-bit id.

    The upper 22 bits encode the day and the lower 42 a range of ``2**bits`` ids, so even a single
    high-volume day is split. Ids beyond the fine-grained limit are still separated by a coarser term.
    """
    days_sql = f"bigint(coalesce(unix_date({date_col}), -1000000) - 1000000)"
    id_limit = 2 ** (39 + bits)
    fine_range_sql = (
        f"shiftright(greatest(least({id_col}, {id_limit}), {-id_limit}), {bits})"
    )
    return F.expr(
        f"shiftleft({days_sql}, 42) + coalesce({fine_range_sql} + shiftright({id_col}, 23), {-(2**41)})"
    )


def timestamp_block(timestamp_col: str) -> Column:
    """Return the epoch second as the block id, so each block spans a million distinct timestamps."""
    return F.coalesce(
        F.floor(epoch_seconds(F.col(timestamp_col))).cast("bigint"), F.lit(_FIRST_BLOCK)
    )


def with_lag_lead(
    rows: DataFrame,
    ordering: Ordering,
    value_col: str,
    counted: Column | None = None,
    attributes: DataFrame | None = None,
    heavy: HotKeys | None = None,
    scratch: ParquetCheckpointer | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``position``, ``previous`` and ``following`` within each key.

    ``position`` is the running row count including the current row, limited to rows matching
    ``counted`` if given. ``previous`` and ``following`` are the lag and lead of ``value_col``, null
    at the key's boundaries. ``attributes``, a table with one row per key, is left joined in the
    same shuffle; null keys never match.

    If there are hot keys, ``rows`` is read a second time for the block summaries, so it should be
    materialized. ``tasks`` overrides the session's shuffle partition count.
    """
    heavy = find_hot_keys(rows, [ordering.key]) if heavy is None else heavy
    increment = F.lit(1) if counted is None else F.when(counted, 1).otherwise(0)
    inputs = _WindowInputs(increment, value_col, value_col)
    windowed = _apply_skew_aware_window(
        rows,
        ordering,
        inputs,
        heavy,
        attributes,
        scratch or ParquetCheckpointer(rows.sparkSession),
        tasks,
    )
    attribute_cols = [] if attributes is None else attributes.drop(ordering.key).columns
    return windowed.select(
        *rows.columns, *attribute_cols, "position", "previous", "following"
    )


@dataclass(frozen=True)
class _WindowInputs:
    """Window inputs for a row or block: ``size`` for the position, ``first`` for lead and ``last`` for lag."""

    size: Column
    first: str
    last: str


def _apply_skew_aware_window(
    rows: DataFrame,
    ordering: Ordering,
    inputs: _WindowInputs,
    heavy: HotKeys,
    attributes: DataFrame | None,
    scratch: ParquetCheckpointer,
    tasks: int | None = None,
) -> DataFrame:
    key = ordering.key
    if not heavy:
        windowed = _apply_window(
            rows.repartition(tasks, key) if tasks else rows,
            [key],
            ordering.columns,
            inputs,
        )
        return (
            windowed if attributes is None else windowed.join(attributes, key, "left")
        )

    is_hot = is_hot_key([key], heavy)
    context = _compute_block_context(rows.filter(is_hot), ordering, inputs, scratch)
    if attributes is not None:
        non_hot_attributes = (
            attributes.filter(~is_hot).dropna(subset=key).withColumn("_block", F.lit(0))
        )
        context = context.join(attributes.filter(is_hot), key, "left")
        context = context.unionByName(non_hot_attributes, allowMissingColumns=True)

    blocks = _with_null_safe_key(
        rows.withColumn("_block", F.when(is_hot, ordering.block).otherwise(0)), key
    )
    if tasks:
        # The key can be rebuilt from the block keys, so drop it to avoid shuffling it twice.
        blocks = (
            blocks.drop(key)
            .repartition(tasks, *_BLOCK_KEYS)
            .withColumn(key, F.expr("if(_keyless, NULL, _key)"))
        )
    windowed = _apply_window(blocks, _BLOCK_KEYS, ordering.columns, inputs)
    return windowed.join(
        _with_null_safe_key(context, key).drop(key), _BLOCK_KEYS, "left"
    ).withColumns(
        {
            "position": F.expr("position + coalesce(_offset, 0)"),
            "previous": F.expr("if(_has_previous, previous, _before)"),
            "following": F.expr("if(_has_following, following, _after)"),
        }
    )


def _apply_window(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    inputs: _WindowInputs,
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumns(
        {
            "position": F.sum(inputs.size).over(running_window),
            "previous": F.lag(inputs.last).over(window),
            "following": F.lead(inputs.first).over(window),
            "_has_previous": F.lag(F.lit(True)).over(window),
            "_has_following": F.lead(F.lit(True)).over(window),
        }
    )


def _compute_block_context(
    rows: DataFrame,
    ordering: Ordering,
    inputs: _WindowInputs,
    scratch: ParquetCheckpointer,
) -> DataFrame:
    """Compute each block's row offset and the boundary values of the adjacent blocks."""
    key, (first, last) = ordering.key, _first_last_aggregates(ordering, inputs)
    summaries, metrics = scratch.keep_measured(
        rows.groupBy(key, ordering.block.alias("_number")).agg(
            F.sum(inputs.size).alias("_size"),
            first.alias("_first"),
            last.alias("_last"),
        ),
        blocks=F.count("*"),
    )
    # Sparse values can give a key too many blocks for one task; if so, split the summaries recursively.
    exceeds_threshold = metrics["blocks"] > get_hot_key_threshold(rows.sparkSession)
    block_counts = find_hot_keys(summaries, [key]) if exceeds_threshold else {}
    hot_keys = {
        key_hash: count for key_hash, count in block_counts.items() if count > 1
    }
    summary_ordering = Ordering(
        key, ["_number"], F.expr(f"_number DIV {2**_BLOCK_BITS}")
    )
    windowed = _apply_skew_aware_window(
        summaries,
        summary_ordering,
        _WindowInputs(F.col("_size"), "_first", "_last"),
        hot_keys,
        None,
        scratch,
    )
    return windowed.selectExpr(
        key,
        "_number AS _block",
        "position - _size AS _offset",
        "previous AS _before",
        "following AS _after",
    )


def _first_last_aggregates(
    ordering: Ordering, inputs: _WindowInputs
) -> tuple[Column, Column]:
    """Return aggregate expressions for the first and last value of a block."""
    leading_col = ordering.columns[0]
    if inputs.first == inputs.last == leading_col:
        # Plain min/max use hash aggregation, whereas ordering by a struct forces a sort aggregate.
        return F.when(F.every(F.isnotnull(leading_col)), F.min(leading_col)), F.max(
            leading_col
        )
    sort_key = F.struct(*ordering.columns)
    return F.min_by(inputs.first, sort_key), F.max_by(inputs.last, sort_key)


def _with_null_safe_key(rows: DataFrame, key: str) -> DataFrame:
    null_placeholder = F.lit(0).cast(rows.schema[key].dataType)
    return rows.withColumns(
        {"_key": F.coalesce(key, null_placeholder), "_keyless": F.isnull(key)}
    )
