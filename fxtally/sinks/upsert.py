"""Upserts by key that rewrite only the partitions containing updated or deleted rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxtally.operators.lookup import (
    join_null_safe,
    split_by_bloom_filter,
    semi_join_null_safe,
)
from fxtally.operators.sizing import fits_broadcast
from fxtally.operators.unions import union_all
from fxtally.sinks.table import Snapshot, Table
from fxtally.workspace import ParquetCheckpointer

# Takes a source row and its matching target row as structs; returns whether to update the target.
UpdateCondition = Callable[[Column, Column], Column]
# A batch's keys are pushed down to the Parquet scan as up to 2 ** _RANGE_BITS range predicates.
_RANGE_BITS = 6


def sorts_earlier(*columns: str) -> UpdateCondition:
    return lambda new, old: _to_struct(new, columns) < _to_struct(old, columns)


def sorts_later(*columns: str) -> UpdateCondition:
    return lambda new, old: _to_struct(new, columns) > _to_struct(old, columns)


def differs(*columns: str) -> UpdateCondition:
    return lambda new, old: _to_struct(new, columns) != _to_struct(old, columns)


@dataclass(frozen=True)
class Changes:
    """The ``rows`` to upsert, all affected ``partitions``, and those that need a rewrite (``losing``).

    The extra ``replaced`` column holds the target row being updated, or null for an insert.
    ``deleted`` holds the target rows to delete.
    """

    rows: DataFrame
    keys: Sequence[str]
    partitions: list[str]
    losing: list[str]
    deleted: DataFrame | None = None

    def replaced_rows(self) -> DataFrame:
        replaced_df = self.rows.filter("replaced IS NOT NULL").select("replaced.*")
        return (
            replaced_df
            if self.deleted is None
            else replaced_df.unionByName(self.deleted)
        )

    def also_deleting(
        self, table: Table, keys_df: DataFrame, checkpointer: ParquetCheckpointer
    ) -> "Changes":
        """Return a copy of these changes that also deletes the target rows matching ``keys_df``."""
        _, matched_df = materialize_and_find_matches(
            table, keys_df, self.keys, checkpointer
        )
        deleted_df, metrics = checkpointer.keep_measured(
            matched_df, left=F.collect_set(table.partition_of())
        )
        affected, to_rewrite = (
            sorted({*partitions, *metrics["left"]})
            for partitions in (self.partitions, self.losing)
        )
        return replace(self, partitions=affected, losing=to_rewrite, deleted=deleted_df)


def upsert(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    update_condition: UpdateCondition,
) -> None:
    """Insert source rows with new keys and update matched rows that satisfy ``update_condition``.

    Keys must be unique in ``source_df``. Key matching is null-safe.
    """
    if not table.exists():
        table.replace(source_df)
        return
    with ParquetCheckpointer(table.spark) as checkpointer:
        changes = find_changes(table, source_df, keys, update_condition, checkpointer)
        if changes.partitions:
            table.commit(stage_changes(table, changes))


def find_changes(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    update_condition: UpdateCondition,
    checkpointer: ParquetCheckpointer,
) -> Changes:
    """Find inserts and updates by comparing ``source_df`` with the target rows that have the same keys."""
    source_df, matched_df = materialize_and_find_matches(
        table, source_df, keys, checkpointer
    )
    target_df = matched_df.select(
        *keys, F.struct(*matched_df.columns).alias("replaced")
    )
    target_row = F.col("replaced")
    changes_df = join_null_safe(source_df, target_df, keys, "left").filter(
        target_row.isNull() | update_condition(F.struct(*source_df.columns), target_row)
    )
    checkpointed_df, metrics = checkpointer.keep_measured(
        changes_df,
        entered=F.collect_set(table.partition_of()),
        left=F.collect_set(
            F.when(target_row.isNotNull(), table.partition_of("replaced"))
        ),
    )
    return Changes(
        checkpointed_df,
        keys,
        sorted({*metrics["entered"], *metrics["left"]}),
        metrics["left"],
    )


def stage_changes(table: Table, changes: Changes, **notes) -> Snapshot:
    """Rewrite partitions with updated or deleted rows and append to the others. The caller must commit."""
    stale_keys_df = changes.replaced_rows().select(*changes.keys)
    target_df = table.read(changes.losing)
    unmatched_dfs = []
    if changes.losing and not fits_broadcast(stale_keys_df):
        target_df, *unmatched_dfs = split_by_bloom_filter(
            target_df, stale_keys_df, changes.keys
        )
    unchanged_df = union_all(
        [
            join_null_safe(target_df, stale_keys_df, changes.keys, "left_anti"),
            *unmatched_dfs,
        ]
    )
    return table.stage(
        changes.rows.drop("replaced"), changes.losing, kept=unchanged_df, **notes
    )


def materialize_and_find_matches(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    checkpointer: ParquetCheckpointer,
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``source_df`` and return it along with the target rows that match its keys.

    Range predicates on the first key are pushed down to the Parquet scan, so a single old ID adds
    only its own range to the data read. If the table is partitioned by a key column, file listing
    is also limited to the matching partitions.
    """
    first_key = F.col(keys[0])
    is_partitioned_by_key = table.layout and table.layout.column in keys
    source_df, metrics = checkpointer.keep_measured(
        source_df,
        lowest=F.min(first_key),
        highest=F.max(first_key),
        nulls=F.count_if(first_key.isNull()),
        partitions=F.collect_set(
            table.partition_of() if is_partitioned_by_key else F.lit("")
        ),
    )
    ranges = _compute_key_ranges(
        source_df, keys[0], metrics["lowest"], metrics["highest"]
    )
    in_range = reduce(
        or_, (first_key.between(F.lit(low), F.lit(high)) for low, high in ranges)
    )
    target_df = table.read(metrics["partitions"] if is_partitioned_by_key else None)
    candidates_df = target_df.filter(
        in_range | first_key.isNull() if metrics["nulls"] else in_range
    )
    return source_df, semi_join_null_safe(candidates_df, source_df, keys)


def _compute_key_ranges(df: DataFrame, key: str, min_key, max_key) -> list[list]:
    """Return a few ranges covering all values of an integer ``key``, or one min/max range for other types."""
    if not isinstance(min_key, int):
        return [[min_key, max_key]]
    bucket_expr = F.shiftright(
        key, max((max_key - min_key).bit_length() - _RANGE_BITS, 0)
    )
    ranges, previous_bucket = [], None
    for bucket, low, high in sorted(
        df.dropna(subset=key).groupBy(bucket_expr).agg(F.min(key), F.max(key)).collect()
    ):
        if previous_bucket == bucket - 1:
            ranges[-1][1] = high
        else:
            ranges.append([low, high])
        previous_bucket = bucket
    return ranges


def _to_struct(row: Column, columns: Sequence[str]) -> Column:
    return F.struct(*[row[name].alias(name) for name in columns])
