"""Incrementally merge transactions into the final table without rebuilding full customer histories.

Rows are partitioned by the month of ``valid_to``. Open rows have their own partition, as do the rows
at the start of each history. A new transaction therefore only moves its customer's open row to the
current month. For a late-arriving transaction, the monthly partitions from its date onward are also
scanned, and only partitions in which an existing row changes are rewritten.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxtally.functions.periods import month_label
from fxtally.model.history import FACT_COLUMNS, HISTORY_COLUMNS, historize
from fxtally.operators.lookup import (
    SUMMARY_ROWS,
    join_null_safe,
    lookup_join,
    split_by_bloom_filter,
)
from fxtally.operators.sizing import fits_broadcast, estimate_task_count
from fxtally.operators.unions import union_all
from fxtally.schemas import FINAL_TABLE
from fxtally.sinks.table import PartitionSpec, Snapshot, Table
from fxtally.workspace import ParquetCheckpointer

# Earlier dates are placeholders. They are stored with the undated rows at the start of a history, so that
# a placeholder does not force a scan of every month. The exact threshold does not affect results.
_MIN_VALID_DATE = "DATE '2000-01-01'"
_BOUNDARY_PARTITIONS = ["first", "open"]
# Tie-breaker value: a sentinel row sorts after the start of the history and before all other tied rows.
_SENTINEL = 1

HISTORY_LAYOUT = PartitionSpec(
    "closed_in",
    f"""CASE WHEN {{row}}valid_to IS NULL THEN 'open'
    WHEN {{row}}valid_from IS NULL OR {{row}}valid_from < {_MIN_VALID_DATE} THEN 'first'
    ELSE date_format({{row}}valid_to, 'yyyy-MM') END""",
)


def merge_into_history(
    table: Table,
    enriched: DataFrame,
    checkpointer: ParquetCheckpointer,
    replaced: DataFrame | None = None,
    in_place: bool = False,
    **notes,
) -> None:
    """Merge ``enriched`` transactions into the final ``table`` and update the affected validity intervals.

    ``table`` must use ``HISTORY_LAYOUT``. Without ``replaced``, the transaction ids must be new. If given,
    ``replaced`` holds the id, customer and date of the existing transactions to replace or delete, and the
    merge is idempotent. Use ``in_place`` instead when every transaction already exists with the same
    customer and date.
    """
    new_rows = checkpointer.keep(enriched.select(*FACT_COLUMNS))
    if not table.exists():
        table.replace(historize(new_rows, scratch=checkpointer), **notes)
        return
    if in_place:
        _merge_in_place(table, new_rows, checkpointer, notes)
        return
    start_dates, earliest = checkpointer.keep_measured(
        _get_affected_start_dates(new_rows, replaced),
        month=month_label(F.min("_since")),
    )
    if earliest["month"] is None:
        return

    bucket_start_dates = (
        None
        if fits_broadcast(start_dates)
        else checkpointer.keep(_min_date_by_bucket(start_dates))
    )

    def read_existing_rows(partitions: list[str], affected: bool) -> DataFrame:
        """Read either the potentially affected rows of ``partitions`` or all the others.

        Affected rows are both ends of a changed customer's history, plus its rows from the earliest change onward.
        """
        rows = table.read(partitions).withColumns(
            {"_customer": _customer(), "_stored_in": table.partition_of()}
        )
        is_affected = F.isnotnull("_since") & (
            F.col("_stored_in").isin(_BOUNDARY_PARTITIONS)
            | (F.col("valid_to") >= F.col("_since"))
        )
        pruned_dfs = []
        if bucket_start_dates is not None:
            # Prune rows that precede the earliest change in their customer bucket to avoid shuffling them.
            bucket_joined = rows.join(
                F.broadcast(bucket_start_dates), _bucket() == F.col("_bucket"), "left"
            )
            rows, *pruned_dfs = (
                bucket_joined.filter(condition).drop("_bucket", "_since")
                for condition in (is_affected, ~is_affected)
            )
        customer_joined = lookup_join(rows, start_dates, ["_customer"])
        return (
            customer_joined.filter(is_affected)
            if affected
            else union_all([customer_joined.filter(~is_affected), *pruned_dfs])
        )

    partitions_to_scan = [
        label
        for label in table.snapshot().writes
        if label in _BOUNDARY_PARTITIONS or label >= earliest["month"]
    ]
    affected_rows, removal_metrics = checkpointer.keep_measured(
        _flag_replaced_rows(
            read_existing_rows(partitions_to_scan, affected=True), new_rows, replaced
        ),
        partitions=F.collect_set(F.when(F.col("_leaves"), F.col("_stored_in"))),
    )
    history = F.struct(*HISTORY_COLUMNS)
    retained_rows = affected_rows.filter("_leaves IS NULL").select(
        *FACT_COLUMNS, "_stored_in", history.alias("_was")
    )
    tie_breaker = F.when(F.col("_stored_in") == "first", _SENTINEL - 1).otherwise(
        _SENTINEL + 1
    )
    rows = union_all(
        [
            union_all([retained_rows, new_rows]).withColumn("_tie", tie_breaker),
            _build_sentinel_rows(affected_rows),
        ]
    )
    is_changed = ~history.eqNullSafe(F.col("_was"))
    historized, change_metrics = checkpointer.keep_measured(
        historize(rows, scratch=checkpointer, tie_breakers=["_tie"]).filter(
            F.col("_tie") != _SENTINEL
        ),
        partitions=F.collect_set(F.when(is_changed, F.col("_stored_in"))),
    )

    partitions_to_rewrite = sorted(
        {*removal_metrics["partitions"], *change_metrics["partitions"]}
    )
    unchanged_rows = union_all(
        [
            historized.filter(
                ~is_changed & F.col("_stored_in").isin(partitions_to_rewrite)
            ),
            read_existing_rows(partitions_to_rewrite, affected=False),
        ]
    )
    rows_to_write = historized.filter(is_changed).select(*FINAL_TABLE.names)
    table.commit(
        table.stage(
            rows_to_write,
            partitions_to_rewrite,
            kept=unchanged_rows.select(*FINAL_TABLE.names),
            **notes,
        )
    )


def with_row_state(table: Table, baseline: Snapshot) -> DataFrame:
    """Return the final table with each row marked ``inserted``, ``updated`` or ``unchanged`` since ``baseline``.

    Only rows written since then are compared, against baseline rows with the same id in changed partitions.
    """
    current = table.snapshot()
    unchanged_partitions = {
        label
        for label, writes in current.writes.items()
        if baseline.writes.get(label) == writes
    }
    unchanged_snapshot, delta_snapshot = current.split_since(baseline)
    after = table.read(snapshot=delta_snapshot).withColumn("_old", F.lit(False))
    candidates, _ = split_by_bloom_filter(
        table.read(baseline.writes.keys() - unchanged_partitions, baseline),
        after,
        ["transaction_id"],
    )
    before = candidates.withColumn("_old", F.lit(True))

    ordered_window = Window.partitionBy("transaction_id").orderBy(
        *FINAL_TABLE.names[1:]
    )
    peer_window = ordered_window.rangeBetween(Window.currentRow, Window.currentRow)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = (
        F.when(F.max("_old").over(peer_window), "unchanged")
        .when(F.max("_old").over(unbounded_window), "updated")
        .otherwise("inserted")
    )
    compared = (
        after.unionByName(before)
        .withColumn("row_state", state)
        .filter(~F.col("_old"))
        .drop("_old")
    )
    return compared.unionByName(
        table.read(snapshot=unchanged_snapshot).withColumn(
            "row_state", F.lit("unchanged")
        )
    )


def _merge_in_place(
    table: Table, new_rows: DataFrame, checkpointer: ParquetCheckpointer, notes: dict
) -> None:
    """Replace existing transactions without changing adjacent rows.

    A transaction's new rows, however many, together span the same validity interval as its old rows.
    """
    candidates, unmatched_rows = split_by_bloom_filter(
        table.read(), new_rows, ["transaction_id"], checkpointer
    )
    partitions_to_rewrite = candidates.agg(F.collect_set(table.partition_of())).first()[
        0
    ]
    if not partitions_to_rewrite:
        return

    transaction_date = F.col("transaction_date")
    is_new = F.col("_new").isNotNull()
    ordered_window = Window.partitionBy("transaction_id").orderBy(
        F.desc_nulls_last("_new"), "amount_in_eur"
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def has_existing_null(column: str) -> Column:
        return F.max(~is_new & F.isnull(column)).over(unbounded_window)

    rows = union_all([candidates, new_rows.withColumn("_new", F.lit(True))])
    ranked = rows.repartition(
        estimate_task_count(table.spark, rows.count()), "transaction_id"
    ).withColumns(
        {
            "_number": F.row_number().over(ordered_window),
            "_new_rows": F.count("_new").over(unbounded_window),
            "_from": F.when(~has_existing_null("valid_from"), transaction_date),
            "_to": F.when(
                transaction_date.isNull() | ~has_existing_null("valid_to"),
                F.max("valid_to").over(unbounded_window),
            ),
        }
    )
    historized = ranked.filter("_new OR _new_rows = 0").selectExpr(
        *FACT_COLUMNS,
        "if(_new, if(_number = 1, _from, transaction_date), valid_from) AS valid_from",
        "if(_new, if(_number = _new_rows, _to, transaction_date), valid_to) AS valid_to",
    )
    rows_to_write = historized.withColumn("last_transaction", F.isnull("valid_to"))
    unchanged_rows = unmatched_rows.filter(
        table.partition_of().isin(partitions_to_rewrite)
    )
    table.commit(
        table.stage(
            rows_to_write,
            partitions_to_rewrite,
            rebalance=False,
            kept=unchanged_rows,
            **notes,
        )
    )


def _customer() -> Column:
    # Wrap the join key in a struct so that null customer ids match each other.
    return F.struct("customer_id").alias("_customer")


def _bucket() -> Column:
    return F.pmod(F.xxhash64("_customer"), F.lit(SUMMARY_ROWS))


def _min_date_by_bucket(start_dates: DataFrame) -> DataFrame:
    return start_dates.groupBy(_bucket().alias("_bucket")).agg(
        F.min("_since").alias("_since")
    )


def _get_affected_start_dates(
    new_rows: DataFrame, replaced: DataFrame | None
) -> DataFrame:
    """Return the earliest date (``_since``) from which each changed customer's existing rows may be affected.

    Inserting a row with a null or placeholder date changes only the start of the history. Removing one
    may make any later row the first.
    """

    def select_change_dates(rows: DataFrame, fallback_date_sql: str) -> DataFrame:
        change_date = F.expr(
            f"if(transaction_date >= {_MIN_VALID_DATE}, transaction_date, {fallback_date_sql}) AS day"
        )
        return rows.select(_customer(), change_date)

    change_dates = select_change_dates(new_rows, "DATE '9999-12-31'")
    if replaced is not None:
        change_dates = change_dates.union(
            select_change_dates(replaced, _MIN_VALID_DATE)
        )
    return change_dates.groupBy("_customer").agg(F.min("day").alias("_since"))


def _flag_replaced_rows(
    affected_rows: DataFrame, new_rows: DataFrame, replaced: DataFrame | None
) -> DataFrame:
    if replaced is None:
        return affected_rows.withColumn("_leaves", F.lit(None).cast("boolean"))
    ids = (
        new_rows.select("transaction_id")
        .union(replaced.select("transaction_id"))
        .distinct()
    )
    return join_null_safe(
        affected_rows,
        ids.withColumn("_leaves", F.lit(True)),
        ["transaction_id"],
        "left",
    )


def _build_sentinel_rows(affected_rows: DataFrame) -> DataFrame:
    """Build a sentinel row for each partially read history, sorting at the start of the skipped range."""
    is_same_day = F.col("valid_to").eqNullSafe(F.col("transaction_date"))
    return affected_rows.filter(
        f"valid_to >= {_MIN_VALID_DATE} AND valid_to < _since"
    ).select(
        "customer_id",
        F.col("valid_to").alias("transaction_date"),
        *(
            F.when(is_same_day, F.col(name)).alias(name)
            for name in ("transaction_id", "amount_in_eur")
        ),
        F.lit(_SENTINEL).alias("_tie"),
    )
