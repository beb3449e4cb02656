"""Incremental merge and rollback of transaction deliveries, without a full warehouse reload."""

import logging
from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.functions.periods import DateLike, as_date
from fxtally.jobs import warehouse as tables
from fxtally.jobs.history_repair import merge_into_history
from fxtally.jobs.warehouse import Warehouse
from fxtally.model.cleaning import TRANSACTION_VALUE_COLUMNS, clean_transactions
from fxtally.model.enrichment import enrich, with_converted_amount
from fxtally.operators.lookup import (
    join_null_safe,
    prune_lookup_table,
    semi_join_null_safe,
)
from fxtally.reports.monthly import build_monthly_report
from fxtally.schemas import TRANSACTIONS
from fxtally.sinks.table import Snapshot
from fxtally.sinks.upsert import (
    Changes,
    differs,
    find_changes,
    sorts_earlier,
    stage_changes,
)
from fxtally.workspace import ParquetCheckpointer, run_concurrently

log = logging.getLogger(__name__)

_KEY = ["transaction_id"]


def merge_delivery(warehouse: Warehouse, delivery: DataFrame, run: int) -> None:
    """Upsert raw transactions, producing the same result as a full load of all deliveries.

    The audit columns ``inserted_run`` and ``changed_run`` record the runs that wrote each row; null
    means a full load. The final table and the monthly report are also updated if they exist.
    The lake table is committed last, so retrying a failed run detects the same changes. A failed
    run must be retried before the next delivery. Rerunning a completed run is a no-op.
    """
    lake = warehouse[tables.TRANSACTIONS]
    incoming = clean_transactions(delivery).withColumns(
        {"inserted_run": F.lit(run), "changed_run": F.lit(run)}
    )
    if not lake.exists():
        lake.replace(incoming)
        return

    with ParquetCheckpointer(warehouse.spark) as scratch:
        changes = find_changes(
            lake, incoming, _KEY, sorts_earlier(*TRANSACTION_VALUE_COLUMNS), scratch
        )
        log.info("delivery run %d changes the months %s", run, changes.partitions)
        if changes.partitions:
            _apply(warehouse, _preserve_inserted_run(changes), scratch)


def roll_back_deliveries(
    warehouse: Warehouse, archive: DataFrame, load_dates: Iterable[DateLike]
) -> None:
    """Roll back the deliveries for ``load_dates``, producing the same result as a full load without them.

    ``archive`` holds all raw rows loaded so far, with their ``load_date``, and is used to restore the
    overwritten row versions. Rolled-back dates are recorded in the lake table's metadata, so a later
    rollback does not restore their rows. Like ``merge_delivery``, this is safe to retry at any point.
    """
    lake = warehouse[tables.TRANSACTIONS]
    prior_dates = lake.snapshot().notes.get("withdrawn_days", [])
    new_dates = sorted(
        {as_date(day).isoformat() for day in load_dates} - set(prior_dates)
    )
    if not new_dates:
        return

    with ParquetCheckpointer(warehouse.spark) as scratch:
        rollback_rows = archive.filter(
            F.col("load_date").isin(list(map(as_date, new_dates)))
        )
        affected_ids = scratch.keep(rollback_rows.select(*_KEY).distinct())
        remaining_rows = archive.filter(
            ~F.col("load_date").isin(list(map(as_date, prior_dates + new_dates)))
        )
        restored_rows = scratch.keep(
            clean_transactions(semi_join_null_safe(remaining_rows, affected_ids, _KEY))
        )
        changes = find_changes(
            lake, restored_rows, _KEY, differs(*TRANSACTION_VALUE_COLUMNS), scratch
        )
        changes = changes.also_deleting(
            lake,
            join_null_safe(affected_ids, restored_rows, _KEY, "left_anti"),
            scratch,
        )
        log.info(
            "withdrawing the deliveries of %s changes the months %s",
            new_dates,
            changes.partitions,
        )
        _apply(
            warehouse, changes, scratch, withdrawn_days=sorted(prior_dates + new_dates)
        )


def _apply(
    warehouse: Warehouse, changes: Changes, scratch: ParquetCheckpointer, **notes
) -> None:
    staged, _ = run_concurrently(
        warehouse.spark,
        partial(_stage_lake_and_restate_report, warehouse, changes, notes),
        partial(_update_final_table, warehouse, changes, scratch),
    )
    warehouse[tables.TRANSACTIONS].commit(staged)


def _update_final_table(
    warehouse: Warehouse, changes: Changes, scratch: ParquetCheckpointer
) -> None:
    final_table = warehouse[tables.FINAL_TABLE]
    if final_table.exists():
        changed_rows = changes.rows.select(*TRANSACTIONS.names)
        customers = prune_lookup_table(
            changed_rows, warehouse[tables.CUSTOMERS].read(), ["customer_id"], scratch
        )
        enriched = enrich(changed_rows, customers, warehouse.eur_rates())
        merge_into_history(final_table, enriched, scratch, changes.replaced_rows())


def _stage_lake_and_restate_report(
    warehouse: Warehouse, changes: Changes, notes: dict
) -> Snapshot:
    lake = warehouse[tables.TRANSACTIONS]
    report = warehouse[tables.MONTHLY_REPORT]
    staged = stage_changes(lake, changes, **notes)
    if report.exists():
        converted = with_converted_amount(
            lake.read(changes.partitions, staged), warehouse.eur_rates()
        )
        report.replace(
            build_monthly_report(converted, warehouse[tables.CUSTOMERS].read()),
            changes.partitions,
        )
    return staged


def _preserve_inserted_run(changes: Changes) -> Changes:
    replaced = F.col("replaced")
    has_inserted_run = "inserted_run" in changes.rows.schema["replaced"].dataType.names
    inserted_run = F.when(replaced.isNull(), F.col("inserted_run")).otherwise(
        replaced["inserted_run"] if has_inserted_run else None
    )
    return replace(changes, rows=changes.rows.withColumn("inserted_run", inserted_run))
