"""Apply customer changes and rate corrections to a loaded warehouse."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally import schemas
from fxtally.jobs import warehouse as tables
from fxtally.jobs.history_repair import merge_into_history
from fxtally.jobs.warehouse import Warehouse
from fxtally.model.cleaning import type_rates
from fxtally.model.customers import CHANGE_ORDER, updates_to_states
from fxtally.model.enrichment import (
    CURRENCY_DATE_KEY,
    enrich,
    same_day_rates,
    with_converted_amount,
)
from fxtally.model.rates import is_usable_quote
from fxtally.operators.dedup import keep_last
from fxtally.operators.lookup import lookup_join, sparse_lookup_join
from fxtally.quality.rates import conflicting_quotes
from fxtally.reports.monthly import build_monthly_report
from fxtally.reports.rates import rate_change_report
from fxtally.sinks.table import Snapshot, Table
from fxtally.workspace import ParquetCheckpointer, releasing_scratch, run_concurrently

log = logging.getLogger(__name__)

_RATE_KEY = ["from_currency", "to_currency", "effective_date"]


@releasing_scratch()
def apply_master_data(
    warehouse: Warehouse, updates: DataFrame, corrections: DataFrame
) -> None:
    """Apply the customer change log and raw rate corrections, and restate downstream tables.

    A customer's latest change applies to their entire history; a deleted customer's transactions are
    retained without a country. The latest valid correction for a currency pair and date replaces all
    its quotes. Only transactions whose country or rate changes are reconverted. Customers and rates are
    committed last, so a failed run can be retried. Late-arriving changes never overwrite newer ones.
    """
    spark = warehouse.spark
    checkpointer = ParquetCheckpointer(warehouse.spark)
    customer_table = warehouse[tables.CUSTOMERS]
    quote_table = warehouse[tables.EXCHANGE_RATES]
    staged_customers, staged_quotes = run_concurrently(
        spark,
        partial(_stage_customers, warehouse, updates),
        partial(_stage_quotes, warehouse, corrections),
    )
    customers = customer_table.read(snapshot=staged_customers)
    quotes = quote_table.read(snapshot=staged_quotes)
    rates = checkpointer.keep(same_day_rates(quotes))
    transaction_table = warehouse[tables.TRANSACTIONS]

    countries = (
        rows.select("customer_id", "country")
        for rows in (customer_table.read(), customers)
    )
    changed_customer_keys = checkpointer.keep(
        _find_changed_keys(*countries, ["customer_id"], "moved")
    )
    changed_rate_keys = checkpointer.keep(
        _find_changed_keys(warehouse.eur_rates(), rates, CURRENCY_DATE_KEY, "rerated")
    )
    flagged = lookup_join(
        sparse_lookup_join(
            transaction_table.read(),
            changed_customer_keys,
            ["customer_id"],
            checkpointer,
        ),
        changed_rate_keys,
        CURRENCY_DATE_KEY,
    )
    affected_rows, metrics = checkpointer.keep_measured(
        flagged.filter("moved OR rerated").select(*schemas.TRANSACTIONS.names),
        months=F.collect_set(transaction_table.partition_of()),
    )
    log.info("master data changes the months %s", sorted(metrics["months"]))

    def restate_monthly_report() -> None:
        converted = with_converted_amount(
            transaction_table.read(metrics["months"]), rates
        )
        warehouse[tables.MONTHLY_REPORT].replace(
            build_monthly_report(converted, customers), metrics["months"]
        )

    def restate_final_table() -> None:
        merge_into_history(
            warehouse[tables.FINAL_TABLE],
            enrich(affected_rows, customers, rates),
            checkpointer,
            in_place=True,
        )

    restatements = (
        [restate_monthly_report, restate_final_table] if metrics["months"] else []
    )
    run_concurrently(
        spark, partial(_restate_rate_reports, warehouse, quotes), *restatements
    )
    customer_table.commit(staged_customers)
    quote_table.commit(staged_quotes)
    warehouse[tables.EUR_RATES].replace(rates, quotes_version=staged_quotes.version)


def _upsert_latest_records(
    log_table: Table, updates: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Store and return the latest record per key across ``updates`` and the records from previous runs."""
    combined = updates.unionByName(log_table.read()) if log_table.exists() else updates
    return log_table.store(keep_last(combined, keys, order_by))


def _stage_customers(warehouse: Warehouse, updates: DataFrame) -> Snapshot:
    table = warehouse[tables.CUSTOMERS]
    log_table = Table(warehouse.spark, f"{warehouse.path}/customer_changes")
    changes = _upsert_latest_records(
        log_table, updates_to_states(updates), ["customer_id"], CHANGE_ORDER
    )
    unchanged_rows = (
        table.read()
        .dropna(subset="customer_id")
        .join(changes, "customer_id", "left_anti")
    )
    return table.stage(
        unchanged_rows.unionByName(
            changes.filter("NOT deleted").select(*schemas.CUSTOMERS.names)
        )
    )


def _stage_quotes(warehouse: Warehouse, corrections: DataFrame) -> Snapshot:
    table = warehouse[tables.EXCHANGE_RATES]
    log_table = Table(warehouse.spark, f"{warehouse.path}/rate_corrections")
    valid_corrections = type_rates(corrections).filter(is_usable_quote())
    latest_corrections = _upsert_latest_records(
        log_table, valid_corrections, _RATE_KEY, ["published_at", "rate"]
    ).select(*schemas.RATES.names)
    return table.stage(
        latest_corrections.unionByName(
            table.read().join(latest_corrections, _RATE_KEY, "left_anti")
        )
    )


def _find_changed_keys(
    old: DataFrame, new: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Return the ``keys`` whose rows differ in value or duplicate count, with ``flag_column`` set to true."""
    combined = old.withColumn("side", F.lit(-1)).unionByName(
        new.withColumn("side", F.lit(1))
    )
    unmatched = (
        combined.groupBy(*old.columns)
        .agg(F.sum("side").alias("surplus"))
        .filter("surplus <> 0")
    )
    return unmatched.select(*keys, F.lit(True).alias(flag_column)).distinct()


def _restate_rate_reports(warehouse: Warehouse, quotes: DataFrame) -> None:
    report = warehouse[tables.RATE_REPORT]
    report.replace(rate_change_report(quotes, report.snapshot().notes["start_date"]))
    warehouse[tables.RATE_CONFLICTS].replace(
        conflicting_quotes(quotes, warehouse[tables.TRANSACTIONS].read())
    )
