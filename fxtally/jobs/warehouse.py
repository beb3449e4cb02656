"""Define the batch job's warehouse tables and load cleaned data into them."""

import logging
import threading
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.jobs.history_repair import HISTORY_LAYOUT
from fxtally.model.cleaning import clean_customers, clean_rates, clean_transactions
from fxtally.model.enrichment import same_day_rates
from fxtally.model.history import build_final_table, heavy_customers
from fxtally.operators.sizing import estimate_task_count
from fxtally.quality.validation import ValidationSpec
from fxtally.sinks.metastore import publish
from fxtally.sinks.table import Snapshot, Table, partition_by_month, partition_by_value
from fxtally.workspace import run_concurrently

log = logging.getLogger(__name__)

CUSTOMERS = "customers"
EXCHANGE_RATES = "exchange_rates"
TRANSACTIONS = "transactions"
EUR_RATES = "eur_rates"
FINAL_TABLE = "customer_transactions"
MONTHLY_REPORT = "monthly_country_report"
RATE_REPORT = "exchange_rate_change_report"
RATE_CONFLICTS = "rate_key_conflicts"
REJECTED_LINES = "rejected_lines"

_CLEANERS = {
    CUSTOMERS: clean_customers,
    EXCHANGE_RATES: clean_rates,
    TRANSACTIONS: clean_transactions,
}
_LAYOUTS = {
    CUSTOMERS: None,
    EXCHANGE_RATES: None,
    TRANSACTIONS: partition_by_month("transaction_date", sorted_by="transaction_id"),
    EUR_RATES: None,
    FINAL_TABLE: HISTORY_LAYOUT,
    MONTHLY_REPORT: partition_by_value("month", "period"),
    RATE_REPORT: None,
    RATE_CONFLICTS: None,
    REJECTED_LINES: None,
}
TABLE_NAMES = list(_LAYOUTS)


@dataclass(frozen=True)
class StageRowCounts:
    rows_in: int
    rows_out: int


@dataclass(frozen=True)
class RuleFailureCount:
    table_name: str
    rule_name: str
    checked_rows: int
    failed_rows: int


class Warehouse:
    """The lake tables, the final table and the reports, each in its own folder under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._tables = {
            name: Table(spark, f"{path}/{name}", partition_spec)
            for name, partition_spec in _LAYOUTS.items()
        }
        self._deriving_rates = threading.Lock()

    def __getitem__(self, name: str) -> Table:
        return self._tables[name]

    def load(
        self,
        raw_tables: Mapping[str, DataFrame | ValidationSpec],
        quality_check: Callable[[list[RuleFailureCount]], None] | None = None,
    ) -> dict[str, StageRowCounts]:
        """Clean the raw tables and overwrite the corresponding lake tables.

        Rule failures for ``ValidationSpec`` inputs are counted in the same pass and passed to
        ``quality_check``, which may raise. No table is published before that, so an unreadable or
        rejected input leaves the warehouse unchanged.
        """
        specs = {
            name: (
                raw
                if isinstance(raw, ValidationSpec)
                else ValidationSpec(raw, raw.columns, {})
            )
            for name, raw in raw_tables.items()
        }
        steps = [partial(self._stage, *item) for item in specs.items()]
        staged = dict(zip(specs, run_concurrently(self.spark, *steps)))
        totals = {name: snapshot.written_totals for name, snapshot in staged.items()}
        if quality_check:
            quality_check(
                [
                    RuleFailureCount(
                        f"raw_{name}",
                        rule,
                        totals[name]["raw_rows"],
                        totals[name][rule],
                    )
                    for name in specs
                    for rule in specs[name].rules
                ]
            )
        for name, snapshot in staged.items():
            self[name].commit(snapshot)
        return {
            name: StageRowCounts(totals[name]["raw_rows"], staged[name].written_rows)
            for name in staged
        }

    def eur_rates(self) -> DataFrame:
        """Return the stored cross rates to EUR, recomputing them if the quotes have changed."""
        quotes = self[EXCHANGE_RATES]
        rates = self[EUR_RATES]
        with self._deriving_rates:
            current = quotes.snapshot()
            if rates.snapshot().notes.get("quotes_version") != current.version:
                rates.replace(
                    same_day_rates(quotes.read(snapshot=current)),
                    quotes_version=current.version,
                )
            return rates.read()

    def final_rows(self) -> DataFrame:
        """Build the final table's rows from the lake tables."""
        transactions = self[TRANSACTIONS].read()
        customers, rates, skewed_customers, row_count = run_concurrently(
            self.spark,
            self[CUSTOMERS].read,
            self.eur_rates,
            partial(heavy_customers, transactions),
            transactions.count,
        )
        return build_final_table(
            transactions,
            customers,
            rates,
            skewed_customers,
            estimate_task_count(self.spark, row_count),
        )

    def write_final_table(self) -> Snapshot:
        """Overwrite the final table with ``final_rows``, writing directly from the tasks that compute the history."""
        return self[FINAL_TABLE].replace(self.final_rows(), rebalance=False)

    def expose(self) -> None:
        """Register each existing table as a view of the same name in this session."""
        run_concurrently(
            self.spark,
            *[partial(table.expose, name) for name, table in self._written().items()],
        )

    def publish(self, database: str) -> None:
        """Register each existing table as a permanent view in the metastore. ``database`` must already exist."""
        for name, table in self._written().items():
            publish(table, database, name)

    def tidy(self) -> list[str]:
        """Compact the tables and return the data folders they no longer reference."""
        existing_tables = self._written().values()
        for table in existing_tables:
            table.compact()
        return [
            folder for table in existing_tables for folder in table.unused_folders()
        ]

    def _written(self) -> dict[str, Table]:
        return {name: table for name, table in self._tables.items() if table.exists()}

    def _stage(self, name: str, spec: ValidationSpec) -> Snapshot:
        start_time = time.monotonic()
        counters = {"raw_rows": F.lit(1)} | {
            rule: is_violated.cast("int") for rule, is_violated in spec.rules.items()
        }
        cleaned = _CLEANERS[name](
            spec.rows.withColumns(counters), summed=list(counters)
        )
        staged = self[name].stage(
            cleaned, totals=list(counters), rebalance=False, withdrawn_days=[]
        )
        row_counts = (staged.written_totals["raw_rows"], staged.written_rows)
        elapsed_seconds = time.monotonic() - start_time
        log.info(
            "%s: %d rows in, %d rows out, %.1f s", name, *row_counts, elapsed_seconds
        )
        return staged
