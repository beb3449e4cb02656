"""Plan inputs: the raw tables in a data folder and the cleaned tables that most plans use."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fxtally.functions.money import REPORTING_CURRENCY
from fxtally.jobs import warehouse as tables
from fxtally.jobs.warehouse import Warehouse
from fxtally.model.cleaning import clean_customers, clean_rates, clean_transactions
from fxtally.model.enrichment import same_day_rates, with_converted_amount, with_country
from fxtally.model.history import build_final_table, heavy_customers
from fxtally.model.rates import daily_rates
from fxtally.operators.skew import HotKeys
from fxtally.schemas import TRANSACTIONS
from fxtally.sinks.table import Table
from fxtally.sources.csv_files import RawTables
from fxtally.sources.parquet import read_table, repartition_small_scan
from fxtally.workspace import materialize, new_scratch_path, run_concurrently

REPORT_START = "2023-01-01"


class Inputs:
    """Lazily opens source tables and builds derived DataFrames on first access.

    If ``source`` is a ``Warehouse``, the cleaned tables are read from it and raw tables are unavailable.
    """

    def __init__(self, spark: SparkSession, source: str | Warehouse):
        self.spark = spark
        self._source = source
        self._lake = source if isinstance(source, Warehouse) else None
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if self._lake:
            raise FileNotFoundError(
                f"this plan needs {name}, which a warehouse does not hold"
            )
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self._source, name)
        return self._opened[name]

    def for_parsing(self, name: str) -> DataFrame:
        """Return a table partitioned to use all cores, even if it is a single small file."""
        return repartition_small_scan(self[name])

    @cached_property
    def raw(self) -> RawTables:
        return RawTables(
            *run_concurrently(
                self.spark,
                lambda: self["raw_customers"],
                lambda: self.for_parsing("raw_transactions"),
                lambda: self["raw_exchange_rates"],
            )
        )

    @cached_property
    def customers(self) -> DataFrame:
        return (
            self._lake[tables.CUSTOMERS].read()
            if self._lake
            else clean_customers(self["raw_customers"])
        )

    @cached_property
    def transactions(self) -> DataFrame:
        if self._lake:
            return self._lake[tables.TRANSACTIONS].read().select(*TRANSACTIONS.names)
        return clean_transactions(self.for_parsing("raw_transactions"))

    @cached_property
    def stored_transactions(self) -> DataFrame:
        """Cleaned transactions, materialized for plans that read them more than once."""
        return self.transactions if self._lake else materialize(self.transactions)

    @cached_property
    def quotes(self) -> DataFrame:
        return (
            self._lake[tables.EXCHANGE_RATES].read()
            if self._lake
            else clean_rates(self["raw_exchange_rates"])
        )

    @cached_property
    def daily_rates(self) -> DataFrame:
        return daily_rates(self.quotes)

    def rates_to(self, target_currency: str) -> DataFrame:
        return materialize(same_day_rates(self.quotes, target_currency))

    @cached_property
    def eur_rates(self) -> DataFrame:
        return self.rates_to(REPORTING_CURRENCY)

    @cached_property
    def located(self) -> DataFrame:
        """Transactions enriched with the customer's country."""
        return with_country(
            self.transactions, self.customers, heavy=self._transaction_keys
        )

    @cached_property
    def converted(self) -> DataFrame:
        """Transactions enriched with the EUR amount."""
        input_dfs = run_concurrently(
            self.spark, lambda: self.transactions, lambda: self.eur_rates
        )
        return with_converted_amount(*input_dfs)

    @cached_property
    def enriched(self) -> DataFrame:
        """Transactions enriched with the customer's country and the EUR amount."""
        input_dfs = run_concurrently(
            self.spark, lambda: self.located, lambda: self.eur_rates
        )
        return with_converted_amount(*input_dfs)

    @cached_property
    def histories(self) -> tuple[DataFrame, HotKeys]:
        """Transactions to sort per customer (materialized if skewed) and their hot customer keys."""
        hot_keys = heavy_customers(self._transaction_keys)
        return (self.stored_transactions if hot_keys else self.transactions), hot_keys

    @cached_property
    def final_table(self) -> DataFrame:
        if self._lake:
            return self._lake[tables.FINAL_TABLE].read()
        (transactions, hot_keys), customers, rates = run_concurrently(
            self.spark,
            lambda: self.histories,
            lambda: self.customers,
            lambda: self.eur_rates,
        )
        return build_final_table(transactions, customers, rates, hot_keys)

    @property
    def _transaction_keys(self) -> DataFrame:
        """The cheapest table to scan for detecting hot keys in the transactions."""
        return self.transactions if self._lake else self["raw_transactions"]


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch path in the shared folder."""
    return output or new_scratch_path(spark, "output")


def open_output_table(spark: SparkSession, output: str | None, name: str) -> Table:
    return Table(spark, f"{resolve_output_folder(spark, output)}/{name}")
