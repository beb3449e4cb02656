"""Streaming upserts of customers and exchange rates from their change streams."""

from pyspark.sql import DataFrame, SparkSession

from fxtally.jobs.customer_table import CustomerTable
from fxtally.model.cleaning import RATE_VALUE_COLUMNS, clean_rates
from fxtally.reports.rates import quote_changes
from fxtally.schemas import CUSTOMER_UPDATES, RATES, RAW_RATES
from fxtally.sinks.table import Table, partition_by_hash
from fxtally.sinks.upsert import find_changes, sorts_earlier, stage_changes
from fxtally.streaming.job import Flow, StreamJob, has_batch
from fxtally.workspace import ParquetCheckpointer


class StreamingCustomers(StreamJob):
    """Merges each batch of the change log into a ``CustomerTable``."""

    input_schemas = (CUSTOMER_UPDATES,)

    def __init__(
        self, spark: SparkSession, path: str, compaction_threshold: float = 0.25
    ):
        super().__init__(spark, path)
        self.customers = CustomerTable(spark, f"{path}/customers", compaction_threshold)

    def flows(self, updates: DataFrame) -> list[Flow]:
        return [Flow("customers", updates, self._store)]

    def read(self) -> DataFrame:
        return self.customers.read()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        if not has_batch(self.customers.table, batch_id):
            self.customers.merge(batch, batch=batch_id)


class StreamingRateChanges(StreamJob):
    """Maintains the rate changes between consecutive GBP quotes, which may arrive out of order.

    The preferred row for every id is stored, because a later row may move an id to another currency.
    Quotes and changes are co-partitioned by currency, so a batch recomputes changes only for the
    partitions whose quotes it modifies.
    """

    input_schemas = (RAW_RATES,)

    def __init__(self, spark: SparkSession, path: str, buckets: int = 8):
        super().__init__(spark, path)
        partitioning = partition_by_hash("to_currency", buckets)
        self.quotes = Table(spark, f"{path}/exchange_rates", partitioning, RATES)
        self.changes = Table(spark, f"{path}/rate_changes", partitioning)

    def flows(self, raw_rates: DataFrame) -> list[Flow]:
        return [Flow("rate_changes", raw_rates, self._store)]

    def read(self) -> DataFrame:
        return self.changes.read()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        with ParquetCheckpointer(self.spark) as checkpointer:
            update_condition = sorts_earlier(*RATE_VALUE_COLUMNS)
            upserts = find_changes(
                self.quotes,
                clean_rates(batch),
                ["exchange_rate_id"],
                update_condition,
                checkpointer,
            )
            staged = stage_changes(self.quotes, upserts)
            recomputed_df = quote_changes(
                self.quotes.read(upserts.partitions, staged), scratch=checkpointer
            )
            self.changes.replace(
                recomputed_df.drop("from_currency"), upserts.partitions
            )
        # Commit the quotes last, so that a batch replayed after a failure finds the same upserts.
        self.quotes.commit(staged)
