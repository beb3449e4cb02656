"""Streaming jobs that enrich transactions with their country and EUR amount."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally import schemas
from fxtally.functions.periods import event_time, month_label
from fxtally.jobs.history_repair import HISTORY_LAYOUT, merge_into_history
from fxtally.model.enrichment import enrich, same_day_rates, with_converted_amount
from fxtally.model.history import FACT_COLUMNS
from fxtally.model.messages import (
    ARRIVAL_ORDER,
    ENVELOPE_COLUMNS,
    GRACE_DAYS,
    arrival_delay_days,
    is_readable,
    parse_messages,
    readable_messages,
)
from fxtally.operators.lookup import join_null_safe, prune_lookup_table
from fxtally.operators.sizing import fits_broadcast
from fxtally.reports.monthly import (
    aggregate_customer_months,
    build_daily_report,
    rollup_aggregates,
)
from fxtally.sinks.table import Table, partition_by_month, partition_by_range
from fxtally.streaming.ingest import filter_new_transactions
from fxtally.streaming.job import IDS_PER_RANGE, Flow, StreamJob, append_once, has_batch
from fxtally.workspace import ParquetCheckpointer, materialize, run_concurrently


class StaticTables:
    """Cleaned customer and exchange rate lookup tables, materialized once and reused across micro-batches."""

    def __init__(self, customers: DataFrame, quotes: DataFrame):
        self.customers, self.rates = run_concurrently(
            customers.sparkSession,
            partial(materialize, customers.select("customer_id", "country")),
            partial(materialize, same_day_rates(quotes)),
        )

    def convert(self, transactions: DataFrame) -> DataFrame:
        return with_converted_amount(transactions, self.rates)

    def customers_of(
        self, transactions: DataFrame, checkpointer: ParquetCheckpointer
    ) -> DataFrame:
        """Prune the customer lookup for one micro-batch to avoid shuffling a large customer table."""
        return prune_lookup_table(
            transactions, self.customers, ["customer_id"], checkpointer
        )

    def enrich(
        self, transactions: DataFrame, checkpointer: ParquetCheckpointer
    ) -> DataFrame:
        return enrich(
            transactions, self.customers_of(transactions, checkpointer), self.rates
        )


class EnrichmentJob(StreamJob):
    """Base class for jobs that join the topic to static customer and exchange rate tables."""

    def __init__(self, spark: SparkSession, path: str, static_tables: StaticTables):
        super().__init__(spark, path)
        self.static = static_tables


class StreamingEnrichment(EnrichmentJob):
    """Appends every parseable message, enriched with its country and signed EUR amount."""

    def __init__(self, spark: SparkSession, path: str, static_tables: StaticTables):
        super().__init__(spark, path, static_tables)
        self.table = Table(spark, f"{path}/enriched_messages")

    def flows(self, messages: DataFrame) -> list[Flow]:
        return [Flow("enrichment", readable_messages(messages), self._store)]

    def read(self) -> DataFrame:
        return self.table.read()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        with ParquetCheckpointer(self.spark) as checkpointer:
            # With a large customer table the batch is used twice, so checkpoint it to parse it only once.
            parsed_df = (
                batch
                if fits_broadcast(self.static.customers)
                else checkpointer.keep(batch)
            )
            enriched_df = self.static.enrich(parsed_df, checkpointer)
            append_once(
                self.table,
                enriched_df.select("msg_partition", "msg_offset", *FACT_COLUMNS),
                batch_id,
            )


class StreamingHistory(EnrichmentJob):
    """Maintains the history table, merging late-arriving transactions and recomputing adjacent rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        static_tables: StaticTables,
        ids_per_range: int = IDS_PER_RANGE,
    ):
        super().__init__(spark, path, static_tables)
        self.table = Table(spark, f"{path}/customer_transactions", HISTORY_LAYOUT)
        self.merged_ids = Table(
            spark,
            f"{path}/merged_ids",
            partition_by_range("transaction_id", ids_per_range),
        )

    def flows(self, messages: DataFrame) -> list[Flow]:
        return [Flow("history", readable_messages(messages), self._store)]

    def read(self) -> DataFrame:
        return self.table.read()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        with ParquetCheckpointer(self.spark) as checkpointer:
            new_transactions = filter_new_transactions(
                batch, self.merged_ids, checkpointer
            )
            if not has_batch(self.table, batch_id):
                merge_into_history(
                    self.table,
                    self.static.enrich(new_transactions, checkpointer),
                    checkpointer,
                    batch=batch_id,
                )
            self.merged_ids.append(new_transactions.select("transaction_id"))


class StreamingMonthlyReport(EnrichmentJob):
    """Incrementally maintains an exact monthly report from each micro-batch's new transactions and users.

    Two state tables are used for deduplication: the transaction IDs already counted, and the customers
    counted per month. Each table is committed before the tables it was derived from, so an interrupted
    batch computes the same changes on replay.
    """

    _MEMBER = ["month_start", "customer_id"]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        static_tables: StaticTables,
        ids_per_range: int = IDS_PER_RANGE,
    ):
        super().__init__(spark, path, static_tables)
        self.report = Table(
            spark, f"{path}/monthly_country_report", schema=schemas.MONTHLY_REPORT
        )
        self.counted_ids = Table(
            spark,
            f"{path}/counted_ids",
            partition_by_range("transaction_id", ids_per_range),
        )
        self.counted_users = Table(
            spark,
            f"{path}/counted_users",
            partition_by_month("month_start"),
            schemas.build_schema(month_start=schemas.DATE, customer_id=schemas.BIGINT),
        )

    def flows(self, messages: DataFrame) -> list[Flow]:
        return [Flow("monthly_report", readable_messages(messages), self._store)]

    def read(self) -> DataFrame:
        return self.report.read()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        with ParquetCheckpointer(self.spark) as checkpointer:
            new_transactions = filter_new_transactions(
                batch, self.counted_ids, checkpointer
            )
            totals_df = self._customer_totals(new_transactions, checkpointer)
            new_users = totals_df.filter(F.col("unique_users") == 1).select(
                *self._MEMBER
            )
            staged_report, staged_users, staged_ids = run_concurrently(
                self.spark,
                partial(
                    self.report.stage, self._report_plus(totals_df), batch=batch_id
                ),
                partial(self.counted_users.stage, new_users, replacing=[]),
                partial(
                    self.counted_ids.stage,
                    new_transactions.select("transaction_id"),
                    replacing=[],
                ),
            )
        if not has_batch(self.report, batch_id):
            self.report.commit(staged_report)
        self.counted_users.commit(staged_users)
        self.counted_ids.commit(staged_ids)

    def _customer_totals(
        self, new_transactions: DataFrame, checkpointer: ParquetCheckpointer
    ) -> DataFrame:
        """Aggregate by customer and month; ``unique_users`` is 1 for customers not yet counted that month."""
        totals_df, metrics = checkpointer.keep_measured(
            aggregate_customer_months(
                self.static.convert(new_transactions),
                self.static.customers_of(new_transactions, checkpointer),
            ),
            months=F.collect_set(self.counted_users.partition_of()),
        )
        counted_df = self.counted_users.read(metrics["months"]).withColumn(
            "counted", F.lit(True)
        )
        is_new = F.col("customer_id").isNotNull() & F.col("counted").isNull()
        joined_df = join_null_safe(totals_df, counted_df, self._MEMBER, "left")
        return joined_df.withColumn("unique_users", is_new.cast("bigint"))

    def _report_plus(self, totals_df: DataFrame) -> DataFrame:
        increments_df = totals_df.withColumn("month", month_label("month_start"))
        return (
            self.report.read()
            .unionByName(increments_df.select(*schemas.MONTHLY_REPORT.names))
            .groupBy("month", "country")
            .agg(F.sum("unique_users").alias("unique_users"), *rollup_aggregates())
        )


class DailyClose(EnrichmentJob):
    """Appends each day's totals per country once, after that day's grace period has ended.

    A message is on time if it arrives on its transaction date or the day after. The first on-time
    message per transaction is held in the state store until the watermark passes its day, when the whole
    window is emitted. All other messages go to the ``set_aside`` dead-letter table with a rejection reason.
    """

    def __init__(self, spark: SparkSession, path: str, static_tables: StaticTables):
        super().__init__(spark, path, static_tables)
        self.totals = Table(spark, f"{path}/daily_totals")
        self.set_aside = Table(spark, f"{path}/set_aside")

    def flows(self, messages: DataFrame) -> list[Flow]:
        rejection_reason = (
            F.when(~is_readable(), "unreadable")
            .when(F.col("transaction_date").isNull(), "undated")
            .when(arrival_delay_days() < 0, "early")
            .when(arrival_delay_days() > GRACE_DAYS, "late")
        )
        classified_df = parse_messages(messages).withColumn("reason", rejection_reason)
        transaction = F.struct(*schemas.TRANSACTIONS.names)
        finalized_df = (
            classified_df.filter(F.col("reason").isNull())
            .withColumn("day", event_time(F.col("transaction_date")))
            .withWatermark("day", f"{GRACE_DAYS} days")
            .groupBy(F.window("day", "1 day"), "transaction_id")
            .agg(F.min_by(transaction, F.struct(*ARRIVAL_ORDER)).alias("first"))
            .select("first.*")
        )
        rejected_df = classified_df.filter(F.col("reason").isNotNull()).select(
            *ENVELOPE_COLUMNS, "msg_value", "reason"
        )
        return [
            Flow("daily_totals", finalized_df, self._store),
            Flow("set_aside", rejected_df, partial(append_once, self.set_aside)),
        ]

    def read(self) -> DataFrame:
        return self.totals.read()

    def _store(self, finalized_df: DataFrame, batch_id: int) -> None:
        with ParquetCheckpointer(self.spark) as checkpointer:
            finalized_df, metrics = checkpointer.keep_measured(
                finalized_df, rows=F.count("*")
            )
            if metrics["rows"] or not self.totals.exists():
                totals_df = build_daily_report(
                    self.static.convert(finalized_df),
                    self.static.customers_of(finalized_df, checkpointer),
                )
                append_once(self.totals, totals_df, batch_id)
