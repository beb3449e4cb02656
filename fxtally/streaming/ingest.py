"""Streaming ingestion from the topic into typed data lake tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally import schemas
from fxtally.model.messages import (
    ARRIVAL_ORDER,
    ENVELOPE_COLUMNS,
    GRACE_DAYS,
    arrival_delay_days,
    is_readable,
    parse_messages,
    readable_messages,
)
from fxtally.operators.dedup import keep_first
from fxtally.sinks.table import Table, partition_by_range
from fxtally.sinks.upsert import materialize_and_find_matches
from fxtally.streaming.job import IDS_PER_RANGE, Flow, StreamJob, append_once
from fxtally.workspace import ParquetCheckpointer, run_concurrently


class TopicIngest(StreamJob):
    """Appends parsed messages to the lake and routes malformed ones to a dead-letter table."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = Table(spark, f"{path}/messages")
        self.dead_letters = Table(spark, f"{path}/dead_letters")

    def flows(self, messages: DataFrame) -> list[Flow]:
        malformed_payload = F.when(~is_readable(), F.col("msg_value"))
        parsed_df = parse_messages(messages).withColumn("msg_value", malformed_payload)
        return [Flow("ingest", parsed_df, self._store)]

    def read(self) -> DataFrame:
        return self.table.read()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        with ParquetCheckpointer(self.spark) as checkpointer:
            parsed_df = checkpointer.keep(batch)
            valid_df = parsed_df.filter(is_readable()).select(
                *ENVELOPE_COLUMNS, *schemas.TRANSACTIONS.names
            )
            malformed_df = parsed_df.filter(~is_readable()).select(
                *ENVELOPE_COLUMNS, "msg_key", "msg_value"
            )
            run_concurrently(
                self.spark,
                partial(append_once, self.table, valid_df, batch_id),
                partial(append_once, self.dead_letters, malformed_df, batch_id),
            )


class TopicDeduplication(StreamJob):
    """Deduplicates by transaction id, keeping the first message no matter how late duplicates arrive."""

    def __init__(
        self, spark: SparkSession, path: str, ids_per_range: int = IDS_PER_RANGE
    ):
        super().__init__(spark, path)
        self.table = Table(
            spark,
            f"{path}/transactions",
            partition_by_range("transaction_id", ids_per_range),
        )

    def flows(self, messages: DataFrame) -> list[Flow]:
        valid_df = readable_messages(messages).select(
            *schemas.TRANSACTIONS.names, *ENVELOPE_COLUMNS
        )
        return [Flow("first_arrivals", valid_df, self._store)]

    def read(self) -> DataFrame:
        return self.table.read()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        with ParquetCheckpointer(self.spark) as checkpointer:
            self.table.append(filter_new_transactions(batch, self.table, checkpointer))


class TopicMetrics(StreamJob):
    """Tracks volume, malformed and late message counts, and offsets per arrival date and partition.

    The state is only one row of counters per date and partition, so every batch can overwrite the table.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = Table(spark, f"{path}/topic_metrics")

    def flows(self, messages: DataFrame) -> list[Flow]:
        offset_span = F.col("last_offset") - F.col("first_offset") + 1
        metrics_df = (
            parse_messages(messages)
            .groupBy(F.to_date("received_at").alias("received_date"), "msg_partition")
            .agg(
                F.count("*").alias("message_count"),
                F.count_if(~is_readable()).alias("unreadable_count"),
                F.count_if(is_readable() & (arrival_delay_days() > GRACE_DAYS)).alias(
                    "late_count"
                ),
                F.sum(F.coalesce(F.octet_length("msg_value"), F.lit(0))).alias(
                    "payload_bytes"
                ),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
            )
            .withColumn("skipped_offsets", offset_span - F.col("message_count"))
        )
        return [Flow("topic_metrics", metrics_df, self._store, "complete")]

    def read(self) -> DataFrame:
        return self.table.read()

    def _store(self, metrics_df: DataFrame, batch_id: int) -> None:
        self.table.replace(metrics_df)


def filter_new_transactions(
    batch: DataFrame, target: Table, checkpointer: ParquetCheckpointer
) -> DataFrame:
    """Return the first message of each transaction in ``batch`` whose id is not yet in ``target``.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict an id from Spark's state
    store. Deduplicating against the target table avoids that state and also makes replays idempotent.
    """
    deduplicated_df = keep_first(batch, ["transaction_id"], ARRIVAL_ORDER)
    if not target.exists():
        return checkpointer.keep(deduplicated_df)
    deduplicated_df, existing_df = materialize_and_find_matches(
        target, deduplicated_df, ["transaction_id"], checkpointer
    )
    return deduplicated_df.join(
        existing_df.select("transaction_id"), "transaction_id", "left_anti"
    )
