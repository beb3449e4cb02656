"""Stream-to-stream reconciliation of topic messages against the ledger."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally import schemas
from fxtally.functions.periods import epoch_seconds
from fxtally.model.messages import ENVELOPE_COLUMNS, readable_messages
from fxtally.operators.lookup import lookup_join
from fxtally.sinks.table import Table, partition_by_range, partition_by_value
from fxtally.sinks.upsert import materialize_and_find_matches
from fxtally.streaming.job import IDS_PER_RANGE, Flow, StreamJob, append_once, has_batch
from fxtally.workspace import ParquetCheckpointer

CONFIRMED = "confirmed"
AMOUNT_DIFFERS = "amount_differs"
UNCONFIRMED = "unconfirmed"
WAITING = "waiting"

_MESSAGE_COLUMNS = [*ENVELOPE_COLUMNS, "transaction_id", "message_amount"]
_OUTCOME_SCHEMA = schemas.build_schema(
    msg_partition=schemas.INT,
    msg_offset=schemas.BIGINT,
    received_at=schemas.TIMESTAMP,
    transaction_id=schemas.BIGINT,
    outcome=schemas.TEXT,
    message_amount=schemas.NUMBER,
    ledger_amount=schemas.LEDGER_ENTRIES["amount"].dataType,
)


class LedgerMatch(StreamJob):
    """Assigns exactly one outcome to every valid message, no matter how out of order either stream is.

    A message matches the ledger entry with the same id written within ``hours`` before or after its
    arrival. An unmatched message is ``waiting``, and becomes ``unconfirmed`` once the ledger advances
    ``disorder_hours`` past its match window. An entry that arrives even later corrects that outcome.

    A watermarked join would drop such late rows, so both sides are persisted in tables instead. Entries
    are partitioned by id range, so a batch reads only the ranges it needs, and messages by outcome.
    """

    input_schemas = (schemas.MESSAGES, schemas.LEDGER_ENTRIES)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        hours: int = 24,
        disorder_hours: int = 1,
        ids_per_range: int = IDS_PER_RANGE,
    ):
        super().__init__(spark, path)
        self.hours = hours
        self.disorder_hours = disorder_hours
        self.table = Table(
            spark,
            f"{path}/ledger_outcomes",
            partition_by_value("outcome", "state"),
            _OUTCOME_SCHEMA,
        )
        self.entries = Table(
            spark,
            f"{path}/ledger_entries",
            partition_by_range("transaction_id", ids_per_range),
        )

    def flows(self, messages: DataFrame, ledger: DataFrame) -> list[Flow]:
        valid_df = (
            readable_messages(messages)
            .withColumnRenamed("amount", "message_amount")
            .select(*_MESSAGE_COLUMNS)
        )
        entries_df = ledger.select(
            "transaction_id", "updated_at", F.col("amount").alias("ledger_amount")
        )
        return [
            Flow(
                "ledger_match",
                valid_df.unionByName(entries_df, allowMissingColumns=True),
                self._store,
            )
        ]

    def read(self) -> DataFrame:
        """Read the outcomes of all messages that are no longer waiting."""
        return self.table.read([CONFIRMED, AMOUNT_DIFFERS, UNCONFIRMED]).drop(
            "received_at"
        )

    def waiting(self) -> DataFrame:
        return self.table.read([WAITING])

    def finish(self, messages: DataFrame, ledger: DataFrame) -> None:
        """Process the remaining input and mark any messages still waiting as unconfirmed."""
        self.run(messages, ledger)
        unconfirmed_df = self.waiting().withColumn("outcome", F.lit(UNCONFIRMED))
        self.table.commit(self.table.stage(unconfirmed_df, [WAITING], has_ended=True))

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        if has_batch(self.table, batch_id):
            return
        metadata = self.table.snapshot().notes
        event_time = F.floor(epoch_seconds(F.col("updated_at"))).cast("long")
        with ParquetCheckpointer(self.spark) as checkpointer:
            batch, time_bounds = checkpointer.keep_measured(
                batch, oldest=F.min(event_time), newest=F.max(event_time)
            )
            entries_df = batch.filter("updated_at IS NOT NULL").select(
                "transaction_id", "updated_at", "ledger_amount"
            )
            append_once(self.entries, entries_df, batch_id)

            # The watermark is the time, in epoch seconds, up to which the ledger is assumed complete.
            watermark, partitions = metadata.get("clock"), [WAITING]
            if time_bounds["newest"] is not None:
                if metadata.get("has_ended") or (
                    watermark is not None and time_bounds["oldest"] < watermark
                ):
                    partitions.append(UNCONFIRMED)
                batch_watermark = time_bounds["newest"] - 3600 * self.disorder_hours
                watermark = (
                    batch_watermark
                    if watermark is None
                    else max(watermark, batch_watermark)
                )
            messages = batch.filter("msg_offset IS NOT NULL").select(*_MESSAGE_COLUMNS)
            outcomes = self._judged(
                messages.union(self.table.read(partitions).select(*_MESSAGE_COLUMNS)),
                watermark,
                checkpointer,
            )
            self.table.commit(
                self.table.stage(outcomes, partitions, batch=batch_id, clock=watermark)
            )

    def _judged(
        self,
        messages: DataFrame,
        watermark: int | None,
        checkpointer: ParquetCheckpointer,
    ) -> DataFrame:
        ids_df = messages.select("transaction_id").distinct()
        tolerance_seconds = 3600 * self.hours
        _, entries_df = materialize_and_find_matches(
            self.entries, ids_df, ["transaction_id"], checkpointer
        )
        # An amended entry has several versions; a message matches the earliest one within its window.
        versions = F.sort_array(
            F.collect_set(F.struct("updated_at", "ledger_amount"))
        ).alias("versions")
        versions_df = checkpointer.keep(
            entries_df.groupBy("transaction_id").agg(versions)
        )
        arrival_time = epoch_seconds(F.col("received_at"))
        entry = F.col("entry")

        def is_within_window(version: Column) -> Column:
            return (
                F.abs(epoch_seconds(version["updated_at"]) - arrival_time)
                <= tolerance_seconds
            )

        outcome = (
            F.when(
                entry.isNull(),
                F.when(
                    arrival_time + tolerance_seconds < F.lit(watermark), UNCONFIRMED
                ).otherwise(WAITING),
            )
            .when(F.col("message_amount").eqNullSafe(entry["ledger_amount"]), CONFIRMED)
            .otherwise(AMOUNT_DIFFERS)
        )
        return (
            lookup_join(messages, versions_df, ["transaction_id"])
            .withColumn("entry", F.get(F.filter("versions", is_within_window), 0))
            .withColumns({"outcome": outcome, "ledger_amount": entry["ledger_amount"]})
            .select(*_OUTCOME_SCHEMA.names)
        )
