"""Plans that backfill the streaming jobs from the archived topic and change logs in the data directory.

Each plan replays its archive in batches of at most ``batch_rows`` rows and restarts the job from its
checkpoint for every batch. The result does not depend on the batch size.
"""

from pyspark.sql import DataFrame, SparkSession

from fxtally.functions.money import cast_decimals_to_double
from fxtally.plans.inputs import Inputs, resolve_output_folder
from fxtally.sources.topic import BATCH_ROWS
from fxtally.streaming.enriched import (
    DailyClose,
    StreamingEnrichment,
    StreamingHistory,
    StreamingMonthlyReport,
    StaticTables,
)
from fxtally.streaming.ingest import TopicDeduplication, TopicIngest, TopicMetrics
from fxtally.streaming.job import StreamJob
from fxtally.streaming.ledger_match import LedgerMatch
from fxtally.streaming.master_data import StreamingCustomers, StreamingRateChanges
from fxtally.streaming.replay import (
    Archive,
    archive_by_hash,
    archive_by_timestamp,
    replay,
)
from fxtally.workspace import releasing_scratch


@releasing_scratch()
def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Ingest the topic into a typed table, routing malformed messages to a dead-letter table."""
    return _replay_topic(
        TopicIngest(spark, resolve_output_folder(spark, output)), data_dir, batch_rows
    )


@releasing_scratch()
def stream_dead_letters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Ingest the topic and return the malformed messages with their raw payloads."""
    job = TopicIngest(spark, resolve_output_folder(spark, output))
    _replay_topic(job, data_dir, batch_rows)
    return job.dead_letters.read()


@releasing_scratch()
def stream_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Deduplicate the topic, keeping the first message for each transaction."""
    return _replay_topic(
        TopicDeduplication(spark, resolve_output_folder(spark, output)),
        data_dir,
        batch_rows,
    )


@releasing_scratch()
def stream_ingestion_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Track the topic's volume, malformed and late message counts, and offsets per day and partition."""
    return _replay_topic(
        TopicMetrics(spark, resolve_output_folder(spark, output)), data_dir, batch_rows
    )


@releasing_scratch()
def stream_enrich(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Enrich incoming messages with the country and signed EUR amount."""
    job = StreamingEnrichment(
        spark,
        resolve_output_folder(spark, output),
        _load_static_tables(spark, data_dir),
    )
    return _replay_topic(job, data_dir, batch_rows)


@releasing_scratch()
def stream_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Incrementally update the final table, including its history columns, from the topic."""
    job = StreamingHistory(
        spark,
        resolve_output_folder(spark, output),
        _load_static_tables(spark, data_dir),
    )
    return _replay_topic(job, data_dir, batch_rows)


@releasing_scratch()
def stream_monthly_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Incrementally update the monthly report per country from the topic."""
    job = StreamingMonthlyReport(
        spark,
        resolve_output_folder(spark, output),
        _load_static_tables(spark, data_dir),
    )
    return _replay_topic(job, data_dir, batch_rows)


@releasing_scratch()
def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Emit each day's final totals per country, waiting one day for late messages."""
    job = DailyClose(
        spark,
        resolve_output_folder(spark, output),
        _load_static_tables(spark, data_dir),
    )
    return _replay_topic(job, data_dir, batch_rows)


@releasing_scratch()
def stream_ledger_match(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_rows: int = BATCH_ROWS,
    hours: int = 24,
) -> DataFrame:
    """Reconcile each message against the ledger entry written within ``hours`` hours of its arrival."""
    job = LedgerMatch(spark, resolve_output_folder(spark, output), hours)
    ledger_archive = archive_by_timestamp(
        Inputs(spark, data_dir)["ledger_entries"], "updated_at"
    )
    return _replay_topic(job, data_dir, batch_rows, ledger_archive)


@releasing_scratch()
def stream_customer_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Upsert into the customer table from a CDC stream with late, duplicate and out-of-order events."""
    inputs = Inputs(spark, data_dir)
    job = StreamingCustomers(spark, resolve_output_folder(spark, output))
    job.customers.register(inputs.customers)
    return replay(
        job,
        [archive_by_timestamp(inputs["customer_updates"], "captured_at")],
        batch_rows,
    )


@releasing_scratch()
def stream_rate_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Incrementally compute each GBP rate's change between consecutive quotes, which may arrive out of order."""
    job = StreamingRateChanges(spark, resolve_output_folder(spark, output))
    quotes_archive = archive_by_hash(Inputs(spark, data_dir)["raw_exchange_rates"])
    return cast_decimals_to_double(replay(job, [quotes_archive], batch_rows))


def _load_static_tables(spark: SparkSession, data_dir: str) -> StaticTables:
    inputs = Inputs(spark, data_dir)
    return StaticTables(inputs.customers, inputs.quotes)


def _replay_topic(
    job: StreamJob, data_dir: str, batch_rows: int, *extra_archives: Archive
) -> DataFrame:
    topic_archive = archive_by_timestamp(
        Inputs(job.spark, data_dir).for_parsing("transaction_messages"), "received_at"
    )
    return cast_decimals_to_double(
        replay(job, [topic_archive, *extra_archives], batch_rows)
    )
