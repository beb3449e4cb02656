"""Command for running streaming jobs."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from fxtally.cli.common import add_command, add_key_value_option, parameters, session
from fxtally.jobs.warehouse import CUSTOMERS, EXCHANGE_RATES, Warehouse
from fxtally.schemas import MESSAGES
from fxtally.sources.topic import BATCH_BYTES, read_inbox, read_kafka
from fxtally.streaming import enriched, ingest, ledger_match, master_data
from fxtally.streaming.job import StreamJob

JOBS: dict[str, type[StreamJob]] = {
    "ingest": ingest.TopicIngest,
    "dedup": ingest.TopicDeduplication,
    "metrics": ingest.TopicMetrics,
    "enrich": enriched.StreamingEnrichment,
    "history": enriched.StreamingHistory,
    "monthly-report": enriched.StreamingMonthlyReport,
    "daily-totals": enriched.DailyClose,
    "ledger-match": ledger_match.LedgerMatch,
    "customers": master_data.StreamingCustomers,
    "rate-changes": master_data.StreamingRateChanges,
}


def add_commands(subparsers) -> None:
    stream = add_command(subparsers, "stream", _run_stream)
    stream.add_argument("job", choices=JOBS)
    stream.add_argument(
        "--output", required=True, help="gets the job's tables and checkpoints"
    )
    stream.add_argument(
        "--kafka",
        nargs=2,
        metavar=("SERVERS", "TOPIC"),
        help="where the messages come from",
    )
    stream.add_argument(
        "--inbox",
        action="append",
        default=[],
        help="Parquet folder, one per other input",
    )
    stream.add_argument(
        "--warehouse", help="the folder that etl wrote, for its customers and rates"
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; default: catch up and stop",
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="the most per inbox and batch",
    )
    add_key_value_option(
        stream, "--option", "for the Kafka reader, such as maxOffsetsPerTrigger"
    )
    add_key_value_option(
        stream, "--set", "a parameter of the job, such as hours or ids_per_range"
    )


def _run_stream(arguments: Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    job_type = JOBS[arguments.job]
    if arguments.kafka and job_type.input_schemas[0] != MESSAGES:
        arguments.refuse(f"{arguments.job} does not read the transaction topic")
    if bool(arguments.kafka) + len(arguments.inbox) != len(job_type.input_schemas):
        arguments.refuse(
            f"{arguments.job} takes {len(job_type.input_schemas)} of --kafka and --inbox"
        )
    if issubclass(job_type, enriched.EnrichmentJob) and not arguments.warehouse:
        arguments.refuse(f"{arguments.job} needs --warehouse")

    job = _build_job(session(arguments), job_type, arguments)
    trigger = {"processingTime": arguments.every} if arguments.every else {}
    job.run(*_read_inputs(job, arguments), **trigger)


def _build_job(
    spark: SparkSession, job_type: type[StreamJob], arguments: Namespace
) -> StreamJob:
    def read_warehouse_table(name: str) -> DataFrame:
        return Warehouse(spark, arguments.warehouse)[name].read()

    if issubclass(job_type, enriched.EnrichmentJob):
        static_tables = enriched.StaticTables(
            read_warehouse_table(CUSTOMERS), read_warehouse_table(EXCHANGE_RATES)
        )
        return job_type(
            spark, arguments.output, static_tables, **parameters(arguments.set)
        )
    job = job_type(spark, arguments.output, **parameters(arguments.set))
    if (
        isinstance(job, master_data.StreamingCustomers)
        and arguments.warehouse
        and not job.has_started()
    ):
        job.customers.register(read_warehouse_table(CUSTOMERS))
    return job


def _read_inputs(job: StreamJob, arguments: Namespace) -> list[DataFrame]:
    kafka_streams = (
        [read_kafka(job.spark, *arguments.kafka, **dict(arguments.option))]
        if arguments.kafka
        else []
    )
    inboxes = zip(arguments.inbox, job.input_schemas[len(kafka_streams) :])
    return [
        *kafka_streams,
        *[read_inbox(job.spark, *inbox, arguments.batch_bytes) for inbox in inboxes],
    ]
