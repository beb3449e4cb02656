"""Check that streaming results match batch results regardless of micro-batch boundaries or crashes."""

import datetime as dt
import json
import logging
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxtally import schemas
from fxtally.functions.money import cast_decimals_to_double
from fxtally.plans import streams_sql as sql
from fxtally.plans.inputs import Inputs
from fxtally.session import SETTINGS
from fxtally.sources.topic import read_inbox
from fxtally.streaming.enriched import (
    DailyClose,
    StreamingEnrichment,
    StreamingHistory,
    StreamingMonthlyReport,
    StaticTables,
)
from fxtally.streaming.ingest import TopicDeduplication, TopicIngest, TopicMetrics
from fxtally.streaming.ledger_match import LedgerMatch
from fxtally.streaming.master_data import StreamingCustomers, StreamingRateChanges
from fxtally.streaming.replay import archive_by_hash, archive_by_timestamp, replay
from tests.support import (
    assert_matches_sql,
    row_multiset,
    dying_at_commit,
    create_df,
    settings,
)


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark, monkeypatch):
    """Use the cluster's state store settings and compact appends early to mimic a long-running job."""
    monkeypatch.setattr("fxtally.sinks.table.APPENDS_PER_MERGE", 2)
    with settings(
        spark, {name: value for name, value in SETTINGS.items() if "stateStore" in name}
    ):
        yield


@pytest.fixture(scope="module")
def inputs(spark, odd_dir) -> Inputs:
    return Inputs(spark, odd_dir)


@pytest.fixture(scope="module")
def static(inputs) -> StaticTables:
    return StaticTables(inputs.customers, inputs.quotes)


@pytest.fixture(scope="module")
def topic(inputs):
    return archive_by_timestamp(inputs["transaction_messages"], "received_at")


def deliver_to_inboxes(job, *dfs):
    inboxes = [f"{job.path}/in{index}" for index in range(len(dfs))]
    for df, inbox in zip(dfs, inboxes):
        df.write.mode("append").parquet(inbox)
    return [read_inbox(job.spark, inbox, df.schema) for df, inbox in zip(dfs, inboxes)]


def run_with_simulated_crash(job, archives, crashing_table: str):
    """Run three batches, crashing the second after its table commit but before Spark checkpoints it."""
    low, high = (
        archives[0]
        .rows.agg(F.percentile_approx(archives[0].arrival, [0.3, 0.8]))
        .first()[0]
    )
    job.run(
        *deliver_to_inboxes(
            job, *[archive.rows.filter(archive.arrival < low) for archive in archives]
        )
    )
    with dying_at_commit(crashing_table, after=True):
        job.run(
            *deliver_to_inboxes(
                job,
                *[
                    archive.rows.filter(archive.arrival.between(low, high))
                    for archive in archives
                ],
            )
        )
    job.finish(
        *deliver_to_inboxes(
            job, *[archive.rows.filter(archive.arrival > high) for archive in archives]
        )
    )
    return cast_decimals_to_double(job.read())


def test_ingest(spark, folder, odd_dir, topic):
    job = TopicIngest(spark, folder)
    assert_matches_sql(
        run_with_simulated_crash(job, [topic], "messages"),
        sql.STREAM_INGEST_SQL,
        odd_dir,
    )
    assert_matches_sql(job.dead_letters.read(), sql.STREAM_DEAD_LETTERS_SQL, odd_dir)


def test_deduplication(spark, folder, odd_dir, topic):
    result = run_with_simulated_crash(
        TopicDeduplication(spark, folder), [topic], "transactions"
    )
    assert_matches_sql(result, sql.STREAM_DEDUP_SQL, odd_dir)


def test_metrics(spark, folder, odd_dir, topic, caplog):
    with caplog.at_level(logging.INFO, "fxtally"):
        result = run_with_simulated_crash(
            TopicMetrics(spark, folder), [topic], "topic_metrics"
        )
    assert_matches_sql(result, sql.STREAM_INGESTION_METRICS_SQL, odd_dir)
    batches = [
        record.args
        for record in caplog.records
        if record.name == "fxtally.streaming.job"
    ]
    assert [batch_id for _, batch_id, _, _ in batches] == [0, 1, 2]
    assert sum(row_count for _, _, row_count, _ in batches) == topic.rows.count()


@pytest.mark.parametrize(
    ("job_type", "crashing_table", "statement"),
    [
        (StreamingEnrichment, "enriched_messages", "STREAM_ENRICH_SQL"),
        (StreamingMonthlyReport, "monthly_country_report", "STREAM_MONTHLY_REPORT_SQL"),
        (StreamingMonthlyReport, "counted_users", "STREAM_MONTHLY_REPORT_SQL"),
        (DailyClose, "daily_totals", "STREAM_DAILY_TOTALS_SQL"),
    ],
)
def test_enriched_jobs(
    spark, folder, odd_dir, topic, static, job_type, crashing_table, statement
):
    result = run_with_simulated_crash(
        job_type(spark, folder, static), [topic], crashing_table
    )
    assert_matches_sql(result, getattr(sql, statement), odd_dir)


def test_ledger_match(spark, folder, odd_dir, inputs, topic):
    ledger = archive_by_timestamp(inputs["ledger_entries"], "updated_at")
    result = run_with_simulated_crash(
        LedgerMatch(spark, folder), [topic, ledger], "ledger_outcomes"
    )
    assert_matches_sql(result, sql.STREAM_LEDGER_MATCH_SQL, odd_dir)


def test_customer_upsert(spark, folder, odd_dir, inputs):
    job = StreamingCustomers(spark, folder)
    job.customers.register(inputs.customers)
    result = run_with_simulated_crash(
        job,
        [archive_by_timestamp(inputs["customer_updates"], "captured_at")],
        "customers",
    )
    assert_matches_sql(result, sql.STREAM_CUSTOMER_UPSERT_SQL, odd_dir)


def test_rate_changes(spark, folder, odd_dir, inputs):
    quotes = archive_by_hash(inputs["raw_exchange_rates"])
    result = run_with_simulated_crash(
        StreamingRateChanges(spark, folder), [quotes], "rate_changes"
    )
    assert_matches_sql(result, sql.STREAM_RATE_CHANGES_SQL, odd_dir)


def messages(spark, *rows: tuple):
    """Build synthetic January 2023 messages from (id, transaction day, arrival day) tuples."""
    records = []
    for key, transaction_day, arrival_day in rows:
        payload = {
            "transaction_id": key,
            "transaction_date": f"2023-01-{transaction_day:02d}",
            "amount": "5",
        }
        records.append(
            (key, 0, dt.datetime(2023, 1, arrival_day), None, json.dumps(payload))
        )
    return create_df(spark, schemas.MESSAGES, records)


def test_closed_day_is_emitted_once_and_evicted_from_state(spark, folder, static):
    job = DailyClose(spark, folder, static)
    job.run(*deliver_to_inboxes(job, messages(spark, (1, 1, 1), (2, 2, 2), (3, 9, 2))))
    assert job.read().isEmpty()

    queries = job.start(
        *deliver_to_inboxes(job, messages(spark, (4, 1, 2), (5, 1, 3), (6, 3, 3)))
    )
    for query in queries:
        query.awaitTermination()
    assert row_multiset(
        job.read().select(F.day("transaction_date"), "transaction_count")
    ) == row_multiset([(1, 2)])
    assert queries[0].lastProgress.stateOperators[0].numRowsTotal == 2
    assert row_multiset(
        job.set_aside.read().select("msg_offset", "reason")
    ) == row_multiset([(3, "early"), (5, "late")])


def entries(spark, *rows: tuple):
    """Build synthetic January 2023 ledger entries from (id, update day) tuples."""
    records = [
        (key, None, None, None, None, Decimal(5), dt.datetime(2023, 1, day))
        for key, day in rows
    ]
    return create_df(spark, schemas.LEDGER_ENTRIES, records)


def test_messages_stay_pending_while_ledger_stream_lags(spark, folder):
    job = LedgerMatch(spark, folder)
    job.run(
        *deliver_to_inboxes(
            job, messages(spark, (1, 1, 1), (2, 1, 1), (3, 20, 20)), entries(spark)
        )
    )
    assert job.read().isEmpty()

    streams = deliver_to_inboxes(
        job, messages(spark, (4, 21, 21)), entries(spark, (1, 2), (9, 10))
    )
    job.run(*streams)
    assert row_multiset(job.read().select("transaction_id", "outcome")) == row_multiset(
        [(1, "confirmed"), (2, "unconfirmed")]
    )
    job.finish(*streams)
    assert row_multiset(
        job.read().filter("transaction_id = 3").select("outcome")
    ) == row_multiset([("unconfirmed",)])


def test_ledger_match_handles_out_of_order_rows_without_data_loss(spark, folder):
    def get_outcomes() -> list[str]:
        return [
            row.outcome for row in job.table.read().orderBy("transaction_id").collect()
        ]

    job = LedgerMatch(spark, folder)
    job.run(
        *deliver_to_inboxes(
            job,
            messages(spark, (1, 1, 1), (2, 1, 1), (9, 20, 20)),
            entries(spark, (3, 2), (8, 20)),
        )
    )
    assert get_outcomes() == ["unconfirmed", "unconfirmed", "waiting"]

    # Messages and ledger entries arrive weeks late, including two entries for the same transaction.
    job.run(
        *deliver_to_inboxes(
            job,
            messages(spark, (3, 1, 1), (4, 1, 1)),
            entries(spark, (1, 1), (1, 2), (2, 5)),
        )
    )
    assert get_outcomes() == [
        "confirmed",
        "unconfirmed",
        "confirmed",
        "unconfirmed",
        "waiting",
    ]


def test_batch_and_state_sizes_stay_bounded_as_archive_grows(spark, folder, static):
    class InstrumentedDailyClose(DailyClose):
        def _log_batches(self, query, reported):
            self.batches += [
                batch for batch in query.recentProgress if batch.stateOperators
            ]
            return reported

    def measure_peak_sizes(days: int) -> tuple[int, int]:
        job = InstrumentedDailyClose(spark, f"{folder}/{days}", static)
        job.batches = []
        archive = messages(
            spark,
            *(
                (20 * day + n, day, day)
                for day in range(1, days + 1)
                for n in range(20)
            ),
        )
        totals = replay(
            job, [archive_by_timestamp(archive, "received_at")], batch_rows=80
        )
        assert row_multiset(totals.select("transaction_count")) == row_multiset(
            [(20,)] * (days - 2)
        )
        states = [batch.stateOperators[0] for batch in job.batches]
        peak_state_rows = max(
            state.numRowsTotal + state.numRowsRemoved for state in states
        )
        return max(batch.numInputRows for batch in job.batches), peak_state_rows

    for days in (5, 20):
        max_batch_rows, max_state_rows = measure_peak_sizes(days)
        # Each day's messages arrive together, and two days are always open in the state store.
        assert max_batch_rows <= 80 + 20 and max_state_rows <= max_batch_rows + 40
