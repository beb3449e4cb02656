"""Tests for merge I/O cost and the data visible to readers after a warehouse load."""

import datetime as dt
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from fxtally import schemas
from fxtally.jobs.customer_table import CustomerTable
from fxtally.jobs.quarantine import ValidatedTransactions
from fxtally.plans.catalog import PLANS
from fxtally.plans.inputs import Inputs
from fxtally.sinks.table import Table, partition_by_range
from fxtally.sinks.upsert import materialize_and_find_matches
from fxtally.workspace import ParquetCheckpointer
from tests.support import LARGE_INPUT_SETTINGS, row_multiset, create_df, settings


def get_row_counts_by_file(folder: str) -> dict[Path, int]:
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(folder).rglob("*.parquet")
    }


@contextmanager
def partitions_read(table: Table):
    scanned_partitions = set()
    original_scan = table._scan

    def record_scan(snapshot, partitions):
        scanned_partitions.update(snapshot.writes if partitions is None else partitions)
        return original_scan(snapshot, partitions)

    with patch.object(table, "_scan", record_scan), patch.object(table, "expose"):
        yield scanned_partitions


def test_match_lookup_prunes_partitions_despite_outlying_key(spark, folder):
    table = Table(spark, folder, partition_by_range("id", 1000))
    table.replace(spark.range(20_000))
    with ParquetCheckpointer(spark) as checkpointer:
        _, matches = materialize_and_find_matches(
            table,
            spark.range(19_990, 20_100).union(spark.range(5, 6)),
            ["id"],
            checkpointer,
        )
        assert len([file for file in matches.inputFiles() if folder in file]) == 2
        assert row_multiset(matches) == row_multiset(
            [(key,) for key in (5, *range(19_990, 20_000))]
        )
        plan = matches._jdf.queryExecution().optimizedPlan().toString()
        assert "<= 5)" in plan and ">= 19990)" in plan


def test_customer_changes_are_appended_then_compacted(spark, folder):
    def merge_updates(change_id: int, num_customers: int) -> int:
        now = dt.datetime(2023, 1, change_id)
        files_before = get_row_counts_by_file(folder)
        rows = [
            (change_id, key, "update", now, now, "Nord", 1, None)
            for key in range(num_customers)
        ]
        table.merge(create_df(spark, schemas.CUSTOMER_UPDATES, rows))
        return sum(
            row_count
            for file, row_count in get_row_counts_by_file(folder).items()
            if file not in files_before
        )

    table = CustomerTable(spark, folder)
    table.register(
        create_df(
            spark, schemas.CUSTOMERS, [(key, "Alba", 1, None) for key in range(1000)]
        )
    )
    assert (merge_updates(1, 23), merge_updates(2, 200)) == (23, 200)
    assert row_multiset(table.read().select("last_change_id")) == {
        (None,): 800,
        (2,): 200,
    }
    merge_updates(3, 50)
    assert table.table.read().count() == 1000
    assert row_multiset(table.read().select("last_change_id")) == {
        (None,): 800,
        (2,): 150,
        (3,): 50,
    }


def test_validation_either_accepts_or_quarantines_each_row(spark, odd_dir, folder):
    inputs = Inputs(spark, odd_dir)
    validated = ValidatedTransactions(spark, folder)
    raw_df = inputs["raw_transactions"]
    with patch.object(
        type(raw_df), "count", side_effect=AssertionError("a second scan")
    ):
        validated.screen(raw_df, inputs["raw_exchange_rates"])
    assert validated.accepted().schema[:6] == schemas.TRANSACTIONS
    assert (
        validated.accepted().dropna().count() + validated.quarantined().count()
        == raw_df.count()
    )


@pytest.mark.parametrize("name", ["star_schema_load", "stream_enrich"])
def test_job_cleans_up_scratch_data_after_writing_output(spark, odd_dir, folder, name):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("scratch-*"))
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert PLANS[name](spark, odd_dir, folder).count()
    assert set(checkpoint_dir.glob("scratch-*")) == paths_before
