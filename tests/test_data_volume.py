"""Tests for shuffle volume, write volume and per-task row counts in loads and merges."""

import datetime as dt
import re
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from fxtally import schemas
from fxtally.jobs import warehouse as tables
from fxtally.jobs.deliveries import merge_delivery
from fxtally.model.cleaning import (
    TRANSACTION_VALUE_COLUMNS,
    clean_transactions,
    type_transactions,
)
from fxtally.operators.dedup import distinct_rows, keep_first
from fxtally.plans.incremental import merge_late_history
from fxtally.quality.deliveries import find_discarded_versions
from fxtally.quality.validation import check_transactions
from fxtally.reports.monthly import monthly_report
from fxtally.sources.csv_files import RawTables
from fxtally.workspace import materialize
from tests.support import row_multiset, create_df, settings
from tests.test_plan_shapes import get_explain_output

SMALL_TASK_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.fxtally.heavyKeyRows": "100",
    "spark.fxtally.taskRows": "500",
}


@pytest.fixture(scope="module")
def raw(spark) -> RawTables:
    """Build synthetic data: 50 transactions a day for 60 days, 10% of them from one customer."""
    date_expr = "date_add(DATE '2023-01-01', int(id DIV 50))"
    exprs = (
        "id * 100",
        f"string({date_expr})",
        "if(id % 10 = 0, 0, id % 100)",
        "'in'",
        "'EUR'",
        "'1.50'",
        date_expr,
    )
    transactions_df = (
        spark.range(3000, numPartitions=1)
        .selectExpr(*exprs)
        .toDF(*schemas.RAW_TRANSACTIONS.names)
    )
    customers_df = create_df(
        spark, schemas.CUSTOMERS, [(key, "Alba", 30, None) for key in range(100)]
    )
    rates_df = create_df(
        spark,
        schemas.RAW_RATES,
        [(key, "GBP", "EUR", "2023-01-01", f"1.{key}") for key in (1, 2)],
    )
    return RawTables(customers_df, materialize(transactions_df), rates_df)


@contextmanager
def plans_written():
    """Capture the query plan of each Parquet write, keyed by output path."""
    plans, original_write = {}, DataFrameWriter.parquet

    def write_and_record(writer, path, **options):
        original_write(writer, path, **options)
        plans[path] = writer._df

    with patch.object(DataFrameWriter, "parquet", write_and_record):
        yield plans
    plans |= {path: get_explain_output(df) for path, df in plans.items()}


def get_file_row_counts(directory: str) -> list[int]:
    return [
        pq.read_metadata(file).num_rows for file in Path(directory).rglob("*.parquet")
    ]


@contextmanager
def rows_written():
    """Capture the row count of each Parquet write before its files can be cleaned up."""
    row_counts = {}
    original_write = DataFrameWriter.parquet

    def write_and_record(writer, path, **options):
        original_write(writer, path, **options)
        row_counts[path] = sum(get_file_row_counts(path.removeprefix("file:")))

    with patch.object(DataFrameWriter, "parquet", write_and_record):
        yield row_counts


def count_rebalanced_rows(plans: dict[str, str], table: str) -> int:
    return sum(
        sum(get_file_row_counts(path))
        for path, plan in plans.items()
        if f"/{table}/" in path and "REBALANCE" in plan
    )


def max_partition_rows(df: DataFrame) -> int:
    return max(row_multiset(df.select(F.spark_partition_id())).values())


def with_duplicates_and_null_ids(df: DataFrame) -> DataFrame:
    """Add exact duplicates, conflicting versions and many distinct rows with a null transaction ID."""
    subset_df = df.filter("customer_id = 7")
    null_id_df = df.withColumn("transaction_id", F.lit(None).cast("bigint"))
    return (
        df.union(subset_df)
        .union(subset_df.withColumn("amount", F.lit("0.5")))
        .union(null_id_df)
    )


def test_cleaning_scales_partitions_with_input_size(spark, raw):
    df = (
        with_duplicates_and_null_ids(raw.transactions)
        .drop("load_date")
        .withColumn("copies", F.lit(1))
    )
    expected_df = keep_first(
        type_transactions(df),
        ["transaction_id"],
        TRANSACTION_VALUE_COLUMNS,
        summed=["copies"],
    )
    with settings(spark, SMALL_TASK_SETTINGS):
        cleaned_df = clean_transactions(df, summed=["copies"])
        assert max_partition_rows(cleaned_df) <= 500
        assert row_multiset(cleaned_df) == row_multiset(expected_df)


def test_late_merge_rebalances_only_inserted_and_updated_rows(spark, raw, folder):
    for name, df in vars(raw).items():
        df.write.parquet(f"{folder}/raw_{name}.parquet")
    with settings(spark, SMALL_TASK_SETTINGS), plans_written() as plans:
        state_counts = row_multiset(
            merge_late_history(spark, folder, f"{folder}/out", "2023-03-01").select(
                "row_state"
            )
        )
    assert (state_counts["inserted",], state_counts["updated",]) == (50, 46)
    assert count_rebalanced_rows(plans, tables.FINAL_TABLE) == 50 + 46


def test_updating_one_transaction_does_not_shuffle_its_month_partition(
    spark, raw, folder
):
    warehouse = tables.Warehouse(spark, folder)
    warehouse.load({tables.TRANSACTIONS: raw.transactions})
    updated_df = raw.transactions.filter("transaction_id = 700").withColumn(
        "amount", F.lit("1")
    )
    with settings(spark, SMALL_TASK_SETTINGS), plans_written() as plans:
        merge_delivery(warehouse, updated_df, run=2)
    assert count_rebalanced_rows(plans, tables.TRANSACTIONS) == 1
    assert row_multiset(
        warehouse[tables.TRANSACTIONS].read().select("amount", "changed_run")
    ) == {(1.5, None): 2999, (1, 2): 1}


@pytest.mark.parametrize("users", [1500, 15_000])
def test_monthly_report_scales_partitions_for_distinct_user_count(spark, users):
    date_expr = "add_months(DATE '2023-01-01', int(id % 2)) AS transaction_date"
    exprs = (
        "id AS transaction_id",
        "id DIV 4 AS customer_id",
        "'Alba' AS country",
        date_expr,
        "2 AS amount_in_eur",
    )
    transactions_df = materialize(spark.range(4 * users).selectExpr(*exprs))
    with settings(spark, SMALL_TASK_SETTINGS):
        report_df = monthly_report(transactions_df)
        (num_partitions,) = re.findall(
            r"hashpartitioning\(.*customer_id#\d+L, (\d+)\)",
            get_explain_output(report_df),
        )
        assert 4 * users / int(num_partitions) <= 500
        assert row_multiset(report_df) == row_multiset(
            [
                (month, "Alba", users, 2 * users, 4 * users)
                for month in ("2023-01", "2023-02")
            ]
        )


def test_distinct_rows_preaggregates_hot_and_null_keys_before_repartitioning(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id DIV 6 END AS key"
    base_df = spark.range(6000).selectExpr(key_expr, "nullif(id % 5, 0) AS value")
    df = materialize(base_df.union(base_df))
    with settings(spark, SMALL_TASK_SETTINGS):
        distinct_df = distinct_rows(df, "key")
        assert re.search(
            r"REPARTITION_BY_NUM.*Union.*HashAggregate",
            get_explain_output(distinct_df),
            re.DOTALL,
        )
        assert max_partition_rows(distinct_df) <= 500
        assert row_multiset(distinct_df) == row_multiset(df.distinct())


def test_find_discarded_versions_counts_only_conflicting_ids(spark, raw):
    df = with_duplicates_and_null_ids(raw.transactions)
    null_id_count = df.filter("transaction_id IS NULL").distinct().count()
    with settings(spark, SMALL_TASK_SETTINGS), rows_written() as row_counts:
        discarded = row_multiset(find_discarded_versions(df))
    assert max(row_counts.values()) == 2 * 30 + null_id_count
    assert len(discarded) == 30 + null_id_count - 1
    assert discarded == row_multiset(find_discarded_versions(df))


def test_validation_does_not_shuffle_transactions_with_large_rate_file(spark, raw):
    quotes_df = spark.range(100_000).selectExpr("string(id % 30) AS to_currency")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert "hashpartitioning" not in get_explain_output(
            check_transactions(raw.transactions, quotes_df).with_reasons()
        )
