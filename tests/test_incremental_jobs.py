import datetime as dt
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally import schemas
from fxtally.functions.money import cast_decimals_to_double
from fxtally.jobs.consolidate import Consolidation
from fxtally.jobs.customer_table import CustomerTable
from fxtally.jobs.history_repair import HISTORY_LAYOUT, merge_into_history
from fxtally.jobs.ledger_extract import LedgerExtract
from fxtally.jobs.rate_corrections import RateStore
from fxtally.model.history import historize
from fxtally.plans.incremental_sql import (
    MERGE_CUSTOMER_UPDATES_SQL,
    RESTATE_CORRECTED_RATES_SQL,
)
from fxtally.plans.inputs import Inputs
from fxtally.plans.loading_sql import MULTI_SOURCE_LOAD_SQL
from fxtally.plans.reports_sql import MONTHLY_COUNTRY_REPORT_SQL
from fxtally.sinks.table import Table
from fxtally.workspace import ParquetCheckpointer
from tests.support import assert_matches_sql, row_multiset, dying_at_commit, create_df


def test_history_merge_rewrites_only_partition_of_closed_row(spark, folder):
    def merge_transactions(*days: dt.date | None) -> set[str]:
        before = table.snapshot().writes
        rows = [(day and day.month, day, 1, "Alba", Decimal(1)) for day in days]
        with ParquetCheckpointer(spark) as checkpointer:
            merge_into_history(
                table, create_df(spark, schemas.FINAL_TABLE[:5], rows), checkpointer
            )
        after = table.snapshot().writes
        return {
            partition
            for partition, writes in before.items()
            if not set(writes) <= set(after.get(partition, []))
        }

    table = Table(spark, folder, HISTORY_LAYOUT)
    merge_transactions(*(dt.date(2022, month, 1) for month in (1, 2, 3, 7, 8)))
    assert merge_transactions(dt.date(2022, 9, 1)) == {"open"}
    assert merge_transactions(dt.date(2022, 5, 1)) == {"2022-07"}
    assert merge_transactions(None) == {"first"}
    intervals_df = table.read().select(
        "transaction_id", F.month("valid_from"), F.month("valid_to")
    )
    expected = [
        (None, None, 1),
        (1, 1, 2),
        (2, 2, 3),
        (3, 3, 5),
        (5, 5, 7),
        (7, 7, 8),
        (8, 8, 9),
        (9, 9, None),
    ]
    assert row_multiset(intervals_df) == row_multiset(expected)


def test_incremental_history_matches_full_rebuild_after_random_changes(
    spark, folder, either_plan
):
    rng = Random(1)
    table = Table(spark, folder, HISTORY_LAYOUT)
    rows_by_id = {}
    days = [
        None,
        dt.date(1970, 1, 1),
        dt.date(1999, 12, 31),
        dt.date(2000, 1, 1),
        dt.date(9999, 12, 31),
    ]
    days += [dt.date(2022, month, 1) for month in range(1, 7)] * 3

    def create_facts_df(transactions) -> DataFrame:
        return create_df(
            spark,
            schemas.FINAL_TABLE[:5],
            [row for rows in transactions for row in rows],
        )

    for batch_size in (900, 150, 150, 150):
        keys = rng.sample([None, *range(1500)], batch_size)
        removed = [rows_by_id.pop(key) for key in keys if key in rows_by_id]
        for key in keys[batch_size // 4 :]:
            row_prefix = key, rng.choice(days), rng.choice([None, *range(200)]), "Alba"
            rows_by_id[key] = [
                (*row_prefix, rng.choice([None, Decimal(1)]))
                for _ in range(rng.choice([1, 1, 3]))
            ]
        with ParquetCheckpointer(spark) as checkpointer:
            merge_into_history(
                table,
                create_facts_df(rows_by_id[key] for key in keys[batch_size // 4 :]),
                checkpointer,
                create_facts_df(removed),
            )
        assert row_multiset(table.read()) == row_multiset(
            historize(create_facts_df(rows_by_id.values()), heavy={})
        )


def test_ledger_extract_respects_cutoffs_and_applies_updates(spark, folder):
    def create_ledger_df(*entries: tuple):
        rows = [
            (
                key,
                dt.date(2023, month, 1),
                1,
                "in",
                "EUR",
                Decimal(month),
                dt.datetime(2023, month, 1),
            )
            for key, month in entries
        ]
        return create_df(spark, schemas.LEDGER_ENTRIES, rows)

    def read_extracted_rows():
        df = LedgerExtract(spark, folder).table.read()
        return row_multiset(df.select("transaction_id", "amount", "extract_run"))

    LedgerExtract(spark, folder).run(create_ledger_df((1, 1), (2, 2)), "2023-02-01")
    assert read_extracted_rows() == row_multiset([(1, 1, 1)])
    with dying_at_commit("ledger_entries", after=True):
        LedgerExtract(spark, folder).run(create_ledger_df((1, 1), (2, 2)))
    LedgerExtract(spark, folder).run(create_ledger_df((1, 1), (2, 2)))
    LedgerExtract(spark, folder).run(create_ledger_df((1, 3), (2, 2), (3, 2), (4, 1)))
    assert read_extracted_rows() == row_multiset([(1, 3, 3), (2, 2, 2), (3, 2, 3)])


def test_customer_changes_can_be_merged_in_any_order(spark, odd_dir, folder):
    inputs = Inputs(spark, odd_dir)
    customer_table = CustomerTable(spark, folder)
    updates_df = inputs["customer_updates"]
    customer_table.merge(updates_df.filter("changed_at >= '2022-12-01'"))
    customer_table.register(inputs.customers)
    customer_table.merge(updates_df.filter("changed_at < '2022-12-01'"))
    customer_table.merge(updates_df)
    assert_matches_sql(customer_table.read(), MERGE_CUSTOMER_UPDATES_SQL, odd_dir)


@pytest.mark.parametrize("interrupted", ["restated_amounts", "daily_rates"])
def test_corrections_are_audited_exactly_once(spark, odd_dir, folder, interrupted):
    inputs = Inputs(spark, odd_dir)
    rate_store = RateStore(spark, folder)
    rate_store.load(inputs.daily_rates)
    with dying_at_commit(interrupted, after=True):
        rate_store.correct(inputs["rate_corrections"], inputs.transactions)
    rate_store.correct(inputs["rate_corrections"], inputs.transactions)

    assert_matches_sql(
        cast_decimals_to_double(rate_store.restated.read()),
        RESTATE_CORRECTED_RATES_SQL,
        odd_dir,
    )
    rejected = row_multiset(rate_store.rejected.read())
    assert set(rejected.values()) == {1}
    invalid_df = inputs["rate_corrections"].filter(
        "from_currency = 'gbp' OR rate IS NULL"
    )
    assert set(row_multiset(invalid_df)) <= set(rejected)


def test_landing_sources_is_order_independent_and_idempotent(spark, odd_dir, folder):
    inputs = Inputs(spark, odd_dir)
    job = Consolidation(spark, folder)
    job.land("topic", inputs["transaction_messages"])
    assert row_multiset(
        job.consolidate().select("source_name", "source_count").distinct()
    ) == row_multiset([("topic", 1)])
    job.land("files", inputs["raw_transactions"])
    for _ in range(2):
        job.land("ledger", inputs["ledger_entries"])
    assert row_multiset(job.landed["files"].read()) == row_multiset(
        inputs["raw_transactions"]
    )
    assert_matches_sql(
        cast_decimals_to_double(job.consolidate()), MULTI_SOURCE_LOAD_SQL, odd_dir
    )
