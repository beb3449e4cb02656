"""Physical plan assertions for optimizations that only matter on large tables."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from fxtally.model.enrichment import with_converted_amount, with_country
from fxtally.model.history import build_final_table, heavy_customers
from fxtally.plans.inputs import Inputs
from fxtally.reports.customers import rank_top_customers
from fxtally.reports.monthly import build_monthly_report
from fxtally.sinks.table import Table
from fxtally.sinks.upsert import materialize_and_find_matches
from fxtally.workspace import ParquetCheckpointer, materialize
from tests.support import LARGE_INPUT_SETTINGS, get_sample_data_dir, settings


@pytest.fixture(scope="module")
def inputs(spark) -> Inputs:
    return Inputs(spark, get_sample_data_dir("sf0.001"))


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_operators_after_scan(df: DataFrame, column: str) -> list[str]:
    """Return the operators from the file scan that reads ``column`` up to the plan root."""
    lines = [
        re.match(r"([ :+-]*)(.*)", line).groups()
        for line in get_explain_output(df).splitlines()
    ]
    (scan_index,) = [
        i
        for i, (_, op) in enumerate(lines)
        if op.startswith("FileScan") and column in op
    ]
    path = [lines[scan_index]]
    for indent, op in reversed(lines[:scan_index]):
        if len(indent) < len(path[-1][0]):
            path.append((indent, op))
    return [op for _, op in path]


def find_shuffle_indices(operators: list[str]) -> list[int]:
    return [i for i, op in enumerate(operators) if op.startswith("Exchange")]


def test_cleaning_prunes_columns_and_partially_deduplicates_before_single_shuffle(
    inputs,
):
    operators = get_operators_after_scan(inputs.transactions, "transaction_id")
    (shuffle_index,) = find_shuffle_indices(operators)
    assert (
        "load_date" not in operators[0]
        and "partial_min" in operators[shuffle_index - 1]
    )


def test_small_lookup_joins_do_not_shuffle_transactions(inputs):
    joined_df = with_country(inputs.stored_transactions, inputs.customers)
    assert not find_shuffle_indices(
        get_operators_after_scan(
            with_converted_amount(joined_df, inputs.eur_rates), "transaction_id"
        )
    )


def test_tables_above_threshold_are_not_broadcast(spark, inputs):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        converted_df = with_converted_amount(
            inputs.stored_transactions, inputs.eur_rates
        )
        assert "Broadcast" not in get_explain_output(
            build_monthly_report(converted_df, inputs.customers)
        )


@pytest.mark.parametrize("split", [False, True])
def test_history_and_large_customer_join_share_one_shuffle(spark, inputs, split):
    transactions = inputs.stored_transactions
    rates = inputs.eur_rates
    customers = materialize(
        spark.range(400_000).selectExpr("id AS customer_id", "string(id) AS country")
    )
    with settings(
        spark, LARGE_INPUT_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "1m"}
    ):
        final_df = build_final_table(
            transactions,
            customers,
            rates,
            heavy_customers(transactions) if split else {},
        )
        operators = get_operators_after_scan(final_df, "transaction_id")
    (shuffle_index,) = find_shuffle_indices(operators)
    assert ("_block" in operators[shuffle_index]) == split
    assert any(op.startswith("SortMergeJoin") for op in operators[shuffle_index:])


def test_top_customers_applies_partial_window_limit_before_shuffle(inputs):
    plan = get_explain_output(rank_top_customers(inputs.converted, inputs.customers))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_upsert_pushes_down_key_range_filter(spark, folder):
    table = Table(spark, folder)
    table.replace(spark.range(100))
    with ParquetCheckpointer(spark) as checkpointer:
        _, matches = materialize_and_find_matches(
            table, spark.range(40, 50), ["id"], checkpointer
        )
        assert (
            "GreaterThanOrEqual(id,40), LessThanOrEqual(id,49)"
            in get_explain_output(matches, "formatted")
        )
