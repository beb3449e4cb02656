"""Helpers for building small tables and comparing results with DuckDB."""

import math
import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fxtally.sinks.table import Snapshot, Table

# Simulate a very large input: disable broadcast joins and treat nearly every key as a hot key.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.fxtally.heavyKeyRows": "5",
}


def get_sample_data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def run_side_by_side(spark: SparkSession, runs: dict):
    """Run each (plan, data directory, settings) concurrently in its own session and yield the futures.

    On small tables, query planning dominates the runtime and leaves most cores idle.
    """

    def run_plan(plan, data_dir: str, values: dict[str, str]) -> pa.Table:
        session = spark.newSession()
        with settings(session, values):
            return plan(session, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    try:
        yield {key: pool.submit(run_plan, *args) for key, args in runs.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def create_arrow_table(schema: StructType, rows: list[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: list[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def row_multiset(rows: DataFrame | list[tuple]) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB query, and return the row count.

    Doubles are compared with a tolerance for rounding error.
    """
    with connect_duckdb(data_dir) as connection:
        expected = pa.table(connection.sql(sql))
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_is_close, row.values(), expected_row.values())
        ), (row, expected_row)
    return actual.num_rows


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def dying_at_commit(table_name: str, after: bool = False, skip: int = 0):
    """Raise ``SimulatedCrash`` once, before or after a commit to the named table, and assert it propagates."""
    original_commit = Table.commit
    commit_counter = count()

    def commit_with_crash(table: Table, staged: Snapshot) -> Snapshot:
        if not table.path.endswith(f"/{table_name}") or next(commit_counter) != skip:
            return original_commit(table, staged)
        if after:
            original_commit(table, staged)
        raise SimulatedCrash("power cut")

    with patch.object(Table, "commit", commit_with_crash), pytest.raises(
        Exception, match="power cut"
    ):
        yield
