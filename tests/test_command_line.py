import datetime as dt
import json
import re
from pathlib import Path

import pytest

from fxtally import schemas
from fxtally.cli import main
from fxtally.jobs import warehouse as tables
from fxtally.jobs.ledger_extract import LedgerExtract
from fxtally.jobs.quarantine import IntakeTables
from fxtally.jobs.warehouse import Warehouse
from fxtally.plans.catalog import PLANS
from fxtally.sinks.table import Table
from fxtally.sources.csv_files import read_csv
from fxtally.sources.parquet import read_table
from fxtally.streaming.master_data import StreamingCustomers
from tests.csv_input import EXPECTED_REPORT, TRANSACTION_HEADER, write_input_files
from tests.odd_data import write_tables
from tests.support import row_multiset, create_df, get_sample_data_dir

START_DATE_ARGS = ["--start-date", "2023-01-01"]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    base_dir = tmp_path_factory.mktemp("warehouse")
    main(
        [
            "etl",
            "--input",
            write_input_files(base_dir),
            "--output",
            f"{base_dir}/out",
            *START_DATE_ARGS,
        ]
    )
    return Warehouse(spark, f"{base_dir}/out")


def test_etl_then_merge_and_tidy(spark, tmp_path, capsys):
    spark.sql("CREATE DATABASE payments")
    common_args = [
        "--output",
        str(tmp_path / "out"),
        "--database",
        "payments",
        "--multi-line",
    ]
    main(
        ["etl", "--input", write_input_files(tmp_path), *common_args, *START_DATE_ARGS]
    )
    assert "Alba" in capsys.readouterr().out
    assert row_multiset(
        spark.table("payments.monthly_country_report").drop("period")
    ) == row_multiset(EXPECTED_REPORT)

    late_file = tmp_path / "late.csv"
    late_file.write_text(
        TRANSACTION_HEADER + "2,1,2023-01-01,out,EUR,1\n3,1,2023-01-02,in,EUR,2\n"
    )
    main(["merge", "--input", str(late_file), *common_args, "--run", "2"])
    assert row_multiset(
        spark.table("payments.monthly_country_report").drop("period")
    ) == row_multiset([("2023-01", "Alba", 1, 3, 13)])
    runs_df = spark.table("payments.transactions").select(
        "transaction_id", "inserted_run", "changed_run"
    )
    assert row_multiset(runs_df) == row_multiset(
        [(1, None, None), (2, None, 2), (3, 2, 2)]
    )

    main(["tidy", "--warehouse", str(tmp_path / "out")])
    unused_dirs = [Path(line) for line in capsys.readouterr().out.splitlines()]
    rewritten_tables = {tables.TRANSACTIONS, tables.FINAL_TABLE, tables.MONTHLY_REPORT}
    assert {
        path.relative_to(tmp_path / "out").parts[0] for path in unused_dirs
    } == rewritten_tables
    assert all(path.is_dir() for path in unused_dirs)


def test_query_export_and_push(spark, warehouse, folder, capsys):
    source_args = ["--warehouse", warehouse.path]
    expected = row_multiset(warehouse[tables.FINAL_TABLE].read())
    main(
        [
            "sql",
            *source_args,
            "SELECT upper(country) || count(*) FROM customer_transactions GROUP BY country",
        ]
    )
    assert "ALBA2" in capsys.readouterr().out
    main(["export", *source_args, "--to", f"{folder}/csv", "--single-file"])
    assert (
        row_multiset(read_csv(spark, f"{folder}/csv", schemas.FINAL_TABLE, "|"))
        == expected
    )
    main(["push", *source_args, "--format", "orc", "--option", f"path={folder}/orc"])
    assert row_multiset(spark.read.orc(f"{folder}/orc")) == expected


def test_intake_loads_branch_files_and_quarantines_malformed_lines(spark, tmp_path):
    (tmp_path / "in" / "customer").mkdir(parents=True)
    # The last line is intentionally malformed.
    (tmp_path / "in" / "customer" / "north.csv").write_text(
        'country,customer_id\n"A, B",1\n"open,2\n'
    )
    main(
        [
            "intake",
            "customer",
            "--input",
            f"{tmp_path}/in",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    intake = IntakeTables(spark, f"{tmp_path}/out")
    assert row_multiset(intake.accepted.read()) == row_multiset(
        [(1, "A, B", None, None)]
    )
    assert row_multiset(intake.quarantine.read().drop("line_no")) == row_multiset(
        [("customer/north.csv", '"open,2')]
    )


def test_extract_reads_rows_before_cutoff(spark, folder):
    # Derby ships with Spark and runs in-process, so it needs no server or port.
    spark._jvm.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")
    url = "jdbc:derby:memory:commands;create=true"
    ledger_df = read_table(spark, get_sample_data_dir("sf0.001"), "ledger_entries")
    ledger_df.write.jdbc(url, "ledger")
    source_args = ["--url", url, "--table", "ledger", "--key", '"transaction_id"']
    main(["extract", *source_args, "--cutoff", "2023-03-01", "--output", folder])
    extracted_df = LedgerExtract(spark, folder).table.read().drop("extract_run")
    assert row_multiset(extracted_df) == row_multiset(
        ledger_df.filter("updated_at < '2023-03-01'")
    )


def test_stream_resumes_from_checkpoint(spark, warehouse, folder):
    path_args = [
        "--inbox",
        f"{folder}/inbox",
        "--warehouse",
        warehouse.path,
        "--output",
        f"{folder}/out",
    ]
    for key in (1, 2):
        # Synthetic test message.
        body = {
            "transaction_id": key,
            "transaction_date": "2023-01-01",
            "currency": "GBP",
            "amount": "5",
        }
        message = (
            key,
            0,
            dt.datetime(2023, 1, 1),
            None,
            json.dumps(body | {"customer_id": 1}),
        )
        create_df(spark, schemas.MESSAGES, [message]).write.mode("append").parquet(
            f"{folder}/inbox"
        )
        main(["stream", "enrich", *path_args])
    enriched_df = Table(spark, f"{folder}/out/enriched_messages").read()
    amounts_df = enriched_df.select("transaction_id", "country", "amount_in_eur")
    assert row_multiset(amounts_df) == row_multiset([(1, "Alba", 6), (2, "Alba", 6)])


def test_customer_stream_bootstraps_from_warehouse(spark, warehouse, folder):
    now = dt.datetime(2023, 1, 1)
    change = (5, 2, "insert", now, now, "Nord", None, None)
    create_df(spark, schemas.CUSTOMER_UPDATES, [change]).write.parquet(
        f"{folder}/inbox"
    )
    path_args = [
        "--inbox",
        f"{folder}/inbox",
        "--warehouse",
        warehouse.path,
        "--output",
        f"{folder}/out",
    ]
    main(["stream", "customers", *path_args])
    customers_df = StreamingCustomers(spark, f"{folder}/out").read()
    assert row_multiset(
        customers_df.select("country", "last_change_id")
    ) == row_multiset([("Alba", None), ("Nord", 5)])


def test_list_and_run_plans(spark, folder, capsys):
    main(["plans"])
    assert capsys.readouterr().out.count("\n") == 2 * len(PLANS)
    plan_args = [
        "--data",
        get_sample_data_dir("sf0.001"),
        "--set",
        "target=USD",
        "--set",
        "decimals=0",
    ]
    main(["plan", "currency_cross_rates", *plan_args, "--save", f"{folder}/out"])
    saved_df = spark.read.parquet(f"{folder}/out").dropna()
    assert row_multiset(
        saved_df.selectExpr("to_currency", "abs(rate % 1)").distinct()
    ) == row_multiset([("USD", 0)])


def test_plan_runs_against_warehouse(spark, warehouse, folder):
    main(
        [
            "plan",
            "monthly_country_report",
            "--warehouse",
            warehouse.path,
            "--save",
            f"{folder}/out",
        ]
    )
    assert row_multiset(spark.read.parquet(f"{folder}/out")) == row_multiset(
        EXPECTED_REPORT
    )


def test_withdraw_and_restate(spark, tmp_path):
    output_args = ["--output", f"{tmp_path}/out"]
    start_time = dt.datetime(2023, 1, 1)
    late_load_date = dt.date(2023, 1, 3)
    main(
        [
            "etl",
            "--input",
            write_input_files(tmp_path),
            *output_args,
            *START_DATE_ARGS,
            "--allow-rejects",
        ]
    )
    data_dir = write_tables(
        tmp_path,
        raw_transactions=[
            (1, "2023-01-01", 1, "in", "GBP", "10", start_time.date()),
            (2, *[None] * 5, late_load_date),
        ],
        customer_updates=[(1, 1, "update", start_time, start_time, "Nord", None, None)],
        rate_corrections=[(9, "GBP", "EUR", "2023-01-01", "2", start_time)],
    )
    main(["withdraw", str(late_load_date), "--data", data_dir, *output_args])
    assert row_multiset(
        spark.table(tables.MONTHLY_REPORT).drop("period")
    ) == row_multiset([("2023-01", "Alba", 1, 1, 12)])
    main(["restate", "--data", data_dir, *output_args])
    assert row_multiset(
        spark.table(tables.MONTHLY_REPORT).drop("period")
    ) == row_multiset([("2023-01", "Nord", 1, 1, 20)])


def test_every_plan_is_documented():
    guide = (Path(__file__).parent.parent / "docs" / "plans.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", guide, re.MULTILINE)) == sorted(PLANS)


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("etl --input a --output b --start-date 2023-02-30", "--start-date"),
        ("stream history --inbox a --output b", "needs --warehouse"),
        ("stream ledger-match --inbox a --output b", "takes 2 of"),
        (
            "stream customers --kafka a b --output c",
            "does not read the transaction topic",
        ),
        ("plan currency_usage --data a --set target", "not NAME=VALUE"),
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(capsys, line, complaint):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())
    assert complaint in capsys.readouterr().err.splitlines()[-1]
