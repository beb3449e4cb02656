"""Batch commands for loading a warehouse and exporting its tables."""

from argparse import Namespace

from fxtally.cli.common import add_command, add_key_value_option, session
from fxtally.functions.periods import as_date
from fxtally.jobs.batch import run_etl
from fxtally.jobs.deliveries import merge_delivery, roll_back_deliveries
from fxtally.jobs.landing import run_landing_etl
from fxtally.jobs.ledger_extract import LedgerExtract
from fxtally.jobs.master_data import apply_master_data
from fxtally.jobs.quarantine import BRANCH_FILES, IntakeTables
from fxtally.jobs.warehouse import (
    FINAL_TABLE,
    MONTHLY_REPORT,
    RATE_REPORT,
    TABLE_NAMES,
    Warehouse,
)
from fxtally.schemas import TRANSACTION_FILE
from fxtally.sinks.csv_export import export_csv
from fxtally.sources.csv_files import read_csv
from fxtally.sources.database import read_database_table
from fxtally.sources.landing import read_landing_lines
from fxtally.sources.parquet import read_table


def add_commands(subparsers) -> None:
    etl = add_command(subparsers, "etl", _run_etl)
    etl.add_argument(
        "--input",
        required=True,
        help="holds customer.csv, transaction.csv, exchange_rate.csv",
    )
    etl.add_argument(
        "--start-date", required=True, type=as_date, help="first day of the rate report"
    )
    etl.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that the last run finished",
    )
    etl.add_argument(
        "--failure-limit",
        type=float,
        metavar="SHARE",
        help="of a table's rows that may break a rule",
    )
    etl.add_argument(
        "--own-headers", action="store_true", help="read each file by its own header"
    )
    etl.add_argument(
        "--allow-rejects",
        action="store_true",
        help="the same, and set malformed lines aside",
    )

    merge = add_command(subparsers, "merge", _run_merge)
    merge.add_argument("--input", required=True, help="the delivered file or folder")
    merge.add_argument(
        "--run", required=True, type=int, help="number recorded on the rows it changes"
    )

    withdraw = add_command(subparsers, "withdraw", _run_withdraw)
    withdraw.add_argument("days", nargs="+", type=as_date, metavar="LOAD_DATE")
    withdraw.add_argument(
        "--data",
        required=True,
        help="holds all loaded rows as raw_transactions.parquet",
    )

    restate = add_command(subparsers, "restate", _run_restate)
    restate.add_argument(
        "--data",
        required=True,
        help="holds customer_updates and rate_corrections as Parquet",
    )

    for load_parser in (etl, merge, withdraw, restate):
        load_parser.add_argument("--output", required=True, help="the warehouse folder")
        load_parser.add_argument(
            "--database",
            help="also publish the tables as views in this metastore database",
        )
    for csv_parser in (etl, merge):
        csv_parser.add_argument(
            "--separator", default=",", help="the character between fields"
        )
        csv_parser.add_argument(
            "--multi-line", action="store_true", help="let quoted values span lines"
        )

    intake = add_command(subparsers, "intake", _run_intake)
    intake.add_argument("kind", choices=BRANCH_FILES)
    intake.add_argument(
        "--input",
        required=True,
        help="holds the files in a folder named like their kind",
    )
    intake.add_argument(
        "--output", required=True, help="gets the tables accepted and quarantine"
    )

    extract = add_command(subparsers, "extract", _run_extract)
    extract.add_argument("--url", required=True, help="the JDBC address")
    extract.add_argument("--table", required=True)
    extract.add_argument(
        "--key", default="transaction_id", help="numeric column that splits the read"
    )
    extract.add_argument("--connections", type=int, default=8)
    extract.add_argument(
        "--cutoff", help="leave rows written at or after this time to the next run"
    )
    extract.add_argument(
        "--output", required=True, help="gets the lake table and the stored cutoff"
    )
    add_key_value_option(extract, "--option", "for the JDBC reader")

    export = add_command(subparsers, "export", _run_export)
    export.add_argument("--to", required=True, metavar="PATH")
    export.add_argument(
        "--single-file", action="store_true", help="for small tables only"
    )
    export.add_argument(
        "--overwrite", action="store_true", help="move an earlier export aside"
    )

    push = add_command(subparsers, "push", _run_push)
    push.add_argument(
        "--format", required=True, help="a connector on the classpath, such as jdbc"
    )
    push.add_argument(
        "--append", action="store_true", help="add to a target that exists already"
    )
    add_key_value_option(push, "--option", "for the connector")

    sql = add_command(subparsers, "sql", _sql)
    sql.add_argument("statement")
    sql.add_argument("--rows", type=int, default=20, help="how many to show")

    tidy = add_command(subparsers, "tidy", _run_tidy)
    tidy.add_argument(
        "--database", help="where the tables are published, so that the views follow"
    )

    for read_parser in (export, push, sql, tidy):
        read_parser.add_argument(
            "--warehouse", required=True, help="the folder that etl wrote"
        )
    for export_parser in (export, push):
        export_parser.add_argument(
            "--table", default=FINAL_TABLE, choices=TABLE_NAMES, metavar="NAME"
        )


def _run_etl(arguments: Namespace) -> None:
    """Run the batch job on a folder of CSV files."""
    job_args = (
        arguments.input,
        arguments.output,
        arguments.start_date,
        arguments.resume,
        arguments.failure_limit,
    )
    if arguments.own_headers or arguments.allow_rejects:
        if arguments.multi_line or arguments.separator != ",":
            arguments.refuse(
                "files with their own headers hold one comma-separated record per line"
            )
        warehouse = run_landing_etl(
            session(arguments), *job_args, arguments.allow_rejects
        )
    else:
        warehouse = run_etl(
            session(arguments),
            *job_args,
            separator=arguments.separator,
            multi_line=arguments.multi_line
        )
    _publish_if_requested(warehouse, arguments)
    for name in (FINAL_TABLE, MONTHLY_REPORT, RATE_REPORT):
        print(name)
        warehouse[name].read().show()


def _run_merge(arguments: Namespace) -> None:
    """Merge a CSV delivery of transactions into a warehouse."""
    warehouse = Warehouse(session(arguments), arguments.output)
    delivery = read_csv(
        warehouse.spark,
        arguments.input,
        TRANSACTION_FILE,
        arguments.separator,
        arguments.multi_line,
    )
    merge_delivery(warehouse, delivery, arguments.run)
    _publish_if_requested(warehouse, arguments)


def _run_withdraw(arguments: Namespace) -> None:
    """Roll back a warehouse's deliveries for the given load dates."""
    warehouse = Warehouse(session(arguments), arguments.output)
    roll_back_deliveries(
        warehouse,
        read_table(warehouse.spark, arguments.data, "raw_transactions"),
        arguments.days,
    )
    _publish_if_requested(warehouse, arguments)


def _run_restate(arguments: Namespace) -> None:
    """Apply customer updates and rate corrections to a warehouse."""
    warehouse = Warehouse(session(arguments), arguments.output)
    updates = (
        read_table(warehouse.spark, arguments.data, name)
        for name in ("customer_updates", "rate_corrections")
    )
    apply_master_data(warehouse, *updates)
    _publish_if_requested(warehouse, arguments)


def _run_intake(arguments: Namespace) -> None:
    """Parse branch files with differing headers and quarantine malformed lines."""
    intake = IntakeTables(session(arguments), arguments.output)
    intake.parse_branch_files(
        read_landing_lines(intake.spark, arguments.input), arguments.kind
    )


def _run_extract(arguments: Namespace) -> None:
    """Extract ledger rows written since the last run from the operational database."""
    spark = session(arguments)
    jdbc_args = arguments.url, arguments.table, arguments.key, arguments.connections
    ledger = read_database_table(spark, *jdbc_args, **dict(arguments.option))
    LedgerExtract(spark, arguments.output).run(ledger, arguments.cutoff)


def _run_export(arguments: Namespace) -> None:
    """Write a warehouse table as pipe-delimited CSV."""
    df = _open_warehouse(arguments)[arguments.table].read()
    export_csv(
        df,
        arguments.to,
        single_file=arguments.single_file,
        overwrite=arguments.overwrite,
    )


def _run_push(arguments: Namespace) -> None:
    """Write a warehouse table to an external warehouse through its Spark connector."""
    writer = (
        _open_warehouse(arguments)[arguments.table]
        .read()
        .write.format(arguments.format)
    )
    writer.mode("append" if arguments.append else "errorifexists").options(
        **dict(arguments.option)
    ).save()


def _sql(arguments: Namespace) -> None:
    """Query a warehouse's tables by name."""
    warehouse = _open_warehouse(arguments)
    warehouse.expose()
    warehouse.spark.sql(arguments.statement).show(arguments.rows, truncate=False)


def _run_tidy(arguments: Namespace) -> None:
    """Compact a warehouse between loads and list its unreferenced folders."""
    warehouse = _open_warehouse(arguments)
    unreferenced_paths = warehouse.tidy()
    _publish_if_requested(warehouse, arguments)
    print(*unreferenced_paths, sep="\n")


def _open_warehouse(arguments: Namespace) -> Warehouse:
    return Warehouse(session(arguments), arguments.warehouse)


def _publish_if_requested(warehouse: Warehouse, arguments: Namespace) -> None:
    if arguments.database:
        warehouse.publish(arguments.database)
