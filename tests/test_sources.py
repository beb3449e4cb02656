import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fxtally import schemas
from fxtally.jobs.ledger_extract import LedgerExtract
from fxtally.sources.csv_files import read_csv, read_csv_inferred
from fxtally.sources.database import read_database_table
from fxtally.sources.landing import read_landing_lines
from fxtally.sources.parquet import read_table, repartition_small_scan
from fxtally.sources.topic import from_kafka_records
from tests.support import row_multiset, create_df, get_sample_data_dir, settings

ID_NAME_SCHEMA = schemas.build_schema(id=schemas.BIGINT, name=schemas.TEXT)


def write_csv_file(tmp_path: Path, text: str) -> str:
    path = tmp_path / "input.csv"
    path.write_bytes(text.encode())
    return str(path)


def test_read_table_rejects_missing_path_and_schema_mismatch(spark, folder):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, folder, "country_currencies")
    create_df(spark, "country string", []).write.parquet(
        f"{folder}/a/country_currencies.parquet"
    )
    with pytest.raises(schemas.SchemaError, match="lacks the columns currency"):
        read_table(spark, f"{folder}/a", "country_currencies")
    create_df(spark, "country string, currency int", []).write.parquet(
        f"{folder}/b/country_currencies.parquet"
    )
    with pytest.raises(schemas.SchemaError, match="currency as int"):
        read_table(spark, f"{folder}/b", "country_currencies")


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = write_csv_file(tmp_path, '﻿name,note,id\r\n"a,b",x,1\r\n"",y,2\r\n,z,\r\n')
    assert row_multiset(read_csv(spark, path, ID_NAME_SCHEMA)) == row_multiset(
        [(1, "a,b"), (2, ""), (None, None)]
    )


def test_csv_with_missing_column_raises_schema_error(spark, tmp_path):
    with pytest.raises(schemas.SchemaError, match="name"):
        read_csv(spark, write_csv_file(tmp_path, "id\n1\n"), ID_NAME_SCHEMA)


# The malformed records are synthetic.
@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize(
    "record", ["1", "1,a,b,x", '1,a,"x', '1,a"b,x"', '1,"a"b,x', "name,id,note"]
)
def test_malformed_csv_record_raises_even_on_count(spark, tmp_path, record, multi_line):
    path = write_csv_file(tmp_path, f"id,name,note\n{record}\n2,b,y\n")
    with pytest.raises(Exception, match="malformed"):
        read_csv(spark, path, ID_NAME_SCHEMA, multi_line=multi_line).count()


def test_csv_type_mismatch_raises(spark, tmp_path):
    with pytest.raises(Exception, match="malformed id: one"):
        read_csv(
            spark, write_csv_file(tmp_path, "id,name\none,a\n"), ID_NAME_SCHEMA
        ).collect()


def test_multiline_csv_preserves_embedded_newlines_with_crlf_endings(spark, tmp_path):
    path = write_csv_file(tmp_path, 'id,"name"\r\n1,"a\r\nb\nc\r"\r\n2,d\r\n')
    assert row_multiset(
        read_csv(spark, path, ID_NAME_SCHEMA, multi_line=True)
    ) == row_multiset([(1, "a\r\nb\nc\r"), (2, "d")])
    with pytest.raises(Exception, match="malformed"):
        read_csv(spark, path, ID_NAME_SCHEMA).collect()


def generate_numbered_lines(count: int) -> list[str]:
    return [f"{number},{number:030d}" for number in range(count)]


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize("count", [1000, 200_000])
def test_mixed_line_endings_parse_consistently_across_file_sizes(
    spark, tmp_path, count, multi_line
):
    line_endings = [("\n", "\r\n"), ("\r\n", "\n"), ("\r", "\r"), ("\n   \n\n", "\n")]
    for index, (header_eol, row_eol) in enumerate(line_endings):
        text = f"id,name{header_eol}{row_eol.join(generate_numbered_lines(count))}{row_eol}"
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    df = read_csv(spark, str(tmp_path), ID_NAME_SCHEMA, multi_line=multi_line)
    totals = df.selectExpr(
        "count(*)", "sum(id)", "every(name <=> lpad(id, 30, '0'))"
    ).first()
    assert totals == (4 * count, 4 * sum(range(count)), True)


@pytest.mark.parametrize(
    "last_name", ['say "x"', "two\nlines", "many\n\n" * 20_000], ids=len
)
def test_large_multiline_csv_is_split_across_partitions(
    spark, either_plan, tmp_path, last_name
):
    names = [f"{n:60d}," for n in range(2000)] + [last_name, "", last_name]
    escaped_names = [name.replace('"', '""') for name in names]
    path = write_csv_file(
        tmp_path,
        "id,name\n"
        + "".join(f'{n},"{name}"\n' for n, name in enumerate(escaped_names)),
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "30k",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        df = read_csv(spark, path, ID_NAME_SCHEMA, multi_line=True)
        result = df.withColumn("task", F.spark_partition_id()).toArrow().sort_by("id")
    assert result["name"].to_pylist() == names
    assert len(result["task"].unique()) > 1


def test_small_file_is_repartitioned_evenly_across_cores(spark, folder):
    df = spark.range(120_000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 0, xxhash64(id)) AS value"
    )
    df.write.parquet(f"{folder}/small.parquet")
    repartitioned_df = repartition_small_scan(read_table(spark, folder, "small"))
    partition_sizes = row_multiset(repartitioned_df.select(F.spark_partition_id()))
    assert (
        len(partition_sizes) == spark.sparkContext.defaultParallelism
        and max(partition_sizes.values()) < 25_000
    )
    assert (
        partition_sizes.total() == 120_000 and repartitioned_df.exceptAll(df).isEmpty()
    )


def test_csv_types_can_be_inferred(spark, tmp_path):
    path = write_csv_file(
        tmp_path, "a,b,c,d,e\n1,1.5,2023-01-05,2023-01-05 10:00:00,x\n"
    )
    df = read_csv_inferred(spark, path)
    assert [dtype for _, dtype in df.dtypes] == [
        "int",
        "double",
        "date",
        "timestamp_ntz",
        "string",
    ]
    assert row_multiset(df) == row_multiset(
        [(1, 1.5, dt.date(2023, 1, 5), dt.datetime(2023, 1, 5, 10), "x")]
    )


def test_landing_line_order_is_preserved_across_splits(spark, tmp_path):
    files = {
        "customer/a b+é.csv": ["head", "", "x"],
        "transaction/long.csv": [str(n) for n in range(30_000)],
    }
    for name, lines in files.items():
        path = tmp_path / "landing zone é" / name
        path.parent.mkdir(parents=True)
        path.write_text("\n".join(lines) + "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        lines = (
            read_landing_lines(spark, str(tmp_path / "landing zone é"))
            .orderBy("line_no")
            .collect()
        )
    assert {
        name: [row.line_text for row in lines if row.file_name == name]
        for name in files
    } == files


def test_kafka_records_are_converted_to_message_schema(spark):
    received_at = dt.datetime(2023, 1, 1, 23, 30, 0, 1)
    records = create_df(
        spark,
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
        [(b"7", "é".encode(), 2, 40, received_at.replace(tzinfo=dt.UTC))],
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        messages = schemas.enforce_schema(
            from_kafka_records(records), schemas.MESSAGES, "topic"
        )
        assert row_multiset(messages) == row_multiset([(40, 2, received_at, "7", "é")])


def test_ledger_is_extracted_over_parallel_jdbc_connections(spark, folder):
    # Derby ships with Spark and runs in-process, so it needs no server or port.
    spark._jvm.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")
    url = "jdbc:derby:memory:operations;create=true"
    ledger = read_table(spark, get_sample_data_dir("sf0.001"), "ledger_entries")
    ledger.write.jdbc(url, "ledger")

    source = read_database_table(
        spark, url, "ledger", '"transaction_id"', connections=3
    )
    assert source.select(F.spark_partition_id()).distinct().count() == 3
    extract = LedgerExtract(spark, folder)
    extract.run(source, "2023-03-01")
    extract.run(source)
    assert row_multiset(extract.table.read().drop("extract_run")) == row_multiset(
        ledger
    )
