"""Readers for UTF-8 CSV files with a header and RFC 4180 quoting. Parsing does not depend on file size."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from fxtally import schemas
from fxtally.functions.csv_text import quoted_fields, unquote
from fxtally.sources.csv_records import MalformedCsv, first_line, read_records
from fxtally.workspace import run_concurrently

# Equivalent options for Spark's CSV source. Leading and trailing whitespace is preserved.
DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}

CUSTOMER_FILE = "customer.csv"
TRANSACTION_FILE = "transaction.csv"
EXCHANGE_RATE_FILE = "exchange_rate.csv"


@dataclass(frozen=True)
class RawTables:
    """The batch job's three inputs, parsed but not yet cleaned."""

    customers: DataFrame
    transactions: DataFrame
    exchange_rates: DataFrame


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, using an explicit schema.

    Columns are matched by name and extra columns are ignored. A missing path or column fails immediately.
    An empty field is null and ``""`` is an empty string. Blank lines and repeated headers are skipped.
    No other records are dropped: the job fails on malformed quoting, an incorrect field count,
    a mismatched header, or a value of the wrong type in a column that the job uses.

    Each line is one record. Set ``multi_line`` to let quoted values span lines, which requires a second pass.
    """
    header = _read_header(spark, path, separator)
    schemas.require_columns(header, schema, path)
    fields_df = _split_and_validate_fields(
        read_records(spark, path, multi_line), header, separator
    )
    return fields_df.select(
        *(_parse_field(header.index(column.name), column) for column in schema)
    )


def read_csv_inferred(
    spark: SparkSession, path: str, separator: str = ",", multi_line: bool = False
) -> DataFrame:
    """Read CSV files like ``read_csv``, but infer the schema in an additional pass.

    Timestamps are read as written, without a time zone.
    """
    header = _read_header(spark, path, separator)
    fields_df = _split_and_validate_fields(
        read_records(spark, path, multi_line), header, separator
    )
    # Add a placeholder record of empty values so that header-only files still produce columns.
    records_df = spark.range(1, numPartitions=1).select(
        F.lit(separator.join(['""'] * len(header)))
    )
    records_df = records_df.union(fields_df.select(F.array_join("fields", separator)))
    reader = spark.read.options(
        **DIALECT | {"header": False, "sep": separator, "inferSchema": True}
    )
    # Call the JVM reader directly, since the PySpark API would serialize the records through Python.
    java_dataset = getattr(records_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    inferred_types = [
        column.dataType
        for column in DataFrame(reader._jreader.csv(java_dataset), spark).schema
    ]
    types = [
        schemas.TIMESTAMP if data_type == TimestampType() else data_type
        for data_type in inferred_types
    ]
    return fields_df.select(
        *(
            _parse_field(index, StructField(*column))
            for index, column in enumerate(zip(header, types))
        )
    )


def read_raw_tables(spark: SparkSession, input_dir: str, **options) -> RawTables:
    """Read the customer, transaction and exchange rate files from ``input_dir``."""

    def make_reader(file_name: str, schema: StructType):
        return lambda: read_csv(spark, f"{input_dir}/{file_name}", schema, **options)

    return RawTables(
        *run_concurrently(
            spark,
            make_reader(CUSTOMER_FILE, schemas.CUSTOMERS),
            make_reader(TRANSACTION_FILE, schemas.TRANSACTION_FILE),
            make_reader(EXCHANGE_RATE_FILE, schemas.RAW_RATES),
        )
    )


def _read_header(spark: SparkSession, path: str, separator: str) -> list[str]:
    header_row = (
        first_line(spark, path)
        .select(F.transform(quoted_fields(F.col("record"), separator), unquote))
        .first()
    )
    if header_row and header_row[0] is None:
        raise MalformedCsv(f"the header of {path} is malformed")
    return header_row[0] if header_row else []


def _split_and_validate_fields(
    records_df: DataFrame, header: list[str], separator: str
) -> DataFrame:
    """Split non-header records into a ``fields`` array, preserving quotes and failing on malformed records."""
    record = F.col("record")
    header_names = F.lit(header).cast("array<string>")
    unquoted_values = F.split(F.replace(record, F.lit('"')), f"\\Q{separator}\\E")
    may_be_header = record.contains(max(header, key=len, default=""))
    is_header = may_be_header & (
        F.replace(record, F.lit('"')) == separator.join(header).replace('"', "")
    )
    is_mismatched_header = may_be_header & (
        F.size(F.array_except(header_names, unquoted_values)) == 0
    )
    error_message = F.concat_ws(
        ": ", F.lit("malformed CSV record in"), "file", F.substring(record, 1, 200)
    )
    is_valid = (F.array_size("fields") == len(header)) & ~is_mismatched_header
    fields_df = records_df.filter(~is_header).withColumn(
        "fields", quoted_fields(record, separator)
    )
    # Spark never prunes a generator, so explode forces validation even if the job uses no columns.
    validated_fields = F.when(is_valid, F.col("fields")).otherwise(
        F.raise_error(error_message)
    )
    return fields_df.select(F.explode(F.array(validated_fields)).alias("fields"))


def _parse_field(index: int, column: StructField) -> Column:
    field = F.col("fields")[index]
    text = F.when(field != "", unquote(field))
    if column.dataType == schemas.TEXT:
        return text.alias(column.name)
    error_message = F.concat(F.lit(f"malformed {column.name}: "), field)
    return F.when(
        text != "",
        F.coalesce(text.try_cast(column.dataType), F.raise_error(error_message)),
    ).alias(column.name)
