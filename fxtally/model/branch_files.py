"""Parse branch office CSV files from a DataFrame of lines, where each file has its own header.

Headers are extracted with an aggregation and joined back on file name. A file's lines are never
collected into a single task, so one large file gets the same parallelism as many small ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fxtally.functions.csv_text import split_fields
from fxtally.functions.parsing import (
    DAY_PATTERN,
    matches_pattern,
    is_blank,
    parse_date,
    parse_integer,
)
from fxtally.operators.conversion import convert_columns
from fxtally.operators.dedup import keep_first
from fxtally.operators.lookup import lookup_join
from fxtally.workspace import materialize

HEADER = "header"
BLANK = "blank"
REPEATED_HEADER = "repeated_header"
MALFORMED = "malformed"
GOOD = "good"

# Bit flags for the candidate types in schema inference, narrowest type first.
_TYPE_BITS = {"bigint": 1, "double": 2, "date": 4, "timestamp": 8}
_DOUBLE_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``fields``, its file's ``header_fields`` and its ``line_kind``.

    A file's first line is its header. A line is malformed if it or the header has invalid
    quoting, or if its field count differs from the header's.
    """
    text = F.col("line_text")
    headers_df = keep_first(lines_df, ["file_name"], ["line_no"]).select(
        "file_name",
        F.col("line_no").alias("header_no"),
        text.alias("header_text"),
        split_fields(text).alias("header_fields"),
    )
    line_kind = (
        F.when(F.col("line_no") == F.col("header_no"), HEADER)
        .when(is_blank(text), BLANK)
        .when(text == F.col("header_text"), REPEATED_HEADER)
        .when(F.array_size("fields") == F.array_size("header_fields"), GOOD)
        .otherwise(MALFORMED)
    )
    return (
        lookup_join(lines_df, materialize(headers_df), ["file_name"], "inner")
        .withColumn("fields", split_fields(text))
        .select(
            *lines_df.columns, "header_fields", "fields", line_kind.alias("line_kind")
        )
    )


def audit_files(classified_df: DataFrame) -> DataFrame:
    """Return each file's header and its counts of valid, blank, repeated-header and malformed lines."""
    line_kind = F.col("line_kind")
    header_text = F.when(line_kind == HEADER, F.col("line_text")).alias("header_text")
    counts_df = classified_df.groupBy("file_name", "line_kind", header_text).count()

    def count_lines(kind: str) -> Column:
        return F.sum(F.when(line_kind == kind, F.col("count")).otherwise(0))

    return counts_df.groupBy("file_name").agg(
        F.max("header_text").alias("header_text"),
        count_lines(GOOD).alias("good_lines"),
        count_lines(BLANK).alias("blank_lines"),
        count_lines(REPEATED_HEADER).alias("repeated_headers"),
        count_lines(MALFORMED).alias("malformed_lines"),
    )


def records(classified_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse valid lines into ``schema``, resolving columns by name against each file's header.

    Missing columns, empty fields and unparseable values all become null.
    """

    def extract_field(name: str) -> Column:
        index = F.array_position("header_fields", name).cast("int") - 1
        return F.nullif(F.get("fields", index), F.lit("")).alias(name)

    raw_df = classified_df.filter(F.col("line_kind") == GOOD).select(
        *map(extract_field, schema.names)
    )
    return convert_columns(
        raw_df, {field.name: field.dataType.simpleString() for field in schema}
    )


def malformed_lines(classified_df: DataFrame) -> DataFrame:
    return classified_df.filter(F.col("line_kind") == MALFORMED).select(
        "file_name", "line_no", "line_text"
    )


def infer_column_types(classified_df: DataFrame) -> DataFrame:
    """Infer the narrowest compatible type for each column of each file, using only valid lines."""
    is_header = F.col("line_kind") == HEADER
    valid_fields = F.when(is_header | (F.col("line_kind") == GOOD), F.col("fields"))
    cell = F.col("cell")
    type_counts_df = (
        classified_df.select(
            "file_name", "line_kind", F.posexplode(valid_fields).alias("index", "cell")
        )
        .groupBy(
            "file_name",
            (F.col("index") + 1).alias("column_no"),
            F.when(is_header, cell).alias("column_name"),
            F.when(~is_header & (cell != ""), _compatible_type_mask(cell)).alias(
                "fits"
            ),
        )
        .count()
    )
    common_mask = F.bit_and("fits")
    candidate_types = [
        F.when(common_mask.bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    ]
    return type_counts_df.groupBy("file_name", "column_no").agg(
        F.max("column_name").alias("column_name"),
        F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
        F.sum(F.when(F.col("fits").isNotNull(), F.col("count")).otherwise(0)).alias(
            "value_count"
        ),
    )


def _compatible_type_mask(value: Column) -> Column:
    bigint, double, date, timestamp = _TYPE_BITS.values()
    return (
        F.when(parse_integer(value).isNotNull(), bigint | double)
        .when(matches_pattern(value, _DOUBLE_PATTERN), double)
        .when(parse_date(value).isNull(), 0)
        .when(matches_pattern(value, DAY_PATTERN), date | timestamp)
        .when(matches_pattern(value, f"{DAY_PATTERN}[ T]{_TIME_PATTERN}"), timestamp)
        .otherwise(0)
    )
