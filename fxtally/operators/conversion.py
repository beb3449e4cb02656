"""Convert columns to their declared types."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxtally.functions.parsing import parse_date, parse_integer, parse_number
from fxtally.schemas import INT, NUMBER, TEXT

DECIMAL_TYPE_NAME = NUMBER.simpleString()

_TEXT_PARSERS = {
    "date": parse_date,
    DECIMAL_TYPE_NAME: parse_number,
    "double": lambda text: parse_number(text).cast("double"),
    "bigint": parse_integer,
    "int": lambda text: parse_integer(text, INT),
}


def convert_columns(
    df: DataFrame, column_types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Convert each column in ``column_types`` to its target type, leaving the others unchanged.

    Strings are parsed with ``functions.parsing`` if it has a parser for the type; everything else
    is cast by Spark. A value that cannot be converted becomes null, or fails the job if
    ``strict`` is set.
    """
    columns = {}
    for name, target_type in column_types.items():
        value = _convert_column(df, name, target_type)
        if strict:
            error_message = F.concat(
                F.lit(f"{name} is not a {target_type}: "), F.col(name).cast("string")
            )
            value = F.when(
                _is_conversion_failure(df, name, target_type),
                F.raise_error(error_message),
            ).otherwise(value)
        columns[name] = value
    return df.withColumns(columns)


def find_conversion_failures(
    df: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Return each non-null value that ``convert_columns`` cannot convert, with its row count."""
    failures = [
        F.when(
            _is_conversion_failure(df, name, target_type),
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).cast("string").alias("raw_value"),
                F.lit(target_type).alias("target_type"),
            ),
        )
        for name, target_type in column_types.items()
    ]
    return (
        df.select(F.explode(F.array(*failures)).alias("failure"))
        .filter(F.col("failure").isNotNull())
        .select("failure.*")
        .groupBy("column_name", "raw_value", "target_type")
        .agg(F.count("*").alias("row_count"))
    )


def _convert_column(df: DataFrame, name: str, target_type: str) -> Column:
    if df.schema[name].dataType == TEXT and target_type in _TEXT_PARSERS:
        return _TEXT_PARSERS[target_type](F.col(name))
    return F.col(name).try_cast(target_type)


def _is_conversion_failure(df: DataFrame, name: str, target_type: str) -> Column:
    return F.col(name).isNotNull() & _convert_column(df, name, target_type).isNull()
