"""DataFrame union helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(
    dfs_by_name: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*")
        for name, df in dfs_by_name.items()
    )
