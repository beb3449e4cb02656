"""JDBC reader for operational database tables."""

from pyspark.sql import DataFrame, SparkSession


def read_database_table(
    spark: SparkSession, url: str, table: str, key: str, connections: int = 8, **options
) -> DataFrame:
    """Read ``table`` over parallel JDBC connections, range-partitioned on the numeric ``key``.

    Spark pushes filters down to the database, so an incremental extract fetches only the rows it
    needs. ``table`` and ``key`` are interpolated into SQL and must come from trusted configuration.
    ``options``, such as ``user`` and ``password``, are passed to Spark's JDBC reader.
    """

    def load(**source_options) -> DataFrame:
        defaults = {"url": url, "fetchsize": 10_000, "preferTimestampNTZ": True}
        return (
            spark.read.format("jdbc")
            .options(**(defaults | options | source_options))
            .load()
        )

    bounds_query = f"SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table}"
    lower_bound, upper_bound = load(query=bounds_query).first()
    if lower_bound is None:
        return load(dbtable=table)
    return load(
        dbtable=table,
        partitionColumn=key,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=connections,
    )
