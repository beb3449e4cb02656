"""Reader for Parquet input tables, each stored as a file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.operators.sizing import estimated_bytes
from fxtally.schemas import INPUT_TABLES, enforce_schema

# Below this size, shuffle overhead exceeds the cost of running a single task.
_MIN_REPARTITION_BYTES = 512 << 10
# Spark assigns each task about 4 MB or more, so inputs below this size per core leave half the cores idle.
_TARGET_BYTES_PER_CORE = 2 << 20


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table and enforce its declared schema, if it has one."""
    path = f"{input_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    return enforce_schema(df, INPUT_TABLES[name], path) if name in INPUT_TABLES else df


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small Parquet files across all cores before expensive parsing.

    Partitioning by row index within the file avoids key skew and is deterministic across task
    retries. An input that already has enough parallelism is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        _MIN_REPARTITION_BYTES
        < estimated_bytes(df)
        < num_cores * _TARGET_BYTES_PER_CORE
    )
    if not is_small or 2 * len(df.inputFiles()) > num_cores:
        return df
    return df.repartition(num_cores, F.expr("_metadata.row_index DIV 256"))
