"""DataFrame size estimates, used to choose between equivalent query plans.

Spark derives its estimate from the input file sizes. It is reliable after selections and
aggregations but far too high after a join, so materialize a joined DataFrame before measuring it.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.fxtally.taskRows"
_DEFAULT_TASK_ROWS = 1_000_000
_MIN_ROWS_PER_CORE = 50_000


def estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that keeps the cores busy and lets each task sort its partition in memory."""
    max_rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_CORE
    )
    return max(ceil(row_count / max_rows_per_task), parallelism, 1)
