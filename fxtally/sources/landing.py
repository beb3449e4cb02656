"""Reader that loads landing zone text files as raw lines, without applying a schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.files import Folder

_ROW_INDEX_MASK = (1 << 33) - 1


def read_landing_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read ``landing_dir`` recursively into one row per line: ``file_name``, ``line_no``, ``line_text``.

    ``file_name`` is relative to ``landing_dir``. ``line_no`` increases within a file but is not consecutive:
    large files are read in parallel splits, so it combines the split's offset with the row index in the task.
    """
    lines_df = spark.read.option("recursiveFileLookup", True).text(landing_dir)
    prefix_pattern = (
        f"^[^:]+:(?://[^/]*)?+(?:/[^/]+){{{Folder(spark, landing_dir).depth()}}}/"
    )
    relative_path = F.regexp_replace("_metadata.file_path", prefix_pattern, "")
    task_row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return lines_df.select(
        F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        (F.shiftleft("_metadata.file_block_start", 20) + task_row_index).alias(
            "line_no"
        ),
        F.col("value").alias("line_text"),
    )
