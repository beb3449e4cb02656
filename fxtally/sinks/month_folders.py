"""A plain Parquet table partitioned by month, readable without this library."""

import datetime as dt
import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fxtally.files import Folder, UniqueFolder
from fxtally.functions.periods import month_label
from fxtally.schemas import TEXT, build_schema

log = logging.getLogger(__name__)

# The partition value that Spark, Hive and Trino use for nulls.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MonthPartitionedSink:
    """Writes ``<path>/month=2023-01/part-*.parquet``, partitioned by the month of the ``day`` column."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, day: str):
        self.spark = spark
        self._schema = schema
        self._day = day
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        return self._folder.exists()

    def read(self) -> DataFrame:
        """Read all rows with the ``month`` partition column, which is null for rows without a date."""
        return self.spark.read.schema(build_schema(self._schema, month=TEXT)).parquet(
            self._folder.path
        )

    def publish(
        self, df: DataFrame, months: Iterable[str | None] | None = None
    ) -> None:
        """Overwrite the given ``months`` (default: all) with the matching rows of ``df``.

        Other files are left untouched. New partitions are written to a staging directory next to the table
        and moved into place once all are complete. Replaced partitions are backed up in ``<path>.before-<time>``.
        """
        uri = self._folder.uri()
        output_df = df.withColumn("month", month_label(self._day))
        if months is not None:
            months = [month or _NULL_PARTITION for month in months]
            output_df = output_df.filter(
                F.coalesce("month", F.lit(_NULL_PARTITION)).isin(months)
            )
        parent, _, table_name = uri.rpartition("/")
        staging_dir = UniqueFolder(self.spark, parent, f"{table_name}.draft")
        try:
            output_df.hint("rebalance", "month").write.parquet(
                staging_dir.path, partitionBy="month"
            )
            if self.exists():
                self._swap_in(staging_dir, months)
            else:
                staging_dir.move_to(uri)
        finally:
            staging_dir.remove()

    def _swap_in(self, staging_dir: Folder, months: list[str] | None) -> None:
        uri = self._folder.uri()
        existing_names = self._folder.names()
        staged_names = staging_dir.names()
        backup_dir = Folder(
            self.spark, f"{uri}.before-{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}"
        )
        for name in sorted({*existing_names, *staged_names}):
            if name.startswith("month=") and (
                months is None or name.removeprefix("month=") in months
            ):
                if name in existing_names:
                    backup_dir.create()
                    Folder(self.spark, f"{uri}/{name}").move_to(
                        f"{backup_dir.path}/{name}"
                    )
                    log.info("kept the earlier %s in %s", name, backup_dir.path)
                if name in staged_names:
                    Folder(self.spark, f"{staging_dir.path}/{name}").move_to(
                        f"{uri}/{name}"
                    )
