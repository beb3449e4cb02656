"""Document frequency per line, stored as LSM-style levels of runs sorted by 128-bit line hash.

A run is a bucketed, sorted Parquet table. All runs use the same bucketing, so Spark can merge them
with a batch or with each other without shuffling stored data. Each batch adds a run to level 0, and
a full level is compacted into one run at the next level, which keeps the number of runs logarithmic.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.files import Folder
from fxtally.llm.prefix_sums import shuffle_partitions
from fxtally.sinks.journal import CommitLog

HASH_COLUMNS = ["high", "low"]


class SortedRuns:
    """A store of sorted runs under ``path`` that counts each line until it appears in ``min_documents`` documents.

    Assumes a single writer. Each batch is committed atomically. Runs replaced by compaction are no
    longer read and are left for a retention job to remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_documents: int,
        runs_per_level: int = 4,
    ):
        if min_documents < 1 or runs_per_level < 2:
            raise ValueError(
                "min_documents must be at least 1 and runs_per_level at least 2"
            )
        self._spark = spark
        self._path = Folder(spark, path).uri()
        self._runs_per_level = runs_per_level
        self._journal = CommitLog(spark, f"{path}/_runs")
        self._version = self._journal.version()
        initial_state = {
            "min_documents": min_documents,
            "buckets": shuffle_partitions(spark),
            "levels": [],
            "batches": [],
        }
        self._state = self._journal.read(self._version) or initial_state
        if self._state["min_documents"] != min_documents:
            raise ValueError(
                f"the runs at {path} count up to {self._state['min_documents']} documents"
            )

    @property
    def levels(self) -> list[list[str]]:
        """The names of the current runs, by level."""
        return [list(level) for level in self._state["levels"]]

    def add(self, batch: str, occurrences: DataFrame) -> None:
        """Count ``occurrences`` (one row per line hash and document). No-op if ``batch`` is already committed."""
        if batch in self._state["batches"]:
            return
        counts = occurrences.groupBy(*HASH_COLUMNS).agg(F.count("*").alias("documents"))
        for run in self._runs():
            counts = counts.join(
                self._with_enough(run).hint("merge"), HASH_COLUMNS, "left_anti"
            )

        levels, new_run = self.levels, self._write(counts)
        for level in levels:
            level.append(new_run)
            if len(level) < self._runs_per_level:
                break
            new_run = self._write(_merge_runs([self._read(name) for name in level]))
            level.clear()
        else:
            levels.append([new_run])

        state = self._state | {
            "levels": levels,
            "batches": [*self._state["batches"], batch],
        }
        self._journal.write(state, self._version + 1)
        self._state, self._version = state, self._version + 1

    def frequent(self) -> DataFrame:
        """Return the hashes seen in at least ``min_documents`` documents across all committed batches."""
        runs = self._runs()
        if not runs:
            return self._spark.range(0).select(
                *(F.col("id").alias(name) for name in HASH_COLUMNS)
            )
        return self._with_enough(_merge_runs(runs))

    def _with_enough(self, counts: DataFrame) -> DataFrame:
        return counts.filter(F.col("documents") >= self._state["min_documents"]).select(
            *HASH_COLUMNS
        )

    def _runs(self) -> list[DataFrame]:
        return [self._read(name) for level in reversed(self.levels) for name in level]

    def _write(self, counts: DataFrame) -> str:
        name = f"run-{uuid.uuid4().hex}"
        n_buckets = self._state["buckets"]
        writer = (
            counts.repartition(n_buckets, *HASH_COLUMNS)
            .write.bucketBy(n_buckets, *HASH_COLUMNS)
            .sortBy(*HASH_COLUMNS)
        )
        with self._passing_table() as table:
            writer.saveAsTable(table, format="parquet", path=f"{self._path}/{name}")
        return name

    def _read(self, name: str) -> DataFrame:
        location = f"{self._path}/{name}".replace("\\", "\\\\").replace("'", "\\'")
        with self._passing_table() as table:
            self._spark.sql(
                f"CREATE TABLE {table} (high long, low long, documents long) USING parquet "
                f"CLUSTERED BY (high, low) SORTED BY (high, low) INTO {self._state['buckets']:d} BUCKETS "
                f"LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark tracks bucketing only in the catalog. Dropping an external table keeps its files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def _merge_runs(runs: list[DataFrame]) -> DataFrame:
    # Spark 4.1 plans a union of bare columnar scans as if it preserved bucketing, but does not preserve it
    # at execution time. The filter forces a row-based union, which does merge bucket by bucket.
    filtered_runs = [run.filter("documents > 0") for run in runs]
    return (
        reduce(DataFrame.union, filtered_runs)
        .groupBy(*HASH_COLUMNS)
        .agg(F.sum("documents").alias("documents"))
    )
