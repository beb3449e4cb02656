"""Checkpointing of intermediate results to the cluster's shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fxtally.files import UniqueFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_FOLDERS_TO_RELEASE: ContextVar[list[UniqueFolder]] = ContextVar("scratch_folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fxtally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class ParquetCheckpointer:
    """Writes intermediate results as Parquet and reads them back.

    This truncates their lineage, avoids recomputation on reuse, and gives Spark the accurate size
    statistics it needs to decide whether to broadcast them. When used as a context manager, it
    deletes its files on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = UniqueFolder(spark, get_checkpoint_dir(spark), "scratch")
        _FOLDERS_TO_RELEASE.get([]).append(self._folder)

    def new_path(self) -> str:
        return f"{self._folder.path}/{uuid.uuid4().hex}"

    def keep(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        path = self.new_path()
        rows.write.parquet(path, partitionBy=partition_by)
        return self._spark.read.schema(rows.schema).parquet(path)

    def keep_measured(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Checkpoint ``rows`` like ``keep`` and compute the named aggregate metrics in the same pass."""
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        return self.keep(rows.observe(observation, *metric_cols)), observation.get

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so the caller can read the result later."""
    return ParquetCheckpointer(rows.sparkSession).keep(rows)


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Delete all intermediate results created in the block or decorated function when it exits.

    This includes files that back returned DataFrames, so use it only for jobs that write their output.
    """
    folders = []
    token = _FOLDERS_TO_RELEASE.set(folders)
    try:
        yield
    finally:
        _FOLDERS_TO_RELEASE.reset(token)
        for folder in folders:
            folder.remove()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so that small ones do not wait for large ones.

    Results are returned in argument order. Errors are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
