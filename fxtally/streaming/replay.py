"""Backfilling a streaming job from archived tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxtally.operators.unions import union_all
from fxtally.sources.topic import BATCH_ROWS, read_inbox
from fxtally.streaming.job import StreamJob
from fxtally.workspace import run_concurrently


@dataclass(frozen=True)
class Archive:
    """Archived stream rows and a non-null timestamp or numeric column that defines their arrival order."""

    rows: DataFrame
    arrival: Column


def archive_by_timestamp(df: DataFrame, timestamp_col: str) -> Archive:
    return Archive(df, F.col(timestamp_col))


def archive_by_hash(df: DataFrame) -> Archive:
    return Archive(df, F.hash(*df.columns))


def replay(
    job: StreamJob, archives: Sequence[Archive], batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Replay entire archives through a new job in arrival order and return its output table.

    The archives are split into at least two equally sized batches of up to roughly ``batch_rows`` rows.
    The job runs once per batch and stops when it has caught up, so neither a batch nor the state it
    builds grows with the archive size. Rows with the same arrival value stay in the same batch.
    """
    if job.has_started():
        raise ValueError(
            f"the job in {job.path} has consumed input already; replay into a new folder"
        )
    for start, end in pairwise(
        [None, *_compute_batch_boundaries(archives, batch_rows), None]
    ):
        actions = [
            partial(_deliver_batch, archive, start, end, f"{job.path}/inbox/{index}")
            for index, archive in enumerate(archives)
        ]
        streams = run_concurrently(job.spark, *actions)
        if end is None:
            job.finish(*streams)
        else:
            job.run(*streams)
    return job.read()


def _deliver_batch(
    archive: Archive, start: Column | None, end: Column | None, inbox: str
) -> DataFrame:
    df = archive.rows
    df = df if start is None else df.filter(archive.arrival >= start)
    df = df if end is None else df.filter(archive.arrival < end)
    df.write.mode("append").parquet(inbox)
    # The files just written are unordered, so they must be read in a single micro-batch.
    return read_inbox(df.sparkSession, inbox, df.schema, batch_bytes=None)


def _compute_batch_boundaries(
    archives: Sequence[Archive], batch_rows: int
) -> list[Column]:
    """Return the arrival values that separate batches, as literals to allow predicate pushdown."""
    arrivals_df = union_all(
        archive.rows.select(archive.arrival.alias("arrival")) for archive in archives
    )
    num_batches = max(ceil(arrivals_df.count() / batch_rows), 2)
    quantiles = [index / num_batches for index in range(1, num_batches)]
    boundaries_df = arrivals_df.agg(
        F.percentile_approx("arrival", quantiles, 100 * num_batches).alias("cuts")
    )
    # Collect as strings to avoid time zone conversion of timestamps in Python.
    boundaries = boundaries_df.selectExpr(
        "CAST(array_distinct(cuts) AS array<string>)"
    ).first()[0]
    return [
        F.lit(boundary).cast(boundaries_df.schema["cuts"].dataType.elementType)
        for boundary in boundaries or []
    ]
