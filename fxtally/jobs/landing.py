"""Batch job for landing files that each have their own header and may contain malformed lines."""

import logging
from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.files import Folder
from fxtally.functions.periods import DateLike
from fxtally.jobs.batch import BatchJob
from fxtally.jobs.quarantine import BRANCH_FILES
from fxtally.jobs.warehouse import REJECTED_LINES, Warehouse
from fxtally.model.branch_files import (
    MALFORMED,
    classify_lines,
    malformed_lines,
    records,
)
from fxtally.sinks.table import Table
from fxtally.sources.csv_files import RawTables
from fxtally.sources.csv_records import MalformedCsv
from fxtally.sources.landing import read_landing_lines
from fxtally.workspace import ParquetCheckpointer, run_concurrently

log = logging.getLogger(__name__)

_INPUT_NAME_PATTERN = rf"^({'|'.join(BRANCH_FILES)})(?:\.csv)?(?:/|\z)"


def run_landing_etl(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    start_date: DateLike,
    resume: bool = False,
    failure_limit: float | None = None,
    allow_rejects: bool = False,
) -> Warehouse:
    """Like ``run_etl``, for the landing files or folders ``customer``, ``transaction`` and ``exchange_rate``.

    Their names may end in ``.csv``. Lines are parsed as described in ``model.branch_files``. A malformed
    line fails the run before anything is published; with ``allow_rejects`` it is written to the
    ``rejected_lines`` table instead, without affecting any other line.
    """
    job = BatchJob(spark, output_path, start_date, failure_limit)
    job.run(
        partial(_open, spark, input_path, job.warehouse[REJECTED_LINES], allow_rejects),
        resume,
    )
    return job.warehouse


def _open(
    spark: SparkSession, folder: str, rejects: Table, allow_rejects: bool
) -> RawTables:
    available_inputs = {
        name.removesuffix(".csv") for name in Folder(spark, folder).names()
    }
    if missing := sorted(BRANCH_FILES.keys() - available_inputs):
        raise FileNotFoundError(f"{folder} has no {', '.join(missing)} files")
    tagged_lines = read_landing_lines(spark, folder).withColumn(
        "input", F.regexp_extract("file_name", _INPUT_NAME_PATTERN, 1)
    )
    lines = tagged_lines.filter(F.col("input") != "")
    classified = ParquetCheckpointer(spark).keep(
        classify_lines(lines), partition_by="input"
    )

    staged = rejects.stage(malformed_lines(classified))
    if staged.written_rows and not allow_rejects:
        file_name, _, text = rejects.read(snapshot=staged).first()
        raise MalformedCsv(
            f"{staged.written_rows} lines are malformed, such as in {file_name}: {text:.200}"
        )
    _reconcile_line_counts(lines, classified, rejects.read(snapshot=staged))
    rejects.commit(staged)

    def parse_valid_records(name: str) -> DataFrame:
        return records(classified.filter(F.col("input") == name), BRANCH_FILES[name][0])

    return RawTables(
        *map(parse_valid_records, ("customer", "transaction", "exchange_rate"))
    )


def _reconcile_line_counts(
    lines: DataFrame, classified: DataFrame, rejected: DataFrame
) -> None:
    """Check that each input's line count equals the sum of its loaded, rejected, skipped and header lines."""
    rejected_outcomes = rejected.select(
        F.regexp_extract("file_name", _INPUT_NAME_PATTERN, 1), F.lit("rejected")
    )
    outcomes = (
        classified.filter(F.col("line_kind") != MALFORMED)
        .select("input", "line_kind")
        .union(rejected_outcomes)
    )
    input_counts, outcome_counts = run_concurrently(
        lines.sparkSession,
        lines.groupBy("input").count().collect,
        outcomes.groupBy(*outcomes.columns).count().collect,
    )
    for name, total in input_counts:
        counts_by_kind = Counter(
            {
                kind: count
                for input_name, kind, count in outcome_counts
                if input_name == name
            }
        )
        log.info("%s: %d lines, of which %s", name, total, dict(counts_by_kind))
        if counts_by_kind.total() != total:
            raise RuntimeError(
                f"{total} {name} lines were delivered but {counts_by_kind.total()} accounted for"
            )
