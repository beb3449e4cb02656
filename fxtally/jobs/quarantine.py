"""Load records that pass validation and quarantine the rest for manual correction."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fxtally import schemas
from fxtally.model.branch_files import classify_lines, malformed_lines, records
from fxtally.model.cleaning import (
    clean_customers,
    clean_rates,
    clean_transactions,
    type_transactions,
)
from fxtally.quality.validation import check_transactions
from fxtally.sinks.table import PartitionSpec, Table
from fxtally.workspace import releasing_scratch, run_concurrently

log = logging.getLogger(__name__)

# Maps each landing folder for branch files to its schema and cleaning function.
BRANCH_FILES: dict[str, tuple[StructType, Callable[[DataFrame], DataFrame]]] = {
    "customer": (schemas.CUSTOMERS, clean_customers),
    "exchange_rate": (schemas.RAW_RATES, clean_rates),
    "transaction": (schemas.TRANSACTION_FILE, clean_transactions),
}


class IntakeTables:
    """The ``accepted`` and ``quarantine`` tables under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.accepted = Table(spark, f"{path}/accepted")
        self.quarantine = Table(spark, f"{path}/quarantine")

    @releasing_scratch()
    def parse_branch_files(self, lines: DataFrame, folder: str) -> None:
        """Parse the files in ``folder``, accepting cleaned records and quarantining malformed lines."""
        schema, clean = BRANCH_FILES[folder]
        classified = classify_lines(
            lines.filter(F.col("file_name").startswith(f"{folder}/"))
        )
        staged_accepted, staged_quarantine = run_concurrently(
            self.spark,
            partial(self.accepted.stage, clean(records(classified, schema))),
            partial(self.quarantine.stage, malformed_lines(classified)),
        )
        self.quarantine.commit(staged_quarantine)
        self.accepted.commit(staged_accepted)
        log.info(
            "%d rows accepted, %d lines quarantined",
            staged_accepted.written_rows,
            staged_quarantine.written_rows,
        )


class ValidatedTransactions:
    """Raw transactions split into accepted and quarantined partitions, written in a single pass."""

    _TYPED = ["transaction_date", "amount"]

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            PartitionSpec(
                "verdict", "if({row}reasons = '', 'accepted', 'quarantined')"
            ),
        )

    def screen(self, raw: DataFrame, raw_rates: DataFrame) -> None:
        """Cast and accept rows that pass every rule; quarantine the rest with their original string values."""
        input_observation = Observation()
        is_rejected = F.col("reasons") != ""
        observed = raw.observe(input_observation, F.count("*").alias("rows"))
        validated = check_transactions(observed, raw_rates, heavy=raw).with_reasons()
        raw_columns = {
            f"raw_{name}": F.when(is_rejected, F.col(name)) for name in self._TYPED
        }
        rows = type_transactions(
            validated.withColumns(raw_columns | {"refused": is_rejected.cast("int")})
        )
        staged = self.table.stage(rows, totals=["refused"])
        # Tasks retried after executor loss are observed twice, so confirm with count() before failing.
        if staged.written_rows != input_observation.get.get(
            "rows", 0
        ) and staged.written_rows != (expected := raw.count()):
            raise RuntimeError(
                f"{expected} rows came in but {staged.written_rows} were written"
            )
        self.table.commit(staged)
        rejected_count = staged.written_totals["refused"]
        log.info(
            "%d rows accepted, %d quarantined",
            staged.written_rows - rejected_count,
            rejected_count,
        )

    def accepted(self) -> DataFrame:
        return self.table.read(["accepted"]).drop(
            "reasons", *(f"raw_{name}" for name in self._TYPED)
        )

    def quarantined(self) -> DataFrame:
        raw_columns = {name: F.col(f"raw_{name}") for name in self._TYPED}
        return (
            self.table.read(["quarantined"])
            .withColumns(raw_columns)
            .drop(*(f"raw_{name}" for name in raw_columns))
        )
