"""Incrementally extract the operational database's transaction table to the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.functions.periods import TimestampLike, time_literal
from fxtally.sinks.journal import CommitLog
from fxtally.sinks.table import Table, partition_by_month
from fxtally.sinks.upsert import differs, upsert


class LedgerExtract:
    """Extract rows updated between the stored cutoff (inclusive) and the current run's cutoff (exclusive).

    The cutoff is a high-water mark that advances only after the rows are committed. If a run fails in
    between, the retry extracts the same rows and the upsert is a no-op.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, f"{path}/ledger_entries", partition_by_month("transaction_date")
        )
        self._progress = CommitLog(spark, f"{path}/cutoffs")

    def run(self, ledger: DataFrame, cutoff: TimestampLike | None = None) -> None:
        self.copy_rows(ledger, cutoff)
        self.store_cutoff(cutoff)

    def copy_rows(self, ledger: DataFrame, cutoff: TimestampLike | None = None) -> None:
        """Upsert this run's rows. Both timestamp filters are pushed down to the source."""
        previous_cutoff = self._progress.read().get("cutoff")
        if previous_cutoff is not None:
            ledger = ledger.filter(F.col("updated_at") >= time_literal(previous_cutoff))
        if cutoff is not None:
            ledger = ledger.filter(F.col("updated_at") < time_literal(cutoff))
        extracted_rows = ledger.withColumn(
            "extract_run", F.lit(self._progress.version() + 1)
        )
        upsert(self.table, extracted_rows, ["transaction_id"], differs(*ledger.columns))

    def store_cutoff(self, cutoff: TimestampLike | None = None) -> None:
        """Complete the run by saving its cutoff, which defaults to the latest extracted ``updated_at``."""
        if cutoff is None:
            cutoff = self.table.read().agg(F.max("updated_at")).first()[0]
        self._progress.write({"cutoff": None if cutoff is None else str(cutoff)})
