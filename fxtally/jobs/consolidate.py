"""ELT job that consolidates the ledger, file and topic sources into one transaction table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.model.cleaning import TRANSACTION_VALUE_COLUMNS, type_transactions
from fxtally.model.messages import ARRIVAL_ORDER, readable_messages
from fxtally.operators.unions import union_all
from fxtally.schemas import LEDGER_ENTRIES, MESSAGES, RAW_TRANSACTIONS, enforce_schema
from fxtally.sinks.table import Table

# Each source's schema and its conversion to typed transactions, highest priority first.
_SOURCES = {
    "ledger": (LEDGER_ENTRIES, lambda entries: entries),
    "files": (RAW_TRANSACTIONS, type_transactions),
    "topic": (MESSAGES, readable_messages),
}


class Consolidation:
    """Stores each source's raw data in a landing table so the consolidated table can be rebuilt at any time."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, f"{path}/transactions")
        self.landed = {
            source: Table(spark, f"{path}/landing/{source}", schema=schema)
            for source, (schema, _) in _SOURCES.items()
        }

    def land(self, source: str, df: DataFrame) -> None:
        """Overwrite the ``ledger``, ``files`` or ``topic`` landing table with a full extract."""
        self.landed[source].replace(enforce_schema(df, _SOURCES[source][0], source))

    def consolidate(self) -> DataFrame:
        """Write and return one row per id, taking all values from the highest-priority source that has it.

        A single shuffle selects both the source and the row version. Messages are ranked by arrival
        order. File rows have none, so they are ranked by their values, as in a file-only load.
        """
        candidates = union_all(
            to_transactions(self.landed[source].read()).withColumn("rank", F.lit(rank))
            for rank, (source, (_, to_transactions)) in enumerate(_SOURCES.items())
        )
        deduplicated = (
            candidates.filter(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id")
            .agg(
                F.min(
                    F.struct("rank", *ARRIVAL_ORDER, *TRANSACTION_VALUE_COLUMNS)
                ).alias("best"),
                F.expr("bit_count(bit_or(shiftleft(1, rank))) AS source_count"),
            )
        )
        best = F.col("best")
        value_columns = [best[name].alias(name) for name in TRANSACTION_VALUE_COLUMNS]
        source_name = F.lit(list(_SOURCES))[best["rank"]].alias("source_name")
        return self.table.store(
            deduplicated.select(
                "transaction_id", *value_columns, source_name, "source_count"
            )
        )
