"""The current state of every customer, kept up to date from the change log."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.model.customers import (
    ATTRIBUTES,
    CHANGE_ORDER,
    updates_to_states,
    customers_to_states,
)
from fxtally.operators.dedup import keep_last
from fxtally.sinks.table import Table


class CustomerTable:
    """A merge-on-read table that resolves to the latest state of each customer.

    Deletes are stored as tombstones, so a late-arriving older change cannot restore a deleted
    customer. Merges are therefore idempotent and order-independent.

    Changed customers are spread across the whole table, so merges are append-only. The table is compacted
    to drop superseded states once the ratio of appended to base rows exceeds ``compaction_threshold``.
    """

    def __init__(
        self, spark: SparkSession, path: str, compaction_threshold: float = 0.25
    ):
        self.table = Table(spark, path)
        self._fold_at = compaction_threshold

    def register(self, customers: DataFrame) -> None:
        """Add cleaned rows from the customer file as baseline states. Any change takes precedence over them."""
        self._add(customers_to_states(customers))

    def merge(self, updates: DataFrame, **notes) -> None:
        """Apply inserts, updates and deletes that are newer than the stored state."""
        self._add(_get_latest_states(updates_to_states(updates)), **notes)

    def read(self) -> DataFrame:
        """Return the current, non-deleted customers, each with the id of its last applied change."""
        snapshot = self.table.snapshot()
        states = self.table.read(snapshot=snapshot)
        active = (
            _get_latest_states(states) if snapshot.notes["appended"] else states
        ).filter(~F.col("deleted"))
        return active.select(
            "customer_id", *ATTRIBUTES, F.col("change_id").alias("last_change_id")
        )

    def _add(self, states: DataFrame, **notes) -> None:
        if not self.table.exists():
            self._fold(states, **notes)
            return
        staged = self.table.stage(states, [], **notes)
        appended_count = staged.notes["appended"] + staged.written_rows
        self.table.commit(
            replace(staged, notes=staged.notes | {"appended": appended_count})
        )
        if appended_count > self._fold_at * staged.notes["folded"]:
            self._fold(_get_latest_states(self.table.read()))

    def _fold(self, newest: DataFrame, **notes) -> None:
        staged = self.table.stage(newest, appended=0, **notes)
        self.table.commit(
            replace(staged, notes=staged.notes | {"folded": staged.written_rows})
        )


def _get_latest_states(states: DataFrame) -> DataFrame:
    return keep_last(states, ["customer_id"], CHANGE_ORDER)
