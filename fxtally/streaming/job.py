"""Base class and helpers for streaming jobs: checkpointed queries with exactly-once batch writes."""

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fxtally.files import Folder
from fxtally.schemas import MESSAGES
from fxtally.sinks.table import Table

log = logging.getLogger(__name__)

# Number of ids per range partition. Roughly one day of ids works best.
IDS_PER_RANGE = 1 << 24

_REPORT_INTERVAL_SECONDS = 5
# PySpark's initialization for the first ``foreachBatch`` in a process is not thread-safe.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame and the ``foreachBatch`` function that writes its micro-batches."""

    name: str
    rows: DataFrame
    store: Callable[[DataFrame, int], None]
    output_mode: str = "append"


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints under ``path`` and resumes from them on restart."""

    input_schemas: tuple[StructType, ...] = (MESSAGES,)

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def flows(self, *streams: DataFrame) -> list[Flow]:
        """Build the job's flows from its input streams."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the job's main table."""

    def has_started(self) -> bool:
        return Folder(self.spark, self.path).has("checkpoints")

    def finish(self, *streams: DataFrame) -> None:
        """Process the remaining input of streams that are known to have ended."""
        self.run(*streams)

    def start(self, *streams: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start the queries. The default trigger processes all available data and then stops."""
        flows = self.flows(*streams)
        with _START_LOCK:
            return [
                flow.rows.writeStream.outputMode(flow.output_mode)
                .option("checkpointLocation", f"{self.path}/checkpoints/{flow.name}")
                .trigger(**(trigger or {"availableNow": True}))
                .foreachBatch(flow.store)
                .start()
                for flow in flows
            ]

    def run(self, *streams: DataFrame, **trigger) -> None:
        """Start the queries and log their progress until all terminate or one fails."""
        queries = self.start(*streams, **trigger)
        last_logged_ids = {query.id: -1 for query in queries}
        try:
            while queries:
                for query in list(queries):
                    if query.awaitTermination(_REPORT_INTERVAL_SECONDS):
                        queries.remove(query)
                    last_logged_ids[query.id] = self._log_batches(
                        query, last_logged_ids[query.id]
                    )
        finally:
            for query in queries:
                query.stop()

    def _log_batches(self, query: StreamingQuery, last_logged_id: int) -> int:
        for progress in query.recentProgress:
            if progress.batchId > last_logged_id and "addBatch" in progress.durationMs:
                last_logged_id = progress.batchId
                job_name = type(self).__name__
                row_count = progress.numInputRows
                duration_ms = progress.batchDuration
                log.info(
                    "%s batch %d: %d rows in %d ms",
                    job_name,
                    last_logged_id,
                    row_count,
                    duration_ms,
                )
        return last_logged_id


def has_batch(table: Table, batch_id: int) -> bool:
    """Return whether the batch is already committed to ``table``. Spark may replay it after an unclean shutdown."""
    return table.snapshot().notes.get("batch", -1) >= batch_id


def append_once(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a batch idempotently, skipping the write if it is already committed."""
    if has_batch(table, batch_id):
        # Stateful operators save their state only if the batch is computed.
        rows.write.format("noop").mode("append").save()
    else:
        table.append(rows, batch=batch_id)
