"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory in place exposes partial writes to readers and loses the old data if
the job fails. Instead, each change is written to a new, plain Parquet directory and then committed
by publishing a small manifest of the directories that make up the table::

    <table>/data/write=<id>/period=2023-01/part-*.parquet
    <table>/versions/0000000007.json

Files are never deleted, and a table supports only one writer at a time.
"""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fxtally.files import Folder
from fxtally.operators.sizing import fits_broadcast
from fxtally.operators.unions import union_all
from fxtally.schemas import TEXT, build_schema
from fxtally.sinks.journal import CommitLog

UNDATED_PARTITION = "undated"
APPENDS_PER_MERGE = 16
_SINGLE_PARTITION = "all"

# Maps each partition to the IDs of the writes that contain its rows, oldest first.
Writes = dict[str, list[str]]
# Maps temp view names to table paths, per session.
_VIEWS: WeakKeyDictionary[SparkSession, dict[str, str]] = WeakKeyDictionary()


@dataclass(frozen=True)
class PartitionSpec:
    """Partitions a table into ``<name>=<value>`` directories, with files optionally ``sorted_by`` a column.

    ``formula`` is the SQL expression for the partition value, with each column prefixed by ``{row}``.
    ``column`` is the source column, set if the expression references only one.
    """

    name: str
    formula: str
    column: str | None = None
    sorted_by: str | None = None

    def label(self, struct_col: str | None = None) -> Column:
        return F.expr(self.formula.format(row=f"{struct_col}." if struct_col else ""))


def partition_by_month(column: str, sorted_by: str | None = None) -> PartitionSpec:
    """Partition by calendar month, with a separate partition for null dates."""
    return PartitionSpec(
        "period",
        f"coalesce(date_format({{row}}{column}, 'yyyy-MM'), '{UNDATED_PARTITION}')",
        column,
        sorted_by,
    )


def partition_by_value(column: str, name: str) -> PartitionSpec:
    """Partition by a low-cardinality column with simple values."""
    return PartitionSpec(
        name, f"coalesce({{row}}{column}, '{UNDATED_PARTITION}')", column
    )


def partition_by_hash(column: str, num_buckets: int) -> PartitionSpec:
    """Hash-partition into a fixed number of buckets, so a key always maps to the same one."""
    return PartitionSpec(
        "bucket", f"string(pmod(xxhash64({{row}}{column}), {num_buckets:d}))", column
    )


def partition_by_range(column: str, width: int) -> PartitionSpec:
    """Partition integer keys into ranges of ``width``, so a batch of recent IDs touches few partitions.

    Ranges are assigned round-robin to 256 partitions to bound the directory count when IDs are sparse.
    """
    return PartitionSpec(
        "bucket",
        f"string(pmod(coalesce({{row}}{column}, 0) DIV {width:d}, 256))",
        column,
        column,
    )


@dataclass(frozen=True)
class Snapshot:
    """A table version: the writes that make up each partition, plus commit metadata in ``notes``.

    ``copy`` is the ID of the write, if any, that contains only rows copied from the previous version.
    """

    version: int
    schema: StructType | None
    layout: PartitionSpec | None
    writes: Writes = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    written_rows: int = 0
    written_totals: dict[str, int] = field(default_factory=dict)
    copy: str | None = None

    def split_since(self, base: "Snapshot") -> tuple["Snapshot", "Snapshot"]:
        """Split into the writes whose rows were all in the earlier ``base`` snapshot and the remaining writes."""
        copy_ids = [self.copy] if self.version == base.version + 1 else []
        existing_writes, new_writes = {}, {}
        for partition, write_ids in self.writes.items():
            for write_id in write_ids:
                (
                    existing_writes
                    if write_id in copy_ids + base.writes.get(partition, [])
                    else new_writes
                ).setdefault(partition, []).append(write_id)
        return replace(self, writes=existing_writes), replace(self, writes=new_writes)


class Table:
    """A versioned data lake table at ``path``.

    ``layout`` applies only to the first write; later writes use the stored partition spec. If
    ``schema`` is given, reading before the first write returns an empty DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: PartitionSpec | None = None,
        schema: StructType | None = None,
    ):
        self.spark = spark
        self.path = path
        self._journal = CommitLog(spark, f"{path}/versions")
        self._latest = Snapshot(0, schema, layout)

    def exists(self) -> bool:
        return self.snapshot().version > 0

    def snapshot(self) -> Snapshot:
        """Return the current snapshot."""
        version = self._journal.version()
        if version != self._latest.version:
            entry = self._journal.read(version)
            schema = StructType.fromJson(entry["schema"])
            layout = entry["layout"]
            self._latest = Snapshot(
                version,
                schema,
                layout and PartitionSpec(**layout),
                entry["writes"],
                entry["notes"],
                copy=entry.get("copy"),
            )
        return self._latest

    @property
    def layout(self) -> PartitionSpec | None:
        return self.snapshot().layout

    def partition_of(self, struct_col: str | None = None) -> Column:
        """Return the partition value expression for the current row, or for the row nested in ``struct_col``."""
        return (
            self.layout.label(struct_col) if self.layout else F.lit(_SINGLE_PARTITION)
        )

    def read(
        self, partitions: Iterable[str] | None = None, snapshot: Snapshot | None = None
    ) -> DataFrame:
        """Read ``partitions`` (default: all) from the current version, or from an earlier or staged ``snapshot``."""
        snapshot = snapshot or self.snapshot()
        df = self._scan(snapshot, partitions)
        return df.drop(snapshot.layout.name) if snapshot.layout else df

    def expose(self, view_name: str) -> DataFrame:
        """Register a temp view that refreshes on this session's commits and supports partition pruning."""
        df = self._scan(self.snapshot(), None)
        df.createOrReplaceTempView(view_name)
        _VIEWS.setdefault(self.spark, {})[view_name] = self._uri()
        return df

    def stage(
        self,
        rows: DataFrame,
        replacing: Iterable[str] | None = None,
        totals: Sequence[str] = (),
        rebalance: bool = True,
        kept: DataFrame | None = None,
        **notes,
    ) -> Snapshot:
        """Write ``rows`` and return a staged snapshot that is invisible to readers until committed.

        The partitions in ``replacing`` (default: all) are overwritten. ``notes`` is metadata
        committed atomically with the data. The columns named in ``totals`` are not stored;
        their sums are returned in the snapshot's ``written_totals``.

        Disable ``rebalance`` to avoid an extra shuffle if an upstream one already distributed the rows evenly.
        Each task then writes one file per partition it has rows for. ``kept`` holds existing rows to retain
        from the overwritten partitions. Unless those partitions are small, they are copied without a shuffle.
        """
        current = self.snapshot()
        version = current.version + 1
        layout = current.layout
        replaced_partitions = set(current.writes if replacing is None else replacing)
        writes = {
            partition: write_ids
            for partition, write_ids in current.writes.items()
            if partition not in replaced_partitions
        }
        if kept is not None:
            is_small = fits_broadcast(self.read(replaced_partitions))
            rows = union_all([rows, kept if is_small else kept.limit(0)])
            kept = (
                None
                if is_small or not replaced_partitions
                else union_all([rows.limit(0), kept])
            )
        if writes_to_compact := self._appends_to_merge(writes, version):
            appended_df = self.read(snapshot=replace(current, writes=writes_to_compact))
            rows = rows.unionByName(appended_df, allowMissingColumns=True).hint(
                "rebalance"
            )
            writes |= {
                partition: writes[partition][: -len(write_ids)]
                for partition, write_ids in writes_to_compact.items()
            }

        copy_result = (
            None
            if kept is None
            else _write(kept, self.path, layout, (), rebalance=False)
        )
        write_result = _write(rows, self.path, layout, totals, rebalance)
        for result in filter(None, (copy_result, write_result)):
            writes |= {
                partition: [*writes.get(partition, []), result["id"]]
                for partition in result["partitions"]
            }
        schema = StructType(
            [column for column in rows.schema if column.name not in totals]
        )
        sums = dict(zip(totals, write_result["totals"]))
        copy_id = copy_result and copy_result["id"]
        return Snapshot(
            version,
            schema,
            layout,
            writes,
            current.notes | notes,
            write_result["rows"],
            sums,
            copy_id,
        )

    def commit(self, staged: Snapshot) -> Snapshot:
        """Commit a staged snapshot. Fails if the table has changed since it was staged."""
        entry = {
            "layout": staged.layout and asdict(staged.layout),
            "schema": staged.schema.jsonValue(),
            "writes": staged.writes,
            "notes": staged.notes,
            "copy": staged.copy,
        }
        self._journal.write(entry, staged.version)
        uri = self._uri()
        for view_name, path in list(_VIEWS.get(self.spark, {}).items()):
            if path == uri:
                self.expose(view_name)
        return staged

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[str] | None = None,
        rebalance: bool = True,
        **notes,
    ) -> Snapshot:
        """Overwrite the table with ``rows``, or only the given ``partitions`` with their matching rows."""
        if partitions is not None:
            partitions = list(partitions)
            rows = rows.filter(self.partition_of().isin(partitions))
        return self.commit(self.stage(rows, partitions, rebalance=rebalance, **notes))

    def append(self, rows: DataFrame, **notes) -> Snapshot:
        return self.commit(self.stage(rows, [], **notes))

    def store(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back."""
        return self.read(snapshot=self.replace(rows))

    def compact(self) -> None:
        """Rewrite partitions that appends have fragmented across multiple directories."""
        fragmented = [
            partition
            for partition, write_ids in self.snapshot().writes.items()
            if len(write_ids) > 1
        ]
        if fragmented:
            self.replace(self.read(fragmented).hint("rebalance"), fragmented)

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the current snapshot, for a retention job to review."""
        current = self.snapshot()
        data_dirs = self._subfolders(f"{self.path}/data", "write")
        if current.layout:
            data_dirs = [
                path
                for write_dir in data_dirs
                for path in self._subfolders(write_dir, current.layout.name)
            ]
        return sorted(set(data_dirs) - set(self._folders(current, None)))

    def _uri(self) -> str:
        return Folder(self.spark, self.path).uri()

    def _appends_to_merge(self, writes: Writes, version: int) -> Writes:
        """Return the recent appends, per partition, to compact into ``version``.

        Without compaction, a stream would leave one small directory per micro-batch. Every 16th version
        compacts the appends of the previous 15, every 256th those of the previous 255, and so on.
        A million batches leave a few dozen directories and rewrite each row four times.
        """
        span = 1
        while version % (span * APPENDS_PER_MERGE) == 0:
            span *= APPENDS_PER_MERGE
        if span == 1:
            return {}
        base_ids = set().union(
            *self._journal.read(version - span).get("writes", {}).values()
        )
        recent_writes = {
            partition: [
                write_id for write_id in write_ids[1:] if write_id not in base_ids
            ]
            for partition, write_ids in writes.items()
        }
        return {
            partition: write_ids
            for partition, write_ids in recent_writes.items()
            if write_ids
        }

    def _scan(self, snapshot: Snapshot, partitions: Iterable[str] | None) -> DataFrame:
        if snapshot.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = build_schema(
            snapshot.schema, **({snapshot.layout.name: TEXT} if snapshot.layout else {})
        )
        data_dirs = self._folders(snapshot, partitions)
        if not data_dirs:
            null_columns = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        reader = self.spark.read.schema(build_schema(schema, write=TEXT))
        return (
            reader.option("basePath", f"{self.path}/data")
            .parquet(*data_dirs)
            .drop("write")
        )

    def _folders(
        self, snapshot: Snapshot, partitions: Iterable[str] | None
    ) -> list[str]:
        layout = snapshot.layout
        return [
            f"{self.path}/data/write={write_id}"
            + (f"/{layout.name}={partition}" if layout else "")
            for partition in sorted(
                set(snapshot.writes if partitions is None else partitions)
            )
            for write_id in snapshot.writes.get(partition, [])
        ]

    def _subfolders(self, parent: str, column: str) -> list[str]:
        names = Folder(self.spark, parent).names()
        return [f"{parent}/{name}" for name in names if name.startswith(f"{column}=")]


def _write(
    rows: DataFrame,
    table_path: str,
    layout: PartitionSpec | None,
    totals: Sequence[str],
    rebalance: bool,
) -> dict:
    """Write a new Parquet directory and return its ``id``, ``partitions``, number of ``rows`` and ``totals``."""
    write_id = uuid.uuid4().hex
    write_dir = f"{table_path}/data/write={write_id}"
    if layout:
        rows = rows.withColumn(layout.name, layout.label())
        if rebalance:
            # Rebalance to avoid small files and split oversized partitions.
            rows = rows.hint("rebalance", layout.name)
    partition_expr = layout.name if layout else f"'{_SINGLE_PARTITION}'"
    sum_exprs = ", ".join(f"coalesce(sum({name}), 0)" for name in totals)
    metrics = (
        "count(*) AS rows",
        f"array({sum_exprs}) AS totals",
        f"collect_set({partition_expr}) AS partitions",
    )
    # Collect metrics in the write stage, where Spark counts each task once. Upstream of a shuffle,
    # a task retried after an executor loss would be double-counted.
    observation = Observation()
    rows = rows.observe(observation, *map(F.expr, metrics)).drop(*totals)
    if layout and layout.sorted_by:
        rows = rows.sortWithinPartitions(layout.name, layout.sorted_by)
    # Unpartitioned tables use the session's codec because their size on disk determines whether they are broadcast.
    rows.write.parquet(
        write_dir, partitionBy=layout and layout.name, compression=layout and "zstd"
    )
    return observation.get | {"id": write_id}
