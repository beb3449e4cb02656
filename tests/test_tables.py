import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fxtally.sinks.metastore import publish
from fxtally.sinks.table import Table, partition_by_hash, partition_by_month
from fxtally.sinks.upsert import sorts_earlier, upsert
from fxtally.workspace import ParquetCheckpointer, run_concurrently, get_checkpoint_dir
from tests.support import row_multiset, create_df

JANUARY, FEBRUARY, MARCH = (dt.date(2023, month, 5) for month in (1, 2, 3))
EXISTING_ROWS = [(1, JANUARY), (2, FEBRUARY), (3, MARCH), (None, None)]


def create_dated_df(spark, rows):
    return create_df(spark, "id bigint, day date", rows)


@pytest.fixture
def table(spark, folder) -> Table:
    seeded_table = Table(spark, folder, partition_by_month("day"))
    seeded_table.replace(create_dated_df(spark, EXISTING_ROWS))
    return seeded_table


def test_replace_overwrites_only_specified_partitions(spark, table):
    march_files = table.read(["2023-03"]).inputFiles()
    table.replace(
        create_dated_df(spark, [(7, JANUARY), (8, MARCH)]), ["2023-01", "2023-02"]
    )
    assert row_multiset(table.read()) == row_multiset(
        [(7, JANUARY), (3, MARCH), (None, None)]
    )
    assert table.read(["2023-03"]).inputFiles() == march_files
    assert [Path(path).name for path in table.unused_folders()] == [
        "period=2023-01",
        "period=2023-02",
    ]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = (
        create_dated_df(spark, EXISTING_ROWS)
        .repartition(2)
        .withColumn("id", F.raise_error("disk full").cast("bigint"))
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(failing_df)
    assert row_multiset(table.read()) == row_multiset(EXISTING_ROWS)


def test_staged_rows_are_invisible_and_conflicting_commit_fails(spark, table):
    staged = table.stage(create_dated_df(spark, [(9, MARCH)]))
    concurrent_writer = Table(spark, table.path, table.layout)
    assert row_multiset(concurrent_writer.read()) == row_multiset(EXISTING_ROWS)
    concurrent_writer.append(create_dated_df(spark, [(4, MARCH)]))
    with pytest.raises(FileExistsError):
        table.commit(staged)
    assert row_multiset(table.read()) == row_multiset([*EXISTING_ROWS, (4, MARCH)])


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.replace(create_dated_df(spark, []))
    assert row_multiset(snapshot_df) == row_multiset(EXISTING_ROWS)
    assert table.read().isEmpty() and table.read().dtypes == snapshot_df.dtypes


def test_compaction_merges_appends(spark, table):
    table.append(create_dated_df(spark, [(4, MARCH)]), batch=3)
    table.compact()
    assert {len(writes) for writes in table.snapshot().writes.values()} == {1}
    assert table.snapshot().notes == {"batch": 3}
    assert row_multiset(table.read()) == row_multiset([*EXISTING_ROWS, (4, MARCH)])


def test_auto_compaction_limits_folder_count(spark, folder, monkeypatch):
    monkeypatch.setattr("fxtally.sinks.table.APPENDS_PER_MERGE", 3)
    log_table = Table(spark, folder)
    folder_counts = [
        len(log_table.append(create_dated_df(spark, [(n, MARCH)])).writes["all"])
        for n in range(12)
    ]
    assert folder_counts == [1, 2, 2, 3, 4, 3, 4, 5, 2, 3, 4, 3]
    assert row_multiset(log_table.read()) == row_multiset(
        [(n, MARCH) for n in range(12)]
    )


def test_other_sessions_read_published_version_from_metastore(spark, tmp_path):
    def read_published():
        return spark.newSession().table("default.`shared_rows`")

    table = Table(spark, f"{tmp_path}/it's here", partition_by_month("day"))
    table.replace(create_dated_df(spark, EXISTING_ROWS))
    publish(table, "default", "shared_rows")
    table.replace(
        create_dated_df(spark, [(7, JANUARY)]).withColumn("note", F.lit("new")),
        ["2023-01"],
    )
    assert row_multiset(read_published().drop("period")) == row_multiset(EXISTING_ROWS)

    publish(table, "default", "shared_rows")
    assert row_multiset(read_published().drop("period")) == row_multiset(table.read())
    assert row_multiset(read_published().filter("period = '2023-01'")) == row_multiset(
        [(7, JANUARY, "new", "2023-01")]
    )
    table.replace(create_dated_df(spark, []))
    publish(table, "default", "shared_rows")
    assert read_published().isEmpty()


def test_view_includes_partition_column(spark, table):
    table.expose("dated_rows")
    assert row_multiset(
        spark.sql("SELECT id FROM dated_rows WHERE period = '2023-02'")
    ) == row_multiset([(2,)])


def test_table_retains_original_partition_layout(spark, table):
    assert row_multiset(Table(spark, table.path).read(["2023-01"])) == row_multiset(
        [(1, JANUARY)]
    )
    Table(spark, table.path, partition_by_hash("id", 4)).append(
        create_dated_df(spark, [(4, JANUARY)])
    )
    assert table.layout == partition_by_month("day")
    assert row_multiset(table.read(["2023-01"])) == row_multiset(
        [(1, JANUARY), (4, JANUARY)]
    )


def test_reading_nonexistent_table_raises(spark, folder):
    with pytest.raises(FileNotFoundError):
        Table(spark, folder).read()


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(
    spark, table, either_plan
):
    february_files = table.read(["2023-02"]).inputFiles()
    incoming_df = create_dated_df(
        spark, [(3, JANUARY), (2, MARCH), (None, MARCH), (4, None)]
    )
    upsert(table, incoming_df, ["id"], sorts_earlier("day"))
    assert row_multiset(table.read()) == row_multiset(
        [(1, JANUARY), (2, FEBRUARY), (3, JANUARY), (None, None), (4, None)]
    )
    assert table.read(["2023-02"]).inputFiles() == february_files

    merged_snapshot = table.snapshot()
    upsert(table, incoming_df, ["id"], sorts_earlier("day"))
    assert table.snapshot() == merged_snapshot


def test_upsert_inserts_new_keys_without_rewriting_existing_files(spark, table):
    existing_files = set(table.read().inputFiles())
    upsert(table, create_dated_df(spark, [(4, MARCH)]), ["id"], sorts_earlier("day"))
    assert row_multiset(table.read()) == row_multiset([*EXISTING_ROWS, (4, MARCH)])
    assert existing_files < set(table.read().inputFiles())


def test_checkpointer_uses_checkpoint_dir_and_removes_only_its_own_data(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with ParquetCheckpointer(spark) as checkpointer:
        assert checkpointer.keep(spark.range(3)).count() == 3
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: 2) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
