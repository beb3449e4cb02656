"""Publish lake tables under stable metastore names for dashboards and SQL users without this library."""

from fxtally.files import Folder
from fxtally.schemas import quoted
from fxtally.sinks.table import Table


def publish(table: Table, database: str, view_name: str) -> None:
    """Create or replace the view ``database.view_name`` over the table's current version.

    The external table ``<view_name>_files`` registers the Parquet directories of every published
    version as partitions, and the view selects the current ones. Replacing the view is atomic in the
    metastore, so readers never see a mix of versions. No data is copied.
    """
    spark, snapshot = table.spark, table.snapshot()
    view, external_table = (
        f"{quoted(database)}.{quoted(name)}"
        for name in (view_name, f"{view_name}_files")
    )
    columns = {
        quoted(field.name): field.dataType.simpleString() for field in snapshot.schema
    }
    layout_columns = [snapshot.layout.name] if snapshot.layout else []
    partition_columns = ["write", *layout_columns]
    partition_specs = [
        [
            f"{column} = '{value}'"
            for column, value in zip(partition_columns, (write_id, partition_value))
        ]
        for partition_value, write_ids in snapshot.writes.items()
        for write_id in write_ids
    ]

    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {external_table} ({_columns_to_ddl(columns)}) USING parquet
        PARTITIONED BY ({_columns_to_ddl(dict.fromkeys(partition_columns, "string"))}) LOCATION :location""",
        {"location": Folder(spark, f"{table.path}/data").uri()},
    )
    existing_columns = set(map(quoted, spark.table(external_table).columns))
    if new_columns := {
        column: data_type
        for column, data_type in columns.items()
        if column not in existing_columns
    }:
        spark.sql(
            f"ALTER TABLE {external_table} ADD COLUMNS ({_columns_to_ddl(new_columns)})"
        )
    if partition_specs:
        partition_clauses = " ".join(
            f"PARTITION ({', '.join(spec)})" for spec in partition_specs
        )
        spark.sql(f"ALTER TABLE {external_table} ADD IF NOT EXISTS {partition_clauses}")
    select_list = ", ".join([*columns, *layout_columns])
    partition_filter = (
        " OR ".join(" AND ".join(spec) for spec in partition_specs) or "false"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT {select_list} FROM {external_table} WHERE {partition_filter}"
    )


def _columns_to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{column} {data_type}" for column, data_type in columns.items())
