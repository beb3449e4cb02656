"""Checks on raw transactions for details lost in cleaning: delivery delays and discarded versions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxtally.functions.periods import month_label, month_start
from fxtally.model.cleaning import TRANSACTION_VALUE_COLUMNS, type_transactions
from fxtally.operators.dedup import keep_first
from fxtally.operators.id_ranges import RANGE_COLUMN, build_id_range_partitioner
from fxtally.operators.lookup import join_group_members
from fxtally.quality.transactions import differing_columns
from fxtally.schemas import TRANSACTIONS
from fxtally.workspace import materialize


def compute_delivery_delays(raw_df: DataFrame, percent: int = 99) -> DataFrame:
    """Compute delivery delay statistics per month, showing how long its figures keep changing.

    A transaction's delay is measured to the first delivery of the version retained by deduplication.
    Delays over one day count as late. ``settled_days`` is the delay at percentile ``percent``.
    """
    deduped_df = keep_first(
        type_transactions(raw_df),
        ["transaction_id"],
        [*TRANSACTION_VALUE_COLUMNS, "load_date"],
    )
    histogram_df = (
        deduped_df.filter(F.col("transaction_date").isNotNull())
        .groupBy(
            month_start("transaction_date").alias("month"),
            F.datediff("load_date", "transaction_date").alias("delay"),
        )
        .agg(F.count("*").alias("count"), F.max("load_date").alias("load_date"))
    )
    # The window functions run over one row per month and delay, so the exact percentile is cheap to compute.
    month_window = Window.partitionBy("month")
    count = F.col("count")
    delay = F.col("delay")
    is_settled = (
        F.sum(count).over(month_window.orderBy(delay)) * 100
        >= F.sum(count).over(month_window) * percent
    )
    return (
        histogram_df.withColumn("is_settled", is_settled)
        .groupBy("month")
        .agg(
            F.sum(count).alias("transaction_count"),
            F.sum(F.when(delay > 1, count).otherwise(0)).alias("late_count"),
            F.min(F.when(F.col("is_settled"), delay)).alias("settled_days"),
            F.max(delay).alias("longest_delay_days"),
            F.max("load_date").alias("last_delivery"),
        )
        .withColumn("month", month_label("month"))
    )


def find_discarded_versions(raw_df: DataFrame) -> DataFrame:
    """Return the typed rows dropped by deduplication that differ from the retained row.

    These may be corrections or, if the id is null, unrelated payments. Exact duplicates of the retained
    row are excluded. Identical rows are aggregated first, so each version is a single row in the join.
    """
    typed_df = _drop_non_conflicting_ids(
        type_transactions(raw_df).select(*TRANSACTIONS.names)
    )
    # Wrap the id in a struct to make the join key null-safe.
    versions_df = typed_df.groupBy(*TRANSACTIONS.names).agg(
        F.count("*").alias("row_count")
    )
    versions_df = materialize(versions_df).withColumn("id", F.struct("transaction_id"))
    version = F.struct(*TRANSACTION_VALUE_COLUMNS)
    retained_version = F.col("kept")
    conflicting_ids_df = materialize(
        versions_df.groupBy("transaction_id")
        .agg(F.min(version).alias("kept"), F.count("*").alias("rows"))
        .filter("rows > 1")
        .select(F.struct("transaction_id").alias("id"), retained_version, "rows")
    )
    return (
        join_group_members(conflicting_ids_df, versions_df, ["id"], size="rows")
        .filter(version != retained_version)
        .select(
            *TRANSACTIONS.names,
            differing_columns(version, retained_version).alias("differing_columns"),
            "row_count"
        )
    )


def _drop_non_conflicting_ids(typed_df: DataFrame) -> DataFrame:
    """Pre-filter a large table by dropping ids whose rows are all identical. Skewed id ranges are not filtered."""
    partitioner = build_id_range_partitioner(typed_df, "transaction_id")
    if partitioner is None:
        return typed_df
    non_skewed_df, skewed_df = partitioner.split(typed_df)
    version = F.struct(*TRANSACTION_VALUE_COLUMNS)
    id_window = Window.partitionBy(RANGE_COLUMN, "transaction_id")
    flagged_df = partitioner.deal(non_skewed_df).withColumn(
        "disputed", F.min(version).over(id_window) != F.max(version).over(id_window)
    )
    return (
        flagged_df.filter("disputed").select(*typed_df.columns).unionByName(skewed_df)
    )
