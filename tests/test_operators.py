import datetime as dt
import math
import random
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fxtally.model.history import validity_intervals
from fxtally.operators.conversion import convert_columns
from fxtally.operators.dedup import keep_first, keep_last
from fxtally.operators.lookup import lookup_join, prune_lookup_table
from fxtally.operators.ranking import with_rank
from fxtally.operators.sequence import Ordering, day_and_id_block, with_lag_lead
from fxtally.operators.sizing import fits_broadcast
from fxtally.operators.skew import HOT_KEY_ROWS_SETTING, MAX_HOT_KEYS, find_hot_keys
from fxtally.schemas import CUSTOMERS
from fxtally.workspace import ParquetCheckpointer
from tests.support import LARGE_INPUT_SETTINGS, row_multiset, create_df, settings

SIXTEEN_PARTITION_SETTINGS = LARGE_INPUT_SETTINGS | {
    HOT_KEY_ROWS_SETTING: "100",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
}


def order_by_day_and_id() -> Ordering:
    return Ordering("key", ["day", "id"], day_and_id_block("day", "id"))


def create_skewed_df(spark):
    """Create 30,000 rows, a third of them with key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(30_000).withColumn("key", key)


def max_partition_rows(df) -> int:
    arrow_table = df.withColumn("task", F.spark_partition_id()).toArrow()
    return max(
        entry["counts"] for entry in arrow_table["task"].value_counts().to_pylist()
    )


def test_keep_first_removes_exact_duplicates(spark):
    customers = [(3794, "United States", 57, "Other"), (3844, "France", 62, "Female")]
    df = create_df(spark, CUSTOMERS, customers * 2)
    assert row_multiset(
        keep_first(df, ["customer_id"], ["customer_id"])
    ) == row_multiset(customers)


def test_dedup_sorts_by_order_columns_and_breaks_ties_on_remaining_columns(spark):
    df = create_df(
        spark,
        "note string, key int, day int",
        [("a", 1, 2), ("z", 1, 1), ("B", 1, 1), ("a", None, 1), ("b", None, None)],
    )
    deduped_df = keep_first(df.repartition(3), ["key"], ["day"], count_as="rows")
    assert row_multiset(deduped_df) == row_multiset(
        [("B", 1, 1, 3), ("b", None, None, 2)]
    )
    assert row_multiset(keep_first(deduped_df, ["key"], ["day"])) == row_multiset(
        deduped_df
    )
    assert row_multiset(keep_last(df, ["key"], ["day"])) == row_multiset(
        [("a", 1, 2), ("a", None, 1)]
    )


def test_nan_sorts_above_all_numbers(spark):
    df = create_df(spark, "key int, value double", [(1, math.nan), (1, math.inf)])
    assert row_multiset(keep_first(df, ["key"])) == row_multiset([(1, math.inf)])


def test_keep_first_handles_table_with_only_key_columns(spark):
    assert row_multiset(
        keep_first(create_df(spark, "key int", [(1,), (1,)]), ["key"])
    ) == row_multiset([(1,)])


def test_keep_first_handles_special_column_names(spark):
    df = create_df(spark, "a int, b int, c int", [(1, 2, 3), (1, 1, 4)]).toDF(
        "the.key", "order", "a `b`"
    )
    deduped_df = keep_first(df, ["the.key"], ["order"])
    assert deduped_df.columns == df.columns and row_multiset(
        deduped_df
    ) == row_multiset([(1, 1, 4)])


def test_convert_columns_nulls_invalid_values_unless_strict(spark):
    df = create_df(
        spark,
        "day string, size string, flag int, note string",
        [("2023-01-05", "big", 1, " x ")],
    )
    types = {"day": "date", "size": "double", "flag": "boolean"}
    assert row_multiset(convert_columns(df, types)) == row_multiset(
        [(dt.date(2023, 1, 5), None, True, " x ")]
    )
    with pytest.raises(PySparkException, match="size is not a double: big"):
        convert_columns(df, types, strict=True).collect()


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_regular_join(spark, either_plan, how):
    keys = [1] * 40 + [None] * 20 + [2, 3, 3]
    facts_df = create_df(spark, "id int, key bigint", list(enumerate(keys)))
    lookup_df = create_df(
        spark, "key int, value string", [(1, "a"), (1, "b"), (3, "c"), (None, "d")]
    )
    assert row_multiset(lookup_join(facts_df, lookup_df, ["key"], how)) == row_multiset(
        facts_df.join(lookup_df, "key", how).select("id", "key", "value")
    )


def test_lookup_join_splits_hot_key_across_partitions(spark):
    lookup_df = spark.range(5000).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    with settings(spark, SIXTEEN_PARTITION_SETTINGS):
        assert (
            max_partition_rows(
                lookup_join(create_skewed_df(spark), lookup_df, ["key"], heavy={})
            )
            > 10_000
        )
        assert (
            max_partition_rows(lookup_join(create_skewed_df(spark), lookup_df, ["key"]))
            < 5_000
        )


def test_prunes_large_lookup_table_for_small_increment(spark):
    lookup_df = spark.range(50_000).selectExpr("xxhash64(id) AS key", "id AS value")
    few_keys_df = lookup_df.filter("value < 3").select("key")
    all_keys_df = lookup_df.select("key")
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}
    ), ParquetCheckpointer(spark) as checkpointer:
        pruned_df = prune_lookup_table(
            few_keys_df.union(few_keys_df), lookup_df, ["key"], checkpointer
        )
        assert fits_broadcast(pruned_df) and row_multiset(
            pruned_df.select("value")
        ) == row_multiset([(0,), (1,), (2,)])
        assert (
            prune_lookup_table(all_keys_df, lookup_df, ["key"], checkpointer)
            is lookup_df
        )
        assert (
            prune_lookup_table(all_keys_df, pruned_df, ["key"], checkpointer)
            is pruned_df
        )


def test_hot_key_row_estimate_is_within_tolerance(spark):
    df = spark.range(900_000).selectExpr("if(id % 3 = 0, null, id % 20) AS key")
    assert list(find_hot_keys(df, ["key"]).values()) == [
        pytest.approx(300_000, rel=0.1)
    ]


def test_number_of_hot_keys_is_capped(spark):
    with settings(spark, {HOT_KEY_ROWS_SETTING: "0"}):
        assert len(find_hot_keys(spark.range(2 * MAX_HOT_KEYS), ["id"])) == MAX_HOT_KEYS


def test_lag_lead_matches_sorted_list(spark, either_plan):
    rng = random.Random(1)
    sparse_ids = {
        rng.randrange(-4, 4) << rng.choice([0, 20, 41, 60]) | n for n in range(200)
    }
    ids = [None, *sorted({-(2**63), *sparse_ids, 2**63 - 1})]
    days = [None, dt.date.min, dt.date(1969, 12, 31), dt.date(1970, 1, 1), dt.date.max]
    sort_keys = list(product(days, ids))
    groups = {
        1: sort_keys,
        None: sort_keys[::9],
        0: sort_keys[::50],
        2: sort_keys[5:6],
        3: sort_keys[:2],
    }
    names = {1: "one", 2: "two", 0: "zero", 9: "unused"}
    expected = [
        (
            key,
            *group_rows[i],
            names.get(key),
            sum(
                1
                for _, row_id in group_rows[: i + 1]
                if row_id is not None and row_id % 2 == 0
            ),
            group_rows[i - 1][1] if i else None,
            group_rows[i + 1][1] if i + 1 < len(group_rows) else None,
        )
        for key, group_rows in groups.items()
        for i in range(len(group_rows))
    ]
    shuffled = rng.sample(expected, len(expected))
    df = create_df(spark, "key int, day date, id bigint", [row[:3] for row in shuffled])
    attributes_df = create_df(
        spark, "key int, name string", [*names.items(), (None, "nobody")]
    )
    is_even = F.col("id") % 2 == 0
    assert row_multiset(
        with_lag_lead(df, order_by_day_and_id(), "id", is_even, attributes_df)
    ) == row_multiset(expected)


def test_lag_lead_splits_hot_key_within_single_day(spark):
    df = create_skewed_df(spark).withColumns(
        {"id": F.shiftleft("id", 15), "day": F.lit(dt.date(2023, 1, 1))}
    )
    with settings(spark, SIXTEEN_PARTITION_SETTINGS):
        assert (
            max_partition_rows(with_lag_lead(df, order_by_day_and_id(), "id", heavy={}))
            > 10_000
        )
        assert (
            max_partition_rows(with_lag_lead(df, order_by_day_and_id(), "id")) < 3_000
        )


def test_validity_intervals_splits_hot_key_with_consecutive_ids_within_single_day(
    spark,
):
    df = create_skewed_df(spark).toDF("transaction_id", "customer_id")
    single_day_df = df.withColumn("transaction_date", F.lit(dt.date(2023, 1, 1)))
    with settings(spark, SIXTEEN_PARTITION_SETTINGS):
        assert max_partition_rows(validity_intervals(single_day_df)) < 3_000


@pytest.mark.parametrize("bits", [0, 16, 22])
def test_blocks_preserve_sort_order_at_date_and_id_boundaries(spark, bits):
    boundary_ids = {
        sign * 2**power + offset
        for sign in (1, -1)
        for power in range(63)
        for offset in (-1, 0, 1)
    }
    days = [None, dt.date.min, dt.date(1969, 12, 31), dt.date(1970, 1, 1), dt.date.max]
    df = create_df(
        spark,
        "day date, id bigint",
        list(product(days, [None, -(2**63), *boundary_ids, 2**63 - 1])),
    )
    sorted_df = df.withColumn("block", day_and_id_block("day", "id", bits)).orderBy(
        "day", "id"
    )
    blocks = sorted_df.toArrow()["block"].to_pylist()
    assert blocks == sorted(blocks)


def test_rank_matches_global_sort_without_single_partition(spark):
    df = create_skewed_df(spark)
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.key, row.id))
    with settings(spark, SIXTEEN_PARTITION_SETTINGS):
        ranked_df = with_rank(df, [F.desc("key"), "id"], "rank")
        assert row_multiset(ranked_df) == row_multiset(
            [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]
        )
        assert max_partition_rows(ranked_df) < 10_000
