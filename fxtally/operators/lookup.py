"""Lookup joins for large fact tables with potentially skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.operators.sizing import fits_broadcast
from fxtally.operators.skew import (
    HotKeys,
    fingerprint,
    find_hot_keys,
    get_hot_key_threshold,
)
from fxtally.operators.unions import union_all
from fxtally.workspace import ParquetCheckpointer

# A key summary (e.g. a Bloom filter) is capped at this many rows of two numbers, so it can always be broadcast.
SUMMARY_ROWS = 2**20


def lookup_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    heavy: HotKeys | DataFrame | None = None,
) -> DataFrame:
    """Join the non-key columns of ``lookup_df`` to ``facts`` on ``keys``. Null keys never match.

    A lookup table within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast to avoid shuffling
    the facts. A larger one uses a shuffle join that salts the hot keys. Hot keys are detected in
    ``facts``, unless ``heavy`` supplies them or is a DataFrame with a similar key distribution
    that is cheaper to scan.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup is a left or an inner join, not {how}")
    columns = facts.columns + [name for name in lookup_df.columns if name not in keys]
    if fits_broadcast(lookup_df):
        return facts.join(F.broadcast(lookup_df), list(keys), how).select(*columns)
    if not isinstance(heavy, dict):
        heavy = find_hot_keys(facts if heavy is None else heavy, keys)
    if heavy:
        return _salted_join(facts, lookup_df, keys, how, heavy).select(*columns)
    return facts.join(lookup_df, list(keys), how).select(*columns)


def split_by_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    checkpointer: ParquetCheckpointer | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches for ``keys_df`` and definite non-matches.

    Each key in ``keys_df``, including null, sets one bit in a fixed-size bitmap. False positives are
    possible, so the first result still needs an exact match. With ``checkpointer`` the bitmap is built once.
    """
    word_index = F.pmod(F.shiftright(fingerprint(keys), 6), F.lit(SUMMARY_ROWS))
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        fingerprint(keys).bitwiseAND(63).cast("int"),
    )
    typed_keys = keys_df.select(
        *(F.col(key).try_cast(df.schema[key].dataType).alias(key) for key in keys)
    )
    bitmap = typed_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = df.join(
        F.broadcast(checkpointer.keep(bitmap) if checkpointer else bitmap),
        word_index == F.col("_word"),
        "left",
    )
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(might_match).drop("_word", "_bits"), joined.filter(
        ~might_match
    ).drop("_word", "_bits")


def sparse_lookup_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    checkpointer: ParquetCheckpointer,
) -> DataFrame:
    """Run a left ``lookup_join`` optimised for a low match rate. Most unmatched facts skip the shuffle."""
    if fits_broadcast(lookup_df):
        return lookup_join(facts, lookup_df, keys)
    candidates, unmatched = split_by_bloom_filter(facts, lookup_df, keys, checkpointer)
    return union_all([lookup_join(candidates, lookup_df, keys), unmatched])


def semi_join_null_safe(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a null-safe semi join against the materialized ``keys_df``. Most unmatched rows skip the shuffle."""
    keys_df = keys_df.select(*keys)
    candidates = (
        df if fits_broadcast(keys_df) else split_by_bloom_filter(df, keys_df, keys)[0]
    )
    return join_null_safe(candidates, keys_df, keys, "left_semi")


def join_group_members(
    groups: DataFrame, members: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Inner join ``members`` to the materialized ``groups`` aggregated from them.

    Hot keys are detected from the groups' ``size`` column, which avoids counting ``members``.
    """
    hot_keys = (
        {} if fits_broadcast(groups) else find_hot_keys(groups, keys, weight=size)
    )
    return lookup_join(members, groups, keys, "inner", hot_keys)


def prune_lookup_table(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    checkpointer: ParquetCheckpointer,
) -> DataFrame:
    """Prune a large lookup table to the keys in ``facts``, for small incremental batches.

    If the distinct fact keys can be broadcast, a semi join filters ``lookup_df`` in one scan with
    no shuffle. Otherwise, or if it is already small, ``lookup_df`` is returned unchanged.
    """
    if fits_broadcast(lookup_df):
        return lookup_df
    fact_keys = checkpointer.keep(facts.select(*keys).distinct())
    if not fits_broadcast(fact_keys):
        return lookup_df
    return checkpointer.keep(
        lookup_df.join(F.broadcast(fact_keys), list(keys), "left_semi")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_keys), reduce(and_, conditions), how
    )
    return joined.drop(*right_keys.values())


def _salted_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    heavy: HotKeys,
) -> DataFrame:
    spark = facts.sparkSession
    rows_per_salt = max(get_hot_key_threshold(spark), 1)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    values_sql = ", ".join(
        f"({key:d}L, {min(ceil(size / rows_per_salt), num_partitions)})"
        for key, size in heavy.items()
    )
    # Safe to broadcast: at most MAX_HOT_KEYS rows of two numbers.
    salts = F.broadcast(
        spark.sql(f"VALUES {values_sql} AS salts(_fingerprint, _salts)")
    )
    salt_count = F.coalesce("_salts", F.lit(1))
    is_hot = fingerprint(keys) == F.col("_fingerprint")

    # Equal values of different types hash differently, so cast the lookup keys to the facts' types.
    lookup_df = lookup_df.withColumns(
        {key: F.col(key).try_cast(facts.schema[key].dataType) for key in keys}
    )
    # Derive the salt from a row hash so that partitioning is deterministic across task retries.
    salted_facts = facts.join(salts, is_hot, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*facts.columns), salt_count)
    )
    replicated_lookup = lookup_df.join(salts, is_hot, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how)
