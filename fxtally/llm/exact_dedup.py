"""Exact deduplication with deterministic block ids, using only DataFrame operations.

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer id.
Adjacent ids are then paired and the pairs assigned ids the same way, level by level, until each text
has a single id (based on Karp, Miller and Rosenberg, 1972). Ids come from comparing full values, so
two texts get the same identity if and only if they are equal. Hashes are only used for partitioning.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxtally.llm.columns import ascii_lower, doc_id, keyed_rows, row_key, text_or_empty
from fxtally.llm.prefix_sums import shuffle_partitions
from fxtally.operators.lookup import join_group_members
from fxtally.workspace import ParquetCheckpointer, materialize

# Number of independently sorted hash buckets (the ``lane`` column). An id encodes a bucket and a rank
# within it, so it does not depend on which task sorted the bucket.
_MAX_SALTS = 1 << 22
_NO_BLOCK_ID = -1
# Blocks with fewer occurrences than this are never worth salting.
_LOW_OCCURRENCE_THRESHOLD = 64


def normalised_text() -> Column:
    """Normalise the text for comparison by lowercasing A-Z and replacing null with an empty string."""
    return ascii_lower(text_or_empty())


def find_exact_duplicates(
    docs: DataFrame, *extra_cols: Column, block_bytes: int = 1024
) -> DataFrame:
    """Group documents by ``normalised_text`` and mark the largest ``doc_id`` in each group as kept.

    Returns one row per input row with ``key``, ``doc_id``, ``identity`` (unique per distinct text),
    ``keep_id``, ``group_size``, ``kept``, and the ``extra_cols`` expressions evaluated on ``docs``.

    Null and empty texts form one group. Duplicate rows each count towards ``group_size`` and get the
    same result. A row with a null id is kept only if every id in its group is null. Texts are compared
    in full, with one extra level each time the length doubles. Empty input produces an empty result.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    texts = docs.select(
        row_key(),
        F.struct(doc_id(), *extra_cols).alias("row"),
        normalised_text().cast("binary").alias("bytes"),
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("bytes"), F.lit(1)), F.lit(block_bytes)
    )
    blocks = F.transform(starts, lambda start: F.substring("bytes", start, block_bytes))

    with ParquetCheckpointer(docs.sparkSession) as checkpointer:
        hashed = texts.select(
            "key",
            "row",
            F.transform(blocks, lambda block: F.xxhash64(block)).alias("routes"),
        )
        df, metrics = checkpointer.keep_measured(hashed, blocks=F.sum(F.size("routes")))
        occurrences = texts.select("key", F.posexplode(blocks).alias("place", "block"))
        block_ids = _assign_block_ids(
            occurrences,
            _get_skewed_block_salts(df, metrics["blocks"] or 0),
            checkpointer,
        )
        identities = checkpointer.keep(
            df.select("key", "row").join(
                _compute_text_identities(block_ids, checkpointer), "key"
            )
        )
        groups = identities.groupBy("identity").agg(
            F.max("row.doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        members = join_group_members(
            checkpointer.keep(groups), identities, ["identity"], "group_size"
        )
        is_kept = F.col("row.doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        return materialize(
            members.select("key", "row.*", "identity", "keep_id", "group_size", is_kept)
        )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Deduplicate ``docs``, keeping one full row per group from ``find_exact_duplicates``."""
    kept_docs = find_exact_duplicates(docs, block_bytes=block_bytes).filter("kept")
    keys_to_keep = kept_docs.groupBy("identity").agg(F.min("key").alias("key"))
    keyed_docs = keyed_rows(docs, row_key()).join(keys_to_keep, "key", "left_semi")
    return keyed_docs.dropDuplicates(["key"]).select("row.*")


def _get_skewed_block_salts(df: DataFrame, num_blocks: int) -> DataFrame:
    """Return the salt count for each block frequent enough to fill half a shuffle partition.

    The number of such blocks is at most twice the number of shuffle partitions.
    """
    threshold = max(
        num_blocks // (2 * shuffle_partitions(df.sparkSession)) + 1,
        _LOW_OCCURRENCE_THRESHOLD,
    )
    counts = df.select(F.explode("routes").alias("route")).groupBy("route").count()
    return counts.filter(F.col("count") > threshold).select(
        "route", F.ceil(F.col("count") / threshold).alias("salts")
    )


def _assign_block_ids(
    occurrences: DataFrame, salt_counts: DataFrame, checkpointer: ParquetCheckpointer
) -> DataFrame:
    """Assign an id (the ``name`` column) to every block, shuffling the text only once.

    A salted block gets a provisional id in each of its buckets. One representative row per bucket retains
    the bytes (``witness``), and these are compared to pick the smallest provisional id as the canonical id.
    """
    salted = occurrences.withColumn("route", F.xxhash64("block")).join(
        F.broadcast(salt_counts), "route", "left"
    )
    salt = F.pmod(F.xxhash64("key", "place"), F.col("salts"))
    bucket_window = Window.partitionBy("lane").orderBy("block")
    is_representative = F.col("salts").isNotNull() & ~F.lag("block").over(
        bucket_window
    ).eqNullSafe(F.col("block"))
    provisional_ids = checkpointer.keep(
        salted.withColumn(
            "lane", F.pmod(F.xxhash64("route", salt), F.lit(_MAX_SALTS))
        ).select(
            "key",
            "place",
            _rank_based_id("block"),
            F.when(is_representative, F.col("block")).alias("witness"),
        )
    )
    canonical_ids = provisional_ids.filter(F.col("witness").isNotNull()).select(
        "name", F.min("name").over(Window.partitionBy("witness")).alias("settled")
    )
    return provisional_ids.join(canonical_ids, "name", "left").select(
        "key", "place", F.coalesce("settled", "name").alias("name")
    )


def _compute_text_identities(
    block_ids: DataFrame, checkpointer: ParquetCheckpointer
) -> DataFrame:
    """Merge each text's ids pairwise until one remains. The identity is that id and the level reached."""
    resolved_dfs = []
    for level in count():
        ordered_ids = F.sort_array(F.collect_set(F.struct("place", "name")))["name"]
        texts, metrics = checkpointer.keep_measured(
            block_ids.groupBy("key").agg(ordered_ids.alias("names")),
            longest=F.max(F.size("names")),
        )
        identity = F.struct(
            F.lit(level).alias("level"), F.col("names")[0].alias("name")
        )
        resolved_dfs.append(
            texts.filter(F.size("names") == 1).select("key", identity.alias("identity"))
        )
        if (metrics["longest"] or 1) == 1:
            return reduce(DataFrame.union, resolved_dfs)
        block_ids = _assign_pair_ids(texts.filter(F.size("names") > 1))


def _assign_pair_ids(texts: DataFrame) -> DataFrame:
    def build_pair(position: Column) -> Column:
        right = F.coalesce(F.get("names", position + 1), F.lit(_NO_BLOCK_ID))
        return F.struct(
            position.alias("place"),
            F.get("names", position).alias("left"),
            right.alias("right"),
        )

    positions = F.sequence(F.lit(0), F.size("names") - 1, F.lit(2))
    pairs = texts.select("key", F.inline(F.transform(positions, build_pair)))
    distinct_pairs = pairs.select("left", "right").distinct()
    bucketed = distinct_pairs.withColumn(
        "lane", F.pmod(F.xxhash64("left", "right"), F.lit(_MAX_SALTS))
    )
    # Pairs are deduplicated before the sort, and AQE splits join partitions skewed by frequent pairs.
    return pairs.join(
        bucketed.select("left", "right", _rank_based_id("left", "right")),
        ["left", "right"],
    )


def _rank_based_id(*order_cols: str) -> Column:
    rank = F.dense_rank().over(Window.partitionBy("lane").orderBy(*order_cols))
    return (rank.cast("long") * _MAX_SALTS + F.col("lane")).alias("name")
