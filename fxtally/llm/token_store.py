"""Store token ids in raw binary shards, with a minimal perfect hash index for lookup by document key.

A key is hashed to an index file, whose perfect hash function maps it to an entry holding the
document's shard, offset and length. A lookup therefore takes a constant number of reads regardless
of store size. See ``token_files`` for the file format.
"""

import json
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.files import Folder
from fxtally.llm.batches import (
    CHUNK_BYTES,
    Batches,
    to_binary_array,
    lengths_to_offsets,
    iter_chunks,
    map_batches,
    run_offsets,
    iter_sorted_groups,
)
from fxtally.llm.columns import doc_id, text_or_empty
from fxtally.llm.prefix_sums import shuffle_partitions, exclusive_prefix_sum
from fxtally.llm.token_files import TokenFiles, index_file_number
from fxtally.llm.tokenizing import Vocabulary
from fxtally.operators.lookup import lookup_join
from fxtally.workspace import ParquetCheckpointer

_INDEX_ENTRY_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
# Read block size in tokens. Documents that start in the same block are read by the same task.
_IDS_PER_READ = CHUNK_BYTES // 4


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store. It holds no SparkSession, so it can be passed to training data loaders."""

    files: TokenFiles
    index_files: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        folder = Folder(spark, path)
        metadata = json.loads(folder.read_text("store.json"))
        return cls(
            TokenFiles(folder.uri(), metadata["id_type"]), metadata["index_files"]
        )

    def get(self, key: int) -> np.ndarray | None:
        """Return a document's token ids, or None if the key is not found."""
        return self.files.get(key, self.index_files)

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        shards_df = (
            self._shards(spark)
            .select("shard")
            .repartition(shuffle_partitions(spark), "shard")
        )
        return map_batches(shards_df, partial(_read_keys, self.files), "doc_id long")

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Look up each distinct ``doc_id`` in ``keys_df``, dropping null and unmatched keys.

        Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, and
        ``ids`` as little-endian unsigned 32-bit integers.
        """
        spark = keys_df.sparkSession
        distinct_keys_df = keys_df.select(doc_id()).dropna().distinct()
        entries_df = map_batches(
            _partition_by_index_file(distinct_keys_df, self.index_files),
            partial(_lookup_index_entries, self.files),
            _INDEX_ENTRY_SCHEMA,
        )
        with_offsets_df = lookup_join(
            entries_df, self._shards(spark), ["shard"], heavy={}
        )
        # These rows are tiny but trigger large reads, so Spark must not coalesce their partitions.
        reads_df = with_offsets_df.repartition(
            shuffle_partitions(spark), "shard", F.expr(f"offset DIV {_IDS_PER_READ}")
        )
        return map_batches(
            reads_df.sortWithinPartitions("shard", "offset"),
            partial(_read_documents, self.files),
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def _shards(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema("shard int, ids_before long").parquet(
            f"{self.files.uri}/shards.parquet"
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    keys_per_index_file: int = 1 << 16,
) -> TokenStore:
    """Tokenize ``docs`` and write the token ids to ``path`` in ascending ``doc_id`` order.

    ``path`` must be new or empty, and reachable through ``pyarrow.fs`` from every executor. Each range
    partition becomes a shard. The store cannot be opened until the write completes.

    Null or empty text is stored as just the end-of-document id, and long text is never truncated.
    Rows are deduplicated by ``doc_id``, keeping the lexicographically smallest text, and rows with a
    null id are dropped. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    files = TokenFiles(folder.uri(), vocabulary.id_type())
    texts_df = docs.select(doc_id(), text_or_empty()).filter(
        F.col("doc_id").isNotNull()
    )
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )

    with ParquetCheckpointer(spark) as checkpointer:
        written_df = map_batches(
            sorted_df, partial(_write_shard, files, vocabulary), _INDEX_ENTRY_SCHEMA
        )
        entries_df, metrics = checkpointer.keep_measured(
            written_df, documents=F.count("*")
        )
        shard_sizes_df = entries_df.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
        shards_df = shard_sizes_df.select(
            "shard", exclusive_prefix_sum("ids", [], ["shard"]).alias("ids_before")
        )
        shards_df.write.parquet(f"{files.uri}/shards.parquet")

        num_index_files = max(
            metrics["documents"] // keys_per_index_file + 1, shuffle_partitions(spark)
        )
        # Add a null-key placeholder row per index file so that every file is written, even if empty.
        placeholders_df = spark.range(num_index_files).toDF("index_file")
        partitioned_df = _partition_by_index_file(
            entries_df, num_index_files, also=placeholders_df
        )
        index_counts_df = map_batches(
            partitioned_df, partial(_write_index, files), "documents long"
        )
        num_documents = index_counts_df.agg(F.sum("documents")).first()[0]
    metadata = {
        "id_type": files.id_type,
        "index_files": num_index_files,
        "documents": num_documents,
    }
    folder.add_text("store.json", json.dumps(metadata))
    return TokenStore(files, num_index_files)


def _partition_by_index_file(
    df: DataFrame, num_index_files: int, also: DataFrame | None = None
) -> DataFrame:
    bucketed_df = df.withColumn(
        "index_file", index_file_number("doc_id", num_index_files)
    )
    if also is not None:
        bucketed_df = bucketed_df.unionByName(also, allowMissingColumns=True)
    return bucketed_df.repartition("index_file").sortWithinPartitions("index_file")


def _write_shard(
    files: TokenFiles, vocabulary: Vocabulary, batches: Batches
) -> Batches:
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    last_key = None
    with ExitStack() as stack:
        for chunk in iter_chunks(batches):
            if last_key is None:
                id_stream = stack.enter_context(
                    files.creating(f"shards/{shard:06d}.ids")
                )
                key_stream = stack.enter_context(
                    files.creating(f"shards/{shard:06d}.keys")
                )
            keys = chunk["doc_id"].to_numpy()
            is_first = np.r_[keys[0] != last_key, keys[1:] != keys[:-1]]
            last_key, keys = keys[-1], keys[is_first]
            ids, offsets = vocabulary.encode(chunk["text"].filter(is_first))
            id_stream.write(ids.astype(files.id_type).tobytes())
            key_stream.write(keys.astype("<i8").tobytes())
            yield pa.record_batch(
                {
                    "doc_id": keys,
                    "shard": np.full(len(keys), shard, np.int32),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
            )
            tokens_written += len(ids)


def _write_index(files: TokenFiles, batches: Batches) -> Batches:
    for group in iter_sorted_groups(batches, ["index_file"]):
        entries = group.filter(pc.is_valid(group["doc_id"]))
        files.write_index(group["index_file"][0].as_py(), entries)
        yield pa.record_batch({"documents": [len(entries)]})


def _read_keys(files: TokenFiles, batches: Batches) -> Batches:
    for batch in batches:
        for shard in batch["shard"].to_pylist():
            yield pa.record_batch({"doc_id": files.read_keys(shard)})


def _lookup_index_entries(files: TokenFiles, batches: Batches) -> Batches:
    for group in iter_sorted_groups(batches, ["index_file"]):
        keys, entries = files.locate(
            group["index_file"][0].as_py(), group["doc_id"].to_numpy()
        )
        yield pa.record_batch(
            {
                "doc_id": keys,
                "shard": entries["shard"].astype(np.int32),
                "offset": entries["offset"].astype(np.int64),
                "n_tokens": entries["n_tokens"].astype(np.int64),
            }
        )


def _read_documents(files: TokenFiles, batches: Batches) -> Batches:
    for batch in batches:
        shards, offsets, lengths = (
            batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
        )
        for start, end in pairwise(run_offsets(shards, offsets // _IDS_PER_READ)):
            ids = files.read_ids(shards[start], offsets[start:end], lengths[start:end])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][start:end],
                    "start": batch["ids_before"][start].as_py() + offsets[start:end],
                    "n_tokens": lengths[start:end],
                    "ids": to_binary_array(
                        ids.astype("<u4"), lengths_to_offsets(lengths[start:end])
                    ),
                }
            )
