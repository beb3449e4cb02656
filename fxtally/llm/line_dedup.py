"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices.

Texts are split on line feeds. Each line is normalised by trimming ASCII whitespace and lowercasing
A-Z. Normalised lines are compared by 128-bit hash and counted incrementally in ``SortedRuns``.

A null or empty text is treated as one empty line and returned as an empty string. Lines shorter than
``min_chars`` after normalisation are always kept. A line is counted at most once per row, and duplicate
rows and rows with a null ID all count. Texts are never truncated. Empty input returns an empty result.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.llm.batches import explode_indices, to_list_array, map_chunks, run_offsets
from fxtally.llm.columns import keyed_rows, row_key, text_or_empty
from fxtally.llm.sorted_runs import HASH_COLUMNS, SortedRuns
from fxtally.operators.lookup import lookup_join
from fxtally.workspace import ParquetCheckpointer, materialize

_LINE_OCCURRENCES_SCHEMA = (
    "key struct<doc_id: long, content: long>, high long, low long, lines array<int>"
)


def drop_shared_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1, batches: int = 4
) -> DataFrame:
    """Remove lines whose normalised form appears in at least ``min_documents`` rows of ``docs``.

    Returns ``docs`` with ``text`` (and ``n_chars``, if present) updated, plus ``n_lines`` (the original
    line count) and ``n_dropped``. The number of ``batches`` does not affect the result.
    """
    with ParquetCheckpointer(docs.sparkSession) as scratch:
        batch_col = F.pmod(F.xxhash64("key"), F.lit(batches))
        occurrences = scratch.keep(
            _get_line_occurrences(docs, min_chars).withColumn("batch", batch_col),
            partition_by="batch",
        )
        runs = SortedRuns(docs.sparkSession, scratch.new_path(), min_documents)
        for batch_id in range(batches):
            runs.add(str(batch_id), occurrences.filter(F.col("batch") == batch_id))
        return _remove_frequent_lines(docs, occurrences, scratch.keep(runs.frequent()))


def add_batch(
    runs: SortedRuns, batch_name: str, docs: DataFrame, min_chars: int = 1
) -> None:
    """Add a new batch's line counts to ``runs``. Idempotent for a given ``batch_name``."""
    runs.add(batch_name, _get_line_occurrences(docs, min_chars))


def drop_known_lines(
    docs: DataFrame, runs: SortedRuns, min_chars: int = 1
) -> DataFrame:
    """Like ``drop_shared_lines``, but remove lines that are frequent in the batches already in ``runs``."""
    with ParquetCheckpointer(docs.sparkSession) as scratch:
        return _remove_frequent_lines(
            docs,
            scratch.keep(_get_line_occurrences(docs, min_chars)),
            scratch.keep(runs.frequent()),
        )


def _get_line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per document and distinct line hash, with the indices of the matching lines."""
    return map_chunks(
        docs.select(row_key(), text_or_empty()),
        partial(_hash_lines, min_chars),
        _LINE_OCCURRENCES_SCHEMA,
    )


def _hash_lines(min_chars: int, docs: pa.RecordBatch) -> dict:
    lines = pc.split_pattern(pc.ascii_lower(docs["text"]), "\n")
    normalised = pc.ascii_trim_whitespace(lines.flatten())
    is_long_enough = pc.utf8_length(normalised).to_numpy() >= min_chars
    doc_idx, line_idx = (
        indices[is_long_enough]
        for indices in explode_indices(pc.list_value_length(lines).to_numpy())
    )
    encoded = (
        normalised.filter(is_long_enough)
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    high, low = (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, encoded)), "<i8")
        .reshape(-1, 2)
        .T
    )
    order = np.lexsort((low, high, doc_idx))
    offsets = run_offsets(doc_idx[order], high[order], low[order])
    first_idx = order[offsets[:-1]]
    return {
        "key": docs["key"].take(doc_idx[first_idx]),
        "high": high[first_idx],
        "low": low[first_idx],
        "lines": to_list_array(line_idx[order].astype(np.int32), offsets),
    }


def _remove_frequent_lines(
    docs: DataFrame, occurrences: DataFrame, frequent_hashes: DataFrame
) -> DataFrame:
    shared_lines = lookup_join(
        occurrences, frequent_hashes, HASH_COLUMNS, "inner"
    ).select("key", F.explode("lines").alias("line"))
    lines_to_drop = materialize(
        shared_lines.groupBy("key").agg(F.collect_set("line").alias("dropped"))
    )
    lines = F.split(
        F.coalesce(F.col("row.text").cast("string"), F.lit("")), "\n"
    ).alias("lines")
    rows = (
        keyed_rows(docs, row_key())
        .join(lines_to_drop, "key", "left")
        .select("row", "dropped", lines)
    )

    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    retained_lines = F.coalesce(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "lines"
    )
    cleaned = rows.select(
        "row",
        F.array_join(retained_lines, "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
    row = F.col("row")
    for name in ("text", "n_lines", "n_dropped"):
        row = row.withField(name, F.col(name))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast("long"))
    return cleaned.select(F.inline(F.array(row)))
