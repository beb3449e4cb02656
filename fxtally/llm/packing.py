"""Pack documents into fixed-length training sequences that each follow the target source mixture.

Each source is a token queue. Deficit round-robin interleaves the queues into one stream, which is
split into sequences. Tokenization is map-side: only token counts are shuffled to compute each
document's position in its queue, and each task then places its own documents' pieces independently.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxtally.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    iter_chunks,
    explode_indices,
    map_batches,
    map_chunks,
    raw_bytes,
    run_offsets,
)
from fxtally.llm.columns import doc_id, text_or_empty
from fxtally.llm.prefix_sums import exclusive_prefix_sum
from fxtally.llm.round_robin import DeficitRoundRobin, weighted_milestones
from fxtally.llm.tokenizing import Vocabulary
from fxtally.operators.lookup import lookup_join
from fxtally.workspace import materialize

_TOKENIZED_SCHEMA = (
    "doc_id long, source string, queue int, segment string, "
    "doc_tokens long, in_queue long, in_segment long, ids binary"
)
_PIECES_SCHEMA = (
    "doc_id long, source string, queue_position long, doc_tokens long, "
    "start long, length long, sequence_id long, offset long, ids binary"
)


def file_order() -> Column:
    """Return an ``order`` key of file name and block offset, for rows read directly from files."""
    return F.format_string("%s %020d", F.input_file_name(), F.input_file_block_start())


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 1024,
    weights: Mapping[str | None, float] | None = None,
    stretches: int = 1,
    order: Column | None = None,
    packet: int = 8,
    max_queues: int = 64,
) -> DataFrame:
    """Tokenize ``docs`` and split them into pieces that fill sequences of ``window`` tokens without gaps.

    With ``weights``, sources share each sequence by weight until they are exhausted, and unweighted
    sources come last. Otherwise the input is split into ``stretches`` equal-length intervals, each
    targeting its own token proportions, which preserves a curriculum. In that case the ``max_queues``
    sources with the most documents get a queue each and the rest share one. A queue sends whole packets
    of ``packet`` tokens and lags its share by less than one packet. Documents are queued in input
    partition order, or by ``order``, a string sort key that is constant over long runs of rows.

    Returns one row per piece: ``doc_id``, ``source``, ``queue_position`` (of the document, which
    distinguishes duplicate rows), ``doc_tokens``, ``start``, ``length``, ``sequence_id``, ``offset``,
    and ``ids`` as little-endian unsigned 32-bit integers. Only the last sequence can be short.

    All rows are packed, including duplicates and rows with a null id or source. A null or empty text
    encodes to just the end token, and a long text spans sequences. Empty input yields no pieces.
    """
    if min(window, stretches, packet, max_queues) < 1:
        raise ValueError("window, stretches, packet and max_queues must be positive")
    source = F.col("source").cast("string").alias("source")
    if weights:
        source_names = list(weights)
    else:
        top_sources = (
            docs.groupBy(source)
            .count()
            .orderBy(F.desc("count"), "source")
            .limit(max_queues)
        )
        source_names = [row["source"] for row in top_sources.collect()] or [None]
    source_array = F.array(
        *(F.struct(F.lit(name).cast("string").alias("source")) for name in source_names)
    )
    queue = F.array_position(source_array, F.struct(source)).cast("int").alias("queue")
    texts = docs.select(
        doc_id(),
        source,
        queue,
        (F.lit("") if order is None else order).alias("order"),
        text_or_empty(),
    )

    id_type = vocabulary.id_type()
    tokenized = materialize(
        map_batches(texts, partial(_tokenize, vocabulary, id_type), _TOKENIZED_SCHEMA)
    )
    queued = _with_positions(tokenized)
    milestones = _cumulative_queue_tokens(queued, len(source_names) + 1, stretches)
    if weights:
        milestones = weighted_milestones(
            milestones[-1], np.array([0.0, *weights.values()])
        )
    scheduler = DeficitRoundRobin.through(milestones, window, packet)
    return map_chunks(
        queued,
        partial(_split_into_pieces, scheduler, window, id_type),
        _PIECES_SCHEMA,
        sized_by="ids",
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``sequence_id``, ``n_tokens``, ``piece_offsets``, ``ids``.

    A short sequence is padded to ``window`` ids, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
    )
    padded = F.rpad(ids, 4 * length, F.lit(pad_id.to_bytes(4, "little")))
    offsets = F.col("pieces.offset").alias("piece_offsets")
    return sequences.select("sequence_id", "n_tokens", offsets, padded.alias("ids"))


def _tokenize(vocabulary: Vocabulary, id_type: str, batches: Batches) -> Batches:
    """Tokenize each document and compute its token offset in its segment, both per queue and overall.

    A segment is the rows of one partition that have the same ``order`` value.
    """
    token_counts = {}
    partition_id = TaskContext.get().partitionId()

    def allocate_offset(key: tuple, n_tokens: int) -> int:
        offset = token_counts.get(key, 0)
        token_counts[key] = offset + n_tokens
        return offset

    for chunk in iter_chunks(batches):
        ids, offsets = vocabulary.encode(chunk["text"])
        doc_lengths = np.diff(offsets).tolist()
        segments = [
            f"{order} {partition_id:010d}" for order in chunk["order"].to_pylist()
        ]
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in ("doc_id", "source", "queue")},
                "segment": segments,
                "doc_tokens": doc_lengths,
                "in_queue": list(
                    map(
                        allocate_offset,
                        zip(segments, chunk["queue"].to_pylist()),
                        doc_lengths,
                    )
                ),
                "in_segment": list(map(allocate_offset, zip(segments), doc_lengths)),
                "ids": to_binary_array(ids.astype(id_type), offsets),
            }
        )


def _with_positions(tokenized: DataFrame) -> DataFrame:
    """Add each document's global token offset in its queue and in the input, using per-segment totals."""
    totals = tokenized.groupBy("segment", "queue").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    queue_offsets = totals.select(
        "segment",
        "queue",
        exclusive_prefix_sum("tokens", ["queue"], ["segment"]).alias("base"),
    )
    segment_totals = totals.groupBy("segment").agg(F.sum("tokens").alias("tokens"))
    input_offsets = segment_totals.select(
        "segment", exclusive_prefix_sum("tokens", [], ["segment"]).alias("input_base")
    )
    # Each segment comes from a single partition, so this join has no skewed keys.
    joined = lookup_join(
        tokenized,
        materialize(queue_offsets.join(input_offsets, "segment")),
        ["segment", "queue"],
        heavy={},
    )
    return joined.select(
        "doc_id",
        "source",
        "queue",
        "doc_tokens",
        (F.col("base") + F.col("in_queue")).alias("queue_position"),
        (F.col("input_base") + F.col("in_segment")).alias("input_position"),
        "ids",
    )


def _cumulative_queue_tokens(
    queued: DataFrame, n_queues: int, stretches: int
) -> np.ndarray:
    """Return each queue's cumulative token count at the end of each of the ``stretches`` input intervals."""
    total = queued.agg(F.sum("doc_tokens")).first()[0] if stretches > 1 else None
    interval = (
        F.expr(f"input_position * {stretches} DIV {total}") if total else F.lit(0)
    )
    token_counts = np.zeros((stretches, n_queues), np.int64)
    for interval_idx, queue, count in (
        queued.groupBy(interval.alias("stretch"), "queue").sum("doc_tokens").collect()
    ):
        token_counts[interval_idx, queue] = count
    return token_counts.cumsum(axis=0)


def _split_into_pieces(
    turns: DeficitRoundRobin, window: int, id_type: str, docs: pa.RecordBatch
) -> dict:
    queues, doc_starts, doc_lengths = (
        docs[name].to_numpy() for name in ("queue", "queue_position", "doc_tokens")
    )

    # Split each document wherever its queue's round-robin turn ends.
    first_packets = doc_starts // turns.packet
    doc_idx, pos = explode_indices(
        (doc_starts + doc_lengths - 1) // turns.packet - first_packets + 1
    )
    packets = first_packets[doc_idx] + pos
    rounds = turns.round_of(queues[doc_idx], packets)
    runs = run_offsets(doc_idx, rounds)
    doc_idx, rounds = doc_idx[runs[:-1]], rounds[runs[:-1]]
    other_tokens = turns.sent_by_others(queues[doc_idx], rounds)
    starts = (
        np.maximum(packets[runs[:-1]] * turns.packet, doc_starts[doc_idx])
        + other_tokens
    )
    ends = (
        np.minimum(
            (packets[runs[1:] - 1] + 1) * turns.packet,
            (doc_starts + doc_lengths)[doc_idx],
        )
        + other_tokens
    )

    # Split again wherever a turn crosses a sequence boundary.
    turn_idx, pos = explode_indices((ends - 1) // window - starts // window + 1)
    sequence_ids = starts[turn_idx] // window + pos
    starts = np.maximum(starts[turn_idx], sequence_ids * window)
    lengths = np.minimum(ends[turn_idx], (sequence_ids + 1) * window) - starts
    doc_idx = doc_idx[turn_idx]
    return {
        **{
            name: docs[name].take(doc_idx)
            for name in ("doc_id", "source", "queue_position", "doc_tokens")
        },
        "start": starts - other_tokens[turn_idx] - doc_starts[doc_idx],
        "length": lengths,
        "sequence_id": sequence_ids,
        "offset": starts - sequence_ids * window,
        "ids": to_binary_array(
            raw_bytes(docs["ids"])[0].view(id_type).astype("<u4"),
            lengths_to_offsets(lengths),
        ),
    }
