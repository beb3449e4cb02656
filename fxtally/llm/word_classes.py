"""Distributed word clustering with the exchange algorithm (Kneser and Ney, 1993).

Each word in turn is reassigned to the class that maximizes the likelihood of a class bigram model.
Words are partitioned into shards that hold all their bigram counts. In each round, a subset of shards
reassigns its words using a local copy of the class counts, and the global counts are then recomputed
(following Uszkoreit and Brants, 2008).

Word ids are ordered by descending frequency. Word 0 is the text boundary and the only member of class 0.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.llm.batches import (
    Batches,
    as_matrix,
    to_list_array,
    map_batches,
    run_offsets,
    iter_sorted_groups,
    sum_by,
)
from fxtally.workspace import ParquetCheckpointer

_SHARDS = 96
_ROUNDS_PER_SWEEP = 3
_ENTRY_COLUMNS = ("word", "other", "is_before", "count")
_PACKED_SCHEMA = "shard long, word array<int>, other array<int>, is_before array<boolean>, count array<long>"


def exchange_classes(
    bigrams_df: DataFrame,
    num_words: int,
    num_classes: int,
    num_sweeps: int,
    checkpointer: ParquetCheckpointer,
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster words and return their class assignments and the class bigram counts.

    ``bigrams_df`` holds the ``count`` of each (``left``, ``right``) word pair. The most frequent words
    are initialized in singleton classes and all others in the last class. Concurrent moves can
    conflict, so the assignment with the highest likelihood across all rounds is returned.
    """
    shards_df = checkpointer.keep(_shards(bigrams_df))
    assignments = np.minimum(np.arange(num_words), num_classes - 1)
    history = [(assignments, _count_class_bigrams(shards_df, assignments, num_classes))]
    for round_index in range(num_sweeps * _ROUNDS_PER_SWEEP):
        active_df = shards_df.filter(
            F.col("shard") % _ROUNDS_PER_SWEEP == round_index % _ROUNDS_PER_SWEEP
        )
        moves = map_batches(
            active_df,
            partial(_run_exchange_step, *history[-1]),
            "word long, class long",
        ).toArrow()
        if len(moves):
            assignments = assignments.copy()
            assignments[moves["word"].to_numpy()] = moves["class"].to_numpy()
            history.append(
                (assignments, _count_class_bigrams(shards_df, assignments, num_classes))
            )
    return max(history, key=lambda state: class_log_likelihood(state[1]))


def class_log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the training text's log-likelihood."""
    return _x_log_x(class_bigrams).sum() - 2 * _x_log_x(class_bigrams.sum(axis=1)).sum()


def _shards(bigrams_df: DataFrame) -> DataFrame:
    """Pack bigram counts into one row per shard, with at most two entries per (word, neighbor) pair."""
    both_directions = F.array(
        F.struct(
            F.col("left").alias("word"),
            F.col("right").alias("other"),
            F.lit(False).alias("is_before"),
        ),
        F.struct(
            F.col("right").alias("word"),
            F.col("left").alias("other"),
            F.lit(True).alias("is_before"),
        ),
    )
    entries_df = bigrams_df.select(F.inline(both_directions), "count").withColumn(
        "shard", F.col("word").cast("long") % _SHARDS
    )
    return map_batches(
        entries_df.repartition("shard").sortWithinPartitions("shard"),
        _pack_shards,
        _PACKED_SCHEMA,
    )


def _pack_shards(batches: Batches) -> Batches:
    for shard in iter_sorted_groups(batches, ["shard"]):
        entries = shard.sort_by("word")
        list_columns = {
            name: to_list_array(entries[name], [0, len(entries)])
            for name in _ENTRY_COLUMNS
        }
        yield pa.record_batch({"shard": shard["shard"][:1], **list_columns})


def _unpack_shards(batches: Batches) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for row in range(len(batch)):
            yield [
                batch[name][row].values.to_numpy(zero_copy_only=False)
                for name in _ENTRY_COLUMNS
            ]


def _count_class_bigrams(
    shards_df: DataFrame, assignments: np.ndarray, num_classes: int
) -> np.ndarray:
    def aggregate_partition(batches: Batches) -> Batches:
        total = np.zeros(num_classes * num_classes)
        for words, neighbors, is_before, counts in _unpack_shards(batches):
            total += sum_by(
                assignments[words] * num_classes + assignments[neighbors],
                counts * ~is_before,
                len(total),
            )
        yield pa.record_batch({"total": [total]})

    partition_totals = map_batches(
        shards_df, aggregate_partition, "total array<double>"
    ).toArrow()["total"]
    return (
        as_matrix(partition_totals, num_classes * num_classes)
        .sum(axis=0)
        .reshape(num_classes, num_classes)
    )


def _run_exchange_step(
    start: np.ndarray, start_bigrams: np.ndarray, batches: Batches
) -> Batches:
    """Run one exchange pass per shard and yield the reassigned words with their new classes.

    Every shard starts from the same state, so the result does not depend on how shards map to tasks.
    """
    num_classes = len(start_bigrams)
    for words, neighbors, is_before, counts in _unpack_shards(batches):
        assignments = start.copy()
        bigrams = start_bigrams.copy()
        unigrams = start_bigrams.sum(axis=1)
        for begin, end in pairwise(run_offsets(words)):
            word = words[begin]
            word_neighbors = neighbors[begin:end]
            pair_counts = counts[begin:end]
            if word == 0:
                continue
            context_ids = (
                assignments[word_neighbors] + num_classes * is_before[begin:end]
            )
            next_counts, prev_counts = sum_by(
                context_ids, pair_counts * (word_neighbors != word), 2 * num_classes
            ).reshape(2, num_classes)
            context_counts = (
                next_counts,
                prev_counts,
                pair_counts[word_neighbors == word].sum() / 2,
            )
            _update_class_counts(
                bigrams, unigrams, assignments[word], *context_counts, -1
            )
            gains = _likelihood_gains(bigrams, unigrams, *context_counts)
            best_class = 1 + gains[1:].argmax()
            if gains[best_class] > gains[assignments[word]]:
                assignments[word] = best_class
            _update_class_counts(
                bigrams, unigrams, assignments[word], *context_counts, 1
            )
        moved_words = np.flatnonzero(assignments != start)
        yield pa.record_batch({"word": moved_words, "class": assignments[moved_words]})


def _update_class_counts(
    bigrams: np.ndarray,
    unigrams: np.ndarray,
    class_id: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
    sign: int,
) -> None:
    """Add a word's counts to a class (``sign=1``) or subtract them (``sign=-1``), in place.

    ``next_counts`` and ``prev_counts`` count the word's successors and predecessors by class. They
    exclude the ``self_count`` bigrams in which the word follows itself.
    """
    bigrams[class_id, :] += sign * next_counts
    bigrams[:, class_id] += sign * prev_counts
    bigrams[class_id, class_id] += sign * self_count
    unigrams[class_id] += sign * (next_counts.sum() + self_count)


def _likelihood_gains(
    bigrams: np.ndarray,
    unigrams: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the gain in ``class_log_likelihood`` from adding an unassigned word to each class."""
    baseline = _x_log_x(bigrams)
    delta = (_x_log_x(bigrams + next_counts) - baseline) + (
        _x_log_x(bigrams.T + prev_counts) - baseline.T
    )
    np.fill_diagonal(
        delta,
        _x_log_x(bigrams.diagonal() + next_counts + prev_counts + self_count)
        - baseline.diagonal(),
    )
    return delta.sum(axis=1) - 2 * (
        _x_log_x(unigrams + next_counts.sum() + self_count) - _x_log_x(unigrams)
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
