"""Score texts with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
Every training word is counted and has its own emission probability. Frequent words are clustered
individually. Rare words have too little context for that, so they are clustered by suffix bucket,
which also assigns a class to unseen words.

Transition probabilities are interpolated with the class unigram distribution. Rare word counts are
discounted by 0.5 to reserve probability mass for unseen words in the same class.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    to_list_array,
    map_chunks,
    string_hashes,
    unique_counts,
)
from fxtally.llm.columns import doc_id, text_or_empty
from fxtally.llm.word_classes import exchange_classes
from fxtally.workspace import ParquetCheckpointer, materialize

_SUFFIX_BUCKETS = 2048
_SUFFIX_CHARS = 3
_MAX_FREQUENT_WORD_BYTES = 64
_DISCOUNT = 0.5
_UNSEEN_COUNT = 0.25
_BASE_PSEUDO_COUNT = 0.1
_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double, "
    "word array<string>, times array<long>"
)


@dataclass(frozen=True)
class Lexicon:
    """The frequent-word vocabulary shipped to each task, and the mapping from words to clustering units.

    Unit 0 is the end-of-text token, followed by the first ``clustered`` words and then the suffix buckets.
    """

    words: pa.Array
    counts: np.ndarray
    clustered: int

    @property
    def units(self) -> int:
        return 1 + self.clustered + _SUFFIX_BUCKETS

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit ID and training count. The count is 0 for words outside the lexicon."""
        rank = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        suffixes = pc.dictionary_encode(pc.utf8_slice_codeunits(words, -_SUFFIX_CHARS))
        suffix_bucket = (string_hashes(suffixes.dictionary) % _SUFFIX_BUCKETS).astype(
            np.int64
        )[suffixes.indices.to_numpy()]
        return (
            1 + np.where(rank < self.clustered, rank, self.clustered + suffix_bucket),
            np.append(self.counts, 0)[rank],
        )


@dataclass(frozen=True)
class ClassBigrams:
    """The fixed-size model parameters. ``tokens`` and ``types`` include the end-of-text token."""

    lexicon: Lexicon
    class_of: np.ndarray
    counts: np.ndarray
    texts: int
    tokens: int
    types: int

    def transitions(self) -> np.ndarray:
        classes = len(self.counts)
        class_totals = self.counts.sum(axis=1)
        smoothed_totals = class_totals + (
            np.bincount(self.class_of, minlength=classes) > 0
        )
        return (self.counts + classes * smoothed_totals / smoothed_totals.sum()) / (
            class_totals[:, None] + classes
        )

    def emissions(self, units: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return P(word | class) for words with the given unit IDs and training counts."""
        buckets_per_class = np.bincount(
            self.class_of[-_SUFFIX_BUCKETS:], minlength=len(self.counts)
        )
        class_totals = self.counts.sum(axis=1) + _UNSEEN_COUNT * buckets_per_class
        adjusted_counts = np.where(
            counts > 0,
            counts - _DISCOUNT * (units > self.lexicon.clustered),
            _UNSEEN_COUNT,
        )
        return adjusted_counts / class_totals[self.class_of[units]]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``word_counts`` is a materialized table with the ``count`` of each training ``word``."""

    bigrams: ClassBigrams
    word_counts: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` per row.

        ``score`` is the log10 probability of the full, untruncated text. ``base_score`` is the same under
        a unigram model with add-0.1 smoothing. A null or empty text is scored as a single end-of-text token.
        Duplicate rows and rows with a null ID are scored normally. Empty input returns an empty result.
        """
        with ParquetCheckpointer(docs.sparkSession) as scratch:
            scored = map_chunks(
                docs.select(doc_id(), text_or_empty()),
                partial(_score_documents, self.bigrams),
                _PARTIAL_SCORES_SCHEMA,
            )
            partial_scores = scratch.keep(
                scored.withColumn("row", F.monotonically_increasing_id())
            )
            # Tasks score words outside the lexicon as unseen. Join the full word counts to correct for that.
            rare_words = partial_scores.select(
                "row", F.inline(F.arrays_zip("word", "times"))
            ).join(self.word_counts, "word")
            term_freq = F.col("times")
            training_count = F.col("count")
            corrections = rare_words.groupBy("row").agg(
                F.sum(term_freq).alias("more_n_known"),
                F.sum(
                    term_freq * F.log10(training_count / _BASE_PSEUDO_COUNT + 1)
                ).alias("more_base_score"),
                F.sum(
                    term_freq * F.log10((training_count - _DISCOUNT) / _UNSEEN_COUNT)
                ).alias("more_score"),
            )
            corrected_cols = [
                (F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).alias(name)
                for name in ("n_known", "base_score", "score")
            ]
            scores = partial_scores.join(corrections, "row", "left").select(
                "doc_id", "n_tokens", *corrected_cols
            )
            return materialize(
                scores.withColumn(
                    "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
                )
            )


def train_language_model(
    docs: DataFrame,
    classes: int = 64,
    clustered_words: int = 8192,
    sweeps: int = 2,
    frequent_words: int = 1 << 18,
) -> LanguageModel:
    """Train a model on all of ``docs``. With empty input, the model treats every word as unseen.

    Up to ``frequent_words`` words of at most 64 bytes form the lexicon shipped to each task, and the top
    ``clustered_words`` of those are clustered individually. Counts outside the lexicon come from a join.
    """
    if classes < 2:
        raise ValueError(
            "the end token has a class to itself, so at least two are needed"
        )
    texts = docs.select(text_or_empty())
    partial_word_counts = map_chunks(texts, _count_words, "word string, count long")
    word_counts = materialize(
        partial_word_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    lexicon = _build_lexicon(word_counts, frequent_words, clustered_words)

    partial_bigram_counts = map_chunks(
        texts, partial(_count_bigrams, lexicon), "pair long, count long"
    )
    bigrams = partial_bigram_counts.groupBy("pair").agg(F.sum("count").alias("count"))
    left = F.expr(f"pair DIV {lexicon.units}")
    right = F.col("pair") % lexicon.units
    bigrams = bigrams.select(
        left.cast("int").alias("left"), right.cast("int").alias("right"), "count"
    )
    with ParquetCheckpointer(docs.sparkSession) as scratch:
        class_of, counts = exchange_classes(
            bigrams, lexicon.units, classes, sweeps, scratch
        )
    n_texts = int(counts[0].sum())
    vocab_size = word_counts.count() + (n_texts > 0)
    return LanguageModel(
        ClassBigrams(lexicon, class_of, counts, n_texts, int(counts.sum()), vocab_size),
        word_counts,
    )


def _count_words(docs: pa.RecordBatch) -> dict:
    words = TokenizedTexts.of(docs["text"])
    return {"word": words.distinct, "count": np.bincount(words.index)}


def _build_lexicon(
    word_counts: DataFrame, frequent_words: int, clustered_words: int
) -> Lexicon:
    """Collect the most frequent words, taking the cutoff from a count histogram to avoid a global sort."""
    short_words = word_counts.filter(F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES)
    count_bin = F.floor(4 * F.log2("count"))
    cutoff_bin, n_words = -1, 0
    for bin_id, count in sorted(
        short_words.groupBy(count_bin).count().collect(), reverse=True
    ):
        n_words += count
        if n_words > frequent_words:
            cutoff_bin = bin_id
            break
    frequent = (
        short_words.filter(count_bin > cutoff_bin)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    return Lexicon(
        frequent["word"].combine_chunks(),
        frequent["count"].to_numpy(),
        min(clustered_words, len(frequent)),
    )


def _unit_bigrams(
    words: TokenizedTexts, units: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and current unit ID per token. End-of-text doubles as the next text's start token."""
    current = np.insert(units[words.index], words.bounds[1:], 0)
    return np.roll(current, 1), current


def _count_bigrams(lexicon: Lexicon, docs: pa.RecordBatch) -> dict:
    words = TokenizedTexts.of(docs["text"])
    previous, current = _unit_bigrams(words, lexicon.look_up(words.distinct)[0])
    return dict(
        zip(("pair", "count"), unique_counts(previous * lexicon.units + current))
    )


def _score_documents(model: ClassBigrams, docs: pa.RecordBatch) -> dict:
    words = TokenizedTexts.of(docs["text"])
    units, counts = model.lexicon.look_up(words.distinct)
    previous, current = (
        model.class_of[unit_ids] for unit_ids in _unit_bigrams(words, units)
    )
    transition_log_probs = np.log10(
        np.maximum(model.transitions(), np.finfo(float).tiny)
    )[previous, current]
    doc_offsets = words.bounds[:-1] + np.arange(len(docs))

    def unigram_log_prob(count: np.ndarray | int) -> np.ndarray:
        return np.log10(
            (count + _BASE_PSEUDO_COUNT)
            / (model.tokens + _BASE_PSEUDO_COUNT * (model.types + 1))
        )

    is_rare = counts[words.index] == 0
    stride = len(words.distinct) + 1
    rare_keys, term_freqs = unique_counts(
        words.owner[is_rare] * stride + words.index[is_rare]
    )
    rare_offsets = lengths_to_offsets(
        np.bincount(rare_keys // stride, minlength=len(docs))
    )
    return {
        "doc_id": docs["doc_id"],
        "n_tokens": words.lengths + 1,
        "n_known": words.total(counts > 0).astype(np.int64) + (model.texts > 0),
        "base_score": words.total(unigram_log_prob(counts))
        + unigram_log_prob(model.texts),
        "score": np.add.reduceat(transition_log_probs, doc_offsets)
        + words.total(np.log10(model.emissions(units, counts))),
        "word": to_list_array(words.distinct.take(rare_keys % stride), rare_offsets),
        "times": to_list_array(term_freqs, rare_offsets),
    }
