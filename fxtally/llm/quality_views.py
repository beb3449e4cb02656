"""Two disjoint feature views of a document for co-training: text content and crawl metadata."""

from itertools import pairwise
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from fxtally.llm.batches import (
    TokenizedTexts,
    raw_bytes,
    string_hashes,
    sum_by,
    unique_counts,
)

# Each character class yields one feature: its relative frequency in the text.
_CHARACTER_CLASSES = (
    ascii_uppercase,
    digits,
    ".,",
    "!?",
    ":;'\"-",
    "()[]{}<>",
    "|/\\_=+~^`@",
    "#$%&*",
)
_WORD_BUCKETS = 32
_SOURCE_BUCKETS = 32
_LANGUAGE_BUCKETS = 8
# Smoothing terms added to the denominators, so one unusual word or character does not dominate a very short text.
_SPARE_WORDS, _SPARE_BYTES = 10, 60


def text_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's features (character classes, word shapes, repetition, hashed words) and word count."""
    data, offsets = raw_bytes(texts)
    histograms = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ]
    )
    class_counts = np.column_stack(
        [
            histograms[:, list(chars.encode())].sum(axis=1)
            for chars in _CHARACTER_CLASSES
        ]
    )

    words = TokenizedTexts.of(texts)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )
    shape_counts = [
        words.total(mask)
        for mask in (
            word_lengths <= 3,
            word_lengths >= 6,
            word_lengths >= 20,
            ~has_letter,
        )
    ]
    bucket = (string_hashes(words.distinct) % _WORD_BUCKETS).astype(np.int64)
    flat_idx = words.owner * _WORD_BUCKETS + bucket[words.index]
    bucket_counts = np.bincount(flat_idx, minlength=len(texts) * _WORD_BUCKETS).reshape(
        len(texts), -1
    )

    per_byte = class_counts / (np.diff(offsets) + _SPARE_BYTES)[:, None]
    smoothed_lengths = (words.lengths + _SPARE_WORDS)[:, None]
    per_word = (
        np.column_stack([*shape_counts, *_repetition_features(words)])
        / smoothed_lengths
    )
    # Scale the features to comparable ranges, since regularisation penalises all weights equally.
    return (
        np.hstack([30 * per_byte, 10 * per_word, bucket_counts / smoothed_lengths]),
        words.lengths,
    )


def metadata_view(docs: pa.RecordBatch) -> np.ndarray:
    """Return features for each document's declared length, byte size, line length, compression, source and language."""
    data, offsets = raw_bytes(docs["text"])
    compressor = zstandard.ZstdCompressor(level=1)
    compressed_size = np.array(
        [len(compressor.compress(data[start:end])) for start, end in pairwise(offsets)]
    )
    n_bytes = np.diff(offsets)
    n_lines = pc.count_substring(docs["text"], "\n").to_numpy() + 1
    log_n_chars = np.log1p(np.maximum(docs["n_chars"].fill_null(0).to_numpy(), 0))
    ratio = (compressed_size + _SPARE_BYTES) / (n_bytes + _SPARE_BYTES)
    numeric = [
        log_n_chars,
        np.log1p(n_bytes),
        np.log1p(n_bytes / n_lines),
        10 * ratio,
        100 / np.sqrt(n_bytes + _SPARE_BYTES),
    ]
    categorical = _one_hot(docs["source"], _SOURCE_BUCKETS), _one_hot(
        docs["lang"], _LANGUAGE_BUCKETS
    )
    return np.column_stack([*numeric, *categorical])


def _repetition_features(words: TokenizedTexts) -> list[np.ndarray]:
    """Count each text's consecutive word repeats, repeats of its most frequent word, and bigram repeats."""
    n_texts = len(words.lengths)
    stride = len(words.distinct) + 1
    word_keys = words.owner * stride + words.index
    is_same_text = words.owner[1:] == words.owner[:-1]
    consecutive_repeats = sum_by(
        words.owner[1:], word_keys[1:] == word_keys[:-1], n_texts
    )
    unique_keys, counts = unique_counts(word_keys)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, unique_keys // stride, counts - 1)
    bigrams, counts = unique_counts(
        (word_keys[:-1] * stride + words.index[1:])[is_same_text]
    )
    return [
        consecutive_repeats,
        max_repeats,
        sum_by(bigrams // stride**2, counts - 1, n_texts),
    ]


def _one_hot(values: pa.Array, n_buckets: int) -> np.ndarray:
    return np.eye(n_buckets)[string_hashes(values.fill_null("")) % n_buckets]
