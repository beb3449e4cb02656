"""Tokenize text with a ``tokenizers`` vocabulary, caching the token ids of each distinct word.

Common tokenizers never merge tokens across the start of a word. Texts are therefore split at those
boundaries, only pieces missing from the worker's cache are encoded, and the results are concatenated.
If splitting changes the token ids of a probe string, the encoder falls back to encoding whole texts.
"""

import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fxtally.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    raw_bytes,
)

_CACHE_BYTES = 32 << 20
_PIECES_PER_CALL = 4096
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_BLANK_STARTS = b"\xc2\xe1\xe2\xe3"
_PROBE = "It's one of the  12,345 tests.\nNext\n\nline \n of 'text'; é\u00a0 ß\t x !\n? e \u0301 end \n"


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer, shipped to executors with each task, and the end-of-document token id."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def from_file(cls, name: str, end_id: int, folder: str | None = None) -> Self:
        """Load a ``tokenizers`` file from ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"), end_id
        )

    def id_type(self) -> str:
        """Return the narrowest little-endian dtype (uint16 or uint32) that fits every token id."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        return "<u2" if max_id < 1 << 16 else "<u4"

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        ids, offsets = _get_cached_encoder(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _Encoder:
    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        empty = pa.array([], pa.binary())
        self._known = pa.record_batch({"piece": empty, "ids": self._ask_library(empty)})

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[
            [
                *_WIDE_BLANK_STARTS,
                *(token.content.encode()[0] for token in added_tokens),
            ]
        ] = False
        spans_whitespace = any(
            token.rstrip or len(token.content.split()) != 1 for token in added_tokens
        )
        expected_ids = self._tokenizer.encode(_PROBE, add_special_tokens=False).ids
        if (
            spans_whitespace
            or self.encode(pa.array([_PROBE]))[0].tolist() != expected_ids
        ):
            self._starts_word[:] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = raw_bytes(texts)
        whitespace_indices = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[whitespace_indices] = self._starts_word[
            data[whitespace_indices + 1]
        ]
        # Ignore the lookahead at a text's last byte, since the following byte belongs to the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = pc.dictionary_encode(to_binary_array(data, piece_offsets))
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        cache = self._known
        # Build the hash table on the smaller side (the requested pieces) and probe it with the cache.
        matches = pc.index_in(cache["piece"], pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = np.arange(
            len(cache), len(cache) + len(misses)
        )
        cache = pa.concat_batches(
            [
                cache,
                pa.record_batch({"piece": misses, "ids": self._ask_library(misses)}),
            ]
        )
        # Frequent words tend to be cached early, so evict the newer half when the cache is full.
        self._known = cache
        while self._known.nbytes > _CACHE_BYTES:
            self._known = self._known.slice(0, len(self._known) // 2)
        return cache["ids"].take(cache_indices)

    def _ask_library(self, pieces: pa.Array) -> pa.Array:
        ids, lengths = [np.empty(0, np.uint32)], []
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            strings = (
                pieces.slice(start, _PIECES_PER_CALL)
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
            )
            encodings = self._tokenizer.encode_batch_fast(
                strings.tolist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            lengths += map(len, id_lists)
        return to_list_array(
            np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))
        )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> _Encoder:
    """Return an encoder cached per Python worker, so that its word cache is reused across tasks."""
    return _Encoder(definition)
