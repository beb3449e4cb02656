"""Utilities for processing Arrow batches in bounded-size chunks inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from importlib.resources import files
from itertools import pairwise
from typing import Self
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from fxtally.files import UniqueFolder
from fxtally.workspace import get_checkpoint_dir

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 4 << 20
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 256
_CONTEXTS_WITH_LIBRARY = WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors' Python workers, once per application."""
    sc = spark.sparkContext
    if sc in _CONTEXTS_WITH_LIBRARY:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        stack = [("fxtally", files("fxtally"))]
        while stack:
            name, entry = stack.pop()
            if entry.is_dir():
                stack += [(f"{name}/{child.name}", child) for child in entry.iterdir()]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    folder = UniqueFolder(spark, get_checkpoint_dir(spark), "fxtally")
    name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.add_bytes(name, zip_buffer.getvalue())
    sc.addPyFile(f"{folder.uri()}/{name}")
    _CONTEXTS_WITH_LIBRARY.add(sc)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    distribute_library(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to chunks of a few megabytes each. ``func`` must return the columns in ``schema``."""

    def process_chunks(batches: Batches) -> Batches:
        return (
            pa.record_batch(func(chunk)) for chunk in iter_chunks(batches, sized_by)
        )

    return map_batches(df, process_chunks, schema)


def iter_chunks(batches: Batches, sized_by: str = "text") -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``CHUNK_BYTES``. Oversized rows are never split."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[sized_by]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        for start, end in pairwise(run_offsets(np.cumsum(row_sizes) // CHUNK_BYTES)):
            yield batch.slice(start, end - start)


def iter_sorted_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from a partition sorted by integer ``keys``. Each group must fit in memory.

    This is much cheaper than ``applyInArrow`` for a very large number of small groups.
    """
    slices, current_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(run_offsets(*key_columns)):
            group_key = [column[start] for column in key_columns]
            if slices and group_key != current_key:
                yield slices[0] if len(slices) == 1 else pa.concat_batches(slices)
                slices = []
            current_key = group_key
            slices.append(batch.slice(start, end - start))
    if slices:
        yield pa.concat_batches(slices)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the total row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each flattened element's parent list index and position in that list."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``values`` between consecutive ``offsets``."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize).cast(
        pa.int32()
    )
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list. Empty input requires ``width``."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def string_hashes(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens. The tokens of text ``i`` are ``distinct[index[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize ``texts`` by lowercasing A-Z and splitting on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        tokens = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = pc.dictionary_encode(tokens.flatten())
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            tokens.offsets.to_numpy().astype(np.int64),
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum token values for each text, given one value per distinct token."""
        return sum_by(self.owner, vocab_values[self.index], len(self.lengths))


def sum_by(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    """Sum ``values`` for each group id in ``range(num_groups)``. Returns floats even for empty input."""
    return np.bincount(group_ids, values, num_groups).astype(np.float64, copy=False)
