"""File format and I/O for a token store. All binary numbers are little-endian.

``store.json``        token id dtype and number of index files; written last
``shards/N.ids``      raw token ids, with documents concatenated in ascending key order
``shards/N.keys``     the keys of those documents, as signed 64-bit integers
``index/N.mph``       for the keys that hash to ``N``: the byte length of a minimal perfect hash function,
                      the serialized function, and one ``INDEX_ENTRY_DTYPE`` record per slot
``shards.parquet``    per shard, the total token count of all preceding shards
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import Column
from pyspark.sql import functions as F

from fxtally.llm.batches import splitmix64
from fxtally.llm.perfect_hash import PerfectHash

# The fingerprint is a bijection on 64-bit keys, so lookups never return false positives.
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<u4")]
)
_SPARK_HASH_SEED = 42


def index_file_number(key_col: str, num_index_files: int) -> Column:
    return F.pmod(F.xxhash64(key_col), F.lit(num_index_files))


@dataclass(frozen=True)
class TokenFiles:
    """Reads and writes individual token store files from any machine, without Spark."""

    uri: str
    id_type: str

    @contextmanager
    def creating(self, relative_path: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically. Task retries are idempotent because they write the same bytes."""
        fs, root = self._location
        parent_dir = f"{root}/{relative_path}".rpartition("/")[0]
        temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
        fs.create_dir(parent_dir)
        with fs.open_output_stream(temp_path) as stream:
            yield stream
        fs.move(temp_path, f"{root}/{relative_path}")

    def write_index(self, file_number: int, entries: pa.RecordBatch) -> None:
        keys = entries["doc_id"].to_numpy()
        perfect_hash = PerfectHash.of(keys)
        slots = perfect_hash.slots(keys)
        table = np.empty(len(keys), INDEX_ENTRY_DTYPE)
        table["fingerprint"][slots] = splitmix64(keys)
        for name in ("offset", "shard", "n_tokens"):
            table[name][slots] = entries[name].to_numpy()
        hash_bytes = perfect_hash.to_bytes()
        with self.creating(f"index/{file_number:06d}.mph") as stream:
            stream.write(
                len(hash_bytes).to_bytes(8, "little") + hash_bytes + table.tobytes()
            )

    def locate(
        self, file_number: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` in an index file and return the matching keys and their entries."""
        with self._open(f"index/{file_number:06d}.mph") as stream:
            hash_size = int.from_bytes(stream.read(8), "little")
            slots = PerfectHash.from_bytes(stream.read(hash_size)).slots(keys)
            keys, slots = keys[slots >= 0], slots[slots >= 0]
            if not len(keys):
                return keys, np.empty(0, INDEX_ENTRY_DTYPE)
            min_slot = int(slots.min())
            num_slots = int(np.ptp(slots)) + 1
            data = stream.read_at(
                num_slots * INDEX_ENTRY_DTYPE.itemsize,
                8 + hash_size + min_slot * INDEX_ENTRY_DTYPE.itemsize,
            )
        entries = np.frombuffer(data, INDEX_ENTRY_DTYPE)[slots - min_slot]
        is_match = entries["fingerprint"] == splitmix64(keys)
        return keys[is_match], entries[is_match]

    def read_keys(self, shard: int) -> np.ndarray:
        with self._open(f"shards/{shard:06d}.keys") as stream:
            return np.frombuffer(stream.read(), "<i8")

    def read_ids(
        self, shard: int, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Read and concatenate ranges of token ids from a shard, coalescing adjacent ranges into one read."""
        itemsize = np.dtype(self.id_type).itemsize
        ends = offsets + lengths
        is_gap = offsets[1:] != ends[:-1]
        read_ranges = zip(
            offsets[np.r_[True, is_gap]].tolist(), ends[np.r_[is_gap, True]].tolist()
        )
        with self._open(f"shards/{shard:06d}.ids") as stream:
            data = b"".join(
                stream.read_at((end - start) * itemsize, start * itemsize)
                for start, end in read_ranges
            )
        if len(data) != lengths.sum() * itemsize:
            raise OSError(
                f"shard {shard} of the token store at {self.uri} is cut short"
            )
        return np.frombuffer(data, self.id_type)

    def get(self, key: int, num_index_files: int) -> np.ndarray | None:
        digest = xxhash.xxh64_digest(
            key.to_bytes(8, "little", signed=True), _SPARK_HASH_SEED
        )
        _, entries = self.locate(
            int.from_bytes(digest, signed=True) % num_index_files,
            np.array([key], np.int64),
        )
        if not len(entries):
            return None
        return self.read_ids(
            entries["shard"][0], entries["offset"], entries["n_tokens"]
        )

    def _open(self, relative_path: str) -> pa.NativeFile:
        fs, root = self._location
        return fs.open_input_file(f"{root}/{relative_path}")

    @cached_property
    def _location(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", self.uri), safe=":/@")
        )
