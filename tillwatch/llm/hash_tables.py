"""Lookup tables from 64-bit hashes to counts, sharded into sorted arrays that workers memory-map from shared storage.

Each shard is one file with four arrays. ``directory`` holds the start offset for each key prefix, so ``tails`` only
stores the next 32 bits of each key. Most count vectors repeat, so they are dictionary-encoded: ``codes`` index into
the distinct vectors in ``palette``. An entry takes about six bytes, and a lookup touches three pages. The
false-positive rate for missing keys is about one in a billion lookups.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tillwatch.llm.kernels.hashing import hash_fields
from tillwatch.llm.kernels.ragged import lengths_to_offsets

ENTRY_BYTES = 6

_KEYS_PER_BUCKET = 8


def can_memory_map(folder: str) -> bool:
    """Return whether the Spark path ``folder`` is on a mounted file system."""
    return urlsplit(folder).scheme in ("", "file")


def _locate_shard(folder: str, shard_id: int) -> tuple[fs.FileSystem, str]:
    """Resolve the file system and path of a shard under the Spark path ``folder``."""
    if can_memory_map(folder):
        return fs.LocalFileSystem(), os.path.abspath(
            f"{folder.removeprefix('file:')}/{shard_id}.arrow"
        )
    return fs.FileSystem.from_uri(
        f"{folder}/{shard_id}.arrow".replace("s3a://", "s3://")
    )


def _split_keys(keys: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each key into its bucket index (the leading bits) and the next 32 bits."""
    high_bits = keys >> 33 - n_buckets.bit_length()
    return (high_bits >> 32).view(np.int64), high_bits.astype(np.uint32)


def write_shard(
    folder: str, shard_id: int, keys: np.ndarray, counts: np.ndarray
) -> None:
    """Atomically write a shard of sorted, distinct keys, with one column of ``counts`` per key."""
    n_buckets = 1 << (len(keys) // _KEYS_PER_BUCKET).bit_length()
    buckets, tails = _split_keys(keys, n_buckets)
    encoded = pa.array(hash_fields(counts)).dictionary_encode()
    codes = (encoded.indices.to_numpy() + 1).astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    dictionary = np.zeros((len(counts), len(encoded.dictionary) + 1), np.uint64)
    dictionary[:, codes] = counts
    offsets = lengths_to_offsets(np.bincount(buckets, minlength=n_buckets)).astype(
        np.int32
    )
    batch = pa.record_batch(
        {
            "directory": [offsets],
            "tails": [tails],
            "codes": [codes],
            "palette": [list(dictionary)],
        }
    )

    filesystem, path = _locate_shard(folder, shard_id)
    filesystem.create_dir(os.path.dirname(path))
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write(batch)
    filesystem.move(temp_path, path)


class Shard:
    """A zero-copy reader for the arrays in one shard file."""

    def __init__(self, buffer: pa.Buffer, derive: Callable[[np.ndarray], np.ndarray]):
        *arrays, dictionary = (
            column.values for column in pa.ipc.open_file(buffer).get_batch(0).columns
        )
        self.directory, self.tails, self.codes = (array.to_numpy() for array in arrays)
        self.values = derive(
            dictionary.values.to_numpy().reshape(len(dictionary), -1).astype(float)
        )

    def codes_of(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's dictionary code by binary search within its bucket. Missing keys get code 0."""
        if not len(self.tails):
            return np.zeros(len(keys), np.uint8)
        buckets, tails = _split_keys(keys, len(self.directory) - 1)
        low = self.directory.take(buckets)
        high = self.directory.take(buckets + 1) - 1
        non_empty = low <= high
        for power in reversed(range(int((high - low).max(initial=0)).bit_length())):
            probes = np.minimum(low + (1 << power), high)
            low += (probes - low) * (self.tails.take(probes) <= tails)
        return self.codes.take(low, mode="clip") * (
            non_empty & (self.tails.take(low, mode="clip") == tails)
        )


class MemoryMappedTable:
    """A sharded lookup table that returns the values ``derive`` computes from each key's counts.

    Missing keys have counts of 0. Shards on a mounted file system are memory-mapped lazily, so workers on the same
    machine share their pages. Other storage cannot be memory-mapped; use ``open`` to read one shard at a time.
    """

    def __init__(self, folder: str, derive: Callable[[np.ndarray], np.ndarray]):
        self.folder, self.derive = folder, derive
        self._mapped: dict[int, Shard] = {}

    def open(self, shard_id: int) -> Shard:
        """Open a shard without caching it."""
        filesystem, path = _locate_shard(self.folder, shard_id)
        with (
            pa.memory_map(path)
            if can_memory_map(self.folder)
            else filesystem.open_input_file(path)
        ) as file:
            return Shard(file.read_buffer(), self.derive)

    def look_up(
        self, keys: np.ndarray, shard_positions: list[tuple[int, np.ndarray]]
    ) -> np.ndarray:
        """Return one column of values per key. ``shard_positions`` lists the (shard id, key positions) to query."""
        codes = np.zeros(len(keys), np.int64)
        dictionaries = []
        n_codes = 0
        for shard_id, positions in shard_positions:
            shard = self._mapped[shard_id] = self._mapped.get(shard_id) or self.open(
                shard_id
            )
            codes[positions] = shard.codes_of(keys[positions]) + np.int64(n_codes)
            dictionaries.append(shard.values)
            n_codes += shard.values.shape[1]
        return np.hstack(dictionaries).take(codes, axis=1)
