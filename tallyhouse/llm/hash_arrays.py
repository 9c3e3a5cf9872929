"""Lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays that workers can memory-map.

There are few distinct count rows, so they are dictionary-encoded. Each entry is one 64-bit integer, with the hash in
the high bits and the row ID in the low bits. A bucket index on the leading bits narrows a search to a few entries.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tallyhouse.llm.arrays import chain

_ENTRIES_PER_SLOT = 16
_HEADER_DTYPE = np.dtype(
    [
        (name, "<i8")
        for name in ("entries", "rows", "width", "directory_bits", "widest_slot")
    ]
)


def pack_table(hashes: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize a table that maps `hashes[i]` to `counts[i]`. The hashes must be unique."""
    row_hashes = counts[:, 0].astype(np.uint64)
    for column in counts.T[1:]:
        row_hashes = chain(row_hashes, column.astype(np.uint64))
    encoded = pa.array(row_hashes).dictionary_encode()
    row_ids = encoded.indices.to_numpy()
    unique_rows = np.empty((len(encoded.dictionary), counts.shape[1]), "<i8")
    unique_rows[row_ids] = counts

    entries = np.sort(
        hashes & ~_row_mask(len(unique_rows)) | row_ids.astype(np.uint64)
    ).astype("<u8", copy=False)
    bits = max((len(entries) // _ENTRIES_PER_SLOT).bit_length() - 1, 1)
    directory = np.searchsorted(
        entries, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    )
    header = np.array(
        (
            len(entries),
            *unique_rows.shape,
            bits,
            np.diff(directory, append=len(entries)).max(),
        ),
        _HEADER_DTYPE,
    )
    return b"".join(
        section.tobytes()
        for section in (header, unique_rows, entries, directory.astype("<u4"))
    )


def _row_mask(num_rows: int) -> np.uint64:
    return np.uint64((1 << num_rows.bit_length()) - 1)


class PackedHashTable:
    """A zero-copy view of a packed table that needs no deserialization."""

    def __init__(self, packed: bytes | pa.Buffer) -> None:
        num_entries, num_rows, width, self._bits, self._widest_slot = np.frombuffer(
            packed, _HEADER_DTYPE, 1
        )[0].tolist()
        self._rows = np.frombuffer(
            packed, "<i8", num_rows * width, _HEADER_DTYPE.itemsize
        ).reshape(num_rows, width)
        self._entries = np.frombuffer(
            packed, "<u8", num_entries, _HEADER_DTYPE.itemsize + self._rows.nbytes
        )
        self._directory = np.frombuffer(
            packed,
            "<u4",
            -1,
            _HEADER_DTYPE.itemsize + self._rows.nbytes + self._entries.nbytes,
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `hashes` found in the table, along with their counts."""
        if not len(self._entries):
            return np.zeros(0, np.int64), self._rows
        mask = _row_mask(len(self._rows))
        upper_bounds = hashes | mask
        positions = self._directory.take(
            (hashes >> np.uint64(64 - self._bits)).view(np.int64)
        ).astype(np.int64)
        for power in reversed(range((self._widest_slot - 1).bit_length())):
            can_advance = (
                self._entries[1 << power :].take(positions, mode="clip") <= upper_bounds
            )
            positions += can_advance.astype(np.int64) << power
        candidates = self._entries.take(positions, mode="clip")
        (match_indices,) = (candidates | mask == upper_bounds).nonzero()
        return match_indices, self._rows.take(
            (candidates.take(match_indices) & mask).view(np.int64), axis=0
        )


@dataclass(frozen=True)
class HashTableStore:
    """Stores numbered tables in a directory shared by all executors. `path` is a Hadoop path including its scheme."""

    path: str

    @property
    def is_mounted(self) -> bool:
        return self.path.startswith("file:")

    def write(self, number: int, hashes: np.ndarray, counts: np.ndarray) -> int:
        """Write a table atomically, even with concurrent task attempts, and return its size in bytes."""
        filesystem, base_dir = self._resolve()
        packed = pack_table(hashes, counts)
        temp_path = f"{base_dir}/{uuid.uuid4().hex}.partial"
        filesystem.create_dir(base_dir)
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(packed)
        filesystem.move(temp_path, f"{base_dir}/{number}.table")
        return len(packed)

    def open(self, number: int) -> PackedHashTable | None:
        """Memory-map a table on a mounted filesystem, or read it in full elsewhere. Return None if never written."""
        filesystem, base_dir = self._resolve()
        try:
            with filesystem.open_input_file(f"{base_dir}/{number}.table") as file:
                return PackedHashTable(file.read_buffer())
        except FileNotFoundError:
            if filesystem.get_file_info(base_dir).type != fs.FileType.Directory:
                raise
            return None

    def _resolve(self) -> tuple[fs.FileSystem, str]:
        if self.is_mounted:
            return fs.LocalFileSystem(use_mmap=True), self.path.removeprefix("file:")
        return fs.FileSystem.from_uri(self.path)
