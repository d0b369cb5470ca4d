"""Token store file I/O, used by Spark tasks and usable from training code without Spark.

All numbers are little-endian.

- `tokens/<shard>.ids`: raw 16- or 32-bit token ids, with documents in ascending key order.
- `index/<part>.mph`: the number of keys (64 bits), the pilots of a minimal perfect hash (32 bits
  each), and one `ENTRY` per slot. A key's fingerprint is its XXH64 hash, which also determines its
  index partition.
- `manifest.json`: the fields of `TokenFiles`. It is written last and marks the store as complete.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem

from feverline.llm import perfect_hash
from feverline.llm.arrays import find_runs

ENTRY = np.dtype(
    [("fingerprint", "<i8"), ("offset", "<i8"), ("shard", "<i4"), ("length", "<i4")]
)
FINGERPRINT_SEED = 42
_MANIFEST = "manifest.json"
_HEADER_BYTES = 8
_PILOT = np.dtype("<i4")
_PAGE_RECORDS = 1024


@dataclass(frozen=True)
class TokenFiles:
    """A token store located at `folder`. `shard_starts` holds each shard's global token offset."""

    folder: str
    id_type: str
    index_parts: int = 1
    shard_starts: tuple[int, ...] = ()

    @classmethod
    def open(cls, folder: str) -> TokenFiles:
        """Open a completed store by URI or absolute path."""
        with _open_for_read(folder, _MANIFEST) as file:
            manifest = json.loads(file.read())
        return cls(
            folder,
            manifest["id_type"],
            manifest["index_parts"],
            tuple(manifest["shard_starts"]),
        )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if absent. Four small reads at any store size."""
        key = doc_id.to_bytes(8, "little", signed=True)
        fingerprint = int.from_bytes(
            xxhash.xxh64_digest(key, FINGERPRINT_SEED), signed=True
        )
        [found], [entry] = self.look_up(
            fingerprint % self.index_parts, np.array([fingerprint])
        )
        return (
            self.read_ids(entry["shard"], entry["offset"], entry["length"])
            if found
            else None
        )

    def look_up(
        self, partition_id: int, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys in an index partition, returning a match mask and each key's slot entry."""
        with _open_for_read(self.folder, _index_name(partition_id)) as file:
            num_keys = int.from_bytes(file.read(_HEADER_BYTES), "little")
            if not num_keys:
                return np.zeros(len(fingerprints), bool), np.zeros(
                    len(fingerprints), ENTRY
                )
            buckets = perfect_hash.compute_buckets(fingerprints, num_keys)
            pilots = _read_records(file, _HEADER_BYTES, _PILOT, buckets)
            entries_offset = (
                _HEADER_BYTES + _PILOT.itemsize * perfect_hash.bucket_count(num_keys)
            )
            slots = perfect_hash.compute_slots(fingerprints, pilots, num_keys)
            entries = _read_records(file, entries_offset, ENTRY, slots)
        return entries["fingerprint"] == fingerprints, entries

    def read_ids(self, shard: int, offset: int, length: int) -> np.ndarray:
        """Read a contiguous range of token ids from a shard."""
        bytes_per_id = np.dtype(self.id_type).itemsize
        with _open_for_read(self.folder, _shard_name(shard)) as file:
            content = file.read_at(
                int(length) * bytes_per_id, int(offset) * bytes_per_id
            )
        return np.frombuffer(content, self.id_type, length)

    def writing_shard(self, shard: int):
        """Return a context manager that opens a shard file for an atomic write."""
        return _open_for_atomic_write(self.folder, _shard_name(shard))

    def write_index(self, partition_id: int, entries: np.ndarray) -> None:
        """Write one index partition. The output is byte-identical regardless of entry order."""
        entries = entries[np.argsort(entries["fingerprint"])]
        keys = entries["fingerprint"]
        num_keys = len(entries)
        pilots = perfect_hash.find_pilots(keys)
        slots = perfect_hash.compute_slots(
            keys, pilots[perfect_hash.compute_buckets(keys, num_keys)], num_keys
        )
        with _open_for_atomic_write(self.folder, _index_name(partition_id)) as file:
            file.write(num_keys.to_bytes(_HEADER_BYTES, "little"))
            file.write(pilots.astype(_PILOT).tobytes())
            file.write(entries[np.argsort(slots)].tobytes())

    def write_manifest(self) -> None:
        """Write the manifest, marking the store as complete."""
        manifest = {
            name: value for name, value in vars(self).items() if name != "folder"
        }
        with _open_for_atomic_write(self.folder, _MANIFEST) as file:
            file.write(json.dumps(manifest).encode())


def _shard_name(shard: int) -> str:
    return f"tokens/{shard:06d}.ids"


def _index_name(partition_id: int) -> str:
    return f"index/{partition_id:06d}.mph"


def _resolve_path(folder: str, name: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{folder.rstrip('/')}/{name}")


def _open_for_read(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_path(folder, name)
    return file_system.open_input_file(path)


@contextmanager
def _open_for_atomic_write(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename on success, so failed or duplicate task attempts are safe."""
    file_system, path = _resolve_path(folder, name)
    parent = path.rpartition("/")[0]
    temp_path = f"{parent}/.attempt-{uuid.uuid4().hex}"
    file_system.create_dir(parent)
    with file_system.open_output_stream(temp_path) as file:
        yield file
    file_system.move(temp_path, path)


def _read_records(
    file: pa.NativeFile, base_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Read records by index from the array at byte `base_offset`, one read per page accessed."""
    order = np.argsort(indices)
    records = np.empty(len(indices), dtype)
    for start, count in zip(*find_runs(indices[order] // _PAGE_RECORDS)):
        positions = order[start : start + count]
        first = int(indices[positions[0]])
        last = int(indices[positions[-1]])
        page = file.read_at(
            (last - first + 1) * dtype.itemsize, base_offset + first * dtype.itemsize
        )
        records[positions] = np.frombuffer(page, dtype)[indices[positions] - first]
    return records
