"""Tables of hashed keys in a shared folder, which workers map into memory.

Each shard of a table is one raw file. Spark tasks write them, and other tasks look keys up without
reading a whole file. Keys are sorted and dealt to buckets of about eight by their leading bits; of each
key only the next 32 bits are stored, so one lookup in 500 million takes an unknown key for a known one.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow.fs as fs


@lru_cache
def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write one array under its final name only when complete, so a repeated task does no harm."""
    store, root = _open(folder)
    store.create_dir(root, recursive=True)
    part = f"{root}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values).data.cast("B") if len(values) else b"")
    store.move(part, f"{root}/{name}")


@lru_cache(maxsize=512)
def _fetch(folder: str, name: str) -> BinaryIO:
    """Copy an array from a remote store to an unnamed local file."""
    store, root = _open(folder)
    local = tempfile.TemporaryFile()
    with store.open_input_stream(f"{root}/{name}") as source:
        while block := source.read(1 << 24):
            local.write(block)
    local.flush()
    return local


def sort_order(keys: np.ndarray) -> np.ndarray:
    """``np.argsort`` of hashes in half the time: sorts their leading bits with the places behind them."""
    low = (np.uint64(1) << np.uint64(len(keys).bit_length())) - np.uint64(1)
    order = (np.sort(keys & ~low | np.arange(len(keys), dtype=np.uint64)) & low).view(np.int64)
    ordered = keys[order]
    return order if (ordered[1:] >= ordered[:-1]).all() else np.argsort(keys)


def write_table(folder: str, name: str, keys: np.ndarray, values: np.ndarray) -> None:
    """Write one shard: unsigned 64-bit ``keys`` in ascending order, and a row of ``values`` for each."""
    bits = max(len(keys) >> 3, 1).bit_length() - 1
    starts = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else [0]
    parts = [[len(keys), bits], [*starts, len(keys)], keys << np.uint64(bits) >> np.uint64(32)]
    raw = [np.asarray(part).astype(np.uint32).view(np.uint8) for part in parts]
    write_array(folder, name, np.concatenate([*raw, np.ascontiguousarray(values).view(np.uint8).ravel()]))


def map_array(folder: str, name: str) -> np.ndarray:
    """Map a file into memory. It leaves memory with the result, so a worker holds what it is reading only."""
    store, root = _open(folder)
    path = f"{root}/{name}"
    info = store.get_file_info(path)
    if info.type == fs.FileType.NotFound or not info.size:
        return np.empty(0, np.uint8)
    return np.asarray(np.memmap(path if isinstance(store, fs.LocalFileSystem) else _fetch(folder, name), np.uint8, "r"))


def _find(raw: np.ndarray, keys: np.ndarray, row: np.dtype) -> np.ndarray:
    """Values of sorted ``keys`` in one shard."""
    size, bits = raw[:8].view(np.uint32).tolist()
    keys_at = 8 + 4 * ((1 << bits) + 1)
    starts, stored = raw[8:keys_at].view(np.uint32), raw[keys_at : keys_at + 4 * size].view(np.uint32)
    bucket = (keys >> np.uint64(32 - bits) >> np.uint64(32)).astype(np.int64)
    wanted = (keys << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
    at, end = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
    left = end - at
    for _ in range(int(left.max()).bit_length()):  # a binary search in all buckets at once
        half = left >> 1
        less = (stored[np.minimum(at + half, size - 1)] < wanted) & (left > 0)
        at += less * (half + 1)
        left = np.where(less, left - half - 1, half)
    place = np.minimum(at, size - 1)
    out = raw[keys_at + 4 * size :].view(row)[place]
    out[(at >= end) | (stored[place] != wanted)] = np.zeros(1, row)
    return out


def look_up(folder: str, table: str, shards: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``width`` bytes for ``keys``, each in its shard; keys that are not there get zeros."""
    row = np.dtype(("V", width))  # numpy moves whole rows faster than single bytes
    out = np.zeros(len(keys), row)
    order = np.argsort(shards, kind="stable")
    edges = np.concatenate([[0], np.cumsum(np.bincount(shards))])
    for shard in np.flatnonzero(np.diff(edges)):
        raw = map_array(folder, f"{table}-{shard}")
        if len(raw):
            own = order[edges[shard] : edges[shard + 1]]
            own = own[sort_order(keys[own])]
            out[own] = _find(raw, keys[own], row)
    return out.view(np.uint8).reshape(-1, width)
