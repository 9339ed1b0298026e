"""Words of many texts at once: positions, 64-bit hashes and n-gram hashes as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Nothing here makes a Python string per word, so a pass costs a few nanoseconds
per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)
_IS_WORD = np.ones(256, bool)
_IS_WORD[_SPACES] = False
_IS_MARK = np.zeros(256, bool)
_IS_MARK[np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~\\", np.uint8)] = True
# One random odd 64-bit value per byte; in the folding table A-Z share those of a-z.
_EXACT = np.random.default_rng(20240229).integers(0, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 .. n-1, modulo 2**64; kept for the next call."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over 64 bits (a bijection)."""
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return (h ^ (h >> _U(29))) * _U(0xBF58476D1CE4E5B9) ^ (h >> _U(31))


@dataclass
class Words:
    """Words of a slice of texts: byte ranges, hashes, and each text's range of words."""

    data: np.ndarray  # UTF-8 bytes of all texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    hashes: np.ndarray  # uint64 per word
    offsets: np.ndarray  # text i has the words offsets[i] .. offsets[i + 1]
    bounds: np.ndarray  # text i has the bytes bounds[i] .. bounds[i + 1]
    sums: np.ndarray  # running sums behind the hashes

    def prefixes(self, n: int) -> np.ndarray:
        """Hashes of the first ``n`` bytes of every word, or of all of a shorter one."""
        return self.between(self.starts, np.minimum(self.starts + n, self.ends))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the given byte ranges; equal bytes have equal hashes, as words do."""
        return _hash(self.sums, starts, ends)

    def bare(self) -> Words:
        """The same words, hashed without up to three ASCII punctuation marks at their end."""
        ends = self.ends.copy()
        for _ in range(3):
            ends -= (ends - 1 > self.starts) & _IS_MARK[self.data[ends - 1]]
        return replace(self, hashes=self.between(self.starts, ends))

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words inside one text, and the word each starts at."""
        total = len(self.hashes) - n + 1
        if total <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        h = self.hashes[:total].copy()
        for k in range(1, n):
            h = mix(h + _U(k)) + self.hashes[k : total + k]
        text = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        at = np.flatnonzero(text[:total] == text[n - 1 :])
        return mix(h[at]), at


def split_words(texts: pa.Array, fold_case: bool = True) -> Words:
    """Words of every text; NULL counts as empty. ``fold_case`` treats A-Z as a-z."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    first, last = int(bounds[0]), int(bounds[-1])
    data = np.frombuffer(data, np.uint8)[first:last] if last > first else np.empty(0, np.uint8)
    bounds = bounds - first
    word = _IS_WORD[data]
    begins, stops = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    stops[:-1] &= ~word[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]  # a text's end also ends its last word
    begins[inner] = word[inner]
    stops[inner - 1] = word[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * _power_table(_BASE, len(data))[: len(data)], out=total[1:])
    return Words(data, starts, ends, _hash(total, starts, ends), np.searchsorted(starts, bounds), bounds, total)


def _hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(sums))[starts])


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Cut a batch by rows so that ``column`` holds about ``max_bytes`` in each part.

    Bounds the memory of the arrays above; one row always stays whole, however long its text.
    """
    import pyarrow.compute as pc

    if batch.num_rows == 0:
        return
    sizes = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + max_bytes, "right")))
        yield batch.slice(at, end - at)
        at = end


def per_text(values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc, empty) -> np.ndarray:
    """``ufunc.reduce`` of each text's range of ``values``; ``empty`` for texts without any."""
    out = np.full(len(offsets) - 1, empty, values.dtype)
    full = np.flatnonzero(np.diff(offsets) > 0)
    if len(full):
        out[full] = ufunc.reduceat(values, offsets[:-1][full])
    return out
