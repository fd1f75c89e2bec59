"""Word boundaries and 64-bit hashes for whole Arrow batches of texts, computed with numpy.

A batch is cut into slices of half a megabyte, so memory depends on the slice
(or on one text longer than it), not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_U = np.uint64
_MULTIPLIER = 0x9E3779B97F4A7C15
_TABLE = np.random.RandomState(20).randint(0, 2**63, 256, dtype=np.int64).astype(_U) * _U(2) + _U(1)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_SECOND_TABLE = np.random.RandomState(21).randint(0, 2**63, 256, dtype=np.int64).astype(_U) * _U(2) + _U(1)
_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_powers = [np.ones(1, _U), np.ones(1, _U)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64))):
            steps = np.full(n, base, _U)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=_U)
    return _powers[0], _powers[1]


class Texts:
    """The texts of one slice as bytes, with ``offsets`` marking where each text begins and ends."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "").cast(pa.large_string())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        if len(column) == 0:
            bounds = np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = raw[bounds[0]:bounds[-1]]
        self.offsets = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def runs(self, outside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of every maximal run of bytes not in the class ``outside`` (a 256-entry mask)."""
        inside = ~outside[self.data]
        heads = self.offsets[:-1][np.diff(self.offsets) > 0]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[heads] = inside[heads]
        ends[:-1] &= ~inside[1:]
        tails = heads[1:] - 1
        ends[tails] = inside[tails]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        return starts, stops, np.searchsorted(self.offsets, starts, "right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs between ASCII white space."""
        return self.runs(_BLANK)

    def hasher(self, fold: bool = False, second: bool = False):
        """A function giving a 64-bit hash for the bytes between ``starts`` and ``stops``.

        ``fold`` ignores the case of A-Z; ``second`` gives an independent hash.
        """
        table = _SECOND_TABLE if second else _TABLE
        up, down = _power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, _U)
        np.cumsum((table[_FOLD] if fold else table)[self.data] * up[:len(self.data)], out=sums[1:])

        def hashed(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
            return mix((sums[stops] - sums[starts]) * down[starts] + (stops - starts).astype(_U))

        return hashed


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into row ranges of about ``size`` bytes of text each (one row at least)."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        before = sizes[first - 1] if first else 0
        after = max(first + 1, int(np.searchsorted(sizes, before + size, "right")))
        part = batch.slice(first, after - first)
        yield part, Texts(part.column(text))
        first = after


def gram_hashes(words: np.ndarray, size: int, seed: int = 0x2545F4914F6CDD1D) -> np.ndarray:
    """Hash of every ``size`` consecutive word hashes; entry ``i`` starts at word ``i``."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, _U)
    for k in range(size):
        total = total * _U(seed) + words[k:k + n]
    return mix(total)


def span_hashes(words: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of the word hashes from each of ``starts`` up to the matching one of ``stops``."""
    up, down = _power_tables(len(words) + 1)
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(words * up[:len(words)], dtype=_U)])
    return mix((sums[stops] - sums[starts]) * down[starts] + (stops - starts).astype(_U))
