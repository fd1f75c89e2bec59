"""Hashed word and character-trigram counts of whole Arrow batches of texts, computed with numpy.

The buckets are those of MLlib's ``HashingTF`` over the terms ``w:<word>`` and
``#<trigram>``; but no term becomes a string of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.llm.textkernel import Texts, slices

_U = np.uint32


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << _U(bits)) | (x >> _U(32 - bits))


def murmur3(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, prefix: bytes = b"", seed: int = 42) -> np.ndarray:
    """32-bit MurmurHash3 of ``prefix`` followed by the bytes of ``data`` between each of ``starts`` and ``stops``."""
    sizes = stops - starts + len(prefix)
    out = np.full(len(starts), seed, _U)
    rows = np.arange(len(starts))
    for at in range(0, int(sizes.max(initial=0)), 4):
        rows = rows[sizes[rows] > at]
        left, block = sizes[rows] - at, np.zeros(len(rows), _U)
        for k in range(4):
            if at + k < len(prefix):
                block |= _U(prefix[at + k] << 8 * k)
            else:
                places = np.minimum(starts[rows] + (at + k - len(prefix)), len(data) - 1)
                block |= np.where(left > k, data[places], 0).astype(_U) << _U(8 * k)
        mixed = out[rows] ^ (_rotate(block * _U(0xCC9E2D51), 15) * _U(0x1B873593))
        out[rows] = np.where(left >= 4, _rotate(mixed, 13) * _U(5) + _U(0xE6546B64), mixed)
    out ^= sizes.astype(_U)
    out = (out ^ (out >> _U(16))) * _U(0x85EBCA6B)
    out = (out ^ (out >> _U(13))) * _U(0xC2B2AE35)
    return out ^ (out >> _U(16))


def trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of every three consecutive characters of a text, as places in its UTF-8 bytes."""
    heads = np.flatnonzero((texts.data & 0xC0) != 0x80)
    owner = np.searchsorted(texts.offsets, heads, "right") - 1
    ends = np.append(heads, len(texts.data))[3:]
    inside = owner[:len(ends)] == owner[2:2 + len(ends)]
    return heads[:len(ends)][inside], ends[inside], owner[:len(ends)][inside]


def _vectors(words: Texts, raw: Texts, buckets: int) -> pa.Array:
    space = np.zeros(256, bool)
    space[32] = True
    keys = []
    for texts, (starts, stops, owner), prefix in ((words, words.runs(space), b"w:"), (raw, trigrams(raw), b"#")):
        keys.append(owner * buckets + murmur3(texts.data, starts, stops, prefix) % buckets)
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    offsets = np.searchsorted(keys, np.arange(len(raw) + 1) * buckets).astype(np.int32)
    return pa.StructArray.from_arrays([
        pa.array(np.zeros(len(raw), np.int8)), pa.array(np.full(len(raw), buckets, np.int32)),
        pa.ListArray.from_arrays(offsets, (keys % buckets).astype(np.int32)),
        pa.ListArray.from_arrays(offsets, counts.astype(np.float64)),
    ], ["type", "size", "indices", "values"])


def word_and_trigram_counts(words: Column, raw: Column, buckets: int) -> Column:
    """Sparse vector of how often each bucket is hit by the words of ``words`` (parted by spaces) and the trigrams of ``raw``."""

    def count(words: pa.Array, raw: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([words, raw], ["words", "raw"])
        parts = [_vectors(Texts(part.column("words")), texts, buckets) for part, texts in slices(batch, "raw")]
        return pa.concat_arrays(parts) if parts else _vectors(Texts(words), Texts(raw), buckets)

    return F.arrow_udf(count, VectorUDT())(words, raw)
