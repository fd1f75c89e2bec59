"""Language of documents from a bidirectional recurrent network over bytes.

Texts are read in stretches of 64 bytes by two gated recurrent units, one per
direction. Every byte gets a distribution over languages, and a document's
probabilities are the mean over all its bytes that belong to words. The network
is trained here by backpropagation through time on a bounded sample of labelled
documents, and then reads every text whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.shipping import ship_package
from postlens.llm.textkernel import Texts, slices

SAMPLE_DOCUMENTS = 2000
STRETCH = 64
HIDDEN = 8
BATCH = 512
STRETCHES_AT_ONCE = 1024
_WORD = np.zeros(256, np.float32)
_WORD[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def stretches(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of every stretch, filled up with blanks, and the text it belongs to."""
    counts = -(-np.diff(texts.offsets) // STRETCH)
    owner = np.repeat(np.arange(len(texts)), counts)
    first = texts.offsets[owner] + STRETCH * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
    at = first[:, None] + np.arange(STRETCH)
    inside = at < texts.offsets[owner + 1][:, None]
    return np.where(inside, texts.data[np.where(inside, at, 0)] if len(texts.data) else 0, 32).astype(np.uint8), owner


class Network:
    """Two gated recurrent units and a softmax layer. Arrays are laid out as (unit, stretch)."""

    def __init__(self, languages: list[str], seed: int = 5):
        rng = np.random.RandomState(seed)
        draw = lambda *shape: (rng.randn(*shape) * 0.3).astype(np.float32)
        self.languages = languages
        self.parts = {f"{name}{side}": value for side in "fb" for name, value in (
            ("input", draw(256, 3 * HIDDEN)), ("state", draw(3 * HIDDEN, HIDDEN)), ("shift", np.zeros((3 * HIDDEN, 1), np.float32)))}
        self.parts |= {"output": draw(len(languages), 2 * HIDDEN), "bias": np.zeros((len(languages), 1), np.float32)}

    def read(self, text: np.ndarray, traces: dict[str, list] | None = None) -> np.ndarray:
        """States of both units at every byte, (byte, unit, stretch)."""
        out = np.empty((STRETCH, 2 * HIDDEN, len(text)), np.float32)
        steps = np.ascontiguousarray(text.T).astype(np.intp)
        # A sigmoid is a scaled tanh: the gates' inputs are halved here.
        scale = np.where(np.arange(3 * HIDDEN) < 2 * HIDDEN, 0.5, 1.0).astype(np.float32)[:, None]
        for k, side in enumerate("fb"):
            inputs, state, shift = (self.parts[name + side] for name in ("input", "state", "shift"))
            inputs, state, shift = np.ascontiguousarray(inputs.T * scale), state * scale, shift * scale
            given = np.empty((3 * HIDDEN, len(text)), inputs.dtype)
            h = np.zeros((HIDDEN, len(text)), np.float32)
            for t in range(STRETCH) if side == "f" else reversed(range(STRETCH)):
                np.take(inputs, steps[t], axis=1, out=given, mode="clip")
                own = state @ h
                own += shift
                gates, new = given[:2 * HIDDEN], own[2 * HIDDEN:]
                gates += own[:2 * HIDDEN]
                np.tanh(gates, out=gates)
                gates *= 0.5
                gates += 0.5
                reset, keep = gates[:HIDDEN], gates[HIDDEN:]
                if traces is not None:
                    before = new.copy()
                new *= reset
                new += given[2 * HIDDEN:]
                np.tanh(new, out=new)
                if traces is not None:
                    traces[side].append((t, h, reset.copy(), keep.copy(), new.copy(), before))
                place = out[t, k * HIDDEN:(k + 1) * HIDDEN]
                np.subtract(h, new, out=place)
                place *= keep
                place += new
                h = place
        return out

    def label(self, states: np.ndarray) -> np.ndarray:
        """Language probabilities of every byte, (byte, language, stretch)."""
        score = self.parts["output"] @ states
        score += self.parts["bias"]
        score -= score.max(axis=1, keepdims=True)
        np.exp(score, out=score)
        score /= score.sum(axis=1, keepdims=True)
        return score

    def gradients(self, text: np.ndarray, language: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over the bytes that belong to words."""
        traces: dict[str, list] = {"f": [], "b": []}
        states = self.read(text, traces)
        error = self.label(states)
        error[:, language, np.arange(len(text))] -= 1
        weight = _WORD[text].T
        error *= (weight / max(weight.sum(), 1))[:, None, :]
        out = {"output": np.einsum("tls,ths->lh", error, states), "bias": error.sum(axis=(0, 2))[:, None]}
        back = self.parts["output"].T @ error
        for k, side in enumerate("fb"):
            state = self.parts[f"state{side}"]
            by_input, by_state, by_shift = np.zeros((256, 3 * HIDDEN), np.float32), np.zeros_like(state), np.zeros((3 * HIDDEN, 1), np.float32)
            later = np.zeros((HIDDEN, len(text)), np.float32)
            for t, h, reset, keep, new, own in reversed(traces[side]):
                d = later + back[t, k * HIDDEN:(k + 1) * HIDDEN]
                to_new = d * (1 - keep) * (1 - new * new)
                to_gates = np.concatenate([to_new * own * reset * (1 - reset), d * (h - new) * keep * (1 - keep)])
                from_state = np.concatenate([to_gates, to_new * reset])
                by_state += from_state @ h.T
                by_shift += from_state.sum(axis=1, keepdims=True)
                for unit, row in enumerate(np.concatenate([to_gates, to_new])):
                    by_input[:, unit] += np.bincount(text[:, t], row, minlength=256)
                later = d * keep + state.T @ from_state
            out |= {f"input{side}": by_input, f"state{side}": by_state, f"shift{side}": by_shift}
        return out

    def fit(self, text: np.ndarray, language: np.ndarray, steps: int = 250) -> Network:
        """Train with Adam on batches that hold every language equally often."""
        rng = np.random.RandomState(9)
        groups = [np.flatnonzero(language == k) for k in range(len(self.languages))]
        groups = [g for g in groups if len(g)]
        mean = {k: np.zeros_like(v) for k, v in self.parts.items()}
        square = {k: np.zeros_like(v) for k, v in self.parts.items()}
        for step in range(1, steps + 1 if groups else 1):
            rows = np.concatenate([rng.choice(g, -(-BATCH // len(groups))) for g in groups])
            for k, g in self.gradients(text[rows], language[rows]).items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                rate = 0.03 * min(1.0, 2 * (1 - step / (steps + 1)))
                self.parts[k] = (self.parts[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
        return self

    def documents(self, texts: Texts) -> np.ndarray:
        """Pooled language probabilities, (text, language); zero for texts without letters."""
        text, owner = stretches(texts)
        total, weight = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for first in range(0, len(text), STRETCHES_AT_ONCE):
            part, of = text[first:first + STRETCHES_AT_ONCE], owner[first:first + STRETCHES_AT_ONCE]
            letters = np.ascontiguousarray(_WORD[part].T)
            pooled = np.einsum("tls,ts->ls", self.label(self.read(part)), letters)
            for k, chance in enumerate(pooled):
                total[:, k] += np.bincount(of, chance, minlength=len(texts))
            weight += np.bincount(of, letters.sum(axis=0), minlength=len(texts))
        return total / np.maximum(weight, 1)[:, None]


def train(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Network:
    """Train on about ``sample`` documents of ``docs (doc_id, text, lang)``, as many of each language as there are.

    Documents are chosen by a hash of their id and read whole. Rows without an
    id, text or language are ignored. Without labelled rows the network knows
    no language.
    """
    labelled = docs.where("doc_id is not null and text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return Network([])
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample / len(languages) / counts[k]))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    rows = labelled.where(place < F.element_at(share, F.col("lang"))).select("lang", "text").toArrow()
    number = {k: i for i, k in enumerate(languages)}
    text, owner = stretches(Texts(rows["text"].combine_chunks())) if rows.num_rows else (np.zeros((0, STRETCH), np.uint8), np.zeros(0, int))
    return Network(languages).fit(text, np.array([number[k] for k in rows["lang"].to_pylist()], int)[owner])


def identify_languages(docs: DataFrame, network: Network) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``.

    ``score`` is the pooled probability of ``lang_pred``. A text that is null or
    has no letter is ``und`` with score 0. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def identify(batches):
        net = shared.value
        for batch in batches:
            for part, texts in slices(batch):
                chance = net.documents(texts) if net.languages else np.zeros((len(texts), 1))
                names = np.array(net.languages or ["und"], object)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[chance.argmax(axis=1)], pa.string()), pa.array(np.minimum(chance.max(axis=1), 1.0)),
                     part.column("letters")], ["doc_id", "lang_pred", "score", "letters"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    found = docs.select("doc_id", "text", letters).mapInArrow(identify, "doc_id long, lang_pred string, score double, letters boolean")
    return found.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))


def held_out(doc_id) -> F.Column:
    """Whether a document belongs to the quarter that training never sees."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark, folder: str) -> DataFrame:
    """Language of every document in ``folder``, learnt from those outside the held-out quarter."""
    ship_package(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_languages(docs, train(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
