"""Toxicity of documents by multiple-instance learning.

Only documents carry labels, yet a few sentences make a document toxic. Each
sentence gets a probability from its words, and noisy-or combines them: a
document is clean when every sentence is. Training on document labels then
finds the sentences by itself. Length alone says nothing: sentences without a
telling word share one base rate per document, and of the sentences that are
more likely clean only the worst counts in a score. The model is fitted on a bounded sample of
labelled documents and scores every text whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.shipping import ship_package
from postlens.llm.textkernel import Texts, slices

SAMPLE_DOCUMENTS = 8000
BUCKETS = 1 << 18
#: Besides whole words, their beginnings of this many bytes are features.
BEGINNINGS = (4, 6)
FEWEST_DOCUMENTS = 5
#: Toxic documents must hold a feature this many times as often as clean ones do.
LEAST_EXCESS = 2.0
#: Cost of a unit of weight, which leaves features without clear evidence at zero.
PENALTY = 1.0
_SEPARATOR = np.ones(256, bool)
_SEPARATOR[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[[10, 33, 46, 63]] = True


def sentence_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of every word and its sentence; then each sentence's text index, first and last byte."""
    starts, stops, owner = texts.runs(_SEPARATOR)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return np.zeros((0, 1 + len(BEGINNINGS)), np.int32), none, none, none, none
    hashed = texts.hasher(fold=True)
    ends = np.cumsum(_SENTENCE_END[texts.data])[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (ends[1:] != ends[:-1]) | (owner[1:] != owner[:-1])
    cuts = [stops, *(np.minimum(stops, starts + n) for n in BEGINNINGS)]
    words = np.stack([(hashed(starts, cut) + np.uint64(k * 977)) % np.uint64(BUCKETS) for k, cut in enumerate(cuts)], axis=1)
    heads = np.flatnonzero(new)
    return words.astype(np.int32), np.cumsum(new) - 1, owner[heads], starts[heads], stops[np.append(heads[1:], len(starts)) - 1]


class SentenceModel:
    """Weights per feature bucket and a bias; a sentence's score is their sum over its words."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), bias

    def sentence_scores(self, words: np.ndarray, sentence: np.ndarray, count: int) -> np.ndarray:
        return np.bincount(sentence, self.weights[words].sum(axis=1), minlength=count) + self.bias


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, x)


def fit(features: np.ndarray, sentence: np.ndarray, owner: np.ndarray, toxic: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights per feature and a bias, so that noisy-or over each document's sentences meets its label.

    ``features`` and ``sentence`` pair every feature with the sentence that
    holds it and ``owner`` gives each such sentence's document. A document's
    sentences without features count as one, which scores the bias. Weights are never negative: harmless words cannot make up for an
    insult in the same sentence.
    """
    weights, bias = np.zeros(features.max() + 1 if len(features) else 0), -6.0
    mean, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        score = np.bincount(sentence, weights[features], minlength=len(owner)) + bias
        clean = np.bincount(owner, _softplus(score), minlength=len(toxic)) + _softplus(bias)
        per_document = np.where(toxic, -1 / np.expm1(np.clip(clean, 1e-9, 500)), 1.0)
        slope = per_document[owner] / (1 + np.exp(-np.clip(score, -500, 500)))
        by_rest = per_document.sum() / (1 + np.exp(-bias))
        gradient = np.append(np.bincount(features, slope[sentence], minlength=len(weights)) + PENALTY, slope.sum() + by_rest)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        change = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-3)
        weights, bias = np.maximum(weights - change[:-1], 0.0), bias - change[-1]
    return weights, float(bias)


def _features(batches):
    """For each document its distinct feature buckets, and the buckets of every word with its sentence."""
    for batch in batches:
        for part, texts in slices(batch):
            words, sentence, owner, _, _ = sentence_words(texts)
            cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
            rows = np.searchsorted(sentence, cuts)
            spans = list(zip(rows, rows[1:], cuts, cuts[1:]))
            yield pa.RecordBatch.from_arrays([
                part.column("toxic"), pa.array([np.unique(words[a:b]) for a, b, _, _ in spans], pa.list_(pa.int32())),
                pa.array([words[a:b].tobytes() for a, b, _, _ in spans], pa.binary()),
                pa.array([(sentence[a:b] - s).astype(np.int32).tobytes() for a, b, s, _ in spans], pa.binary()),
                pa.array([int(e - s) for _, _, s, e in spans], pa.int32()),
            ], ["toxic", "buckets", "words", "sentence", "sentences"])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> SentenceModel:
    """Fit on at most ``sample`` documents of ``labels (doc_id, toxic)``, chosen by a hash of their id.

    Only features count that toxic documents hold more often than clean ones
    do, however many documents are toxic, and that at least
    ``FEWEST_DOCUMENTS`` documents hold; nothing else of the sample reaches
    the driver program. Rows without an id or label are ignored; a document
    with several labels counts as toxic if one of them says so. Without toxic
    documents every text is clean.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    picked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select((F.col("toxic") > 0).cast("int").alias("toxic"), "text")
    rows = picked.mapInArrow(
        _features, "toxic int, buckets array<int>, words binary, sentence binary, sentences int").checkpoint()
    share = rows.agg(F.avg("toxic")).first()[0]
    if not share:
        return SentenceModel(np.zeros(BUCKETS), -12.0)
    held = rows.select("toxic", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("hits"))
    telling = F.col("hits") * (1 - share) > LEAST_EXCESS * share * (F.col("n") - F.col("hits"))
    used = held.where((F.col("n") >= FEWEST_DOCUMENTS) & telling).select("bucket").toArrow()
    used = np.sort(used["bucket"].to_numpy())

    def marked(batches):
        number = np.full(BUCKETS, -1, np.int32)
        number[used] = np.arange(len(used))
        for batch in batches:
            found = []
            for words, sentence in zip(batch.column("words"), batch.column("sentence")):
                features = number[np.frombuffer(words.as_py(), np.int32).reshape(-1, 1 + len(BEGINNINGS))]
                row, k = np.nonzero(features >= 0)
                found.append((features[row, k].tobytes(), np.frombuffer(sentence.as_py(), np.int32)[row].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), batch.column("sentences"), *(pa.array([f[k] for f in found], pa.binary()) for k in (0, 1))],
                ["toxic", "sentences", "features", "sentence"])

    marks = rows.select("toxic", "words", "sentence", "sentences").mapInArrow(
        marked, "toxic int, sentences int, features binary, sentence binary").toArrow()
    toxic, sentences = marks["toxic"].to_numpy() > 0, marks["sentences"].to_numpy().astype(np.int64)
    features, local = (np.frombuffer(b"".join(marks[c].to_pylist()), np.int32) for c in ("features", "sentence"))
    documents = np.repeat(np.arange(len(toxic)), [len(f) // 4 for f in marks["features"].to_pylist()])
    first = np.cumsum(sentences) - sentences
    held_by, sentence = np.unique(first[documents] + local, return_inverse=True)
    owner = np.searchsorted(first, held_by, "right") - 1
    weights, bias = fit(features, sentence, owner, toxic)
    full = np.zeros(BUCKETS)
    full[used[:len(weights)]] = weights
    return SentenceModel(full, bias)


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``docs`` as a struct column ``row``, with ``score`` and ``sentences``.

    ``score`` is the probability (0 to 1) that the document is toxic; it is 0.5
    or more only if some sentence's is. ``sentences`` lists the sentences that
    are more likely toxic than not, in order. A null or empty text has score 0 and no sentences.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for part, texts in slices(batch):
                words, sentence, owner, first, last = sentence_words(texts)
                scores = shared.value.sentence_scores(words, sentence, len(owner))
                likely = scores > 0
                clean = np.bincount(owner[likely], _softplus(scores[likely]), minlength=len(texts))
                worst = np.full(len(texts), -np.inf)
                np.maximum.at(worst, owner[~likely], scores[~likely])
                clean = clean + _softplus(worst)
                found: list[list[str]] = [[] for _ in range(len(texts))]
                for k in np.flatnonzero(likely):
                    found[owner[k]].append(texts.data[first[k]:last[k]].tobytes().decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(-np.expm1(-clean)), pa.array(found, pa.list_(pa.string()))], ["row", "score", "sentences"])

    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    schema = rows.select("row", F.lit(0.0).alias("score"), F.array(F.lit("")).alias("sentences")).schema
    return rows.mapInArrow(score, schema)


def held_out(doc_id) -> F.Column:
    """Whether a document belongs to the fifth that training never sees."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of every document in ``folder``, learnt from its labels outside the held-out fifth."""
    ship_package(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs.select("doc_id", "text"), train(docs, labels))
    return scored.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")
