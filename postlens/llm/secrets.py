"""Secrets in texts: known forms, and strings that compress badly where a secret is likely.

A password or key tells nothing about itself in advance, whereas words and
identifiers do. So a string's novelty is what it adds to the compressed size of
the text around it, by a compressor that already knows the identifiers of the
corpus. Known forms of secrets are reported whatever their novelty; other strings
only when they are novel and follow a word such as ``password`` or ``key``.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.shipping import ship_package

#: Forms of secrets, in the order in which spans of equal start are listed: pattern, and the least length of its last group.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]+)"), 24),
}
KINDS = [*FORMS, "novel"]
SENSITIVE = re.compile(r"pass(?:word|wd|phrase|code)|secret|token|credential|bearer|private|auth|(?:api|access)[_ -]?key", re.I | re.A)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.~-]{12,}")
#: A candidate begins at most this many characters after a sensitive word.
REACH = 60
#: Compressed bytes that a candidate adds for each of its own: joined words add about half a byte, random characters about one.
LEAST_NOVELTY = 0.85
#: High levels find all that the surroundings and the dictionary know of a string.
LEVEL = 19
SURROUNDINGS = 200
IDENTIFIER = re.compile(r"\b[^\W\d]{4,40}\b")
DICTIONARY_WORDS = 8000
DICTIONARY_BYTES = 32768
GROUPS = 32
SPANS = "array<struct<kind: string, start: int, end: int, novelty: double>>"


def _count_identifiers(batches):
    """Texts holding each identifier; several partial counts of one may come back."""
    counts = Counter()

    def flush():
        out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return out

    for batch in batches:
        for text in batch.column("text"):
            counts.update(set(IDENTIFIER.findall(text.as_py() or "")))
            if len(counts) > 200_000:
                yield flush()
    yield flush()


def identifier_dictionary(docs: DataFrame) -> bytes:
    """A compression dictionary of the identifiers that most texts of ``docs`` share; no part of a string with digits enters it."""
    counts = docs.select("text").mapInArrow(_count_identifiers, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # Each group of words is ranked by itself first, so the driver program gets a few lists, not one from every task.
    ranks = Window.partitionBy(F.pmod(F.xxhash64("word"), F.lit(GROUPS))).orderBy(F.desc("n"), "word")
    top = counts.where("n > 1").withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= DICTIONARY_WORDS)
    top = top.orderBy(F.desc("n"), "word").limit(DICTIONARY_WORDS).collect()
    words = [r["word"].encode() for r in reversed(top)]
    lines = [b" ".join(words[i:i + 20]) for i in range(0, len(words), 20)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, lines).as_bytes()
    except zstandard.ZstdError:
        # Too few words to learn their statistics from: the words themselves serve.
        return b" ".join(words)


class Novelty:
    """Compressed bytes that a string adds to its surroundings, for each of its own bytes."""

    def __init__(self, dictionary: bytes):
        known = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if len(dictionary) >= 8 else {}
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_dict_id=False, **known)

    def __call__(self, text: str, start: int, end: int) -> float:
        string = text[start:end]
        around = text[max(0, start - SURROUNDINGS):start] + " " + text[end:end + SURROUNDINGS]
        # Another copy nearby makes a secret no less secret.
        around = around.replace(string, "").encode() + b" "
        string = string.encode()
        return (len(self.compressor.compress(around + string)) - len(self.compressor.compress(around))) / len(string)


def find_secrets(text: str, novelty: Novelty) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, novelty)`` of every secret in ``text``, by start and kind; the end is exclusive."""
    found = []
    for kind, (pattern, shortest) in FORMS.items():
        for m in pattern.finditer(text):
            start, end = m.span(m.lastindex)
            if end - start >= shortest:
                found.append((kind, *m.span(), novelty(text, start, end)))
    words = [m.end() for m in SENSITIVE.finditer(text)]
    if words:
        taken = sorted((start, end) for _, start, end, _ in found)
        reach = [0]
        for _, end in taken:
            reach.append(max(reach[-1], end))
        for m in CANDIDATE.finditer(text):
            start, end = m.span()
            before = bisect_right(words, start)
            if not before or start - words[before - 1] > REACH:
                continue
            # Spans that begin before the candidate's end must have ended by its start.
            if reach[bisect_right(taken, (end - 1, len(text)))] > start:
                continue
            value = novelty(text, start, end)
            if value >= LEAST_NOVELTY:
                found.append(("novel", start, end, value))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``(row, secrets)``: ``row`` is a struct of the columns of ``docs`` but ``text``, ``secrets`` lists what its text holds.

    Every secret has a ``kind``, ``start`` and ``end`` in code points (the end
    exclusive) and its ``novelty``. ``assign`` is a value of 6 or more characters
    given to a name such as ``password``, ``access`` an access key id, ``hex`` a
    run of 24 or more lower-case hex digits; the span of an assignment covers the
    name too. ``novel`` is any other string of 12 or more characters soon after a
    sensitive word that adds ``LEAST_NOVELTY`` or more to its surroundings. A null
    or empty text holds none. Repeated rows are scanned each.
    """
    dictionary = identifier_dictionary(docs)

    def scan(batches):
        novelty = Novelty(dictionary)
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "novelty"), s)) for s in find_secrets(t.as_py() or "", novelty)]
                     for t in batch.column("text")]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("novelty", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, kind)], ["row", "secrets"])

    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text")
    return rows.mapInArrow(scan, rows.select("row", F.lit(None).cast(SPANS).alias("secrets")).schema)


def document_secrets(spark, folder: str) -> DataFrame:
    """Secrets in the documents of ``folder``: counts of each known form, a digest of their spans, and all spans."""
    ship_package(spark)
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def spans(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select("row.doc_id", *[count(k) for k in FORMS], F.sha2(spans(known), 256).alias("base_sha256"),
                        spans(F.col("secrets")).alias("spans"))
