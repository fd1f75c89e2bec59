"""Token counts of whole texts under a unigram vocabulary.

Counting needs no tokens: an Aho-Corasick automaton finds every vocabulary
entry that ends at each character, and dynamic programming carries only the
best score and its number of pieces. No entry joins a word to the blank after
it, so words are counted one by one and remembered in a bounded cache.
"""

from __future__ import annotations

import functools
import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from postlens.llm.shipping import ship_package
from postlens.llm.textkernel import slices

BLANK = "▁"
#: An unknown character scores this much less than the worst vocabulary entry.
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 500_000


def read_vocabulary(model_path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model, without control, unknown and byte entries."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not any(f(i) for f in special)]


class Counter:
    """Counts the pieces of the best segmentation of a text.

    Of segmentations with equal scores up to a character, the one whose last
    piece starts first wins. A character that no entry covers alone counts as
    its bytes in UTF-8.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        self.entries = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.entries.add_word(piece, (len(piece), score))
        self.entries.make_automaton()
        self.unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY
        joins = any(BLANK in piece.lstrip(BLANK) for piece, _ in vocabulary)
        self.words = (lambda text: [text]) if joins else re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+$").findall
        self.known: dict[str, int] = {}

    def segment(self, word: str) -> int:
        """Number of pieces of one word."""
        found: list[list] = [[] for _ in word]
        for end, entry in self.entries.iter(word):
            found[end].append(entry)
        score, count = [0.0], [0]
        for end, entries in enumerate(found, 1):
            best, pieces, alone = None, 0, False
            for length, value in sorted(entries, reverse=True):
                alone |= length == 1
                if best is None or score[end - length] + value > best:
                    best, pieces = score[end - length] + value, count[end - length] + 1
            if not alone and (best is None or score[-1] + self.unknown > best):
                best, pieces = score[-1] + self.unknown, count[-1] + len(word[end - 1].encode())
            score.append(best)
            count.append(pieces)
        return count[-1]

    def __call__(self, text: str) -> int:
        """Number of pieces of a text, which is read with a blank before it."""
        if not text:
            return 0
        parts = text.split(" ")
        # One blank before every word is the common case, and needs no pattern.
        words = parts if "" not in parts and BLANK not in text else self.words(BLANK + text.replace(" ", BLANK))
        plain = words is parts
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        total = 0
        for word in words:
            key = BLANK + word if plain else word
            n = self.known.get(key)
            if n is None:
                n = self.known[key] = self.segment(key)
            total += n
        return total


@functools.lru_cache(maxsize=1)
def _counter(vocabulary: tuple[tuple[str, float], ...]) -> Counter:
    return Counter(list(vocabulary))


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``(doc_id, n_tokens, n_bytes)`` for every row of ``docs``.

    A null or empty text has no tokens. Repeated rows and null ids are kept as
    they are, and other columns are ignored. The vocabulary is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def count(batches):
        counter = _counter(shared.value)
        for batch in batches:
            for part, texts in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([counter(t or "") for t in part.column("text").to_pylist()], pa.int64()),
                     pa.array(texts.offsets[1:] - texts.offsets[:-1])], ["doc_id", "n_tokens", "n_bytes"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long, n_bytes long")


def document_token_counts(spark, folder: str, model_path: str | None = None) -> DataFrame:
    """Token counts of every document in ``folder``.

    ``model_path`` defaults to the sentencepiece vocabulary in the folder named
    by the environment variable ``TOKENIZER_DIR``.
    """
    ship_package(spark)
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), read_vocabulary(model_path))
