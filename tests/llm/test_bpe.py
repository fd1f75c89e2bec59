"""Encoding against the tiktoken library, and exact round trips."""

import gc
import os
import struct

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from postlens.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

# Made-up texts: odd blanks, contractions, emoji, long runs, digits and mixed scripts.
TEXTS = [
    None, "", " ", "  ", "\n\n x", "It's we'll  don't 'S", "tab\tand  two   spaces \n end ", "abababababab" * 40, " " * 700,
    "x" * 3000, "naïve Größe 東京 \U0001f600\U0001f600 ñandú", "1234567890 3.14", "a b   c", "<|endoftext|>", "' s 's",
    "The cat sat.\nThe cat sat, again!", "é" * 500 + " fin", " lead", "trail ",
]


def reference():
    codec = bpe.Codec(open(PATH, "rb").read())
    return codec, tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def test_documents_match_library(documents):
    _, library = reference()
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(3, TEXTS[5]), (None, "no id")]
    got = bpe.encode_documents(documents(rows), PATH).collect()
    assert len(got) == len(rows)
    text = dict(rows)
    for r in got:
        ids = library.encode_ordinary(text[r["doc_id"]] or "") if r["doc_id"] != 3 else list(np.frombuffer(r["ids"], "<u4"))
        assert bytes(r["ids"]) == struct.pack(f"<{len(ids)}I", *ids)
        assert r["n_tokens"] == len(ids)
        if r["doc_id"] != 3:
            assert bytes(r["decoded"]).decode() == (text[r["doc_id"]] or "")


def test_long_words_take_the_same_merges():
    codec, library = reference()
    rng = np.random.RandomState(1)
    for size in (201, 900):
        word = "".join(rng.choice(list("abtheins"), size))
        assert list(codec.encode_words([word])[0]) == library.encode_ordinary(word)
        assert list(codec._long_word(word[:150].encode())) == list(codec.encode_words([word[:150]])[0])


def test_query_holds_one_row_per_word(monkeypatch):
    codec, library = reference()
    rng = np.random.RandomState(2)
    words = ["".join(rng.choice(list("abtheinsé東"), size)) for size in rng.randint(1, 60, 500)]
    rows, query = [], codec._query
    monkeypatch.setattr(codec, "_query", lambda sql, name, **columns: rows.append(len(columns["word"])) or query(sql, name, **columns))
    assert [list(ids) for ids in codec.encode_words(words)] == [library.encode_ordinary(w) for w in words]
    assert sum(rows) == len(words)


def test_pieces_are_searched_together():
    codec, library = reference()
    text = " ".join(f"word{i} It's" for i in range(2000)) + "\nlast  line "
    searches, find = [], codec.find
    codec.find = lambda t: searches.append(t) or find(t)
    assert list(np.frombuffer(codec.encode_texts([text, text])[1][0], "<u4")) == library.encode_ordinary(text)
    assert len(searches) < 10


def test_known_words_are_not_encoded_again(monkeypatch):
    codec, _ = reference()
    first = codec.encode_texts(["some words and more words"])
    monkeypatch.setattr(codec, "_query", None)
    assert codec.encode_texts(["some words and more words"]) == first


def test_white_space_of_every_kind():
    codec, library = reference()
    rng = np.random.RandomState(3)
    blanks = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    texts = ["".join(rng.choice([*blanks, *" " * 30, *"ab1.'séà東–\u180e\u200b" * 3], size)) for size in rng.randint(0, 40, 3000)]
    for text, (ids, decoded) in zip(texts, codec.encode_texts(texts)):
        assert list(np.frombuffer(ids, "<u4")) == library.encode_ordinary(text)
        assert decoded.decode() == text


def test_pattern_that_leaves_characters_out():
    pattern, texts = r" ?\p{L}+", ["one, two 3 three", "", "12", "two one"]
    codec = bpe.Codec(open(PATH, "rb").read(), pattern)
    library = tiktoken.Encoding("letters", pat_str=pattern, mergeable_ranks=codec.ranks, special_tokens={})
    found = codec.encode_texts(texts)
    assert [list(np.frombuffer(ids, "<u4")) for ids, _ in found] == [library.encode_ordinary(t) for t in texts]
    assert [decoded for _, decoded in found] == [b"one two three", b"", b"", b"two one"]


def test_nothing_stays_in_memory_after_a_task():
    def codecs():
        gc.collect()
        return sum(isinstance(o, bpe.Codec) for o in gc.get_objects())

    before, texts = codecs(), ["some words, some more", "other words"]
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": texts})
    coded = bpe.encode_batches(open(PATH, "rb").read(), bpe.SPLIT_PATTERN, [batch])
    assert [d.decode() for b in coded for d in b["decoded"].to_pylist()] == texts
    assert codecs() == before


def test_empty_table(documents):
    assert bpe.encode_documents(documents([(1, "x")]).where("false"), PATH).count() == 0


@pytest.mark.parametrize("cached", [0, 10**6])
def test_small_cache_changes_nothing(monkeypatch, cached):
    monkeypatch.setattr(bpe, "CACHED_PIECES", cached)
    codec, library = reference()
    for _ in range(2):
        for t in TEXTS[1:]:
            assert list(np.frombuffer(codec.encode_texts([t])[0][0], "<u4")) == library.encode_ordinary(t)
