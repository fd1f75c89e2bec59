"""Counts against a tokenizer library's unigram model, and against all segmentations."""

import os
import random

from tokenizers import Tokenizer, models

from postlens.llm.token_counts import BLANK, Counter, count_tokens, read_vocabulary

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made-up texts: runs of blanks, unknown characters, scripts, long words and the blank symbol itself.
TEXTS = [None, "", " ", "a", "The cat sat on the mat.", "two  blanks   here ", " lead", "\n\ttabs\n", "naïve Größe ñandú", "東京へ行く",
         "\U0001f9ff\U0001f9ff unknown ௵", f"own{BLANK}blank {BLANK}", "x" * 20_000, "internationalisation " * 3000, "12345 3.14 ==="]


def test_documents_match_library(documents):
    vocabulary = read_vocabulary(PATH)
    full = [("<unk>", 0.0), *vocabulary, *((f"<0x{b:02X}>", -40_000.0) for b in range(256))]
    library = Tokenizer(models.Unigram(full, unk_id=0, byte_fallback=True))
    rng = random.Random(6)
    pieces = [p for p, _ in vocabulary if len(p) < 5]
    rows = list(enumerate(TEXTS + ["".join(rng.choices(pieces, k=40)).replace(BLANK, " ") for _ in range(200)]))
    got = {r["doc_id"]: (r["n_tokens"], r["n_bytes"]) for r in count_tokens(documents(rows + [(None, "x")]), vocabulary).collect()}
    for i, text in rows:
        expected = len(library.encode(BLANK + text.replace(" ", BLANK)).ids) if text else 0
        assert got[i] == (expected, len((text or "").encode())), text
    assert count_tokens(documents(rows).where("false"), vocabulary).count() == 0


def test_ties_and_scores_against_all_segmentations():
    rng = random.Random(2)

    def best(word, entries):
        ways = {0: (0.0, 0)}
        for end in range(1, len(word) + 1):
            options = [(ways[s][0] + entries[word[s:end]], -s, ways[s][1] + 1) for s in range(end) if word[s:end] in entries]
            ways[end] = (max(options)[0], max(options)[2])
        return ways[len(word)][1]

    for _ in range(200):
        entries = {c: -float(rng.randrange(1, 4)) for c in "ab"}
        entries |= {"".join(rng.choices("ab", k=rng.randrange(2, 5))): -float(rng.randrange(1, 6)) for _ in range(6)}
        word = "".join(rng.choices("ab", k=12))
        assert Counter(list(entries.items())).segment(word) == best(word, entries)
