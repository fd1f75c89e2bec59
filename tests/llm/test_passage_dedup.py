"""Passage removal against a plain-Python version."""

import random

import pytest

from postlens.llm.passage_dedup import drop_repeated_passages, run_lengths


def expected(rows, window):
    words = {i: [w.decode() for w in (t or "").encode().split()] for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k:k + window]), (i, k))
    out = []
    for i, ws in words.items():
        gone = set()
        for k in range(len(ws) - window + 1):
            if first[tuple(ws[k:k + window])] < (i, k):
                gone.update(range(k, k + window))
        out.append((i, " ".join(w for k, w in enumerate(ws) if k not in gone), len(ws), len(gone)))
    return sorted(out)


def test_levels_double():
    assert run_lengths(20) == [5, 10, 20]
    assert run_lengths(7) == [7]


@pytest.mark.parametrize("window", [20, 12, 7])
def test_matches_plain_version(documents, window):
    # Made-up texts: shared passages of many lengths, copies, periodic text, odd blanks and case variants.
    rng = random.Random(2)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passages = [fresh(n) for n in (window - 1, window, window + 1, 50, 200)]
    rows = []
    for i in range(60):
        words = fresh(rng.randrange(30))
        for _ in range(rng.randrange(3)):
            words += rng.choice(passages) + fresh(rng.randrange(4))
        rows.append((i, " ".join(words)))
    rows += [(100, None), (101, ""), (102, "a b " * 300), (103, "a " * 25), (104, "A " * 25), (105, "\n".join(passages[3])),
             (106, " ".join(passages[3])), (107, " ".join(fresh(30_000) + passages[4])), (-4, rows[7][1])]
    got = drop_repeated_passages(documents(rows), window).collect()
    assert sorted(tuple(r) for r in got) == expected(rows, window)


def test_repeated_rows_and_missing_ids(documents):
    text = " ".join(map(str, range(30)))
    got = drop_repeated_passages(documents([(5, text), (5, text), (None, text), (9, "x")])).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in got) == [(0, 30, 0), (5, 30, 30), (5, 30, 30), (9, 1, 0)]
    assert drop_repeated_passages(documents([(1, text)]).where("false")).count() == 0
