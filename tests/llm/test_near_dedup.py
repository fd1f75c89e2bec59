"""Near-duplicates against all pairs of exact shingle sets."""

import random
import string

import pytest

from postlens.llm.near_dedup import near_duplicates

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, size):
    words = [w.decode() for w in (text or "").translate(FOLD).encode().split()]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(rows, size, percent):
    sets, label = [(i, shingles(t, size)) for i, t in rows], {i: i for i, _ in rows}
    links = [(a, b) for k, (a, x) in enumerate(sets) for b, y in sets[:k] if x and y and 100 * len(x & y) >= percent * len(x | y)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {i: (len(s), label[i]) for i, s in sets}


@pytest.mark.parametrize("size", [4, 5])
def test_matches_all_pairs(documents, size):
    # Made-up texts: chains of edits (each near its neighbour only), exact copies, short and blank texts.
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows, n = [], 0
    for family in range(12):
        words = [word() for _ in range(rng.choice([6, 30, 120]))]
        for _ in range(12):
            rows.append((n := n + 1, " ".join(words)))
            words = list(words)
            for _ in range(rng.choice([0, 1, 1, 2])):
                words[rng.randrange(len(words))] = word()
    extra = [None, "", " \n\t", "one", "ONE", "one two", "One\ntwo", "one two three", " ", "É a b c d", "é a b c d", "same " * 5000, "same " * 9000]
    rows += [(1000 + i, t) for i, t in enumerate(extra)]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(documents(rows), size).collect()}
    assert got == components(rows, size, 80)


def test_many_copies_around_the_limit(documents):
    # Made-up copies of one text, each with its own edits: most pairs share buckets, and only some are similar enough.
    rng = random.Random(8)
    base = [f"w{i}" for i in range(90)]
    rows = []
    for n in range(150):
        words = list(base)
        for k in range(rng.choice([1, 2, 3, 4, 5])):
            words[rng.randrange(len(words))] = f"edit{n}x{k}"
        rows.append((n, " ".join(words)))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(documents(rows), 4).collect()}
    wanted = components(rows, 4, 80)
    assert 1 < len({c for _, c in wanted.values()}) < 150
    assert got == wanted


def test_repeated_rows_and_null_ids(documents):
    text = "a b c d e f g h"
    got = near_duplicates(documents([(7, text), (7, text), (3, text), (None, text), (None, None)])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [
        (0, 0, True), (0, 0, True), (3, 3, True), (7, 3, False), (7, 3, False)]


def test_empty_table(documents):
    assert near_duplicates(documents([(1, "x")]).where("false")).count() == 0
