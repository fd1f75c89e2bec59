"""Line removal against a plain-Python version, and laws of the perfect hash."""

import random
import string
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import line_dedup
from postlens.llm.line_dedup import PerfectHash, drop_repeated_lines

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def key(line):
    return line.strip(" \t\n\v\f\r").translate(FOLD)


def expected(rows):
    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


@pytest.mark.parametrize("per_shard", [5, 250_000])
def test_matches_plain_version(documents, monkeypatch, per_shard):
    monkeypatch.setattr(line_dedup, "LINES_PER_SHARD", per_shard)
    # Made-up lines: one in every document, blanks at the ends, short keys, other alphabets, repeats within a document.
    rng = random.Random(3)
    pool = ["All rights reserved.", "  all RIGHTS reserved.\t", "short", "", " ", "ninechars", "tencharss!", "ÉÉÉÉÉÉÉÉÉÉ",
            "éééééééééé", "日本語日本語日本語日", "日本語日本語日本語"] + [f"line number {i}" for i in range(40)]
    rows = [(i, "\n".join(["All rights reserved."] + rng.choices(pool, k=rng.randrange(9)))) for i in range(-3, 80)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "only here, twice\nonly here, twice"), (104, " line number 1"),
             (105, "line number 1\r\nx" + "y" * 70_000), (106, "x" + "y" * 70_000 + "\n" * 3)]
    got = drop_repeated_lines(documents(rows)).select("row.doc_id", "n_lines", "n_dropped", "text").collect()
    assert sorted(tuple(r) for r in got) == expected(rows)


def test_odd_columns_and_rows(documents):
    text = "a line that is long"
    docs = documents([(2, text), (2, text), (None, text), (1, "x")]).withColumn("id", F.lit("kept")).withColumn("drop", F.lit(None))
    got = sorted((r["row"]["doc_id"] or 0, r["row"]["id"], r["text"]) for r in drop_repeated_lines(docs.drop("drop")).collect())
    assert got == [(0, "kept", text), (1, "kept", "x"), (2, "kept", ""), (2, "kept", "")]
    assert drop_repeated_lines(docs.drop("drop").where("false")).count() == 0


def test_perfect_hash_fills_every_slot():
    keys = np.random.RandomState(0).randint(0, 2**62, (2, 5000)).astype(np.uint64)
    keys[0, :100] = 7
    assert sorted(PerfectHash(*keys)(*keys)) == list(range(5000))
