"""Exact duplicates against a plain-Python grouping."""

import hashlib
import string
from collections import defaultdict

import pytest

from postlens.llm.exact_dedup import exact_duplicates

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.mark.parametrize("ranges", [1, 2, 16, 40])
def test_matches_grouping(documents, ranges):
    # Made-up texts: a hot text, case variants, non-ASCII case, prefixes of one another, nulls and repeated rows.
    rows = [(i, "Hot Text" if i % 3 else f"text {i // 6}") for i in range(300)]
    rows += [(900, None), (901, ""), (902, "É"), (903, "é"), (904, "a"), (905, "A\0"), (906, "a\0"), (-5, "hot text"),
             (907, "z" * 50_000), (908, "Z" * 50_000), (909, "only"), (909, "only"), (None, "lonely"), (None, "only")]
    groups = defaultdict(list)
    for i, t in rows:
        groups[(t or "").translate(FOLD)].append(i)
    got = exact_duplicates(documents(rows), ranges).collect()
    assert len(got) == len(rows)
    digest = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in groups.items()}
    kept = defaultdict(list)
    for r in got:
        ids = digest[r["text_sha256"]]
        best = max((i for i in ids if i is not None), default=None)
        assert (r["keep_id"], r["group_size"]) == (best, len(ids))
        if r["kept"]:
            kept[r["text_sha256"]].append(r["doc_id"])
    assert {k: v for k, v in kept.items()} == {k: [max((i for i in v if i is not None), default=None)] for k, v in digest.items()}


def test_empty_table(documents):
    assert exact_duplicates(documents([(1, "x")]).where("false")).count() == 0
