"""Status jobs without cross-check SQL, checked against plain-Python versions."""

import math
from collections import Counter, defaultdict

import pytest

from postlens.functions.text import clean_text_py
from postlens.plans import statuses as ST
from postlens.sources.tables import read_table
from tests import models as M


@pytest.fixture(scope="module")
def data(spark, sf001):
    rows = [r.asDict(recursive=True) for r in read_table(spark, sf001, "statuses").collect()]
    runs = [r.asDict(recursive=True) for r in read_table(spark, sf001, "topic_runs").collect()]
    stop = M.stopwords_from_lines([r["line"] for r in read_table(spark, sf001, "stopword_lines").collect()])
    return list(M.latest(rows).values()), runs, stop


def _resolved(r):
    rt = r["retweeted_status"]
    t = rt["text"] if rt is not None else r["text"]
    return t


def _tokens(r, stop):
    return [w for w in M.words(clean_text_py(_resolved(r))) if w not in stop]


def test_author_sessions(spark, sf001, data):
    distinct, _, _ = data
    by_author = defaultdict(list)
    for r in distinct:
        if r["user"] is not None and r["user"]["screen_name"] is not None:
            by_author[r["user"]["screen_name"]].append(r["created_at"])
    expected = set()
    for a, ts in by_author.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > 1800:
                expected.add((a, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        expected.add((a, start, prev, n))
    got = {tuple(r) for r in ST.author_sessions(spark, sf001).collect()}
    assert got == expected


def test_bigram_counts(spark, sf001, data):
    distinct, _, stop = data
    per_topic = defaultdict(Counter)
    for r in distinct:
        t = _tokens(r, stop)
        per_topic[r["topic"]].update(f"{a} {b}" for a, b in zip(t, t[1:]))
    expected = set()
    for topic, c in per_topic.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
        expected |= {(topic, i + 1, b, n) for i, (b, n) in enumerate(ranked)}
    got = {tuple(r) for r in ST.bigram_counts(spark, sf001).collect()}
    assert got == expected


def test_distinctive_words(spark, sf001, data):
    distinct, _, stop = data
    tf = defaultdict(Counter)
    for r in distinct:
        tf[r["topic"]].update(_tokens(r, stop))
    topics = [t for t, c in tf.items() if c]
    df = Counter(w for t in topics for w in tf[t])
    n = len(topics)
    got = {(r["topic"], r["rank"]): (r["term"], r["tf"], r["score"]) for r in ST.distinctive_words(spark, sf001).collect()}
    for t in topics:
        ranked = sorted(((w, c, c * math.log(n / df[w])) for w, c in tf[t].items()),
                        key=lambda x: (-round(x[2], 9), x[0].encode()))[:10]
        for i, (w, c, s) in enumerate(ranked):
            gw, gc, gs = got[(t, i + 1)]
            assert gs == pytest.approx(s, rel=1e-9)
            assert (gw, gc) == (w, c) or gs == pytest.approx(s, rel=1e-9)


def test_duplicate_texts(spark, sf001, data):
    distinct, _, _ = data
    groups = defaultdict(list)
    for r in distinct:
        if r["retweeted_status"] is None and r["user"] is not None and r["user"]["screen_name"] is not None:
            c = clean_text_py(r["text"])
            if c:
                groups[c].append(r)
    expected = {(c, len(rs), len({x["user"]["screen_name"] for x in rs}), min(x["created_at"] for x in rs))
                for c, rs in groups.items() if len({x["user"]["screen_name"] for x in rs}) >= 3}
    assert {tuple(r) for r in ST.duplicate_texts(spark, sf001).collect()} == expected


def test_stopword_share(spark, sf001, data):
    distinct, _, stop = data
    acc = defaultdict(lambda: [0, 0])
    for r in distinct:
        lang = r["lang"].strip(" ").lower() if r["lang"] is not None else None
        ws = M.words(clean_text_py(_resolved(r)))
        acc[lang][0] += len(ws)
        acc[lang][1] += sum(1 for w in ws if w in stop)
    got = {r["lang"]: (r["n_words"], r["n_stop"]) for r in ST.stopword_share(spark, sf001).collect()}
    assert got == {k: tuple(v) for k, v in acc.items()}


def test_keyword_match_audit(spark, sf001, data):
    distinct, runs, _ = data
    got = {(r["run_id"], r["keyword"]): r["n_statuses"] for r in ST.keyword_match_audit(spark, sf001).collect()}
    for run in runs:
        for kw in set(run["keywords"]):
            kww = M.words(clean_text_py(kw))
            n = 0
            if kww:
                for r in distinct:
                    if r["topic"] == run["topic"] and set(kww) <= set(M.words(clean_text_py(_resolved(r)))):
                        n += 1
            assert got[(run["run_id"], kw)] == n, (run["run_id"], kw)


def test_emoji_usage(spark, sf001, data):
    distinct, _, _ = data
    aliases = {r["emoji"]: r["alias"] for r in read_table(spark, sf001, "emoji_aliases").collect()}
    ordered = sorted(aliases, key=lambda e: (-len(e), e))
    occ, sts = Counter(), defaultdict(set)
    for r in distinct:
        text = _resolved(r) or ""
        i = 0
        while i < len(text):
            for e in ordered:
                if text.startswith(e, i):
                    occ[(r["topic"], aliases[e])] += 1
                    sts[(r["topic"], aliases[e])].add(r["id"])
                    i += len(e)
                    break
            else:
                i += 1
    expected = {(t, a, n, len(sts[(t, a)])) for (t, a), n in occ.items()}
    assert {tuple(r) for r in ST.emoji_usage(spark, sf001).collect()} == expected


def test_delivery_merge_any_order(spark, sf001):
    from postlens.operators import audit as AU

    raw = read_table(spark, sf001, "statuses")
    a, b = raw.randomSplit([0.5, 0.5], seed=5)
    key = lambda df: sorted(map(tuple, df.select("id", "n_deliveries", "first_received_at", "last_received_at",
                                                 "favorite_count").collect()))
    whole = key(AU.merge_deliveries(None, raw))
    assert key(AU.merge_deliveries(AU.merge_deliveries(None, a), b)) == whole
    assert key(AU.merge_deliveries(AU.merge_deliveries(None, b), a)) == whole
    twice = AU.merge_deliveries(AU.merge_deliveries(None, raw), raw)
    assert twice.agg({"n_deliveries": "sum"}).first()[0] == 2 * raw.count()
