"""Full-text scoring, message scoring, backfill, channel parsing and count laws against Python models."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from postlens.functions.text import clean_text_py
from postlens.plans import producer as PD
from postlens.plans import sentiment as SE
from postlens.sources.tables import read_table
from tests import models as M

SEP = "£&€"


@pytest.fixture(scope="module")
def lexicon(spark, sf001):
    return [(r["lang"], r["emotion"], r["term"]) for r in PD.load_lexicon(spark, sf001).collect()]


def _approx_row(got, exp):
    for i, e in enumerate(M.EMOTIONS):
        assert got[f"{e}_pct"] == pytest.approx(exp[i], abs=1e-9)
    assert got["neutral"] == exp[4]


def test_score_sentiment_full(spark, sf001, lexicon):
    aliases = {r["emoji"]: r["alias"] for r in read_table(spark, sf001, "emoji_aliases").collect()}
    ordered = sorted(aliases, key=lambda e: (-len(e), e))
    lang_entries = {(l, e, clean_text_py(t)) for l, e, t in lexicon if l is not None}
    lang_entries = [x for x in lang_entries if x[2]]
    any_entries = [x for x in lexicon if x[0] is None]
    got = {r["id"]: r for r in SE.score_sentiment_full(spark, sf001).collect()}
    for p in PD.ingest_statuses(spark, sf001).collect():
        lang = p["lang"].strip(" ").lower() if p["lang"] is not None else None
        h = {}
        if lang is not None:
            h.update(M.hits(M.words(p["clean"]), lang, [x for x in lang_entries if x[0] == lang]))
        raw = [t for t in re.split(r"[ \t\n\x0b\f\r]+", p["text"]) if t]
        i, text = 0, p["text"]
        while i < len(text):
            for e in ordered:
                if text.startswith(e, i):
                    raw.append(aliases[e])
                    i += len(e)
                    break
            else:
                i += 1
        h.update(M.hits(raw, None, any_entries))
        _approx_row(got[p["id"]], M.scores(h))


def test_message_sentiment(spark, sf001, lexicon):
    msgs = read_table(spark, sf001, "channel_messages").where(F.col("channel") == "sentiment").collect()
    seen = {}
    for m in msgs:
        seen.setdefault((m["kafka_partition"], m["kafka_offset"]), m)
    got = {(r["kafka_partition"], r["kafka_offset"]): r for r in SE.message_sentiment(spark, sf001).collect()}
    expected_keys = set()
    for k, m in seen.items():
        if m["value"] is None or ";" not in m["value"]:
            continue
        expected_keys.add(k)
        part, topic = m["value"].split(";", 1)
        lang = m["key"].strip(" ").lower() if m["key"] is not None else None
        g = got[k]
        assert g["topic"] == topic
        _approx_row(g, M.scores(M.hits([t for t in part.split(" ") if t], lang, lexicon)))
    assert set(got) == expected_keys


def test_backfill(spark, sf001, lexicon):
    stop = M.stopwords_from_lines([r["line"] for r in read_table(spark, sf001, "stopword_lines").collect()])
    scored = {r["id"] for r in read_table(spark, sf001, "stored_sentiment").collect()}
    tweets = [t for t in read_table(spark, sf001, "stored_tweets").collect() if t["id"] not in scored]
    got = {r["id"]: r for r in SE.backfill_missing_sentiment(spark, sf001).collect()}
    assert set(got) == {t["id"] for t in tweets}
    for t in tweets:
        toks = [w for w in M.words(clean_text_py(t["text"])) if w not in stop]
        h = {}
        for l, e, term in lexicon:
            ws = term.split(" ")
            c = sum(1 for i in range(len(toks) - len(ws) + 1) if toks[i:i + len(ws)] == ws)
            if c:
                h[(l, e, term)] = c
        _approx_row(got[t["id"]], M.scores(h))


def _parse_tweet(value):
    if value is None:
        return None
    parts = value.split(SEP)
    if len(parts) < 6:
        return None
    stamp, user, topic, likes, rts = parts[-5:]
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}", stamp):
        return None
    try:
        at = dt.datetime.strptime(stamp, "%Y-%m-%d %H:%M:%S.%f")
    except ValueError:
        return None
    out = []
    for c in (likes, rts):
        if not re.fullmatch(r"[+-]?\d+", c) or not -2**63 <= int(c) < 2**63:
            return None
        out.append(int(c))
    return (at, topic, SEP.join(parts[:-5]), user, out[0], out[1])


def test_parse_channel_messages(spark, odd):
    rows = read_table(spark, odd, "channel_messages").where(F.col("channel") == "tweet").collect()
    expected = {}
    for m in rows:
        p = _parse_tweet(m["value"])
        if p is not None:
            expected[(m["kafka_partition"], m["kafka_offset"])] = p
    got = {}
    for r in PD.parse_channel_messages(spark, odd).collect():
        at = r["created_at"].astimezone(dt.timezone.utc).replace(tzinfo=None) if r["created_at"].tzinfo else r["created_at"]
        got[(r["kafka_partition"], r["kafka_offset"])] = (at, r["topic"], r["text"], r["user_name"], r["like_count"],
                                                          r["retweet_count"])
    assert got == expected


def test_rollups_count_every_post(spark, sf001):
    n = PD.ingest_statuses(spark, sf001).count()
    for fn in (SE.sentiment_by_hour, SE.sentiment_by_language):
        assert fn(spark, sf001).agg(F.sum("n_posts")).first()[0] == n


def test_hashtag_sentiment_trend_agrees_with_daily_means(spark, sf001):
    trend = SE.hashtag_sentiment_trend(spark, sf001)
    per_pair = trend.groupBy("topic", "term").agg(F.sum("n_posts").alias("n")).collect()
    overall = {(r["topic"], r["term"]): r["n_posts"] for r in SE.hashtag_sentiment(spark, sf001).collect()}
    assert {(r["topic"], r["term"]): r["n"] for r in per_pair} == overall
    rows = sorted(trend.collect(), key=lambda r: (r["topic"], r["term"], r["day"]))
    for a, b in zip(rows, rows[1:]):
        if (a["topic"], a["term"]) == (b["topic"], b["term"]):
            if (b["day"] - a["day"]).days == 1:
                assert b["like_change"] == pytest.approx(b["like_avg"] - a["like_avg"])
            else:
                assert b["like_change"] is None
