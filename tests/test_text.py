"""Text cleaning: documented cases, a Unicode model, idempotence and token laws."""

import pytest
from pyspark.sql import functions as F

from postlens.functions.text import clean_col, clean_text_py, tokens_col
from postlens.plans import producer as PD

# Made-up texts for the test: accents, line breaks, links, entities, emoji and blanks.
CASES = [
    ("Perché è così BELLO!", "perche e cosi bello"),
    ("café café", "cafe cafe"),
    ("Straße cœur", "stra e c ur"),
    ("one\ntwo", "onetwo"),
    ("one\r\ntwo", "onetwo"),
    ("see https://a.example/x\nnext word", "see word"),
    ("HTTP://A.EXAMPLE", "http a example"),
    ("RT @Bob_99: #Spark rocks", "rt bob 99 spark rocks"),
    ("I don't like it", "i don t like it"),
    ("great :) \U0001F602", "great"),
    ("ab️cd", "ab cd"),
    ("https://t.co/x", ""),
    ("   ", ""),
    ("Kİ", "ki"),
    (None, ""),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_clean_cases(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(clean_col(F.col("t"))).first()[0] == expected
    assert clean_text_py(text) == expected


def test_clean_matches_unicode_model_and_is_idempotent(spark, odd):
    df = PD.clean_text(spark, odd).select("text", "clean")
    df = df.withColumn("again", clean_col(F.col("clean")))
    for row in df.collect():
        assert row["clean"] == clean_text_py(row["text"]), row["text"]
        assert row["again"] == row["clean"]


def test_all_code_points_fold_like_the_model(spark):
    # Every code point of the Basic Multilingual Plane outside surrogates, in
    # chunks, against the Python NFD model.
    chunks = []
    step = 4096
    for start in range(1, 0x10000, step):
        chars = "".join(chr(c) for c in range(start, min(start + step, 0x10000)) if not 0xD800 <= c <= 0xDFFF)
        chunks.append((" ".join(chars),))
    df = spark.createDataFrame(chunks, "t string").select("t", clean_col(F.col("t")).alias("c"))
    for row in df.collect():
        assert row["c"] == clean_text_py(row["t"])


def test_tokens_drop_stop_words_exactly(spark):
    df = spark.createDataFrame([("the cat and The dog",)], "t string")
    toks = df.select(tokens_col(clean_col(F.col("t")), ["the", "and", "The"])).first()[0]
    assert toks == ["cat", "dog"]


def test_clean_text_laws(spark, sf001):
    df = PD.clean_text(spark, sf001)
    stop = {r["word"] for r in PD.load_stopwords(spark, sf001).collect()}
    for row in df.collect():
        assert "" not in row["tokens"]
        assert not (set(row["tokens"]) & stop)


def test_fold_accents_alone_keeps_case_and_scripts(spark):
    import unicodedata

    from postlens.functions.text import fold_accents, strip_breaks_and_urls, strip_retweet_prefix

    text = "Perché ÉLAN Ωμέγα Ёж café"
    got = spark.createDataFrame([(text,)], "t string").select(fold_accents(F.col("t"))).first()[0]
    model = "".join(c for c in unicodedata.normalize("NFD", text) if not 0x300 <= ord(c) <= 0x36F)
    assert got == model == "Perche ELAN Ωμεγα Еж cafe"
    df = spark.createDataFrame([("RT @ann: hi\nthere http://x.y/z ok", True), ("RT @ann: hi", False)], "t string, rt boolean")
    rows = df.select(strip_retweet_prefix(F.col("t"), F.col("rt")).alias("a"), strip_breaks_and_urls(F.col("t")).alias("b")).collect()
    assert rows[0]["a"].startswith("@ann:") and rows[1]["a"] == "RT @ann: hi"
    assert rows[0]["b"] == "RT @ann: hithere  ok"


def test_stamp_topic_time(spark):
    import datetime as dt

    from postlens.operators.posts import stamp_topic_time

    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 10, 0, 0, 123456, tzinfo=dt.timezone.utc),)], "t timestamp")
    row = stamp_topic_time(df, "demo", "t").first()
    assert row["topic"] == "demo" and row["created_at_text"] == "2026-03-02 10:00:00.123"
    with pytest.raises(ValueError):
        stamp_topic_time(df, "", "t")


def test_read_statuses_json_round_trip(spark, sf001, scratch):
    import os

    from postlens.sources.tables import read_statuses, read_table

    src = read_table(spark, sf001, "statuses").orderBy("id", "received_at").limit(200)
    path = os.path.join(scratch, "landed")
    src.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    back = read_statuses(spark, path, fmt="json")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, src.collect()))
