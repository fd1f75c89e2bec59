"""Posts (ingest) and channel messages against a plain-Python model of the producer."""

from collections import Counter

from postlens.plans import producer as PD
from postlens.sources.tables import read_table
from tests import models as M


def _inputs(spark, folder):
    rows = [r.asDict(recursive=True) for r in read_table(spark, folder, "statuses").collect()]
    runs = [r.asDict(recursive=True) for r in read_table(spark, folder, "topic_runs").collect()]
    stop = M.stopwords_from_lines([r["line"] for r in read_table(spark, folder, "stopword_lines").collect()])
    return rows, runs, stop


def test_ingest_matches_model(spark, sf001):
    rows, runs, stop = _inputs(spark, sf001)
    expected = M.posts(rows, runs, stop)
    got = {r["id"]: r.asDict() for r in PD.ingest_statuses(spark, sf001).collect()}
    assert set(got) == set(expected)
    for pid, p in expected.items():
        g = got[pid]
        for key in ("topic", "lang", "text", "user_name", "like_count", "retweet_count", "is_retweet",
                    "hashtags", "mentions", "clean", "tokens"):
            assert g[key] == p[key], (pid, key, g[key], p[key])


def test_ingest_one_row_per_id(spark, odd):
    df = PD.ingest_statuses(spark, odd)
    assert df.count() == df.select("id").distinct().count()


def test_route_messages_law(spark, sf001):
    posts = PD.ingest_statuses(spark, sf001).collect()
    expected = sum(3 + sum(1 for h in p["hashtags"] if h is not None) + sum(1 for m in p["mentions"] if m is not None)
                   for p in posts)
    msgs = PD.route_messages(spark, sf001)
    assert msgs.count() == expected
    by_channel = Counter(r["channel"] for r in msgs.collect())
    assert by_channel["tweet"] == by_channel["top-words"] == by_channel["sentiment"] == len(posts)


def test_routed_tweets_parse_back(spark, sf001, scratch):
    """Messages routed by the producer parse back into the same tweet fields."""
    from pyspark.sql import functions as F

    from postlens.sources import channels as C

    msgs = PD.route_messages(spark, sf001).where(F.col("channel") == "tweet")
    landed = msgs.select("channel", F.lit(0).alias("kafka_partition"),
                         F.monotonically_increasing_id().alias("kafka_offset"),
                         F.current_timestamp().alias("kafka_ts"), "key", "value")
    parsed = C.parse_tweet_messages(landed).select("text", "user_name", "topic", "like_count", "retweet_count")
    posts = PD.ingest_statuses(spark, sf001).select(
        "text", F.coalesce("user_name", F.lit("")).alias("user_name"), "topic", "like_count", "retweet_count")
    assert sorted(map(tuple, parsed.collect())) == sorted(map(tuple, posts.collect()))


def test_parse_channel_messages_rules(spark):
    from postlens.sources import channels as C

    sep = "£&€"
    # Made-up messages for the test: a text holding the delimiter, a bad
    # counter, a bad time, too few fields, a null value and a repeated copy.
    rows = [
        ("tweet", 0, 1, None, "1", f"a{sep}b{sep}2026-03-02 10:00:00.123{sep}ann{sep}t;x{sep}5{sep}-2"),
        ("tweet", 0, 2, None, "2", f"x{sep}2026-03-02 10:00:00.123{sep}ann{sep}t{sep}NaN{sep}0"),
        ("tweet", 0, 3, None, "3", f"x{sep}2026-03-02 10:00:00{sep}ann{sep}t{sep}1{sep}0"),
        ("tweet", 0, 4, None, "4", f"x{sep}ann{sep}t{sep}1{sep}0"),
        ("tweet", 0, 5, None, "5", None),
        ("tweet", 0, 1, None, "1", f"a{sep}b{sep}2026-03-02 10:00:00.123{sep}ann{sep}t;x{sep}5{sep}-2"),
        ("tweet", 0, 6, None, "6", f"{sep}2026-03-02 10:00:00.123{sep}{sep}t{sep}99999999999999999999{sep}0"),
    ]
    df = spark.createDataFrame(rows, "channel string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
                                     "key string, value string")
    out = C.parse_tweet_messages(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["text"], r["user_name"], r["topic"], r["like_count"], r["retweet_count"]) == (f"a{sep}b", "ann", "t;x", 5, -2)
    assert r["created_at"].isoformat().startswith("2026-03-02T10:00:00.123")


def test_message_file_sink_round_trip(spark, sf001, scratch):
    import os

    from pyspark.sql import functions as F

    from postlens.sources import channels as C
    from postlens.sources.tables import read_messages

    msgs = PD.route_messages(spark, sf001)
    landed = msgs.select("channel", F.lit(0).alias("kafka_partition"), F.monotonically_increasing_id().alias("kafka_offset"),
                         F.current_timestamp().alias("kafka_ts"), "key", "value")
    target = os.path.join(scratch, "messages")
    C.write_messages(landed, target)
    back = read_messages(spark, target, channels=["tweet", "hashtags"])
    assert back.where(F.col("channel") == "tweet").count() == msgs.where(F.col("channel") == "tweet").count()
    assert back.where(F.col("channel") == "hashtags").count() == msgs.where(F.col("channel") == "hashtags").count()
    assert back.where(~F.col("channel").isin("tweet", "hashtags")).count() == 0
    assert C.quarantine(back).count() == 0
