"""The collector's five channels: routing posts to messages, and parsing landed messages.

Channel payloads are delimiter-packed strings. ``tweet`` joins text, time,
author, topic, likes and retweets with ``£&€``; ``hashtags``, ``mentions``,
``top-words`` and ``sentiment`` put a term part, ``;`` and the topic.
Inside the engine every field is a real column; parsing splits at the first
``;`` (topics may hold more) and takes the last five ``£&€`` fields (texts may
hold the delimiter), and malformed messages are quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.timecols import utc_day

TWEET_SEP = "£&€"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
CHANNELS = ("tweet", "top-words", "hashtags", "mentions", "sentiment")
MESSAGE_KEY = ("channel", "kafka_partition", "kafka_offset")


def format_time(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` in UTC, independent of the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), TIME_FORMAT)


def route_messages(posts: DataFrame) -> DataFrame:
    """``(channel, key, value)``: 3 + hashtags + mentions messages per post.

    One pass over the posts: the per-post message list is built as an array of
    structs and exploded, so no shuffle is involved.
    """
    words = F.concat(F.array_join(F.transform("tokens", lambda t: F.concat(t, F.lit(" "))), ""), F.lit(";"), F.col("topic"))
    key = F.col("id").cast("string")
    tweet = F.concat_ws(
        TWEET_SEP,
        F.col("text"),
        format_time(F.col("created_at")),
        F.coalesce(F.col("user_name"), F.lit("")),
        F.col("topic"),
        F.col("like_count").cast("string"),
        F.col("retweet_count").cast("string"),
    )

    def msg(channel: str, k: Column, v: Column) -> Column:
        return F.struct(F.lit(channel).alias("channel"), k.alias("key"), v.alias("value"))

    fixed = F.array(
        msg("tweet", key, tweet),
        msg("top-words", key, words),
        msg("sentiment", F.col("lang"), words),
    )
    tags = F.transform(
        F.filter(F.coalesce("hashtags", F.array().cast("array<string>")), lambda t: t.isNotNull()),
        lambda t: msg("hashtags", key, F.concat(F.lower(t), F.lit(";"), F.col("topic"))),
    )
    ments = F.transform(
        F.filter(F.coalesce("mentions", F.array().cast("array<string>")), lambda m: m.isNotNull()),
        lambda m: msg("mentions", key, F.concat(m, F.lit(";"), F.col("topic"))),
    )
    return posts.select(F.inline(F.concat(fixed, tags, ments)))


def write_messages(messages: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Publish messages: a Kafka sink (``fmt='kafka'``, channel as topic) or a file sink partitioned by channel."""
    opts = dict(options or {})
    if fmt == "kafka":
        out = messages.select(F.col("channel").alias("topic"), "key", "value")
        out.write.format("kafka").options(**opts).save()
        return
    messages.write.mode("append").options(**opts).partitionBy("channel").format(fmt).save(target)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message: rows equal in (channel, partition, offset) are copies of one message."""
    return messages.dropDuplicates(list(MESSAGE_KEY))


def tweet_fields(value: Column) -> dict[str, Column]:
    """Fields of a ``tweet`` payload (text may itself contain the delimiter)."""
    parts = F.split(value, TWEET_SEP, -1)
    n = F.size(parts)
    text = F.array_join(F.slice(parts, 1, F.greatest(n - 5, F.lit(1))), TWEET_SEP)

    def last(i: int) -> Column:
        return F.get(parts, n - i)

    stamp = last(5)
    ts_ok = stamp.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}\\z")
    created = F.when(ts_ok, F.try_to_timestamp(F.concat(stamp, F.lit(" +0000")), F.lit(TIME_FORMAT + " Z")))

    def counter(c: Column) -> Column:
        return F.when(c.rlike("^[+-]?[0-9]+\\z"), c.try_cast("bigint"))

    return {
        "n_fields": n,
        "text": text,
        "created_at": created,
        "user_name": last(4),
        "topic": last(3),
        "like_count": counter(last(2)),
        "retweet_count": counter(last(1)),
    }


def tweet_problem(value: Column) -> Column:
    """Reason a ``tweet`` payload is malformed, or null when it parses."""
    f = tweet_fields(value)
    return (
        F.when(value.isNull(), "null value")
        .when(f["n_fields"] < 6, "too few fields")
        .when(f["created_at"].isNull(), "bad time")
        .when(f["like_count"].isNull() | f["retweet_count"].isNull(), "bad counter")
    )


def term_problem(value: Column) -> Column:
    """Reason a ``term;topic`` payload is malformed, or null when it parses."""
    return F.when(value.isNull(), "null value").when(~value.contains(";"), "no separator")


def message_problem() -> Column:
    """Reason any landed message is malformed, by channel."""
    return F.when(F.col("channel") == "tweet", tweet_problem(F.col("value"))).otherwise(term_problem(F.col("value")))


def parse_tweet_messages(messages: DataFrame) -> DataFrame:
    """Typed tweet rows of the well-formed ``tweet`` messages, one per message."""
    tweets = distinct_messages(messages.where(F.col("channel") == "tweet"))
    f = tweet_fields(F.col("value"))
    ok = tweets.where(tweet_problem(F.col("value")).isNull())
    return ok.select(
        "kafka_partition", "kafka_offset", f["created_at"].alias("created_at"), f["topic"].alias("topic"),
        f["text"].alias("text"), f["user_name"].alias("user_name"),
        f["like_count"].alias("like_count"), f["retweet_count"].alias("retweet_count"),
    )


def quarantine(messages: DataFrame) -> DataFrame:
    """Malformed messages with their reason (one row per message)."""
    return distinct_messages(messages).withColumn("reason", message_problem()).where(F.col("reason").isNotNull())


def split_term_messages(messages: DataFrame) -> DataFrame:
    """``(channel, kafka_partition, kafka_offset, kafka_ts, key, term, topic)`` of well-formed ``term;topic`` messages."""
    pos = F.instr(F.col("value"), ";")
    ok = messages.where(F.col("value").isNotNull() & (pos > 0))
    return ok.select(
        "channel", "kafka_partition", "kafka_offset", "kafka_ts", "key",
        F.substring(F.col("value"), F.lit(1), pos - 1).alias("term"),
        F.expr("substr(value, instr(value, ';') + 1)").alias("topic"),
    )


def channel_audit(messages: DataFrame) -> DataFrame:
    """Per channel: landed rows, distinct messages, malformed messages and messages with a null key."""
    per_msg = messages.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.first("value").alias("value"), F.first("key", ignorenulls=False).alias("key")
    )
    flagged = per_msg.withColumn("bad", message_problem().isNotNull())
    return flagged.groupBy("channel").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("bad"), 1)).alias("n_malformed"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("n_null_key"),
    )


def reconcile_channels(messages: DataFrame) -> DataFrame:
    """``(topic, day, n_tweets, n_top_words, n_sentiments, n_missing)``: messages lost on the way, by topic and publishing day.

    Every status leaves one message in each of three channels, so the fullest
    channel says how many there should be. Malformed messages count as lost and
    copies once. Only the topic and day of a message are shuffled, not its text.
    """
    after = F.expr("substr(value, instr(value, ';') + 1)")
    topic = F.when(F.col("channel") == "tweet", tweet_fields(F.col("value"))["topic"]).otherwise(after)
    usable = messages.where(F.col("channel").isin("tweet", "top-words", "sentiment") & message_problem().isNull())
    each = distinct_messages(usable.select(*MESSAGE_KEY, topic.alias("topic"), utc_day(F.col("kafka_ts")).alias("day")))
    names = {"n_tweets": "tweet", "n_top_words": "top-words", "n_sentiments": "sentiment"}
    counts = each.groupBy("topic", "day").agg(*[F.count_if(F.col("channel") == channel).alias(name) for name, channel in names.items()])
    return counts.withColumn("n_missing", 3 * F.greatest(*names) - F.col("n_tweets") - F.col("n_top_words") - F.col("n_sentiments"))
