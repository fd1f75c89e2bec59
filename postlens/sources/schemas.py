"""Declared schemas of every table the jobs read or write. Nothing is inferred."""

from pyspark.sql import types as T

_USER = T.StructType([T.StructField("screen_name", T.StringType())])

STATUSES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user", _USER),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("mentions", T.ArrayType(T.StringType())),
    T.StructField("retweeted_status", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("user", _USER),
        T.StructField("favorite_count", T.LongType()),
        T.StructField("retweet_count", T.LongType()),
    ])),
])

CHANNEL_MESSAGES = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

PROFILES = T.StructType([
    T.StructField("screen_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("followers_count", T.LongType()),
])

TOPIC_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("langs", T.ArrayType(T.StringType())),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("stopped_at", T.TimestampType()),
])

STOPWORD_LINES = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

LEXICON_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

EMOJI_ALIASES = T.StructType([
    T.StructField("emoji", T.StringType()),
    T.StructField("alias", T.StringType()),
])

STORED_TWEETS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
])

STORED_COUNTS = T.StructType([
    T.StructField("created_at", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("frequency", T.LongType()),
])

STORED_SENTIMENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("like_pct", T.DoubleType()),
    T.StructField("sad_pct", T.DoubleType()),
    T.StructField("angry_pct", T.DoubleType()),
    T.StructField("hilarious_pct", T.DoubleType()),
    T.StructField("neutral", T.IntegerType()),
])

POSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("is_retweet", T.BooleanType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("mentions", T.ArrayType(T.StringType())),
    T.StructField("clean", T.StringType()),
    T.StructField("tokens", T.ArrayType(T.StringType())),
])

#: Landed and stored tables by name.
TABLES = {
    "statuses": STATUSES,
    "channel_messages": CHANNEL_MESSAGES,
    "profiles": PROFILES,
    "topic_runs": TOPIC_RUNS,
    "stopword_lines": STOPWORD_LINES,
    "lexicon_lines": LEXICON_LINES,
    "emoji_aliases": EMOJI_ALIASES,
    "stored_tweets": STORED_TWEETS,
    "stored_hashtags": STORED_COUNTS,
    "stored_words": STORED_COUNTS,
    "stored_mentions": STORED_COUNTS,
    "stored_sentiment": STORED_SENTIMENT,
}
