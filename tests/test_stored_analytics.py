"""Stored-table questions compared with cross-check SQL, on the regular and the odd tables."""

import pytest

from postlens.plans import analytics as A
from tests.helpers import assert_frame_matches_sql

CASES = [
    ("tweet_count", A.TWEET_COUNT_SQL),
    ("tweet_count_range", A.TWEET_COUNT_RANGE_SQL),
    ("hashtag_totals", A.HASHTAG_TOTALS_SQL),
    ("word_totals", A.WORD_TOTALS_SQL),
    ("mention_totals", A.MENTION_TOTALS_SQL),
    ("top_hashtags", A.TOP_HASHTAGS_SQL),
    ("top_hashtags_range", A.TOP_HASHTAGS_RANGE_SQL),
    ("top_words", A.TOP_WORDS_SQL),
    ("top_words_range", A.TOP_WORDS_RANGE_SQL),
    ("top_user", A.TOP_USER_SQL),
    ("top_user_range", A.TOP_USER_RANGE_SQL),
    ("top_tweet", A.TOP_TWEET_SQL),
    ("top_tweet_range", A.TOP_TWEET_RANGE_SQL),
    ("top_hashtags_by_topic", A.TOP_HASHTAGS_BY_TOPIC_SQL),
    ("top_tweet_by_topic", A.TOP_TWEET_BY_TOPIC_SQL),
    ("vocabulary_size", A.VOCABULARY_SIZE_SQL),
    ("sentiment_totals", A.SENTIMENT_TOTALS_SQL),
    ("sentiment_summary", A.SENTIMENT_SUMMARY_SQL),
    ("sentiment_summary_range", A.SENTIMENT_SUMMARY_RANGE_SQL),
    ("merge_profiles", A.MERGE_PROFILES_SQL),
    ("enrich_top_user", A.ENRICH_TOP_USER_SQL),
    ("top_mentioned_profiles", A.TOP_MENTIONED_PROFILES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_cross_check_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    df = getattr(A, name)(spark, folder)
    assert_frame_matches_sql(df, folder, sql)


def test_unknown_topic(spark, sf001):
    assert A.tweet_count(spark, sf001, topic="no such topic").collect()[0]["n_tweets"] == 0
    assert A.top_hashtags(spark, sf001, topic="no such topic").count() == 0
    row = A.sentiment_summary(spark, sf001, topic="no such topic").collect()[0]
    assert row["like_avg"] is None
    rep = A.topic_report(spark, sf001, topic="no such topic").collect()
    assert len(rep) == 1 and rep[0]["n_tweets"] == 0 and rep[0]["top_hashtags"] == []
    assert rep[0]["top_user"] is None and rep[0]["top_tweet_id"] is None


def test_topic_report_agrees_with_parts(spark, sf001):
    rep = A.topic_report(spark, sf001).collect()[0]
    assert rep["n_tweets"] == A.tweet_count_range(spark, sf001).collect()[0]["n_tweets"]
    assert rep["top_hashtags"] == [r["term"] for r in A.top_hashtags_range(spark, sf001).orderBy("rank").collect()]
    assert rep["top_words"] == [r["term"] for r in A.top_words_range(spark, sf001).orderBy("rank").collect()]
    assert rep["top_user"] == A.top_user_range(spark, sf001).collect()[0]["term"]
    assert rep["top_tweet_id"] == A.top_tweet_range(spark, sf001).collect()[0]["id"]
    full = A.topic_report(spark, sf001, start=None, end=None).collect()[0]
    assert full["n_tweets"] == A.tweet_count(spark, sf001).collect()[0]["n_tweets"]


def test_bounds(spark, sf001):
    from postlens.functions.timebounds import parse_bound
    b = parse_bound("2026-03-09", is_start=True)
    assert b.inclusive and b.at.hour == 0
    assert not parse_bound("2026-03-09 00:00:00.000", is_start=True).inclusive
    assert not parse_bound("2026-03-09", is_start=False).inclusive
    with pytest.raises(ValueError):
        parse_bound("2026-13-09", is_start=True)
    with pytest.raises(ValueError):
        parse_bound("yesterday", is_start=True)
