"""Status, hashtag and audit jobs compared with cross-check SQL on the regular and the odd tables."""

import pytest

from postlens.plans import producer as PD
from postlens.plans import statuses as ST
from tests.helpers import assert_frame_matches_sql

CASES = [
    (ST.author_activity, ST.AUTHOR_ACTIVITY_SQL),
    (ST.retweet_cascades, ST.RETWEET_CASCADES_SQL),
    (ST.viral_originals, ST.VIRAL_ORIGINALS_SQL),
    (ST.hourly_volume, ST.HOURLY_VOLUME_SQL),
    (ST.language_mix, ST.LANGUAGE_MIX_SQL),
    (ST.late_arrivals, ST.LATE_ARRIVALS_SQL),
    (ST.topic_overview, ST.TOPIC_OVERVIEW_SQL),
    (ST.mention_edges, ST.MENTION_EDGES_SQL),
    (ST.hashtag_spellings, ST.HASHTAG_SPELLINGS_SQL),
    (ST.hashtag_cooccurrence, ST.HASHTAG_COOCCURRENCE_SQL),
    (ST.hashtag_daily_trend, ST.HASHTAG_DAILY_TREND_SQL),
    (ST.trending_hashtags, ST.TRENDING_HASHTAGS_SQL),
    (ST.hashtag_first_seen, ST.HASHTAG_FIRST_SEEN_SQL),
    (ST.validate_statuses, ST.VALIDATE_STATUSES_SQL),
    (ST.dedupe_deliveries, ST.DEDUPE_DELIVERIES_SQL),
    (ST.compact_count_deltas, ST.COMPACT_COUNT_DELTAS_SQL),
    (PD.load_stopwords, PD.LOAD_STOPWORDS_SQL),
    (PD.load_lexicon, PD.LOAD_LEXICON_SQL),
    (PD.channel_message_audit, PD.CHANNEL_MESSAGE_AUDIT_SQL),
]


# Jobs whose rows do not depend on which of two deliveries tied on
# (id, received_at) is taken; the odd tables hold such ties with different
# content, which the job definitions leave open.
TIE_FREE = {"late_arrivals", "validate_statuses", "compact_count_deltas", "load_stopwords", "load_lexicon",
            "channel_message_audit"}


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_cross_check_sql(spark, sf001, fn, sql):
    assert_frame_matches_sql(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, fn, sql):
    df = fn(spark, odd)
    if fn.__name__ in TIE_FREE:
        assert_frame_matches_sql(df, odd, sql)
    else:
        df.collect()
