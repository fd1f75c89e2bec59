"""Physical plans keep the properties the jobs are designed for."""

import contextlib
import io

import pytest

from postlens.plans import analytics as A
from postlens.plans import producer as PD
from postlens.plans import sentiment as SE
from postlens.plans import statuses as ST


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_topic_and_range_reach_the_scan(spark, sf001):
    p = plan(A.top_hashtags_range(spark, sf001))
    assert "PushedFilters" in p and "EqualTo(topic,matchday)" in p
    assert "GreaterThan(created_at" in p and "LessThan(created_at" in p


def test_top_k_without_global_sort(spark, sf001):
    p = plan(A.top_hashtags(spark, sf001))
    assert "TakeOrderedAndProject" in p
    assert "rangepartitioning" not in p.lower()


def test_per_topic_top_k_limits_before_shuffle(spark, sf001):
    p = plan(A.top_hashtags_by_topic(spark, sf001))
    assert p.count("WindowGroupLimit") >= 2


def test_columns_are_pruned(spark, sf001):
    p = plan(A.tweet_count(spark, sf001))
    scan = p[p.index("Scan parquet"):]
    read_schema = scan[scan.index("ReadSchema"):].splitlines()[0]
    assert "text" not in read_schema and "user_name" not in read_schema


def test_run_filter_is_a_broadcast_semi_join(spark, sf001):
    p = plan(PD.ingest_statuses(spark, sf001))
    assert "BroadcastHashJoin LeftSemi" in p
    assert p.count("hashpartitioning(id") == 1


@pytest.mark.parametrize("fn", [SE.score_sentiment, SE.lexicon_hits, SE.score_sentiment_full,
                                ST.emoji_usage, PD.clean_text, ST.author_sessions])
def test_no_python_evaluation(spark, sf001, fn):
    p = plan(fn(spark, sf001))
    assert "EvalPython" not in p and "PythonUDF" not in p and "ArrowEvalPython" not in p


def test_scoring_adds_no_shuffle_to_posts(spark, sf001):
    posts = plan(PD.ingest_statuses(spark, sf001))
    scored = plan(SE.score_sentiment(spark, sf001))
    assert scored.count("Exchange") == posts.count("Exchange")
