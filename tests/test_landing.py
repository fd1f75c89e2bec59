"""Landing directories by path and URI, appends that keep earlier rows, and final line breaks."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from postlens.plans import sentiment
from postlens.sources import wordlists
from postlens.sources.channels import tweet_fields


@pytest.fixture()
def landing(sf001, scratch):
    """A folder whose statuses are a directory of files, as a feed lands them."""
    for name in os.listdir(sf001):
        if name != "statuses.parquet":
            os.symlink(f"{sf001}/{name}", f"{scratch}/{name}")
    os.mkdir(f"{scratch}/statuses.parquet")
    shutil.copy(f"{sf001}/statuses.parquet", f"{scratch}/statuses.parquet/part-0.parquet")
    return scratch


def test_appends_keep_earlier_rows(spark, sf001, landing, scratch):
    target = f"{scratch}/scores"
    sentiment.append_scores(spark, sf001, target)
    rows = spark.read.parquet(target).count()
    sentiment.append_scores(spark, landing, target)
    sentiment.append_scores(spark, landing, target)
    assert spark.read.parquet(target).count() == 2 * rows
    other = f"{scratch}/backfill"
    sentiment.append_backfill(spark, sf001, other)
    first = spark.read.parquet(other).count()
    sentiment.append_backfill(spark, sf001, other)
    assert first == spark.read.parquet(other).count() == sentiment.backfill_missing_sentiment(spark, sf001).count() > 0


def test_only_one_carriage_return_goes(spark):
    # Made-up lines with repeated line ends.
    lines = spark.createDataFrame([(1, "the\r\r"), (2, "of\r")], "line_no int, line string")
    assert {r["word"] for r in wordlists.load_stopwords(lines).collect()} == {"the\r", "of"}


def test_counter_with_line_break_is_malformed(spark):
    # A made-up message whose last counter ends in a line break.
    value = "£&€".join(["text", "2026-03-02 10:00:00.000", "ann", "topic", "1", "5\n"])
    fields = tweet_fields(F.col("value"))
    row = spark.createDataFrame([(value,)], "value string").select(*[c.alias(k) for k, c in fields.items()]).first().asDict()
    assert 5 not in row.values() and 1 in row.values()


def test_large_stop_list(spark):
    words = spark.range(60_000).select(F.concat(F.lit("w"), "id").alias("word"))
    assert len(wordlists.stopword_list(words)) == 60_000
