"""Quarantine of unusable deliveries, and hashtag counts from sketches."""

import os

from pyspark.sql import functions as F

from postlens.operators.hashtags import approx_top_hashtags
from postlens.plans import statuses as ST
from postlens.sources.tables import read_table


def test_every_delivery_passes_or_is_quarantined(spark, odd, scratch):
    quarantine = os.path.join(scratch, "quarantine")
    landed = read_table(spark, odd, "statuses")
    for _ in range(2):
        usable = ST.usable_statuses(spark, odd, quarantine)
    failed = spark.read.schema(read_table(spark, odd, "statuses").schema.add("reason", "string")).parquet(quarantine)
    assert failed.where("reason IS NULL").isEmpty() and failed.count() > 0
    both = usable.union(failed.select(usable.columns))
    assert both.exceptAll(landed).isEmpty() and landed.exceptAll(both).isEmpty()


def test_sketched_counts_stay_within_tolerance(spark):
    # 300,000 made-up hashtags of one topic: a few common ones among 100,000 that are rare.
    tag = "concat('t', cast(if(id % 3 = 0, pow(rand(4), 4) * 30, 100 + rand(5) * 100000) as int))"
    rows = spark.range(300_000).selectExpr("'x' AS topic", f"array({tag}) AS hashtags").checkpoint()
    exact = {r["t"]: r["count"] for r in rows.groupBy(F.col("hashtags")[0].alias("t")).count().collect()}
    tenth = sorted(exact.values())[-10]
    got = {r["term"]: r["frequency"] for r in approx_top_hashtags(rows).collect()}
    assert len(got) == 10
    for term, n in got.items():
        assert abs(n - exact[term]) <= 300 and exact[term] >= tenth - 600
    assert {t for t, n in exact.items() if n > tenth + 600} <= set(got)
