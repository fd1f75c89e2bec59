"""Campaigns, events, gaps, reach, alerts and erasure against SQL, brute force and their laws."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_frame_matches_sql
from postlens.operators import campaigns, erasure, timeline
from postlens.plans import monitoring as M
from postlens.sources import schemas
from postlens.sources.tables import read_table
from postlens.streaming import alerts

T0 = dt.datetime(2026, 3, 2)


@pytest.mark.parametrize("job", ["event_timeline", "collection_gaps", "daily_reach", "early_viral_alerts", "erase_authors"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, job, folder):
    folder = os.path.join(data_root, folder)
    assert_frame_matches_sql(getattr(M, job)(spark, folder), folder, getattr(M, f"{job.upper()}_SQL"))


def _statuses(spark, rows):
    """Statuses from made-up (id, topic, created_at, author, text) rows."""
    frame = spark.createDataFrame(rows, "id long, topic string, created_at timestamp, author string, text string")
    given = {"id", "topic", "created_at", "text"}
    cols = [F.col(f.name) if f.name in given else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.STATUSES.fields]
    return frame.select(*cols, "author").withColumn("user", F.struct(F.col("author").alias("screen_name"))).withColumn(
        "received_at", F.col("created_at")).drop("author")


def test_coordinated_accounts_match_all_pairs(spark):
    # Made-up campaign posts; some lie exactly an hour apart.
    rng = random.Random(5)
    texts = [f"vote for number {w} now please" for w in "one two three four five six".split()]
    rows = [(i, "t", T0 + dt.timedelta(minutes=30 * rng.randrange(400), microseconds=rng.choice([0, 0, 1])),
             rng.choice(["Ann", "ann", "bo", "cy", "dee", "eve", "flo", "gus", "hal", None, ""]), rng.choice(texts) + rng.choice(["", " !", "  "]))
            for i in range(120)] + [(900, "t", T0, "ann", "too short"), (901, "t", T0, "bo", "too short")]
    got = {r[0]: tuple(r)[1:] for r in campaigns.coordinated_accounts(_statuses(spark, rows + rows[:20])).collect()}
    posts = [(r[2], r[3].lower(), r[4].strip(" !")) for r in rows if r[3] and "short" not in r[4]]
    near = {(a[1], b[1], a[2]) for a in posts for b in posts
            if a[1] != b[1] and a[2] == b[2] and abs(a[0] - b[0]) <= dt.timedelta(hours=1)}
    group = {a: a for a, _, _ in near}
    for _ in group:
        for a, b, _ in near:
            group[a] = group[b] = min(group[a], group[b])
    sizes = {g: sum(x == g for x in group.values()) for g in group.values()}
    assert got == {a: (g, sizes[g], len({t for x, _, t in near if x == a})) for a, g in group.items()}


def test_text_from_very_many_accounts_gives_a_row_each(spark):
    posts = spark.range(100_000).selectExpr("'x' AS text", "concat('user', id) AS account", "id * 1000 AS at")
    shared = campaigns.shared_moments(posts, 3_600_000_000)
    assert shared.count() == 100_000 and shared.select("leader").distinct().count() == 1


def test_hours_without_statuses_count_as_zero(spark):
    # Ten made-up statuses in one hour of the second day and in one of the fifth, nothing between.
    hours = [(0, 1), (30, 10), (31, 10), (100, 10)]
    rows = [(h * 100 + i, "t", T0 + dt.timedelta(hours=h), "a", "x") for h, n in hours for i in range(n)]
    got = timeline.event_timeline(_statuses(spark, rows)).orderBy("event_start").collect()
    assert [(r["event_start"], r["event_end"], r["n_statuses"]) for r in got] == [
        (T0 + dt.timedelta(hours=30), T0 + dt.timedelta(hours=32), 20), (T0 + dt.timedelta(hours=100), T0 + dt.timedelta(hours=101), 10)]


def test_later_profile_never_changes_an_earlier_day(spark, sf001):
    statuses, profiles = read_table(spark, sf001, "statuses"), read_table(spark, sf001, "profiles")
    cut = dt.datetime(2026, 3, 12)
    early = M.profiles.daily_reach(statuses, profiles.where(F.col("fetched_at") < cut)).where(F.col("day") < cut.date())
    whole = M.profiles.daily_reach(statuses, profiles).where(F.col("day") < cut.date())
    assert early.count() and early.exceptAll(whole).isEmpty() and whole.exceptAll(early).isEmpty()


@pytest.mark.parametrize("order", ["received_at", "backwards"])
def test_alerts_do_not_depend_on_batches_or_restarts(spark, sf001, scratch, order):
    landing, target, ckpt = (os.path.join(scratch, d) for d in ("landing", "tables", "ckpt"))
    table = read_table(spark, sf001, "statuses").withColumn("part", F.ntile(4).over(
        M.timeline.Window.orderBy(F.col("received_at").desc() if order == "backwards" else F.col("received_at"))))
    for part in range(1, 5):
        table.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(os.path.join(landing, "statuses.parquet"))
        if part % 2 == 0:
            alerts.early_viral_alerts(spark, landing, target, ckpt, max_files_per_trigger=1, merge_at=2)
    assert_frame_matches_sql(alerts.read_alerts(spark, target), sf001, M.EARLY_VIRAL_ALERTS_SQL)


def test_corrected_time_withdraws_an_alert(spark, scratch):
    landing, target, ckpt = (os.path.join(scratch, d) for d in ("landing", "tables", "ckpt"))
    post = _statuses(spark, [(1, "t", T0 + dt.timedelta(days=5), "a", "x")])
    shared = _statuses(spark, [(i, "t", T0 + dt.timedelta(days=5, hours=i), "b", "x") for i in (2, 3, 4)])
    original = F.lit(1).cast("long")
    shape = schemas.STATUSES["retweeted_status"].dataType
    shared = shared.withColumn("retweeted_status", F.struct(*[
        (original if f.name == "id" else F.lit(None).cast(f.dataType)).alias(f.name) for f in shape.fields]))
    for rows, wanted in ((shared, []), (post, [(1, 3)]), (_statuses(spark, [(1, "t", T0, "a", "x")]), [])):
        rows.coalesce(1).write.mode("append").parquet(os.path.join(landing, "statuses.parquet"))
        alerts.early_viral_alerts(spark, landing, target, ckpt)
        assert [(r["original_id"], r["n_early"]) for r in alerts.read_alerts(spark, target).collect()] == wanted


def test_erasure_stopped_between_tables_is_repeated_whole(spark, odd, scratch, monkeypatch):
    names = ["CIVIC_watch", "dailyfeedbot", "dailyfeedbot"]
    publish = erasure.publish_pointer

    def stop(*args):
        raise RuntimeError("stopped before the new version was published")

    monkeypatch.setattr(erasure, "publish_pointer", stop)
    with pytest.raises(RuntimeError):
        erasure.erase_authors(spark, odd, scratch, names)
    assert erasure.current_folder(spark, odd, scratch) == odd
    monkeypatch.setattr(erasure, "publish_pointer", publish)
    assert_frame_matches_sql(erasure.erase_authors(spark, odd, scratch, names), odd, M.ERASE_AUTHORS_SQL)
    again = erasure.erase_authors(spark, odd, scratch, names).collect()
    assert [r["n_erased"] for r in again] == [0] * 5
    left = erasure.current_folder(spark, odd, scratch)
    gone = read_table(spark, odd, "stored_tweets").where("lower(user_name) IN ('dailyfeedbot', 'civic_watch')").select("id")
    assert gone.count() and read_table(spark, left, "stored_sentiment").join(gone, "id").isEmpty()
