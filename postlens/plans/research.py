"""Jobs for those who study a collection: growth, loyalty, shared pages, camps, and a release without names."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import camps, growth, links, releases
from postlens.plans.inputs import Inputs
from postlens.sources.store import new_work_folder


def engagement_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Likes and retweets of every original by the end of each day."""
    return growth.engagement_growth(Inputs(spark, folder).table("statuses"))


def audience_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the accounts that joined a topic in a week post in it later."""
    return growth.audience_retention(Inputs(spark, folder).table("statuses"))


def shared_links(spark: SparkSession, folder: str) -> DataFrame:
    """The web pages shared in each topic."""
    return links.shared_links(Inputs(spark, folder).table("statuses"))


def opinion_camps(spark: SparkSession, folder: str) -> DataFrame:
    """Camps of accounts in each topic that retweet each other much more than the rest."""
    return camps.opinion_camps(Inputs(spark, folder).table("statuses"))


def anonymised_release(spark: SparkSession, folder: str, secret: str = "release-key") -> DataFrame:
    """Write statuses and profiles with pseudonyms into a new work folder; return the released statuses."""
    i = Inputs(spark, folder)
    target = new_work_folder(spark, "release")
    releases.write_release(i.table("statuses"), i.table("profiles"), secret, target)
    return spark.read.parquet(os.path.join(target, "statuses.parquet"))


# Cross-check SQL (DuckDB dialect) over views named after the tables.
ENGAGEMENT_GROWTH_SQL = """
WITH r AS (
  SELECT CASE WHEN retweeted_status IS NULL THEN id ELSE retweeted_status.id END AS original_id, received_at::DATE AS day,
         CASE WHEN retweeted_status IS NULL THEN favorite_count ELSE retweeted_status.favorite_count END AS f,
         CASE WHEN retweeted_status IS NULL THEN retweet_count ELSE retweeted_status.retweet_count END AS r FROM statuses),
d AS (SELECT DISTINCT original_id, day FROM r WHERE original_id IS NOT NULL),
g AS (SELECT d.original_id, d.day, max(f) AS likes, max(r) AS retweets FROM d JOIN r ON r.original_id = d.original_id AND r.day <= d.day GROUP BY ALL)
SELECT *, likes - lag(likes) OVER w AS new_likes, retweets - lag(retweets) OVER w AS new_retweets
FROM g WINDOW w AS (PARTITION BY original_id ORDER BY day)"""

AUDIENCE_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT topic, translate(user.screen_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS account,
         date_trunc('week', created_at)::DATE AS week FROM statuses WHERE user.screen_name IS NOT NULL),
c AS (SELECT topic, account, min(week) AS cohort_week FROM a GROUP BY ALL),
s AS (SELECT topic, cohort_week, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT topic, cohort_week, week, cohort_size, count(*) AS n_active, count(*) / cohort_size AS share
FROM a JOIN c USING (topic, account) JOIN s USING (topic, cohort_week) GROUP BY topic, cohort_week, week, cohort_size"""

SHARED_LINKS_SQL = r"""
WITH t AS (
  SELECT topic, id, created_at, translate(user.screen_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS account,
         unnest(regexp_extract_all(CASE WHEN retweeted_status IS NULL THEN text ELSE retweeted_status.text END,
                                   '[Hh][Tt][Tt][Pp][Ss]?://[^ \t\r\n]*')) AS raw FROM statuses),
p AS (SELECT *, strpos(raw, '://') AS mark, regexp_extract(raw, '://([^/?#]*)', 1) AS found FROM t),
l AS (
  SELECT *, translate(found, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS site FROM p WHERE found <> '')
SELECT topic, lower(raw[:mark - 1]) || '://' || site || substr(raw, mark + 3 + length(found)) AS link, site,
       count(DISTINCT id) AS n_statuses, count(DISTINCT account) AS n_accounts, min(created_at) AS first_shared_at
FROM l GROUP BY ALL"""
