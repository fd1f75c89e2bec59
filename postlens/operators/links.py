"""Web pages shared in statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import ascii_lower
from postlens.operators.posts import resolved_text

#: Scheme, site and the rest of a link, which ends at a blank, tab or line break.
LINK = "(?i)(https?)://([^/?# \\t\\r\\n]+)([^ \\t\\r\\n]*)"


def shared_links(statuses: DataFrame) -> DataFrame:
    """``(topic, link, site, n_statuses, n_accounts, first_shared_at)``: each page shared in a topic.

    A retweet shares the links of its original. Scheme and site are compared
    without case, the rest of a link as written.
    """
    found = F.array_distinct(F.regexp_extract_all(resolved_text(), F.lit("(?i)https?://[^ \\t\\r\\n]*"), F.lit(0)))
    shared = statuses.select("topic", "id", "created_at", ascii_lower(F.col("user.screen_name")).alias("account"), F.explode(found).alias("raw"))
    scheme, site, rest = (F.regexp_extract("raw", "^" + LINK, k) for k in (1, 2, 3))
    links = shared.where(site != "").select("topic", "id", "created_at", "account", scheme.alias("scheme"), ascii_lower(site).alias("site"), rest.alias("rest"))
    return links.groupBy("topic", F.concat(ascii_lower(F.col("scheme")), F.lit("://"), "site", "rest").alias("link"), "site").agg(
        F.count_distinct("id").alias("n_statuses"), F.count_distinct("account").alias("n_accounts"), F.min("created_at").alias("first_shared_at"))
