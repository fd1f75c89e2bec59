"""Erasure of authors from all tables that hold their data."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import ascii_lower
from postlens.sources.pointer import latest_pointer, publish_pointer
from postlens.sources.tables import read_table

TABLES = ("statuses", "profiles", "stored_tweets", "stored_sentiment", "stored_mentions")


def without_authors(tables: dict[str, DataFrame], names: list[str]) -> dict[str, DataFrame]:
    """The rows of each table that don't belong to the authors ``names`` (ASCII case ignored); texts may still name them.

    Statuses that retweet an erased author go too, and so do sentiment rows of
    erased stored tweets. A missing name belongs to nobody.
    """
    wanted = sorted({"".join(c.lower() if c.isascii() else c for c in name) for name in names})

    def erased(name: str) -> Column:
        return F.coalesce(ascii_lower(F.col(name)).isin(wanted), F.lit(False))

    gone = tables["stored_tweets"].where(erased("user_name")).select("id")
    return {
        "statuses": tables["statuses"].where(~erased("user.screen_name") & ~erased("retweeted_status.user.screen_name")),
        "profiles": tables["profiles"].where(~erased("screen_name")),
        "stored_tweets": tables["stored_tweets"].where(~erased("user_name")),
        "stored_sentiment": tables["stored_sentiment"].join(gone, "id", "left_anti").select(tables["stored_sentiment"].columns),
        "stored_mentions": tables["stored_mentions"].where(~erased("term")),
    }


def current_folder(spark: SparkSession, folder: str, target: str) -> str:
    """Where the tables of ``folder`` lie after the erasures so far that were written to ``target``."""
    pointer = latest_pointer(spark, target)[1]
    return os.path.join(target, pointer["version"]) if pointer else folder


def erase_authors(spark: SparkSession, folder: str, target: str, names: list[str]) -> DataFrame:
    """Write the tables without the authors ``names`` as a new version in ``target``; ``(table_name, n_erased, n_kept)``.

    The version before, or ``folder`` when there is none, is only read. All tables
    of the new version are written before a pointer makes it the current one. So
    a run that stops between two tables leaves a consistent version, from which
    the repeated run finds every row again, also those that depend on rows
    of another table.
    """
    source = current_folder(spark, folder, target)
    number = latest_pointer(spark, target)[0] + 1
    tables = {name: read_table(spark, source, name) for name in TABLES}
    version, counts = f"version-{number:06d}", []
    for name, rows in without_authors(tables, names).items():
        rows.write.mode("overwrite").parquet(os.path.join(target, version, f"{name}.parquet"))
        kept = read_table(spark, os.path.join(target, version), name).count()
        counts.append((name, tables[name].count() - kept, kept))
    publish_pointer(spark, target, number, {"version": version})
    return spark.createDataFrame(counts, "table_name string, n_erased long, n_kept long")
