"""Pseudonyms for people and statuses, so that a collection can be shared and its tables still be joined."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import ascii_lower

MENTION = "@[A-Za-z0-9_]+"


def pseudonym(value: Column, secret: str) -> Column:
    """The first 32 hex digits of the SHA-256 of the secret followed by ``value``; null stays null."""
    return F.substring(F.sha2(F.concat(F.lit(secret), value.cast("string")), 256), 1, 32)


def name_key(name: Column, secret: str) -> Column:
    """Pseudonym of a screen name, the same for all spellings that differ in ASCII case only."""
    return pseudonym(ascii_lower(name), secret)


def hide_mentions(text: Column, secret: str) -> Column:
    """``text`` with the name after every ``@`` replaced by its pseudonym."""
    between = F.split(text, MENTION, -1)
    names = F.regexp_extract_all(text, F.lit(MENTION), F.lit(0))
    hidden = F.transform(names, lambda n: F.concat(F.lit("@"), name_key(F.substring(n, 2, 1 << 30), secret)))
    return F.array_join(F.zip_with(between, hidden, lambda gap, name: F.concat(gap, F.coalesce(name, F.lit("")))), "")


def anonymised_statuses(statuses: DataFrame, secret: str) -> DataFrame:
    """Every row of ``statuses`` with pseudonyms for ids, names and mentions, and retweeted statuses as ``original_`` columns."""
    original = F.col("retweeted_status")
    return statuses.select(
        pseudonym(F.col("id"), secret).alias("status_key"), "created_at", "received_at", "topic", "lang",
        hide_mentions(F.col("text"), secret).alias("text"), name_key(F.col("user.screen_name"), secret).alias("user_key"),
        "favorite_count", "retweet_count", "hashtags",
        F.transform("mentions", lambda name: name_key(name, secret)).alias("mention_keys"),
        pseudonym(original["id"], secret).alias("original_key"), hide_mentions(original["text"], secret).alias("original_text"),
        name_key(original["user"]["screen_name"], secret).alias("original_user_key"),
        original["favorite_count"].alias("original_favorite_count"), original["retweet_count"].alias("original_retweet_count"))


def anonymised_profiles(profiles: DataFrame, secret: str) -> DataFrame:
    """``(user_key, fetched_at, followers_count)``: nothing else of a profile is released, as names and descriptions identify people."""
    return profiles.select(name_key(F.col("screen_name"), secret).alias("user_key"), "fetched_at", "followers_count")


def write_release(statuses: DataFrame, profiles: DataFrame, secret: str, target: str) -> None:
    """Write both released tables as Parquet into the new folder ``target``.

    The secret is not written, but it is part of the query plans: keep logs of the run private.
    """
    anonymised_statuses(statuses, secret).write.parquet(os.path.join(target, "statuses.parquet"))
    anonymised_profiles(profiles, secret).write.parquet(os.path.join(target, "profiles.parquet"))
