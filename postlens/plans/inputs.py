"""Loading a folder of tables once per job, with the derived inputs most jobs share."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import posts as P
from postlens.sources import wordlists as W
from postlens.sources.tables import read_table


class Inputs:
    """Tables of one folder, plus word lists and posts derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @functools.cached_property
    def stopwords(self) -> DataFrame:
        return W.load_stopwords(self.table("stopword_lines"))

    @functools.cached_property
    def stopword_list(self) -> list[str]:
        return W.stopword_list(self.stopwords)

    @functools.cached_property
    def lexicon(self) -> DataFrame:
        return W.load_lexicon(self.table("lexicon_lines"))

    def posts(self) -> DataFrame:
        """Posts of the landed statuses (see :func:`postlens.operators.posts.build_posts`)."""
        return P.build_posts(self.table("statuses"), self.table("topic_runs"), self.stopword_list)

    def distinct_statuses(self) -> DataFrame:
        """Landed statuses collapsed to the latest delivery of each id."""
        return P.latest_delivery(self.table("statuses"))
