"""Stop-word list, emotion lexicon and emoji aliases.

The word lists are fixed-size configuration tables. They are cleaned with
DataFrame expressions; where a job needs them inside a column expression they
are collected once, behind an explicit size bound, and inlined as literals so
that the per-post work stays row-local (no shuffle, no join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import strip_blanks

#: Largest word list that may be inlined into an expression.
MAX_INLINE_WORDS = 1_000_000


def load_stopwords(lines: DataFrame) -> DataFrame:
    """Distinct stop words: one trailing CR removed, blanks and tabs trimmed, empties dropped, case kept."""
    word = strip_blanks(F.regexp_replace(F.col("line"), "\\r\\z", ""))
    return lines.select(word.alias("word")).where(F.col("word") != "").distinct()


def load_lexicon(lines: DataFrame) -> DataFrame:
    """Distinct ``(lang, emotion, term)`` entries of the emotion word files.

    ``file`` has the form ``lexicon/<folder>/<emotion>.txt``; the folder gives
    the language, and ``emoji`` stands for entries of every language (null lang).
    """
    folder = F.regexp_extract(F.col("file"), "([^/]+)/[^/]+$", 1)
    emotion = F.regexp_extract(F.col("file"), "([^/]+)\\.txt$", 1)
    term = F.regexp_replace(F.col("line"), "^\\x{FEFF}", "")
    term = strip_blanks(F.regexp_replace(term, "\\r\\z", ""))
    return (
        lines.select(
            F.when(folder == "emoji", F.lit(None).cast("string")).otherwise(folder).alias("lang"),
            emotion.alias("emotion"),
            term.alias("term"),
        )
        .where(F.col("term") != "")
        .distinct()
    )


def collect_bounded(df: DataFrame, limit: int = MAX_INLINE_WORDS) -> list:
    """Collect a configuration table after checking it holds at most ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"word list has more than {limit} entries; too large to inline")
    return rows


def stopword_list(stopwords: DataFrame) -> list[str]:
    """The stop words as a sorted Python list (bounded)."""
    return sorted(r["word"] for r in collect_bounded(stopwords.select("word")))
