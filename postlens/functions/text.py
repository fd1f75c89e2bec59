"""Text cleaning as column expressions.

The cleaning rule, step by step and in this order:

1. delete CR and LF (adjacent lines fuse);
2. delete each lower-case ``http://`` or ``https://`` link up to the next space;
3. decompose accents (NFD) and delete the marks U+0300..U+036F;
4. lower-case;
5. replace every character other than ASCII ``a-z`` / ``0-9`` by a space;
6. collapse runs of spaces and trim.

Spark has no Unicode normalisation function, so steps 3 and 4 are one
``translate`` whose table is derived from :mod:`unicodedata`: every code point
whose NFD form, stripped of combining marks and lower-cased, is a single ASCII
letter or digit maps to that character. All other non-ASCII characters become
spaces in step 5 anyway, so the result equals a full NFD model while staying a
JVM-side expression inside whole-stage code generation.
"""

from __future__ import annotations

import functools
import re
import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_MARKS = re.compile("[̀-ͯ]")
_NOT_ALNUM = re.compile("[^a-z0-9]")


@functools.lru_cache(maxsize=1)
def fold_table() -> tuple[str, str]:
    """Return ``(source, target)`` strings for ``F.translate``.

    Built from a rule, not a list: ASCII upper case maps to lower case, and each
    non-ASCII code point whose folded, lower-cased form is one ASCII letter or
    digit maps to it.
    """
    src = list(string.ascii_uppercase)
    dst = list(string.ascii_lowercase)
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        folded = _MARKS.sub("", unicodedata.normalize("NFD", ch)).lower()
        out = _NOT_ALNUM.sub(" ", folded)
        if len(out) == 1 and out != " ":
            src.append(ch)
            dst.append(out)
    return "".join(src), "".join(dst)


def clean_text_py(text: str | None) -> str:
    """Plain-Python model of :func:`clean_col`, used for tests and small lists."""
    if text is None:
        text = ""
    s = re.sub("[\r\n]", "", text)
    s = re.sub("https?://[^ ]*", "", s)
    s = _MARKS.sub("", unicodedata.normalize("NFD", s)).lower()
    s = _NOT_ALNUM.sub(" ", s)
    return re.sub(" +", " ", s).strip(" ")


def clean_col(text: Column) -> Column:
    """Cleaned form of ``text`` (null treated as '')."""
    src, dst = fold_table()
    s = F.coalesce(text, F.lit(""))
    s = F.regexp_replace(s, "[\\r\\n]", "")
    s = F.regexp_replace(s, "https?://[^ ]*", "")
    # The table is looked up character by character; a text that is all ASCII needs only lower case.
    folded = F.regexp_replace(F.translate(s, src, dst), "[\\x{0300}-\\x{036F}]", "")
    s = F.when(F.octet_length(s) == F.char_length(s), F.lower(s)).otherwise(folded)
    s = F.regexp_replace(s, "[^a-z0-9]+", " ")
    return F.trim(s)


def words_col(clean: Column) -> Column:
    """Words of a cleaned text: split on spaces, empty strings dropped."""
    return F.array_remove(F.split(clean, " "), "")


def tokens_col(clean: Column, stopwords: list[str]) -> Column:
    """Words of a cleaned text without stop words (exact match), order and repeats kept."""
    words = words_col(clean)
    if not stopwords:
        return words
    return F.filter(words, lambda w: ~w.isin(*stopwords))


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(col, string.ascii_uppercase, string.ascii_lowercase)


def strip_blanks(col: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.regexp_replace(col, "^[ \\t]+|[ \\t]+\\z", "")


def strip_retweet_prefix(text: Column, is_retweet: Column) -> Column:
    """Drop the three characters ``RT `` when a retweet's text starts with ``RT @``.

    Not part of :func:`clean_col`: posts already carry the original's text for
    retweets, so the prefix never reaches cleaning.
    """
    return F.when(is_retweet & text.startswith("RT @"), F.substring(text, 4, 1 << 30)).otherwise(text)


def strip_breaks_and_urls(text: Column) -> Column:
    """Delete CR and LF, then every lower-case ``http://`` / ``https://`` link up to the next space."""
    return F.regexp_replace(F.regexp_replace(text, "[\\r\\n]", ""), "https?://[^ ]*", "")


@functools.lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """``(source, target)`` for folding accents alone: each code point whose NFD form, without
    the marks U+0300..U+036F, is one different character maps to that character (case kept)."""
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        base = _MARKS.sub("", unicodedata.normalize("NFD", ch))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def fold_accents(text: Column) -> Column:
    """NFD accent folding on its own: precomposed letters lose their marks, combining marks are deleted."""
    src, dst = accent_table()
    return F.regexp_replace(F.translate(text, src, dst), "[\\x{0300}-\\x{036F}]", "")
