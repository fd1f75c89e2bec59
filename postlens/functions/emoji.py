"""Finding emoji in raw text.

The text is scanned from the start; at each position the longest listed emoji
that begins there is taken and the scan continues after it, otherwise it moves
on by one character. A Java regular expression with the quoted emoji as
alternatives, longest first, does exactly this in one JVM-side expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def emoji_pattern(emoji: list[str]) -> str:
    """Alternation of the quoted emoji, longest first (ties in code-point order)."""
    ordered = sorted(set(e for e in emoji if e), key=lambda e: (-len(e), e))
    if not ordered:
        raise ValueError("no emoji given")
    return "(" + "|".join("\\Q" + e.replace("\\E", "\\E\\\\E\\Q") + "\\E" for e in ordered) + ")"


def find_emoji(text: Column, emoji: list[str]) -> Column:
    """Array of the emoji occurrences in ``text``, in order, longest match first."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(emoji_pattern(emoji)), 1)


def alias_map(pairs: list[tuple[str, str]]) -> Column:
    """Literal map from emoji to alias."""
    if not pairs:
        return F.create_map().cast("map<string,string>")
    keys = F.array(*[F.lit(e) for e, _ in pairs])
    vals = F.array(*[F.lit(a) for _, a in pairs])
    return F.map_from_arrays(keys, vals)


def emoji_aliases_of(text: Column, pairs: list[tuple[str, str]]) -> Column:
    """Array of the alias of each emoji occurrence in ``text``."""
    m = alias_map(pairs)
    return F.transform(find_emoji(text, [e for e, _ in pairs]), lambda e: F.element_at(m, e))
