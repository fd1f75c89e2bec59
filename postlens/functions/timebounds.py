"""Time-range bounds for the stored-table scans.

Bounds follow the analytics app's text comparison of ``yyyy-MM-dd HH:mm:ss.SSS``
strings: a full-length bound or a timestamp is strict at both ends; a start
given as shorter text is padded with zeros and becomes inclusive; the end is
always strict. Malformed text is rejected before any Spark work starts.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

FULL_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
_TEMPLATE = "0000-00-00 00:00:00.000"
_SHAPE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$")


@dataclass(frozen=True)
class Bound:
    """One end of a range: an instant and whether equality is kept."""

    at: dt.datetime
    inclusive: bool


def _parse_text(text: str) -> tuple[dt.datetime, bool]:
    if not isinstance(text, str) or not text or len(text) > len(_TEMPLATE):
        raise ValueError(f"malformed time bound: {text!r}")
    short = len(text) < len(_TEMPLATE)
    padded = text + _TEMPLATE[len(text):]
    if not _SHAPE.match(padded):
        raise ValueError(f"malformed time bound: {text!r}")
    # A zero month or day sorts before every real date as text; the first
    # real instant at or after it is the first of the month or year.
    year, month, day = padded[0:4], padded[5:7], padded[8:10]
    if short and month == "00":
        month = "01"
    if short and day == "00":
        day = "01"
    padded = f"{year}-{month}-{day}{padded[10:]}"
    try:
        at = dt.datetime.strptime(padded, "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=dt.timezone.utc)
    except ValueError as exc:
        raise ValueError(f"malformed time bound: {text!r}") from exc
    return at, short


def parse_bound(value, *, is_start: bool) -> Bound | None:
    """Turn a user bound (None, text or datetime) into a :class:`Bound`."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        at = value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
        return Bound(at.astimezone(dt.timezone.utc), False)
    if isinstance(value, dt.date):
        at = dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
        return Bound(at, is_start)
    at, short = _parse_text(value)
    return Bound(at, short and is_start)


def range_predicate(col: Column, start=None, end=None) -> Column | None:
    """Predicate keeping ``start < col < end`` (see module doc), or None for no bounds."""
    s = parse_bound(start, is_start=True)
    e = parse_bound(end, is_start=False)
    preds = []
    if s is not None:
        lit = F.lit(s.at)
        preds.append(col >= lit if s.inclusive else col > lit)
    if e is not None:
        preds.append(col < F.lit(e.at))
    if not preds:
        return None
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def day_predicate(day_col: Column, start=None, end=None) -> Column | None:
    """Inclusive predicate on a partition ``day`` column covering the range, for pruning."""
    s = parse_bound(start, is_start=True)
    e = parse_bound(end, is_start=False)
    preds = []
    if s is not None:
        preds.append(day_col >= F.lit(s.at.date()))
    if e is not None:
        preds.append(day_col <= F.lit(e.at.date()))
    if not preds:
        return None
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out
