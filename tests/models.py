"""Plain-Python models of the post pipeline, used as brute-force checks."""

from __future__ import annotations

import re

from postlens.functions.text import clean_text_py

EMOTIONS = ("like", "sad", "angry", "hilarious")


def words(clean: str) -> list[str]:
    return [w for w in clean.split(" ") if w]


def stopwords_from_lines(lines: list[str]) -> set[str]:
    out = set()
    for line in lines:
        w = re.sub("\r$", "", line).strip(" \t")
        if w:
            out.add(w)
    return out


def latest(rows: list[dict]) -> dict[int, dict]:
    best: dict[int, dict] = {}
    for r in rows:
        cur = best.get(r["id"])
        if cur is None or r["received_at"] > cur["received_at"]:
            best[r["id"]] = r
    return best


def resolve(r: dict) -> dict:
    rt = r["retweeted_status"]
    src = rt if rt is not None else r
    user = src["user"]
    return {
        "id": r["id"], "topic": r["topic"], "lang": r["lang"], "created_at": r["created_at"],
        "text": src["text"] if src["text"] is not None else "",
        "user_name": user["screen_name"] if user is not None else None,
        "like_count": src["favorite_count"] or 0, "retweet_count": src["retweet_count"] or 0,
        "is_retweet": rt is not None,
        "hashtags": list(r["hashtags"] or []), "mentions": list(r["mentions"] or []),
    }


def kept(post: dict, runs: list[dict]) -> bool:
    text_words = set(words(clean_text_py(post["text"])))
    lang = post["lang"].strip(" ").lower() if post["lang"] is not None else None
    for run in runs:
        if run["topic"] != post["topic"]:
            continue
        langs = [l.strip(" ").lower() for l in (run["langs"] or []) if l is not None]
        if langs and lang not in langs:
            continue
        for kw in run["keywords"] or []:
            if kw is None:
                continue
            kww = words(clean_text_py(kw))
            if kww and all(w in text_words for w in kww):
                return True
    return False


def posts(rows: list[dict], runs: list[dict], stop: set[str]) -> dict[int, dict]:
    out = {}
    for pid, r in latest(rows).items():
        p = resolve(r)
        if kept(p, runs):
            p["clean"] = clean_text_py(p["text"])
            p["tokens"] = [w for w in words(p["clean"]) if w not in stop]
            out[pid] = p
    return out


def hits(tokens: list[str], lang: str | None, entries: list[tuple]) -> dict[tuple, int]:
    """Occurrences of each applicable entry ``(lang, emotion, term)`` in the tokens."""
    out: dict[tuple, int] = {}
    for e_lang, emo, term in entries:
        if lang is not None and e_lang is not None and e_lang != lang:
            continue
        if lang is None and e_lang is not None and e_lang != lang:
            continue
        ws = term.split(" ")
        n = len(ws)
        c = sum(1 for i in range(len(tokens) - n + 1) if tokens[i:i + n] == ws)
        if c:
            out[(e_lang, emo, term)] = c
    return out


def scores(h: dict[tuple, int]) -> tuple:
    total = sum(h.values())
    if total == 0:
        return (0.0, 0.0, 0.0, 0.0, 1)
    per = {e: sum(v for (l, emo, t), v in h.items() if emo == e) for e in EMOTIONS}
    return tuple(100.0 * per[e] / total for e in EMOTIONS) + (0,)
