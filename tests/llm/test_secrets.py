"""Spans of made-up secrets; none of the credentials here was ever valid."""

import random
import re

import duckdb

from postlens.llm.secrets import Novelty, find_secrets, scan_secrets

WORDS = "request response session handler parser buffer stream socket header cookie value index window table column record".split()


def plain_text(seed, n=400):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "_" + rng.choice(WORDS)]) for _ in range(n))


def spans(text, novelty=Novelty(b"")):
    return [s[:3] for s in find_secrets(text, novelty)]


def test_known_forms():
    key, digest = "AKIA" + "B7" * 8, "0123456789abcdef" * 2
    assert spans(f"é Password: 'hunter22' {key} {digest}") == [
        ("assign", 2, 21), ("access", 23, 43), ("hex", 44, 76)]
    assert spans(f"token={digest}") == [("assign", 0, 38), ("hex", 6, 38)]
    assert spans("token = abc, AKIA" + "B" * 15 + " " + "ab" * 11) == []
    assert spans("paſſword=hunter22") == []
    assert spans("") == []


def test_novel_strings_need_a_sensitive_word(spark, documents):
    rng = random.Random(3)
    secret = "".join(rng.choice("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789") for _ in range(28))
    rows = [(i, plain_text(i)) for i in range(200)]
    rows += [(900, plain_text(1, 50) + " the credential is " + secret + " and " + plain_text(2, 50)),
             (901, plain_text(3, 50) + " the record is " + secret + " and " + plain_text(4, 50)),
             (902, plain_text(5, 50) + " the credential is session_handler_request and " + plain_text(6, 50)),
             (903, "credential " + secret + " again " + secret), (904, None), (905, ""), (905, ""), (None, "secret: " + secret)]
    table = documents(rows).withColumnRenamed("lang", "secrets")
    found = {r["row"]["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in scan_secrets(table).collect()}
    start = rows[200][1].index(secret)
    assert found[900] == [("novel", start, start + 28)]
    assert found[903] == [("novel", 11, 39), ("novel", 46, 74)]
    assert found[None] == [("assign", 0, 36)]
    assert all(not found[i] for i in [*range(200), 901, 902, 904, 905])
    assert scan_secrets(table.where("false")).count() == 0


def test_known_forms_match_another_engine():
    # Made-up soup of fragments around the patterns.
    rng = random.Random(7)
    parts = ["token", "API_KEY", "apikey", "=", ":", " ", "'", '"', "AKIA", "AB12" * 5, "deadbeef" * 2, "0a" * 6, "x", "é", "\n", "pass", "word"]
    texts = ["".join(rng.choice(parts) for _ in range(60)) for _ in range(300)]
    patterns = {"access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    for kind, pattern in patterns.items():
        least = {"access": 20, "hex": 24}[kind]
        want = duckdb.execute("SELECT list_filter(regexp_extract_all(t, ?), lambda x: length(x) >= ?) FROM (SELECT unnest(?) AS t)",
                              [pattern, least, texts]).fetchall()
        assert [r[0] for r in want] == [[t[a:b] for k, a, b in spans(t) if k == kind] for t in texts]
    name = re.compile("(?:[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]|[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd])[\"']?")
    assert all(name.match(t[a:b]) for t in texts for k, a, b in spans(t) if k == "assign")


def test_long_text_is_scanned_whole():
    text = plain_text(8, 300_000) + " secret=abc123def"
    assert spans(text)[-1][1:] == (len(text) - 16, len(text))
