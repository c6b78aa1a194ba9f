import random
import re

import numpy as np

from trailmark.llm.secrets import SecretNetwork, find_secrets, fit_secrets, pattern_spans, pieces, shows_secret, window

PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


def plain_spans(text):
    found = [(kind, *m.span()) for kind, (pattern, good) in PATTERNS.items() for m in re.finditer(pattern, text, re.ASCII) if good(m)]
    return sorted(found, key=lambda s: (s[1], list(PATTERNS).index(s[0])))


def test_patterns_find_what_the_plain_ones_do():
    rng = random.Random(10)
    # Pieces of credentials made up for the test.
    pieces = ["password", "PassWd", "token", "api_key", "APIKEY", "ſecret", "secret", '"', "'", " ", "=", ":", "AKIA", "ABCD1234", "deadbeef01234567", "x", "-", "é", "\n"]
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 25)))
        assert pattern_spans(text) == plain_spans(text), text


def test_similar_strings_are_found_beside_the_patterns(documents):
    rng = random.Random(11)
    letters = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789"
    # Keys and file names made up for the test.
    key = lambda: "".join(rng.choices(letters, k=36)) + "7"
    name = lambda: f"report-{rng.randint(1000, 9999)}-of-the-year.text"
    texts = [f"set token = {key()} now" for _ in range(150)] + [f"see {name()} there" for _ in range(150)]
    new = [f"use {key()} now" for _ in range(40)] + [f"see {name()} here" for _ in range(40)] + [None, ""]
    network = fit_secrets(documents(texts))
    rows = {r["doc_id"]: r for r in find_secrets(documents(new), network).collect()}
    assert not any(r["base"] for r in rows.values())
    assert sum(len(rows[i]["spans"]) for i in range(40)) >= 34
    assert sum(len(rows[i]["spans"]) for i in range(40, 82)) <= 2
    rows = find_secrets(documents(texts[:1]), network).collect()
    assert [s["kind"] for s in rows[0]["spans"]] == ["assign"]


def test_a_secret_is_found_anywhere_in_a_long_string(documents):
    rng = random.Random(12)
    letters = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789"
    # Keys and addresses made up for the test.
    key = lambda: "".join(rng.choices(letters, k=36)) + "7"
    path = lambda n: "/".join(rng.choice(["services", "reports", "archive", "of-the-year", "2024"]) for _ in range(n)) + "/2024"
    rows = []
    for i in range(600):
        address, secret = f"//pages.example.com/{path(i % 12)}/", key() if i % 2 else ""
        text, end = f"see {address}{secret} there", 4 + len(address) + len(secret)
        known = [("assign", end - len(secret), end)] if secret else []
        rows += [(bytearray(window(text, *part)), shows_secret(*part, known)) for part in pieces(4, end)]
    findings = documents([]).sparkSession.createDataFrame(rows, "window binary, is_secret boolean")
    network = fit_secrets(documents([]), findings)
    hidden = [f"see //pages.example.com/{path(i % 12 + 2)}/{key()} there" for i in range(40)]
    plain = [f"see //pages.example.com/{path(i % 12 + 2)} there" for i in range(40)]
    found = [len(spans) for _, spans in network.find(hidden + plain)]
    assert sum(found[:40]) >= 34 and sum(found[40:]) <= 4


def test_rare_secrets_are_found_as_often_as_asked():
    rng = np.random.default_rng(13)
    windows = rng.integers(33, 127, (2000, 68), dtype=np.uint8)
    labels = (np.arange(2000) < 20).astype(int)
    network = SecretNetwork.random()
    network.calibrate(windows, labels, recall=0.95)
    found = network.probability(windows) >= network.threshold
    assert found[labels == 1].mean() >= 0.95


def test_without_findings_only_patterns_count(documents):
    docs = documents(["secret: hunter2hunter2 and x9x9x9x9x9x9x9x9x9", None]).withColumnRenamed("lang", "spans")
    rows = find_secrets(docs, fit_secrets(docs)).orderBy("doc_id").collect()
    assert [[s["kind"] for s in r["spans"]] for r in rows] == [["assign"], []]
    assert find_secrets(docs.limit(0), fit_secrets(docs.limit(0))).collect() == []
