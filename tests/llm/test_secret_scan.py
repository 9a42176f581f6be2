"""Secrets against plain patterns and on strings not seen in training. All secrets are made up for the test."""

import base64
import hashlib
import re

import numpy as np

from scour.llm import secret_scan

ODD = [
    "password = 'abc123' PASSWD:\"x.y/z=w+-_\" Token:=abcdef secret=token:abcdef api_key\"  =  zzzzzz apikey=12345 toKen=secret=abc",
    "é🙂 password=é secret: ünicode token=abcdefé AKIA" + "Q7" * 8 + " AKIA" + "Q7" * 7 + "Q AKIAAKIA" + "B" * 15, "x" + "0a" * 12 + "g" + "f" * 23 + " " + "AB" + "1" * 30,
    None, "", "token" * 50_000, "ab" * 100_000, "tokens=ſecret=aaaaaaa toKen=aaaaaaa token=\naaaaaaa", "token==" + "=" * 4 + " token=====" + "=" * 4]


def plain_spans(text):
    patterns = [("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 6),
                ("access", "AKIA[A-Z0-9]+", 0, 0, 20), ("hex", "[0-9a-f]+", 0, 0, 24)]
    return sorted((m.start(), rank, kind, m.end()) for rank, (kind, pattern, flags, group, least) in enumerate(patterns)
                  for m in re.finditer(pattern, text, flags) if len(m[group]) >= least)


def test_patterns(spark):
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD)], "doc_id long, text string, spans int")
    got = {r.doc_id: [tuple(s) for s in r.spans if s.kind != "random"] for r in secret_scan.secret_spans(table).collect()}
    assert got == {i: plain_spans(t or "") for i, t in enumerate(ODD)}
    assert sum(map(len, got.values())) > 10


def made_up_secret(random):
    kind = random.integers(3)
    if kind == 0:
        return base64.urlsafe_b64encode(random.bytes(24)).decode().rstrip("=")
    return "".join(random.choice(list("abcdefghijklmnopqrstuvwxyz0123456789" if kind == 1 else "ABCDEFGHJKLMNPQRSTUVWXYZ23456789"), 28))


def identifier(random, parts):
    return random.choice(["_", "-", "/", ""]).join(random.choice(parts, random.integers(3, 6))) + str(random.choice(["", "2", "2019"]))


def test_random_strings_not_seen(spark):
    random = np.random.default_rng(9)
    parts = "get set user account number request handler index table column value customer order status message error window frame buffer".split()
    texts = []
    for i in range(1500):
        words = [identifier(random, parts) for _ in range(30)] + ["4" + "".join(map(str, random.integers(0, 10, 15)))]
        if i % 5 == 0:  # what the patterns find, to learn from
            words.append(f"token={made_up_secret(random)}")
        texts.append(" ".join(words))
    train = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    models = secret_scan.learn(train)
    fresh = [identifier(random, parts + ["session", "cluster"]) for _ in range(2000)], [made_up_secret(random) for _ in range(300)]
    fresh = [(0, w) for w in fresh[0] if len(w) >= 16] + [(1, w) for w in fresh[1]]
    table = spark.createDataFrame([(i, f"é see {w} now") for i, (_, w) in enumerate(fresh)], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secret_scan.secret_spans(table, models).collect()}
    caught = np.array([bool(found[i]) for i in range(len(fresh))])
    truth = np.array([bool(t) for t, _ in fresh])
    assert caught[truth].mean() > 0.97 and caught[~truth].mean() < 0.001
    secret = len(fresh) - 1
    assert [(s.kind, s.start, s.end) for s in found[secret]] == [("random", 6, 6 + len(fresh[secret][1]))]


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(None, "plain words"), (None, None)], "doc_id long, text string")
    assert [r.spans for r in secret_scan.secret_spans(table).collect()] == [[], []]
    assert secret_scan.secret_spans(table.limit(0)).count() == 0


def test_table_of_documents(spark, tmp_path):
    spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in secret_scan.document_secrets(spark, str(tmp_path)).collect():
        want = plain_spans(ODD[row.doc_id] or "")
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[2] == k for s in want) for k in ("assign", "access", "hex")]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in want)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert row.n_random or row.spans == listed
