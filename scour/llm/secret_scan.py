"""Finding secrets in texts: passwords, keys and tokens.

Patterns find secrets that are named as such or have a known form. Others only look random. Two Markov models of
characters tell them apart: one of random strings, learned from the secrets that the patterns find, and one of ordinary
identifiers, learned from all other strings of the texts. A string is a secret if it is so much likelier under the first
that this outweighs how rare secrets are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.llm.tables import read_table
from scour.llm.words import text_bytes, text_parts

# Kinds in order of rank. All patterns are ASCII, so they are matched on the texts' bytes.
ASSIGNED = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
LEAST_ASSIGNED = 6  # characters of an assigned value
FORMS = {"access": re.compile(rb"AKIA[A-Z0-9]{16,}"), "hex": re.compile(rb"[0-9a-f]{24,}")}
KINDS = ("assign", *FORMS, "random")

SHORTEST = 16  # characters of a random string, at most as many as the forms above need
MARKS = b"+/_=-"
SIZE = 36 + len(MARKS) + 1  # characters of a string, upper case as lower, and its end
AT_ONCE = 100_000  # strings whose steps are counted at a time
SURE = 10.0  # bits of evidence beyond what the rarity of secrets asks for


def _codes() -> np.ndarray:
    """A number for each byte: 0 outside strings, else from 1."""
    codes = np.zeros(256, np.int16)
    for i, c in enumerate(b"abcdefghijklmnopqrstuvwxyz0123456789" + MARKS, 1):
        codes[c] = codes[ord(chr(c).upper())] = i
    return codes


CODES = _codes()


def strings(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each string of ``data`` begins and ends, none over one of the ``edges``, and the numbers of all characters."""
    codes = CODES[data]
    inside = codes > 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    inner = edges[(edges > 0) & (edges < len(data))]
    begins[inner] = inside[inner]
    ends[inner - 1] = inside[inner - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1, codes


def steps(codes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """From which character to which each string goes, its begin and end included, as one number a step; all strings in a row."""
    lengths = ends - begins
    firsts = np.cumsum(lengths + 1) - lengths - 1
    places = np.arange(int((lengths + 1).sum())) + np.repeat(begins - firsts, lengths + 1)
    after = np.append(codes, 0)[places]
    after[firsts + lengths] = 0
    before = np.append(0, after[:-1])
    return before * SIZE + after


def found_by_patterns(text: bytes, long_strings: Iterator[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """``start``, rank, ``end`` and start of the secret itself of all matches, each kind's from left to right without overlaps.

    Known forms can only lie in the given ``long_strings``.
    """
    spans = []
    if any(name in text.lower() for name in NAMES):
        spans = [(m.start(), 0, m.end(), m.start(1)) for m in ASSIGNED.finditer(text) if m.end() - m.start(1) >= LEAST_ASSIGNED]
    for start, end in long_strings:
        for rank, pattern in enumerate(FORMS.values(), 1):
            spans += [(m.start(), rank, m.end(), m.start()) for m in pattern.finditer(text, start, end)]
    return sorted(spans)


def _scanned(part: pa.Array):
    """For each text with secrets or long strings: its place, begin, spans and long strings; then all strings of the part."""
    data, edges = text_bytes(part)
    begins, ends, codes = strings(data, edges)
    long = np.flatnonzero(ends - begins >= SHORTEST)
    owners = np.searchsorted(edges, begins[long], side="right") - 1
    cuts = np.searchsorted(owners, np.arange(len(edges)))
    whole = data.tobytes()

    def texts():
        for i, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
            text = whole[a:b]
            held = [(int(begins[k]) - a, int(ends[k]) - a) for k in long[cuts[i]:cuts[i + 1]]]
            yield i, text, held, found_by_patterns(text, held)

    return texts(), begins, ends, codes


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each step occurs in all strings and in the secrets that patterns find."""
    totals = np.zeros((2, SIZE * SIZE), np.int64)
    for part in text_parts(batches):
        texts, begins, ends, codes = _scanned(part.column("text"))
        for at in range(0, len(begins), AT_ONCE):
            totals[0] += np.bincount(steps(codes, begins[at:at + AT_ONCE], ends[at:at + AT_ONCE]), minlength=SIZE * SIZE)
        for _, text, _, spans in texts:
            for start, _, end, secret in spans:
                known = strings(np.frombuffer(text[secret:end], np.uint8), np.zeros(0, np.int64))
                totals[1] += np.bincount(steps(known[2], *known[:2]), minlength=SIZE * SIZE)
    cells = np.arange(SIZE * SIZE, dtype=np.int32)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals[0]), pa.array(totals[1])], ["step", "every", "secret"])


def fit(ordinary: np.ndarray, secret: np.ndarray) -> tuple[np.ndarray, float]:
    """The evidence in bits that each step gives for a secret, and the evidence that a string needs.

    The counts of steps are of ordinary strings and of secrets. One more of each step is taken as seen.
    """
    def chances(counts: np.ndarray) -> np.ndarray:
        seen = counts.reshape(SIZE, SIZE) + 1.0
        return np.log2(seen / seen.sum(axis=1, keepdims=True)).ravel()

    # A string has one step from its begin.
    rarity = np.log2((ordinary[:SIZE].sum() + 1) / (secret[:SIZE].sum() + 1))
    return chances(secret) - chances(ordinary), max(float(rarity), 0.0) + SURE


def learn(docs: DataFrame) -> tuple[np.ndarray, float]:
    """:func:`fit` on all strings in the texts of ``docs``, labelled by whether a pattern finds them."""
    steps_ = docs.select("text").mapInArrow(_count, "step int, every long, secret long")
    rows = steps_.groupBy("step").agg(F.sum("every").alias("every"), F.sum("secret").alias("secret")).collect()
    counts = np.zeros((2, SIZE * SIZE), np.int64)
    for row in rows:
        counts[:, row["step"]] = row["every"], row["secret"]
    # Secrets may lie within longer strings, so some of their steps are not among all.
    return fit(np.maximum(counts[0] - counts[1], 0), counts[1])


def evidence(values: list[bytes], bits: np.ndarray) -> np.ndarray:
    """The evidence that each of ``values``, strings of letters, digits and marks, is random."""
    if not values:
        return np.zeros(0)
    data = np.frombuffer(b"".join(values), np.uint8)
    ends = np.cumsum([len(v) for v in values])
    begins = np.append(0, ends[:-1])
    walked = steps(CODES[data], begins, ends)
    return np.add.reduceat(bits[walked], begins + np.arange(len(values)))


def _scan(bits: np.ndarray, needed: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches):
            texts, *_ = _scanned(part.column("text"))
            rows = []
            for _, text, held, spans in texts:
                free = [(a, b) for a, b in held if not any(s[0] < b and a < s[2] for s in spans)]
                scores = evidence([text[a:b] for a, b in free], bits)
                spans += [(a, len(KINDS) - 1, b, a) for (a, b), score in zip(free, scores) if score >= needed]
                rows.append([{"start": len(text[:a].decode()), "rank": rank, "kind": KINDS[rank], "end": len(text[:b].decode())}
                             for a, rank, b, _ in sorted(spans)])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, SPANS)], ["doc_id", "spans"])
    return scan


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))


def secret_spans(docs: DataFrame, models: tuple[np.ndarray, float] | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` of each row of ``docs``: start, rank, kind and end (exclusive) in code points, by start and rank.

    Kinds are ``assign`` (a value given to a name such as password), ``access`` and ``hex`` (known forms), each found from left to right without
    overlaps, and ``random``: other strings of 16 or more characters that :func:`learn`, by default from ``docs``, tells to be secrets.

    Null and empty texts have no spans; repeated rows and ids are scanned alike; other columns are ignored.
    """
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    return docs.mapInArrow(_scan(*(models or learn(docs))),
                           "doc_id long, spans array<struct<start: int, rank: int, kind: string, end: int>>")


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, by kind and place."""
    found = secret_spans(read_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    *known, other = KINDS
    base = F.filter("spans", lambda s: s["kind"] != other)
    return found.select("doc_id", *map(count, known), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), count(other))
