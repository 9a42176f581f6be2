"""Spelling variants against a comparison of all pairs of words, over words made up for the test."""

import collections
import itertools
import re

import numpy as np
import pytest

from scour.llm import spelling


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_forms(texts, shortest=6, least=5, times=5):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = collections.Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= shortest)
    counts = {w: n for w, n in counts.items() if n >= least}
    near = collections.defaultdict(list)
    for a, b in itertools.permutations(counts, 2):
        if is_near(a, b):
            near[a].append(b)
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w))
        if counts[best] >= times * counts[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("in_a_range", [spelling.RANGE, 20])
def test_forms(spark, monkeypatch, in_a_range):
    monkeypatch.setattr(spelling, "RANGE", in_a_range)
    random = np.random.default_rng(5)
    words = ["aaaaaaa", "aaaaaa", "aaaabaa", "lettering", "straße", "Straßen", "ÉTAGÈRE", "étagère", "l" * 3000, "l" * 2999 + "k"]
    words += ["".join(random.choice(list("abé"), random.integers(6, 9))) for _ in range(300)]
    counts = np.round(5 * 5 ** (4 * random.random(len(words)) ** 2)).astype(int) - 1
    every = np.repeat(words, counts)
    random.shuffle(every)
    texts = [" ".join(every[i::50]) + "-" + w for i, w in zip(range(50), words)] + [None, "", " 12 "]
    # Words on a way over several forms: each occurs five times as often as the one before.
    texts += [" ".join(["foundling"] * 5 + ["foundlinga"] * 25 + ["foundlingab"] * 125 + ["foundlingabc"] * 625)]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int").repartition(3)
    got = [tuple(r) for r in spelling.spelling_forms(table).collect()]
    want = plain_forms(texts)
    assert ("foundling", "foundlinga", "foundlingabc", 5, 1, 25) in want
    assert len(got) == len(want) and set(got) == want


def test_no_words(spark):
    assert spelling.spelling_forms(spark.createDataFrame([(1, None), (2, "few words")], "doc_id long, text string")).count() == 0
