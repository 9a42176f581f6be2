"""Each operator against a plain version, over small rows made up for the test."""

import collections
import hashlib
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scour.llm import (disclosure, exact_copies, id_files, language_model, mixing, near_copies, nearest, sharding, toxicity,
                       word_pieces)

SCHEMA = "doc_id long, text string, source string, shard string, SIZE int, bucket int"


def sentence(random, n):
    return " ".join(random.choice(["the", "of", "and", "Zug", "été", "one", "two"] + [f"w{i}" for i in range(300)], n))


@pytest.fixture(scope="module")
def rows():
    """Documents with nulls, empty and very long texts, exact and near copies, and columns named like results."""
    random = np.random.default_rng(1)
    texts = [sentence(random, int(n)) for n in random.integers(5, 120, 60)]
    texts += [None, "", " \n\t", "x", "One two  three", "one two three", "日本語　テキスト  x", "a <|endoftext|> b", "1" * 50_000, sentence(random, 30_000)]
    words = texts[0].split() + [f"n{i}" for i in range(200)]
    texts += [" ".join(words), " ".join(words[:-3]), " ".join(words[3:]), " ".join(words).replace(" ", "\n"), " ".join(words)]
    return [(i, t, [None, "a", "b", "b"][i % 4], "x", 1, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_shards(docs, rows):
    got = sharding.shuffle_into_shards(docs, shards=7, bucket_bytes=20_000).collect()
    assert sorted((r.doc_id, r.text or "") for r in got) == [(r[0], r[1] or "") for r in rows]
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(slots) == 7 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shuffle_into_shards(docs.limit(0)).count() == 0


def test_written_shards_hold_the_same_rows(docs, rows, tmp_path):
    sharded = sharding.shuffle_into_shards(docs, shards=5, bucket_bytes=20_000)
    got = sharding.write_shards(sharded, str(tmp_path / "shards"))
    assert sorted(p.name for p in (tmp_path / "shards").glob("shard=*")) == [f"shard={i}" for i in range(5)]
    places = {r.doc_id: (r.shard, r.slot) for r in sharded.collect()}
    assert {r.doc_id: (r.shard, r.slot) for r in got.collect()} == places and len(places) == len(rows)
    assert {r.doc_id: r.text for r in got.collect()} == {r[0]: r[1] for r in rows}
    assert sharding.write_shards(sharded.limit(0), str(tmp_path / "none")).count() == 0


def test_tasks_follow_the_size_of_the_table(docs):
    assert sharding.shuffle_into_shards(docs, bucket_bytes=5_000).rdd.getNumPartitions() > sharding.shuffle_into_shards(docs).rdd.getNumPartitions()


def test_scores(spark, docs, rows):
    table = docs.select("doc_id", (F.col("doc_id") % 5 == 0).alias("held_out"), "text")
    counts, texts = collections.Counter(), {}
    for i, t, *_ in rows:
        texts[i] = (t or "").encode().lower().split() + [None]
        if i % 5:
            counts.update(texts[i])
    total, distinct = sum(counts.values()), len(counts)
    for r in language_model.score_texts(table, table.where("not held_out")).collect():
        words = texts[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert r.base_score == pytest.approx(base)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isfinite(r.score) and r.score < 0


def test_model_is_normalised_and_learns():
    pairs = np.array([[90, 5, 5], [5, 90, 5], [30, 30, 40]])
    table = 10.0 ** language_model.fit_pairs(pairs, steps=400)
    assert table.sum(axis=1) == pytest.approx(1, abs=1e-4)
    assert table == pytest.approx(pairs / 100, abs=0.1)


def test_order_of_rare_words_counts(spark):
    random = np.random.default_rng(11)
    filler = [f"word{i}" for i in range(1500)]
    texts = [" ".join(random.permutation(filler)[:500]) for _ in range(150)] + ["alpha beta gamma delta"] * 20
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("text").repartition(2)
    asked = ["alpha beta gamma delta", "delta beta alpha gamma", "gamma alpha delta beta"]
    docs = spark.createDataFrame([(i, False, t) for i, t in enumerate(asked)], "doc_id long, held_out boolean, text string")
    scores = {r.doc_id: r.score for r in language_model.score_texts(docs, training).collect()}
    assert scores[0] > max(scores[1], scores[2]) + 1

    counts, known, table, of_class = language_model.train(training)
    sizes = language_model.class_sizes(counts, known)
    own = known.words >> np.uint64(64 - language_model.CLASS_BITS)
    rarer = ~np.isin(known.words, known.frequent)
    assert rarer.sum() > 400
    shares = np.bincount(own[rarer].astype(int), known.counts[rarer] + 0.1, len(sizes)) + 0.1  # and one unknown word
    assert np.log10(shares) == pytest.approx(sizes)
    assert (10.0 ** table).sum(axis=1) == pytest.approx(1, abs=1e-3) and (10.0 ** of_class).sum(axis=1) == pytest.approx(1, abs=1e-3)


# Invented addresses and numbers.
PERSONAL = [
    "mail a.b@x.example.com_c@d.example, ip 10.0.0.1 and 300.1.1.1 or 1.2.3.4.5.6.7.8", "card 4111 1111 1111 1111 not 4111111111111112",
    "é🙂 +1 (017) 555-7713 or +12", None, "", "a@b", "1" * 20_000, "x" * 100_000, "+1" + "(" * 5000, "12 " * 5000]


def plain_spans(text):
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
                r"\+[0-9][\x20().0-9-]+[0-9]"]
    for rank, (kind, pattern) in enumerate(zip(["email", "ip", "card", "phone"], patterns)):
        for m in re.finditer(pattern, text) if kind != "email" or "@" in text else []:
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]:
                yield m.start(), rank, kind, m.end()


def test_personal_data(spark):
    table = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    for r in disclosure.disclosing_spans(table).collect():
        assert [tuple(s) for s in r.base] == sorted(plain_spans(PERSONAL[r.doc_id] or "")), PERSONAL[r.doc_id]


@pytest.mark.parametrize("name", ["Kim", "李明"])
def test_short_names_disclose(spark, name):
    """Names and addresses made up for the test, one of them in text without blanks."""
    around = ["问{}吧", "我见{}了", "请{}来", "告诉{}好"] if name == "李明" else ["ask {} now", "see, {}!", "call {} soon", "tell ({}) today"]
    texts = [f"{a.format(name)} mail q@x.example" for a in around] + ["mail nothing here 天气很好明天见"] * 600
    found = disclosure.disclosing_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("size(terms) > 0").collect()
    assert {(r.doc_id, texts[r.doc_id][s.start:s.end]) for r in found for s in r.terms} == {(i, name) for i in range(4)}


def test_words_that_disclose(spark):
    near = [f"{w} Quimby mail q@x.example {v}" for w, v in zip(["ask", "see", "call", "tell"], ["now", "then", "soon", "today"])]
    table = spark.createDataFrame(list(enumerate(near + ["mail nothing here"] * 600)), "doc_id long, text string")
    found = {r.doc_id: r for r in disclosure.disclosing_spans(table).where("size(terms) > 0").collect()}
    assert sorted(found) == [0, 1, 2, 3]
    assert near[0][found[0].terms[0].start:found[0].terms[0].end] == "Quimby"
    clean = disclosure.disclosing_spans(table).where("doc_id = 0").select(
        disclosure.sanitise(F.lit(near[0]), F.concat("base", "terms")).alias("text")).first().text
    assert clean == "ask  mail [email] now"


def test_words_that_disclose_from_afar(spark):
    """Names and numbers made up for the test: one address in some letters, and numbers that occur once each."""
    random = np.random.default_rng(8)
    letters = [f"Quimby wrote. {sentence(random, 80)} q@x.example {sentence(random, 80)} Yours, Quimby" for _ in range(4)]
    calls = [f"hotline {sentence(random, 80)} +1 (017) 555-77{i}" for i in range(10, 18)]
    copies = [f"Zebulon {sentence(random, 80)} z@x.example"] * 5
    texts = letters + calls + copies + [sentence(random, 20) + " wrote nothing, yours" for _ in range(600)]
    found = disclosure.disclosing_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    marked = {r.doc_id: [(texts[r.doc_id][s.start:s.end], s.kind) for s in r.terms] for r in found if r.terms}
    assert marked == {i: [("Quimby", "name")] * 2 if i < 4 else [("hotline", "term")] for i in range(12)}


def test_mix(docs, rows):
    got = mixing.mix_sources(docs).collect()
    sizes = {i: len((t or "").encode().split()) for i, t, *_ in rows}
    assert {r.doc_id: r["size"] for r in got} == sizes and len(got) == len(rows)
    by = collections.defaultdict(list)
    for r in got:
        by[r.source].append(r)
    total, weights = sum(sizes.values()), dict(zip(["a", "b", None], [5, 2, 1]))
    size = {s: sum(r["size"] for r in v) for s, v in by.items()}
    target, capped = {}, set()
    while True:
        left = total - sum(3 * size[s] for s in capped)
        target = {s: 3 * size[s] if s in capped else left * w / sum(x for y, x in weights.items() if y not in capped) for s, w in weights.items()}
        over = {s for s in target if target[s] > 3 * size[s]}
        if not over:
            break
        capped |= over
    for s, v in by.items():
        assert v[0].target == pytest.approx(target[s])
        assert abs(sum(r["size"] * r.copies for r in v) - target[s]) <= max(r["size"] for r in v) / 2
        assert max(r.copies for r in v) <= 3
    assert {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect()} == {r.doc_id: r.copies for r in got}
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_toxicity_on_texts_not_seen(spark):
    random = np.random.default_rng(2)
    bad = random.random(900) < 0.2
    table = [(i, sentence(random, 60) + (" grumblefoo, blasted" if b else ""), int(random.random() < 0.9), int(b)) for i, b in enumerate(bad)]
    table = spark.createDataFrame(table + [(900, None, None, None), (901, "", None, None)], "doc_id long, text string, quality int, toxic int")
    got = toxicity.rate_texts(table.drop("quality", "toxic"), table.where("doc_id < 500").select("doc_id", "quality", "toxic"))
    rejected = {r.doc_id: r.rejected for r in got.collect()}
    assert np.mean([rejected[i] == bad[i] for i in range(500, 900)]) > 0.98
    assert not rejected[900] and not rejected[901]
    assert not toxicity.rate_texts(table.select("doc_id", "text"), table.limit(0)).where("rejected").count()


def test_nearest(spark):
    random = np.random.default_rng(3)
    vectors = np.round(random.normal(size=(400, 8)), 1)
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, [None] * 8), (402, [float("nan")] * 8), (403, []), (404, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(table, "vec_id long, vector array<double>")
    got = nearest.nearest(table, table.where("vec_id % 50 = 0"), top=7).orderBy("query_id", "rank").collect()
    whole = np.floor(64 * vectors)
    want = []
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:7]
        want += [(q, k, i, int(scores[i])) for k, i in enumerate(order, 1)]
    assert [tuple(r) for r in got] == want


def test_nearest_in_many_parts(spark, monkeypatch, capsys):
    monkeypatch.setattr(nearest, "PART", 2000)
    monkeypatch.setattr(nearest, "RING", 7)
    random = np.random.default_rng(5)
    vectors = random.normal(size=(300, 4))
    vectors[100:200] = vectors[100]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    found = nearest.nearest(table, table.where("vec_id % 3 = 0"), top=5)
    whole = np.floor(64 * vectors)
    want = {(q, k, int(i), int(whole[i] @ whole[q])) for q in range(0, 300, 3)
            for k, i in enumerate([i for i in np.lexsort((np.arange(300), -(whole @ whole[q]))) if i != q][:5], 1)}
    assert {tuple(r) for r in found.collect()} == want
    # Queries go to every part: gathering these copies for a broadcast would fill the driver.
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_ids_round_trip(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], id_files.TOKENIZER)
    tokenizer, at = Tokenizer.from_file(path), 0
    id_files.write_ids(docs, str(tmp_path / "ids"), path)
    got = {r.doc_id: r for r in id_files.read_ids(spark, str(tmp_path / "ids")).collect()}
    for i, text, *_ in rows:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[i].start, got[i].ids) == (at, want)
        at += len(want)
    index = spark.read.parquet(str(tmp_path / "ids" / "index")).orderBy("part", "chunk").collect()
    sizes = id_files.read_chunks(spark, str(tmp_path / "ids")).orderBy("part", "chunk").collect()
    assert [r.start for r in index] == [sum(c.n_ids for c in sizes[:i]) for i in range(len(sizes))]


def test_word_pieces(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], word_pieces.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in word_pieces.decode_ids(word_pieces.encode_texts(docs, path), path).collect()}
    for i, text, *_ in rows:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (got[i].ids, got[i].decoded) == (want, tokenizer.decode(want, skip_special_tokens=False))


def test_last_stage_returns_ids_and_their_text(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], word_pieces.TOKENIZER))
    got = corpus_pipeline.STAGES[-1][1](spark, docs.where("doc_id < 5"), "").collect()
    assert len(got) == 5 and all(r.decoded and r.decoded == tokenizer.decode(r.ids, skip_special_tokens=False) for r in got)


def plain_groups(rows, words=4, percent=85):
    sets = {}
    for i, t, *_ in rows:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    first = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                old, new = sorted((first[i], first[j]), reverse=True)
                first = {k: new if v == old else v for k, v in first.items()}
    return {i: (len(sets[i]), first[i]) for i in sets}


@pytest.mark.parametrize("block", [near_copies.BLOCK, 2])
def test_near_copies(docs, rows, block):
    got = near_copies.near_copy_groups(docs, block=block, bucket=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_groups(rows)


def test_near_copies_at_the_limit(spark):
    """Of 197 shingles, 15 may differ at the end of the text; 16 are too many."""
    random = np.random.default_rng(9)
    texts = []
    for k in [15] * 300 + [16] * 300:
        words = [f"w{i}" for i in random.integers(0, 1 << 40, 200 + k)]
        texts += [" ".join(words[:200]), " ".join(words[:200 - k] + words[200:])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(table).collect()}
    assert got == {i: i - i % 2 if i < 600 else i for i in range(1200)}


def test_a_shared_passage_makes_no_large_group(spark):
    """Texts that share 100 of 140 words, and two of them with a near copy each."""
    random = np.random.default_rng(10)
    passage = sentence(random, 100)
    texts = [passage + "".join(f" w{i}" for i in random.integers(0, 1 << 40, 40)) for _ in range(3000)]
    texts += [texts[0] + " end", texts[1] + " end"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    signed = table.mapInArrow(lambda batches: near_copies._sign(batches, 4), "doc_id long, set long, size long, bands array<long>, sketch binary")
    groups = near_copies.candidate_groups(signed.drop("doc_id")).groupBy("label").count().collect()
    assert max(r["count"] for r in groups) < 30
    got = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(table).collect()}
    assert got == {i: i - 3000 if i >= 3000 else i for i in range(3002)}


@pytest.mark.parametrize("sides", [None, np.arange(200) % 2])
def test_alike_connects_what_all_pairs_do(sides):
    random = np.random.default_rng(11)
    sketches = np.where(random.random((200, 50)) < 0.6, random.integers(0, 9, (20, 50)).repeat(10, axis=0), random.integers(0, 9, (200, 50)))

    def connected(pairs):
        top = np.arange(200)
        for i, j in pairs:
            top[top == top[i]] = top[j]
        return {frozenset(np.flatnonzero(top == t).tolist()) for t in top}
    want = [(i, j) for i in range(200) for j in range(i) if (sketches[i] == sketches[j]).sum() >= 25 and (sides is None or sides[i] != sides[j])]
    assert want and connected(near_copies.alike(sketches, 25, sides)) == connected(want)


def test_tree_links_connect_what_all_pairs_do():
    random = np.random.default_rng(6)
    core = random.integers(0, 1 << 63, 400, np.uint64)
    sets = [np.unique(np.append(random.choice(core, 360, replace=False), random.integers(0, 1 << 63, int(n), np.uint64))) for n in random.integers(0, 60, 80)]

    def connected(pairs):
        top = list(range(len(sets)))
        for i, j in pairs:
            old, new = top[i], top[j]
            top = [new if t == old else t for t in top]
        return {frozenset(i for i in range(len(sets)) if top[i] == t) for t in top}
    links = [(i, j) for i in range(80) for j in range(i) if 100 * (n := len(np.intersect1d(sets[i], sets[j]))) >= 85 * (len(sets[i]) + len(sets[j]) - n)]
    assert connected(near_copies.tree_links(sets)) == connected(links)


def test_exact_copies(docs, rows):
    groups = collections.defaultdict(list)
    for i, t, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    got = exact_copies.copy_groups(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.digest) for r in got} == want
    assert exact_copies.without_copies(docs).count() == len(groups)


@pytest.mark.parametrize("drop", [exact_copies.without_copies, near_copies.without_near_copies])
def test_copies_are_dropped_by_row(spark, drop):
    """Ids made up for the test: some missing, some repeated with the same text or another."""
    one, two, three, four = (f"{w} {w}s and more of {w}" for w in ["apple", "pear", "plum", "fig"])
    table = spark.createDataFrame([(None, one), (None, one), (1, two), (1, two), (2, three), (3, three), (3, four), (None, three)], "doc_id long, text string")
    got = drop(table)
    assert got.columns == table.columns
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == sorted([(None, one), (1, two), (2, three), (3, four)], key=lambda r: r[1])
