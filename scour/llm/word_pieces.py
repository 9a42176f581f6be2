"""Byte-pair encoding by speculation, and decoding.

Merging pairs one by one is slow. Instead, each new word is first cut greedily into the
longest tokens that fit. That guess is what merging gives if every two adjacent tokens
are what merging gives for their own characters. All pairs of a batch are checked
at once against those known to be compatible; only words with a pair that fails are merged step by step.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.llm.tables import read_table
from scour.llm.words import KnownIds, placed_words, text_bytes, text_parts

TOKENIZER = "word_bpe_49k.json"
PLAIN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")
JOINED = 200  # failing words merged in one call
END = "\ue000"  # stands for the end mark while guessing, as one character


class WordEncoder:
    """Encodes and decodes like the tokenizers library does with a BPE whose words have an end mark."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import ahocorasick
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        mark, vocabulary = model["end_of_word_suffix"], model["vocab"]
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.size = self.tokenizer.get_vocab_size()
        self.tokens, self.numbers = np.full(self.size, "", object), np.array([str(i) for i in range(self.size)], object)
        for token, i in self.tokenizer.get_vocab().items():
            self.tokens[i] = token
        self.longest = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            text = token.removesuffix(mark) + END if token.endswith(mark) else token
            self.longest.add_word(text, (i, len(text)))
        self.longest.make_automaton()
        self.ends = np.array([t.endswith(mark) for t in self.tokens])
        self._read_merges([m if isinstance(m, list) else m.split(" ") for m in model["merges"]], vocabulary)
        self.known, self.merged = KnownIds(), 0

    def _read_merges(self, merges: list, vocabulary: dict[str, int]) -> None:
        """Ranks by pair, and for each token what stands at its two edges while it is merged.

        At its right edge, say, stand the token itself, the right part that it was merged from, that part's right part and so on,
        each until the merge of some rank takes it in.
        """
        made = {vocabulary[a + b]: (vocabulary[a], vocabulary[b], rank) for rank, (a, b) in reversed(list(enumerate(merges)))}
        codes = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        self.rank_of = np.argsort(codes, kind="stable")
        self.codes = codes[self.rank_of]
        self.edges = []
        for side in (1, 0):
            begins, parts, until = np.zeros(self.size + 1, np.int64), [], []
            for token in range(self.size):
                part, rank = token, len(merges)
                while True:
                    parts.append(part)
                    until.append(rank)
                    if part not in made:
                        break
                    part, rank = made[part][side], made[part][2]
                begins[token + 1] = len(parts)
            self.edges.append((begins, np.array(parts), np.array(until)))

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the characters of each two tokens gives just these two.

        It doesn't if something at the right edge of the first merges with something at the left edge of the second
        before either is taken in by its own token.
        """
        (begins, parts, until), (begins_2, parts_2, until_2) = self.edges
        depths, depths_2 = np.diff(begins)[left], np.diff(begins_2)[right]
        combined = depths * depths_2
        pair = np.repeat(np.arange(len(left)), combined)
        inside = np.arange(len(pair)) - np.repeat(np.cumsum(combined) - combined, combined)
        one = begins[left][pair] + inside // depths_2[pair]
        two = begins_2[right][pair] + inside % depths_2[pair]
        codes = parts[one] * self.size + parts_2[two]
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        # Of equal ranks the leftmost pair merges first.
        across = (self.codes[at] == codes) & (self.rank_of[at] < until[one]) & (self.rank_of[at] <= until_2[two])
        fine = np.ones(len(left), bool)
        fine[pair[across]] = False
        return fine

    def pieces(self, word: str) -> list[str]:
        """The parts of a word that are encoded apart, in the characters of the vocabulary."""
        if word.isascii() and word.isprintable():
            return PLAIN.findall(word.lower())
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(word))]

    def learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has: guess all, check all pairs, merge where one fails."""
        cut = [[] if any(s in w for s in self.special) else self.pieces(w) for w in words]
        lines = [END.join([*pieces, ""]) for pieces in cut]
        guesses = [[v for _, v in self.longest.iter_long(line)] for line in lines]
        lengths = np.array([len(g) for g in guesses], np.int64)
        ids, sizes = np.array([v for g in guesses for v in g], np.int64).reshape(-1, 2).T
        owner = np.repeat(np.arange(len(words)), lengths)
        # A guess that leaves out characters has cut off an end mark.
        wrong = np.bincount(owner, sizes, len(words)) != [len(line) for line in lines]
        inner = np.flatnonzero((owner[1:] == owner[:-1]) & ~self.ends[ids[:-1]])
        wrong[owner[inner[~self.compatible(ids[inner], ids[inner + 1])]]] = True
        found = np.split(ids, np.cumsum(lengths)[:-1])
        failing = np.flatnonzero(wrong).tolist()
        self.merged += len(failing)
        texts = [" ".join([words[i] for i in failing[k:k + JOINED]]) for k in range(0, len(failing), JOINED)]
        merged = np.fromiter((i for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False) for i in e.ids), np.int64)
        # The last token of each piece has the end mark.
        stops = np.insert(np.flatnonzero(self.ends[merged]) + 1, 0, 0)[np.cumsum([0, *[len(cut[i]) for i in failing]])]
        for i, a, b in zip(failing, stops[:-1], stops[1:]):
            found[i] = merged[a:b]
        for i, word in enumerate(words):
            if not cut[i]:
                found[i] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.int64)
        return np.concatenate(found), np.array([len(f) for f in found])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and the last one's end."""
        data, edges = text_bytes(texts)
        names, starts = placed_words(data, edges)
        new = self.known.missing(names)
        if len(new):
            stops = np.append(starts, len(data))
            # Up to the next word there is only white space.
            self.known.add(names[new], *self.learn([data[starts[i]:stops[i + 1]].tobytes().decode().rstrip(" \t\n\v\f\r") for i in new]))
        ids, words = self.known.ids(names)
        return ids, words[np.searchsorted(starts, edges)]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own text, as the library joins them for a model without a decoder."""
        return " ".join(self.tokens[ids])


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _encode(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, size=1 << 20):
            ids, begins = encoder(path).encode(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])
    return encode


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array<int>) of each row of ``docs``; a null text is empty and has none.

    ``tokenizer`` is the path of a word-level BPE of the tokenizers library, found on every machine.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    return texts.mapInArrow(_encode(tokenizer), "doc_id long, ids array<int>")


def _decode(path: str, digest: bool):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(path)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                lists = part.column("ids")
                edges, ids = lists.offsets.to_numpy(), lists.values.to_numpy()
                texts = [tokens.decode(ids[a:b]) for a, b in zip(edges[:-1], edges[1:])]
                if not digest:
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])
                    continue
                sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
                numbers = [sha(" ".join(tokens.numbers[ids[a:b]])) for a, b in zip(edges[:-1], edges[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(edges).astype(np.int64)), pa.array(numbers),
                                                  pa.array([sha(t) for t in texts])], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return decode


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text ``decoded`` from the ids, special tokens included."""
    return encoded.select("doc_id", "ids").mapInArrow(_decode(tokenizer, False), "doc_id long, ids array<int>, decoded string")


def _both_ways(path: str, digest: bool):
    """Encode and decode in one Python worker, which needs the tokenizer once."""
    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _decode(path, digest)(_encode(path)(batches))
    return both


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """:func:`decode_ids` of :func:`encode_texts`, in one step."""
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    return texts.mapInArrow(_both_ways(tokenizer, False), "doc_id long, ids array<int>, decoded string")


def encoded_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Number of ids of each document, and digests of its ids and of the text decoded from them."""
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    return texts.mapInArrow(_both_ways(tokenizer, True), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode all documents."""
    return encoded_digests(read_table(spark, folder, "documents"), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER))
