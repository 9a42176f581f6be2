"""Hashes of all words of a batch of texts, computed as whole arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at a time; bounds the memory for texts of any length.
SLICE = 1 << 21
_FACTOR = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number and of its inverse, modulo 2 ** 64."""
    both = np.ones((2, length), np.uint64)
    both[0, 1:], both[1, 1:] = _FACTOR, pow(_FACTOR, -1, 1 << 64)
    return tuple(np.multiply.accumulate(both, axis=1))


@lru_cache
def _byte_values(letters_only: bool | None) -> np.ndarray:
    """A random number for each byte, A-Z as a-z, and 0 for those between words; with None all bytes differ."""
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    if letters_only is None:
        return values
    values[65:91] = values[97:123]
    gaps = [9, 10, 11, 12, 13, 32]
    if letters_only:
        gaps = [b for b in range(128) if not chr(b).isalnum()]
    values[gaps] = 0
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that any of them serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _gap_before(table: np.ndarray, data: np.ndarray, at: int, stop: int, end: int) -> int:
    """The last place up to ``stop`` that cuts no word; if there is none, the next one after it."""
    if stop == end:
        return end
    gaps = np.flatnonzero(table[data[at:stop]] == 0)
    while not len(gaps) and stop < end:
        further = min(stop + SLICE, end)
        gaps = np.flatnonzero(table[data[stop:further]] == 0)[:1] + (stop - at)
        stop = further
    return at + int(gaps[-1]) + 1 if len(gaps) else end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts``, and where each text begins in them and the last one ends."""
    texts = texts.cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]], edges - edges[0]


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``values``, from its start to the next; zeros at its end don't count."""
    powers, inverse = _powers(max(SLICE, 1 << (len(values) - 1).bit_length()))
    return np.add.reduceat(values * powers[:len(values)], starts) * inverse[starts]


def piece_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of ``data`` from one start to the next, all bytes counted."""
    return mix(run_hashes(_byte_values(None)[data], starts)) if len(starts) else np.zeros(0, np.uint64)


def word_hashes(texts: pa.Array, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word of ``texts``, and where each text's words begin.

    Words are runs of bytes other than ASCII white space (``letters_only``: of letters,
    digits and non-ASCII bytes), A-Z taken as a-z. The words of text i are
    ``hashes[begins[i]:begins[i + 1]]``. Null texts have none.
    """
    data, edges = text_bytes(texts)
    hashes, places = placed_words(data, edges, letters_only)
    return hashes, np.searchsorted(places, edges)


def placed_words(data: np.ndarray, edges: np.ndarray, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of ``data``, and its first byte; no word goes over one of the ``edges``."""
    table = _byte_values(letters_only)
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at, end = 0, len(data)
    while at < end:
        stop = _gap_before(table, data, at, min(at + SLICE, end), end)
        values = table[data[at:stop]]
        inside = values != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cuts = edges[np.searchsorted(edges, at):np.searchsorted(edges, stop)] - at
        first[cuts] = inside[cuts]
        starts = np.flatnonzero(first)
        if len(starts):
            hashes.append(run_hashes(values, starts))
            places.append(starts + at)
        at = stop
    return mix(np.concatenate(hashes)), np.concatenate(places)


class KnownIds:
    """The token ids of pieces of text, by the pieces' hashes; some 50 bytes for each."""

    def __init__(self, limit: int = 1_500_000) -> None:
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.names, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.edges, self.pool = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def missing(self, names: np.ndarray) -> np.ndarray:
        """The first place in ``names`` of each one that is unknown."""
        if len(self.names) > self.limit:
            self.clear()
        distinct, first = np.unique(names, return_index=True)
        if not len(self.names):
            return first
        return first[self.names[np.minimum(np.searchsorted(self.names, distinct), len(self.names) - 1)] != distinct]

    def add(self, names: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.argsort(names)
        at = np.searchsorted(self.names, names[order])
        self.places = np.insert(self.places, at, (order + len(self.edges) - 1).astype(np.int32))
        self.names = np.insert(self.names, at, names[order])
        self.edges = np.append(self.edges, self.edges[-1] + np.cumsum(lengths))
        self.pool = np.append(self.pool, ids.astype(np.uint32))

    def ids(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and where each piece's begin and the last one's end."""
        if not len(names):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        places = self.places[np.searchsorted(self.names, names)]
        lengths = self.edges[places + 1] - self.edges[places]
        edges = np.insert(np.cumsum(lengths), 0, 0)
        return self.pool[np.arange(edges[-1]) + np.repeat(self.edges[places] - edges[:-1], lengths)], edges


def text_parts(batches, column: str | int = "text", size: int = 4 << 20):
    """The rows of Arrow ``batches`` in smaller ones of about ``size`` bytes of text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        places = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(places)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
