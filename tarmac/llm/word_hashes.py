"""Hashes of words and shingles for whole Arrow batches of texts, without a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; working arrays take about forty times as much.
PIECE = 1 << 20
_PLACES = 4096
_rng = np.random.default_rng(20240131)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE = _rng.integers(1, 2**63, _PLACES, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that any of their bits can be used."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def halves(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers in (0, 1) from each mixed value."""
    return ((x >> np.uint64(32)) + 0.5) / 2.0**32, ((x & np.uint64(2**32 - 1)) + 0.5) / 2.0**32


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each space-separated word, and for each text the index of its first word (one more at the end).

    Null texts have no words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    hashes, starts, a = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while a < len(data):
        b = _cut(data, min(a + PIECE, len(data)))
        found, at = _piece(data[a:b], ends[(ends >= a) & (ends < b)] - a)
        hashes.append(found)
        starts.append(at + a)
        a = b
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), ends)


def _cut(data: np.ndarray, at: int) -> int:
    """The first place from `at` on that holds a space, so that no word is cut."""
    while at < len(data):
        spaces = np.flatnonzero(_SPACE[data[at : at + PIECE]])
        if len(spaces):
            return at + int(spaces[0])
        at += PIECE
    return len(data)


def _piece(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    word = ~_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    first[begins] = word[begins]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    inside = np.flatnonzero(word)
    begin = np.flatnonzero(first[inside])
    place = np.arange(len(inside)) - np.repeat(begin, np.diff(np.append(begin, len(inside))))
    values = _BYTE[data[inside]] * _PLACE[place & (_PLACES - 1)]
    values ^= values >> np.uint64(29)
    return mix(np.add.reduceat(values, begin)), starts


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The text's index and the hash of each run of `size` words; a shorter text with a word has one shingle of all its words."""
    words, first = word_hashes(texts)
    n = np.diff(first)
    doc = np.repeat(np.arange(len(n)), n)
    end = first[1:][doc]
    joined, at = np.zeros(len(words), np.uint64), np.arange(len(words))
    for j in range(size):
        there = at + j < end
        joined = mix(joined + np.uint64(j + 1)) + np.where(there, words[np.minimum(at + j, len(words) - 1)], np.uint64(0)) if len(words) else joined
    whole = (at + size <= end) | (at == first[:-1][doc])
    return doc[whole], mix(joined[whole])


def counted_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different shingles in order of text and hash, with how often the text holds them.

    Text and 48 bits of the hash share one number, so that a plain sort does; at most 65,536 texts fit.
    """
    doc, shingle = shingles(texts, size)
    both = np.sort((doc.astype(np.uint64) << np.uint64(48)) | (shingle >> np.uint64(16)))
    at = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])) if len(both) else np.empty(0, np.int64)
    both, times = both[at], np.diff(np.append(at, len(both)))
    return (both >> np.uint64(48)).astype(np.int64), both & np.uint64(2**48 - 1), times
