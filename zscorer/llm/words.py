"""Hashes of the words of whole texts, computed over Arrow buffers.

A batch of texts is one long byte buffer. Word boundaries, word hashes and
hashes of word sequences are array operations on that buffer, so no Python
code runs per word and no text is cut short. Letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds the arrays a task holds.
CHUNK_BYTES = 4 << 20
#: Rows handled at once, for tables of very short texts.
CHUNK_ROWS = 60_000
_SEGMENT = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x += _STEP
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... modulo 2^64."""
    out = np.full(max(count, 1), base % 2**64, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 2**64)
_UP, _DOWN = powers(_BASE, _SEGMENT), powers(_INVERSE, _SEGMENT)
#: A random number for each byte; in FOLDED, A-Z have those of a-z.
EXACT = mix(np.arange(256, dtype=np.uint64))
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]

#: True for the bytes of a word: all but the space and the control characters 9 to 13.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: True for ASCII letters and every byte of a non-ASCII character.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text begins and ends in them; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut between rows into pieces of about ``size`` bytes of text (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + size, side="right"))
            stop = min(max(stop, start + 1), start + CHUNK_ROWS)
            yield batch.slice(start, stop - start)
            start = stop


def word_spans(
    data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the word index at which each text begins (plus the total)."""
    inside = in_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins, ends = bounds[:-1], bounds[1:]
    begins, ends = begins[begins < len(data)], ends[ends > 0] - 1
    first[begins] = inside[begins]
    last[ends] = inside[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = FOLDED) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(int(np.searchsorted(ends, low + _SEGMENT, side="right")), i + 1)
        piece = codes[data[low : ends[j - 1]]]
        up = _UP if len(piece) <= _SEGMENT else powers(_BASE, len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * up[: len(piece)], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * _DOWN[starts[i:j] - low]
        i = j
    return mix(out)


def word_hashes(
    data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the word index at which each text begins (plus the total)."""
    starts, ends, first = word_spans(data, bounds, in_word)
    return span_hashes(data, starts, ends), first


def shingle_sets(words: np.ndarray, first: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    A text of fewer words has one run, all its words; a text without words has none.
    """
    sums = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        sums *= np.uint64(_BASE)
        sums += words[k : len(words) - size + 1 + k] if len(sums) else 0
    runs = mix(sums)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            whole = words[a:b] * powers(_INVERSE, b - a)
            out.append(mix(np.array([whole.sum(dtype=np.uint64) + np.uint64(b - a)])))
        else:
            out.append(runs[:0])
    return out
