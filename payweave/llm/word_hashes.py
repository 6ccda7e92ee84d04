"""64-bit hashes of words and word n-grams for whole Arrow batches at once.

Texts are split into words by byte class, ASCII letters count as lower case,
and every word gets a position-independent polynomial hash. All steps are
numpy passes over blocks of bytes, so memory stays bounded however long a text is.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Bytes between words: white space only, or every ASCII byte but letters and digits.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALNUM = np.zeros(256, dtype=bool)
NOT_ALNUM[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def hash_words(texts: pa.Array, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin in them.

    Text ``i`` (null: empty) has the words ``hashes[first[i]:first[i + 1]]``.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    hashes, starts = [], []
    begin, stop = int(offsets[0]), int(offsets[-1])
    while begin < stop:
        end = min(begin + BLOCK_BYTES, stop)
        # A block ends between two words: at a separator or where a text begins.
        border = int(offsets[np.searchsorted(offsets, end)])
        while end < border:
            ahead = separators[data[end:min(end + 4096, border)]]
            if ahead.any():
                end += int(ahead.argmax())
                break
            end += len(ahead)
        h, s = _hash_block(data[begin:end], separators,
                           offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, end)]
                           - begin)
        hashes.append(h)
        starts.append(s + begin)
        begin = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def _hash_block(data, separators, borders):
    """Hashes and start positions of the words in one block of bytes."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    first[borders] |= inside[1:-1][borders]
    before = borders[borders > 0] - 1
    last[before] |= inside[1:-1][before]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    size = BLOCK_BYTES + 4096
    power, inverse = _powers(size if len(data) <= size else len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts]), starts


def hash_ngrams(words: np.ndarray, n: int, starts: np.ndarray | None = None) -> np.ndarray:
    """The hash of each run of ``n`` consecutive words, or of those that begin at ``starts``."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    weight = mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    total = np.full(len(words) - n + 1 if starts is None else len(starts), n, dtype=np.uint64)
    for i in range(n):
        run = words[i:len(words) - n + 1 + i] if starts is None else words[starts + i]
        total += run * weight[i]
    return mix(total)


def hash_shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's n-grams; a shorter text is one n-gram."""
    return np.unique(hash_ngrams(words, min(n, len(words)) or 1))
