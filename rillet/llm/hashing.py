"""Hash the words of whole columns of texts at once, for tasks that work on Arrow batches.

Words are runs of anything but blanks, with A to Z in lower case. A batch's bytes are hashed as
one array: each byte has a random 64-bit value, multiplied by a power that rises with its place,
and the sums between word starts are brought back to a common power. Working memory is about 50
bytes per byte of text in a slice; a slice holds ``SLICE_BYTES`` or one longer text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BLANKS = b" \t\n\x0b\x0c\r"
BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all of them; no two numbers meet."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(BLANKS)] = 0
    return values


BYTE_VALUES = _byte_values()
IS_BLANK = np.isin(np.arange(256), list(BLANKS))


def place_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, for places below ``n``."""
    if len(_powers[0]) < n:
        for i, base in enumerate((int(BASE), pow(int(BASE), -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts of a column in slices: first row, their bytes, and where each text starts.

    The starts end with the length of the bytes. Null texts are empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(starts, starts[row] + SLICE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[starts[row]:starts[end]], starts[row:end + 1] - starts[row]
        row = end


def word_places(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where each word of the texts begins."""
    if not len(data):
        return np.zeros(0, np.int64)
    blank = IS_BLANK[data]
    begins = ~blank
    begins[1:] &= blank[:-1]
    heads = starts[:-1][starts[:-1] < starts[1:]]
    begins[heads] = ~blank[heads]
    return np.flatnonzero(begins)


def hash_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word in order, and for each text the number of words before it.

    The second array ends with the number of all words.
    """
    at = word_places(data, starts)
    before = np.searchsorted(at, starts)
    if not len(at):
        return np.zeros(0, np.uint64), before
    powers, inverse = place_powers(len(data))
    sums = np.add.reduceat(BYTE_VALUES[data] * powers, at)
    return mix(sums * inverse[at]), before


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; all words as one run if there are fewer."""
    width = min(width, len(words))
    if not width:
        return words
    runs = words[:len(words) - width + 1] + np.uint64(width)
    for i in range(1, width):
        runs = runs * BASE + words[i:len(words) - width + 1 + i]
    return mix(runs)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in the order of the rows."""
    for _, data, starts in slices(texts):
        words, before = hash_words(data, starts)
        for a, b in zip(before[:-1], before[1:]):
            found = np.sort(shingles(words[a:b], width))
            yield found[np.concatenate([found[:1] == found[:1], found[1:] != found[:-1]])]
