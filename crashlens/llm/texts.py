"""Word and shingle hashes of whole texts, computed on Arrow buffers.

The functions run inside Spark tasks (``mapInArrow``).  A batch of texts is
hashed with a handful of numpy passes over its UTF-8 bytes, so no Python
object is made per word.  Work is cut into slices of a few megabytes, which
bounds the memory of a task whatever the batch holds; a longer text is one
slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
SEPARATOR = 32
SLICE_BYTES = 2 << 20
SEGMENT_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def word_table() -> np.ndarray:
    """Byte map: ASCII white space separates words, A-Z become lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[list(SPACES)] = SEPARATOR
    table[65:91] += 32
    return table


def letter_table() -> np.ndarray:
    """Byte map: words are runs of letters; ASCII signs and digits separate."""
    table = word_table()
    letters = [b for b in range(256) if b >= 128 or chr(b).isalpha()]
    table[[b for b in range(128) if b not in letters]] = SEPARATOR
    return table


def shape_table() -> np.ndarray:
    """Byte map: the kind of each character (capital, letter, digit, sign)."""
    table = word_table()
    table[[*range(97, 123), *range(128, 256)]] = ord("a")
    table[65:91] = ord("A")
    table[48:58] = ord("0")
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each text; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offs = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offs[0]:offs[-1]], offs - offs[0]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up), np.cumprod(down)
    return _powers


def _segments(is_space: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about SEGMENT_BYTES that end behind white space."""
    start, n = 0, len(is_space)
    while start < n:
        stop = start + SEGMENT_BYTES
        if stop < n:
            later = stop
            while later < n and not is_space[later:later + 4096].any():
                later += 4096
            stop = later + int(is_space[later:later + 4096].argmax()) + 1 if later < n else n
        yield start, min(stop, n)
        start = min(stop, n)


def word_hashes(texts: pa.Array, table: np.ndarray | None = None,
                squeeze: bool = False, prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of every text, and each text's offset in them.

    ``table`` maps bytes to bytes, with :data:`SEPARATOR` between words.  With
    ``squeeze`` a run of one mapped byte counts once; with ``prefix`` only that
    many bytes of each word are hashed.
    """
    data, offs = text_bytes(texts)
    data = (word_table() if table is None else table)[data]
    is_space = data == SEPARATOR
    first = np.zeros(len(data) + 1, bool)
    first[offs] = True
    inner = ~is_space
    after_space, before_space = np.ones(len(data), bool), np.ones(len(data), bool)
    after_space[1:], before_space[:-1] = is_space[:-1], is_space[1:]
    starts = np.flatnonzero(inner & (after_space | first[:-1]))
    ends = np.flatnonzero(inner & (before_space | first[1:])) + 1
    if prefix is not None:
        ends = np.minimum(ends, starts + prefix)
    bounds = np.searchsorted(starts, offs)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    values = data.astype(np.uint8)
    if squeeze:
        same = np.zeros(len(data), bool)
        same[1:] = data[1:] == data[:-1]
        same[starts] = False
    hashes = np.empty(len(starts), np.uint64)
    for a, b in _segments(is_space):
        i, j = np.searchsorted(starts, [a, b])
        if i == j:
            continue
        up, down = _power_tables(b - a + 1)
        v = values[a:b].astype(np.uint64) + np.uint64(1)
        if squeeze:
            # A dropped byte adds nothing; positions count the bytes kept.
            kept = ~same[a:b]
            place = np.cumsum(kept) - kept
            terms = np.where(kept, v * up[place], np.uint64(0))
            shift = down[place[starts[i:j] - a]]
        else:
            terms, shift = v * up[:b - a], down[starts[i:j] - a]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        hashes[i:j] = (sums[ends[i:j] - a] - sums[starts[i:j] - a]) * shift
    return mix(hashes), bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every run of ``width`` words inside one text, in text order.

    A text with fewer words, but at least one, has its whole sequence as one
    shingle.
    """
    counts = np.diff(bounds)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(out_bounds[-1], np.uint64)
    factor = np.uint64(0xD6E8FEB86659FD93)
    if len(words) >= width:
        rolled = words[:len(words) - width + 1].copy()
        for k in range(1, width):
            rolled = rolled * factor + words[k:len(words) - width + 1 + k]
        text = np.repeat(np.arange(len(counts)), counts)
        out[np.repeat(counts >= width, sizes)] = rolled[text[:len(rolled)] == text[width - 1:]]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        value = np.uint64(counts[i])
        for w in words[bounds[i]:bounds[i + 1]]:
            value = mix(np.array([value ^ w], np.uint64))[0]
        out[out_bounds[i]] = value
    return mix(out), out_bounds


def count_words(texts: pa.Array) -> np.ndarray:
    """Number of words of each text."""
    data, offs = text_bytes(texts)
    inner = word_table()[data] != SEPARATOR
    starts = inner.copy()
    starts[1:] &= ~inner[:-1]
    at = offs[:-1][offs[:-1] < len(data)]
    starts[at] = inner[at]
    total = np.concatenate([[0], np.cumsum(starts)])
    return total[offs[1:]] - total[offs[:-1]]
