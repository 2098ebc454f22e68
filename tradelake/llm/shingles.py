"""Word shingles and MinHash values of whole texts, computed on Arrow buffers with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  A document's shingles are its
runs of ``width`` consecutive words.  A text with fewer words has one shingle,
its whole word sequence; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, so memory does not grow with the batch.
SLICE_BYTES = 1 << 21

_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about SLICE_BYTES of text each, at least one row."""
    start = 0
    while start < len(offsets) - 1:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1)
        yield start, end
        start = end


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; nulls are empty texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(hashes, ends)`` for consecutive slices of rows.

    ``hashes`` holds the distinct shingle hashes of the slice's texts, one text
    after the other and sorted within each; row ``i`` of the slice ends at ``ends[i]``.
    """
    if not len(texts):
        return
    data, offsets = text_buffers(texts)
    longest = max((int(offsets[b] - offsets[a]) for a, b in _slices(offsets)), default=0) + 1
    powers, inverses = _powers(_BASE, longest), _powers(_INVERSE, longest)
    for first, last in _slices(offsets):
        rows = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        yield _distinct(*_shingles(part, rows, powers, inverses, width))


def _shingles(part, rows, powers, inverses, width) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes in text order and the number of them per row."""
    n_rows = len(rows) - 1
    inside = ~_SPACE[part]
    before = np.empty(len(part) + 1, dtype=bool)
    before[0], before[1:] = False, inside
    before[rows[:-1]] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.empty(len(part) + 1, dtype=bool)
    after[:-1], after[-1] = inside, False
    after[rows[1:]] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    sums = np.zeros(len(part) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[part] * powers[: len(part)], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
    per_row = np.diff(np.searchsorted(starts, rows))
    firsts = np.concatenate(([0], np.cumsum(per_row)[:-1]))
    out = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width if len(out) else 0):
        out = out * np.uint64(_BASE) + words[k : k + len(out)]
    counts = np.where(per_row >= width, per_row - width + 1, np.minimum(per_row, 1))
    # positions of each row's shingles among the word positions
    at = np.repeat(firsts - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
    hashes = out[np.minimum(at, max(0, len(out) - 1))] if len(out) else np.zeros(len(at), dtype=np.uint64)
    for row in np.flatnonzero((per_row > 0) & (per_row < width)):
        whole = np.uint64(per_row[row])
        with np.errstate(over="ignore"):
            for word in words[firsts[row] : firsts[row] + per_row[row]]:
                whole = whole * np.uint64(_BASE) + word
        hashes[counts[:row].sum()] = whole
    assert len(counts) == n_rows
    return mix(hashes), counts


def _distinct(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.concatenate(([0], np.cumsum(counts)))
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return np.concatenate(sets), np.cumsum([len(s) for s in sets])


def minhashes(hashes: np.ndarray, ends: np.ndarray, count: int, seed: int = 7) -> np.ndarray:
    """``count`` MinHash values per row (rows x count); rows without shingles get all ones."""
    rng = np.random.default_rng(seed)
    masks = rng.integers(0, 1 << 63, count, dtype=np.uint64)
    factors = rng.integers(0, 1 << 63, count, dtype=np.uint64) | np.uint64(1)
    out = np.full((len(ends), count), np.uint64(0xFFFFFFFFFFFFFFFF))
    starts = np.concatenate(([0], ends[:-1]))
    full = ends > starts
    if full.any():
        for k in range(count):
            out[full, k] = np.minimum.reduceat((hashes ^ masks[k]) * factors[k], starts[full])
    return out
