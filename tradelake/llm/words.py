"""Words of many texts at once, as whole-number codes of one dictionary.

The texts of an Arrow column lie end to end in one buffer.  Looking up what
each byte is (part of a word, a gap, or a break between pieces) splits them all
in a few passes over that buffer, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD, GAP, BREAK = 0, 1, 2
#: Bytes of text that are split at once, unless a single text is longer.
SLICE_BYTES = 16 * 1024 * 1024

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """Words in reading order: code, text and piece of each, and the dictionary that the codes index."""

    dictionary: pa.Array
    codes: np.ndarray
    text: np.ndarray
    piece: np.ndarray
    lengths: np.ndarray


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split(texts: pa.Array, kinds: np.ndarray) -> Words:
    """The words of ``texts`` with A-Z in lower case; ``kinds`` says for each of the 256 bytes what it is.

    A piece ends at each break and with its text.
    """
    data, offsets = raw(texts)
    kind = kinds[data]
    inside = kind == WORD
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    lengths = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    body = _LOWER[data[inside]]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(body)])
    encoded = words.dictionary_encode()
    text = np.searchsorted(offsets, starts, "right") - 1
    piece = np.searchsorted(np.flatnonzero(kind == BREAK), starts) + text
    return Words(encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), text, piece, lengths)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in batches of at most ``size`` bytes of ``column``, or of one longer text."""
    for batch in batches:
        lengths = np.diff(raw(batch.column(column))[1])
        at = 0
        while at < batch.num_rows:
            n = max(1, int(np.searchsorted(np.cumsum(lengths[at:]), size, "right")))
            yield batch.slice(at, n)
            at += n
