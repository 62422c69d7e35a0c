"""Whole columns of text as NumPy arrays: words, word hashes and shingle hashes without a Python loop per word.

A ``TextBlock`` is a run of complete texts laid end to end as UTF-8 bytes.  ``text_blocks``
cuts a column into blocks of a few megabytes, so that memory stays bounded by one block or
by the longest single text; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Word bytes after lower-casing: everything but ASCII white space ...
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
# ... and digits, ASCII letters and every non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[list(range(0x30, 0x3A)) + list(range(0x61, 0x7B)) + list(range(0x80, 0x100))] = True

_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_S32, _S29 = np.uint64(32), np.uint64(29)
_BYTE_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


@dataclass
class TextBlock:
    """Texts ``first`` .. ``first + len(offsets) - 1`` of a column; text i holds ``data[offsets[i]:offsets[i+1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string or binary column into blocks of whole values; a missing one counts as empty."""
    if not len(column):
        return
    column = (column.fill_null("") if column.null_count else column).cast(pa.large_binary())
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextBlock(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def join_texts(texts: list[bytes]) -> TextBlock:
    """A block of UTF-8 texts that are already in hand."""
    return TextBlock(0, np.frombuffer(b"".join(texts), np.uint8),
                     np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)]))


def gather_runs(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``flat[starts[i]:starts[i] + lengths[i]]`` one after another."""
    ends = np.cumsum(lengths)
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


@dataclass
class Words:
    """Words of a block in order: byte spans, the text each belongs to, and each text's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # words of text i are bounds[i] .. bounds[i + 1] - 1

    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(block: TextBlock, word_bytes: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
    """Maximal runs of ``word_bytes`` in each text, after lower-casing A to Z unless told not to."""
    data = LOWER[block.data] if lower else block.data
    inside = word_bytes[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    inner = block.offsets[(block.offsets > 0) & (block.offsets < len(data))]
    opens[inner] = inside[inner]
    closes[inner - 1] = inside[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, starts, ends, np.searchsorted(starts, block.offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> _S32)
    h *= _M2
    h ^= h >> _S29
    h *= _M1
    h ^= h >> _S32
    return h


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, read eight bytes at a time."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(words.data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    left = words.ends - words.starts
    h = mix(left.astype(np.uint64) * _M1 + (eights[words.starts] & _BYTE_MASKS[np.minimum(left, 8)]))
    todo = np.flatnonzero(left > 8)
    at = 8
    while len(todo):
        rest = np.minimum(left[todo] - at, 8)
        h[todo] = mix(h[todo] * _M1 + (eights[words.starts[todo] + at] & _BYTE_MASKS[rest]))
        at += 8
        todo = todo[left[todo] > at]
    return h


def hash_windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``width`` consecutive words of one text.

    Returns the window hashes in text order and their bounds per text.  A text with fewer
    words, but not none, has its whole sequence as one window.
    """
    counts = np.diff(bounds)
    n_windows = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(n_windows)])
    first = np.repeat(bounds[:-1] - out_bounds[:-1], n_windows) + np.arange(out_bounds[-1])
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    total = np.zeros(len(first), np.uint64)
    short = np.repeat(counts < width, n_windows)
    length = np.repeat(np.minimum(counts, width), n_windows)
    for j in range(width):
        part = padded[first + j]
        if short.any():
            part[length <= j] = 0
        total = mix(total * _M1 + part) if j else part.copy()
    return total, out_bounds


def sorted_sets(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each text in ascending order, and their bounds per text."""
    values = values.copy()
    keep = np.ones(len(values), bool)
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        values[lo:hi].sort()
    keep[1:] = values[1:] != values[:-1]
    inner = bounds[:-1][bounds[:-1] < len(values)]
    keep[inner] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return values[keep], kept[bounds]
