"""Texts of an Arrow batch as one byte array, with words and rolling hashes found by numpy.

Operators that look inside texts run in ``mapInArrow`` tasks.  They cut each batch into blocks of a
few megabytes (a longer text is a block of its own), so memory follows the longest text and not the
batch.  Positions are byte positions; a word never crosses the border of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_BASE = {"bytes": 0x9E3779B97F4A7C15, "words": 0xD6E8FEB86659FD93}
_POWERS: dict[str, tuple[np.ndarray, np.ndarray]] = {}
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)


def byte_class(pattern_bytes: list[tuple[int, int]], inside: bool = True) -> np.ndarray:
    """A lookup table of 256 flags: True inside (or outside) the given inclusive byte ranges."""
    table = np.zeros(256, dtype=bool)
    for first, last in pattern_bytes:
        table[first:last + 1] = True
    return table if inside else ~table


#: Words are runs of anything but ASCII white space.
SPACE_SEPARATED = byte_class([(0x20, 0x20), (0x09, 0x0D)], inside=False)
#: Words are runs of ASCII digits, lower-case letters and all characters beyond ASCII.
ALPHANUMERIC = byte_class([(0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(kind: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse modulo 2**64, kept for the next block."""
    have = _POWERS.get(kind)
    if have is None or len(have[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1 if kind == "bytes" else 1 << 18)
        base = _BASE[kind]
        up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        have = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
        if size <= 4 * BLOCK_BYTES:
            _POWERS[kind] = have
    return have


class Rolling:
    """Hashes of any stretch of a sequence from one pass over it."""

    def __init__(self, values: np.ndarray, kind: str):
        up, self._down = _powers(kind, len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:len(values)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal stretches have equal hashes, wherever they start."""
        length = np.asarray(end - start).astype(np.uint64)
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + length)


class Block:
    """Some whole texts: ``data`` (bytes), ``bounds`` (text i is data[bounds[i]:bounds[i + 1]])."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first_row: int):
        self.data, self.bounds, self.first_row = data, bounds, first_row
        self.n_texts = len(bounds) - 1

    def lower_ascii(self) -> None:
        upper = (self.data >= 0x41) & (self.data <= 0x5A)
        self.data = self.data + (upper * np.uint8(32)).astype(np.uint8)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each text has."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def byte_hashes(self) -> Rolling:
        return Rolling(_BYTE_VALUES[self.data], "bytes")

    def find_words(self, word_bytes: np.ndarray) -> None:
        """Set ``starts`` and ``ends`` of all words, and ``word_bounds`` (words of text i)."""
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = word_bytes[self.data]
        border = np.zeros(len(self.data) + 1, dtype=bool)
        border[self.bounds] = True
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
        self.word_bounds = np.searchsorted(self.starts, self.bounds)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), np.diff(self.word_bounds))

    def word_hashes(self) -> np.ndarray:
        return self.byte_hashes().of(self.starts, self.ends)

    def window_starts(self, width: int, bounds: np.ndarray | None = None) -> np.ndarray:
        """Starts of all windows of ``width`` items that stay inside one text."""
        return window_starts(self.word_bounds if bounds is None else bounds, width)


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[0], bounds[-1])
    return np.flatnonzero(room >= width) + bounds[0]


def covered(starts: np.ndarray, width: int | np.ndarray, n: int) -> np.ndarray:
    """Flags of the ``n`` items that lie in a stretch [start, start + width)."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + width, -1)
    return np.cumsum(steps[:-1]) > 0


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks of whole texts; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        end = min(end, len(texts))
        yield Block(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], row)
        row = end
