"""Words of many texts at once, as numpy arrays over an Arrow column's bytes.

A block holds at most 4,096 whole texts of about a megabyte together, so memory
stays bounded whatever the row count of an Arrow batch; one longer text makes a
block of its own. Words and windows of words get 64-bit hashes from prefix sums of a
polynomial, so the cost does not depend on a window's length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\v\f\r"
#: The same set for Spark's regular expressions.
SPACES_PATTERN = r"[\x20\x09-\x0D]+"
BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 1 << 12
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_set(characters: bytes) -> np.ndarray:
    """A lookup table that is true at the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


#: Bytes of white-space separated words.
WORD_BYTES = ~byte_set(SPACES)
#: Bytes of words made of letters and digits; every character beyond ASCII counts as a letter.
LETTER_BYTES = byte_set(bytes(range(128, 256)) + b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")


def word_array(text: Column) -> Column:
    """The white-space separated words of a text; none for a null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES_PATTERN), "")


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def series(factor: int) -> np.ndarray:
        values = np.full(length, factor, dtype=np.uint64)
        values[0] = 1
        return np.cumprod(values, dtype=np.uint64)

    return series(_BASE), series(_INVERSE)


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64, for positions below ``length``."""
    ahead, back = _powers(max(BLOCK_BYTES, 1 << (length - 1).bit_length() if length else 1))
    return ahead[:length], back[:length]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values one to one, differently for each seed."""
    x = values + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for every span; equal contents give equal hashes."""
    ahead, back = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * ahead[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * back[starts])


class Block:
    """Some texts' bytes and where their words lie.

    ``text_bounds`` are byte offsets of the texts, ``starts`` and ``ends`` those of
    the words, and ``word_bounds`` says which words belong to which text.
    """

    def __init__(self, data: np.ndarray, text_bounds: np.ndarray, word_bytes: np.ndarray = WORD_BYTES):
        self.data, self.text_bounds = data, text_bounds
        inside = word_bytes[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        filled = text_bounds[:-1] < text_bounds[1:]
        at, to = text_bounds[:-1][filled], text_bounds[1:][filled] - 1
        first[at], last[to] = inside[at], inside[to]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.word_bounds = np.searchsorted(self.starts, text_bounds)

    def __len__(self) -> int:
        return len(self.text_bounds) - 1

    @property
    def word_counts(self) -> np.ndarray:
        return np.diff(self.word_bounds)

    def word_owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self)), self.word_counts)

    def word_hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def word_text(self, first: int, last: int) -> bytes:
        """The bytes from word ``first`` to the end of the word before ``last``."""
        return self.data[self.starts[first] : self.ends[last - 1]].tobytes()

    def sums(self, counted: np.ndarray, bounds: np.ndarray | None = None) -> np.ndarray:
        """Per text, the sum of a value that each byte (or, with ``word_bounds``, each word) has."""
        total = np.zeros(len(counted) + 1, dtype=np.int64)
        np.cumsum(counted, out=total[1:])
        bounds = self.text_bounds if bounds is None else bounds
        return total[bounds[1:]] - total[bounds[:-1]]

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        starts = np.arange(max(0, len(hashes) - size + 1))
        room = np.repeat(self.word_bounds[1:], self.word_counts)[: len(starts)]
        starts = starts[starts + size <= room]
        return starts, span_hashes(hashes, starts, starts + size)


def _bytes_and_bounds(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = pc.fill_null(column, "").cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    return np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8), bounds


def block_of(column: pa.Array, word_bytes: np.ndarray = WORD_BYTES) -> Block:
    """One block of all texts of a short column."""
    data, bounds = _bytes_and_bounds(column)
    return Block(data[bounds[0] : bounds[-1]], bounds - bounds[0], word_bytes)


def blocks(column: pa.Array, word_bytes: np.ndarray = WORD_BYTES) -> Iterator[tuple[int, int, Block]]:
    """Cut a string column into blocks of whole texts: first row, row after the last, block."""
    data, bounds = _bytes_and_bounds(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, side="right")) - 1)
        last = min(last, first + BLOCK_TEXTS)
        yield first, last, Block(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first], word_bytes)
        first = last


def per_block(
    text: str, make: Callable[[pa.RecordBatch, Block], dict | pa.RecordBatch], word_bytes: np.ndarray = WORD_BYTES
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that calls ``make`` with each block's rows and words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, block in blocks(batch.column(text), word_bytes):
                made = make(batch.slice(first, last - first), block)
                yield made if isinstance(made, pa.RecordBatch) else pa.RecordBatch.from_pydict(made)

    return run
