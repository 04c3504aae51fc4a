"""Words, word hashes and word windows of whole Arrow string columns, without a Python loop over words.

A word is a run of bytes other than ASCII white space. Hashes are 64-bit
polynomials over byte codes, taken from prefix sums, so that every word and
every window of words costs the same however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 19
KEPT_POWERS = 6 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the result."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
FOLDED = CODES.copy()
FOLDED[ord("A"):ord("Z") + 1] = CODES[ord("a"):ord("z") + 1]

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full((n >> 20) + 1 << 20, base, dtype=np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if n <= KEPT_POWERS:  # longer ones are rare
            _powers[base] = known
    return known[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASE) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span; equal spans hash alike wherever they lie."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(pow(base, -1, 1 << 64), len(values) + 1)[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the rows of a string or binary column, and the bytes of all rows; a null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    bounds = offsets - offsets[0] if len(offsets) else np.zeros(1, dtype=np.int64)
    if body is None or not len(offsets) or offsets[-1] == offsets[0]:
        return bounds, np.zeros(0, dtype=np.uint8)
    return bounds, np.frombuffer(body, dtype=np.uint8)[offsets[0]:offsets[-1]]


class Words:
    """The words of a string column: byte spans, and the row that each word belongs to.

    ``separators`` tells for each byte whether it parts words.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = SPACE):
        self.bounds, self.data = text_bytes(texts)
        n = len(self.data)
        inked = np.zeros(n + 2, dtype=bool)
        inked[1:-1] = ~separators[self.data]
        cut = np.zeros(n + 1, dtype=bool)
        cut[self.bounds] = True
        self.starts = np.flatnonzero(inked[1:-1] & (~inked[:-2] | cut[:-1]))
        self.ends = np.flatnonzero(inked[1:-1] & (~inked[2:] | cut[1:])) + 1
        self.rows = np.searchsorted(self.bounds, self.starts, side="right") - 1
        #: index of the first word of each row, and the number of words at the end
        self.first = np.searchsorted(self.rows, np.arange(len(texts) + 1))

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """One hash for each word; ``fold_case`` takes A-Z as a-z."""
        return span_hashes((FOLDED if fold_case else CODES)[self.data], self.starts, self.ends)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word, and rolling hash, of every window of ``size`` words within one row."""
        begin = np.arange(max(0, len(hashes) - size + 1))
        begin = begin[self.rows[begin] == self.rows[begin + size - 1]]
        return begin, span_hashes(hashes, begin, begin + size, base=BASE ^ 0xFFFFFFFE)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text, or one row; no row is cut or left out."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // most
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(edges, edges[1:]):
            yield batch.slice(lo, hi - lo)


def portions(batches: Iterator[pa.RecordBatch], separators: np.ndarray, ahead: int = 0,
             column: str = "text", most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, bool]]:
    """Whole texts in portions of about ``most`` bytes: (rows, their texts, bytes of each text that are its own, more).

    Short texts come many to a portion. A longer one comes in several portions of
    a row each, cut at separators, and ``more`` tells that the text goes on in the
    next one. Beyond its own bytes each holds up to ``ahead`` further words, so
    that runs of words over the cut can be seen.
    """
    for batch in slices(batches, column, most):
        bounds, data = text_bytes(batch.column(column))
        if len(data) <= 2 * most or batch.num_rows > 1:
            yield batch, batch.column(column), np.diff(bounds), False
            continue
        lo = 0
        while lo < len(data):
            hi = end = next_separator(separators, data, lo + most)
            for _ in range(ahead):
                while end < len(data) and separators[data[end]]:
                    end += 1
                end = next_separator(separators, data, end)
            yield batch, pa.array([data[lo:end].tobytes()], pa.large_binary()), np.array([hi - lo]), hi < len(data)
            lo = hi


def free_name(taken: list[str], name: str) -> str:
    """``name``, lengthened until no column is called so."""
    while name.lower() in (other.lower() for other in taken):
        name += "_"
    return name


def numbered_columns(rows: DataFrame) -> DataFrame:
    """The same columns called c0, c1, ...: Arrow functions can't take names with dots."""
    return rows.toDF(*[f"c{i}" for i in range(len(rows.columns))])


def next_separator(separators: np.ndarray, data: np.ndarray, at: int) -> int:
    """Place of the first separator from ``at`` on, or the end of the data."""
    while at < len(data):
        found = separators[data[at:at + 4096]]
        if found.any():
            return at + int(found.argmax())
        at += 4096
    return len(data)
