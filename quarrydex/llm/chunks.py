"""Per-chunk work on columns of texts: cut texts at spaces, do the work once per distinct chunk.

Texts repeat their words, so encoding or scoring every distinct word once and looking the rest up
costs a fraction of running over every character. :func:`cut` finds the cuts for a whole Arrow
array with a few passes over its bytes. A text is cut before a space that stands alone between
two characters that are not white space; runs of white space stay inside one chunk. Joining a
text's chunks gives the text back, and a tokenizer that never lets a token run over such a
space gives the same tokens for the chunks as for the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 20
CACHE_ENTRIES = 120_000
BATCH_ROWS = 1000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = True
# First bytes of the UTF-8 forms of all white space beyond ASCII.
_WIDE_LEAD2 = np.zeros(256, dtype=bool)
_WIDE_LEAD2[0xC2] = True
_WIDE_LEAD3 = np.zeros(256, dtype=bool)
_WIDE_LEAD3[[0xE1, 0xE2, 0xE3]] = True
# 1 for letters, 2 for marks and digits, else 0.
_LETTER_OR_MARK = np.zeros(256, dtype=np.int8)
_LETTER_OR_MARK[0x21:0x7F] = 2
_LETTER_OR_MARK[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1


def short_batches(spark: SparkSession) -> SparkSession:
    """Hand texts to Python in batches of :data:`BATCH_ROWS`: ten times less memory than Spark's default."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark


@dataclass
class Chunks:
    """``codes[starts[i]:starts[i + 1]]`` are the chunks of text ``i``, as indexes into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset of each text in them; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, dtype=np.uint8), bounds - bounds[0]
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``max_bytes`` of text each, or of one longer text; they cover all rows."""
    sizes = np.cumsum(np.diff(text_bytes(texts)[1]))
    at = 0
    while at < len(texts):
        done = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, done + max_bytes, side="right")))
        yield at, end
        at = end


def word_borders(data: np.ndarray) -> np.ndarray:
    """Places where an ASCII letter meets an ASCII mark or digit: cuts there leave every run of letters whole."""
    kinds = _LETTER_OR_MARK[data]
    return np.flatnonzero(kinds[:-1] * kinds[1:] == 2) + 1


def cut(texts: pa.Array, borders: Callable[[np.ndarray], np.ndarray] | None = None) -> Chunks:
    """The chunks of each text of one slice; ``borders`` may find more places to cut at in the slice's bytes."""
    data, bounds = text_bytes(texts)
    n = len(data)
    mark = np.zeros(n + 1, dtype=bool)
    mark[bounds] = True
    at = np.flatnonzero(data == 0x20)
    at = at[~(mark[at] | mark[at + 1])]
    before, after = data[at - 1], data[at + 1]
    safe = ~(_SPACE[before] | _SPACE[after] | _WIDE_LEAD2[after] | _WIDE_LEAD3[after])
    safe &= ~((before >= 0x80) & (_WIDE_LEAD2[data[at - 2]] | _WIDE_LEAD3[data[at - 3]]))
    mark[at[safe]] = True
    if borders is not None:
        mark[borders(data)] = True
    mark[n] = False
    cuts = np.flatnonzero(mark)
    offsets = np.append(cuts, n).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(cuts), pa.py_buffer(offsets), pa.py_buffer(data))
    encoded = pieces.dictionary_encode()
    return Chunks(encoded.dictionary, encoded.indices.to_numpy(zero_copy_only=False), np.searchsorted(cuts, bounds))


class ChunkTable:
    """Remembers a packed value for each chunk; when ``limit`` chunks are held, only those just used are kept."""

    def __init__(self, compute: Callable[[list[str]], list[bytes]], limit: int = CACHE_ENTRIES):
        self._compute, self._limit, self._known = compute, limit, {}

    def values(self, chunks: list[str]) -> list[bytes]:
        """The value of each chunk, as the bytes of a numpy array."""
        found = list(map(self._known.get, chunks))
        if None in found:
            new = list({c: None for c, v in zip(chunks, found) if v is None})
            values = dict(zip(new, self._compute(new)))
            found = [values[c] if v is None else v for c, v in zip(chunks, found)]
            if len(self._known) + len(values) > self._limit:
                self._known = dict(zip(chunks, found)) if len(found) <= self._limit else {}
            else:
                self._known.update(values)
        return found


def spread(values: list[bytes], chunks: Chunks, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Each text's chunk values one after another: all items, and the offset of each text in them."""
    flat = np.frombuffer(b"".join(values), dtype=dtype)
    sizes = np.fromiter(map(len, values), dtype=np.int64, count=len(values)) // np.dtype(dtype).itemsize
    first = np.cumsum(sizes) - sizes
    size = sizes[chunks.codes]
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    where = np.arange(total, dtype=np.int64) + np.repeat(first[chunks.codes] - (ends - size), size)
    return flat[where], np.append(0, ends)[chunks.starts]


# Word hashes: every byte has a fixed random number, weighted by its place with a power of an odd base.
# A running sum then gives the hash of any stretch of bytes; the weight of its first place is divided out.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_LOWER = _BYTE[_LOWER]
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]
_WORD_BREAK = np.zeros(256, dtype=bool)
_WORD_BREAK[[0x20, *range(0x09, 0x0E)]] = True


def _weights(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, SLICE_BYTES // 4), base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_sums(data: np.ndarray, first: np.ndarray, end: np.ndarray, byte: np.ndarray = _BYTE) -> np.ndarray:
    """A 64-bit hash of each stretch ``data[first:end]`` that depends on its bytes alone."""
    n = len(data)
    power, inverse = _weights(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(byte[data] * power[:n], out=sums[1:])
    return (sums[end] - sums[first]) * inverse[first]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a slice (A-Z lower-cased), and the offset of each text in them.

    Words are runs of anything but space, tab, and the line and page breaks U+000A to U+000D.
    """
    data, bounds = text_bytes(texts)
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~_WORD_BREAK[data]
    new_text = np.zeros(n + 1, dtype=bool)
    new_text[bounds] = True
    first = np.flatnonzero(inside[1:] & (~inside[:-1] | new_text))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | new_text))
    return mix(byte_sums(data, first, end, _BYTE_LOWER)), np.searchsorted(first, bounds)
