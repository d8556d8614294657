"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs (lines).

Every paragraph is hashed to a wide vector, and a document's fingerprint is the sum of its paragraphs'
vectors, lane by lane modulo a power of two. So the order of paragraphs does not matter, and a paragraph can
be put in or taken out by adding or subtracting its vector (:func:`combine`).

The vector has two parts. Four 64-bit lanes hold a 256-bit hash of the whole paragraph: equal sums mean equal
paragraphs, but for a negligible chance. 128 32-bit lanes count its 10-byte windows, each with a random
lane and sign: such sums keep angles, so :func:`likeness` reads from two fingerprints alone how
much of their paragraphs' contents they share.

Null and empty texts have the fingerprint of one empty paragraph.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Callable
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from quarrydex.llm.chunks import slices, text_bytes

EXACT_LANES, COUNT_LANES = 4, 128
WINDOW = 10
SLICE_BYTES = 256 << 10


def vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The summed lanes of each text of a slice: 64-bit ones, and 32-bit ones."""
    data, bounds = text_bytes(texts)
    n, size = len(texts), len(data)
    breaks = np.flatnonzero(data == 0x0A)
    # A paragraph begins at each text's start and after each line end; equal places are empty texts.
    first = np.concatenate([bounds[:-1], breaks + 1])
    row = np.concatenate([np.arange(n), np.searchsorted(bounds, breaks, side="right") - 1])
    order = np.lexsort((first, row))
    first, row = first[order], row[order]
    last = np.append(row[1:] != row[:-1], True)
    end = np.where(last, bounds[row + 1], np.append(first[1:], 0) - 1)
    raw = memoryview(data)
    digests = b"".join([blake2b(raw[a:b], digest_size=8 * EXACT_LANES).digest() for a, b in zip(first.tolist(), end.tolist())])
    lanes = np.frombuffer(digests, "<u8").reshape(-1, EXACT_LANES)
    hashes = lanes[:, 0]
    starts = np.searchsorted(row, np.arange(n))
    exact = np.add.reduceat(lanes, starts, axis=0) if n else np.zeros((0, EXACT_LANES), np.uint64)

    cells = [row * COUNT_LANES + (hashes >> np.uint64(57)).astype(np.int64)]
    signs = [np.where(hashes & np.uint64(1), 1.0, -1.0)]
    if size >= WINDOW:
        low = np.ndarray(size - WINDOW + 1, dtype="<u8", buffer=data, strides=(1,))
        high = np.ndarray(size - WINDOW + 1, dtype="<u2", buffer=data, offset=8, strides=(1,))
        marks = (low ^ (high * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        marks ^= marks >> np.uint64(32)
        marks *= np.uint64(0xD6E8FEB86659FD93)
        # The places where a window fits into its paragraph.
        fits = np.maximum(0, end - first - WINDOW + 1)
        owner = np.repeat(np.arange(len(first)), fits)
        marks = marks[np.arange(len(owner)) + np.repeat(first - np.cumsum(fits) + fits, fits)]
        cells.append(row[owner] * COUNT_LANES + (marks >> np.uint64(57)).astype(np.int64))
        signs.append(((marks >> np.uint64(56)) & np.uint64(1)).astype(np.float64) * 2 - 1)
    counts = np.bincount(np.concatenate(cells), np.concatenate(signs), n * COUNT_LANES)
    return exact, counts.astype(np.int64).astype(np.int32).reshape(n, COUNT_LANES)


def pack(exact: np.ndarray, counts: np.ndarray) -> list[str]:
    """Fingerprints as text."""
    return [b64encode(e.tobytes() + c.tobytes()).decode() for e, c in zip(exact.astype("<u8"), counts.astype("<i4"))]


def unpack(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    data = b64decode(fingerprint)
    return np.frombuffer(data, "<u8", EXACT_LANES), np.frombuffer(data, "<i4", COUNT_LANES, 8 * EXACT_LANES)


def combine(fingerprint: str, paragraphs: str, sign: int = 1) -> str:
    """The fingerprint after inserting (1) or deleting (-1) the given lines, without the rest of the text."""
    old, new = unpack(fingerprint), vectors(pa.array([paragraphs]))
    parts = [(a + b[0]) if sign > 0 else (a - b[0]) for a, b in zip(old, new)]
    return pack(parts[0][None], parts[1][None])[0]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of the count lanes, row by row, from 0 (nothing shared) to 1."""
    a, b = a.astype(float), b.astype(float)
    norm = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    same = (a == b).all(axis=1)
    return np.where(same, 1.0, np.clip((a * b).sum(axis=1) / np.maximum(norm, 1e-9), 0, 1))


def _by_slice(texts: pa.Array, compute: Callable[[pa.Array], list]) -> list:
    return [x for lo, hi in slices(texts, SLICE_BYTES) for x in compute(texts[lo:hi])]


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """A column of texts as a column of fingerprints."""
    return pa.array(_by_slice(texts, lambda own: pack(*vectors(own))), pa.string())


@F.arrow_udf(DoubleType())
def fingerprint_likeness(first: pa.Array, second: pa.Array) -> pa.Array:
    """How much two columns of fingerprints share, row by row, from 0 to 1; null where one of them is."""
    both = [None if None in pair else pair for pair in zip(first.to_pylist(), second.to_pylist())]
    counts = [np.stack([unpack(pair[side])[1] for pair in both if pair] or [np.zeros(COUNT_LANES)]) for side in (0, 1)]
    found = iter(likeness(*counts).tolist())
    return pa.array([next(found) if pair else None for pair in both], pa.float64())
