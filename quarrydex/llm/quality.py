"""Text quality scores learned from trusted good texts and unlabelled ones (positive-unlabelled learning).

Texts known to be bad are never used. The classifier minimises the non-negative unbiased risk: with
the share of good texts in the corpus (the class prior) known, the loss of calling unlabelled texts
good, less the part that good texts among them cause, estimates the loss on bad texts; that estimate
is kept from falling below zero, which would be overfitting. The prior is the share of good texts
among the labelled ones.

Features describe the form of a text, not its words: how often kinds of characters (capitals, marks,
digits, spaces, ...) follow each other, and how much its words and word pairs repeat. They are scaled by their mean and
spread over all texts outside the held-out fold; the risk is minimised on a bounded sample of texts. Null texts count as
empty; an empty text has the features of a text without characters and gets a score like any other.
Without a good labelled text, every score is the prior (0.5 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarrydex.llm.chunks import cut, slices, text_bytes
from quarrydex.llm.samples import held_out, labelled_texts, sample_by_label

GOOD_TEXTS = 4000
UNLABELLED_TEXTS = 8000

# Kinds of characters, by byte: bytes beyond ASCII, then small letters, capitals, and so on.
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:", "!?", "'\"()-", "|<>=_/\\"]
_OTHER = len(_KINDS) + 1
_KIND_OF = np.full(256, _OTHER, dtype=np.int64)
_KIND_OF[0x80:] = 0
for _i, _chars in enumerate(_KINDS):
    _KIND_OF[list(_chars.encode())] = _i + 1
_WIDTH = _OTHER + 1


def features(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each text of a slice."""
    data, bounds = text_bytes(texts)
    n, kinds = len(texts), _KIND_OF[data]
    row = np.repeat(np.arange(n), np.diff(bounds))
    same = row[1:] == row[:-1]
    pairs = (row[1:] * _WIDTH + kinds[:-1]) * _WIDTH + kinds[1:]
    follows = np.bincount(pairs[same], minlength=n * _WIDTH**2).reshape(n, -1)
    follows = follows / np.maximum(1, follows.sum(axis=1, keepdims=True))
    chunks = cut(texts)
    words = np.diff(chunks.starts)
    row = np.repeat(np.arange(n), words)
    codes, size = chunks.codes.astype(np.int64), len(chunks.distinct) + 1
    alone = np.bincount(np.unique(row * size + codes) // size, minlength=n)
    same = row[1:] == row[:-1]
    hashes = (codes[:-1] * size + codes[1:]) * 0x9E3779B1 % (1 << 40)
    paired = np.bincount(np.unique(((row[1:] << 40) + hashes)[same]) >> 40, minlength=n) if same.any() else 0
    counts = np.maximum(1, words)
    length = np.log1p(words)
    repeats = [1 - alone / counts, 1 - np.minimum(1, (paired + 1) / counts), length, np.log1p(np.diff(bounds)) - length]
    return np.column_stack([np.sqrt(follows), *repeats]).astype(np.float32)


@dataclass
class QualityModel:
    """A linear score of the standardised features; ``weights`` ends with the bias."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        logits = ((rows - self.mean) * self.scale) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def fit(
    good: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    mean: np.ndarray,
    spread: np.ndarray,
    steps: int = 1500,
    decay: float = 1e-4,
) -> QualityModel:
    """Minimise the non-negative risk with the logistic loss, by full-batch Adam steps.

    ``mean`` and ``spread`` are those of the features in the whole corpus.
    """
    scale = 1 / (spread + 1e-3)
    p, u = ((np.hstack([(x - mean) * scale, np.ones((len(x), 1))])) for x in (good, unlabelled))
    theta = np.zeros(p.shape[1])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        fp, fu = np.clip(p @ theta, -30, 30), np.clip(u @ theta, -30, 30)
        called_good_p, called_good_u = 1 / (1 + np.exp(-fp)), 1 / (1 + np.exp(-fu))
        bad_risk = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        bad_slope = u.T @ called_good_u / len(u) - prior * (p.T @ called_good_p) / len(p)
        good_slope = prior * (p.T @ (called_good_p - 1)) / len(p)
        slope = (good_slope + bad_slope if bad_risk >= 0 else -bad_slope) + decay * theta
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        theta -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return QualityModel(mean, scale, theta)


def _feature_rows(texts: DataFrame) -> np.ndarray:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                rows = features(batch["text"][lo:hi])
                flat = pa.array(rows.ravel())
                at = pa.array(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(at, flat)], ["row"])

    lists = texts.select("text").mapInArrow(compute, "row array<float>").toArrow()["row"].combine_chunks()
    width = features(pa.array([""])).shape[1]
    return lists.flatten().to_numpy().reshape(-1, width).astype(float)


def feature_spread(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The mean and standard deviation of every feature over all ``texts``; each task adds up its own."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, square = 0, 0.0, 0.0
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                rows = features(batch["text"][lo:hi]).astype(float)
                n, total, square = n + len(rows), total + rows.sum(axis=0), square + (rows**2).sum(axis=0)
        if n:
            columns = {"feature": np.arange(len(total)), "n": np.full(len(total), n), "total": total, "square": square}
            yield pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})

    sums = texts.select("text").mapInArrow(add, "feature bigint, n bigint, total double, square double").groupBy("feature")
    table = sums.agg(*(F.sum(c).alias(c) for c in ("n", "total", "square"))).orderBy("feature").toArrow()
    n, total, square = (table[c].to_numpy() for c in ("n", "total", "square"))
    return total / n, np.sqrt(np.maximum(0, square / n - (total / n) ** 2))


def train(
    docs: DataFrame, labels: DataFrame, good_texts: int = GOOD_TEXTS, unlabelled_texts: int = UNLABELLED_TEXTS
) -> QualityModel:
    """Fit a model to about ``good_texts`` texts with ``labels.quality`` 1 and ``unlabelled_texts`` texts of
    the corpus, both outside the held-out fold."""
    known = labels.where(~held_out() & F.col("quality").isNotNull())
    prior = known.select(F.avg("quality")).first()[0]
    good = _feature_rows(labelled_texts(docs, known.where("quality = 1"), "quality", good_texts))
    web = docs.where(~held_out()).select("doc_id", "text", F.lit("any").alias("kind"))
    unlabelled = _feature_rows(sample_by_label(web, "kind", unlabelled_texts))
    if not len(good) or not len(unlabelled):
        width = features(pa.array([""])).shape[1]
        prior = 0.5 if prior is None else min(max(prior, 1e-6), 1 - 1e-6)
        return QualityModel(np.zeros(width), np.ones(width), np.append(np.zeros(width), np.log(prior / (1 - prior))))
    return fit(good, unlabelled, prior, *feature_spread(docs.where(~held_out())))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1), from the text alone; a column of that name is replaced."""

    @F.pandas_udf("double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts = pa.array(texts, pa.string(), from_pandas=True)
            yield pd.Series(np.concatenate([model.score(features(texts[lo:hi])) for lo, hi in slices(texts)] or [np.zeros(0)]))

    return docs.withColumn("quality_score", predict("text"))
