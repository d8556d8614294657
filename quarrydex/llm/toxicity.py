"""Toxicity scores: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

A text's features are the distinct n-grams (3 to 6 characters, ends of words included) of its lower-
cased words. Each is scaled by the logarithm of how much more often toxic texts hold it than others
do, and a logistic regression is fitted on top. Every n-gram is kept whose counts in the two classes differ by more
than chance explains (:data:`LEAST_EVIDENCE`), however many there are; ordinary words have none, so they don't drown
long texts.

Null and empty texts get the score of a text without features. With no labelled texts of one of the
classes, every text gets the share of toxic labels (0 without any).
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarrydex.llm.chunks import ChunkTable, cut, slices, spread, word_borders
from quarrydex.llm.samples import labelled_texts
from quarrydex.session import checkpoint_dir

SIZES = range(3, 7)
TEXTS_PER_LABEL = 3000
# On the scale of a chi-squared statistic with one degree of freedom.
LEAST_EVIDENCE = 4.0
_BREAKS = regex.compile(r"[^\p{L}]+")


def _words(text: str) -> set[str]:
    """The distinct words of a text, with a space at both ends."""
    return {f" {w} " for w in _BREAKS.split(text.lower()) if w}


def ngrams(text: str) -> set[str]:
    """The distinct n-grams of a text's words."""
    return {w[i : i + n] for w in _words(text) for n in SIZES for i in range(len(w) - n + 1)}


@dataclass
class ToxicityModel:
    """``weights[i]`` belongs to ``features[i]`` and already holds its log-count ratio."""

    features: list[str]
    weights: np.ndarray
    bias: float


class FeatureFinder:
    """The distinct model features of each text of a slice, found once per distinct chunk."""

    def __init__(self, features: list[str]):
        self._number = {f: i for i, f in enumerate(features)}
        self._starts = {f[: SIZES[0]] for f in features}
        self._chunks = ChunkTable(self._find)

    def _find(self, chunks: list[str]) -> list[bytes]:
        return [array("i", self._held(c)).tobytes() for c in chunks]

    def _held(self, chunk: str) -> set[int]:
        """The features in a chunk; longer n-grams are only looked up where a feature begins like them."""
        number, starts, shortest = self._number, self._starts, SIZES[0]
        return {
            number[gram]
            for w in _words(chunk)
            for i in range(len(w) - shortest + 1)
            if w[i : i + shortest] in starts
            for n in SIZES
            if (gram := w[i : i + n]) in number
        }

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and feature numbers, one pair for each text and feature it holds."""
        chunks = cut(texts, word_borders)
        found, at = spread(self._chunks.values(chunks.distinct.to_pylist()), chunks, "<i4")
        width = max(1, len(self._number))
        pairs = np.unique(np.repeat(np.arange(len(texts)), np.diff(at)) * width + found)
        return pairs // width, pairs % width


def _ratios(sample: DataFrame, least_evidence: float) -> tuple[list[str], np.ndarray]:
    """The n-grams that tell the classes apart, and their log-count ratios; counted by Spark."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, list[int]] = {}
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                for g in ngrams(text or ""):
                    seen.setdefault(g, [0, 0])[label] += 1
            columns = [pa.array(seen, pa.string()), *(pa.array([n[i] for n in seen.values()], pa.int64()) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["gram", "clean", "toxic"])

    clean_all, toxic_all = sample.select(F.sum(1 - F.col("label")), F.sum("label")).first()
    counts = sample.mapInArrow(count, "gram string, clean bigint, toxic bigint").groupBy("gram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    p, q = (F.col("toxic") + 1) / (toxic_all + 2), (F.col("clean") + 1) / (clean_all + 2)
    ratio = F.log(p / q)
    evidence = (p - q) * ratio * (clean_all * toxic_all / (clean_all + toxic_all))
    best = counts.where(evidence >= least_evidence).select("gram", ratio.alias("ratio")).orderBy("gram").toArrow()
    return best["gram"].to_pylist(), best["ratio"].to_numpy()


def fit_logistic(
    rows: np.ndarray, columns: np.ndarray, scale: np.ndarray, labels: np.ndarray, weights: np.ndarray, decay: float = 1e-3
) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse 0/1 features times ``scale``, by full-batch Adam steps."""
    weights = weights / weights.sum()
    theta = np.zeros(len(scale) + 1)
    share = np.clip((weights * labels).sum(), 1e-6, 1 - 1e-6)
    theta[-1] = np.log(share / (1 - share))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    value = scale[columns]
    for step in range(1, 401):
        logits = np.bincount(rows, theta[columns] * value, len(labels)) + theta[-1]
        miss = weights * (1 / (1 + np.exp(-logits)) - labels)
        slope = np.append(np.bincount(columns, miss[rows] * value, len(scale)) + decay * theta[:-1], miss.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        theta -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return theta[:-1] * scale, float(theta[-1])


def train(
    docs: DataFrame, labels: DataFrame, texts_per_label: int = TEXTS_PER_LABEL, least_evidence: float = LEAST_EVIDENCE
) -> ToxicityModel:
    """Fit a model to about ``texts_per_label`` toxic and as many other labelled texts (``labels.toxic``
    1 and 0) outside the held-out fold, weighted back to the labels' own shares."""
    checkpoint_dir(docs.sparkSession)
    sample = labelled_texts(docs, labels, "toxic", texts_per_label).checkpoint()
    table = sample.select("label", "weight").toArrow()
    y, weight = table["label"].to_numpy().astype(float), table["weight"].to_numpy()
    if not 0 < y.sum() < len(y):
        share = float(y.mean()) if len(y) else 0.0
        return ToxicityModel([], np.zeros(0), float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    features, ratios = _ratios(sample, least_evidence)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = FeatureFinder(features)
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                rows, columns = finder.find(batch["text"][lo:hi])
                at = np.searchsorted(rows, np.arange(hi - lo + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(at), pa.array(columns.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [lists, batch["label"][lo:hi], batch["weight"][lo:hi]], ["features", "label", "weight"]
                )

    table = sample.mapInArrow(find, "features array<int>, label bigint, weight double").toArrow().combine_chunks()
    lists = table["features"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    weights, bias = fit_logistic(
        np.repeat(np.arange(len(sizes)), sizes),
        lists.flatten().to_numpy(),
        ratios,
        table["label"].to_numpy().astype(float),
        table["weight"].to_numpy(),
    )
    return ToxicityModel(features, weights, bias)


def _predict(model: ToxicityModel) -> Callable[[Column], Column]:
    @F.pandas_udf("double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = FeatureFinder(model.features)
        for texts in batches:
            texts = pa.array(texts, pa.string(), from_pandas=True)
            logits = np.full(len(texts), model.bias)
            for lo, hi in slices(texts):
                rows, columns = finder.find(texts[lo:hi])
                logits[lo:hi] += np.bincount(rows, model.weights[columns] if len(columns) else None, hi - lo)
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -500, 500))))

    return predict


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1), from the text alone; a column of that name is replaced."""
    return docs.withColumn("toxicity", _predict(model)(F.col("text")))


def reject(docs: DataFrame, model: ToxicityModel, least: float) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``least``, with their own columns only."""
    return docs.where(_predict(model)(F.col("text")) < least)
