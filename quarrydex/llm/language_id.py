"""Language identification with unigram piece models summed over all segmentations.

Every language has a probability for each piece of one fixed public vocabulary. A word's
likelihood in a language is the sum, over all ways to cut it into pieces, of the product of the
pieces' probabilities; a forward pass finds that sum. A text's score is the share of each language
in the product over its words. The probabilities are fitted by expectation maximisation over the
same segmentations, on the word counts of a bounded sample of texts of known language.

Null texts and texts without a letter get ``und`` and score 0. Words are runs of letters, lower-
cased; runs of over :data:`WORD_CHARS` letters are scored in parts of that length. Letters that no sampled text
holds count the same for every language, and so would the pieces that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarrydex.llm.chunks import ChunkTable, cut, slices, word_borders
from quarrydex.llm.samples import held_out, sample_by_label

WORD_CHARS = 32
TEXTS_PER_LANGUAGE = 600
EM_ROUNDS = 4
UNKNOWN = 1e-7
_BLOCK = 20_000

_NOT_LETTERS = regex.compile(r"[^\p{L}\n]+")


def public_pieces(model_path: str) -> list[str]:
    """The lower-case letter pieces of a sentencepiece model; ``▁`` marks the start of a word."""
    from sentencepiece import SentencePieceProcessor

    with open(model_path, "rb") as f:
        model = SentencePieceProcessor(model_proto=f.read())
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if p.replace("▁", "", 1).isalpha() or p == "▁"})


class Segmenter:
    """Finds every piece of a vocabulary at every place of many words at once, with a character tree."""

    def __init__(self, pieces: list[str]):
        alphabet = sorted({c for p in pieces for c in p})
        self.letter = {c: i + 1 for i, c in enumerate(alphabet)}
        nodes: list[dict[int, int]] = [{}, {}]
        piece_of = [-1, -1]
        for number, piece in enumerate(pieces):
            node = 1
            for c in piece:
                code = self.letter[c]
                if code not in nodes[node]:
                    nodes[node][code] = len(nodes)
                    nodes.append({})
                    piece_of.append(-1)
                node = nodes[node][code]
            piece_of[node] = number
        self.next = np.zeros((len(nodes), len(alphabet) + 1), dtype=np.int32)
        for i, out in enumerate(nodes):
            for code, node in out.items():
                self.next[i, code] = node
        self.piece_of = np.array(piece_of, dtype=np.int32)
        self.unknown, self.longest = len(pieces), max(map(len, pieces), default=1)

    def matches(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For sorted-by-length words: piece numbers [length - 1, start, word] (-1: none), and lengths."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        width = int(sizes.max())
        chars = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le"), dtype=np.uint32)
        distinct, back = np.unique(chars, return_inverse=True)
        codes = np.array([self.letter.get(chr(c), 0) for c in distinct], dtype=np.int32)[back].reshape(-1, width).T
        found = np.full((min(self.longest, width), width, len(words)), -1, dtype=np.int32)
        node = np.ones((width, len(words)), dtype=np.int32)
        for k in range(len(found)):
            node = self.next[node[: width - k], codes[k:]]
            found[k, : width - k] = self.piece_of[node]
        lone = found[0] < 0
        found[0][lone & (np.arange(width)[:, None] < sizes)] = self.unknown
        return found, sizes


def _forward(found: np.ndarray, sizes: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """alpha[j, word, language]: the summed probability of all segmentations of the first j letters."""
    width, n = found.shape[1:]
    alpha = np.zeros((width + 1, n, probs.shape[1]))
    alpha[0] = 1
    for j in range(1, width + 1):
        for k in range(min(len(found), j)):
            piece = found[k, j - k - 1]
            at = np.flatnonzero(piece >= 0)
            alpha[j, at] += alpha[j - k - 1, at] * probs[piece[at]]
    return alpha


@dataclass
class LanguageModel:
    """``probs[piece, language]``; two more rows hold the unknown letter and, last, no piece (0)."""

    languages: list[str]
    pieces: list[str]
    probs: np.ndarray

    def word_scores(self, segmenter: Segmenter, words: list[str]) -> np.ndarray:
        """The log likelihood of each word in each language."""
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        out = np.zeros((len(words), len(self.languages)))
        for at in range(0, len(order), _BLOCK):
            block = order[at : at + _BLOCK]
            found, sizes = segmenter.matches([words[i] for i in block])
            alpha = _forward(found, sizes, self.probs)
            out[block] = np.log(alpha[sizes, np.arange(len(block))])
        return out


def fit(pieces: list[str], counts: dict[str, np.ndarray], languages: list[str], rounds: int = EM_ROUNDS) -> LanguageModel:
    """Fit the piece probabilities of each language to ``counts``: word -> its count in each language."""
    words = sorted(counts, key=len)
    weights = np.array([counts[w] for w in words], dtype=float).reshape(len(words), len(languages))
    letters = {c for w in words for c in w}
    pieces = sorted({p for p in pieces if set(p) <= letters} | letters)
    segmenter = Segmenter(pieces)
    probs = np.full((len(pieces), len(languages)), 1 / max(1, len(pieces)))
    for _ in range(rounds):
        table = np.vstack([probs, np.full((1, len(languages)), UNKNOWN), np.zeros((1, len(languages)))])
        expected = np.zeros_like(table)
        for at in range(0, len(words), _BLOCK // 4):
            found, sizes = segmenter.matches(words[at : at + _BLOCK // 4])
            weight = weights[at : at + _BLOCK // 4]
            alpha = _forward(found, sizes, table)
            width, n = found.shape[1:]
            beta = np.zeros_like(alpha)
            beta[sizes, np.arange(n)] = weight / alpha[sizes, np.arange(n)]
            used = [(np.zeros(0, dtype=np.int32), np.zeros((0, len(languages))))]
            for i in range(width - 1, -1, -1):
                for k in range(min(len(found), width - i)):
                    at = np.flatnonzero(found[k, i] >= 0)
                    piece = found[k, i, at]
                    share = table[piece] * beta[i + k + 1, at]
                    beta[i, at] += share
                    used.append((piece, share * alpha[i, at]))
            piece, share = map(np.concatenate, zip(*used))
            for lang in range(len(languages)):
                expected[:, lang] += np.bincount(piece, share[:, lang], len(table))
        probs = expected[: len(pieces)] + 0.01
        probs /= probs.sum(axis=0)
    table = np.vstack([probs, np.full((1, len(languages)), UNKNOWN), np.zeros((1, len(languages)))])
    return LanguageModel(languages, pieces, table)


def _words(chunk: str) -> list[str]:
    return [
        w[i : i + WORD_CHARS]
        for run in _NOT_LETTERS.sub(" ", chunk.replace("\n", " ").lower()).split()
        for w in (f"▁{run}",)
        for i in range(0, len(w), WORD_CHARS)
    ]


def train(docs: DataFrame, pieces: list[str], texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model to about ``texts_per_language`` texts of each language outside the held-out fold.

    The sample's word counts are added up by Spark; the driver gets one row per word and language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str], int] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                for w in _words(text):
                    seen[lang, w] = seen.get((lang, w), 0) + 1
            langs, words = zip(*seen) if seen else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(seen.values(), pa.int64())],
                ["lang", "word", "n"],
            )

    known = docs.select("doc_id", "text", "lang").where(~held_out() & F.col("text").isNotNull())
    counted = sample_by_label(known, "lang", texts_per_language).mapInArrow(count, "lang string, word string, n bigint")
    rows = counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).toArrow().to_pydict()
    languages = sorted(set(rows["lang"]))
    column = {lang: i for i, lang in enumerate(languages)}
    counts: dict[str, np.ndarray] = {}
    for lang, word, n in zip(rows["lang"], rows["word"], rows["n"]):
        counts.setdefault(word, np.zeros(len(languages), dtype=np.float32))[column[lang]] += n
    return fit(pieces, counts, languages)


class TextScorer:
    """Scores slices of texts; each distinct chunk is scored once."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._segmenter = Segmenter(model.pieces)
        self._chunks = ChunkTable(self._score_chunks)

    def _score_chunks(self, chunks: list[str]) -> list[bytes]:
        split = [_words(c) for c in chunks]
        words = list({w: None for ws in split for w in ws})
        number = {w: i for i, w in enumerate(words)}
        width = len(self._model.languages) + 1
        scores = np.ones((len(words) + 1, width), dtype=np.float32)
        scores[-1] = 0
        if words:
            scores[:-1, 1:] = self._model.word_scores(self._segmenter, words)
        one = [number[ws[0]] if len(ws) == 1 else -1 for ws in split]
        data, size = scores[one].tobytes(), 4 * width
        out = [data[i : i + size] for i in range(0, len(data), size)]
        for i, ws in enumerate(split):
            if len(ws) > 1:
                out[i] = scores[[number[w] for w in ws]].sum(axis=0).tobytes()
        return out

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share of the total likelihood."""
        chunks = cut(texts, word_borders)
        values = np.frombuffer(b"".join(self._chunks.values(chunks.distinct.to_pylist())), dtype=np.float32)
        values = values.reshape(-1, len(self._model.languages) + 1)
        sums = np.zeros((len(texts), values.shape[1]))
        full = np.flatnonzero(np.diff(chunks.starts))
        if len(full):
            sums[full] = np.add.reduceat(values[chunks.codes], chunks.starts[full], axis=0, dtype=np.float64)
        if not self._model.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        logs = sums[:, 1:]
        best = logs.argmax(axis=1)
        share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        some = sums[:, 0] > 0
        return [self._model.languages[b] if s else "und" for b, s in zip(best, some)], np.where(some, share, 0.0)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document, from its text alone."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextScorer(model)
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                langs, scores = scorer.predict(batch["text"][lo:hi])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][lo:hi], pa.array(langs, pa.string()), pa.array(scores)],
                    ["doc_id", "lang_pred", "score"],
                )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double")
