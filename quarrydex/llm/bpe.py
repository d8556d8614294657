"""Word-level BPE by speculation and verification.

Most words need no merge loop. For each distinct word, the longest vocabulary entries are taken from
left to right as a guess. The guess is what merging would give exactly when no merge could ever have
joined two neighbouring tokens across their border; that is checked for all neighbours of all words at
once with array lookups. Words that fail the check are merged step by step, also all at once.

The tokenizer file is one of the ``tokenizers`` library: BPE over byte letters with an end-of-word
suffix, lower-casing normaliser and no decoder (tokens are decoded to their names joined by spaces).
Strings of added tokens in a text give those tokens, as in the library. Null texts count as empty and
give no tokens.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from quarrydex.llm.chunks import ChunkTable, cut, slices, spread
from quarrydex.llm.token_files import byte_letters, kind_borders

_NEVER = 1 << 40
# Longer words are merged one by one: a round of merging them together takes time for each of their letters.
_MERGED_TOGETHER = 100
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+")


class Merges:
    """The merge table as arrays: which pair made each token, and at which rank any pair merges."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]]):
        size = max(vocab.values()) + 1
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.made = np.full(size, -1, dtype=np.int64)
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]).reshape(-1, 3)
        self.left[pairs[:, 2]], self.right[pairs[:, 2]] = pairs[:, 0], pairs[:, 1]
        self.made[pairs[:, 2]] = np.arange(len(pairs))
        self._makes = pairs[:, 2]
        keys = pairs[:, 0] * size + pairs[:, 1]
        order = np.argsort(keys)
        self._size, self._keys, self._at = size, np.append(keys[order], size * size), np.append(order, _NEVER)
        # A token can be guessed if merging its own letters ends in it, through its one recorded pair.
        sound = self.left < 0
        own = np.flatnonzero(~sound & (np.bincount(pairs[:, 2], minlength=size) == 1))
        own = own[self.stay_apart(self.left[own], self.right[own], self.made[own])]
        while True:
            new = own[sound[self.left[own]] & sound[self.right[own]] & ~sound[own]]
            if not len(new):
                break
            sound[new] = True
        self.sound = sound

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * self._size + b
        at = np.searchsorted(self._keys, key)
        return np.where(self._keys[at] == key, self._at[at], _NEVER)

    def stay_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge before rank ``until`` joins ``a`` and ``b`` across their border.

        Walks back in time: the younger of the two tokens at the border is split into what it was
        made of. Two tokens that touch are merged if their rank comes before the merge that took
        either of them away; of equal ranks, the one further left comes first.
        """
        good = np.ones(len(a), dtype=bool)
        at = np.arange(len(a))
        a_ends = np.full(len(a), _NEVER) if until is None else until.astype(np.int64)
        b_ends = a_ends - 1 if until is not None else a_ends
        while len(at):
            rank = self._rank(a, b)
            joined = (rank < a_ends) & (rank <= b_ends) & (rank < _NEVER)
            good[at[joined]] = False
            go = ~joined & ((self.left[a] >= 0) | (self.left[b] >= 0))
            at, a, b, a_ends, b_ends = at[go], a[go], b[go], a_ends[go], b_ends[go]
            first = self.made[a] > self.made[b]
            a_ends, b_ends = np.where(first, self.made[a], a_ends), np.where(first, b_ends, self.made[b])
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return good

    def merge_together(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of many words, given as the ids of their letters in a row and each word's number of them.

        Every round takes one step in each word that has one left: its lowest rank, of equal ranks the leftmost.
        Returns the tokens of all words in a row and each word's number of them.
        """
        n, word = len(ids), np.repeat(np.arange(len(sizes)), sizes)
        inside = np.append(word[1:] == word[:-1], False)
        # Ranks and places in one number, so that the smallest one names the next step.
        step = np.full(n, _NEVER)
        at = np.flatnonzero(inside)
        step[at] = self._rank(ids[at], ids[at + 1])
        done = []
        while len(ids):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.minimum.reduceat(step * n + np.arange(len(ids)), starts)
            open_words = least < _NEVER * n
            if not open_words.all():
                going = np.repeat(open_words, np.diff(np.append(starts, len(ids))))
                done.append((word[~going], ids[~going]))
                moved = np.cumsum(going) - 1
                ids, word, step = ids[going], word[going], step[going]
                left = moved[least[open_words] % n]
            else:
                left = least % n
            ids[left] = self._makes[step[left]]
            stays = np.ones(len(ids), dtype=bool)
            stays[left + 1] = False
            left = left - np.arange(len(left))
            ids, word = ids[stays], word[stays]
            step = step[stays]
            for at in (left, left[left > 0] - 1):
                step[at] = _NEVER
                at = at[at + 1 < len(ids)]
                at = at[word[at] == word[at + 1]]
                step[at] = self._rank(ids[at], ids[at + 1])
        word, ids = (np.concatenate([*parts, np.zeros(0, dtype=np.int64)]) for parts in (zip(*done) if done else ((), ())))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(sizes))

    def merge(self, letters: list[str]) -> list[str]:
        """Exact merging of one word: always the lowest rank, of equal ranks the leftmost."""
        rank_of, size = self.ranks.get, len(letters)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting = [(rank, i) for i, pair in enumerate(zip(letters, letters[1:])) if (rank := rank_of(pair)) is not None]
        heapify(waiting)
        while waiting:
            rank, i = heappop(waiting)
            j = after[i]
            # Pairs whose tokens have changed since are out of date.
            if j == size or rank_of((letters[i], letters[j])) != rank:
                continue
            letters[i], letters[j] = letters[i] + letters[j], ""
            after[i] = k = after[j]
            if k < size:
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right < size and (rank := rank_of((letters[left], letters[right]))) is not None:
                    heappush(waiting, (rank, left))
        return [token for token in letters if token]


class WordBpe:
    """Encodes and decodes slices of texts; each distinct chunk and word is encoded once."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if not model["end_of_word_suffix"] or spec["decoder"] is not None or spec["normalizer"] is None:
            raise ValueError("not a BPE tokenizer with word ends, a lower-casing normaliser and no decoder")
        self._end, self._vocab = model["end_of_word_suffix"], model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._merges = Merges(self._vocab, merges)
        self._guess = {t: i for t, i in self._vocab.items() if self._merges.sound[i]}
        self._longest = max(map(len, self._guess))
        self._lengths = self._lengths_by_start()
        self._added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._split = regex.compile("(" + "|".join(map(regex.escape, self._added)) + ")") if self._added else None
        self._added_bytes = [t.encode() for t in self._added]
        names = {i: t for t, i in [*self._vocab.items(), *self._added.items()]}
        self._names = np.array([names.get(i, "").encode() for i in range(max(names) + 1)], dtype=object)
        self._letters = byte_letters()
        # The ids of single letters by code point, and of those that end a word.
        self._inner, self._last = (
            np.array([self._vocab.get(chr(c) + end, -1) for c in range(max(map(ord, self._letters.values())) + 1)])
            for end in ("", self._end)
        )
        self.exact_words = 0
        self._chunks, self._words = ChunkTable(self._encode_chunks), ChunkTable(self._encode_words)

    def _lengths_by_start(self) -> dict[str, list[int]]:
        """The lengths that guessable tokens with the same first three letters have, and shorter ones, longest first."""
        lengths: dict[str, set[int]] = {}
        for token in self._guess:
            if len(token) > 2:
                lengths.setdefault(token[:3], {1, 2}).add(len(token))
        return {start: sorted(found, reverse=True) for start, found in lengths.items()}

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        parts: list[str | int] = []
        ends = []
        for chunk in chunks:
            if self._split and "<" in chunk and self._split.search(chunk):
                for part in self._split.split(chunk):
                    parts += [self._added[part]] if part in self._added else self._cut_words(part)
            else:
                parts += self._cut_words(chunk)
            ends.append(len(parts))
        words = iter(self._words.values([p for p in parts if isinstance(p, str)]))
        values = [next(words) if isinstance(p, str) else np.int32(p).tobytes() for p in parts]
        return [b"".join(values[a:b]) for a, b in zip([0, *ends], ends)]

    def _cut_words(self, text: str) -> list[str]:
        word = text.lstrip(" ")
        if word.isascii() and word.isalpha():
            return [word.lower()]
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return _WORD.findall(text.lower())

    def _encode_words(self, words: list[str]) -> list[bytes]:
        guess, end, longest, lengths = self._guess.get, self._end, self._longest, self._lengths.get
        names = [
            w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self._letters) for w in words
        ]
        tokens: list[int] = []
        ends = []
        for name in names:
            at, size = 0, len(name)
            while at < size:
                token = guess(name[at:] + end) if size - at <= longest else None
                if token is not None:
                    tokens.append(token)
                    break
                for length in lengths(name[at : at + 3], (2, 1)):
                    if at + length < size and (token := guess(name[at : at + length])) is not None:
                        tokens.append(token)
                        break
                at += length
            ends.append(len(tokens))
        ids, stops = np.array(tokens, dtype=np.int64), np.array(ends)
        wrong = np.flatnonzero(~self._merges.stay_apart(ids[:-1], ids[1:]))
        owner = np.searchsorted(stops, wrong, side="right")
        failed = np.unique(owner[wrong + 1 < stops[owner]])
        data = ids.astype("<i4").tobytes()
        out = [data[4 * a : 4 * b] for a, b in zip([0, *ends], ends)]
        self.exact_words += len(failed)
        together = [i for i in failed.tolist() if len(names[i]) <= _MERGED_TOGETHER]
        for i in failed.tolist():
            if len(names[i]) > _MERGED_TOGETHER:
                letters = list(names[i])
                letters[-1] += end
                out[i] = np.array([self._vocab[t] for t in self._merges.merge(letters)], dtype="<i4").tobytes()
        if together:
            letters = np.frombuffer("".join(names[i] for i in together).encode("utf-32-le"), dtype="<u4")
            sizes = np.array([len(names[i]) for i in together])
            last = np.cumsum(sizes) - 1
            ids = self._inner[letters]
            ids[last] = self._last[letters[last]]
            ids, sizes = self._merges.merge_together(ids, sizes)
            data, stops = ids.astype("<i4").tobytes(), np.cumsum(sizes).tolist()
            for i, a, b in zip(together, [0, *stops], stops):
                out[i] = data[4 * a : 4 * b]
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts, and the offset of each text in them."""
        chunks = cut(texts, lambda data: kind_borders(data, self._added_bytes))
        return spread(self._chunks.values(chunks.distinct.to_pylist()), chunks, "<i4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of one document's ids."""
        return b" ".join(self._names[ids].tolist())


@lru_cache(maxsize=2)
def word_bpe(tokenizer_json: str) -> WordBpe:
    """One coder for each tokenizer in a Python worker, shared by the tasks it runs."""
    return WordBpe(tokenizer_json)


def encode_and_decode(docs: DataFrame, tokenizer_path: str, with_ids: bool = False) -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens``, the SHA-256 of its ids (little-endian unsigned 32-bit) and
    of the text that they decode to; ``with_ids`` adds the ``ids`` themselves."""
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, sha = word_bpe(tokenizer_json), hashlib.sha256
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                ids, at = coder.encode(batch["text"][lo:hi])
                data, bounds = memoryview(ids).cast("B"), list(zip(at[:-1].tolist(), at[1:].tolist()))
                columns = {
                    "doc_id": batch["doc_id"][lo:hi],
                    "n_tokens": pa.array(np.diff(at)),
                    "ids_sha256": pa.array([sha(data[4 * a : 4 * b]).hexdigest() for a, b in bounds], pa.string()),
                    "decoded_sha256": pa.array([sha(coder.decode(ids[a:b])).hexdigest() for a, b in bounds], pa.string()),
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(code, schema)
