"""Token files: a corpus as Parquet lists of token ids, in document order, for training loaders.

:func:`write_token_files` encodes every text with a byte-level BPE tokenizer of the ``tokenizers``
library, ends each document with an end id and writes one row per document, ascending by
``doc_id`` over files and rows. The id lists are dictionary-encoded 32-bit integers (two bytes or
less an id for vocabularies up to 65,536), in row groups of a set size, with page indexes, so
that a reader who wants only the counts, or only some documents, skips the ids of the others.

Columns: ``doc_id``, ``shard`` (the number of the file's partition), ``shard_start`` (ids before
the document in its shard), ``n_tokens`` (with the end id), ``ids``.

Null and empty texts become a document of the end id alone. Documents without ``doc_id`` come
first, repeated ids stand together in the order of their text's hash. An empty table gives an empty
folder with the same columns. Columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarrydex.llm.chunks import ChunkTable, cut, slices, spread

TOKEN_SCHEMA = "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, ids array<int>"
ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 2000
# More is remembered here than elsewhere: a worker holds half a gigabyte and encodes a third faster.
SLICE_BYTES, CACHE_ENTRIES = 4 << 20, 350_000

# Kinds of ASCII characters: letters, digits, marks, and the apostrophe, which may begin a contraction.
_KIND = np.zeros(256, dtype=np.int8)
_KIND[0x21:0x7F] = 3
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
_KIND[0x30:0x3A] = 2
_KIND[0x27] = 4
# The kinds that no token can span, in this order.
_APART = np.zeros((5, 5), dtype=bool)
_APART[[1, 1, 1, 2, 2, 2, 3, 3], [2, 3, 4, 1, 3, 4, 1, 2]] = True
# Chunks that merge as a whole: one kind of character, with or without a space before it.
_ONE_PIECE = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ɏ]+|[0-9]+|[!-/:-@\[-`{-~]+)")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes for
    themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def kind_borders(data: np.ndarray, added: list[bytes]) -> np.ndarray:
    """Places between two kinds of characters; none in slices that hold the string of an ``added`` token."""
    raw = data.tobytes()
    if any(token in raw for token in added):
        return np.zeros(0, dtype=np.int64)
    kinds = _KIND[data]
    return np.flatnonzero(_APART[kinds[:-1], kinds[1:]]) + 1


class ChunkEncoder:
    """Encodes texts with a tokenizer, each distinct chunk once where the tokenizer allows it."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        spec = json.loads(tokenizer_json)
        split = spec["pre_tokenizer"] or {}
        self._by_chunk = (
            spec["normalizer"] is None
            and (split.get("type"), split.get("use_regex"), split.get("add_prefix_space")) == ("ByteLevel", True, False)
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in spec["added_tokens"])
        )
        self._added = [t["content"].encode() for t in spec["added_tokens"]]
        self._letters = byte_letters()
        self._model = self._tokenizer.model
        self._chunks = ChunkTable(self._encode_chunks, CACHE_ENTRIES)

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<i4").tobytes() for e in encoded]

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        merge, letters = self._model.tokenize, self._letters
        one = [_ONE_PIECE.fullmatch(c) is not None for c in chunks]
        others = iter(self._encode_whole([c for c, o in zip(chunks, one) if not o]))
        return [
            array("i", [t.id for t in merge(c.encode().decode("latin-1").translate(letters))]).tobytes() if o else next(others)
            for c, o in zip(chunks, one)
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts, and the offset of each text in them."""
        if self._by_chunk:
            chunks = cut(texts, lambda data: kind_borders(data, self._added))
            return spread(self._chunks.values(chunks.distinct.to_pylist()), chunks, "<i4")
        ids = self._encode_whole(texts.fill_null("").to_pylist())
        return np.frombuffer(b"".join(ids), dtype="<i4"), np.cumsum([0, *(len(x) // 4 for x in ids)])


@lru_cache(maxsize=2)
def chunk_encoder(tokenizer_json: str) -> ChunkEncoder:
    """One encoder for each tokenizer in a Python worker, shared by the tasks it runs."""
    return ChunkEncoder(tokenizer_json)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, row_group_bytes: int = ROW_GROUP_BYTES
) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write the token files at ``path``."""
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = chunk_encoder(tokenizer_json), 0
        for batch in batches:
            for lo, hi in slices(batch["text"], SLICE_BYTES):
                ids, at = encoder.encode(batch["text"][lo:hi])
                ids = np.insert(ids, at[1:], end_id)
                at = at + np.arange(len(at))
                lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][lo:hi],
                        batch["shard"][lo:hi],
                        pa.array(before + at[:-1]),
                        pa.array(np.diff(at)),
                        lists,
                    ],
                    ["doc_id", "shard", "shard_start", "n_tokens", "ids"],
                )
                before += int(at[-1])

    # The texts are put in order before they are encoded: the sort's sampling pass then reads the
    # input only, and each shard's offsets can be counted while it is encoded.
    key = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text").asc()]
    ordered = docs.select("doc_id", "text").repartitionByRange(*key).sortWithinPartitions(*key)
    (
        ordered.select("doc_id", "text", F.spark_partition_id().alias("shard"))
        .mapInArrow(encode, TOKEN_SCHEMA)
        .write.option("parquet.block.size", row_group_bytes)
        .option("parquet.page.row.count.limit", PAGE_ROWS)
        .option("compression", "zstd")
        .parquet(path)
    )


def document_starts(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``shard``, ``shard_start``, ``n_tokens`` and ``start``: the ids of all documents before.

    Reads no id lists. The running total is taken over one row per shard.
    """
    meta = spark.read.schema(TOKEN_SCHEMA).parquet(path).drop("ids")
    return _with_starts(meta, meta)


def _with_starts(rows: DataFrame, meta: DataFrame) -> DataFrame:
    totals = meta.groupBy("shard").agg(F.sum("n_tokens").alias("_total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("shard", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_first"))
    return rows.join(F.broadcast(firsts), "shard").withColumn("start", F.col("_first") + F.col("shard_start")).drop("_first")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers) of every document in the files at ``path``."""
    import zlib

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            at = lists.offsets.to_numpy().astype(np.int64)
            data = memoryview(np.ascontiguousarray(lists.flatten().to_numpy(zero_copy_only=False), dtype="<u4")).cast("B")
            at = (at - at[0]) * 4
            sums = [zlib.crc32(data[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "shard", "shard_start", "n_tokens")), pa.array(sums, type=pa.int64())],
                ["doc_id", "shard", "shard_start", "n_tokens", "ids_crc32"],
            )

    files = spark.read.schema(TOKEN_SCHEMA).parquet(path)
    sums = files.mapInArrow(checksums, "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, ids_crc32 bigint")
    return _with_starts(sums, files).select("doc_id", "start", "n_tokens", "ids_crc32")
