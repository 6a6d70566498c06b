"""Byte-level BPE encoding and decoding with a given vocabulary of ranked tokens.

Texts are split into pre-tokens. A minimal perfect hash over the vocabulary
finds pre-tokens that are a token as they stand; the others are merged from
single bytes, lowest rank first, with a heap over a linked list.
"""

from __future__ import annotations

import base64
import os
import re
import sys
import uuid
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruralcast.session import ship_package

#: Split pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split for texts of ASCII and Latin-1 characters, which the faster standard module can do.
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
LATIN_PATTERN = rf" ?[{_LATIN}]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\s0-9{_LATIN}]+|\s+(?!\S)|\s+"
#: Characters that are neither plain ASCII nor of a class that both modules see alike.
_NOT_LATIN = re.compile(r"[^\x00-\x1b\x20-\x7e¡-©«-±´¶-¸»¿-ÿ–—‘’“”…€]")
#: Pre-tokens whose ids a task keeps at hand; when full, it starts afresh.
MEMO_ENTRIES = 600_000


class PerfectHash:
    """Minimal perfect hash from the tokens to their ranks, by hash and displace.

    Keys are dealt into buckets by one part of a 64-bit hash. Bucket by bucket,
    the largest first, a seed is sought that sends all its keys to free slots of
    a table that has exactly one slot per key. A look-up reads one seed and one
    slot, and compares the token found there, as strangers get a slot too.
    """

    def __init__(self, tokens: list[bytes], ranks: list[int]):
        n = self.size = max(len(tokens), 1)
        self.seeds = [0] * (n // 3 + 1)
        self.slots: list[tuple[bytes, int] | None] = [None] * n
        buckets: list[list[int]] = [[] for _ in self.seeds]
        codes = [xxhash.xxh64_intdigest(t) for t in tokens]
        for i, code in enumerate(codes):
            buckets[code % len(self.seeds)].append(i)
        for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            seed = 0
            while buckets[b]:
                places = {self._slot(codes[i], seed) for i in buckets[b]}
                if len(places) == len(buckets[b]) and all(self.slots[p] is None for p in places):
                    for i in buckets[b]:
                        self.slots[self._slot(codes[i], seed)] = tokens[i], ranks[i]
                    self.seeds[b] = seed
                    break
                seed += 1

    def _slot(self, code: int, seed: int) -> int:
        mixed = (code ^ (seed * 0x9E3779B97F4A7C15)) & 0xFFFFFFFFFFFFFFFF
        return ((mixed * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF) >> 20) % self.size

    def get(self, token: bytes) -> int | None:
        code = xxhash.xxh64_intdigest(token)
        found = self.slots[self._slot(code, self.seeds[code % len(self.seeds)])]
        return found[1] if found is not None and found[0] == token else None


class Vocabulary:
    """Ranked byte tokens, with encoding and decoding of one pre-token at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.hash = PerfectHash(list(ranks), list(ranks.values()))
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}

    def encode(self, piece: bytes) -> list[int]:
        whole = self.hash.get(piece)
        return [whole] if whole is not None else self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        """Merge neighbours, always those that make the lowest-ranked token, the leftmost first."""
        n, get = len(piece), self.ranks.get
        end, before, after = [*range(1, n + 1)], [*range(-1, n - 1)], [*range(1, n + 1)]
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := get(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            right = after[i]
            if end[i] < 0 or right >= n or end[right] != stop:  # one of the two has been merged meanwhile
                continue
            end[i], end[right] = stop, -1
            right = after[i] = after[right]
            if right < n:
                before[right] = i
                if (rank := get(piece[i:end[right]])) is not None:
                    heappush(heap, (rank, i, end[right]))
            if (left := before[i]) >= 0 and (rank := get(piece[left:stop])) is not None:
                heappush(heap, (rank, left, stop))
        ids, i = [], 0
        while i < n:
            ids.append(get(piece[i:end[i]]))
            i = after[i]
        return ids


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks in a ``.tiktoken`` file: a base64 token and its rank on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def splitter(pattern: str = SPLIT_PATTERN) -> Callable[[str], list[str]]:
    """A function that cuts a text into pre-tokens by ``pattern``."""
    every = regex.compile(pattern).findall
    if pattern != SPLIT_PATTERN:
        return every
    latin, other = re.compile(LATIN_PATTERN).findall, _NOT_LATIN.search
    return lambda text: every(text) if other(text) else latin(text)


class _Memo(dict):
    """Ids of pre-tokens as little-endian 32-bit numbers, encoded when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.vocabulary.encode(piece.encode("utf-8", "surrogatepass")))
        if sys.byteorder == "big":
            ids.byteswap()
        packed = ids.tobytes()
        if len(piece) < 64:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[piece] = packed
        return packed


#: The memo of this Python worker, which outlives a task, and the vocabulary it belongs to.
_kept: dict[str, _Memo] = {}


def _memo(name: str, vocabulary: Vocabulary) -> _Memo:
    if name not in _kept:
        _kept.clear()
        _kept[name] = _Memo(vocabulary)
    return _kept[name]


def encode(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of whole texts: ``(<id_col>, ids)``, where ``ids`` holds little-endian unsigned 32-bit numbers.

    A NULL text counts as empty and has no tokens. Strings of special tokens are
    ordinary text. The vocabulary file is read on the driver and broadcast; it
    must hold every single byte. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranks, name = spark.sparkContext.broadcast(Vocabulary(read_ranks(vocabulary_path))), uuid.uuid4().hex

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, split = _memo(name, ranks.value), splitter(pattern)
        for t in tables:
            ids = [b"".join(map(memo.__getitem__, split(x.as_py() or ""))) for x in t.column(1)]
            yield pa.record_batch([t.column(0), pa.array(ids, pa.binary())], ["id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(batches, "id long, ids binary").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, vocabulary_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The bytes behind token ids as :func:`encode` returns them: ``(<id_col>, ids, bytes)``."""
    spark = encoded.sparkSession
    ship_package(spark)
    tokens = spark.sparkContext.broadcast({rank: token for token, rank in read_ranks(vocabulary_path).items()})

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = tokens.value.__getitem__
        for t in tables:
            texts = [b"".join(map(get, np.frombuffer(x.as_py() or b"", "<u4").tolist())) for x in t.column(1)]
            yield pa.record_batch([t.column(0), t.column(1), pa.array(texts, pa.binary())], ["id", "ids", "bytes"])

    return encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids")) \
        .mapInArrow(batches, "id long, ids binary, bytes binary").withColumnsRenamed({"id": id_col, "ids": ids_col})


def token_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents with the 50k byte-level vocabulary, decode them again and sum up both.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``; it defaults to the
    environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode(spark.read.parquet(f"{source_dir}/documents.parquet"), path)
    return decode(encoded, path).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))
