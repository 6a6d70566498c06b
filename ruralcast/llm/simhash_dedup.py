"""Near-duplicate documents by 64-bit fingerprints, searched through pivot distance tables.

A document's fingerprint sums up the hashes of its word shingles, so documents
that share most shingles differ in few bits. To find all fingerprints within a
few bits of each other without comparing everything, each one is described by
its Hamming distances to a fixed set of reference fingerprints (pivots). Two
fingerprints that differ in d bits differ by at most d in every such distance,
so a larger difference in any coordinate rules a pair out unseen.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruralcast.llm.blocks import block_pairs, spread
from ruralcast.llm.graph import block_components, connected_components
from ruralcast.session import ship_package, write_step

SEED = 42
BITS = 64
#: Reference fingerprints of the table that discards pairs: any fixed, evenly spread set will do.
PIVOTS = np.random.default_rng(SEED).integers(0, 1 << 64, 12, dtype=np.uint64)
_CHUNK = 1 << 16
_BYTE_OFFSETS = np.arange(8) * 256
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text over its shingles of ``shingle_words`` words, as an unsigned number.

    A-Z are lowered; words are runs without ASCII white space. A text with fewer
    words is one shingle; one without words (NULL too) has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words)) - 1
    starts, ends = starts[:len(starts) - span].tolist(), ends[span:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for i in range(0, len(starts), _CHUNK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[i:i + _CHUNK], ends[i:i + _CHUNK])], "<u8")
        bytes_ = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
        ones += (np.bincount(bytes_.ravel(), minlength=8 * 256).reshape(8, 256) @ _BYTE_BITS).ravel()
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(id, fingerprint)`` of every document; the 64 bits are held in a BIGINT."""
    ship_package(docs.sparkSession)

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            codes = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in t.column(1)), np.uint64, t.num_rows)
            yield pa.record_batch([t.column(0), pa.array(codes.view(np.int64))], ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(batches, "id long, fingerprint long")


def slice_pivots(parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Pivots that tell slices of the bits apart, and the slice of each.

    The 64 bits are cut into ``parts`` slices, with a pivot for each bit of a
    slice. Distances to a slice's pivots, less the distance to the zero
    fingerprint, depend on that slice alone.
    """
    return np.uint64(1) << np.arange(BITS, dtype=np.uint64), np.arange(BITS) * parts // BITS


def pivot_table(codes: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Hamming distance of every fingerprint to every pivot, and to zero in the last column."""
    far = np.bitwise_count(codes[:, None] ^ np.concatenate([pivots, [np.uint64(0)]])[None, :])
    return far.astype(np.int8)


def _search_keys(codes: np.ndarray, max_bits: int) -> np.ndarray:
    """Keys of which any two fingerprints within ``max_bits`` have at least one in common.

    ``max_bits`` differing bits touch at most that many of ``max_bits + 2``
    slices, so in at least two slices all relative pivot distances are equal.
    There is a key for every two slices: a hash of those distances.
    """
    pivots, slices = slice_pivots(max_bits + 2)
    table = pivot_table(codes, pivots)
    relative = table[:, :-1] - table[:, -1:]
    keys = []
    for n, pair in enumerate(combinations(range(max_bits + 2), 2)):
        own = np.ascontiguousarray(relative[:, np.isin(slices, pair)])
        packed = np.packbits(own > 0, axis=1)  # to a single-bit pivot a distance is one more or one less than to zero
        wide = np.zeros((len(codes), 8), np.uint8)
        wide[:, :packed.shape[1]] = packed[:, :8]
        keys.append((wide.view("<u8")[:, 0].astype(np.uint64) << np.uint64(5)) | np.uint64(n))
    return np.stack(keys, axis=1).view(np.int64)


def close_pairs(codes: np.ndarray, max_bits: int) -> np.ndarray:
    """Boolean matrix of the fingerprints within ``max_bits`` of each other.

    Pairs whose distances to some pivot differ by more than ``max_bits`` are
    discarded; the survivors are verified bit by bit.
    """
    table = pivot_table(codes, PIVOTS)
    open_pairs = np.ones((len(codes), len(codes)), bool)
    for far in table.T:
        open_pairs &= np.abs(far[:, None] - far[None, :]) <= max_bits
    i, j = np.nonzero(open_pairs)
    open_pairs[i, j] = np.bitwise_count(codes[i] ^ codes[j]) <= max_bits
    return open_pairs


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns ``(<id_col>, fingerprint, component_id)`` with one row per document:
    the fingerprint as 16 hex digits and the smallest id that can be reached.
    Documents without words (NULL, empty, blank) share fingerprint zero and link
    like any other; rows with a NULL id get a component only through others.
    Equal fingerprints are collapsed first, so a text copied a million times is
    compared once. Other columns are ignored.
    """
    prints = write_step(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))

    def keyed(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            codes = t.column(0).to_numpy(zero_copy_only=False)
            keys = _search_keys(codes.view(np.uint64), max_bits)
            yield pa.record_batch([pa.array(keys.ravel()), pa.array(np.repeat(codes, keys.shape[1]))],
                                  ["search_key", "fingerprint"])

    def linked(cell: pa.Table) -> pa.Table:
        codes = cell["fingerprint"].to_numpy().view(np.uint64)
        root = block_components(close_pairs(codes, max_bits))
        moved = root != np.arange(len(root))
        return pa.table({"u": codes[moved].view(np.int64), "v": codes[root[moved]].view(np.int64)})

    shared = block_pairs(distinct.select("fingerprint").mapInArrow(keyed, "search_key long, fingerprint long"),
                         ["search_key"], "fingerprint", 2048)
    links = spread(shared.select("search_key", "cell_a", "cell_b", "fingerprint"), ["search_key"]) \
        .groupBy("search_key", "cell_a", "cell_b").applyInArrow(linked, "u long, v long").distinct()
    # Components are named by fingerprint; their smallest document id follows.
    groups = connected_components(links)
    named = distinct.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = named.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: fingerprints of three-word shingles, linked at two bits or fewer."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
