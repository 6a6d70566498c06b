"""Packing texts of any length into training sequences of a few permitted lengths.

Best fit puts each piece into the open sequence that it fills up most. A new
sequence is opened with the length that costs least for each unit that the
remaining pieces can fill, and in the end every sequence shrinks to the shortest
permitted length that still holds its contents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ruralcast.session import ship_package

#: Permitted sequence lengths and what a sequence of each costs to train: linear work plus attention.
CAPACITIES = {2048: 2048 * (1 + 2048 / 65536), 4096: 4096 * (1 + 4096 / 65536), 8192: 8192 * (1 + 8192 / 65536)}
#: Pieces that are packed together; a larger table is packed in as many shares, chosen by hash.
SHARE_ROWS = 100_000


def best_fit(lengths: np.ndarray, costs: Mapping[int, float]) -> tuple[np.ndarray, np.ndarray, dict[int, int]]:
    """Bin and offset of each piece, and the final capacity of each bin.

    The cheaper of two packings: with bins of every capacity, and with the largest alone.
    """
    packings = [_placed(lengths, costs, openable) for openable in (sorted(costs), [max(costs)])]
    return min(packings, key=lambda p: sum(costs[c] for c in p[2].values()))


def _filled(n: int, size: int, counts: list[int], present: int) -> int:
    """How full a bin gets that starts with ``n`` and then takes the longest remaining pieces that fit."""
    room = size - n
    while room and (fit := present & ((2 << room) - 1)):
        longest = fit.bit_length() - 1
        room -= longest * min(counts[longest], room // longest)
        present &= (1 << longest) - 1
    return size - room


def _placed(lengths: np.ndarray, costs: Mapping[int, float], openable: list[int]) -> tuple[np.ndarray, np.ndarray, dict[int, int]]:
    """Best fit with bins that are opened with one of the ``openable`` capacities.

    Pieces are taken from the longest to the shortest. Free room is looked up in
    a bit set of the amounts that open bins have left.
    """
    sizes = sorted(costs)
    counts = np.bincount(lengths).tolist()
    present = sum(1 << n for n, count in enumerate(counts) if n and count)  # lengths that remain
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left: list[int] = []  # free room by bin
    opened: list[int] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0
    for i, n in zip(order.tolist(), lengths[order].tolist()):
        counts[n] -= 1
        if n and not counts[n]:
            present ^= 1 << n
        fit = rooms >> n
        if fit:
            room = n + (fit & -fit).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            def unit_cost(size: int) -> float:
                used = _filled(n, size, counts, present)
                return costs[next(c for c in sizes if c >= used)] / max(1, used)

            fitting = [c for c in openable if c >= n]
            size = min(fitting, key=unit_cost) if len(fitting) > 1 else fitting[0]
            b, room = len(left), size
            left.append(size)
            opened.append(size)
        bins[i], offsets[i] = b, opened[b] - room
        left[b] = room - n
        by_room.setdefault(room - n, []).append(b)
        rooms |= 1 << (room - n)
    final = {b: next(c for c in sizes if c >= size - room) for b, (size, room) in enumerate(zip(opened, left))}
    return bins, offsets, final


def pack(docs: DataFrame, length: Column, id_col: str = "doc_id", costs: Mapping[int, float] = CAPACITIES) -> DataFrame:
    """Place every text in training sequences of the permitted lengths (the keys of ``costs``).

    ``length`` is the length of a row's text in the unit of the sequence lengths.
    Texts longer than the longest sequence are cut into pieces. Returns one row
    per piece: ``(<id_col>, piece_start, piece_length, sequence_id, sequence_offset,
    sequence_length)``. Texts of length NULL or 0 get one piece of length 0, so no
    row is lost; rows may repeat and then take up room each. Only ids and lengths
    are shuffled, into shares of about SHARE_ROWS pieces that tasks pack on their own.
    """
    ship_package(docs.sparkSession)
    costs, longest = dict(costs), max(costs)
    pieces = docs.select(F.col(id_col).cast("long").alias("id"), F.greatest(F.coalesce(length, F.lit(0)), F.lit(0)).cast("long").alias("n")) \
        .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("n") - 1, F.lit(0)), F.lit(longest).cast("long")))) \
        .select("id", "start", F.least(F.col("n") - F.col("start"), F.lit(longest)).alias("length"))
    shares = max(1, -(-pieces.count() // SHARE_ROWS))

    def packed(share: pa.Table) -> pa.Table:
        share = share.sort_by([("length", "descending"), ("id", "ascending"), ("start", "ascending")])
        bins, offsets, final = best_fit(share["length"].to_numpy(), costs)
        return pa.table({"id": share["id"], "piece_start": share["start"], "piece_length": share["length"],
                         "sequence_id": bins * shares + share["share"][0].as_py(), "sequence_offset": offsets,
                         "sequence_length": np.array([final[b] for b in bins.tolist()], np.int64)})

    return pieces.withColumn("share", F.pmod(F.xxhash64("id", "start"), F.lit(shares))).groupBy("share").applyInArrow(
        packed, "id long, piece_start long, piece_length long, sequence_id long, sequence_offset long, sequence_length long") \
        .withColumnRenamed("id", id_col)


def with_text(packed: DataFrame, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Packed pieces with their text, for lengths in characters. Ids must be unique in ``docs``."""
    texts = docs.select(id_col, F.col(text_col).alias("piece_text"))
    cut = F.substring("piece_text", F.col("piece_start").cast("int") + 1, F.col("piece_length").cast("int"))
    return packed.join(texts, id_col, "left").withColumn("piece_text", F.coalesce(cut, F.lit("")))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048, 4096 or 8192 characters."""
    return pack(spark.read.parquet(f"{source_dir}/documents.parquet"), F.length("text"))
