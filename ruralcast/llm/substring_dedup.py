"""Removing passages that already stand in an earlier document, by suffix sorting.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id. To sort the suffixes of a large corpus in many
tasks, texts are cut into short overlapping pieces in such a way that equal
strings always meet: every string belongs to the smallest hash of any 24 bytes
inside it, and neighbouring strings with the same smallest hash form one piece.
Hashes that a single document has are dropped first, which leaves only what may
repeat. A hash that very many places have would bring all their pieces together,
so these are cut into single strings, which meet by a hash of their own instead.
The distinct pieces of a task are then sorted all at once, column by
column: each round inserts one more symbol of every piece, from its end to its
start, into the Burrows-Wheeler transform of the collection and its table of
common prefixes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ruralcast.session import ship_package, write_step

GRAM = 24
#: Most strings in a piece; only periodic text has longer runs of one hash.
PIECE_STRINGS = 64
#: Text that a task holds at once, hashes that are counted together, and pieces that are sorted together.
SHARE_BYTES = 24 << 20
PART_HASHES = 4_000_000
PART_PIECES = 100_000
COLLECTION_PIECES = 8000
#: Of a hash that a text has many times, one in so many is counted.
COUNTED = 16
_CHUNK = 1 << 20
_NONE = np.iinfo(np.int64).max
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEPS = np.random.default_rng(8).integers(1, 1 << 63, 5, dtype=np.uint64) | np.uint64(1)


def layout(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of UTF-8 bytes, and where each starts and the last one ends. NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets if len(offsets) else np.zeros(1, np.int64)


def smallest_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes, the smallest hash of GRAM bytes inside it."""
    h, n = _BYTE_CODES[data], 1
    for step in _STEPS[:3]:
        h = h[:-n] * step + h[n:]
        n *= 2
    h = (h[:-16] * _STEPS[3] + h[8:-8]) * _STEPS[3] + h[16:]  # three times eight bytes
    h ^= h >> np.uint64(32)
    h *= _STEPS[4]
    window, n = length - GRAM + 1, 1
    while 2 * n <= window:
        h = np.minimum(h[:-n], h[n:])
        n *= 2
    return np.minimum(h[:len(h) - (window - n)], h[window - n:]) if window > n else h


def pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of all texts, some texts at a time: text number, first byte, number of strings, smallest hash."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _CHUNK, side="right")) - 1)
        begin, own = int(offsets[first]), offsets[first:last + 1]
        part = data[begin:int(own[-1])]
        if len(part) >= length:
            hashes = smallest_hashes(part, length)
            text = np.repeat(np.arange(first, last), np.diff(own))
            inside = text[:len(hashes)] == text[length - 1:]  # strings that end in the text they start in
            cut = np.ones(len(hashes) + 1, bool)
            cut[1:-1] = (hashes[1:] != hashes[:-1]) | (inside[1:] != inside[:-1]) | (text[1:len(hashes)] != text[:len(hashes) - 1])
            edges = np.flatnonzero(cut)
            starts, counts = edges[:-1], np.diff(edges)
            fine = inside[starts]
            starts, counts = starts[fine], counts[fine]
            if counts.max(initial=0) > PIECE_STRINGS:
                times = -(-counts // PIECE_STRINGS)
                nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                starts, counts = np.repeat(starts, times) + nth * PIECE_STRINGS, np.repeat(counts, times) - nth * PIECE_STRINGS
                counts = np.minimum(counts, PIECE_STRINGS)
            yield text[starts], starts + begin, counts, hashes[starts]
        first = last


def single_strings(view: memoryview, found: tuple[np.ndarray, ...], common: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Pieces with their contents' hash, those marked as ``common`` cut into strings that have it for their smallest hash too.

    Equal strings still meet, and different ones no longer do.
    """
    times = np.where(common, found[2], 1)
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    text, start, count, hashes, single = (np.repeat(x, times) for x in (*found, common))
    start, count = start + nth, np.where(single, 1, count)
    codes = np.fromiter((xxhash.xxh64_intdigest(view[a:b]) for a, b in
                         zip(start.tolist(), (start + count + length - 1).tolist())), np.uint64, len(start))
    return text, start, count, np.where(single, codes, hashes), codes


def sorted_collection(strings: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform and common prefixes of many strings, built one column at a time.

    ``strings`` holds the bytes of all strings, plus one, end to end; ``ends``
    tells where each ends. Symbol 0 stands for the start of a string. In every
    round, the suffix of each string grows by the symbol before it. Its place
    follows from counting that symbol in the transform up to the place of the
    suffix before, and the prefix it shares with its neighbours from the
    smallest value between the two nearest occurrences of the symbol.
    """
    begins = np.concatenate([[0], ends[:-1]])
    sizes = ends - begins
    transform, common = strings[ends - 1], np.zeros(len(ends) + 1, np.uint8)  # prefixes have one more entry, as a stop
    place = np.arange(len(ends))
    for n in range(1, int(sizes.max(initial=0)) + 1):
        own = np.flatnonzero(sizes >= n)
        order = np.argsort(transform, kind="stable")
        tally = np.bincount(transform, minlength=257)
        below = np.cumsum(tally) - tally  # where a symbol's occurrences begin in ``order``
        # Old suffixes by place: how often their symbol came before tells where the grown ones belong.
        symbols = transform[place[own]].astype(np.int64)
        by_place = np.lexsort((place[own], symbols))
        own, symbols = own[by_place], symbols[by_place]
        at = place[own]
        nth = np.empty(len(own), np.int64)
        edges = np.searchsorted(symbols, np.arange(257))
        for s in np.flatnonzero(np.diff(edges)).tolist():
            a, b = edges[s], edges[s + 1]
            nth[a:b] = below[s] + order[below[s]:below[s] + tally[s]].searchsorted(at[a:b])
        new = nth - tally[0] + len(ends)
        has_before, has_after = nth > below[symbols], nth + 1 < below[symbols] + tally[symbols]
        prefix = np.zeros(len(own), np.uint8)
        prefix[has_before] = _range_minima(common, order[nth[has_before] - 1] + 1, at[has_before] + 1) + 1
        follow = _range_minima(common, at[has_after] + 1, order[nth[has_after] + 1] + 1) + 1
        old = np.ones(len(transform) + len(own), bool)
        old[new] = False
        both = np.empty((len(old) + 1, 2), np.uint8)  # side by side, so that one pass moves both
        pairs = both.view(np.uint16)[:, 0]
        pairs[-1] = 0
        pairs[:-1][old] = np.stack([transform, common[:-1]], axis=1).view(np.uint16)[:, 0]
        both[new, 0] = np.where(sizes[own] == n, 0, strings[ends[own] - np.minimum(n + 1, sizes[own])])
        both[new, 1] = prefix
        both[new[has_after] + 1, 1] = follow
        transform, common = both[:-1, 0].copy(), both[:, 1].copy()
        place[own] = new
    return transform, common[:-1]


def _range_minima(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    if not len(start):
        return np.zeros(0, np.uint8)
    return np.minimum.reduceat(values, np.stack([start, stop], axis=1).ravel())[::2]


def earliest_owners(strings: np.ndarray, ends: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For each byte of a collection, the least owner of any string that has the ``length`` bytes from there on.

    Bytes with fewer to come in their string get a number larger than any owner.
    """
    transform, common = sorted_collection(strings + np.uint8(1), ends)
    next_place = np.empty(len(transform), np.int64)
    order = np.argsort(transform, kind="stable")
    stops = len(ends)  # as many symbols 0 as strings; their places come first and lead nowhere
    next_place[order[stops:]] = np.arange(stops, len(transform))
    group = np.cumsum(common < length) - 1
    least = np.full(group[-1] + 1 if len(group) else 0, _NONE)
    sizes = np.diff(ends, prepend=0)
    for collect in (True, False):
        place, own = np.arange(len(ends)), np.arange(len(ends))
        if not collect:
            found = np.full(len(strings), _NONE)
        for n in range(1, int(sizes.max(initial=0)) + 1):
            still = sizes[own] >= n
            own, place = own[still], next_place[place[still]]
            if n >= length:
                if collect:
                    np.minimum.at(least, group[place], owners[own])
                else:
                    found[ends[own] - n] = least[group[place]]
    return found


def owned_runs(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, owners: np.ndarray,
               length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with the same earliest owner, in order of their piece: piece, first string, strings, owner.

    Pieces with different smallest hashes have no string in common. So they are
    sorted in collections that suit a processor's cache, and a piece without a
    partner needs no sorting, nor does a single string, which comes with size 0.
    """
    order = np.argsort(hashes, kind="stable")
    edges = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1], [True]]))
    partners = np.where(sizes[order] > 0, np.repeat(np.diff(edges), np.diff(edges)), 1)
    alone = order[partners == 1]
    found = [(alone, np.zeros(len(alone), np.int64), np.maximum(sizes[alone] - length + 1, 1), owners[alone])]
    several = order[partners > 1]
    ways = np.flatnonzero(np.concatenate([[True], hashes[several][1:] != hashes[several][:-1]])) if len(several) else []
    at = 0
    while at < len(several):
        k = np.searchsorted(ways, at + COLLECTION_PIECES)
        stop = int(ways[k]) if k < len(ways) else len(several)
        own, at = several[at:stop], stop
        size = sizes[own]
        ends = np.cumsum(size)
        least = earliest_owners(data[np.repeat(begins[own] - ends + size, size) + np.arange(ends[-1])], ends, owners[own], length)
        edge = np.ones(len(least), bool)
        edge[1:] = least[1:] != least[:-1]
        edge[ends[:-1]] = True
        run = np.flatnonzero(edge)
        until, inside = np.append(run[1:], len(least)), least[run] < _NONE
        run, until = run[inside], until[inside]
        piece = np.searchsorted(ends, run, side="right")
        found.append((own[piece], run - (ends - size)[piece], until - run, least[run]))
    piece, run, count, value = (np.concatenate(c) for c in zip(*found))
    order = np.argsort(piece, kind="stable")
    return piece[order], run[order], count[order], value[order]


def _split(rows: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of each value below ``n`` that occurs in ``rows``."""
    order = np.argsort(rows, kind="stable")
    edges = np.searchsorted(rows[order], np.arange(n + 1))
    return ((k, order[edges[k]:edges[k + 1]]) for k in np.flatnonzero(np.diff(edges)).tolist())


def _gathered(table: pa.Table, **kinds: str) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in kinds.items()]


def _batch(columns: dict[str, list]) -> pa.RecordBatch:
    kinds = {"part": pa.int64(), "share": pa.int64()}
    return pa.record_batch({c: pa.array(v, kinds.get(c, pa.binary())) for c, v in columns.items()})


def map_repeats(docs: DataFrame, finish: Callable[[pa.Table, list[np.ndarray]], pa.Table], schema: StructType | str,
                id_col: str, text_col: str, length: int) -> DataFrame:
    """Call ``finish`` with groups of rows and, for each row, the removed spans of bytes as an array (start, end).

    Rows are dealt into shares by a hash of their id. What a share has many times
    leaves it once, so a passage in a third of all texts is no burden to anyone.
    """
    spark = docs.sparkSession
    ship_package(spark)
    if not GRAM <= length < 256 - PIECE_STRINGS:
        raise ValueError("length must be from 24 to 191 bytes")
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n_shares, n_parts = max(1, -(-total // SHARE_BYTES)), max(1, -(-total // (16 * PART_HASHES)))
    most = COLLECTION_PIECES
    share = F.pmod(F.xxhash64(F.lit("share"), F.col(id_col)), F.lit(n_shares))
    brief = docs.select(share.alias("share"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")

    def hashed(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            shares, ids = t.column(0).to_numpy(), t.column(1).to_numpy()
            found = [(text, hashes) for text, _, _, hashes in pieces(*layout(t.column(2)), length)]
            if not found:
                continue
            text, hashes = (np.concatenate(c) for c in zip(*found))
            for part, own in _split((hashes % np.uint64(n_parts)).astype(np.int64), n_parts):
                own = own[np.lexsort((hashes[own], text[own]))]
                new = np.ones(len(own), bool)
                new[1:] = (hashes[own][1:] != hashes[own][:-1]) | (text[own][1:] != text[own][:-1])
                nth = np.arange(len(own))
                own = own[(nth - np.maximum.accumulate(np.where(new, nth, 0))) % COUNTED == 0]
                which, counts = np.unique(text[own], return_counts=True)
                yield _batch({"part": [part], "ids": [ids[which].tobytes()], "shares": [shares[which].tobytes()],
                              "counts": [counts.astype("<u4").tobytes()], "hashes": [_short(_brief(hashes[own]))]})

    def repeated(table: pa.Table) -> pa.Table:
        ids, shares, counts = _gathered(table, ids="<i8", shares="<i8", counts="<u4")
        hashes = np.concatenate([_long(x) for x in table["hashes"].to_pylist()])
        row = np.repeat(np.arange(len(ids)), counts)
        order = np.argsort(hashes, kind="stable")  # so that a text's own repeats stay together
        edges = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]]))
        places = np.diff(edges, append=len(order))
        several = row[order[edges]] != row[order[edges + places - 1]]
        new = np.ones(len(order), bool)
        new[1:] = row[order][1:] != row[order][:-1]
        new[edges] = True
        fine = new & np.repeat(several, places)
        own, common = order[fine], np.repeat(places > most, places)[fine]
        row, hashes, out = row[own], hashes[own], {"share": [], "ids": [], "hashes": [], "common": []}
        for k, own in _split(shares[row], n_shares):
            out["share"].append(k)
            out["ids"].append(ids[row[own]].astype("<i8").tobytes())
            out["hashes"].append(_short(hashes[own]))
            out["common"].append(_short(np.unique(hashes[own][common[own]])))
        return pa.Table.from_batches([_batch(out)])

    shared = write_step(brief.mapInArrow(hashed, "part long, ids binary, shares binary, counts binary, hashes binary")
                        .groupBy("part").applyInArrow(repeated, "share long, ids binary, hashes binary, common binary"), "repeated_hashes")
    n_sorts = max(1, -(-(shared.agg(F.sum(F.octet_length("hashes"))).first()[0] or 0) // (5 * PART_PIECES)))

    def candidates(rows: pa.Table, known: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        """Row, first byte, number of strings, smallest hash and contents' hash of the pieces that may repeat."""
        if not len(known):
            return
        often, common = (np.unique(np.concatenate([_long(x) for x in known[c].to_pylist()])) for c in ("hashes", "common"))
        data, offsets = layout(rows["text"])
        view = memoryview(np.ascontiguousarray(data))
        for text, start, count, hashes in pieces(data, offsets, length):
            short = _brief(hashes)
            fine = often[np.minimum(np.searchsorted(often, short), len(often) - 1)] == short
            yield single_strings(view, (text[fine], start[fine], count[fine], hashes[fine]), np.isin(short[fine], common), length)

    def dealt(rows: pa.Table, known: pa.Table) -> pa.Table:
        out = {c: [] for c in ("part", "share", "codes", "hashes", "sizes", "first", "last", "data")}
        found = [c for c in candidates(rows, known) if len(c[0])] if len(rows) else []
        if found:
            ids, (data, _) = rows["id"].to_numpy(), layout(rows["text"])
            text, start, count, hashes, codes = (np.concatenate(c) for c in zip(*found))
            order = np.lexsort((ids[text], codes))
            edges = np.flatnonzero(np.concatenate([[True], codes[order][1:] != codes[order][:-1]]))
            one, last = order[edges], order[np.append(edges[1:], len(order)) - 1]
            size = np.where(hashes == codes, 0, count + length - 1)  # a single string meets only its equals: its bytes can stay
            for part, own in _split((hashes[one] % np.uint64(n_sorts)).astype(np.int64), n_sorts):
                a, z = one[own], last[own]
                where = np.repeat(start[a] - np.cumsum(size[a]) + size[a], size[a]) + np.arange(size[a].sum())
                for c, v in zip(out, (part, rows["share"][0].as_py(), codes[a].tobytes(), hashes[a].tobytes(), size[a].astype("u1").tobytes(),
                                      ids[text[a]].tobytes(), ids[text[z]].tobytes(), data[where].tobytes())):
                    out[c].append(v)
        return pa.Table.from_batches([_batch(out)])

    def judged(table: pa.Table) -> pa.Table:
        if not len(table):
            return pa.Table.from_batches([_batch({c: [] for c in ("share", "codes", "offsets", "counts", "owners")})])
        codes, hashes, sizes, first, last, data = _gathered(table, codes="<u8", hashes="<u8", sizes="u1", first="<i8", last="<i8", data="u1")
        sizes = sizes.astype(np.int64)
        shares = np.repeat(table["share"].to_numpy(), [len(x) // 8 for x in table["codes"].to_pylist()])
        names, one, which = np.unique(codes, return_index=True, return_inverse=True)
        owners = np.full(len(names), _NONE)
        np.minimum.at(owners, which, first)
        piece, run, count, value = owned_runs(data, (np.cumsum(sizes) - sizes)[one], sizes[one], hashes[one], owners, length)
        runs_of = np.searchsorted(piece, np.arange(len(names) + 1))
        times = np.diff(runs_of)[which]
        asked = np.repeat(np.arange(len(codes)), times)
        got = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(runs_of[which], times)
        useful = value[got] < last[asked]  # somebody in the share comes later
        asked, got = asked[useful], got[useful]
        out = {c: [] for c in ("share", "codes", "offsets", "counts", "owners")}
        for k, own in _split(shares[asked], n_shares):
            for c, v in zip(out, (k, codes[asked[own]].tobytes(), run[got[own]].astype("u1").tobytes(),
                                  count[got[own]].astype("u1").tobytes(), value[got[own]].tobytes())):
                out[c].append(v)
        return pa.Table.from_batches([_batch(out)])

    owners = write_step(
        brief.groupBy("share").cogroup(shared.groupBy("share")).applyInArrow(
            dealt,
            "part long, share long, codes binary, hashes binary, sizes binary, first binary, last binary, data binary")
        .groupBy("part").applyInArrow(judged, "share long, codes binary, offsets binary, counts binary, owners binary"), "earliest_owners")

    def cut(rows: pa.Table, notes: pa.Table) -> pa.Table:
        if not len(rows):
            return finish(rows.drop(["share", "id", "text"]), [])
        spans = [np.zeros((0, 2), np.int64)] * len(rows)
        known = notes.filter(pa.compute.is_valid(notes["codes"]))
        if len(known):
            names, offsets, counts, owner = _gathered(known, codes="<u8", offsets="u1", counts="u1", owners="<i8")
            order = np.argsort(names, kind="stable")
            names, offsets, counts, owner = names[order], offsets[order].astype(np.int64), counts[order].astype(np.int64), owner[order]
            hashes = notes.filter(pa.compute.is_valid(notes["hashes"]))
            ids, base = rows["id"].fill_null(-1).to_numpy(), layout(rows["text"])[1]
            texts, starts, stops = [], [], []
            for text, start, _, _, codes in candidates(rows, hashes):
                a, b = np.searchsorted(names, codes), np.searchsorted(names, codes, side="right")
                asked = np.repeat(np.arange(len(codes)), b - a)
                got = np.arange(len(asked)) - np.repeat(np.cumsum(b - a) - b, b - a)
                later = owner[got] < ids[text[asked]]
                asked, got = asked[later], got[later]
                begin = start[asked] + offsets[got]
                texts.append(text[asked])
                starts.append(begin)
                stops.append(begin + counts[got] + length - 1)
            text, start, stop = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (texts, starts, stops))
            order = np.lexsort((start, text))
            text, start, stop = text[order], start[order], stop[order]
            if len(text):
                new = np.ones(len(text), bool)
                new[1:] = (start[1:] > stop[:-1]) | (text[1:] != text[:-1])
                edges = np.flatnonzero(new)
                merged = np.stack([start[edges], np.maximum.reduceat(stop, edges)], axis=1) - base[text[edges]][:, None]
                for k, own in _split(text[edges], len(rows)):
                    spans[k] = merged[own]
        return finish(rows.drop(["share", "id", "text"]), spans)

    every = docs.select(F.coalesce(share, F.lit(0)).alias("share"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        F.struct(*[F.col(c) for c in docs.columns]).alias("row"))
    notes = shared.select("share", "hashes", "common", *[F.lit(None).cast("binary").alias(c) for c in owners.columns[1:]]) \
        .unionByName(owners.withColumns({c: F.lit(None).cast("binary") for c in ("hashes", "common")}))
    return every.groupBy("share").cogroup(notes.groupBy("share")).applyInArrow(cut, schema)


def _brief(hashes: np.ndarray) -> np.ndarray:
    """40 bits of each hash; two that agree by chance only let a piece through that does not repeat."""
    return hashes * _STEPS[0] >> np.uint64(24)


def _short(brief: np.ndarray) -> bytes:
    """Numbers of 40 bits in five bytes each."""
    return np.ascontiguousarray(brief.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def _long(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return wide.view("<u8")[:, 0]


def removed_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """What repeats in each text: ``(<id_col>, n_bytes, spans, kept)``.

    ``spans`` lists the removed runs of bytes as ``(start, end)``; ``kept`` holds the
    remaining bytes. NULL texts count as empty. Texts are judged as they came,
    not by what is left of others. Rows with a NULL id keep all; ids are expected
    to be unique, and rows that share one do not remove each other's text.
    """
    def finish(rows: pa.Table, spans: list[np.ndarray]) -> pa.Table:
        given = rows["row"].combine_chunks() if len(spans) else None
        ids = given.field(id_col) if len(spans) else pa.array([], pa.int64())
        data, offsets = layout(given.field(text_col)) if len(spans) else (np.zeros(0, np.uint8), np.zeros(1, np.int64))
        kept = []
        for k, own in enumerate(spans):
            text = data[offsets[k]:offsets[k + 1]]
            edges = [0, *own.ravel().tolist(), len(text)]
            kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"id": ids.cast(pa.int64()), "n_bytes": pa.array(np.diff(offsets)),
                         "spans": pa.array([[tuple(s) for s in own.tolist()] for own in spans], kind), "kept": pa.array(kept, pa.binary())})

    return map_repeats(docs.select(id_col, text_col), finish, "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
                       id_col, text_col, length).withColumnRenamed("id", id_col)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars",
                    length: int = 50) -> DataFrame:
    """The same rows and columns with repeated passages cut from ``text_col``; ``length_col``, if present, follows.

    Only whole characters go: one that is partly covered stays. NULL texts stay NULL.
    """
    def finish(rows: pa.Table, spans: list[np.ndarray]) -> pa.Table:
        if not spans:
            return pa.table({f.name: pa.array([], f.type) for f in rows.schema.field("row").type})
        given = rows["row"].combine_chunks()
        columns = {f.name: given.field(f.name) for f in given.type}
        texts = columns[text_col].to_pylist()
        for k, own in enumerate(spans):
            if len(own):
                text = texts[k].encode("utf-8", "surrogatepass")
                inner = lambda i: next(j for j in range(i, len(text) + 1) if j == len(text) or text[j] & 0xC0 != 0x80)
                outer = lambda i: next(j for j in range(i, -1, -1) if j == len(text) or text[j] & 0xC0 != 0x80)
                edges = [0, *(f(i) for a, b in own.tolist() for f, i in ((inner, a), (outer, b))), len(text)]
                texts[k] = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])).decode("utf-8", "surrogatepass")
        columns[text_col] = pa.array(texts, given.type.field(text_col).type)
        return pa.table(columns)

    clean = map_repeats(docs, finish, docs.schema, id_col, text_col, length)
    if length_col in docs.columns:
        changed = F.length(text_col).cast(docs.schema[length_col].dataType)
        clean = clean.withColumn(length_col, F.coalesce(changed, length_col))
    return clean


def deduplicated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the strings of 50 bytes that an earlier one has: counts, and a digest of what is left."""
    found = removed_bytes(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
