"""Stretches of words that repeat with a fixed period, found with suffix trees.

A run is a stretch of words in which words one period apart are equal and that
no neighbouring word extends. Every run holds a Lyndon word of one period, under
the order of the words or its reverse, which ends where the next smaller suffix
starts. So each word gives two candidates; the longest common extensions of a
candidate and its copy one period later, to the right and to the left, give the
run. Both come from suffix trees (Ukkonen), of the words and of their reversal,
as depths of lowest common ancestors, read from the Euler tour of the tree.

A run of many periods repeats its triples of words again and again. Triples are
compared first, with arrays over many documents at once, and trees are built for
the stretches that can hold a run; the others provably hold none.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ruralcast.session import ship_package

#: Bytes of text whose words are numbered and compared together.
CHUNK_BYTES = 4_000_000
_ENDLESS = 1 << 60


class SuffixTree:
    """Suffix tree of a sequence of positive integers, for common extensions in constant time."""

    def __init__(self, symbols: list[int]):
        text = symbols + [0]  # an end that sorts before all others
        leaves, turns = _tour(text)
        self.rank = np.empty(len(text), np.int64)
        self.rank[leaves] = np.arange(len(text))
        self.lowest = [turns]  # lowest[k][i]: least of the 2^k turns from i on
        while 1 << len(self.lowest) <= len(text):
            last, half = self.lowest[-1], 1 << (len(self.lowest) - 1)
            self.lowest.append(np.minimum(last[:-half], last[half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b`` share, for pairs of different positions."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        power = np.frexp((high - low).astype(float))[1] - 1
        out = np.zeros(len(low), np.int64)
        for k in np.unique(power).tolist():
            own = np.flatnonzero(power == k)
            out[own] = np.minimum(self.lowest[k][low[own]], self.lowest[k][high[own] - (1 << k)])
        return out


def _ukkonen(text: list[int], width: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Child nodes by ``node * width + first symbol``, and where each node's edge starts and ends in the text."""
    edges: dict[int, int] = {}
    start, end, link = [0], [0], [0]
    node = length = waiting = edge = 0
    for i, symbol in enumerate(text):
        waiting += 1
        fresh = 0  # a node split in this step, whose suffix link is still open
        while waiting:
            if not length:
                edge = i
            key = node * width + text[edge]
            child = edges.get(key)
            if child is None:
                edges[key] = len(start)
                start.append(i), end.append(_ENDLESS), link.append(0)
                if fresh:
                    link[fresh] = node
                    fresh = 0
            else:
                first = start[child]
                span = min(end[child], i + 1) - first
                if length >= span:
                    edge += span
                    length -= span
                    node = child
                    continue
                if text[first + length] == symbol:
                    length += 1
                    if fresh:
                        link[fresh] = node
                    break
                split = len(start)
                start.append(first), end.append(first + length), link.append(0)
                start.append(i), end.append(_ENDLESS), link.append(0)
                edges[key] = split
                edges[split * width + symbol] = split + 1
                start[child] = first + length
                edges[split * width + text[first + length]] = child
                if fresh:
                    link[fresh] = split
                fresh = split
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return edges, start, end


def _tour(text: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of an Euler tour of their tree, and the depth at which it turns before each.

    The lowest common ancestor of two leaves lies where the tour turns lowest between them.
    """
    width = max(text) + 1
    edges, start, end = _ukkonen(text, width)
    keys = np.fromiter(edges.keys(), np.int64, len(edges))
    order = np.argsort(keys)
    children = np.fromiter(edges.values(), np.int64, len(edges))[order].tolist()
    offsets = np.searchsorted(keys[order] // width, np.arange(len(start) + 1)).tolist()
    depth = [0] * len(start)
    leaves, turns, turn = [], [], 0
    ahead, marks = [0], [-1]  # nodes to visit; the depth of the parent unless the node is its first child
    while ahead:
        node, mark = ahead.pop(), marks.pop()
        if mark >= 0:
            turn = mark
        own, below = depth[node], children[offsets[node]:offsets[node + 1]]
        if not below:
            leaves.append(len(text) - own)
            turns.append(turn)
            continue
        for child in below:
            depth[child] = own + min(end[child], len(text)) - start[child]
        ahead += below[::-1]
        marks += [own] * (len(below) - 1) + [-1]
    return np.array(leaves), np.array(turns)


def _next_smaller(values: list[int]) -> np.ndarray:
    """For each place the next one with a smaller value, or the length where there is none."""
    found, open_ = [len(values)] * len(values), []
    for i, v in enumerate(values):
        while open_ and values[open_[-1]] > v:
            found[open_.pop()] = i
        open_.append(i)
    return np.array(found, np.int64)


def runs(symbols: np.ndarray, min_words: int, min_periods: int) -> np.ndarray:
    """All runs of at least ``min_words`` symbols and ``min_periods`` periods: rows of start, length, period."""
    n = len(symbols)
    forward, backward = SuffixTree(symbols.tolist()), SuffixTree(symbols[::-1].tolist())
    found = []
    for ranks in (forward.rank[:n], -forward.rank[:n]):
        other = _next_smaller(ranks.tolist())
        here = np.flatnonzero((other < n) & ((other - np.arange(n)) * min_periods <= n))
        other = other[here]
        left = backward.common(n - here, n - other)
        length = left + other - here + forward.common(here, other)
        found.append(np.stack([here - left, length, other - here], axis=1))
    every = np.unique(np.concatenate(found), axis=0)
    return every[every[:, 1] >= np.maximum(min_words, min_periods * every[:, 2])]


def _stretches(codes: np.ndarray, edges: np.ndarray, min_periods: int) -> list[tuple[int, int, int]]:
    """Parts of documents that can hold a run, as (document, first word, end); no two of them overlap.

    In a run of period q and length n, the n - q - 2 triples after the first
    period each have an equal one at most q words before. So a stretch of m such
    triples can only hold periods up to (m + 2) / (min_periods - 1), and
    triples whose like is further away do not count.
    """
    if len(codes) < 3:
        return []
    c = codes.astype(np.uint64)
    # Equal triples have equal sums; a chance match only adds a stretch to search.
    triple = c[:-2] * np.uint64(0x9E3779B97F4A7C15) + c[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + c[2:] * np.uint64(0x165667B19E3779F9)
    order = np.argsort(triple, kind="stable")
    equal = triple[order[1:]] == triple[order[:-1]]
    later, earlier = order[1:][equal], order[:-1][equal]
    document = np.searchsorted(edges, later, side="right") - 1
    inside = (earlier >= edges[document]) & (later + 2 < edges[document + 1])
    by_place = np.argsort(later[inside])
    place, away, document = (x[inside][by_place] for x in (later, later - earlier, document))
    while len(place):
        first = np.flatnonzero(np.diff(place, prepend=-2) != 1)
        size = np.diff(first, append=len(place))
        most = (size + 2) // (min_periods - 1)
        keep = away <= np.repeat(most, size)
        if keep.all():
            break
        place, away, document = place[keep], away[keep], document[keep]
    else:
        return []
    found: list[tuple[int, int, int]] = []
    starts = np.maximum(place[first] - most, edges[document[first]])
    for d, a, b in zip(document[first].tolist(), starts.tolist(), (place[first] + size + 2).tolist()):
        while found and a < found[-1][2]:
            a = min(a, found.pop()[1])
        found.append((d, a, b))
    return found


def _search(texts: list[bytes], min_words: int, min_periods: int) -> Iterator[tuple[bytes, int, list[dict[str, int]]]]:
    """Collapsed text, number of words and runs of each text."""
    words = [t.split() for t in texts]  # bytes are split at ASCII whitespace alone
    number = defaultdict(count(1).__next__)
    edges = np.cumsum([0] + [len(w) for w in words])
    codes = np.fromiter((number[w] for own in words for w in own), np.int64, int(edges[-1]))
    found: dict[int, list[np.ndarray]] = defaultdict(list)
    for d, a, b in _stretches(codes, edges, min_periods):
        own = runs(np.unique(codes[a:b], return_inverse=True)[1] + 1, min_words, min_periods)
        if len(own):
            found[d].append(own + [a - edges[d], 0, 0])
    for d, own in enumerate(words):
        if d not in found:
            yield b" ".join(own), len(own), []
            continue
        every = np.concatenate(found[d])
        every = every[np.lexsort((every[:, 2], every[:, 0]))].tolist()
        kept = np.ones(len(own), bool)
        for start, length, period in every:
            kept[start + period:start + length] = False
        yield (b" ".join([own[i] for i in np.flatnonzero(kept).tolist()]), len(own),
               [{"start": s, "length": n, "period": p} for s, n, p in every])


def collapse(docs: DataFrame, min_words: int = 6, min_periods: int = 4, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Find all runs of words in each text and keep one period of each.

    Words are separated by ASCII whitespace. A run has at least ``min_words``
    words (6 or more) and ``min_periods`` periods (2 or more), of its smallest
    period; runs may overlap. Returns ``id_col``, ``text_col`` (words that no
    run repeats, joined by one space), ``n_words`` (before) and ``runs``, an array
    of (start, length, period) in order of start, then period. There is one
    row per input row, repeated or NULL ids included; a NULL text counts as
    empty and has no words. Other columns are ignored.
    """
    if min_words < 6 or min_periods < 2:
        raise ValueError("runs need at least 6 words and 2 periods")
    ship_package(docs.sparkSession)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False))
            cuts = np.searchsorted(sizes, np.arange(CHUNK_BYTES, sizes[-1] if len(sizes) else 0, CHUNK_BYTES)) + 1
            bounds = np.unique([0, *cuts, batch.num_rows])
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                part = batch.slice(a, b - a)
                text, n_words, found = zip(*_search(part.column(1).to_pylist(), min_words, min_periods))
                yield pa.record_batch([part.column(0), pa.array(text, pa.binary()), pa.array(n_words, pa.int64()),
                                       pa.array(found, kind)], ["id", "text", "n_words", "runs"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    out = rows.mapInArrow(search, f"id {rows.schema['id'].dataType.simpleString()}, text binary, n_words long, "
                                  "runs array<struct<start:long,length:long,period:long>>")
    return out.select(F.col("id").alias(id_col), F.col("text").cast("string").alias(text_col), "n_words", "runs")


def run_digests(collapsed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of runs, the longest one and SHA-256 digests of all runs and of the text, for each row of :func:`collapse`.

    Of equally long runs the first counts, then that of the smaller period;
    without runs, ``start``, ``length``, ``period`` and ``exponent_milli`` are NULL.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    rows = collapsed.select(F.col(id_col), F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                            F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")).alias("lines"),
                            text_col)
    length, start, period = (F.col("longest")[c] for c in ("length", "col2", "col3"))
    return rows.select(id_col, "n_runs", (-start).alias("start"), length.alias("length"), (-period).alias("period"),
                       F.floor(1000 * length / -period).alias("exponent_milli"), F.sha2("lines", 256).alias("runs_sha256"),
                       F.sha2(text_col, 256).alias("collapsed_sha256"))
