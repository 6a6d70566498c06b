"""Periodic runs of words and lines shared by documents, against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ruralcast.llm import line_dedup, periodic_runs

SCHEMA = "doc_id long, text string, id string, words int, runs int, line string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2, None) for i, t in enumerate(texts)], SCHEMA)


def _all_runs(words, min_words, min_periods):
    """Every run, by comparing the words at each distance."""
    found = set()
    for q in range(1, len(words) // min_periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            own, length = words[i:j + q], j - i + q
            smaller = any(own[:-r] == own[r:] for r in range(1, q))
            if j > i and length >= max(min_words, min_periods * q) and not smaller:
                found.add((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _repetitive(rng, letters):
    words = []
    while len(words) < rng.randint(0, 60):
        period = [rng.choice(letters) for _ in range(rng.randint(1, 7))]
        words += (period * 7)[:rng.randint(1, 6 * len(period))] + [rng.choice("abcdefgh")] * rng.randint(0, 2)
    return words


@pytest.mark.parametrize("min_words, min_periods", [(6, 4), (6, 2), (9, 3)])
def test_runs_match_brute_force(min_words, min_periods):
    rng = random.Random(min_words + min_periods)
    for _ in range(300):
        docs = [_repetitive(rng, "abcdefgh"[:rng.randint(1, 5)]) for _ in range(3)]
        found = periodic_runs._search([" ".join(d).encode() for d in docs], min_words, min_periods)
        assert [[tuple(r.values()) for r in runs] for _, _, runs in found] == [_all_runs(d, min_words, min_periods) for d in docs]


def test_common_extensions_match_a_direct_comparison():
    symbols = np.random.default_rng(1).integers(1, 3, 80)
    a, b = (x.ravel() for x in np.meshgrid(np.arange(81), np.arange(81)))
    a, b = a[a != b], b[a != b]
    text = symbols.tolist() + [0]
    expected = [next((k for k in range(81) if text[i + k] != text[j + k]), 0) for i, j in zip(a, b)]
    assert periodic_runs.SuffixTree(symbols.tolist()).common(a, b).tolist() == expected


def test_collapsed_texts(spark):
    texts = [None, "", " \n\t ", "one", "a b " * 5 + "c", "x y " * 8, "A " * 20_000 + "end", "to be or not", "to be or not"]
    found = periodic_runs.collapse(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == ["", "", "", "one", "a b c", "x y", "A end", "to be or not", "to be or not"]
    assert [r["n_words"] for r in found] == [0, 0, 0, 1, 11, 8, 20_001, 4, 4]
    assert [[tuple(x) for x in r["runs"]] for r in found[4:7]] == [[(0, 10, 2)], [(0, 8, 1)], [(0, 20_000, 1)]]
    digests = periodic_runs.run_digests(periodic_runs.collapse(_docs(spark, texts))).orderBy("doc_id").collect()
    assert tuple(digests[4])[1:6] == (1, 0, 10, 2, 5000) and tuple(digests[3])[1:6] == (0, None, None, None, None)
    assert periodic_runs.collapse(_docs(spark, texts).limit(0)).count() == 0


def _without_common(texts, min_docs, min_chars):
    key = lambda line: re.sub(r"\A[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z", "", line).translate({c: c + 32 for c in range(65, 91)})
    lines = [(t or "").split("\n") for t in texts]
    docs = Counter(k for own in lines for k in {key(line) for line in own})
    gone = {k for k, n in docs.items() if n >= min_docs and len(k) >= min_chars}
    return [("\n".join(x for x in own if key(x) not in gone), len(own), sum(key(x) in gone for x in own)) for own in lines]


@pytest.mark.parametrize("hot_lines, min_chars", [(100_000, 1), (3, 1), (100_000, 6)])
def test_common_lines_match_brute_force(spark, monkeypatch, hot_lines, min_chars):
    monkeypatch.setattr(line_dedup, "HOT_LINES", hot_lines)
    monkeypatch.setattr(line_dedup, "RUNS_PER_LEVEL", 2)
    rng = random.Random(5)
    pool = ["All rights reserved", " ALL RIGHTS RESERVED\r", "Menu", "É", "é", "", "   ", "x" * 3000, "$1 \\n", " Menu"]
    texts = ["\n".join(rng.choice(pool + [f"line {rng.randint(0, 40)}"] * 6) for _ in range(rng.randint(1, 9))) for _ in range(120)]
    texts += [None, "", "\n", "Menu\n" * 500, *texts[:10]]
    found = line_dedup.drop_common_lines(_docs(spark, texts), min_docs=10, min_chars=min_chars).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == _without_common(texts, 10, min_chars)
    assert sum(r["n_dropped"] for r in found) > 100


def test_rows_without_ids_and_empty_tables(spark):
    docs = _docs(spark, ["Menu\nown"] * 3).selectExpr("cast(null as long) doc_id", "text")
    rows = line_dedup.drop_common_lines(docs, min_docs=3).collect()
    assert [tuple(r) for r in rows] == [(None, "", 2, 2)] * 3
    assert line_dedup.drop_common_lines(docs.limit(0)).count() == 0
