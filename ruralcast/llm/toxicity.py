"""Toxicity of whole texts, also when offensive words are disguised.

Writers hide words from filters by look-alike signs (``1d10t``), spacing
(``i d i o t``) and repeated letters (``idiooot``). Such spellings are seen as
noisy copies of plain words: every sign of one opens a few letters it may stand
for, and the Viterbi algorithm picks the reading that is likeliest under a
letter model counted over all documents. The restored text is then scored by
the words and stems that labelled toxic texts have and clean ones lack.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ruralcast.session import ship_package, write_step

#: Letters that a sign may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
               "!": "i", "|": "il", "+": "t", "*": "aeiou", "€": "e"}
#: Log-probabilities of the channel: a letter written as a sign, a repeated letter, a separator inside a word.
SIGN_COST, REPEAT_COST, GAP_COST = -1.0, -0.5, -0.1
#: Labelled documents that the weights are learnt from at most, and words and stems that carry weight at most.
TRAINING_ROWS = 20_000
FEATURES = 4096
#: Clean texts that every word is taken to have been seen in besides those counted, as rare words prove little.
DOUBT_ROWS = 5
#: Words and stems that may pass for evidence by mere chance, on average over all that are tried.
CHANCE_FINDS = 0.01
#: Evidence, as minus the logarithm of the chance of a clean text, beyond which more adds nothing.
ENOUGH = 2.0
PREFIXES = (3, 4, 5, 6)

_SIGNS = re.escape("".join(LOOK_ALIKES))
_WORDS = re.compile(r"[^\W\d_]+")
#: Disguised spellings: letters and look-alikes with a separator between some, or single letters in a row.
_MIXED = re.compile(rf"[a-z{_SIGNS}](?:[._-]?[a-z{_SIGNS}])*")
_LETTER, _SIGN = re.compile("[a-z]"), re.compile(f"[{_SIGNS}]")
_SINGLE = re.compile(r"(?:[a-z][._*-]){3,}[a-z]")
_TRIPLE = re.compile(r"([^\W\d_])\1\1")
_SPACED = re.compile(rf"(?<!\S)(?:[a-z{_SIGNS}] +){{2,}}[a-z{_SIGNS}](?![^\s.,;!?])")
#: Letters that are read together at most, from each letter of a spaced run on.
_SPACED_LETTERS = 16
_SINGLES = {*"abcdefghijklmnopqrstuvwxyz", *LOOK_ALIKES}
_CLASSES = np.zeros(256, np.int64)
_CLASSES[97:123] = np.arange(1, 27)
_CLASSES[65:91] = np.arange(1, 27)
_MEMO_ENTRIES = 300_000


def letter_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each three letters follow each other in all texts, as a 27 x 27 x 27 array.

    Index 0 is anything but a-z. Each task adds up its own texts; the driver
    receives one table of fixed size from a distributed sum.
    """
    ship_package(docs.sparkSession)

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27 ** 3, np.int64)
        for t in tables:
            for text in t.column(0):
                data = text.as_buffer()
                if data is None:
                    continue
                raw = np.frombuffer(data, np.uint8)
                for i in range(0, len(raw), 1 << 20):
                    c = _CLASSES[np.concatenate([[32], raw[max(0, i - 1):i + (1 << 20)], [32]])]
                    total += np.bincount((c[:-2] * 27 + c[1:-1]) * 27 + c[2:], minlength=27 ** 3)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["code", "n"])

    rows = docs.select(F.col(text_col).cast("string")).mapInArrow(batches, "code long, n long") \
        .groupBy("code").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(27 ** 3, np.int64)
    for r in rows:
        counts[r["code"]] = r["n"]
    return counts.reshape(27, 27, 27)


def letter_model(counts: np.ndarray) -> dict[tuple[int, int], list[float]]:
    """Log-probability of each letter after any two, smoothed by the letter before."""
    pairs = counts.sum(axis=0) + 0.1
    by_one = pairs / pairs.sum(axis=1, keepdims=True)
    by_two = (counts + 5 * by_one[None, :, :]) / (counts.sum(axis=2, keepdims=True) + 5)
    logs = np.log(by_two)
    return {(a, b): logs[a, b].tolist() for a in range(27) for b in range(27)}


def decode_word(signs: str, model: dict[tuple[int, int], list[float]]) -> str:
    """The likeliest plain word behind a disguised spelling, by Viterbi search over its lattice.

    A state is the last two letters of the reading. A sign yields one of its
    letters, or nothing where it repeats the one before or merely separates.
    """
    states: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}  # readings are linked letters, the last one first
    before = ""
    for sign in signs:
        letters = LOOK_ALIKES.get(sign, sign if "a" <= sign <= "z" else "")
        cost = 0.0 if letters == sign else SIGN_COST
        after: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, word) in states.items():
            if not letters or sign == before or (b and chr(96 + b) in letters and before in LOOK_ALIKES):
                stay = score + (REPEAT_COST if letters else GAP_COST)
                if (a, b) not in after or after[a, b][0] < stay:
                    after[a, b] = stay, word
            odds = model[a, b]
            for x in letters:
                c = ord(x) - 96
                new = score + odds[c] + cost
                if (b, c) not in after or after[b, c][0] < new:
                    after[b, c] = new, (x, word)
        states, before = after, sign
    ends = [(score + model[state][0], word) for state, (score, word) in states.items()]
    highest = max(score for score, _ in ends)
    return max(_spelled(word) for score, word in ends if score == highest)


def _spelled(word: tuple) -> str:
    letters = []
    while word:
        letter, word = word
        letters.append(letter)
    return "".join(reversed(letters))


def token_words(token: str, model: dict[tuple[int, int], list[float]]) -> set[str]:
    """The words in a run of characters without spaces, in lower case, with readings of disguised ones."""
    words = set(_WORDS.findall(token))
    if _TRIPLE.search(token):
        words |= {decode_word(w, model) for w in words}
    bare = token.strip(".,;:!?\"'()[]{}")
    if _SINGLE.fullmatch(bare) or _LETTER.search(bare) and _SIGN.search(bare) and _MIXED.fullmatch(bare):
        words.add(decode_word(bare, model))
    return words - {""}


def text_tokens(text: str | None) -> set[str]:
    """Distinct runs without spaces, in lower case; single characters in a row also count as runs.

    As one-letter words may stand before a spaced word, a run is also read from each later character on.
    """
    text = (text or "").lower()
    tokens = set(text.split())
    if len(tokens & _SINGLES) > 1:
        for m in _SPACED.finditer(text):
            signs = m[0].split()
            tokens.add("-".join(signs))
            tokens.update("-".join(signs[i:i + _SPACED_LETTERS]) for i in range(1, len(signs) - 2))
    return tokens


class TextFeatures(dict):
    """Features of whole texts; a task works out each distinct token once while it stays in memory.

    With ``evidence``, only the feature of a token that weighs most there counts.
    """

    def __init__(self, model: dict[tuple[int, int], list[float]], evidence: dict[str, float] | None = None):
        super().__init__()
        self.model, self.evidence = model, evidence

    def __missing__(self, token: str) -> tuple[str, ...]:
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        own = {f for w in token_words(token, self.model) for f in word_features(w)}
        if self.evidence is not None:
            own = sorted(own & self.evidence.keys(), key=lambda f: (-self.evidence[f], f))[:1]
        self[token] = found = tuple(own)
        return found

    def of(self, text: str | None) -> set[str]:
        return set().union(*map(self.__getitem__, text_tokens(text)))


def word_features(word: str) -> list[str]:
    """A word and its beginnings, which stems share across endings."""
    return [f"={word}", *[word[:n] for n in PREFIXES if len(word) >= n]]


def suspicion(weights: list[float]) -> float:
    """From 0 to 1: the evidence in a text. One word that only toxic texts have is enough for 1."""
    return min(1.0, math.fsum(weights) / ENOUGH)


def surprise(toxic: Column, clean: Column, share: float) -> Column:
    """Minus the logarithm of a bound (Chernoff's) on the chance that so many of a word's texts are toxic."""
    every = toxic + clean
    return toxic * F.log(toxic / every / share) + F.when(clean > 0, clean * F.log(clean / every / (1 - share))).otherwise(0.0)


def least_shingle(text: str | None, words: int = 4) -> int:
    """The smallest hash of any few words in a row, which near copies mostly share."""
    own = (text or "").split()
    hashes = (xxhash.xxh64_intdigest(" ".join(own[i:i + words])) >> 1 for i in range(max(1, len(own) - words + 1)))
    return min(hashes)


@dataclass
class Scorer:
    """Letter model, evidence of words and stems, and two terms that fit it to the labels; small enough for every task."""
    model: dict[tuple[int, int], list[float]]
    evidence: dict[str, float]
    bias: float
    slope: float

    def score(self, features: set[str]) -> float:
        return 1 / (1 + math.exp(-self.bias - self.slope * (suspicion([self.evidence[f] for f in features]))))


def fit(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> Scorer:
    """Learn a scorer: letters from all of ``docs``, weights from ``labelled`` (id, 0/1 label) documents.

    At most TRAINING_ROWS labelled documents are used, chosen by a hash of their
    id. A word or stem counts as evidence if most texts that have it are toxic, and
    more than chance explains given the share of toxic texts and the number of words;
    two terms of a logistic curve then fit the evidence to the labels. Rows with
    a NULL id or label teach nothing. Without both labels the scorer gives every
    text the share of toxic rows it saw.
    """
    spark = docs.sparkSession
    model = letter_model(letter_counts(docs, text_col))
    chosen = labelled.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")) \
        .where("id is not null and label in (0, 1)").orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), "id")

    def marked(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            yield pa.record_batch([t.column(0), t.column(1), pa.array([least_shingle(x.as_py()) for x in t.column(0)])],
                                  ["text", "label", "shingle"])

    # Near copies would vouch for each other's chance words: one of them is enough.
    rows = write_step(rows.select("text", "label").mapInArrow(marked, "text string, label int, shingle long")
                      .dropDuplicates(["shingle", "label"]).drop("shingle"), "labelled_texts")

    def counted(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, features = (Counter(), Counter()), TextFeatures(model)
        for t in tables:
            for text, label in zip(t.column(0), t.column(1).to_pylist()):
                seen[label].update(features.of(text.as_py()))
        names = list(seen[1])  # what no toxic text has cannot speak for toxicity
        yield pa.record_batch([pa.array(names, pa.string()), pa.array([seen[1][f] for f in names], pa.int64()),
                               pa.array([seen[0][f] for f in names], pa.int64())], ["feature", "toxic", "clean"])

    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        share = (toxic + 0.5) / (toxic + clean + 1)
        return Scorer(model, {}, math.log(share / (1 - share)), 0.0)
    share = F.col("toxic") / (F.col("toxic") + F.col("clean") + DOUBT_ROWS)
    tried = write_step(rows.select("text", "label").mapInArrow(counted, "feature string, toxic long, clean long") \
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "word_counts")
    found = tried.withColumn("weight", -F.log1p(-share)).where(share >= 0.5) \
        .where(surprise(F.col("toxic"), F.col("clean"), toxic / (toxic + clean)) >= math.log(max(1, tried.count()) / CHANCE_FINDS)) \
        .orderBy(F.desc("weight"), F.length("feature"), "feature").limit(FEATURES).collect()
    evidence = {r["feature"]: r["weight"] for r in found}
    seen = {r["feature"]: (r["toxic"], r["clean"]) for r in found}

    def weighed(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def without(feature: str, label: int) -> float:  # what the other texts say, so that none vouches for itself
            t, c = seen[feature]
            return -math.log1p(-(t - label) / (t + c - 1 + DOUBT_ROWS))

        features = TextFeatures(model, evidence)
        for t in tables:
            labels = t.column(1).to_pylist()
            found = [round(suspicion([without(f, y) for f in features.of(x.as_py())]), 3) for x, y in zip(t.column(0), labels)]
            yield pa.record_batch([t.column(1), pa.array(found, pa.float64())], ["label", "evidence"])

    examples = rows.select("text", "label").mapInArrow(weighed, "label int, evidence double") \
        .groupBy("label", "evidence").count().orderBy("label", "evidence").collect()
    return Scorer(model, evidence, *_logistic(*np.array([(e["evidence"], e["label"], e["count"]) for e in examples], float).T))


def _logistic(x: np.ndarray, labels: np.ndarray, times: np.ndarray, pull: float = 5.0) -> tuple[float, float]:
    """Bias and slope of a logistic curve by Newton's method, held near a curve from 2 % to 98 %."""
    terms, start = np.stack([np.ones_like(x), x]), np.array([-4.0, 8.0])

    def loss(w: np.ndarray) -> float:
        z = w @ terms
        return float(times @ (np.logaddexp(0, z) - labels * z) + pull / 2 * np.sum((w - start) ** 2))

    w = start.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-w @ terms))
        step = np.linalg.solve((terms * times * p * (1 - p)) @ terms.T + pull * np.eye(2),
                               (terms * times) @ (labels - p) - pull * (w - start))
        while np.abs(step).max() > 1e-9 and loss(w + step) > loss(w):
            step /= 2
        w = w + step
    return float(w[0]), float(w[1])


def score(docs: DataFrame, scorer: Scorer, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``score_col`` from 0 to 1; NULL and empty texts get the score of a text without words.

    A column of that name is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(scorer)
    docs = docs.drop(score_col)
    at = docs.columns.index(text_col)

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = sent.value
        features = TextFeatures(scorer.model, scorer.evidence)
        for t in tables:
            found = [scorer.score(features.of(x.as_py())) for x in t.column(at)]
            yield pa.RecordBatch.from_arrays([*t.columns, pa.array(found, pa.float64())], [*t.schema.names, score_col])

    return docs.mapInArrow(batches, T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())]))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from two thirds of the labels; the other third is held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out)
    scored = score(docs.select("doc_id", "text"), fit(docs, labels)).select("doc_id", F.col("toxicity").alias("score"))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
