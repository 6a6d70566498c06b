"""From raw documents to training sequences: filter, deduplicate, clean and pack a text corpus.

Each stage takes what the one before has kept and returns rows with the columns
of ``documents``; the last returns packed sequences. ``run`` writes every stage
to the shared work folder and reads it back, so a lost executor never sends the
job back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruralcast.llm import packing, secret_scan, simhash_dedup, substring_dedup, toxicity
from ruralcast.session import write_step

#: Texts from this toxicity on are rejected.
TOXIC_SCORE = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the scorer, learnt from all labels, does not take for toxic."""
    scorer = toxicity.fit(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    own = "_".join(["toxicity", *docs.columns])  # no column of the documents can have this name
    return toxicity.score(docs, scorer, score_col=own).where(F.col(own) < TOXIC_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id."""
    groups = simhash_dedup.near_duplicates(docs, shingle_words=3, max_bits=2)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    return substring_dedup.without_repeats(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every text, in one or more pieces, placed in training sequences."""
    return packing.with_text(packing.pack(docs, F.length("text")), docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir`` and return the packed sequences."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_step(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
