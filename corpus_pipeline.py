"""Prepares a corpus for training: removes toxic documents, near copies and documents with
benchmark text, takes personal data out of the rest, and encodes them.

``STAGES`` lists the steps. Each takes (spark, docs, folder), where ``docs`` has the columns of
``documents`` and ``folder`` holds the other tables, and works on all that the step before kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm import decontaminate, near_copies, personal, pieces, toxicity
from tickline.llm.common import read_table, save


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents with a toxicity under one half, as learned from ``labels``."""
    model = toxicity.learn(docs, read_table(spark, folder, "labels"))
    return toxicity.score_documents(docs, model).filter("toxicity < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_copies.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents without a passage of ``benchmark``."""
    return decontaminate.without_benchmark_text(docs, read_table(spark, folder, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data, and words that disclose it, by their kinds."""
    found = personal.find(docs).withColumn("text", personal.redact(F.col("text"), F.col("personal")))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the ids of each text in a SentencePiece vocabulary, and the text that they decode to."""
    vocabulary = pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.decode(pieces.encode(docs, vocabulary), vocabulary)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("personal data", redact_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
