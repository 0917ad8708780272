"""Training-data jobs over a folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm import (
    alignment,
    decontaminate,
    fingerprint,
    language,
    markov,
    personal,
    pieces,
    token_counts,
    token_files,
    toxicity,
    warc,
)
from tickline.llm.common import fold_is_zero, read_table, save
from tickline.llm.near_copies import near_copy_classes
from tickline.session import fresh_dir


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token-id files and report each document from the files."""
    out = fresh_dir(spark, "token-ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(read_table(spark, folder, "documents"), out, tokenizer)
    return token_files.read_token_files(spark, out)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, repeated payloads as revisits, and report each record."""
    out = fresh_dir(spark, "warc")
    warc.archive_pages(read_table(spark, folder, "pages"), out)
    records = spark.read.format("warc").load(out)
    return records.select(
        warc.page_id_of(F.col("record_id")).alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), F.col("payload_digest")).alias("payload_digest"), "record_type",
        warc.page_id_of(F.col("refers_to")).alias("refers_to"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a fifth of them is held out from learning."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", fold_is_zero(F.col("doc_id"), 5))
    model = language.learn_filter(docs.filter(~F.col("held_out")))
    return language.identify(docs, model, keep=("doc_id", "held_out"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity; a fifth of the labels is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    model = toxicity.learn(docs, labels.filter(~fold_is_zero(F.col("doc_id"), 5)))
    return toxicity.score_documents(docs, model).select(
        "doc_id", fold_is_zero(F.col("doc_id"), 5).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_sentences")


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a SentencePiece model and decode the ids again."""
    vocabulary = pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, folder, "documents")
    encoded = pieces.decode(pieces.encode(docs.select("doc_id", "text"), vocabulary), vocabulary)
    return encoded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), "decoded",
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has personal data or words that disclose it."""
    found = personal.find(read_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("personal")
    base = F.filter(spans, lambda s: s["kind"] != personal.TERM)
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal.PATTERNS]
    return found.select("doc_id", *counts,
                        F.sha2(personal.as_text(base), 256).alias("base_sha256"), personal.as_text(spans).alias("spans"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and measure how an edit and a different text change it."""
    return fingerprint.edited_fingerprints(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_copy_classes(read_table(spark, folder, "documents"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model; a tenth of them is held out from learning."""
    docs = read_table(spark, folder, "documents").withColumn("train", ~fold_is_zero(F.col("doc_id"), 10))
    return markov.score_texts(docs, "train").withColumn("held_out", ~F.col("train")) \
        .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every document and mark those over a context length of 1,024."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.token_counts(read_table(spark, folder, "documents"), tokenizer).withColumn("over_limit", F.col("n_tokens") > 1024)


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens that two vocabularies give for every document."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = save(alignment.align(read_table(spark, folder, "documents"), *paths).withColumn("groups_sha256", groups).drop("groups"), "aligned")
    return alignment.weigh_links(aligned, alignment.link_counts(aligned, alignment.vocabulary_size(paths[1])))
