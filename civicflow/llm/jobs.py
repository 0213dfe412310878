"""The document jobs over a data folder: ``job(spark, data_dir) -> DataFrame``.

Tokenizer files are read from the folder that TOKENIZER_DIR names, which every
executor must be able to open.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import (bpe, fingerprints, jaccard_join, language_id, line_dedup, lm_scoring, packing,
                           periodic_runs, quality_classifier, quality_rules, secret_scan, source_divergence, toxicity)
from civicflow.llm.common import documents, fold_column
from civicflow.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level tokens of every text, counted and digested, and the text decoded from them."""
    return bpe.encoding_digests(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts without the lines that ten or more documents share, as digests."""
    kept = line_dedup.drop_common_lines(documents(spark, data_dir), min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents connected by texts that share 90 % of their three-word shingles."""
    return jaccard_join.similar_groups(documents(spark, data_dir), words=3, percent=90)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenised documents packed into as few sequences of 2048 tokens as possible."""
    return packing.pack_documents(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), size=2048)


def fingerprint_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every text, held against an edited text and the next document."""
    return fingerprints.edit_likeness(documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the base rules and are no outliers of their language and source."""
    judged = quality_rules.apply_quality_rules(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")


def training_labels(spark: SparkSession, data_dir: str, label: str, folds: int, held_out: int) -> DataFrame:
    """``doc_id`` and ``label`` of labelled documents outside the held-out fold, one row per id."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col(label).alias("label"))
    return labels.where(fold_column(folds) != held_out).groupBy("doc_id").agg(F.max("label").alias("label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is a good one, learned outside the held-out third."""
    docs = documents(spark, data_dir)
    model = quality_classifier.fit(docs.where(fold_column(3) != 1), training_labels(spark, data_dir, "quality", 3, 1))
    return quality_classifier.score(docs, model).select(
        "doc_id", (fold_column(3) == 1).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is abusive, learned outside the held-out quarter."""
    docs = documents(spark, data_dir)
    detector = toxicity.fit(docs, training_labels(spark, data_dir, "toxic", 4, 2))
    return toxicity.score(docs, detector).select(
        "doc_id", (fold_column(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        *toxicity.FEATURES)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How natural each text is to a network trained on all of them."""
    docs = documents(spark, data_dir)
    return lm_scoring.score(docs, lm_scoring.fit(docs))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possible credentials in every text, and which of them are real."""
    return secret_scan.scan(documents(spark, data_dir), secret_scan.train())


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text, learned outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    dictionaries = language_id.fit(docs.where(fold_column(4) != 2))
    return language_id.identify(docs, dictionaries).select(
        "doc_id", (fold_column(4) == 2).alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("margin").alias("score"), "accepted")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """The passages of every text that repeat themselves: the longest, and digests of all and of the text without them."""
    found = periodic_runs.collapse_runs(docs)
    # Runs are in order of start and period, and the first of the longest wins.
    longest = F.expr("get(filter(runs, r -> r.length = array_max(runs.length)), 0)")
    listed = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period)), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        digest(listed).alias("runs_sha256"), digest(F.col("text")).alias("collapsed_sha256"))


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words each stands out."""
    return source_divergence.audit(read_table(spark, data_dir, "documents"))
