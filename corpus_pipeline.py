"""From raw documents to packed training sequences.

Each stage takes all that the one before kept. Between stages the documents are
written to the shared folder and read again, so a lost executor repeats one
stage's tasks and not the whole pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import jaccard_join, jobs, line_dedup, packing, quality_classifier, secret_scan
from civicflow.session import cut_lineage
from civicflow.sources.tables import read_table


def _with_text_of(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` set to the changed text's length."""
    return changed.select(*(F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c
                            for c in docs.columns))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier takes for good ones."""
    model = quality_classifier.fit(docs, jobs.training_labels(spark, data_dir, "quality", 3, 1))
    return quality_classifier.score(docs, model).where("quality_score >= 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines of ten or more documents stay only where they stand first; texts left without a word go."""
    kept = line_dedup.drop_common_lines(docs, min_documents=10, keep_first=True)
    return _with_text_of(docs, kept.where(r"n_dropped = 0 OR text RLIKE '\\S'"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return jaccard_join.keep_one_per_group(docs, words=5, percent=80)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Credentials in the texts are replaced by a mask."""
    return _with_text_of(docs, secret_scan.redact(docs, secret_scan.train()))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every piece of every document goes in the training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), size=2048)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(spark, stage(spark, docs, data_dir), "pipeline-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
