"""Build a training corpus from raw documents: clean, deduplicate, decontaminate, redact and mix.

Each stage consumes the full output of the previous one. Outputs are checkpointed to Parquet, so losing an executor
recomputes at most the current stage. Every stage except the last preserves its input columns, whatever their names,
and every stage returns an empty DataFrame for empty input.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from schoolmark.llm.decontamination import drop_contaminated
from schoolmark.llm.jaccard_join import drop_near_duplicates
from schoolmark.llm.mixing import build_mixed_corpus
from schoolmark.llm.quality import filter_quality
from schoolmark.llm.queries import STANDARD_MIX, read_table
from schoolmark.llm.secret_scan import redact_secrets
from schoolmark.session import new_scratch_path


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty documents.

    Long texts are evaluated in full, and duplicate rows are evaluated independently.
    """
    return filter_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) from each group of exact or near duplicates.

    Texts are compared without truncation. Null and empty texts never match and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, scanning the full text.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder, scanning the full text.

    All rows are kept, including duplicates. Texts without secrets, including null and empty ones, are unchanged.
    """
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target share and add an `epoch` column.

    Texts are never truncated. Null and empty texts have zero weight, and duplicate rows are sampled together.
    """
    return build_mixed_corpus(docs, STANDARD_MIX)


STAGES = [
    ("quality_rules", clean),
    ("jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each output to the shared scratch directory."""
    output_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        path = os.path.join(output_dir, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
