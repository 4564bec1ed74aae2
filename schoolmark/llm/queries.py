"""One report per operator, called as `query(spark, folder)`, where `folder` contains the Parquet inputs.

Each report runs its operator over all of `documents` or `embeddings` and covers every row, replacing long texts
and lists with hashes. Call the operator directly to get the full values or to use other parameters.
"""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmark.llm.columns import total_span_length, text_or_empty, extract_words
from schoolmark.llm.decontamination import find_contamination
from schoolmark.llm.fill_in_middle import FimConfig, apply_fim, invert_fim
from schoolmark.llm.jaccard_join import link_similar
from schoolmark.llm.language import build_dictionaries, identify_language
from schoolmark.llm.license_rules import LicenseRule
from schoolmark.llm.licenses import scan_licenses
from schoolmark.llm.mixing import MixConfig, cyclic_weights, mix_sources
from schoolmark.llm.quality import METRIC_COLUMNS, assess_quality
from schoolmark.llm.secret_scan import scan_secrets
from schoolmark.llm.substring_dedup import remove_duplicate_passages
from schoolmark.llm.suffix_dedup import remove_repeated_substrings
from schoolmark.llm.token_counts import count_tokens
from schoolmark.llm.token_files import Vocabulary, write_token_files
from schoolmark.llm.toxicity import score_toxicity, train_toxicity
from schoolmark.llm.whitening import Whitening, fit_whitening, identity_error, whiten
from schoolmark.session import new_scratch_path

# The license report counts every occurrence of these phrases, even where they overlap other detections.
BASE_LICENSE_PHRASES = (
    LicenseRule("mit", "under the @mit license", 0, 0.9),
    LicenseRule("apache-2", "@apache license version 2", 0, 0.9),
    LicenseRule("cc-by-nc", "@cc by nc", 0, 0.9),
)
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
STANDARD_MIX = MixConfig(cyclic_weights([1, 2, 3]), max_repeats=3)
TOXICITY_THRESHOLD = 0.7
LINE_FIM_CONFIG = FimConfig(unit="line", seed=7, percent=100, suffix_first_percent=50)
# Embedding quantization for reports: steps per unit and zero-point offset.
GRID_STEPS, GRID_SHIFT = 64, 1_000_000


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_report_sql(report_name: str) -> str:
    """Return the equivalent DuckDB query for a report that has a `.sql` file in this package."""
    return (
        resources.files(__package__)
        .joinpath(f"{report_name}.sql")
        .read_text(encoding="utf-8")
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's secrets by kind and list their spans; `base_sha256` hashes only the signature spans."""

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    signature_matches = F.filter("secrets", lambda secret: secret["kind"] != "entropy")
    return scan_secrets(read_table(spark, folder)).select(
        "doc_id",
        *map(count_secrets, ["assign", "access", "hex"]),
        F.sha2(format_spans(signature_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("entropy"),
    )


def token_count_report(
    spark: SparkSession, folder: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Tokenize the corpus into flat files, then count each document's tokens from those files.

    Defaults to the multilingual vocabulary in the directory set by the TOKENIZER_DIR environment variable.
    """
    vocabulary = Vocabulary.read(
        vocabulary_path
        or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_VOCABULARY)
    )
    doc_locations = write_token_files(
        read_table(spark, folder), new_scratch_path(spark, "tokens"), vocabulary
    )
    counts = count_tokens(doc_locations, vocabulary.separator, vocabulary.token_type)
    return doc_locations.join(counts, ["path", "doc_index"]).select(
        "doc_id", "n_tokens", "terminated"
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licenses and the start positions of its first and last base phrases."""
    base_matches = F.filter("detections", lambda detection: detection["pinned"])
    return scan_licenses(read_table(spark, folder), pinned=BASE_LICENSE_PHRASES).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("licenses", ",").alias("labels"),
        F.col("license_score").alias("score"),
    )


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's sampled word count in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    sampled_size = (F.col("size") * F.col("copies")).alias("taken")
    mix = mix_sources(read_table(spark, folder), STANDARD_MIX)
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes removed from each document as repeated 200-byte substrings, and hash the remaining bytes."""
    return remove_repeated_substrings(read_table(spark, folder), min_bytes=200).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        total_span_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the `held_out` fold (one of three)."""
    docs = read_table(spark, folder)
    held_out = _assign_fold(3) == 1
    model = train_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics, removed line and character counts, and whether it passes the filter."""
    return assess_quality(read_table(spark, folder)).select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        F.size("removed_lines").alias("n_removed_lines"),
        "lost_chars",
    )


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language using dictionaries built without the `held_out` fold (one of four).

    `lang_pred` is the top-scoring language, even when its margin is too small for it to be `accepted`.
    """
    docs = read_table(spark, folder)
    held_out = _assign_fold(4) == 2
    return identify_language(docs, build_dictionaries(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("best_lang").alias("lang_pred"),
        "score",
        "margin",
        "accepted",
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity of at least 0.9 over three-word shingles."""
    components = link_similar(
        read_table(spark, folder), shingle_words=3, similarity=0.9
    )
    return components.select("doc_id", "n_shingles", "component_id")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, folder),
        read_table(spark, folder, "benchmark"),
        window_words=10,
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        total_span_length(F.col("hits")).alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize the embeddings to integers (rounding down), whiten them, and report the first 32 components of each.

    Vectors that cannot be whitened produce no rows. A value too large to quantize is treated as infinite.
    """

    def quantize(value: Column) -> Column:
        return F.when(
            F.abs(value) < 2.0**62 / GRID_STEPS,
            F.floor(value * GRID_STEPS) + GRID_SHIFT,
        )

    quantized = F.transform(F.col("embedding").cast("array<double>"), quantize).alias(
        "embedding"
    )
    vectors = read_table(spark, folder, "embeddings").select("vec_id", quantized)
    whitening = fit_whitening(vectors, n_components=32)
    return (
        whiten(vectors, whitening)
        .select(
            "vec_id",
            _scaled_squared_distance(F.col("embedding"), whitening).alias("deviation"),
            "whitened",
        )
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(whitening.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(F.lit(whitening.explained), "place").alias("explained"),
            F.lit(identity_error(vectors, whitening)).alias("identity_error"),
        )
    )


def seen_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed from each document as duplicates of earlier 20-grams, and hash the remaining words."""
    deduplicated = remove_duplicate_passages(
        read_table(spark, folder), window_words=20
    ).select(
        "doc_id",
        total_span_length(F.col("removed")).alias("n_removed"),
        extract_words(F.col("kept_text")).alias("kept"),
    )
    n_words = (F.size("kept") + F.col("n_removed")).alias("n_words")
    return deduplicated.select(
        "doc_id",
        n_words,
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def infilling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Apply line-level fill-in-the-middle (FIM) to each document, and hash the output and the text restored from it."""
    restored = invert_fim(F.col("output"), F.col("form"), LINE_FIM_CONFIG)
    return apply_fim(read_table(spark, folder), LINE_FIM_CONFIG).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def _scaled_squared_distance(vector: Column, whitening: Whitening) -> Column:
    """Return an integer vector's squared distance from the mean, times n^2 to keep it an integer; null on overflow."""
    origin, excess = (
        F.lit(array.astype("int64")) for array in (whitening.origin, whitening.excess)
    )

    def center_and_scale(value: Column, i: Column) -> Column:
        scaled = F.try_multiply(
            F.try_subtract(value, F.get(origin, i)), F.lit(whitening.n)
        )
        return F.try_subtract(scaled, F.get(excess, i))

    def add_square(acc: Column, distance: Column) -> Column:
        return F.try_add(acc, F.try_multiply(distance, distance))

    return F.aggregate(
        F.transform(vector, center_and_scale), F.lit(0).cast("long"), add_square
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold by hashing its id. Null ids go to fold 0."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % n_folds
