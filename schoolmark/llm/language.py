"""Identify languages by compression (Benedetto, Caglioti and Loreto, Physical Review Letters 88, 2002).

Each language has a Zstandard raw-content dictionary made of words from that language. A text is assigned the
language whose dictionary compresses it best, provided that the second best is clearly worse.

Dictionaries are stored in a DataFrame, so any number of languages is supported. They are sent to the tasks one
group at a time, and each row tracks its two smallest compressed sizes across groups.
"""

import math
import random
from collections.abc import Callable
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmark.llm.batches import map_texts
from schoolmark.llm.columns import let, text_or_empty
from schoolmark.llm.frames import (
    limit_per_class,
    sample_per_class,
    unique_column_name,
    with_struct_fields,
)
from schoolmark.session import cut_lineage

UNDETERMINED = "und"
PASSAGE_CHARS = 256
# Compress long texts in chunks; otherwise their earlier content would act as the dictionary.
PIECE_BYTES = 4096
# Padding makes very short texts compressible; otherwise they would be stored uncompressed with every dictionary.
PADDING = bytes(32)
COMPRESSION_LEVEL = 6
# Approximate number of dictionaries a task holds in memory at once. Each needs a few megabytes of tables.
DICTIONARIES_PER_GROUP = 64

_NOT_LETTERS = bytes(
    code for code in range(128) if not chr(code).isalpha() and not chr(code).isspace()
)
_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_RANKING_TYPE = pa.list_(pa.struct([("size", pa.int64()), ("lang", pa.string())]))


def build_dictionaries(
    docs: DataFrame, sample_docs: int = 1000, passages: int = 512
) -> DataFrame:
    """Build a `dictionary` for every non-null `lang` from a bounded, deterministic sample.

    Up to `sample_docs` full texts per language are split into passages of `PASSAGE_CHARS` characters, and up to
    `passages` distinct passages form the dictionary. Languages whose sampled texts contain no letters are skipped.
    There is no limit on the number of languages.
    """
    labelled = docs.where(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), "doc_id", "text"
    )
    sample = sample_per_class(
        labelled, "lang", sample_docs, F.xxhash64("doc_id", "text")
    )
    passage_array = F.regexp_extract_all(
        text_or_empty(), F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0
    )
    candidates = sample.select("lang", F.explode(passage_array).alias("passage")).where(
        F.col("passage").rlike(r"\p{L}")
    )
    return cut_lineage(
        limit_per_class(candidates.distinct(), "lang", passages, F.xxhash64("passage"))
        .groupBy("lang")
        .agg(F.concat_ws(" ", F.sort_array(F.collect_list("passage"))).alias("content"))
        .select(
            "lang",
            map_texts(F.col("content"), lambda: _shuffle_words, pa.binary()).alias(
                "dictionary"
            ),
        )
    )


def identify_language(
    docs: DataFrame, dictionaries: DataFrame, min_margin: float = 0.01
) -> DataFrame:
    """Identify the language of each document from its full text.

    Adds `best_lang`; `margin`, the bytes saved by the best dictionary as a fraction of the second-best size;
    `score`, which rises from 0 to 1 with the bytes saved; and `accepted`, false if the margin is below `min_margin`.

    Null texts and texts without letters are labelled "und" and not accepted, as are all texts if there are no
    dictionaries. A single dictionary is compared against compression without a dictionary. Ties go to the first
    language by name, with a margin of 0. Rows are classified independently, so duplicate rows and null ids need no
    special handling. An empty corpus returns no rows. Existing columns with the output names are overwritten.
    """
    n_languages = dictionaries.count()
    ranking_col = unique_column_name(docs, "_ranking")
    n_groups = max(1, math.ceil(n_languages / DICTIONARIES_PER_GROUP))

    def rank_group(group: int) -> Column:
        group_dictionaries = dictionaries.where(
            F.pmod(F.xxhash64("lang"), F.lit(n_groups)) == group
        ).toArrow()
        return map_texts(
            text_or_empty(),
            partial(_make_ranker, group_dictionaries, n_languages == 1),
            _RANKING_TYPE,
        )

    ranking = rank_group(0)
    for group in range(1, n_groups):
        docs = cut_lineage(docs.withColumn(ranking_col, ranking))
        ranking = F.slice(F.sort_array(F.concat(ranking_col, rank_group(group))), 1, 2)
    return with_struct_fields(
        docs, let(ranking, lambda top_two: _build_prediction(top_two, min_margin))
    ).drop(ranking_col)


def _build_prediction(top_two: Column, min_margin: float) -> Column:
    best = F.get(top_two, 0)
    second = F.get(top_two, 1)
    bytes_saved = second["size"] - best["size"]
    return F.struct(
        F.coalesce(best["lang"], F.lit(UNDETERMINED)).alias("best_lang"),
        F.zeroifnull(bytes_saved / second["size"]).alias("margin"),
        # Random variation in compressed size grows with the square root of the size.
        F.zeroifnull(F.tanh(bytes_saved / F.sqrt(second["size"]))).alias("score"),
        F.coalesce(bytes_saved / second["size"] >= min_margin, F.lit(False)).alias(
            "accepted"
        ),
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase the texts and remove ASCII digits and punctuation, which are common to all languages."""
    return [
        text.translate(_SPACES, _NOT_LETTERS)
        for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    ]


def _shuffle_words(texts: pa.Array) -> pa.Array:
    """Shuffle each text's words so that a passage quoted in another language cannot dominate the prediction."""
    word_lists = [content.split() for content in _normalize_texts(texts)]
    for words in word_lists:
        random.Random(0).shuffle(words)
    return pa.array(map(b" ".join, word_lists), pa.binary())


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dictionary, write_content_size=False
    ).compress


def _make_ranker(
    dictionaries: pa.Table, is_alone: bool
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that returns each text's two smallest compressed sizes with their languages.

    Texts without letters get an empty ranking. `is_alone` means there is only one language in total, so compression
    without a dictionary is used as the baseline.
    """
    compressors = {
        row["lang"]: _make_compressor(row["dictionary"])
        for row in dictionaries.to_pylist()
    }
    baseline = _make_compressor(b"")

    def rank_text(text: bytes, has_letter: bool) -> list[tuple[int, str]]:
        if not has_letter:
            return []
        chunks = [
            b" %b %b" % (text[i : i + PIECE_BYTES], PADDING)
            for i in range(0, len(text), PIECE_BYTES)
        ]

        def get_compressed_size(compress: Callable[[bytes], bytes]) -> int:
            return sum(len(compress(chunk)) for chunk in chunks)

        ranking = sorted(
            (get_compressed_size(compress), lang)
            for lang, compress in compressors.items()
        )[:2]
        return ranking + [
            (max(get_compressed_size(baseline), size), lang)
            for size, lang in ranking
            if is_alone
        ]

    def rank_batch(texts: pa.Array) -> pa.Array:
        letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
        return pa.array(
            list(map(rank_text, _normalize_texts(texts), letter_mask)), _RANKING_TYPE
        )

    return rank_batch
