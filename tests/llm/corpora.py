"""Builders for small test corpora. All text is synthetic."""

import random
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

# Names of the operators' output and intermediate columns, plus names that need quoting.
COLLIDING_COLUMN_NAMES = (
    "_result _digest _spans _found _identity _stays _key _rule _class_size _place digest key size copies draw "
    "content words score kept n_words secrets licenses removed n_shingles toxic toxicity margin epoch target a.b "
    "form output n_units prefix_chars kept_text text_hash whitened vector part _ranking row path"
).split()


def corpus(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame of id, text and `extra_schema` columns, plus columns with colliding names."""
    docs_df = create_df(
        spark, f"doc_id long, text string, {extra_schema}".rstrip(", "), rows
    ).repartition(3)
    return docs_df.select(
        "*", *(F.lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def random_words(
    rng: random.Random, n_words: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)]


def generate_prose(seed: int, n_words: int = 60) -> str:
    """Generate lines of ten random words, each line ending in a period."""
    words = random_words(random.Random(seed), n_words)
    return "\n".join(
        " ".join(words[start : start + 10]) + "." for start in range(0, n_words, 10)
    )


def edge_case_rows(text: str, long_text: str) -> list[tuple]:
    """Return rows with null, empty, blank and long texts, plus `text` with a null id, duplicated and sharing an id."""
    blank_rows = [(901, None), (902, ""), (903, " \t\r\n"), (None, None), (904, None)]
    return [
        *blank_rows,
        (None, text),
        (905, text),
        (905, text),
        (905, "Ünïcode 🦉 İ K x\x00y"),
        (906, long_text),
    ]
