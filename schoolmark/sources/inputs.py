"""Readers for raw inputs stored as Parquet tables."""

import os
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmark.operators.cleaning import conform_columns
from schoolmark.operators.dedup import ROW_ORDER
from schoolmark.operators.reshape import unpivot_by_pattern
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.sources import layouts

SHEET_NAMES = ("detail", "totals", "school_ratings", "district_ratings")


class Sheets(Protocol):
    """The four raw sheets used to build the star schema, independent of source format.

    District rating columns vary between releases, so that sheet uses the long format returned by `with_rating_year`.
    """

    detail: DataFrame
    totals: DataFrame
    school_ratings: DataFrame
    district_ratings: DataFrame


def with_rating_year(ratings_df: DataFrame, pattern: str) -> DataFrame:
    """Add `academic_year` to unpivoted district ratings, extracting it from `header` with `pattern`.

    `is_annotated` flags headers with trailing text after the match, such as those of carried-over ratings.
    """
    return ratings_df.select(
        ROW_ORDER,
        "header",
        F.regexp_extract("header", pattern, 1).try_cast("int").alias("academic_year"),
        F.col("district_number").alias("district_code"),
        "district_name",
        "final_rating",
        (~F.col("header").rlike(pattern + r"\z")).alias("is_annotated"),
    )


class InputFolder:
    """A folder with one Parquet file or directory per input, named `<name>.parquet`.

    Each input is loaded lazily and validated against its expected schema on first access.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._layouts = layouts.input_layouts(rules)
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self._folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Return the named input table, raising `MissingColumnError` if a required column is missing."""
        if name not in self._opened:
            layout = self._layouts[name]
            raw_df = self._spark.read.parquet(self.path(name))
            self._opened[name] = conform_columns(
                raw_df, name, layout.types, layout.optional
            )
        return self._opened[name]

    @property
    def detail(self) -> DataFrame:
        return self.table(layouts.DETAIL)

    @property
    def totals(self) -> DataFrame:
        return self.table(layouts.TOTALS)

    @property
    def school_ratings(self) -> DataFrame:
        return self.table(layouts.SCHOOL_RATINGS)

    @cached_property
    def district_ratings(self) -> DataFrame:
        pattern = layouts.RATING_COLUMN_PATTERN
        id_cols = [ROW_ORDER, "district_number", "district_name"]
        ratings_df = unpivot_by_pattern(
            self.table(layouts.DISTRICT_RATINGS),
            id_cols,
            pattern,
            "header",
            "final_rating",
        )
        return with_rating_year(ratings_df, pattern)


class ReissueFolder(InputFolder):
    """An input folder that reads the reissued detail sheet instead of the original."""

    @property
    def detail(self) -> DataFrame:
        return self.table(layouts.REISSUE)
