"""Schema definitions for every input dataset."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from schoolmark.functions.cells import CELL_SCHEMA
from schoolmark.operators.dedup import ROW_ORDER
from schoolmark.rules import Rules

DETAIL = "indicator_detail"
REISSUE = "detail_reissue"
TOTALS = "indicator_totals"
SCHOOL_RATINGS = "school_ratings_wide"
DISTRICT_RATINGS = "district_ratings_wide"
WORKBOOK_FILES = "workbook_files"
DISTRICT_DIRECTORY = "district_directory"
SCHOOL_DIRECTORY = "school_directory"
SCHOOL_INDICATORS = "school_indicators"
SUBGROUP_SCORES = "subgroup_scores"

# Prefix patterns for final-rating table columns and workbook headers. The capture group is the academic year.
RATING_COLUMN_PATTERN = r"^y(20[0-9]{2})_final_rating"
RATING_HEADER_PATTERN = r"^(20[0-9]{2})_FINAL_RATING"
RATING_HEADER_GLOB = "20[0-9][0-9]_FINAL_RATING*"

DEMOGRAPHICS = ("pct_frl", "pct_minority", "pct_el", "pct_iep")
DETAIL_PERCENT_CELLS = (
    "pct_pts_earn",
    "ach_percentile",
    "pwr_grad_rate_4yr",
    "pwr_grad_rate_5yr",
    "pwr_rate",
)

# Maps each indicator in the yearly feed to its column name.
FEED_INDICATORS = {
    "achievement": "achievement_pts",
    "growth": "growth_mgp",
    "graduation": "graduation_rate",
    "dropout": "dropout_rate",
    "postsecondary": "postsecondary_rate",
}


@dataclass(frozen=True)
class Layout:
    """The column types and optional columns of an input dataset."""

    types: Mapping[str, DataType]
    optional: frozenset[str] = frozenset()

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column, data_type) for column, data_type in self.types.items()]
        )


@dataclass(frozen=True, kw_only=True)
class SheetLayout(Layout):
    """The layout of an input that can also be read from a workbook sheet."""

    sheet_name: str
    header_row: int = 1

    @property
    def headers(self) -> dict[str, str]:
        return {
            column: column_to_header(column)
            for column in self.types
            if column != ROW_ORDER
        }

    @property
    def required_headers(self) -> list[str]:
        return [
            header
            for column, header in self.headers.items()
            if column not in self.optional
        ]


def rating_column(year: int) -> str:
    return f"y{year}_final_rating"


def score_column(year: int) -> str:
    return f"y{year}_percent_points_earned"


def enrollment_column(year: int) -> str:
    return f"k12_enrollment_{year}"


def detail_number_cells(year: int) -> tuple[str, ...]:
    return (
        "ach_n_valid",
        "ach_mean_ss",
        "gro_n_valid",
        "gro_median_sgp",
        enrollment_column(year),
    )


def totals_number_cells(year: int) -> tuple[str, ...]:
    demographic_columns = (f"{column}_{year}" for column in DEMOGRAPHICS)
    return (
        "pts_earn_weighted",
        "pts_elig_weighted",
        enrollment_column(year),
        *demographic_columns,
    )


def column_to_header(column: str) -> str:
    """A column's workbook header: 'PCT_FRL.2024' for pct_frl_2024, '2023_…' for y2023_…."""
    return re.sub(r"_(?=\d{4}$)", ".", re.sub(r"^y(?=\d{4}_)", "", column)).upper()


def sheet_layouts(rules: Rules) -> dict[str, SheetLayout]:
    """Return the layouts of the four star schema sheets. Sheet names and headers depend on the reporting year."""
    period = f"{rules.first_rated_year}-{rules.year}"
    rating_types = _columns_of_type(
        StringType(), *map(rating_column, rules.rated_years)
    )
    score_types = _columns_of_type(CELL_SCHEMA, *map(score_column, rules.scored_years))
    return {
        DETAIL: SheetLayout(
            _row_order_and_text_columns(
                "dist_number", "dist_name", "sch_number", "sch_name"
            )
            | _columns_of_type(
                StringType(), "emh_type", "charter_yn", "online_yn", "aec_yn"
            )
            | _columns_of_type(
                StringType(), "indicator", "subindicator", "subcategory", "rating_final"
            )
            | _columns_of_type(CELL_SCHEMA, *DETAIL_PERCENT_CELLS)
            | _columns_of_type(StringType(), *detail_number_cells(rules.year)),
            optional=frozenset({"subindicator", "rating_final"}),
            sheet_name="INDICATOR_DETAIL",
        ),
        TOTALS: SheetLayout(
            _row_order_and_text_columns("dist_number", "sch_number", "subindicator")
            | _columns_of_type(CELL_SCHEMA, "pct_pts_earn", "pct_pts_earn_weighted")
            | _columns_of_type(StringType(), *totals_number_cells(rules.year)),
            sheet_name="INDICATOR_TTLS_ALL_LEVELS",
        ),
        SCHOOL_RATINGS: SheetLayout(
            _row_order_and_text_columns(
                "district_number", "school_number", "school_name"
            )
            | rating_types
            | score_types,
            optional=frozenset({"school_name", *rating_types, *score_types}),
            sheet_name=f"SPF Ratings {period}",
        ),
        # This sheet's rating columns vary, so they are matched by pattern instead of being declared.
        DISTRICT_RATINGS: SheetLayout(
            _row_order_and_text_columns("district_number", "district_name"),
            optional=frozenset({"district_name"}),
            sheet_name=f"DPF Ratings {period}",
            header_row=2,
        ),
    }


def input_layouts(rules: Rules) -> dict[str, Layout]:
    """Return the layout of every input, keyed by input name."""
    sheets = sheet_layouts(rules)
    return {
        **sheets,
        REISSUE: sheets[DETAIL],
        WORKBOOK_FILES: Layout(
            {
                "file_id": LongType(),
                "file_path": StringType(),
                "modified_at": TimestampType(),
                "file_bytes": BinaryType(),
            }
        ),
        DISTRICT_DIRECTORY: Layout(
            _row_order_and_text_columns(
                "district_code", "district_name", "county", "locale_type"
            )
        ),
        SCHOOL_DIRECTORY: Layout(
            _row_order_and_text_columns(
                "school_code",
                "school_name",
                "district_code",
                "school_level",
                "school_type",
            )
            | _columns_of_type(IntegerType(), "is_active")
        ),
        SCHOOL_INDICATORS: Layout(
            _row_order_and_text_columns(
                "school_code", "district_code", "performance_tier"
            )
            | _columns_of_type(IntegerType(), "academic_year")
            | _columns_of_type(DoubleType(), *FEED_INDICATORS.values())
        ),
        SUBGROUP_SCORES: Layout(
            _row_order_and_text_columns("school_code", "subgroup")
            | _columns_of_type(IntegerType(), "academic_year", "n_students")
            | _columns_of_type(DoubleType(), "achievement_pts", "growth_mgp")
        ),
    }


def _columns_of_type(data_type: DataType, *columns: str) -> dict[str, DataType]:
    return dict.fromkeys(columns, data_type)


def _row_order_and_text_columns(*columns: str) -> dict[str, DataType]:
    """Return the leading columns of every tabular input: the row order column, then the given string columns."""
    return {ROW_ORDER: LongType()} | _columns_of_type(StringType(), *columns)
