"""The star schema, either derived from the raw sheets on demand or read from stored tables.

Views and reports accept a `Star` and work with either implementation. Tables are loaded lazily, so a report
reads only the inputs it needs.
"""

from collections.abc import Sequence
from functools import cache, cached_property
from threading import Lock
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from schoolmark import labels
from schoolmark.operators.filters import drop_missing, filter_year, columns_equal
from schoolmark.operators.joins import lookup
from schoolmark.plans import anomalies, dimensions, facts, history
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.session import cut_lineage
from schoolmark.sources.inputs import InputFolder, Sheets
from schoolmark.sources.warehouse import TableStore

FACT_ANOMALY = "fact_anomaly"
SHEET_TABLES = (
    "dim_district",
    "dim_school",
    "fact_performance",
    "fact_district_performance",
    "fact_subgroup",
    "fact_ratings_over_time",
)
STAR_TABLES = (*SHEET_TABLES, FACT_ANOMALY)
# Additional sheet data that some views need but cannot derive from the tables above.
RATED_TABLES = ("fact_performance_repaired", "fact_district_rated", "district_ratings")


class Star(Protocol):
    """Interface for the star schema tables and the rules that apply to them."""

    rules: Rules

    dim_district: DataFrame
    dim_school: DataFrame
    fact_performance: DataFrame
    fact_district_performance: DataFrame
    fact_subgroup: DataFrame
    fact_ratings_over_time: DataFrame
    fact_anomaly: DataFrame

    # Subsets of fact_ratings_over_time: school rows, school rows for the reporting year, and district rows.
    school_history: DataFrame
    current_school_history: DataFrame
    district_history: DataFrame

    # fact_subgroup co-located by school (few rows each), so the aggregation and school name join share a shuffle.
    subgroups_by_school: DataFrame

    # Fact tables that include the rating, required by the district summary and the indicator breakdown.
    fact_performance_repaired: DataFrame
    fact_district_rated: DataFrame

    # District ratings, one row per district and year.
    district_ratings: DataFrame

    def of_known_schools(self, fact_df: DataFrame) -> DataFrame:
        """Filter a school-level fact table to rows whose school and district exist in the dimensions."""


class SheetStar:
    """A star schema computed on demand from the raw sheets."""

    def __init__(self, sheets: Sheets, rules: Rules = DEFAULT_RULES) -> None:
        self.rules = rules
        self._sheets = sheets

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> "SheetStar":
        """Create a star schema from an input folder."""
        return cls(InputFolder(spark, folder, rules), rules)

    @cached_property
    def dim_district(self) -> DataFrame:
        return dimensions.dim_district(self._sheets.detail)

    @cached_property
    def dim_school(self) -> DataFrame:
        return dimensions.dim_school(self._sheets.detail)

    @cached_property
    def fact_performance(self) -> DataFrame:
        if self.rules.repair:
            return self.fact_performance_repaired
        return self._performance(self.rules)

    @cached_property
    def fact_performance_repaired(self) -> DataFrame:
        fact_df = self._performance(self.rules.repaired())
        return facts.with_rating(
            fact_df, self.current_school_history, ["school_code", "district_code"]
        )

    @cached_property
    def fact_district_performance(self) -> DataFrame:
        if self.rules.repair:
            return self.fact_district_rated
        return facts.fact_district_performance(self._sheets.totals, self.rules)

    @cached_property
    def fact_district_rated(self) -> DataFrame:
        ratings_df = history.current_district_ratings(
            self._sheets.district_ratings, self.rules
        )
        fact_df = facts.fact_district_performance(self._sheets.totals, self.rules)
        return facts.with_rating(fact_df, ratings_df, ["district_code"])

    @cached_property
    def fact_subgroup(self) -> DataFrame:
        return facts.fact_subgroup(self._sheets.detail, self.rules)

    @cached_property
    def subgroups_by_school(self) -> DataFrame:
        return self.fact_subgroup.repartition("school_code")

    @cached_property
    def school_history(self) -> DataFrame:
        return history.school_history(self._sheets.school_ratings, self.rules)

    @cached_property
    def current_school_history(self) -> DataFrame:
        return history.current_school_history(self._sheets.school_ratings, self.rules)

    @cached_property
    def district_history(self) -> DataFrame:
        return history.district_history(self._sheets.district_ratings, self.rules)

    @cached_property
    def fact_ratings_over_time(self) -> DataFrame:
        return self.school_history.unionByName(self.district_history)

    @cached_property
    def fact_anomaly(self) -> DataFrame:
        return scored_changes(self)

    @cached_property
    def district_ratings(self) -> DataFrame:
        return history.district_history(
            self._sheets.district_ratings, self.rules.repaired()
        )

    def of_known_schools(self, fact_df: DataFrame) -> DataFrame:
        """Drop rows with no district code. Facts and dimensions share the same source rows, so no join is needed."""
        return drop_missing(fact_df, ["district_code"])

    def _performance(self, rules: Rules) -> DataFrame:
        return facts.fact_performance(self._sheets.detail, self._sheets.totals, rules)


class LoadingStar(SheetStar):
    """A `SheetStar` for load jobs that write the tables concurrently, with all their columns.

    Column pruning does not apply, so rows are deduplicated in packed form. The cells shared by the two school fact
    tables are selected once, when either table is first accessed.
    """

    def __init__(self, sheets: Sheets, rules: Rules = DEFAULT_RULES) -> None:
        super().__init__(sheets, rules)
        self._picking = Lock()

    @cached_property
    def fact_subgroup(self) -> DataFrame:
        return facts.fact_subgroup(self._sheets.detail, self.rules, packed=True)

    @cached_property
    def school_history(self) -> DataFrame:
        return history.school_history(
            self._sheets.school_ratings, self.rules, packed=True
        )

    @cached_property
    def _performance_cells(self) -> DataFrame:
        return cut_lineage(
            facts.performance_cells(
                self._sheets.detail, self._sheets.totals, self.rules.repaired()
            )
        )

    def _performance(self, rules: Rules) -> DataFrame:
        with self._picking:
            cells_df = self._performance_cells
        return facts.parse_performance_cells(cells_df, rules)


class StoredStar:
    """A star schema backed by the named tables in a table store."""

    def __init__(
        self, store: TableStore, names: Sequence[str], rules: Rules = DEFAULT_RULES
    ) -> None:
        self.rules = rules
        self.names = names
        self._read = cache(store.read)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in vars(self).get("names", ()):
            raise AttributeError(f"The stored star schema has no table {name}")
        return self._read(name)

    @property
    def subgroups_by_school(self) -> DataFrame:
        return self.fact_subgroup

    @property
    def school_history(self) -> DataFrame:
        return self.fact_ratings_over_time.where(
            columns_equal(entity_type=labels.SCHOOL)
        )

    @property
    def current_school_history(self) -> DataFrame:
        return filter_year(self.school_history, self.rules.year)

    @property
    def district_history(self) -> DataFrame:
        return self.fact_ratings_over_time.where(
            columns_equal(entity_type=labels.DISTRICT)
        )

    def of_known_schools(self, fact_df: DataFrame) -> DataFrame:
        matched_df = fact_df.join(self.dim_school, "school_code", "left_semi")
        return lookup(matched_df, self.dim_district, ["district_code"], "left_semi")


class ScoredStar(StoredStar):
    """A stored star schema that computes anomaly scores on demand if the stored anomaly table is empty."""

    @cached_property
    def fact_anomaly(self) -> DataFrame:
        stored_df = self._read(FACT_ANOMALY)
        return scored_changes(self) if stored_df.isEmpty() else stored_df


def scored_changes(star: Star) -> DataFrame:
    """Compute the anomaly fact table from the star schema's school history."""
    return anomalies.fact_anomaly(
        anomalies.score_changes(star.school_history, star.rules), star.rules
    )
