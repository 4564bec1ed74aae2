"""Source-to-target mappings: which sheet rows feed each star schema table and how they are deduplicated.

Row lineage and load reconciliation both use these mappings. They are defined separately from the tables' own plans
so that either job can detect a mismatch between a mapping and its plan.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmark import labels
from schoolmark.operators.dedup import ROW_ORDER
from schoolmark.operators.filters import columns_equal, all_not_null
from schoolmark.plans.facts import PERFORMANCE_KEY, SUBGROUP_KEY
from schoolmark.plans.history import SCHOOL_YEAR_KEY, unpivot_school_ratings
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.sources import layouts
from schoolmark.sources.inputs import Sheets

HISTORY_TABLE = "fact_ratings_over_time"
OUTCOME_COLUMNS = ("n_out_of_scope", "n_missing_code", "n_repeated")

_KEY_COLUMN_ALIASES = {
    "sch_number": "school_code",
    "dist_number": "district_code",
    "subcategory": "subgroup",
}


class SourceMapping(NamedTuple):
    """Mapping from one sheet's `inputs` to the rows of a target table.

    Rows that match `in_scope` and have no nulls in `key` are deduplicated by that key. The `winner` aggregate
    selects the `row_order` to keep. If `winner` is None, duplicates are retained.
    """

    sheet: str
    inputs: DataFrame
    in_scope: Column
    key: Sequence[str]
    winner: Callable[[str], Column] | None

    def winners(self) -> DataFrame:
        """Return the key and `row_order` of each input row that is loaded into the target table."""
        candidates = self.inputs.where(self.in_scope & all_not_null(self.key)).select(
            *self.key, ROW_ORDER
        )
        return (
            candidates.groupBy(*self.key).agg(self.winner(ROW_ORDER).alias(ROW_ORDER))
            if self.winner
            else candidates
        )

    def outcomes(self) -> DataFrame:
        """Return one row of input and dropped row counts, attributing each drop to the first applicable reason."""
        in_scope = F.coalesce(self.in_scope, F.lit(False))
        key = F.when(in_scope & all_not_null(self.key), F.struct(*self.key))
        key_counts = self.inputs.groupBy(
            in_scope.alias("in_scope"), key.alias("key")
        ).agg(F.count("*").alias("n"))
        count_exprs = {
            "n_input": F.col("n"),
            "n_out_of_scope": F.when(~F.col("in_scope"), F.col("n")),
            "n_missing_code": F.when(F.col("in_scope") & F.isnull("key"), F.col("n")),
            "n_repeated": F.when(
                F.isnotnull("key") & F.lit(self.winner is not None), F.col("n") - 1
            ),
        }
        return key_counts.agg(
            *(
                F.zeroifnull(F.sum(expr)).alias(name)
                for name, expr in count_exprs.items()
            )
        )


def build_source_mappings(
    sheets: Sheets, rules: Rules = DEFAULT_RULES
) -> dict[str, list[SourceMapping]]:
    """Build the source mappings for each table. The history table's inputs are the non-blank rating cells."""
    detail, totals = (
        sheet.withColumnsRenamed(_KEY_COLUMN_ALIASES).withColumn(
            "academic_year", F.lit(rules.year)
        )
        for sheet in (
            sheets.detail.select(
                ROW_ORDER, "dist_number", "sch_number", "indicator", "subcategory"
            ),
            sheets.totals.select(
                ROW_ORDER, "dist_number", "sch_number", "subindicator"
            ),
        )
    )
    school_ratings = unpivot_school_ratings(sheets.school_ratings, rules)
    district_ratings = sheets.district_ratings

    is_school = ~F.col("school_code").eqNullSafe(labels.WHOLE_DISTRICT)
    is_overall_achievement = is_school & columns_equal(
        indicator=labels.ACHIEVEMENT, subgroup=labels.ALL_STUDENTS
    )
    is_achievement_or_growth = is_school & F.col("indicator").isin(
        labels.ACHIEVEMENT, labels.GROWTH
    )
    is_reported_subgroup = is_achievement_or_growth & F.col("subgroup").isin(
        *labels.REPORTED_GROUPS
    )
    is_district_total = columns_equal(
        school_code=labels.WHOLE_DISTRICT, subindicator=labels.TOTAL
    )
    district_year_key = ["district_code", "academic_year"]
    district_dedup_args = (
        (district_year_key, F.min)
        if rules.repair
        else ([*district_year_key, "final_rating"], None)
    )
    return {
        "dim_district": [
            SourceMapping(layouts.DETAIL, detail, is_school, ["district_code"], F.min)
        ],
        "dim_school": [
            SourceMapping(layouts.DETAIL, detail, is_school, ["school_code"], F.min)
        ],
        "fact_performance": [
            SourceMapping(
                layouts.DETAIL, detail, is_overall_achievement, PERFORMANCE_KEY, F.max
            )
        ],
        "fact_district_performance": [
            SourceMapping(
                layouts.TOTALS, totals, is_district_total, district_year_key, F.min
            )
        ],
        "fact_subgroup": [
            SourceMapping(
                layouts.DETAIL, detail, is_reported_subgroup, SUBGROUP_KEY, F.min
            )
        ],
        HISTORY_TABLE: [
            SourceMapping(
                layouts.SCHOOL_RATINGS,
                school_ratings,
                F.lit(True),
                SCHOOL_YEAR_KEY,
                F.min,
            ),
            SourceMapping(
                layouts.DISTRICT_RATINGS,
                district_ratings,
                F.lit(True),
                *district_dedup_args
            ),
        ],
    }
