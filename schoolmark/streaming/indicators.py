"""Streaming jobs over the two indicator sheets.

Each job is a streaming aggregation in update mode: Spark's state store holds one small row per school or
district, and each micro-batch emits only the keys it updated.
"""

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from schoolmark import labels
from schoolmark.operators.cleaning import clean_percent
from schoolmark.operators.dedup import ROW_ORDER, earliest
from schoolmark.operators.filters import filter_subgroups, columns_equal, school_rows
from schoolmark.plans import facts
from schoolmark.plans.equity import with_gap_flags
from schoolmark.rules import GapGroup
from schoolmark.sources import layouts
from schoolmark.streaming.job import StreamJob
from schoolmark.streaming.live_table import LiveTable


class PerformanceStream(StreamJob):
    """Maintains each school's latest achievement and growth, using the same aggregation as the batch load."""

    source = layouts.DETAIL

    @property
    def columns(self) -> list[str]:
        id_columns = [
            ROW_ORDER,
            "dist_number",
            "sch_number",
            "indicator",
            "subcategory",
        ]
        achievement_columns = [
            "pct_pts_earn",
            "ach_mean_ss",
            "ach_percentile",
            "ach_n_valid",
        ]
        readiness_columns = (
            facts.READINESS_COLUMNS.values() if self.rules.repair else []
        )
        return [
            *id_columns,
            *achievement_columns,
            "gro_median_sgp",
            "gro_n_valid",
            *readiness_columns,
        ]

    @cached_property
    def table(self) -> LiveTable:
        schema = """
            school_code string, academic_year int, district_code string, ach_pct_pts_earned double,
            ach_n_valid int, gro_median_sgp double, gro_n_valid int, n_size_flag int
        """
        return LiveTable(
            self.spark, self.path("performance"), schema, facts.PERFORMANCE_KEY
        )

    def writer(self, df: DataFrame) -> DataStreamWriter:
        schools_df = facts.school_measures(df, self.rules).select(*self.table.columns)
        return schools_df.writeStream.outputMode("update").foreachBatch(
            self.table.upsert
        )

    def result(self) -> DataFrame:
        return self.table.read()


class DistrictTotalsStream(StreamJob):
    """Maintains each district's composite score and point totals, using the same aggregation as the batch load."""

    source = layouts.TOTALS

    @cached_property
    def table(self) -> LiveTable:
        schema = """
            district_code string, row_count bigint, pct_pts_earned_wtd double, pts_earned_wtd double,
            pts_eligible_wtd double
        """
        return LiveTable(
            self.spark, self.path("district_totals"), schema, ["district_code"]
        )

    def writer(self, df: DataFrame) -> DataStreamWriter:
        districts_df = facts.district_totals(df, self.rules).select(*self.table.columns)
        return districts_df.writeStream.outputMode("update").foreachBatch(
            self.table.upsert
        )

    def result(self) -> DataFrame:
        return self.table.read()


class EquityAlertStream(StreamJob):
    """Maintains alerts for large achievement gaps.

    An alert is retracted when a late-arriving row with a lower `row_order` invalidates it.
    """

    source = layouts.DETAIL
    columns = [ROW_ORDER, "sch_number", "indicator", "subcategory", "pct_pts_earn"]

    @cached_property
    def table(self) -> LiveTable:
        alert_type = "struct<subgroup: string, ach_all: double, ach_subgroup: double, ach_gap: double>"
        schema = f"school_code string, alerts array<{alert_type}>"
        return LiveTable(self.spark, self.path("alerts"), schema, ["school_code"])

    def writer(self, df: DataFrame) -> DataStreamWriter:
        groups = self.rules.gap_groups
        subcategory_by_column = {"ach_all": labels.ALL_STUDENTS}
        subcategory_by_column |= {
            group.score_column: group.subcategory for group in groups
        }
        earliest_scores = [
            earliest("pct_pts_earn", columns_equal(subcategory=subcategory)).alias(
                score_column
            )
            for score_column, subcategory in subcategory_by_column.items()
        ]
        schools_df = (
            filter_subgroups(
                school_rows(df), subcategory_by_column.values(), [labels.ACHIEVEMENT]
            )
            .groupBy(F.col("sch_number").alias("school_code"))
            .agg(*earliest_scores)
            .transform(clean_percent, subcategory_by_column, self.rules.repair)
            .transform(with_gap_flags, self.rules)
            .withColumn("alerts", F.array_compact(F.array(*map(_build_alert, groups))))
        )
        upsert_alerts = partial(self.table.upsert, remove=F.size("alerts") == 0)
        return schools_df.writeStream.outputMode("update").foreachBatch(upsert_alerts)

    def result(self) -> DataFrame:
        return self.table.read().select("school_code", F.inline("alerts"))


def _build_alert(group: GapGroup) -> Column:
    alert = F.struct(
        F.lit(group.subcategory).alias("subgroup"),
        "ach_all",
        F.col(group.score_column).alias("ach_subgroup"),
        F.col(group.gap_column).alias("ach_gap"),
    )
    return F.when(F.col(group.flag_column) == 1, alert)
