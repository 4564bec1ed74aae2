"""Streaming jobs over the yearly history, where late-arriving rows update previously stored results.

Streaming aggregations keep one deduplicated row per school and year in Spark's state store, and each micro-batch
emits only its changes. No Python runs on the executors, and state per key does not grow with the row count. Apart from
its own input, a batch reads only a small table of exceptions, never the stored results for all schools.

In a streaming query, `current_timestamp` is the batch timestamp and stays the same on retry. Rows use it as their
arrival time, which assumes that the clock never moves backwards between batches.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from schoolmark.functions.numeric import finite_or_null
from schoolmark.functions.tiers import tier_bucket
from schoolmark.operators.dedup import ROW_ORDER
from schoolmark.operators.filters import drop_missing
from schoolmark.plans.feeds import CONSTRAINTS
from schoolmark.plans.history import SCHOOL_YEAR_KEY, unpivot_school_ratings
from schoolmark.sources import layouts
from schoolmark.streaming.job import StreamJob
from schoolmark.streaming.live_table import LiveTable

# Number of yearly slots in a school's state, starting at the first rated year. Out-of-range years go to `strays`.
YEAR_SLOTS = 16


class TierDistributionStream(StreamJob):
    """Maintains school counts per year and tier. A replacement rating moves one count from the old tier to the new.

    The aggregation does not retain the rating it replaces, so the state also stores each key's initial (`opening`)
    rating: the one in effect after the key's first batch. That rating is retracted unless `revisions` has a later one.
    """

    source = layouts.SCHOOL_RATINGS

    @cached_property
    def counts(self) -> LiveTable:
        schema = "academic_year int, tier string, n bigint"
        return LiveTable(
            self.spark, self.path("counts"), schema, ["academic_year", "tier"]
        )

    @cached_property
    def revisions(self) -> LiveTable:
        """The school-year records whose initial tier was changed by a late-arriving rating."""
        schema = "school_code string, district_code string, academic_year int, opening_tier string, tier string"
        return LiveTable(self.spark, self.path("revisions"), schema, SCHOOL_YEAR_KEY)

    def writer(self, df: DataFrame) -> DataStreamWriter:
        current = F.col("counted")
        initial = F.col("opening")
        changes_df = (
            drop_missing(unpivot_school_ratings(df, self.rules), SCHOOL_YEAR_KEY)
            .withColumns(
                {"tier": tier_bucket("final_rating"), "arrived": F.current_timestamp()}
            )
            .groupBy(*SCHOOL_YEAR_KEY)
            .agg(
                F.min(F.struct(ROW_ORDER, "arrived", "tier")).alias("counted"),
                F.min(F.struct("arrived", ROW_ORDER, "tier")).alias("opening"),
            )
            .where(current["arrived"] == F.current_timestamp())
            .withColumn(
                "opening_tier",
                F.when(initial["arrived"] < current["arrived"], initial["tier"]),
            )
            .select(*SCHOOL_YEAR_KEY, "opening_tier", "counted.tier")
        )
        return changes_df.writeStream.outputMode("update").foreachBatch(
            self.apply_batch
        )

    def result(self) -> DataFrame:
        return self.counts.read()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update `revisions` and `counts`. Both are read as of the previous batch, so retries are idempotent."""
        batch_df = self.spooled(batch_df)
        late_df = drop_missing(batch_df, ["opening_tier"])
        self.revisions.upsert(
            late_df, batch_id, remove=F.col("tier") == F.col("opening_tier")
        )

        prior_df = late_df.drop("tier").join(
            self.revisions.read(batch_id - 1),
            [*SCHOOL_YEAR_KEY, "opening_tier"],
            "left",
        )
        counts_df = (
            self.counts.read(batch_id - 1)
            .union(batch_df.select("academic_year", "tier", F.lit(1)))
            .union(
                prior_df.select(
                    "academic_year", F.coalesce("tier", "opening_tier"), F.lit(-1)
                )
            )
            .groupBy("academic_year", "tier")
            .agg(F.sum("n").alias("n"))
        )
        self.counts.upsert(counts_df, batch_id, remove=F.col("n") == 0)


class AchievementChangeStream(StreamJob):
    """Maintains each school's achievement change since its previous year. Late data also updates the following year.

    A year outside the slot range has its own state row and is merged with the school's other years via `strays`.
    """

    source = layouts.SCHOOL_INDICATORS
    columns = [
        ROW_ORDER,
        "school_code",
        "district_code",
        "academic_year",
        "achievement_pts",
    ]

    @cached_property
    def table(self) -> LiveTable:
        schema = "school_code string, academic_year int, achievement_pts double, prior_year int, yoy_change double"
        return LiveTable(
            self.spark, self.path("changes"), schema, CONSTRAINTS[self.source].key
        )

    @cached_property
    def strays(self) -> LiveTable:
        schema = "school_code string, academic_year int, row_order bigint, score double, arrived timestamp"
        return LiveTable(
            self.spark, self.path("strays"), schema, CONSTRAINTS[self.source].key
        )

    def writer(self, df: DataFrame) -> DataStreamWriter:
        year = F.col("academic_year")
        slots = [self.rules.first_rated_year + offset for offset in range(YEAR_SLOTS)]
        score = finite_or_null("achievement_pts").alias("score")
        arrived_at = F.current_timestamp().alias("arrived")
        latest_per_year = [
            F.max(F.when(year == slot, F.col("row")))
            for slot in [*slots, F.col("stray")]
        ]
        state_df = (
            drop_missing(df, CONSTRAINTS[self.source].required)
            .withColumn("row", F.struct(year, ROW_ORDER, score, arrived_at))
            # Also route out-of-range years to the school's in-range group, as a no-op that makes the batch emit it.
            .withColumn(
                "stray",
                F.explode(
                    F.array_distinct(
                        F.array(F.lit(None), F.when(~year.isin(slots), year))
                    )
                ),
            )
            .groupBy("school_code", "stray")
            .agg(F.array_compact(F.array(*latest_per_year)).alias("years"))
            .withColumn("now", F.current_timestamp())
        )
        return state_df.writeStream.outputMode("update").foreachBatch(self.apply_batch)

    def result(self) -> DataFrame:
        return self.table.read()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self.spooled(batch_df)
        self.strays.upsert(
            drop_missing(batch_df, ["stray"]).select("school_code", F.inline("years")),
            batch_id,
        )

        out_of_range_years = F.collect_list(F.struct(*self.strays.columns[1:])).alias(
            "strays"
        )
        revised_df = (
            batch_df.where(F.isnull("stray"))
            .join(
                self.strays.read(batch_id)
                .groupBy("school_code")
                .agg(out_of_range_years),
                "school_code",
                "left",
            )
            .withColumn(
                "years",
                F.sort_array(F.concat("years", F.coalesce("strays", F.array()))),
            )
            .select(
                "school_code",
                F.inline(_revised_achievement_changes(F.col("years"), F.col("now"))),
            )
        )
        self.table.upsert(revised_df, batch_id)


def _revised_achievement_changes(years: Column, batch_timestamp: Column) -> Column:
    """Return a school's year-over-year changes for each year this batch inserted or updated, and the one after it."""

    def compute_change(row: Column, i: Column) -> Column:
        prior = F.get(years, i - 1)
        change = F.struct(
            row["academic_year"].alias("academic_year"),
            row["score"].alias("achievement_pts"),
            prior["academic_year"].alias("prior_year"),
            (row["score"] - prior["score"]).alias("yoy_change"),
        )
        return F.when(batch_timestamp.isin(row["arrived"], prior["arrived"]), change)

    return F.array_compact(F.transform(years, compute_change))
