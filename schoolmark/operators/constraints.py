"""Audit and enforce not-null, foreign-key and unique constraints on tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmark.operators.dedup import ROW_ORDER, keep_first, keep_last
from schoolmark.operators.filters import drop_missing, all_not_null
from schoolmark.operators.joins import lookup

Tables = Mapping[str, DataFrame]

MISSING_REQUIRED, ORPHAN, DUPLICATE = REJECTION_OUTCOMES = (
    "missing_required",
    "orphan",
    "duplicate",
)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from `column` to the column of the same name in the `parent` table."""

    column: str
    parent: str


@dataclass(frozen=True)
class Constraints:
    """Constraints for one table. Deduplication keeps the first row per key, or the last if `last_wins` is set."""

    key: tuple[str, ...]
    also_required: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    last_wins: bool = False

    @property
    def required(self) -> tuple[str, ...]:
        return self.key + self.also_required


def find_violations(
    df: DataFrame, constraints: Constraints, parents: Tables
) -> DataFrame:
    """Return one row per violation, with `row_order`, `rule_name` and `column_name`. Rules are independent."""
    duplicate_keys = (
        df.groupBy(*constraints.key)
        .agg(F.min(ROW_ORDER).alias("_first"), F.count("*").alias("_copies"))
        .where(F.col("_copies") > 1)
    )
    joined, orphan_checks = _join_parents(
        lookup(df, duplicate_keys, constraints.key, "left"), constraints, parents
    )
    checks = [
        *(("not_null", column, F.isnull(column)) for column in constraints.required),
        ("unique", ",".join(constraints.key), F.col(ROW_ORDER) > F.col("_first")),
        *(
            ("foreign_key", column, is_orphan)
            for column, is_orphan in orphan_checks.items()
        ),
    ]
    violations = [
        F.when(
            is_violated,
            F.struct(
                F.lit(rule).alias("rule_name"), F.lit(column).alias("column_name")
            ),
        )
        for rule, column, is_violated in checks
    ]
    return joined.select(ROW_ORDER, F.inline(F.array_compact(F.array(*violations))))


def deduplicate(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Drop rows with nulls in required columns, then deduplicate by key. Foreign keys are not checked."""
    dedup_fn = keep_last if constraints.last_wins else keep_first
    return dedup_fn(drop_missing(df, constraints.required), constraints.key)


def enforce_constraints(
    df: DataFrame, constraints: Constraints, parents: Tables
) -> DataFrame:
    """Return the rows that satisfy all constraints. Incomplete and orphaned rows are dropped before deduplication."""
    for fk in constraints.foreign_keys:
        df = lookup(df, _distinct_parent_keys(fk, parents), [fk.column], "left_semi")
    return deduplicate(df, constraints)


def find_rejected_rows(
    df: DataFrame, loaded: DataFrame, constraints: Constraints, parents: Tables
) -> DataFrame:
    """Return the rows that `enforce_constraints` excluded from `loaded`.

    All input columns are retained, and `outcome` holds the first applicable rejection reason.
    """
    rejected = df.join(loaded.select(ROW_ORDER), ROW_ORDER, "left_anti")
    rejected, orphan_checks = _join_parents(rejected, constraints, parents)
    outcome = F.when(~all_not_null(constraints.required), MISSING_REQUIRED)
    for is_orphan in orphan_checks.values():
        outcome = outcome.when(is_orphan, ORPHAN)
    return rejected.select(*df.columns, outcome.otherwise(DUPLICATE).alias("outcome"))


def _join_parents(
    df: DataFrame, constraints: Constraints, parents: Tables
) -> tuple[DataFrame, dict[str, Column]]:
    """Left-join the parent keys. Return the joined DataFrame and an orphan condition for each foreign key column."""
    orphan_checks = {}
    for fk in constraints.foreign_keys:
        match_col = f"_found_{fk.column}"
        df = lookup(
            df,
            _distinct_parent_keys(fk, parents).withColumn(match_col, F.lit(True)),
            [fk.column],
            "left",
        )
        orphan_checks[fk.column] = F.isnotnull(fk.column) & F.isnull(match_col)
    return df, orphan_checks


def _distinct_parent_keys(fk: ForeignKey, parents: Tables) -> DataFrame:
    return parents[fk.parent].select(fk.column).distinct()
