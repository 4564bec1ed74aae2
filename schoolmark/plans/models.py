"""Models fitted to published results: tier thresholds, expected scores, peer groups and risk predictions."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolmark import labels
from schoolmark.functions.numeric import flag
from schoolmark.functions.tiers import TIER_RANKS, tier_rank
from schoolmark.operators.filters import (
    all_of,
    drop_missing,
    filter_period,
    filter_year,
)
from schoolmark.operators.ordered import with_running_totals
from schoolmark.operators.reshape import explode_records
from schoolmark.operators.statistics import least_squares, standardize_columns
from schoolmark.rules import DEFAULT_RULES, Rules
from schoolmark.session import cut_lineage
from schoolmark.sources.layouts import DEMOGRAPHICS


def rating_cut_points(school_history: DataFrame) -> DataFrame:
    """Find the score threshold that misclassifies the fewest schools for each year and tier boundary.

    A threshold below all scores misclassifies exactly the schools in tiers below the boundary. Raising it
    past a score removes an error for each lower-tier school with that score and adds one for each upper-tier
    school. A single running total of these deltas therefore gives the error count for every candidate threshold.
    """
    delta_columns = {rank: f"balance_{rank}" for rank in list(TIER_RANKS.values())[1:]}
    rank = F.col("rank")
    score_counts = (
        drop_missing(school_history, ["pct_pts_earned"])
        .withColumn("rank", tier_rank("final_rating"))
        .where(rank > 0)
        .groupBy("academic_year", F.round("pct_pts_earned", 6).alias("score"))
        .agg(
            F.count("*").alias("n"),
            *[
                F.count_if(rank < upper).alias(f"lower_{upper}")
                for upper in delta_columns
            ],
        )
    )
    error_deltas = {
        column: F.col("n") - 2 * F.col(f"lower_{upper}")
        for upper, column in delta_columns.items()
    }
    running_totals = with_running_totals(
        score_counts, ["academic_year"], ["score"], error_deltas
    )
    candidates = running_totals.select(
        "academic_year",
        "score",
        "n",
        explode_records(
            {
                "upper_rank": upper,
                "lower": F.col(f"lower_{upper}"),
                "shift": F.col(column) - error_deltas[column],
            }
            for upper, column in delta_columns.items()
        ),
    )
    best = F.min(F.struct("shift", "score"))
    return candidates.groupBy("academic_year", "upper_rank").agg(
        best["score"].alias("cut_score"),
        F.sum("n").alias("n"),
        (F.sum("lower") + best["shift"]).alias("n_wrong"),
    )


def expected_district_score(fact_district_performance: DataFrame) -> DataFrame:
    """Return each district's composite score and the score predicted by a linear regression on demographics."""
    districts = _districts_with_valid_demographics(fact_district_performance)
    districts = cut_lineage(districts.where(F.col("composite_score").between(0, 100)))
    expected = least_squares(districts, DEMOGRAPHICS, "composite_score")
    return districts.select(
        "district_code", "composite_score", expected.alias("expected_score")
    )


def district_peer_groups(
    fact_district_performance: DataFrame, n_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster districts by k-means on standardized demographics and add each peer group's mean score.

    Groups are numbered in ascending order of their centroid's share of low-income students.
    """
    districts = cut_lineage(
        _districts_with_valid_demographics(fact_district_performance)
    )
    if districts.isEmpty():
        clustered = districts.withColumn("peer_group", F.lit(1))
    else:
        features_df = districts.withColumn(
            "features",
            array_to_vector(F.array(*standardize_columns(districts, DEMOGRAPHICS))),
        )
        # The block solver fails when there are fewer distinct points than clusters.
        model = KMeans(
            k=n_clusters, seed=seed, maxIter=100, tol=0.01, solver="row"
        ).fit(features_df)
        centroids = [tuple(centroid) for centroid in model.clusterCenters()]
        group_ids = [sorted(centroids).index(centroid) + 1 for centroid in centroids]
        clustered = model.transform(features_df).withColumn(
            "peer_group", F.lit(group_ids)[F.col("prediction")]
        )

    peer_stats = clustered.groupBy("peer_group").agg(
        F.count("*").alias("peer_count"),
        F.avg("composite_score").alias("peer_mean_score"),
    )
    # There are at most `n_clusters` rows to broadcast.
    return clustered.join(F.broadcast(peer_stats), "peer_group").select(
        "district_code",
        "composite_score",
        "peer_group",
        "peer_count",
        "peer_mean_score",
    )


def concern_risk(school_years: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each prior-year school's probability of a concern tier in the reporting year, and the actual outcome.

    A logistic regression predicts a school's next-year tier from its history to date. The reporting year
    is excluded before features and labels are built, so it serves as a held-out test set.
    """
    is_concern = F.col("performance_tier").isin(*labels.CONCERN_TIERS).cast("int")
    # With one row per school and year, the window partition size is bounded by the number of years.
    school_window = Window.partitionBy("school_code").orderBy("academic_year")
    examples = cut_lineage(
        filter_period(school_years, until=rules.year - 1).select(
            "school_code",
            "district_code",
            "academic_year",
            F.array(*_risk_features(school_window)).alias("signals"),
            F.max(is_concern).over(school_window.rangeBetween(1, 1)).alias("label"),
        )
    )
    train_df = drop_missing(examples, ["label"])
    test_df = filter_year(examples, rules.year - 1)

    n_labeled, n_positive = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < n_positive < n_labeled:
        features_df = train_df.withColumn("features", array_to_vector(F.col("signals")))
        model = LogisticRegression(regParam=1 / n_labeled, tol=1e-4).fit(features_df)
        # Score from the coefficients: the model cannot be serialized to tasks once the session has observed
        # metrics, which happens on every load.
        terms = (
            weight * F.col("signals")[index]
            for index, weight in enumerate(model.coefficients.toArray().tolist())
        )
        scored = test_df.withColumn(
            "risk", 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
        )
    else:
        # Fall back to the smoothed base rate when the training data has fewer than two classes.
        scored = test_df.withColumn("risk", F.lit((n_positive + 1) / (n_labeled + 2)))

    outcomes = filter_year(school_years, rules.year).select(
        "school_code", is_concern.alias("actual_concern")
    )
    return scored.select("school_code", "district_code", "risk").join(
        outcomes, "school_code", "left"
    )


def _risk_features(school_window: Window) -> list[Column]:
    """Build each signal's features: current value, running mean (also used to impute nulls) and never-observed flag."""
    tier = F.col("performance_tier")
    signals = [
        *[
            F.when(F.col(column).between(0, 100), F.col(column) / 100)
            for column in ("achievement_pts", "growth_mgp", "graduation_rate")
        ],
        tier.isin(*labels.CONCERN_TIERS).cast("double"),
        tier.isin(*labels.MEETING_TIERS).cast("double"),
    ]
    features = []
    for signal in signals:
        running_mean = F.avg(signal).over(school_window)
        features += [
            F.coalesce(signal, running_mean, F.lit(0.5)),
            F.coalesce(running_mean, F.lit(0.5)),
            flag(running_mean.isNull()),
        ]
    return features


def _districts_with_valid_demographics(
    fact_district_performance: DataFrame,
) -> DataFrame:
    """Return the districts whose four demographic fractions are all between 0 and 1."""
    is_valid = all_of(F.col(column).between(0, 1) for column in DEMOGRAPHICS)
    return fact_district_performance.where(is_valid).select(
        "district_code",
        F.col("pct_pts_earned_wtd").alias("composite_score"),
        *DEMOGRAPHICS,
    )
