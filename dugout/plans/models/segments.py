"""Cluster managers by transfer market activity."""

import warnings
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.concurrency import run_concurrently
from dugout.functions.game import is_waiver
from dugout.plans.league.members import managed_entries
from dugout.rules import ENTRY_KEY, FREE_AGENT, LEAGUE_KEY
from dugout.sources.tables import REQUESTS
from dugout.storage import materialize

# Activity column -> feature expression. Request counts are long-tailed, so they are log-transformed.
_FEATURES = {
    "waivers": "log1p(waivers)",
    "free_agents": "log1p(free_agents)",
    "active_weeks": "active_weeks",
    "last_active": "last_active",
}
_SEEDS = (1, 2, 3, 4)


def compute_market_activity(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each manager's request counts by kind, active weeks and last active week (0 if none)."""
    activity = (
        REQUESTS.distinct(requests, "entry", "event", "kind")
        .groupBy(*LEAGUE_KEY, F.col("entry").alias("entry_id"))
        .agg(
            F.count_if(is_waiver()).alias("waivers"),
            F.count_if(F.col("kind") == FREE_AGENT).alias("free_agents"),
            F.size(F.collect_set("event")).cast("long").alias("active_weeks"),
            F.max("event").alias("last_active"),
        )
    )
    return (
        managed_entries(entries)
        .select(ENTRY_KEY)
        .join(activity, ENTRY_KEY, "left")
        .fillna(0)
    )


def _standardised_features(activity: DataFrame) -> Column:
    moments = (
        f"struct(zeroifnull(avg({feature})), stddev_pop({feature}))"
        for feature in _FEATURES.values()
    )
    scaled = (
        (F.expr(feature) - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(
            _FEATURES.values(), activity.selectExpr(*moments).first()
        )
    )
    return array_to_vector(F.array(*scaled))


def segment_managers(
    entries: DataFrame,
    requests: DataFrame,
    num_segments: int = 4,
    max_iterations: int = 200,
) -> DataFrame:
    """Return each manager's activity and k-means ``segment``, numbered from least to most active.

    Many managers have identical features, so k-means runs on the distinct feature vectors, weighted
    by manager count. Fits one model per seed and keeps the one with the lowest training cost. Warns
    if that model reached ``max_iterations``, as it may not have converged.
    """
    activity = materialize(compute_market_activity(entries, requests))
    profiles = materialize(activity.groupBy(*_FEATURES).count())
    if profiles.count() < 2:
        return activity.withColumn("segment", F.lit(0))
    feature_vector = _standardised_features(activity).alias("features")
    train_df = profiles.select(feature_vector, "count")

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            weightCol="count",
            maxIter=max_iterations,
            tol=0.005,
        )
        return kmeans.fit(train_df)

    models = run_concurrently(
        activity.sparkSession, *(partial(fit, seed) for seed in _SEEDS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= max_iterations:
        warnings.warn(
            f"k-means stopped at {max_iterations} iterations.", RuntimeWarning, 2
        )
    activity_levels = [centroid.sum() for centroid in best_model.clusterCenters()]
    cluster_order = sorted(range(len(activity_levels)), key=activity_levels.__getitem__)
    segment = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    predictions = best_model.transform(activity.select("*", feature_vector))
    return predictions.select(*activity.columns, segment.cast("int").alias("segment"))
