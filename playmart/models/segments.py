"""Segment listeners by play count, active days, completion rate and mean play duration."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_distinct, expr, lit, to_date

from playmart.folders import materialize
from playmart.session import run_concurrently

_FEATURES = ("ln(plays)", "ln(active_days)", "completion_rate", "log1p(mean_minutes)")
# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_SPREAD = 1e-12


def build_listener_profiles(events: DataFrame) -> DataFrame:
    """Aggregate plays with a valid duration into one profile row per user."""
    return (
        events.filter("ms_played >= 0")
        .groupBy("user_id")
        .agg(
            count("*").alias("plays"),
            count_distinct(to_date("started_at")).alias("active_days"),
            expr("count_if(completed) / count(*)").alias("completion_rate"),
            expr("sum(ms_played) / count(*) / 60000").alias("mean_minutes"),
        )
    )


def segment_listeners(
    profiles: DataFrame, n_segments: int = 5, restarts: int = 3
) -> DataFrame:
    """Add a `segment` column from k-means on standardized features, using the lowest-cost restart."""
    profiles = materialize(profiles, "profiles")
    stats = profiles.selectExpr(
        *(f"array(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES)
    ).first()
    standardized = [
        (expr(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(_FEATURES, stats, strict=True)
        if stddev and stddev > _MIN_SPREAD
    ]
    if not standardized:
        return profiles.withColumn("segment", lit(0))
    points = profiles.withColumn("features", array_to_vector(array(*standardized)))
    k = points.select("features").distinct().limit(n_segments).count()
    estimators = (
        KMeans(k=k, seed=seed, maxIter=50, tol=0.02, predictionCol="segment")
        for seed in range(restarts)
    )
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )
