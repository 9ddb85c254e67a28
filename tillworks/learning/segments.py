"""User segmentation by order frequency, size and recency."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.clock import utc_day
from tillworks.operators.grouping import aggregate_by
from tillworks.plans.inputs import read_valid_orders
from tillworks.scratch import materialize_with_metric

FEATURES = ("orders", "mean_lines", "idle_days")
# Try up to this many k-means seeds, stopping once the fraction of unexplained variance is within the limit.
KMEANS_RESTARTS = 4
MAX_UNEXPLAINED_VARIANCE = 0.35


def segment_users(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """Cluster users with k-means on their log-transformed, standardised `FEATURES`."""
    activity_df, last_day = materialize_with_metric(
        aggregate_by(
            read_valid_orders(spark, data_dir).withColumn("day", utc_day("arrival_ts")),
            ["user_id"],
            orders="count(1)",
            mean_lines="avg(size(order_items))",
            last_day="max(unix_date(day))",
        ),
        "coalesce(max(last_day), 0)",
    )
    users_df = activity_df.selectExpr(
        "user_id", "orders", "mean_lines", f"{last_day} - last_day AS idle_days"
    )
    # Many users have identical features, so fit on distinct profiles weighted by user count.
    profiles_df, profile_count = materialize_with_metric(
        aggregate_by(users_df, FEATURES, users="count(1)")
    )
    if profile_count < 2:
        return users_df.selectExpr("*", "0 AS segment")

    moments = (
        f"struct(avg(log1p({feature})), stddev_pop(log1p({feature})))"
        for feature in FEATURES
    )
    user_count, *feature_stats = users_df.selectExpr("count(1)", *moments).collect()[0]
    scaled_features = [
        f"(log1p({feature}) - {mean}D) / {stddev}D"
        for feature, (mean, stddev) in zip(FEATURES, feature_stats)
        if stddev > 1e-12
    ]
    feature_vector = array_to_vector(F.expr(f"array({', '.join(scaled_features)})"))
    model = _fit_best_kmeans(
        profiles_df.withColumn("features", feature_vector),
        segments,
        user_count * len(scaled_features),
    )
    return model.transform(users_df.withColumn("features", feature_vector)).drop(
        "features"
    )


def _fit_best_kmeans(
    features_df: DataFrame, segments: int, total_variance: float
) -> KMeansModel:
    kmeans = KMeans(
        k=segments, weightCol="users", predictionCol="segment", maxIter=50, tol=0.01
    )
    models = []
    for seed in range(KMEANS_RESTARTS):
        models.append(kmeans.setSeed(seed).fit(features_df))
        if models[-1].summary.trainingCost <= MAX_UNEXPLAINED_VARIANCE * total_variance:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
