"""k-means clustering that keeps the lowest-cost model from several MLlib runs."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.operators.groups import with_group_totals
from knotwork.runtime import run_concurrently, snapshot


def kmeans(
    points: DataFrame, k: int, *, restarts: int = 4, seed: int = 42
) -> DataFrame:
    """Return ``id, cluster, distance`` for ``id, vector`` rows with equal-length vectors.

    ``cluster`` is zero-based, and ``distance`` is the squared distance to the cluster centroid.
    Identical points are always assigned to the same cluster.
    """
    vectors = snapshot(points.select("id", "vector"), width=F.expr("max(size(vector))"))
    if not vectors.rows:
        return vectors.frame.selectExpr("id", "0 AS cluster", "0D AS distance")
    features = vectors.frame.withColumn("features", array_to_vector("vector"))
    estimators = [
        KMeans(k=k, seed=seed + i, predictionCol="cluster") for i in range(restarts)
    ]
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, features) for estimator in estimators),
    )
    predictions = min(models, key=lambda model: model.summary.trainingCost).transform(
        features
    )

    # Recompute centroids: a run that hits its iteration limit leaves centres slightly off the means.
    mean_exprs = ", ".join(f"avg(vector[{i}])" for i in range(vectors.metrics["width"]))
    with_centroids = with_group_totals(
        predictions, "cluster", mean=F.expr(f"array({mean_exprs})")
    )
    distance_expr = "aggregate(zip_with(vector, mean, (x, m) -> x - m), 0D, (sum, d) -> sum + d * d)"
    return with_centroids.selectExpr("id", "cluster", f"{distance_expr} AS distance")
