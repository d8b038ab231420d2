"""Similarity search and clustering on outbreak curves normalized for outbreak size."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.arrays import array_sum, squared_distance
from epipanel.operators.neighbours import nearest_neighbours
from epipanel.operators.packed import increase_over_span
from epipanel.operators.screening import with_pushdown_barrier
from epipanel.plans.cases import LOCATION
from epipanel.plans.pipeline import confirmed_series
from epipanel.session import cached, run_concurrently
from epipanel.sources.inputs import Inputs
from epipanel.sources.scratch import stage
from epipanel.sources.store import Store

# With fewer cases than this, a curve's shape is mostly noise.
MIN_CURVE_CASES = 100
NEIGHBOURS = 5
CLUSTERS = 6

# Initializing on outliers leaves k-means in a poor local optimum, so keep the best of several restarts.
KMEANS_RESTARTS = 5


def build_outbreak_curves(series: DataFrame) -> DataFrame:
    """Build each location's ``curve``: the fraction of ``total_increase`` per full week, aligned to the last date."""
    first_day = F.get("days", 0)
    last_day = F.try_element_at("days", F.lit(-1))
    week_ends = F.filter(
        F.sequence(last_day, first_day, F.expr("INTERVAL -7 DAYS")),
        lambda end: F.datediff(end, first_day) >= 7,
    )
    weekly = with_pushdown_barrier(
        series, weeks=F.transform(week_ends, lambda end: increase_over_span(end, 7))
    )
    with_totals = with_pushdown_barrier(
        weekly, total_increase=array_sum(F.col("weeks"), "long")
    )
    fractions = F.transform(
        F.reverse("weeks"), lambda cases: cases / F.col("total_increase")
    )
    eligible = with_totals.filter(F.col("total_increase") >= MIN_CURVE_CASES)
    return eligible.select(*LOCATION, "total_increase", fractions.alias("curve"))


def similar_outbreak_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's five nearest neighbours by outbreak curve.

    The search is approximate, but the returned Euclidean distances are exact.
    """
    curves = stage(
        build_outbreak_curves(confirmed_series(Inputs(spark, data_dir))), "curves"
    )
    return nearest_neighbours(curves, LOCATION, "curve", NEIGHBOURS).select(
        *LOCATION,
        F.col("neighbour.country_region").alias("neighbour_country"),
        F.col("neighbour.province_state").alias("neighbour_province"),
        "distance",
    )


def cluster_outbreak_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Assign locations to six k-means clusters by outbreak curve, and publish the centroids.

    A data-driven alternative to the manually maintained country groups. ``distance`` is to the cluster centroid.
    """
    curves = stage(
        build_outbreak_curves(confirmed_series(Inputs(spark, data_dir))), "curves"
    )
    points = curves.withColumn("features", array_to_vector(F.col("curve")))
    assigned = (
        points.withColumn("cluster", F.lit(0))
        if curves.isEmpty()
        else _fit_best_kmeans(points, seed).transform(points)
    )
    means = assigned.groupBy("cluster").agg(
        F.count("*").alias("locations"),
        vector_to_array(Summarizer.mean(F.col("features"))).alias("centre"),
    )
    # Small enough to broadcast: one row per cluster.
    centroids = F.broadcast(
        Store(spark, output_dir).publish(cluster_centres=means).read("cluster_centres")
    )
    distance = F.sqrt(squared_distance(F.col("curve"), F.col("centre"))).alias(
        "distance"
    )
    return assigned.join(centroids, "cluster").select(
        *LOCATION, "total_increase", "cluster", distance
    )


def _fit_best_kmeans(points: DataFrame, seed: int) -> KMeansModel:
    def fit(run: int) -> KMeansModel:
        kmeans = KMeans(
            k=CLUSTERS,
            seed=seed * KMEANS_RESTARTS + run,
            maxIter=50,
            tol=1e-3,
            predictionCol="cluster",
        )
        return kmeans.fit(vectors)

    with cached(points.select("features")) as vectors:
        models = run_concurrently(
            points.sparkSession, *(partial(fit, run) for run in range(KMEANS_RESTARTS))
        )
    return min(models, key=lambda model: model.summary.trainingCost)
