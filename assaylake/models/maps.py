"""Unsupervised analysis of the catalog: biodistribution clustering and PCA of developability properties."""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.nulls import all_not_null
from assaylake.functions.numbers import is_positive
from assaylake.jobs import job
from assaylake.kinetics.distribution import MAIN_TISSUES
from assaylake.models.features import PROPERTIES, protein_properties, standardize
from assaylake.schemas import CONCENTRATION
from assaylake.session import run_concurrently
from assaylake.sources.scratch import materialize
from assaylake.sources.tables import read_table, read_tables


def biodistribution_clusters(
    measurements: DataFrame, n_clusters: int = 4, timepoint: int = 24, n_starts: int = 3
) -> DataFrame:
    """Return each protein's tissue-to-plasma ratios and its k-means cluster, fitted on the log ratios.

    k-means can converge to a poor local minimum, so several seeds run concurrently and the lowest-cost model is used.
    """
    means = (
        measurements.filter(
            all_not_null("protein_id")
            & (F.col("timepoint") == timepoint)
            & is_positive(CONCENTRATION)
        )
        .filter(F.col("tissue").isin(*MAIN_TISSUES))
        .groupBy("protein_id")
        .agg(
            *(
                F.avg(F.when(F.col("tissue") == name, F.col(CONCENTRATION))).alias(name)
                for name in MAIN_TISSUES
            )
        )
        .filter(all_not_null(*MAIN_TISSUES))
    )
    ratios = {
        f"{name}_ratio": F.col(name) / F.col("plasma")
        for name in MAIN_TISSUES
        if name != "plasma"
    }
    proteins = materialize(means.withColumns(ratios).select("protein_id", *ratios))
    if not proteins.n_rows:
        return proteins.frame.withColumn("cluster", F.lit(0))

    points = proteins.frame.withColumn("point", F.array(*map(F.log, ratios)))
    points = points.withColumn("features", array_to_vector("point"))
    # Every iteration lowers the cost, so k-means always converges and needs no iteration limit.
    kmeans = partial(
        KMeans, k=n_clusters, tol=0.005, maxIter=2**31 - 1, predictionCol="cluster"
    )
    fit_tasks = (partial(kmeans(seed=seed).fit, points) for seed in range(n_starts))
    best_model = min(
        run_concurrently(measurements.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return _fill_empty_clusters(best_model.transform(points), n_clusters).drop(
        "point", "features"
    )


def _fill_empty_clusters(points: DataFrame, n_clusters: int) -> DataFrame:
    """Fill each empty cluster with a point from a cluster that has several distinct points, which lowers the cost."""
    while True:
        clusters = points.groupBy("cluster").agg(
            F.min("point").alias("low"), F.max("point").alias("high")
        )
        extents = sorted(clusters.take(n_clusters))
        empty_clusters = set(range(n_clusters)) - {extent.cluster for extent in extents}
        widest = max(extents, key=lambda extent: math.dist(extent.low, extent.high))
        if not empty_clusters or widest.low == widest.high:
            return points
        new_cluster = F.when(F.col("point") == F.lit(widest.high), min(empty_clusters))
        points = points.withColumn("cluster", new_cluster.otherwise(F.col("cluster")))


def principal_components(
    catalog: DataFrame, metrics: DataFrame, n_components: int = 2
) -> DataFrame:
    """Project proteins with no missing values onto the principal components of the standardized `PROPERTIES`.

    Spark aggregates the proteins to a 5x5 covariance matrix. Each component's sign is chosen so that its
    largest-magnitude loading is positive, which makes the projections comparable across runs.
    """
    z_scores = standardize(
        protein_properties(catalog, metrics).filter(all_not_null(*PROPERTIES)),
        PROPERTIES,
    )
    products = (
        F.zeroifnull(F.avg(F.col(a) * F.col(b)))
        for a, b in combinations_with_replacement(PROPERTIES, 2)
    )
    covariance = np.zeros((len(PROPERTIES), len(PROPERTIES)))
    covariance[np.triu_indices_from(covariance)] = z_scores.agg(*products).first()

    components = []
    for rank, axis in enumerate(
        np.linalg.eigh(covariance, UPLO="U").eigenvectors.T[::-1][:n_components],
        start=1,
    ):
        axis = axis * np.sign(axis[np.abs(axis).argmax()])
        projection = sum(
            float(loading) * F.col(name) for loading, name in zip(axis, PROPERTIES)
        )
        components.append(projection.alias(f"component_{rank}"))
    return z_scores.select("protein_id", *components)


@job
def cluster_biodistribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster proteins by their tissue-to-plasma concentration ratios at 24 hours."""
    return biodistribution_clusters(read_table(spark, data_dir, "in_vivo_measurements"))


@job
def developability_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project proteins onto the first two principal components of their physical and developability properties."""
    return principal_components(
        *read_tables(spark, data_dir, "protein_info", "protein_developability_metrics")
    )
