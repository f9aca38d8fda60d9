"""ML model tests: accuracy on held-out proteins and absence of data leakage from the holdout set."""

import math
import statistics
from collections import Counter, defaultdict
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from assaylake.functions.properties import AMINO_ACIDS
from assaylake.models.exposure_model import (
    concentration_predictions,
    predict_tissue_concentration,
)
from assaylake.models.features import is_held_out
from assaylake.models.maps import (
    biodistribution_clusters,
    cluster_biodistribution,
    developability_components,
)
from assaylake.models.sequence_models import (
    aggregation_predictions,
    classify_structure_type,
    predict_aggregation_score,
    structure_predictions,
    count_trigrams,
)
from assaylake.sources.tables import read_table, read_tables
from tests.brute_force import query_protein_sequences, query_concentrations, rms
from tests.helpers import assert_same_rows, frame, query, reading

TISSUES = ("plasma", "tumor", "liver", "kidney", "spleen")
EXPOSURE_INPUTS = (
    "in_vivo_measurements",
    "protein_info",
    "protein_developability_metrics",
    "protein_binding",
)


def split_labelled_predictions(predictions):
    assert all(
        row.held_out == row.protein_id.endswith(("0", "5")) for row in predictions
    )
    return (
        [row for row in predictions if row.held_out == held_out and row[-2] is not None]
        for held_out in (False, True)
    )


def corrupt_holdout(df, column, value):
    return df.withColumn(column, F.when(is_held_out(), value).otherwise(F.col(column)))


def test_aggregation_model_beats_baseline_without_leakage(spark, lab):
    predictions_df = predict_aggregation_score(spark, lab)
    training, held_out = split_labelled_predictions(predictions_df.collect())
    mean = statistics.fmean(row.observed for row in training)
    assert rms(row.predicted - row.observed for row in held_out) <= 0.6 * rms(
        mean - row.observed for row in held_out
    )

    catalog_df, metrics_df = read_tables(
        spark, lab, "protein_info", "protein_developability_metrics"
    )
    refit_df = aggregation_predictions(
        catalog_df, corrupt_holdout(metrics_df, "aggregation_score", 1.0)
    )
    assert_same_rows(refit_df.drop("observed"), predictions_df.drop("observed"))


def test_structure_model_beats_baseline_without_leakage(spark, lab):
    predictions_df = classify_structure_type(spark, lab)
    training, held_out = split_labelled_predictions(predictions_df.collect())
    majority_class = statistics.mode(row.observed for row in training)
    baseline_errors = sum(majority_class != row.observed for row in held_out)
    assert sum(row.predicted != row.observed for row in held_out) <= baseline_errors / 3

    refit_df = structure_predictions(
        corrupt_holdout(
            read_table(spark, lab, "protein_info"), "structure_type", "other"
        )
    )
    assert_same_rows(refit_df.drop("observed"), predictions_df.drop("observed"))


def test_counts_all_overlapping_trigrams(spark):
    trigrams = ["".join(residues) for residues in product(AMINO_ACIDS, repeat=3)]
    sequences = ["A", "AC", "YYY", "AAAAAC", AMINO_ACIDS * 300 + "WWW"]
    proteins_df = spark.createDataFrame(
        [(seq, seq) for seq in sequences], "observed string, sequence string"
    )
    counts = count_trigrams(proteins_df.coalesce(1)).collect()
    for seq in sequences:
        actual = {
            [*trigrams, "protein"][index]: count
            for observed, index, count in counts
            if observed == seq
        }
        assert actual == Counter(
            (seq[start : start + 3] for start in range(len(seq) - 2)), protein=1
        )


def test_classifies_over_a_thousand_structure_types(spark):
    rng = np.random.default_rng(0)
    frameworks = ["".join(rng.choice(list(AMINO_ACIDS), 40)) for _ in range(1_200)]
    catalog = [
        {
            "protein_id": f"P{i}-{variant}",
            "sequence": framework + "ACD"[variant],
            "structure_type": f"type {i}",
        }
        for i, framework in enumerate(frameworks)
        for variant in range(3)
    ]
    predictions = structure_predictions(frame(spark, "protein_info", catalog)).collect()
    assert len(predictions) == 3_600 and all(
        row.predicted == row.observed for row in predictions
    )


def test_every_protein_with_valid_sequence_has_prediction(spark, awkward_lab):
    proteins = query_protein_sequences(awkward_lab)
    valid_scores_sql = (
        "FROM protein_developability_metrics WHERE aggregation_score BETWEEN 0 AND 1"
    )
    scores = dict(
        query(
            awkward_lab,
            f"SELECT protein_id, avg(aggregation_score) {valid_scores_sql} GROUP BY 1",
        )[1]
    )
    types = dict(
        query(
            awkward_lab,
            "SELECT protein_id, min(lower(structure_type)) FROM protein_info GROUP BY 1",
        )[1]
    )

    scores_df = predict_aggregation_score(spark, awkward_lab)
    types_df = classify_structure_type(spark, awkward_lab)
    assert_same_rows(
        scores_df.select("protein_id", "observed"),
        [(protein, scores.get(protein)) for protein in proteins],
    )
    assert_same_rows(
        types_df.select("protein_id", "observed"),
        [(protein, types[protein]) for protein in proteins],
    )
    assert all(0 <= row.predicted <= 1 for row in scores_df.collect())
    training, _ = split_labelled_predictions(types_df.collect())
    assert {row.predicted for row in types_df.collect()} <= {
        row.observed for row in training
    }


def rmse_relative_to_baseline(predictions_df):
    training, held_out = split_labelled_predictions(predictions_df.collect())
    groups = defaultdict(list)
    global_mean = statistics.fmean(row.observed_log for row in training)
    for row in training:
        groups[row.tissue, row.timepoint].append(row.observed_log)
    baseline_rmse = rms(
        statistics.fmean(groups[row.tissue, row.timepoint] or [global_mean])
        - row.observed_log
        for row in held_out
    )
    return rms(row.predicted_log - row.observed_log for row in held_out) / baseline_rmse


def test_concentration_model_handles_high_tissue_cardinality(spark, lab):
    measurements_df, *protein_dfs = read_tables(spark, lab, *EXPOSURE_INPUTS)
    site = F.concat(
        "tissue", F.lit(" site "), F.pmod(F.xxhash64("mouse_id"), F.lit(30))
    )
    predictions_df = concentration_predictions(
        measurements_df.withColumn("tissue", site), *protein_dfs
    )
    assert predictions_df.select("tissue").distinct().count() > 300
    assert rmse_relative_to_baseline(predictions_df) <= 0.7


def test_concentration_model_beats_baseline_without_leakage(spark, lab):
    predictions_df = predict_tissue_concentration(spark, lab)
    assert rmse_relative_to_baseline(predictions_df) <= 0.7

    measurements_df, *protein_dfs = read_tables(spark, lab, *EXPOSURE_INPUTS)
    corrupted_df = corrupt_holdout(
        measurements_df, "concentration_ug_ml", F.col("concentration_ug_ml") * 10
    )
    assert_same_rows(
        concentration_predictions(corrupted_df, *protein_dfs).drop("observed_log"),
        predictions_df.drop("observed_log"),
    )


def test_concentration_model_handles_missing_features(spark, awkward_lab):
    predicate = "c > 0 AND tissue NOT NULL AND timepoint >= 0 AND protein_id IN (SELECT protein_id FROM protein_info)"
    groups = query_concentrations(
        awkward_lab, "protein_id, tissue, timepoint", predicate
    )
    predictions_df = predict_tissue_concentration(spark, awkward_lab)
    expected = [
        (*key, statistics.fmean(map(math.log, values)))
        for key, values in groups.items()
    ]
    assert_same_rows(predictions_df.drop("held_out", "predicted_log"), expected)
    assert all(math.isfinite(row.predicted_log) for row in predictions_df.collect())


def kmeans_cost(points, labels):
    return sum(
        points[labels == k].var(axis=0).sum() * np.sum(labels == k) for k in set(labels)
    )


def reference_kmeans_cost(points, rng):
    labels, centroids = None, rng.choice(points, 4, replace=False)
    for _ in range(30):
        labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        centroids = [points[labels == k].mean(axis=0) for k in set(labels)]
    return kmeans_cost(points, labels)


def test_clustering_cost_is_near_best_of_random_restarts(spark, any_lab):
    concentrations = query_concentrations(
        any_lab,
        "protein_id, tissue",
        "c > 0 AND timepoint = 24 AND protein_id NOT NULL",
    )
    complete_proteins = {
        protein
        for protein, _ in concentrations
        if all((protein, tissue) in concentrations for tissue in TISSUES)
    }
    means = {
        protein: [
            statistics.fmean(concentrations[protein, tissue]) for tissue in TISSUES
        ]
        for protein in complete_proteins
    }
    rows = cluster_biodistribution(spark, any_lab).collect()
    ratios = [
        (protein, *(mean / plasma for mean in tissue_means))
        for protein, (plasma, *tissue_means) in means.items()
    ]
    assert_same_rows([row[:5] for row in rows], ratios)

    points = np.log([row[1:5] for row in rows])
    labels = np.array([row.cluster for row in rows])
    rng = np.random.default_rng(0)
    assert set(labels) == {0, 1, 2, 3}
    assert kmeans_cost(points, labels) <= 1.2 * min(
        reference_kmeans_cost(points, rng) for _ in range(100)
    )


def test_four_distinct_points_get_four_clusters(spark):
    concentrations = [1.0] * 150 + [1.001, 2.0, 900.0]
    rows = [
        reading(
            1.0 if tissue == "plasma" else concentration,
            protein_id=f"P{i}",
            tissue=tissue,
        )
        for i, concentration in enumerate(concentrations)
        for tissue in TISSUES
    ]
    clusters = biodistribution_clusters(
        frame(spark, "in_vivo_measurements", rows)
    ).collect()
    assert sorted(Counter(row.cluster for row in clusters).values()) == [1, 1, 1, 150]


PROPERTY_MEANS_SQL = """
SELECT * FROM (
    SELECT protein_id, avg(molecular_weight_da) FILTER (isfinite(molecular_weight_da) AND molecular_weight_da > 0),
        avg(theoretical_pi) FILTER (theoretical_pi BETWEEN 0 AND 14)
    FROM protein_info GROUP BY 1
) JOIN (
    SELECT protein_id, avg(aggregation_score) FILTER (aggregation_score BETWEEN 0 AND 1),
        avg(stability_score) FILTER (stability_score BETWEEN 0 AND 1),
        avg(expression_level_mg_l) FILTER (isfinite(expression_level_mg_l) AND expression_level_mg_l >= 0)
    FROM protein_developability_metrics GROUP BY 1
) USING (protein_id)
"""


def test_principal_components_match_svd(spark, any_lab):
    proteins = [row for row in query(any_lab, PROPERTY_MEANS_SQL)[1] if None not in row]
    features = np.array([row[1:] for row in proteins])
    z_scores = (features - features.mean(axis=0)) / features.std(axis=0, ddof=1)
    axes = [
        axis * np.sign(max(axis, key=abs))
        for axis in np.linalg.svd(z_scores, full_matrices=False).Vh[:2]
    ]
    expected = [
        (row[0], *projection)
        for row, projection in zip(proteins, (z_scores @ np.transpose(axes)).tolist())
    ]
    assert_same_rows(developability_components(spark, any_lab), expected)
