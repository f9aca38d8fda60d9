"""Per-group ridge regression for any number of groups. Sums and weights stay in DataFrames and are joined back."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.operators.joins import broadcast_if_small, skew_safe_join
from assaylake.sources.scratch import materialize


@dataclass(frozen=True)
class Term:
    """A model term with one weight per feature and `keys` group. A group of `penalty` rows has its estimate shrunk by half."""

    keys: Sequence[str]
    features: Sequence[str]
    penalty: float


def fit_term(
    df: DataFrame, term: Term, label_col: str, is_training: Column
) -> DataFrame:
    """Fit `term` to the training residuals and add its effect to `prediction`. Unseen groups are left unchanged.

    The weights are materialized and counted before the join. Otherwise Spark would estimate them to be as large as
    the input, and shuffle the input on potentially low-cardinality keys.
    """
    n_features = len(term.features)

    @F.arrow_udf("array<double>")
    def solve_ridge(sums: pa.Array) -> pa.Array:
        row_idx, col_idx = np.triu_indices(n_features + 1)
        gram = np.zeros((len(sums), n_features + 1, n_features + 1))
        gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = (
            sums.flatten().to_numpy().reshape(-1, len(row_idx))
        )
        weights = np.linalg.solve(
            gram[:, :-1, :-1] + term.penalty * np.eye(n_features), gram[:, :-1, -1:]
        )
        return pa.array(list(weights[:, :, 0]), pa.list_(pa.float64()))

    pairs = combinations_with_replacement([*term.features, "residual"], 2)
    sums = F.array(*(F.sum(F.col(left) * F.col(right)) for left, right in pairs)).alias(
        "sums"
    )
    train_df = df.filter(is_training).withColumn(
        "residual", F.col(label_col) - F.col("prediction")
    )
    fits = materialize(
        train_df.groupBy(*term.keys)
        .agg(sums)
        .select(*term.keys, solve_ridge("sums").alias("weights"))
    )
    effect = sum(
        F.col("weights")[i] * F.col(name) for i, name in enumerate(term.features)
    )
    with_weights = skew_safe_join(
        df, broadcast_if_small(fits.frame, fits.n_rows * n_features), term.keys, "left"
    )
    return with_weights.withColumn(
        "prediction", F.col("prediction") + F.zeroifnull(effect)
    ).drop("weights")
