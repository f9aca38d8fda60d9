"""Population model parameters and the concentration-time curves they define."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from assaylake.models.features import PROPERTIES

# Initial values. Rates are per hour, and amounts are relative to the typical plasma concentration.
PLASMA_PARAMETERS = {
    "fast_amount": 2.0,
    "fast_rate": 0.2,
    "slow_amount": 2.0,
    "slow_rate": 0.01,
}
TISSUE_PARAMETERS = {"partition": 0.3, "uptake_rate": 0.2}
COVARIATE_PARAMETERS = ("slow_rate", "partition")
N_PLASMA = len(PLASMA_PARAMETERS)
N_TISSUE = len(TISSUE_PARAMETERS)


@dataclass(frozen=True)
class PopulationModel:
    """Fixed effects and variance components of the population model.

    `effects` has one row per log parameter: its population value, then one slope per property. The plasma rows
    come first, followed by those of each tissue, so each tissue adds fourteen values to the model.
    """

    tissues: Sequence[str]
    effects: np.ndarray
    protein_variances: np.ndarray
    mouse_variance: float
    reading_variance: float

    @property
    def parameters(self) -> list[tuple[str, str]]:
        """The name and tissue of each parameter."""
        tissue_params = [
            (name, tissue) for tissue in self.tissues for name in TISSUE_PARAMETERS
        ]
        return [(name, "plasma") for name in PLASMA_PARAMETERS] + tissue_params

    @property
    def free_effects(self) -> np.ndarray:
        """Boolean mask of the estimated entries in `effects`. All other entries are fixed at 0."""
        return np.array(
            [
                [True, *[name in COVARIATE_PARAMETERS] * len(PROPERTIES)]
                for name, _ in self.parameters
            ]
        )


def predict_log_concentration(
    plasma_params: Column, tissue_params: Column, organ: Column, hours: Column
) -> Column:
    """Predict the log concentration in `organ` at `hours` from arrays of plasma and tissue log parameters."""
    fast, slow = (
        plasma_params[index] - hours * F.exp(plasma_params[index + 1])
        for index in (0, 2)
    )
    plasma = F.greatest(fast, slow) + F.log1p(F.exp(-F.abs(fast - slow)))
    log_tissue_ratio = tissue_params[0] + F.log(
        -F.expm1(-hours * F.exp(tissue_params[1]))
    )
    return F.when(organ == "plasma", plasma).otherwise(slow + log_tissue_ratio)
