"""What a task does with its share of the proteins, given the population: find each one's random effects."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assaylake.population.model import N_PLASMA, N_TISSUE, PopulationModel

# A protein that is still moving after this many steps is reported as not converged.
MAX_STEPS, SMALLEST_STEP = 500, 0.002

# Proteins with the same number of tissues are fitted together, as rows of arrays of about this many numbers.
MAX_ELEMENTS_PER_CHUNK = 2**18

# With this factor the logistic curve is within 0.01 of the normal distribution function.
LOGISTIC_SCALE = 1.702

SUMS_SCHEMA = "place long, value double"
PARAMETERS_SCHEMA = """protein_id string, covariates array<double>, place long, expected double, own double, std_error double,
    converged boolean"""


class FittedBatch(NamedTuple):
    """Some proteins. Each has the parameters of plasma and of its own tissues, at `places` among the model's."""

    names: pa.Array
    covariates: np.ndarray
    places: np.ndarray
    deviations: np.ndarray
    covariances: np.ndarray
    converged: np.ndarray


def build_sums_dtype(model: PopulationModel) -> np.dtype:
    """What is summed per parameter. `information` is by its term, and by parameter and term of the same organ."""
    n_terms = model.effects.shape[1]
    shapes = {"squares": (), "learned": (), "n_moving": (), "score": (n_terms,)}
    shapes["information"] = (n_terms, N_PLASMA, n_terms)
    return np.dtype([(name, float, shape) for name, shape in shapes.items()])


def population_sums(
    model: PopulationModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """As `SUMS`: squared effects, how far the data determines them, and the score and information of the population."""
    sums = np.zeros(len(model.effects), build_sums_dtype(model))
    for _, covariates, places, deviations, covariances, converged in _fit_batches(
        model, batches
    ):
        precisions = 1 / model.protein_variances[places]
        own = np.arange(places.shape[1])
        marginal = precisions[:, :, None] * (
            np.eye(len(own)) - covariances * precisions[:, None, :]
        )
        first_of_organ = np.where(own < N_PLASMA, 0, own - own % N_TISSUE)
        fellows = np.minimum(first_of_organ[:, None] + np.arange(N_PLASMA), own[-1])
        parts = {
            "squares": deviations**2,
            "learned": marginal[:, own, own] / precisions,
            "n_moving": ~converged[:, None],
            "score": (deviations * precisions)[:, :, None] * covariates[:, None],
            "information": np.einsum(
                "npq,na,nb->npaqb",
                marginal[:, own[:, None], fellows],
                covariates,
                covariates,
            ),
        }
        for name, part in parts.items():
            np.add.at(sums[name], places, part)
    values = sums.view(float)
    yield pa.record_batch(
        {"place": np.flatnonzero(values), "value": values[values != 0]}
    )


def protein_parameters(
    model: PopulationModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """As `PARAMETERS`: each log parameter of a protein as `expected` from its properties alone, and its `own`."""
    for names, covariates, places, deviations, covariances, converged in _fit_batches(
        model, batches
    ):
        expected = np.einsum("npa,na->np", model.effects[places], covariates)
        owners = np.repeat(np.arange(len(names)), places.shape[1])
        yield pa.record_batch(
            {
                "protein_id": names.take(owners),
                "covariates": pa.array(list(covariates)).take(owners),
                "place": places.ravel(),
                "expected": expected.ravel(),
                "own": (expected + deviations).ravel(),
                "std_error": np.sqrt(np.einsum("npp->np", covariances)).ravel(),
                "converged": converged[owners],
            }
        )


def _fit_batches(
    model: PopulationModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[FittedBatch]:
    organs = pa.array(["plasma", *model.tissues])
    for batch in batches:
        pairs = _encode_protein_organ_pairs(batch, organs)
        n_tissues = np.bincount(
            np.unique(pairs[pairs % len(organs) > 0]) // len(organs),
            minlength=batch.num_rows,
        )
        for count in np.unique(n_tissues).tolist():
            alike = batch.filter(n_tissues == count)
            at_once = MAX_ELEMENTS_PER_CHUNK // (N_PLASMA + N_TISSUE * count) ** 2 + 1
            for proteins in pa.table(alike).to_batches(at_once):
                covariates = (
                    proteins["covariates"]
                    .flatten()
                    .to_numpy()
                    .reshape(proteins.num_rows, -1)
                )
                places, cohorts, n_cohorts = _to_arrays(proteins, organs, count)
                found = _estimate_random_effects(
                    model, covariates, places, cohorts, n_cohorts
                )
                yield FittedBatch(proteins["protein_id"], covariates, places, *found)


def _encode_protein_organ_pairs(
    proteins: pa.RecordBatch, organs: pa.Array
) -> np.ndarray:
    """For each cell, its protein's row and its organ's place in one number."""
    rows = np.repeat(
        np.arange(proteins.num_rows), proteins["cells"].value_lengths().to_numpy()
    )
    return (
        rows * len(organs)
        + pc.index_in(proteins["cells"].flatten().field("organ"), organs).to_numpy()
    )


def _to_arrays(
    proteins: pa.RecordBatch, organs: pa.Array, n_tissues: int
) -> tuple[np.ndarray, ...]:
    """The places of the proteins' parameters, their cohorts one protein after the other, and how many each has.

    A cohort is its hours, its number of mice, whether it is censored, and its mean log level in plasma and in each
    of its protein's tissues, NaN where nothing was measured.
    """
    pairs = _encode_protein_organ_pairs(proteins, organs)
    cells = proteins["cells"].flatten()
    rows, numbers = np.divmod(pairs, len(organs))
    sampled = np.unique(pairs[numbers > 0])
    in_tissues = (
        N_PLASMA + N_TISSUE * (sampled % len(organs) - 1)[:, None] + np.arange(N_TISSUE)
    )
    in_plasma = np.tile(np.arange(N_PLASMA), (proteins.num_rows, 1))

    _, cohort_ranks = np.unique(cells.field("cohort").to_numpy(), return_inverse=True)
    keys, of_cell = np.unique(rows * len(cells) + cohort_ranks, return_inverse=True)
    cohorts = np.full((len(keys), 4 + n_tissues), np.nan)
    column = np.where(
        numbers > 0, 4 + np.searchsorted(sampled, pairs) - rows * n_tissues, 3
    )
    for place, name in (
        (0, "hours"),
        (1, "n_mice"),
        (2, "censored"),
        (column, "level"),
    ):
        cohorts[of_cell, place] = np.asarray(cells.field(name))
    places = np.hstack(
        [in_plasma, in_tissues.reshape(proteins.num_rows, N_TISSUE * n_tissues)]
    )
    return places, cohorts, np.bincount(keys // len(cells))


def _estimate_random_effects(
    model: PopulationModel,
    covariates: np.ndarray,
    places: np.ndarray,
    cohorts: np.ndarray,
    n_cohorts: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Random effects, their covariances and whether they settled, by Gauss-Newton steps on the proteins still moving.

    A protein whose step turns back on its last one goes on at half the pace, so that it cannot swing for ever.
    """
    expected = np.einsum("npa,na->np", model.effects[places], covariates)
    variances = model.protein_variances[places]
    deviations, last_steps = np.zeros((2, *expected.shape))
    precisions = np.empty((*expected.shape, expected.shape[1]))
    paces = np.ones(len(expected))
    owners = np.repeat(np.arange(len(expected)), n_cohorts)
    moving = np.ones(len(expected), bool)
    for _ in range(MAX_STEPS):
        rows = moving[owners]
        log_values = (expected + deviations)[owners[rows]]
        score, information = _compute_score_and_information(
            model, log_values, cohorts[rows], n_cohorts[moving]
        )
        precisions[moving] = (
            information + np.eye(expected.shape[1]) / variances[moving, None]
        )
        score -= (deviations / variances)[moving]
        steps = np.linalg.solve(precisions[moving], score[:, :, None])[:, :, 0]
        longest = np.abs(steps).max(axis=1)
        paces[moving] = update_step_size(
            paces[moving], (steps * last_steps[moving]).sum(axis=1)
        )
        deviations[moving] += (
            steps * (paces[moving] / np.maximum(1.0, longest))[:, None]
        )
        last_steps[moving] = steps
        moving[moving] = longest >= SMALLEST_STEP
        if not moving.any():
            break
    return deviations, np.linalg.inv(precisions), ~moving


def update_step_size(pace: np.ndarray, agreement: np.ndarray) -> np.ndarray:
    """The share of a step to take: halved where it opposes the last step, and otherwise growing back to 1."""
    return np.minimum(pace * np.where(agreement < 0, 0.5, 1.5), 1)


def _compute_score_and_information(
    model: PopulationModel,
    log_values: np.ndarray,
    cohorts: np.ndarray,
    n_cohorts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Per protein, the gradient and the Gauss-Newton curvature of the log likelihood of its cohorts.

    The inverse covariance of a cohort's means is `weight` times the identity, less a `shared` part that
    comes from the mouse factor. A tissue's parameters act on its own mean alone, so most of the first
    part is zero and only its other entries are computed.
    """
    hours, n_mice, censored, levels = np.hsplit(cohorts, [1, 2, 3])
    seen = ~np.isnan(levels)
    weight = n_mice / model.reading_variance
    n_seen = seen.sum(axis=1, keepdims=True)
    shared = (
        weight
        * model.mouse_variance
        / (model.reading_variance + n_seen * model.mouse_variance)
    )
    bounds = np.cumsum([0, *n_cohorts])

    def per_protein(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, bounds[:-1])

    fitted, in_plasma, in_tissue, by_uptake = _evaluate_log_curves(log_values, hours)
    in_plasma, by_partition, by_uptake = (
        in_plasma * seen[:, :1],
        seen[:, 1:],
        by_uptake * seen[:, 1:],
    )

    def summed_slopes(amounts: np.ndarray) -> np.ndarray:
        """Per cohort and parameter, the derivatives of its means, each times its amount, added up."""
        common = in_plasma * amounts[:, :1] + in_tissue * amounts[:, 1:].sum(
            axis=1, keepdims=True
        )
        of_tissues = np.stack([amounts[:, 1:], by_uptake * amounts[:, 1:]], axis=2)
        return np.hstack([common, of_tissues.reshape(len(amounts), -1)])

    errors = np.where(seen, levels - fitted, 0)
    slopes = summed_slopes(seen)
    below = censored[:, 0] > 0
    certainty, pull = _linearize_censored_readings(
        model, errors[below].sum(axis=1, keepdims=True)
    )
    weight[below], shared[below], errors[below] = (
        n_mice[below] * certainty,
        0,
        pull * seen[below],
    )
    score = per_protein(
        weight * summed_slopes(errors)
        - shared * errors.sum(axis=1, keepdims=True) * slopes
    )

    weighted = -shared * slopes
    weighted[:, :N_PLASMA] += weight * in_tissue
    information = np.stack(
        [weighted[start:end].T @ slopes[start:end] for start, end in pairwise(bounds)]
    )
    beyond_tissue = weight * (in_plasma - in_tissue)
    information[:, :N_PLASMA, :N_PLASMA] += per_protein(
        beyond_tissue[:, :, None] * in_plasma[:, None]
    )
    information[:, N_PLASMA:, :N_PLASMA] = information[:, :N_PLASMA, N_PLASMA:].mT
    partition = np.arange(N_PLASMA, log_values.shape[1], N_TISSUE)
    own = ((partition, by_partition), (partition + 1, by_uptake))
    for (row, of_row), (column, of_column) in product(own, own):
        information[:, row, column] += per_protein(weight * of_row * of_column)
    return score, information


def _linearize_censored_readings(
    model: PopulationModel, headroom: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The weight and error with which a reading acts like one below a limit that is `headroom` above the fit."""
    steepness = LOGISTIC_SCALE / np.sqrt(model.reading_variance + model.mouse_variance)
    chance = 1 / (1 + np.exp(-np.clip(steepness * headroom, -20, 20)))
    return steepness**2 * chance * (1 - chance), -1 / (steepness * chance)


def _evaluate_log_curves(
    log_values: np.ndarray, hours: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Per cohort, the log levels, plasma first, and three kinds of derivative.

    They are those of plasma and of any tissue by the plasma parameters, and of each tissue by its uptake rate.
    """
    log_amounts = log_values[:, 0:N_PLASMA:2]
    log_rates = log_values[:, 1:N_PLASMA:2]
    log_partitions = log_values[:, N_PLASMA::N_TISSUE]
    log_uptake_rates = log_values[:, N_PLASMA + 1 :: N_TISSUE]
    decay = hours * np.exp(log_rates)
    fast, slow = np.hsplit(log_amounts - decay, 2)
    plasma = np.logaddexp(fast, slow)
    uptake = np.maximum(hours * np.exp(log_uptake_rates), 1e-12)
    filled = -np.expm1(-uptake)

    of_phases = np.stack([np.ones_like(decay), -decay], axis=2).reshape(-1, N_PLASMA)
    in_plasma = of_phases * np.exp(np.hstack([fast, fast, slow, slow]) - plasma)
    levels = np.hstack([plasma, slow + log_partitions + np.log(filled)])
    return levels, in_plasma, of_phases * [0, 0, 1, 1], uptake * (1 - filled) / filled
