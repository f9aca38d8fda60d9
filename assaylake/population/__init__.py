"""A nonlinear mixed-effects model of plasma and tissue kinetics, fitted jointly across all studies.

    plasma(t) = fast_amount * exp(-fast_rate * t) + slow_amount * exp(-slow_rate * t)
    tissue(t) = partition * slow_amount * exp(-slow_rate * t) * (1 - exp(-uptake_rate * t))

Each tissue is a peripheral compartment that has its own uptake rate and then decays with the slow phase.

The logarithm of each parameter is a population value plus a per-protein random effect. For the slow rate
and the partition coefficients, it also depends linearly on the protein's standardized properties. All readings
from a mouse are scaled by its dose per body weight and a per-mouse random effect, and each reading has a
log-normal error. Readings below the assay limit are left-censored: their likelihood is the probability of
falling below that limit.

`model` defines the parameters, `records` and `cohorts` prepare and aggregate the readings, `protein_effects`
estimates random effects within each task, `fit` iterates to convergence, and `validation` evaluates the model
on held-out mice.
"""
