"""Validation rules and derived values for laboratory properties of proteins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from assaylake.functions.numbers import is_non_negative, is_positive

# Average masses in daltons of the twenty standard amino acid residues, by one-letter code, and of water.
RESIDUE_MASSES = {
    "A": 71.0788,
    "C": 103.1388,
    "D": 115.0886,
    "E": 129.1155,
    "F": 147.1766,
    "G": 57.0519,
    "H": 137.1411,
    "I": 113.1594,
    "K": 128.1741,
    "L": 113.1594,
    "M": 131.1926,
    "N": 114.1038,
    "P": 97.1167,
    "Q": 128.1307,
    "R": 156.1875,
    "S": 87.0782,
    "T": 101.1051,
    "V": 99.1326,
    "W": 186.2132,
    "Y": 163.1760,
}
WATER_MASS = 18.0153
AMINO_ACIDS = "".join(RESIDUE_MASSES)

NANOMOLAR_PER_MOLAR = 1e9

_VALIDATION_RULES = {
    "sequence": lambda name: F.col(name).rlike(rf"\A[{AMINO_ACIDS}]++\z"),
    "molecular_weight_da": is_positive,
    "theoretical_pi": lambda name: F.col(name).between(0, 14),
    "aggregation_score": lambda name: F.col(name).between(0, 1),
    "stability_score": lambda name: F.col(name).between(0, 1),
    "expression_level_mg_l": is_non_negative,
    "affinity": is_positive,
}


def is_valid(name: str) -> Column:
    """Check that the property value is physically possible. Null input yields null."""
    return _VALIDATION_RULES[name](name)


def valid_or_null(name: str) -> Column:
    """Return the property value if it is valid, otherwise null."""
    return F.when(is_valid(name), F.col(name))


def residue_count(residue: str) -> Column:
    """Count the occurrences of an amino acid in `sequence`."""
    return F.octet_length("sequence") - F.octet_length(
        F.replace("sequence", F.lit(residue))
    )


def chain_mass() -> Column:
    """Compute the mass in daltons of a valid `sequence`, assuming an unmodified chain."""
    return sum(
        (mass * residue_count(residue) for residue, mass in RESIDUE_MASSES.items()),
        F.lit(WATER_MASS),
    )


def kinetic_affinity() -> Column:
    """Compute the dissociation constant in nM from the two rates, or null unless both are finite and positive."""
    has_valid_rates = is_positive("association_rate") & is_positive(
        "disassociation_rate"
    )
    return F.when(
        has_valid_rates,
        F.col("disassociation_rate") / F.col("association_rate") * NANOMOLAR_PER_MOLAR,
    )
