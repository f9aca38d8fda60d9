"""Brute-force reference implementations for operations with no SQL equivalent."""

import math
import statistics
from collections import defaultdict

from tests.helpers import query


def query_values_by_key(data_dir: str, sql: str) -> dict[tuple, list]:
    """Run a query and group the values of its last column by the remaining columns."""
    groups = defaultdict(list)
    for *key, value in query(data_dir, sql)[1]:
        groups[tuple(key)].append(value)
    return groups


def query_concentrations(
    data_dir: str, keys: str, condition: str
) -> dict[tuple, list[float]]:
    """Return finite staged concentrations grouped by `keys`. In `condition`, the concentration is aliased as `c`."""
    subquery = "(SELECT *, concentration_ug_ml AS c FROM in_vivo_measurements)"
    return query_values_by_key(
        data_dir, f"SELECT {keys}, c FROM {subquery} WHERE isfinite(c) AND {condition}"
    )


def query_protein_sequences(data_dir: str) -> dict[str, str]:
    valid_condition = "protein_id IS NOT NULL AND regexp_full_match(sequence, '[ACDEFGHIKLMNPQRSTVWY]+')"
    return dict(
        query(
            data_dir,
            f"SELECT protein_id, min(sequence) FROM protein_info WHERE {valid_condition} GROUP BY 1",
        )[1]
    )


def sigma_clip_values(values: list[float]) -> list[float]:
    while len(set(values)) > 1:
        mean, max_deviation = statistics.fmean(values), 3 * statistics.stdev(values)
        inliers = [value for value in values if abs(value - mean) <= max_deviation]
        if len(inliers) == len(values):
            break
        values = inliers
    return values


def find_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def within_one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i + 1 :] == b[i:] or a[i:] == b[i + 1 :]


def rms(errors) -> float:
    return math.sqrt(statistics.fmean(error**2 for error in errors))
