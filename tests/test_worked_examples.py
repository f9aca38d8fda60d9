"""Edge-case tests that run jobs on small synthetic datasets and compare against hand-calculated results."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    make_delivered_files,
    reading,
    write_tables,
)

EXAMPLES = {}


def example(name: str, expected: list[tuple], **tables: list[dict]) -> None:
    EXAMPLES[name] = (tables, expected)


def rows(columns: str, *values: tuple) -> list[dict]:
    return [
        {"run_id": 1, **dict(zip(columns.split(), row, strict=True))} for row in values
    ]


def make_readings(columns: str, *values: tuple) -> list[dict]:
    return [reading(**overrides) for overrides in rows(columns, *values)]


example(
    "binding_summary",
    [("A", 7, 4, 2, 16.0, 8.0, 8.0, 64.0), ("B", 0, 0, 0, None, None, None, None)],
    protein_info=rows("protein_id", ("A",), ("A",), ("B",), (None,)),
    protein_binding=rows(
        "protein_id affinity batch",
        *[("A", 5.0, "z"), ("A", NAN, "z"), ("A", INF, "z"), ("a", 9.0, "z")],
        *[("A", 8.0, "x"), ("A", 8.0, "x"), ("A", 16.0, "X"), ("A", 64.0, None)],
    ),
)
example(
    "binding_ph_sensitivity",
    [("A", 3, 5.0, 14.0, math.log(2), 4.0)],
    protein_binding=rows(
        "protein_id affinity buffer_conditions",
        *[("A", 1.0, "MES pH 5 pH 9"), ("A", 2.0, "x PH6.0"), ("A", 512.0, "x ph  14")],
        *[("A", 9.0, "x pH 14.1"), ("A", 9.0, "pH 7"), ("A", 0.0, "x pH 7")],
        *[("B", 1.0, "x pH 5"), ("B", 2.0, "x pH 5.0"), ("B", 3.0, "x pH 6")],
    ),
)
example(
    "affinity_at_sampling_date",
    [
        ("P1", date(2024, 2, 27), "liver", 1.0, None, None, None),
        ("P1", date(2024, 2, 28), "liver", 3.0, date(2024, 2, 28), 15.0, 0),
        ("P1", date(2024, 3, 1), "liver", 0.0, date(2024, 2, 28), 15.0, 2),
    ],
    in_vivo_measurements=make_readings(
        "value date",
        *[
            (1.0, "02/27/2024"),
            (2.0, "02/28/2024"),
            (4.0, "02/28/2024"),
            (0.0, "03/01/2024"),
            (9.0, "3/1/2024"),
        ],
    ),
    protein_binding=rows(
        "protein_id affinity experiment_date",
        *[
            ("P1", 10.0, "2/28/24"),
            ("P1", 20.0, "02/28/24"),
            ("P1", -1.0, "2/29/24"),
            ("P1", 99.0, "3/2/24"),
        ],
    ),
)
example(
    "binding_control_chart",
    [
        ("A", date(2023, 1, 1), 2, 4.0, 0, None, None),
        ("A", date(2023, 4, 1), 1, 32.0, 2, 4.0, 8.0),
        ("A", date(2023, 4, 2), 1, 16.0, 1, 32.0, 0.5),
    ],
    protein_binding=rows(
        "protein_id affinity experiment_date",
        *[("A", 2.0, "1/1/23"), ("A", 8.0, "1/1/23"), ("A", 1.0, "2/30/23")],
        *[("A", 32.0, "4/1/23"), ("A", 16.0, "4/2/23")],
    ),
)
example(
    "developability_percentiles",
    [
        ("A", "fab", 2 / 3, 1.0, None),
        ("B", "fab", 2 / 3, 0.5, None),
        ("C", "fab", 1.0, None, None),
    ],
    protein_info=rows(
        "protein_id structure_type",
        ("A", "Fab"),
        ("A", "fab"),
        ("B", "FAB"),
        ("C", "Fab"),
        ("D", None),
    ),
    protein_developability_metrics=rows(
        "protein_id aggregation_score stability_score",
        *[("A", 0.2, 1.0), ("A", 0.9, 50.0), ("B", 0.2, 0.0), ("C", 0.3, NAN)],
    ),
)
example(
    "property_exposure_correlations",
    [
        ("liver", "molecular_weight_da", 10, math.sqrt(62.5 / 82.5)),
        ("liver", "theoretical_pi", 10, None),
    ],
    in_vivo_measurements=make_readings(
        "protein_id value", *((f"P{number}", 2.0**number) for number in range(10))
    ),
    protein_info=rows(
        "protein_id molecular_weight_da theoretical_pi",
        *((f"P{number}", number // 5 + 1.0, 7.0) for number in range(10)),
    ),
    protein_binding=rows(
        "protein_id affinity", *((f"P{number}", float(number)) for number in range(9))
    ),
)
example(
    "top_binders_per_target",
    [
        ("T", "z", 1, 0.5, 2),
        *(("T", name, rank, 3.0, 2) for rank, name in enumerate("ABCDEFGHI", 2)),
    ],
    protein_info=rows("protein_id target", *((name, "T") for name in "ABCDEFGHIayzz")),
    protein_binding=rows(
        "protein_id affinity",
        *((name, 3.0) for name in "ABCDEFGHIa" * 2),
        *[("z", 0.5), ("z", 9.0), ("y", 0.1), ("y", 0.0)],
    ),
)
example(
    "tumor_selectivity",
    [("T", name, rank, 30.0, 10.0, 3.0) for rank, name in enumerate("ABCDE", 1)],
    protein_info=rows("protein_id target", *((name, "T") for name in "ABCDEF")),
    in_vivo_measurements=make_readings(
        "protein_id tissue timepoint value",
        *(
            (name, "tumor", hours, value)
            for name in "ABCDEF"
            for hours, value in [(0, 2.0), (5, 99.0), (10, 4.0)]
        ),
        *(
            (name, "liver", hours, value)
            for name in "ABCDEF"
            for hours, value in [(0, 0.0), (10, 2.0)]
        ),
    ),
)
example(
    "candidate_pareto_front",
    [
        ("T", "A", 1.0, 0.5, 0.5),
        ("T", "B", 1.0, 0.5, 0.5),
        ("T", "D", 9.0, 0.9, 0.6),
        ("U", "C", 1.0, 0.5, 0.4),
    ],
    protein_info=rows(
        "protein_id target", *((name, "T") for name in "ABCDE"), ("C", "U")
    ),
    protein_binding=rows(
        "protein_id affinity",
        ("A", 1.0),
        ("B", 1.0),
        ("C", 1.0),
        ("D", 9.0),
        ("E", 0.1),
    ),
    protein_developability_metrics=rows(
        "protein_id aggregation_score stability_score",
        *[
            ("A", 0.5, 0.5),
            ("B", 0.5, 0.5),
            ("C", 0.5, 0.4),
            ("D", 0.9, 0.6),
            ("E", 0.0, None),
        ],
    ),
)
example(
    "candidate_funnel",
    [("T", 5, 4, 3, 2, 1), (None, 1, 0, 0, 0, 0)],
    protein_info=rows(
        "protein_id target",
        *((name, "T") for name in "AABCDE"),
        ("E", None),
        (None, "U"),
    ),
    protein_developability_metrics=rows("protein_id", *zip("ABCD")),
    protein_binding=rows(
        "protein_id affinity",
        ("A", INF),
        ("B", 5.1),
        ("C", 6.0),
        ("D", 5.0),
        ("D", NAN),
        ("E", 6.0),
    ),
    in_vivo_measurements=make_readings(
        "protein_id tissue value",
        ("A", "tumor", 0.1),
        ("B", "tumor", 0.0),
        ("B", "Tumor", 1.0),
        ("D", "tumor", 1.0),
    ),
)
example(
    "terminal_half_life",
    [("falls", "liver", 10, 30, 10.0, 1.0), ("flat", "liver", 0, 2, None, None)],
    in_vivo_measurements=make_readings(
        "molecule timepoint value",
        *[
            ("falls", 0, 1.0),
            ("falls", 10, 6.0),
            ("falls", 10, 10.0),
            ("falls", 20, 4.0),
            ("falls", 30, 2.0),
        ],
        *[("falls", 40, 0.0), ("flat", 0, 3.0), ("flat", 1, 3.0), ("flat", 2, 3.0)],
        *[("short", 1, 2.0), ("short", 2, 1.0)],
    ),
)
example(
    "tissue_to_plasma_ratio",
    [("P1", "liver", 24, 2, 1.0, 0.0, 2.0)],
    in_vivo_measurements=make_readings(
        "mouse_id tissue value",
        *[
            ("a", "plasma", 2.0),
            ("a", "liver", 3.0),
            ("a", "liver", 5.0),
            ("b", "plasma", 7.0),
            ("b", "liver", 0.0),
        ],
        *[("c", "plasma", 0.0), ("c", "liver", 1.0), ("d", "liver", 1.0)],
    ),
)
example(
    "biodistribution_matrix",
    [("P1", None, 24, 0.0, None, 2.0, None, None, 6.0, 5)],
    in_vivo_measurements=make_readings(
        "payload tissue value",
        *[
            (None, "plasma", 0.0),
            (None, " Liver ", 1.0),
            (None, "liver", 3.0),
            (None, "liver\xa0", 5.0),
        ],
        *[(None, "lung", 7.0), (None, "tumor", -1.0), (None, None, 1.0)],
    ),
)
example(
    "control_normalized_exposure",
    [
        ("P1", date(2024, 1, 1), "liver", 24, 6.0, 2.0, 2, 3.0),
        ("P1", date(2024, 4, 1), "liver", 24, 6.0, None, 0, None),
        ("P1", date(2024, 7, 1), "liver", 24, 6.0, 0.0, 1, None),
    ],
    in_vivo_measurements=make_readings(
        "protein_id date value",
        *[
            ("P1", "03/31/2024", 6.0),
            ("P1", "04/01/2024", 6.0),
            ("P1", "07/01/2024", 6.0),
        ],
        *[
            ("PX-00000001", "01/01/2024", 1.0),
            ("PX-00000001", "02/29/2024", 3.0),
            ("PX-00000001", "09/30/2024", 0.0),
        ],
    ),
)
example(
    "payload_comparison",
    [
        ("P1", "liver", 24, "A", "B", 3, 3, 2.0, 0.1, 1.9 * math.sqrt(3), 2.0),
        ("P1", "liver", 24, "A", "a", 3, 3, 2.0, 5.0, -3 * math.sqrt(3), 2.0),
        ("P1", "liver", 24, "B", "a", 3, 3, 0.1, 5.0, None, None),
    ],
    in_vivo_measurements=make_readings(
        "payload value",
        ("A", 1.0),
        ("A", 2.0),
        ("A", 3.0),
        *[("B", 0.1), ("a", 5.0)] * 3,
        ("C", 1.0),
        ("C", 2.0),
    ),
)
example(
    "replicate_outliers",
    [("P1-TOX", "liver", 24, "M1", value, 8.0, 8) for value in (1.99, 32.01, 32.01)],
    in_vivo_measurements=[
        *(
            reading(value)
            for value in (1.99, 2.0, 8.0, 8.0, 9.0, 32.0, 32.01, 32.01, NAN)
        ),
        *(reading(value, tissue="few") for value in (1.0, 99.0)),
        *(reading(value, tissue="undetected") for value in (0.0, 0.0, 5.0)),
    ],
)
example(
    "sampling_gaps",
    [
        ("P1-TOX", "liver", 0, 0, 0),
        ("P1-TOX", "lung", 24, 2, 4),
        ("P1-TOX", "lung", 0, 0, 1),
    ],
    in_vivo_measurements=make_readings(
        "tissue timepoint mouse_id value",
        *[
            ("liver", 24, "a", 0.0),
            ("Liver\t", 24, "b", 1.0),
            ("liver\xa0", 24, "A", 1.0),
            ("liver", -1, "a", 1.0),
        ],
        *[
            ("lung", 24, "a", 1.0),
            ("lung", 24, "a", 2.0),
            ("lung", 24, "b", 1.0),
            ("lung", 24, "c", NAN),
        ],
        ("lung", 0, None, 1.0),
    ),
)
example(
    "format_in_vivo",
    [
        ("P1-TOX", "M 1", date(2024, 2, 29), "liver", 0, "P1", None, 0.0, 1),
        ("P1-TOX", None, None, None, None, "P1", "TOX", None, 1),
    ],
    in_vivo_measurements=make_readings(
        "mouse_id date tissue timepoint payload value",
        ("\tm 1\xa0", " 2024-02-29 ", "LIVER ", 0, " ", 0.0),
        ("", "02/29/2023", None, -1, "tox", INF),
    ),
)
example(
    "binding_schema_inference",
    [
        ("whole", 2, 3, 0, 0, "bigint"),
        ("long", 1, 1, 0, 0, "double"),
        ("mixed", 2, 3, 2, 1, "string"),
        ("blank", 2, 0, 0, 0, "string"),
    ],
    binding_files=make_delivered_files(
        f"whole,long,mixed,blank\n{'9' * 18},{'9' * 19},1e3,\n",
        "mixed,whole\nNaN, -7 \n ,+0\n",
        "blank\n",
    ),
)
example(
    "protein_schema_drift",
    [
        ("a", "number", 3, 2, datetime(2026, 3, 1, 1)),
        ("a", "null", 1, 1, datetime(2026, 3, 1, 2)),
        ("A", "array", 1, 1, datetime(2026, 3, 1, 1)),
        ("developability_metrics", "object", 1, 1, datetime(2026, 3, 1, 2)),
        ("developability_metrics.b", "boolean", 1, 1, datetime(2026, 3, 1, 2)),
    ],
    protein_files=make_delivered_files(
        json.dumps({"proteins": [{"a": 1}, {"a": 0.5, "A": [{"deep": 1}]}, 7]}),
        json.dumps(
            {"proteins": [{"a": 1}, {"a": None, "developability_metrics": {"b": True}}]}
        ),
        '{"proteins": [{"cut": 1}',
    ),
)
example(
    "in_vivo_column_profile",
    [
        *(
            ("in_vivo_delivery", name, 0, 0, 0, 0)
            for name in reading()
            if name != "run_id"
        ),
        *(
            ("in_vivo_measurements", name, 5, 0, 1, 5)
            for name in "molecule mouse_id date timepoint protein_id".split()
        ),
        ("in_vivo_measurements", "tissue", 5, 1, 3, 2),
        ("in_vivo_measurements", "payload", 5, 5, 0, 0),
        ("in_vivo_measurements", "concentration_ug_ml", 5, 0, 2, 3),
    ],
    in_vivo_measurements=make_readings(
        "tissue payload value",
        ("", None, NAN),
        ("", None, NAN),
        ("a", None, NAN),
        ("A", None, 0.0),
        (None, None, -0.0),
    ),
)
example(
    "run_lineage_report",
    [
        (
            1,
            True,
            "v1",
            datetime(2024, 3, 1, 23),
            0,
            0,
            0,
            3,
            date(2023, 12, 31),
            date(2024, 1, 1),
            1,
        ),
        (2, True, None, None, 0, 0, 0, 0, None, None, 0),
        (3, False, None, None, 0, 2, 0, 0, None, None, 0),
    ],
    start_info=[
        {"id": 1, "de_version": "v1", "start_date_time": datetime(2024, 3, 1, 23)},
        {"id": 2},
    ],
    protein_info=[{"run_id": 3}] * 2,
    in_vivo_measurements=make_readings(
        "date", ("01/01/2024",), ("12/31/2023",), ("2020-01-01",)
    ),
)
example(
    "sequence_liability_sites",
    [
        ("A", "glycosylation", 1),
        ("A", "glycosylation", 2),
        ("A", "deamidation", 2),
        ("B", "isomerization", 5),
    ],
    protein_info=rows(
        "protein_id sequence",
        ("A", "NNST"),
        ("A", " n ns"),
        ("B", "NPS*DG"),
        ("C", "NA"),
        (None, "NG"),
    ),
)
example(
    "aggregation_by_stretch",
    [("AAAAA", 5, 0.6, 1.0)],
    protein_info=rows(
        "protein_id sequence",
        *((letter, f"AAAAAA{letter}") for letter in "CDEFG"),
        ("copy", "AAAAAAC"),
        ("W", "WWWWW"),
    ),
    protein_developability_metrics=rows(
        "protein_id aggregation_score",
        *((name, 0.6) for name in [*"CDEFG", "copy"]),
        ("W", 0.0),
        ("W", 60.0),
    ),
)
example(
    "substitution_effects",
    [("A", "C", 3, 2, 0.5, 8.0)],
    protein_info=rows(
        "protein_id sequence",
        *((name, name) for name in ["ADD", "CDD", "EEA", "EEC", "FAF", "FCF"]),
    ),
    protein_binding=rows(
        "protein_id affinity",
        ("ADD", 1.0),
        ("CDD", 2.0),
        ("EEA", 8.0),
        ("EEC", 1.0),
        ("FAF", 1.0),
    ),
)
example(
    "exposure_subtotals",
    [
        ("tissue_payload", "liver", "X", 2, 1, 2, 1.0, -1.0),
        ("tissue_payload", "liver", None, 1, 1, 1, 10.0, 10.0),
        ("tissue_payload", None, "X", 1, 1, 0, None, None),
        ("tissue", "liver", None, 3, 1, 2, 4.0, 3.0),
        ("tissue", None, None, 1, 1, 0, None, None),
        ("payload", None, "X", 3, 1, 2, 1.0, -1.0),
        ("payload", None, None, 1, 1, 1, 10.0, 10.0),
        ("total", None, None, 4, 1, 2, 4.0, 3.0),
    ],
    in_vivo_measurements=make_readings(
        "tissue payload mouse_id value",
        *[
            ("liver", "X", "a", -1.0),
            ("liver", "X", "b", 3.0),
            ("liver", None, "a", 10.0),
            (None, "X", None, INF),
        ],
    ),
)
example(
    "delivery_diff",
    [("P1-TOX", 1, 2, 1, 1)],
    in_vivo_measurements=make_readings(
        "mouse_id value",
        ("a", NAN),
        ("b", None),
        ("b", None),
        ("c", 1.0),
        ("c", 2.0),
        ("d", 1.0),
        (None, 1.0),
    ),
    in_vivo_delivery=make_readings(
        "mouse_id value", ("a", NAN), ("b", None), ("c", 1.0), ("e", 1.0), (None, 2.0)
    ),
)
example(
    "resolve_repeated_samples",
    [
        ("P1-TOX", "a", "liver", 24, 2, 3.0, 4, True),
        ("P1-TOX", "b", "liver", 24, 2, 0.0, 2, False),
    ],
    in_vivo_measurements=make_readings(
        "mouse_id run_id value",
        *[
            ("a", 1, 50.0),
            ("a", 2, 1.0),
            ("a", 2, 1.0),
            ("a", 2, 5.0),
            ("a", 3, -1.0),
            ("b", 1, 0.0),
            ("b", 2, 0.0),
        ],
    ),
)
example(
    "samples_left_behind",
    [("P1-TOX", 3, 2, 2)],
    start_info=[{"id": 4}],
    in_vivo_measurements=make_readings(
        "mouse_id run_id", ("a", 1), ("a", 4), ("b", 1), ("b", 2), ("c", 3), (None, 1)
    ),
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, selected_jobs):
    def run_and_collect(name):
        return selected_jobs[name](spark, input_dirs[name]).collect()

    input_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **EXAMPLES[name][0])
        for name in selected_jobs
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_and_collect, name) for name in input_dirs}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
