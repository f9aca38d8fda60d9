"""Generate a small lab dataset full of edge cases. All of it is synthetic test data,
including the deliberately corrupted files.

Values are sampled from short lists to produce key collisions, duplicate rows and ties at the median.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.helpers import BINDING_HEADER, INF, NAN, make_delivered_files, write_tables

EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, -1.0, 0.0, -0.0]
PROTEIN_IDS = [f"PX-{number:08d}" for number in range(1, 41)]
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "px-00000002",
    " PX-00000003",
    "PX-00000004\n",
    "PX-é",
    "PX-\U0001f9ec",
    "PX-￮",
]
RUN_IDS = [1, 2, 7, 7, 7]
TISSUES = ["plasma", "plasma", "tumor", "liver", "kidney", "spleen"]
EDGE_CASE_TISSUES = [None, "Liver ", "tumor\xa0", " "]

SAMPLE_DATES = [
    "01/01/2024",
    "01/15/2024",
    "01/30/2024",
    "02/29/2024",
    "03/31/2024",
    "04/01/2024",
    "12/30/2024",
]
EDGE_CASE_SAMPLE_DATES = [
    None,
    "",
    "02/29/2023",
    "13/01/2024",
    "1/5/2024",
    "2024-01-05",
    " 01/05/2024",
    "01/05/2024\n",
]
ASSAY_DATES = [
    "1/1/24",
    "01/15/24",
    "3/31/24",
    "4/1/24",
    "2/29/24",
    "10/3/23",
    "12/31/99",
    "1/1/00",
]
EDGE_CASE_ASSAY_DATES = [
    None,
    "2/29/23",
    "0/1/24",
    "1/1/2024",
    "2024-01-05",
    "2024-1-5",
    "0000-01-01",
    "1/1/24 ",
    "soon",
]
BUFFERS = [
    "MES pH 5.5",
    "PBS pH7.4",
    "tris PH  8",
    "MOPS ph 7. pH 9",
    " pH 6.5",
    "pH 7",
    "Soda pH 14.5",
    " ",
    None,
]

CSV_FILES = [
    "",
    "\n\r\n",
    BINDING_HEADER,
    f"\n\n{BINDING_HEADER}\r\n\r\nP1,1/2/24,1e5,.001,5.0,22.,PBS pH 7,B1\r\nP1,1/2/24,1e5,.001,+5.01,22,,B1",
    f'{BINDING_HEADER}\n"P,2","",NaN,"1,5", 7.5 ,1d,"a ""b"", µ",\n,,,,,,,\nP3\n \nP4,a,1,2,Infinity,4,b,c,d,e\n',
    f'{BINDING_HEADER}\nP5,x,0x10,1e,\t8,- 1,"""",back\\slash\n P6 ,x,1 2,-.5E-2,9e0,1e400,NULL,#\n',
    '"batch",affinity,affinity,,'
    + BINDING_HEADER
    + "\nB2,6,7,x,P7,1/1/24,1,2,3,4,PBS,B3\n",
    BINDING_HEADER.replace("batch", "Batch").replace(",affinity", ", affinity")
    + "\nP8,1/1/24,1,2,30,4,PBS,B3\n",
    "count,big,blank\n+12,1234567890123456789,\n 7 ,1,\n",
    "header_only,count\n",
]

VALID_RECORD = {
    "protein_id": "P1",
    "sequence": 'AC"\\é\U0001f9ec',
    "molecular_weight_da": 15000,
    "theoretical_pi": 7.25,
    "developability_metrics": {
        "aggregation_score": 1,
        "stability_score": 1e-3,
        "expression_level_mg_L": 0.1,
    },
}
NONCONFORMING_RECORD = {
    "Protein_ID": "P2",
    "molecular_weight_da": "15000",
    "theoretical_pi": True,
    "target": None,
    "remark.": [1, {"a": 2}],
    "developability_metrics": {
        "aggregation_score": "NaN",
        "stability_score": [1],
        "expression_level_mg_l": 3,
        "x": {},
    },
}
VALID_DOCUMENT = json.dumps({"proteins": [VALID_RECORD]})
JSON_FILES = [
    "",
    VALID_DOCUMENT,
    VALID_DOCUMENT[:-1],
    VALID_DOCUMENT + " x",
    VALID_DOCUMENT + "]",
    VALID_DOCUMENT + VALID_DOCUMENT,
    VALID_DOCUMENT + "," + VALID_DOCUMENT,
    f"[{VALID_DOCUMENT}]",
    "{'proteins': []}",
    "null",
    '"proteins"',
    '{"Proteins": [{"developability_metrics": {}}]}',
    '{"proteins": null}',
    '{"proteins": []}',
    '{"proteins": "[{}]"}',
    '{"proteins": {"developability_metrics": {}}}',
    '{"proteins": [null, 1, [], {}, {"developability_metrics": null}, {"developability_metrics": "{}"}]}',
    '{"proteins": [{"Developability_Metrics": {}}, {"developability_metrics": {}}]}',
    '{"proteins": [{"developability_metrics": {}}]}',
    "\n"
    + json.dumps(
        {"format": 2, "proteins": [VALID_RECORD, NONCONFORMING_RECORD, VALID_RECORD]},
        indent=1,
    )
    + "\r\n",
    VALID_DOCUMENT,
    "  ",
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)

    def pick_value(typical_values, edge_cases, edge_case_rate=0.1):
        return rng.choice(
            edge_cases if rng.random() < edge_case_rate else typical_values
        )

    def pick_protein_id():
        return pick_value([PROTEIN_IDS[0]] * 20 + PROTEIN_IDS, EDGE_CASE_IDS)

    def make_measurement() -> dict:
        protein_id = pick_protein_id()
        payload = pick_value(["TOX", "ARB"], [None, "tox", ""])
        return {
            "molecule": pick_value(
                ["-".join(filter(None, [protein_id, payload]))], [None, "other"]
            ),
            "mouse_id": pick_value(["M1", "M2", "M3", "M4"], [None, "", "m1\t"]),
            "date": pick_value(SAMPLE_DATES, EDGE_CASE_SAMPLE_DATES),
            "tissue": pick_value(TISSUES, EDGE_CASE_TISSUES),
            "timepoint": pick_value([0, 1, 8, 24, 24, 24, 96, 336], [None, -1]),
            "protein_id": protein_id,
            "payload": payload,
            "concentration_ug_ml": pick_value(
                [0.1, 1.25, 5.0, 20.0, *[rng.lognormvariate(1, 1)] * 4],
                EDGE_CASE_NUMBERS,
            ),
            "run_id": pick_value(RUN_IDS, [99]),
        }

    def make_experiment(index: int) -> dict:
        return {
            "index": index,
            "protein_id": pick_protein_id(),
            "experiment_date": pick_value(ASSAY_DATES, EDGE_CASE_ASSAY_DATES),
            "association_rate": pick_value([1e5, 3e5], EDGE_CASE_NUMBERS),
            "disassociation_rate": pick_value([1e-3, 7e-3], EDGE_CASE_NUMBERS),
            "affinity": pick_value(
                [2.0, 5.0, 10.0, 10.0 + rng.random() * 1e-7, 40.0, 70.0],
                EDGE_CASE_NUMBERS,
            ),
            "experiment_temp": pick_value([22.0, 100.0], [*EDGE_CASE_NUMBERS, 295.0]),
            "buffer_conditions": rng.choice(BUFFERS),
            "batch": pick_value(
                [f"B{number}" for number in range(12)], [None, "", "PX-00000001"]
            ),
            "run_id": rng.choice(RUN_IDS),
        }

    def make_protein() -> dict:
        variant = "".join(rng.choices("NGS", k=rng.randint(1, 4)))
        return {
            "protein_id": pick_protein_id(),
            "sequence": pick_value(
                [variant, f"MKDGNPS{variant}TW"],
                [None, "", "nn gs", "N\U0001f9ecT*N\nSDS", "ACD\n"],
            ),
            "molecular_weight_da": pick_value(
                [1.5e4, 2.8e4, 1.5e5, 1e3], EDGE_CASE_NUMBERS
            ),
            "theoretical_pi": pick_value([5.5, 7.0, 14.0], [*EDGE_CASE_NUMBERS, 70.0]),
            "structure_type": pick_value(["VHH", "vhh", "Fab"], [None, ""]),
            "target": pick_value(["T1", "T1", "T2"], [None, "T1 ", "Tβ"]),
        }

    def make_metrics() -> dict:
        return {
            "aggregation_score": pick_value(
                [0.1, 0.2, 0.5, 0.7, 1.0], [*EDGE_CASE_NUMBERS, 50.0], 0.2
            ),
            "stability_score": pick_value(
                [0.1, 0.2, 0.5, 0.7, 1.0], [*EDGE_CASE_NUMBERS, 50.0], 0.2
            ),
            "expression_level_mg_l": pick_value(
                [100.0, 250.0, 900.0], EDGE_CASE_NUMBERS, 0.2
            ),
        }

    revisions = [
        make_protein()
        | {"developability_metrics": pick_value([make_metrics()], [None, {}], 0.4)}
        for _ in range(4)
    ]
    revisions += [
        revisions[0] | {"developability_metrics": metrics}
        for metrics in (None, {}, {"stability_score": NAN})
    ]
    updates = [
        rng.choice(revisions)
        | {
            "update_id": update_id,
            "changed_at": datetime(2026, 1, 1) + timedelta(days=rng.randrange(60)),
            "protein_id": pick_value(PROTEIN_IDS[:3] + ["PX-new"], EDGE_CASE_IDS),
        }
        for update_id in range(300)
    ]
    staged = [make_measurement() for _ in range(5000)]
    delivery = (
        [make_measurement() for _ in range(300)]
        + staged[:100]
        + [staged[0] | {"protein_id": "px-00000005 "}]
    )
    return write_tables(
        data_dir,
        start_info=[
            {"id": 7, "start_date_time": datetime(2024, 3, 31, 23, 59)},
            {"id": 1, "de_version": "1.0", "git_commit_hash": "abc"},
            {
                "id": 2,
                "de_version": "1.1",
                "git_commit_hash": "def",
                "start_date_time": datetime(2024, 3, 1),
            },
            {"id": 4, "de_version": "1.2", "start_date_time": datetime(2024, 3, 2)},
        ],
        in_vivo_measurements=staged + staged[:300],
        in_vivo_delivery=delivery + delivery[:30],
        protein_binding=[make_experiment(index) for index in range(900)],
        protein_info=[
            make_protein() | {"run_id": rng.choice(RUN_IDS)} for _ in range(150)
        ],
        protein_developability_metrics=[
            make_metrics()
            | {"protein_id": pick_protein_id(), "run_id": rng.choice(RUN_IDS)}
            for _ in range(150)
        ],
        protein_updates=updates + updates[:20],
        binding_files=make_delivered_files(*CSV_FILES, *CSV_FILES)[::-1],
        protein_files=make_delivered_files(
            *JSON_FILES,
            names=[f"export_{index % 5}" for index in range(len(JSON_FILES))],
        ),
    )
