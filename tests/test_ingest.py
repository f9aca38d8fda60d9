"""File ingestion tests. The malformed files are synthetic."""

import csv
import io
import json
import random

import pytest

from assaylake import schemas
from assaylake.plans.parsing import read_csv, read_proteins
from assaylake.sources.csv_files import csv_from_folder, csv_from_table
from assaylake.sources.json_files import json_from_folder, validate_documents
from assaylake.sources.tables import read_parquet
from tests.awkward_lab import VALID_DOCUMENT, VALID_RECORD
from tests.helpers import BINDING_HEADER, assert_same_rows, make_delivered_files, frame

VALID_CSV = f"{BINDING_HEADER}\nP1,1/2/24,1e5,0.001,10,22,PBS pH 7.4,B1\n"


def write_input_folder(tmp_path, contents):
    folder = tmp_path / "incoming" / "lab 1%"
    folder.mkdir(parents=True)
    for i, content in enumerate(contents):
        (folder / f"file µ {i:02d}.txt").write_bytes(content.encode())
    return folder.parent


def binding_files(spark, *contents):
    return csv_from_table(
        frame(spark, "binding_files", make_delivered_files(*contents))
    )


def protein_files(spark, *contents):
    return frame(spark, "protein_files", make_delivered_files(*contents))


def test_csv_round_trip_preserves_quoted_newlines(spark, tmp_path):
    rng, buffer = random.Random(3), io.StringIO()
    rows = [
        [f"P{i}", *("".join(rng.choices('ab,"\r\n µ', k=4)) for _ in range(2))]
        for i in range(300)
    ]
    csv.writer(buffer).writerows([["protein_id", "note", "long note"], *rows])
    (tmp_path / "notes.csv").write_bytes(
        (buffer.getvalue() + 'P,5" tube,x\n\nQ,y,3"').encode("utf-8-sig")
    )
    actual_df = read_csv(spark, tmp_path / "notes.csv", multi_line=True)
    assert actual_df.columns == ["index", "protein_id", "note", "long note"]
    rows += [["P", '5" tube', "x"], ["Q", "y", '3"']]
    assert_same_rows(actual_df, [(i, *row) for i, row in enumerate(rows)])


def test_csv_schemas_merge_to_one_type_per_column(spark, tmp_path):
    folder = write_input_folder(
        tmp_path,
        [
            "protein_id,target,kd_nm,plate\nP1,T1,2,7\n",
            "protein_id,target,kd_nm\nP2,,1e-3\n",
        ],
    )
    actual_df = read_csv(spark, folder)
    assert actual_df.dtypes[2:] == [
        ("target", "string"),
        ("kd_nm", "double"),
        ("plate", "bigint"),
    ]
    assert_same_rows(actual_df, [(0, "P1", "T1", 2.0, 7), (1, "P2", None, 0.001, None)])
    with pytest.raises(ValueError, match="01.txt lacks required columns"):
        read_csv(spark, folder, schemas.struct_of(plate=schemas.TEXT))


def test_reads_protein_records_without_warehouse(spark, tmp_path):
    folder = write_input_folder(tmp_path, ["\N{BYTE ORDER MARK}" + VALID_DOCUMENT])
    [record] = read_proteins(spark, folder).collect()
    assert record.asDict(recursive=True) == VALID_RECORD | {
        "structure_type": None,
        "target": None,
    }
    (folder / "other.json").write_text("{}")
    with pytest.raises(KeyError, match="other.json has no 'proteins'"):
        read_proteins(spark, folder)


def test_json_validation_follows_spec(spark):
    template = '{"developability_metrics": {}, "theoretical_pi": %s}'
    cases = {
        "7": "ok",
        '7, "theoretical_pi": 8': "ok",
        **dict.fromkeys(["NaN", "07", "7,"], "invalid_json"),
    }
    validated_df = validate_documents(
        protein_files(
            spark, *('{"proteins": [%s]}' % (template % text) for text in cases)
        )
    )
    assert [
        row.status for row in validated_df.orderBy("file_id").select("status").collect()
    ] == list(cases.values())


@pytest.mark.parametrize("read", [csv_from_folder, json_from_folder, read_parquet])
def test_missing_and_empty_inputs_fail(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, tmp_path / "nothing")
    with pytest.raises(ValueError, match="empty"):
        read(spark, tmp_path)
