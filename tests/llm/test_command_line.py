from assaylake.llm.__main__ import main
from tests.helpers import read_rows


def test_cli_writes_job_output(spark, small_lab, tmp_path):
    main(
        [
            "exact_duplicate_groups",
            "--data-dir",
            small_lab,
            "--output-dir",
            str(tmp_path / "groups"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "groups")).count() == len(
        read_rows(small_lab, "documents")
    )
