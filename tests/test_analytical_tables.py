"""Test the three analytical tables on small examples that can be verified by hand."""

import pytest
from pyspark.sql import functions as F
from assaylake.operators.lineage import tag_run
from tests.helpers import frame


def measurements(spark, *rows):
    return frame(spark, "in_vivo_measurements", list(rows))


def test_tag_run_replaces_or_appends_run_id_column(spark):
    run_id = 42
    assert tag_run(spark.range(1), run_id).dtypes == [
        ("id", "bigint"),
        ("run_id", "int"),
    ]
    assert tag_run(
        spark.range(1).select(F.lit(-1).alias("run_id"), "id"), run_id
    ).first() == (run_id, 0)
    assert tag_run(spark.range(1), 2**40, "long").first().run_id == 2**40
    with pytest.raises(ValueError, match="does not fit"):
        tag_run(spark.range(1), 2**40)
    with pytest.raises(ValueError, match="run id"):
        tag_run(spark.range(1), None)
