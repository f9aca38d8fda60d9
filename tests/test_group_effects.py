"""Group weights are broadcast to avoid a shuffle when the number of groups is small."""

import pytest
from pyspark.sql import functions as F

from assaylake.models.group_effects import Term, fit_term
from assaylake.operators import joins
from tests.helpers import assert_same_rows, final_plan, settings


@pytest.mark.parametrize("few", [True, False])
def test_shuffles_only_when_group_count_exceeds_broadcast_limit(
    spark, monkeypatch, few
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 2 if few else 1)
    df = spark.range(200).selectExpr(
        "nullif(id % 2, 0) AS organ", "1D AS one", "4D AS label", "1D AS prediction"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        fitted_df = fit_term(
            df, Term(["organ"], ["one"], penalty=100), "label", F.lit(True)
        )
        assert ("Exchange hashpartitioning" not in final_plan(fitted_df)) == few
    assert_same_rows(fitted_df, [(organ, 1.0, 4.0, 2.5) for organ in (None, 1)] * 100)
