"""Exposure by tissue and payload with subtotals, using exact distinct counts and medians.

Spark's `cube` would replicate every row for each grouping set and again for each distinct count, and
its exact median would collect all values for the grand total in one task. Instead, each metric is
computed separately and expanded to the grouping sets as late as possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.numbers import is_finite
from assaylake.jobs import job
from assaylake.operators.aggregates import side_by_side
from assaylake.operators.medians import COARSE, exact_medians, logarithmic_cell
from assaylake.schemas import CONCENTRATION
from assaylake.sources.scratch import materialize
from assaylake.sources.tables import read_table

DIMENSIONS = ("tissue", "payload")
GROUPING_SETS = {
    "tissue_payload": DIMENSIONS,
    "tissue": ("tissue",),
    "payload": ("payload",),
    "total": (),
}
GROUP = ("level", *DIMENSIONS)


def compute_subtotals(measurements: DataFrame) -> DataFrame:
    """Aggregate measurements over each of the `GROUPING_SETS`.

    Returns the row count, distinct protein and mouse counts, and the mean and median finite concentration.
    """
    df = measurements.withColumn(
        "value", F.when(is_finite(CONCENTRATION), F.col(CONCENTRATION))
    )
    histogram = materialize(_build_histogram(df)).frame
    mean = F.try_divide(F.sum("total"), F.sum("size")).alias("mean")
    means = histogram.groupBy(*GROUP).agg(F.sum("n_rows").alias("n_observations"), mean)
    # Only proteins benefit from `distinct`: per tissue and payload, a protein has many rows and a mouse about one.
    protein_counts = _count_distinct_per_group(
        df.select(*DIMENSIONS, "protein_id").distinct(), "protein_id", "n_proteins"
    )
    mouse_counts = _count_distinct_per_group(df, "mouse_id", "n_mice")
    expanded_df = df.select(
        F.inline(_expand_grouping_sets(F.struct(*DIMENSIONS))), "value"
    )
    medians = exact_medians(
        expanded_df, GROUP, "value", histogram=histogram.filter("size > 0")
    )
    grand_total = measurements.sparkSession.range(0, 1, 1, 1).select(
        F.lit("total").alias("level")
    )
    return side_by_side(
        GROUP, means, protein_counts, mouse_counts, medians, grand_total
    ).select(
        *GROUP,
        *(
            F.zeroifnull(name).alias(name)
            for name in ("n_observations", "n_proteins", "n_mice")
        ),
        F.col("mean").alias("mean_concentration"),
        F.col("median").alias("median_concentration"),
    )


def _build_histogram(df: DataFrame) -> DataFrame:
    """Build a log-scale histogram of `value` per tissue and payload, then roll it up to every grouping set."""
    base_histogram = df.groupBy(
        *DIMENSIONS, logarithmic_cell(F.col("value"), COARSE).alias("cell")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count("value").alias("size"),
        F.sum("value").alias("total"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    expanded_df = base_histogram.select(
        F.inline(_expand_grouping_sets(F.struct(*DIMENSIONS))),
        *base_histogram.columns[len(DIMENSIONS) :],
    )
    sums = (F.sum(name).alias(name) for name in ("n_rows", "size", "total"))
    return expanded_df.groupBy(*GROUP, "cell").agg(
        *sums, F.min("low").alias("low"), F.max("high").alias("high")
    )


def _expand_grouping_sets(cell: Column) -> Column:
    """Expand a (tissue, payload) struct into one group key per grouping set, with rolled-up dimensions set to null."""

    def build_group_key(level: str) -> Column:
        values = (
            cell[name] if name in GROUPING_SETS[level] else F.lit(None).cast("string")
            for name in DIMENSIONS
        )
        return F.struct(
            F.lit(level).alias("level"),
            *(value.alias(name) for value, name in zip(values, DIMENSIONS)),
        )

    return F.array(*map(build_group_key, GROUPING_SETS))


def _count_distinct_per_group(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Count distinct non-null values of `column` per group, sharing one shuffle across all grouping sets.

    Each value is reduced to the set of (tissue, payload) pairs it occurs in, which is bounded by the output size.
    Values with the same set are counted together before the sets are expanded to the grouping sets.
    """
    dimension_pairs = F.sort_array(F.collect_set(F.struct(*DIMENSIONS))).alias("cells")
    counts_by_set = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(dimension_pairs)
        .groupBy("cells")
        .count()
    )
    group_keys = F.array_distinct(
        F.flatten(F.transform("cells", _expand_grouping_sets))
    )
    return (
        counts_by_set.select(F.inline(group_keys), "count")
        .groupBy(*GROUP)
        .agg(F.sum("count").alias(output_col))
    )


@job
def exposure_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact exposure statistics by tissue and payload, with subtotals and a grand total."""
    return compute_subtotals(read_table(spark, data_dir, "in_vivo_measurements"))
