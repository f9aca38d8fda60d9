"""Exact token counts for every context limit, computed from a histogram of document lengths.

Documents are counted by token length before the shuffle. A corpus of T tokens has fewer than sqrt(2T) distinct
lengths, and cumulative sums in descending length order give all totals and truncation statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.frames import select_columns
from assaylake.llm.tokens import map_token_ids
from assaylake.operators.ordering import SLICE_COLUMN, with_running_total
from assaylake.sources.scratch import materialize

LENGTHS_PER_SLICE = 128


def length_histogram(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `n_documents` for each `length` in tokens.

    Texts are not truncated, null text is treated as empty, and duplicate rows are all counted.
    """

    def count_lengths(_: pa.RecordBatch, ids: pa.ListArray) -> pa.RecordBatch:
        return pa.record_batch(
            pc.value_counts(ids.value_lengths().cast(pa.int64())).flatten(),
            ["length", "count"],
        )

    counts = map_token_ids(
        select_columns(documents, "text"),
        tokenizer_file,
        count_lengths,
        "length long, count long",
    )
    return materialize(
        counts.groupBy("length").agg(F.sum("count").alias("n_documents"))
    ).frame


def context_limits(histogram: DataFrame, limits: Sequence[int] = ()) -> DataFrame:
    """Compute truncation statistics for a context of `length` tokens, for each observed length and each of `limits`.

    `n_longer` documents exceed the limit and contain `tokens_in_longer` tokens. Truncating them leaves
    `truncated_total` of the `total_tokens`. `quantile` is the fraction of `total_documents` that fit untruncated.
    Between two consecutive lengths, the truncated total grows by the shorter one's `n_longer` per additional token.
    """
    requested = histogram.limit(1).select(
        F.explode(F.lit(list(limits)).cast("array<bigint>")), F.lit(0)
    )
    counts = histogram.select("length", "n_documents").union(requested)
    counts = counts.groupBy("length").agg(F.sum("n_documents").alias("n_documents"))
    length = F.col("length")
    counts = counts.withColumns(
        {
            "n_tokens": length * F.col("n_documents"),
            "descending": -length,
            SLICE_COLUMN: -F.floor(length / LENGTHS_PER_SLICE),
        }
    )
    for value_column, cumulative_column, total_column in (
        ("n_documents", "n_longer", "total_documents"),
        ("n_tokens", "tokens_in_longer", "total_tokens"),
    ):
        running_totals = with_running_total(counts, [], "descending", value_column)
        counts = running_totals.withColumnsRenamed(
            {"total_before": cumulative_column, "group_total": total_column}
        )
    return counts.select(
        "length",
        "n_documents",
        "n_longer",
        "tokens_in_longer",
        (
            F.col("total_tokens")
            - F.col("tokens_in_longer")
            + length * F.col("n_longer")
        ).alias("truncated_total"),
        (
            (F.col("total_documents") - F.col("n_longer")) / F.col("total_documents")
        ).alias("quantile"),
        "total_documents",
        "total_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return, for each probability (`share`), the smallest `length` that covers at least that fraction of documents."""
    n_total = F.col("total_documents").cast("decimal(20, 0)")

    def compute_quantile(probability: float) -> Column:
        fraction = Fraction(str(probability))
        is_covered = (
            n_total - F.col("n_longer")
        ) * fraction.denominator >= n_total * fraction.numerator
        return F.struct(
            F.lit(float(probability)).alias("share"),
            F.min(F.when(is_covered, F.col("length"))).alias("length"),
        )

    quantiles = context_limits(histogram).agg(
        F.array(*map(compute_quantile, probabilities)).alias("quantiles")
    )
    return quantiles.select(F.inline("quantiles")).filter(F.col("length").isNotNull())
