"""Filter out low-quality, toxic and duplicate documents, then pack the rest into training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes all of `docs`. Only the toxicity stage reads additional input:
its training examples in `sf_dir`. The four filters preserve all columns of `docs`, regardless of their names.
Null text is treated as empty, rows with a null id are processed normally, the deduplication stages keep one of
each set of identical rows, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaylake.llm import queries
from assaylake.llm.exact_dedup import drop_exact_duplicates
from assaylake.llm.packing import pack_documents
from assaylake.llm.quality import drop_low_quality
from assaylake.llm.simhash import drop_near_duplicates
from assaylake.llm.tokens import vocabulary_file
from assaylake.llm.toxicity import drop_toxic, train_toxicity_model
from assaylake.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short (including null or empty), repetitive, or atypical for their language."""
    return drop_low_quality(docs)


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in `sf_dir`.

    All rows are kept if there are no toxic training examples.
    """
    model = train_toxicity_model(
        queries.read_corpus(spark, sf_dir), queries.read_corpus(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id (exactly one on a tie)."""
    return drop_exact_duplicates(docs, queries.DEDUP_KEEP_POLICY)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash near-duplicate cluster (exactly one on a tie)."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document, or each chunk of a long document, to a training sequence."""
    return pack_documents(
        docs, vocabulary_file(queries.TOKENIZER), queries.CONTEXT_TOKENS, queries.END_ID
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_harmless),
    ("exact_dedup", keep_one_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory for the next stage."""
    docs = queries.read_corpus(spark, sf_dir)
    previous = None
    for _, stage in STAGES:
        materialized = materialize(stage(spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = materialized.frame, materialized
    return docs
