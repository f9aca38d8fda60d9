"""Corpus operators exposed as `(spark, data_dir)` jobs with production settings.

`data_dir` holds `documents.parquet` (doc_id, text, lang, ...) and, for toxicity, `labels.parquet` (doc_id, toxic).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.exact_dedup import exact_duplicates
from assaylake.llm.frames import select_columns, text_or_empty
from assaylake.llm.language import identify_languages, train_language_model
from assaylake.llm.packing import pack_documents
from assaylake.llm.piece_coding import encode_documents
from assaylake.llm.pieces import SentencePieceModel
from assaylake.llm.quality import assess_quality
from assaylake.llm.sharding import shard_documents
from assaylake.llm.simhash import simhash_groups
from assaylake.llm.token_counts import context_limits, length_histogram
from assaylake.llm.tokens import vocabulary_file
from assaylake.llm.toxicity import score_toxicity, train_toxicity_model
from assaylake.session import tune_session
from assaylake.sources.tables import read_parquet, table_path

TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.7
CONTEXT_TOKENS = 4_096
END_ID = 1
COMMON_CONTEXT_LENGTHS = tuple(2**power for power in range(7, 18))
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
DEDUP_KEEP_POLICY = "largest"
N_SHARDS = 24


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    tune_session(spark)
    return read_parquet(spark, table_path(data_dir, table_name))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans. The quarter flagged `held_out` is excluded from training."""
    documents = read_corpus(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they decode back to the original text."""
    model = SentencePieceModel.load(vocabulary_file(PIECE_MODEL, tokenizer_dir))
    documents = select_columns(
        read_corpus(spark, data_dir), "doc_id", "text"
    ).withColumn("text_md5", F.md5(text_or_empty()))
    encoded = encode_documents(
        documents, model, carry=("doc_id", "text_md5"), with_decoded=True
    )
    round_trip = F.md5("decoded") == F.col("text_md5")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        round_trip.alias("round_trip"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels for the third flagged `held_out` are excluded from training."""
    documents = read_corpus(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = train_toxicity_model(
        documents, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    return simhash_groups(
        read_corpus(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    ).drop("text_hash")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences, splitting those that exceed the context length."""
    tokenizer_file = vocabulary_file(TOKENIZER, tokenizer_dir)
    return pack_documents(
        read_corpus(spark, data_dir), tokenizer_file, CONTEXT_TOKENS, END_ID
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count documents by token length, with each length's quantile and the tokens retained if truncated to it."""
    histogram = length_histogram(
        read_corpus(spark, data_dir), vocabulary_file(TOKENIZER, tokenizer_dir)
    )
    return context_limits(histogram, COMMON_CONTEXT_LENGTHS)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts where they fit."""
    shards = shard_documents(read_corpus(spark, data_dir), N_SHARDS)
    balance_by = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return shards.select(
        "doc_id", "size", "text_crc32", balance_by, "shard", "slot", grown_shard
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's repetition and distance from its language profile, and flag whether it passes."""
    return assess_quality(read_corpus(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size, marking the largest id in each group as the one to keep."""
    return exact_duplicates(read_corpus(spark, data_dir), DEDUP_KEEP_POLICY).drop(
        "text_hash"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
