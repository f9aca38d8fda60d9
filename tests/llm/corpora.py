"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = {
    "north": "th an er st ing ou wh ed".split(),
    "south": "ci ón ue ga mi lla os ez".split(),
    "east": "ко ра ни ст ов пр ым ще".split(),
}

# Column names that the operators use internally, included to catch name collisions.
CONFLICTING_COLUMNS = """kept score text_hash origin whole_row words classes node shard size length bits digest row block
    column_0 a.b count lot toxic""".split()

PYTHON_PLAN_NODES = ("Python", "Pandas", "Arrow", "ExistingRDD")


def prose(seed: int, n_words: int = 120, lang: str = "north") -> str:
    """Generate sentences in a synthetic language in which shorter words are more frequent."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choice([""] * 12 + [",", ".", ".\n"]) for word in words)


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows covering nulls, empty and very long texts, duplicate rows and duplicate ids."""
    return [
        (1, prose(1)),
        (1, prose(1)),
        (2, prose(1)),
        (2, prose(2)),
        (None, prose(2)),
        (None, prose(3)),
        (None, prose(3)),
        (4, None),
        (5, ""),
        (-6, " \t\n\v\f\r"),
        (7, "Ünï 語 🧬 a\x00b c d İ <|endoftext|>"),
        (2**62, prose(4, 40_000)),
    ]


def corpus(spark, rows, n_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang]) rows and append the `CONFLICTING_COLUMNS`."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array([(*row, "north")[2] for row in rows], pa.string()),
    }
    documents = spark.createDataFrame(pa.table(columns)).repartition(n_partitions)
    return documents.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_ids_and_texts(documents: DataFrame) -> Counter:
    """Count the (doc_id, text) pairs in a filter's output, asserting that the input columns are preserved."""
    rows = documents.collect()
    assert documents.columns == ["doc_id", "text", "lang", *CONFLICTING_COLUMNS]
    assert all(list(row[3:]) == CONFLICTING_COLUMNS for row in rows)
    return Counter(row[:2] for row in rows)
