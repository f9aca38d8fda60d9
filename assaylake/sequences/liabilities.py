"""Detect sequence liabilities: short motifs that are prone to chemical modification."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.nulls import all_not_null
from assaylake.jobs import job
from assaylake.operators.frames import ensure_parallelism
from assaylake.sources.tables import read_table

MOTIFS = {
    "glycosylation": "N[^P][ST]",
    "deamidation": "N[GS]",
    "isomerization": "D[GS]",
}


def find_liability_sites(catalog: DataFrame) -> DataFrame:
    """Return each distinct protein, motif and 1-based position, including overlapping matches.

    A single regex scans each sequence and captures up to three residues wherever a motif starts,
    so the cost is linear in sequence length and only the captures are matched against individual motifs.
    """
    normalized = F.translate("sequence", ascii_lowercase + " ", ascii_uppercase)
    scan_pattern = f"(?s)(?=(?={'|'.join(MOTIFS.values())})(...?)|)."
    captures = F.posexplode(
        F.regexp_extract_all(normalized, F.lit(scan_pattern), 1)
    ).alias("offset", "site")
    matches = F.array(
        *(
            F.when(F.col("site").rlike(rf"\A{pattern}"), name)
            for name, pattern in MOTIFS.items()
        )
    )
    return (
        ensure_parallelism(
            catalog.filter(all_not_null("protein_id", "sequence")).select(
                "protein_id", "sequence"
            )
        )
        .select("protein_id", captures)
        .filter(F.col("site") != "")
        .select(
            "protein_id",
            F.explode(matches).alias("motif"),
            (F.col("offset") + 1).alias("position"),
        )
        .filter(all_not_null("motif"))
        .distinct()
    )


@job
def sequence_liability_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate sequence motifs that put a protein's developability at risk."""
    return find_liability_sites(read_table(spark, data_dir, "protein_info"))
