"""Exact search for proteins at edit distance 1, without pairwise sequence comparison.

Two sequences are one edit apart if they match the same single-wildcard pattern, where the wildcard
matches a residue in the longer sequence and a residue or a gap in the other. Generating every pattern
would take one row per residue, so a blocking pass runs first: each sequence is split into segments of
about sqrt(length) residues, and a segment is expanded only if another sequence shares its entire prefix
and suffix. A pattern matches at most 21 distinct sequences, so groups stay small. Sequences are
deduplicated first, so each is processed once regardless of how many proteins share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.binding.affinity import filter_valid_affinity
from assaylake.functions.nulls import all_not_null
from assaylake.functions.numbers import geometric_mean
from assaylake.functions.properties import is_valid
from assaylake.jobs import job
from assaylake.operators.components import connected_components
from assaylake.operators.frames import spread, with_columns_computed_once, with_suffix
from assaylake.operators.joins import many_to_many_join, skew_safe_join
from assaylake.sources.scratch import materialize
from assaylake.sources.tables import read_table, read_tables

PAIR_SIDE_COLUMNS = ("protein_id", "residue", "affinity")


def select_protein_sequences(catalog: DataFrame) -> DataFrame:
    """Return one `sequence` per protein: the alphabetically first that contains only standard amino acids."""
    valid_proteins = catalog.filter(all_not_null("protein_id") & is_valid("sequence"))
    return valid_proteins.groupBy("protein_id").agg(F.min("sequence").alias("sequence"))


def find_point_mutations(catalog: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return all protein pairs that differ by one substitution, with the ratio of their mean affinities."""
    proteins, sequences = _assign_sequence_ids(catalog)
    affinities = materialize(_with_mean_affinity(proteins, experiments)).frame
    pairs = _find_substitutions(sequences)
    for side in "ab":
        pairs = many_to_many_join(
            materialize(pairs).frame, with_suffix(affinities, side), [f"number_{side}"]
        )
    side_structs = [
        F.struct(*(F.col(f"{name}_{side}").alias(name) for name in PAIR_SIDE_COLUMNS))
        for side in "ab"
    ]
    first = F.least(*side_structs)
    second = F.greatest(*side_structs)
    return pairs.select(
        first["protein_id"].alias("protein_a"),
        second["protein_id"].alias("protein_b"),
        "position",
        first["residue"].alias("residue_a"),
        second["residue"].alias("residue_b"),
        F.try_divide(second["affinity"], first["affinity"]).alias("affinity_ratio"),
    )


def compute_substitution_effects(
    catalog: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Compute the effect on affinity of replacing `residue_a` with `residue_b`, for each amino acid pair.

    Aggregates over pairs of distinct sequences, so a sequence shared by many proteins gets no extra weight.
    `affinity_ratio` is the geometric mean over the pairs with both affinities measured.
    """
    proteins, sequences = _assign_sequence_ids(catalog)
    by_sequence = _with_mean_affinity(proteins, experiments).groupBy("number")
    affinities = by_sequence.agg(F.avg(F.log("affinity")).alias("log"))
    pairs = _find_substitutions(sequences)
    for side in "ab":
        pairs = skew_safe_join(
            pairs, with_suffix(affinities, side), [f"number_{side}"], "left"
        )
    log_ratio = F.col("log_b") - F.col("log_a")
    return pairs.groupBy("residue_a", "residue_b").agg(
        F.count("*").alias("n_pairs"),
        F.count(log_ratio).alias("n_measured"),
        F.exp(F.avg(log_ratio)).alias("affinity_ratio"),
        F.exp(F.max(F.abs(log_ratio))).alias("largest_fold"),
    )


def cluster_families(catalog: DataFrame) -> DataFrame:
    """Assign each protein to a family: its connected component in the graph of sequences one edit apart."""
    proteins, sequences = _assign_sequence_ids(catalog)
    sequence_ids = F.col("members.number")
    patterns = _find_shared_patterns(sequences, with_gaps=True)
    edges = patterns.select(
        F.explode(sequence_ids).alias("a"), F.array_min(sequence_ids).alias("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "number")
    members = skew_safe_join(proteins, components, ["number"], "left").select(
        "protein_id", F.coalesce("component", "number").alias("component")
    )
    families = members.groupBy("component").agg(
        F.min("protein_id").alias("family_id"), F.count("*").alias("family_size")
    )
    return skew_safe_join(members, families, ["component"]).drop("component")


def _with_mean_affinity(proteins: DataFrame, experiments: DataFrame) -> DataFrame:
    mean = geometric_mean(F.col("affinity")).alias("affinity")
    return proteins.join(
        filter_valid_affinity(experiments).groupBy("protein_id").agg(mean),
        "protein_id",
        "left",
    )


def _find_substitutions(sequences: DataFrame) -> DataFrame:
    """Return the IDs, `position` and residues of sequences one substitution apart, with `residue_a < residue_b`."""
    return (
        _find_shared_patterns(sequences, with_gaps=False)
        .select(
            "position", "members", F.inline("members").alias("number_a", "residue_a")
        )
        .select(
            "position",
            "number_a",
            "residue_a",
            F.inline("members").alias("number_b", "residue_b"),
        )
        .filter(F.col("residue_a") < F.col("residue_b"))
    )


def _assign_sequence_ids(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return proteins with their sequence ID (`number`), and the distinct sequences (`letters`) keyed by that ID."""
    hashed = select_protein_sequences(catalog).withColumn(
        "digest", _digest(F.col("sequence"))
    )
    deduped = spread(hashed.select("digest", "sequence").distinct(), "digest")
    # Each residue is one byte, and binary substrings avoid scanning characters from the start of the string.
    encoded = F.col("sequence").cast("binary").alias("letters")
    sequences = materialize(
        deduped.select(
            "digest", encoded, F.monotonically_increasing_id().alias("number")
        )
    ).frame
    proteins = skew_safe_join(
        hashed.select("protein_id", "digest"),
        sequences.select("digest", "number"),
        ["digest"],
    )
    return proteins.drop("digest"), sequences.drop("digest")


def _find_shared_patterns(sequences: DataFrame, with_gaps: bool) -> DataFrame:
    """Return the wildcard `position` and the `members` of each pattern that matches multiple sequences.

    Each member holds a sequence ID (`number`) and its `residue` at the wildcard. With `with_gaps`, a sequence
    also matches patterns one residue longer than itself, where the wildcard represents a gap.
    """
    gap = F.col("gap")
    length = F.col("length")
    width = F.col("width")
    start = F.col("start")
    segment_length = F.least(width, length - start)
    prefix = F.substring("letters", 1, start)
    suffix = F.substring("letters", start + segment_length - gap + 1, length)

    def with_length_and_width(df: DataFrame) -> DataFrame:
        with_length = df.withColumn("length", F.length("letters") + gap)
        return with_length.withColumn("width", F.ceil(F.sqrt(length)).cast("int"))

    segments = (
        with_length_and_width(
            sequences.withColumn("gap", F.explode(F.lit([0, 1] if with_gaps else [0])))
        )
        .withColumn("start", F.explode(F.sequence(F.lit(0), length - 1, width)))
        .select(
            "number", "gap", "start", F.xxhash64(length, prefix, suffix).alias("hint")
        )
    )
    # The 64-bit hash is only a blocking key: a collision adds a little work below but cannot cause a false match.
    shared_keys = (
        segments.groupBy("hint")
        .agg(((F.count("*") > 1) & (F.min(gap) == 0)).alias("recurs"))
        .filter("recurs")
    )
    candidates = skew_safe_join(
        segments, materialize(shared_keys).frame, ["hint"], "left_semi"
    )
    segment_contents = with_columns_computed_once(
        with_length_and_width(candidates.join(sequences, "number", "left")),
        surroundings=_digest(F.concat(prefix, suffix)),
        inside=F.substring("letters", start + 1, segment_length - gap),
    )

    wildcard_pos = F.col("place")
    remainder = F.concat(
        F.substring("inside", 1, wildcard_pos - 1),
        F.substring("inside", wildcard_pos + 1 - gap, width),
    )
    member = F.struct(
        "number",
        F.substring("inside", wildcard_pos, 1 - gap).cast("string").alias("residue"),
    )
    return (
        segment_contents.withColumn(
            "place", F.explode(F.sequence(F.lit(1), segment_length))
        )
        .groupBy(
            "surroundings",
            (start + wildcard_pos).alias("position"),
            remainder.alias("rest"),
        )
        .agg(F.collect_list(member).alias("members"))
        .filter(F.size("members") > 1)
        .select("position", "members")
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


@job
def point_mutation_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all protein pairs that differ by one substitution and report its effect on affinity."""
    return find_point_mutations(
        *read_tables(spark, data_dir, "protein_info", "protein_binding")
    )


@job
def variant_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster proteins into variant families connected by single-residue edits."""
    return cluster_families(read_table(spark, data_dir, "protein_info"))


@job
def substitution_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean effect of each amino acid substitution on affinity across all variants."""
    return compute_substitution_effects(
        *read_tables(spark, data_dir, "protein_info", "protein_binding")
    )
