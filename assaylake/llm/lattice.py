"""The best split of each word into pieces, found in a lattice that is built by a join. Built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.pieces import DETAIL_BITS, ID_BITS, PIECE_STEP, SentencePieceModel

MAX_CHARACTER_BYTES = 4

# How much more an unknown character costs than the rarest piece of a unigram model.
UNKNOWN_PENALTY = 10


def segment_words(
    words: DataFrame, pieces: DataFrame, model: SentencePieceModel
) -> DataFrame:
    """The `ids` of each `word`, which is normalized, not empty and not repeated. `pieces` holds `model.table()`.

    Every substring up to the longest piece's length is joined to the pieces, of which there are a bounded number.
    The matches are the word's edges. They are grouped by word, which needs no shuffle if `words` are partitioned so,
    and folded in the order of their ends into the best path to each position.
    """
    start = F.col("start")
    end = F.col("end")
    longest = max(map(len, model.ids))
    substrings = (
        words.select("word", F.length("word").alias("n_chars"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.col("n_chars") - 1)))
        .withColumn(
            "end", F.explode(F.sequence(start + 1, F.least(start + longest, "n_chars")))
        )
        .withColumn("piece", F.substring("word", start + 1, end - start))
    )
    is_edge = F.col("steps").isNotNull() | (end == start + 1)
    matches = substrings.join(F.broadcast(pieces), "piece", "left").filter(is_edge)
    edges = matches.withColumn(
        "steps", F.coalesce("steps", _fallback_steps(F.col("piece"), model))
    )

    # Written out step by step, since a lambda would take this out of generated code.
    shift = F.shiftleft(start.cast("long"), DETAIL_BITS)
    shifted = F.array(
        *(
            F.get("steps", place) + shift
            for place in range(max(longest, MAX_CHARACTER_BYTES))
        )
    )
    cost = F.coalesce(
        "cost", F.lit(UNKNOWN_PENALTY - min(model.scores.values()))
    ).alias("cost")
    steps = F.slice(shifted, 1, F.size("steps")).alias("steps")
    edge = F.struct("end", "start", steps, *([] if model.is_bpe else [cost]))
    by_word = edges.select("word", edge.alias("edge")).groupBy("word")
    lattices = by_word.agg(F.sort_array(F.collect_list("edge")).alias("edges"))

    chosen = F.filter(
        _viterbi(F.col("edges"), model.is_bpe), lambda step: step >= PIECE_STEP
    )
    return lattices.select(
        "word",
        F.transform(chosen, lambda step: (step % 2**ID_BITS).cast("int")).alias("ids"),
    )


def _viterbi(edges: Column, is_bpe: bool) -> Column:
    """The steps of the best path. A path is its sorted steps, for a unigram model behind its cost; the least is best.

    The fold holds the `best` path to each position so far, and the `leading` one to the next. The last edge
    into a position is always its single character, which has no merges to sort in and settles that position.
    """

    def extended(state: Column, edge: Column, has_merges: bool) -> Column:
        path = state["best"][edge["start"]]
        if not is_bpe:
            steps = F.concat(path["steps"], edge["steps"])
            return F.struct(
                (path["cost"] + edge["cost"]).alias("cost"), steps.alias("steps")
            )
        return (
            F.sort_array(F.concat(path, edge["steps"]))
            if has_merges
            else F.concat(path, edge["steps"])
        )

    def folded(best: Column, leading: Column) -> Column:
        return F.struct(best.alias("best"), leading.alias("leading"))

    def relaxed(state: Column, edge: Column) -> Column:
        settled = F.array_append(
            state["best"], F.least(extended(state, edge, False), state["leading"])
        )
        contested = folded(
            state["best"], F.least(extended(state, edge, True), state["leading"])
        )
        return F.when(
            edge["end"] == edge["start"] + 1, folded(settled, no_path)
        ).otherwise(contested)

    no_steps = F.array().cast("array<bigint>")
    empty = (
        no_steps
        if is_bpe
        else F.struct(F.lit(0.0).alias("cost"), no_steps.alias("steps"))
    )
    no_path = F.when(F.lit(False), empty)
    winner = F.element_at(
        F.aggregate(edges, folded(F.array(empty), no_path), relaxed)["best"], -1
    )
    return winner if is_bpe else winner["steps"]


def _fallback_steps(character: Column, model: SentencePieceModel) -> Column:
    """The steps that spell a character which is no piece. A vocabulary holds its 256 byte pieces in order."""
    if not model.byte_ids:
        return F.array(F.lit(PIECE_STEP | model.unknown_id))
    steps = (
        F.conv(F.substring(F.hex(character), 2 * place + 1, 2), 16, 10).cast("long")
        + (PIECE_STEP | place << ID_BITS | model.byte_ids[0])
        for place in range(MAX_CHARACTER_BYTES)
    )
    return F.slice(F.array(*steps), 1, F.octet_length(character))
