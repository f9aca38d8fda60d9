"""A SentencePiece vocabulary as a table, with the weights that the Viterbi search uses to rank pieces.

In a unigram model, a piece's weight is its cost and a path's weight is the sum of those costs. BPE has no costs: it
repeatedly applies the best-ranked merge. However, if each segmentation's merges are sorted by rank and then position,
the greedy one has the lexicographically smallest list. A BPE piece's weight is therefore the merges that build it,
a path's weight is the merges of all its pieces, and the same search reproduces the BPE segmentation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE = "▁"

# A path step is bit-packed into one sortable integer: rank, position in the word, and a detail field. For merges, the
# detail orders those triggered directly by another. The piece itself is a step that ranks last, with its id as detail.
DETAIL_BITS = 28
POSITION_BITS = 12
ID_BITS = 20
PIECE_STEP = 1 << (ID_BITS + POSITION_BITS + DETAIL_BITS)


@dataclass(frozen=True)
class SentencePieceModel:
    """A vocabulary: the `scores` and `ids` of normal pieces, and the bytes that each id decodes to (`surfaces`).

    Out-of-vocabulary characters fall back to the 256 `byte_ids`, or to `unknown_id` if the model has no byte fallback.
    `normalize` applies the model's text normalization and replaces spaces with `SPACE`.
    """

    scores: Mapping[str, float]
    ids: Mapping[str, int]
    surfaces: Sequence[bytes]
    byte_ids: Sequence[int]
    unknown_id: int
    is_bpe: bool
    normalize: Callable[[str], str]

    @classmethod
    def load(cls, model_file: str) -> SentencePieceModel:
        """Load a `.model` file that has no user-defined symbols. All-integer scores (ranks) indicate a BPE model."""
        sp = SentencePieceProcessor(model_file=str(model_file))
        pieces = sp.id_to_piece(list(range(len(sp))))
        if len(pieces) > 2**ID_BITS:
            raise ValueError(f"A vocabulary may have {2**ID_BITS} pieces at most")
        special_checks = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
        ids = {
            piece: i
            for i, piece in enumerate(pieces)
            if not any(check(i) for check in special_checks)
        }
        scores = {piece: sp.get_score(piece_id) for piece, piece_id in ids.items()}
        byte_ids = [piece_id for piece_id in range(len(pieces)) if sp.is_byte(piece_id)]
        surfaces = [
            (
                piece.replace(SPACE, " ") if piece in ids else sp.decode([piece_id])
            ).encode()
            for piece_id, piece in enumerate(pieces)
        ]
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        is_bpe = all(score.is_integer() for score in scores.values())
        return cls(scores, ids, surfaces, byte_ids, sp.unk_id(), is_bpe, sp.normalize)

    def table(self) -> pa.Table:
        """Return each reachable `piece` with its `cost` and `steps`. Step positions are relative to the piece start."""
        ranks = {
            score: rank
            for rank, score in enumerate(
                sorted(set(self.scores.values()), reverse=True)
            )
        }
        merges_by_piece = {
            piece: self._merges(piece, ranks) if self.is_bpe else []
            for piece in self.ids
        }
        details = sorted(
            {detail for merges in merges_by_piece.values() for _, _, detail in merges}
        )
        ordinals = {detail: i for i, detail in enumerate(details)}
        rows = [
            {
                "piece": piece,
                "cost": -self.scores[piece],
                "steps": [
                    *(
                        (rank << POSITION_BITS | pos) << DETAIL_BITS | ordinals[detail]
                        for rank, pos, detail in merges
                    ),
                    PIECE_STEP | self.ids[piece],
                ],
            }
            for piece, merges in merges_by_piece.items()
            if not self.is_bpe or len(merges) == len(piece) - 1
        ]
        return pa.Table.from_pylist(rows)

    def _merges(
        self, piece: str, ranks: Mapping[float, int]
    ) -> list[tuple[int, int, tuple]]:
        """Return the merges that build `piece`. A merge that outranks its prerequisite sorts directly after it."""
        symbols = list(piece)
        merges = []
        anchor = (-1, 0)
        n_dependent = 0
        while candidates := [
            (ranks[self.scores[left + right]], pos, i)
            for i, ((left, right), pos) in enumerate(
                zip(pairwise(symbols), accumulate(map(len, symbols), initial=0))
            )
            if left + right in self.scores
        ]:
            rank, pos, i = min(candidates)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            anchor, n_dependent = (
                ((rank, pos), 0) if (rank, pos) > anchor else (anchor, n_dependent + 1)
            )
            merges.append((*anchor, (n_dependent, rank, pos - anchor[1])))
        return merges
