"""Merge the token ids of a word that was too long for one lattice fold, so that chunking does not affect its ids.

A sequence of pieces is the BPE segmentation of its text if and only if the same holds for every adjacent pair. It is
therefore enough to re-tokenize a window around each chunk boundary, widening it until both end pieces are unchanged.
A unigram model has no such local check, so Viterbi decoding runs over the whole word, in linear time.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import lru_cache
from itertools import chain, groupby, pairwise

# Long words usually repeat a single pattern, so the same few spans occur at all their chunk boundaries.
SPAN_CACHE_SIZE = 1_024


class BoundaryMerger:
    """Re-tokenize across chunk boundaries using the `scores` and `ids` of a `SentencePieceModel`.

    Token ids missing from `ids` encode unknown characters, which no piece spans.
    """

    def __init__(
        self, scores: Mapping[str, float], ids: Mapping[str, int], is_bpe: bool
    ):
        self._scores = scores
        self._ids = ids
        self._is_bpe = is_bpe
        self._names = {token_id: piece for piece, token_id in ids.items()}
        self._split = (
            lru_cache(SPAN_CACHE_SIZE)(self._merged) if is_bpe else self._likeliest
        )

    def joined(self, chunks: Sequence[list[int]]) -> list[int]:
        """Return the token ids of a word, given the token ids of its `chunks`."""
        if not self._is_bpe:
            return self._split_again(list(chain.from_iterable(chunks)))
        word_ids = list(chunks[0])
        for chunk_ids in chunks[1:]:
            self._append(word_ids, chunk_ids)
        return word_ids

    def _append(self, word_ids: list[int], chunk_ids: list[int]) -> None:
        n_left = n_right = 1
        while True:
            window = word_ids[-n_left:] + chunk_ids[:n_right]
            retokenized = self._split_again(window)
            start_stable = n_left >= len(word_ids) or retokenized[0] == window[0]
            end_stable = n_right >= len(chunk_ids) or retokenized[-1] == window[-1]
            if start_stable and end_stable:
                word_ids[-n_left:] = retokenized + chunk_ids[n_right:]
                return
            n_left = n_left if start_stable else 2 * n_left
            n_right = n_right if end_stable else 2 * n_right

    def _split_again(self, ids: list[int]) -> list[int]:
        result = []
        for is_known, run in groupby(ids, self._names.__contains__):
            result += (
                map(self._ids.get, self._split("".join(map(self._names.get, run))))
                if is_known
                else run
            )
        return result

    def _merged(self, text: str) -> list[str]:
        def score_pairs(pieces: list[str]) -> list[float]:
            return [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(pieces)
            ]

        pieces = list(text)
        merge_scores = score_pairs(pieces)
        while (best_score := max(merge_scores, default=-math.inf)) > -math.inf:
            index = merge_scores.index(best_score)
            pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]
            affected = slice(max(index - 1, 0), index + 2)
            merge_scores[affected] = score_pairs(pieces[affected])
        return pieces

    def _likeliest(self, text: str) -> list[str]:
        max_piece_length = max(map(len, self._scores))
        best_paths = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            starts = (
                start
                for start in range(max(end - max_piece_length, 0), end)
                if text[start:end] in self._scores
            )
            best_paths.append(
                max(
                    (best_paths[start][0] + self._scores[text[start:end]], start)
                    for start in starts
                )
            )
        boundaries = [len(text)]
        while boundaries[-1]:
            boundaries.append(best_paths[boundaries[-1]][1])
        return [text[start:end] for start, end in pairwise(reversed(boundaries))]
