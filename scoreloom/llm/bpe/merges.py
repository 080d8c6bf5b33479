"""Apply BPE merge rules to symbol sequences and compute the lookahead needed for streaming."""

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np

from scoreloom.llm.batches import lengths_to_offsets, concat_ranges

# Sequences up to this length are merged in vectorised batches, longer ones individually via a heap.
_MATRIX_WIDTH = 48


class MergeList:
    """BPE merge rules ``(left, right, merged)`` over token ids, in priority order."""

    def __init__(
        self, rules: Sequence[tuple[int, int, int]], token_lengths: np.ndarray
    ) -> None:
        rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
        for rank, (left, right, _) in enumerate(rules):
            if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) >= rank:
                raise ValueError(f"merge {rank} uses a token that a later merge makes")
        self.token_lengths = token_lengths
        self.lookahead = compute_lookahead(rules, token_lengths.tolist())
        left, right, self._merged = np.array(rules, np.int64).reshape(-1, 3).T
        pairs = left << 32 | right
        order = np.argsort(pairs)
        self._no_rule = len(rules)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, self._no_rule).astype(np.int32)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise each non-empty sequence delimited by ``offsets``; return tokens and offsets."""
        tokens = symbols.copy()
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        counts = lengths.copy()
        for seq_id in np.flatnonzero(lengths > _MATRIX_WIDTH):
            merged = self._merge_long(
                symbols[starts[seq_id] : offsets[seq_id + 1]].tolist()
            )
            tokens[starts[seq_id] : starts[seq_id] + len(merged)], counts[seq_id] = (
                merged,
                len(merged),
            )

        # Each merge shortens a sequence by one, so it joins the batch for the next smaller width.
        max_width = min(lengths.max(initial=1), _MATRIX_WIDTH)
        seq_ids = np.zeros(0, np.intp)
        matrix = np.zeros((0, max_width), np.int32)
        ranks = np.zeros((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_seq_ids = np.flatnonzero(lengths == width)
            block = symbols[starts[new_seq_ids, None] + np.arange(width)]
            block_ranks = np.full(block.shape, self._no_rule, np.int32)
            block_ranks[:, :-1] = self._rank(block[:, :-1], block[:, 1:])
            seq_ids, matrix, ranks = map(
                np.concatenate,
                ((seq_ids, new_seq_ids), (matrix, block), (ranks, block_ranks)),
            )
            best_pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(seq_ids)), best_pos] == self._no_rule
            tokens[starts[seq_ids[done], None] + np.arange(width)] = matrix[done]
            counts[seq_ids[done]] = width
            seq_ids = seq_ids[~done]
            matrix, ranks = self._merge_once(
                matrix[~done], ranks[~done], best_pos[~done]
            )
        return tokens[concat_ranges(starts, counts)], lengths_to_offsets(counts)

    def _merge_once(
        self, matrix: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair per row. ``ranks`` holds the merge rank of each adjacent token pair."""
        rows = np.arange(len(matrix))
        width = matrix.shape[1] - 1
        matrix[rows, positions] = self._merged[ranks[rows, positions]]
        ranks[rows, positions] = self._no_rule
        keep_mask = np.arange(width + 1) != positions[:, None] + 1
        matrix, ranks = (
            array[keep_mask].reshape(len(rows), width) for array in (matrix, ranks)
        )
        for pair in (positions - 1, positions):
            row = np.flatnonzero((pair >= 0) & (pair < width - 1))
            ranks[row, pair[row]] = self._rank(
                matrix[row, pair[row]], matrix[row, pair[row] + 1]
            )
        return matrix, ranks

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._no_rule
        )

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one sequence using a linked list and a min-heap of pairs with lazy deletion."""
        sentinel = -1
        tokens = [sentinel, *symbols, sentinel]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))

        def get_rank(pos: int) -> int:
            return self._rank_of.get(
                tokens[pos] << 32 | tokens[next_pos[pos]], self._no_rule
            )

        heap = sorted((get_rank(pos), pos) for pos in range(len(symbols)))
        while heap[0][0] < self._no_rule:
            best_rank, pos = heapq.heappop(heap)
            if best_rank == get_rank(pos):
                tokens[pos], tokens[next_pos[pos]] = (
                    int(self._merged[best_rank]),
                    sentinel,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                heapq.heappush(heap, (get_rank(pos), pos))
                heapq.heappush(heap, (get_rank(prev_pos[pos]), prev_pos[pos]))
        return [token for token in tokens if token != sentinel]

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))


def compute_lookahead(
    rules: Sequence[tuple[int, int, int]], lengths: Sequence[int]
) -> int:
    """Return how many symbols must follow a token before further input can no longer change it.

    More input can only change the last stable token by merging it with its right neighbour. The
    resulting token can merge with the preceding one, but only by a later rule, so a change
    propagates left along a chain of rules of increasing rank (Berglund and van der Merwe, 2023).
    ``max_distance[t]`` is the farthest a change can have propagated when ``t`` is the first
    unstable token.
    """
    max_distance = [0] * len(lengths)
    for left, right, merged in rules:
        max_distance[left] = max(
            max_distance[left], max_distance[right] + lengths[left]
        )
        max_distance[merged] = max(max_distance[merged], max_distance[left])
    # The last symbol is also unstable, since it may turn out to end a word.
    return max(max_distance, default=0) + 1
