"""Byte-pair encoding by dynamic programming over a table of the last token of every prefix.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*: running BPE
on the pair's characters alone yields the same two tokens. The encoding of a prefix therefore ends in the
unique token that matches there and is compatible with the last token of the preceding prefix. Backtracking
through the table from the end gives the full encoding without applying any merges.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd

from kindred.llm.arrays import sizes_to_offsets

# Token id for out-of-vocabulary characters. As an index, it selects the trailing sentinel of each lookup table.
UNKNOWN = -1
CODE_POINT_BITS = 21
# Strings are processed in a vectorized batch, unless they are long enough that a sequential scan is cheaper.
# These are the costs of one batch step and of starting a sequential scan, in sequentially scanned characters.
STEP_COST, START_COST = 150, 1000


class AhoCorasickAutomaton:
    """An Aho-Corasick automaton that lists the tokens ending at each character, longest first."""

    def __init__(self, tokens: Mapping[str, int], n_ids: int):
        prefixes = [
            "",
            *sorted(
                {piece[:end] for piece in tokens for end in range(1, len(piece) + 1)}
            ),
        ]
        prefix_to_state = {prefix: state for state, prefix in enumerate(prefixes)}

        def lookup_longest_suffix(
            text: str, lookup: Mapping[str, int], default: int
        ) -> int:
            return next(
                (lookup[text[i:]] for i in range(len(text)) if text[i:] in lookup),
                default,
            )

        # The edge at index i leads to state i + 1.
        self._edges = pd.Index(
            [
                prefix_to_state[prefix[:-1]] << CODE_POINT_BITS | ord(prefix[-1])
                for prefix in prefixes[1:]
            ]
        )
        self._fallback = np.array(
            [
                lookup_longest_suffix(prefix[1:], prefix_to_state, 0)
                for prefix in prefixes
            ]
        )
        self.longest = np.array(
            [lookup_longest_suffix(prefix, tokens, UNKNOWN) for prefix in prefixes],
            np.int32,
        )
        self.next_shorter = np.full(n_ids + 1, UNKNOWN, np.int32)
        self.next_shorter[list(tokens.values())] = [
            lookup_longest_suffix(piece[1:], tokens, UNKNOWN) for piece in tokens
        ]

    def advance(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Advance each state by one character, following failure links where no edge matches."""
        next_states = (
            self._edges.get_indexer(states << CODE_POINT_BITS | code_points) + 1
        )
        unmatched = np.flatnonzero((next_states == 0) & (states != 0))
        if len(unmatched):
            next_states[unmatched] = self.advance(
                self._fallback[states[unmatched]], code_points[unmatched]
            )
        return next_states

    def matches_along(self, code_points: np.ndarray) -> list[np.ndarray]:
        """Return arrays of the longest token ending at each position of a string, the second longest, and so on."""
        # A state depends only on the last few characters, so advance all positions at once until they converge.
        states = np.zeros(len(code_points) + 1, np.int64)
        while (
            (next_states := self.advance(states[:-1], code_points)) != states[1:]
        ).any():
            states[1:] = next_states
        matches = [self.longest[states[1:]]]
        while ((shorter := self.next_shorter[matches[-1]]) != UNKNOWN).any():
            matches.append(shorter)
        return matches


class TokenPairChecker:
    """Checks whether two adjacent tokens are compatible by replaying their merge histories."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        self._n_ids = len(scores)
        merges = {
            ids[piece[:split]] * self._n_ids + ids[piece[split:]]: scores[token]
            for piece, token in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._merges = pd.Index(list(merges), dtype=np.int64)
        self._merge_scores = np.array([*merges.values(), -np.inf], np.float32)

        piece_scores = {piece: float(scores[token]) for piece, token in ids.items()}
        histories = {piece: _merge_history(piece, piece_scores) for piece in ids}
        # A piece is unreachable if running BPE on its own characters does not produce it.
        self.usable = {
            piece: ids[piece]
            for piece, history in histories.items()
            if history[-1][1] == piece
        }
        stages = [stage for history in histories.values() for stage in history]
        self._first_stage = np.zeros(self._n_ids, np.int64)
        self._first_stage[list(ids.values())] = sizes_to_offsets(
            np.array(list(map(len, histories.values())))
        )[:-1]
        self._next_score = np.array([score for score, _, _ in stages], np.float32)
        self._left_edge = np.array([ids[first] for _, first, _ in stages], np.int32)
        self._right_edge = np.array([ids[last] for _, _, last in stages], np.int32)

    def holds(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs where no merge crosses the boundary before both tokens are complete."""
        pair_indices, pairs = pd.factorize(left.astype(np.int64) * self._n_ids + right)
        compatible = np.ones(len(pairs), bool)
        active = np.flatnonzero(pairs >= 0)
        left_stage = self._first_stage[pairs[active] // self._n_ids]
        right_stage = self._first_stage[pairs[active] % self._n_ids]
        while len(active):
            boundary_pairs = (
                self._right_edge[left_stage].astype(np.int64) * self._n_ids
                + self._left_edge[right_stage]
            )
            boundary_score = self._merge_scores[
                self._merges.get_indexer(boundary_pairs)
            ]
            left_score = self._next_score[left_stage]
            right_score = self._next_score[right_stage]
            # Break score ties in favour of the leftmost merge.
            merged = (boundary_score > left_score) & (boundary_score >= right_score)
            compatible[active[merged]] = False
            pending = ~merged & (np.maximum(left_score, right_score) > -np.inf)
            active = active[pending]
            left_stage = (left_stage + (left_score >= right_score))[pending]
            right_stage = (right_stage + (left_score < right_score))[pending]
        return compatible[pair_indices]


class PrefixTableEncoder:
    """A BPE encoder over the vocabulary ``ids``, where higher-scoring merges take priority."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        if not set("".join(ids)) <= ids.keys():
            raise ValueError("every character of a piece must be a piece itself")
        self._compatibility = TokenPairChecker(ids, scores)
        self._automaton = AhoCorasickAutomaton(self._compatibility.usable, len(scores))
        self._lengths = np.ones(len(scores) + 1, np.int64)
        self._lengths[list(ids.values())] = list(map(len, ids))

    def encode(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty strings, returning the token ids and the index of each token's last character."""
        starts, sizes = offsets[:-1], np.diff(offsets)
        longest_first = np.argsort(-sizes)
        costs = sizes_to_offsets(
            sizes[longest_first] + START_COST
        ) + STEP_COST * np.append(sizes[longest_first], 0)
        sequential, batched = np.split(longest_first, [costs.argmin()])
        table = np.empty(len(code_points), np.int32)
        self._fill_side_by_side(table, code_points, starts[batched], sizes[batched])
        for start, end in zip(offsets[sequential], offsets[sequential + 1]):
            table[start:end] = self._table_of(code_points[start:end])

        is_token_end = np.zeros(len(code_points), bool)
        positions = offsets[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._lengths[table[positions]]
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
        return table[is_token_end], np.flatnonzero(is_token_end)

    def _fill_side_by_side(
        self,
        table: np.ndarray,
        code_points: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        states = np.zeros(len(starts), np.int64)
        for step, n_active in enumerate(
            np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))
        ):
            positions = starts[:n_active] + step
            states = self._automaton.advance(states[:n_active], code_points[positions])
            tokens = self._automaton.longest[states]
            while len(positions):
                table[positions] = tokens
                # Skip the compatibility check if the token spans the whole prefix or is the last remaining match.
                lengths = self._lengths[tokens]
                needs_check = (lengths > 1) & (lengths <= step)
                positions = positions[needs_check]
                tokens = tokens[needs_check]
                incompatible = ~self._compatibility.holds(
                    table[positions - lengths[needs_check]], tokens
                )
                positions = positions[incompatible]
                tokens = self._automaton.next_shorter[tokens[incompatible]]

    def _table_of(self, code_points: np.ndarray) -> list[int]:
        """Build the prefix table for one long string, checking all adjacent matches in bulk before the scan."""
        matches = self._automaton.matches_along(code_points)
        incompatible_pairs = set()
        for tokens in matches:
            lengths = self._lengths[tokens]
            ends = np.flatnonzero(
                (lengths > 1) & (lengths <= np.arange(len(code_points)))
            )
            left_ends, right_tokens = ends - lengths[ends], tokens[ends]
            adjacent_pairs = [
                pd.unique(left_tokens[left_ends].astype(np.int64) << 32 | right_tokens)
                for left_tokens in matches
            ]
            left, right = np.divmod(np.concatenate(adjacent_pairs), 1 << 32)
            incompatible = ~self._compatibility.holds(left, right)
            incompatible_pairs.update(
                zip(left[incompatible].tolist(), right[incompatible].tolist())
            )

        table = []
        for position, token in enumerate(matches[0].tolist()):
            while (length := self._lengths.item(token)) <= position and (
                table[-length],
                token,
            ) in incompatible_pairs:
                token = self._automaton.next_shorter.item(token)
            table.append(token)
        return table


def _merge_history(
    piece: str, piece_scores: Mapping[str, float]
) -> list[tuple[float, str, str]]:
    """Run BPE on ``piece`` and return (next merge score, first symbol, last symbol) for each stage."""
    symbols, history = list(piece), []
    while True:
        scores = [
            piece_scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
        ]
        best_score = max(scores, default=-np.inf)
        history.append((best_score, symbols[0], symbols[-1]))
        if best_score == -np.inf:
            return history
        i = scores.index(best_score)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
