"""A generalised suffix automaton over word ids (Blumer et al., "Complete Inverted Files", 1987)."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

# The id for out-of-vocabulary words. Also used as the separator between texts.
UNKNOWN = 0

_LANE_SIZE = 64


class SuffixAutomaton(NamedTuple):
    """An automaton that accepts every word n-gram of the sequences it was built from. State 0 is the initial state.

    ``moves`` holds the sorted transition keys ``state << 32 | word_id``, and ``targets`` their target states.
    ``depth`` is the length of a state's longest n-gram. ``link`` is its suffix link: the state of its longest suffix
    that also occurs elsewhere.
    """

    moves: np.ndarray
    targets: np.ndarray
    link: np.ndarray
    depth: np.ndarray

    @classmethod
    def of(cls, sequences: Iterable[Sequence[int]]) -> "SuffixAutomaton":
        """Build the automaton in linear time. The word ids in use must be contiguous and start at 1."""
        transitions: list[dict[int, int]] = [{}]
        link, depth = [-1], [0]

        def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
            transitions.append(outgoing)
            link.append(suffix_link)
            depth.append(length)
            return len(transitions) - 1

        def get_or_clone_target(state: int, word_id: int) -> int:
            """Return the target of an existing transition, cloning it if it also represents longer n-grams."""
            target = transitions[state][word_id]
            if depth[target] == depth[state] + 1:
                return target
            link[target] = clone = add_state(
                dict(transitions[target]), link[target], depth[state] + 1
            )
            while state >= 0 and transitions[state].get(word_id) == target:
                transitions[state][word_id] = clone
                state = link[state]
            return clone

        def extend(state: int, word_id: int) -> int:
            if word_id in transitions[state]:
                return get_or_clone_target(state, word_id)
            new_state = add_state({}, 0, depth[state] + 1)
            while state >= 0 and word_id not in transitions[state]:
                transitions[state][word_id] = new_state
                state = link[state]
            if state >= 0:
                link[new_state] = get_or_clone_target(state, word_id)
            return new_state

        for sequence in sequences:
            last_state = 0
            for word_id in sequence:
                last_state = extend(last_state, word_id)

        keys = np.fromiter(
            (
                state << 32 | word_id
                for state, outgoing in enumerate(transitions)
                for word_id in outgoing
            ),
            np.int64,
        )
        targets = np.fromiter(
            (target for outgoing in transitions for target in outgoing.values()),
            np.int32,
        )
        order = np.argsort(keys)
        return cls(
            keys[order],
            targets[order],
            np.array(link, np.int32),
            np.array(depth, np.int32),
        )

    def stream(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state after each word and the length of the longest match ending at that word.

        The scan is vectorised: evenly spaced cursors advance in lockstep, one per lane. A cursor that enters the next
        lane has more context, so it overwrites the results there until it reaches a length that already agrees.
        """
        states = np.zeros(len(word_ids), np.int64)
        lengths = np.full(len(word_ids), -1)
        positions = np.arange(0, len(word_ids), _LANE_SIZE)
        state = length = np.zeros(len(positions), np.int64)
        while len(positions):
            state, length = self._advance(state, length, word_ids[positions])
            is_active = (lengths[positions] != length) & (positions + 1 < len(word_ids))
            states[positions], lengths[positions] = state, length
            positions = positions[is_active] + 1
            state = state[is_active]
            length = length[is_active]
        return states, lengths

    def _advance(
        self, state: np.ndarray, length: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word, following suffix links until a transition exists."""
        next_state, next_length = np.zeros((2, len(word_ids)), np.int64)
        is_known = word_ids != UNKNOWN
        # The initial state has a transition for every word, and these sort first, so they can be indexed directly.
        next_state[is_known], next_length[is_known] = (
            self.targets[word_ids[is_known] - 1],
            1,
        )
        pending = np.flatnonzero(is_known & (state > 0))
        state, length = state[pending], length[pending]
        while len(pending):
            keys = state << 32 | word_ids[pending]
            indices = np.searchsorted(self.moves, keys, "right") - 1
            found = self.moves[indices] == keys
            next_state[pending[found]], next_length[pending[found]] = (
                self.targets[indices[found]],
                length[found] + 1,
            )
            retry = ~found & (self.link[state] > 0)
            pending = pending[retry]
            state = self.link[state[retry]].astype(np.int64)
            length = self.depth[state]
        return next_state, next_length
