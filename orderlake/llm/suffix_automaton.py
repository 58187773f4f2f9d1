"""Suffix automaton for one shard of passages, pruned to repeated word sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence


class RepeatAutomaton:
    """Accepts exactly the sequences that occur at least twice in the given passages.

    Built online in linear time and space (Blumer et al., 1985). Each state represents all sequences
    with the same set of end positions and stores the length of the longest. Its suffix link points
    to the longest suffix with a larger set of end positions.
    """

    def __init__(self, passages: Iterable[tuple[Sequence[bytes], int]]):
        """Build the automaton from ``(words, occurrence_count)`` pairs."""
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        end_counts, state = [], 0
        for passage_index, (words, occurrence_count) in enumerate(passages):
            for word in words:
                state = self._extend(state, word)
                end_counts.append((state, occurrence_count))
            # A unique separator prevents matches from crossing passage boundaries.
            state = self._extend(state, passage_index)
        self._keep_repeats(end_counts)

    def matching_statistics(self, words: Iterable[bytes]) -> list[int]:
        """Return the length of the longest accepted sequence ending at each word."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        statistics, state, match_length = [], 0, 0
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            statistics.append(match_length)
        return statistics

    def _extend(self, state: int, symbol: Hashable) -> int:
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        new_state = len(transitions)
        transitions.append({})
        links.append(0)
        lengths.append(lengths[state] + 1)
        while (
            state >= 0
            and (target := transitions[state].setdefault(symbol, new_state))
            == new_state
        ):
            state = links[state]
        if state < 0:
            return new_state
        if lengths[target] == lengths[state] + 1:
            links[new_state] = target
            return new_state
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        links[target] = links[new_state] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = links[state]
        return new_state

    def _keep_repeats(self, end_counts: Iterable[tuple[int, int]]) -> None:
        """Propagate occurrence counts along suffix links and prune states that do not repeat."""
        counts = [0] * len(self._moves)
        for state, occurrence_count in end_counts:
            counts[state] = occurrence_count
        longest_first = sorted(
            range(1, len(counts)), key=self._lengths.__getitem__, reverse=True
        )
        for state in longest_first:
            counts[self._links[state]] += counts[state]
        retained_states = [
            state for state, count in enumerate(counts) if count > 1 or not state
        ]
        new_ids = {state: i for i, state in enumerate(retained_states)}
        self._moves = [
            {
                word: new_ids[target]
                for word, target in self._moves[state].items()
                if counts[target] > 1
            }
            for state in retained_states
        ]
        self._links = [new_ids.get(self._links[state], -1) for state in retained_states]
        self._lengths = [self._lengths[state] for state in retained_states]
