"""Suffix automaton over a word sequence, following Blumer et al. (1985)."""

from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    """Recognizes every substring of ``words``, with at most two states per word.

    A state represents the substrings that share the same end positions. It stores the length of the longest,
    the first end position, and a suffix link to the state of their next shorter suffix.
    """

    def __init__(self, words: Iterable[Hashable], origin: int = 0):
        """Build the automaton, numbering positions so that the first word is at ``origin``."""
        transitions = [{}]
        suffix_links = [-1]
        lengths = [0]
        first_ends = [origin]
        self._edges = transitions
        self._links = suffix_links
        self._lengths = lengths
        self._first_ends = first_ends
        last_state = 0
        for prefix_length, word in enumerate(words, 1):
            state, last_state = last_state, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(prefix_length)
            first_ends.append(origin + prefix_length)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last_state
                state = suffix_links[state]
            if state >= 0:
                suffix_links[last_state] = self._state_of_exactly(state, word)

    def matching_statistics(
        self, words: Iterable[Hashable], max_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (length, first end position) of the longest match ending at each word, capped at ``max_length``."""
        transitions = self._edges
        suffix_links = self._links
        lengths = self._lengths
        first_ends = self._first_ends
        state = match_length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            state = transitions[state].get(word, 0)
            if match_length < max_length:
                match_length += state > 0
            elif lengths[suffix_links[state]] >= max_length:
                state = suffix_links[state]
            yield match_length, first_ends[state]

    def _state_of_exactly(self, state: int, word: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning a state if needed."""
        transitions = self._edges
        suffix_links = self._links
        lengths = self._lengths
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        self._first_ends.append(self._first_ends[target])
        suffix_links[target] = clone
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = suffix_links[state]
        return clone
