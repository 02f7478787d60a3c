"""A generalized suffix automaton that accepts every token substring of a set of templates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A substring of `length` tokens shared by a text and a template. `end` and `template_end` are exclusive."""

    template: int
    end: int
    template_end: int
    length: int


class SuffixAutomaton:
    """A suffix automaton in which each state represents the substrings with the same end positions.

    For each state, `moves` holds its transitions and `longest` the length of its longest substring. `link` is
    the suffix link: the state of the longest suffix that also ends elsewhere. State 0 is the empty string.
    """

    def __init__(self, templates: Sequence[Sequence[int]]):
        self.templates = templates
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for tokens in templates:
            state = 0
            for token in tokens:
                state = self._extend(state, token)
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for template_id, tokens in enumerate(templates):
            for end, (state, _) in enumerate(self.matching_statistics(tokens), 1):
                while state:
                    self.ends[state].append((template_id, end))
                    state = self.link[state]

    def matching_statistics(self, tokens: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest template substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield state, length

    def maximal_matches(
        self, tokens: Sequence[int], min_length: int
    ) -> Iterator[Match]:
        """Yield each left- and right-maximal match that spans at least `min_length` tokens or a full template."""
        length_cutoff = min([min_length, *map(len, self.templates)])
        for end, (state, length) in enumerate(self.matching_statistics(tokens), 1):
            seen_ends: set[tuple[int, int]] = set()
            while length >= length_cutoff:
                for template_id, template_end in self.ends[state]:
                    template = self.templates[template_id]
                    extends_right = (
                        end < len(tokens)
                        and template_end < len(template)
                        and template[template_end] == tokens[end]
                    )
                    if (
                        not extends_right
                        and length >= min(min_length, len(template))
                        and (template_id, template_end) not in seen_ends
                    ):
                        yield Match(template_id, end, template_end, length)
                seen_ends.update(self.ends[state])
                state = self.link[state]
                length = self.longest[state]

    def _extend(self, last: int, token: int) -> int:
        """Return the state for the longest substring of `last` followed by `token`, creating it if needed."""
        if token in self.moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state({}, 0, self.longest[last] + 1)
        while last >= 0 and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exact_successor(last, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor of `state` on `token`, cloning it if it also represents longer substrings."""
        successor = self.moves[state][token]
        if self.longest[successor] == self.longest[state] + 1:
            return successor
        clone = self._add_state(
            dict(self.moves[successor]), self.link[successor], self.longest[state] + 1
        )
        self.link[successor] = clone
        while state >= 0 and self.moves[state].get(token) == successor:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
