"""Compile licence templates into a single word-level automaton.

The markup follows the SPDX licence templates:

    <<beginOptional>> ... <<endOptional>>      text that may be omitted as a whole; regions may nest
    <<var;name="holder";words="1-12">>         wildcard words, here one to twelve of them
    <<var;name="spelling";match="a|b c">>      one of the listed alternatives

A `match` that is a general pattern, such as ".+", is treated as a wildcard. Everything else is mandatory and must
match word for word. As in the SPDX matching guidelines, case, whitespace and punctuation are ignored.
"""

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from seamwise.llm.arrays import distinct, gather_indices, sizes_to_offsets, run_offsets
from seamwise.llm.words import ALPHANUMERIC, Hashes, hash_words

DEFAULT_REPLACEABLE_WORDS = "0-20"

_TAG = re.compile(r'<<(\w+)((?:"[^"]*"|[^">])*)>>')
_ATTRIBUTE = re.compile(r'(\w+)="([^"]*)"')
_PLAIN_CHOICES = re.compile(r"[\w |'-]+")
_WILDCARD_WORD = 0
_START_STATE = 0


class TokenAutomaton:
    """A position (Glushkov) automaton: each state represents one template word and is entered by consuming it."""

    def __init__(self, templates: Sequence[str]):
        builder = _AutomatonBuilder()
        accepting_states = [builder.add_template(markup) for markup in templates]
        self._words = np.array(builder.words, np.uint64)
        self._follow_offsets = sizes_to_offsets(
            [len(states) for states in builder.follows]
        )
        self._follows = np.array(
            [state for states in builder.follows for state in states], np.int64
        )
        self._accepts = np.full(len(self._words), -1)
        for template_id, states in enumerate(accepting_states):
            self._accepts[list(states)] = template_id
        first_states = np.array(builder.follows[_START_STATE], np.int64)
        self._openers = first_states[np.argsort(self._words[first_states])]
        self._opener_offsets = run_offsets(self._words[self._openers])
        self._opening_words = pd.Index(
            self._words[self._openers[self._opener_offsets[:-1]]]
        )

    def find(self, words: Hashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (start, end, template) for the longest match of each template at each word, sorted by start.

        Positions are relative to the whole batch, and matches never cross a text boundary. All partial matches
        advance together, one word per iteration.
        """
        first_word_ids = self._opening_words.get_indexer(words.values)
        starts = np.flatnonzero(first_word_ids >= 0)
        match_idx, transition_idx = gather_indices(
            self._opener_offsets, first_word_ids[starts]
        )
        starts = starts[match_idx]
        states = self._openers[transition_idx]
        is_text_end = np.zeros(len(words.values) + 1, bool)
        is_text_end[words.offsets] = True
        matches, length = [np.empty((3, 0), np.int64)], 1
        while len(starts):
            accepted = self._accepts[states] >= 0
            matches.append(
                np.stack(
                    [
                        starts[accepted],
                        starts[accepted] + length,
                        self._accepts[states[accepted]],
                    ]
                )
            )
            active = ~is_text_end[starts + length]
            match_idx, transition_idx = gather_indices(
                self._follow_offsets, states[active]
            )
            starts = starts[active][match_idx]
            states = self._follows[transition_idx]
            valid = (self._words[states] == words.values[starts + length]) | (
                self._words[states] == _WILDCARD_WORD
            )
            starts, states = np.divmod(
                distinct(starts[valid] * len(self._words) + states[valid]),
                len(self._words),
            )
            length += 1
        start, end, template_ids = np.concatenate(matches, axis=1)
        order = np.lexsort((-end, template_ids, start))
        longest = order[run_offsets(start[order], template_ids[order])[:-1]]
        return start[longest], end[longest], template_ids[longest]


class _AutomatonBuilder:
    """Builds states from left to right. `frontier` holds the states in which the markup parsed so far can end."""

    def __init__(self):
        self.words = [_WILDCARD_WORD]
        self.follows: list[list[int]] = [[]]

    def add_template(self, markup: str) -> set[int]:
        """Add a template to the automaton and return its accepting states."""
        first, *rest = _TAG.split(markup)
        frontier = self._wording({_START_STATE}, first)
        open_regions = []
        for tag, attributes, literal in zip(rest[::3], rest[1::3], rest[2::3]):
            if tag == "beginOptional":
                open_regions.append(frontier)
            elif tag == "endOptional" and open_regions:
                frontier = frontier | open_regions.pop()
            elif tag == "var":
                frontier = self._replaceable(
                    frontier, dict(_ATTRIBUTE.findall(attributes))
                )
            else:
                raise ValueError(f"unexpected <<{tag}>> in a licence template")
            frontier = self._wording(frontier, literal)
        if open_regions:
            raise ValueError("a licence template leaves an optional region open")
        if _START_STATE in frontier:
            raise ValueError("a licence template needs mandatory wording")
        return frontier

    def _state(self, frontier: set[int], word: int) -> set[int]:
        for state in frontier:
            self.follows[state].append(len(self.words))
        self.words.append(word)
        self.follows.append([])
        return {len(self.words) - 1}

    def _wording(self, frontier: set[int], text: str) -> set[int]:
        for word in hash_words(pa.array([text]), ALPHANUMERIC).values.tolist():
            frontier = self._state(frontier, word)
        return frontier

    def _replaceable(self, frontier: set[int], attributes: dict[str, str]) -> set[int]:
        if _PLAIN_CHOICES.fullmatch(choices := attributes.get("match", "")):
            return set().union(
                *(self._wording(frontier, choice) for choice in choices.split("|"))
            )
        min_words, max_words = map(
            int, attributes.get("words", DEFAULT_REPLACEABLE_WORDS).split("-")
        )
        # A match may start anywhere, so wildcards before the first literal need no states.
        exit_states = set(frontier) if min_words == 0 else frontier & {_START_STATE}
        frontier = frontier - {_START_STATE}
        for n_words in range(1, max_words + 1):
            frontier = self._state(frontier, _WILDCARD_WORD)
            if n_words >= min_words:
                exit_states |= frontier
        return exit_states
