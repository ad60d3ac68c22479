"""Word-level automata compiled from templates with optional and replaceable regions.

The markup follows SPDX licence templates: ``<<beginOptional>>`` and ``<<endOptional>>`` enclose
optional text and can be nested. ``<<var;name="holder";words="12">>`` matches any sequence of up to
that many words. ``<<var;name="verb";match="a b|c">>`` matches one of the listed alternatives.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator

_SEPARATORS = bytes(n for n in range(128) if not chr(n).isalnum())
_NORMALIZE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_WILDCARD = b"*"
_MAX_REPLACEABLE_WORDS = 20


def split_words(text: bytes) -> list[bytes]:
    """Split text into runs of digits, letters and non-ASCII characters, lowercasing A to Z."""
    return text.translate(_NORMALIZE_TABLE).split()


class Template:
    """A word-level nondeterministic finite automaton (NFA) that accepts a template's variants."""

    def __init__(self, markup: str):
        self._arcs: dict[tuple[int, bytes], set[int]] = defaultdict(set)
        self._skips: dict[int, set[int]] = defaultdict(set)
        self._states = 1
        self.mandatory: list[bytes] = []
        state, open_regions = 0, []
        for i, part in enumerate(re.split("<<(.*?)>>", markup, flags=re.DOTALL)):
            if i % 2 == 0:
                words = split_words(part.encode())
                state = self._chain(state, words)
                self.mandatory += [] if open_regions else words
            elif part == "beginOptional":
                open_regions.append(state)
            elif part == "endOptional" and open_regions:
                state = self._join([open_regions.pop(), state])
            elif part.startswith("var"):
                state = self._replaceable(
                    state, dict(re.findall(r'(\w+)="([^"]*)"', part))
                )
            else:
                raise ValueError(f"unexpected <<{part}>> in a template")
        if open_regions or not self.mandatory:
            raise ValueError(
                "a template needs mandatory wording, and must close its regions"
            )
        self._accepting, self._initial = state, self._closure({0})
        self._arcs = {
            arc: self._closure(targets) for arc, targets in self._arcs.items()
        }
        self._first_words = {
            word for source, word in self._arcs if source in self._initial
        }
        if _WILDCARD in self._first_words:
            raise ValueError("a template cannot begin with arbitrary words")

    def _new_state(self) -> int:
        self._states += 1
        return self._states - 1

    def _chain(self, state: int, words: Iterable[bytes]) -> int:
        for word in words:
            source, state = state, self._new_state()
            self._arcs[source, word].add(state)
        return state

    def _join(self, end_states: list[int]) -> int:
        join_state = self._new_state()
        for end_state in end_states:
            self._skips[end_state].add(join_state)
        return join_state

    def _replaceable(self, state: int, attributes: dict[str, str]) -> int:
        if "match" in attributes:
            alternatives = [
                split_words(phrase.encode())
                for phrase in attributes["match"].split("|")
            ]
            if any(alternatives):
                return self._join([self._chain(state, words) for words in alternatives])
        end_states = [state]
        for _ in range(int(attributes.get("words", _MAX_REPLACEABLE_WORDS))):
            end_states.append(self._chain(end_states[-1], [_WILDCARD]))
        return self._join(end_states)

    def _closure(self, states: set[int]) -> set[int]:
        epsilon_targets = {
            target for state in states for target in self._skips.get(state, ())
        }
        return states | self._closure(epsilon_targets) if epsilon_targets else states

    def _longest_from(self, words: list[bytes], start: int) -> int | None:
        states, end = self._initial, None
        for position in range(start, len(words)):
            arcs = (
                (state, word)
                for state in states
                for word in (words[position], _WILDCARD)
            )
            states = {target for arc in arcs for target in self._arcs.get(arc, ())}
            if not states:
                break
            if self._accepting in states:
                end = position + 1
        return end

    def matches(
        self, words: list[bytes], vocabulary: set[bytes]
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(start, end)`` word offsets of the longest match at each position that has one.

        ``vocabulary`` is the set of ``words``, used to skip texts that lack a mandatory word.
        """
        if vocabulary.issuperset(self.mandatory):
            for start, word in enumerate(words):
                if word in self._first_words and (
                    end := self._longest_from(words, start)
                ):
                    yield start, end
