"""A grammar for detecting abusive clauses, composed of five weighted finite-state transducers.

Input and output symbols are word classes. Weights are summed along a path, and a path is rejected
if it ends in a state whose final weight is negative infinity.
"""

import math
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import reduce

# Weight of each insult severity, as a log-likelihood ratio in favor of the text being toxic.
INSULT_WEIGHTS = {"mild insult": 2.0, "insult": 3.0, "grave insult": 4.0}

# English cue words by class. Additional insults in any language are learned from labeled data.
CUE_WORDS = {
    "mild insult": "dumb fool jerk lame liar pathetic ugly useless worthless",
    "insult": "coward creep idiotic loser losers stupid",
    "grave insult": "asshole bastard bitch idiot idiots imbecile moron morons scum scumbag",
    "booster": "absolute complete damn fucking such total totally utter",
    "intent": "gonna i'll shall should we'll will",
    "harm": "beat choke hang hurt kill murder punch shoot stab strangle",
    "target": "her him ya you you're your yourself yourselves",
    "negation": "ain't aren't don't isn't never nobody not wasn't won't wouldn't",
    "report": "alleged called claimed quoted reported said says shouted told wrote yelled",
    "pause": ",",
}

SYMBOLS = ("word", *CUE_WORDS)


@dataclass(frozen=True)
class Transducer:
    """A weighted finite-state transducer.

    ``step`` maps a state and an input symbol to the next state, an output symbol and a weight.
    """

    start: Hashable
    step: Callable[[Hashable, str], tuple[Hashable, str, float]]
    final: Callable[[Hashable], float] = lambda state: 0.0

    def then(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def step(state: tuple, symbol: str) -> tuple[tuple, str, float]:
            next_state, intermediate, weight = self.step(state[0], symbol)
            other_next_state, output, other_weight = other.step(state[1], intermediate)
            return (next_state, other_next_state), output, weight + other_weight

        def final(state: tuple) -> float:
            return self.final(state[0]) + other.final(state[1])

        return Transducer((self.start, other.start), step, final)


class Acceptor:
    """A transition table over a transducer's reachable states, with output symbols dropped."""

    def __init__(self, transducer: Transducer, symbols: Iterable[str]):
        states, self._arcs = [transducer.start], []
        for state in states:
            self._arcs.append({})
            for symbol in symbols:
                next_state, _, weight = transducer.step(state, symbol)
                if next_state not in states:
                    states.append(next_state)
                self._arcs[-1][symbol] = states.index(next_state), weight
        self._final = [transducer.final(state) for state in states]

    def weigh(self, symbols: Iterable[str]) -> float:
        state, path_weight = 0, 0.0
        for symbol in symbols:
            state, weight = self._arcs[state][symbol]
            path_weight += weight
        return path_weight + self._final[state]


def _negation_transition(reach: int, symbol: str) -> tuple[int, str, float]:
    """Neutralize insults and harm verbs up to three words after a negation, stopping at a comma."""
    if symbol in ("negation", "pause"):
        return 3 if symbol == "negation" else 0, symbol, 0.0
    is_negated = reach and (symbol in INSULT_WEIGHTS or symbol == "harm")
    return max(reach - 1, 0), "word" if is_negated else symbol, 0.0


def _insult_transition(boosted: bool, symbol: str) -> tuple[bool, str, float]:
    """Tag an insult as abuse, weighted by severity and increased after an intensifier."""
    if symbol in INSULT_WEIGHTS:
        return False, "abuse", INSULT_WEIGHTS[symbol] + (0.5 if boosted else 0.0)
    return symbol == "booster", symbol, 0.0


def _threat_transition(
    state: tuple[int, bool], symbol: str
) -> tuple[tuple, str, float]:
    """Tag a harm verb that targets a person as abuse, weighted higher after an intent cue."""
    intent_window, after_harm = state
    next_state = (
        3 if symbol == "intent" else max(intent_window - 1, 0)
    ), symbol == "harm"
    if after_harm and symbol == "target":
        return next_state, "aimed abuse", 4.0 if intent_window else 1.0
    return next_state, symbol, 0.0


def _reported_speech_transition(
    reporting: bool, symbol: str
) -> tuple[bool, str, float]:
    """Down-weight abuse after a reporting verb, since it is attributed to someone else."""
    is_quoted = reporting and symbol in ("abuse", "aimed abuse")
    return reporting or symbol == "report", symbol, -4.5 if is_quoted else 0.0


def _target_transition(
    seen: tuple[bool, bool], symbol: str
) -> tuple[tuple, str, float]:
    """Track whether the clause contains abuse and whether it targets a person."""
    is_abuse = symbol in ("abuse", "aimed abuse")
    is_target = symbol in ("target", "aimed abuse")
    return (seen[0] or is_abuse, seen[1] or is_target), symbol, 0.0


def _final_abuse_weight(seen: tuple[bool, bool]) -> float:
    has_abuse, has_target = seen
    return (1.5 if has_target else 0.0) if has_abuse else -math.inf


CASCADE = (
    Transducer(0, _negation_transition),
    Transducer(False, _insult_transition),
    Transducer((0, False), _threat_transition),
    Transducer(False, _reported_speech_transition),
    Transducer((False, False), _target_transition, _final_abuse_weight),
)


def build_clause_grammar() -> Acceptor:
    """Compose the cascade into one acceptor. A clause is abusive if its weight is positive."""
    return Acceptor(reduce(Transducer.then, CASCADE), SYMBOLS)
