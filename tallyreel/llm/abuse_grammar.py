"""Five weighted finite-state transducers over word classes, composed to score abusive clauses.

Each transition consumes one symbol and emits one weighted symbol. Composition multiplies arc
weights, so "you are an idiot" scores 2, "you are not an idiot" 0.2 and "he said you are an
idiot" 0.4. A clause's score is the sum of its offence weights.
"""

from collections.abc import Callable, Hashable
from enum import IntEnum, auto
from functools import cache, reduce
from typing import NamedTuple


class Symbol(IntEnum):
    # Word and punctuation classes
    OTHER = 0
    SLUR = auto()
    INTENSIFIER = auto()
    INTENT = auto()
    VIOLENCE = auto()
    VIOLENCE_AFTER_OBJECT = auto()
    VIOLENCE_WITH_OBJECT = auto()
    TARGET = auto()
    OBJECT_PRONOUN = auto()
    NEGATOR = auto()
    REPORTER = auto()
    QUOTE = auto()
    PAUSE = auto()
    STOP = auto()
    # Offence labels, emitted only by the transducers
    INSULT = auto()
    AIMED_INSULT = auto()
    THREAT = auto()


OFFENCES = frozenset({Symbol.INSULT, Symbol.AIMED_INSULT, Symbol.THREAT})
CLAUSE_DELIMITERS = frozenset({Symbol.PAUSE, Symbol.STOP})


class Arc(NamedTuple):
    state: Hashable
    output: Symbol
    weight: float = 1.0


class Transducer:
    """Deterministic transducer with transition table ``arcs[state][symbol]`` and start state 0."""

    def __init__(self, start: Hashable, transition: Callable[[Hashable, Symbol], Arc]):
        """Assign IDs to the states reachable from ``start`` and build the transition table."""
        states, state_ids = [start], {start: 0}
        self.arcs: list[list[Arc]] = []
        for state in states:
            outgoing = [transition(state, symbol) for symbol in Symbol]
            for arc in outgoing:
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            self.arcs.append(
                [Arc(state_ids[arc.state], arc.output, arc.weight) for arc in outgoing]
            )

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composed transducer that feeds this one's output into ``other``."""

        def transition(states: tuple[int, int], symbol: Symbol) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        return Transducer((0, 0), transition)


@cache
def abuse_grammar() -> Transducer:
    transducers = (
        Transducer(False, _insult_transition),
        Transducer((0, 0, 0), _threat_transition),
        Transducer(0, _target_transition),
        Transducer(0, _negation_transition),
        Transducer((False, False), _reported_speech_transition),
    )
    return reduce(Transducer.compose, transducers)


def _insult_transition(is_heightened: bool, symbol: Symbol) -> Arc:
    """Label a slur as an insult, with a higher weight directly after an intensifier."""
    if symbol is Symbol.SLUR:
        return Arc(False, Symbol.INSULT, 1.5 if is_heightened else 1.0)
    return Arc(symbol is Symbol.INTENSIFIER, symbol)


def _threat_transition(state: tuple[int, int, int], symbol: Symbol) -> Arc:
    """Label a violent verb as a threat only if it has a target; stated intent raises the weight.

    The target can follow the verb ("kill you"), be attached to it ("matarte"), or precede it in a
    statement of intent ("werde dich töten", "te voy a matar").
    """
    intent_scope, violence_scope, target_scope = state
    if (
        (symbol is Symbol.TARGET and violence_scope)
        or symbol is Symbol.VIOLENCE_WITH_OBJECT
        or (symbol is Symbol.VIOLENCE_AFTER_OBJECT and target_scope and intent_scope)
    ):
        return Arc((0, 0, 0), Symbol.THREAT, 6.0 if intent_scope else 1.0)
    roles = {
        Symbol.VIOLENCE_AFTER_OBJECT: Symbol.VIOLENCE,
        Symbol.OBJECT_PRONOUN: Symbol.TARGET,
    }
    role = roles.get(symbol, symbol)
    scopes = (
        _update_scope(intent_scope, role, Symbol.INTENT, 6),
        _update_scope(violence_scope, role, Symbol.VIOLENCE, 2),
        _update_scope(target_scope, role, Symbol.TARGET, 3),
    )
    return Arc(scopes, symbol)


def _target_transition(scope: int, symbol: Symbol) -> Arc:
    """Label an insult as targeted when it closely follows a reference to a person."""
    next_scope = _update_scope(scope, symbol, Symbol.TARGET, 6)
    if symbol is Symbol.INSULT and scope:
        return Arc(next_scope, Symbol.AIMED_INSULT, 2.0)
    return Arc(next_scope, symbol)


def _negation_transition(scope: int, symbol: Symbol) -> Arc:
    """Downweight offences within the scope of a negator."""
    is_negated = symbol in OFFENCES and scope
    return Arc(
        _update_scope(scope, symbol, Symbol.NEGATOR, 4),
        symbol,
        0.1 if is_negated else 1.0,
    )


def _reported_speech_transition(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    """Downweight offences between a reporting verb and the end of the sentence or quote."""
    is_reported, in_quote = state
    if symbol is Symbol.REPORTER:
        state = (True, in_quote)
    elif symbol is Symbol.QUOTE and is_reported:
        state = (not in_quote, not in_quote)
    elif symbol is Symbol.STOP and not in_quote:
        state = (False, False)
    return Arc(state, symbol, 0.2 if symbol in OFFENCES and is_reported else 1.0)


def _update_scope(remaining: int, symbol: Symbol, trigger: Symbol, n_words: int) -> int:
    """Return the number of words left in the scope of ``trigger``, or 0 at a clause boundary."""
    if symbol is trigger:
        return n_words
    return 0 if symbol in CLAUSE_DELIMITERS else max(0, remaining - 1)
