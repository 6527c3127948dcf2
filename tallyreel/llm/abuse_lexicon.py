"""Word classes for the abuse grammar and extraction of abusive clauses from text."""

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick

from tallyreel.llm.abuse_grammar import (
    CLAUSE_DELIMITERS,
    OFFENCES,
    Symbol,
    abuse_grammar,
)

# Trailing wildcard that makes a term match by prefix.
STEM_WILDCARD = "*"

# Common insults in English, German, French and Spanish. Training adds corpus-specific terms.
SEED_SLURS = (
    "asshole bastard bitch clown cretin disgusting dumb dumbass idiot idiots imbecile jerk loser "
    "losers moron morons pathetic scum stupid trash worthless "
    "abschaum arschloch dummkopf trottel vollidiot "
    "abruti connard crétin imbécile ordure salaud "
    "cabrón escoria estúpido gilipollas idiota imbécil"
).split()

# Fixed word classes for the same four languages.
_WORD_CLASSES = {
    Symbol.INTENSIFIER: "absolute bloody complete damn fucking total utter verdammter sale maldito",
    Symbol.INTENT: (
        "will i'll we'll gonna going shall should must werde werden vais allons voy vamos"
    ),
    Symbol.VIOLENCE: "kill murder shoot stab strangle hurt lynch torture töte mataré",
    Symbol.VIOLENCE_AFTER_OBJECT: "töten erschießen umbringen tuer égorger matar asesinar",
    Symbol.VIOLENCE_WITH_OBJECT: "matarte asesinarte",
    Symbol.TARGET: (
        "you you're your yourself he's she's they're him them dich bist euch toi vous t'es tú eres "
        "usted"
    ),
    Symbol.OBJECT_PRONOUN: "te t os",
    Symbol.NEGATOR: (
        "not no never nobody isn't aren't wasn't weren't don't doesn't didn't won't wouldn't nicht "
        "kein keine niemals pas jamais nunca"
    ),
    Symbol.REPORTER: (
        "said says wrote writes called claimed quoted reported shouted told sagte schrieb nannte "
        "dit écrit déclaré dijo escribió llamó"
    ),
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", : but aber mais pero",
    Symbol.STOP: ". ! ? ;",
}

_VIOLENCE_SYMBOLS = (
    Symbol.VIOLENCE,
    Symbol.VIOLENCE_AFTER_OBJECT,
    Symbol.VIOLENCE_WITH_OBJECT,
)

_TOKEN_PATTERN = re.compile(r"""[^\W\d_]+(?:['’][^\W\d_]{1,2}\b)?|["“”„«»,:.!?;]""")


class Clause(NamedTuple):
    """Character span from ``start`` to ``end``, with its weight and most severe offence."""

    start: int
    end: int
    weight: float
    offence: Symbol


class Lexicon:
    """Fixed word classes plus a list of slurs, each a lowercase word or a wildcard stem."""

    def __init__(self, slurs: Iterable[str]):
        self._slurs = set(slurs)
        self._stem_lengths = {
            len(term) - 1 for term in self._slurs if term.endswith(STEM_WILDCARD)
        }
        self._classes = {
            word: symbol
            for symbol, words in _WORD_CLASSES.items()
            for word in words.split()
        }
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        violent_verbs = (
            word
            for word, symbol in self._classes.items()
            if symbol in _VIOLENCE_SYMBOLS
        )
        for term in (*self._slurs, *violent_verbs):
            self._triggers.add_word(term.removesuffix(STEM_WILDCARD))
        self._triggers.make_automaton()

    def clauses(self, text: str) -> Iterator[Clause]:
        """Yield clauses that contain an offence. The grammar state resets on every line."""
        arcs = abuse_grammar().arcs
        for offset, line in self._suspect_lines(text):
            state = 0
            start = offset
            weight = 0.0
            worst_offence = Symbol.OTHER
            tokens = (
                (self._class_of(m.group()), offset + m.end())
                for m in _TOKEN_PATTERN.finditer(line)
            )
            for symbol, end in (*tokens, (Symbol.STOP, offset + len(line))):
                state, output, arc_weight = arcs[state][symbol]
                if output in OFFENCES:
                    weight = weight + arc_weight
                    worst_offence = max(worst_offence, output)
                elif symbol in CLAUSE_DELIMITERS:
                    if weight:
                        yield Clause(start, end, weight, worst_offence)
                    start = end
                    weight = 0.0
                    worst_offence = Symbol.OTHER

    def slur_words(self, text: str) -> list[str]:
        """Return the words in the text that match a slur, regardless of context."""
        lines = (line.lower() for _, line in self._suspect_lines(text))
        return [
            word
            for line in lines
            for word in _TOKEN_PATTERN.findall(line)
            if self.terms_for(word)
        ]

    def terms_for(self, word: str) -> set[str]:
        """Return the slur terms that match a lowercase word."""
        stems = (word[:length] + STEM_WILDCARD for length in self._stem_lengths)
        return self._slurs.intersection((word, *stems))

    def _class_of(self, token: str) -> Symbol:
        word = token.lower().replace("’", "'")
        return self._classes.get(word) or (
            Symbol.SLUR if self.terms_for(word) else Symbol.OTHER
        )

    def _suspect_lines(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield ``(offset, line)`` for lines that contain a slur or a violent verb.

        Other lines cannot contain an offence, so they do not need to be parsed.
        """
        offset = 0
        for line in text.split("\n"):
            if any(self._triggers.iter(line.lower())):
                yield offset, line
            offset += len(line) + 1


@lru_cache(maxsize=4)
def lexicon_of(slurs: frozenset[str]) -> Lexicon:
    """Return the lexicon for ``slurs``, cached per worker process."""
    return Lexicon(slurs)
