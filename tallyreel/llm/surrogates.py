"""Keyed surrogate values that preserve an entity's kind, script, gender and format."""

import hashlib
import hmac
import string
import unicodedata
from collections.abc import Sequence
from datetime import date
from functools import cache, lru_cache
from itertools import count

from tallyreel.llm.dates import parse_date
from tallyreel.llm.entities import (
    GIVEN_NAMES,
    KINDS_WITH_SEPARATORS,
    iban_remainder,
    luhn_remainder,
)

# A large corpus contains every possible value of these kinds, so the values are permuted.
PERMUTED_KINDS = (*GIVEN_NAMES, "birth_date")

# Number of attempts to find an unused surrogate before extending it by a character or a name.
_ATTEMPTS_PER_LENGTH = 8

# Vowels map to vowels and consonants to consonants, so that names stay pronounceable.
_LETTER_CLASSES = {
    "LATIN": ("aeiou", "bcdfghklmnprstvz"),
    "CYRILLIC": ("аеиоуя", "бвгдзклмнпрстфх"),
    "GREEK": ("αεηιου", "βγδζκλμνπρτφχ"),
}

# Surname suffixes that indicate gender and are preserved in the surrogate.
_GENDERED_SUFFIXES = "ová ova ska ski ov ова ева ина ая ов ев ин ий ος ης ας ου".split()

_OCTET_RANGES_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


class _KeyedRandom:
    """Deterministic random generator seeded by a key and context, unpredictable without the key."""

    def __init__(self, key: bytes, *context: object):
        seed = hmac.digest(key, repr(context).encode(), "sha256")
        blocks = (
            hashlib.blake2b(str(counter).encode(), key=seed).digest()
            for counter in count()
        )
        self._numbers = (
            int.from_bytes(b[i : i + 4]) for b in blocks for i in range(0, len(b), 4)
        )

    def pick(self, options: Sequence):
        return options[next(self._numbers) % len(options)]

    def scramble(self, value: str) -> str:
        return "".join(self.pick(_replacement_chars(char)) for char in value)


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate an entity's surrogate for ``attempt``, in the same canonical form as ``value``."""
    rng = _KeyedRandom(key, kind, value, attempt)
    n_extra = attempt // _ATTEMPTS_PER_LENGTH
    if kind in GIVEN_NAMES:
        return _generate_given_name(key, kind, value, attempt, rng)
    if kind == "birth_date":
        return _build_keyed_derangement(
            key, _days_of_decade(date.fromisoformat(value).year // 10)
        )[value]
    if kind == "ipv4":
        ranges = (
            range(256) if n_extra else _OCTET_RANGES_BY_LENGTH[len(octet)]
            for octet in value.split(".")
        )
        return ".".join(str(rng.pick(octets)) for octets in ranges)
    if kind == "card":
        payload = value[0] + rng.scramble(value[1:-1] + "0" * n_extra)
        return payload + str(
            (luhn_remainder(value) - luhn_remainder(payload + "0")) % 10
        )
    if kind == "iban":
        account = rng.scramble(value[4:] + "0" * n_extra)
        return (
            f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02d}{account}"
        )
    padded = next(filter(str.isalnum, value)) * n_extra + value
    if kind == "email":
        prefix, _, tld = padded.rpartition(".")
        return f"{rng.scramble(prefix)}.{tld}"
    if kind == "name":
        suffix = next((s for s in _GENDERED_SUFFIXES if value[2:].endswith(s)), "")
        return rng.scramble(padded.removesuffix(suffix)) + suffix
    if all(char in string.hexdigits + ":" for char in value):
        return "".join(rng.pick(_hex_replacement_chars(char)) for char in padded)
    return rng.scramble(padded)


def format_surrogate(kind: str, surrogate: str, mention: str) -> str:
    """Format the surrogate to match the separators and casing of the original entity mention."""
    if kind == "birth_date":
        return parse_date(mention).respelled(date.fromisoformat(surrogate))
    if kind in KINDS_WITH_SEPARATORS:
        chars = iter(surrogate)
        formatted = "".join(next(chars) if char.isalnum() else char for char in mention)
        surrogate = formatted + "".join(chars)
    if kind == "secret":
        return surrogate
    if mention.isupper():
        return surrogate.upper()
    upper_indices = {i for i, char in enumerate(mention) if char.isupper()}
    return "".join(
        char.upper() if i in upper_indices else char for i, char in enumerate(surrogate)
    )


def _generate_given_name(
    key: bytes, kind: str, value: str, attempt: int, rng: _KeyedRandom
) -> str:
    """Generate a surrogate given name.

    On the first attempt, listed names use a keyed permutation so they never collide with each other.
    """
    name_lists = (names.split() for names in GIVEN_NAMES[kind])
    names = next(
        (
            names
            for names in name_lists
            if _unicode_script(names[0][0]) == _unicode_script(value[0])
        ),
        None,
    )
    n_parts = 1 + attempt // _ATTEMPTS_PER_LENGTH
    if names is None:
        return rng.scramble(value * n_parts)
    if attempt == 0 and value in names:
        return _build_keyed_derangement(key, tuple(names))[value]
    return "".join(rng.pick(names) for _ in range(n_parts))


@lru_cache(maxsize=64)
def _build_keyed_derangement(key: bytes, values: tuple[str, ...]) -> dict[str, str]:
    """Build a keyed permutation of ``values`` in which no value maps to itself."""
    cycle = sorted(values, key=lambda value: hmac.digest(key, value.encode(), "sha256"))
    return {value: cycle[i - 1] for i, value in enumerate(cycle)}


@cache
def _days_of_decade(decade: int) -> tuple[str, ...]:
    """Return all ISO dates in a decade. Birth dates keep their decade so ages stay plausible."""
    start, end = (date(10 * d, 1, 1).toordinal() for d in (decade, decade + 1))
    return tuple(date.fromordinal(day).isoformat() for day in range(start, end))


@cache
def _replacement_chars(sign: str) -> str:
    """Return replacements of the same script and case. Non-alphanumerics map to themselves."""
    if not sign.isalnum():
        return sign
    if sign.isalpha() and _unicode_script(sign) in _LETTER_CLASSES:
        vowels, consonants = _LETTER_CLASSES[_unicode_script(sign)]
        letters = (
            vowels
            if unicodedata.normalize("NFD", sign.lower())[0] in vowels
            else consonants
        )
        return letters.upper() if sign.isupper() else letters
    block_start = ord(sign) - ord(sign) % 128
    block = map(chr, range(block_start, block_start + 128))
    char_class = (_unicode_script(sign), unicodedata.category(sign))
    return "".join(
        char
        for char in block
        if (_unicode_script(char), unicodedata.category(char)) == char_class
    )


def _hex_replacement_chars(sign: str) -> str:
    return next(
        (chars for chars in (string.digits, "abcdef", "ABCDEF") if sign in chars), sign
    )


def _unicode_script(sign: str) -> str:
    return unicodedata.name(sign, "").partition(" ")[0]
