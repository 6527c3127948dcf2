"""Detect PII in text: identifiers by pattern matching, names by lookup lists and context."""

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

from tallyreel.llm.dates import DATE_PATTERN, parse_date

# Common given names, by kind and then by script: Latin, Cyrillic and Greek.
GIVEN_NAMES = {
    "female_name": (
        "alice amelia anna barbara camille carmen charlotte claire elena elizabeth emily emma "
        "fatima hannah helen isabel jane jennifer julia karen laura linda lisa lucía margaret "
        "maria marie mary maría olivia patricia petra priya sarah sophie susan ursula",
        "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия",
        "αικατερίνη βασιλική γεωργία δήμητρα ελένη μαρία σοφία",
    ),
    "male_name": (
        "ahmed andrew antonio bob carlos charles daniel david françois george hans henry jacques "
        "james javier john joseph josé juan jürgen klaus louis luis matthew michael miguel oliver "
        "pablo paul peter pierre rahul richard robert stefan thomas william",
        "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
        "γεώργιος γιάννης δημήτριος ιωάννης κωνσταντίνος νικόλαος παναγιώτης",
    ),
}

# Honorifics, keyed by the kind of given name that follows them.
_TITLES = {
    "female_name": "mrs ms frau madame mme mlle señora sra srta госпожа κυρία",
    "male_name": "mr sir herr monsieur señor sr господин κύριος",
    "name": "dr prof mx",
}
_SHORT_TITLES = frozenset("mrs ms mme mlle sra srta mr sr dr prof mx".split())

# Self-introduction phrases that precede a name.
_NAME_INTRO_PATTERNS = (
    "[Mm]y name is",
    "[Mm]ein Name ist",
    "[Ii]ch heiße",
    "[Jj]e m['’]appelle",
    "[Mm]e llamo",
    "[Мм]еня зовут",
)

# Context keywords that mark the next date or number as PII, in English, German, French and Spanish.
_BIRTH_DATE_CONTEXT = (
    r"born(?: on)?(?: the)?|birth ?(?:day|date)|date of birth|d\.?o\.?b|geb(?:oren)?(?: am)?|"
    "geburtsdatum|née? le|date de naissance|naci(?:do|da|ó) el|fecha de nacimiento"
)
_ID_DOCUMENT_CONTEXT = (
    "passport|driv(?:er['’]?s|ing) licen[cs]e|id card|tax id|ssn|(?:reisepass|ausweis)(?:nummer)?|"
    "steuer-id|passeport|pasaporte|dni|nif"
)
_PHONE_CONTEXT = (
    "(?:tele)?phone|mobile|fax|t[eé]l|telefon(?:nummer)?|téléphone|teléfono|móvil"
)

# For these kinds only alphanumeric characters are significant; separators are ignored.
KINDS_WITH_SEPARATORS = frozenset({"phone", "card", "national_id", "iban", "mac"})


class Mention(NamedTuple):
    """An entity spanning characters ``start`` to ``end``, with its canonical ``value``."""

    start: int
    end: int
    kind: str
    value: str


class _PatternRecognizer(NamedTuple):
    """A regex recognizer. The mention is the last matched group, or the whole match if none."""

    kind: str
    pattern: regex.Pattern
    is_valid: Callable[[str], bool] = bool


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len(regex.findall(r"[0-9a-f]+", value)) >= 3


def _is_card_number(digits: str) -> bool:
    """Accept any 16 digits to allow for typos; validate other lengths, which are rarely cards."""
    return len(digits) == 16 or (digits[0] in "3456" and luhn_remainder(digits) == 0)


def _compile_with_boundaries(pattern: str) -> regex.Pattern:
    """Compile ``pattern`` so that it does not match inside a longer word or decimal number."""
    return regex.compile(
        rf"(?<![0-9A-Za-z]|\d\.)(?:{pattern})(?![0-9A-Za-z]|\.\d)", regex.ASCII
    )


def _compile_with_context(context: str, pattern: str) -> regex.Pattern:
    """Compile ``pattern`` to match directly after a context keyword, as in "passport no.: ..."."""
    connector = r"\.?(?: (?:number|no|nr|n°)\.?)?(?: is)?[:# ]{1,3}"
    return regex.compile(
        rf"\b(?i:(?:{context}){connector})(?:{pattern})(?![0-9A-Za-z])"
    )


_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_US_PHONE_PATTERN = r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
_LOCAL_PHONE_PATTERN = r"\(?0?([1-9](?:[ ./()-]{0,2}[0-9]){8,11})"
_SECRET_NAME_PATTERN = (
    r"(?i:api[_-]?key|access[_-]?key|secret(?:[_-]?key)?|token|passw(?:or)?d)"
)
_API_KEY_PREFIX_PATTERN = (
    r"(?:gh[pousr]_|github_pat_|sk-|[rs]k_(?:live|test)_|xox[abp]-|AIza)"
)
_URL_USERNAME_PATTERN = r"://[^\s:/@]{0,64}:"
_DOMAIN_PATTERN = r"(?:[\w-]{1,63}\.){1,8}\p{L}{2,24}"

# Street addresses in English, German, French and Spanish. The group captures the street name.
_STREET_PATTERN = r"(\p{Lu}\p{Ll}{1,30}(?:[ -]\p{Lu}\p{Ll}{1,30}){0,2})"
_COMPOUND_STREET_PATTERN = r"(\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30}){0,2})"
_ADDRESS_PATTERNS = (
    rf"\b\d{{1,5}}[A-Za-z]? {_STREET_PATTERN} (?:Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane)\b",
    rf"\b{_COMPOUND_STREET_PATTERN}(?:[ -]Str|str)(?:aße|asse|\.) \d{{1,4}}",
    rf"\b\d{{1,4}},? (?i:rue|avenue|boulevard|impasse) (?:de la |de l'|des? |du |d')?{_STREET_PATTERN}",
    rf"\b(?i:calle|avenida|paseo) (?:de la |del? )?{_STREET_PATTERN},? \d{{1,4}}",
)

# Overlapping matches are resolved by earliest start, then longest span, then order in this list.
_RECOGNIZERS = (
    _PatternRecognizer(
        "secret",
        regex.compile(
            rf"""{_SECRET_NAME_PATTERN}["']?\s?[:=]\s?["']([^\s"']{{6,}})["']"""
        ),
    ),
    _PatternRecognizer(
        "secret",
        regex.compile(
            rf"{_SECRET_NAME_PATTERN}\s?[:=]\s?((?=[\w+/-]*\d)[\w+/-]{{8,}})"
        ),
    ),
    _PatternRecognizer(
        "secret", regex.compile(rf"{_SECRET_NAME_PATTERN}=([\w+/-]{{6,}})")
    ),
    _PatternRecognizer("secret", regex.compile(r"""=\s?["']([0-9A-Fa-f]{32,})["']""")),
    _PatternRecognizer(
        "secret",
        _compile_with_boundaries(
            rf"AKIA([0-9A-Z]{{16}})|{_API_KEY_PREFIX_PATTERN}([\w-]{{20,}})"
        ),
    ),
    _PatternRecognizer(
        "secret", regex.compile(r"(?<![\w-])eyJ([\w-]{8,}\.[\w-]{8,}\.[\w-]{8,})")
    ),
    _PatternRecognizer(
        "secret",
        regex.compile(rf"Bearer (?!eyJ|{_API_KEY_PREFIX_PATTERN})([\w+/-]{{20,}})"),
    ),
    _PatternRecognizer(
        "secret", regex.compile(rf"{_URL_USERNAME_PATTERN}([^\s/?#@]{{1,256}})@")
    ),
    _PatternRecognizer(
        "email",
        regex.compile(
            rf"(?<![\w+-]|{_URL_USERNAME_PATTERN})\w[\w.+-]{{0,63}}@{_DOMAIN_PATTERN}"
        ),
    ),
    _PatternRecognizer(
        "iban",
        _compile_with_boundaries(
            r"[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?"
        ),
        lambda iban: iban_remainder(iban) == 1,
    ),
    _PatternRecognizer(
        "card",
        _compile_with_boundaries(
            r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
        ),
        _is_card_number,
    ),
    _PatternRecognizer(
        "ipv4",
        _compile_with_boundaries(rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"),
    ),
    _PatternRecognizer(
        "mac", _compile_with_boundaries(r"[0-9A-Fa-f]{2}(?:[:-][0-9A-Fa-f]{2}){5}")
    ),
    _PatternRecognizer(
        "ipv6",
        _compile_with_boundaries(r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"),
        _is_ip_address,
    ),
    _PatternRecognizer("national_id", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}")),
    _PatternRecognizer(
        "phone", _compile_with_boundaries(rf"(?:\+1[ .-]?)?({_US_PHONE_PATTERN})")
    ),
    _PatternRecognizer(
        "phone",
        _compile_with_boundaries(
            r"\+(?:1[ .-]?((?:[ .-]?\d){10})|[2-9]\d?((?:[ .()-]{0,2}\d){7,12}))"
        ),
    ),
    _PatternRecognizer(
        "phone",
        _compile_with_context(
            _PHONE_CONTEXT, rf"(?!{_US_PHONE_PATTERN}\b){_LOCAL_PHONE_PATTERN}"
        ),
    ),
    _PatternRecognizer(
        "national_id",
        _compile_with_context(
            _ID_DOCUMENT_CONTEXT, r"((?=(?:[A-Z]*[0-9]){4})[0-9A-Z]{6,18})"
        ),
    ),
    _PatternRecognizer(
        "birth_date", _compile_with_context(_BIRTH_DATE_CONTEXT, f"({DATE_PATTERN})")
    ),
    *(
        _PatternRecognizer("street", regex.compile(address))
        for address in _ADDRESS_PATTERNS
    ),
)
_PREFILTER_PATTERN = regex.compile(r"[0-9@:=]")

# The only pattern that matches across lines.
_PRIVATE_KEY_PATTERN = regex.compile(
    r"PRIVATE KEY-----\s([A-Za-z0-9+/=\s]{32,}+)-----END"
)

_NAME_WORD_PATTERN = regex.compile(
    r"(?<![\w@])(?:Ma?c|O['’])?\p{Lu}[\p{Ll}\p{M}]+(?![\w@])"
)
_NAME_SEQUENCE_PATTERN = regex.compile(
    rf"({_NAME_WORD_PATTERN.pattern})(?:(\.? |-)({_NAME_WORD_PATTERN.pattern}))+"
)
_MAX_NAME_WORDS = 3
_FULL_NAME_PATTERN = rf"(?:({_NAME_WORD_PATTERN.pattern})[ -]?){{1,{_MAX_NAME_WORDS}}}"
_INTRODUCED_NAME_PATTERNS = [
    regex.compile(f"{phrase} {_FULL_NAME_PATTERN}") for phrase in _NAME_INTRO_PATTERNS
]
_KIND_BY_GIVEN_NAME = {
    name: kind
    for kind, lists in GIVEN_NAMES.items()
    for names in lists
    for name in names.split()
}
_KIND_BY_TITLE = {
    title: kind for kind, titles in _TITLES.items() for title in titles.split()
}


def find_mentions(text: str) -> list[Mention]:
    """Return non-overlapping PII mentions, sorted by position."""
    candidates = [
        *_find_identifiers(text),
        *_find_private_keys(text),
        *_find_names(text),
    ]
    mentions, end = [], 0
    for mention in sorted(
        candidates, key=lambda mention: (mention.start, -mention.end)
    ):
        # Avoid misclassifying the last word of "12 Mary Street" as a surname.
        follows_street = (
            mentions and mentions[-1].kind == "street" and mention.start == end + 1
        )
        if mention.start >= end and not (follows_street and mention.kind == "name"):
            mentions.append(mention)
            end = mention.end
    return mentions


def _find_identifiers(text: str) -> Iterator[Mention]:
    end = 0
    while hit := _PREFILTER_PATTERN.search(text, end):
        start = text.rfind("\n", 0, hit.start()) + 1
        end = text.find("\n", hit.start())
        end = len(text) if end < 0 else end
        for kind, pattern, is_valid in _RECOGNIZERS:
            for match in pattern.finditer(text, start, end):
                group = match.lastindex or 0
                value = _canonicalize(kind, match.group(group))
                if any(map(str.isalnum, value)) and is_valid(value):
                    yield Mention(*match.span(group), kind, value)


def _find_private_keys(text: str) -> Iterator[Mention]:
    for match in _PRIVATE_KEY_PATTERN.finditer(text):
        if any(map(str.isalnum, match.group(1))):
            yield Mention(*match.span(1), "secret", match.group(1))


def _canonicalize(kind: str, value: str) -> str:
    if kind == "birth_date":
        parsed = parse_date(value)
        return parsed.day.isoformat() if parsed else ""
    if kind in KINDS_WITH_SEPARATORS:
        value = "".join(filter(str.isalnum, value))
    return value if kind == "secret" else value.lower()


def _find_names(text: str) -> Iterator[Mention]:
    """Yield each word of a full, titled or introduced name, including standalone occurrences."""
    kind_by_word = {}
    for sequence in _NAME_SEQUENCE_PATTERN.finditer(text):
        words = [word.lower() for word in (sequence.group(1), *sequence.captures(3))]
        for word, kind in _classify_name_parts(words, sequence.captures(2)):
            kind_by_word.setdefault(word, kind)
    for match in (
        match
        for pattern in _INTRODUCED_NAME_PATTERNS
        for match in pattern.finditer(text)
    ):
        for word in set(map(str.lower, match.captures(1))) - _KIND_BY_TITLE.keys():
            kind_by_word.setdefault(word, _KIND_BY_GIVEN_NAME.get(word, "name"))
    if kind_by_word:
        for match in _NAME_WORD_PATTERN.finditer(text):
            if kind := kind_by_word.get(match.group().lower()):
                yield Mention(*match.span(), kind, match.group().lower())


def _classify_name_parts(
    words: list[str], separators: list[str]
) -> Iterator[tuple[str, str]]:
    """Yield ``(word, kind)`` for each name part in a sequence of capitalized words."""
    for i, (word, separator) in enumerate(zip(words, separators)):
        is_title = word in _KIND_BY_TITLE and (
            separator == " " or word in _SHORT_TITLES
        )
        if not is_title and (word not in _KIND_BY_GIVEN_NAME or separator == ". "):
            continue
        first = last = i + is_title
        while (
            last < min(len(separators), first + _MAX_NAME_WORDS - 1)
            and separators[last] != ". "
        ):
            last += 1
        for part in words[first : last + 1]:
            is_given_name = is_title and part == words[first] and first < last
            yield part, _KIND_BY_GIVEN_NAME.get(
                part, _KIND_BY_TITLE[word] if is_given_name else "name"
            )
