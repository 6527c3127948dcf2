"""Parse dates in common written formats and render replacement dates in the same format."""

from contextlib import suppress
from datetime import date
from typing import NamedTuple

import regex

# Month names by language.
_ENGLISH_MONTHS = "january february march april may june july august september october november december"
_GERMAN_MONTHS = (
    "januar februar märz april mai juni juli august september oktober november dezember"
)
_FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"
_SPANISH_MONTHS = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"

_DAY_PATTERN = r"(?P<day>[0-9]{1,2})(?P<ordinal>st|nd|rd|th|er|)"
_YEAR_PATTERN = r"(?P<year>(?:19|20)[0-9]{2})"
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}


class _DateFormat(NamedTuple):
    """A date pattern and its month names. ``months`` is empty for numeric formats."""

    pattern: regex.Pattern
    months: list[str]


def _compile_date_format(template: str, months: str = "") -> _DateFormat:
    month_names = f"{months} {months.title()} {months.upper()}".split()
    month_pattern = f"(?P<month>{'|'.join(month_names) or '[0-9]{1,2}'})"
    pattern = template.format(day=_DAY_PATTERN, month=month_pattern, year=_YEAR_PATTERN)
    return _DateFormat(regex.compile(pattern), months.split())


# The first format to give a valid date is used, so 03/04/1984 is in March and 13/04/1984 in April.
_DATE_FORMATS = (
    _compile_date_format("{year}[/-]{month}[/-]{day}"),
    _compile_date_format(r"{day}\.{month}\.{year}"),
    _compile_date_format("{month}[/-]{day}[/-]{year}"),
    _compile_date_format("{day}[/-]{month}[/-]{year}"),
    _compile_date_format("{month} {day},? {year}", _ENGLISH_MONTHS),
    _compile_date_format("{day} (?:of )?{month},? {year}", _ENGLISH_MONTHS),
    _compile_date_format(r"{day}\. {month} {year}", _GERMAN_MONTHS),
    _compile_date_format("{day} {month} {year}", _FRENCH_MONTHS),
    _compile_date_format("{day} de {month} de {year}", _SPANISH_MONTHS),
)

DATE_PATTERN = "|".join(date_format.pattern.pattern for date_format in _DATE_FORMATS)


class ParsedDate(NamedTuple):
    """A parsed date, the regex match locating its fields, and its language's month names."""

    day: date
    match: regex.Match
    months: list[str]

    def respelled(self, new_date: date) -> str:
        """Format ``new_date`` with this date's field order, language, case and zero padding."""
        groups = self.match.groupdict()
        is_padded = (
            groups["day"].startswith("0")
            or len(groups["day"]) == len(groups["month"]) == 2
        )
        width = 2 if is_padded else 1
        replacements = {
            "year": str(new_date.year),
            "month": (
                self._month_name(new_date)
                if self.months
                else str(new_date.month).zfill(width)
            ),
            "day": str(new_date.day).zfill(width)
            + _ordinal_suffix(new_date.day, groups["ordinal"]),
        }
        text = self.match.string
        for field in sorted(replacements, key=self.match.start, reverse=True):
            end = self.match.end("ordinal" if field == "day" else field)
            text = text[: self.match.start(field)] + replacements[field] + text[end:]
        return text

    def _month_name(self, new_date: date) -> str:
        original = self.match["month"]
        name = self.months[new_date.month - 1]
        if original.isupper():
            return name.upper()
        return name.title() if original.istitle() else name


def parse_date(text: str) -> ParsedDate | None:
    """Parse the entire string as a date from 1900 to 2099, or return ``None`` if invalid."""
    for pattern, months in _DATE_FORMATS:
        if match := pattern.fullmatch(text):
            month = (
                months.index(match["month"].lower()) + 1
                if months
                else int(match["month"])
            )
            with suppress(ValueError):
                parsed = date(int(match["year"]), month, int(match["day"]))
                return ParsedDate(parsed, match, months)
    return None


def _ordinal_suffix(day: int, original_suffix: str) -> str:
    """Return the ordinal suffix for ``day`` in the style of ``original_suffix``.

    French uses a suffix only for the first of the month; English uses one for every day or none.
    """
    if original_suffix == "er":
        return original_suffix if day == 1 else ""
    return _ORDINAL_SUFFIXES.get(day, "th") if original_suffix else ""
