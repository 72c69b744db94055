"""PII format definitions: how each kind is matched, validated, encoded as integers and rendered back to text."""

from calendar import isleap, monthrange
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from auscult.llm.expressions import large_literal, let

# Boundaries that prevent matching inside a longer word or dotted number.
START = r"(?<![A-Za-z0-9_])(?<!\d\.)"
END = r"(?![A-Za-z0-9_])(?!\.\d)"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
MAILBOX_CHARACTER = r"[\p{IsLatin}0-9._%+-]"

# Inclusive character ranges, given as first and last character. Substitutions always stay within the same range.
DIGITS = ("09",)
ALPHANUMERIC = ("09", "AZ", "az")
HEX_PRESERVING = ("09", "AF", "GZ", "af", "gz")

# Supported years for date detection, and every day of a leap year as MM-DD.
YEARS = range(1900, 2100)
DAYS = [
    f"{month:02}-{day + 1:02}"
    for month in range(1, 13)
    for day in range(monthrange(2000, month)[1])
]

# Date formats as (pattern, replacement to ISO, replacement from ISO). The first match takes precedence.
ISO_DATE = r"(\d{4})-(\d\d)-(\d\d)"
DATE_FORMS = (
    (ISO_DATE, "$1-$2-$3", "$1-$2-$3"),
    (r"(\d{4})/(\d\d)/(\d\d)", "$1-$2-$3", "$1/$2/$3"),
    (r"(\d\d)\.(\d\d)\.(\d{4})", "$3-$2-$1", "$3.$2.$1"),
    (r"(0[1-9]|1[0-2])/(\d\d)/(\d{4})", "$3-$1-$2", "$2/$3/$1"),
    (r"(\d\d)/(\d\d)/(\d{4})", "$3-$2-$1", "$3/$2/$1"),
)


class PiiFormat(NamedTuple):
    """Format of one PII kind. Values are encoded as symbols: integers that can be substituted within their range."""

    pattern: str
    symbols: Callable[[Column], Column]
    render: Callable[
        [Column, Column], Column
    ]  # (original value, permuted numbers) -> pseudonym
    is_valid: Callable[[Column], Column] = F.isnotnull
    context: str = START  # lookaround that must match at the start of the value
    only_if_announced: bool = (
        False  # True if only the context distinguishes the value from an ordinary word
    )


def interleave(segments: Column, values: Column) -> Column:
    """Build a string by inserting ``values`` between consecutive ``segments``."""
    return F.array_join(
        F.zip_with(
            segments, values, lambda segment, value: F.concat_ws("", segment, value)
        ),
        "",
    )


def _symbol(number: Column, low: Column | int, radix: Column | int) -> Column:
    fields = {"number": number, "low": low, "radix": radix}
    return F.struct(
        *(F.lit(value).cast("int").alias(name) for name, value in fields.items())
    )


def _characterwise_format(
    pattern: str, alphabet: Sequence[str], head: str = "", tail: str = ""
) -> PiiFormat:
    """Build a format that substitutes ``alphabet`` characters, preserving the ``head`` prefix and ``tail`` suffix."""
    char_class = "[" + "".join(f"{first}-{last}" for first, last in alphabet) + "]"

    def extract_group(value: Column, group: int) -> Column:
        return F.regexp_extract(value, f"^({head})(.*)({tail})$", group)

    def to_symbol(character: Column) -> Column:
        range_cases = [
            F.when(
                character <= last,
                _symbol(F.ascii(character), ord(first), ord(last) - ord(first) + 1),
            )
            for first, last in alphabet
        ]
        return F.coalesce(*range_cases)

    def encode(value: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(extract_group(value, 2), F.lit(char_class), 0),
            to_symbol,
        )

    def render(value: Column, numbers: Column) -> Column:
        body = interleave(
            F.split(extract_group(value, 2), char_class),
            F.transform(numbers, lambda code: F.char(code)),
        )
        return F.concat(extract_group(value, 1), body, extract_group(value, 3))

    return PiiFormat(pattern, encode, render)


def _luhn_checksum(value: Column) -> Column:
    digits = F.reverse(F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<int>"))
    doubled = F.transform(
        digits,
        lambda digit, index: F.when(index % 2 == 0, digit)
        .when(digit < 5, 2 * digit)
        .otherwise(2 * digit - 9),
    )
    return F.aggregate(doubled, F.lit(0), lambda acc, digit: acc + digit) % 10


def _card_format(pattern: str, is_valid: Callable[[Column], Column]) -> PiiFormat:
    """Build a card format that keeps the leading network digit and sets the last to preserve the Luhn checksum."""
    base_format = _characterwise_format(pattern + END, DIGITS, head=r"\d", tail=r"\d")

    def render(value: Column, numbers: Column) -> Column:
        body = F.left(base_format.render(value, numbers), F.length(value) - 1)
        check_digit = F.pmod(
            _luhn_checksum(value) - _luhn_checksum(F.concat(body, F.lit("0"))),
            F.lit(10),
        )
        return F.concat(body, check_digit.cast("string"))

    return base_format._replace(render=render, is_valid=is_valid)


def _iban_format() -> PiiFormat:
    """Build an IBAN format that preserves the country code and recomputes the check digits."""
    pattern = (
        r"[A-Z]{2}(?!0[01]|99)\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)"
        + END
    )
    base_format = _characterwise_format(pattern, ALPHANUMERIC, head=".{4}")

    def mod97_checksum(value: Column) -> Column:
        characters = F.regexp_extract_all(
            F.regexp_replace(value, "^(.{4})(.*)$", "$2$1"), F.lit(r"\w"), 0
        )
        numbers = F.transform(
            characters, lambda character: F.conv(character, 36, 10).cast("int")
        )
        return F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, number: (acc * F.when(number < 10, 10).otherwise(100) + number)
            % 97,
        )

    def render(value: Column, numbers: Column) -> Column:
        with_zero_check = F.overlay(base_format.render(value, numbers), F.lit("00"), 3)
        return F.overlay(
            with_zero_check,
            F.format_string("%02d", 98 - mod97_checksum(with_zero_check)),
            3,
        )

    return base_format._replace(
        render=render, is_valid=lambda value: mod97_checksum(value) == 1
    )


def _ip_address_format() -> PiiFormat:
    """Build an IPv4 format that keeps each octet below 256 and preserves its digit count."""

    def to_symbol(octet: Column) -> Column:
        below_100 = F.when(octet < 10, _symbol(octet, 0, 10)).when(
            octet < 100, _symbol(octet, 10, 90)
        )
        return below_100.otherwise(_symbol(octet, 100, 156))

    return PiiFormat(
        rf"{OCTET}(?:\.{OCTET}){{3}}{END}",
        lambda value: F.transform(F.split(value, r"\.").cast("array<int>"), to_symbol),
        lambda _, numbers: F.array_join(numbers.cast("array<string>"), "."),
    )


def _ssn_format() -> PiiFormat:
    """Build an SSN format with area numbers 1-899 (excluding 666) and non-zero group and serial numbers."""

    def encode(value: Column) -> Column:
        area, group, serial = (
            F.split(value, "-")[index].cast("int") for index in range(3)
        )
        area -= (area > 666).cast("int")
        return F.array(
            _symbol(area, 1, 898), _symbol(group, 1, 99), _symbol(serial, 1, 9999)
        )

    def render(_: Column, numbers: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            numbers[0] + (numbers[0] >= 666).cast("int"),
            numbers[1],
            numbers[2],
        )

    return PiiFormat(
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}" + END, encode, render
    )


def _date_candidates(iso: Column) -> Column:
    """Return the candidate replacement years and MM-DD values for an ISO date.

    Leap years map only to leap years. Days 1-12 map only to days 1-12, because slash-separated dates are ambiguous
    between DD/MM and MM/DD. This keeps their pseudonyms valid in both formats and avoids collisions with other dates.
    """

    def to_array(values: Iterable) -> Column:
        return large_literal(list(map(str, values)), "array<string>")

    leap_years = to_array(filter(isleap, YEARS))
    days_after_12th = to_array(day for day in DAYS if day[3:] > "12")
    is_leap = F.array_contains(leap_years, F.substring(iso, 1, 4))
    years = F.when(is_leap, leap_years).otherwise(
        to_array(year for year in YEARS if not isleap(year))
    )
    days = F.when(
        F.substring(iso, 9, 2) <= "12", to_array(day for day in DAYS if day[3:] <= "12")
    )
    return F.array(
        years,
        days.when(is_leap, days_after_12th).otherwise(
            F.array_remove(days_after_12th, "02-29")
        ),
    )


def _date_format() -> PiiFormat:
    """Build a date format that maps each valid date to another with the same field order and separators."""

    def as_iso(value: Column) -> Column:
        cases = [
            F.when(value.rlike(regex), F.regexp_replace(value, regex, to_iso))
            for regex, to_iso, _ in DATE_FORMS
        ]
        return F.coalesce(*cases)

    def to_symbol(choices: Column, part: Column) -> Column:
        return _symbol(F.array_position(choices, part), 1, F.size(choices))

    def encode(value: Column) -> Column:
        return let(
            as_iso(value),
            lambda iso: F.zip_with(
                _date_candidates(iso), F.split(iso, "-", 2), to_symbol
            ),
        )

    def render(value: Column, numbers: Column) -> Column:
        parts = F.zip_with(
            let(as_iso(value), _date_candidates),
            numbers,
            lambda choices, number: choices[number - 1],
        )
        replacement = F.coalesce(
            *(F.when(value.rlike(regex), from_iso) for regex, _, from_iso in DATE_FORMS)
        )
        return F.regexp_replace(F.array_join(parts, "-"), F.lit(ISO_DATE), replacement)

    pattern = "|".join(regex for regex, _, _ in DATE_FORMS)
    return PiiFormat(
        rf"(?:{pattern})(?:{END}|(?=T\d))",
        encode,
        render,
        lambda value: F.year(as_iso(value).try_cast("date")).between(
            YEARS[0], YEARS[-1]
        ),
    )


def _email_format() -> PiiFormat:
    """Build an email format that preserves punctuation, non-ASCII letters and the top-level domain."""
    pattern = (
        MAILBOX_CHARACTER
        + r"{1,256}+@(?:[\p{IsLatin}0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}"
    )
    return _characterwise_format(pattern, ALPHANUMERIC, tail=r"\.[A-Za-z]+")._replace(
        context=f"(?<!{MAILBOX_CHARACTER})"
    )


def _phone_format() -> PiiFormat:
    """Build a format for North American and international phone numbers that preserves the country code."""
    north_american = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
    international = r"\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ -]?\d){7,12}"
    return _characterwise_format(
        f"(?:{north_american}|{international}){END}",
        DIGITS,
        head=r"\+\d{1,3}(?=\D)|\+\d|",
    )


def _secret_format() -> PiiFormat:
    """Build a format for long values assigned to a name ending in token, secret, key or password."""
    context = r"""(?<![\w/+-])(?=[\w/+-]{16})(?<=(?i:token|secret|key|password)["']?\s{0,3}[:=]\S{0,3}\s{0,3}["']?)"""
    return _characterwise_format(r"[\w/+-]{16,512}", HEX_PRESERVING)._replace(
        context=context, only_if_announced=True
    )


# Order matters: a value is assigned the first kind whose pattern matches and whose validation passes.
FORMATS = {
    "email": _email_format(),
    "iban": _iban_format(),
    "card": _card_format(
        r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
        lambda value: _luhn_checksum(value) == 0,
    ),
    "account": _card_format(
        r"(?:\d{16}|\d{4}(?:-\d{4}){3})", lambda value: _luhn_checksum(value) != 0
    ),
    "ip_address": _ip_address_format(),
    "ssn": _ssn_format(),
    "date": _date_format(),
    "phone": _phone_format(),
    "secret": _secret_format(),
}

# "account" is opt-in: 16 digits that fail the Luhn check could be an account, a mistyped card or just an order number.
DEFAULT_KINDS = tuple(kind for kind in FORMATS if kind != "account")
