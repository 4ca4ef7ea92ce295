"""Strict parsers for string columns.

Each parser takes a SQL expression for a string column and returns SQL that parses it, yielding null for
invalid input. Spark's casts alone are too lenient: they accept `1d` as a number, `2024` as a date
and `t` as a boolean. Common formats are checked first, so most values need only one short regex match.

The parsers return SQL strings because a load applies them to dozens of columns, and parsing one expression
is far cheaper than building a tree of Column objects.
"""

from __future__ import annotations

from tillhouse.schema import Domain, Kind

# Accepted boolean literals (case-insensitive).
TRUE_WORDS = ("true", "1", "yes", "y")
FALSE_WORDS = ("false", "0", "no", "n")

_PAD = r"[ \t\r\n]*+"
_EXPONENT = r"(?:[eE][+-]?\d++)?"
_NUMERAL = rf"^{_PAD}[+-]?(?:\d++\.?\d*+|\.\d++){_EXPONENT}{_PAD}\z"
_ZERO = rf"^{_PAD}[+-]?(?:0++\.?0*+|\.0++){_EXPONENT}{_PAD}\z"
_COMMON_WHOLE = r"^[1-9]\d{0,19}+(?:\.0*+)?\z"
_COMMON_NUMBER = r"^-?\d{1,19}+(?:\.\d{1,9}+)?\z"
_INTEGER_LITERAL = rf"^{_PAD}[+-]?\d++{_PAD}\z"
_DAY = rf"^{_PAD}(?!0000)\d\d\d\d-\d\d-\d\d(?:[ T]|{_PAD}\z)"
_TIME = r"^(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def _matches(text: str, pattern: str) -> str:
    return f"{text} RLIKE r'{pattern}'"


def _magnitude(text: str) -> str:
    return f"abs(try_cast({text} AS double))"


def _significant_digits(text: str) -> str:
    return rf"btrim(regexp_replace({text}, r'(?s)[eE].*|\D', ''), '0')"


def is_number(text: str) -> str:
    """Check whether the text is a decimal number, with optional exponent, whose magnitude is below 10^20."""
    # Values just below the limit round up to it as doubles; detect them by their leading 9.
    limit = f"if({_matches(text, '^[^1-9]*+9')}, 1.1e20, 1e20)"
    return f"({_matches(text, _COMMON_NUMBER)} OR ({_matches(text, _NUMERAL)} AND {_magnitude(text)} < {limit}))"


def is_integer_literal(text: str) -> str:
    """Check whether the text is a number with no decimal point or exponent."""
    return _matches(text, _INTEGER_LITERAL)


def number(text: str) -> str:
    return f"CASE WHEN {is_number(text)} THEN try_cast({text} AS double) END"


def decimal(text: str, sql_type: str) -> str:
    """Parse a number as the decimal type `sql_type` with exact half-up rounding. Overflow yields null."""
    # Casting a value such as 1e-999999999 would expand its exponent, so handle extreme magnitudes first.
    return f"""CASE WHEN {_matches(text, _COMMON_NUMBER)} THEN try_cast({text} AS {sql_type})
        WHEN NOT {_matches(text, _NUMERAL)} OR {_magnitude(text)} >= 1e20 THEN NULL
        ELSE try_cast(if({_magnitude(text)} < 1e-40, '0', {text}) AS {sql_type}) END"""


def whole_text(text: str) -> str:
    """Normalize a whole number to its canonical string: `7.0`, `+7`, `007` and `70e-1` all become `7`.

    A number is whole if rounding preserves its significant digits. This check is exact for any
    number of digits.
    """
    rounded = f"string(try_cast({text} AS decimal(20,0)))"
    return f"""CASE WHEN {_matches(text, _COMMON_WHOLE)} THEN substring_index({text}, '.', 1)
        WHEN {_matches(text, _ZERO)} THEN '0'
        WHEN {_matches(text, _NUMERAL)} AND {_magnitude(text)} BETWEEN 1 AND 1e20
            AND {_significant_digits(text)} = btrim({rounded}, '-0') THEN {rounded} END"""


def is_whole(text: str) -> str:
    """Check whether the text is a whole number, yielding null for non-numeric input."""
    return f"CASE WHEN {whole_text(text)} IS NOT NULL THEN true WHEN {is_number(text)} THEN false END"


def exact_number_key(text: str) -> str:
    """Build a string key that two numeric strings share if and only if their values are equal."""
    return f"coalesce({whole_text(text)}, concat(string({number(text)}), ':', {_significant_digits(text)}))"


def day(text: str) -> str:
    """Parse a valid yyyy-MM-dd date, discarding any time component."""
    date_part = f"substring({text}, instr({text}, '-') - 4, 10)"
    return f"CASE WHEN {_matches(text, _DAY)} THEN try_cast({date_part} AS date) END"


def time_of_day(text: str) -> str:
    """Validate a strict HH:mm:ss time, yielding the text unchanged if valid and null otherwise."""
    return f"CASE WHEN {_matches(text, _TIME)} THEN {text} END"


def boolean(text: str) -> str:
    true_regex, false_regex = (
        rf"(?i)^{_PAD}(?:{'|'.join(words)}){_PAD}\z"
        for words in (TRUE_WORDS, FALSE_WORDS)
    )
    return f"CASE WHEN {_matches(text, true_regex)} THEN true WHEN {_matches(text, false_regex)} THEN false END"


def cast_to_domain(text: str, domain: Domain) -> str:
    """Parse the text as the domain's Spark type, which may be wider than the domain itself; see `in_domain`."""
    match domain.kind:
        case Kind.WHOLE:
            return f"try_cast({whole_text(text)} AS {domain.sql_type})"
        case Kind.MONEY:
            return decimal(text, domain.sql_type)
        case Kind.TEXT:
            return text
        case Kind.DATE:
            return day(text)
        case Kind.TIME:
            return time_of_day(text)
        case Kind.BOOLEAN:
            return boolean(text)


def in_domain(value: str, domain: Domain) -> str:
    """Check that a `cast_to_domain` result is non-null and within the declared range or length. Never yields null."""
    if domain.bounds:
        return f"coalesce({value} BETWEEN {domain.bounds[0]} AND {domain.bounds[1]}, false)"
    if domain.max_length:
        return f"coalesce(length({value}) <= {domain.max_length}, false)"
    return f"({value} IS NOT NULL)"
