"""Parse raw strings into typed, normalized values. Unparseable input becomes null.

Spark's casts are too lenient for the warehouse (they accept tabs, exponents and dates with missing
digits), so values are validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, replace, trim, upper, when

# Values that mean "yes" in the protection_eligible column.
TRUTHY_VALUES = ("YES", "Y", "1", "TRUE")

# Maps substrings of misspelled department names to the correct name; the first match wins.
DEPARTMENT_CORRECTIONS = {"APLL": "APPLIANCES", "MOBL": "MOBILE"}

# Placeholder for a missing position or hourly rate.
NOT_AVAILABLE = "N/A"

_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *{pattern} *\z")


def whole_number(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed integer; null if it is malformed or overflows `data_type`."""
    return when(_matches_pattern(text, _INTEGER_PATTERN), text.try_cast(data_type))


def identifier(text: Column) -> Column:
    """Parse an ID as a 64-bit integer."""
    return whole_number(text, "bigint")


def small_count(text: Column) -> Column:
    """Parse an integer, with a fast path that skips the regex for the common values 0 and 1."""
    return when(text == "0", 0).when(text == "1", 1).otherwise(whole_number(text))


def decimal(text: Column, precision: int = 10) -> Column:
    """Parse a plain decimal, rounding half away from zero to two places; null on overflow."""
    return when(
        _matches_pattern(text, _DECIMAL_PATTERN),
        text.try_cast(f"decimal({precision},2)"),
    )


def date(text: Column, day_first_separator: str) -> Column:
    """Parse a valid date in year-first format (dropping any time of day) or day-first format."""
    is_year_first = _matches_pattern(
        text, rf"{_YEAR_PATTERN}-\d\d-\d\d(?: {_TIME_PATTERN})?"
    )
    is_day_first = _matches_pattern(
        text, day_first_separator.join([r"\d\d", r"\d\d", _YEAR_PATTERN])
    )
    trimmed = trim(text)
    iso_date = concat_ws(
        "-", trimmed.substr(7, 4), trimmed.substr(4, 2), trimmed.substr(1, 2)
    )
    return when(is_year_first, text).when(is_day_first, iso_date).try_cast("date")


def standard(text: Column) -> Column:
    """Trim surrounding spaces and convert to uppercase."""
    return upper(trim(text))


def or_not_available(text: Column) -> Column:
    """Replace null with the NOT_AVAILABLE placeholder."""
    return coalesce(text, lit(NOT_AVAILABLE))


def remove_carriage_returns(text: Column) -> Column:
    """Remove carriage returns, which CRLF files leave in their last column."""
    return replace(text, lit("\r"))


def store_name(text: Column) -> Column:
    """Normalize a store name for comparison."""
    return standard(remove_carriage_returns(text))


def yes_or_no(text: Column) -> Column:
    """Map truthy values to 'YES' and everything else, including null, to 'NO'."""
    return when(standard(text).isin(*TRUTHY_VALUES), "YES").otherwise("NO")


def correct_department(text: Column) -> Column:
    """Return the correct department name for a known misspelling, or null if none matches."""
    normalized = standard(text)
    corrections = DEPARTMENT_CORRECTIONS.items()
    return coalesce(
        *(when(normalized.contains(typo), name) for typo, name in corrections)
    )


def department(text: Column) -> Column:
    """Normalize a department name, correcting known misspellings."""
    return coalesce(correct_department(text), standard(text))
