"""Helpers for building the reference SQL that tests compare job output against.

Each package has a `plain_sql` module that defines its expected results in DuckDB SQL over the input
tables. These favor simplicity over scalability and share no code with the Spark jobs.
"""

IS_VALID_MONTH = "year IS NOT NULL AND month_num BETWEEN 1 AND 12"
MONTH_INDEX = "(year::BIGINT * 12 + month_num - 1)"


def _trim(text: str) -> str:
    return f"trim({text}, ' ')"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return f"try_cast(regexp_extract({_trim(text)}, '^{pattern}$') AS {data_type})"


def whole(text: str, data_type: str = "INTEGER") -> str:
    return _cast_if_matches(text, "[+-]?[0-9]+", data_type)


def identifier(text: str) -> str:
    return whole(text, "BIGINT")


def decimal(text: str, precision: int = 10) -> str:
    return _cast_if_matches(
        text, "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", f"DECIMAL({precision},2)"
    )


def day(text: str, separator: str) -> str:
    """Build SQL that parses a date, accepting it only if it round-trips through the same format."""
    when_clauses = []
    for date_format in (
        "%Y-%m-%d",
        "%Y-%m-%d %H:%M:%S",
        separator.join(["%d", "%m", "%Y"]),
    ):
        parsed = f"try_strptime({_trim(text)}, '{date_format}')"
        is_valid = f"year({parsed}) >= 1 AND strftime({parsed}, '{date_format}') = {_trim(text)}"
        when_clauses.append(f"WHEN {is_valid} THEN {parsed}::DATE")
    return f"CASE {' '.join(when_clauses)} END"


def upper(text: str) -> str:
    return f"upper({_trim(text)})"


def remove_carriage_returns(text: str) -> str:
    return f"replace({text}, chr(13), '')"


def yes_no(text: str) -> str:
    return f"if({upper(text)} IN ('YES', 'Y', '1', 'TRUE'), 'YES', 'NO')"


def amount(value: str) -> str:
    return f"({value})::DECIMAL(20,2)"


def ratio(numerator: str, denominator: str, factor: int = 1) -> str:
    """Build SQL for a ratio rounded half away from zero.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    dividend = f"(({numerator})::DECIMAL(30,4) * 10000)::HUGEINT * {100 * factor}"
    divisor = f"nullif((({denominator})::DECIMAL(30,4) * 10000)::HUGEINT, 0)"
    magnitude = f"(2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    return amount(
        f"(sign({dividend}) * sign({divisor}) * ({magnitude}))::DECIMAL(30,0) * 0.01"
    )


def percent(part: str, total: str) -> str:
    return ratio(part, total, 100)


def mean(value: str) -> str:
    return ratio(f"sum({value})", f"count({value})")


def same(left: str, right: str, columns: str) -> str:
    """Build a null-safe join condition between two relations on comma-separated columns."""
    names = [name.strip() for name in columns.split(",")]
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in names
    )


def ascending(columns: str) -> str:
    return ", ".join(f"{name.strip()} NULLS FIRST" for name in columns.split(","))
