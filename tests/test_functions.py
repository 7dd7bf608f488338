from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction
from math import floor
from random import Random

import pytest
from pyspark.sql.functions import col

from tillhouse.functions import calendar, ratios, text
from tillhouse.plans import cleaning

# Synthetic, deliberately malformed values.
NON_NUMERIC_VALUES = [
    "",
    " ",
    "-",
    "+",
    "x",
    "4 2",
    "\t4",
    "4\r",
    "4\n",
    "٤٢",
    "1e2",
    "$4",
    "(4)",
    None,
]

PARSER_CASES = {
    "whole number": (
        text.whole_number,
        {" 0042 ": 42, "+7": 7, "-2147483648": -(2**31), "0" * 30 + "1": 1},
        [*NON_NUMERIC_VALUES, "42.0", "2147483648"],
    ),
    "small count": (
        text.small_count,
        {"0": 0, "1": 1, " 1": 1, "-3": -3},
        [*NON_NUMERIC_VALUES, "Y"],
    ),
    "identifier": (
        text.identifier,
        {str(2**63 - 1): 2**63 - 1},
        [*NON_NUMERIC_VALUES, str(2**63)],
    ),
    "decimal": (
        text.decimal,
        {
            "12.": Decimal("12"),
            " .5 ": Decimal("0.5"),
            "2.345": Decimal("2.35"),
            "-2.345": Decimal("-2.35"),
            "0.004" + "9" * 60: Decimal("0"),
            "99999999.994": Decimal("99999999.99"),
        },
        [
            *NON_NUMERIC_VALUES,
            ".",
            "1.2.3",
            "1,5",
            "12%",
            "NaN",
            "99999999.995",
            "9" * 60,
        ],
    ),
    "margin": (cleaning.MARGIN.rule, {" 12.5 \r": Decimal("12.5")}, ["999.995", "\r"]),
    "sale date": (
        cleaning.SLASHED_DATE.rule,
        dict.fromkeys(
            ["2024-02-29", " 2024-02-29 23:59:59 ", " 29/02/2024"], date(2024, 2, 29)
        ),
        [
            "2023-02-29",
            "2024-2-9",
            "02/29/2024",
            "29-02-2024",
            "2024-02-29T10:00:00",
            "2024",
            None,
        ],
    ),
    "hire date": (
        cleaning.DASHED_DATE.rule,
        {"05-01-2024": date(2024, 1, 5)},
        ["05/01/2024", "2024-01-05 25:00:00", "2024-01-05\r", "0000-01-01"],
    ),
    "standard": (
        text.standard,
        {" crème\t ": "CRÈME\t", "straße": "STRASSE", " ": ""},
        [None],
    ),
    "store": (text.store_name, {" north \r": "NORTH"}, [None]),
    "eligibility": (
        text.yes_or_no,
        {" y ": "YES", "True": "YES", "yes\r": "NO", None: "NO"},
        [],
    ),
    "department": (
        text.department,
        {
            " apllances": "APPLIANCES",
            "Mobl": "MOBILE",
            "mobl apll": "APPLIANCES",
            "Tv ": "TV",
        },
        [None],
    ),
}


@pytest.mark.parametrize("name", PARSER_CASES)
def test_parses_raw_strings(spark, name):
    parser, valid_cases, invalid_inputs = PARSER_CASES[name]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    raw_df = spark.createDataFrame([(raw,) for raw in expected], "raw string")
    assert dict(raw_df.select("raw", parser(col("raw"))).collect()) == expected


def _round_to_cents(value: Fraction) -> Decimal:
    cents = floor(abs(value) * 100 + Fraction(1, 2))
    return Decimal(cents if value > 0 else -cents) / 100


def test_ratios_are_exact_near_rounding_boundaries(spark):
    rng = Random(1)
    denominators = rng.choices([-800, 300, 20000, 7], k=300)
    cents = [(rng.randint(-9999, 9999), denominator) for denominator in denominators]
    cents += [(10**17 + offset, 2 * 10**19) for offset in (-1, 0, 1)]
    pairs = [
        (Decimal(numerator) / 100, Decimal(denominator) / 100)
        for numerator, denominator in cents
    ]
    df = spark.createDataFrame(pairs, "top decimal(20,2), bottom decimal(20,2)")
    result_df = df.select(
        "*", ratios.ratio("top", "bottom"), ratios.percent("top", "bottom")
    )
    for numerator, denominator, ratio, percent in result_df.collect():
        exact = Fraction(numerator) / Fraction(denominator)
        assert (ratio, percent) == (
            _round_to_cents(exact),
            _round_to_cents(100 * exact),
        )


def test_ratios_are_null_for_null_input_or_invalid_denominator(spark):
    ratio_cols = (
        ratios.ratio("1", "0"),
        ratios.percent("NULL", "2"),
        ratios.percent_of_positive("1", "-2"),
    )
    assert spark.range(1).select(*ratio_cols).first() == (None, None, None)


def test_first_full_day_rounds_up_to_utc_midnight(spark):
    expected = {
        datetime(2025, 7, 1, tzinfo=timezone.utc): date(2025, 7, 1),
        datetime(2025, 7, 1, microsecond=1, tzinfo=timezone.utc): date(2025, 7, 2),
        datetime(1969, 12, 30, 23, tzinfo=timezone.utc): date(1969, 12, 31),
    }
    df = spark.createDataFrame(list(expected.items()), "moment timestamp, day date")
    assert df.where(calendar.first_full_day(col("moment")) != col("day")).isEmpty()


def test_invalid_months_map_to_period_zero(spark):
    months = [(2024, 12), (2024, 13), (None, 1), (2**31 - 1, 1)]
    df = spark.createDataFrame(months, "year int, month_num int")
    periods_df = df.select(calendar.period(col("year"), col("month_num")))
    assert [period for (period,) in periods_df.collect()] == [202412, 0, 0, 0]
