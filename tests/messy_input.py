"""Generate a small, random, fully synthetic test dataset that is far dirtier than real data.

Values are drawn from small pools to produce duplicate keys, ranking ties, cycles in the manager
hierarchy, and feed messages that correct or void one another.
"""

from datetime import timedelta
from random import Random

from tests.support import FEED_START, employee
from tillhouse.sources import layouts

UNPARSEABLE_VALUES = [
    None,
    "",
    " ",
    "x",
    "4.0",
    "1e2",
    "\t4",
    "4\r",
    "4\n",
    "-",
    "٤",
    "9" * 20,
]
EDGE_CASE_AMOUNTS = [
    "0",
    "-0.004",
    "0.005",
    "-2.345",
    ".5",
    "12.",
    "+7",
    "$3",
    "99999999.995",
    "1,5",
    ".",
]
EDGE_CASE_AMOUNTS += ["99999999.99", "-99999999.99"]
EDGE_CASE_DATES = ["2024-02-30", "2024-1-5", "0000-01-01", "1500-03-01", "07/13/2025"]
EDGE_CASE_DATES += [
    "2025-01-05 24:00:00",
    "2025-01-05T10:00:00",
    "0001-01-01",
    "9999-12-31",
]
NAMES = ["Ana", " ana ", "ANA", "Bø", "Çe\t", " Di", "𝒵ed", "ｚed", "", None]
DEPARTMENTS = [
    "Audio",
    " audio",
    "Apllances",
    "APPLIANCES",
    "mobl",
    "Mobl apll",
    "",
    None,
]
STORES = ["North", "north \r", " NORTH", "South\r", "\r", "Web", None]
WORDS = [
    "Kettle",
    "Kettel",
    "Ketle",
    "Kéttle",
    'TV 55"',
    'TV 65"',
    "T",
    "",
    "Dock 😀",
    "Dock",
]
MONTHS = [(2024, 7), (2024, 11), (2024, 12), (2025, 1), (2025, 2), (2025, 6), (2025, 7)]
EDGE_CASE_MONTHS = [
    (2025, 0),
    (2025, 13),
    (None, 1),
    (2025, None),
    (25, 7),
    (-1, 12),
    (0, 1),
    (9999, 0),
]
CSV_CORRUPTIONS = [
    ",",
    '"',
    '""',
    '"a,b"',
    "\r",
    " ",
    "\ufeff",
    "é" * 45,
    "😀" * 250,
    "x" * 501,
]


class _MessyDataGenerator(Random):
    def mostly(self, default, alternatives, probability=0.06):
        return self.choice(alternatives) if self.random() < probability else default

    def number(self, value, invalid_rate=0.04):
        if value is None:
            return None
        formats = [f" {value} ", f"{value:04}", f"{value:+}"]
        return self.mostly(
            self.mostly(str(value), formats), UNPARSEABLE_VALUES, invalid_rate
        )

    def money(self, *amounts):
        return self.mostly(
            self.choice(amounts), EDGE_CASE_AMOUNTS + UNPARSEABLE_VALUES, 0.15
        )

    def flag(self, probability):
        return self.number(self.mostly(int(self.random() < probability), [2, -1], 0.03))

    def day(self, year, month, day, separator):
        iso = f"{year}-{month:02}-{day:02}"
        formats = [
            iso,
            f" {iso} 23:59:59 ",
            f"{day:02}{separator}{month:02}{separator}{year}",
        ]
        return self.mostly(self.choice(formats), EDGE_CASE_DATES + UNPARSEABLE_VALUES)

    def eligibility(self):
        return self.choice(
            ["yes", " Y ", "1", "True", "YES", "yes", "no", "yes\r", None]
        )

    def employee(self):
        employee_id = self.randint(1, 30)
        return [
            self.number(employee_id),
            self.choice(NAMES),
            self.choice(NAMES),
            self.choice(["Seller", "Seller", "seller ", "N/A", None]),
            self.mostly(self.choice(DEPARTMENTS), ["Adio", "Applíance"], 0.1),
            self.choice(STORES),
            self.day(*self.choice([(2023, 12, 1), (2025, 1, 12)]), "-"),
            self.money("15.50", "17.255", "-4"),
            self.mostly("Full", ["Part", None], 0.3),
            self.mostly(
                self.number(self.mostly(employee_id - 1, range(35), 0.4)),
                [f"{employee_id}\r"],
            ),
        ]

    def product_name(self):
        name = f"{self.choice(WORDS)} {self.choice(['', 'ab', 'ba', 'abc', 'long edition'])}"
        return self.mostly(name, [None])

    def product(self):
        return [
            self.number(self.mostly(self.randint(1, 30), range(40, 50), 0.3)),
            self.product_name(),
            self.choice(["Kitchen", " kitchen", "Video", "", None]),
            self.choice(["Acme", "acme ", "Acme", "Other", None]),
            self.money("19.99", "250", "30"),
            self.eligibility(),
            self.money("12.5\r", " 33.335 \r", "1\r0", "1000", "-5"),
        ]

    def line(self):
        year, month = self.choice(MONTHS)
        booked_year, booked_month = self.mostly(
            (year, month), MONTHS + EDGE_CASE_MONTHS, 0.1
        )
        seller_id = self.mostly(self.randint(1, 33), [3], 0.3)
        return [
            self.number(self.choice([1, 2**63 - 1])),
            self.number(seller_id),
            self.number(booked_year, 0.01),
            self.number(booked_month, 0.01),
            self.choice(["May", " may", None]),
            self.day(year, month, self.mostly(1, [2, 3, 9], 0.3), "/"),
            self.number(self.mostly(10 * (seller_id % 7), [-5, 170, 2**31 - 1], 0.02)),
            self.number(self.mostly(self.randint(1, 9), range(34), 0.3)),
            self.product_name(),
            self.money("19.99", "-19.99", "250", "0.01"),
            self.number(self.mostly(1, [0, -1, 3, 2**31 - 1], 0.2)),
            self.eligibility(),
            *(
                self.flag(rate)
                for rate in (0.4, 0.2, 0.2, 0.5 if seller_id == 3 else 0.1)
            ),
            self.choice(STORES),
        ]

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def sent_at(self):
        """Return a timestamp, often within a microsecond of midnight and sometimes years early."""
        days = self.mostly(self.randrange(10), [-21000, -400, -1, 13, 14, 16, 31], 0.1)
        hours = self.choice([0, 0, 5, 23])
        offset_us = self.choice([0, 0, 1, -1])
        return FEED_START + timedelta(days=days, hours=hours, microseconds=offset_us)

    def csv_line(self, fields):
        fields = [(field or "").replace("\n", "") for field in fields]
        index = self.randrange(len(fields))
        quoted = '"' + fields[index].replace('"', '""') + '"'
        corrupted = [
            quoted,
            quoted,
            *CSV_CORRUPTIONS,
            *(prefix + fields[index] for prefix in CSV_CORRUPTIONS),
        ]
        fields[index] = self.mostly(fields[index], corrupted, 0.4)
        return self.mostly(
            ",".join(fields) + self.choice(["", "\r"]), ["", "\r", "TOTAL,9"]
        )


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all nine sources, keyed by source name."""
    generator, tables = _MessyDataGenerator(seed), {}
    for layout, make_fields, size in (
        (layouts.EMPLOYEES, generator.employee, 70),
        (layouts.PRODUCTS, generator.product, 70),
        (layouts.TILL_LINES, generator.line, 2500),
    ):
        rows = [
            dict(zip(layout.columns, make_fields(), strict=True))
            for _ in range(2 * size)
        ]
        tables[layout.raw_name] = generator.with_copies(rows[:size])
        tables[layout.feed_name] = generator.with_copies(
            [
                {"message_id": n, "sent_at": generator.sent_at(), **rows[size + n]}
                for n in range(size)
            ]
        )
        tables[layout.csv_name] = [
            {
                "file_name": f"{n % 3}.csv",
                "line_no": n // 3 + 1,
                "line": generator.csv_line(make_fields()),
            }
            for n in range(size)
        ]
    tables["raw_employees"] += _make_rehired_employee_rows()
    return tables


def _make_rehired_employee_rows() -> list[dict]:
    """Build employee rows that differ only in hire date, so joins to their sales fan out."""
    return [
        employee(5, last_name=name, hire_date=f"2020-01-0{day}")
        for name, hire_count in (("Second", 2), ("First", 1), ("Third", 3))
        for day in range(1, hire_count + 1)
    ]
