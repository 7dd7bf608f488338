"""CSV dialects for parsing lines into the fields of a layout.

Spark's CSV reader drops empty lines and carriage returns and pads or truncates ragged rows. The raw
layer must preserve every character and account for every line, so lines are parsed with string
functions instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    when,
)

from tillhouse.sources.layouts import CSV_LINE_COLUMNS, Layout

IS_DATA_LINE = "line_no <> 1"
REJECTED_COLUMNS = {
    "table_name": "string",
    **CSV_LINE_COLUMNS,
    "field_count": "int",
    "reason": "string",
}


class Dialect:
    """Unquoted CSV: every comma is a delimiter; quotes and carriage returns are literal."""

    def content(self, line: Column) -> Column:
        """Return the part of the line that contains its fields."""
        return line

    def field_pattern(self, quantifier: str) -> str:
        """Return the regex for one field, with `quantifier` constraining its length."""
        return f"[^,]{quantifier}+"

    def fields(self, line: Column) -> Column:
        """Split the line into an array of raw fields."""
        return split(line, ",")

    def value(self, field: Column) -> Column:
        """Return the decoded value of a raw field."""
        return field

    def fits(self, line: Column, layout: Layout) -> Column:
        """Check that the line has the layout's field count and no field exceeds its max length."""
        pattern = ",".join(
            self.field_pattern(f"{{0,{width}}}") for width in layout.widths.values()
        )
        return self.content(line).rlike(rf"\A{pattern}\z")

    def is_well_formed(self, line: Column) -> Column:
        """Check that the line is syntactically valid, regardless of field count and length."""
        pattern = self.field_pattern("*")
        return self.content(line).rlike(rf"\A{pattern}(?:,{pattern})*+\z")


class QuotedDialect(Dialect):
    """Quoted CSV: quoted fields may contain commas and doubled quotes; lines may end in CRLF."""

    def content(self, line: Column) -> Column:
        return regexp_replace(line, r"\r\z", "")

    def field_pattern(self, quantifier: str) -> str:
        return f'(?:"(?:[^"]|""){quantifier}+"|(?!")[^,]{quantifier}+)'

    def fields(self, line: Column) -> Column:
        terminated = concat(self.content(line), lit(","))
        return regexp_extract_all(terminated, lit(f"({self.field_pattern('*')}),"), 1)

    def value(self, field: Column) -> Column:
        unquoted = substr(field, lit(2), length(field) - 2)
        unescaped = replace(unquoted, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)


PLAIN = Dialect()
QUOTED = QuotedDialect()


def split_fields(
    lines_df: DataFrame, layout: Layout, dialect: Dialect = PLAIN
) -> DataFrame:
    """Split `line`, which must match the layout, into columns. Empty fields become null."""
    fields, empty = col("fields"), lit("")
    field_columns = {
        name: nullif(dialect.value(fields[position]), empty)
        for position, name in enumerate(layout.columns)
    }
    split_df = lines_df.withColumn("fields", dialect.fields(col("line")))
    return split_df.withColumns(field_columns).drop("line", "fields")


def parse_valid_lines(
    lines_df: DataFrame, layout: Layout, dialect: Dialect = PLAIN
) -> DataFrame:
    """Parse the data lines that match the layout, keeping their file name and line number."""
    valid_df = lines_df.where(IS_DATA_LINE).where(dialect.fits(col("line"), layout))
    return split_fields(valid_df.select(*CSV_LINE_COLUMNS), layout, dialect)


def get_rejected_lines(
    lines_df: DataFrame, layout: Layout, dialect: Dialect = PLAIN
) -> DataFrame:
    """Return the data lines that do not match the layout, unchanged, with a rejection reason."""
    line = col("line")
    field_count = col("field_count")
    reason = (
        when(~dialect.is_well_formed(line), "bad_quoting")
        .when(field_count < len(layout.columns), "too_few_fields")
        .when(field_count > len(layout.columns), "too_many_fields")
        .otherwise("too_long")
    )
    return (
        lines_df.where(IS_DATA_LINE)
        .where(~dialect.fits(line, layout))
        .withColumn("field_count", size(dialect.fields(line)))
        .withColumns({"table_name": lit(layout.raw_name), "reason": reason})
        .select(*REJECTED_COLUMNS)
    )
