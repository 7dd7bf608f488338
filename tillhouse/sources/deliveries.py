"""Validation of CSV deliveries, splitting them into accepted rows and rejected lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from tillhouse.sources.csv_dialects import (
    IS_DATA_LINE,
    PLAIN,
    Dialect,
    parse_valid_lines,
    get_rejected_lines,
    split_fields,
)
from tillhouse.sources.layouts import Layout
from tillhouse.sources.text_files import (
    BLOCK_KEY,
    compute_block_offsets,
    add_line_numbers,
    scan_lines,
    add_serial_numbers,
)
from tillhouse.storage.files import HadoopPath
from tillhouse.storage.scratch import materialize


@dataclass(frozen=True)
class Delivery:
    """A parsed CSV delivery: `accepted` rows, `rejected` lines and `files` with `lines_read`."""

    layout: Layout
    accepted: DataFrame
    rejected: DataFrame
    files: DataFrame

    @classmethod
    def of_lines(
        cls, lines_df: DataFrame, layout: Layout, dialect: Dialect = PLAIN
    ) -> "Delivery":
        """Build a delivery from a DataFrame of (file_name, line_no, line)."""
        return cls(
            layout,
            parse_valid_lines(lines_df, layout, dialect).select(*layout.columns),
            get_rejected_lines(lines_df, layout, dialect),
            lines_df.groupBy("file_name").agg(
                count_if(expr(IS_DATA_LINE)).alias("lines_read")
            ),
        )

    @classmethod
    def of_files(
        cls, spark: SparkSession, path: str, layout: Layout, dialect: Dialect = PLAIN
    ) -> "Delivery":
        """Build a delivery from a CSV file or a folder, skipping entries that start with _ or a dot.

        The first scan materializes the invalid lines and per-block line counts, which determine all
        line numbers. Accepted rows come directly from a second scan, excluding each file's header.
        """
        lines_df = add_serial_numbers(scan_lines(spark.read, path))
        if HadoopPath(spark, path).is_file() and not lines_df.inputFiles():
            raise ValueError(
                f"Spark takes {path} for a hidden file; give it another name"
            )
        is_valid = dialect.fits(col("line"), layout)
        invalid_line = when(~is_valid, struct("serial", "line")).alias("misfit")
        aggregations = count("*").alias("lines"), F.min("serial").alias("serial")
        stats_df = materialize(
            lines_df.groupBy(*BLOCK_KEY, invalid_line).agg(*aggregations)
        )
        offsets_df = materialize(compute_block_offsets(stats_df, col("lines")))
        headers_df = offsets_df.where("block = 0").selectExpr("1 - shift AS serial")
        valid_df = lines_df.where(is_valid).join(headers_df, "serial", "left_anti")
        invalid_df = stats_df.where("misfit IS NOT NULL").select(*BLOCK_KEY, "misfit.*")
        return cls(
            layout,
            split_fields(valid_df.select("line"), layout, dialect),
            get_rejected_lines(
                add_line_numbers(invalid_df, offsets_df), layout, dialect
            ),
            stats_df.groupBy("file_name").agg(expr("sum(lines) - 1 AS lines_read")),
        )
