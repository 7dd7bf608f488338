"""Helpers for reading text files with line numbers, splitting large files across tasks."""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from tillhouse.session import set_if_unset

BLOCK_KEY = ["file_name", "block"]


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read every line at or under `path`, with its file path and block start offset.

    Lines are split on line feeds only, so carriage returns are preserved.
    """
    escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
    return reader.text(escaped_path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def add_serial_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a `serial` column that is consecutive within each block and stable across scans.

    By default, file splits depend on the executor count, which can change, so the minimum
    partition count is pinned.
    """
    spark = lines_df.sparkSession
    set_if_unset(
        spark,
        {"spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism},
    )
    return lines_df.withColumn("serial", monotonically_increasing_id())


def compute_block_offsets(counts_df: DataFrame, line_count: Column) -> DataFrame:
    """Compute each block's offset from serial to line number, given `line_count` lines per row."""
    running_total = F.sum(F.sum(line_count)).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    return counts_df.groupBy(BLOCK_KEY).agg(
        (running_total - F.sum(line_count) + 1 - F.min("serial")).alias("shift")
    )


def add_line_numbers(lines_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Convert serials to 1-based line numbers per file, returning (file_name, line_no, line)."""
    return lines_df.join(offsets_df, BLOCK_KEY).selectExpr(
        "file_name", "serial + shift AS line_no", "line"
    )
