"""Readers for an input folder, where each source is a Parquet file or folder `<name>.parquet`.

A CSV delivery may instead be a folder `<name>/` containing the original CSV files.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillhouse.sources.csv_dialects import PLAIN, Dialect
from tillhouse.sources.deliveries import Delivery
from tillhouse.sources.layouts import CSV_LINE_COLUMNS, Layout, to_ddl
from tillhouse.sources.text_files import scan_lines
from tillhouse.storage.files import HadoopPath


@dataclass(frozen=True)
class InputFolder:
    """Readers for the sources under `location`, all with explicit schemas."""

    spark: SparkSession
    location: str

    def raw(self, layout: Layout) -> DataFrame:
        """Read a preloaded raw table."""
        return self._read(layout.raw_name, layout.columns)

    def feed(self, layout: Layout) -> DataFrame:
        """Read all messages that a feed has delivered so far."""
        return self._read(layout.feed_name, layout.feed_columns)

    def has_csv_files(self, layout: Layout) -> bool:
        """Return whether the delivery consists of CSV files rather than a table of lines."""
        return HadoopPath(self.spark, self._csv_folder(layout)).exists()

    def delivery(self, layout: Layout, dialect: Dialect = PLAIN) -> Delivery:
        """Read a CSV delivery and split it into accepted rows and rejected lines."""
        if self.has_csv_files(layout):
            return Delivery.of_files(
                self.spark, self._csv_folder(layout), layout, dialect
            )
        return Delivery.of_lines(
            self._read(layout.csv_name, CSV_LINE_COLUMNS), layout, dialect
        )

    def feed_stream(self, layout: Layout, files_per_batch: int) -> DataFrame:
        """Read a feed's messages as a stream."""
        return self._stream(layout.feed_name, layout.feed_columns, files_per_batch)

    def csv_stream(self, layout: Layout, files_per_batch: int) -> DataFrame:
        """Read the delivered lines as a stream. Lines from CSV files have no line numbers yet."""
        if not self.has_csv_files(layout):
            return self._stream(layout.csv_name, CSV_LINE_COLUMNS, files_per_batch)
        return scan_lines(
            self._stream_reader(files_per_batch), self._csv_folder(layout)
        )

    def _csv_folder(self, layout: Layout) -> str:
        return f"{self.location}/{layout.csv_name}"

    def _read(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(columns)).parquet(
            f"{self.location}/{name}.parquet"
        )

    def _stream_reader(self, files_per_batch: int) -> DataStreamReader:
        # By default, Spark skips late-arriving files that are over a week older than the newest.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        return reader.option("maxFilesPerTrigger", files_per_batch)

    def _stream(
        self, name: str, columns: Mapping[str, str], files_per_batch: int
    ) -> DataFrame:
        reader = self._stream_reader(files_per_batch).schema(to_ddl(columns))
        # The braces turn the path into a glob, which can match a single file as well as a folder.
        return reader.parquet(f"{self.location}/{{{name}.parquet}}")
