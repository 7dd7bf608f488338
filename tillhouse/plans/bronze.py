"""Bronze layer: lossless ingestion of delivered CSV lines into string-typed raw tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tillhouse.concurrency import map_concurrently
from tillhouse.operators.joins import union_all
from tillhouse.sources import layouts
from tillhouse.sources.csv_dialects import PLAIN, QUOTED, REJECTED_COLUMNS, Dialect
from tillhouse.sources.deliveries import Delivery
from tillhouse.sources.inputs import InputFolder
from tillhouse.sources.layouts import Layout
from tillhouse.storage.tables import Table
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def raw_table(layout: Layout) -> Table:
    return Table("bronze", layout.raw_name, layout.columns)


def quarantine_table(layout: Layout) -> Table:
    return Table("quarantine", layout.csv_name, REJECTED_COLUMNS)


def read_raw(spark: SparkSession, location: str, layout: Layout) -> DataFrame:
    """Read a raw table from a warehouse if it is loaded there, otherwise from an input folder."""
    warehouse = Warehouse(spark, location)
    if warehouse.holds(raw_table(layout)):
        return warehouse.read(raw_table(layout))
    return InputFolder(spark, location).raw(layout)


def load(warehouse: Warehouse, delivery: Delivery) -> None:
    """Overwrite the raw table with accepted lines and the quarantine table with rejected ones."""
    writes = [
        (raw_table(delivery.layout), delivery.accepted),
        (quarantine_table(delivery.layout), delivery.rejected),
    ]
    map_concurrently(warehouse.spark, lambda args: warehouse.replace(*args), writes)


def load_files(
    warehouse: Warehouse,
    employees_path: str,
    products_path: str,
    pos_path: str,
    dialect: Dialect = PLAIN,
) -> DataFrame:
    """Overwrite the bronze layer from three paths, each a CSV file or a folder of CSV files.

    Returns one row per file with the counts of lines read (excluding the header), loaded and
    rejected, and the first rejected line number. Nothing is written unless all paths are readable.
    """
    spark = warehouse.spark
    sources = zip((employees_path, products_path, pos_path), layouts.ALL_LAYOUTS)
    deliveries = map_concurrently(
        spark, lambda source: Delivery.of_files(spark, *source, dialect), sources
    )
    map_concurrently(spark, lambda delivery: load(warehouse, delivery), deliveries)
    return union_all(_audit_files(warehouse, delivery) for delivery in deliveries)


def _load_and_read(
    warehouse: Warehouse, input_dir: str, layout: Layout, dialect: Dialect = PLAIN
) -> DataFrame:
    load(warehouse, InputFolder(warehouse.spark, input_dir).delivery(layout, dialect))
    return warehouse.read(raw_table(layout))


def _audit_files(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    rejected_by_file = (
        warehouse.read(quarantine_table(delivery.layout))
        .groupBy("file_name")
        .agg(
            count("*").alias("rejected"), F.min("line_no").alias("first_rejected_line")
        )
    )
    return delivery.files.join(rejected_by_file, "file_name", "left").select(
        lit(delivery.layout.raw_name).alias("table_name"),
        "file_name",
        "lines_read",
        (col("lines_read") - zeroifnull("rejected")).alias("rows_loaded"),
        zeroifnull("rejected").alias("lines_rejected"),
        "first_rejected_line",
    )


def _audit_line_counts(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    layout = delivery.layout
    source_counts = delivery.files.agg(
        count("*").alias("file_count"),
        zeroifnull(F.sum("lines_read")).alias("lines_read"),
    )
    loaded_count = warehouse.read(raw_table(layout)).select(count("*"))
    rejected_count = warehouse.read(quarantine_table(layout)).select(count("*"))
    return source_counts.select(
        lit(layout.raw_name).alias("table_name"),
        "*",
        loaded_count.scalar().alias("rows_loaded"),
        rejected_count.scalar().alias("lines_rejected"),
    )


def bronze_employees(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace bronze.raw_employees with the delivered staff files and return it."""
    return _load_and_read(Warehouse(spark, warehouse_dir), input_dir, layouts.EMPLOYEES)


def bronze_products(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace bronze.raw_products with the delivered catalog files and return it."""
    return _load_and_read(Warehouse(spark, warehouse_dir), input_dir, layouts.PRODUCTS)


def bronze_products_quoted(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the product files as quoted CSV, so names containing commas are not rejected."""
    return _load_and_read(
        Warehouse(spark, warehouse_dir), input_dir, layouts.PRODUCTS, QUOTED
    )


def bronze_pos_transactions(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace bronze.raw_pos_transactions with the delivered till files and return it."""
    return _load_and_read(
        Warehouse(spark, warehouse_dir), input_dir, layouts.TILL_LINES
    )


def bronze_layer_load(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all three deliveries and return each one's counts of lines read, loaded and rejected."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = InputFolder(spark, input_dir)

    def load_and_audit(layout: Layout) -> DataFrame:
        delivery = inputs.delivery(layout)
        load(warehouse, delivery)
        return _audit_line_counts(warehouse, delivery)

    log.info("bronze layer: loading from %s", input_dir)
    audits = map_concurrently(spark, load_and_audit, layouts.ALL_LAYOUTS)
    log.info("bronze layer: done")
    return union_all(audits)


def bronze_rejected_lines(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed lines and return them with source position and rejection reason."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = InputFolder(spark, input_dir)

    def quarantine_rejected(layout: Layout) -> DataFrame:
        table = quarantine_table(layout)
        warehouse.replace(table, inputs.delivery(layout).rejected)
        return warehouse.read(table)

    return union_all(map_concurrently(spark, quarantine_rejected, layouts.ALL_LAYOUTS))
