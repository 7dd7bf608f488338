"""Registration of warehouse tables and views in the Spark SQL catalog.

Every object this library creates is tagged with its warehouse's location, and only tagged objects
are ever replaced. Tables are external, so dropping one never deletes data.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import SparkSession

from tillhouse.sources.layouts import to_ddl
from tillhouse.storage.files import HadoopPath
from tillhouse.storage.tables import Table

OWNER_PROPERTY = "tillhouse.warehouse"


class NameTakenError(RuntimeError):
    """A required name is already used by a table or view that no warehouse owns."""


class CatalogObject(Protocol):
    """A table or a view."""

    layer: str
    name: str


@dataclass(frozen=True)
class Catalog:
    """Manages one schema per layer, e.g. `<namespace>_bronze`, or `bronze` without a namespace.

    A name resolves to the warehouse that last registered it, so warehouses that are queried side
    by side need different namespaces.
    """

    spark: SparkSession
    namespace: str | None
    location: str

    def __post_init__(self):
        if self.namespace and not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", self.namespace):
            raise ValueError(
                f"the namespace {self.namespace!r} is not a plain SQL name"
            )

    def name_of(self, entry: CatalogObject) -> str:
        return f"{self._schema(entry)}.{entry.name}"

    def require_free(self, *entries: CatalogObject) -> None:
        """Raise `NameTakenError` if any name is used by an object that no warehouse owns."""
        for entry in entries:
            self._owner(entry)

    def enter_table(self, table: Table, path: str) -> None:
        name = self.name_of(table)
        self.withdraw(table)
        self._create_schema(table)
        partition_clause = (
            f"PARTITIONED BY ({table.partitioning.column})"
            if table.partitioning
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({to_ddl(table.stored_columns)}) "
            f"USING parquet {partition_clause} {self._mark} LOCATION :folder",
            args={"folder": path},
        )
        if table.partitioning and HadoopPath(self.spark, path).exists():
            self.spark.catalog.recoverPartitions(name)

    def enter_changes(
        self, table: Table, path: str, partitions: Sequence[int] | None
    ) -> None:
        """Register the given partitions without a full listing, or fall back to `enter_table`."""
        if not partitions or self._owner(table) != self._own_mark:
            self.enter_table(table, path)
            return
        partition_specs = " ".join(
            f"PARTITION ({table.partitioning.column} = {value})" for value in partitions
        )
        self.spark.sql(
            f"ALTER TABLE {self.name_of(table)} ADD IF NOT EXISTS {partition_specs}"
        )
        self.spark.catalog.refreshTable(self.name_of(table))

    def enter_view(self, view: CatalogObject, query: str) -> None:
        self.require_free(view)
        self._create_schema(view)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name_of(view)} {self._mark} AS {query}"
        )

    def withdraw(self, table: Table) -> None:
        """Drop the table from the catalog, so that queries and views fail instead of reading it."""
        if self._owner(table):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name_of(table)}")

    @property
    def _own_mark(self) -> str:
        return quote(self.location, safe="/:")

    @property
    def _mark(self) -> str:
        return f"TBLPROPERTIES ('{OWNER_PROPERTY}' = '{self._own_mark}')"

    def _schema(self, entry: CatalogObject) -> str:
        return f"{self.namespace}_{entry.layer}" if self.namespace else entry.layer

    def _create_schema(self, entry: CatalogObject) -> None:
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self._schema(entry)}")

    def _owner(self, entry: CatalogObject) -> str | None:
        """Return the owning warehouse's tag, or None if the object does not exist."""
        name = self.name_of(entry)
        if not self.spark.catalog.tableExists(name):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        if OWNER_PROPERTY not in properties:
            raise NameTakenError(
                f"{name} is not a warehouse's; drop it or choose a namespace"
            )
        return properties[OWNER_PROPERTY]
