"""Access to the clean data used by reports, checks and models."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.calendar import MONTH
from tillhouse.functions.kpis import MEASURE_COLUMNS
from tillhouse.operators.dedupe import keep_first
from tillhouse.plans.bronze import read_raw
from tillhouse.plans.cleaning import EMPLOYEES, LINES, PRODUCTS, Entity
from tillhouse.plans.stored_monthly import STORED_MONTHLY
from tillhouse.plans.views import EMPLOYEE_MONTHLY
from tillhouse.sources.inputs import InputFolder
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse


class RetailData:
    """Read-only access to the data under `location`.

    For a warehouse, the stored silver tables are read, so cleaning runs only once. For a folder of
    raw tables, cleaning runs as part of each query. Reading a stored table with an incomplete
    update raises an error.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._warehouse = Warehouse(spark, location)

    def raw(self, entity: Entity) -> DataFrame:
        return read_raw(self._warehouse.spark, self._warehouse.location, entity.layout)

    def feed(self, entity: Entity) -> DataFrame:
        return InputFolder(self._warehouse.spark, self._warehouse.location).feed(
            entity.layout
        )

    def employees(self) -> DataFrame:
        return self._clean(EMPLOYEES)

    def products(self) -> DataFrame:
        return self._clean(PRODUCTS)

    def lines(self, *columns: str) -> DataFrame:
        """Return the clean POS lines. Requesting only the needed columns makes cleaning cheaper."""
        return self._clean(LINES, *columns)

    def stored_lines(self) -> DataFrame:
        """Return the clean POS lines, materialized if needed so repeated reads clean only once."""
        return (
            self.lines()
            if self._warehouse.holds(LINES.table)
            else materialize(self.lines())
        )

    def measured_lines(self) -> DataFrame:
        """Return the key, booked month and KPI input columns of the POS lines."""
        return self.lines(*LINES.key, *MONTH, *MEASURE_COLUMNS)

    def catalog(self) -> DataFrame:
        """Return products deduplicated by id, keeping the name that sorts first."""
        return keep_first(self.products(), ["product_id"], ["product_name"])

    def monthly(self) -> DataFrame:
        """Return the monthly employee view, from its materialized table if that is up to date."""
        if STORED_MONTHLY.is_current(self._warehouse):
            return self._warehouse.read(STORED_MONTHLY.table)
        return EMPLOYEE_MONTHLY.over(
            lines=self.measured_lines(), employees=self.employees()
        )

    def _clean(self, entity: Entity, *columns: str) -> DataFrame:
        self._warehouse.require_whole(entity.table)
        if self._warehouse.holds(entity.table):
            return self._warehouse.read(entity.table).select(
                *(columns or entity.columns)
            )
        return entity.clean(self.raw(entity), columns)
