"""SCD Type 2 history of each employee's department and position."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.maintenance.feeds import EMPLOYEE_FEED
from tillhouse.operators.dedupe import keep_first, keep_latest
from tillhouse.operators.ordered import ROW_NUMBER, AdjacentValue, OrderedGroups
from tillhouse.plans.cleaning import EMPLOYEES
from tillhouse.plans.dataset import RetailData
from tillhouse.storage.tables import Table
from tillhouse.storage.warehouse import Warehouse

ASSIGNMENT_COLUMNS = ("department", "position")
ASSIGNMENT_HISTORY = Table(
    "silver",
    "employee_assignments",
    {
        "employee_id": "bigint",
        "version": "int",
        **dict.fromkeys(ASSIGNMENT_COLUMNS, "string"),
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    },
)


def build_assignment_events(employees: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one assignment per employee and timestamp; snapshot rows have a null `valid_from`."""
    snapshot = keep_first(employees, ["employee_id"], EMPLOYEES.key)
    valid_messages = EMPLOYEES.typed(messages).where(EMPLOYEE_FEED.is_usable)
    updates = keep_latest(valid_messages, ["employee_id", "sent_at"], ["message_id"])
    updates = updates.selectExpr(
        "employee_id", *ASSIGNMENT_COLUMNS, "sent_at AS valid_from"
    )
    return updates.unionByName(
        snapshot.select("employee_id", *ASSIGNMENT_COLUMNS), allowMissingColumns=True
    )


def build_assignment_periods(events: DataFrame) -> DataFrame:
    """Collapse consecutive identical assignments into versioned rows; `valid_to` is exclusive."""
    assignment = f"struct({', '.join(ASSIGNMENT_COLUMNS)})"
    return (
        OrderedGroups.of(events, group=["employee_id"], order=["valid_from"])
        .with_columns(before=AdjacentValue(assignment))
        .where(f"before IS DISTINCT FROM {assignment}")
        .with_columns(
            version=ROW_NUMBER, valid_to=AdjacentValue("valid_from", after=True)
        )
        .rows.select(*ASSIGNMENT_HISTORY.columns)
    )


def read_assignment_events(data: RetailData) -> DataFrame:
    """Read assignment events, starting from the raw employee snapshot, which merges never alter."""
    return build_assignment_events(
        EMPLOYEES.clean(data.raw(EMPLOYEES)), data.feed(EMPLOYEES)
    )


def employee_assignment_history(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each employee's department and position history to silver.employee_assignments."""
    warehouse = Warehouse(spark, warehouse_dir)
    periods = build_assignment_periods(
        read_assignment_events(RetailData(spark, input_dir))
    )
    warehouse.replace(ASSIGNMENT_HISTORY, periods)
    return warehouse.read(ASSIGNMENT_HISTORY)
