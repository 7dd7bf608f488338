"""Reference implementation of the three layers in DuckDB SQL, for tests to compare against."""

from typing import NamedTuple

from tillhouse.functions.plain_sql import (
    amount,
    ascending,
    day,
    decimal,
    identifier,
    mean,
    remove_carriage_returns,
    percent,
    ratio,
    upper,
    whole,
    yes_no,
)


class Layout(NamedTuple):
    """A file's fields, defined independently of the library's layouts to catch errors in them."""

    raw_name: str
    csv_name: str
    widths: dict[str, int]


def _widths(field_spec: str) -> dict[str, int]:
    """Parse `name[:width]` entries, listed in file order. The width defaults to 50."""
    parts = (field.partition(":") for field in field_spec.split())
    return {name: int(width or 50) for name, _, width in parts}


EMPLOYEES = Layout(
    "raw_employees",
    "employees_csv",
    _widths(
        """employee_id first_name:255 last_name:255 position:255 department:255 store:255
        hire_date hourly_rate employment_type manager_id"""
    ),
)
PRODUCTS = Layout(
    "raw_products",
    "products_csv",
    _widths(
        """product_id product_name:500 category:255 brand:255 price protection_eligible
        margin_pct"""
    ),
)
TILL_LINES = Layout(
    "raw_pos_transactions",
    "pos_csv",
    _widths(
        """record_id employee_id year:10 month_num:10 month_name sale_date hours_worked
        product_id product_name:500 sale_amount quantity protection_eligible protection_plan_sold
        membership_sold service_sold is_return store:255"""
    ),
)
ALL = (EMPLOYEES, PRODUCTS, TILL_LINES)


def _matches_layout_sql(layout: Layout) -> str:
    widths = enumerate(layout.widths.values(), start=1)
    width_checks = " AND ".join(
        f"length(fields[{index}]) <= {width}" for index, width in widths
    )
    return f"(len(fields) = {len(layout.widths)} AND {width_checks})"


def _split(layout: Layout) -> str:
    return f"SELECT *, string_split(line, ',') AS fields FROM {layout.csv_name} WHERE line_no <> 1"


def _load_sql(layout: Layout, split_sql: str) -> str:
    select_exprs = (
        f"nullif(fields[{n}], '') AS {name}"
        for n, name in enumerate(layout.widths, start=1)
    )
    return f"SELECT file_name, line_no, {', '.join(select_exprs)} FROM ({split_sql}) WHERE {_matches_layout_sql(layout)}"


def _drop_source_position(query: str) -> str:
    return f"SELECT * EXCLUDE (file_name, line_no) FROM ({query})"


LOADED_LINES_WITH_POSITION = _load_sql(TILL_LINES, _split(TILL_LINES))
LOADED_LINES = _drop_source_position(LOADED_LINES_WITH_POSITION)
LOADED_EMPLOYEES = _drop_source_position(_load_sql(EMPLOYEES, _split(EMPLOYEES)))
LOADED_PRODUCTS = _drop_source_position(_load_sql(PRODUCTS, _split(PRODUCTS)))

# Each recursive step parses one field from the start of the remaining line.
_QUOTED_SPLIT = r"""
    WITH RECURSIVE taken(file_name, line_no, rest, fields) AS (
        SELECT file_name, line_no, regexp_replace(line, '\r$', '') || ',', []::VARCHAR[]
        FROM products_csv WHERE line_no <> 1
        UNION ALL
        SELECT file_name, line_no, substr(rest, length(front) + 1), list_append(
            fields, if(front[1] = '"', replace(front[2:-3], '""', '"'), left(front, -1)))
        FROM (
            SELECT *, regexp_extract(rest, '^("([^"]|"")*"|[^",][^,]*|),') AS front FROM taken
        ) WHERE front <> ''
    )
    SELECT * FROM taken WHERE rest = '' """
LOADED_QUOTED_PRODUCTS = _drop_source_position(_load_sql(PRODUCTS, _QUOTED_SPLIT))

REJECTED_CSV_LINES = " UNION ALL ".join(
    f"""
    SELECT '{layout.raw_name}' AS table_name, file_name, line_no, line,
        len(fields)::INTEGER AS field_count,
        CASE sign(len(fields) - {len(layout.widths)})
            WHEN -1 THEN 'too_few_fields' WHEN 1 THEN 'too_many_fields'
            ELSE 'too_long' END AS reason
    FROM ({_split(layout)}) WHERE NOT {_matches_layout_sql(layout)}""" for layout in ALL
)

CSV_LINE_AUDIT = " UNION ALL ".join(f"""
    SELECT '{layout.raw_name}' AS table_name,
        (SELECT count(DISTINCT file_name) FROM {layout.csv_name}) AS file_count,
        count(*) AS lines_read, count(*) FILTER ({_matches_layout_sql(layout)}) AS rows_loaded,
        count(*) FILTER (NOT {_matches_layout_sql(layout)}) AS lines_rejected
    FROM ({_split(layout)})""" for layout in ALL)

# Cast expressions for the non-string columns of each raw table.
TYPED_COLUMNS = {
    "raw_employees": {
        "employee_id": identifier("employee_id"),
        "hire_date": day("hire_date", "-"),
    },
    "raw_products": {
        "product_id": identifier("product_id"),
        "price": decimal("price"),
        "margin_pct": decimal(remove_carriage_returns("margin_pct"), 5),
    },
    "raw_pos_transactions": {
        **{
            name: identifier(name)
            for name in ("record_id", "employee_id", "product_id")
        },
        **{
            name: whole(name)
            for name in ("year", "month_num", "hours_worked", "quantity")
        },
        **{
            name: whole(name)
            for name in TILL_LINES.widths
            if name.endswith(("_sold", "_return"))
        },
        "sale_date": day("sale_date", "/"),
        "sale_amount": decimal("sale_amount"),
    },
}


def _cast_columns_sql(source: str, raw_name: str, **text_columns: str) -> str:
    columns = TYPED_COLUMNS[raw_name] | text_columns
    replacements = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    return f"SELECT * REPLACE ({replacements}) FROM {source}"


def typed_employees(source: str = "raw_employees") -> str:
    department = upper("department")
    return _cast_columns_sql(
        source,
        "raw_employees",
        first_name=upper("first_name"),
        last_name=upper("last_name"),
        position="ifnull(position, 'N/A')",
        hourly_rate="ifnull(hourly_rate, 'N/A')",
        department=f"if(contains({department}, 'APLL'), 'APPLIANCES',"
        f" if(contains({department}, 'MOBL'), 'MOBILE', {department}))",
    )


def typed_products(source: str = "raw_products") -> str:
    text_columns = {name: upper(name) for name in ("product_name", "category", "brand")}
    eligible = yes_no("protection_eligible")
    return _cast_columns_sql(
        source, "raw_products", **text_columns, protection_eligible=eligible
    )


def typed_lines(source: str = "raw_pos_transactions") -> str:
    text_columns = {name: upper(name) for name in ("month_name", "product_name")}
    eligible = yes_no("protection_eligible")
    return _cast_columns_sql(
        source, "raw_pos_transactions", **text_columns, protection_eligible=eligible
    )


LINE_KEY = "record_id, employee_id, sale_date, product_id"
VALID_LINE = "employee_id IS NOT NULL AND sale_amount <> 0"


def number_duplicates(
    typed_sql: str, layout: Layout, key: str, valid_condition: str = "true"
) -> str:
    """Return SQL that numbers the valid rows within each key. Deduplication keeps row 1."""
    order_by = ascending(", ".join(layout.widths))
    return f"""
        SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS copy_no
        FROM ({typed_sql}) WHERE {valid_condition}"""


def _numbered_employees(source: str) -> str:
    return number_duplicates(
        typed_employees(source), EMPLOYEES, "first_name, last_name, hire_date"
    )


def _numbered_products(source: str) -> str:
    return number_duplicates(
        typed_products(source), PRODUCTS, "product_name", "product_name IS NOT NULL"
    )


def _numbered_lines(source: str) -> str:
    return number_duplicates(typed_lines(source), TILL_LINES, LINE_KEY, VALID_LINE)


def _deduplicate_sql(numbered_sql: str, id_column: str) -> str:
    return f"SELECT * EXCLUDE (copy_no) FROM ({numbered_sql}) WHERE copy_no = 1 AND {id_column} IS NOT NULL"


CLEAN_EMPLOYEES = _deduplicate_sql(_numbered_employees("raw_employees"), "employee_id")
CLEAN_PRODUCTS = _deduplicate_sql(_numbered_products("raw_products"), "product_id")
NUMBERED_LINES = _numbered_lines("raw_pos_transactions")
CLEAN_LINES = _deduplicate_sql(NUMBERED_LINES, "employee_id")
ONE_PRODUCT_PER_ID = f"""
    SELECT * FROM ({CLEAN_PRODUCTS})
    QUALIFY product_name = min(product_name) OVER (PARTITION BY product_id)"""

RAW_ROW_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, (SELECT count(*) FROM raw_{name}) AS rows_read,
        (SELECT count(*) FROM raw_{name}) - count(*) AS rows_invalid,
        count(*) FILTER (copy_no > 1) AS rows_repeated,
        count(*) FILTER (copy_no = 1 AND {id_column} IS NULL) AS rows_without_id,
        count({id_column}) FILTER (copy_no = 1) AS rows_written
    FROM ({build_numbered_sql(f"raw_{name}")})"""
    for name, build_numbered_sql, id_column in (
        ("employees", _numbered_employees, "employee_id"),
        ("products", _numbered_products, "product_id"),
        ("pos_transactions", _numbered_lines, "employee_id"),
    )
)

PROFILE_COLUMNS = "first_name, last_name, employment_type, position, department"
ELIGIBLE_LINES = "count(*) FILTER (protection_eligible = 'YES')"
PLAN_RATE = f"ifnull({percent('sum(protection_plan_sold)', ELIGIBLE_LINES)}, 0)"
LINE_RATES = f"""
    {PLAN_RATE} AS protection_attach_rate,
    {percent("sum(membership_sold)", "count(quantity)")} AS membership_attach,
    {percent("sum(service_sold)", "count(quantity)")} AS service_attach_rate,
    {percent("sum(is_return)", "count(quantity)")} AS returns_rate"""
SALES_BEFORE_RETURNS = "ifnull(sum(sale_amount) FILTER (is_return = 0), 0)"


def employee_months(lines_sql: str) -> str:
    return f"""
        SELECT month_num, year, employee_id, {PROFILE_COLUMNS}, max(hours_worked) AS hours_worked,
            {amount("sum(sale_amount)")} AS total_sales,
            {ratio(SALES_BEFORE_RETURNS, "max(hours_worked)")} AS sales_per_hour, {LINE_RATES}
        FROM ({lines_sql}) JOIN ({CLEAN_EMPLOYEES}) USING (employee_id) GROUP BY ALL"""


EMPLOYEE_MONTHS = employee_months(CLEAN_LINES)

PRODUCT_MONTHS = f"""
    SELECT year, month_num, product_id, product_name, {amount("sum(sale_amount)")} AS total_sales,
        sum(quantity)::BIGINT AS total_quantity, {ELIGIBLE_LINES} AS total_eligible_units,
        sum(protection_plan_sold)::BIGINT AS total_protection_sold,
        {PLAN_RATE} AS protection_attach_rate,
        {percent("sum(is_return)", "sum(quantity)")} AS returns_rate
    FROM ({CLEAN_LINES}) GROUP BY ALL"""

_RATES = (
    "protection_attach_rate",
    "membership_attach",
    "service_attach_rate",
    "returns_rate",
)
_METRICS = ("total_sales", "sales_per_hour", *_RATES)
_TREND_METRICS = (
    *_METRICS[:3],
    "service_attach_rate",
    "membership_attach",
    "returns_rate",
)
_EMPLOYEE_WINDOW = f"(PARTITION BY employee_id ORDER BY {ascending(f'year, month_num, {PROFILE_COLUMNS}')})"


def _lag_and_change_sql(
    metric: str, before: str | None = None, change: str | None = None
) -> str:
    before = before or f"prev_{metric}".replace("per_hour", "per_hr")
    lag_expr = f"lag({metric}) OVER {_EMPLOYEE_WINDOW}"
    return f"{lag_expr} AS {before}, {amount(f'{metric} - {lag_expr}')} AS {change or f'chg_{metric}'}"


def month_rank(metric: str) -> str:
    lower_count = (
        f"rank() OVER (PARTITION BY year, month_num ORDER BY {metric} NULLS FIRST) - 1"
    )
    other_count = "count(*) OVER (PARTITION BY year, month_num) - 1"
    return f"ifnull({ratio(lower_count, other_count)}, 0)::DOUBLE"


COACHING_TARGETS = f"""
    SELECT *,
        if(protection_change > 0, 'Improving', if(protection_change < 0, 'Declining', 'Stable'))
            AS attach_trend,
        'High seller - Low attach' AS coaching_reason
    FROM (
        SELECT year, month_num, employee_id, first_name, last_name, position, department,
            sales_per_hour, {month_rank("sales_per_hour")} AS sales_per_hour_rank,
            {_lag_and_change_sql(_METRICS[1], "prev_mth_sales_per_hour", "sales_per_hour_change")},
            protection_attach_rate,
            {month_rank("protection_attach_rate")} AS protection_attach_rank,
            {_lag_and_change_sql(_RATES[0], "prev_mth_protection_attach", "protection_change")}
        FROM ({EMPLOYEE_MONTHS})
    )
    WHERE protection_attach_rate > 0
        AND sales_per_hour_rank >= 0.7 AND protection_attach_rank <= 0.3"""

EMPLOYEE_TRENDS = f"""
    SELECT year, month_num, employee_id, first_name, last_name, department,
        {", ".join(f"{metric}, {_lag_and_change_sql(metric)}" for metric in _TREND_METRICS)}
    FROM ({EMPLOYEE_MONTHS})"""

ALL_TIME_AGGREGATES = "count(*) AS months_recorded, " + ", ".join(
    f"""{mean(metric)} AS avg_{metric},
        {"min" if metric == "returns_rate" else "max"}({metric}) AS best_{metric},
        {"max" if metric == "returns_rate" else "min"}({metric}) AS worst_{metric}"""
    for metric in _METRICS
)

# At least two of the three changes have a given sign if and only if their median has that sign.
EMPLOYEE_SCORECARDS = f"""
    WITH months AS ({EMPLOYEE_MONTHS})
    SELECT *,
        CASE sign(list_sort([ifnull(chg_sales_per_hour, 0), ifnull(chg_protection_attach_rate, 0),
                ifnull(chg_service_attach_rate, 0)])[2])
            WHEN 1 THEN 'Improving' WHEN -1 THEN 'Declining' ELSE 'Stable / Mixed'
        END AS overall_trend
    FROM (
        SELECT employee_id, first_name, last_name, department, position, employment_type,
            year AS latest_year, month_num AS latest_month_num, hours_worked, {", ".join(_METRICS)},
            {", ".join(map(_lag_and_change_sql, _TREND_METRICS))}
        FROM months QUALIFY lead(employee_id) OVER {_EMPLOYEE_WINDOW} IS NULL
    )
    JOIN (SELECT employee_id, {ALL_TIME_AGGREGATES} FROM months GROUP BY ALL) USING (employee_id)"""

_MEANS = ", ".join(f"{mean(metric)} AS avg_{metric}" for metric in _METRICS[1:])

DEPARTMENT_MONTHS = f"""
    SELECT year, month_num, department, count(DISTINCT employee_id) AS employee_count,
        {amount("sum(total_sales)")} AS department_total_sales, {_MEANS}
    FROM ({EMPLOYEE_MONTHS}) GROUP BY ALL"""

STORE_MONTHS = f"""
    SELECT year, month_num, count(DISTINCT employee_id) AS employee_count,
        {amount("sum(total_sales)")} AS store_total_sales, {_MEANS}
    FROM ({EMPLOYEE_MONTHS}) GROUP BY ALL"""

VIEW_SIZES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS view_name, count(*) AS row_count, {amount(f"sum({sales_column})")} AS total_sales
    FROM ({query})"""
    for name, query, sales_column in (
        ("vw_employee_monthly", EMPLOYEE_MONTHS, "total_sales"),
        ("vw_product_performance", PRODUCT_MONTHS, "total_sales"),
        ("vw_coaching_targets", COACHING_TARGETS, "NULL"),
        ("vw_employee_trend", EMPLOYEE_TRENDS, "total_sales"),
        ("vw_employee_scorecard", EMPLOYEE_SCORECARDS, "total_sales"),
        ("vw_department_summary", DEPARTMENT_MONTHS, "department_total_sales"),
        ("vw_store_monthly", STORE_MONTHS, "store_total_sales"),
    )
)


def over_csv_files(query: str) -> str:
    """Rewrite the query to read the loaded CSV files instead of the raw tables."""
    return f"""
        WITH raw_employees AS ({LOADED_EMPLOYEES}), raw_products AS ({LOADED_PRODUCTS}),
            raw_pos_transactions AS ({LOADED_LINES})
        SELECT * FROM ({query})"""


def over_clean_tables(
    query: str, lines_sql: str, employees_sql: str = CLEAN_EMPLOYEES
) -> str:
    """Rewrite the query to read the given lines and employees instead of cleaning the raw ones."""
    query = query.replace(CLEAN_LINES, "FROM new_lines").replace(
        CLEAN_EMPLOYEES, "FROM new_staff"
    )
    return f"WITH new_lines AS ({lines_sql}), new_staff AS ({employees_sql}) SELECT * FROM ({query})"


STORE_MONTHS_FROM_CSV = over_csv_files(STORE_MONTHS)

_TABLE_SIZES = " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, '{name}' AS object_name, count(*) AS row_count,
        {amount(f"sum({sales_column})")} AS total_sales
    FROM {source}"""
    for layer, name, source, sales_column in (
        *(("bronze", layout.raw_name, layout.raw_name, "NULL") for layout in ALL),
        ("silver", "employees", f"({CLEAN_EMPLOYEES})", "NULL"),
        ("silver", "products", f"({CLEAN_PRODUCTS})", "NULL"),
        ("silver", "pos_transactions", f"({CLEAN_LINES})", "sale_amount"),
    )
)
INVENTORY = f"{_TABLE_SIZES} UNION ALL SELECT 'gold', * FROM ({VIEW_SIZES})"
INVENTORY_COMPARISON = f"""
    SELECT 'archive' AS warehouse, * FROM ({over_csv_files(INVENTORY)})
    UNION ALL SELECT 'current', * FROM ({INVENTORY})"""


def _validation_results_sql(delivery_no: int, audit_sql: str, rows_before: str) -> str:
    return f"""
        SELECT *, bool_and(passed) OVER () AS published,
            if(published, clean_rows, rows_before) AS rows_after
        FROM (
            SELECT {delivery_no} AS delivery, table_name, rows_read AS raw_rows,
                rows_written AS clean_rows, rows_before,
                clean_rows > 0 AND 2 * clean_rows >= greatest(raw_rows, rows_before) AS passed
            FROM (SELECT *, {rows_before} AS rows_before FROM ({audit_sql}) own)
        )"""


_ROWS_AFTER_FIRST_DELIVERY = (
    "(SELECT rows_after FROM earlier WHERE earlier.table_name = own.table_name)"
)
DELIVERY_VALIDATION_RESULTS = f"""
    WITH earlier AS ({_validation_results_sql(1, RAW_ROW_AUDIT, "0::BIGINT")})
    FROM earlier UNION ALL {_validation_results_sql(2, over_csv_files(RAW_ROW_AUDIT), _ROWS_AFTER_FIRST_DELIVERY)}"""
