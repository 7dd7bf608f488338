"""DuckDB reference queries that give the expected merge and backfill results for tests."""

from tillhouse.functions.plain_sql import (
    IS_VALID_MONTH,
    amount,
    ascending,
    decimal,
    identifier,
    same,
)
from tillhouse.plans.plain_sql import (
    CLEAN_EMPLOYEES,
    CLEAN_LINES,
    CLEAN_PRODUCTS,
    DEPARTMENT_MONTHS,
    LINE_KEY,
    employee_months,
    over_clean_tables,
    over_csv_files,
    typed_employees,
    typed_lines,
    typed_products,
)


def _latest_messages_sql(typed_sql: str, required_cols: str, key: str) -> str:
    is_valid = " AND ".join(f"{name} IS NOT NULL" for name in required_cols.split(", "))
    return f"""
        SELECT * FROM ({typed_sql}) WHERE {is_valid}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY sent_at DESC, message_id DESC) = 1"""


def _merge_sql(
    target_sql: str, messages_sql: str, key: str, stays: str = "true"
) -> str:
    return f"""
        WITH messages AS ({messages_sql})
        SELECT * FROM ({target_sql}) target ANTI JOIN messages ON {same("target", "messages", key)}
        UNION ALL BY NAME SELECT * EXCLUDE (sent_at) FROM messages WHERE {stays}"""


LATEST_TILL_MESSAGES = _latest_messages_sql(
    typed_lines("pos_feed"), "employee_id, sale_amount", LINE_KEY
)
MERGED_LINES = _merge_sql(
    CLEAN_LINES, LATEST_TILL_MESSAGES, LINE_KEY, stays="sale_amount <> 0"
)
MERGED_EMPLOYEES = _merge_sql(
    CLEAN_EMPLOYEES,
    _latest_messages_sql(
        typed_employees("employee_feed"), "employee_id", key="employee_id"
    ),
    key="employee_id",
)
MERGED_PRODUCTS = _merge_sql(
    CLEAN_PRODUCTS,
    _latest_messages_sql(
        typed_products("product_feed"), "product_id, product_name", key="product_name"
    ),
    key="product_name",
)
MERGED_EMPLOYEE_MONTHS = employee_months(MERGED_LINES)

BACKFILLED_MONTHS = f"""
    WITH delivered AS (SELECT * FROM ({over_csv_files(CLEAN_LINES)}) WHERE {IS_VALID_MONTH})
    SELECT year, month_num, count(*) AS line_count, {amount("sum(sale_amount)")} AS total_sales,
        reloaded
    FROM (
        SELECT *, true AS reloaded FROM delivered
        UNION ALL SELECT *, false FROM ({CLEAN_LINES}) ANTI JOIN delivered USING (year, month_num)
    ) GROUP BY ALL"""

ASSIGNMENT_PERIODS = f"""
    WITH stated AS (
        SELECT employee_id, department, position, sent_at AS valid_from
        FROM ({typed_employees("employee_feed")}) WHERE employee_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY employee_id, sent_at ORDER BY message_id DESC) = 1
        UNION ALL
        SELECT employee_id, department, position, NULL FROM ({CLEAN_EMPLOYEES})
        QUALIFY row_number() OVER (
            PARTITION BY employee_id ORDER BY {ascending("first_name, last_name, hire_date")}) = 1
    ),
    changed AS (
        SELECT * FROM stated
        QUALIFY [department, position] IS DISTINCT FROM lag([department, position])
            OVER (PARTITION BY employee_id ORDER BY valid_from NULLS FIRST)
    )
    SELECT employee_id, (row_number() OVER career)::INTEGER AS version, department, position,
        valid_from, lead(valid_from) OVER career AS valid_to
    FROM changed WINDOW career AS (PARTITION BY employee_id ORDER BY valid_from NULLS FIRST)"""

RESTATED_DEPARTMENT_MONTHS = f"""
    WITH old AS (SELECT *, true AS present FROM ({DEPARTMENT_MONTHS})),
    new AS (
        SELECT *, true AS present
        FROM ({over_clean_tables(DEPARTMENT_MONTHS, MERGED_LINES, MERGED_EMPLOYEES)})
    )
    SELECT ifnull(old.year, new.year) AS year, ifnull(old.month_num, new.month_num) AS month_num,
        ifnull(old.department, new.department) AS department,
        CASE WHEN old.present IS NULL THEN 'added' WHEN new.present IS NULL THEN 'removed'
            WHEN old IS DISTINCT FROM new THEN 'restated' ELSE 'unchanged' END AS status,
        old.employee_count AS employees_before, new.employee_count AS employees_after,
        old.department_total_sales AS sales_before, new.department_total_sales AS sales_after,
        old.avg_protection_attach_rate AS attach_before,
        new.avg_protection_attach_rate AS attach_after
    FROM old FULL JOIN new ON {same("old", "new", "year, month_num, department")}"""

_REPAIRED_ROWS = f"""
    SELECT * EXCLUDE (seller, paid) REPLACE (
        CASE WHEN regexp_full_match(seller, 'E[0-9]+') THEN seller[2:]
            WHEN regexp_full_match(seller, '[0-9]+[.]0') THEN seller[:-3] ELSE seller
        END AS employee_id,
        CASE WHEN paid LIKE '$%' THEN paid[2:] WHEN paid LIKE '(%)' THEN '-' || paid[2:-2] ELSE paid
        END AS sale_amount
    )
    FROM (
        SELECT *, trim(employee_id, ' ') AS seller, trim(sale_amount, ' ') AS paid
        FROM raw_pos_transactions
        WHERE {identifier("employee_id")} IS NULL OR ifnull({decimal("sale_amount")}, 0) = 0
    )"""
RECOVERED_MONTHS = f"""
    WITH target AS ({CLEAN_LINES}), repaired AS ({_REPAIRED_ROWS}),
    recovered AS (
        SELECT * FROM ({CLEAN_LINES.replace("raw_pos_transactions", "repaired")}) clean
        ANTI JOIN target ON {same("clean", "target", LINE_KEY)}
    )
    SELECT year, month_num, count(*) AS line_count, {amount("sum(sale_amount)")} AS total_sales,
        count(back) AS recovered_lines, {amount("ifnull(sum(back), 0)")} AS recovered_sales
    FROM (FROM target UNION ALL BY NAME SELECT *, sale_amount AS back FROM recovered)
    GROUP BY ALL"""
