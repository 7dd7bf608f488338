"""Reference implementations of the audits in DuckDB SQL, used by the tests to verify results."""

from tillhouse.functions.plain_sql import amount, decimal, identifier, same, upper
from tillhouse.plans.plain_sql import (
    ALL,
    CLEAN_EMPLOYEES,
    CLEAN_LINES,
    CLEAN_PRODUCTS,
    DEPARTMENT_MONTHS,
    LINE_KEY,
    NUMBERED_LINES,
    PRODUCT_MONTHS,
    STORE_MONTHS,
    TILL_LINES,
    TYPED_COLUMNS,
    typed_employees,
    typed_products,
)


def _column_profile_sql(table: str, column: str) -> str:
    parse_expr = TYPED_COLUMNS[table].get(column)
    unparseable_count = (
        f"count({column}) - count({parse_expr})" if parse_expr else "NULL::BIGINT"
    )
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
            count(*) - count({column}) AS null_count,
            count(*) FILTER ({column} <> trim({column}, ' ')) AS padded_count,
            count(*) FILTER (contains({column}, chr(13))) AS cr_count,
            count(DISTINCT {column}) AS distinct_count,
            max(length({column}))::INTEGER AS max_length,
            {unparseable_count} AS unreadable_count
        FROM {table}"""


COLUMN_PROFILES = " UNION ALL ".join(
    _column_profile_sql(layout.raw_name, column)
    for layout in ALL
    for column in layout.widths
)

UNPARSEABLE_PATTERNS = " UNION ALL ".join(
    rf"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
        regexp_replace(regexp_replace({column}, '\pL+', 'A', 'g'), '[0-9]+', '9', 'g') AS shape,
        count(*) AS row_count, min({column}) AS example
    FROM {table} WHERE {column} IS NOT NULL AND {parse_expr} IS NULL GROUP BY ALL"""
    for table, parse_exprs in TYPED_COLUMNS.items()
    for column, parse_expr in parse_exprs.items()
)

INVALID_LINES = f"""
    SELECT *,
        CASE WHEN {identifier("employee_id")} IS NULL THEN 'bad_employee_id'
            WHEN {decimal("sale_amount")} IS NULL THEN 'bad_amount'
            WHEN {decimal("sale_amount")} = 0 THEN 'zero_amount' END AS reason
    FROM raw_pos_transactions WHERE reason IS NOT NULL"""

DUPLICATE_LINES = f"""
    SELECT {LINE_KEY}, count(*) AS copies,
        count(DISTINCT ({", ".join(TILL_LINES.widths)})) AS versions,
        min(sale_amount) AS min_amount, max(sale_amount) AS max_amount,
        max(sale_amount) FILTER (copy_no = 1) AS kept_amount,
        {amount("sum(sale_amount) FILTER (copy_no > 1)")} AS dropped_amount
    FROM ({NUMBERED_LINES}) GROUP BY {LINE_KEY} HAVING copies > 1"""

RULE_VIOLATIONS = f"""
    SELECT year, month_num, count(*) AS line_count, count(*) - count(sale_date) AS no_date,
        count(*) FILTER (abs(year(sale_date) - year) + abs(month(sale_date) - month_num) > 0)
            AS outside_month,
        count(*) - count(*) FILTER (protection_plan_sold IN (0, 1) AND membership_sold IN (0, 1)
            AND service_sold IN (0, 1) AND is_return IN (0, 1)) AS bad_flag,
        count(*) FILTER (protection_plan_sold > 0 AND protection_eligible = 'NO')
            AS plan_not_eligible,
        count(*) FILTER (is_return = if(sale_amount > 0, 1, 0)) AS wrong_sign,
        count(*) - count(nullif(quantity, 0)) AS no_quantity
    FROM ({CLEAN_LINES}) GROUP BY ALL"""

INCONSISTENT_HOURS = f"""
    SELECT employee_id, year, month_num, count(*) AS line_count,
        count(*) - count(hours_worked) AS lines_without_hours,
        count(DISTINCT hours_worked) AS distinct_hours,
        min(hours_worked) AS min_hours, max(hours_worked) AS max_hours,
        CASE WHEN distinct_hours = 0 THEN 'missing' WHEN max_hours <= 0 THEN 'not_positive'
            WHEN min_hours < max_hours THEN 'conflicting' END AS problem
    FROM ({CLEAN_LINES}) GROUP BY employee_id, year, month_num HAVING problem IS NOT NULL"""

PERSON_OUTCOMES = f"""
    SELECT first_name, last_name, hire_date, count(*) AS raw_rows,
        count(DISTINCT employee_id) AS readable_ids,
        count(*) - count(employee_id) AS unreadable_id_rows, min(employee_id) AS lowest_id,
        if(unreadable_id_rows > 0, 'lost', if(raw_rows > 1, 'merged', 'single')) AS outcome
    FROM ({typed_employees()}) GROUP BY first_name, last_name, hire_date"""

DEPARTMENT_SPELLINGS = f"""
    SELECT raw_department, department,
        ifnull(regexp_matches({upper("raw_department")}, 'APLL|MOBL'), false) AS repaired,
        count(*) AS row_count,
        (sum(count(*)) OVER (PARTITION BY department))::BIGINT AS department_rows
    FROM ({typed_employees("(SELECT *, department AS raw_department FROM raw_employees)")})
    GROUP BY raw_department, department"""

IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE persons AS (SELECT * FROM ({typed_employees()}) WHERE employee_id IS NOT NULL),
    links AS (
        SELECT DISTINCT a.employee_id AS one, b.employee_id AS other
        FROM persons a JOIN persons b USING (first_name, last_name, hire_date)
    ),
    reached(employee_id, one) AS (
        SELECT employee_id, employee_id FROM persons
        UNION SELECT employee_id, other FROM reached JOIN links USING (one)
    )
    SELECT employee_id, min(one) AS cluster_id, count(*) AS cluster_size
    FROM reached GROUP BY ALL"""

PRODUCT_ID_CROSSWALK = f"""
    SELECT DISTINCT given.product_id, product_name, kept.product_id AS kept_product_id,
        CASE given.product_id = kept.product_id WHEN true THEN 'kept' WHEN false THEN 'merged'
            ELSE 'lost' END AS status
    FROM ({typed_products()}) given LEFT JOIN ({CLEAN_PRODUCTS}) kept USING (product_name)
    WHERE given.product_id IS NOT NULL AND product_name IS NOT NULL"""


def _edit_distance_sql(left: str, right: str) -> str:
    """Build Levenshtein SQL, mapping characters to ASCII first as DuckDB counts edits in bytes."""
    alphabet = f"array_to_string(list_sort(list_distinct(string_split({left} || {right}, ''))), '')"
    ascii_codes = (
        "(SELECT string_agg(chr(code::INTEGER), '') FROM range(1, 128) codes(code))"
    )
    translated = (
        f"translate({text}, {alphabet}, {ascii_codes})" for text in (left, right)
    )
    return f"levenshtein({', '.join(translated)})::INTEGER"


NEAR_DUPLICATE_NAMES = f"""
    WITH products AS ({CLEAN_PRODUCTS})
    SELECT * FROM (
        SELECT a.product_name AS name_a, b.product_name AS name_b, a.product_id AS product_id_a,
            b.product_id AS product_id_b, brand,
            {_edit_distance_sql("a.product_name", "b.product_name")} AS edits
        FROM products a JOIN products b USING (brand)
        WHERE name_a < name_b AND abs(length(name_a) - length(name_b)) <= 2
    ) WHERE edits <= 2"""

LIKELY_MISSPELLINGS = f"""
    WITH sizes AS (SELECT department, count(*) AS size FROM ({CLEAN_EMPLOYEES}) GROUP BY ALL)
    SELECT * FROM (
        SELECT rare.department, rare.size AS employee_rows, usual.department AS suggestion,
            usual.size AS suggestion_rows, {_edit_distance_sql("rare.department", "usual.department")} AS edits
        FROM sizes rare JOIN sizes usual ON usual.size >= 3 * rare.size
    ) WHERE edits <= least(2, length(suggestion) // 3)
    QUALIFY row_number() OVER (
        PARTITION BY department ORDER BY edits, suggestion_rows DESC, suggestion) = 1"""

CATALOG_MISMATCHES = f"""
    SELECT product_id, bool_or(names IS NOT NULL) AS in_catalog, count(*) AS line_count,
        {amount("sum(sale_amount)")} AS total_sales,
        if(in_catalog, count(*) - count(*) FILTER (list_contains(names, product_name)), NULL)
            AS name_mismatches,
        if(in_catalog, count(*) - count(*) FILTER (list_contains(flags, protection_eligible)), NULL)
            AS eligibility_mismatches
    FROM ({CLEAN_LINES}) LEFT JOIN (
        SELECT product_id, list(product_name) AS names, list(protection_eligible) AS flags
        FROM ({CLEAN_PRODUCTS}) GROUP BY ALL
    ) USING (product_id)
    GROUP BY product_id HAVING NOT in_catalog OR name_mismatches + eligibility_mismatches > 0"""

SHARED_EMPLOYEE_IDS = f"""
    SELECT employee_id, employee_rows, count(sale_amount) AS line_count,
        {amount("ifnull(sum(sale_amount), 0)")} AS line_sales,
        {amount("line_sales * (employee_rows - 1)")} AS overcounted_sales
    FROM (SELECT employee_id, count(*) AS employee_rows FROM ({CLEAN_EMPLOYEES}) GROUP BY ALL)
    LEFT JOIN ({CLEAN_LINES}) USING (employee_id)
    WHERE employee_rows > 1 GROUP BY employee_id, employee_rows"""

UNKNOWN_SELLERS = f"""
    SELECT employee_id, count(*) AS line_count, {amount("sum(sale_amount)")} AS total_sales,
        min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
        if(employee_id IN (SELECT employee_id FROM ({typed_employees()})),
            'dropped_in_cleaning', 'never_listed') AS cause
    FROM ({CLEAN_LINES}) ANTI JOIN ({CLEAN_EMPLOYEES}) USING (employee_id) GROUP BY employee_id"""


def _month_total_sql(source: str, value: str) -> str:
    month_condition = same("source", "months", "year, month_num")
    return amount(
        f"SELECT ifnull(sum({value}), 0) FROM {source} source WHERE {month_condition}"
    )


MONTHLY_RECONCILIATION = f"""
    WITH staff AS ({CLEAN_EMPLOYEES}),
    lines AS (
        SELECT *, (SELECT count(*) FROM staff WHERE staff.employee_id = line.employee_id) AS matches
        FROM ({CLEAN_LINES}) line
    ),
    by_product AS MATERIALIZED ({PRODUCT_MONTHS}),
    by_department AS MATERIALIZED ({DEPARTMENT_MONTHS}),
    by_store AS MATERIALIZED ({STORE_MONTHS})
    SELECT year, month_num, {_month_total_sql("by_product", "total_sales")} AS product_total,
        {_month_total_sql("by_department", "department_total_sales")} AS department_total,
        {_month_total_sql("by_store", "store_total_sales")} AS store_total,
        {_month_total_sql("lines", "if(matches = 0, sale_amount, 0)")} AS unknown_employee_sales,
        {_month_total_sql("lines", "sale_amount * greatest(matches - 1, 0)")} AS overcounted_sales
    FROM (SELECT DISTINCT year, month_num FROM lines) months"""
