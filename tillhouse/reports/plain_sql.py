"""Reference DuckDB SQL for the exact reports, used to compute expected results in tests."""

from tillhouse.functions.plain_sql import (
    MONTH_INDEX,
    IS_VALID_MONTH,
    amount,
    decimal,
    identifier,
    mean,
    remove_carriage_returns,
    percent,
    ratio,
    upper,
)
from tillhouse.maintenance.plain_sql import ASSIGNMENT_PERIODS, MERGED_LINES
from tillhouse.plans.plain_sql import (
    ALL_TIME_AGGREGATES,
    CLEAN_EMPLOYEES,
    CLEAN_LINES,
    CLEAN_PRODUCTS,
    COACHING_TARGETS,
    DEPARTMENT_MONTHS,
    ELIGIBLE_LINES,
    EMPLOYEE_MONTHS,
    LINE_RATES,
    ONE_PRODUCT_PER_ID,
    PROFILE_COLUMNS,
    SALES_BEFORE_RETURNS,
    STORE_MONTHS,
    month_rank,
    typed_products,
)

_TOTAL_SALES = f"{amount('sum(sale_amount)')} AS total_sales"
_MANAGER_ID = identifier(remove_carriage_returns("manager_id"))


def _filter_valid_months(query: str) -> str:
    """Return SQL that filters `query` to valid months and adds a sequential `month_no` index."""
    return f"SELECT *, {MONTH_INDEX} AS month_no FROM ({query}) WHERE {IS_VALID_MONTH}"


MONTH_RANKS = f"""
    SELECT year, month_num, employee_id, {PROFILE_COLUMNS}, sales_per_hour, protection_attach_rate,
        count(*) OVER (PARTITION BY year, month_num) AS peer_count,
        {month_rank("sales_per_hour")} AS sales_per_hour_rank,
        {month_rank("protection_attach_rate")} AS protection_attach_rank
    FROM ({EMPLOYEE_MONTHS})"""

ALL_TIME_STATS = f"""
    SELECT employee_id, max(first_name) AS first_name, max(last_name) AS last_name,
        max(department) AS department, max(position) AS position,
        max(employment_type) AS employment_type, {ALL_TIME_AGGREGATES}
    FROM ({EMPLOYEE_MONTHS}) GROUP BY ALL"""

TOP_SELLERS = f"""
    SELECT year, month_num, employee_id, {PROFILE_COLUMNS}, hours_worked, total_sales, sales_per_hour,
        (rank() OVER (PARTITION BY month_no ORDER BY sales_per_hour DESC))::INTEGER AS place
    FROM ({_filter_valid_months(EMPLOYEE_MONTHS)}) WHERE sales_per_hour IS NOT NULL QUALIFY place <= 10"""

ROLLING_QUARTERS = f"""
    WITH months AS (
        SELECT employee_id, year, month_num, month_no, sum(sale_amount) AS sales,
            if(max(hours_worked) > 0, max(hours_worked), NULL) AS hours,
            if(max(hours_worked) > 0, {SALES_BEFORE_RETURNS}, NULL) AS timed_sales,
            sum(protection_plan_sold) AS plans, {ELIGIBLE_LINES} AS eligible
        FROM ({_filter_valid_months(CLEAN_LINES)}) GROUP BY ALL
    )
    SELECT employee_id, this.year, this.month_num, count(*)::INTEGER AS months_present,
        {amount("sum(span.sales)")} AS total_sales,
        {ratio("sum(span.timed_sales)", "sum(span.hours)")} AS sales_per_hour,
        ifnull({percent("sum(span.plans)", "sum(span.eligible)")}, 0) AS protection_attach_rate
    FROM months this JOIN months span USING (employee_id)
    WHERE this.month_no - span.month_no BETWEEN 0 AND 2 GROUP BY ALL"""

ATTACH_GAPS = f"""
    SELECT year, month_num, employee_id, count(*) AS eligible_lines,
        sum(protection_plan_sold)::BIGINT AS plans_sold, sum(norm) AS expected_plans,
        plans_sold / nullif(expected_plans, 0) AS attach_index
    FROM (
        SELECT *, avg(protection_plan_sold) OVER (PARTITION BY year, month_num, category) AS norm
        FROM ({CLEAN_LINES}) line LEFT JOIN ({ONE_PRODUCT_PER_ID}) USING (product_id)
        WHERE line.protection_eligible = 'YES' AND is_return = 0 AND protection_plan_sold IN (0, 1)
    ) GROUP BY year, month_num, employee_id"""

RETURN_OUTLIERS = f"""
    SELECT employee_id, count(*) AS line_count, sum(is_return)::BIGINT AS return_count,
        count(*) * p AS expected_returns,
        (return_count - expected_returns) / sqrt(line_count * p * (1 - p)) AS z_score
    FROM (SELECT *, avg(is_return) OVER () AS p FROM ({CLEAN_LINES}) WHERE is_return IN (0, 1))
    WHERE p > 0 AND p < 1 GROUP BY employee_id, p HAVING line_count >= 30 AND z_score >= 3"""

TENURE_RAMP = f"""
    SELECT try_cast(month_no - (year(hired) * 12 + month(hired) - 1) AS INTEGER) AS tenure_months,
        count(DISTINCT employee_id) AS employee_count, count(*) AS row_count,
        {mean("sales_per_hour")} AS avg_sales_per_hour,
        {mean("protection_attach_rate")} AS avg_protection_attach_rate
    FROM ({_filter_valid_months(EMPLOYEE_MONTHS)})
    JOIN (SELECT employee_id, min(hire_date) AS hired FROM ({CLEAN_EMPLOYEES}) GROUP BY ALL)
        USING (employee_id)
    WHERE tenure_months >= 0 GROUP BY ALL"""

CURRENT_COACHING_LIST = f"""
    SELECT *, (row_number() OVER (PARTITION BY manager_id
        ORDER BY protection_attach_rate, sales_per_hour DESC NULLS LAST, employee_id))::INTEGER
        AS priority
    FROM (
        SELECT employee_id, year, month_num, min({_MANAGER_ID}) AS manager_id,
            max(sales_per_hour) AS sales_per_hour,
            min(protection_attach_rate) AS protection_attach_rate
        FROM ({_filter_valid_months(COACHING_TARGETS)}) JOIN ({CLEAN_EMPLOYEES}) USING (employee_id)
        WHERE month_no = (SELECT max(month_no) FROM ({_filter_valid_months(EMPLOYEE_MONTHS)})) GROUP BY ALL
    )"""

COACHING_STREAKS = f"""
    WITH RECURSIVE listed AS ({_filter_valid_months(COACHING_TARGETS)}),
    runs(employee_id, first_no, month_no) AS (
        SELECT employee_id, month_no, month_no FROM listed
        ANTI JOIN (SELECT employee_id, month_no + 1 AS month_no FROM listed)
            USING (employee_id, month_no)
        UNION
        SELECT employee_id, first_no, listed.month_no FROM runs JOIN listed USING (employee_id)
        WHERE listed.month_no = runs.month_no + 1
    )
    SELECT employee_id, min(year) AS start_year, arg_min(month_num, month_no) AS start_month_num,
        max(year) AS end_year, arg_max(month_num, month_no) AS end_month_num,
        count(DISTINCT month_no)::INTEGER AS months,
        min(protection_attach_rate) AS lowest_attach_rate
    FROM runs JOIN listed USING (employee_id, month_no) GROUP BY employee_id, first_no"""

COACHING_OUTCOMES = f"""
    WITH listed AS (
        SELECT DISTINCT employee_id, year, month_num, month_no FROM ({_filter_valid_months(COACHING_TARGETS)})
    ),
    rates AS (
        SELECT employee_id, month_no, min(protection_attach_rate) AS rate
        FROM ({_filter_valid_months(EMPLOYEE_MONTHS)}) GROUP BY ALL
    )
    SELECT year, month_num, count(*) AS targets, count(next_rate) AS followed,
        count(*) FILTER (next_rate > rate) AS improved, count(again) AS still_targets,
        {mean("next_rate - rate")} AS avg_change
    FROM listed JOIN rates USING (employee_id, month_no)
    LEFT JOIN (SELECT employee_id, month_no - 1 AS month_no, rate AS next_rate FROM rates)
        USING (employee_id, month_no)
    LEFT JOIN (SELECT employee_id, month_no - 1 AS month_no, true AS again FROM listed)
        USING (employee_id, month_no)
    GROUP BY ALL"""

# Recursive CTE that pairs each employee with themselves and every manager above them.
_SUPERIORS = f"""
    RECURSIVE staff AS (SELECT employee_id, {_MANAGER_ID} AS named FROM ({CLEAN_EMPLOYEES})),
    links AS (
        SELECT employee_id,
            min(named) FILTER (named IN (SELECT employee_id FROM staff)) AS manager_id
        FROM staff GROUP BY employee_id
    ),
    superiors(employee_id, above) AS (
        SELECT employee_id, employee_id FROM links
        UNION
        SELECT superiors.employee_id, manager_id
        FROM superiors JOIN links ON links.employee_id = above AND manager_id IS NOT NULL
    )"""

MANAGER_CHAINS = f"""
    WITH {_SUPERIORS}
    SELECT own.employee_id, own.manager_id,
        max(above) FILTER (upper_link.manager_id IS NULL) AS top_id,
        if(top_id IS NULL, NULL, count(*) - 1)::INTEGER AS depth, top_id IS NULL AS endless
    FROM links own JOIN superiors USING (employee_id)
    JOIN links upper_link ON upper_link.employee_id = above
    GROUP BY own.employee_id, own.manager_id"""

TEAM_SALES = f"""
    WITH {_SUPERIORS}
    SELECT above AS manager_id, year, month_num, count(DISTINCT employee_id) AS seller_count,
        count(*) AS line_count, {_TOTAL_SALES},
        ifnull({percent("sum(protection_plan_sold)", ELIGIBLE_LINES)}, 0) AS protection_attach_rate
    FROM superiors JOIN ({CLEAN_LINES}) USING (employee_id)
    WHERE above <> employee_id GROUP BY ALL"""

DEPARTMENT_RANKS = f"""
    WITH placed AS (
        SELECT year, month_num, department, department_total_sales, avg_protection_attach_rate,
            (rank() OVER (month ORDER BY department_total_sales DESC))::INTEGER AS sales_place,
            (rank() OVER (month ORDER BY avg_protection_attach_rate DESC))::INTEGER AS attach_place,
            {percent("department_total_sales", "sum(department_total_sales) OVER month")}
                AS sales_share_pct,
            month_no
        FROM ({_filter_valid_months(DEPARTMENT_MONTHS)}) WHERE department IS NOT NULL
        WINDOW month AS (PARTITION BY month_no)
    )
    SELECT * EXCLUDE (month_no) FROM placed LEFT JOIN (
        SELECT department, month_no + 1 AS month_no, sales_place AS prev_sales_place FROM placed
    ) USING (department, month_no)"""

_MONTH_COLUMNS = ", ".join(
    f"max(department_total_sales) FILTER (month_num = {month_num}) AS sales_{month_num:02}"
    for month_num in range(1, 13)
)
DEPARTMENT_YEARS = f"""
    SELECT year, department, {_MONTH_COLUMNS},
        {amount("sum(department_total_sales)")} AS year_sales,
        first(month_num ORDER BY department_total_sales DESC, month_num) AS best_month_num
    FROM ({_filter_valid_months(DEPARTMENT_MONTHS)}) GROUP BY ALL"""

LABOR_COSTS = f"""
    WITH pay AS (
        SELECT employee_id, min({decimal("hourly_rate")}) AS rate
        FROM ({CLEAN_EMPLOYEES}) WHERE {decimal("hourly_rate")} > 0 GROUP BY ALL
    )
    SELECT year, month_num, department, count(rate) AS costed_rows,
        count(*) - count(rate) AS uncosted_rows,
        sum(if(rate IS NULL, 0, hours_worked))::BIGINT AS hours,
        {amount("ifnull(sum(hours_worked * rate::DECIMAL(20,2)), 0)")} AS labor_cost,
        {amount("sum(if(rate IS NULL, 0, total_sales))")} AS costed_sales,
        if(costed_sales > 0, {percent("labor_cost", "costed_sales")}, NULL) AS labor_cost_pct
    FROM ({EMPLOYEE_MONTHS}) own
    LEFT JOIN pay ON own.employee_id = pay.employee_id AND hours_worked > 0
    GROUP BY year, month_num, department"""

SALES_SUBTOTALS = f"WITH months AS ({EMPLOYEE_MONTHS}) " + " UNION ALL ".join(
    f"""
    SELECT '{level}' AS level, {year} AS year, {month_num} AS month_num, {department} AS department,
        count(DISTINCT employee_id) AS employee_count, {amount("sum(total_sales)")} AS total_sales
    FROM months GROUP BY ALL HAVING count(*) > 0"""
    for level, year, month_num, department in (
        ("department_month", "year", "month_num", "department"),
        ("month", "year", "month_num", "NULL"),
        ("department_year", "year", "NULL", "department"),
        ("year", "year", "NULL", "NULL"),
        ("total", "NULL", "NULL", "NULL"),
    )
)


def _percent_change_sql(baseline_col: str) -> str:
    return f"if({baseline_col} > 0, {percent(f'store_total_sales - {baseline_col}', baseline_col)}, NULL)"


SALES_TREND = f"""
    WITH months AS ({_filter_valid_months(STORE_MONTHS)})
    SELECT year, month_num, store_total_sales, prev_month_sales, prev_year_sales,
        {_percent_change_sql("prev_month_sales")} AS month_change_pct,
        {_percent_change_sql("prev_year_sales")} AS year_change_pct,
        {amount("sum(store_total_sales) OVER (PARTITION BY year ORDER BY month_num)")}
            AS year_to_date_sales
    FROM (
        SELECT *,
            (SELECT store_total_sales FROM months WHERE month_no = this.month_no - 1)
                AS prev_month_sales,
            (SELECT store_total_sales FROM months WHERE month_no = this.month_no - 12)
                AS prev_year_sales
        FROM months this
    )"""

BRANCH_KPIS = f"""
    SELECT year, month_num, {upper(remove_carriage_returns("store"))} AS store,
        count(DISTINCT employee_id) AS employee_count, count(*) AS line_count, {_TOTAL_SALES},
        {LINE_RATES}
    FROM ({CLEAN_LINES}) GROUP BY ALL"""

BEST_SELLING_PRODUCTS = f"""
    SELECT *, (row_number() OVER (
        PARTITION BY year, month_num, category ORDER BY total_sales DESC, product_id))::INTEGER
        AS place
    FROM (
        SELECT year, month_num, category, product_id, product.product_name, {_TOTAL_SALES},
            sum(quantity)::BIGINT AS total_quantity
        FROM ({_filter_valid_months(CLEAN_LINES)}) JOIN ({ONE_PRODUCT_PER_ID}) product USING (product_id)
        GROUP BY ALL
    ) QUALIFY place <= 5"""

RETURN_RANKING = f"""
    SELECT *, (rank() OVER (PARTITION BY category ORDER BY return_pct DESC))::INTEGER AS place
    FROM (
        SELECT product_id, category, count(*) AS line_count, sum(is_return)::BIGINT AS return_count,
            {percent("sum(is_return)", "count(*)")} AS return_pct,
            {percent("sum(sum(is_return)) OVER kind", "sum(count(*)) OVER kind")}
                AS category_return_pct
        FROM ({CLEAN_LINES}) JOIN ({ONE_PRODUCT_PER_ID}) USING (product_id)
        WHERE is_return IN (0, 1) GROUP BY product_id, category
        WINDOW kind AS (PARTITION BY category)
    ) WHERE line_count >= 20"""

MARGINS = f"""
    SELECT year, month_num, category, brand, count(*) AS line_count, {_TOTAL_SALES},
        {amount("sum(sale_amount * margin_pct) * 0.01")} AS gross_margin,
        {amount("sum(if(margin_pct IS NULL, sale_amount, 0))")} AS sales_without_margin
    FROM ({CLEAN_LINES}) LEFT JOIN ({ONE_PRODUCT_PER_ID}) USING (product_id) GROUP BY ALL"""

ABC_CLASSES = f"""
    SELECT * EXCLUDE (all_sales),
        CASE WHEN cumulative_sales - total_sales < 0.80 * all_sales THEN 'A'
            WHEN cumulative_sales - total_sales < 0.95 * all_sales THEN 'B'
            ELSE 'C' END AS abc_class
    FROM (
        SELECT *, row_number() OVER best AS place,
            {amount("sum(total_sales) OVER best")} AS cumulative_sales,
            sum(total_sales) OVER () AS all_sales
        FROM (SELECT product_id, {_TOTAL_SALES} FROM ({CLEAN_LINES}) GROUP BY ALL)
        WHERE product_id IS NOT NULL AND total_sales > 0
        WINDOW best AS (ORDER BY total_sales DESC, product_id)
    )"""

IDLE_PRODUCTS = f"""
    WITH sales AS (SELECT * FROM ({_filter_valid_months(CLEAN_LINES)}) WHERE is_return = 0)
    SELECT product_name, product_id, category, price, last_year, last_month_num, months_idle
    FROM ({CLEAN_PRODUCTS}) LEFT JOIN (
        SELECT product_id, max(year) AS last_year, arg_max(month_num, month_no) AS last_month_num,
            try_cast((SELECT max(month_no) FROM sales) - max(month_no) AS INTEGER) AS months_idle
        FROM sales GROUP BY product_id
    ) USING (product_id)
    WHERE months_idle IS NULL OR months_idle > 2"""

PAIR_AFFINITIES = f"""
    WITH sold AS (
        SELECT product_id, count(*) OVER (PARTITION BY product_id) AS baskets,
            dense_rank() OVER (ORDER BY record_id, employee_id, sale_date) AS basket
        FROM ({CLEAN_LINES})
        WHERE is_return = 0 AND record_id IS NOT NULL AND sale_date IS NOT NULL
            AND product_id IS NOT NULL
    )
    SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*) AS pair_baskets,
        a.baskets AS baskets_a, b.baskets AS baskets_b,
        count(*) * (SELECT max(basket) FROM sold) / (a.baskets * b.baskets) AS lift
    FROM sold a JOIN sold b ON a.basket = b.basket AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 3"""

DEPARTMENT_SALES_AS_OF = f"""
    SELECT year, month_num, department, count(DISTINCT line.employee_id) AS employee_count,
        count(*) AS line_count, {_TOTAL_SALES}
    FROM ({MERGED_LINES}) line LEFT JOIN ({ASSIGNMENT_PERIODS}) post
        ON line.employee_id = post.employee_id AND sale_date IS NOT NULL
        AND (valid_from IS NULL OR epoch_us(valid_from) <= epoch_us(sale_date))
        AND (valid_to IS NULL OR epoch_us(valid_to) > epoch_us(sale_date))
    GROUP BY ALL"""

DISCOUNTS = f"""
    WITH sent AS (SELECT * FROM ({typed_products("product_feed")}) WHERE price > 0),
    listed AS (SELECT * FROM ({CLEAN_PRODUCTS}) WHERE price > 0),
    priced AS (
        SELECT *, coalesce(
            (SELECT first(price ORDER BY sent_at DESC, sent.message_id DESC) FROM sent
                WHERE sent.product_id = line.product_id
                    AND epoch_us(sent_at) <= epoch_us(sale_date)),
            (SELECT min(price) FROM listed WHERE listed.product_id = line.product_id)) AS list_price
        FROM ({MERGED_LINES}) line
        WHERE is_return = 0 AND quantity > 0 AND sale_amount > 0 AND sale_date IS NOT NULL
    )
    SELECT year, month_num, employee_id, count(*) AS line_count,
        {amount("sum(list_price::DECIMAL(20,2) * quantity)")} AS list_value, {_TOTAL_SALES},
        {percent("list_value - total_sales", "list_value")} AS discount_pct
    FROM priced WHERE list_price IS NOT NULL GROUP BY year, month_num, employee_id"""
