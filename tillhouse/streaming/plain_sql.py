"""DuckDB reference queries that tests use to verify the streams' final output tables."""

from tillhouse.functions.plain_sql import amount, remove_carriage_returns, upper
from tillhouse.maintenance.plain_sql import LATEST_TILL_MESSAGES
from tillhouse.plans.plain_sql import (
    LOADED_LINES_WITH_POSITION,
    employee_months,
    typed_lines,
)

_STORE = upper(remove_carriage_returns("store"))
_MESSAGES = f"""
    SELECT *, make_timestamp(epoch_us(sent_at)) AS sent_utc FROM ({typed_lines("pos_feed")})"""

INGESTED_LINES = LOADED_LINES_WITH_POSITION

LIVE_LINES = f"""
    SELECT * EXCLUDE (message_id, sent_at), message_id, sent_at
    FROM ({LATEST_TILL_MESSAGES}) WHERE sale_amount <> 0"""

LIVE_EMPLOYEE_MONTHS = employee_months(LIVE_LINES)

DAILY_STORE_SALES = f"""
    SELECT sale_date, {_STORE} AS store, count(*) AS line_count,
        {amount("sum(sale_amount)")} AS total_sales,
        count(*) FILTER (is_return = 1) AS return_count,
        sum(ifnull(protection_plan_sold, 0))::BIGINT AS plans_sold
    FROM ({LIVE_LINES}) GROUP BY ALL"""

HOURLY_FEED_QUALITY = f"""
    SELECT to_timestamp(epoch(date_trunc('hour', sent_utc))) AS hour_start, count(*) AS deliveries,
        count(DISTINCT message_id) AS messages,
        count(DISTINCT message_id) FILTER (employee_id IS NULL OR sale_amount IS NULL) AS invalid,
        count(DISTINCT message_id) FILTER (employee_id IS NOT NULL AND sale_amount = 0) AS voids,
        count(DISTINCT message_id) FILTER (sale_date IS NULL) AS undated,
        count(DISTINCT message_id) FILTER (sent_utc::DATE - sale_date > 1) AS late
    FROM ({_MESSAGES}) GROUP BY ALL"""

RETURN_ALERTS = f"""
    SELECT employee_id, to_timestamp(epoch(first_day)) AS period_start,
        to_timestamp(epoch(first_day + 7)) AS period_end,
        count(DISTINCT message_id) AS message_count,
        count(DISTINCT message_id) FILTER (is_return = 1) AS return_count
    FROM (SELECT *, sent_utc::DATE - unnest(range(7))::INTEGER AS first_day FROM ({_MESSAGES}))
    WHERE employee_id IS NOT NULL AND sale_amount <> 0 AND is_return IN (0, 1)
    GROUP BY employee_id, first_day
    HAVING return_count >= 3 AND return_count >= 0.15 * message_count"""

STORE_FEED_GAPS = f"""
    SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
    FROM (
        SELECT store, sent_at AS silent_from,
            lead(sent_at) OVER (PARTITION BY store ORDER BY sent_at) AS silent_until
        FROM (SELECT {_STORE} AS store, sent_at FROM pos_feed WHERE store IS NOT NULL)
    ) WHERE epoch_us(silent_until) - epoch_us(silent_from) > 24 * 3600 * 1000000::BIGINT"""
