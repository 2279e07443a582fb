"""Reference SQL (DuckDB) for the streaming jobs: each equals a batch query."""

from salewise.plans import event_path_sql as E
from salewise.plans import loading_sql as L

_CTE = E.DECODED_EVENTS_CTE

LONG_REPORTS_SQL = f"""WITH {_CTE}
SELECT 'total_sales_summary' AS report, NULL::VARCHAR AS group_key, CAST(sum(sale_price) AS DOUBLE) AS total_sales_amount,
  CAST(sum(cost_price) AS DOUBLE) AS total_cost_price, CAST(sum(sale_price - cost_price) AS DOUBLE) AS total_profit,
  CAST(count(*) AS BIGINT) AS number_of_sales, NULL::DOUBLE AS average_purchase_amount FROM priced
UNION ALL SELECT 'sales_by_category', category, CAST(sum(sale_price) AS DOUBLE), NULL,
  CAST(sum(sale_price - cost_price) AS DOUBLE), CAST(count(*) AS BIGINT), NULL FROM priced GROUP BY category
UNION ALL SELECT 'sales_by_state', state, CAST(sum(sale_price) AS DOUBLE), NULL,
  CAST(sum(sale_price - cost_price) AS DOUBLE), CAST(count(*) AS BIGINT), NULL FROM priced GROUP BY state
UNION ALL SELECT 'sales_by_city', city, CAST(sum(sale_price) AS DOUBLE), NULL,
  CAST(sum(sale_price - cost_price) AS DOUBLE), CAST(count(*) AS BIGINT), NULL FROM priced GROUP BY city
UNION ALL SELECT 'customer_insights', email, NULL, NULL, NULL, CAST(count(*) AS BIGINT),
  CASE WHEN count(sale_price) > 0 THEN CAST(sum(sale_price) AS DOUBLE) / count(sale_price) END
  FROM priced GROUP BY email
UNION ALL SELECT 'credit_card_usage', credit_card_company, CAST(sum(sale_price) AS DOUBLE), NULL, NULL,
  CAST(count(*) AS BIGINT), NULL FROM priced GROUP BY credit_card_company"""

EVENT_STREAM_SCAN_SQL = "SELECT * FROM sale_messages"

HOURLY_SALES_WINDOWS_SQL = f"""WITH {_CTE},
t AS (SELECT p.*, m."timestamp" FROM priced p JOIN sale_messages m USING ("offset"))
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS number_of_sales, CAST(sum(sale_price) AS DOUBLE) AS total_sales_amount
FROM t GROUP BY 1, 2"""

STREAM_DEDUP_SALES_SUMMARY_SQL = f"""WITH {_CTE},
kept AS (
  SELECT sale_price, cost_price FROM priced WHERE sale_id IS NULL
  UNION ALL
  SELECT sale_price, cost_price FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY "offset") AS rn FROM priced WHERE sale_id IS NOT NULL)
  WHERE rn = 1)
SELECT CAST(sum(sale_price) AS DOUBLE) AS total_sales_amount, CAST(sum(cost_price) AS DOUBLE) AS total_cost_price,
       CAST(sum(sale_price - cost_price) AS DOUBLE) AS total_profit, CAST(count(*) AS BIGINT) AS number_of_sales
FROM kept"""

STREAM_WAREHOUSE_LOAD_SQL = L.FACT_SALES_SQL

STREAM_CUSTOMERS_BY_CURRENT_STATE_SQL = f"""WITH {_CTE},
kept AS (SELECT * FROM (SELECT * FROM priced
         QUALIFY sale_id IS NULL OR row_number() OVER (PARTITION BY sale_id ORDER BY "offset") = 1)
         WHERE email IS NOT NULL),
c AS (SELECT email, arg_max_null(state, "offset") AS state, count(*) AS n, sum(sale_price) AS amount FROM kept GROUP BY email)
SELECT state, count(*) AS customers, CAST(sum(n) AS BIGINT) AS number_of_purchases, CAST(sum(amount) AS DOUBLE) AS total_sales_amount
FROM c GROUP BY state"""
