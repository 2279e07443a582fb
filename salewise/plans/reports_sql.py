"""Reference SQL (DuckDB dialect) for the report-topic jobs."""

REPORT_SCAN_SQL = """SELECT topic, "partition", "offset", "timestamp", decode(value) AS value FROM report_messages"""

# Every object element of every report message that is a JSON array.
DECODED_REPORTS_CTE = """
arr AS (
  SELECT topic, "offset", decode(value)::JSON AS j FROM report_messages
  WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'ARRAY'),
el AS (
  SELECT topic, "offset", CAST(g.i - 1 AS INTEGER) AS position, j->(g.i - 1)::INTEGER AS e
  FROM arr, generate_series(1, CAST(json_array_length(j) AS BIGINT)) AS g(i)),
dec AS (
  SELECT topic,
    CASE topic WHEN 'sales_by_category' THEN e->>'category' WHEN 'sales_by_state' THEN e->>'state'
               WHEN 'sales_by_city' THEN e->>'city' WHEN 'customer_insights' THEN e->>'email'
               WHEN 'credit_card_usage' THEN e->>'credit_card_company' END AS group_key,
    TRY_CAST(e->>'total_sales_amount' AS DOUBLE) AS total_sales_amount,
    TRY_CAST(e->>'total_cost_price' AS DOUBLE) AS total_cost_price,
    TRY_CAST(e->>'total_profit' AS DOUBLE) AS total_profit,
    coalesce(TRY_CAST(e->>'number_of_sales' AS BIGINT), TRY_CAST(e->>'number_of_purchases' AS BIGINT),
             TRY_CAST(e->>'number_of_transactions' AS BIGINT)) AS number_of_sales,
    TRY_CAST(e->>'average_purchase_amount' AS DOUBLE) AS average_purchase_amount,
    "offset", position
  FROM el WHERE json_type(e) = 'OBJECT')"""

REPORT_DECODE_SQL = f"WITH {DECODED_REPORTS_CTE} SELECT * FROM dec"

REPORT_LATEST_SQL = f"""WITH {DECODED_REPORTS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic, group_key ORDER BY "offset" DESC, position DESC) AS rn
           FROM dec)
SELECT topic, group_key, total_sales_amount, total_cost_price, total_profit, number_of_sales,
       average_purchase_amount, "offset" FROM ranked WHERE rn = 1"""

EVENT_DASHBOARD_JOB_SQL = REPORT_LATEST_SQL
