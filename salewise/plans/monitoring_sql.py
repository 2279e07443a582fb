"""Reference SQL (DuckDB dialect) for the monitoring jobs."""

from salewise.plans.event_path_sql import VALIDATED_CTE, _price_expr
from salewise.plans.loading_sql import LOAD_CTE
from salewise.schemas import REPORT_NAMES

REPORT_LAG_SQL = f"""SELECT topic, r.newest AS newest_report, s.newest AS newest_sale,
  CAST(floor((epoch_us(s.newest) - epoch_us(r.newest)) / 1000000) AS BIGINT) AS lag_seconds
FROM (SELECT unnest({REPORT_NAMES!r}) AS topic)
LEFT JOIN (SELECT topic, max("timestamp") AS newest FROM report_messages GROUP BY topic) r USING (topic)
CROSS JOIN (SELECT max("timestamp") AS newest FROM sale_messages) s"""

# The messages of committed loads, numbered in load order under the name that the other statements read.
_LOADED = """sale_messages AS (
  SELECT * REPLACE (row_number() OVER (ORDER BY load_id, "timestamp", "partition", "offset") - 1 AS "offset"), "offset" AS place
  FROM (SELECT m.*, (SELECT min(load_id) FROM load_log l WHERE committed_at IS NOT NULL
                     AND l.end_offsets[m."partition" + 1] > m."offset") AS load_id FROM sale_messages_partitioned m)
  WHERE load_id IS NOT NULL)"""

LOADS_HISTORY_SQL = f"""WITH {_LOADED}, {VALIDATED_CTE},
p AS (SELECT load_id, "partition", count(*) AS n, count(*) FILTER (WHERE reason IS NULL) AS ok, min(place) AS lo, max(place) AS hi
      FROM sale_messages JOIN validated USING ("offset") GROUP BY 1, 2),
g AS (SELECT load_id, sum(n) AS n, sum(ok) AS ok, list(("partition", lo, hi) ORDER BY "partition") AS ranges FROM p GROUP BY 1)
SELECT load_id, committed_at, CAST(coalesce(n, 0) AS BIGINT) AS messages, CAST(coalesce(ok, 0) AS BIGINT) AS facts,
  CAST(coalesce(n - ok, 0) AS BIGINT) AS rejections, coalesce(ranges, []) AS offset_ranges
FROM load_log LEFT JOIN g USING (load_id) WHERE committed_at IS NOT NULL"""

_ID = "CASE WHEN regexp_matches({0}, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim({0}) AS BIGINT) END"

CUSTOMER_LIFETIME_VALUE_SQL = f"""WITH {_LOADED}, {LOAD_CTE},
c AS (SELECT customer_id, customer_first_name, customer_last_name, customer_email FROM wh_customers
      UNION ALL SELECT customer_id, first_name, last_name, email FROM cust_new),
p AS (SELECT product_id, {_price_expr('product_sale_price')} AS price FROM (
        SELECT product_id, product_sale_price FROM wh_products UNION ALL SELECT product_id, product_sale_price FROM prod_new)),
f AS (SELECT {_ID.format('customer_id')} AS customer_id, {_ID.format('product_id')} AS product_id, NULL AS load_id FROM wh_sales
      UNION ALL SELECT customer_id, product_id, load_id FROM facts JOIN sale_messages USING ("offset"))
SELECT c.*, count(f.customer_id) AS total_purchases, CAST(sum(price) AS DOUBLE) AS total_sales_amount,
  min(load_id) AS first_load, max(load_id) AS last_load
FROM c LEFT JOIN f USING (customer_id) LEFT JOIN p USING (product_id) GROUP BY ALL"""


WAREHOUSE_COMPACTION_JOB_SQL = f"""WITH {_LOADED}, {LOAD_CTE}
SELECT sale_id, {_ID.format('customer_id')} AS customer_id, {_ID.format('product_id')} AS product_id, CAST(NULL AS BIGINT) AS load_id FROM wh_sales
UNION ALL SELECT sale_id, customer_id, product_id, load_id FROM facts JOIN sale_messages USING ("offset")"""
