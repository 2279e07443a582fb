"""Reference SQL (DuckDB dialect) stating what the warehouse-path jobs return."""

from salewise.schemas import STATE_CODES

_INT = "'^\\s*[+-]?[0-9]+\\s*$'"
_DEC = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _id(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, {_INT}) THEN TRY_CAST(trim({col}) AS BIGINT) END"


def _price(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, {_DEC}) THEN TRY_CAST({t} AS DECIMAL(18,2)) END"


# Scanned tables: text ids and prices read as numbers.
SCANNED_CTE = f"""
s AS (SELECT sale_id, {_id('customer_id')} AS customer_id, {_id('product_id')} AS product_id FROM wh_sales),
p AS (SELECT product_id, product_name, {_price('product_cost_price')} AS product_cost_price,
             {_price('product_sale_price')} AS product_sale_price, {_id('category_id')} AS category_id
      FROM wh_products),
c AS (SELECT category_id, category_name FROM wh_categories),
cu AS (SELECT * FROM wh_customers)"""

WAREHOUSE_SCAN_SQL = f"WITH {SCANNED_CTE} SELECT * FROM s"

SALES_PRODUCTS_JOIN_SQL = f"""WITH {SCANNED_CTE}
SELECT s.sale_id, s.customer_id, s.product_id, p.product_name, p.product_cost_price, p.product_sale_price, p.category_id
FROM s JOIN p ON s.product_id = p.product_id"""

SALES_CATEGORIES_JOIN_SQL = f"""WITH {SCANNED_CTE}
SELECT s.sale_id, s.product_id, c.category_id, c.category_name
FROM s JOIN p ON s.product_id = p.product_id JOIN c ON p.category_id = c.category_id"""

SALES_CUSTOMERS_JOIN_SQL = f"""WITH {SCANNED_CTE}
SELECT s.sale_id, s.customer_id, s.product_id, cu.* EXCLUDE (customer_id)
FROM s JOIN cu ON s.customer_id = cu.customer_id"""

WH_TOTALS_SQL = f"""WITH {SCANNED_CTE}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM s) AS total_sales,
       CAST(round(sum(p.product_cost_price), 2) AS DOUBLE) AS total_cost_price,
       CAST(round(sum(p.product_sale_price) - sum(p.product_cost_price), 2) AS DOUBLE) AS total_profit
FROM s JOIN p ON s.product_id = p.product_id"""

WH_SALES_BY_CATEGORY_SQL = f"""WITH {SCANNED_CTE}
SELECT c.category_name, CAST(count(*) AS BIGINT) AS total_sales
FROM s JOIN p ON s.product_id = p.product_id JOIN c ON p.category_id = c.category_id
GROUP BY c.category_name"""

WH_REVENUE_BY_CATEGORY_SQL = f"""WITH {SCANNED_CTE}
SELECT c.category_name, CAST(count(*) AS BIGINT) AS total_sales,
       CAST(sum(p.product_sale_price) AS DOUBLE) AS total_sales_amount
FROM s JOIN p ON s.product_id = p.product_id JOIN c ON p.category_id = c.category_id
GROUP BY c.category_name"""


def _by_customer(col: str) -> str:
    return f"""WITH {SCANNED_CTE}
SELECT cu.{col}, CAST(count(*) AS BIGINT) AS total_sales
FROM s JOIN cu ON s.customer_id = cu.customer_id GROUP BY cu.{col}"""


WH_SALES_BY_STATE_SQL = _by_customer("customer_state")
WH_SALES_BY_CITY_SQL = _by_customer("customer_city")
WH_CARD_USAGE_SQL = _by_customer("customer_cc_company")

_CODES = ", ".join(f"('{k}', '{v}')" for k, v in STATE_CODES.items())

STATE_CODE_LOOKUP_SQL = f"""WITH codes(name, code) AS (VALUES {_CODES}),
by_state AS ({WH_SALES_BY_STATE_SQL.replace('WITH ', 'WITH ', 1)})
SELECT b.customer_state, b.total_sales, codes.code AS state_abbrev
FROM by_state b LEFT JOIN codes ON b.customer_state = codes.name"""

WH_CUSTOMER_INSIGHTS_SQL = f"""WITH {SCANNED_CTE}
SELECT cu.customer_id, cu.customer_first_name, cu.customer_last_name, cu.customer_email, cu.customer_job,
       CAST(count(*) AS BIGINT) AS total_purchases
FROM s JOIN cu ON s.customer_id = cu.customer_id
GROUP BY ALL"""

WH_CARD_SHARE_SQL = f"""WITH u AS ({WH_CARD_USAGE_SQL})
SELECT customer_cc_company, total_sales,
       CAST((2000 * total_sales + (SELECT sum(total_sales) FROM u)) // (2 * (SELECT sum(total_sales) FROM u)) AS DOUBLE) / 10
         AS share_pct
FROM u"""

WH_TABLE_COUNTS_SQL = """SELECT (SELECT CAST(count(*) AS BIGINT) FROM wh_sales) AS sales_count,
       (SELECT CAST(count(*) AS BIGINT) FROM wh_products) AS products_count,
       (SELECT CAST(count(*) AS BIGINT) FROM wh_categories) AS categories_count"""

WAREHOUSE_DASHBOARD_JOB_SQL = f"""
SELECT 'wh_totals' AS report, NULL::VARCHAR AS group_key, total_sales, total_cost_price, total_profit,
       NULL::VARCHAR AS state_abbrev, NULL::DOUBLE AS share_pct FROM ({WH_TOTALS_SQL})
UNION ALL SELECT 'wh_sales_by_category', category_name, total_sales, NULL, NULL, NULL, NULL FROM ({WH_SALES_BY_CATEGORY_SQL})
UNION ALL SELECT 'wh_sales_by_state', customer_state, total_sales, NULL, NULL, state_abbrev, NULL FROM ({STATE_CODE_LOOKUP_SQL})
UNION ALL SELECT 'wh_sales_by_city', customer_city, total_sales, NULL, NULL, NULL, NULL FROM ({WH_SALES_BY_CITY_SQL})
UNION ALL SELECT 'wh_customer_insights', CAST(customer_id AS VARCHAR), total_purchases, NULL, NULL, NULL, NULL
  FROM ({WH_CUSTOMER_INSIGHTS_SQL})
UNION ALL SELECT 'wh_card_share', customer_cc_company, total_sales, NULL, NULL, NULL, share_pct FROM ({WH_CARD_SHARE_SQL})
"""

UNUSED_CATEGORIES_SQL = f"""WITH {SCANNED_CTE}
SELECT c.category_id, c.category_name FROM c
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.category_id = c.category_id)"""

ORPHAN_FACTS_SQL = f"""WITH {SCANNED_CTE},
f AS (SELECT s.sale_id,
        s.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM p WHERE p.product_id = s.product_id) AS product_missing,
        s.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM cu WHERE cu.customer_id = s.customer_id) AS customer_missing
      FROM s)
SELECT * FROM f WHERE product_missing OR customer_missing"""

SHARED_EMAILS_SQL = """SELECT customer_email, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(DISTINCT (customer_first_name, customer_last_name)) AS BIGINT) AS names
FROM wh_customers WHERE customer_email IS NOT NULL
GROUP BY customer_email HAVING count(*) > 1"""
