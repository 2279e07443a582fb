"""Reference SQL (DuckDB dialect) for one load of the sale topic into the warehouse.

Written as the sequential rules read: first event wins, null key parts never match,
ids continue after the largest existing id in first-event order.
"""

from salewise.plans.event_path_sql import VALIDATED_CTE

LOAD_CTE = f"""{VALIDATED_CTE},
acc AS (SELECT * FROM validated WHERE reason IS NULL),
cat_old AS (SELECT category_name AS category, min(category_id) AS category_id FROM wh_categories
            WHERE category_name IS NOT NULL GROUP BY 1),
prod_old AS (SELECT product_name, min(product_id) AS product_id FROM wh_products
             WHERE product_name IS NOT NULL GROUP BY 1),
cust_old AS (SELECT customer_first_name AS first_name, customer_last_name AS last_name, customer_email AS email,
                    min(customer_id) AS customer_id FROM wh_customers
             WHERE customer_first_name IS NOT NULL AND customer_last_name IS NOT NULL AND customer_email IS NOT NULL
             GROUP BY 1, 2, 3),
cat_first AS (
  SELECT category, NULL::BIGINT AS seq, min("offset") AS first_offset FROM acc WHERE category IS NOT NULL GROUP BY 1
  UNION ALL SELECT category, "offset", "offset" FROM acc WHERE category IS NULL),
cat_new AS (
  SELECT (SELECT coalesce(max(category_id), 0) FROM wh_categories) + row_number() OVER (ORDER BY first_offset)
           AS category_id, category, seq, first_offset
  FROM cat_first f WHERE NOT EXISTS (SELECT 1 FROM cat_old o WHERE o.category = f.category)),
ev_cat AS (
  SELECT a."offset", coalesce(o.category_id, n1.category_id, n2.category_id) AS category_id
  FROM acc a LEFT JOIN cat_old o ON a.category = o.category
  LEFT JOIN cat_new n1 ON a.category = n1.category AND n1.seq IS NULL
  LEFT JOIN cat_new n2 ON a.category IS NULL AND n2.seq = a."offset"),
prod_first AS (
  SELECT product_name, NULL::BIGINT AS seq, min("offset") AS first_offset FROM acc
  WHERE product_name IS NOT NULL GROUP BY 1
  UNION ALL SELECT product_name, "offset", "offset" FROM acc WHERE product_name IS NULL),
prod_new AS (
  SELECT (SELECT coalesce(max(product_id), 0) FROM wh_products) + row_number() OVER (ORDER BY f.first_offset)
           AS product_id, f.product_name, a.cost_price AS product_cost_price, a.sale_price AS product_sale_price,
         CAST(ec.category_id AS VARCHAR) AS category_id, f.seq, f.first_offset
  FROM prod_first f JOIN acc a ON a."offset" = f.first_offset JOIN ev_cat ec ON ec."offset" = f.first_offset
  WHERE NOT EXISTS (SELECT 1 FROM prod_old o WHERE o.product_name = f.product_name)),
cust_first AS (
  SELECT first_name, last_name, email, NULL::BIGINT AS seq, min("offset") AS first_offset FROM acc
  WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL GROUP BY 1, 2, 3
  UNION ALL SELECT first_name, last_name, email, "offset", "offset" FROM acc
  WHERE first_name IS NULL OR last_name IS NULL OR email IS NULL),
cust_new AS (
  SELECT (SELECT coalesce(max(customer_id), 0) FROM wh_customers) + row_number() OVER (ORDER BY f.first_offset)
           AS customer_id, f.first_name, f.last_name, f.email, a.job_title, a.credit_card_number,
         a.credit_card_expiration_date, a.credit_card_company, a.zipcode, a.state, a.city, a.street, f.seq, f.first_offset
  FROM cust_first f JOIN acc a ON a."offset" = f.first_offset
  WHERE NOT EXISTS (SELECT 1 FROM cust_old o WHERE o.first_name = f.first_name AND o.last_name = f.last_name
                    AND o.email = f.email)),
facts AS (
  SELECT (SELECT coalesce(max(sale_id), 0) FROM wh_sales) + row_number() OVER (ORDER BY a."offset") AS sale_id,
    coalesce(co.customer_id, cn1.customer_id, cn2.customer_id) AS customer_id,
    coalesce(po.product_id, pn1.product_id, pn2.product_id) AS product_id,
    a."offset"
  FROM acc a
  LEFT JOIN prod_old po ON a.product_name = po.product_name
  LEFT JOIN prod_new pn1 ON a.product_name = pn1.product_name AND pn1.seq IS NULL
  LEFT JOIN prod_new pn2 ON a.product_name IS NULL AND pn2.seq = a."offset"
  LEFT JOIN cust_old co ON a.first_name = co.first_name AND a.last_name = co.last_name AND a.email = co.email
  LEFT JOIN cust_new cn1 ON a.first_name = cn1.first_name AND a.last_name = cn1.last_name AND a.email = cn1.email
                         AND cn1.seq IS NULL
  LEFT JOIN cust_new cn2 ON cn2.seq = a."offset")"""

NATURAL_KEY_LOOKUP_SQL = f"""WITH {LOAD_CTE}
SELECT a."offset", co.category_id, po.product_id, cu.customer_id FROM acc a
LEFT JOIN cat_old co ON a.category = co.category
LEFT JOIN prod_old po ON a.product_name = po.product_name
LEFT JOIN cust_old cu ON a.first_name = cu.first_name AND a.last_name = cu.last_name AND a.email = cu.email"""

DIM_CATEGORIES_SQL = f"WITH {LOAD_CTE} SELECT category_id, category AS category_name FROM cat_new"

DIM_PRODUCTS_SQL = f"""WITH {LOAD_CTE}
SELECT product_id, product_name, product_cost_price, product_sale_price, category_id FROM prod_new"""

DIM_CUSTOMERS_SQL = f"""WITH {LOAD_CTE}
SELECT customer_id, first_name AS customer_first_name, last_name AS customer_last_name, email AS customer_email,
  job_title AS customer_job, credit_card_number AS customer_cc_number,
  credit_card_expiration_date AS customer_cc_expiration, credit_card_company AS customer_cc_company,
  zipcode AS customer_zip_code, state AS customer_state, city AS customer_city, street AS customer_street
FROM cust_new"""

FACT_SALES_SQL = f"WITH {LOAD_CTE} SELECT sale_id, customer_id, product_id, \"offset\" FROM facts"

SURROGATE_KEYS_SQL = f"""WITH {LOAD_CTE},
t AS (
  SELECT 'categories' AS "table", (SELECT coalesce(max(category_id), 0) FROM wh_categories) AS max_existing_id,
         (SELECT count(*) FROM cat_new) AS new_rows
  UNION ALL SELECT 'products', (SELECT coalesce(max(product_id), 0) FROM wh_products), (SELECT count(*) FROM prod_new)
  UNION ALL SELECT 'customers', (SELECT coalesce(max(customer_id), 0) FROM wh_customers), (SELECT count(*) FROM cust_new)
  UNION ALL SELECT 'sales', (SELECT coalesce(max(sale_id), 0) FROM wh_sales), (SELECT count(*) FROM facts))
SELECT "table", CAST(max_existing_id AS BIGINT) AS max_existing_id, CAST(new_rows AS BIGINT) AS new_rows,
  CAST(CASE WHEN new_rows > 0 THEN max_existing_id + 1 END AS BIGINT) AS first_id,
  CAST(CASE WHEN new_rows > 0 THEN max_existing_id + new_rows END AS BIGINT) AS last_id
FROM t"""

POST_LOAD_SALES_BY_CATEGORY_SQL = f"""WITH {LOAD_CTE},
all_cat AS (SELECT category_id, category_name FROM wh_categories
            UNION ALL SELECT category_id, category FROM cat_new),
all_prod AS (SELECT product_id, category_id FROM wh_products UNION ALL SELECT product_id, category_id FROM prod_new),
all_sales AS (SELECT sale_id, product_id FROM wh_sales
              UNION ALL SELECT sale_id, CAST(product_id AS VARCHAR) FROM facts)
SELECT c.category_name, CAST(count(*) AS BIGINT) AS total_sales
FROM all_sales s
JOIN all_prod p ON CASE WHEN regexp_matches(s.product_id, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(s.product_id) AS BIGINT) END = p.product_id
JOIN all_cat c ON CASE WHEN regexp_matches(p.category_id, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(p.category_id) AS BIGINT) END = c.category_id
GROUP BY c.category_name"""

WAREHOUSE_CREATE_SQL = """
SELECT 'categories' AS "table", CAST(count(*) AS BIGINT) AS rows FROM wh_categories
UNION ALL SELECT 'products', CAST(count(*) AS BIGINT) FROM wh_products
UNION ALL SELECT 'customers', CAST(count(*) AS BIGINT) FROM wh_customers
UNION ALL SELECT 'sales', CAST(count(*) AS BIGINT) FROM wh_sales"""

WAREHOUSE_APPEND_SQL = f"""WITH {LOAD_CTE},
t AS (
  SELECT 'categories' AS "table", (SELECT count(*) FROM wh_categories) AS b, (SELECT count(*) FROM cat_new) AS a
  UNION ALL SELECT 'products', (SELECT count(*) FROM wh_products), (SELECT count(*) FROM prod_new)
  UNION ALL SELECT 'customers', (SELECT count(*) FROM wh_customers), (SELECT count(*) FROM cust_new)
  UNION ALL SELECT 'sales', (SELECT count(*) FROM wh_sales), (SELECT count(*) FROM facts))
SELECT "table", CAST(b AS BIGINT) AS rows_before, CAST(a AS BIGINT) AS rows_appended, CAST(a + b AS BIGINT) AS rows_after
FROM t"""

# The same load with the rules relaxed: what was not JSON stays out, and the others come after all accepted messages.
QUARANTINE_RELOAD_JOB_SQL = f"""WITH {LOAD_CTE.replace("""acc AS (SELECT * FROM validated WHERE reason IS NULL)""",
"""acc AS (SELECT * REPLACE ("offset" + CASE WHEN reason IS NULL THEN 0 ELSE 1000000000000 END AS "offset")
  FROM validated WHERE reason IS NULL OR reason <> 'not_json')""")}
SELECT v."offset", v.reason, f.sale_id, f.customer_id, f.product_id
FROM validated v LEFT JOIN facts f ON f."offset" = v."offset" + 1000000000000 WHERE v.reason IS NOT NULL"""
