"""Reference SQL (DuckDB dialect) for the data-quality and reconciliation jobs."""

from salewise.plans.event_path_sql import DECODED_EVENTS_CTE, VALIDATED_CTE, _price_expr

EVENT_QUARANTINE_SUMMARY_SQL = f"""WITH {VALIDATED_CTE}
SELECT reason, CAST(count(*) AS BIGINT) AS messages, min("offset") AS first_offset, max("offset") AS last_offset
FROM validated WHERE reason IS NOT NULL GROUP BY reason"""

REPUBLISHED_SALES_SQL = """WITH k AS (
  SELECT CASE WHEN regexp_full_match(decode(key), '[0-9]+') THEN TRY_CAST(decode(key) AS BIGINT) END AS sale_id,
         "offset", value FROM sale_messages)
SELECT sale_id, CAST(count(*) AS BIGINT) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
  (count(value) = 0) OR (count(value) = count(*) AND count(DISTINCT value) = 1) AS identical
FROM k WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1"""

DISTINCT_SALES_BY_CATEGORY_SQL = f"""WITH {DECODED_EVENTS_CTE},
kept AS (
  SELECT * FROM priced WHERE sale_id IS NULL
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY "offset") AS rn
                 FROM priced WHERE sale_id IS NOT NULL) WHERE rn = 1)
SELECT category, CAST(sum(sale_price) AS DOUBLE) AS total_sales_amount,
       CAST(sum(sale_price - cost_price) AS DOUBLE) AS total_profit, CAST(count(*) AS BIGINT) AS number_of_sales
FROM kept GROUP BY category"""

CITY_STATE_COLLISIONS_SQL = f"""WITH {DECODED_EVENTS_CTE}
SELECT city, CAST(count(DISTINCT state) AS BIGINT) AS states, CAST(count(*) AS BIGINT) AS number_of_sales
FROM decoded WHERE city IS NOT NULL GROUP BY city HAVING count(DISTINCT state) >= 2"""

LATE_MESSAGE_REPORT_SQL = """WITH h AS (
  SELECT "offset", "timestamp",
    max("timestamp") OVER (ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM sale_messages)
SELECT "offset", "timestamp",
  CAST(floor((epoch_us(high) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS lag_seconds
FROM h WHERE epoch_us("timestamp") < epoch_us(high) - 3600000000"""

# Accepted priced events and each product's reference (first) price.
REFERENCE_CTE = f"""{VALIDATED_CTE},
acc AS (
  SELECT "offset", category, product_name, first_name, last_name, email, state, city, credit_card_company,
         {_price_expr('sale_price')} AS sale_price
  FROM validated WHERE reason IS NULL),
stored AS (
  SELECT product_name, arg_min_null(product_sale_price, product_id) AS stored_text FROM wh_products
  WHERE product_name IS NOT NULL GROUP BY product_name),
firsts AS (
  SELECT product_name, arg_min_null(sale_price, "offset") AS first_price FROM acc
  WHERE product_name IS NOT NULL GROUP BY product_name),
ref AS (
  SELECT f.product_name,
    CASE WHEN s.product_name IS NOT NULL THEN {_price_expr('s.stored_text')} ELSE f.first_price END AS reference_price
  FROM firsts f LEFT JOIN stored s USING (product_name))"""

PRODUCT_PRICE_DRIFT_SQL = f"""WITH {REFERENCE_CTE}
SELECT a.product_name, CAST(r.reference_price AS DOUBLE) AS reference_price, CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE a.sale_price IS NOT NULL AND r.reference_price IS NOT NULL
                        AND a.sale_price <> r.reference_price) AS BIGINT) AS differing_events,
  CAST(sum(a.sale_price) AS DOUBLE) AS event_amount,
  CAST(r.reference_price * count(*) AS DOUBLE) AS warehouse_amount
FROM acc a JOIN ref r USING (product_name)
GROUP BY a.product_name, r.reference_price"""

PATH_RECONCILIATION_BY_CATEGORY_SQL = f"""WITH {REFERENCE_CTE}
SELECT a.category, CAST(count(*) AS BIGINT) AS events, CAST(sum(a.sale_price) AS DOUBLE) AS event_amount,
  CAST(sum(CASE WHEN a.product_name IS NULL THEN a.sale_price ELSE r.reference_price END) AS DOUBLE) AS warehouse_amount
FROM acc a LEFT JOIN ref r USING (product_name)
GROUP BY a.category"""

CUSTOMER_ATTRIBUTE_DRIFT_SQL = f"""WITH {REFERENCE_CTE},
keyed AS (SELECT * FROM acc WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL),
first_ev AS (
  SELECT first_name, last_name, email, arg_min_null(state, "offset") AS f_state, arg_min_null(city, "offset") AS f_city,
         arg_min_null(credit_card_company, "offset") AS f_card
  FROM (SELECT first_name, last_name, email, "offset", state, city, credit_card_company FROM keyed)
  GROUP BY 1, 2, 3),
stored_c AS (
  SELECT customer_first_name AS first_name, customer_last_name AS last_name, customer_email AS email,
    arg_min_null(customer_state, customer_id) AS s_state, arg_min_null(customer_city, customer_id) AS s_city,
    arg_min_null(customer_cc_company, customer_id) AS s_card
  FROM wh_customers
  WHERE customer_first_name IS NOT NULL AND customer_last_name IS NOT NULL AND customer_email IS NOT NULL
  GROUP BY 1, 2, 3),
refs AS (
  SELECT f.first_name, f.last_name, f.email,
    CASE WHEN s.first_name IS NOT NULL THEN s.s_state ELSE f.f_state END AS r_state,
    CASE WHEN s.first_name IS NOT NULL THEN s.s_city ELSE f.f_city END AS r_city,
    CASE WHEN s.first_name IS NOT NULL THEN s.s_card ELSE f.f_card END AS r_card
  FROM first_ev f LEFT JOIN stored_c s USING (first_name, last_name, email))
SELECT k.first_name, k.last_name, k.email, CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE k.state IS DISTINCT FROM r.r_state) AS BIGINT) AS state_changes,
  CAST(count(*) FILTER (WHERE k.city IS DISTINCT FROM r.r_city) AS BIGINT) AS city_changes,
  CAST(count(*) FILTER (WHERE k.credit_card_company IS DISTINCT FROM r.r_card) AS BIGINT) AS card_company_changes
FROM keyed k JOIN refs r USING (first_name, last_name, email)
GROUP BY 1, 2, 3"""

_ATTRIBUTES = ("job_title, credit_card_number, credit_card_expiration_date, credit_card_company, "
               "zipcode, state, city, street")

CUSTOMER_HISTORY_SQL = f"""WITH {VALIDATED_CTE},
named AS (SELECT v.*, CASE WHEN regexp_full_match(decode(m.key), '[0-9]+') THEN TRY_CAST(decode(m.key) AS BIGINT) END AS sale
          FROM validated v JOIN sale_messages m USING ("offset")
          WHERE reason IS NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL),
kept AS (SELECT *, [{_ATTRIBUTES}] AS now FROM named
         QUALIFY sale IS NULL OR row_number() OVER (PARTITION BY sale ORDER BY "offset") = 1),
marked AS (SELECT *, row_number() OVER c = 1 OR now IS DISTINCT FROM lag(now) OVER c AS changed FROM kept
           WINDOW c AS (PARTITION BY first_name, last_name, email ORDER BY "offset")),
numbered AS (SELECT *, sum(changed::INT) OVER (PARTITION BY first_name, last_name, email ORDER BY "offset") AS version FROM marked),
v AS (SELECT first_name, last_name, email, CAST(version AS BIGINT) AS version, {_ATTRIBUTES}, count(*) AS events,
      min("offset") AS first_offset FROM numbered GROUP BY ALL)
SELECT *, lead(first_offset) OVER (PARTITION BY first_name, last_name, email ORDER BY version) AS next_offset FROM v"""

PRODUCT_RECOMMENDATIONS_SQL = f"""WITH {DECODED_EVENTS_CTE},
b AS (SELECT DISTINCT email, product_name AS p FROM decoded WHERE email IS NOT NULL AND product_name IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM b GROUP BY p),
c AS (SELECT x.p AS p, y.p AS q, count(*) AS c FROM b x JOIN b y USING (email) WHERE x.p <> y.p GROUP BY 1, 2),
r AS (SELECT c.*, n.n AS np, m.n AS nq, row_number() OVER (PARTITION BY c.p ORDER BY
        (c.c::HUGEINT * c.c * 1000000000000000000) // m.n DESC, q) AS rank
      FROM c JOIN n ON n.p = c.p JOIN n m ON m.p = c.q)
SELECT p AS product_name, CAST(rank AS INTEGER) AS rank, q AS recommended_product, c AS common_customers, c / sqrt(np * nq) AS similarity
FROM r WHERE rank <= 10"""
