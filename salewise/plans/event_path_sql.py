"""Reference SQL (DuckDB dialect) stating what the event-path jobs return.

Tables are views named as the input tables. These statements are independent
restatements used to check the Spark jobs; they are not executed by the jobs.
"""

from salewise.schemas import EVENT_FIELDS

# A JSON number's text is its value written without trailing zeros, as Spark writes it.
_FIELDS = ",\n    ".join(
    f"CASE WHEN json_type(j, '$.{f}') = 'DOUBLE' THEN regexp_replace(j->>'{f}', '\\.0$', '') "
    f"ELSE j->>'{f}' END AS {f}"
    for f in EVENT_FIELDS
)

def _price_expr(col: str) -> str:
    """Price text -> DECIMAL(18,2) by the price rules (NULL when unparseable)."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DECIMAL(18,2)) END")


# Messages with their value as a JSON object (NULL when not a valid JSON object),
# their sale id from the key, and the 15 fields as text.
DECODED_EVENTS_CTE = f"""
msg AS (
  SELECT "offset", key, value,
    CASE WHEN value IS NOT NULL AND json_valid(decode(value))
              AND json_type(decode(value)) = 'OBJECT' THEN decode(value)::JSON END AS j
  FROM sale_messages
),
decoded AS (
  SELECT "offset",
    CASE WHEN regexp_full_match(decode(key), '[0-9]+') THEN TRY_CAST(decode(key) AS BIGINT) END AS sale_id,
    {_FIELDS}
  FROM msg
),
priced AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(regexp_replace(sale_price, '^\\s+|\\s+$', '', 'g'),
                                '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(sale_price, '^\\s+|\\s+$', '', 'g') AS DECIMAL(18,2)) END AS sale_price,
    CASE WHEN regexp_full_match(regexp_replace(cost_price, '^\\s+|\\s+$', '', 'g'),
                                '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(cost_price, '^\\s+|\\s+$', '', 'g') AS DECIMAL(18,2)) END AS cost_price)
  FROM decoded
)"""

EVENT_DECODE_SQL = f"WITH {DECODED_EVENTS_CTE} SELECT * FROM decoded"

PRICE_CAST_SQL = f'WITH {DECODED_EVENTS_CTE} SELECT "offset", sale_price, cost_price FROM priced'

LINE_PROFIT_SQL = f'WITH {DECODED_EVENTS_CTE} SELECT "offset", CAST(sale_price - cost_price AS DECIMAL(18,2)) AS profit FROM priced'

TOTAL_SALES_SUMMARY_SQL = f"""WITH {DECODED_EVENTS_CTE}
SELECT CAST(sum(sale_price) AS DOUBLE) AS total_sales_amount,
       CAST(sum(cost_price) AS DOUBLE) AS total_cost_price,
       CAST(sum(sale_price - cost_price) AS DOUBLE) AS total_profit,
       CAST(count(*) AS BIGINT) AS number_of_sales
FROM priced"""


def _sales_by_sql(key: str) -> str:
    return f"""WITH {DECODED_EVENTS_CTE}
SELECT {key},
       CAST(sum(sale_price) AS DOUBLE) AS total_sales_amount,
       CAST(sum(sale_price - cost_price) AS DOUBLE) AS total_profit,
       CAST(count(*) AS BIGINT) AS number_of_sales
FROM priced GROUP BY {key}"""


SALES_BY_CATEGORY_SQL = _sales_by_sql("category")
SALES_BY_STATE_SQL = _sales_by_sql("state")
SALES_BY_CITY_SQL = _sales_by_sql("city")

CUSTOMER_INSIGHTS_SQL = f"""WITH {DECODED_EVENTS_CTE}
SELECT email, CAST(count(*) AS BIGINT) AS number_of_purchases,
       CASE WHEN count(sale_price) > 0 THEN CAST(sum(sale_price) AS DOUBLE) / count(sale_price) END
         AS average_purchase_amount
FROM priced GROUP BY email"""

CREDIT_CARD_USAGE_SQL = f"""WITH {DECODED_EVENTS_CTE}
SELECT credit_card_company, CAST(sum(sale_price) AS DOUBLE) AS total_sales_amount,
       CAST(count(*) AS BIGINT) AS number_of_transactions
FROM priced GROUP BY credit_card_company"""

_PRESENT = " AND ".join(f"json_exists(j, '$.{f}')" for f in EVENT_FIELDS)
_TOO_LONG = " OR ".join(f"coalesce(length(j->>'{f}') > 255, false)" for f in EVENT_FIELDS)

# Loader check per message: first failing check wins.
VALIDATED_CTE = f"""{DECODED_EVENTS_CTE},
validated AS (
  SELECT d.*, CASE WHEN m.j IS NULL THEN 'not_json'
                   WHEN NOT ({_PRESENT}) THEN 'missing_field'
                   WHEN {_TOO_LONG} THEN 'too_long' END AS reason
  FROM decoded d JOIN msg m USING ("offset")
)"""

EVENT_VALIDATE_SQL = f'WITH {VALIDATED_CTE} SELECT "offset", reason IS NULL AS accepted, reason FROM validated'

ENTITY_PROJECT_SQL = f"""WITH {VALIDATED_CTE}
SELECT "offset", category AS category_name, product_name, cost_price AS product_cost_price,
  sale_price AS product_sale_price, first_name AS customer_first_name, last_name AS customer_last_name,
  email AS customer_email, job_title AS customer_job, credit_card_number AS customer_cc_number,
  credit_card_expiration_date AS customer_cc_expiration, credit_card_company AS customer_cc_company,
  zipcode AS customer_zip_code, state AS customer_state, city AS customer_city, street AS customer_street
FROM validated WHERE reason IS NULL"""
