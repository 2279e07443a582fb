"""Schemas and fixed lookup values shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 declared sale-event fields, in the order the stream reader declares them.
EVENT_FIELDS: list[str] = [
    "first_name",
    "last_name",
    "email",
    "credit_card_company",
    "credit_card_number",
    "credit_card_expiration_date",
    "category",
    "product_name",
    "sale_price",
    "cost_price",
    "job_title",
    "zipcode",
    "state",
    "city",
    "street",
]

# Longest text the warehouse columns (VARCHAR(255)) accept.
MAX_FIELD_CHARS = 255

# Columns a message source delivers. Kafka's own source types ``timestamp`` as
# TIMESTAMP; the file-backed topic log and exported topic tables hold TIMESTAMP_NTZ (UTC).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

SALE_TOPIC = "sales_topic"

# Warehouse tables: column lists as declared by the warehouse DDL. Ids are 64-bit
# integers; every other column, foreign keys and prices included, is text.
CATEGORY_COLUMNS = ["category_id", "category_name"]
PRODUCT_COLUMNS = [
    "product_id",
    "product_name",
    "product_cost_price",
    "product_sale_price",
    "category_id",
]
CUSTOMER_ATTRIBUTES = [
    "customer_job",
    "customer_cc_number",
    "customer_cc_expiration",
    "customer_cc_company",
    "customer_zip_code",
    "customer_state",
    "customer_city",
    "customer_street",
]
CUSTOMER_KEY = ["customer_first_name", "customer_last_name", "customer_email"]
CUSTOMER_COLUMNS = ["customer_id", *CUSTOMER_KEY, *CUSTOMER_ATTRIBUTES]
SALE_COLUMNS = ["sale_id", "customer_id", "product_id"]


def _text_table(id_col: str, cols: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(id_col, T.LongType(), False)]
        + [T.StructField(c, T.StringType()) for c in cols if c != id_col]
    )


WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "categories": _text_table("category_id", CATEGORY_COLUMNS),
    "products": _text_table("product_id", PRODUCT_COLUMNS),
    "customers": _text_table("customer_id", CUSTOMER_COLUMNS),
    "sales": _text_table("sale_id", SALE_COLUMNS),
}

# Warehouse tables in load order: a load appends categories, then products, customers, sales.
WAREHOUSE_TABLES = ["categories", "products", "customers", "sales"]

# Event-field -> customer column, as the loader stores a new customer.
EVENT_TO_CUSTOMER = {
    "first_name": "customer_first_name",
    "last_name": "customer_last_name",
    "email": "customer_email",
    "job_title": "customer_job",
    "credit_card_number": "customer_cc_number",
    "credit_card_expiration_date": "customer_cc_expiration",
    "credit_card_company": "customer_cc_company",
    "zipcode": "customer_zip_code",
    "state": "customer_state",
    "city": "customer_city",
    "street": "customer_street",
}

# The six running report names; each is also the name of the topic it is published to.
REPORT_NAMES = [
    "total_sales_summary",
    "sales_by_category",
    "sales_by_state",
    "sales_by_city",
    "customer_insights",
    "credit_card_usage",
]

# Group key field of each report (None for the one-row summary).
REPORT_KEYS: dict[str, str | None] = {
    "total_sales_summary": None,
    "sales_by_category": "category",
    "sales_by_state": "state",
    "sales_by_city": "city",
    "customer_insights": "email",
    "credit_card_usage": "credit_card_company",
}

# Row fields of each report, in published order.
REPORT_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "total_sales_summary": [
        ("total_sales_amount", "double"),
        ("total_cost_price", "double"),
        ("total_profit", "double"),
        ("number_of_sales", "bigint"),
    ],
    "sales_by_category": [
        ("category", "string"),
        ("total_sales_amount", "double"),
        ("total_profit", "double"),
        ("number_of_sales", "bigint"),
    ],
    "sales_by_state": [
        ("state", "string"),
        ("total_sales_amount", "double"),
        ("total_profit", "double"),
        ("number_of_sales", "bigint"),
    ],
    "sales_by_city": [
        ("city", "string"),
        ("total_sales_amount", "double"),
        ("total_profit", "double"),
        ("number_of_sales", "bigint"),
    ],
    "customer_insights": [
        ("email", "string"),
        ("number_of_purchases", "bigint"),
        ("average_purchase_amount", "double"),
    ],
    "credit_card_usage": [
        ("credit_card_company", "string"),
        ("total_sales_amount", "double"),
        ("number_of_transactions", "bigint"),
    ],
}

# Long layout shared by all six reports: report name, group value, then every measure.
LONG_REPORT_COLUMNS = [
    ("report", "string"),
    ("group_key", "string"),
    ("total_sales_amount", "double"),
    ("total_cost_price", "double"),
    ("total_profit", "double"),
    ("number_of_sales", "bigint"),
    ("average_purchase_amount", "double"),
]

# Report count columns that the long layout folds into number_of_sales.
COUNT_ALIASES = ["number_of_sales", "number_of_purchases", "number_of_transactions"]

# The 50 US state names and their two-letter postal codes, as the state map uses them.
# District of Columbia and the territories are deliberately absent.
STATE_CODES: dict[str, str] = {
    "Alabama": "AL", "Alaska": "AK", "Arizona": "AZ", "Arkansas": "AR", "California": "CA",
    "Colorado": "CO", "Connecticut": "CT", "Delaware": "DE", "Florida": "FL", "Georgia": "GA",
    "Hawaii": "HI", "Idaho": "ID", "Illinois": "IL", "Indiana": "IN", "Iowa": "IA",
    "Kansas": "KS", "Kentucky": "KY", "Louisiana": "LA", "Maine": "ME", "Maryland": "MD",
    "Massachusetts": "MA", "Michigan": "MI", "Minnesota": "MN", "Mississippi": "MS", "Missouri": "MO",
    "Montana": "MT", "Nebraska": "NE", "Nevada": "NV", "New Hampshire": "NH", "New Jersey": "NJ",
    "New Mexico": "NM", "New York": "NY", "North Carolina": "NC", "North Dakota": "ND", "Ohio": "OH",
    "Oklahoma": "OK", "Oregon": "OR", "Pennsylvania": "PA", "Rhode Island": "RI", "South Carolina": "SC",
    "South Dakota": "SD", "Tennessee": "TN", "Texas": "TX", "Utah": "UT", "Vermont": "VT",
    "Virginia": "VA", "Washington": "WA", "West Virginia": "WV", "Wisconsin": "WI", "Wyoming": "WY",
}
