"""Table layouts of the sales model: the raw text table and the warehouse.

The raw table is loaded by position, so the column order below is part of the
agreement with the delivered CSV files.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 50 raw sales columns, in the order the delivered files carry them.
RAW_COLUMNS = [
    "id", "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed", "seller_first_name", "seller_last_name", "seller_email",
    "seller_country", "seller_postal_code", "product_name", "product_category",
    "product_price", "product_quantity", "sale_date", "sale_customer_id", "sale_seller_id",
    "sale_product_id", "sale_quantity", "sale_total_price", "store_name", "store_location",
    "store_city", "store_state", "store_country", "store_phone", "store_email",
    "pet_category", "product_weight", "product_color", "product_size", "product_brand",
    "product_material", "product_description", "product_rating", "product_reviews",
    "product_release_date", "product_expiry_date", "supplier_name", "supplier_contact",
    "supplier_email", "supplier_phone", "supplier_address", "supplier_city",
    "supplier_country",
]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Declared widths of the raw text columns: these hold numbers or dates as text
# and are 50 characters wide; product_description is unlimited; all others are 255.
RAW_NARROW_COLUMNS = [
    "customer_age", "product_price", "product_quantity", "sale_date", "sale_customer_id",
    "sale_seller_id", "sale_product_id", "sale_quantity", "sale_total_price",
    "product_weight", "product_rating", "product_reviews", "product_release_date",
    "product_expiry_date",
]
RAW_UNLIMITED_COLUMNS = ["product_description"]


def raw_width(column: str) -> int | None:
    """Declared width of a raw column; None when the column is unlimited."""
    if column in RAW_UNLIMITED_COLUMNS:
        return None
    return 50 if column in RAW_NARROW_COLUMNS else 255


# Typed columns that cleansing adds: (raw column, kind).
DATE_COLUMNS = ["sale_date", "product_release_date", "product_expiry_date"]
DECIMAL_COLUMNS = ["product_price", "product_weight", "product_rating"]
INT_COLUMNS = ["sale_quantity", "product_reviews", "customer_age"]

MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(3, 2)
PARSED_DECIMAL = T.DecimalType(18, 6)
MONEY_SUM = T.DecimalType(20, 2)
MEAN = T.DecimalType(14, 6)

# Declared widths of the warehouse text columns, per table.
WAREHOUSE_WIDTHS = {
    "dim_customer": {
        "first_name": 50, "last_name": 50, "email": 100, "country": 50,
        "postal_code": 20, "pet_type": 20, "pet_name": 50, "pet_breed": 50,
    },
    "dim_product": {
        "product_name": 100, "product_color": 30, "product_size": 20,
        "product_material": 50, "pet_category": 30,
    },
    "dim_store": {
        "store_name": 100, "store_address": 255, "store_phone": 20, "store_email": 100,
    },
    "dim_location": {"store_city": 100, "store_state": 50, "store_country": 50},
    "dim_supplier": {
        "name": 100, "contact_person": 100, "email": 100, "phone": 20, "address": 255,
        "city": 100, "country": 50,
    },
}

# Primary keys, natural (unique) keys and foreign keys of the warehouse.
PRIMARY_KEYS = {
    "fact_sales": "sale_id",
    "dim_customer": "customer_id",
    "dim_seller": "seller_id",
    "dim_supplier": "supplier_id",
    "dim_location": "location_id",
    "dim_store": "store_id",
    "dim_brand": "brand_id",
    "dim_product_category": "category_id",
    "dim_product": "product_id",
}

UNIQUE_KEYS = {
    "dim_location": ["store_city", "store_state", "store_country"],
    "dim_store": ["store_name", "store_address"],
    "dim_product": ["product_name", "product_price", "product_color", "product_size"],
}

# Further rules that hold for the build's output but not for the exported warehouse.
BUILD_UNIQUE_KEYS = UNIQUE_KEYS | {
    "dim_brand": ["brand_name"],
    "dim_product_category": ["category_name"],
}
BUILD_WIDTHS = WAREHOUSE_WIDTHS | {
    "dim_seller": {
        "first_name": 50, "last_name": 50, "country": 50, "email": 100, "postal_code": 20,
    },
    "dim_brand": {"brand_name": 100},
    "dim_product_category": {"category_name": 50},
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS = [
    ("fact_sales", "customer_id", "dim_customer", "customer_id"),
    ("fact_sales", "seller_id", "dim_seller", "seller_id"),
    ("fact_sales", "product_id", "dim_product", "product_id"),
    ("fact_sales", "store_id", "dim_store", "store_id"),
    ("fact_sales", "supplier_id", "dim_supplier", "supplier_id"),
    ("dim_store", "location_id", "dim_location", "location_id"),
    ("dim_product", "brand_id", "dim_brand", "brand_id"),
    ("dim_product", "category_id", "dim_product_category", "category_id"),
]

# Publication order: parents before children.
WAREHOUSE_TABLES = [
    "dim_customer", "dim_seller", "dim_supplier", "dim_location", "dim_store",
    "dim_brand", "dim_product_category", "dim_product", "dim_date", "fact_sales",
]

MART_TABLES = [
    "mart_product", "mart_customer", "mart_date", "mart_store", "mart_supplier",
    "mart_quality",
]
