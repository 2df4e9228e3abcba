"""Quality reports: warehouse constraint checks and raw-data audits.

Functions take ``(spark, tables_dir)``; the checks read the published
warehouse (``wh_*`` tables), the audits read ``mock_data_raw``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import audits as A
from starmart.operators import checks as C
from starmart.operators import dimensions as D
from starmart.operators.cleanse import cleanse_sales as cleanse
from starmart.schema import UNIQUE_KEYS, WAREHOUSE_WIDTHS
from starmart.sources.tables import read_table


def _wh(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, f"wh_{name}")


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse primary keys that are NULL or repeated."""
    keys = {
        "wh_fact_sales": "sale_id",
        "wh_dim_customer": "customer_id",
        "wh_dim_product": "product_id",
        "wh_dim_store": "store_id",
        "wh_dim_location": "location_id",
        "wh_dim_supplier": "supplier_id",
    }
    return C.primary_key_violations(
        {t: (read_table(spark, tables_dir, t), k) for t, k in keys.items()}
    )


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse natural keys shared by several rows (NULL-bearing rows exempt)."""
    keys = {f"wh_{t}": cols for t, cols in UNIQUE_KEYS.items()}
    # decimal(10,2) renders with exactly two decimals.
    formats = {"product_price": F.col("product_price").cast("decimal(10,2)").cast("string")}
    return C.unique_key_violations(
        {t: (read_table(spark, tables_dir, t), cols) for t, cols in keys.items()}, formats
    )


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse child keys without a parent row."""
    fact = _wh(spark, tables_dir, "fact_sales")
    store = _wh(spark, tables_dir, "dim_store")
    links = [
        ("wh_fact_sales", fact, "customer_id", _wh(spark, tables_dir, "dim_customer"), "customer_id"),
        ("wh_fact_sales", fact, "product_id", _wh(spark, tables_dir, "dim_product"), "product_id"),
        ("wh_fact_sales", fact, "store_id", store, "store_id"),
        ("wh_fact_sales", fact, "supplier_id", _wh(spark, tables_dir, "dim_supplier"), "supplier_id"),
        ("wh_dim_store", store, "location_id", _wh(spark, tables_dir, "dim_location"), "location_id"),
    ]
    return C.foreign_key_violations(links)


def check_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse text wider than its declared column width, per column."""
    parts = []
    for table, widths in WAREHOUSE_WIDTHS.items():
        name = f"wh_{table}"
        v = C.width_violations(read_table(spark, tables_dir, name), widths)
        parts.append(v.select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mock_data_raw")


def raw_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present raw text that cannot be typed, per column and value."""
    return A.parse_failures(_raw(spark, tables_dir))


def raw_width_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text longer than the raw table's declared widths, per column."""
    return A.raw_width_violations(_raw(spark, tables_dir))


def raw_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, empty, blank and distinct counts per raw column."""
    return A.null_profile(_raw(spark, tables_dir))


def duplicate_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that occur more than once."""
    return A.duplicate_rows(_raw(spark, tables_dir))


def customer_fanout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer lookups that match several customer rows."""
    clean = cleanse(_raw(spark, tables_dir))
    return A.customer_fanout(clean, D.dim_customer(clean))


def product_price_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that collide once prices are rounded to cents."""
    return A.price_collisions(cleanse(_raw(spark, tables_dir)))


def seller_email_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller emails whose rows disagree on the other seller attributes."""
    return A.seller_conflicts(_raw(spark, tables_dir))


def raw_precision_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed raw numbers too large for the warehouse's stored decimal types."""
    return A.precision_violations(cleanse(_raw(spark, tables_dir)))
