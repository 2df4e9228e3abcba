"""Reports over the published warehouse: marts, top-k lists and roll-ups.

Every function takes ``(spark, tables_dir)`` and reads the warehouse tables
``wh_fact_sales`` and ``wh_dim_*`` from that folder. The mart functions also
publish the mart as a table under the session's work folder, replacing the
previous version, and return the published rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import marts as M
from starmart.operators.reports import asc_nulls_first, desc_nulls_last, top_k, top_k_per_group
from starmart.schema import MONEY_SUM
from starmart.session import work_root
from starmart.sources.tables import TableStore, read_table

WAREHOUSE_INPUTS = {
    "fact_sales": "wh_fact_sales",
    "dim_product": "wh_dim_product",
    "dim_customer": "wh_dim_customer",
    "dim_date": "wh_dim_date",
    "dim_store": "wh_dim_store",
    "dim_location": "wh_dim_location",
    "dim_supplier": "wh_dim_supplier",
}


def read_warehouse(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The fact and six dimensions of the published warehouse, by model name."""
    return {name: read_table(spark, tables_dir, file) for name, file in WAREHOUSE_INPUTS.items()}


def mart_store_root(spark: SparkSession, tables_dir: str) -> TableStore:
    """Where the marts built from ``tables_dir`` are published."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return TableStore(spark, f"{work_root(spark)}/marts/{tag}")


def _publish(spark: SparkSession, tables_dir: str, name: str, df: DataFrame) -> DataFrame:
    store = mart_store_root(spark, tables_dir)
    store.publish(name, df)
    return store.read(name)


def _mart(name: str):
    def build(spark: SparkSession, tables_dir: str) -> DataFrame:
        marts = M.build_marts(read_warehouse(spark, tables_dir))
        return _publish(spark, tables_dir, name, marts[name])
    build.__name__ = name
    build.__doc__ = f"Build {name} from the warehouse and publish it, replacing the previous one."
    return build


mart_product = _mart("mart_product")
mart_customer = _mart("mart_customer")
mart_date = _mart("mart_date")
mart_store = _mart("mart_store")
mart_supplier = _mart("mart_supplier")
mart_quality = _mart("mart_quality")


def _marts(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return M.build_marts(read_warehouse(spark, tables_dir))


PRODUCT_KEY = ["product_id", "product_name", "pet_category", "product_rating", "product_reviews"]
QUALITY_KEY = ["product_id", "product_name", "product_rating", "product_reviews"]
CUSTOMER_KEY = ["customer_id", "first_name", "last_name", "country"]
STORE_KEY = ["store_id", "store_name", "store_city", "store_country"]
SUPPLIER_KEY = ["supplier_id", "name", "country"]


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = _marts(spark, tables_dir)["mart_product"]
    return top_k(mart, [desc_nulls_last("total_revenue"), *asc_nulls_first(PRODUCT_KEY)])


def top_products_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = _marts(spark, tables_dir)["mart_quality"]
    return top_k(mart, [desc_nulls_last("total_sold"), *asc_nulls_first(QUALITY_KEY)])


def top_customers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = _marts(spark, tables_dir)["mart_customer"]
    return top_k(mart, [desc_nulls_last("total_spent"), *asc_nulls_first(CUSTOMER_KEY)])


def top_stores_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = _marts(spark, tables_dir)["mart_store"]
    return top_k(mart, [desc_nulls_last("total_revenue"), *asc_nulls_first(STORE_KEY)])


def top_suppliers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = _marts(spark, tables_dir)["mart_supplier"]
    return top_k(mart, [desc_nulls_last("total_revenue"), *asc_nulls_first(SUPPLIER_KEY)])


def best_rated_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = _marts(spark, tables_dir)["mart_quality"]
    order = [desc_nulls_last("product_rating"), desc_nulls_last("total_sold"),
             *asc_nulls_first(QUALITY_KEY)]
    return top_k(mart, order)


def worst_rated_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = _marts(spark, tables_dir)["mart_quality"]
    order = [F.col("product_rating").asc_nulls_last(), desc_nulls_last("total_sold"),
             *asc_nulls_first(QUALITY_KEY)]
    return top_k(mart, order)


def top_products_per_pet_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = _marts(spark, tables_dir)["mart_product"]
    order = [desc_nulls_last("total_revenue"),
             *asc_nulls_first(["product_id", "product_name", "product_rating", "product_reviews"])]
    ranked = top_k_per_group(mart, ["pet_category"], order, k=3)
    return ranked.select(
        "pet_category", "rank", "product_id", "product_name", "product_rating",
        "product_reviews", "total_revenue", "total_sold",
    )


def _sum_money(c: str):
    return F.col(c).cast(MONEY_SUM)


def revenue_by_pet_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = read_warehouse(spark, tables_dir)
    g = M.product_groups(w["fact_sales"], w["dim_product"], ["pet_category"])
    return g.select(
        "pet_category",
        _sum_money("_revenue").alias("total_revenue"),
        F.col("_units").cast("bigint").alias("total_sold"),
        F.col("_sales").cast("bigint").alias("sales"),
    ).na.fill(M.UNKNOWN)


def revenue_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = read_warehouse(spark, tables_dir)
    p = M.fact_partials(w["fact_sales"], ["sale_date"])
    dates = w["dim_date"].select(F.col("date").alias("sale_date"), "year")
    g = p.join(dates, "sale_date").groupBy("year").agg(
        F.sum("_revenue").alias("_revenue"),
        F.sum("_units").alias("_units"),
        F.sum("_sales").alias("_sales"),
        F.sum("_priced").alias("_priced"),
    )
    return g.select(
        "year",
        _sum_money("_revenue").alias("total_revenue"),
        M.mean("_revenue", "_priced").alias("avg_order_size"),
        F.col("_units").cast("bigint").alias("total_items_sold"),
        F.col("_sales").cast("bigint").alias("sales"),
    )


def revenue_by_store_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = read_warehouse(spark, tables_dir)
    g = M.store_groups(w["fact_sales"], w["dim_store"], w["dim_location"],
                       ["store_city", "store_country"],
                       [F.count_distinct("store_id").alias("_stores")])
    return g.select(
        "store_city", "store_country",
        _sum_money("_revenue").alias("total_revenue"),
        M.mean("_revenue", "_priced").alias("avg_check"),
        F.col("_units").cast("bigint").alias("total_items_sold"),
        F.col("_stores").cast("bigint").alias("stores"),
    ).na.fill(M.UNKNOWN)


def revenue_by_store_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = read_warehouse(spark, tables_dir)
    g = M.store_groups(w["fact_sales"], w["dim_store"], w["dim_location"], ["store_country"])
    return g.select(
        "store_country",
        _sum_money("_revenue").alias("total_revenue"),
        M.mean("_revenue", "_priced").alias("avg_check"),
        F.col("_units").cast("bigint").alias("total_items_sold"),
        F.col("_sales").cast("bigint").alias("sales"),
    ).na.fill(M.UNKNOWN)


def revenue_by_supplier_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = read_warehouse(spark, tables_dir)
    g = M.supplier_groups(w["fact_sales"], w["dim_supplier"], w["dim_product"], ["country"],
                          [F.count_distinct("supplier_id").alias("_suppliers")])
    return g.select(
        "country",
        _sum_money("_revenue").alias("total_revenue"),
        M.mean("_price_sum", "_price_n").alias("avg_product_price"),
        F.col("_units").cast("bigint").alias("total_items_sold"),
        F.col("_suppliers").cast("bigint").alias("suppliers"),
    ).na.fill(M.UNKNOWN)


def customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = _marts(spark, tables_dir)["mart_customer"]
    return mart.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("purchases_count").cast("bigint").alias("purchases"),
        F.sum("total_spent").cast(MONEY_SUM).alias("total_spent"),
    )


def avg_check_by_customer_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = read_warehouse(spark, tables_dir)
    p = M.fact_partials(w["fact_sales"], ["customer_id"])
    joined = p.join(w["dim_customer"].select("customer_id", "country"), "customer_id")
    g = joined.groupBy("country").agg(
        F.sum("_revenue").alias("_revenue"),
        F.sum("_sales").alias("_sales"),
        F.sum("_priced").alias("_priced"),
    )
    return g.select(
        "country",
        M.mean("_revenue", "_priced").alias("avg_check"),
        F.col("_sales").cast("bigint").alias("sales"),
        F.col("_priced").cast("bigint").alias("priced_sales"),
    ).na.fill(M.UNKNOWN)
