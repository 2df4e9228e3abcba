"""The warehouse model: raw sales rows to nine dimensions and the sales fact.

``build_warehouse`` wires the builders together lazily; nothing runs until a
caller writes or reads a table. The functions named after tables take
``(spark, tables_dir)``, read ``mock_data_raw`` from that folder and return
one table of the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import dimensions as D
from starmart.operators.cleanse import cleanse_sales as cleanse
from starmart.operators.facts import fact_sales as build_fact
from starmart.operators.marts import fact_partials, mean
from starmart.schema import MONEY_SUM
from starmart.sources.tables import read_table


def build_warehouse(raw: DataFrame, one_per_sale: bool = False,
                    null_safe_location: bool = False) -> dict[str, DataFrame]:
    """All ten warehouse tables (plus the unrounded product keys) from raw rows."""
    clean = cleanse(raw)
    locations = D.dim_location(clean)
    brands = D.dim_brand(clean)
    categories = D.dim_product_category(clean)
    keyed_products = D.product_keys(clean)
    tables = {
        "dim_customer": D.dim_customer(clean),
        "dim_seller": D.dim_seller(clean),
        "dim_supplier": D.dim_supplier(clean),
        "dim_location": locations,
        "dim_store": D.dim_store(clean, locations, null_safe_location),
        "dim_brand": brands,
        "dim_product_category": categories,
        "dim_product": D.dim_product(keyed_products, brands, categories),
        "dim_date": D.dim_date(clean),
    }
    tables["fact_sales"] = build_fact(
        clean, tables["dim_customer"], tables["dim_seller"], keyed_products,
        tables["dim_store"], tables["dim_supplier"], one_per_sale=one_per_sale,
    )
    tables["product_keys"] = keyed_products
    tables["clean"] = clean
    return tables


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mock_data_raw")


def cleanse_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rows with nine typed columns added."""
    return cleanse(_raw(spark, tables_dir))


def _table(name: str):
    def build(spark: SparkSession, tables_dir: str) -> DataFrame:
        return build_warehouse(_raw(spark, tables_dir))[name]
    build.__name__ = name
    build.__doc__ = f"The {name} table built from the raw sales rows."
    return build


dim_customer = _table("dim_customer")
dim_seller = _table("dim_seller")
dim_supplier = _table("dim_supplier")
dim_location = _table("dim_location")
dim_store = _table("dim_store")
dim_brand = _table("dim_brand")
dim_product_category = _table("dim_product_category")
dim_product = _table("dim_product")
dim_date = _table("dim_date")
fact_sales = _table("fact_sales")


def fact_sales_one_per_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact with the customer matched on all nine attributes: one row per sale."""
    return build_warehouse(_raw(spark, tables_dir), one_per_sale=True)["fact_sales"]


def dim_store_null_safe_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store dimension with a NULL-safe location lookup."""
    return build_warehouse(_raw(spark, tables_dir), null_safe_location=True)["dim_store"]


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue, average sale total and units per month of the fact (with fan-out).

    Only the customer lookup can change the number of fact rows, so it is the
    only one performed. The date dimension holds every non-NULL sale date of
    the same rows exactly once, so joining it keeps exactly the facts with a
    date and adds their month and year; both are computed from the date
    directly, which spares a scan and a shuffle.
    """
    customers = D.dim_customer(clean)
    fact = build_fact(clean, customers, None, None, None, None, with_ids=False)
    p = fact_partials(fact, ["sale_date"])
    g = p.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.sum("_revenue").alias("_revenue"),
        F.sum("_units").alias("_units"),
        F.sum("_priced").alias("_priced"),
    )
    return g.select(
        "year", "month",
        F.col("_revenue").cast(MONEY_SUM).alias("total_revenue"),
        mean("_revenue", "_priced").alias("avg_order_size"),
        F.col("_units").cast("bigint").alias("total_items_sold"),
    )


def raw_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue from the raw table through the fact and date dimension."""
    return monthly_revenue(cleanse(_raw(spark, tables_dir)))


def _product_revenue(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-product revenue, units and sales of the fact, and the keyed products.

    Only the lookups these reports need are made: the customer (its fan-out
    changes the number of sales) and the product; fact ids are not needed.
    """
    keyed_products = D.product_keys(clean)
    fact = build_fact(clean, D.dim_customer(clean), None, keyed_products, None, None,
                      with_ids=False).where(F.col("product_id").isNotNull())
    per_product = fact.groupBy("product_id").agg(
        F.sum("total_price").alias("_revenue"),
        F.sum("quantity").alias("_units"),
        F.count(F.lit(1)).alias("_sales"),
    )
    return per_product, keyed_products


def _revenue_by_parent(per_product: DataFrame, products: DataFrame, parent: DataFrame,
                       key: str, name: str) -> DataFrame:
    joined = per_product.join(products.select("product_id", key), "product_id").join(
        parent, key, "left")
    return joined.groupBy(name).agg(
        F.sum("_revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.sum("_units").cast("bigint").alias("total_sold"),
        F.sum("_sales").cast("bigint").alias("sales"),
        F.count_distinct("product_id").alias("products"),
    )


def revenue_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units, sales and products per brand of the built warehouse."""
    clean = cleanse(_raw(spark, tables_dir))
    per_product, keyed = _product_revenue(clean)
    brands = D.dim_brand(clean)
    products = D.dim_product(keyed, brands, D.dim_product_category(clean))
    return _revenue_by_parent(per_product, products, brands, "brand_id", "brand_name")


def revenue_by_product_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units, sales and products per product category of the built warehouse."""
    clean = cleanse(_raw(spark, tables_dir))
    per_product, keyed = _product_revenue(clean)
    categories = D.dim_product_category(clean)
    products = D.dim_product(keyed, D.dim_brand(clean), categories)
    return _revenue_by_parent(per_product, products, categories, "category_id",
                              "category_name")


def revenue_by_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units, sales and distinct customers per seller of the built warehouse.

    Sellers are the seller dimension's rows (one per email, NULL included);
    the fact's customer fan-out is kept, as in every report on the fact.
    """
    clean = cleanse(_raw(spark, tables_dir))
    sellers = D.dim_seller(clean)
    fact = build_fact(clean, D.dim_customer(clean), sellers, None, None, None, with_ids=False)
    per_pair = fact.groupBy("seller_id", "customer_id").agg(
        F.sum("total_price").alias("_revenue"),
        F.sum("quantity").alias("_units"),
        F.count(F.lit(1)).alias("_sales"),
    )
    per_seller = per_pair.groupBy("seller_id").agg(
        F.sum("_revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.sum("_units").cast("bigint").alias("total_sold"),
        F.sum("_sales").cast("bigint").alias("sales"),
        F.count("customer_id").alias("customers"),
    )
    # Seller ids are unique, so this lookup adds no rows.
    return per_seller.join(sellers, "seller_id").select(
        "email", "first_name", "last_name", "country", "total_revenue", "total_sold",
        "sales", "customers",
    )


def store_location_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores without a location key, and whether their location row exists."""
    clean = cleanse(_raw(spark, tables_dir))
    locations = D.dim_location(clean)
    stores = D.store_survivors(clean)
    # Plain equality, as the store dimension uses: these stores get no key.
    gaps = stores.join(locations, D.LOCATION_COLUMNS, "left_anti")
    loc = locations.select("location_id", *[F.col(c).alias(f"_l_{c}") for c in D.LOCATION_COLUMNS])
    cond = None
    for c in D.LOCATION_COLUMNS:
        term = gaps[c].eqNullSafe(loc[f"_l_{c}"])
        cond = term if cond is None else cond & term
    # Location triples are unique, so this join adds no rows.
    out = gaps.join(loc, cond, "left")
    return out.select(
        "store_name", "store_address", *D.LOCATION_COLUMNS,
        F.col("location_id").isNotNull().alias("location_row_exists"),
    )
