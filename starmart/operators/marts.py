"""The six reporting marts, built from the fact and its dimensions.

Each mart is an inner join of the fact to one or two dimensions followed by a
grouping on the dimension's key and attributes. The fact is first reduced to
one row per dimension key (sums and counts, combined map-side), and only
then joined; this is exact because the measures are sums and counts, and it
means the wide dimension text never travels with every sale. Averages are
recomputed from sums and counts of non-NULL values, never averaged again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.schema import MEAN, MONEY_SUM

UNKNOWN = "Unknown"


def mean(total: Column | str, count: Column | str) -> Column:
    """``total / count`` rounded half up to six decimals; NULL when count is 0."""
    t = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    # Dividing a decimal(20,2) keeps 20 decimals, so the one rounding that
    # matters is the final half-up cast to six.
    return F.when(n > 0, (t.cast(MONEY_SUM) / n).cast(MEAN))


def fact_partials(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: revenue, units, sales and priced sales of the fact rows.

    Rows with a NULL key are dropped, as the inner joins of the marts would.
    """
    f = fact
    for k in keys:
        f = f.where(F.col(k).isNotNull())
    return f.groupBy(*keys).agg(
        F.sum("total_price").alias("_revenue"),
        F.sum("quantity").alias("_units"),
        F.count(F.lit(1)).alias("_sales"),
        F.count("total_price").alias("_priced"),
    )


# The key sets the marts aggregate the fact by.
MART_KEY_SETS = [
    ("product_id",), ("customer_id",), ("sale_date",), ("store_id",),
    ("supplier_id", "product_id"),
]
_SET_COLUMNS = ["product_id", "customer_id", "sale_date", "store_id", "supplier_id"]


class FactPartials:
    """Fact sums and counts per key set, computed in one pass over the fact.

    One grouping-sets aggregate covers every key set the marts need, so a
    job that builds all marts scans the fact once; the partial aggregation
    runs map-side, so only one row per key and key set crosses the shuffle.
    ``table`` keeps NULL keys (the mart joins drop them), which lets
    reconciliation account for sales that no mart covers.
    """

    def __init__(self, table: DataFrame):
        self.table = table

    @classmethod
    def of_fact(cls, fact: DataFrame) -> "FactPartials":
        sets = [list(s) for s in MART_KEY_SETS]
        table = fact.groupingSets(sets, *_SET_COLUMNS).agg(
            F.sum("total_price").alias("_revenue"),
            F.sum("quantity").alias("_units"),
            F.count(F.lit(1)).alias("_sales"),
            F.count("total_price").alias("_priced"),
            F.count("quantity").alias("_counted"),
            F.grouping_id().alias("_set"),
        )
        return cls(table)

    @staticmethod
    def set_id(keys) -> int:
        n = len(_SET_COLUMNS)
        return sum(1 << (n - 1 - i) for i, c in enumerate(_SET_COLUMNS) if c not in keys)

    def with_nulls(self, keys) -> DataFrame:
        return self.table.where(F.col("_set") == self.set_id(keys)).select(
            *keys, "_revenue", "_units", "_sales", "_priced"
        )

    def __call__(self, keys) -> DataFrame:
        out = self.with_nulls(keys)
        for k in keys:
            out = out.where(F.col(k).isNotNull())
        return out


_MEASURES = ["_revenue", "_units", "_sales", "_priced", "_counted"]


def merge_partials(published: DataFrame, added: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """The table of :class:`FactPartials` after sales are ``added`` and, optionally, others ``withdrawn``.

    A sum without any non-NULL value left is NULL again, and a group without sales is gone.
    """
    both = published.unionByName(added)
    if withdrawn is not None:
        both = both.unionByName(withdrawn.withColumns({c: -F.col(c) for c in _MEASURES}))
    both = both.groupBy(*_SET_COLUMNS, "_set").agg(
        *[F.sum(c).cast(published.schema[c].dataType).alias(c) for c in _MEASURES])
    return both.where("_sales > 0").withColumns({
        "_revenue": F.when(F.col("_priced") > 0, F.col("_revenue")),
        "_units": F.when(F.col("_counted") > 0, F.col("_units")),
    }).select(published.columns)


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows by which two snapshots of the fact differ, with ``_copies``: how many more of it ``new`` has than ``old``."""
    signed = old.withColumn("_sign", F.lit(-1)).unionByName(new.select(old.columns).withColumn("_sign", F.lit(1)))
    return signed.groupBy(*old.columns).agg(F.sum("_sign").alias("_copies")).where("_copies != 0")


def _partials(fact, keys) -> DataFrame:
    """Per-key partials from a fact frame or a precomputed :class:`FactPartials`."""
    if isinstance(fact, FactPartials):
        return fact(keys)
    return fact_partials(fact, keys)


def _fill(df: DataFrame) -> DataFrame:
    return df.na.fill(UNKNOWN)


def product_groups(fact: DataFrame, products: DataFrame, grain: Sequence[str],
                   extra: Sequence[Column] = ()) -> DataFrame:
    """Fact partials per product joined to products and regrouped at ``grain``."""
    p = _partials(fact, ["product_id"])
    joined = p.join(products, "product_id")
    return joined.groupBy(*grain).agg(
        F.sum("_revenue").alias("_revenue"),
        F.sum("_units").alias("_units"),
        F.sum("_sales").alias("_sales"),
        F.sum("_priced").alias("_priced"),
        *extra,
    )


def mart_product(fact: DataFrame, products: DataFrame) -> DataFrame:
    grain = ["product_id", "product_name", "pet_category", "product_rating", "product_reviews"]
    g = product_groups(fact, products, grain)
    return _fill(g.select(
        *grain,
        F.col("_revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.col("_units").cast("bigint").alias("total_sold"),
    ))


def mart_quality(fact: DataFrame, products: DataFrame) -> DataFrame:
    grain = ["product_id", "product_name", "product_rating", "product_reviews"]
    g = product_groups(fact, products, grain)
    return _fill(g.select(
        *grain,
        F.col("_units").cast("bigint").alias("total_sold"),
        F.col("_revenue").cast(MONEY_SUM).alias("total_revenue"),
    ))


def mart_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    grain = ["customer_id", "first_name", "last_name", "country"]
    p = _partials(fact, ["customer_id"])
    joined = p.join(customers.select(*grain), "customer_id")
    g = joined.groupBy(*grain).agg(
        F.sum("_revenue").alias("_revenue"),
        F.sum("_sales").alias("_sales"),
        F.sum("_priced").alias("_priced"),
    )
    return _fill(g.select(
        *grain,
        F.col("_revenue").cast(MONEY_SUM).alias("total_spent"),
        mean("_revenue", "_priced").alias("avg_check"),
        F.col("_sales").cast("bigint").alias("purchases_count"),
    ))


def mart_date(fact: DataFrame, dates: DataFrame) -> DataFrame:
    p = _partials(fact, ["sale_date"])
    joined = p.join(dates.select(F.col("date").alias("sale_date"), "year", "month"), "sale_date")
    g = joined.groupBy("year", "month").agg(
        F.sum("_revenue").alias("_revenue"),
        F.sum("_units").alias("_units"),
        F.sum("_priced").alias("_priced"),
    )
    return g.select(
        "year",
        "month",
        F.col("_revenue").cast(MONEY_SUM).alias("total_revenue"),
        mean("_revenue", "_priced").alias("avg_order_size"),
        F.col("_units").cast("bigint").alias("total_items_sold"),
    )


def stores_with_location(stores: DataFrame, locations: DataFrame) -> DataFrame:
    """Stores with their city and country; stores without a location keep NULLs."""
    loc = locations.select("location_id", "store_city", "store_state", "store_country")
    return stores.join(loc, "location_id", "left")


def store_groups(fact: DataFrame, stores: DataFrame, locations: DataFrame,
                 grain: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    p = _partials(fact, ["store_id"])
    full = stores_with_location(stores, locations)
    joined = p.join(full, "store_id")
    return joined.groupBy(*grain).agg(
        F.sum("_revenue").alias("_revenue"),
        F.sum("_units").alias("_units"),
        F.sum("_sales").alias("_sales"),
        F.sum("_priced").alias("_priced"),
        *extra,
    )


def mart_store(fact: DataFrame, stores: DataFrame, locations: DataFrame) -> DataFrame:
    grain = ["store_id", "store_name", "store_city", "store_country"]
    g = store_groups(fact, stores, locations, grain)
    return _fill(g.select(
        *grain,
        F.col("_revenue").cast(MONEY_SUM).alias("total_revenue"),
        mean("_revenue", "_priced").alias("avg_check"),
        F.col("_units").cast("bigint").alias("total_items_sold"),
    ))


def supplier_groups(fact: DataFrame, suppliers: DataFrame, products: DataFrame,
                    grain: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Supplier-product partials joined to both dimensions, regrouped at ``grain``.

    The average product price is weighted by fact rows, so each
    (supplier, product) pair carries its row count into the price sum.
    """
    p = _partials(fact, ["supplier_id", "product_id"])
    prices = products.select("product_id", "product_price")
    priced = p.join(prices, "product_id").select(
        "supplier_id", "_revenue", "_units", "_sales",
        (F.col("product_price") * F.col("_sales")).alias("_price_sum"),
        F.when(F.col("product_price").isNotNull(), F.col("_sales")).alias("_price_n"),
    )
    joined = priced.join(suppliers, "supplier_id")
    return joined.groupBy(*grain).agg(
        F.sum("_revenue").alias("_revenue"),
        F.sum("_units").alias("_units"),
        F.sum("_price_sum").alias("_price_sum"),
        F.sum("_price_n").alias("_price_n"),
        *extra,
    )


def mart_supplier(fact: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    grain = ["supplier_id", "name", "country"]
    g = supplier_groups(fact, suppliers, products, grain)
    return _fill(g.select(
        *grain,
        F.col("_revenue").cast(MONEY_SUM).alias("total_revenue"),
        mean("_price_sum", "_price_n").alias("avg_product_price"),
        F.col("_units").cast("bigint").alias("total_items_sold"),
    ))


def build_marts(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All six marts from a dict holding the fact and the six dimensions."""
    f = tables["fact_sales"]
    return {
        "mart_product": mart_product(f, tables["dim_product"]),
        "mart_customer": mart_customer(f, tables["dim_customer"]),
        "mart_date": mart_date(f, tables["dim_date"]),
        "mart_store": mart_store(f, tables["dim_store"], tables["dim_location"]),
        "mart_supplier": mart_supplier(f, tables["dim_supplier"], tables["dim_product"]),
        "mart_quality": mart_quality(f, tables["dim_product"]),
    }


# The measure that each mart reports as its revenue.
MART_REVENUE = {
    "mart_product": "total_revenue",
    "mart_customer": "total_spent",
    "mart_date": "total_revenue",
    "mart_store": "total_revenue",
    "mart_supplier": "total_revenue",
    "mart_quality": "total_revenue",
}
