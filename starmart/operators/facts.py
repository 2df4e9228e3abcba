"""The sales fact: every cleansed sale row with its measures and five keys.

Lookups compare the cleansed values NULL-safely. Each dimension is projected
down to its lookup columns and key before the join, so only narrow rows
cross a shuffle. A projected dimension is broadcast only when the optimizer's
size estimate (from the written files' statistics) is under a bound; larger
ones, such as customers that grow with the data, stay shuffled joins that
adaptive execution may still convert or split for skew at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import number_rows
from starmart.functions.parsing import line_total
from starmart.operators.dimensions import CUSTOMER_ATTRIBUTES, CUSTOMER_LOOKUP
from starmart.session import broadcast_if_small

# Lookup tables up to this estimated size are broadcast to the fact's tasks.
BROADCAST_BYTES = 64 * 1024 * 1024

FACT_COLUMNS = [
    "sale_id", "sale_date", "quantity", "total_price", "customer_id", "seller_id",
    "product_id", "store_id", "supplier_id",
]


def _lookup(facts: DataFrame, dim: DataFrame, pairs, id_col: str, how: str = "left",
            broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Left-join ``dim`` on NULL-safe equality of (fact column, dim column) pairs.

    The projected dimension is broadcast when its estimated size is at most
    ``broadcast_bytes``; larger ones stay shuffled joins.
    """
    renamed = broadcast_if_small(dim.select(
        F.col(id_col), *[F.col(dc).alias(f"__{id_col}_{dc}") for _, dc in pairs]
    ), broadcast_bytes)
    cond = None
    for fc, dc in pairs:
        term = facts[fc].eqNullSafe(renamed[f"__{id_col}_{dc}"])
        cond = term if cond is None else cond & term
    joined = facts.join(renamed, cond, how)
    return joined.drop(*[f"__{id_col}_{dc}" for _, dc in pairs])


def fact_sales(
    clean: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    keyed_products: DataFrame,
    stores: DataFrame,
    suppliers: DataFrame,
    one_per_sale: bool = False,
    with_ids: bool = True,
    product_lookup_price: str = "product_price_clean",
) -> DataFrame:
    """Build the fact from cleansed rows and the dimensions of the same run.

    By default the customer is matched on first name, last name, email and
    age, so a customer with several pet or country variants yields one fact
    row per variant. ``one_per_sale`` matches on all nine attributes instead
    and keeps exactly one fact row per raw row. Any dimension passed as
    ``None`` leaves its key NULL: the seller, product, store and supplier
    lookups never add or drop rows, so a report that needs only measures can
    skip them, and ``with_ids=False`` skips numbering the rows.
    ``product_lookup_price`` names the price column compared with the product
    dimension's price; the total always uses the unrounded parsed price.
    """
    base = clean.select(
        "customer_first_name", "customer_last_name", "customer_email", "customer_age_clean",
        "customer_country", "customer_postal_code", "customer_pet_type",
        "customer_pet_name", "customer_pet_breed",
        "seller_email", "product_name", "product_price_clean", "product_color",
        "product_size", "store_name", "store_location", "supplier_name",
        F.col("sale_date_clean").alias("sale_date"),
        F.col("sale_quantity_clean").alias("quantity"),
        line_total("sale_quantity_clean", "product_price_clean").alias("total_price"),
        F.col(product_lookup_price).alias("_lookup_price"),
    )
    f = base
    lookups = [
        (sellers, [("seller_email", "email")], "seller_id"),
        (keyed_products,
         [("product_name", "product_name"), ("_lookup_price", "product_price"),
          ("product_color", "product_color"), ("product_size", "product_size")],
         "product_id"),
        (stores, [("store_name", "store_name"), ("store_location", "store_address")], "store_id"),
        (suppliers, [("supplier_name", "name")], "supplier_id"),
    ]
    for dim, pairs, id_col in lookups:
        if dim is None:
            f = f.withColumn(id_col, F.lit(None).cast("bigint"))
        else:
            f = _lookup(f, dim, pairs, id_col)
    # The customer lookup goes last because it can add rows.
    if one_per_sale:
        pairs = [(src, dst) for src, dst in CUSTOMER_ATTRIBUTES]
    else:
        src_of = {dst: src for src, dst in CUSTOMER_ATTRIBUTES}
        pairs = [(src_of[c], c) for c in CUSTOMER_LOOKUP]
    f = _lookup(f, customers, pairs, "customer_id")
    measures = f.select(*FACT_COLUMNS[1:])
    if not with_ids:
        return measures.withColumn("sale_id", F.lit(None).cast("bigint")).select(*FACT_COLUMNS)
    return number_rows(measures, "sale_id")
