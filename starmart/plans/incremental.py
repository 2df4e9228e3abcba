"""Incremental maintenance: merging delivered records into a published warehouse.

The customer dimension gains the customers it does not hold yet, keeping
every existing row and key; the fact gains the sales of delivered files it
has not appended yet. Both keep their state as versioned tables under the
session's work folder (seeded from the ``wh_*`` tables of the input folder),
so running them again with the same deliveries changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import with_surrogate_key
from starmart.functions.parsing import parse_int
from starmart.operators.cleanse import cleanse_sales as cleanse
from starmart.operators.dimensions import CUSTOMER_COLUMNS
from starmart.operators.facts import fact_sales as build_fact
from starmart.plans.ingest import source_tag
from starmart.plans.streams import stream_record_dedup
from starmart.schema import MONEY, RAW_COLUMNS
from starmart.session import work_root
from starmart.sources.ledger import state_folder
from starmart.sources.tables import TableStore, read_table, table_path

BATCH_CUSTOMER = [
    ("customer_first_name", "first_name"), ("customer_last_name", "last_name"),
    ("customer_age", "age"), ("customer_email", "email"), ("customer_country", "country"),
    ("customer_postal_code", "postal_code"), ("customer_pet_type", "pet_type"),
    ("customer_pet_name", "pet_name"), ("customer_pet_breed", "pet_breed"),
]


def _null_safe(left: DataFrame, right: DataFrame, cols) -> F.Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def _max_id(df: DataFrame, col: str) -> int:
    return df.agg(F.max(col)).first()[0] or 0


def merge_customers(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Customers of ``records`` that ``existing`` lacks, with new unique ids.

    New ids start above the largest existing id; existing rows are untouched.
    """
    batch = records.select(*[
        (parse_int(F.col(src)) if dst == "age" else F.col(src)).alias(dst)
        for src, dst in BATCH_CUSTOMER
    ]).distinct()
    known = existing.select(*CUSTOMER_COLUMNS).alias("k")
    fresh = batch.alias("b").join(known, _null_safe(batch.alias("b"), known, CUSTOMER_COLUMNS),
                                  "left_anti")
    fresh = fresh.select(*[F.col(c) for c in CUSTOMER_COLUMNS])
    offset = _max_id(existing, "customer_id")
    keyed = with_surrogate_key(fresh, CUSTOMER_COLUMNS, "customer_id")
    return keyed.select((F.col("customer_id") + F.lit(offset)).alias("customer_id"),
                        *CUSTOMER_COLUMNS)


def _first_key(dim: DataFrame, id_col: str, natural_key) -> DataFrame:
    return dim.groupBy(*natural_key).agg(F.min(id_col).alias(id_col))


def _store(spark: SparkSession, tables_dir: str) -> TableStore:
    """What was added so far; it starts anew when the exported warehouse or an earlier delivery changes."""
    exported = [table_path(tables_dir, t) for t in
                ("wh_fact_sales", "wh_dim_customer", "wh_dim_product", "wh_dim_store", "wh_dim_supplier")]
    root = f"{work_root(spark)}/incremental/{source_tag(spark, tables_dir)}"
    return TableStore(spark, state_folder(spark, root, [table_path(tables_dir, "sales_csv")], exported))


def upsert_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge delivered customers into the customer dimension; returns it.

    Only new customers are written, as a part of their own; the dimension is the
    exported table together with all parts.
    """
    store = _store(spark, tables_dir)
    seed = read_table(spark, tables_dir, "wh_dim_customer")

    def dimension() -> DataFrame:
        parts = store.versions("dim_customer_added")
        return seed.unionByName(spark.read.schema(seed.schema).parquet(*parts)) if parts else seed

    added = merge_customers(dimension(), stream_record_dedup(spark, tables_dir))
    version = store.write_version("dim_customer_added", added)
    if not spark.read.schema(seed.schema).parquet(f"{store.root}/dim_customer_added/{version}").isEmpty():
        store.commit("dim_customer_added", version)
    return dimension()


def dimension_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension after merging the delivered customers."""
    return upsert_customers(spark, tables_dir)


def fact_incremental_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the sales of newly delivered files to the fact; returns all appended rows.

    Keys resolve against the updated customer dimension and the published
    product, store and supplier dimensions; products are looked up by name,
    price rounded to cents (as published), colour and size, while totals use
    the unrounded price. A sale whose product, store or supplier is not
    published keeps a NULL key. Each run writes only its new sales, together
    with the list of their files, as one committed part: a stop never leaves
    one without the other, files already appended are skipped on the next run,
    and nothing written before is touched. The result is every row appended so
    far on top of the published fact.
    """
    store = _store(spark, tables_dir)
    customers = upsert_customers(spark, tables_dir)
    fact = read_table(spark, tables_dir, "wh_fact_sales")
    seen = spark.createDataFrame([], "file_name string")
    if parts := store.versions("fact_added"):
        fact = fact.unionByName(spark.read.schema(fact.schema).parquet(*(f"{p}/fact" for p in parts)))
        seen = spark.read.schema(seen.schema).parquet(*(f"{p}/files" for p in parts))
    records = stream_record_dedup(spark, tables_dir)
    fresh = records.join(seen, "file_name", "left_anti")
    clean = cleanse(fresh.select(*RAW_COLUMNS)).withColumn(
        "_price_cents", F.col("product_price_clean").try_cast(MONEY)
    )
    # One key per natural key (the smallest), so a lookup never adds rows.
    products = _first_key(read_table(spark, tables_dir, "wh_dim_product"), "product_id",
                          ["product_name", "product_price", "product_color", "product_size"])
    stores = _first_key(read_table(spark, tables_dir, "wh_dim_store"), "store_id",
                        ["store_name", "store_address"])
    suppliers = _first_key(read_table(spark, tables_dir, "wh_dim_supplier"), "supplier_id",
                           ["name"])
    built = build_fact(clean, customers, None, products, stores, suppliers,
                       product_lookup_price="_price_cents")
    offset = _max_id(fact, "sale_id")
    appended = built.withColumn("sale_id", F.col("sale_id") + F.lit(offset))
    new_files = fresh.select("file_name").distinct()
    if not new_files.isEmpty():
        store.publish_parts("fact_added", {"fact": appended.select(fact.columns), "files": new_files})
    parts = store.versions("fact_added")
    if not parts:
        return fact.limit(0)
    return spark.read.schema(fact.schema).parquet(*(f"{p}/fact" for p in parts))
