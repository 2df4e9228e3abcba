"""Refreshing the published marts from appended sales alone.

Beside the six marts, their sums and counts per dimension key are published.
A refresh adds those of the appended sales and derives the marts from them, so
sales that were counted before are never read again. Marts, sums and a ledger of
the files read are published by one commit: a stopped refresh changes nothing,
and files that were counted before are skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.marts import MART_REVENUE, FactPartials, fact_changes, merge_partials
from starmart.plans.ingest import source_tag
from starmart.plans.jobs import stage_version, write_marts
from starmart.plans.reports import read_warehouse
from starmart.schema import MART_TABLES, MEAN
from starmart.session import work_root
from starmart.sources.ledger import LEDGER, changes, list_files
from starmart.sources.tables import TableStore, table_path

#: Per mart: its grouping columns, its average and its count of items.
MART_SHAPES = {
    "mart_product": (["product_id", "product_name", "pet_category", "product_rating", "product_reviews"], None, "total_sold"),
    "mart_customer": (["customer_id", "first_name", "last_name", "country"], "avg_check", "purchases_count"),
    "mart_date": (["year", "month"], "avg_order_size", "total_items_sold"),
    "mart_store": (["store_id", "store_name", "store_city", "store_country"], "avg_check", "total_items_sold"),
    "mart_supplier": (["supplier_id", "name", "country"], "avg_product_price", "total_items_sold"),
    "mart_quality": (["product_id", "product_name", "product_rating", "product_reviews"], None, "total_sold"),
}


def add_sales(sales: DataFrame, files: DataFrame, dimensions: dict[str, DataFrame], target: str,
              start: bool = False) -> None:
    """Add ``sales`` to the marts published under ``target``, or ``start`` new ones with them.

    ``files``, a ledger of the files that they were read from, is added to the ledger published with the marts.
    """
    store, run = TableStore(sales.sparkSession, target), uuid.uuid4().hex
    partials = FactPartials.of_fact(sales).table
    if not start:
        files = files.unionByName(store.read("inputs"))
        partials = merge_partials(store.read("fact_partials"), partials)
    written = {
        "fact_partials": stage_version(store, "fact_partials", partials, run),
        "inputs": stage_version(store, "inputs", files.coalesce(1), run),
    }
    written |= write_marts(store, written["fact_partials"], dimensions, run)
    store.commit_set({name: (f"v-{run}", df.schema) for name, df in written.items()})


#: The columns of the fact that the marts are made from.
COUNTED = ["sale_id", "sale_date", "quantity", "total_price", "customer_id", "product_id", "store_id", "supplier_id"]


def match_fact(fact: DataFrame, dimensions: dict[str, DataFrame], target: str) -> None:
    """Bring the marts published under ``target`` in line with ``fact``, whose sales may be corrected or withdrawn.

    The fact that the marts were last made from is published with them. Only the rows by which ``fact``
    differs are added to or taken from the marts' sums; without any, nothing is written.
    """
    store, run = TableStore(fact.sparkSession, target), uuid.uuid4().hex
    fact = fact.select(COUNTED)
    if store.exists("fact"):
        changed = stage_version(store, "_changes", fact_changes(store.read("fact"), fact), run)
        if changed.isEmpty():
            return
        added, withdrawn = (
            FactPartials.of_fact(changed.where(F.col("_copies") * sign > 0).withColumn(
                "_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.abs("_copies"))))).table
            for sign in (1, -1)
        )
        partials = merge_partials(store.read("fact_partials"), added, withdrawn)
    else:
        partials = FactPartials.of_fact(fact).table
    written = {
        "fact_partials": stage_version(store, "fact_partials", partials, run),
        "fact": stage_version(store, "fact", fact, run),
    }
    written |= write_marts(store, written["fact_partials"], dimensions, run)
    store.commit_set({name: (f"v-{run}", df.schema) for name, df in written.items()})


def mart_rows(store: TableStore) -> DataFrame:
    """Every row of the six published marts in one shape: mart, group, revenue, average and items."""
    rows = None
    for name in MART_TABLES:
        group, average, items = MART_SHAPES[name]
        part = store.read(name).select(
            F.lit(name).alias("mart_name"),
            F.array(*[F.col(c).cast("string") for c in group]).alias("group_values"),
            F.col(MART_REVENUE[name]).alias("revenue"),
            (F.col(average) if average else F.lit(None)).cast(MEAN).alias("average"),
            F.col(items).alias("items"),
        )
        rows = part if rows is None else rows.unionByName(part)
    return rows


def mart_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the marts of the warehouse, then refresh them from the sales appended since.

    Later calls read only files that were added to ``wh_fact_appended`` since; any other
    change of an input file starts anew.
    """
    target = f"{work_root(spark)}/mart_refresh/{source_tag(spark, tables_dir)}"
    store = TableStore(spark, target)
    tables = read_warehouse(spark, tables_dir)
    published = tables.pop("fact_sales")
    appended = table_path(tables_dir, "wh_fact_appended")
    base = list_files(spark, *(table_path(tables_dir, f"wh_{name}") for name in ["fact_sales", *tables]))
    later = list_files(spark, appended)
    found = None
    if store.exists("inputs"):
        ledger = store.read("inputs")
        found = changes(ledger, base.unionByName(later))
        if found.replaced or not base.join(ledger, LEDGER, "left_anti").isEmpty():
            found = None
    if found is None:
        add_sales(published, base, tables, target, start=True)
        found = changes(base, base.unionByName(later))
    if found.added:
        sales = spark.read.schema(published.schema).parquet(*found.added)
        add_sales(sales, later.where(F.col("path").isin(found.added)), tables, target)
    return mart_rows(store)
