"""The customer dimension with history: one row per version of a customer."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.keys import with_surrogate_key
from starmart.operators.as_of import as_of_join
from starmart.operators.dimensions import CUSTOMER_COLUMNS, CUSTOMER_LOOKUP
from starmart.plans.ingest import source_tag
from starmart.plans.jobs import stage_version
from starmart.session import work_root
from starmart.sources.ledger import changes, list_files
from starmart.sources.tables import TableStore, read_table, table_path

#: A change of any of these starts a new version; the lookup columns identify the customer.
TRACKED = [c for c in CUSTOMER_COLUMNS if c not in CUSTOMER_LOOKUP]


def opening_versions(customers: DataFrame) -> DataFrame:
    """The first version of every customer; of rows sharing an id, the one that sorts first."""
    first = customers.groupBy("customer_id").agg(F.min(F.struct(*CUSTOMER_COLUMNS)).alias("row"))
    return first.select(
        "customer_id", "row.*",
        F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("long").alias("record_id"),
    )


def apply_records(history: DataFrame, records: DataFrame) -> DataFrame:
    """``history`` (``customer_id``, attributes, ``valid_from``, ``record_id``) after ``records``.

    A record concerns every customer whose first version has its names, email and
    age, or else a new customer. Of a customer's records of one moment the largest
    ``record_id`` counts. Records applied before change nothing. A delivery must
    not be older than those applied already; records without a time are left out.
    """
    arrived = records.where("delivered_at IS NOT NULL").select(
        *CUSTOMER_COLUMNS, F.col("delivered_at").alias("valid_from"), "record_id"
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CUSTOMER_LOOKUP]

    def marked(customers: DataFrame) -> DataFrame:
        return customers.select("customer_id", *[F.col(c).alias(f"_{c}") for c in CUSTOMER_LOOKUP])

    first = history.groupBy("customer_id").agg(F.min(F.struct("valid_from", *CUSTOMER_LOOKUP)).alias("first"))
    known = marked(first.select("customer_id", "first.*"))
    fresh = arrived.select(*CUSTOMER_LOOKUP).distinct().join(known, same, "left_anti")
    used = history.agg(F.greatest(F.max("customer_id"), F.lit(0))).first()[0]
    fresh = with_surrogate_key(fresh, CUSTOMER_LOOKUP, "customer_id").withColumn("customer_id", F.col("customer_id") + used)
    customers = known.unionByName(marked(fresh))

    events = history.unionByName(arrived.join(customers, same).select(history.columns))
    states = events.groupBy("customer_id", "valid_from").agg(
        F.max(F.struct("record_id", *CUSTOMER_COLUMNS)).alias("state")
    ).select("customer_id", "valid_from", "state.*")
    in_time = Window.partitionBy("customer_id").orderBy("valid_from")
    # The struct before a customer's first state is NULL, so that state always starts a version.
    tracked = F.struct(*TRACKED)
    changed = states.withColumn("_changed", ~tracked.eqNullSafe(F.lag(tracked).over(in_time)))
    return changed.where("_changed").select(history.columns)


def warehouse_scd_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update the stored customer history with the delivered records; returns all versions.

    Only record files added since the last call are read, unless one of them is older than
    records applied before or another input file has changed: then the history starts anew.
    """
    store = TableStore(spark, f"{work_root(spark)}/customer_history/{source_tag(spark, tables_dir)}")
    records = table_path(tables_dir, "customer_records")
    customers, files = table_path(tables_dir, "wh_dim_customer"), list_files(spark, records)
    present = files.unionByName(list_files(spark, customers))
    history, schema = None, spark.read.parquet(records).schema
    fresh = spark.read.schema(schema).parquet(records)
    if store.exists("inputs"):
        found = changes(store.read("inputs"), present)
        own = files.where(F.col("path").isin(found.added)).count()
        if not found.replaced and own == len(found.added):
            history, fresh = store.read("dim_customer"), None
            if found.added:
                fresh = spark.read.schema(schema).parquet(*found.added)
                applied = store.read("applied").first()[0]
                if applied and not fresh.where(F.col("delivered_at") <= F.lit(applied)).isEmpty():
                    history, fresh = None, spark.read.schema(schema).parquet(records)
    if fresh is not None:
        if history is None:
            history = opening_versions(read_table(spark, tables_dir, "wh_dim_customer"))
        run = uuid.uuid4().hex
        written = {
            "dim_customer": apply_records(history, fresh), "inputs": present.coalesce(1),
            "applied": fresh.agg(F.max("delivered_at").alias("delivered_at")),
        }
        written = {name: stage_version(store, name, df, run) for name, df in written.items()}
        store.commit_set({name: (f"v-{run}", df.schema) for name, df in written.items()})
    next_start = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return store.read("dim_customer").select(
        "customer_id", *CUSTOMER_COLUMNS, "valid_from", next_start.alias("valid_to")
    )


def sales_with_customers(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """``sales`` with the tracked attributes that their customer had at the start of ``sale_date``, midnight UTC.

    ``versions`` are rows of the customer history. A version that began later that day doesn't count yet.
    """
    midnight = F.timestamp_seconds(F.unix_date("sale_date").cast("long") * 86400)
    known = versions.select("customer_id", *TRACKED, "valid_from")
    return as_of_join(sales.withColumn("_midnight", midnight), known, "customer_id", "_midnight", "valid_from").drop("_midnight")
