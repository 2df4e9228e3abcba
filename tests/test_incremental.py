"""Incremental merges keep existing rows and keys and are idempotent."""

from pyspark.sql import functions as F

from starmart.operators.dimensions import CUSTOMER_COLUMNS
from starmart.plans import incremental as I

from conftest import normalized, sample


def test_dimension_upsert_keeps_existing_and_adds_once(spark):
    d = sample("odd")
    existing = spark.read.parquet(f"{d}/wh_dim_customer.parquet")
    first = I.dimension_upsert(spark, d)
    rows = first.collect()
    assert first.count() >= existing.count()
    old = existing.collect()
    old_ids = {o.customer_id for o in old}
    kept = [tuple(r) for r in rows if r.customer_id in old_ids]
    assert normalized(kept) == normalized(tuple(o) for o in old)
    added = first.join(existing.select("customer_id").distinct(), "customer_id", "left_anti")
    assert added.select("customer_id").distinct().count() == added.count()
    # Every added tuple is new: no existing row equals it on all nine attributes.
    cond = None
    for c in CUSTOMER_COLUMNS:
        term = added[c].eqNullSafe(existing[c])
        cond = term if cond is None else cond & term
    assert added.join(existing, cond, "left_semi").count() == 0
    again = I.dimension_upsert(spark, d)
    assert again.count() == first.count()


def test_fact_append_is_restart_safe(spark):
    d = sample("sf0.001")
    base = spark.read.parquet(f"{d}/wh_fact_sales.parquet")
    appended = I.fact_incremental_append(spark, d)
    n = appended.count()
    assert n > 0
    assert appended.agg(F.min("sale_id")).first()[0] > base.agg(F.max("sale_id")).first()[0]
    assert appended.select("sale_id").distinct().count() == n
    again = I.fact_incremental_append(spark, d)
    assert sorted(r.sale_id for r in again.collect()) == sorted(r.sale_id for r in appended.collect())
