"""Sales joined to customer versions, and marts after corrections, against plain recomputation."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.operators.as_of import as_of_join
from starmart.operators.marts import build_marts
from starmart.plans.customer_history import sales_with_customers
from starmart.plans.mart_refresh import match_fact
from starmart.plans.reports import read_warehouse
from starmart.sources.tables import TableStore

from conftest import sample


def test_as_of_join_equals_a_replay(spark):
    rng = random.Random(4)
    versions = [(k, t, f"v{k}-{t}") for k in range(20) for t in {None, *rng.choices(range(100), k=k)} if k % 5 or t]
    # One key holds a third of the rows.
    rows = [(i, rng.choice([None, 7, 7, 7, *range(22)]), rng.choice([None, *range(100)])) for i in range(2000)]
    found = as_of_join(
        spark.createDataFrame(rows + rows[:5], "id int, k int, t int"),
        spark.createDataFrame(versions, "k int, since int, name string"), "k", "t", "since")
    expected = []
    for i, k, t in rows + rows[:5]:
        valid = [(-1 if s is None else s, s, n) for vk, s, n in versions if vk == k and t is not None and (s is None or s <= t)]
        expected.append((i, k, t, *(max(valid, key=lambda v: v[0])[1:] if valid else (None, None))))
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_a_version_counts_from_the_next_midnight(spark):
    day = dt.date(2024, 7, 2)
    columns = "customer_id long, country string, postal_code string, pet_type string, pet_name string, pet_breed string"
    start = F.to_timestamp(F.lit("2024-07-02T09:00:00Z"))
    versions = spark.createDataFrame([(1, "A", *"xxxx")], columns).withColumn("valid_from", F.lit(None).cast("timestamp"))
    versions = versions.unionByName(spark.createDataFrame([(1, "B", *"xxxx")], columns).withColumn("valid_from", start))
    sales = spark.createDataFrame([(1, 1, day), (2, 1, day + dt.timedelta(1))], "sale_id long, customer_id long, sale_date date")
    assert {r.sale_id: r.country for r in sales_with_customers(sales, versions).collect()} == {1: "A", 2: "B"}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_marts_after_corrections_equal_a_full_build(spark, sf, tmp_path):
    tables = read_warehouse(spark, sample(sf))
    fact = tables.pop("fact_sales")
    match_fact(fact, tables, str(tmp_path))
    few = F.col("product_id") % 3 == 0
    changed = fact.where("customer_id IS NULL OR customer_id % 4 != 0").withColumns({
        "total_price": F.when(few, None).otherwise(F.col("total_price")),
        "quantity": F.when(few, None).otherwise(F.col("quantity")),
    })
    changed = changed.unionByName(changed.where("sale_id % 50 = 0"))  # repeated rows count again
    match_fact(changed, tables, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    for name, mart in build_marts({**tables, "fact_sales": changed}).items():
        assert Counter(store.read(name).collect()) == Counter(mart.collect()), name
    version = store.current("mart_product")
    match_fact(changed, tables, str(tmp_path))
    assert store.current("mart_product") == version
