"""The warehouse model on two-row inputs built here, and its key properties."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators import marts as M
from starmart.plans.warehouse import build_warehouse
from starmart.schema import RAW_COLUMNS

from conftest import sample

BASE = {c: "x" for c in RAW_COLUMNS}
BASE.update(customer_age="30", product_price="10.00", sale_quantity="2",
            sale_total_price="999.99", sale_date="1/5/2021", product_weight="1.5",
            product_rating="4.5", product_reviews="10", product_release_date="1/1/2020",
            product_expiry_date="1/1/2030")


def build(spark, change):
    second = dict(BASE, **change)
    rows = [tuple(BASE[c] for c in RAW_COLUMNS), tuple(second[c] for c in RAW_COLUMNS)]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    return build_warehouse(raw)


def marts_of(w):
    return M.build_marts(w)


def revenue(df, col="total_revenue"):
    return df.agg(F.sum(col)).first()[0]


def test_identical_rows_are_two_sales(spark):
    w = build(spark, {})
    assert w["fact_sales"].count() == 2
    assert w["dim_customer"].count() == 1
    assert revenue(w["fact_sales"], "total_price") == Decimal("40.00")
    ids = [r.sale_id for r in w["fact_sales"].collect()]
    assert len(set(ids)) == 2


def test_second_pet_fans_out(spark):
    w = build(spark, {"customer_pet_name": "y"})
    assert w["dim_customer"].count() == 2
    assert w["fact_sales"].count() == 4
    marts = marts_of(w)
    assert revenue(marts["mart_customer"], "total_spent") == Decimal("80.00")


def test_seller_survivor_is_first_whole_tuple(spark):
    w = build(spark, {"seller_first_name": "a"})
    sellers = w["dim_seller"].collect()
    assert len(sellers) == 1 and sellers[0].first_name == "a"


def test_null_state_store_has_no_location(spark):
    w = build(spark, {"store_name": "y", "store_state": None})
    assert w["dim_location"].count() == 2
    stores = {r.store_name: r.location_id for r in w["dim_store"].collect()}
    assert stores["x"] is not None and stores["y"] is None
    mart = marts_of(w)["mart_store"]
    assert {r.store_name: r.store_city for r in mart.collect()}["y"] == "Unknown"


def test_missing_product_name_drops_from_product_marts(spark):
    w = build(spark, {"product_name": None})
    marts = marts_of(w)
    assert revenue(marts["mart_product"]) == Decimal("20.00")
    assert revenue(marts["mart_customer"], "total_spent") == Decimal("40.00")


def test_unparsable_price(spark):
    w = build(spark, {"product_price": "n/a"})
    assert w["dim_product"].count() == 2
    mart = marts_of(w)["mart_customer"].collect()
    assert mart[0].purchases_count == 2 and mart[0].avg_check == Decimal("20.000000")


def test_keys_compare_typed_values(spark):
    w = build(spark, {"sale_date": "01/05/2021", "product_price": "10.0"})
    assert w["dim_date"].count() == 1
    assert w["dim_product"].count() == 1


def test_total_rounds_once(spark):
    w = build(spark, {"product_price": "1.005", "sale_quantity": "3"})
    assert w["dim_product"].count() == 2
    assert revenue(w["fact_sales"], "total_price") == Decimal("23.02")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_keys_hold_and_do_not_depend_on_partitioning(spark, sf):
    raw = spark.read.parquet(f"{sample(sf)}/mock_data_raw.parquet")
    a = build_warehouse(raw)
    b = build_warehouse(raw.repartition(7).sortWithinPartitions(F.rand(3)))
    for name in ["dim_customer", "dim_seller", "dim_store", "dim_product", "fact_sales"]:
        assert sorted(a[name].collect()) == sorted(b[name].collect()), name
    fact = a["fact_sales"]
    assert fact.select("sale_id").distinct().count() == fact.count()
    for dim, key in [("dim_customer", "customer_id"), ("dim_product", "product_id"),
                     ("dim_store", "store_id"), ("dim_seller", "seller_id"),
                     ("dim_supplier", "supplier_id")]:
        orphans = fact.where(F.col(key).isNotNull()).join(a[dim], key, "left_anti").count()
        assert orphans == 0, dim


def test_one_per_sale_keeps_raw_rows(spark):
    raw = spark.read.parquet(f"{sample('odd')}/mock_data_raw.parquet")
    fact = build_warehouse(raw, one_per_sale=True)["fact_sales"]
    assert fact.count() == raw.count()


def test_row_ids_split_hot_copies(spark):
    from starmart.functions.keys import number_rows

    # A made-up table: one row repeated 2,500 times among a few distinct rows.
    rows = [(1, "a")] * 2500 + [(2, "b"), (2, "b"), (3, None)]
    df = spark.createDataFrame(rows, "k int, v string")
    ids = number_rows(df, "id", buckets=16, chunk=100)
    got = ids.collect()
    assert len(got) == len(rows)
    assert len({r.id for r in got}) == len(rows)
    assert sorted((r.k, r.v) for r in got if r.v is not None) == sorted(
        (k, v) for k, v in rows if v is not None)
    again = number_rows(df.repartition(5), "id", buckets=16, chunk=100)
    assert sorted(r.id for r in again.collect()) == sorted(r.id for r in got)


def test_null_email_customers_find_their_facts(spark):
    w = build(spark, {"customer_email": None})
    assert w["dim_customer"].count() == 2
    fact = w["fact_sales"]
    assert fact.count() == 2 and fact.where(F.col("customer_id").isNull()).count() == 0


def test_null_supplier_name_reads_unknown(spark):
    w = build(spark, {"supplier_name": None})
    assert w["dim_supplier"].count() == 2
    names = {r.name for r in marts_of(w)["mart_supplier"].collect()}
    assert names == {"x", "Unknown"}


def test_missing_store_name_drops_from_store_mart(spark):
    w = build(spark, {"store_name": None})
    assert w["fact_sales"].where(F.col("store_id").isNull()).count() == 1
    assert revenue(marts_of(w)["mart_store"]) == Decimal("20.00")


def test_impossible_date_drops_from_calendar_mart(spark):
    w = build(spark, {"sale_date": "2/30/2021"})
    assert w["fact_sales"].where(F.col("sale_date").isNull()).count() == 1
    assert revenue(marts_of(w)["mart_date"]) == Decimal("20.00")
