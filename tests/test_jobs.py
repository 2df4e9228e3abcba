"""Batch jobs: validated publishing, restart, and the streaming stages."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from starmart.plans import ingest, jobs
from starmart.plans.jobs import IntegrityError, build_star
from starmart.schema import RAW_COLUMNS, WAREHOUSE_TABLES
from starmart.session import work_root
from starmart.sources.tables import TableStore

from conftest import sample


def table_rows(store, name):
    return sorted(store.read(name).collect())


def test_restart_ends_like_one_run(spark):
    raw = spark.read.parquet(f"{sample('odd')}/mock_data_raw.parquet")
    root = work_root(spark)
    once = f"{root}/test-once"
    twice = f"{root}/test-twice"
    build_star(spark, raw, once)
    build_star(spark, raw, twice, publish=False)
    assert not TableStore(spark, twice).exists("fact_sales")
    counts = {r.table_name: r.rows for r in build_star(spark, raw, twice).collect()}
    assert set(counts) == set(WAREHOUSE_TABLES)
    a, b = TableStore(spark, once), TableStore(spark, twice)
    for name in WAREHOUSE_TABLES:
        assert table_rows(a, name) == table_rows(b, name), name


def test_failed_check_publishes_nothing(spark, monkeypatch):
    raw = spark.read.parquet(f"{sample('sf0.001')}/mock_data_raw.parquet")
    build = jobs.build_fact

    def broken(*args):
        # The fact points at customers that do not exist, as made up for the test.
        return build(*args).withColumn("customer_id", F.lit(-5).cast("bigint"))

    monkeypatch.setattr(jobs, "build_fact", broken)
    target = f"{work_root(spark)}/test-broken"
    with pytest.raises(IntegrityError):
        build_star(spark, raw, target)
    assert not any(TableStore(spark, target).exists(name) for name in WAREHOUSE_TABLES)


def test_stop_on_changed_input_keeps_fact_and_customers_together(spark):
    raw = spark.read.parquet(f"{sample('sf0.001')}/mock_data_raw.parquet")
    target = f"{work_root(spark)}/test-changed"
    store = TableStore(spark, target)

    def buyers():
        fact, customers = store.read("fact_sales"), store.read("dim_customer")
        return sorted(fact.join(customers, "customer_id").select("sale_id", "last_name", "email").collect(), key=str)

    build_star(spark, raw.limit(200), target)
    before = buyers()
    build_star(spark, raw, target, publish=False)
    assert buyers() == before
    build_star(spark, raw, target)
    assert len(buyers()) > len(before)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_bootstrap_load_is_exactly_once(spark, sf):
    records = spark.read.parquet(f"{sample(sf)}/sales_csv.parquet")
    target = f"{work_root(spark)}/test-bootstrap-{sf}"
    first = ingest.load_deliveries(records, target)
    again = ingest.load_deliveries(records, target)
    assert sorted(first.collect()) == sorted(again.collect())
    loaded = ingest.raw_table(spark, target)
    expected = ingest.C.ingest_records(records).select(*RAW_COLUMNS)
    assert sorted(loaded.collect()) == sorted(expected.collect())
    rejected = ingest.quarantine_table(spark, target)
    assert sorted(rejected.collect()) == sorted(ingest.C.bad_records(records).collect())
