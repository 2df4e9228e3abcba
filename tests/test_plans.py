"""Physical plans: no pair-producing joins, no Python in the hot path, pruned scans."""

import pytest

from starmart.operators import marts as M
from starmart.plans import analytics, ingest, quality, reports, warehouse

from conftest import sample

PLANNED = {
    "cleanse_sales": warehouse.cleanse_sales,
    "fact_sales": warehouse.fact_sales,
    "dim_product": warehouse.dim_product,
    "raw_monthly_revenue": warehouse.raw_monthly_revenue,
    "revenue_by_brand": warehouse.revenue_by_brand,
    "top_products_by_revenue": reports.top_products_by_revenue,
    "top_products_per_pet_category": reports.top_products_per_pet_category,
    "revenue_by_store_city": reports.revenue_by_store_city,
    "revenue_by_supplier_country": reports.revenue_by_supplier_country,
    "check_foreign_key": quality.check_foreign_key,
    "raw_null_profile": quality.raw_null_profile,
    "csv_ingest": ingest.csv_ingest,
    "late_record_report": analytics.late_record_report,
    "approx_check_quantiles_by_store": analytics.approx_check_quantiles_by_store,
}

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_plan_shape(spark, name):
    text = plan_text(PLANNED[name](spark, sample("sf0.01")))
    for op in FORBIDDEN:
        assert op not in text, op


def test_marts_read_only_needed_columns(spark):
    d = sample("sf0.01")
    fact = spark.read.parquet(f"{d}/wh_fact_sales.parquet")
    products = spark.read.parquet(f"{d}/wh_dim_product.parquet")
    text = plan_text(M.mart_product(fact, products))
    assert "product_description" not in text
    assert "customer_id" not in text


def test_fact_partials_scan_fact_once(spark):
    d = sample("sf0.01")
    fact = spark.read.parquet(f"{d}/wh_fact_sales.parquet")
    table = M.FactPartials.of_fact(fact).table
    assert plan_text(table).count("FileScan parquet") == 1


def test_year_filter_prunes_partitions(spark):
    from starmart.plans.jobs import fact_partitioned_write, read_fact_years
    from starmart.plans.ingest import source_tag
    from starmart.session import work_root

    d = sample("sf0.01")
    fact_partitioned_write(spark, d).collect()
    root = f"{work_root(spark)}/partitioned/{source_tag(spark, d)}"
    df = read_fact_years(spark, root, [2022])
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(sale_year" in text
    years = {r.sale_year for r in df.select("sale_year").distinct().collect()}
    assert years == {2022}
    whole = spark.read.parquet(f"{d}/wh_fact_sales.parquet")
    from starmart.sources.tables import TableStore
    back = TableStore(spark, root).read("fact_sales").drop("sale_year")
    assert sorted(back.collect()) == sorted(whole.collect())


def test_top_k_plans_avoid_full_sorts(spark):
    d = sample("sf0.01")
    assert "TakeOrderedAndProject" in plan_text(reports.top_products_by_revenue(spark, d))
    assert "WindowGroupLimit" in plan_text(reports.top_products_per_pet_category(spark, d))


def test_raw_scans_prune_columns(spark):
    text = plan_text(warehouse.raw_monthly_revenue(spark, sample("sf0.01")))
    assert "product_description" not in text
    assert "supplier_name" not in text


def test_generic_top_k_matches_named_report(spark):
    from starmart.operators.reports import mart_top_k

    d = sample("sf0.01")
    fact = spark.read.parquet(f"{d}/wh_fact_sales.parquet")
    products = spark.read.parquet(f"{d}/wh_dim_product.parquet")
    mart = M.mart_product(fact, products)
    key = ["product_id", "product_name", "pet_category", "product_rating", "product_reviews"]
    generic = mart_top_k(mart, "total_revenue", key, k=10).collect()
    named = reports.top_products_by_revenue(spark, d).collect()
    assert [tuple(r) for r in generic] == [tuple(r) for r in named]


def test_not_null_filters_reach_the_scan(spark):
    text = plan_text(warehouse.dim_location(spark, sample("sf0.01")))
    assert "PushedFilters: [IsNotNull(store_city)]" in text
