"""Approximate reports against exact answers, identity resolution against union-find."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans import analytics as A
from starmart.plans import ingest

from conftest import sample


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, sf):
    d = sample(sf)
    exact = {(r.year, r.month): r.distinct_customers
             for r in A.distinct_customers_by_month(spark, d).collect()}
    for r in A.approx_distinct_customers_by_month(spark, d).collect():
        e = exact[(r.year, r.month)]
        assert abs(r.distinct_customers - e) <= 0.05 * e


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quantiles_meet_rank_bound(spark, sf):
    d = sample(sf)
    fact = spark.read.parquet(f"{d}/wh_fact_sales.parquet").where(
        "store_id IS NOT NULL AND total_price IS NOT NULL")
    values = {}
    for r in fact.select("store_id", "total_price").collect():
        values.setdefault(r.store_id, []).append(float(r.total_price))
    for r in A.approx_check_quantiles_by_store(spark, d).collect():
        xs = sorted(values[r.store_id])
        n = len(xs)
        assert r.priced_sales == n
        for q, v in ((0.5, r.median_total), (0.9, r.p90_total)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters(spark):
    d = sample("sf0.01")
    fact = spark.read.parquet(f"{d}/wh_fact_sales.parquet").where("product_id IS NOT NULL")
    n = fact.count()
    counts = {r.product_id: r["count"] for r in fact.groupBy("product_id").count().collect()}
    got = {r.product_id: r.approx_sales for r in A.approx_heavy_hitter_products(spark, d).collect()}
    must = {p for p, c in counts.items() if c >= 0.01 * n}
    assert must <= set(got)
    for p, v in got.items():
        assert counts[p] >= 0.009 * n and abs(v - counts[p]) <= 0.001 * n


def union_find_people(rows):
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    owners = {}
    for i, r in enumerate(rows):
        tokens = []
        if r.email is not None and r.email.strip().lower() != "":
            tokens.append(("e", r.email.strip().lower()))
        if r.first_name is not None and r.last_name is not None and r.postal_code is not None:
            tokens.append(("n", (r.first_name.strip().lower(), r.last_name.strip().lower(), r.postal_code)))
        for t in tokens:
            if t in owners:
                parent[find(i)] = find(owners[t])
            else:
                owners[t] = i
    return [find(i) for i in range(len(rows))]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_identity_components_match_union_find(spark, sf):
    out = A.customer_identity_resolution(spark, sample(sf)).collect()
    roots = union_find_people(out)
    by_root = {}
    for r, root in zip(out, roots):
        by_root.setdefault(root, []).append(r)
    for members in by_root.values():
        assert {m.person_key for m in members} == {members[0].person_key}
        assert all(m.person_size == len(members) for m in members)
        emails = sorted(m.email.strip().lower() for m in members
                        if m.email is not None and m.email.strip() != "")
        names = sorted("|".join([m.first_name.strip().lower(), m.last_name.strip().lower(), m.postal_code])
                       for m in members if m.first_name is not None and m.last_name is not None
                       and m.postal_code is not None)
        expected = emails[0] if emails else (names[0] if names else None)
        assert members[0].person_key == expected
    keys_per_root = {}
    for r, root in zip(out, roots):
        if r.person_key is not None:
            keys_per_root.setdefault(r.person_key, set()).add(root)
    assert all(len(v) == 1 for v in keys_per_root.values())


def test_forecast_and_segments_cover_inputs(spark):
    d = sample("sf0.01")
    fc = A.monthly_revenue_forecast(spark, d, horizon=3)
    per_store = fc.groupBy("store_id").count().collect()
    assert per_store and all(r["count"] == 3 for r in per_store)
    seg = A.customer_segments(spark, d)
    assert seg.count() == seg.select("customer_id").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_people_need_equal_names_not_equal_joined_text(spark):
    # Made-up customers whose joined names are the same text.
    rows = [(1, "a|b", "c"), (2, "a", "b|c"), (3, "A", "B|C")]
    records = spark.createDataFrame(rows, "customer_id long, first_name string, last_name string").selectExpr(
        "*", "1 age", "cast(null as string) email", "'x' country", "'1' postal_code", "'cat' pet_type",
        "'p' pet_name", "'b' pet_breed")
    sizes = sorted(r.person_size for r in A.resolve_identities(records).collect())
    assert sizes == [1, 2, 2]


def test_repeated_dates_count_sales_once(spark):
    fact = spark.sql("select 1L store_id, date'2024-01-02' sale_date, cast(5 as decimal(10,2)) total_price")
    dates = spark.sql("select date'2024-01-02' date, 1 month, 2024 year union all select date'2024-01-02', 1, 2024")
    assert [r.revenue for r in A.monthly_store_revenue(fact, dates).collect()] == [5]


def test_dates_with_line_ends_are_null(spark):
    from starmart.functions.parsing import parse_date

    texts = spark.createDataFrame([("1/5/2021",), ("1/5/2021\n",), ("1/5/2021\r",), ("1/5/2021\r\n",)], "t string")
    assert [r[0] is None for r in texts.select(parse_date("t")).collect()] == [False, True, True, True]
