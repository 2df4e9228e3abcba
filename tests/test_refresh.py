"""Jobs that keep state between runs, and the report of broken rules, against plain recomputation."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.operators.marts import build_marts
from starmart.plans import customer_history, jobs, mart_refresh
from starmart.plans.ingest import source_tag
from starmart.plans.reports import read_warehouse
from starmart.schema import BUILD_UNIQUE_KEYS, BUILD_WIDTHS
from starmart.session import work_root
from starmart.sources.tables import TableStore, read_table

from conftest import sample


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_refreshed_marts_equal_a_full_build(spark, sf):
    d = sample(sf)
    rows = mart_refresh.mart_incremental_refresh(spark, d)
    tables = read_warehouse(spark, d)
    appended = read_table(spark, d, "wh_fact_appended").select(tables["fact_sales"].columns)
    tables["fact_sales"] = tables["fact_sales"].unionByName(appended)
    store = TableStore(spark, f"{work_root(spark)}/mart_refresh/{source_tag(spark, d)}")
    for name, mart in build_marts(tables).items():
        assert Counter(store.read(name).collect()) == Counter(mart.collect()), name
    again = mart_refresh.mart_incremental_refresh(spark, d)
    assert Counter(map(repr, again.collect())) == Counter(map(repr, rows.collect()))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_rule_report_counts_rows_of_the_published_tables(spark, sf):
    d = sample(sf)
    found = {(r.table_name, r.rule, tuple(r.columns)): r.violations for r in jobs.warehouse_rule_report(spark, d).collect()}
    store = TableStore(spark, f"{work_root(spark)}/warehouse/{source_tag(spark, d)}")
    expected = {}
    for name in BUILD_WIDTHS:
        rows = store.read(name).collect()
        for column, width in BUILD_WIDTHS[name].items():
            expected[name, "width", (column,)] = sum(r[column] is not None and len(r[column]) > width for r in rows)
        if key := BUILD_UNIQUE_KEYS.get(name):
            keys = Counter(tuple(r[c] for c in key) for r in rows)
            expected[name, "unique", tuple(key)] = sum(n for k, n in keys.items() if n > 1 and None not in k)
    assert found == expected


def replayed(customers, records):
    """Versions without ids, found by replaying records one at a time."""
    opening = {}
    for r in customers:
        key = tuple((v is not None, v if v is not None else 0) for v in r[1:])
        if r[0] not in opening or key < opening[r[0]][0]:
            opening[r[0]] = key, r
    history = {("old", i): [(tuple(r[1:]), None)] for i, (_, r) in opening.items()}
    owners = defaultdict(list)
    for k, [(row, _)] in history.items():
        owners[row[0], row[1], row[3], row[2]].append(k)
    latest = {}
    for r in records:
        who = r.first_name, r.last_name, r.email, r.age
        if (who, r.delivered_at) not in latest or latest[who, r.delivered_at].record_id < r.record_id:
            latest[who, r.delivered_at] = r
    for (who, moment), r in sorted(latest.items(), key=lambda x: x[0][1]):
        row = tuple(r[c] for c in customer_history.CUSTOMER_COLUMNS)
        for k in owners[who] or [("new", who)]:
            versions = history.setdefault(k, [])
            if not versions or versions[-1][0][4:] != row[4:]:
                versions.append((row, moment))
    return Counter(
        (*row, start, versions[i + 1][1] if i + 1 < len(versions) else None)
        for versions in history.values() for i, (row, start) in enumerate(versions)
    )


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_customer_history_equals_a_replay(spark, sf):
    d = sample(sf)
    found = customer_history.warehouse_scd_customer(spark, d).collect()
    records = read_table(spark, d, "customer_records").where(F.col("delivered_at").isNotNull()).collect()
    customers = read_table(spark, d, "wh_dim_customer").select("customer_id", *customer_history.CUSTOMER_COLUMNS).collect()
    assert Counter(tuple(r)[1:] for r in found) == replayed(customers, records)
    assert Counter(customer_history.warehouse_scd_customer(spark, d).collect()) == Counter(found)
