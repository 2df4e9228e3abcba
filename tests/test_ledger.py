"""Deliveries that arrive between runs: added files are merged, replaced ones start the results anew."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from starmart.plans import incremental
from starmart.sources.tables import read_table

from conftest import sample

GROWING = {"sales_csv": "file_name", "wh_fact_appended": "sale_id", "customer_records": "delivered_at"}


@pytest.fixture
def deliveries(spark, tmp_path):
    """A tables folder whose growing tables hold their first half, and a function that delivers the rest."""
    source, folder = sample("sf0.001"), str(tmp_path / "tables")
    os.makedirs(folder)
    for name in os.listdir(source):
        if name.startswith(("wh_", "mock")) and name[:-8] not in GROWING:
            shutil.copyfile(os.path.join(source, name), os.path.join(folder, name))
    halves = {}
    for name, key in GROWING.items():
        rows = read_table(spark, source, name)
        middle = sorted(r[0] for r in rows.select(key).distinct().collect())
        middle = middle[len(middle) // 2]
        halves[name] = rows.where(F.col(key) < F.lit(middle)), rows.where(F.col(key) >= F.lit(middle))
        halves[name][0].coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    def deliver(mode="append"):
        for name, (_, second) in halves.items():
            second.coalesce(1).write.mode(mode).parquet(f"{folder}/{name}.parquet")

    return folder, deliver


def copied(tmp_path, folder):
    """The same tables under another path, for which nothing is stored yet."""
    return shutil.copytree(folder, str(tmp_path / "copy"))


def test_ids_stay_when_files_are_added(spark, deliveries):
    folder, deliver = deliveries
    customers = set(incremental.dimension_upsert(spark, folder).collect())
    sales = set(incremental.fact_incremental_append(spark, folder).collect())
    spark.range(3).write.parquet(f"{folder}/unrelated.parquet")
    deliver()
    grown = incremental.dimension_upsert(spark, folder).collect()
    assert customers < set(grown)
    assert sales < set(incremental.fact_incremental_append(spark, folder).collect())
