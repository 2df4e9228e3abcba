"""Connected components of link tables."""

import os

from pyspark import SparkContext

from starmart.operators.components import connected_components


def _shuffle_files(spark) -> set[str]:
    manager = SparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for d in manager.localDirsString() for _, _, names in os.walk(d) for f in names if f.startswith("shuffle_")}


def test_long_chain_star_and_self_links(spark):
    chain = [((i * 37) % 500, ((i + 1) * 37) % 500) for i in range(499)]
    star = [(1000, i) for i in range(1001, 1040)]
    links = spark.createDataFrame([*chain, *star, (7777, 7777), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(500)}, **{i: 1000 for i in range(1000, 1040)}}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_rounds_leave_no_shuffle_files(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)], "a long, b long")
    before = _shuffle_files(spark)
    labels = connected_components(links)
    assert not _shuffle_files(spark) - before
    assert {r.component for r in labels.collect()} == {0}


def test_links_too_large_to_send_to_every_task(spark, monkeypatch):
    monkeypatch.setattr("starmart.operators.components.SMALL", 0)
    links = spark.createDataFrame([(i, i + 2) for i in range(40)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {i: i % 2 for i in range(42)}
