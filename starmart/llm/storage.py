"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmart.session import work_root

#: Spark setting that removes a query's shuffle files when the query ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of every query run inside as soon as it ends.

    Otherwise they would fill the executors' disks until the driver's next garbage
    collection.
    """
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_UP, before)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Later steps then start from whole files, which outlive any executor. The
    shuffles that led to them are not needed again, so their files are removed at
    once.
    """
    path = f"{work_root(df.sparkSession)}/intermediate/{uuid.uuid4().hex}"
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
