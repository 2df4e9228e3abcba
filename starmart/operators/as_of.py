"""Joining rows to the version of their key that was valid at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, time: str, start: str) -> DataFrame:
    """Add to each of ``rows`` the columns of the latest version of its ``key`` that started at or before ``time``.

    A version without a ``start`` is valid from the beginning. Rows without a key, a time or such a
    version get NULLs; none is lost or doubled.

    Versions are merged in time order with the distinct moments of each key, not with the rows themselves:
    a key that carries a large share of the rows is reduced to its moments before any
    shuffle, and the join back to the rows has one match for each.
    """
    columns = [c for c in versions.columns if c != key]
    moments = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(key, F.col(time).alias("_at")).distinct()
    events = moments.withColumn("_version", F.lit(None)).unionByName(
        versions.select(key, F.col(start).alias("_at"), F.struct(*columns).alias("_version")))
    # A version that starts at a moment is valid at it, so versions go first.
    in_time = Window.partitionBy(key).orderBy(F.col("_at").asc_nulls_first(), F.col("_version").desc_nulls_last())
    in_time = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid = events.withColumn("_valid", F.last("_version", ignorenulls=True).over(in_time))
    valid = valid.where("_version IS NULL").select(F.col(key).alias("_key"), "_at", "_valid")
    matched = rows.join(valid, (rows[key] == valid["_key"]) & (rows[time] == valid["_at"]), "left")
    return matched.select(*[rows[c] for c in rows.columns], *[F.col(f"_valid.{c}").alias(c) for c in columns])
