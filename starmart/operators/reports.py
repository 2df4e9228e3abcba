"""Reports over the marts: top-k lists, top-k per group and roll-ups.

Top-k uses ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by a merge of k rows per partition, never a full sort. Per-group
top-k uses a ranked window that Spark limits map-side before the shuffle.
Roll-ups regroup the joined fact partials, so averages are recomputed from
sums and counts rather than averaged again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(mart: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows of ``mart`` in ``order``, with ``rank`` 1..k first.

    ``order`` must be a total order (end it with the mart's key) so that the
    ranking is deterministic.
    """
    head = mart.orderBy(*order).limit(k)
    # At most k rows reach this window, so one partition is the right size.
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *mart.columns)


def mart_top_k(mart: DataFrame, measure: str, key: Sequence[str], k: int | None = 10,
               descending: bool = True) -> DataFrame:
    """Rows of ``mart`` ranked by ``measure`` (NULLs last), ties by ``key`` ascending.

    With ``k=None`` the whole mart is returned in that order (a
    range-partitioned sort, without ranks); otherwise the first ``k`` rows
    are returned with their rank.
    """
    first = F.col(measure).desc_nulls_last() if descending else F.col(measure).asc_nulls_last()
    order = [first, *asc_nulls_first(key)]
    if k is not None:
        return top_k(mart, order, k)
    return mart.orderBy(*order)


def top_k_per_group(mart: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int = 3) -> DataFrame:
    """The first ``k`` rows of each group of ``mart`` with ``rank`` 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = mart.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)


def desc_nulls_last(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def asc_nulls_first(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]
