"""Deterministic surrogate keys and survivor selection.

Keys are compact, collision-free and a pure function of the input rows, so a
re-run over the same data reproduces them exactly, and no global sort or
single-partition window is needed:

* every row gets a bucket from a hash of its natural key;
* inside a bucket, rows are numbered in natural-key order;
* ``id = (number - 1) * buckets + bucket + 1``.

The bucket count caps the parallelism of the numbering step, so it is a
parameter; ids stay below ``rows + buckets``.

Added rows shift the numbers inside a bucket. Tables whose ids must outlive that
keep a registry of their natural keys and ids; see :func:`keep_ids`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_KEY_BUCKETS = 4096


def key_order(cols: Sequence[str]) -> list[Column]:
    """Ascending, NULLs first: the order used for keys and survivors."""
    return [F.col(c).asc_nulls_first() for c in cols]


def with_surrogate_key(
    df: DataFrame,
    natural_key: Sequence[str],
    id_col: str,
    buckets: int = DEFAULT_KEY_BUCKETS,
) -> DataFrame:
    """Add ``id_col`` numbering the rows of ``df`` by ``natural_key``.

    ``df`` must already be unique on ``natural_key`` (NULLs compared equal);
    the id column comes first in the output.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in natural_key]), F.lit(buckets))
    w = Window.partitionBy("__bucket").orderBy(*key_order(natural_key))
    numbered = (
        df.withColumn("__bucket", bucket)
        .withColumn("__n", F.row_number().over(w))
        .withColumn(id_col, (F.col("__n") - 1) * buckets + F.col("__bucket") + 1)
    )
    return numbered.select(id_col, *df.columns)


def key_values(df: DataFrame, natural_key: Sequence[str]) -> Column:
    """The natural key as an array of text, decimals without trailing zeros, NULL as NULL."""
    decimals = {f.name for f in df.schema.fields if isinstance(f.dataType, T.DecimalType) and f.dataType.scale}
    return F.array(*[
        F.rtrim(F.rtrim(F.col(c).cast("string"), F.lit("0")), F.lit(".")) if c in decimals else F.col(c).cast("string")
        for c in natural_key
    ])


def keep_ids(keyed: DataFrame, natural_key: Sequence[str], id_col: str, registry: DataFrame, highest: int) -> DataFrame:
    """``keyed`` with the ids that ``registry`` (``key_values, id``) gives its natural keys.

    Keys it lacks get new ids above ``highest``, the registry's largest: their own
    ids in ``keyed`` are unique and only move up, so nothing is numbered again.
    """
    known = registry.select("key_values", F.col("id").alias("__kept"))
    found = keyed.withColumn("key_values", key_values(keyed, natural_key)).join(known, "key_values", "left")
    return found.withColumn(id_col, F.coalesce("__kept", F.col(id_col) + highest)).select(keyed.columns)


def number_rows(
    df: DataFrame, id_col: str, buckets: int = DEFAULT_KEY_BUCKETS,
    chunk: int = 1_000_000,
) -> DataFrame:
    """Give every row of ``df`` a unique id that depends only on the row values.

    Identical rows are interchangeable, so they are first counted with a
    map-side combined aggregate; a row repeated very many times therefore never
    sends its copies to one task. Each distinct row then becomes one or more
    chunks of at most ``chunk`` copies, and chunks are numbered as in
    :func:`with_surrogate_key` with the chunk index in the bucket hash, so the
    copies of a very frequent row are generated by many tasks. Each chunk
    reserves one id per copy.
    """
    cols = list(df.columns)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    chunked = counted.select(
        *cols, "__copies",
        F.explode(F.sequence(F.lit(0).cast("bigint"),
                             F.floor((F.col("__copies") - 1) / chunk).cast("bigint"))).alias("__k"),
    ).select(
        *cols, "__k",
        F.least(F.lit(chunk).cast("bigint"), F.col("__copies") - F.col("__k") * chunk).alias("__n"),
    )
    key = [*cols, "__k"]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in key]), F.lit(buckets))
    w = (
        Window.partitionBy("__bucket")
        .orderBy(*key_order(key))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranged = chunked.withColumn("__bucket", bucket).withColumn(
        "__first", F.sum("__n").over(w) - F.col("__n")
    )
    slots = ranged.select(
        F.explode(F.sequence(F.col("__first"), F.col("__first") + F.col("__n") - 1)).alias("__slot"),
        "__bucket",
        *cols,
    )
    return slots.select(
        (F.col("__slot") * buckets + F.col("__bucket") + 1).alias(id_col), *cols
    )


def survivors(
    df: DataFrame, key: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """One row per ``key`` (NULLs equal): the whole attribute tuple that sorts first.

    The survivor is chosen with ``min`` over a struct of the attributes, which
    compares field by field, ascending, NULLs first, strings by code point.
    Being an aggregate, it combines map-side, so a key that carries a large
    share of the rows never lands whole on one task.
    """
    if not attributes:
        return df.select(*key).distinct()
    best = F.min(F.struct(*[F.col(a) for a in attributes])).alias("__best")
    return df.groupBy(*key).agg(best).select(
        *key, *[F.col("__best")[a].alias(a) for a in attributes]
    )
