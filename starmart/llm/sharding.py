"""Shards by weighted rendezvous hashing.

Every shard draws a score for a record from a hash of the record's key and the
shard's number, scaled by the shard's weight; the highest score wins. A new shard
can only win records over, so growing a set of shards moves records to the new
shard alone, and only its fair share of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.sources.tables import read_table

#: Rows that one task numbers at a time, about.
ROWS_PER_RUN = 100_000


def rendezvous(key: str | Column, weights: list[float]) -> Column:
    """Number of the shard, from 0, that wins ``key``; shares follow the positive ``weights``.

    A null key is a key like any other.
    """

    def score(shard: int, weight: float) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((F.lit(float(weight)) / -F.log(draw)).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(shard, weight) for shard, weight in enumerate(weights)]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def with_slots(rows: DataFrame, group: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in an order that repeats on equal input.

    Rows are dealt into runs by a hash of ``order``; runs are counted first, so
    each is numbered in a task of its own from a known start.
    """
    total = rows.count()
    spread = F.pmod(F.xxhash64(*order), F.lit(max(1, total // ROWS_PER_RUN)))
    dealt = rows.withColumn("_run", spread)
    runs = dealt.groupBy(group, "_run").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    numbered = dealt.withColumn("_at", F.row_number().over(Window.partitionBy(group, "_run").orderBy(*order)) - 1)
    return (
        numbered.join(starts, [group, "_run"])
        .withColumn(slot, (F.col("_start") + F.col("_at")).cast("long"))
        .drop("_run", "_start", "_at")
    )


def shard_documents(docs: DataFrame, weights: list[float], key: str = "doc_id") -> DataFrame:
    """``docs`` with the column ``shard`` (replaced if present), decided by ``key`` and ``weights`` alone."""
    return docs.withColumn("shard", rendezvous(key, weights))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = shard_documents(docs, [1.0] * shards).withColumn("grown_shard", rendezvous("doc_id", [1.0] * (shards + 1)))
    slotted = with_slots(stored(placed), "shard", ["doc_id", "text_crc32", "size"])
    return slotted.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
