"""Mixing sources by temperature.

Each source's share of all tokens is raised to an exponent and normalised: 1
keeps the natural shares, 0 makes all sources equal. The exponent is the flattest
one that keeps a limit on repetition, or one that meets a target entropy. The
weights are realised on a token budget: each source is dealt into parts, and
passes over it, each a new permutation of the parts, run until its share of the
budget is spent. A record's place in its source's run gives its block of the mix,
so every block holds all sources in about the target proportions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.session import broadcast_if_small
from starmart.sources.tables import read_table

#: Parts of a source; a budget is met to within one of them.
PARTS = 256
#: Exponents tried per pass over the source totals: one pass does five halvings.
POINTS = 31


def _raised(exponent: Column) -> Column:
    """A source's share of all tokens, raised."""
    return F.pow(F.col("tokens") / F.col("total"), exponent)


def _entropy(exponent: Column) -> Column:
    """Entropy of the normalised weights, as a share of the largest possible one."""
    raised = _raised(exponent)
    total = F.sum(raised)
    return (F.log(total) - F.sum(raised * F.log(raised)) / total) / F.greatest(F.log(F.count(F.lit(1))), F.lit(1e-12))


def _repetition(exponent: Column) -> Column:
    """Passes over the most repeated source when the least repeated one is read once."""
    passes = _raised(exponent - 1)
    return F.max(passes) / F.min(passes)


def mixing_exponent(sources: DataFrame, entropy: float | None = None, repetition: float | None = None) -> float:
    """The exponent in 0..1 that meets the target, by bisection over ``sources`` (``tokens``, ``total``).

    With ``repetition``: the smallest exponent whose most repeated source is read
    at most that many times. With ``entropy`` (0 to 1): the largest exponent
    whose weights have at least that share of the largest entropy. If even an end of
    the range misses the target, that end is the answer.
    """
    if (entropy is None) == (repetition is None):
        raise ValueError("give either entropy or repetition")
    measure, target = (_entropy, entropy) if repetition is None else (_repetition, repetition)
    if sources.isEmpty():
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(6):
        points = [low + (high - low) * i / (POINTS + 1) for i in range(POINTS + 2)]
        tried = sources.withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(POINTS + 1))))
        tried = tried.withColumn("exponent", F.lit(low) + (high - low) * F.col("at") / (POINTS + 1))
        # Both measures fall as the exponent grows.
        values = tried.groupBy("at").agg(measure(F.col("exponent")).alias("value"))
        above = values.where(F.col("value") > target).agg(F.coalesce(F.max("at"), F.lit(0))).first()[0]
        low, high = points[above], points[min(above + 1, POINTS + 1)]
    return low if repetition is None else high


def mix_sources(docs: DataFrame, entropy: float | None = None, repetition: float | None = None, blocks: int = 64) -> DataFrame:
    """``docs`` repeated by source to temperature weights, with ``pass`` and ``block`` added.

    Needs ``doc_id``, ``source`` and ``text``. The budget is the smallest one on
    which every source is read at least once, so no record is lost. ``pass``
    counts a record's repetitions from 0; ``block`` (0 to ``blocks`` - 1) is its place
    in the mix, to be shuffled within. A null source counts as the source ``''``;
    tokens are words plus one, so empty texts take part. Columns named ``pass``
    and ``block`` are replaced.
    """
    source = F.coalesce("source", F.lit(""))
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(PARTS)).cast("int")
    words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)) + 1
    parts = stored(
        docs.select(source.alias("_source"), part.alias("_part"), words.cast("long").alias("tokens"))
        .groupBy("_source", "_part").agg(F.sum("tokens").alias("tokens"))
    )
    total = parts.agg(F.sum("tokens")).first()[0] or 1
    totals = stored(
        parts.groupBy("_source").agg(F.sum("tokens").alias("tokens")).withColumn("total", F.lit(total))
    )
    exponent = mixing_exponent(totals, entropy, repetition)

    passes = _raised(F.lit(exponent - 1))
    least = totals.agg(F.min(passes)).first()[0] or 1.0
    runs = totals.select("_source", F.col("tokens").alias("_size"), (passes / F.lit(least)).alias("_passes"))
    dealt = parts.join(runs, "_source").withColumn(
        "pass", F.explode(F.sequence(F.lit(0), (F.ceil(F.col("_passes") - 1e-9) - 1).cast("int")))
    )
    before = Window.partitionBy("_source", "pass").orderBy(F.xxhash64("_part", "pass"), "_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    place = F.col("pass") + F.coalesce(F.sum("tokens").over(before), F.lit(0)) / F.col("_size")
    schedule = stored(
        dealt.withColumn("_place", place).where("_place < _passes")
        .withColumn("block", F.floor(F.col("_place") / F.col("_passes") * blocks).cast("int"))
        .groupBy("_source", "_part").agg(F.sort_array(F.collect_list(F.struct("pass", "block"))).alias("_reads"))
    )
    keyed = docs.drop("pass", "block").withColumns({"_source": source, "_part": part})
    return (
        keyed.join(broadcast_if_small(schedule), ["_source", "_part"])
        .withColumn("_read", F.explode("_reads"))
        .withColumns({"pass": F.col("_read.pass"), "block": F.col("_read.block")})
        .drop("_source", "_part", "_reads", "_read")
    )


def source_mix(spark: SparkSession, tables_dir: str, repetition: float = 1.5) -> DataFrame:
    """Passes and blocks of every document in a mix that reads no source more than ``repetition`` times."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, repetition=repetition).select("doc_id", "source", "pass", "block")
