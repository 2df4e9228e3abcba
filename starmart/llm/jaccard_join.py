"""Near-duplicate classes: a T-occurrence similarity join on word shingles.

Two texts are linked when the Jaccard similarity of their shingle sets reaches
a threshold, so they must share at least T shingles. The search follows the
DivideSkip scheme. Every shingle has an inverted list of the texts holding it:

* A text's shingles are split into its short lists and its T - 1 longest ones.
  A partner must occur in at least one short list, since the long ones alone
  cannot reach T. Only short lists are merged, by Spark's external sorted merge.
* The long lists are never built. A candidate is probed for the remaining
  shingles by binary search in its own sorted set, and kept if the overlap
  reaches T. Whole sets are large, so a pair gets there only if its sketches, about
  one bit per shingle, do not already show that too many shingles differ.

Large groups of near copies cost no pairwise work: members are first compared
with one pivot per list, linked texts are contracted to components, and only
lists that still hold several components are paired. The resulting components
are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import mix, slices, small_batches, sum_over_tasks, word_hashes
from starmart.llm.storage import stored
from starmart.operators.components import connected_components
from starmart.session import broadcast_if_small
from starmart.sources.tables import read_table

#: Shingles are counted in this many buckets to tell long lists from short ones.
COUNT_BITS = 18


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's sorted set of hashed shingles; a text with fewer words is one shingle."""
    hashes, bounds = word_hashes(texts)
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        rolled = mix(rolled + hashes[i : i + len(rolled)])
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= words:
            yield np.unique(rolled[start : end - words + 1])
        elif end > start:
            whole = np.zeros(1, np.uint64)
            for h in hashes[start:end]:
                whole = mix(whole + h)
            yield mix(whole + np.uint64(end - start))
        else:
            yield np.zeros(0, np.uint64)


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def sketch(shingles: np.ndarray) -> bytes:
    """For each of about ``len(shingles)`` buckets, whether it holds an odd number of the shingles."""
    size = 1 << max(6, (len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """At least how many shingles stand in only one of two sets, given their sketches.

    A shingle in one set only changes one bucket's parity, so no more buckets than such shingles differ.
    """
    size = 8 * min(len(x), len(y))
    short, long = (int.from_bytes(part, "little") for part in sorted((x, y), key=len))
    width = 8 * max(len(x), len(y))
    while width > size:
        width //= 2
        long = (long >> width) ^ (long & ((1 << width) - 1))
    return (short ^ long).bit_count()


def _list_lengths(texts: DataFrame, words: int) -> np.ndarray:
    """How many texts hold a shingle of each bucket, over all texts."""

    def count(batches):
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in slices(batches):
            found = np.concatenate(list(shingle_sets(batch.column("text"), words)))
            total += np.bincount(_buckets(found), minlength=len(total))
        return total

    return sum_over_tasks(texts.select("text"), count, np.zeros(1 << COUNT_BITS, np.int64))


def _short_lists(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Per text: set size, digest and sketch, and the shingles of its short lists, rarest first.

    The first ``n_least`` of them suffice to meet any partner of at least the
    text's own size.
    """
    lengths = texts.sparkSession.sparkContext.broadcast(_list_lengths(texts, words))

    def split(batches):
        for batch in slices(batches):
            sizes, digests, sketches, short, least = [], [], [], [], []
            for found in shingle_sets(batch.column("text"), words):
                n = len(found)
                order = np.argsort(lengths.value[_buckets(found)], kind="stable")
                sizes.append(n)
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=12).digest() if n else None)
                sketches.append(sketch(found))
                short.append(found[order[: n + (-percent * n // 100) + 1 if n else 0]].view(np.int64))
                least.append(n + (-2 * percent * n // (100 + percent)) + 1 if n else 0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()), pa.array(sketches, pa.binary()),
                    pa.array(short, pa.list_(pa.int64())), pa.array(least, pa.int64()),
                ],
                ["doc_id", "text_key", "n_shingles", "digest", "sketch", "short", "n_least"],
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        split,
        f"doc_id {kind}, text_key binary, n_shingles long, digest binary, sketch binary, short array<long>, n_least long",
    )


def _whole_sets(texts: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The sorted shingle sets of ``nodes`` (``node, doc_id, text_key``), computed from one row of each."""

    def sets(batches):
        for batch in slices(batches):
            found = [s.view(np.int64) for s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(found, pa.list_(pa.int64()))], ["node", "shingles"]
            )

    chosen = broadcast_if_small(stored(nodes.withColumnRenamed("doc_id", "_id")))
    same = (texts["text_key"] == chosen["text_key"]) & texts["doc_id"].eqNullSafe(chosen["_id"])
    return texts.join(chosen, same).select("node", "text").mapInArrow(
        sets, "node long, shingles array<long>"
    ).dropDuplicates(["node"])


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Drop the pairs ``(a, b)`` whose sketches (``node, n, sketch``) rule out that they reach the threshold."""

    def compare(batches):
        for batch in batches:
            sizes = (batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()).tolist()
            sketched = zip(sizes, batch.column("left").to_pylist(), batch.column("right").to_pylist(), strict=True)
            keep = [(n - least_difference(x, y)) * (100 + percent) >= 2 * n * percent for n, x, y in sketched]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sketches.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("left"))
    right = sketches.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("right"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(compare, "a long, b long")


def _probe(
    pairs: DataFrame, sketches: DataFrame, texts: DataFrame, nodes: DataFrame, words: int, percent: int
) -> DataFrame:
    """Keep the pairs ``(a, b)`` whose overlap, found by binary search, reaches the threshold."""

    def probe(batches):
        for batch in batches:
            left, right = batch.column("left"), batch.column("right")
            keep = []
            for i in range(batch.num_rows):
                x, y = left[i].values.to_numpy().view(np.uint64), right[i].values.to_numpy().view(np.uint64)
                x, y = (x, y) if len(x) <= len(y) else (y, x)
                at = np.searchsorted(y, x)
                common = int(np.count_nonzero(y[np.minimum(at, len(y) - 1)] == x))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(_possible(pairs, sketches, percent))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = stored(_whole_sets(texts, nodes.join(wanted, "node", "left_semi"), words))
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(
        probe, "a long, b long"
    )


def jaccard_classes(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Class of near duplicates of every row of ``docs`` (columns ``doc_id`` and ``text``).

    Texts whose sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100 are linked; classes are the connected components.
    Returns ``doc_id, text_key, n_shingles, component_id, class_key``, one row per
    input row; ``component_id`` is the smallest ``doc_id`` of the class,
    ``text_key`` the text's MD5 digest. A null or wordless text has no shingles, is
    a class of its own and has a null ``class_key``. Rows that repeat a ``doc_id``
    count by their text. Other columns are ignored.
    """
    # Rows hold whole shingle sets. All steps in Python are run and stored before this returns.
    with small_batches(docs.sparkSession):
        return _classes(docs, words, percent)


def _classes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    text_key = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    texts = docs.select("doc_id", "text", text_key.alias("text_key"))
    rows = _short_lists(texts, words, percent)
    # Equal sets are one node, numbered by its first row: the lists then hold short numbers, not digests.
    rows = stored(rows.withColumn("row_no", F.monotonically_increasing_id()))
    full = rows.where("digest IS NOT NULL")
    sketches = rows.select(F.col("row_no").alias("node"), F.col("n_shingles").alias("n"), "sketch")
    one_row = full.groupBy("digest").agg(F.min("row_no").alias("node"), F.min(F.struct("doc_id", "text_key")).alias("row"))
    numbers, one_row = one_row.select("digest", "node"), one_row.select("node", "row.*")
    members = full.groupBy("digest").agg(
        F.min("row_no").alias("node"), F.first("n_shingles").alias("n"), F.first("n_least").alias("n_least"),
        F.first("short").alias("short"),
    ).select("node", "n", "n_least", F.posexplode("short").alias("at", "shingle"))
    one_list = Window.partitionBy("shingle")
    lists = stored(
        members.select("shingle", "node", "n", "at", (F.col("at") < F.col("n_least")).alias("least"))
        .withColumn("first", F.min("node").over(one_list))
        .withColumn("last", F.max("node").over(one_list))
        .where("first < last")
        .drop("first", "last")
    )
    # The text that most near copies stem from shares most of its short lists, so it is the best pivot.
    shared = lists.groupBy("node").agg(F.count(F.lit(1)).alias("lists"))
    central = lists.join(shared, "node").withColumn("pivot", F.max(F.struct("lists", "node", "n")).over(one_list))
    alike = F.least("n", "pivot.n") * 100 >= F.greatest("n", "pivot.n") * percent
    to_pivot = central.where("node != pivot.node").where(alike).select(
        F.col("node").alias("a"), F.col("pivot.node").alias("b")
    )
    links = stored(_probe(to_pivot.distinct(), sketches, texts, one_row, words, percent))
    classes = connected_components(links)

    placed = lists.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    unsettled = stored(
        placed.withColumn("low", F.min("component").over(one_list))
        .withColumn("high", F.max("component").over(one_list))
        .where("low < high")
        .select("shingle", "node", "n", "at", "least", "component")
    )
    # Up to their first common shingle two texts share nothing, so what is left of both must reach T.
    left = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))
    x, y = unsettled.where("least").alias("x"), unsettled.alias("y")
    across = (
        x.join(y, F.col("x.shingle") == F.col("y.shingle"))
        .where("x.component != y.component AND x.n <= y.n")
        .where(F.col("x.n") * 100 >= F.col("y.n") * percent)
        .where(left * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent)
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        .distinct()
    )
    more = stored(_probe(across, sketches, texts, one_row, words, percent))
    if not more.isEmpty():
        classes = connected_components(links.unionByName(more))

    classed = rows.select("doc_id", "text_key", "n_shingles", "digest").join(numbers, "digest", "left")
    classed = classed.join(classes, "node", "left")
    classed = classed.withColumn("class_key", F.coalesce("component", "node"))
    smallest = classed.where("class_key IS NOT NULL").groupBy("class_key").agg(F.min("doc_id").alias("component_id"))
    return classed.join(smallest, "class_key", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "class_key"
    )


def one_per_class(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: the one with the smallest ``doc_id``.

    Rows without words all stay; rows that repeat both ``doc_id`` and ``text`` count as
    one. Columns are those of ``docs``.
    """

    def row_key(text_key):
        return F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.lit(" "), F.hex(text_key)))

    classes = jaccard_classes(docs, words, percent)
    first = classes.where("class_key IS NOT NULL").groupBy("class_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("kept")
    )
    kept = first.select("kept.*").unionByName(classes.where("class_key IS NULL").select("doc_id", "text_key"))
    keyed = docs.withColumn("_row", row_key(F.unhex(F.md5(F.coalesce("text", F.lit(""))))))
    kept = kept.select(row_key("text_key").alias("_row"))
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def shingle_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share at least 90 % of their three-word shingles."""
    classes = jaccard_classes(read_table(spark, tables_dir, "documents"), words=3, percent=90)
    return classes.select("doc_id", "n_shingles", "component_id")
