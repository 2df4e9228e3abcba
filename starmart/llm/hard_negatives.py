"""Hard negatives for training embeddings, found by pruning on single coordinates.

Vectors are searched in buckets of similar length. An anchor that still needs
inner products of at least some value can only find them at vectors that point
close enough to its own direction. This bounds the range in which each of the
vector's coordinates can lie; in every bucket, sorted lists of the coordinates
give the vectors in range. The ranges of the anchor's largest coordinates, its focus, are
intersected, and the vectors left are compared exactly. The needed value rises with
every better vector found. Where the ranges leave most of a bucket, as they do for
vectors without close neighbours, its anchors are compared with it all at once.

Anchors meet vectors in cells: one group of anchors and one bucket each. Anchors are
copied to all buckets and vectors to all groups of anchors, so a cell needs neither
all anchors nor all vectors, and streams its vectors in the order of their length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.vectors import matrix, whole_vectors

FOCUS = 5
#: Anchors of one group, and vectors compared with them at once, at most.
GROUP = 4096
ROWS = 4096
#: Requests whose scores are sifted at once.
REQUESTS = 512

FOUND = "anchor_id long, positive_id long, vec_id long, score long"


class Bucket:
    """Some vectors, with every coordinate of their directions in a sorted list."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.sqrt((vectors**2).sum(axis=1))
        self.longest = lengths.max()
        self.directions = vectors / np.maximum(lengths, 1)[:, None]
        self.order = self.directions.argsort(axis=0)
        self.lists = np.take_along_axis(self.directions, self.order, axis=0)

    def scores(self, anchors: np.ndarray, needed: np.ndarray) -> np.ndarray:
        """Inner products of ``anchors`` with all vectors; -inf where it is surely less than ``needed``."""
        found = np.full((len(anchors), len(self.ids)), -np.inf)
        lengths = np.sqrt((anchors**2).sum(axis=1))
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(needed > 0, needed / (lengths * self.longest), -1)
        angle = np.arccos(np.clip(cosine, -1, 1))
        directions = anchors / np.maximum(lengths, 1)[:, None]
        focus = np.argpartition(-np.abs(directions), min(FOCUS, directions.shape[1]) - 1, axis=1)[:, :FOCUS]
        own = np.arccos(np.clip(np.take_along_axis(directions, focus, axis=1), -1, 1))
        low = np.cos(np.minimum(own + angle[:, None], np.pi)) - 1e-9
        high = np.cos(np.maximum(own - angle[:, None], 0)) + 1e-9
        first, last = np.zeros_like(focus), np.zeros_like(focus)
        for d in np.unique(focus):
            here = focus == d
            first[here] = np.searchsorted(self.lists[:, d], low[here], "left")
            last[here] = np.searchsorted(self.lists[:, d], high[here], "right")
        possible = cosine <= 1 + 1e-9
        fewest = (last - first).argmin(axis=1)
        few = np.take_along_axis(last - first, fewest[:, None], axis=1)[:, 0] < len(self.ids) / 4
        together = np.flatnonzero(possible & ~few)
        found[together] = anchors[together] @ self.vectors.T
        for a in np.flatnonzero(possible & few):
            f = fewest[a]
            rows = self.order[first[a, f] : last[a, f], focus[a, f]]
            near = self.directions[rows[:, None], focus[a]]
            rows = rows[((near >= low[a]) & (near <= high[a])).all(axis=1)]
            found[a, rows] = self.vectors[rows] @ anchors[a]
        return found


class Search:
    """The best vectors for requests, each an anchor with a range of scores, from buckets seen so far."""

    def __init__(self, requests: pa.RecordBatch, size: int, same_label: bool, best: int):
        ids = requests.column("vec_id").to_numpy()
        self.anchor_ids, first, self.of = np.unique(ids, return_index=True, return_inverse=True)
        self.anchors = matrix(requests.column("parts"), size)[first]
        self.labels = requests.column("label").to_numpy()
        self.positives = requests.column("positive_id")
        self.low, self.high = (requests.column(c).to_numpy().astype(float) for c in ("low", "high"))
        self.same_label, self.best, self.size = same_label, best, size
        self.seen = 0
        self.found = [np.zeros(0, np.int64) for _ in range(3)]  # request, score, vector

    def add(self, vectors: pa.RecordBatch) -> None:
        start = 0
        while start < vectors.num_rows:
            # Small steps first: they raise the needed scores for all that follow.
            part = vectors.slice(start, min(ROWS, max(256, self.seen)))
            self._compare(Bucket(part.column("vec_id").to_numpy(), part.column("label").to_numpy(),
                                 matrix(part.column("parts"), self.size)))
            start += part.num_rows
            self.seen += part.num_rows

    def _compare(self, bucket: Bucket) -> None:
        needed = np.full(len(self.anchor_ids), np.inf)
        np.minimum.at(needed, self.of, self.low)
        scores = bucket.scores(self.anchors, needed)
        for start in range(0, len(self.of), REQUESTS):
            of = self.of[start : start + REQUESTS]
            own, part = self.anchor_ids[of][:, None], slice(start, start + REQUESTS)
            good = scores[of]
            good = (good >= self.low[part, None]) & (good <= self.high[part, None])
            request, row = np.nonzero(good)
            label = bucket.labels[row] == self.labels[part][request]
            fits = (label == self.same_label) & (bucket.ids[row] != own[request, 0])
            request, row = request[fits], row[fits]
            new = request + start, scores[of[request], row].astype(np.int64), bucket.ids[row]
            self.found = [np.concatenate(pair) for pair in zip(self.found, new)]
        request, score, vector = self.found
        order = np.lexsort((vector, -score, request))
        request = request[order]
        rank = np.arange(len(request)) - np.searchsorted(request, request)
        self.found = [column[order][rank < self.best] for column in self.found]
        last = rank[rank < self.best] == self.best - 1
        self.low[self.found[0][last]] = np.maximum(self.low[self.found[0][last]], self.found[1][last])

    def result(self) -> pa.RecordBatch:
        request, score, vector = self.found
        anchors = pa.array(self.anchor_ids[self.of[request]])
        return pa.RecordBatch.from_arrays(
            [anchors, self.positives.take(pa.array(request)), pa.array(vector), pa.array(score)],
            ["anchor_id", "positive_id", "vec_id", "score"],
        )


def _search(
    requests: DataFrame, vectors: DataFrame, borders: list[float], groups: int,
    size: int, same_label: bool, best: int,
) -> DataFrame:
    """The ``best`` vectors of every bucket for each request (``vec_id, label, parts, positive_id, low, high``)."""
    # Vectors exactly as long as a border may lie on either side, which spreads frequent lengths.
    lowest, highest = (
        F.size(F.filter(F.lit(borders), lambda b: test(b, F.col("length2")))) if borders else F.lit(0)
        for test in (lambda b, x: b < x, lambda b, x: b <= x)
    )
    bucket = (lowest + F.pmod(F.xxhash64("vec_id"), highest - lowest + 1)).cast("int")
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")
    numbers = F.sequence(F.lit(0), F.lit(len(borders)))
    rows = requests.withColumns({"group": group, "bucket": F.explode(numbers), "rank": F.lit(-math.inf)}).unionByName(
        vectors.withColumns({
            "bucket": bucket, "group": F.explode(F.sequence(F.lit(0), F.lit(groups - 1))), "rank": -F.col("length2"),
        }), allowMissingColumns=True,
    )
    cells = groups * (len(borders) + 1)
    rows = rows.repartition(cells, "group", "bucket").sortWithinPartitions("group", "bucket", "rank", "vec_id")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, waiting, search = None, [], None
        for batch in batches:
            keys = np.stack([
                batch.column("group").to_numpy(), batch.column("bucket").to_numpy(),
                np.isfinite(batch.column("rank").to_numpy()),
            ], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(keys)]):
                if start == stop:
                    continue
                part, key = batch.slice(start, stop - start), tuple(keys[start][:2])
                if key != cell:
                    if search:
                        yield search.result()
                    cell, waiting, search = key, [], None
                if not keys[start][2]:
                    waiting.append(part)
                elif waiting or search:
                    if not search:
                        search = Search(pa.concat_batches(waiting), size, same_label, best)
                        waiting = []
                    search.add(part)
        if search:
            yield search.result()

    return rows.mapInArrow(found, FOUND)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
    least: int = 30, most: int = 90,
) -> DataFrame:
    """Hard negatives from ``vectors`` (``vec_id, label, embedding``) for the rows where ``is_anchor`` holds.

    A row's score is the inner product of its vector with the anchor's, both as whole numbers
    (``floor(256 * x)``); higher scores come first, then smaller ids. An anchor's positives are its
    first ``positives`` other rows of the same label. For each of them, the first ``negatives`` rows of
    other labels whose score is from ``least`` to ``most`` percent of the positive's are returned:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without an id or a label, or with a null vector or a null or non-finite component, take no part.
    Rows that repeat an id all count, but none is a positive of its own id, and an anchor is
    searched once. Components missing at the end of a shorter vector are zero. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL")
    whole = stored(whole_vectors(rows.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), is_anchor.alias("is_anchor"), "embedding")))
    count, anchors, size = whole.agg(
        F.count(F.lit(1)), F.count_if("is_anchor"), F.max(F.octet_length("parts") / 4)).first()
    if not anchors or not size:
        return spark.createDataFrame([], RESULT)
    buckets, groups = math.ceil(math.sqrt(count / 1000)), math.ceil(anchors / GROUP)
    steps = [i / buckets for i in range(1, buckets)]
    borders = whole.agg(F.percentile_approx("length2", steps or [0.5])).first()[0] if steps else []
    shared = borders, groups, int(size)

    own = whole.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "parts")).alias("own"))
    own = own.select("vec_id", "own.*")
    whole = whole.select("vec_id", "label", "parts", "length2")
    anything = {"positive_id": F.lit(None).cast("long"), "low": F.lit(-math.inf), "high": F.lit(math.inf)}
    near = _search(own.withColumns(anything), whole, *shared, same_label=True, best=positives)
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = stored(near.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= positives).select(
        F.col("anchor_id").alias("vec_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))

    # 100 * score from least * positive to most * positive, as whole scores.
    requests = own.join(near, "vec_id").withColumns({
        "low": F.ceil(F.col("positive_score") * least / F.lit(100).cast("decimal(3,0)")).cast("double"),
        "high": F.floor(F.col("positive_score") * most / F.lit(100).cast("decimal(3,0)")).cast("double"),
    }).where("low <= high").drop("positive_score")
    far = _search(requests, whole, *shared, same_label=False, best=negatives)
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    far = far.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)
    scores = near.select(F.col("vec_id").alias("anchor_id"), "positive_id", "positive_score").distinct()
    return far.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

