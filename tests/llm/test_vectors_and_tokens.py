"""Vector search and clustering against brute force, and tokens against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import bpe, hard_negatives, vector_cells
from starmart.llm.hard_negatives import mine_hard_negatives
from starmart.llm.vector_cells import cluster_vectors


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_VOCABULARY)


@pytest.fixture(scope="module")
def library():
    library = Tokenizer.from_file(vocabulary())
    library.no_truncation()
    library.no_padding()
    return library


def vectors(spark, count, size, more=()):
    """Made-up vectors near a few centres, a third of them equal; ``more`` are further rows."""
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(6, size))
    rows = [
        (i, int(rng.integers(4)), [float(x) for x in (centres[0] if i % 3 == 0 else centres[i % 6] + rng.normal(0, 0.1, size)) / 4])
        for i in range(count)
    ]
    odd = [(9001, 1, None), (9002, 1, [None] + [0.1] * (size - 1)), (9003, 2, [float("nan")] * size),
           (9004, 2, [float("inf")] * size), (9006, None, [0.5] * size), *more]
    schema = "vec_id long, label int, embedding array<double>, score string, parts string, cluster string"
    return rows, spark.createDataFrame([(*r, "x", "x", "x") for r in rows + odd], schema)


def whole(vector):
    return [int(np.floor(256 * x)) for x in vector]


@pytest.mark.parametrize("group,rows", [(4096, 4096), (3, 300)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, group, rows):
    monkeypatch.setattr(hard_negatives, "GROUP", group)
    monkeypatch.setattr(hard_negatives, "ROWS", rows)
    known, table = vectors(spark, 1500, 8)
    known = [(i, label, whole(v)) for i, label, v in known]
    expected = set()
    for a, label, vector in known[::100]:
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in known if i != a)
        positives = [(-s, i) for s, i, other in scored if other == label][:5]
        for best, positive in positives:
            fits = [(i, -s) for s, i, other in scored if other != label and 30 * best <= -100 * s <= 90 * best][:10]
            expected |= {(a, positive, rank, i, best, s) for rank, (i, s) in enumerate(fits, 1)}
    found = mine_hard_negatives(table, (F.col("vec_id") % 100 == 0) & (F.col("vec_id") < 9000)).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_pruned_scores_lose_no_needed_vector():
    rng = np.random.default_rng(5)
    directions = [rng.normal(size=(n, 6)) for n in (3000, 40)]
    vectors, anchors = (np.round(1000 * d / np.linalg.norm(d, axis=1, keepdims=True)) for d in directions)
    bucket = hard_negatives.Bucket(np.arange(3000), np.zeros(3000), vectors)
    exact = anchors @ vectors.T
    needed = np.sort(exact, axis=1)[:, -10]
    found = bucket.scores(anchors, needed)
    assert np.isinf(found).mean() > 0.5
    assert (found[exact >= needed[:, None]] == exact[exact >= needed[:, None]]).all()


def test_clusters_equal_brute_force(spark):
    known, table = vectors(spark, 900, 16, more=[(9007, 1, [0.5] * 15), (9008, 1, [])])
    known += [(9006, None, [0.5] * 16)]
    ids, points = [r[0] for r in known], np.array([whole(r[2]) for r in known])
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    centroids = points[order[:12]]
    for step in range(4):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        placed = distances.argmin(axis=1)
        if step < 3:
            centroids = np.array([
                points[placed == k].sum(axis=0) // (placed == k).sum() if (placed == k).any() else c
                for k, c in enumerate(centroids)
            ])
    for bits in (3, 8):
        found = cluster_vectors(table, 12, rounds=3, size=16, bits=bits).collect()
        assert {(r.vec_id, r.cluster, r.distance) for r in found} == set(zip(ids, placed.tolist(), distances.min(axis=1).tolist()))
        assert {r.inertia for r in found} == {int(distances.min(axis=1).sum())}
        digests = {r.cluster: r.centroid_sha256 for r in found}
        assert all(d == hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest() for k, d in digests.items())


def test_no_vectors(spark):
    _, table = vectors(spark, 3, 8)
    empty = table.where("vec_id > 9004 AND label IS NOT NULL")
    assert mine_hard_negatives(empty, F.col("vec_id") > 0).count() == 0
    assert cluster_vectors(empty, 5, size=8).count() == 0
    assert cluster_vectors(table, 5, size=8).select("vec_id").distinct().count() == 4


def test_tokens_equal_the_library(spark, library):
    rng = random.Random(7)
    marks = [" ", "́", "\x85", " ", "<|endoftext|>", "\n", "'s"]
    texts = [None, "", " \t", "a" * 4000, "ΑΣ don't é 日本 😀", "<|endoftext|<|endoftext|>>", "x" + "</w>" * 3]
    texts += ["".join(rng.choice("etaoinshr") for _ in range(3000)), " ".join(["of the"] * 30_000)]
    for _ in range(400):
        texts.append("".join(
            rng.choice([chr(rng.randrange(33, 127)), chr(rng.randrange(0x250)), chr(rng.randrange(0xD800)), *marks])
            for _ in range(rng.randrange(60))))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    coded = docs.select("doc_id", bpe.encode("text", vocabulary()).alias("tokens"))
    rows = coded.select("doc_id", "tokens", bpe.decode("tokens", vocabulary()).alias("plain")).collect()
    both = docs.select("doc_id", bpe.encode_and_decode("text", vocabulary()).alias("coded")).select("doc_id", "coded.*")
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, rows))
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.tokens, "<u4").tolist() == ids
        assert r.plain == library.decode(ids, skip_special_tokens=False)
