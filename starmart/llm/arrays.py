"""Whole texts as numpy arrays: word hashes, letters, and sums over all tasks.

Texts are read straight from Arrow buffers in slices of a bounded number of
bytes, so a task's memory depends on its longest text, not on its row count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Working arrays take about 40 times as much, and a Python worker keeps that memory for its later tasks.
SLICE_BYTES = 1 << 18
#: Bytes in a piece of an array that is added up over all tasks.
PIECE_BYTES = 4096
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_POWERS: dict[str, np.ndarray] = {}
_LETTERS: list[np.ndarray] = []


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand at most ``rows`` rows at once to Python in jobs run inside the block, for wide rows."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", rows: int = 10_000, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of at most ``rows`` texts of about ``size`` bytes in all (one text at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            stop = min(stop, start + rows)
            yield batch.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and the offsets where each starts (one more than texts); null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on each other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(name: str, base: np.uint64, count: int) -> np.ndarray:
    if name not in _POWERS or len(_POWERS[name]) < count:
        steps = np.full(1 << max(12, count.bit_length()), base, np.uint64)
        steps[0] = 1
        _POWERS[name] = np.cumprod(steps)
    return _POWERS[name][:count]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z lower-cased, and each text's first word (one bound more than texts).

    Words are runs of characters other than space, tab and the line ends and
    feeds 0x0A to 0x0D.
    """
    data, bounds = utf8(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    upper = (data >= 65) & (data <= 90)
    low = data + upper.view(np.uint8) * np.uint8(32)
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    first = ~gap
    first[1:] &= gap[:-1]
    cuts = bounds[:-1][bounds[:-1] < len(data)]
    first[cuts] = ~gap[cuts]
    last = ~gap
    last[:-1] &= gap[1:]
    cuts = bounds[1:][bounds[1:] > 0] - 1
    last[cuts] = ~gap[cuts]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    sums = np.cumsum((low.astype(np.uint64) + np.uint64(1)) * _powers("up", _BASE, len(low)))
    words = sums[ends]
    words[starts > 0] -= sums[starts[starts > 0] - 1]
    words = mix(words * _powers("down", _BASE_INVERSE, len(low))[starts] + (ends - starts).astype(np.uint64))
    return words, np.searchsorted(starts, bounds)


def letter_grams(texts: pa.Array, features: int) -> np.ndarray:
    """Counts of hashed two- and three-letter runs: a row per text, ``features`` (a power of two) columns.

    Texts are lower-cased, and every run of other characters counts as one space.
    """
    lowered = [(t or "").lower() for t in texts.to_pylist()]
    lengths = np.array([len(t) for t in lowered], np.int64)
    codes = np.frombuffer("".join(t + "  " for t in lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(lowered)), lengths + 2)
    codes = np.where(_letters()[codes], codes, np.uint32(32))
    inner = np.ones(len(codes), bool)
    inner[1:] = (codes[1:] != 32) | (codes[:-1] != 32) | (owner[1:] != owner[:-1])
    codes, owner = np.append(codes[inner], [32, 32]).astype(np.uint64), owner[inner]
    two = codes[:-2] * np.uint64(0x1F123BB5) + codes[1:-1]
    three = two * np.uint64(0x2C1B3C6D) + codes[2:] + np.uint64(1)
    counts = np.zeros(len(lowered) * features, np.int64)
    for grams in (two, three):
        columns = (mix(grams) & np.uint64(features - 1)).astype(np.int64)
        counts += np.bincount((owner * features + columns)[codes[:-2] != 32], minlength=len(counts))
    return counts.reshape(len(lowered), features)


def _letters() -> np.ndarray:
    """Whether each code point is a letter; made once per process."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


def sum_over_tasks(
    rows: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], like: np.ndarray
) -> np.ndarray:
    """Add up one fixed-size array per task.

    The arrays are cut into pieces that Spark shuffles by their place, so each task
    adds up some places only, and the driver receives a single array. A task needs no
    more than one Python worker.
    """
    dtype, shape = like.dtype, like.shape
    size = PIECE_BYTES // dtype.itemsize

    def pieces(totals):
        return pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int64()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
            ["place", "total"],
        )

    def partial(batches):
        total = np.ascontiguousarray(count(batches), dtype).ravel()
        yield pieces({i: total[i : i + size] for i in range(0, len(total), size)})

    def add(batches):
        totals = {}
        for batch in batches:
            for place, part in zip(batch.column("place").to_pylist(), batch.column("total").to_pylist(), strict=True):
                part = np.frombuffer(part, dtype)
                totals[place] = totals[place] + part if place in totals else part
        yield pieces(totals)

    kind = "place long, total binary"
    total = np.zeros(like.size, dtype)
    for place, part in rows.mapInArrow(partial, kind).repartition("place").mapInArrow(add, kind).collect():
        total[place : place + size] = np.frombuffer(part, dtype)
    return total.reshape(shape)
