"""Fingerprints that stay alike under edits.

A shared random walk embeds a text: at every step the current character is
written down, and a random bit, fixed for that step and character, tells whether
to go on to the next one. Texts a few edits apart fall into step again soon after
each edit, so their edit distance becomes a Hamming distance. Each text is walked
in one run from its start to its end, with one jump for all steps at a character,
and many texts walk at once.

A fingerprint samples the embedding in fixed slots. Each slot has a fixed list of
positions and takes the last one inside the text, so texts of similar length are
sampled at the same places. Bands of slots propose near duplicates, and the share
of equal slots verifies them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import mix, slices
from starmart.llm.storage import stored
from starmart.operators.components import connected_components

#: Steps after which the random bits repeat; a power of two.
PERIOD = 4096
#: Texts from which walking them together is faster than one by one.
TOGETHER = 24
SLOTS = 64
#: Slots that must be equal for two texts to meet in a band.
BAND = 4

_RANDOM = np.random.Generator(np.random.PCG64(20240501))
#: For each step and hashed character: go on (1) or stay (0). Hash 0 is the end of a text.
_MOVES = _RANDOM.integers(0, 2, (PERIOD, 256), np.uint8)


def _jumps() -> list[bytes]:
    """For each hashed character and step: steps until the walk has left the character."""
    jumps = np.ones((PERIOD, 256), np.int64)
    for step in range(2 * PERIOD - 1, -1, -1):
        now, then = step % PERIOD, (step + 1) % PERIOD
        jumps[now] = np.where(_MOVES[now] == 1, 1, jumps[then] + 1)
    return [column.astype(np.uint8).tobytes() for column in jumps.T]


_JUMPS = _jumps()
_JUMP_TABLE = np.frombuffer(b"".join(_JUMPS), np.uint8)


def _positions() -> list[np.ndarray]:
    """Per slot, rising positions of which the last one below any length is uniform below it."""
    slots = []
    for _ in range(SLOTS):
        found = [0]
        while found[-1] < 1 << 40:
            found.append(int((found[-1] + 1) / (1 - _RANDOM.random())) + 0)
        slots.append(np.unique(np.array(found)))
    return slots


_SLOT_POSITIONS = _positions()


def _walk(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each hashed character of all texts, the step at which its text's walk has left it."""
    left = np.zeros(len(codes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    at, steps = starts[order], np.zeros(len(order), np.int64)
    shared = int(sizes[order[TOGETHER - 1]]) if len(order) >= TOGETHER else 0
    rows = codes.astype(np.int64) * PERIOD
    active = np.searchsorted(-sizes[order], -np.arange(shared), "left")  # texts with characters left
    for i, n in enumerate(active.tolist()):
        here = at[:n] + i
        steps[:n] += _JUMP_TABLE[rows[here] + (steps[:n] & (PERIOD - 1))]
        left[here] = steps[:n]
    for k in range(min(TOGETHER, len(order))):
        start, end, step = int(at[k]) + shared, int(at[k] + sizes[order[k]]), int(steps[k])
        left[start:end] = [step := step + _JUMPS[c][step & (PERIOD - 1)] for c in codes[start:end].tobytes()]
    return left


def fingerprints_of(texts: pa.Array) -> list[str]:
    """Fingerprint of every text, in hexadecimal: two digits per slot. Null is an empty text."""
    plain = [t or "" for t in texts.to_pylist()]
    sizes = np.array([len(t) for t in plain], np.int64)
    points = np.frombuffer("".join(plain).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    codes = (mix(points) % np.uint64(255) + np.uint64(1)).astype(np.uint8)
    places = np.stack([p[np.maximum(np.searchsorted(p, 2 * sizes) - 1, 0)] for p in _SLOT_POSITIONS], axis=1)
    seen = np.zeros((len(plain), SLOTS, 4), np.uint64)
    starts = np.cumsum(sizes) - sizes
    left = _walk(codes, starts, sizes)
    for i in np.flatnonzero(sizes):
        own = slice(starts[i], starts[i] + sizes[i])
        at = np.searchsorted(left[own], places[i][:, None] + np.arange(4), "right")
        seen[i] = np.append(codes[own], np.uint8(0))[at]
    run = np.zeros((len(plain), SLOTS), np.uint64)
    for i in range(4):
        run = mix(run * np.uint64(257) + seen[:, :, i])
    slots = (run & np.uint64(255)).astype(np.uint8)
    slots[sizes == 0] = 0
    return [row.tobytes().hex() for row in slots]


def _fingerprint(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        found = [f for part in slices([batch]) for f in fingerprints_of(part.column("text"))]
        yield pd.Series(found, dtype="object")


def fingerprint(text: str | Column) -> Column:
    """Fingerprint of a whole text; equal texts have equal ones, and null is like an empty text."""
    return F.pandas_udf(_fingerprint, "string")(text)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of slots, 0 to 1, in which two fingerprints agree."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    same = [(F.substring(a, 2 * i + 1, 2) == F.substring(b, 2 * i + 1, 2)).cast("int") for i in range(SLOTS)]
    return sum(same[1:], same[0]) / F.lit(float(SLOTS))


def _slots(fingerprint: str) -> Column:
    """Slots of a fingerprint as an array of numbers."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(2 * SLOTS), F.lit(2)),
        lambda i: F.conv(F.substring(fingerprint, i, F.lit(2)), 16, 10).cast("smallint"),
    )


def _alike(a: str, b: str, least: float) -> Column:
    """Whether two arrays of slots have a ``likeness`` of ``least``; quicker on many pairs than text."""
    same = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    return F.aggregate(same, F.lit(0), lambda n, one: n + one) / F.lit(float(SLOTS)) >= least


def edit_classes(rows: DataFrame, least: float = 0.8) -> DataFrame:
    """Classes of alike ``fingerprint`` values: ``fingerprint, class_id``, one row per distinct value.

    Values that agree in a whole band are linked if at least ``least`` of all slots
    agree. They are first compared with the smallest value of the band; only those
    that this leaves in different classes are compared with each other.
    ``class_id`` is the smallest fingerprint of the class.
    """
    values = rows.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
    # Bands and pairs hold numbers; slots are fetched only for pairs that met.
    values = stored(values.withColumns({"id": F.monotonically_increasing_id(), "slots": _slots("fingerprint")}))
    bands = F.array(*(
        F.xxhash64(F.lit(i), F.substring("fingerprint", 2 * i + 1, 2 * BAND)) for i in range(0, SLOTS, BAND)
    ))
    met = values.select("id", F.explode(bands).alias("band"))
    first = met.groupBy("band").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("pivot < last")
    met = stored(met.join(first.select("band", "pivot"), "band"))

    prints = [values.select(F.col("id").alias(x), F.col("slots").alias(f"_{x}")) for x in ("a", "b")]
    pivots = met.where("id != pivot").groupBy(F.col("id").alias("a")).agg(F.collect_set("pivot").alias("pivots"))
    pairs = pivots.join(prints[0], "a").withColumn("b", F.explode("pivots")).join(prints[1], "b")
    links = stored(pairs.where(_alike("_a", "_b", least)).select("a", "b"))
    classes = connected_components(links)

    placed = met.join(classes, met["id"] == classes["node"], "left")
    placed = placed.select("band", "id", F.coalesce("component", "id").alias("class"))
    sizes = placed.groupBy("band", "class").agg(F.count(F.lit(1)).alias("n"))
    several = sizes.groupBy("band").agg(F.max(F.struct("n", "class")).alias("most"), F.count(F.lit(1)).alias("n"))
    unsettled = placed.join(several.where("n > 1").select("band", F.col("most.class").alias("main")), "band")
    unsettled = stored(unsettled.join(values.select("id", "slots"), "id"))
    # One of two values in different classes is outside the band's largest class.
    x, y = unsettled.where("class != main").alias("x"), unsettled.alias("y")
    across = x.join(y, F.col("x.band") == F.col("y.band")).where("x.class != y.class")
    across = across.where("y.class = y.main OR x.id < y.id")
    across = across.where(_alike("x.slots", "y.slots", least))
    # Only classes are linked now: far fewer nodes than values.
    more = stored(across.select(F.col("x.class").alias("a"), F.col("y.class").alias("b")).distinct())
    placed = values.join(classes, values["id"] == classes["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("class"))
    if not more.isEmpty():
        merged = connected_components(more).withColumnRenamed("node", "class")
        placed = placed.join(merged, "class", "left").select(
            "fingerprint", F.coalesce("component", "class").alias("class"))
    names = placed.groupBy("class").agg(F.min("fingerprint").alias("class_id"))
    return placed.join(names, "class").select("fingerprint", "class_id")
