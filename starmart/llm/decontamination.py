"""Benchmark passages in documents, found by latent semantic retrieval.

Passages and benchmark items are TF-IDF vectors of hashed words. A randomised SVD
of the passages, whose products are summed over all tasks, gives a latent space
with one unit of spread in every direction. Each word then has a short latent
vector, every window of a document is a sum of them, and windows with a high
cosine to an item are candidates. A candidate is confirmed by the longest common
subsequence of words, which allows for words that were changed, added or left
out; weaker matches must also hold the item's answer, its last sentence.
Items of a few words have no such vector to speak of and must occur word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import mix, slices, small_batches, sum_over_tasks, word_hashes
from starmart.sources.tables import read_table

FEATURES = 4096
RANK = 64
#: Words in a step between windows; items with fewer words are searched as they are.
STEP = 8
#: Words of a passage from which the latent space is fitted.
PASSAGE = 32
#: Benchmark items compared with the documents at once.
ITEMS = 2000

LEAK = "struct<item_id:long,overlap:double,answered:boolean>"
LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("overlap", pa.float64()), ("answered", pa.bool_())]))


def _columns(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(FEATURES - 1)).astype(np.int64)


def _word_weights(texts: DataFrame) -> np.ndarray:
    """Inverse frequency of every feature among the words of all texts."""

    def count(batches):
        total = np.zeros(FEATURES, np.int64)
        for batch in slices(batches):
            total += np.bincount(_columns(word_hashes(batch.column("text"))[0]), minlength=FEATURES)
        return total

    found = sum_over_tasks(texts, count, np.zeros(FEATURES, np.int64))
    return np.log1p(found.sum() / (found + 1.0))


def _projected(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray, directions: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All passages, a block at a time: features, weighted sum of their ``directions`` and squared length."""
    # The last passage of a slice is filled up with a feature that weighs nothing.
    squares = np.append(weights**2, 0.0)
    weighted = np.zeros((FEATURES + 1, directions.shape[1]), np.float32)
    weighted[:FEATURES] = directions * weights[:, None]
    for batch in slices(batches):
        columns = _columns(word_hashes(batch.column("text"))[0])
        columns = np.append(columns, np.full(-len(columns) % PASSAGE, FEATURES)).reshape(-1, PASSAGE)
        for i in range(0, len(columns), 1024):
            part = columns[i : i + 1024]
            places = np.ascontiguousarray(part.T.astype(np.int16))
            repeats = np.ones(places.shape, np.uint8)
            sums = weighted[part[:, 0]]
            for k in range(1, PASSAGE):
                same = places[k:] == places[:-k]
                repeats[k:] += same
                repeats[:-k] += same
                sums += weighted[part[:, k]]
            yield part, sums, (repeats.T * squares[part]).sum(axis=1)


def _spread(texts: DataFrame, weights: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The passages' matrix, transposed, times itself, times ``directions``."""
    shape = (directions.shape[1], FEATURES + 1)

    def multiply(batches):
        total = np.zeros(shape)
        for part, sums, squares in _projected(batches, weights, directions):
            for row, product in zip(total, (sums / squares[:, None]).T, strict=True):
                row += np.bincount(part.ravel(), np.repeat(product, PASSAGE), minlength=FEATURES + 1)
        return total

    return sum_over_tasks(texts, multiply, np.zeros(shape)).T[:FEATURES] * weights[:, None]


def _spread_within(texts: DataFrame, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The passages' matrix times ``basis``, transposed, times itself."""
    shape = (basis.shape[1], basis.shape[1])

    def multiply(batches):
        total = np.zeros(shape)
        for _, sums, squares in _projected(batches, weights, basis):
            inside = sums / np.sqrt(squares)[:, None]
            total += inside.T @ inside
        return total

    return sum_over_tasks(texts, multiply, np.zeros(shape))


def latent_words(docs: DataFrame) -> np.ndarray:
    """Latent vector of every feature, weighted: a row each.

    Word weights and the space, a randomised SVD of all passages, come from all ``docs``.
    """
    texts = docs.select("text").where("text IS NOT NULL")
    with small_batches(docs.sparkSession):
        weights = _word_weights(texts)
        start = np.random.default_rng(0).standard_normal((FEATURES, RANK))
        basis, _ = np.linalg.qr(_spread(texts, weights, start))
        sizes, turn = np.linalg.eigh(_spread_within(texts, weights, basis))
    scale = np.sqrt(np.maximum(sizes, 1e-6 * max(sizes.max(), 1e-9)))
    return ((basis @ turn / scale) * weights[:, None]).astype(np.float32)


def places_of(item: np.ndarray) -> dict[int, int]:
    """For every word hash of an item, the places where it stands, as bits."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    return places


def common_words(places: dict[int, int], length: int, words: np.ndarray, least: float = 0) -> int:
    """Longest common subsequence of an item of ``length`` words and ``words``; 0 if surely below ``least``."""
    known = [places[word] for word in words.tolist() if word in places]
    if len(known) < least:
        return 0
    full = row = (1 << int(length)) - 1
    for place in known:
        match = row & place
        row = (row + match | row - match) & full
    return length - row.bit_count()


def _holds(words: np.ndarray, part: np.ndarray) -> bool:
    """Whether ``part`` occurs in ``words`` without a gap."""
    n = len(part)
    return any(np.array_equal(words[i : i + n], part) for i in np.flatnonzero(words[: len(words) - n + 1] == part[0]))


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` words in a row."""
    count = max(0, len(words) - length + 1)
    runs = np.zeros(count, np.uint64)
    for i in range(length):
        runs = mix(runs + words[i : i + count])
    return runs


def _short(items: list, shortest: int) -> dict[int, dict[int, list[int]]]:
    """Items of ``shortest`` words or more, but fewer than ``STEP``: ids by number of words and hash."""
    hashes, bounds = word_hashes(pa.array([i.text or "" for i in items], pa.string()))
    found: dict[int, dict[int, list[int]]] = {}
    for item, start, end in zip(items, bounds, bounds[1:]):
        if max(shortest, 1) <= end - start < STEP:
            key = int(_runs(hashes[start:end], end - start)[0])
            found.setdefault(int(end - start), {}).setdefault(key, []).append(item.item_id)
    return found


def _holding(hashes: np.ndarray, bounds: np.ndarray, short: dict[int, dict[int, list[int]]]) -> Iterator[tuple[int, int]]:
    """Texts that hold a short item word by word, and its id."""
    for length, items in short.items():
        runs = _runs(hashes, length)
        at = np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64)))
        owner = np.searchsorted(bounds, at, "right") - 1
        inside = at + length <= bounds[owner + 1]
        for doc, key in zip(owner[inside].tolist(), runs[at[inside]].tolist(), strict=True):
            yield from ((doc, item_id) for item_id in items[key])


def _prepared(items: list, vectors: np.ndarray) -> list[tuple]:
    """Items by window width in steps: width, ids, unit latent vectors, words, answers and places."""
    texts = [i.text or "" for i in items]
    hashes, bounds = word_hashes(pa.array(texts, pa.string()))
    widths: dict[int, list] = {}
    for k, item in enumerate(items):
        words = hashes[bounds[k] : bounds[k + 1]]
        if len(words) < STEP:
            continue
        answer = re.split(r"(?<=[.?!])\s+|\n+", texts[k].strip())[-1]
        answer = word_hashes(pa.array([answer], pa.string()))[0]
        latent = vectors[_columns(words)].sum(axis=0)
        width = 2 ** max(0, round(np.log2(len(words) / STEP)))
        widths.setdefault(width, []).append((item.item_id, latent / max(np.linalg.norm(latent), 1e-9), words, answer, places_of(words)))
    return [(width, *map(list, zip(*found, strict=True))) for width, found in sorted(widths.items())]


def _shared(columns: np.ndarray, low: np.ndarray, high: np.ndarray, item: np.ndarray, words: list) -> np.ndarray:
    """At most how many words of each stretch ``low``..``high`` its item has too, by their features."""
    has = np.zeros((len(words), FEATURES), bool)
    for k, found in enumerate(words):
        has[k, _columns(found)] = True
    counts = np.zeros(len(item), np.int64)
    reach = np.arange(int((high - low).max(initial=0)))
    for i in range(0, len(item), 10_000):
        part = slice(i, i + 10_000)
        places = low[part, None] + reach
        inside = places < high[part, None]
        counts[part] = (has[item[part, None], columns[np.minimum(places, len(columns) - 1)]] & inside).sum(axis=1)
    return counts


def _leaks(
    texts: pa.Array, vectors: np.ndarray, groups: list[tuple], short: dict, cosine: float, overlap: float, weak: float
) -> list[dict[int, tuple[float, bool]]]:
    """Confirmed items of every text, best overlap first."""
    hashes, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    steps = -(-counts // STEP)
    found: list[dict] = [{} for _ in counts]
    if not len(hashes):
        return found
    for doc, item_id in _holding(hashes, bounds, short):
        found[doc][item_id] = (1.0, True)
    owner = np.repeat(np.arange(len(counts)), steps)
    first = np.cumsum(steps) - steps
    starts = bounds[:-1][owner] + (np.arange(len(owner)) - first[owner]) * STEP
    columns = _columns(hashes)
    padded = np.concatenate([vectors, np.zeros((1, RANK), np.float32)])
    sums = np.zeros((len(starts), RANK), np.float32)
    for place in range(STEP):
        at = starts + place
        inside = at < bounds[owner + 1]
        sums += padded[np.where(inside, columns[np.minimum(at, len(columns) - 1)], FEATURES)]
    # Rows are added up along contiguous memory, which is several times faster.
    along = np.cumsum(np.ascontiguousarray(sums.T), axis=1, dtype=np.float64)
    sums = np.concatenate([np.zeros((1, RANK)), np.ascontiguousarray(along.T)])
    last = (first + steps)[owner]
    every = np.arange(len(owner))
    inside = every - first[owner]
    for width, ids, latents, words, answers, places in groups:
        # Windows start at every quarter; a text's last one ends with it, and a short text is one window.
        whole = (every + width <= last) & (inside % (width // 4 or 1) == 0)
        begin = np.flatnonzero(whole | (inside == 0) | (every + width == last))
        end = np.minimum(begin + width, last[begin])
        windows = (sums[end] - sums[begin]).astype(np.float32)
        windows /= np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-9)
        at, item = np.nonzero(windows @ np.stack(latents).T >= cosine)
        reach = np.array([len(w) for w in words])[item]
        slack = STEP + reach // 2
        doc = owner[begin[at]]
        low = np.maximum(bounds[doc], starts[begin[at]] - slack)
        high = np.minimum(bounds[doc + 1], starts[begin[at]] + width * STEP + slack)
        likely = _shared(columns, low, high, item, words) >= weak * reach
        for doc, k, reach, low, high in zip(*(x[likely] for x in (doc, item, reach, low, high)), strict=True):
            if ids[k] in found[doc]:
                continue
            near = hashes[low:high]
            share = common_words(places[k], reach, near, weak * reach) / reach
            answered = bool(len(answers[k])) and share >= weak and _holds(near, answers[k])
            if share >= overlap or answered:
                found[doc][ids[k]] = (share, answered)
    return found


def _search(shared, *limits: float):
    """Column function that finds the leaks of texts, given broadcast word vectors and items."""

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            batch = pa.RecordBatch.from_arrays([texts], ["text"])
            found = [row for part in slices([batch]) for row in _leaks(part.column("text"), *shared.value, *limits)]
            yield pa.array(
                [[{"item_id": i, "overlap": s, "answered": a} for i, (s, a) in sorted(row.items())] for row in found],
                LEAKS,
            )

    return F.arrow_udf(find, f"array<{LEAK}>")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    cosine: float = 0.4,
    overlap: float = 0.7,
    weak: float = 0.55,
    shortest: int = 3,
) -> DataFrame:
    """Add ``leaks`` to ``docs``: the items of ``benchmark`` (``item_id, text``) that its whole ``text`` holds.

    Windows whose latent cosine to an item reaches ``cosine`` are compared word
    by word. An item leaks if the common subsequence covers the share ``overlap`` of
    its words, or the share ``weak`` and the text holds its last sentence. Each
    leak has ``item_id``, ``overlap`` and ``answered``. Null and empty texts have
    none. Items of fewer than ``STEP`` words leak only if a text holds exactly their
    words in a row, and those of fewer than ``shortest``, which any text may hold by
    chance, never. A column named ``leaks`` is replaced.
    """
    vectors = latent_words(docs)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL")
    items = items.orderBy("item_id", "text")
    leaks = []
    for start in range(0, items.count(), ITEMS):
        block = items.offset(start).limit(ITEMS).collect()
        shared = docs.sparkSession.sparkContext.broadcast((vectors, _prepared(block, vectors), _short(block, shortest)))
        leaks.append(_search(shared, cosine, overlap, weak)("text"))
    return docs.withColumn("leaks", F.concat(*leaks) if leaks else F.array().cast(f"array<{LEAK}>"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their own columns."""
    found = find_leaks(docs.select(F.struct("*").alias("row"), "text"), benchmark)
    return found.where(F.size("leaks") == 0).select("row.*")


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the share of its words found."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
