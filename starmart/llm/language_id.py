"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors of hashed letter n-grams with unit length. Each
language is described by a few cluster centroids, since one average would blur
its kinds of text. A text gets the language of the centroid with the highest
cosine, and is rejected when it is farther from that centroid than nearly all
texts of the language with about as many different n-grams are: the cosine of a
few words is low even in a known language, that of a long text only in another one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import letter_grams, slices, sum_over_tasks
from starmart.llm.storage import stored
from starmart.session import broadcast_if_small
from starmart.sources.tables import read_table

FEATURES = 4096
#: Rows a counting or scoring step turns into dense vectors at once, and their bytes of text.
ROWS = 256
TEXT_BYTES = 1 << 20
#: Texts are of one size if their numbers of different n-grams have equally many binary digits.
SIZES = FEATURES.bit_length() + 1


@dataclass
class LanguageModel:
    """Centroids with their languages, the usual lowest cosine of a text of each size, and feature weights."""

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    weights: np.ndarray


def _vectors(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    counts = np.sqrt(letter_grams(texts, FEATURES).astype(np.float32)) * weights
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def _sizes(vectors: np.ndarray) -> np.ndarray:
    return np.frexp(np.count_nonzero(vectors, axis=1))[1]


def _lowest(texts: list[str], centres: np.ndarray, weights: np.ndarray, rare: float) -> np.ndarray:
    """Cosine to the nearest centre that all but the share ``rare`` of the texts reach, for every size.

    The texts are also cut short at many lengths, so that all sizes are seen.
    """
    sizes, cosines = [], []
    for length in (*(1 << k for k in range(2, 12)), None):
        for i in range(0, len(texts), ROWS):
            vectors = _vectors(pa.array([t[:length] for t in texts[i : i + ROWS]], pa.string()), weights)
            sizes.append(_sizes(vectors))
            cosines.append((vectors @ centres.T).max(axis=1))
    size, cosine = np.concatenate(sizes), np.concatenate(cosines)
    seen = np.array([k for k in range(1, SIZES) if (size == k).any()])
    if not len(seen):
        return np.ones(SIZES)
    return np.interp(np.arange(SIZES), seen, [np.quantile(cosine[size == k], rare) for k in seen])


def _weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of every feature, over all given texts."""

    def count(batches):
        total = np.zeros(FEATURES + 1, np.int64)
        for batch in slices(batches, rows=ROWS, size=TEXT_BYTES):
            total[:-1] += np.count_nonzero(letter_grams(batch.column("text"), FEATURES), axis=0)
            total[-1] += batch.num_rows
        return total

    found = sum_over_tasks(texts.select("text"), count, np.zeros(FEATURES + 1, np.int64))
    return np.log((found[-1] + 1) / (found[:-1] + 1) + 1).astype(np.float32)


def fit_languages(labelled: DataFrame, clusters: int = 4, sample: int = 1000, rare: float = 0.01) -> LanguageModel:
    """Learn centroids from the columns ``text`` and ``lang``.

    Feature weights come from all rows. Centroids are fitted, one task per
    language, on at most ``sample`` distinct texts of each language, taken evenly
    by a hash of the text. The share ``rare`` of these texts may lie below the
    model's lowest cosines. Rows with a null language or no text are left out.
    """
    labelled = labelled.select("text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    weights = _weights(labelled)
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sizes = stored(labelled.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("n")))
    # Only the drawn texts are shuffled, each once however often it is repeated.
    drawn = labelled.join(broadcast_if_small(sizes), "lang").withColumn("draw", draw)
    drawn = drawn.where(F.col("draw") < 2 * sample / F.col("n")).select("lang", "text", "draw").distinct()
    first = Window.partitionBy("lang").orderBy("draw", "text")
    drawn = drawn.withColumn("at", F.row_number().over(first)).where(F.col("at") <= sample)

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["draw", "text"])
        parts = (_vectors(pa.array(rows["text"][i : i + ROWS]), weights) for i in range(0, len(rows), ROWS))
        vectors = np.concatenate([part[part.any(axis=1)] for part in parts])
        centres = vectors[np.linspace(0, len(vectors) - 1, min(clusters, len(vectors))).astype(int)]
        for _ in range(12 if len(vectors) else 0):
            nearest = np.argmax(vectors @ centres.T, axis=1)
            sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(len(centres))])
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(norms > 0, sums / np.maximum(norms, 1e-9), centres).astype(np.float32)
        least = _lowest(list(rows["text"]), centres, weights, rare).tolist() if len(centres) else []
        return pd.DataFrame(
            {"lang": rows["lang"].iloc[0], "centre": [c.tobytes() for c in centres], "least": [least] * len(centres)}
        )

    found = drawn.select("lang", "text", "draw").groupBy("lang").applyInPandas(
        cluster, "lang string, centre binary, least array<double>"
    )
    rows = sorted(found.collect())
    centres = [np.frombuffer(r.centre, np.float32) for r in rows]
    return LanguageModel(
        [r.lang for r in rows],
        np.stack(centres) if centres else np.zeros((0, FEATURES), np.float32),
        np.array([r.least for r in rows]).reshape(-1, SIZES),
        weights,
    )


def identify_languages(docs: DataFrame, model: LanguageModel, slack: float = 0.65) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``accepted`` to ``docs``, which has a ``text``.

    A text is rejected when its cosine is below ``slack`` times the model's lowest
    one for its centroid and size. A null text and one without letters get ``und``,
    score 0, and are rejected. Columns of those three names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])

    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = LanguageModel(**shared.value)
        for texts in batches:
            found = [pa.array([], kind)]
            for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])], rows=ROWS, size=TEXT_BYTES):
                vectors = _vectors(part.column("text"), known.weights)
                written = vectors.any(axis=1) & bool(known.languages)
                cosines = vectors @ known.centroids.T if known.languages else np.zeros((len(vectors), 1))
                best = np.argmax(cosines, axis=1)
                score = np.where(written, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0.0)
                names = np.array([*known.languages, "und"], object)
                least = np.concatenate([known.least, np.ones((1, SIZES))])
                best = np.where(written, best, len(known.languages))
                accepted = written & (score >= slack * least[best, _sizes(vectors)])
                columns = [pa.array(names[best], pa.string()), pa.array(score.astype(np.float64)), pa.array(accepted)]
                found.append(pa.StructArray.from_arrays(columns, fields=list(kind)))
            yield pa.concat_arrays(found)

    place = F.arrow_udf(nearest, "lang string, score double, accepted boolean")
    placed = docs.withColumn("_placed", place("text"))
    return placed.withColumns({
        "lang_pred": F.col("_placed.lang"), "score": F.col("_placed.score"), "accepted": F.col("_placed.accepted"),
    }).drop("_placed")


def held_out(doc_id: str = "doc_id"):
    """Whether a row is kept from learning: a stable quarter of all ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
