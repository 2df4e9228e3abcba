"""Toxicity scores by weak supervision.

Many weak voters look at a text: lexicon voters fire on a word stem that is more
frequent in toxic texts, pattern voters on shouting, symbols or direct address.
A generative label model estimates how accurate the voters are and how they
correlate, given a hidden true label, and turns their votes into label
posteriors; annotators' labels enter it as one more voter that can err. A linear
classifier over word stems is then trained on the posteriors and scores texts
that no voter knows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.language_id import held_out
from starmart.llm.storage import stored
from starmart.sources.tables import read_table

#: Common English insults, as the seed lexicon; other lexicon voters are found by their stems.
INSULTS = frozenset(
    "bastard clown disgusting dumb fool garbage idiot imbecile jerk loser moron pathetic scum stupid trash "
    "ugly vermin worthless".split()
)
PATTERNS = {
    "shouting": re.compile(r"\b[A-Z]{4,}\b"),
    "exclamations": re.compile(r"!{2,}"),
    "address": re.compile(r"\b[Yy]ou(?:'re| are) an? "),
    "masked word": re.compile(r"\b\w+\*+\w+\b"),
}
WORD = re.compile(r"\w+")
#: Lengths of the stems; whole words are features too.
STEMS = (4, 5, 7)


def features(text: str | None) -> set[str]:
    """A text's word stems and the names of the patterns it shows (in capitals, which stems lack)."""
    words = set(WORD.findall((text or "").lower()))
    found = words.union(*({w[:n] for w in words} for n in STEMS))
    if not words.isdisjoint(INSULTS):
        found.add("INSULT")
    return found | {name.upper() for name, p in PATTERNS.items() if p.search(text or "")}


@dataclass
class ToxicityModel:
    """Weights of features and the intercept of the linear classifier."""

    weights: dict[str, float]
    intercept: float


def label_posteriors(votes: np.ndarray, labels: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability that each row's hidden label is 1, from its 0/1 ``votes`` and fallible 0/1 ``labels``.

    Votes follow one mean per class (a voter's accuracy) and a covariance shared
    by the classes (the voters' correlations); both are fitted by expectation
    maximisation from the labels. Correlated voters thus count less than
    independent ones.
    """
    seen = np.column_stack([votes, labels]).astype(float)
    posterior = np.clip(labels.astype(float), 0.05, 0.95)
    for _ in range(rounds):
        share = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        means = [(w[:, None] * seen).sum(axis=0) / w.sum() for w in (1 - posterior, posterior)]
        spread = sum(
            ((seen - m) * w[:, None]).T @ (seen - m) for m, w in zip(means, (1 - posterior, posterior), strict=True)
        ) / len(seen)
        spread += np.diag(0.1 * np.diag(spread) + 0.01)
        pull = np.linalg.solve(spread, means[1] - means[0])
        logit = (seen - (means[0] + means[1]) / 2) @ pull + np.log(share / (1 - share))
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior


def _linear(present: np.ndarray, target: np.ndarray, penalty: float = 1.0, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on soft targets by accelerated gradient steps."""
    x = np.column_stack([present, np.ones(len(present))]).astype(np.float32)
    v = np.random.default_rng(0).random(x.shape[1]).astype(np.float32)
    for _ in range(8):  # the largest curvature sets the step
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v)
    step = 1 / (0.25 * float(np.linalg.norm(x.T @ (x @ v))) + penalty)
    ridge = np.append(np.full(x.shape[1] - 1, penalty, np.float32), 0)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - target
        new = ahead - step * (x.T @ error.astype(np.float32) + ridge * ahead)
        ahead, w = new + k / (k + 3) * (new - w), new
    return w[:-1], float(w[-1])


def fit_toxicity(labelled: DataFrame, voters: int = 64, vocabulary: int = 2000, surprise: float = 4.0) -> ToxicityModel:
    """Train on the columns ``text`` and ``toxic`` (0 or 1; rows with a null label are left out).

    ``labelled`` is meant to be a bounded sample: a bit per row and feature
    comes to the driver. Features count as evidence if at least half of their
    texts are toxic, ``surprise`` standard deviations or more above the overall
    share. The ``vocabulary`` strongest are used and the first ``voters`` of them vote.
    Without labelled rows every text scores 0.
    """
    get = F.udf(lambda t: sorted(features(t)), "array<string>")
    rows = stored(labelled.where("toxic IS NOT NULL").select("toxic", get("text").alias("features")))
    total, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not total:
        return ToxicityModel({}, -30.0)
    counts = rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("t")
    )
    # Standard deviations between a feature's toxic share and the overall one.
    base = min(max(toxic / total, 1e-4), 1 - 1e-4)
    signal = (F.col("t") - F.col("n") * base) / F.sqrt(F.col("n") * base * (1 - base))
    best = counts.where("2 * t >= n").select("feature", signal.alias("signal")).where(F.col("signal") >= surprise)
    names = [r.feature for r in best.orderBy(F.desc("signal"), "feature").limit(vocabulary).collect()]
    at = {name: i for i, name in enumerate(names)}
    shared = rows.sparkSession.sparkContext.broadcast(at)

    def bits(found: pd.Series) -> pd.Series:
        table = np.zeros((len(found), len(shared.value)), np.uint8)
        for i, row in enumerate(found):
            table[i, [shared.value[f] for f in row if f in shared.value]] = 1
        return pd.Series([b.tobytes() for b in np.packbits(table, axis=1)])

    packed = rows.select("toxic", F.pandas_udf(bits, "binary")("features").alias("bits")).collect()
    present = np.unpackbits(
        np.stack([np.frombuffer(r.bits, np.uint8) for r in packed]), axis=1, count=len(names)
    ) if names else np.zeros((len(packed), 0), np.uint8)
    posterior = label_posteriors(present[:, :voters], np.array([r.toxic for r in packed]))
    weights, intercept = _linear(present, posterior)
    return ToxicityModel(dict(zip(names, map(float, weights), strict=True)), intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier toxic) to ``docs``, from the whole ``text``.

    A null text scores like an empty one. A column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, start = shared.value["weights"], shared.value["intercept"]
        for series in texts:
            logits = [start + sum(weights[f] for f in sorted(features(t) & weights.keys())) for t in series]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(logits, float), -30, 30))))

    return docs.withColumn("score", F.pandas_udf(score, "double")("text"))


def document_toxicity(spark: SparkSession, tables_dir: str, sample: int = 10_000) -> DataFrame:
    """Toxicity of every document, learned from at most about ``sample`` labelled ones.

    The sample is drawn by a hash of the id from the three quarters of ids that
    may be learned from.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where("toxic IS NOT NULL").where(~held_out())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    drawn = labels.where(draw < int(min(1.0, sample / max(labels.count(), 1)) * (1 << 30)))
    model = fit_toxicity(docs.join(F.broadcast(drawn.select("doc_id", "toxic")), "doc_id"))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
