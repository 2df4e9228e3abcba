"""From raw documents to a sharded training mix.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps,
with their own columns; the last one adds ``shard``. ``run`` writes every stage's
result as Parquet and starts the next stage from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.decontamination import without_leaks
from starmart.llm.jaccard_join import one_per_class
from starmart.llm.language_id import fit_languages, identify_languages
from starmart.llm.mixing import mix_sources
from starmart.llm.sharding import shard_documents
from starmart.llm.storage import stored
from starmart.sources.tables import read_table

SHARDS = 16
REPETITION = 1.5


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and texts far from every language in ``docs``."""
    found = identify_languages(docs, fit_languages(docs))
    return found.where("accepted").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return one_per_class(docs)


def benchmark_free(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def source_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat small sources, at most ``REPETITION`` times, to even out the sources' weights."""
    return mix_sources(docs, repetition=REPETITION).select(docs.columns)


def shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its shard."""
    return shard_documents(docs, [1.0] * SHARDS)


STAGES = [
    ("language identification", known_language),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_free),
    ("source mixing", source_weights),
    ("sharding", shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
