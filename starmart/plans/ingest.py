"""Loading delivered CSV records into the raw sales table.

Functions take ``(spark, tables_dir)`` and read the delivered records from the
``sales_csv`` table in that folder. The bootstrap job appends every file's
well-formed records to the raw table and quarantines the rest; it records
which files it has loaded, so a re-run after a stop loads each file once.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schema import RAW_COLUMNS, RAW_SCHEMA
from starmart.session import work_root
from starmart.sources import csv_records as C
from starmart.sources.csv_files import CORRUPT, loaded_rows, rejected_rows, stage_delivered_csv
from starmart.sources.csv_lines import read_csv_records
from starmart.sources.ledger import changes, list_files, state_folder
from starmart.sources.tables import list_names, path_exists, read_table, table_path


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_csv")


def csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed delivered records as raw text rows, with file and position."""
    return C.ingest_records(_records(spark, tables_dir))


def csv_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered records that cannot be loaded, with the reason."""
    return C.bad_records(_records(spark, tables_dir))


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header validation of every delivered file."""
    return C.header_check(_records(spark, tables_dir))


def load_deliveries(records: DataFrame, target: str, inputs: DataFrame | None = None) -> DataFrame:
    """Append delivered files to the raw table at ``target`` exactly once.

    Each run parses its new files once and writes, under ``target``, one
    batch folder named after the files it covers: ``records`` (partitioned
    into ``outcome=loaded`` rows with the 50 raw columns and
    ``outcome=rejected`` records with their text and reason) and the per-file
    counts ``files``, written last, which commit the batch. Each attempt
    writes a new folder, so nothing written before is removed. Files already
    listed in a committed batch are skipped, so a re-run after a stop neither
    loses nor doubles a file. ``inputs``, a ledger of the files that ``records`` were
    read from, is kept with the batch. Returns the per-file counts of all
    committed batches.
    """
    spark = records.sparkSession
    target = target.rstrip("/")
    committed = [
        f"{target}/batches/{b}/files"
        for b in list_names(spark, f"{target}/batches")
        if path_exists(spark, f"{target}/batches/{b}/files/_SUCCESS")
    ]
    pending = records
    if committed:
        done = spark.read.parquet(*committed).select("file_name")
        pending = records.join(done, "file_name", "left_anti")
    # The batch is named after the set of files it covers (a distributed,
    # order-insensitive digest) plus an attempt suffix: a stopped attempt's
    # folder stays uncommitted and is never read or removed.
    digest = pending.select("file_name").distinct().agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.pmod(F.xxhash64("file_name"), F.lit(2**61 - 1)).cast("decimal(38,0)")).alias("h"),
    ).first()
    if digest["n"]:
        batch = f"{target}/batches/b-{digest['n']}-{digest['h']}-{uuid.uuid4().hex[:12]}"
        # One parse and one write: loaded and rejected records land in two
        # partitions of the same output.
        parsed = C.split_records(pending).select(
            "file_name", "record_no",
            F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected"))
            .alias("outcome"),
            F.when(F.col("reason").isNotNull(), F.col("record")).alias("record"),
            "reason",
            F.col("field_count").alias("fields"),
            # Rejected records have no 50 fields, so their raw columns stay NULL.
            *[F.when(F.col("reason").isNull(), F.get("fields", i)).alias(c)
              for i, c in enumerate(RAW_COLUMNS)],
        )
        parsed.write.mode("errorifexists").partitionBy("outcome").parquet(f"{batch}/records")
        written = spark.read.parquet(f"{batch}/records")
        per_file = written.groupBy("file_name").agg(
            F.count_if(F.col("outcome") == "loaded").alias("loaded"),
            F.count_if(F.col("outcome") == "rejected").alias("rejected"),
        )
        files = pending.select("file_name").distinct()
        counts = files.join(per_file, "file_name", "left").select(
            "file_name",
            (F.coalesce("loaded", F.lit(0)) + F.coalesce("rejected", F.lit(0)))
            .cast("bigint").alias("records"),
            F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
            F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        )
        if inputs is not None:
            inputs.write.mode("errorifexists").parquet(f"{batch}/inputs")
        counts.write.mode("errorifexists").parquet(f"{batch}/files")
        committed.append(f"{batch}/files")
    if not committed:
        return spark.createDataFrame([], FILE_COUNTS_SCHEMA)
    return spark.read.parquet(*committed)


def load_new_files(spark: SparkSession, source: str, target: str,
                   read: Callable[[list[str]], DataFrame] | None = None) -> DataFrame:
    """:func:`load_deliveries` from the files under ``source`` that no committed batch has read.

    ``read`` turns paths into records; by default the files are Parquet files of a table of records.
    """
    batches = [f"{b}/inputs" for b in _batches(spark, target)]
    batches = [b for b in batches if path_exists(spark, b)]
    files, paths = list_files(spark, source), [source]
    if batches:
        paths = changes(spark.read.parquet(*batches), files).added
        if not paths:
            return spark.read.parquet(*(f"{b}/files" for b in _batches(spark, target)))
        files = files.where(F.col("path").isin(paths))
    if read is None:
        delivered = spark.read.schema(spark.read.parquet(source).schema).parquet(*paths)
    else:
        delivered = read(paths)
    return load_deliveries(delivered, target, files.coalesce(1))


def load_csv_folder(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Append the CSV files under ``folder`` to the raw table at ``target``, each once; per-file record counts.

    Records that cannot be loaded go to :func:`quarantine_table` with file, position and reason.
    Large files are read by many tasks.
    """
    def read(paths: list[str]) -> DataFrame:
        staging = f"{target.rstrip('/')}/staged/{uuid.uuid4().hex}"
        records = read_csv_records(spark, paths, f"{staging}/lines")
        # The load goes through the records several times.
        records.write.mode("errorifexists").parquet(f"{staging}/records")
        return spark.read.schema(records.schema).parquet(f"{staging}/records")

    return load_new_files(spark, folder, target, read)


def loaded_records(spark: SparkSession, target: str) -> DataFrame:
    """The rows of the raw table at ``target`` with their ``file_name``."""
    return _batch_records(spark, target, "loaded").select("file_name", *RAW_COLUMNS)


def _batches(spark: SparkSession, target: str) -> list[str]:
    """Folders of the committed batches under ``target``."""
    root = f"{target.rstrip('/')}/batches"
    return [f"{root}/{b}" for b in list_names(spark, root) if path_exists(spark, f"{root}/{b}/files/_SUCCESS")]


FILE_COUNTS_SCHEMA = "file_name string, records bigint, loaded bigint, rejected bigint"
C_RECORD_SCHEMA = ", ".join([
    "file_name string, record_no bigint, record string, reason string, fields int", *(f"{c} string" for c in RAW_COLUMNS),
])


def quarantine_table(spark: SparkSession, target: str) -> DataFrame:
    """Rejected records of every committed batch: file, position, text and reason."""
    return _batch_records(spark, target, "rejected").select(
        "file_name", "record_no", "record", "reason", "fields")


def _batch_records(spark: SparkSession, target: str, outcome: str) -> DataFrame:
    target = target.rstrip("/")
    parts = [
        f"{target}/batches/{b}/records/outcome={outcome}"
        for b in list_names(spark, f"{target}/batches")
        if path_exists(spark, f"{target}/batches/{b}/files/_SUCCESS")
        and path_exists(spark, f"{target}/batches/{b}/records/outcome={outcome}")
    ]
    if not parts:
        return spark.createDataFrame([], C_RECORD_SCHEMA)
    return spark.read.parquet(*parts)


def load_csv_files(spark: SparkSession, paths: list[str], target: str) -> DataFrame:
    """Append delivered CSV files (read by Spark's CSV reader) to the raw table once.

    Files already listed in a committed batch under ``target`` are skipped;
    each run parses its new files once into a staged copy, then writes the
    loaded rows, the rejected records and the per-file counts like
    :func:`load_deliveries`, so :func:`raw_table` reads both kinds of batch.
    """
    target = target.rstrip("/")
    committed = [
        f"{target}/batches/{b}/files"
        for b in list_names(spark, f"{target}/batches")
        if path_exists(spark, f"{target}/batches/{b}/files/_SUCCESS")
    ]
    done = set()
    if committed:
        names = spark.read.parquet(*committed).select("file_name").collect()
        done = {_from_uri(spark, r.file_name) for r in names}
    fs_paths = [p for p in paths if _qualified(spark, p) not in done]
    if fs_paths:
        digest = hashlib.sha1("\n".join(sorted(fs_paths)).encode("utf-8")).hexdigest()[:24]
        batch = f"{target}/batches/f-{digest}-{uuid.uuid4().hex[:12]}"
        staged = stage_delivered_csv(spark, fs_paths, f"{batch}/_staged")
        loaded_rows(staged).write.mode("errorifexists").parquet(f"{batch}/raw")
        rejected_rows(staged).write.mode("errorifexists").parquet(f"{batch}/quarantine")
        staged.groupBy("file_name").agg(
            F.count(F.lit(1)).cast("bigint").alias("records"),
            F.count_if(F.col(CORRUPT).isNull()).cast("bigint").alias("loaded"),
            F.count_if(F.col(CORRUPT).isNotNull()).cast("bigint").alias("rejected"),
        ).write.mode("errorifexists").parquet(f"{batch}/files")
        committed.append(f"{batch}/files")
    if not committed:
        return spark.createDataFrame([], FILE_COUNTS_SCHEMA)
    return spark.read.parquet(*committed)


def _qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a file path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toString())


def _from_uri(spark: SparkSession, uri: str) -> str:
    """A file name as the CSV reader reports it (a URI), in qualified path form."""
    jvm = spark.sparkContext._jvm
    return _qualified(spark, str(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)).toString()))


def raw_table(spark: SparkSession, target: str) -> DataFrame:
    """The raw sales table built under ``target`` by the loaders of this module."""
    target = target.rstrip("/")
    parts = []
    for b in list_names(spark, f"{target}/batches"):
        if not path_exists(spark, f"{target}/batches/{b}/files/_SUCCESS"):
            continue
        if path_exists(spark, f"{target}/batches/{b}/records/outcome=loaded"):
            parts.append(f"{target}/batches/{b}/records/outcome=loaded")
        elif path_exists(spark, f"{target}/batches/{b}/raw"):
            parts.append(f"{target}/batches/{b}/raw")
    if not parts:
        return spark.createDataFrame([], RAW_SCHEMA)
    return spark.read.schema(RAW_SCHEMA).parquet(*parts)


def source_tag(spark: SparkSession, tables_dir: str) -> str:
    """A short name for an input folder, to keep the results of different folders apart."""
    return hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]


def csv_bootstrap_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every delivered file into the raw table; per-file record counts.

    Only files of ``sales_csv`` that no earlier run has read are read; if one of those has
    been replaced or removed, everything is loaded anew.
    """
    records = table_path(tables_dir, "sales_csv")
    target = state_folder(spark, f"{work_root(spark)}/raw_sales/v3/{source_tag(spark, tables_dir)}", [records])
    return load_new_files(spark, records, target)
