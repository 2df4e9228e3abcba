"""Delivered CSV files read with Spark's own CSV reader.

Files carry a header and the 50 raw columns by position. Quoted fields may
hold commas, doubled quotes and line breaks, so records are read in
multi-line mode (which reads each file whole in one task; callers with
single-line files can turn it off to split large files). An unquoted empty
field is NULL and a quoted empty field is the empty string: the reader's NULL
marker is set to a character that never occurs, so only truly empty
unquoted fields become NULL. Many files are read as one table in one pass,
duplicates kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schema import RAW_COLUMNS, RAW_SCHEMA

CORRUPT = "_corrupt_record"
# A marker no delivered text contains, so that NULL means "unquoted empty".
NEVER_PRESENT = "\u0001"


def read_delivered_csv(spark: SparkSession, paths: Sequence[str] | str,
                       multi_line: bool = True) -> DataFrame:
    """All delivered files as rows of (file_name, 50 raw columns, _corrupt_record).

    ``_corrupt_record`` holds the record text when the reader could not map it
    to 50 fields, and is NULL for loaded rows.
    """
    schema = T.StructType(RAW_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("nullValue", NEVER_PRESENT)
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )
    return df.select(F.col("_metadata.file_path").alias("file_name"), *RAW_COLUMNS, CORRUPT)


def stage_delivered_csv(spark: SparkSession, paths: Sequence[str] | str, staging: str,
                        multi_line: bool = True) -> DataFrame:
    """Parse the files once into Parquet at ``staging`` (a new folder) and return the rows.

    Spark refuses queries that touch only the reader's corrupt-record column,
    and splitting loaded from rejected rows would parse the files twice; the
    staged copy serves both splits from one parse.
    """
    read_delivered_csv(spark, paths, multi_line).write.mode("errorifexists").parquet(staging)
    return spark.read.parquet(staging)


def loaded_rows(files: DataFrame) -> DataFrame:
    """Rows the reader mapped to 50 fields, as the raw table's 50 text columns."""
    return files.where(F.col(CORRUPT).isNull()).select(*RAW_COLUMNS)


def rejected_rows(files: DataFrame) -> DataFrame:
    """Records the reader could not map to 50 fields, with their file (from staged rows)."""
    return files.where(F.col(CORRUPT).isNotNull()).select("file_name", F.col(CORRUPT).alias("record"))
