"""CSV files of any size to records, with every file read by many tasks.

Spark splits a file into blocks of lines, but a quoted field may hold line breaks, so
whether a line starts a record depends on all lines before it. Each line, however,
can only do one of four things to the state "inside a quoted field": keep it, flip
it, end it or start it. These effects combine: first over the lines of each block,
then over the few blocks of each file. That gives the state before every line, and
from it the records, without reading any file in one task.

A record ends at the first line feed outside a quoted field. A closing quote followed by
anything but a comma or the record's end makes the record malformed; it ends at the
next line feed. See :mod:`starmart.sources.csv_records` for the rules inside a record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.csv_records import FIELD, strip_cr

INSIDE = r'(?:[^"]++|"")*+'
#: Fields that close properly, then one that is still open at the line's end.
OPENS = rf'(?:{FIELD},)*+"{INSIDE}\z'


def line_effects(line: Column) -> tuple[Column, Column]:
    """Whether a quoted field is open after ``line`` (1 or 0), if none was before it and if one was."""
    text = strip_cr(line)
    still_open = ~text.rlike(f'^{INSIDE}"') | text.rlike(f'^{INSIDE}",{OPENS}')
    return text.rlike(f"^{OPENS}").cast("int"), still_open.cast("int")


def with_state(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add the state before each row: ``before_0`` if the row's group is entered outside a field, ``before_1`` if inside.

    ``after_0`` and ``after_1`` tell the state after a row for both states before it. Rows that
    give the same state after both set it; of the others, some flip it.
    """
    ordered = Window.partitionBy(*group).orderBy(*order)
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    flips = (F.col("after_0") > F.col("after_1")).cast("long")
    counted = rows.withColumn("_flips", F.sum(flips).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    # The last set state, less the flips up to there; later flips are added again.
    fixed = F.when(F.col("after_0") == F.col("after_1"), F.col("after_0").bitwiseXOR((F.col("_flips") % 2).cast("int")))
    last = counted.withColumn("_fixed", fixed).withColumns({
        "_fixed": F.last("_fixed", ignorenulls=True).over(earlier),
        "_flips": (F.coalesce(F.last("_flips").over(earlier), F.lit(0)) % 2).cast("int"),
    })
    return last.withColumns({
        f"before_{s}": F.coalesce("_fixed", F.lit(s)).bitwiseXOR(F.col("_flips")) for s in (0, 1)
    }).drop("_fixed", "_flips")


def read_csv_records(spark: SparkSession, paths: Sequence[str], staging: str) -> DataFrame:
    """Records of CSV files as ``file_name`` (the file's path as a URI), ``record_no`` (0 is the header) and ``record``.

    Of a record whose quoted field is never closed, and which therefore takes up the rest of
    its file, only the first line is returned. ``staging`` names a new folder, which keeps the lines
    with their states.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(list(paths)).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"),
    )
    outside, inside = line_effects(F.col("line"))
    block = ["file_name", "block"]
    staged = with_state(lines.withColumns({"after_0": outside, "after_1": inside}), block, ["line_no"])
    staged.write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(staged.schema).parquet(staging)

    # One row per block: its effect on the state, and how many records start in it, for both states.
    after = [F.when(F.col(f"before_{s}") == 0, F.col("after_0")).otherwise(F.col("after_1")) for s in (0, 1)]
    blocks = staged.groupBy(*block).agg(
        *(F.max_by(after[s], "line_no").alias(f"after_{s}") for s in (0, 1)),
        *(F.count_if(F.col(f"before_{s}") == 0).alias(f"starts_{s}") for s in (0, 1)),
    )
    in_file = Window.partitionBy("file_name").orderBy("block")
    starts = F.when(F.col("before_0") == 0, F.col("starts_0")).otherwise(F.col("starts_1"))
    blocks = with_state(blocks, ["file_name"], ["block"]).select(
        *block, F.col("before_0").alias("entered"),
        (F.sum(starts).over(in_file) - starts).alias("records_before"),
        F.last(F.when(F.col("before_0") == 0, F.col("after_0")).otherwise(F.col("after_1"))).over(
            in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("ends_open"),
        F.sum(starts).over(Window.partitionBy("file_name")).alias("records"),
    )
    before = F.when(F.col("entered") == 0, F.col("before_0")).otherwise(F.col("before_1"))
    in_block = Window.partitionBy(*block).orderBy("line_no")
    placed = staged.join(blocks, block).withColumn("starts", before == 0).withColumns({
        "record_no": F.col("records_before") + F.sum(F.col("starts").cast("long")).over(in_block) - 1,
        "opens": F.when(before == 0, F.col("after_0")).otherwise(F.col("after_1")) == 1,
    })
    # Only the last record of a file can stay open, and then it may be of any length.
    never_closed = (F.col("ends_open") == 1) & (F.col("record_no") == F.col("records") - 1)
    placed = placed.where(~never_closed | F.col("starts"))
    whole = F.col("starts") & (~F.col("opens") | never_closed)
    single = placed.where(whole).select("file_name", "record_no", F.col("line").alias("record"))
    parts = placed.where(~whole).groupBy("file_name", "record_no").agg(
        F.sort_array(F.collect_list(F.struct("block", "line_no", "line"))).alias("lines"))
    return single.unionByName(parts.select("file_name", "record_no", F.array_join("lines.line", "\n").alias("record")))
