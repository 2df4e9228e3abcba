"""Integrity checks of warehouse tables, as Spark jobs returning violations.

Parquet enforces no constraints, so the primary-key, unique-key,
foreign-key and width rules of the warehouse are checked here. Each check
returns the offending values (empty when the rule holds); counting is a
map-side combined aggregate and the foreign-key test is an anti-join, so no
check gathers a table in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def primary_key_violations(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """(table_name, key_value, rows) for NULL keys and keys on several rows."""
    parts = []
    for name, (df, key) in tables.items():
        counted = df.groupBy(F.col(key).cast("bigint").alias("key_value")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        bad = counted.where(F.col("key_value").isNull() | (F.col("rows") > 1))
        parts.append(bad.select(F.lit(name).alias("table_name"), "key_value", "rows"))
    return _union_all(parts)


def unique_key_violations(tables: Mapping[str, tuple[DataFrame, Sequence[str]]],
                          formats: Mapping[str, object] | None = None) -> DataFrame:
    """(table_name, key_values, rows) for natural keys shared by several rows.

    Rows with a NULL in any key column are exempt. ``formats`` may give a
    column expression per key column used to render it as text.
    """
    formats = formats or {}
    parts = []
    for name, (df, cols) in tables.items():
        rows = df
        for c in cols:
            rows = rows.where(F.col(c).isNotNull())
        rendered = [formats.get(c, F.col(c).cast("string")) for c in cols]
        counted = rows.groupBy(F.array(*rendered).alias("key_values")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        parts.append(counted.where(F.col("rows") > 1).select(
            F.lit(name).alias("table_name"), "key_values", "rows"
        ))
    return _union_all(parts)


def foreign_key_violations(
    links: Sequence[tuple[str, DataFrame, str, DataFrame, str]],
) -> DataFrame:
    """(child_table, child_column, fk_value, rows) for keys without a parent.

    ``links`` holds (child name, child frame, child column, parent frame,
    parent column). Child values are counted first, so the anti-join sees
    one row per distinct key.
    """
    parts = []
    for child_name, child, col, parent, pcol in links:
        counted = child.where(F.col(col).isNotNull()).groupBy(
            F.col(col).cast("bigint").alias("fk_value")
        ).agg(F.count(F.lit(1)).alias("rows"))
        parents = parent.select(F.col(pcol).cast("bigint").alias("fk_value")).distinct()
        orphans = counted.join(parents, "fk_value", "left_anti")
        parts.append(orphans.select(
            F.lit(child_name).alias("child_table"), F.lit(col).alias("child_column"),
            "fk_value", "rows",
        ))
    return _union_all(parts)


def width_violations(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """(column_name, width, violations): values longer than the declared width.

    Lengths are in characters (code points); NULL never violates; all listed
    columns are reported, zeros included. One pass over ``df``.
    """
    cols = list(widths)
    counts = df.agg(*[
        F.count_if(F.char_length(F.col(c)) > widths[c]).alias(c) for c in cols
    ])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(widths[c]).alias("width"),
                 F.col(c).cast("bigint").alias("violations"))
        for c in cols
    ])).alias("v"))
    return stacked.select("v.column_name", "v.width", "v.violations")


def rule_report(tables: Mapping[str, DataFrame], unique: Mapping[str, Sequence[str]],
                widths: Mapping[str, Mapping[str, int]]) -> DataFrame:
    """(table_name, rule, columns, violations) for every unique-key and width rule.

    A unique key is violated by each row that shares it with another row and has
    no NULL in it; a width by each longer value. Rules that hold are reported with 0.
    """
    parts = []
    for name, cols in unique.items():
        counted = tables[name].dropna(subset=list(cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
        shared = counted.agg(F.coalesce(F.sum(F.when(F.col("rows") > 1, F.col("rows"))), F.lit(0)).alias("violations"))
        parts.append(shared.select(
            F.lit(name).alias("table_name"), F.lit("unique").alias("rule"),
            F.array(*[F.lit(c) for c in cols]).alias("columns"), "violations",
        ))
    for name, limits in widths.items():
        parts.append(width_violations(tables[name], limits).select(
            F.lit(name).alias("table_name"), F.lit("width").alias("rule"),
            F.array("column_name").alias("columns"), "violations",
        ))
    return _union_all(parts)
