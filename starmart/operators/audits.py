"""Data-quality audits of the raw sales table and of the warehouse build.

They explain the numbers the warehouse produces: text that fails to parse,
text wider than its column, repeated rows, customers whose lookup fans out,
products that collide once prices are rounded, and sellers whose rows
disagree. Each audit is one or two map-side combined aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import line_total, parse_date, parse_decimal, parse_int
from starmart.operators.dimensions import CUSTOMER_LOOKUP
from starmart.schema import (
    DATE_COLUMNS, DECIMAL_COLUMNS, INT_COLUMNS, MONEY, RAW_COLUMNS, raw_width,
)
from starmart.operators.checks import width_violations

PARSERS = (
    [(c, parse_date) for c in DATE_COLUMNS]
    + [(c, parse_decimal) for c in DECIMAL_COLUMNS]
    + [(c, parse_int) for c in INT_COLUMNS]
)


def parse_failures(raw: DataFrame) -> DataFrame:
    """(column_name, raw_value, rows) for present text that does not parse."""
    failures = F.array(*[
        F.when(F.col(c).isNotNull() & parser(c).isNull(),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
        for c, parser in PARSERS
    ])
    exploded = raw.select(F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("f"))
    return exploded.groupBy("f.column_name", "f.raw_value").agg(
        F.count(F.lit(1)).alias("rows")
    )


# Declared precision of the warehouse's stored decimals, per typed raw value.
STORED_DECIMALS = [
    ("product_price", "decimal(10,2)"),
    ("product_weight", "decimal(10,2)"),
    ("product_rating", "decimal(3,2)"),
]


def precision_violations(clean: DataFrame) -> DataFrame:
    """(column_name, declared_type, violations): parsed values too large to store.

    A parsed decimal violates when rounding it to the stored type overflows;
    ``total_price`` violates when quantity and price are present but their
    rounded product does not fit decimal(10,2). All columns are reported.
    """
    checks = [
        (c, t, F.col(f"{c}_clean").isNotNull() & F.col(f"{c}_clean").try_cast(t).isNull())
        for c, t in STORED_DECIMALS
    ]
    total = line_total("sale_quantity_clean", "product_price_clean")
    checks.append((
        "total_price", "decimal(10,2)",
        F.col("sale_quantity_clean").isNotNull() & F.col("product_price_clean").isNotNull()
        & total.isNull(),
    ))
    counts = clean.agg(*[F.count_if(cond).alias(c) for c, _, cond in checks])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("declared_type"),
                 F.col(c).cast("bigint").alias("violations"))
        for c, t, _ in checks
    ])).alias("v"))
    return stacked.select("v.column_name", "v.declared_type", "v.violations")


def raw_width_violations(raw: DataFrame) -> DataFrame:
    widths = {c: raw_width(c) for c in RAW_COLUMNS if raw_width(c) is not None}
    return width_violations(raw, widths)


def null_profile(raw: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, empty strings, blank strings and distinct values.

    One scan computes the counts; distinct counts come from one aggregation
    over (column, value) pairs, which combines map-side.
    """
    counts = raw.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in RAW_COLUMNS],
        *[F.count_if(F.col(c) == "").alias(f"{c}__empties") for c in RAW_COLUMNS],
        *[F.count_if((F.col(c) != "") & F.col(c).rlike(r"^\s+$")).alias(f"{c}__blanks")
          for c in RAW_COLUMNS],
    )
    stacked = counts.select(F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("pos"), F.lit(c).alias("column_name"),
            F.col("__rows").alias("rows"), F.col(f"{c}__nulls").alias("nulls"),
            F.col(f"{c}__empties").alias("empties"), F.col(f"{c}__blanks").alias("blanks"),
        )
        for i, c in enumerate(RAW_COLUMNS)
    ])).alias("s")).select("s.*")
    pairs = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in RAW_COLUMNS
    ])).alias("p")).select("p.*").where(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values")
    )
    out = stacked.join(distinct, "column_name", "left")
    return out.select(
        "column_name", "rows", "nulls", "empties", "blanks",
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows occurring at least twice, with their number of copies."""
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") >= 2
    )


def customer_fanout(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Lookup keys that match several customer rows and the extra facts they cause."""
    variants = customers.groupBy(*CUSTOMER_LOOKUP).agg(F.count(F.lit(1)).alias("variants"))
    raw_rows = clean.groupBy(
        F.col("customer_first_name").alias("first_name"),
        F.col("customer_last_name").alias("last_name"),
        F.col("customer_email").alias("email"),
        F.col("customer_age_clean").alias("age"),
    ).agg(F.count(F.lit(1)).alias("raw_rows"))
    multi = variants.where(F.col("variants") >= 2)
    cond = None
    for c in CUSTOMER_LOOKUP:
        term = multi[c].eqNullSafe(raw_rows[c])
        cond = term if cond is None else cond & term
    joined = multi.join(raw_rows, cond)
    return joined.select(
        *[multi[c] for c in CUSTOMER_LOOKUP], "variants", "raw_rows",
        (F.col("raw_rows") * (F.col("variants") - 1)).alias("extra_fact_rows"),
    )


def price_collisions(clean: DataFrame) -> DataFrame:
    """Product groups distinct on the unrounded price that collide once rounded."""
    groups = clean.where(
        F.col("product_name").isNotNull() & F.col("product_price_clean").isNotNull()
    ).select(
        "product_name", F.col("product_price_clean").alias("price"), "product_color",
        "product_size",
    ).distinct()
    rounded = groups.withColumn("product_price", F.col("price").try_cast(MONEY))
    counted = rounded.groupBy("product_name", "product_price", "product_color", "product_size").agg(
        F.count(F.lit(1)).alias("variants")
    )
    return counted.where(F.col("variants") >= 2)


def seller_conflicts(raw: DataFrame) -> DataFrame:
    """Seller emails whose rows disagree on the other seller attributes."""
    tuples = raw.groupBy(
        F.col("seller_email").alias("email"), "seller_first_name", "seller_last_name",
        "seller_country", "seller_postal_code",
    ).agg(F.count(F.lit(1)).alias("_rows"))
    per_email = tuples.groupBy("email").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("_rows").cast("bigint").alias("rows")
    )
    return per_email.where(F.col("variants") >= 2)
