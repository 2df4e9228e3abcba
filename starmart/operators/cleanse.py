"""Cleansing: add typed columns to the raw sales text.

No row is dropped and no text is trimmed or case-folded; the nine typed
columns are appended with a ``_clean`` suffix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import (
    date_from_parts, date_text_parts, decimal_from_text, int_from_text, number_text,
)
from starmart.schema import DATE_COLUMNS, DECIMAL_COLUMNS, INT_COLUMNS, RAW_COLUMNS


def cleanse_sales(raw: DataFrame) -> DataFrame:
    """The 50 raw columns unchanged, followed by the nine typed columns.

    Parsing runs in two projections: the first isolates the text of each
    value (split date parts, trimmed number text) once, the second types it.
    Spark keeps the two apart because the first holds regular expressions
    used more than once, so every regular expression runs once per value and
    the generated code stays small enough for whole-stage code generation.
    """
    staged = raw.select(
        *RAW_COLUMNS,
        *[date_text_parts(c).alias(f"__t_{c}") for c in DATE_COLUMNS],
        *[number_text(c).alias(f"__t_{c}") for c in DECIMAL_COLUMNS + INT_COLUMNS],
    )
    return staged.select(
        *RAW_COLUMNS,
        *[date_from_parts(F.col(f"__t_{c}")).alias(f"{c}_clean") for c in DATE_COLUMNS],
        *[decimal_from_text(F.col(f"__t_{c}")).alias(f"{c}_clean") for c in DECIMAL_COLUMNS],
        *[int_from_text(F.col(f"__t_{c}")).alias(f"{c}_clean") for c in INT_COLUMNS],
    )


class ParseError(ValueError):
    """Raised in strict mode when present raw text cannot be typed."""


def cleanse_sales_strict(raw: DataFrame) -> DataFrame:
    """As :func:`cleanse_sales`, but fail when any present text does not parse.

    The check is one aggregation over the typed columns; a few failing values
    are reported in the error.
    """
    clean = cleanse_sales(raw)
    typed = DATE_COLUMNS + DECIMAL_COLUMNS + INT_COLUMNS
    failed = F.array(*[
        F.when(F.col(c).isNotNull() & F.col(f"{c}_clean").isNull(),
               F.concat(F.lit(f"{c}="), F.col(c)))
        for c in typed
    ])
    bad = clean.select(F.explode(F.filter(failed, lambda x: x.isNotNull())).alias("v"))
    examples = bad.limit(5).collect()
    if examples:
        raise ParseError(f"raw text that does not parse: {[r.v for r in examples]}")
    return clean
