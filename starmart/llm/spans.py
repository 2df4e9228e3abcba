"""Spans found in texts, and their one-line digest form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A found span: code points from ``start`` up to, but without, ``end``.
SPAN = "struct<kind:string,start:long,end:long>"


def joined(spans: str | Column) -> Column:
    """``kind:start:end`` of every span, in the array's order, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: str | Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def digest(spans: str | Column) -> Column:
    """SHA-256 of the joined spans, in lower-case hexadecimal."""
    return F.sha2(joined(spans), 256)
