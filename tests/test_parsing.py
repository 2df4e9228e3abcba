"""Typed parsing of raw text, on small rows built here (odd values included)."""

import datetime as dt
from decimal import Decimal

import pytest

from starmart.functions.parsing import line_total, parse_date, parse_decimal, parse_int


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_dates(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    values = ["1/5/2021", "01/05/2021", "12/31/2023", "2/29/2024", "2/29/2023", "2/30/2021",
              " 1/5/2021", "2021-01-05", "1/5/21", "13/1/2021", "0/1/2021", "", None]
    got = [r[0] for r in one_column(spark, values).select(parse_date("s")).collect()]
    assert got == [dt.date(2021, 1, 5), dt.date(2021, 1, 5), dt.date(2023, 12, 31),
                   dt.date(2024, 2, 29), None, None, None, None, None, None, None, None, None]
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    values = ["10.00", "3.0", " 40", "-1", "+2", ".5", "3.", "1.0000005", "n/a", "many",
              "2 pcs", "", "1234567890123.5", "123456789012.5", "12.7", "99999999999", None]
    df = one_column(spark, values).select(parse_decimal("s").alias("d"), parse_int("s").alias("i"))
    rows = df.collect()
    dec = [r.d for r in rows]
    ints = [r.i for r in rows]
    assert dec == [Decimal("10"), Decimal("3"), Decimal("40"), Decimal("-1"), Decimal("2"),
                   Decimal("0.5"), Decimal("3"), Decimal("1.000001"), None, None, None, None,
                   None, Decimal("123456789012.5"), Decimal("12.7"), Decimal("99999999999"), None]
    assert ints == [10, 3, 40, -1, 2, 0, 3, 1, None, None, None, None, None, None, 12, None, None]
    spark.conf.unset("spark.sql.ansi.enabled")


def test_line_total_rounds_once(spark):
    df = spark.createDataFrame([(3, "1.005"), (2, "10.00"), (None, "1.0"), (2, None)],
                               "q int, p string")
    got = [r[0] for r in df.select(line_total("q", parse_decimal("p"))).collect()]
    assert got == [Decimal("3.02"), Decimal("20.00"), None, None]


def test_strict_mode_rejects_bad_text(spark):
    from starmart.operators.cleanse import ParseError, cleanse_sales, cleanse_sales_strict
    from starmart.schema import RAW_COLUMNS

    good = {c: "x" for c in RAW_COLUMNS}
    good.update(customer_age="30", product_price="1.50", sale_quantity="2", sale_date="1/5/2021",
                product_weight="1", product_rating="4", product_reviews="3",
                product_release_date="1/1/2020", product_expiry_date="1/1/2030")
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    ok = spark.createDataFrame([tuple(good[c] for c in RAW_COLUMNS)], schema)
    assert cleanse_sales_strict(ok).count() == 1
    bad_row = dict(good, sale_quantity="many")
    bad = spark.createDataFrame([tuple(bad_row[c] for c in RAW_COLUMNS)], schema)
    assert cleanse_sales(bad).first().sale_quantity_clean is None
    with pytest.raises(ParseError):
        cleanse_sales_strict(bad)


def python_int(text):
    """The integer rule written out in plain Python."""
    import re

    if text is None:
        return None
    t = re.sub(r"^\s+|\s+$", "", text)
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", t):
        return None
    whole = t.split(".")[0]
    value = int(whole) if whole not in ("", "+", "-") else 0
    return value if -2**31 <= value < 2**31 else None


def test_int_rule_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    samples = []

    @settings(max_examples=400, database=None, derandomize=True)
    @given(st.text(alphabet=" +-.0123456789x\t", max_size=14))
    def collect(text):
        samples.append(text)

    collect()
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(parse_int("s")).collect()]
    assert got == [python_int(s) for s in samples]
