"""Column functions on hand-picked texts, including malformed ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions import (
    coerce_date,
    coerce_number,
    coerce_price,
    coerce_quantity,
    missing_to_null,
    normalize_city,
    utc_day,
)


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_missing_tokens_are_exact(spark):
    values = ["", "NA", "N/A", "nan", "null", "NULL", "None", "<NA>", "#N/A", "Null", " NA", "   ", "x", None]
    got = _apply(spark, missing_to_null, values)
    assert got == [None] * 9 + ["Null", " NA", "   ", "x", None]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("5.0", 5.0), ("5", 5.0), (" 7 ", 7.0), ("1e3", 1000.0), ("-5.0", -5.0), (".5", 0.5), ("+2.", 2.0),
        ("abc", None), ("1,000", None), ("inf", None), ("nan", None), ("5d", None), ("0x1p3", None),
        ("1e999", None), ("", None), (None, None), ("NA", None), ("2.7 units", None),
    ],
)
def test_coerce_number(spark, text, expected):
    assert _apply(spark, coerce_number, [text]) == [expected]


def test_quantity_range(spark):
    assert _apply(spark, coerce_quantity, ["9.3e18", "9e18", " 12 "]) == [None, 9e18, 12.0]


def test_price_rounds_half_away_from_zero(spark):
    got = _apply(spark, coerce_price, ["0.005", "-0.005", "6026.647", "3.616e+05", "12345678901234567.5", " 14891.20 ", "1,234.50", "TBC"])
    assert got == [Decimal("0.01"), Decimal("-0.01"), Decimal("6026.65"), Decimal("361600.00"), None, Decimal("14891.20"), None, None]


def test_coerce_date(spark):
    values = ["2022-7-4", "2022-07-04", "2023-02-30", "2023", "2023-06-01 junk", "07/03/2021", " 2022-07-04", "2024-02-29", "2022-007-04", None, "NA"]
    got = _apply(spark, coerce_date, values)
    assert got == [dt.date(2022, 7, 4), dt.date(2022, 7, 4), None, None, None, None, None, dt.date(2024, 2, 29), None, None, None]


def test_normalize_city(spark):
    values = ["  lantry bay\t", "ashcombe-on-lea", "mar'ell", "   ", " Kestmoor", "st.  orvane", "3rd mainland", "N/A", None, "o'neil"]
    got = _apply(spark, normalize_city, values)
    assert got == ["Lantry Bay", "Ashcombe-On-Lea", "Mar'Ell", "", "Kestmoor", "St.  Orvane", "3Rd Mainland", None, None, "O'Neil"]


def test_normalize_city_laws(spark):
    values = ["PORT venwick ", "qualis ford", "Ashcombe-on-Lea", "  ÉCOLE élan"]
    once = _apply(spark, normalize_city, values)
    twice = _apply(spark, normalize_city, once)
    upper = _apply(spark, normalize_city, [v.upper() for v in values])
    assert once == twice == upper


def test_utc_day_ignores_session_zone(spark):
    # 02:30 UTC on 2 January is still 1 January in New York.
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 2, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        utc, local = df.select(utc_day("t"), F.to_date("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert local == dt.date(2024, 1, 1)
    assert utc == dt.date(2024, 1, 2)
