"""The two pass models, their edge cases, and the date helpers they rely on."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripcast.functions import INLINE_MODEL, STANDARD_MODEL, lag_date, lag_text, run_date, US_FORMAT
from tripcast.operators.scoring import score

STANDARD_COLS = "unique_days bigint, min_days int, max_days int, " + ", ".join(
    f"travelled_{k} int" for k in range(1, 8)
) + ", daily_pass int, discount_applied int"


def standard(spark, *rows):
    return [r.probability for r in score(spark.createDataFrame(list(rows), STANDARD_COLS)).collect()]


def test_standard_model_by_hand(spark):
    (p,) = standard(spark, (5, 1, 18, 1, 0, 0, 0, 1, 0, 1, 1, 1))
    z = 4.4259 * 5 / 18 - 0.352331 + 0.105154 + 0.274139 + 0.280865 + 0.15187
    assert p == pytest.approx(1 / (1 + math.exp(-z)), rel=1e-12)


def test_standard_model_nulls(spark):
    p = standard(
        spark,
        (3, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),  # max_days 0
        (3, None, 9, 0, 0, 0, 0, 0, 0, 0, 0, 0),  # NULL min_days is not stale
        (3, 1, 9, None, 0, 0, 0, 0, 0, 0, 0, 0),  # NULL flag
    )
    assert p[0] is None and p[2] is None
    assert p[1] == pytest.approx(1 / (1 + math.exp(-4.4259 / 3)), rel=1e-12)


def test_stale_threshold_is_strict(spark):
    rows = [(1, d, 30, 0, 0, 0, 0, 0, 0, 0, 0, 0) for d in (15, 16)]
    p15, p16 = standard(spark, *rows)
    assert math.log(p15 / (1 - p15)) - math.log(p16 / (1 - p16)) == pytest.approx(1.962858, rel=1e-9)


INLINE_COLS = "unique_days bigint, min_days int, max_days int, travelled_1 int, travelled_2 int, travelled_3 int, daily_pass int, discount double"


def test_inline_model_integer_density_and_link_sign(spark):
    rows = [(0, 0, 0, 0, 0, 0, 0, 0.0), (2, 1, 2, 1, 1, 0, 0, 0.0), (1, 20, 30, 0, 0, 0, 1, 2.5)]
    df = spark.createDataFrame(rows, INLINE_COLS).select(INLINE_MODEL.probability().alias("p"))
    p = [r.p for r in df.collect()]
    assert p[0] == 0.5
    assert p[1] == pytest.approx(1 / (1 + math.exp(-4.4259 + 0.410045 + 0.20997)), rel=1e-12)
    assert p[2] == pytest.approx(1 / (1 + math.exp(-0.352331 + 0.280865 + 0.15187 * 2.5)), rel=1e-12)


def test_models_have_no_intercept():
    assert STANDARD_MODEL.sign == 1.0 and INLINE_MODEL.sign == -1.0
    assert dict(INLINE_MODEL.flag_weights)["travelled_1"] == pytest.approx(0.410045)


def test_lag_dates_cross_leap_days_and_year_ends(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1),), (dt.date(2025, 1, 3),)], "d date")
    out = df.select(lag_date("d", 1).alias("a"), lag_date("d", 7).alias("b"), lag_text("d", 7, US_FORMAT).alias("t"))
    rows = out.collect()
    assert rows[0].a == dt.date(2024, 2, 29)
    assert rows[1].b == dt.date(2024, 12, 27) and rows[1].t == "12/27/2024"


def test_run_date_takes_the_first_ten_characters():
    assert run_date("2025-05-26T11:20:07.447+05:30") == dt.date(2025, 5, 26)
    assert run_date(dt.datetime(2025, 5, 26, 23, 59)) == dt.date(2025, 5, 26)
    with pytest.raises(ValueError):
        run_date(None)
    with pytest.raises(ValueError):
        run_date("  ")


def test_calendar_date_keeps_the_last_microsecond(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 5, 25, 23, 59, 59, 999999),)], "t timestamp_ntz")
    assert df.select(F.to_date("t").alias("d")).first().d == dt.date(2025, 5, 25)
