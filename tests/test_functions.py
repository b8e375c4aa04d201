"""Column functions: text rendering, the cutoff arithmetic and barcodes."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from tillroll.functions import (
    format_timestamp_text,
    format_two_decimals,
    java_double_text,
    lookback_cutoff,
    months_before,
)
from tillroll.functions.calendar import cutoff_text, shift_months
from pyspark.sql import functions as F


def _exact_two_decimals(x: float) -> str:
    return str(Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_two_decimals_round_exact_binary_values(spark):
    random.seed(7)
    values = [0.125, 1.005, 2.675, -0.125, -1.005, 0.0, 99999.99, 1e15 + 0.125, 0.375, -2.5e-3, 12.345]
    values += [round(random.uniform(-1000, 100000), random.choice([2, 3])) for _ in range(3000)]
    values += [k / 8 for k in range(-200, 200)]
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    for x, text in df.select("x", format_two_decimals("x")).collect():
        assert text == _exact_two_decimals(x), x
    special = spark.createDataFrame([(float("nan"),), (None,)], "x double").select(format_two_decimals("x")).collect()
    assert [r[0] for r in special] == ["NaN", None]


def test_jvm_double_text(spark):
    df = spark.createDataFrame([(125.0,), (50.25,), (12345678.9,), (0.0005,), (float("nan"),)], "x double")
    assert [r[0] for r in df.select(java_double_text("x")).collect()] == [
        "125.0", "50.25", "1.23456789E7", "5.0E-4", "NaN"]


def test_months_before_clamps_and_keeps_time(spark):
    # Made-up purchase times at month ends and on a leap day.
    df = spark.createDataFrame([("2021-03-31 12:00:00.123",), ("2020-02-29 23:59:59.999",)], "t string")
    df = df.select(F.col("t").cast("timestamp_ntz").alias("t"))
    got = df.select(months_before("t", 1).alias("a"), months_before("t", 12).alias("b")).collect()
    assert got[0].a == dt.datetime(2021, 2, 28, 12, 0, 0, 123000)
    assert got[1].b == dt.datetime(2019, 2, 28, 23, 59, 59, 999000)
    assert spark.range(1).select(lookback_cutoff(20, "2021-07-01 00:00:00")).first()[0] == dt.datetime(2019, 11, 1)
    assert cutoff_text(1, "2021-03-31 12:00:00") == "2021-02-28 12:00:00.000000"
    for months in range(0, 40):
        moment = dt.datetime(2021, 1, 31, 7, 30)
        assert shift_months(moment, -months).day <= moment.day


def test_timestamp_text_cuts_microseconds(spark):
    df = spark.createDataFrame([("2020-02-06 15:12:19.407999",)], "t string")
    got = df.select(format_timestamp_text(F.col("t").cast("timestamp_ntz"))).first()[0]
    assert got == "2020-02-06 15:12:19.407"


def test_strict_timestamps_reject_impossible_values(spark):
    from tillroll.functions import parse_strict_timestamp

    # Made-up cells: year zero, February 30, hour 24, another layout, a valid one.
    texts = ["0000-01-01 00:00:00.000", "2020-02-30 10:00:00.000", "2020-02-28 24:00:00.000",
             "03/14/2020 09:15", "0001-01-01 00:00:00.000"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_strict_timestamp("t")).collect()]
    assert got == [None, None, None, None, dt.datetime(1, 1, 1)]
