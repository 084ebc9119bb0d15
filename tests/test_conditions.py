"""Air-quality, comfort, alert wording and number formatting on hand-picked boundary values."""

import pytest
from pyspark.sql import functions as F

from signalframe.functions import conditions as C
from signalframe.functions import text

AQI_CASES = [
    (6, 25), (10, 42), (18, 63), (40, 112), (100, 174),
    (0, 0), (12, 50), (12.1, 51), (35.4, 100), (35.5, 101), (55.4, 150), (55.5, 151), (150.4, 200),
    (12.05, 51), (35.45, 101), (-1, -4), (150.5, 250), (500, 250),
]


def test_aqi_breakpoints(spark):
    df = spark.createDataFrame([(float(p),) for p, _ in AQI_CASES], "pm25 double")
    got = [r[0] for r in df.select(C.aqi("pm25")).collect()]
    assert got == [a for _, a in AQI_CASES]


def test_aqi_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "pm25 double")
    assert df.select(C.aqi("pm25")).first()[0] is None


def test_aqi_never_falls_as_pm25_rises(spark):
    df = spark.range(0, 16000).select((F.col("id") / 100.0).alias("pm25"))
    vals = [r[0] for r in df.orderBy("pm25").select(C.aqi("pm25")).collect()]
    assert all(a <= b for a, b in zip(vals, vals[1:]))


@pytest.mark.parametrize(
    "t,h,feels,comfort",
    [
        (27, 50, 27.0, "Comfortable"), (30, 50, 30.54, "Warm / Humid"), (31, 39, 31.28, "Warm / Humid"),
        (10, 72, 10.88, "Warm / Humid"), (20, 30, 19.2, "Cool"), (25, 39.9, 24.596, "Dry"), (25, 40, 24.6, "Comfortable"),
    ],
)
def test_feels_like_and_comfort(spark, t, h, feels, comfort):
    df = spark.createDataFrame([(float(t), float(h))], "temperature double, humidity double")
    row = df.select(C.feels_like().alias("f"), C.comfort().alias("c")).first()
    assert row.f == pytest.approx(feels, abs=1e-9)
    assert row.c == comfort


def test_labels_and_severity(spark):
    df = spark.createDataFrame([(50,), (51,), (100,), (101,), (150,), (151,)], "aqi int")
    rows = df.select(C.aqi_label("aqi"), C.severity("aqi")).collect()
    assert [tuple(r) for r in rows] == [
        ("Good", "green"), ("Moderate", "amber"), ("Moderate", "amber"),
        ("Unhealthy (SG)", "red"), ("Unhealthy (SG)", "red"), ("Unhealthy", "red"),
    ]


@pytest.mark.parametrize(
    "x,one,zero",
    [(1.45, "1.4", "1"), (26.25, "26.3", "26"), (39.9, "39.9", "40"), (0.05, "0.1", "0"), (-2.5, "-2.5", "-3"),
     (31.0, "31.0", "31"), (0.0, "0.0", "0"), (2.675, "2.7", "3"), (1.005, "1.0", "1")],
)
def test_fixed_decimals_round_the_exact_binary_value(spark, x, one, zero):
    from decimal import ROUND_HALF_UP, Decimal

    exact = Decimal(x)
    assert one == str(exact.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)).replace("-0.0", "-0.0")
    df = spark.createDataFrame([(x,)], "x double")
    row = df.select(text.fixed(F.col("x"), 1), text.fixed(F.col("x"), 0)).first()
    assert (row[0], row[1]) == (one, zero)


def test_fixed_one_decimal_matches_exact_rounding_on_a_grid(spark):
    from decimal import ROUND_HALF_UP, Decimal

    values = [i / 1000 for i in range(0, 20001, 7)] + [i * 0.05 for i in range(0, 2001)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(text.fixed(F.col("x"), 1)).collect()]
    want = [str(Decimal(v).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)) for v in values]
    assert got == want


def test_number_text_has_no_trailing_zero(spark):
    df = spark.createDataFrame([(31.0,), (26.4,), (-0.0,), (39.95,), (100.0,)], "x double")
    assert [r[0] for r in df.select(text.number_text(F.col("x"))).collect()] == ["31", "26.4", "0", "39.95", "100"]


def test_parse_decimal_accepts_only_plain_numbers(spark):
    cases = [("26.4", 26.4), (" 7 ", 7.0), ("-1e2", -100.0), ("12d", None), ("NaN", None), ("Infinity", None),
             ("", None), ("true", None), ("0x10", None), ("+.5", 0.5)]
    df = spark.createDataFrame([(s,) for s, _ in cases], "s string")
    got = [r[0] for r in df.select(text.parse_decimal(F.col("s"))).collect()]
    assert got == [v for _, v in cases]


def test_canonical_reading(spark):
    df = spark.createDataFrame([(26.4, 61.2, 18.0)], "temperature double, humidity double, pm25 double")
    df = df.withColumn("aqi", C.aqi("pm25"))
    row = df.select("aqi", C.aqi_label("aqi"), C.feels_like(), C.comfort(), C.alerts_array().alias("a")).first()
    assert row[0] == 63 and row[1] == "Moderate" and row[2] == pytest.approx(26.848) and row[3] == "Comfortable"
    assert [a.message for a in row.a] == ["AQI 63 degrading"]
