"""Air quality, comfort and alert rules as Column expressions.

The numeric rules follow the station dashboard: a simplified piecewise-linear
air-quality index from PM2.5 (not a regulatory index), an apparent
temperature, a comfort class and three threshold alerts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalframe.functions import text

# PM2.5 breakpoints of the simplified index: (c_lo, c_hi, i_lo, i_hi), in ascending c_hi.
PM25_BANDS: tuple[tuple[float, float, int, int], ...] = (
    (0.0, 12.0, 0, 50),
    (12.1, 35.4, 51, 100),
    (35.5, 55.4, 101, 150),
    (55.5, 150.4, 151, 200),
)
# Index value above the last band.
PM25_OVERFLOW = 250

# Fixed caps used to scale trend points to 0..1.
TREND_CAPS = {"temperature": 40.0, "humidity": 100.0, "pm25": 60.0}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(x: Column) -> Column:
    """Round to an integer with halves towards positive infinity (floor(x + 0.5))."""
    return F.floor(x + F.lit(0.5))


def to_int(x: Column) -> Column:
    return F.least(F.greatest(x, F.lit(-(2**31))), F.lit(2**31 - 1)).cast("int")


def interpolate(value: Column | str, bands: Sequence[tuple[float, float, int, int]], overflow: int) -> Column:
    """Piecewise-linear band lookup: the first band with ``value <= c_hi`` wins.

    ``c_lo`` is never tested, so a value between two bands uses the higher one
    and a value below the first band extrapolates.  Slopes are evaluated in
    doubles in the order ``(i_hi - i_lo) / (c_hi - c_lo) * (v - c_lo) + i_lo``.
    A null value gives null, and a result beyond the int range its nearest end.
    """
    v = _col(value)
    ordered = sorted(bands, key=lambda b: b[1])
    expr = F.when(v.isNull(), F.lit(None).cast("int"))
    for c_lo, c_hi, i_lo, i_hi in ordered:
        slope = F.lit(float(i_hi - i_lo)) / (F.lit(float(c_hi)) - F.lit(float(c_lo)))
        expr = expr.when(
            v <= F.lit(float(c_hi)),
            to_int(round_half_up(slope * (v - F.lit(float(c_lo))) + F.lit(float(i_lo)))),
        )
    return expr.otherwise(F.lit(int(overflow)))


def aqi(pm25: Column | str = "pm25") -> Column:
    """Simplified air-quality index from PM2.5."""
    return interpolate(pm25, PM25_BANDS, PM25_OVERFLOW)


def aqi_label(aqi_col: Column | str = "aqi") -> Column:
    a = _col(aqi_col)
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(a <= 50, "Good")
        .when(a <= 100, "Moderate")
        .when(a <= 150, "Unhealthy (SG)")
        .otherwise("Unhealthy")
    )


def severity(aqi_col: Column | str = "aqi") -> Column:
    a = _col(aqi_col)
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(a <= 50, "green")
        .when(a <= 100, "amber")
        .otherwise("red")
    )


def feels_like(t: Column | str = "temperature", h: Column | str = "humidity") -> Column:
    """Apparent temperature: t + (h - 50) * 0.04, plus (t - 27) * 0.18 above 27 °C."""
    t, h = _col(t), _col(h)
    base = t + (h - F.lit(50.0)) * F.lit(0.04)
    return F.when(t > 27, base + (t - F.lit(27.0)) * F.lit(0.18)).otherwise(base)


def comfort(t: Column | str = "temperature", h: Column | str = "humidity") -> Column:
    """Comfort class; the first matching rule wins."""
    t, h = _col(t), _col(h)
    return (
        F.when(t.isNull() | h.isNull(), F.lit(None).cast("string"))
        .when((t >= 30) | (h >= 72), "Warm / Humid")
        .when(t <= 20, "Cool")
        .when(h < 40, "Dry")
        .otherwise("Comfortable")
    )


def clamp(c: Column | str, lo: float, hi: float) -> Column:
    """min(hi, max(lo, c)), keeping null as null."""
    c = _col(c)
    return F.when(c.isNotNull(), F.least(F.lit(hi), F.greatest(F.lit(lo), c)))


def is_finite(c: Column | str) -> Column:
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


# ---------------------------------------------------------------------------
# Alert rules.  Each rule is (level, metric, condition, message) over the
# columns temperature, humidity and aqi; the default list is the station's.
# ---------------------------------------------------------------------------

TEMPERATURE_LIMIT = 31.0
AQI_LIMIT = 50
HUMIDITY_FLOOR = 40.0


def default_rules() -> list[tuple[str, str, Column, Column]]:
    """The three station rules, in their fixed order."""
    t, h, a = F.col("temperature"), F.col("humidity"), F.col("aqi")
    return [
        (
            "critical",
            "temperature",
            t >= TEMPERATURE_LIMIT,
            F.concat(text.number_text(t), F.lit("C exceeds 31C threshold")),
        ),
        ("warning", "air", a > AQI_LIMIT, F.concat(F.lit("AQI "), a.cast("string"), F.lit(" degrading"))),
        (
            "info",
            "humidity",
            h < HUMIDITY_FLOOR,
            F.concat(text.number_text(h), F.lit("% below comfort range")),
        ),
    ]


def alerts_array(rules: Sequence[tuple[str, str, Column, Column]] | None = None) -> Column:
    """array<struct<level, metric, message>> of the rules that fire, in rule order."""
    rules = default_rules() if rules is None else rules
    items = [
        F.when(
            cond,
            F.struct(F.lit(level).alias("level"), F.lit(metric).alias("metric"), msg.alias("message")),
        )
        for level, metric, cond, msg in rules
    ]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def dashboard_alerts() -> list[tuple[int, str, str, Column, Column]]:
    """The dashboard's wording of the same rules: (rank, metric, title, condition, message)."""
    t, h, a = F.col("temperature"), F.col("humidity"), F.col("aqi")
    return [
        (
            1,
            "temperature",
            "High temperature",
            t >= TEMPERATURE_LIMIT,
            F.concat(text.fixed(t, 1), F.lit("°C exceeds 31°C threshold")),
        ),
        (
            2,
            "air",
            "Air quality degrading",
            a > AQI_LIMIT,
            F.concat(F.lit("AQI "), a.cast("string"), F.lit(" — "), aqi_label(a)),
        ),
        (
            3,
            "humidity",
            "Low humidity",
            h < HUMIDITY_FLOOR,
            F.concat(text.fixed(h, 0), F.lit("% below comfort range")),
        ),
    ]
