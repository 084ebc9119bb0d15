"""Next-hour PM2.5 forecast per station from hourly summaries.

The model is a per-station first-order autoregression fitted by least squares
on the training hours: ``pm(h) = a + b * pm(h - 1)``, with ``b`` held in [0, 1]
so the forecast shrinks towards the station's level instead of copying the
last hour.  Every station's sums are joined by those of ``PRIOR_PAIRS`` average
pairs of all stations, so a station leans on the others the more, the less it
has of its own.  Fitting is a handful of sums per station (one aggregate), and
scoring is a join, so neither step gathers a station's history in one place.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIOR_PAIRS = 24
SUMS = ("n", "sx", "sy", "sxx", "sxy")


def hourly_pairs(stats: DataFrame) -> DataFrame:
    """(station, hour, actual, previous) for hours whose previous hour also has a mean."""
    cur = stats.select("station_id", "hour", F.col("pm25_mean").alias("actual"))
    prev = stats.select("station_id", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"),
                        F.col("pm25_mean").alias("previous"))
    return cur.join(prev, ["station_id", "hour"])


def _sums() -> list[Column]:
    x, y = F.col("previous"), F.col("actual")
    return [total.alias(name) for name, total in zip(SUMS, (F.count(F.lit(1)), F.sum(x), F.sum(y), F.sum(x * x), F.sum(x * y)))]


def _line(n: Column, sx: Column, sy: Column, sxx: Column, sxy: Column) -> tuple[Column, Column]:
    """Intercept and slope of the least-squares line with these sums, the slope held in [0, 1]."""
    var, cov = sxx - sx * sx / n, sxy - sx * sy / n
    slope = F.when(var > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), cov / var))).otherwise(F.lit(0.0))
    return (sy - slope * sx) / n, slope


def pm25_forecast(stats: DataFrame, test_days: int = 7) -> DataFrame:
    """Forecast every test hour (the last ``test_days`` of the ts range) from the previous hour.

    The hourly summary is read several times (pairs, fit, scoring), so it is
    materialised once; the range end and the pooled sums are single
    scalars read on the driver.
    """
    from signalframe.session import materialize

    stats = materialize(stats.select("station_id", "hour", "pm25_mean"))
    last = stats.agg(F.max("hour")).first()[0]
    schema = "station_id bigint, hour timestamp, predicted double, actual double"
    if last is None:
        return stats.sparkSession.createDataFrame([], schema)
    cutoff = last + timedelta(hours=1) - timedelta(days=test_days)
    pairs = hourly_pairs(stats)
    train = pairs.where(F.col("hour") < F.lit(cutoff))
    test = pairs.where(F.col("hour") >= F.lit(cutoff))
    pooled = train.agg(*_sums()).first()
    if pooled.n:
        own = test.join(train.groupBy("station_id").agg(*_sums()), "station_id", "left")
        a, b = _line(*[F.coalesce(F.col(c), F.lit(0)) + F.lit(PRIOR_PAIRS * float(pooled[c]) / pooled.n) for c in SUMS])
    else:  # nothing to learn from: the last hour goes on
        own, a, b = test, F.lit(0.0), F.lit(1.0)
    predicted = F.greatest(F.lit(0.0), a + b * F.col("previous"))
    return own.select("station_id", "hour", predicted.alias("predicted"), "actual")
