"""Threshold alerts on readings: per-reading events, dashboard alerts and episodes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.functions import conditions as C
from signalframe.functions.text import number_text
from signalframe.operators.sequence import hour_bucket, sequence_index

# A user rule: (level, metric, condition, message), with condition and message as
# SQL expressions over temperature, humidity, pm25 and aqi; temperature_text,
# humidity_text and pm25_text hold the shortest text of these numbers.
Rule = tuple[str, str, str, str]

# The three station rules written as SQL text, the form user rules take.
STATION_RULES: tuple[Rule, ...] = (
    ("critical", "temperature", "temperature >= 31",
     "concat(temperature_text, 'C exceeds 31C threshold')"),
    ("warning", "air", "aqi > 50", "concat('AQI ', cast(aqi as string), ' degrading')"),
    ("info", "humidity", "humidity < 40",
     "concat(humidity_text, '% below comfort range')"),
)

MOST_STRETCHES = 200

ALERT_COLUMNS = ("station_id", "seq", "ts", "aqi", "alerts")


def alert_events(readings: DataFrame, rules: Sequence[tuple[str, str, Column, Column]] | None = None) -> DataFrame:
    """One event per reading where any rule fires: ``{ts, aqi, alerts}`` with alerts in rule order.

    Stateless, so it runs on a stream as well; there is no debounce.
    """
    with_aqi = readings.withColumn("aqi", C.aqi("pm25"))
    events = with_aqi.withColumn("alerts", C.alerts_array(rules))
    return events.where(F.size("alerts") > 0).select(*ALERT_COLUMNS)


def compile_rules(rules: Sequence[Rule]) -> list[tuple[str, str, Column, Column]]:
    """Turn SQL-text rules into Column rules."""
    return [(level, metric, F.expr(cond), F.expr(msg)) for level, metric, cond, msg in rules]


def apply_rules(readings: DataFrame, rules: Sequence[Rule] = STATION_RULES) -> DataFrame:
    """Evaluate user rules on every reading; a reading with no firing rule gives no row."""
    texts = {f"{measure}_text": number_text(F.col(measure)) for measure in ("temperature", "humidity", "pm25")}
    return alert_events(readings.withColumns(texts), compile_rules(rules))


def active_alerts(latest: DataFrame) -> DataFrame:
    """Dashboard alerts of each station's latest reading: one row per firing rule, ranked 1..3."""
    with_aqi = latest.withColumn("aqi", C.aqi("pm25"))
    items = [
        F.when(
            cond,
            F.struct(
                F.lit(rank).alias("rank"), F.lit(metric).alias("metric"), F.lit(title).alias("title"),
                msg.alias("message"),
            ),
        )
        for rank, metric, title, cond, msg in C.dashboard_alerts()
    ]
    fired = with_aqi.select("station_id", F.filter(F.array(*items), lambda x: x.isNotNull()).alias("a"))
    return fired.select("station_id", F.inline("a"))


def alert_episodes(readings: DataFrame, accepted: str | None = None) -> DataFrame:
    """Maximal runs of consecutive readings per station where the same rule fires.

    Gaps and islands: a running count of non-firing readings is constant along
    a run of firing ones, so ``(station, metric, count)`` names the episode.
    The running counts come from :func:`sequence_index`, and episodes are plain
    aggregates, so no task holds a whole station.  Exact repeats count once.
    """
    with_aqi = readings.withColumn("aqi", C.aqi("pm25"))
    fires = {
        "temperature": F.col("temperature") >= C.TEMPERATURE_LIMIT,
        "air": F.col("aqi") > C.AQI_LIMIT,
        "humidity": F.col("humidity") < C.HUMIDITY_FLOOR,
    }
    peaks = {"temperature": F.col("temperature"), "air": F.col("aqi").cast("double"), "humidity": F.col("humidity")}
    flags = {f"quiet_{m}": (~cond).cast("int") for m, cond in fires.items()}
    indexed = sequence_index(with_aqi, ["station_id"], ["ts", "seq"], hour_bucket("ts"), prefix_flags=flags,
                             distinct_on=["seq"], keep=F.col(accepted) if accepted else None)
    stacked = indexed.select(
        "station_id",
        "seq",
        "ts",
        "idx",
        F.explode(
            F.array(
                *[
                    F.when(cond, F.struct(F.lit(m).alias("metric"), F.col(f"quiet_{m}").alias("island"),
                                          peaks[m].alias("value")))
                    for m, cond in fires.items()
                ]
            )
        ).alias("e"),
    ).where(F.col("e").isNotNull())
    grouped = stacked.groupBy("station_id", F.col("e.metric").alias("metric"), F.col("e.island").alias("island")).agg(
        F.min_by("seq", "idx").alias("start_seq"),
        F.min_by("ts", "idx").alias("start_ts"),
        F.max_by("ts", "idx").alias("end_ts"),
        F.count(F.lit(1)).alias("n"),
        F.max("e.value").alias("_max"),
        F.min("e.value").alias("_min"),
    )
    peak = F.when(F.col("metric") == "humidity", F.col("_min")).otherwise(F.col("_max"))
    return grouped.select("station_id", "metric", "start_seq", "start_ts", "end_ts", "n", peak.alias("peak"))


def interpolate_bands(
    df: DataFrame,
    column: str = "pm25",
    bands: Sequence[tuple[float, float, int, int]] | DataFrame = C.PM25_BANDS,
    overflow: int = C.PM25_OVERFLOW,
) -> DataFrame:
    """Map ``column`` through a band table ``(c_lo, c_hi, i_lo, i_hi)``; adds ``value`` and ``result``.

    Bands given as a list become one CASE expression.  A band table of any size
    is cut into stretches of neighbouring bands: a value's stretch is found by
    comparing it with their upper ends, the stretch comes by an equi-join, and
    the band is searched in it.
    """
    staged = df.withColumn("value", F.col(column).cast("double"))
    if not isinstance(bands, DataFrame):
        return staged.withColumn("result", C.interpolate("value", bands, overflow))
    bands = bands.select(*[F.col(c).cast("double").alias(c) for c in ("c_hi", "c_lo", "i_lo", "i_hi")])
    count = min(MOST_STRETCHES, math.isqrt(bands.count()) + 1)
    ends = sorted(set(bands.select(F.percentile_approx("c_hi", [(i + 1) / count for i in range(count)], 10_000)).first()[0] or []))

    def stretch(value: Column) -> Column:
        found = F.lit(None).cast("int")
        for i, end in reversed(list(enumerate(ends))):
            found = F.when(value <= end, F.lit(i)).otherwise(found)
        return found

    stretches = bands.groupBy(stretch(F.col("c_hi")).alias("_stretch")).agg(F.sort_array(F.collect_list(F.struct(*bands.columns))).alias("_bands"))
    joined = staged.withColumn("_stretch", stretch(F.col("value"))).join(stretches, "_stretch", "left")
    band = F.get(F.filter("_bands", lambda b: b["c_hi"] >= F.col("value")), F.lit(0))
    slope = (band["i_hi"] - band["i_lo"]) / (band["c_hi"] - band["c_lo"])
    inside = C.to_int(C.round_half_up(slope * (F.col("value") - band["c_lo"]) + band["i_lo"]))
    result = F.when(F.col("value").isNotNull(), F.when(F.col("_stretch").isNull(), F.lit(int(overflow))).otherwise(inside))
    return joined.withColumn("result", result).select(*staged.columns, "result")
