"""Data-quality and summary reports over readings.

All reports are grouped aggregates, combined map side before the shuffle, so a
hot station costs one partial row per input partition.  Exact medians use
``percentile_disc``, whose buffer holds counts per distinct value rather than
the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.functions import conditions as C
from signalframe.operators import ingest
from signalframe.operators.quantiles import exact_percentiles
from signalframe.operators.sequence import hour_bucket, with_next
from signalframe.session import materialize


def message_quality_report(weather: DataFrame) -> DataFrame:
    """Daily counts per station: rows, repeats, accepted and each reject reason, plus out-of-range readings."""
    day = F.to_date(F.col("received_at"))
    raw = weather.groupBy("station_id", day.alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    classified = ingest.classify_distinct(weather)
    reason = F.col("reject_reason")
    out_of_range = reason.isNull() & (
        (F.col("temperature") < -40) | (F.col("temperature") > 60)
        | (F.col("humidity") < 0) | (F.col("humidity") > 100)
        | (F.col("pm25") < 0) | (F.col("pm25") > 1000)
    )
    outcomes = classified.groupBy("station_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(reason.isNull()).alias("accepted"),
        F.count_if(reason == ingest.REJECT_NOT_JSON).alias("not_json"),
        F.count_if(reason == ingest.REJECT_MISSING).alias("missing_field"),
        F.count_if(reason == ingest.REJECT_BAD_NUMBER).alias("bad_number"),
        F.count_if(out_of_range).alias("out_of_range"),
    )
    return raw.join(outcomes, ["station_id", "day"], "left").select(
        "station_id", "day", "rows", (F.col("rows") - F.col("_distinct")).alias("repeats"),
        "accepted", "not_json", "missing_field", "bad_number", "out_of_range",
    )


def late_message_report(readings: DataFrame, threshold_s: float = 600.0) -> DataFrame:
    """Per station, lateness of readings stamped by the device: ``received_at - ts`` in seconds."""
    stamped = readings.where("ts_from_payload")
    lateness = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("ts"))) / 1e6
    return stamped.withColumn("_late", lateness).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_late") > threshold_s).alias("late"),
        F.max("_late").alias("max_lateness_s"),
        F.count_if(F.col("_late") < 0).alias("early"),
    ).withColumn("late_share", F.col("late") / F.col("n"))


HOURLY_STATS_COLUMNS = (
    "station_id", "hour", "n", "temp_mean", "temp_min", "temp_max", "hum_mean", "hum_min", "hum_max",
    "pm25_mean", "pm25_min", "pm25_max", "aqi_mean", "aqi_max",
)


def hourly_stats_aggregates() -> list[Column]:
    out = [F.count("temperature").alias("n")]
    for m, short in (("temperature", "temp"), ("humidity", "hum"), ("pm25", "pm25")):
        out += [F.avg(m).alias(f"{short}_mean"), F.min(m).alias(f"{short}_min"), F.max(m).alias(f"{short}_max")]
    out += [F.avg("aqi").alias("aqi_mean"), F.max("aqi").alias("aqi_max")]
    return out


def hourly_station_stats(readings: DataFrame) -> DataFrame:
    """Per station and UTC hour of ``ts``: count, mean/min/max of each measure, mean and max AQI."""
    with_aqi = readings.withColumn("aqi", C.aqi("pm25"))
    return with_aqi.groupBy("station_id", F.date_trunc("hour", "ts").alias("hour")).agg(*hourly_stats_aggregates())


def known_zones(spark: SparkSession) -> list[str]:
    """Zone ids the JVM can convert; anything else is treated as UTC."""
    jvm = spark.sparkContext._jvm
    return sorted(str(z) for z in jvm.java.time.ZoneId.getAvailableZoneIds())


def station_zone(stations: DataFrame, zones: list[str]) -> DataFrame:
    zone = F.when(F.col("zone").isin(zones), F.col("zone")).otherwise(F.lit("UTC"))
    return stations.select("station_id", zone.alias("zone"))


def daily_aqi_exceedance(stats: DataFrame, stations: DataFrame, zones: list[str]) -> DataFrame:
    """Per station and local day: hours with data, hours with mean AQI above 50, worst AQI and its label."""
    z = station_zone(stations, zones)
    joined = stats.join(z, "station_id", "left")
    zone = F.coalesce(F.col("zone"), F.lit("UTC"))
    day = F.to_date(F.from_utc_timestamp(F.col("hour"), zone))
    out = joined.groupBy("station_id", day.alias("day")).agg(
        F.count(F.lit(1)).cast("int").alias("hours"),
        F.count_if(F.col("aqi_mean") > C.AQI_LIMIT).cast("int").alias("exceed_hours"),
        F.max("aqi_max").alias("worst_aqi"),
    )
    return out.withColumn("worst_label", C.aqi_label("worst_aqi"))


def approx_pm25_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily PM2.5 median, 90th and 99th percentiles per station (approximate, rank error about n/accuracy)."""
    q = F.percentile_approx("pm25", [0.5, 0.9, 0.99], accuracy)
    out = readings.groupBy("station_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return out.select("station_id", "day", "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(("p50", "p90", "p99"))])


def approx_active_stations(readings: DataFrame) -> DataFrame:
    """Distinct reporting stations and readings per UTC hour.

    Stations are counted from the distinct ``(hour, station)`` pairs, which the
    map-side combine shrinks to one row per pair and partition, so the count is
    exact at the cost of a sketch.
    """
    hour = F.date_trunc("hour", "ts").alias("hour")
    per_pair = readings.groupBy(hour, "station_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_pair.groupBy("hour").agg(F.count(F.lit(1)).alias("stations"), F.sum("_n").alias("readings"))


def reading_anomalies(readings: DataFrame, min_group: int = 20, cutoff: float = 5.0) -> DataFrame:
    """Readings far from their station's typical level for the hour of day, by a robust z-score.

    Per (station, measure, UTC hour of day): m = lower median, s = lower median
    of |value - m|.  A reading is flagged when s > 0 and |value - m| > cutoff·s;
    groups with fewer than ``min_group`` readings are skipped.  The stacked
    readings are read three times (medians, spreads, flags), so they are
    materialised once.
    """
    stacked = readings.select(
        "station_id", "seq", F.hour("ts").alias("hod"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ingest.MEASURES])).alias("x"),
    ).select("station_id", "seq", "hod", "x.measure", "x.value")
    stacked = materialize(stacked)
    keys = ["station_id", "measure", "hod"]
    medians = exact_percentiles(stacked, keys, "value", {"median": 50}).where(F.col("n") >= min_group)
    dev = stacked.join(medians.drop("n"), keys).withColumn("_dev", F.abs(F.col("value") - F.col("median")))
    spreads = exact_percentiles(dev, keys, "_dev", {"_s": 50}).drop("n")
    scored = dev.join(spreads.where(F.col("_s") > 0), keys)
    flagged = scored.where(F.col("_dev") > F.lit(cutoff) * F.col("_s"))
    return flagged.select("station_id", "seq", "measure", "value", "median", (F.col("_dev") / F.col("_s")).alias("score"))


def station_reporting_gaps(messages: DataFrame, stations: DataFrame, factor: float = 10.0,
                           unregistered_s: float = 30.0) -> DataFrame:
    """Silent periods: consecutive received messages of a station further apart than factor × interval.

    Messages of any topic count once per ``(station_id, seq)``.  Consecutive
    pairs come from :func:`with_next` over ``(station, hour)`` windows, so a
    hot station is spread over its hours.
    """
    receipts = messages.select("station_id", "seq", "received_at")
    pairs = with_next(receipts, ["station_id"], ["received_at", "seq"], hour_bucket("received_at"), ["received_at"],
                      "n_", distinct_on=["seq"])
    gap = (F.unix_micros(F.col("n_received_at")) - F.unix_micros(F.col("received_at"))) / 1e6
    intervals = stations.select("station_id", "interval_s")
    threshold = F.coalesce(F.col("interval_s") * F.lit(factor), F.lit(unregistered_s))
    joined = pairs.withColumn("gap_seconds", gap).join(intervals, "station_id", "left")
    return joined.where(F.col("gap_seconds") > threshold).select(
        "station_id", F.col("received_at").alias("gap_start"), F.col("n_received_at").alias("gap_end"), "gap_seconds"
    )


def sensor_feed_bias(stats: DataFrame, feed_hours: DataFrame) -> DataFrame:
    """Mean sensor-minus-feed differences per station over hours present on both sides.

    ``feed_hours`` are filled hours of usable fetches (see the hourly module);
    per (station, hour) the newest fetch that observed the hour supplies it.
    Imputed PM2.5 hours are left out of the PM2.5 bias.
    """
    newest = feed_hours.groupBy("station_id", "hour").agg(
        F.max_by(F.struct("temperature", "humidity", "pm25", "pm25_imputed"), F.struct("fetched_at", "fetch_id")).alias("f")
    )
    joined = stats.join(newest, ["station_id", "hour"])
    pm_diff = F.when(~F.col("f.pm25_imputed"), F.col("pm25_mean") - F.col("f.pm25"))
    return joined.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("matched_hours"),
        F.avg(F.col("temp_mean") - F.col("f.temperature")).alias("temp_bias"),
        F.avg(F.col("hum_mean") - F.col("f.humidity")).alias("hum_bias"),
        F.avg(pm_diff).alias("pm25_bias"),
    )


def station_interval_drift(messages: DataFrame, stations: DataFrame) -> DataFrame:
    """Observed publish cadence per station against its registered interval.

    Consecutive distinct messages (any topic) by ``(received_at, seq)`` give
    gaps; the lower median gap over the registered ``interval_s`` is the drift
    ratio (1 means on schedule, 2 means half the expected messages).  Gaps come
    from the same skew-safe positions as the reporting-gap report, and the
    median is an aggregate over value counts.
    """
    receipts = messages.select("station_id", "seq", "received_at")
    pairs = with_next(receipts, ["station_id"], ["received_at", "seq"], hour_bucket("received_at"), ["received_at"],
                      "n_", distinct_on=["seq"])
    gaps = pairs.select("station_id", ((F.unix_micros("n_received_at") - F.unix_micros("received_at")) / 1e6).alias("gap"))
    summary = exact_percentiles(gaps, ["station_id"], "gap", {"median_gap_s": 50}).withColumn("messages", F.col("n") + 1)
    registered = stations.select("station_id", "interval_s")
    out = summary.join(registered, "station_id", "left")
    return out.select(
        "station_id", "interval_s", "messages", "median_gap_s",
        (F.col("median_gap_s") / F.col("interval_s")).alias("drift_ratio"),
    )


def hourly_feed_coverage(stats: DataFrame, feed_hours: DataFrame) -> DataFrame:
    """Share of each station's sensor hours for which a usable stored feed observed the same hour."""
    covered = feed_hours.select("station_id", "hour").distinct().withColumn("_covered", F.lit(True))
    joined = stats.select("station_id", "hour").join(covered, ["station_id", "hour"], "left")
    out = joined.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("sensor_hours"), F.count("_covered").alias("covered_hours")
    )
    return out.withColumn("coverage", F.col("covered_hours") / F.col("sensor_hours"))


def station_uptime(messages: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and day, the share of publish slots in which any message arrived; silent days count as 0.

    A day is cut from midnight into slots of the station's interval (3 seconds
    if unregistered or below 1).  Days are those on which any station was heard,
    from the station's installation or first message on.
    """
    interval = F.when(F.col("interval_s") >= 1, F.col("interval_s")).otherwise(3)
    registry = stations.groupBy("station_id").agg(F.min(interval).alias("interval_s"), F.to_date(F.min("installed_at")).alias("installed"))
    midnight = F.date_trunc("day", "received_at")
    second = F.unix_seconds("received_at") - F.unix_seconds(midnight)
    heard = messages.where("received_at is not null").select("station_id", F.to_date("received_at").alias("day"), second.alias("second"))
    pace = registry.select("station_id", "interval_s")
    slots = heard.distinct().join(pace, "station_id", "left").withColumn("interval_s", F.coalesce("interval_s", F.lit(3)))
    filled = slots.groupBy("station_id", "day", "interval_s", F.expr("second div interval_s").alias("slot")).agg(F.lit(1)).groupBy(
        "station_id", "day", "interval_s").agg(F.count(F.lit(1)).alias("filled"))
    days = heard.select("day").distinct()
    earliest, last = days.agg(F.min("day"), F.max("day")).first()
    earliest, last = F.lit(earliest).cast("date"), F.lit(last).cast("date")
    first = filled.groupBy("station_id").agg(F.min("day").alias("first_heard"))
    spans = registry.join(first, "station_id", "full").select(
        "station_id", F.coalesce("interval_s", F.lit(3)).alias("interval_s"),
        F.greatest(earliest, F.coalesce(F.least("installed", "first_heard"), earliest)).alias("start"))
    spans = spans.where(F.col("start") <= last).select("station_id", "interval_s", F.explode(F.sequence("start", last)).alias("day"))
    whole = F.ceil(F.lit(86400) / F.col("interval_s")).cast("int")
    return spans.join(days, "day", "left_semi").join(filled.drop("interval_s"), ["station_id", "day"], "left").select(
        "station_id", "day", whole.alias("slots"), F.coalesce("filled", F.lit(0)).cast("int").alias("filled"),
        (F.coalesce("filled", F.lit(0)) / whole).alias("uptime"))
