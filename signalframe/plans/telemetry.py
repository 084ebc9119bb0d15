"""Sensor telemetry jobs over the landed message log and the station registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from signalframe.functions import conditions as C
from signalframe.operators import alerts, buffer, forecast, geo, hourly, ingest, reports
from signalframe.session import run_folder
from signalframe.sources.tables import read_messages as read_message_log
from signalframe.sources.tables import read_table, table_location
from signalframe.streaming.runner import read_if_exists


def weather_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_message_log(spark, table_location(data_dir, "messages"))


def clean_readings(spark: SparkSession, data_dir: str, with_receipt: bool = False) -> DataFrame:
    """Accepted readings, one per distinct weather message."""
    return ingest.accepted_readings(weather_messages(spark, data_dir), with_receipt=with_receipt)


def buffered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather message as a reading with an ``accepted`` flag, for the ranked buffer and latest values."""
    return ingest.flagged_readings(weather_messages(spark, data_dir))


def read_messages(spark: SparkSession, data_dir: str, topic_suffix: str = "/weather") -> DataFrame:
    """The landed message log restricted to one topic family, rows unchanged."""
    return read_message_log(spark, table_location(data_dir, "messages"), topic_suffix=topic_suffix)


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.parse_payloads(weather_messages(spark, data_dir))


def normalize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.normalize_readings(ingest.parse_payloads(weather_messages(spark, data_dir)))


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.valid_readings(normalize_readings(spark, data_dir))


def run_ingest(spark: SparkSession, messages_path: str, out_dir: str) -> dict[str, int]:
    """Write accepted readings to ``out_dir/outcome=accepted`` and rejects to ``out_dir/outcome=rejected``.

    One pass: the classified log is written once, partitioned by outcome, so
    each outcome folder is a table of its own (the readings table and the
    quarantine table).  The accepted and rejected counts are observed during
    that write rather than by a second scan.
    """
    classified = ingest.ingest_readings(read_message_log(spark, messages_path)).withColumn(
        "outcome", F.when(F.col("reject_reason").isNull(), "accepted").otherwise("rejected")
    )
    observed = Observation("ingest_counts")
    classified.observe(
        observed,
        F.count_if(F.col("outcome") == "accepted").alias("accepted"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
    ).write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    counts = observed.get
    return {"accepted": int(counts["accepted"]), "rejected": int(counts["rejected"])}


def readings_table(out_dir: str) -> str:
    return f"{out_dir}/outcome=accepted"


def quarantine_table(out_dir: str) -> str:
    return f"{out_dir}/outcome=rejected"


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job into a fresh folder and return accepted and rejected rows together."""
    out = run_folder(spark, "ingest_readings")
    run_ingest(spark, table_location(data_dir, "messages"), out)
    parts = [df for df in (read_if_exists(spark, readings_table(out)), read_if_exists(spark, quarantine_table(out)))
             if df is not None]
    if not parts:
        return spark.createDataFrame([], ingest.INGEST_SCHEMA)
    result = parts[0]
    for extra in parts[1:]:
        result = result.unionByName(extra)
    return result.select(*ingest.INGEST_COLUMNS)


def station_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return buffer.station_snapshot(buffered_readings(spark, data_dir), accepted="accepted")


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    return buffer.latest_reading(buffered_readings(spark, data_dir), accepted="accepted")


def last_n(spark: SparkSession, data_dir: str, n: int = buffer.BUFFER_SIZE) -> DataFrame:
    return buffer.last_n(buffered_readings(spark, data_dir), n, accepted="accepted")


def window_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return buffer.window_delta(buffered_readings(spark, data_dir), accepted="accepted")


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return buffer.trend_series(buffer.last_n(buffered_readings(spark, data_dir), accepted="accepted"))


def sample_ticks(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    return buffer.sample_ticks(buffer.last_n(buffered_readings(spark, data_dir), accepted="accepted"), k)


def with_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_readings(spark, data_dir).select("station_id", "seq", "pm25", C.aqi("pm25").alias("aqi"))


def with_aqi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    r = clean_readings(spark, data_dir).withColumn("aqi", C.aqi("pm25"))
    return r.select("station_id", "seq", "aqi", C.aqi_label("aqi").alias("aqi_label"), C.severity("aqi").alias("severity"))


def with_feels_like(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_readings(spark, data_dir).select(
        "station_id", "seq", "temperature", "humidity", C.feels_like().alias("feels_like")
    )


def with_comfort(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_readings(spark, data_dir).select("station_id", "seq", C.comfort().alias("comfort"))


def interpolate_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    r = alerts.interpolate_bands(clean_readings(spark, data_dir), "pm25")
    return r.select("station_id", "seq", "value", "result")


def alert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_events(clean_readings(spark, data_dir))


def custom_rule_alerts(spark: SparkSession, data_dir: str, rules=alerts.STATION_RULES) -> DataFrame:
    return alerts.apply_rules(clean_readings(spark, data_dir), rules)


def active_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.active_alerts(buffer.latest_reading(buffered_readings(spark, data_dir), accepted="accepted"))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_episodes(buffered_readings(spark, data_dir), accepted="accepted")


def format_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = buffer.station_snapshot(buffered_readings(spark, data_dir), accepted="accepted")
    return buffer.format_readings(snap, reports.station_zone(read_table(spark, data_dir, "stations"), reports.known_zones(spark)))


def publish_payloads(readings: DataFrame) -> DataFrame:
    """The canonical payload per reading: keys temperature, humidity, pm25, ts in that order."""
    payload = F.to_json(
        F.struct(
            F.col("temperature"), F.col("humidity"), F.col("pm25"), F.unix_seconds(F.col("ts")).alias("ts")
        ),
        {"ignoreNullFields": "false"},
    )
    topic = F.concat(F.lit("stations/"), F.col("station_id").cast("string"), F.lit("/weather"))
    return readings.select("station_id", "seq", topic.alias("topic"), payload.alias("payload"))


def publish_readings(spark: SparkSession, data_dir: str, outbound: str | None = None) -> DataFrame:
    """Serialise clean readings and write them to an outbound message folder, ready for a publisher."""
    out = outbound or run_folder(spark, "outbound")
    payloads = publish_payloads(clean_readings(spark, data_dir))
    payloads.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.message_quality_report(weather_messages(spark, data_dir))


def late_message_report(spark: SparkSession, data_dir: str, threshold_s: float = 600.0) -> DataFrame:
    return reports.late_message_report(clean_readings(spark, data_dir, with_receipt=True), threshold_s)


def hourly_station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_station_stats(clean_readings(spark, data_dir))


def daily_aqi_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = reports.hourly_station_stats(clean_readings(spark, data_dir))
    return reports.daily_aqi_exceedance(stats, read_table(spark, data_dir, "stations"), reports.known_zones(spark))


def approx_pm25_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_pm25_quantiles(clean_readings(spark, data_dir))


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_active_stations(clean_readings(spark, data_dir))


def reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reading_anomalies(clean_readings(spark, data_dir))


def station_reporting_gaps(spark: SparkSession, data_dir: str, factor: float = 10.0) -> DataFrame:
    every_topic = read_message_log(spark, table_location(data_dir, "messages"), topic_suffix=None)
    return reports.station_reporting_gaps(every_topic, read_table(spark, data_dir, "stations"), factor)


def sensor_feed_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = reports.hourly_station_stats(clean_readings(spark, data_dir))
    feed = hourly.usable_hours(read_table(spark, data_dir, "responses"))
    return reports.sensor_feed_bias(stats, feed)


def pm25_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = reports.hourly_station_stats(clean_readings(spark, data_dir))
    return forecast.pm25_forecast(stats)


def nearby_stations(spark: SparkSession, data_dir: str, radius_km: float = 124.0) -> DataFrame:
    return geo.nearby_stations(read_table(spark, data_dir, "stations"), radius_km)


def station_interval_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    every_topic = read_message_log(spark, table_location(data_dir, "messages"), topic_suffix=None)
    return reports.station_interval_drift(every_topic, read_table(spark, data_dir, "stations"))


def hourly_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = reports.hourly_station_stats(clean_readings(spark, data_dir))
    return reports.hourly_feed_coverage(stats, hourly.usable_hours(read_table(spark, data_dir, "responses")))


def station_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.station_uptime(read_table(spark, data_dir, "messages"), read_table(spark, data_dir, "stations"))
