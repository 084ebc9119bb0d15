"""Hourly backfill jobs over stored feed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.operators import hourly, reports
from signalframe.plans.telemetry import clean_readings
from signalframe.session import run_folder
from signalframe.sources import schemas
from signalframe.sources.tables import read_table, table_location


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "responses")


def explode_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.explode_hourly(responses(spark, data_dir)).select(*hourly.EXPLODED_COLUMNS)


def complete_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    r = hourly.complete_hours(hourly.explode_hourly(responses(spark, data_dir)))
    return r.drop("fetched_at", "status")


def observed_until(spark: SparkSession, data_dir: str) -> DataFrame:
    r = hourly.observed_until(hourly.complete_hours(hourly.explode_hourly(responses(spark, data_dir))))
    return r.drop("fetched_at", "status")


def last_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    r = hourly.last_per_hour(hourly.explode_hourly(responses(spark, data_dir)))
    return r.select("fetch_id", "station_id", "local_time", "pm25")


def _aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    exploded = hourly.explode_hourly(responses(spark, data_dir))
    weather = hourly.observed_until(hourly.complete_hours(exploded))
    return hourly.align_hourly(weather, hourly.last_per_hour(exploded))


def align_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _aligned(spark, data_dir).select(
        "fetch_id", "station_id", "local_time", "hour", "temperature", "humidity", "pm25"
    )


def fill_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.fill_pm25(_aligned(spark, data_dir)).select(
        "fetch_id", "station_id", "local_time", "hour", "temperature", "humidity", "pm25", "pm25_imputed"
    )


def latest_fetch_time(frame: DataFrame):
    """The greatest ``fetched_at`` of a responses table (one scalar)."""
    return frame.agg(F.max("fetched_at")).first()[0]


def run_backfill(spark: SparkSession, responses_path: str, out_dir: str, as_of=None) -> DataFrame:
    """Rebuild every station's hourly buffer, write it to ``out_dir`` sorted by station and read it back."""
    src = spark.read.schema(schemas.RESPONSES).parquet(responses_path)
    as_of = as_of if as_of is not None else latest_fetch_time(src)
    buf = hourly.hourly_backfill(src, as_of)
    buf.sortWithinPartitions("station_id", "position").write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def hourly_backfill(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The hourly buffer per station, written to a fresh buffer table and read back."""
    return run_backfill(spark, table_location(data_dir, "responses"), run_folder(spark, "hourly_buffer"), as_of)


def hourly_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    src = responses(spark, data_dir)
    return hourly.hourly_snapshot(hourly.hourly_backfill(src, latest_fetch_time(src)))


def append_live(spark: SparkSession, data_dir: str) -> DataFrame:
    src = responses(spark, data_dir)
    backfill = hourly.hourly_backfill(src, latest_fetch_time(src))
    return hourly.append_live(backfill, clean_readings(spark, data_dir))


def hourly_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return one continuous hourly record per station, from its sensor and, where that was silent, the feed."""
    out = out_dir or run_folder(spark, "hourly_history")
    stats = reports.hourly_station_stats(clean_readings(spark, data_dir))
    hourly.hourly_history(stats, hourly.usable_hours(responses(spark, data_dir))).write.parquet(out)
    return spark.read.parquet(out)
