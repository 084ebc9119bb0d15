"""Stored hourly weather and air responses turned into each station's hourly buffer.

A fetch stores two responses (``weather`` and ``air``), each with parallel
arrays under ``hourly``: ``time`` (local hour strings) plus
``temperature_2m`` and ``relative_humidity_2m``, or ``pm2_5``.  Bodies are
parsed with a declared schema; arrays are zipped by position, so a short value
array gives nulls.  All steps are keyed by ``fetch_id``, which spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalframe.operators.buffer import BUFFER_SIZE

HOURLY_BODY = T.StructType(
    [
        T.StructField(
            "hourly",
            T.StructType(
                [
                    T.StructField("time", T.ArrayType(T.StringType())),
                    T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
                    T.StructField("relative_humidity_2m", T.ArrayType(T.DoubleType())),
                    T.StructField("pm2_5", T.ArrayType(T.DoubleType())),
                ]
            ),
        )
    ]
)
LOCAL_HOUR_FORMAT = "yyyy-MM-dd'T'HH:mm"
DEFAULT_PM25 = 10.0

EXPLODED_COLUMNS = ("fetch_id", "station_id", "feed", "position", "local_time", "hour", "value1", "value2")


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Responses with the body parsed into ``_body`` (null fields when it does not parse).

    Nothing is filtered here: a filter on the parsed body would be pushed to
    the scan with the parse copied into it.  Unparsable bodies drop out where
    their ``hourly.time`` array is exploded, or are counted out in aggregates.
    """
    return responses.withColumn("_body", F.from_json("body", HOURLY_BODY))


def explode_hourly(responses: DataFrame) -> DataFrame:
    """One row per position of ``hourly.time`` of every parsable response.

    ``value1`` is the temperature (weather) or PM2.5 (air) at that position,
    ``value2`` the humidity (weather only).  ``hour`` is the local hour string
    read in the row's zone and converted to UTC; a malformed one gives a null ``hour``.
    """
    parsed = parse_bodies(responses)
    h = F.col("_body.hourly")
    is_weather = F.col("feed") == "weather"
    exploded = parsed.select(
        "fetch_id", "station_id", "feed", "zone", "fetched_at", "status",
        F.posexplode(h["time"]).alias("position", "local_time"),
        h["temperature_2m"].alias("_t"), h["relative_humidity_2m"].alias("_h"), h["pm2_5"].alias("_p"),
    )
    local = F.try_to_timestamp(F.col("local_time"), F.lit(LOCAL_HOUR_FORMAT))
    return exploded.select(
        "fetch_id",
        "station_id",
        "feed",
        F.col("position").cast("int").alias("position"),
        "local_time",
        F.to_utc_timestamp(local, F.col("zone")).alias("hour"),
        F.when(is_weather, F.get(F.col("_t"), F.col("position"))).otherwise(F.get(F.col("_p"), F.col("position"))).alias("value1"),
        F.when(is_weather, F.get(F.col("_h"), F.col("position"))).alias("value2"),
        "fetched_at",
        "status",
    )


def complete_hours(exploded: DataFrame) -> DataFrame:
    """Weather hours with both temperature and humidity."""
    weather = exploded.where((F.col("feed") == "weather") & F.col("value1").isNotNull() & F.col("value2").isNotNull())
    return weather.select(
        "fetch_id", "station_id", "position", "local_time", "hour",
        F.col("value1").alias("temperature"), F.col("value2").alias("humidity"), "fetched_at", "status",
    )


def observed_until(hours: DataFrame) -> DataFrame:
    """Drop forecast hours: keep hours at or before their response's fetch time (UTC)."""
    return hours.where(F.col("hour") <= F.col("fetched_at"))


def last_per_hour(exploded: DataFrame) -> DataFrame:
    """One PM2.5 per (fetch, hour string): the entry with the greatest position wins, even if null."""
    from signalframe.operators.generic import last_per_key

    air = exploded.where(F.col("feed") == "air").withColumnRenamed("value1", "pm25")
    return last_per_key(air, ["fetch_id", "local_time"], "position", ["station_id", "pm25"])


def align_hourly(weather_hours: DataFrame, air_hours: DataFrame) -> DataFrame:
    """Left join weather hours to air hours of the same fetch on the exact hour string."""
    right = air_hours.select("fetch_id", "local_time", "pm25")
    return weather_hours.join(right, ["fetch_id", "local_time"], "left")


def fill_pm25(aligned: DataFrame, default: float = DEFAULT_PM25) -> DataFrame:
    """Missing PM2.5 becomes ``default`` with ``pm25_imputed`` true; zero is kept."""
    return aligned.withColumn("pm25_imputed", F.col("pm25").isNull()).withColumn(
        "pm25", F.coalesce(F.col("pm25"), F.lit(float(default)))
    )


BACKFILL_COLUMNS = (
    "station_id", "fetch_id", "hour", "local_time", "position", "temperature", "humidity", "pm25", "pm25_imputed",
)


def usable_hours(responses: DataFrame, as_of=None) -> DataFrame:
    """Filled hours of every usable fetch, with the fetch's weather ``fetched_at``.

    A fetch is usable when both of its feeds answered 200 and parse, were
    fetched at or before ``as_of``, and at least one hour survives the
    completeness and forecast cuts.
    """
    if as_of is not None:
        responses = responses.where(F.col("fetched_at") <= F.lit(as_of).cast("timestamp"))
    good = (F.col("status") == 200) & F.col("_body.hourly.time").isNotNull()
    feeds = parse_bodies(responses).groupBy("fetch_id").agg(
        F.count_if(good & (F.col("feed") == "weather")).alias("_w"),
        F.count_if(good & (F.col("feed") == "air")).alias("_a"),
    ).where((F.col("_w") > 0) & (F.col("_a") > 0)).select("fetch_id")
    exploded = explode_hourly(responses.where(F.col("status") == 200)).join(feeds, "fetch_id", "left_semi")
    return fill_pm25(align_hourly(observed_until(complete_hours(exploded)), last_per_hour(exploded)))


def newest_fetch(hours: DataFrame) -> DataFrame:
    """Keep, per station, only the hours of its newest fetch by weather ``fetched_at``."""
    newest = hours.groupBy("station_id").agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))
    return hours.join(newest, ["station_id", "fetch_id"], "left_semi")


def hourly_backfill(responses: DataFrame, as_of=None, n: int = BUFFER_SIZE) -> DataFrame:
    """Each station's newest ``n`` hours from its newest usable fetch; position 0 is the oldest."""
    hours = newest_fetch(usable_hours(responses, as_of))
    newest_first = Window.partitionBy("station_id").orderBy(F.col("hour").desc(), F.col("position").desc())
    ranked = hours.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") <= n)
    size = Window.partitionBy("station_id")
    return ranked.withColumn(
        "position", (F.count(F.lit(1)).over(size) - F.col("_rank")).cast("int")
    ).select(*BACKFILL_COLUMNS)


def hourly_history(stats: DataFrame, feed_hours: DataFrame) -> DataFrame:
    """One row per station and UTC hour: the sensor's means where it reported, else the stored feed.

    ``feed_hours`` are filled hours of usable fetches; of several in one UTC
    hour the newest fetch's latest entry counts.  Measures are never mixed.
    """
    keys = ["station_id", "hour"]
    entry = F.struct("temperature", "humidity", "pm25", "pm25_imputed")
    feed = feed_hours.where(F.col("hour").isNotNull()).groupBy("station_id", F.date_trunc("hour", "hour").alias("hour")).agg(
        F.max_by(entry, F.struct("fetched_at", "fetch_id", "hour", "position")).alias("f"))
    own = stats.select(*keys, F.struct(
        F.col("temp_mean").alias("temperature"), F.col("hum_mean").alias("humidity"), F.col("pm25_mean").alias("pm25"),
        F.lit(False).alias("pm25_imputed")).alias("s"))
    return own.join(feed, keys, "full").select(
        *keys, F.when(F.col("s").isNotNull(), "sensor").otherwise("feed").alias("source"), F.coalesce("s", "f").alias("r")
    ).select(*keys, "source", "r.*")


def hourly_snapshot(backfill: DataFrame) -> DataFrame:
    """The dashboard row per station over its hourly buffer (hours stand in for readings)."""
    from signalframe.operators.buffer import snapshot_from_buffer

    rows = backfill.select("station_id", F.col("hour").alias("ts"), "position", "temperature", "humidity", "pm25")
    return snapshot_from_buffer(rows, order=("ts", "position"))


APPEND_COLUMNS = ("station_id", "position", "source", "seq", "ts", "temperature", "humidity", "pm25")


def append_live(backfill: DataFrame, live: DataFrame, n: int = BUFFER_SIZE) -> DataFrame:
    """Union all of the hourly buffer and live readings, then each station's newest ``n`` points.

    Nothing is de-duplicated across the two sources.  Order is (ts, hourly
    before live, seq); position 0 is the oldest point kept.
    """
    hourly = backfill.select(
        "station_id", F.lit("hourly").alias("source"), F.lit(None).cast("bigint").alias("seq"),
        F.col("hour").alias("ts"), "temperature", "humidity", "pm25",
    )
    readings = live.select(
        "station_id", F.lit("live").alias("source"), "seq", "ts", "temperature", "humidity", "pm25"
    )
    both = hourly.unionByName(readings).withColumn("_src", F.when(F.col("source") == "hourly", 0).otherwise(1))
    newest_first = Window.partitionBy("station_id").orderBy(
        F.col("ts").desc(), F.col("_src").desc(), F.col("seq").desc_nulls_last()
    )
    ranked = both.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") <= n)
    size = Window.partitionBy("station_id")
    return ranked.withColumn("position", (F.count(F.lit(1)).over(size) - F.col("_rank")).cast("int")).select(
        *APPEND_COLUMNS
    )
