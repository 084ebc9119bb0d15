"""The station dashboard over each station's newest readings.

The buffer is a station's newest ``n`` readings by ``(ts, seq)``, counted after
validation.  ``last_n`` is a ranked window with a ``row_number() <= n``
filter, which Spark plans as a partial per-partition limit before the shuffle,
so a hot station ships at most ``n`` rows per input partition.  Everything
derived from the buffer then works on at most ``n`` rows per station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.functions import conditions as C
from signalframe.functions import text
from signalframe.operators.sequence import hour_bucket, sequence_index

BUFFER_SIZE = 48
MEASURES = ("temperature", "humidity", "pm25")


def last_n(readings: DataFrame, n: int = BUFFER_SIZE, accepted: str | None = None) -> DataFrame:
    """Each station's newest ``n`` readings; ``position`` 0 is the oldest kept.

    Ranks by ``dense_rank`` over ``(ts, seq)``: an exact repeat of a message
    (same station and seq) ties with it, so input with repeats keeps the same
    ``n`` messages, and the repeats are dropped on the small buffer afterwards.
    With ``accepted`` naming a boolean column, rejected rows rank after every
    accepted one and are dropped after the window.  Callers can therefore pass
    the raw classified log: no de-duplicating shuffle of the full table, and
    the partial limit runs before the only shuffle.
    """
    order = [F.col("ts").desc(), F.col("seq").desc()]
    if accepted:
        order.insert(0, F.col(accepted).desc())
    newest_first = Window.partitionBy("station_id").orderBy(*order)
    ranked = readings.withColumn("_rank", F.dense_rank().over(newest_first)).where(F.col("_rank") <= n)
    kept = ranked.dropDuplicates(["station_id", "seq"])
    if accepted:
        kept = kept.where(F.col(accepted))
    size = Window.partitionBy("station_id")
    return kept.select(
        "station_id",
        "seq",
        (F.count(F.lit(1)).over(size) - F.col("_rank")).cast("int").alias("position"),
        "ts",
        *MEASURES,
    )


def latest_reading(readings: DataFrame, accepted: str | None = None) -> DataFrame:
    """The reading with the greatest ``(ts, seq)`` per station (an aggregate, combined map side).

    Exact repeats do not change the result, so the input need not be
    de-duplicated; with ``accepted``, rejected rows lose to any accepted one
    and stations without an accepted reading are dropped after the aggregate.
    """
    key = F.struct(*([accepted] if accepted else []), "ts", "seq")
    fields = F.struct(*([accepted] if accepted else []), "seq", "ts", *MEASURES)
    latest = readings.groupBy("station_id").agg(F.max_by(fields, key).alias("r"))
    if accepted:
        latest = latest.where(F.col(f"r.{accepted}"))
    return latest.select("station_id", "r.seq", "r.ts", *[f"r.{m}" for m in MEASURES])


def with_conditions(df: DataFrame) -> DataFrame:
    """Add aqi, aqi_label, severity, feels_like and comfort from the current values."""
    return (
        df.withColumn("aqi", C.aqi("pm25"))
        .withColumn("aqi_label", C.aqi_label("aqi"))
        .withColumn("severity", C.severity("aqi"))
        .withColumn("feels_like", C.feels_like())
        .withColumn("comfort", C.comfort())
    )


SNAPSHOT_COLUMNS = (
    "station_id",
    "n_points",
    "ts",
    "baseline_ts",
    "temperature",
    "humidity",
    "pm25",
    "temp_change",
    "hum_change",
    "aqi",
    "aqi_label",
    "severity",
    "feels_like",
    "comfort",
)


def snapshot_from_buffer(buffer: DataFrame, order: tuple[str, ...] = ("ts", "seq")) -> DataFrame:
    """One dashboard row per station from its buffer rows (current = newest, baseline = oldest)."""
    key = F.struct(*order)
    vals = F.struct("ts", *MEASURES)
    agg = buffer.groupBy("station_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_points"),
        F.max_by(vals, key).alias("cur"),
        F.min_by(vals, key).alias("base"),
    )
    flat = agg.select(
        "station_id",
        "n_points",
        F.col("cur.ts").alias("ts"),
        F.col("base.ts").alias("baseline_ts"),
        *[F.col(f"cur.{m}").alias(m) for m in MEASURES],
        (F.col("cur.temperature") - F.col("base.temperature")).alias("temp_change"),
        (F.col("cur.humidity") - F.col("base.humidity")).alias("hum_change"),
    )
    return with_conditions(flat).select(*SNAPSHOT_COLUMNS)


def station_snapshot(readings: DataFrame, n: int = BUFFER_SIZE, accepted: str | None = None) -> DataFrame:
    """The dashboard row per station over its newest ``n`` readings."""
    return snapshot_from_buffer(last_n(readings, n, accepted))


def window_delta(readings: DataFrame, n: int = BUFFER_SIZE, accepted: str | None = None) -> DataFrame:
    """Change since the oldest reading of each reading's ``n``-reading buffer.

    The base is the reading ``n - 1`` places earlier, or the station's first.
    Readings are numbered inside ``(station, hour)`` windows (see
    :func:`sequence_index`), so no task holds a whole station.  A reading at
    least ``n - 1`` places into its hour finds its base with ``lag`` in the
    same window.  Only the first ``n - 1`` readings of an hour look further
    back, and their bases can only be among the last ``n - 1`` readings of
    earlier hours, so the equi-join on position that finds them involves at
    most ``n - 1`` rows per hour on each side.  Exact repeats in the input are
    counted once; with ``accepted``, only rows whose flag is true take part.
    """
    back = n - 1
    lags = {"_lag_t": F.lag("temperature", back), "_lag_h": F.lag("humidity", back)}
    needed = readings.select("station_id", "seq", "ts", "temperature", "humidity", *([accepted] if accepted else []))
    indexed = sequence_index(
        needed, ["station_id"], ["ts", "seq"], hour_bucket("ts"), distinct_on=["seq"],
        keep=F.col(accepted) if accepted else None, window_cols=lags, keep_positions=True,
    )
    cols = ["station_id", "seq", "ts", "temperature", "humidity"]
    inside = indexed.where(F.col("local") >= back).select(
        *cols, F.col("_lag_t").alias("b_temperature"), F.col("_lag_h").alias("b_humidity")
    )
    head = indexed.where(F.col("local") < back)
    tail = indexed.where(F.col("local") >= F.col("bucket_rows") - back).select(
        "station_id", F.col("idx").alias("_base_idx"), F.col("temperature").alias("b_temperature"),
        F.col("humidity").alias("b_humidity"),
    )
    firsts = indexed.where(F.col("idx") == 0).select(
        "station_id", F.col("temperature").alias("b_temperature"), F.col("humidity").alias("b_humidity")
    )
    from_earlier = head.where(F.col("idx") >= back).withColumn("_base_idx", F.col("idx") - back).join(
        tail, ["station_id", "_base_idx"]
    ).select(*cols, "b_temperature", "b_humidity")
    from_first = head.where(F.col("idx") < back).select(*cols).join(firsts, "station_id")
    based = inside.unionByName(from_earlier).unionByName(from_first)
    temp_delta = F.col("temperature") - F.col("b_temperature")
    return based.select(
        "station_id",
        "seq",
        "ts",
        temp_delta.alias("temp_delta"),
        (F.col("humidity") - F.col("b_humidity")).alias("hum_delta"),
        (temp_delta >= 0).alias("temp_up"),
    )


def trend_series(buffer: DataFrame, n: int = BUFFER_SIZE) -> DataFrame:
    """Trend points of a buffer: x = position / (n - 1) and each measure scaled to 0..1 by its cap."""
    from signalframe.operators.generic import clamp_columns

    caps = C.TREND_CAPS
    clamped = clamp_columns(buffer, {m: (0.0, cap) for m, cap in caps.items()})
    return clamped.select(
        "station_id",
        "position",
        (F.col("position") / F.lit(float(n - 1))).alias("x"),
        *[(F.col(m) / F.lit(caps[m])).alias(f"y_{short}") for m, short in
          (("temperature", "temp"), ("humidity", "hum"), ("pm25", "pm"))],
    )


def sample_ticks(buffer: DataFrame, k: int = 6) -> DataFrame:
    """``k`` evenly spaced buffer rows per station: position = round(j * (len - 1) / (k - 1)).

    Stations whose buffer has at most one row give none; positions may repeat.
    """
    sizes = buffer.groupBy("station_id").agg(F.count(F.lit(1)).alias("len")).where(F.col("len") > 1)
    picks = sizes.select("station_id", "len", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("j")).select(
        "station_id",
        F.col("j").cast("int").alias("j"),
        C.round_half_up(F.col("j") * (F.col("len") - 1) / F.lit(float(k - 1))).cast("int").alias("position"),
    )
    return picks.join(buffer.select("station_id", "position", "ts"), ["station_id", "position"]).select(
        "station_id", "j", "position", "ts"
    )


def format_readings(snapshot: DataFrame, stations: DataFrame) -> DataFrame:
    """Display strings of a dashboard row: one-decimal values, change arrows and a local HH:mm label."""
    zones = stations.select("station_id", "zone")
    joined = snapshot.join(zones, "station_id", "left")
    zone = F.coalesce(F.col("zone"), F.lit("UTC"))

    def arrow(c):
        return F.when(F.col(c) >= 0, F.lit("↑")).otherwise(F.lit("↓"))

    return joined.select(
        "station_id",
        text.fixed(F.col("temperature"), 1).alias("temp_text"),
        text.fixed(F.col("humidity"), 1).alias("hum_text"),
        text.fixed(F.col("pm25"), 1).alias("pm_text"),
        text.fixed(F.col("feels_like"), 1).alias("feels_text"),
        F.concat(arrow("temp_change"), F.lit(" "), text.fixed(F.abs(F.col("temp_change")), 1), F.lit(" °C")).alias(
            "temp_delta_text"
        ),
        F.concat(arrow("hum_change"), F.lit(" "), text.fixed(F.abs(F.col("hum_change")), 1), F.lit(" %")).alias(
            "hum_delta_text"
        ),
        F.date_format(F.from_utc_timestamp(F.col("ts"), zone), "HH:mm").alias("time_label"),
    )
