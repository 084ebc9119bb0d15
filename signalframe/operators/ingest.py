"""From landed sensor messages to clean, typed readings.

Payloads are JSON objects with three measures under alias spellings
(``temperature|temp|t``, ``humidity|hum|h``, ``pm25|pm|p``) and an optional
``ts`` in epoch seconds.  Every step is a per-row projection, so it runs map
side in one pass and works on streams unchanged; only :func:`distinct_messages`
shuffles, on ``(station_id, seq)``, which spreads a hot station evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalframe.functions.conditions import is_finite
from signalframe.functions.text import parse_decimal

ALIASES: dict[str, tuple[str, ...]] = {
    "temperature": ("temperature", "temp", "t"),
    "humidity": ("humidity", "hum", "h"),
    "pm25": ("pm25", "pm", "p"),
}
PAYLOAD_KEYS: tuple[str, ...] = tuple(k for keys in ALIASES.values() for k in keys) + ("ts",)
MEASURES: tuple[str, ...] = tuple(ALIASES)

# Every key is read as text, so quoted numbers survive and the last of a repeated key wins.
PAYLOAD_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in PAYLOAD_KEYS])
# From the end of the last match on: anything but numbers, whole strings included, then a bare number value.
_BARE_NUMBER = (
    r'\G([^"\d-]*+(?:"(?:[^"\\]++|\\.)*+"[^"\d-]*+)*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,}\]])'
)
# Two private-use characters, which no payload needs.
_NUMBER_MARK = "\ue001\ue002"
# Follows the payload in the list that is parsed; it is only found if the payload is one whole value.
_END = '{"ts":"end"}'
# Largest epoch second that a timestamp in microseconds can hold.
_MAX_EPOCH_SECONDS = 9223372036854.0

REJECT_NOT_JSON = "not_json"
REJECT_MISSING = "missing_field"
REJECT_BAD_NUMBER = "bad_number"

READING_COLUMNS = ("station_id", "seq", "ts", "temperature", "humidity", "pm25")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``(station_id, seq)``; exact repeats count once."""
    return messages.dropDuplicates(["station_id", "seq"])


def with_payload(messages: DataFrame, mark: str = "") -> DataFrame:
    """Add ``_j``, the payload parsed once with :data:`PAYLOAD_SCHEMA`; its first item is the object.

    Bare numbers are quoted first, so their text stays as written (``26.40``,
    ``1e2``).  The payload is parsed as an item of a list, because a parser of
    single values would ignore whatever follows the first one.  A ``mark`` is
    put before each such number, to tell it from a string.

    The parse is its own projection and later steps refer to its fields, so
    the optimiser keeps one parse per row instead of copying the parse into
    every conditional branch that reads a field.
    """
    quoted = F.regexp_replace("payload", _BARE_NUMBER, f'$1"{mark}$2"')
    items = F.concat(F.lit("["), quoted, F.lit(f",{_END}]"))
    parsed = F.from_json(items, T.ArrayType(PAYLOAD_SCHEMA), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return messages.select("*", parsed.alias("_items")).select("*", F.get("_items", F.lit(0)).alias("_j"))


def _is_object() -> Column:
    inside = F.btrim("payload", F.lit(" \t\n\x0b\f\r"))
    whole = (F.size("_items") == 2) & (F.get("_items", F.lit(1))["ts"] == "end")
    return F.coalesce(whole & F.col("_j").isNotNull() & inside.startswith("{") & inside.endswith("}"), F.lit(False))


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Raw text of every payload key, and whether the payload is a JSON object.

    Numbers keep their written form, strings lose their quotes, booleans become
    ``true``/``false``; absent keys and JSON null give null.  A payload that is
    not an object (corrupt, empty, ``null``, an array) has ``is_object`` false
    and all fields null.  An object or array inside the payload gives its JSON text.
    """

    def as_written(c: Column) -> Column:
        nested = F.regexp_replace(c, f'"{_NUMBER_MARK}([^"]*)"', "$1")
        return F.when(c.rlike(r"^[\[{]"), nested).otherwise(F.regexp_replace(c, f"^{_NUMBER_MARK}", ""))

    staged = with_payload(messages, _NUMBER_MARK).select("station_id", "seq", "received_at", "_j", _is_object().alias("is_object"))
    return staged.select(
        "station_id",
        "seq",
        "received_at",
        "is_object",
        *[F.when(F.col("is_object"), as_written(F.col(f"_j.{k}"))).alias(k) for k in PAYLOAD_KEYS],
    )


def _first_present(keys: tuple[str, ...]) -> Column:
    return F.coalesce(*[F.col(k) for k in keys])


def _epoch_ts(raw: Column, fallback: Column) -> tuple[Column, Column]:
    value = parse_decimal(raw)
    whole = (
        value.isNotNull()
        & is_finite(value)
        & (value == F.floor(value))
        & (F.abs(value) <= F.lit(_MAX_EPOCH_SECONDS))
    )
    ts = F.when(whole, F.timestamp_seconds(value.cast("bigint"))).otherwise(fallback)
    return ts, whole


def normalize_readings(parsed: DataFrame) -> DataFrame:
    """Resolve aliases and convert the chosen value of each measure to a double.

    Takes the first non-null alias (zero counts as present) and converts only
    that value; a bad first alias gives null instead of falling through.  ``ts``
    is the payload's whole epoch second, else ``received_at``.  Input: the
    object rows of :func:`parse_payloads`.
    """
    ts, _ = _epoch_ts(F.col("ts"), F.col("received_at"))
    return parsed.where("is_object").select(
        "station_id",
        "seq",
        ts.alias("ts"),
        *[parse_decimal(_first_present(keys)).alias(m) for m, keys in ALIASES.items()],
    )


def valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings whose three measures are finite; there is no range check."""
    return readings.where(is_finite(F.col("temperature")) & is_finite(F.col("humidity")) & is_finite(F.col("pm25")))


def classify_messages(weather: DataFrame) -> DataFrame:
    """Every weather message with its converted measures and reject reason.

    Columns: station_id, seq, ts, received_at, temperature, humidity, pm25,
    reject_reason, ts_from_payload.  ``reject_reason`` is null for accepted rows,
    else the first of ``not_json``, ``missing_field``, ``bad_number``; rejected
    rows carry null measures.  Apply to distinct messages for one row per message.
    """
    staged = with_payload(weather).select(
        "station_id",
        "seq",
        "received_at",
        _is_object().alias("_object"),
        *[F.coalesce(*[F.col(f"_j.{k}") for k in keys]).alias(f"_raw_{m}") for m, keys in ALIASES.items()],
        F.col("_j.ts").alias("_raw_ts"),
    )
    ts, from_payload = _epoch_ts(F.col("_raw_ts"), F.col("received_at"))
    values = staged.select(
        "station_id",
        "seq",
        "received_at",
        "_object",
        *[F.col(f"_raw_{m}") for m in MEASURES],
        *[parse_decimal(F.col(f"_raw_{m}")).alias(m) for m in MEASURES],
        F.when(F.col("_object"), ts).otherwise(F.col("received_at")).alias("ts"),
        (F.col("_object") & from_payload).alias("ts_from_payload"),
    )
    missing = F.lit(False)
    bad = F.lit(False)
    for m in MEASURES:
        missing = missing | F.col(f"_raw_{m}").isNull()
        bad = bad | ~is_finite(F.col(m))
    reason = (
        F.when(~F.col("_object"), F.lit(REJECT_NOT_JSON))
        .when(missing, F.lit(REJECT_MISSING))
        .when(bad, F.lit(REJECT_BAD_NUMBER))
    )
    with_reason = values.withColumn("reject_reason", reason)
    accepted = F.col("reject_reason").isNull()
    return with_reason.select(
        "station_id",
        "seq",
        "ts",
        "received_at",
        *[F.when(accepted, F.col(m)).alias(m) for m in MEASURES],
        "reject_reason",
        "ts_from_payload",
    )


INGEST_COLUMNS = ("station_id", "seq", "ts", "received_at", "temperature", "humidity", "pm25", "reject_reason")
INGEST_SCHEMA = (
    "station_id bigint, seq bigint, ts timestamp, received_at timestamp, temperature double, humidity double, "
    "pm25 double, reject_reason string"
)
_REASON_CODES = (REJECT_NOT_JSON, REJECT_MISSING, REJECT_BAD_NUMBER)


def _dedupe_classified(classified: DataFrame) -> DataFrame:
    """One row per ``(station_id, seq)`` of classified messages.

    Exact repeats classify identically, so they are dropped after parsing: the
    shuffle then carries a few fixed-width columns instead of the payload text,
    and the reason travels as a small code so the de-duplication runs as a hash
    aggregate.
    """
    code = F.lit(0)
    for i, reason in enumerate(_REASON_CODES, start=1):
        code = F.when(F.col("reject_reason") == reason, F.lit(i)).otherwise(code)
    coded = classified.withColumn("_reason", code.cast("tinyint")).drop("reject_reason")
    deduped = coded.dropDuplicates(["station_id", "seq"])
    decode = F.when(F.col("_reason") == 0, F.lit(None).cast("string"))
    for i, reason in enumerate(_REASON_CODES, start=1):
        decode = decode.when(F.col("_reason") == i, F.lit(reason))
    return deduped.withColumn("reject_reason", decode).drop("_reason")


def classify_distinct(weather: DataFrame) -> DataFrame:
    """:func:`classify_messages` with exact repeats counted once."""
    return _dedupe_classified(classify_messages(weather))


def ingest_readings(weather: DataFrame) -> DataFrame:
    """Distinct weather messages classified into accepted readings and rejects."""
    return classify_distinct(weather).select(*INGEST_COLUMNS)


def accepted_readings(weather: DataFrame, with_receipt: bool = False) -> DataFrame:
    """Clean readings, one per distinct message: station_id, seq, ts and the three measures.

    The acceptance filter runs after the de-duplicating aggregate.  A filter on
    derived columns placed earlier would be pushed down to the scan with the
    JSON parse copied into it once per field reference.
    """
    cols = list(READING_COLUMNS) + (["received_at", "ts_from_payload"] if with_receipt else [])
    deduped = classify_messages(weather).withColumn("accepted", F.col("reject_reason").isNull()).drop(
        "reject_reason").dropDuplicates(["station_id", "seq"])
    return deduped.where("accepted").select(*cols)


def flagged_readings(weather: DataFrame) -> DataFrame:
    """Every weather message as a reading row with an ``accepted`` flag; repeats are kept.

    For consumers that rank or pick readings (the buffer, latest values): they
    order rejected rows last and drop them after their own window or aggregate,
    so the full table needs no de-duplicating shuffle and the acceptance test
    is evaluated once per row.
    """
    classified = classify_messages(weather)
    return classified.select(*READING_COLUMNS, F.col("reject_reason").isNull().alias("accepted"))
