"""Payload parsing, alias resolution and rejection, checked on fixtures and against a plain-Python reader."""

import json
import math
import os
import re

from pyspark.sql import functions as F

from signalframe.operators import ingest
from signalframe.sources.tables import read_messages, table_location

from helpers import messages


def _ingest(spark, payloads):
    return ingest.ingest_readings(messages(spark, payloads)).orderBy("seq").collect()


def test_alias_and_conversion_fixtures(spark):
    rows = _ingest(spark, [
        '{"temp":20,"hum":50,"pm":5}',
        '{"temperature":null,"t":21,"h":50,"p":5}',
        '{"temperature":0,"temp":9,"h":50,"p":5}',
        '{"t":"26.4","h":50,"p":5}',
    ])
    assert [(r.temperature, r.humidity, r.pm25, r.reject_reason) for r in rows] == [
        (20.0, 50.0, 5.0, None), (21.0, 50.0, 5.0, None), (0.0, 50.0, 5.0, None), (26.4, 50.0, 5.0, None),
    ]


def test_rejections(spark):
    rows = _ingest(spark, [
        '{"temperature":"abc","temp":20,"h":50,"p":5}',
        '{"t":20,"h":50}',
        '{"t":"Infinity","h":50,"p":5}',
        '{bad',
        'null',
        '{"t":null,"h":50,"p":5}',
        '{"t":"","h":50,"p":5}',
        '[1,2,3]',
        '',
        '{"t":true,"h":50,"p":5}',
        '{"t":"12d","h":50,"p":5}',
    ])
    assert [r.reject_reason for r in rows] == [
        "bad_number", "missing_field", "bad_number", "not_json", "not_json", "missing_field", "bad_number",
        "not_json", "not_json", "bad_number", "bad_number",
    ]
    assert all(r.temperature is None and r.humidity is None and r.pm25 is None for r in rows)


def test_repeated_key_keeps_last_and_ts_choice(spark):
    rows = _ingest(spark, ['{"t":1,"t":2,"h":50,"p":5,"ts":1718900000}', '{"t":1,"h":50,"p":5,"ts":1.5}'])
    assert rows[0].temperature == 2.0
    assert rows[0].ts.timestamp() == 1718900000
    assert rows[1].ts == rows[1].received_at


def test_repeats_and_other_topics(spark):
    df = messages(spark, ['{"t":1,"h":2,"p":3}'] * 1)
    dup = df.unionByName(df).unionByName(messages(spark, ['{"t":1,"h":2,"p":3}'], start_seq=9, topic="status"))
    weather = dup.where(F.col("topic").endswith("/weather"))
    assert ingest.ingest_readings(weather).count() == 1


def _py_number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        s = v.strip()
        if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
            return float(s)
    return None


def _py_ingest(payload):
    """Independent reading of one payload in plain Python (last repeated key wins)."""
    try:
        obj = json.loads(payload, object_pairs_hook=lambda pairs: dict(pairs))
    except (ValueError, TypeError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    chosen = {}
    for m, keys in ingest.ALIASES.items():
        present = [obj[k] for k in keys if k in obj and obj[k] is not None]
        chosen[m] = present[0] if present else None
    if any(v is None for v in chosen.values()):
        return "missing_field", None
    values = {m: _py_number(v) for m, v in chosen.items()}
    if any(v is None or math.isnan(v) or math.isinf(v) for v in values.values()):
        return "bad_number", None
    return None, values


def test_ingest_matches_plain_python_on_odd_rows(spark, odd_dir):
    weather = read_messages(spark, table_location(odd_dir, "messages"))
    got = {(r.station_id, r.seq): r for r in ingest.ingest_readings(weather).collect()}
    raw = weather.select("station_id", "seq", "payload").distinct().collect()
    assert len(got) == len({(r.station_id, r.seq) for r in raw})
    for r in raw:
        reason, values = _py_ingest(r.payload)
        row = got[(r.station_id, r.seq)]
        assert row.reject_reason == reason, (r.payload, row.reject_reason, reason)
        if values:
            assert (row.temperature, row.humidity, row.pm25) == (values["temperature"], values["humidity"], values["pm25"])


def test_accepted_plus_rejected_equals_distinct_messages(spark, sf001):
    weather = read_messages(spark, table_location(sf001, "messages"))
    out = ingest.ingest_readings(weather)
    assert out.count() == weather.select("station_id", "seq").distinct().count()
    assert out.select("station_id", "seq").distinct().count() == out.count()


def test_parse_payloads_flags_non_objects(spark):
    df = ingest.parse_payloads(messages(spark, ['{"t":"26.4","h":true}', "null", "[1]", ""])).orderBy("seq").collect()
    assert [r.is_object for r in df] == [True, False, False, False]
    assert (df[0].t, df[0].h, df[0].ts) == ("26.4", "true", None)


def test_declared_schema_reads_topic_family(spark, sf001):
    df = read_messages(spark, table_location(sf001, "messages"), topic_suffix="/status")
    assert df.where(~F.col("topic").endswith("/status")).count() == 0
    assert os.path.basename(table_location(sf001, "messages")) == "messages.parquet"


def test_ingest_job_writes_both_tables_and_counts(spark, sf001):
    import tempfile

    from signalframe.plans.telemetry import quarantine_table, readings_table, run_ingest

    out = tempfile.mkdtemp(prefix="ingest-", dir="/tmp") + "/tables"
    counts = run_ingest(spark, table_location(sf001, "messages"), out)
    accepted = spark.read.parquet(readings_table(out))
    rejected = spark.read.parquet(quarantine_table(out))
    assert counts == {"accepted": accepted.count(), "rejected": rejected.count()}
    assert accepted.where(F.col("reject_reason").isNotNull()).count() == 0
    assert rejected.where(F.col("reject_reason").isNull()).count() == 0


def test_only_whole_json_objects_count_and_numbers_keep_their_text(spark):
    # Payloads made up for this test.
    payloads = ['{"t":26.40,"h":1e2,"p":"7, 8","ts":300000000000}', "{'t':1}", '{"t":1} {"h":2}', '{"t":1},{"h":2}', '{"t":NaN}', '{"t":01}']
    parsed = ingest.parse_payloads(messages(spark, payloads)).orderBy("seq").collect()
    assert [r.is_object for r in parsed] == [True, False, False, False, False, False]
    assert (parsed[0].t, parsed[0].h, parsed[0].p) == ("26.40", "1e2", "7, 8")
    later = ingest.normalize_readings(ingest.parse_payloads(messages(spark, payloads[:1])))
    assert later.selectExpr("unix_seconds(ts)").first()[0] == 300000000000


def test_nested_payload_values_keep_their_json_text(spark):
    df = ingest.parse_payloads(messages(spark, ['{"t":{"a":1,"b":["2",-3.50]},"h":26.40,"p":"7","ts":[1e2]}'])).first()
    assert (df.t, df.h, df.p, df.ts) == ('{"a":1,"b":["2",-3.50]}', "26.40", "7", "[1e2]")


def test_numbers_and_objects_with_white_space_around(spark):
    """Made-up texts with line ends and Unicode spaces, which a number and an object may have around them."""
    from signalframe.functions.text import parse_decimal

    texts = {"12": 12.0, " 1e2\n": 100.0, " 7.5 ": 7.5, "3\u0085": 3.0, "12d": None, "NaN": None, "": None, "1 2": None}
    df = spark.createDataFrame(list(texts.items()), "c string, want double")
    assert df.where(~parse_decimal(F.col("c")).eqNullSafe(F.col("want"))).count() == 0
    payloads = {'\n\t{"t":1} \r\n': True, "{}": True, "[{}]": False, "{": False, '{"t":1} ': False, "": False, '{"t":1}{}': False}
    rows = spark.createDataFrame(list(payloads.items()), "payload string, want boolean").select(
        F.lit(1).alias("station_id"), F.monotonically_increasing_id().alias("seq"), F.current_timestamp().alias("received_at"), "payload", "want")
    got = ingest.parse_payloads(rows).join(rows, "seq")
    assert got.where(F.col("is_object") != F.col("want")).count() == 0
