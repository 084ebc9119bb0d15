"""Tables that streams keep by deltas: taps, the catalog's write path, target health; small made-up rows, odd orders, restarts."""

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from signalframe.operators import alerts, catalog, ingest, operations
from signalframe.sources import deltas, schemas, versions
from signalframe.streaming import catalog as scat
from signalframe.streaming import operations as sops
from signalframe.streaming import telemetry as stel

from helpers import same_rows

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def land(spark, rows, schema, sizes, folder=None):
    """Write rows as one file for each size, and return the folder."""
    folder = folder or tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    at = 0
    for i, n in enumerate(sizes):
        spark.createDataFrame(rows[at : at + n], schema).coalesce(1).write.parquet(f"{folder}/part{i:03}")
        at += n
    assert at >= len(rows)
    return folder


def files(folder, some="*"):
    return f"{folder}/part{some}/*.parquet"


@pytest.fixture
def often(monkeypatch):
    """Merge after every third batch, so that short tests see merged folders."""
    monkeypatch.setattr(deltas, "MERGE_EVERY", 3)


def out():
    return tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")


def test_flow_taps_in_any_order_and_batch_size(spark, often):
    rng = random.Random(2)
    rows = []
    for i in range(120):
        payload = rng.choice(['{"temperature": 35, "humidity": 50, "pm25": 3}', '{"temperature": 20, "humidity": 50, "pm25": 3}', "broken", '{"t": 20, "h": 10, "p": 90}'])
        rows.append((rng.choice((1, 2, 70_000)), i * 1000, "stations/1/weather", T0 + dt.timedelta(seconds=i), payload))
    rows += rng.choices(rows, k=40) + [(9, 1, "stations/9/status", T0, "{}")]
    batch = spark.createDataFrame(list(set(rows)), schemas.MESSAGES).where(F.col("topic").endswith("/weather"))
    events = alerts.alert_events(ingest.accepted_readings(batch)).select("station_id", "seq", "alerts")
    both = batch.select(F.lit("raw").alias("flow"), "station_id", "seq", "payload", F.lit(None).cast(events.schema["alerts"].dataType).alias("alerts")).unionByName(
        batch.join(events, ["station_id", "seq"]).select(F.lit("alerts").alias("flow"), "station_id", "seq", "payload", "alerts"))
    want = both.groupBy("flow", "station_id").agg(F.count("*"), F.max_by(F.struct("seq", "payload", "alerts"), "seq").alias("n")).select(
        "flow", "station_id", F.col("count(1)").alias("messages"), F.col("n.seq").alias("last_seq"), F.col("n.payload").alias("last_payload"), F.col("n.alerts").alias("last_alerts"))
    for sizes in ([1, 2, 50, 7, 30, 11, 60], [161]):
        rng.shuffle(rows)
        folder, to = land(spark, rows, schemas.MESSAGES, sizes), out()
        stel.stream_alerts_fanout(spark, files(folder, "00[01]"), to, max_files_per_trigger=1, with_taps=True)
        stel.stream_alerts_fanout(spark, files(folder), to, max_files_per_trigger=1, with_taps=True)
        same_rows(stel.flow_taps(spark, to), want)
        assert spark.read.parquet(f"{to}/raw").count() == 160
        same_rows(stel.alert_channel(spark, to).select("station_id", "seq", "alerts"), events)


def test_flow_taps_keep_one_row_for_each_flow_and_station(spark):
    """Landing numbers that lie far apart take no more room; a message that lands again in a later batch counts once."""
    rows = [(i % 2, 226_558_771_845_002_624 + i * 10**9, "stations/1/weather", T0 + dt.timedelta(seconds=i), '{"temperature": 35, "humidity": 50, "pm25": 3}') for i in range(40)]
    folder, to = land(spark, rows + rows[:10], schemas.MESSAGES, [40, 10]), out()
    stel.stream_alerts_fanout(spark, files(folder), to, max_files_per_trigger=1, with_taps=True)
    assert spark.read.parquet(f"{to}/taps/v=0").count() + spark.read.parquet(f"{to}/taps/v=1").count() == 4
    assert sorted((r["flow"], r["station_id"], r["messages"]) for r in stel.flow_taps(spark, to).collect()) == [
        ("alerts", 0, 20), ("alerts", 1, 20), ("raw", 0, 20), ("raw", 1, 20)]


def change(event, listing, version, op="upsert", attempt=1, ok=True, title="quiet harbour"):
    after = None if op.lower() == "delete" else (11, "Marrowby", Decimal("120.00"), ["wifi"], title, f"body {version}")
    return (event, listing, version, op, T0 + dt.timedelta(minutes=event), T0 + dt.timedelta(hours=attempt), attempt, ok, after)


@pytest.fixture
def market(spark):
    listings = spark.createDataFrame([(i, 10, "Old", Decimal("1.00"), ["wifi"], "title", None if i == 3 else f"text {i}", 5, i == 4, T0) for i in range(1, 7)], schemas.LISTINGS)
    photos = spark.createDataFrame([(k, k % 4, f"p{k}", 1, T0 - dt.timedelta(days=k)) for k in range(9)] * 2, schemas.PHOTOS)
    log = [change(10, 1, 9), change(11, 1, 8), change(12, 2, 9, "DELETE"), change(13, 2, 7), change(14, 7, 1, title=" 　"), change(15, 7, 0), change(16, 3, 99, title=None),
           change(17, 5, 4), change(18, 8, 1, title="..."), change(21, 4, 6), change(22, 6, 5, "delete")]
    log += [change(19, 5, 50, attempt=a, ok=False) for a in range(1, 6)] + [change(20, 5, 40, attempt=a, ok=a == 6) for a in range(1, 7)]
    return listings, photos, log + log[:4]


def test_delta_folders_stay_bounded_and_keep_every_key(spark, often):
    table = deltas.DeltaTable(f"{out()}/t", deltas.newest("k"))
    assert table.read(spark) is None
    for n in range(12):
        table.write(spark.createDataFrame([(n % 5, n), (100 + n, n)], "k long, x long"), n)
    got = {r["k"]: r["x"] for r in table.read(spark).collect()}
    assert got == {**{n % 5: n for n in range(12)}, **{100 + n: n for n in range(12)}}
    assert {r["k"]: r["x"] for r in table.read(spark, upto=9).collect()}[4] == 9
    assert len([name for name, _ in versions.children(spark, table.root) if name.startswith("v=")]) <= 6


def test_health_stream_counts_late_requests_once(spark, often):
    rng = random.Random(6)

    def probe(i, minute, target, status):
        return (i, 1, T0 + dt.timedelta(minutes=minute), target, "GET", "/health", status, 1.0, 1, operations.HEALTH_AGENT)

    rows = [probe(i, i * 7, rng.choice((1, 2, 3)), rng.choice((200, 200, 500, None))) for i in range(160)]
    late = [probe(900, 5, 1, 200), probe(901, 6, 2, 500)]
    stream = rows[:40] + rows[30:80] + late + rows[80:120] + late + rows[:9] + rows[120:]
    folder, to = land(spark, stream, schemas.REQUESTS, [40, 52, 25, 26, len(stream) - 143]), out()
    sops.stream_health_states(spark, files(folder, "00[01]"), to, max_files_per_trigger=1)
    sops.stream_health_states(spark, files(folder), to, max_files_per_trigger=1)
    states = operations.health_states(operations.probes(spark.createDataFrame(rows, schemas.REQUESTS)))
    last = states.groupBy("target_id").agg(F.max_by(F.struct("ts", "state"), F.struct("ts", "request_id")).alias("r")).select("target_id", "r.*")
    same_rows(sops.current_target_states(spark, to), last)
    assert {r["target_id"]: r["dropped"] for r in sops.current_target_states(spark, to, with_dropped=True).collect()} == {1: 1, 2: 1, 3: 0}


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_live_catalog_is_read_without_gathering_a_table(spark):
    listings = spark.createDataFrame([(i, 1, "Port", Decimal(9), ["wifi"], "Bay", "calm bay", 1, False, T0) for i in range(20)], schemas.LISTINGS)
    photos = spark.createDataFrame([(1, 3, "key", 10, T0)], schemas.PHOTOS)
    to = out()
    scat.CatalogTables(to).seed(listings, photos)
    live = scat.live_catalog(spark, to)
    assert "Broadcast" not in plan(live) and live.where("terms = 2").count() == 20
