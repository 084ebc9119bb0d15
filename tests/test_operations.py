"""Routing, capacity and target-health rules on hand-built logs."""

import datetime as dt

from signalframe.operators import operations as ops
from signalframe.sources import schemas

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def test_routing(spark):
    paths = ["/listings/7", "/search/", "/search", "/Search/", "", "/search/?q=a/b", "/guests/1/trips?x=1", "/other"]
    rows = [(i, 1, T0, None, "GET", p, 200, 1.0, 1, "curl") for i, p in enumerate(paths)]
    got = [(r.service, r.routed_status) for r in
           ops.route_requests(spark.createDataFrame(rows, schemas.REQUESTS)).orderBy("request_id").collect()]
    assert got == [("view", None), ("search", None), (None, 404), (None, 404), (None, 404), ("search", None),
                   ("guest", None), (None, 404)]


def test_health_state_machine(spark):
    outcomes = [200, 200, 500, 500, None, 200, 301]
    rows = [(i, 1, T0 + dt.timedelta(seconds=30 * i), 5, "GET", "/health", s, 1.0, 1, ops.HEALTH_AGENT)
            for i, s in enumerate(outcomes)]
    states = [r.state for r in ops.health_states(ops.probes(spark.createDataFrame(rows, schemas.REQUESTS)))
              .orderBy("ts").collect()]
    assert states == ["initial", "healthy", "healthy", "healthy", "unhealthy", "unhealthy", "healthy"]


def test_capacity(spark):
    rows = [(1, "Payment", T0, 2, 90.0, 1.0, None), (1, "payment", T0, 2, 90.0, 1.0, None),
            (1, "update", T0, 1, None, 1.0, 50), (1, "update", T0 + dt.timedelta(hours=1), 1, None, 1.0, 450),
            (1, "update", T0 + dt.timedelta(hours=2), 1, None, 1.0, 5000), (1, "view", T0, 1, float("nan"), 1.0, None)]
    out = ops.capacity_report(spark.createDataFrame(rows, schemas.METRICS)).orderBy("service", "period").collect()
    assert [(r.service, r.needed_tasks) for r in out] == [("payment", 3), ("update", 2), ("update", 5), ("update", 8)]


def test_templates(spark):
    rows = [(1, 1, T0, None, "GET", "/listings/42/photos?page=3", 200, 1.0, 1, "curl"),
            (2, 1, T0, None, "GET", "/listings/7/photos", 200, 1.0, 1, "curl")]
    top = ops.top_paths(spark.createDataFrame(rows, schemas.REQUESTS)).collect()
    assert [(r.template, r.hits) for r in top] == [("/listings/{n}/photos", 2)]
