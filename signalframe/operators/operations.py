"""Operations-log analysis: request routing, error rates, latency, capacity and target health.

The routing rules and service sizes are the platform's six services; the
balancer probes targets on a fixed grid, so per-target sequences grow with
time, not with traffic, and a per-target window stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HEALTH_AGENT = "ELB-HealthChecker/2.0"

# Path patterns of the routed services, as (service, pattern); the queue worker has none.
ROUTES: tuple[tuple[str, str], ...] = (
    ("guest", "/guests/*"),
    ("host", "/host/*"),
    ("payment", "/payments/*"),
    ("search", "/search/*"),
    ("view", "/listings/*"),
)
# Desired task count per service.
DESIRED_COUNT: dict[str, int] = {"view": 3, "guest": 3, "payment": 2, "search": 4, "host": 2, "update": 2}
QUEUE_SERVICE = "update"
CPU_TARGET_PCT = 65.0
MESSAGES_PER_TASK = 100.0
MAX_SCALE = 4


def _pattern_regex(pattern: str) -> str:
    import re

    return "^" + ".*".join(re.escape(part) for part in pattern.split("*")) + "$"


def route(path: F.Column) -> F.Column:
    """The service whose pattern matches the path up to any '?', rules in alphabetical order."""
    bare = F.split(F.coalesce(path, F.lit("")), r"\?", 2)[0]
    expr = F.lit(None).cast("string")
    for service, pattern in sorted(ROUTES, reverse=True):
        expr = F.when(bare.rlike(_pattern_regex(pattern)), F.lit(service)).otherwise(expr)
    return expr


def client_requests(requests: DataFrame) -> DataFrame:
    """Requests other than balancer health checks, each request_id once."""
    return requests.where(F.col("user_agent") != HEALTH_AGENT).dropDuplicates(["request_id"])


def search_texts(requests: DataFrame) -> DataFrame:
    """The decoded text ``q`` of every search request; a ``%`` that starts no escape stays."""
    path = F.split("path", r"\?", 2)
    text = F.regexp_extract(F.concat(F.lit("&"), F.get(path, F.lit(1))), r"&q=([^&]*)|&q(?:&|$)", 1)
    found = requests.where(~F.col("user_agent").eqNullSafe(HEALTH_AGENT)).dropDuplicates(["request_id"])
    found = found.where(F.lower(path[0]).isin("/search", "/search/"))
    return found.select(F.url_decode(F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")).alias("q")).where("q != ''")


def route_requests(requests: DataFrame) -> DataFrame:
    """Each client request with its routed service, or routed_status 404 when no rule matches."""
    routed = client_requests(requests).withColumn("service", route(F.col("path")))
    return routed.withColumn("routed_status", F.when(F.col("service").isNull(), F.lit(404)).cast("int"))


def request_error_rates(routed: DataFrame) -> DataFrame:
    """Hourly requests, server and client errors per cluster and service."""
    status = F.col("status")
    out = routed.groupBy("cluster_id", "service", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status.isNull() | (status >= 500)).alias("server_errors"),
        F.count_if((status >= 400) & (status <= 499)).alias("client_errors"),
    )
    return out.withColumn("error_rate", F.col("server_errors") / F.col("requests"))


def latency_percentiles(routed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate daily latency median, 95th and 99th percentiles per service."""
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    out = routed.where(F.col("latency_ms").isNotNull()).groupBy("service", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return out.select("service", "day", "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(("p50", "p95", "p99"))])


def path_template(path: F.Column) -> F.Column:
    """The path before any '?', with each run of ASCII digits replaced by '{n}'."""
    bare = F.split(F.coalesce(path, F.lit("")), r"\?", 2)[0]
    return F.regexp_replace(bare, "[0-9]+", "{n}")


def top_paths(requests: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent path templates over all requests (each request once).

    Counts are exact: templates are few, so the grouped count combines map side
    into one partial row per template and partition before a top-k sort.
    """
    distinct = requests.select("request_id", "path").dropDuplicates(["request_id"])
    counts = distinct.groupBy(path_template(F.col("path")).alias("template")).agg(F.count(F.lit(1)).alias("hits"))
    return counts.orderBy(F.col("hits").desc(), F.col("template").asc()).limit(k)


def capacity_report(metrics: DataFrame) -> DataFrame:
    """Tasks needed per cluster, service and UTC hour: CPU target 65%, or 100 queued messages per task.

    The raw need is clamped to ``[desired, 4 x desired]``.
    """
    service = F.lower(F.col("service"))
    desired_map = F.create_map(*[F.lit(x) for kv in DESIRED_COUNT.items() for x in kv])
    is_queue = service == QUEUE_SERVICE
    usable = F.when(is_queue, F.col("queue_depth").isNotNull()).otherwise(
        F.col("cpu_pct").isNotNull() & ~F.isnan("cpu_pct")
    )
    staged = metrics.withColumn("service", service).where(usable).withColumn(
        "desired_count", F.try_element_at(desired_map, F.col("service")).cast("int")
    ).where(F.col("desired_count").isNotNull())
    load = F.when(is_queue, F.col("queue_depth").cast("double")).otherwise(F.col("tasks") * F.col("cpu_pct"))
    grouped = staged.withColumn("_load", load).groupBy(
        "cluster_id", "service", F.date_trunc("hour", "ts").alias("period")
    ).agg(F.count(F.lit(1)).alias("samples"), F.avg("_load").alias("_avg"), F.first("desired_count").alias("desired_count"))
    target = F.when(F.col("service") == QUEUE_SERVICE, F.lit(MESSAGES_PER_TASK)).otherwise(F.lit(CPU_TARGET_PCT))
    raw = F.ceil(F.col("_avg") / target)
    needed = F.least(F.col("desired_count") * MAX_SCALE, F.greatest(F.col("desired_count"), raw)).cast("int")
    return grouped.select("cluster_id", "service", "period", "samples", "desired_count", needed.alias("needed_tasks"))


def probes(requests: DataFrame) -> DataFrame:
    """Balancer probes with a target, each request_id once, with ``ok`` for a 2xx or 3xx answer."""
    p = requests.where((F.col("user_agent") == HEALTH_AGENT) & F.col("target_id").isNotNull())
    p = p.dropDuplicates(["request_id"])
    ok = F.coalesce((F.col("status") >= 200) & (F.col("status") <= 399), F.lit(False))
    return p.select("target_id", "request_id", "ts", ok.alias("ok"))


def health_states(probe_log: DataFrame, healthy_after: int = 2, unhealthy_after: int = 3) -> DataFrame:
    """Target state after each probe: healthy after 2 straight passes, unhealthy after 3 straight failures.

    Runs of equal outcomes are numbered with a running sum of changes; the
    position within the run decides a new state, and the last decided state is
    carried forward, starting from ``initial``.
    """
    w = Window.partitionBy("target_id").orderBy("ts", "request_id")
    changed = F.coalesce(F.col("ok") != F.lag("ok").over(w), F.lit(True)).cast("int")
    runs = probe_log.withColumn("_run", F.sum(changed).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    in_run = Window.partitionBy("target_id", "_run").orderBy("ts", "request_id")
    runs = runs.withColumn("_pos", F.row_number().over(in_run))
    decided = (
        F.when(F.col("ok") & (F.col("_pos") >= healthy_after), F.lit("healthy"))
        .when(~F.col("ok") & (F.col("_pos") >= unhealthy_after), F.lit("unhealthy"))
    )
    carried = F.last(decided, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return runs.select("target_id", "request_id", "ts", "ok", F.coalesce(carried, F.lit("initial")).alias("state"))


def target_availability(states: DataFrame) -> DataFrame:
    """Per target and UTC day: probes, healthy probes and share, and state flips."""
    w = Window.partitionBy("target_id").orderBy("ts", "request_id")
    flip = (F.col("state") != F.coalesce(F.lag("state").over(w), F.lit("initial"))).cast("int")
    daily = states.withColumn("_flip", flip).groupBy("target_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("probes"),
        F.count_if(F.col("state") == "healthy").alias("healthy"),
        F.sum("_flip").alias("flips"),
    )
    return daily.select("target_id", "day", "probes", "healthy", (F.col("healthy") / F.col("probes")).alias("healthy_share"), "flips")
