"""Service-graph queries over node (components), edge (links) and trace tables.

Lookups are joins; multi-hop questions (reachability, components, blast
radius) are breadth-first expansions written as repeated joins of a frontier
with the edge list, one Spark job per hop, with the lineage cut by a reliable
checkpoint so deep graphs neither re-run earlier hops nor grow the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.operators.components import connected_components
from signalframe.operators.quantiles import exact_percentiles
from signalframe.session import materialize

# Category codes of graph nodes with their display names.
CATEGORY_NAMES: dict[str, str] = {
    "net": "Networking & Delivery",
    "compute": "Compute",
    "storage": "Storage",
    "db": "Database",
    "intg": "App Integration",
    "search": "Search & Analytics",
    "actor": "Actor",
    "misc": "Domain",
}


def normalized_label(path: F.Column) -> F.Column:
    return F.lower(F.trim(path))


def edges_on_path(links: DataFrame, path: str = "read") -> DataFrame:
    """Edges labelled ``path`` or ``both`` after trimming and lower-casing; null labels never match."""
    label = normalized_label(F.col("path"))
    return links.where(label.isin(path.strip().lower(), "both")).select("edge_id", "src", "dst", label.alias("label"))


def path_nodes(links: DataFrame, path: str = "read", extra: Sequence[str] = ()) -> DataFrame:
    """Distinct endpoints of a path's edges, plus caller-given extra nodes."""
    edges = edges_on_path(links, path)
    nodes = edges.select(F.col("src").alias("node_id")).union(edges.select(F.col("dst").alias("node_id")))
    if extra:
        spark = links.sparkSession
        nodes = nodes.union(spark.createDataFrame([(e,) for e in extra], "node_id string"))
    return nodes.where(F.col("node_id").isNotNull()).distinct()


def resolve_edges(links: DataFrame, components: DataFrame) -> DataFrame:
    """Edges whose endpoints both exist, with each endpoint's lower-cased category and name."""
    nodes = components.select("node_id", F.lower("cat").alias("cat"), "name")
    src = nodes.select(F.col("node_id").alias("src"), F.col("cat").alias("src_cat"), F.col("name").alias("src_name"))
    dst = nodes.select(F.col("node_id").alias("dst"), F.col("cat").alias("dst_cat"), F.col("name").alias("dst_name"))
    return links.join(src, "src").join(dst, "dst").select(
        "edge_id", "src", "dst", "path", "src_cat", "src_name", "dst_cat", "dst_name"
    )


def describe_nodes(components: DataFrame) -> DataFrame:
    """Node detail with the category display name (null for unknown codes)."""
    names = F.create_map(*[F.lit(x) for kv in CATEGORY_NAMES.items() for x in kv])
    cat = F.lower("cat")
    return components.select(
        "node_id", cat.alias("cat"), F.try_element_at(names, cat).alias("cat_name"), "name", "service",
        "responsibility", "scaling", "tech",
    )


def incident_edges(links: DataFrame, seeds: Sequence[str] = ("global.dns",)) -> DataFrame:
    """Edges that start or end at a seed, marked by which ends are seeds."""
    seed_list = list(seeds)
    is_src = F.col("src").isin(seed_list)
    is_dst = F.col("dst").isin(seed_list)
    touches = F.when(is_src & is_dst, "both").when(is_src, "src").otherwise("dst")
    return links.where(is_src | is_dst).select("edge_id", "src", "dst", "path", touches.alias("touches"))


def undirected(links: DataFrame) -> DataFrame:
    """Each edge in both directions as (a, b, forward)."""
    fwd = links.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.lit(True).alias("forward"))
    rev = links.select(F.col("dst").alias("a"), F.col("src").alias("b"), F.lit(False).alias("forward"))
    return fwd.unionByName(rev).where(F.col("a").isNotNull() & F.col("b").isNotNull())


def neighbors(links: DataFrame, components: DataFrame) -> DataFrame:
    """Per component, the components one hop away either way, with edge counts each way."""
    ids = components.select("node_id")
    pairs = undirected(links).where(F.col("a") != F.col("b"))
    counted = pairs.groupBy(F.col("a").alias("node_id"), F.col("b").alias("neighbor_id")).agg(
        F.count_if("forward").alias("out_edges"), F.count_if(~F.col("forward")).alias("in_edges")
    )
    return counted.join(ids, "node_id", "left_semi").join(
        ids.withColumnRenamed("node_id", "neighbor_id"), "neighbor_id", "left_semi"
    ).select("node_id", "neighbor_id", "out_edges", "in_edges")


def unconnected_nodes(links: DataFrame, components: DataFrame, seed: str = "global.dns") -> DataFrame:
    """Components other than the seed with no edge to or from it."""
    touching = links.where((F.col("src") == seed) | (F.col("dst") == seed))
    near = touching.select(F.when(F.col("src") == seed, F.col("dst")).otherwise(F.col("src")).alias("node_id"))
    return components.select("node_id").where(F.col("node_id") != seed).join(near, "node_id", "left_anti")


def trace_hops(traces: DataFrame) -> DataFrame:
    """Consecutive hops of each trace, after dropping repeats and null nodes.

    A trace's visits are bounded by the request, not by data volume, so one
    window per trace stays small.
    """
    visits = traces.where(F.col("node_id").isNotNull()).dropDuplicates(["trace_id", "step"])
    w = Window.partitionBy("trace_id").orderBy("step")
    hops = visits.select("trace_id", "step", F.lag("node_id").over(w).alias("prev_node"), "node_id")
    return hops.where(F.col("prev_node").isNotNull())


def slow_hops(traces: DataFrame) -> DataFrame:
    """Hop durations in milliseconds per ordered pair of nodes: count, median, 95th percentile and total.

    A duration is the time from the previous visit of the trace; it is negative where clocks disagree.
    """
    visits = traces.where(F.col("node_id").isNotNull()).dropDuplicates(["trace_id", "step"])
    w = Window.partitionBy("trace_id").orderBy("step")
    micros = F.unix_micros("ts")
    hops = visits.select(F.lag("node_id").over(w).alias("prev_node"), "node_id", (micros - F.lag(micros).over(w)).alias("micros"))
    hops = hops.where(F.col("prev_node").isNotNull()).withColumn("ms", F.col("micros") / 1000)
    pair = ["prev_node", "node_id"]
    totals = hops.groupBy(*pair).agg(F.count(F.lit(1)).alias("hops"), (F.sum("micros") / 1000).alias("total_ms"))
    ranked = exact_percentiles(hops, pair, "ms", {"median_ms": 50, "p95_ms": 95})
    return totals.join(ranked, pair, "left").select(*pair, "hops", "median_ms", "p95_ms", "total_ms")


def match_hops(hops: DataFrame, links: DataFrame) -> DataFrame:
    """The edge each hop travels: the smallest forward edge, else the smallest reverse edge."""
    first = links.groupBy("src", "dst").agg(F.min("edge_id").alias("edge_id"))
    fwd = first.select(F.col("src").alias("prev_node"), F.col("dst").alias("node_id"), F.col("edge_id").alias("_fwd"))
    rev = first.select(F.col("dst").alias("prev_node"), F.col("src").alias("node_id"), F.col("edge_id").alias("_rev"))
    joined = hops.join(fwd, ["prev_node", "node_id"], "left").join(rev, ["prev_node", "node_id"], "left")
    direction = F.when(F.col("_fwd").isNotNull(), "forward").when(F.col("_rev").isNotNull(), "reverse").otherwise("none")
    return joined.select(
        "trace_id", "step", "prev_node", "node_id", F.coalesce("_fwd", "_rev").alias("edge_id"), direction.alias("direction")
    )


def trace_path_validity(traces: DataFrame, matched: DataFrame) -> DataFrame:
    """Per trace: hop counts by direction, whether every hop follows an edge, and its duration."""
    spans = traces.groupBy("trace_id").agg(
        ((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / 1e6).alias("duration_s")
    )
    counts = matched.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("hops"),
        F.count_if(F.col("direction") == "forward").alias("forward"),
        F.count_if(F.col("direction") == "reverse").alias("reverse"),
        F.count_if(F.col("direction") == "none").alias("missing"),
    )
    out = spans.join(counts, "trace_id", "left").fillna(0, ["hops", "forward", "reverse", "missing"])
    return out.select("trace_id", "hops", "forward", "reverse", "missing", (F.col("missing") == 0).alias("valid"),
                      "duration_s")


def breadth_first(edges: DataFrame, sources: DataFrame, max_hops: int | None = None,
                  stop_at: str | None = None) -> DataFrame:
    """Shortest hop counts from each source along directed ``(src, dst)`` edges.

    ``sources`` has a ``source`` column.  Returns (source, node_id, hops) for
    every node reachable in one or more hops, the source itself excluded.
    Each round joins the newest frontier with the edges and keeps pairs not
    seen before; it stops when a round adds nothing, so cycles terminate.
    A ``stop_at`` node is recorded when reached but not expanded further
    (except from itself as a source).  Every round's new pairs are written
    once with ``checkpoint()``, so the seen set is a union of written steps
    and no round recomputes an earlier one.
    """
    adj = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    adj = materialize(adj)
    frontier = sources.select("source", F.col("source").alias("node_id")).distinct()
    seen = frontier.withColumn("hops", F.lit(0))
    seen = materialize(seen)
    frontier = seen
    depth = 0
    while max_hops is None or depth < max_hops:
        depth += 1
        expandable = frontier
        if stop_at is not None:
            expandable = frontier.where((F.col("node_id") != stop_at) | (F.col("node_id") == F.col("source")))
        step = (
            expandable.join(adj, expandable["node_id"] == adj["src"])
            .select("source", F.col("dst").alias("node_id"))
            .distinct()
            .join(seen.select("source", "node_id"), ["source", "node_id"], "left_anti")
            .withColumn("hops", F.lit(depth))
        )
        step = materialize(step)
        if step.isEmpty():
            break
        seen = seen.unionByName(step)
        frontier = step
    return seen.where(F.col("hops") > 0)


def reachable_nodes(links: DataFrame, components: DataFrame, path: str = "write") -> DataFrame:
    """From every actor node, the nodes reachable along one path's edges, with fewest hops."""
    edges = edges_on_path(links, path)
    actors = components.where(F.lower("cat") == "actor").select(F.col("node_id").alias("source"))
    return breadth_first(edges, actors).select("source", "node_id", F.col("hops").cast("int").alias("hops"))


def downstream_impact(links: DataFrame, components: DataFrame) -> DataFrame:
    """Per component, how many distinct nodes lie downstream and the deepest shortest route to them.

    Expanding every node's full downstream set would materialise node pairs,
    and through a shared hub (a node that most deployments link to) that is
    every source times every node.  Instead the hub, the node with the most
    incoming edges, is expanded once, and every other expansion stops at it:

    - ``R``: nodes downstream of the hub with hub distances ``d(u)``, plus the hub at 0;
    - ``L(v)``: nodes ``v`` reaches without passing through the hub, with distances ``l(v, u)``.

    Both come from one breadth-first pass in which the hub expands only as a source.

    If ``v`` reaches the hub (at ``l(v, hub)``), its downstream set is
    ``L(v) | R`` without ``v``, of size ``|L(v)| + |R| - |L(v) & R| - [v in R]``.
    Its distance to ``u`` is ``l(v, u)``, ``l(v, hub) + d(u)``, or the smaller of
    the two when both exist.  The deepest node of ``R`` outside ``L(v)`` comes
    from a small histogram of hub distances, so nothing of size sources x R is
    built.  Every intermediate is linear in the local expansions plus ``R``.
    """
    adj = links.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    ids = components.select("node_id")
    top = adj.groupBy("dst").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col("dst")).first()
    if top is None:
        return ids.select("node_id", F.lit(0).cast("bigint").alias("downstream"), F.lit(0).alias("max_depth"))
    hub = top["dst"]
    spark = links.sparkSession

    sources = ids.select(F.col("node_id").alias("source")).unionByName(
        spark.createDataFrame([(hub,)], "source string")).distinct()
    expanded = breadth_first(adj, sources, stop_at=hub)
    from_hub = expanded.where(F.col("source") == hub).select("node_id", F.col("hops").alias("d"))
    reach = materialize(from_hub.unionByName(spark.createDataFrame([(hub, 0)], "node_id string, d int")))
    reach_size = reach.count()
    by_depth = reach.groupBy("d").agg(F.count(F.lit(1)).alias("at_depth"))
    rank = Window.orderBy(F.col("d").desc())
    depths = materialize(by_depth.withColumn("r", F.row_number().over(rank)))

    local = expanded.where(F.col("source") != hub).select(F.col("source").alias("v"), "node_id", F.col("hops").alias("l"))
    to_hub = local.where(F.col("node_id") == hub).select("v", F.col("l").alias("l_hub"))
    joined = materialize(local.join(to_hub, "v", "left").join(reach, "node_id", "left"))
    dist = F.when(F.col("d").isNull() | F.col("l_hub").isNull(), F.col("l")).otherwise(
        F.least(F.col("l"), F.col("l_hub") + F.col("d")))
    per_v = joined.groupBy("v").agg(
        F.count(F.lit(1)).alias("n_local"),
        F.count_if(F.col("d").isNotNull()).alias("n_overlap"),
        F.max(dist).alias("local_depth"),
        F.first("l_hub", ignorenulls=True).alias("l_hub"),
    )
    self_in_reach = ids.join(reach.select("node_id", "d"), "node_id").select(F.col("node_id").alias("v"), "d")
    excluded = joined.where(F.col("d").isNotNull() & F.col("l_hub").isNotNull()).select("v", "d").unionByName(
        self_in_reach.join(to_hub, "v", "left_semi"))
    full = excluded.groupBy("v", "d").agg(F.count(F.lit(1)).alias("gone")).join(depths, "d").where(
        F.col("gone") >= F.col("at_depth")).select("v", "r")
    first_open = full.select("v", (F.col("r") + 1).alias("cand")).unionByName(
        to_hub.select("v", F.lit(1).alias("cand"))).join(full.withColumnRenamed("r", "cand"), ["v", "cand"], "left_anti")
    open_rank = first_open.groupBy("v").agg(F.min("cand").alias("r"))
    deepest = open_rank.join(depths, "r").select("v", F.col("d").alias("d_open"))
    in_reach = self_in_reach.select("v", F.lit(1).alias("_self"))
    combined = per_v.join(deepest, "v", "left").join(in_reach, "v", "left")
    via_hub = F.col("l_hub").isNotNull()
    size = F.when(via_hub, F.col("n_local") + F.lit(reach_size) - F.col("n_overlap") - F.coalesce("_self", F.lit(0))
                  ).otherwise(F.col("n_local"))
    depth = F.when(via_hub & F.col("d_open").isNotNull(), F.greatest("local_depth", F.col("l_hub") + F.col("d_open"))
                   ).otherwise(F.col("local_depth"))
    others = combined.select(F.col("v").alias("node_id"), size.alias("downstream"), depth.alias("max_depth"))
    hub_row = reach.where(F.col("node_id") != hub).agg(
        F.count(F.lit(1)).alias("downstream"), F.max("d").alias("max_depth")
    ).select(F.lit(hub).alias("node_id"), "downstream", "max_depth")
    summary = others.unionByName(hub_row)
    return ids.join(summary, "node_id", "left").select(
        "node_id", F.coalesce("downstream", F.lit(0)).cast("bigint").alias("downstream"),
        F.coalesce("max_depth", F.lit(0)).cast("int").alias("max_depth"),
    )


def graph_components(links: DataFrame, components: DataFrame) -> DataFrame:
    """Weakly connected components labelled by their smallest node id, with their sizes.

    Nodes without links to others are components of their own.
    """
    nodes = (
        components.select("node_id")
        .union(links.select(F.col("src").alias("node_id")))
        .union(links.select(F.col("dst").alias("node_id")))
        .where(F.col("node_id").isNotNull())
        .distinct()
    )
    linked = connected_components(links, "src", "dst").withColumnRenamed("node", "node_id")
    labels = materialize(nodes.join(linked, "node_id", "left").select(
        "node_id", F.coalesce("component", "node_id").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node_id", "component", "size")
