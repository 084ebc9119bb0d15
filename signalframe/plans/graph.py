"""Service-graph jobs over the components, links and traces tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalframe.operators import graph
from signalframe.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def slow_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.slow_hops(_t(spark, data_dir, "traces"))


def edges_on_path(spark: SparkSession, data_dir: str, path: str = "read") -> DataFrame:
    return graph.edges_on_path(_t(spark, data_dir, "links"), path)


def path_nodes(spark: SparkSession, data_dir: str, path: str = "read", extra=()) -> DataFrame:
    return graph.path_nodes(_t(spark, data_dir, "links"), path, extra)


def resolve_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.resolve_edges(_t(spark, data_dir, "links"), _t(spark, data_dir, "components"))


def describe_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.describe_nodes(_t(spark, data_dir, "components"))


def incident_edges(spark: SparkSession, data_dir: str, seeds=("global.dns",)) -> DataFrame:
    return graph.incident_edges(_t(spark, data_dir, "links"), seeds)


def neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.neighbors(_t(spark, data_dir, "links"), _t(spark, data_dir, "components"))


def unconnected_nodes(spark: SparkSession, data_dir: str, seed: str = "global.dns") -> DataFrame:
    return graph.unconnected_nodes(_t(spark, data_dir, "links"), _t(spark, data_dir, "components"), seed)


def trace_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.trace_hops(_t(spark, data_dir, "traces"))


def match_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.match_hops(graph.trace_hops(_t(spark, data_dir, "traces")), _t(spark, data_dir, "links"))


def trace_path_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    traces = _t(spark, data_dir, "traces")
    matched = graph.match_hops(graph.trace_hops(traces), _t(spark, data_dir, "links"))
    return graph.trace_path_validity(traces, matched)


def reachable_nodes(spark: SparkSession, data_dir: str, path: str = "write") -> DataFrame:
    return graph.reachable_nodes(_t(spark, data_dir, "links"), _t(spark, data_dir, "components"), path)


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_components(_t(spark, data_dir, "links"), _t(spark, data_dir, "components"))


def downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.downstream_impact(_t(spark, data_dir, "links"), _t(spark, data_dir, "components"))
