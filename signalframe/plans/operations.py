"""Operations-log jobs over the access log and service metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalframe.operators import operations as ops
from signalframe.sources.tables import read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests")


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.route_requests(_requests(spark, data_dir)).select(
        "request_id", "cluster_id", "ts", "path", "service", "routed_status"
    )


def request_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.request_error_rates(ops.route_requests(_requests(spark, data_dir)))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latency_percentiles(ops.route_requests(_requests(spark, data_dir)))


def approx_top_paths(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return ops.top_paths(_requests(spark, data_dir), k)


def capacity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.capacity_report(read_table(spark, data_dir, "metrics"))


def health_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.health_states(ops.probes(_requests(spark, data_dir)))


def target_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.target_availability(ops.health_states(ops.probes(_requests(spark, data_dir))))
