"""signalframe: sensor telemetry, service-graph, catalog and operations-log analytics on Spark.

Every operator is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``; stateless ones serve batch and streaming inputs alike.
Jobs in :mod:`signalframe.plans` read the raw tables from a data folder and
chain the operators; :mod:`signalframe.streaming` holds the Structured
Streaming versions.
"""

__version__ = "0.1.0"
