"""Tables that a stream keeps current by writing only what each batch changed.

Batch ``n`` writes its rows to ``root/v=<n>``, and a reader merges the batches.
Now and then the merged rows are written to ``root/full=<n>``, so a reader opens
that and the few batches after it.  The merge may not depend on the order of
rows, so changes that arrive late do no harm.  A batch that runs again after a
failure replaces its rows, and each batch is read once, by itself or merged, so a
merge may add up.  A reader that names a batch sees the table as that batch left it.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.sources import versions

MERGE_EVERY = 32
_FOLDER = re.compile(r"^(v|full)=(\d+)$")


def newest(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """A merge that keeps, for each key, its row of the last batch; rows need a ``batch_id``."""

    def merge(rows: DataFrame) -> DataFrame:
        last = F.max_by(F.struct(*rows.columns), "batch_id").alias("r")
        return rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(last).select("r.*")

    return merge


class DeltaTable:
    """A table below ``root`` whose batches ``merge`` brings together."""

    def __init__(self, root: str, merge: Callable[[DataFrame], DataFrame]) -> None:
        self.root, self.merge = root, merge
        self._made: list[int] = []

    def write(self, rows: DataFrame, batch: int) -> None:
        """Write what a batch changed; the same batch run again replaces its rows."""
        rows.withColumn("batch_id", F.lit(int(batch)).cast("bigint")).write.mode("overwrite").parquet(f"{self.root}/v={batch}")
        self._made.append(int(batch))
        self._merge_all(rows.sparkSession, int(batch))

    def read(self, spark: SparkSession, upto: int | None = None, where: Column | None = None) -> DataFrame | None:
        """The merged table after batch ``upto``, by default the last; None before the first.

        ``where`` reaches the scan; it may test only what all rows of a key share.
        """
        full, batches = self._folders(spark, upto)
        if not full + batches:
            return None
        rows = spark.read.parquet(*[path for _, path in full + batches])
        return self.merge(rows if where is None else rows.where(where))

    def read_batch(self, spark: SparkSession, batch: int) -> DataFrame:
        """The rows that one batch wrote."""
        return spark.read.parquet(f"{self.root}/v={batch}")

    def _folders(self, spark: SparkSession, upto: int | None) -> tuple[list[tuple[int, str]], list[tuple[int, str]]]:
        """The newest merged folder, if there is one, and the complete batches after it."""
        found = {"v": [], "full": []}
        for name, path in versions.children(spark, self.root):
            match = _FOLDER.match(name)
            if match and (upto is None or int(match[2]) <= upto):
                found[match[1]].append((int(match[2]), path))
        full = next(([f] for f in sorted(found["full"], reverse=True) if versions.complete(spark, f[1])), [])
        after = full[0][0] if full else -1
        return full, [b for b in sorted(found["v"]) if b[0] > after and versions.complete(spark, b[1])]

    def _merge_all(self, spark: SparkSession, batch: int) -> None:
        full, batches = self._folders(spark, batch)
        if len(batches) < MERGE_EVERY:
            return
        rows = spark.read.parquet(*[path for _, path in full + batches])
        self.merge(rows).write.mode("overwrite").parquet(f"{self.root}/full={batch}")
        if full:  # readers may still be at the batches merged just now, but no longer at those before
            for old in [b for b in self._made if b <= full[0][0]]:
                versions.remove(spark, f"{self.root}/v={old}")
                self._made.remove(old)
