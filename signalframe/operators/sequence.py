"""Ordered positions within a key without sorting a whole key in one task.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to a
single task, so a station holding a third of all readings would be sorted by
one core.  Here rows are numbered inside ``(key, bucket)`` windows, where the
bucket is a coarse, order-preserving slice of the ordering (an hour of ``ts``
by default); per-bucket counts, a tiny table, give each bucket's offset.  The
work is spread over ``keys x buckets`` tasks and the result equals a global
``row_number() - 1`` per key.  Prefix sums of 0/1 flags are computed the same
way, which is what gaps-and-islands grouping needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe.session import materialize

_BUCKET = "_seq_bucket"


def hour_bucket(ts: str = "ts") -> Column:
    return F.date_trunc("hour", F.col(ts))


def sequence_index(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    index_col: str = "idx",
    prefix_flags: dict[str, Column] | None = None,
    distinct_on: Sequence[str] | None = None,
    keep: Column | None = None,
    window_cols: dict[str, Column] | None = None,
    keep_positions: bool = False,
) -> DataFrame:
    """Add ``index_col``, the 0-based position of each row within ``keys`` by ``order``.

    ``bucket`` must not decrease along ``order`` (for example the hour of the
    first order column).  ``prefix_flags`` maps output names to 0/1 integer
    expressions whose inclusive running sums, in the same order, are added too.
    Ties in ``order`` must not occur for the index to be deterministic.

    ``distinct_on`` names columns that, with ``keys``, identify a row; exact
    repeats are then dropped first.  Repeats share their bucket, so rows are
    hash-partitioned once by ``(keys, bucket)`` and the de-duplication, the
    windows and the bucket totals all reuse that partitioning.  ``keep`` is a
    row filter applied after that step (filtering above the aggregate keeps an
    expensive derived condition from being pushed down and re-evaluated).

    The numbered rows are written once to the checkpoint folder.  Bucket totals
    and all that callers do with the result read them there; only the small
    table of bucket offsets is joined anew.

    ``window_cols`` are extra window expressions (for example ``lag``) computed
    over the same ``(keys, bucket)`` window in the same pass.  With
    ``keep_positions`` the output also keeps ``bucket``, ``local`` (position in
    the bucket) and ``bucket_rows``.
    """
    keys = list(keys)
    flags = dict(prefix_flags or {})
    staged = df.withColumn(_BUCKET, bucket)
    if distinct_on:
        staged = staged.repartition(*keys, _BUCKET).dropDuplicates([*keys, _BUCKET, *distinct_on])
    if keep is not None:
        staged = staged.where(keep)
    for name, expr in flags.items():
        staged = staged.withColumn(f"_flag_{name}", expr.cast("bigint"))

    within = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged.withColumn("_local", F.row_number().over(within) - 1)
    for name, expr in (window_cols or {}).items():
        local = local.withColumn(name, expr.over(within))
    if keep_positions:
        local = local.withColumn("bucket_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys, _BUCKET)))
    for name in flags:
        local = local.withColumn(f"_run_{name}", F.sum(f"_flag_{name}").over(running))

    local = materialize(local)
    totals = local.groupBy(*keys, _BUCKET).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_flag_{name}").alias(f"_tot_{name}") for name in flags]
    )
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        _BUCKET,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *[F.coalesce(F.sum(f"_tot_{name}").over(before), F.lit(0)).alias(f"_off_{name}") for name in flags],
    )

    out = local.join(offsets, [*keys, _BUCKET]).withColumn(index_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
    for name in flags:
        out = out.withColumn(name, F.col(f"_off_{name}") + F.col(f"_run_{name}"))
    drop = ["_offset"] + [c for n in flags for c in (f"_flag_{n}", f"_run_{n}", f"_off_{n}")]
    if keep_positions:
        out = out.withColumnRenamed(_BUCKET, "bucket").withColumnRenamed("_local", "local")
    else:
        drop += [_BUCKET, "_local"]
    return out.drop(*drop)


def at_offset(
    indexed: DataFrame,
    keys: Sequence[str],
    index_col: str,
    target: Column,
    columns: Sequence[str],
    prefix: str,
    how: str = "left",
) -> DataFrame:
    """Attach ``columns`` of the row at index ``target`` of the same key.

    An equi-join on ``(keys, index)``: both sides hash on the position too, so a
    hot key is spread over all tasks.
    """
    keys = list(keys)
    right = indexed.select(
        *[F.col(k).alias(f"{prefix}{k}") for k in keys],
        F.col(index_col).alias(f"{prefix}{index_col}"),
        *[F.col(c).alias(f"{prefix}{c}") for c in columns],
    )
    left = indexed.withColumn("_target", target)
    cond = [left[k] == right[f"{prefix}{k}"] for k in keys] + [left["_target"] == right[f"{prefix}{index_col}"]]
    joined = left.join(right, cond, how)
    return joined.drop("_target", *[f"{prefix}{k}" for k in keys], f"{prefix}{index_col}")


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    columns: Sequence[str],
    prefix: str,
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """Each row with ``columns`` of the next row of its key (``prefix`` + name); a key's last row is dropped.

    Inside a bucket the next row is a ``lead`` over the same window that
    numbers the rows.  Only each bucket's last row looks further, and its
    successor is the first row of a later bucket, so the join that finds it
    carries one row per bucket on each side instead of the whole table.
    """
    keys = list(keys)
    leads = {f"{prefix}{c}": F.lead(c, 1) for c in columns}
    indexed = sequence_index(df, keys, order, bucket, distinct_on=distinct_on, window_cols=leads, keep_positions=True)
    inside = indexed.where(F.col("local") < F.col("bucket_rows") - 1)
    heads = indexed.where(F.col("local") == 0).select(
        *keys, F.col("idx").alias("_next_idx"), *[F.col(c).alias(f"{prefix}{c}") for c in columns]
    )
    lasts = indexed.where(F.col("local") == F.col("bucket_rows") - 1).drop(*leads).withColumn(
        "_next_idx", F.col("idx") + 1
    )
    across = lasts.join(heads, [*keys, "_next_idx"]).drop("_next_idx")
    return inside.unionByName(across).drop("bucket", "local", "bucket_rows")
