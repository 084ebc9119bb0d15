"""Exact percentiles against sorted lists."""

import random

from signalframe.operators.quantiles import exact_percentiles


def test_ranks_equal_sorted_lists(spark):
    rng = random.Random(5)
    groups = {1: [rng.gauss(0, 50) for _ in range(60)], 2: [7.0] * 20, 3: [1e300, -1e300, 0.5], 4: [-0.25],
              5: [float(rng.randrange(4)) for _ in range(100)]}
    df = spark.createDataFrame([(k, v) for k, values in groups.items() for v in [*values, None]], "k int, v double")
    got = {r.k: (r.n, r.mid, r.high) for r in exact_percentiles(df, ["k"], "v", {"mid": 50, "high": 95}).collect()}
    assert got == {k: (len(v), *[sorted(v)[-(-len(v) * p // 100) - 1] for p in (50, 95)]) for k, v in groups.items()}
