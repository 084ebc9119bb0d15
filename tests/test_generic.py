"""Generic table operators: validation, last value per key, clamping, radius pairs, taps."""

import math
import random
from signalframe.streaming.runner import tap


def test_tap_counts_rows(spark):
    df, obs = tap(spark.range(5), "taps")
    assert df.count() == 5
    assert obs.get["rows"] == 5
