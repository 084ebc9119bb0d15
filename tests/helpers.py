"""Small helpers shared by the tests: building message tables and comparing frames."""

from __future__ import annotations

import datetime as dt
import math

from signalframe.sources import schemas

BASE = dt.datetime(2026, 2, 10, 12, 0, 0, tzinfo=dt.timezone.utc)


def messages(spark, payloads, station_id=1, start_seq=1, topic="weather", step_s=3):
    rows = []
    for i, p in enumerate(payloads):
        rows.append((station_id, start_seq + i, f"stations/{station_id}/{topic}", BASE + dt.timedelta(seconds=step_s * i), p))
    return spark.createDataFrame(rows, schemas.MESSAGES)


def rows_of(df, cols=None, sort=True):
    cols = cols or df.columns
    out = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t)) if sort else out


def same_rows(a, b, cols=None, tol=1e-9):
    ra, rb = rows_of(a, cols), rows_of(b, cols)
    assert len(ra) == len(rb), (len(ra), len(rb))
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert (math.isnan(u) and math.isnan(v)) or math.isclose(u, v, rel_tol=tol, abs_tol=tol), (x, y)
            else:
                assert u == v, (x, y)
