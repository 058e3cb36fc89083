"""Order-insensitive comparison of a Spark result with an expected frame."""

import datetime as dt
import math

import pandas as pd


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float)) or hasattr(value, "dtype") and not hasattr(value, "tolist"):
        value = float(value)
        if math.isnan(value):
            return None
        return int(value) if value.is_integer() else round(value, 6)
    if isinstance(value, dt.datetime):
        value = pd.Timestamp(value)
        return value.tz_localize(None) if value.tzinfo else value
    if isinstance(value, dt.date):
        return pd.Timestamp(value)
    if hasattr(value, "tolist"):
        return tuple(value.tolist())
    if isinstance(value, list):
        return tuple(value)
    return value


def rows(frame: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in frame.astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(actual, expected: pd.DataFrame) -> None:
    got = actual.toPandas() if hasattr(actual, "toPandas") else actual
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, e = rows(got), rows(expected)
    assert len(a) == len(e), (len(a), len(e))
    for x, y in zip(a, e):
        assert x == y, (x, y)
