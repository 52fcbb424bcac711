"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime
import decimal
import math


def norm(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def rows(values) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in values), key=_key)


def ordered(values) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in values]
