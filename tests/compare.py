"""Result rows in a form that can be compared."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Row


def norm(v):
    """Comparable form of a result value: rows and structs become tuples,
    doubles are rounded, timestamps are UTC text."""
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def rows_of(df) -> list:
    return [norm(r) for r in df.collect()]
