"""Comparing result rows from Spark and DuckDB with a numeric tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.date().isoformat() if value.time() == dt.time() else value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return [_norm(v) for v in value]
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def _sort_key(row, positions):
    return tuple((row[i] is not None, row[i] if row[i] is not None else 0) for i in positions)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_rows_match(actual, expected, key_positions=None, rel=1e-12, abs_=1e-9, label=""):
    """Assert two row lists match; sorted by key columns unless order matters."""
    actual, expected = normalize(actual), normalize(expected)
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows vs {len(expected)} expected"
    if key_positions is not None:
        actual = sorted(actual, key=lambda r: _sort_key(r, key_positions))
        expected = sorted(expected, key=lambda r: _sort_key(r, key_positions))
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"{label}: row widths differ {a} vs {e}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert _close(x, y, rel, abs_), f"{label}: row {i} column {j}: {x!r} != {y!r}\n{a}\n{e}"
