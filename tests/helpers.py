"""Comparison helpers for the tests."""

from __future__ import annotations

import math

import numpy as np


def norm(v, places: int = 6):
    """A value made comparable: floats rounded, sequences as tuples."""
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        f = float(v)
        return "nan" if math.isnan(f) else round(f, places)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def as_bag(rows) -> list:
    """Rows as a sorted list of normalized tuples (a multiset)."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
