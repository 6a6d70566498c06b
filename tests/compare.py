"""Order-free comparison of result tables with a tolerance on floating-point columns."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pandas as pd


def _norm(v):
    """A comparable value: None for missing, float for any number, date for midnight timestamps."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating, Decimal)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date() if v.time() == dt.time(0) else v
    return v


def frames_match(left: pd.DataFrame, right: pd.DataFrame, tol: float = 1e-6) -> tuple[bool, str]:
    """True when both frames hold the same multiset of rows (columns by name)."""
    if list(left.columns) != list(right.columns):
        return False, f"columns differ: {list(left.columns)} vs {list(right.columns)}"
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    rows_l = sorted((tuple(_norm(v) for v in r) for r in left.itertuples(index=False)), key=repr)
    rows_r = sorted((tuple(_norm(v) for v in r) for r in right.itertuples(index=False)), key=repr)
    for a, b in zip(rows_l, rows_r):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"rows differ: {a} vs {b}"
                elif not math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol):
                    return False, f"rows differ: {a} vs {b}"
            elif x != y:
                return False, f"rows differ: {a} vs {b}"
    return True, ""
