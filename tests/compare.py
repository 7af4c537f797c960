"""Multiset comparison of Spark results with expected rows.

Floats from different engines can differ in the last bits because sums run
in different orders, so rows are paired on their exact non-float values and
their floats are then compared with a relative tolerance.
"""

from __future__ import annotations

import datetime
import math
from collections import defaultdict

REL_TOL = 1e-9
ABS_TOL = 1e-12


def _norm(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _flat(row):
    out = []
    for v in row:
        if isinstance(v, tuple):
            out.extend(_flat(v))
        else:
            out.append(v)
    return out


def _exact_part(row):
    return tuple(v for v in _flat(row) if not isinstance(v, float))


def _float_part(row):
    return tuple(v for v in _flat(row) if isinstance(v, float))


def _sort_key(floats):
    return tuple((0, 0.0) if f is None else (1, -math.inf if math.isnan(f) else f) for f in floats)


def _close(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)


def _float_positions(rows):
    pos = set()
    for r in rows:
        for i, v in enumerate(_flat(r)):
            if isinstance(v, float):
                pos.add(i)
    return pos


def _split(row, float_pos):
    flat = _flat(row)
    exact = tuple(v for i, v in enumerate(flat) if i not in float_pos)
    floats = tuple(None if flat[i] is None else float(flat[i]) for i in sorted(float_pos))
    return exact, floats


def diff_rows(actual, expected, limit=5):
    """Differences between two row collections as multisets; empty when equal."""
    a = [_norm(tuple(r)) for r in actual]
    e = [_norm(tuple(r)) for r in expected]
    problems = []
    if len(a) != len(e):
        problems.append(f"row counts differ: {len(a)} vs {len(e)}")
    float_pos = _float_positions(a) | _float_positions(e)
    ga, ge = defaultdict(list), defaultdict(list)
    for r in a:
        k, f = _split(r, float_pos)
        ga[k].append(f)
    for r in e:
        k, f = _split(r, float_pos)
        ge[k].append(f)
    for k in set(ga) | set(ge):
        xs = sorted(ga.get(k, []), key=_sort_key)
        ys = sorted(ge.get(k, []), key=_sort_key)
        if len(xs) != len(ys):
            problems.append(f"key {k}: {len(xs)} actual rows vs {len(ys)} expected")
        else:
            for x, y in zip(xs, ys):
                if not all(_close(p, q) for p, q in zip(x, y)):
                    problems.append(f"key {k}: floats {x} vs {y}")
                    break
        if len(problems) >= limit:
            break
    return problems
