"""Multiset comparison of Spark results with reference rows, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pandas as pd

FLOAT_TYPES = ("double", "float")


def _cell(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.date().isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    return v


def _rows(pdf: pd.DataFrame, float_idx: set[int]):
    grouped = defaultdict(list)
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    for rec in pdf.itertuples(index=False, name=None):
        cells = [_cell(v) for v in rec]
        key = tuple(c for i, c in enumerate(cells) if i not in float_idx)
        floats = tuple(None if c is None else float(c) for i, c in enumerate(cells) if i in float_idx)
        grouped[key].append(floats)
    return grouped


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)


def _sort_key(t):
    return tuple((-math.inf if x is None else x) for x in t)


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    """The Spark DataFrame holds exactly the expected rows (as a multiset) and columns."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    float_idx = {i for i, (_, t) in enumerate(spark_df.dtypes) if t in FLOAT_TYPES}
    a, b = _rows(got, float_idx), _rows(expected, float_idx)
    problems = []
    for key in set(a) | set(b):
        ga, gb = sorted(a.get(key, []), key=_sort_key), sorted(b.get(key, []), key=_sort_key)
        if len(ga) != len(gb) or not all(
            all(_close(x, y) for x, y in zip(ra, rb)) for ra, rb in zip(ga, gb)
        ):
            problems.append((key, ga[:3], gb[:3]))
    if problems:
        raise AssertionError(
            f"rows differ: got {len(got)}, expected {len(expected)}; "
            f"{len(problems)} keys differ, e.g. {problems[:4]}"
        )
