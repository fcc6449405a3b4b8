"""Order-insensitive comparison of a Spark result with a reference result."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        s = out[col]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[col] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat"):
            out[col] = pd.to_datetime(s)
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same columns, same multiset of rows; floats equal within a relative tolerance."""
    got = _normalise(spark_df.toPandas())
    exp = _normalise(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    if len(got) == 0:
        return
    keys = list(got.columns)
    got = got.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    exp = exp.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    for col in keys:
        g, e = got[col], exp[col]
        if pd.api.types.is_float_dtype(g) or pd.api.types.is_float_dtype(e):
            g, e = g.astype(float).to_numpy(), e.astype(float).to_numpy()
            both_nan = np.isnan(g) & np.isnan(e)
            close = np.isclose(g, e, rtol=rel, atol=abs_tol)
            bad = ~(both_nan | close)
            assert not bad.any(), f"{col}: {g[bad][:5]} != {e[bad][:5]}"
        else:
            gs = g.astype(object).where(g.notna(), None).tolist()
            es = e.astype(object).where(e.notna(), None).tolist()
            mismatch = [(a, b) for a, b in zip(gs, es) if not (a == b or (a is None and b is None))]
            assert not mismatch, f"{col}: {mismatch[:5]}"
