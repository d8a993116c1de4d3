"""Run a job's reference SQL with DuckDB and compare it with the Spark result."""

from __future__ import annotations

import decimal
import glob
import os

import duckdb
import numpy as np
import pandas as pd

from podium.plans.reference import reference_sql


def duckdb_result(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if s.dtype == object and len(s.dropna()) and isinstance(s.dropna().iloc[0], decimal.Decimal):
            out[c] = s.map(lambda v: None if v is None else float(v)).astype("float64")
        elif str(s.dtype).startswith("datetime64"):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat") \
                and not isinstance(s.dropna().iloc[0], str):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def compare_frames(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], rtol: float = 1e-9,
                   atol: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = _normalise(got).sort_values(keys, na_position="first").reset_index(drop=True)
    w = _normalise(want).sort_values(keys, na_position="first").reset_index(drop=True)
    for c in g.columns:
        a, b = g[c], w[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b) and not (
                pd.api.types.is_bool_dtype(a) or pd.api.types.is_bool_dtype(b)):
            av = a.astype("float64").to_numpy()
            bv = b.astype("float64").to_numpy()
            same_null = np.isnan(av) == np.isnan(bv)
            assert same_null.all(), f"column {c}: null mismatch at rows {np.where(~same_null)[0][:5]}"
            ok = np.isclose(av, bv, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c}: {av[~ok][:5]} != {bv[~ok][:5]}"
        else:
            an = a.astype(object).where(a.notna(), None).tolist()
            bn = b.astype(object).where(b.notna(), None).tolist()
            bad = [i for i, (x, y) in enumerate(zip(an, bn)) if x != y]
            assert not bad, f"column {c}: {[an[i] for i in bad[:5]]} != {[bn[i] for i in bad[:5]]}"


def check_against_reference(spark_df, base: str, name: str, keys: list[str], **tol) -> None:
    sql = reference_sql(name)
    assert sql is not None, f"no reference SQL for {name}"
    got = spark_df.toPandas()
    want = duckdb_result(base, sql)
    compare_frames(got, want, keys, **tol)
