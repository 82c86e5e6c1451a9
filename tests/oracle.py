"""Compare a Spark result with DuckDB running SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "films",
    "film_cast",
    "ensemble_films",
    "ensemble_cast",
    "similar_pages",
    "mail_edges",
    "links",
    "edge_blocks",
    "ngram_counts",
    "majors",
    "products",
    "eeg_readings",
    "model_predictions",
    "scatter_points",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        value = value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
        return value.to_pydatetime()
    if hasattr(value, "tolist"):
        return _normal(value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        import datetime as dt

        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    return [tuple(_normal(v) for v in row) for row in frame.itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def same_value(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False, rel: float = 1e-9) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset (or sequence) of rows."""
    got = rows_of(spark_df.toPandas())
    want = rows_of(con.execute(sql).df())
    assert [f for f in spark_df.columns] == list(con.execute(sql).df().columns), (
        spark_df.columns,
        list(con.execute(sql).df().columns),
    )
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(same_value(x, y, rel) for x, y in zip(g, w)), (g, w)
    return len(got)
