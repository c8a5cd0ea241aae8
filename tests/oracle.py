"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "symbols",
    "trade_frames",
    "topic_records",
    "stream_progress",
    "lake_rows",
    "lake_commits",
    "serving_trades",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    return v


def _as_date(v):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat()
    return v.isoformat() if hasattr(v, "isoformat") else v


def rows_of(pdf: pd.DataFrame, columns: list, date_columns=()) -> list:
    out = []
    dates = [c in date_columns for c in columns]
    for rec in pdf[columns].itertuples(index=False, name=None):
        row = []
        for v, is_date in zip(rec, dates):
            v = _norm_value(v) if not is_date else _as_date(None if v is pd.NaT or v is None else v)
            row.append(v)
        out.append(tuple(row))
    return out


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (1, str(v)) for v in row
    )


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def diff_rows(spark_rows: list, ref_rows: list, rel: float = 1e-6) -> list:
    """Mismatches between two multisets of rows; floats compare within rel."""
    problems = []
    if len(spark_rows) != len(ref_rows):
        problems.append(f"row count {len(spark_rows)} != {len(ref_rows)}")
    a = sorted(spark_rows, key=_sort_key)
    b = sorted(ref_rows, key=_sort_key)
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(u, v, rel) for u, v in zip(x, y)):
            problems.append(f"spark {x} != reference {y}")
            if len(problems) > 5:
                break
    return problems


def compare(spark_df, sql: str, tables_dir: str, rel: float = 1e-6) -> list:
    columns = spark_df.columns
    date_columns = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    got = rows_of(spark_df.toPandas(), columns, date_columns)
    ref_pdf = duckdb_frame(sql, tables_dir)
    ref = rows_of(ref_pdf, columns, date_columns)
    return diff_rows(got, ref, rel)
