"""Shared fixtures: one local Spark session, DuckDB views over the same tables,
and an order-insensitive comparison of two results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from tessera.session import build_session

TABLES = ["web_events", "app_logs", "metric_samples", "sensor_readings", "stock_bars", "order_docs",
          "product_catalog", "graph_nodes", "graph_edges", "messages", "user_accounts",
          "account_changes", "customer", "embeddings", "documents", "pages", "orders", "lineitem",
          "part", "nation", "region", "supplier"]


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8, app_name="tessera-tests",
                            extra={"spark.driver.memory": "8g",
                                   "spark.checkpoint.dir": tempfile.mkdtemp(prefix="tessera-ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")


def duck_for(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


# ------------------------------------------------------------ comparison

def _norm(v):
    """A hashable, tolerance-friendly form of one cell."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, list):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v):
            return ("map",) + tuple(sorted(((_norm(k), _norm(x)) for k, x in v), key=repr))
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        if not v:
            return ("map",)
        if _is_struct_dict(v):
            return tuple(_norm(x) for x in v.values())
        return ("map",) + tuple(sorted(((_norm(k), _norm(x)) for k, x in v.items()), key=repr))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    if pd.isna(v) if not isinstance(v, (str, bytes)) else False:
        return None
    return v


_STRUCT_MARK = "__struct__"


def _is_struct_dict(v) -> bool:
    return getattr(v, _STRUCT_MARK, False)


class _Struct(dict):
    pass


setattr(_Struct, _STRUCT_MARK, True)


def _arrow_to_py(value, typ):
    import pyarrow as pa
    if value is None:
        return None
    if pa.types.is_struct(typ):
        return _Struct((typ.field(i).name, _arrow_to_py(value[typ.field(i).name], typ.field(i).type))
                       for i in range(typ.num_fields))
    if pa.types.is_map(typ):
        return {k: _arrow_to_py(x, typ.item_type) for k, x in value}
    if pa.types.is_list(typ) or pa.types.is_large_list(typ):
        return [_arrow_to_py(x, typ.value_type) for x in value]
    return value


def _sort_key(row):
    def k(x):
        if x is None:
            return (0, "")
        if isinstance(x, float):
            return (1, f"{x:.6g}")
        return (1, repr(x))
    return tuple(k(x) for x in row)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _spark_py(v):
    if hasattr(v, "asDict"):
        return _Struct((k, _spark_py(x)) for k, x in v.asDict(recursive=False).items())
    if isinstance(v, dict):
        return {k: _spark_py(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_spark_py(x) for x in v]
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    return cols, [tuple(_norm(_spark_py(r[i])) for i in range(len(cols))) for r in rows]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    table = con.sql(sql).to_arrow_table()
    cols = table.column_names
    out = []
    columns = [[_arrow_to_py(v, table.schema.field(i).type) for v in table.column(i).to_pylist()]
               for i in range(len(cols))]
    for r in zip(*columns) if cols else []:
        out.append(tuple(_norm(x) for x in r))
    return cols, out


def assert_same_rows(left, right, label: str = ""):
    lcols, lrows = left
    rcols, rrows = right
    assert lcols == rcols, f"{label}: columns differ {lcols} vs {rcols}"
    assert len(lrows) == len(rrows), f"{label}: {len(lrows)} rows vs {len(rrows)}"
    ls = sorted(lrows, key=_sort_key)
    rs = sorted(rrows, key=_sort_key)
    for a, b in zip(ls, rs):
        assert _close(a, b), f"{label}: row differs\n spark: {a}\n duck:  {b}"
