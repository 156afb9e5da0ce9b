import math
from decimal import Decimal

import duckdb

TABLES = ["patients", "admissions", "icustays", "chartevents", "labevents", "inputevents", "outputevents",
          "procedureevents", "holdout_scores", "prediction_log", "model_coefficients", "model_versions"]


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def sql_rows(con, sql: str, columns: list[str]):
    cur = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return sorted((tuple(norm(x) for x in r) for r in cur.fetchall()), key=repr)


def spark_rows(df, columns: list[str]):
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def assert_same_rows(got, want, tol: float = 1e-6):
    assert len(got) == len(want), f"{len(got)} rows != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if a == b:
                continue
            if isinstance(a, float) and isinstance(b, (float, int)) and b is not None:
                assert abs(a - b) <= tol * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
