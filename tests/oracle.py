"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    if isinstance(v, decimal.Decimal):
        return (1, round(float(v), 6))
    if isinstance(v, bool):
        return (2, str(v))
    if isinstance(v, int):
        return (1, float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    return (4, str(v))


def canon_rows(rows):
    return sorted(tuple(_canon(v) for v in r) for r in rows)


def sql_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    try:
        return con.execute(sql).fetchall(), [d[0] for d in con.description]
    finally:
        con.close()


def assert_same(df, data_dir: str, sql: str):
    expected, cols = sql_rows(data_dir, sql)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    a, b = canon_rows(got), canon_rows(expected)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only in spark: {sorted(sa - sb)[:5]}; "
            f"only in sql: {sorted(sb - sa)[:5]}"
        )
