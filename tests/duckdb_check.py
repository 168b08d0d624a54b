"""Compare a Spark result with a DuckDB query over the same tables, as multisets of rows."""

import datetime
import glob
import math
import os

import duckdb


def normalize(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    return v


def rows_of(df):
    return sorted((tuple(normalize(x) for x in r) for r in df.collect()), key=repr)


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return sorted((tuple(normalize(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, folder, sql):
    got, want = rows_of(df), duckdb_rows(folder, sql)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
