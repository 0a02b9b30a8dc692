"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math

import duckdb

TABLES = ["left_parties", "right_parties", "list_updates", "match_reviews", "raw_list_lines"]


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def read_sql(name: str) -> str:
    from partylink.plans import sql

    return sql.load(name)


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return (2, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (2, tuple(_norm(x) for x in v.values()))
    if hasattr(v, "isoformat"):
        s = v.isoformat()
        return (1, s.replace("+00:00", ""))
    if isinstance(v, bool):
        return (1, str(v))
    return (1, str(v))


def rows_of_spark(df):
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(rows):
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def assert_same(spark_df, duck_cols, duck_rows, label: str = ""):
    assert list(spark_df.columns) == list(duck_cols), f"{label}: columns {spark_df.columns} != {duck_cols}"
    a = rows_of_spark(spark_df)
    b = rows_of_duck(duck_rows)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = sorted(sa - sb)[:5]
        only_duck = sorted(sb - sa)[:5]
        raise AssertionError(
            f"{label}: {len(a)} spark rows vs {len(b)} duckdb rows\n"
            f"only spark: {only_spark}\nonly duckdb: {only_duck}"
        )
