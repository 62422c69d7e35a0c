import math

import duckdb


def duck(folder: str):
    con = duckdb.connect()
    for t in ("title_feed", "feed_updates", "feed_csv_lines"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise_value(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, dict):
        v = list(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalise_value(x) for x in v)
    return v


def canonical(rows):
    """Rows as sorted tuples, floats rounded so that summation order does not matter."""
    out = [tuple(normalise_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, columns=None):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in (columns or names)]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]
