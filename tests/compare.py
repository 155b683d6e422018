"""Comparing a Spark result with a DuckDB reference result as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["rule_results", "rule_metadata", "data_owners", "result_feed", "lineitem", "orders"]


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v + 0.0)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if v is None:
        return ("0",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if hasattr(v, "as_integer_ratio") or type(v).__name__ == "Decimal":
        return ("f", float(v) + 0.0)
    return ("s", v)


def _key(n):
    if n[0] == "f":
        return ("f", round(n[1], 3))
    if n[0] == "l":
        return ("l", tuple(_key(x) for x in n[1]))
    return n


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] in ("f", "i"):
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    if a[0] == "i" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def diff_multisets(got: list[tuple], want: list[tuple], limit: int = 5) -> list[str]:
    """Human-readable differences; empty when the multisets agree."""
    def order(row):
        return repr(tuple(_key(x) for x in row))

    g = sorted((tuple(_norm(v) for v in r) for r in got), key=order)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=order)
    problems = []
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
    unmatched = list(w)
    extra = []
    for row in g:
        for i, cand in enumerate(unmatched):
            if len(cand) == len(row) and all(_close(x, y) for x, y in zip(row, cand)):
                del unmatched[i]
                break
        else:
            extra.append(row)
    for row in extra[:limit]:
        problems.append(f"only in result: {row}")
    for row in unmatched[:limit]:
        problems.append(f"only in reference: {row}")
    return problems
