"""Comparison of Spark results with reference SQL, evaluated inside DuckDB.

The Spark result is written as Parquet and read back by DuckDB next to the
reference rows; both sides are normalised (timestamps to UTC wall time,
decimals to two places) and compared as multisets with EXCEPT ALL, so large
results never pass through Python.
"""

from __future__ import annotations

import os
import tempfile


def _normalised(con, table: str) -> str:
    cols = con.execute(f"DESCRIBE {table}").fetchall()
    parts = []
    for name, typ, *_ in cols:
        q = f'"{name}"'
        if typ.startswith("TIMESTAMP"):
            parts.append(f"CAST({q} AS TIMESTAMP) AS {q}")
        elif typ.startswith("DECIMAL"):
            parts.append(f"CAST({q} AS DECIMAL(38, 2)) AS {q}")
        elif typ in ("INTEGER", "BIGINT", "HUGEINT", "SMALLINT", "UBIGINT"):
            parts.append(f"CAST({q} AS BIGINT) AS {q}")
        else:
            parts.append(q)
    return "SELECT " + ", ".join(parts) + f" FROM {table}"


def compare(con, sql: str, df, scratch: str | None = None) -> dict:
    """Counts of rows only in the reference (``missing``) and only in Spark (``unexpected``)."""
    scratch = scratch or tempfile.mkdtemp(prefix="tickflow-cmp-")
    path = os.path.join(scratch, "actual")
    df.write.mode("overwrite").parquet(path)
    con.execute(f"CREATE OR REPLACE TEMP TABLE expected AS {sql}")
    con.execute(f"CREATE OR REPLACE TEMP TABLE actual AS SELECT * FROM read_parquet('{path}/*.parquet')")
    exp_cols = [r[0] for r in con.execute("DESCRIBE expected").fetchall()]
    act_cols = [r[0] for r in con.execute("DESCRIBE actual").fetchall()]
    e, a = _normalised(con, "expected"), _normalised(con, "actual")
    out = {
        "columns": (exp_cols, act_cols),
        "expected_rows": con.execute("SELECT count(*) FROM expected").fetchone()[0],
        "actual_rows": con.execute("SELECT count(*) FROM actual").fetchone()[0],
        "missing": con.execute(f"SELECT count(*) FROM ({e} EXCEPT ALL {a})").fetchone()[0],
        "unexpected": con.execute(f"SELECT count(*) FROM ({a} EXCEPT ALL {e})").fetchone()[0],
    }
    if out["missing"] or out["unexpected"]:
        out["sample_missing"] = con.execute(f"{e} EXCEPT ALL {a} LIMIT 3").fetchall()
        out["sample_unexpected"] = con.execute(f"{a} EXCEPT ALL {e} LIMIT 3").fetchall()
    return out


def assert_same(con, sql: str, df, scratch: str | None = None) -> None:
    out = compare(con, sql, df, scratch)
    assert out["columns"][0] == out["columns"][1], out["columns"]
    assert out["missing"] == 0 and out["unexpected"] == 0 and out["expected_rows"] == out["actual_rows"], out
