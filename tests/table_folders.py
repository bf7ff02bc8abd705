"""Where the test tables lie: below the folder that TEST_DATA_DIR names."""

from __future__ import annotations

import os

import duckdb

TABLES = ["ticket_feed", "lookup_hash", "lookup_updates", "cell_mutations"]


def folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_for(path: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of a folder as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(path, t + '.parquet')}')")
    return con
