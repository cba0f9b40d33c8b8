"""DuckDB over the same Parquet tables, giving the expected answer for the reports."""

from __future__ import annotations

import os

import duckdb

TABLES = ("readings", "redelivered_readings", "landed_lines", "api_pages", "time_slots")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run(tables_dir: str, sql: str) -> list[tuple]:
    return duck(tables_dir).execute(sql).fetchall()
