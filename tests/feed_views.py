"""The feed tables as views in DuckDB, to compare jobs with SQL."""

import duckdb

FEEDS = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying", "status")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con
