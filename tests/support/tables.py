"""Query a folder of input tables with DuckDB or read them as Python rows."""

from pathlib import Path

import duckdb
import pyarrow as pa

from candlelake.queries import plain_sql
from candlelake.sources.inputs import INPUT_TABLES


class Tables:
    def __init__(self, folder: Path, **overrides: pa.Table):
        self.folder = str(folder)
        self._database = duckdb.connect()
        self._database.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            if name in overrides:
                self._database.register(name, overrides[name])
            else:
                self._database.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")

    def sql(self, statement: str) -> pa.Table:
        return self._database.sql(statement).to_arrow_table()

    def stated(self, query_name: str) -> pa.Table:
        """Run the named query's reference SQL and return the result."""
        return self.sql(plain_sql.build_sql_statement(query_name))

    def rows(self, table_name: str) -> list[dict]:
        return self.sql(f"SELECT * FROM {table_name}").to_pylist()

    def replacing(self, table_name: str, rows: list[dict]) -> "Tables":
        schema = self.sql(f"SELECT * FROM {table_name} LIMIT 0").schema
        return Tables(
            Path(self.folder), **{table_name: pa.Table.from_pylist(rows, schema)}
        )
