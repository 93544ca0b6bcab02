"""Test input directories that both Spark and DuckDB can read."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wattloom.catalog import load_reference_sql
from wattloom.schemas import SCHEMAS


def make_arrow_table(name: str, rows: list) -> pa.Table:
    """Build an input table from tuples in schema order, or from dicts whose missing columns default to null."""
    column_names = SCHEMAS[name].names
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name]))


def write_tables(path: Path, tables: dict[str, list]) -> InputFolder:
    path.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), path / f"{name}.parquet")
    return InputFolder(path)


class InputFolder:
    def __init__(self, path: Path):
        self.path = str(path)
        self._database = duckdb.connect()
        self._results: dict[str, pa.Table] = {}
        for name in SCHEMAS:
            if (path / f"{name}.parquet").is_file():
                self._database.read_parquet(str(path / f"{name}.parquet")).create_view(
                    name
                )
            else:
                self._database.register(name, make_arrow_table(name, []))

    def table(self, name: str) -> pa.Table:
        """Return the named input table, or the result of the reference `.sql` file with that name."""
        if name not in self._results:
            query = f"FROM {name}" if name in SCHEMAS else load_reference_sql(name)
            self._results[name] = self._database.sql(query).to_arrow_table()
        return self._results[name]

    def frame(self, name: str) -> pd.DataFrame:
        return self.table(name).to_pandas()

    def rows(self, *names: str) -> dict[str, list]:
        return {name: self.table(name).to_pylist() for name in names}
