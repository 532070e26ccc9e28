"""Helpers for running the SQL definitions in DuckDB and comparing unordered results."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support.tables import SCHEMAS, make_arrow_table
from velolake.definitions import sql_definitions, with_shared_ctes


def run_duckdb_query(folder: str | Path, sql: str) -> pa.Table:
    """Run ``sql`` against the tables in ``folder``, treating missing tables as empty."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
            else:
                connection.register(name, make_arrow_table(name, ()))
        return pa.table(connection.sql(sql))


def ask(folder: str | Path, statement: str) -> pd.DataFrame:
    """Run a SQL statement that may reference the shared CTEs, such as ``station_hours``."""
    return run_duckdb_query(folder, with_shared_ctes(statement)).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order (float tolerance 1e-9)."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _schema_signature(actual_table) == _schema_signature(expected_table)
    assert actual_table.num_rows == expected_table.num_rows
    actual_pdf = _to_sorted_pandas(actual_table)
    expected_pdf = _to_sorted_pandas(expected_table)
    pd.testing.assert_frame_equal(actual_pdf, expected_pdf, rtol=1e-9, atol=1e-9)
    non_float_columns = [
        field.name
        for field in actual_table.schema
        if not pa.types.is_floating(field.type)
    ]
    assert actual_pdf[non_float_columns].equals(expected_pdf[non_float_columns])


def assert_matches_sql_definition(
    actual: DataFrame | pa.Table, query_name: str, folder: str | Path
) -> None:
    """Assert that ``actual`` matches the SQL definition of ``query_name`` run on ``folder``."""
    assert_same_rows(actual, run_duckdb_query(folder, sql_definitions()[query_name]))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def list_data_files(folder: str | Path) -> set[str]:
    """List the data files under ``folder``. Spark gives every file it writes a unique name."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields]).to_pandas()
