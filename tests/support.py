"""Shared test helpers for running DuckDB SQL on a data directory and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from nextbuy.sources.tables import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return 1, tuple(map(_sort_key, value))
    return (
        (0,)
        if value is None
        else (1, round(value, 4) if isinstance(value, float) else value)
    )


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*[column.to_pylist() for column in arrow_table.columns]), key=_sort_key
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=2e-7, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and allowing for floating-point error."""
    assert actual.schema.names == expected.schema.names
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as a list of dictionaries."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def to_ranked_lists(
    recs: DataFrame | pa.Table, column: str = "item_id"
) -> dict[int, list]:
    """Return the values of ``column`` for each session, ordered by rank."""
    values_by_session: dict[int, list] = {}
    for row in sorted(to_records(recs), key=lambda row: row["rank"]):
        values_by_session.setdefault(row["seq"], []).append(row[column])
    return values_by_session


def read_part_lines(directory: str | Path) -> list[str]:
    """Read the lines of all part files in a directory, in filename order."""
    return [
        line
        for part_file in sorted(Path(directory).glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time in nanoseconds of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
