"""Order-insensitive result comparison, with a tolerance for floating-point columns."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from seamwise.plans.sql import reference_sql
from seamwise.sources.tables import SCHEMAS

RELATIVE_TOLERANCE = 1e-9
# Values rounded to nine decimals can differ by 1e-9 when they fall near a rounding boundary.
ABSOLUTE_TOLERANCE = 1.01e-9


def connect(data_dir: Path, **filters: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`, applying optional per-table filters."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{files}' WHERE {filters.get(name, 'true')}"
            )
    return connection


def run_reference_sql(name: str, data_dir: Path, **filters: str) -> pa.Table:
    with connect(data_dir, **filters) as connection:
        return connection.sql(reference_sql(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns + float_columns:
        if actual[name].equals(expected[name]):
            continue
        if name in float_columns:
            is_equal = np.isclose(
                actual[name], expected[name], RELATIVE_TOLERANCE, ABSOLUTE_TOLERANCE
            )
            is_equal |= np.asarray(actual[name].is_null()) & np.asarray(
                expected[name].is_null()
            )
        else:
            is_equal = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual[name].to_pylist(), expected[name].to_pylist()
                    )
                ]
            )
        mismatches = np.flatnonzero(~is_equal)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows: {actual.take(mismatches[:2]).to_pylist()} "
            f"instead of {expected.take(mismatches[:2]).to_pylist()}"
        )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(df.select(*(columns or df.columns)).collect())


def read_parquet_rows(folder: Path, *columns: str) -> list[tuple]:
    """Read the given columns (all by default) of a Parquet table as a sorted list of tuples, without Spark."""
    return _sort_rows(
        row.values()
        for row in pq.read_table(folder, columns=list(columns) or None).to_pylist()
    )


def is_clustered_and_sorted(folder: Path, key: str, sort_key: str) -> bool:
    """Check that each `key` value appears in only one file and each file is sorted by `key`, then `sort_key`."""
    tables = [
        pq.read_table(path, columns=[key, sort_key])
        for path in folder.glob("*.parquet")
    ]
    keys = [value for table in tables for value in table[key].unique().to_pylist()]
    is_sorted = all(
        table.equals(table.sort_by([(key, "ascending"), (sort_key, "ascending")]))
        for table in tables
    )
    return is_sorted and 0 < len(keys) == len(set(keys))


def _sort_rows(records: Iterable[Iterable]) -> list[tuple]:
    return sorted(
        map(tuple, records),
        key=lambda row: [(value is not None, value) for value in row],
    )
