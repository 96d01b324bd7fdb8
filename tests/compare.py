"""Helpers for comparing results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spatecast.definitions import build_definition_sql
from spatecast.sources.tables import SCHEMAS


def run_reference_sql(job_name: str, data_dir: str) -> pa.Table:
    """Run a job's SQL definition in DuckDB against the raw tables in ``data_dir``."""
    query = build_definition_sql(job_name)
    # Materialise the tables and use one thread: DuckDB's parallel joins over Parquet dictionaries fail intermittently.
    with duckdb.connect(config={"threads": 1}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if table in query and path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create(table)
        return pa.table(conn.sql(query).arrow())


def _sort_rows(table: pa.Table) -> pa.Table:
    exact_keys = {
        name: table[name]
        for name, dtype in zip(table.column_names, table.schema.types)
        if not pa.types.is_nested(dtype)
    }
    float_keys = {
        name: pc.round(exact_keys.pop(name), 6)
        for name in list(exact_keys)
        if pa.types.is_floating(exact_keys[name].type)
    }
    sort_keys = pa.table(exact_keys | float_keys)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _assert_same_values(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} is null in different rows"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} has lists of different lengths"
        _assert_same_values(name, actual.flatten(), expected.flatten(), tolerance)
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    actual_values, expected_values = (
        column.drop_null().to_numpy(zero_copy_only=False)
        for column in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual_values,
            expected_values,
            rtol=tolerance,
            atol=tolerance,
            equal_nan=False,
            err_msg=name,
        )
    else:
        np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both results have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} are not {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        _assert_same_values(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
        )


def list_active_files(out_dir: Path) -> set[str]:
    """Return the names of the output files that have not been withdrawn."""
    return {
        file.name
        for file in (out_dir / "files").iterdir()
        if "withdrawn" not in file.read_text().lower()
    }
