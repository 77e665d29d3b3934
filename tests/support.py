"""Helpers for building test inputs and comparing results."""

import math
import subprocess
import sys
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from duecast.plans.sql import load_statement
from duecast.schema import BILL_AMOUNTS, BRONZE_COLUMNS, PAY_AMOUNTS, PAY_STATUSES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Default field values for a typical synthetic applicant.
APPLICANT = {
    "credit_limit": 120_000.0,
    "sex": 2,
    "education": 2,
    "marriage": 1,
    "age": 41,
    **dict.fromkeys(PAY_STATUSES, 0),
    **dict.fromkeys(BILL_AMOUNTS, 18_000.0),
    **dict.fromkeys(PAY_AMOUNTS, 900.0),
}


def make_account(**overrides) -> dict:
    return {"id": 1, **APPLICANT, "default_payment": 0, **overrides}


def make_arrow_table(rows: Iterable[Mapping], columns: Mapping[str, str]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(list(rows), schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], columns=BRONZE_COLUMNS
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, columns))


def read_table(data_dir: str | Path, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def write_input_file(data_dir: Path, name: str, table: pa.Table) -> str:
    """Append a Parquet part file to the named input table and return ``data_dir``."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


def run_in_duckdb(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL file in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return pa.table(conn.sql(load_statement(name)))


def _is_close(actual, expected) -> bool:
    if isinstance(expected, float) and isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    if isinstance(expected, dict):
        return all(_is_close(actual[name], value) for name, value in expected.items())
    if isinstance(expected, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return actual == expected


def _sort_rows(table: pa.Table) -> list[dict]:
    """Sort rows by non-float columns first so floating-point error does not affect the order."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, non-nested types and rows match, ignoring row order."""
    actual_table, expected_table = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual_table.column_names == expected_table.column_names
    for field, expected_field in zip(actual_table.schema, expected_table.schema):
        assert (
            pa.types.is_nested(field.type) or field.type == expected_field.type
        ), f"{field} is not {expected_field}"
    assert len(actual_table) == len(
        expected_table
    ), f"{len(actual_table)} rows instead of {len(expected_table)}"
    for row, expected_row in zip(_sort_rows(actual_table), _sort_rows(expected_table)):
        assert row == expected_row or _is_close(
            row, expected_row
        ), f"{row} is not {expected_row}"


def pairwise_auc(actual, scores) -> float:
    """Compute a reference AUC by comparing every default with every non-default."""
    actual = np.asarray(actual)
    scores = np.asarray(scores, float)
    differences = scores[actual == 1, None] - scores[None, actual == 0]
    return float((np.sign(differences).mean() + 1) / 2)


def compute_reference_psi(baseline, current, edges=None) -> float:
    """Compute a reference population stability index. Bins default to the baseline deciles."""
    if edges is None:
        edges = np.unique(np.percentile(baseline, range(0, 101, 10)))
    if len(edges) == 1:
        return 0.0
    baseline_freq, current_freq = (
        (np.histogram(v, edges)[0] + 0.001) / len(v) for v in (baseline, current)
    )
    return float(
        np.sum((current_freq - baseline_freq) * np.log(current_freq / baseline_freq))
    )


def assert_loads_without_the_package(task_code) -> None:
    """Unpickle in an isolated interpreter to simulate an executor without this package."""
    command = [
        sys.executable,
        "-I",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(command, input=cloudpickle.dumps(task_code), check=True)


def get_selected_param_values(request, param_name: str) -> list:
    """Return a parameter's distinct values across the requesting module's selected tests."""
    tests = (test for test in request.session.items if test.module is request.module)
    cases = (test.callspec.params for test in tests if param_name in test.fixturenames)
    return list(dict.fromkeys(case[param_name] for case in cases))
