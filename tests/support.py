"""Helpers for building test tables and comparing results."""

import contextlib
import datetime
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from wardline.functions.names import named
from wardline.operators.frames import inline_table
from wardline.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def make_prescription(
    patient_id, medication, dose, unit="mg", start="2019-01-01", days=10
):
    """Build a synthetic prescription row compatible with both feed schemas."""
    return {
        "patient_id": patient_id,
        "medication": medication,
        "medication_dose": dose,
        "medication_dose_unit": unit,
        "visit_date": day(start),
        "medication_duration": days,
        "medication_duration_value": days,
        "duration_unit": "Day",
        "medication_duration_unit": "Day",
    }


def make_transaction(
    line_no, txn_type, amt_remaining, on="2020-01-01", medication="urgent", machine=1
):
    """Build a synthetic dispensing log row."""
    base_row = {
        "transaction_id": f"T{line_no}",
        "machine_id": machine,
        "line_no": line_no,
        "txn_day": day(on),
    }
    return base_row | {
        "medication": medication,
        "txn_type": txn_type,
        "amt_remaining": amt_remaining,
    }


def evaluate(
    spark: SparkSession, expression: Callable[..., Column], schema: str, rows: Iterable
) -> list:
    """Evaluate a column expression on each row. Single-column rows may be passed without a tuple."""
    df = inline_table(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return [
        value for (value,) in df.select(expression(*map(named, df.columns))).collect()
    ]


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def override_split_size(
    spark: SparkSession, split_bytes: int, batch_size: int = 10_000
) -> contextlib.AbstractContextManager:
    """Read text files in small splits. The partition count is capped so that thousands of splits stay cheap."""
    return settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.maxPartitionNum": 6,
            "spark.sql.execution.arrow.maxRecordsPerBatch": batch_size,
        },
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After ``collect``, it reflects adaptive query execution."""
    return df._jdf.queryExecution().executedPlan().toString()


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write one Parquet file using the table's declared schema. Missing columns are null."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table_name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write each table as a Parquet file under ``folder`` and return the folder path."""
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with a view for each declared table in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a result to a list of tuples in canonical sort order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | pa.Table | Iterable[Sequence],
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance of 1e-9."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    columns = [(name, ARROW_TYPES[dtype]) for name, dtype in df.dtypes]
    assert columns == [
        (field.name, field.type) for field in expected.schema
    ], f"{columns} != {expected.schema}"
    assert_same_rows(df, expected)


def _sort_key(row: tuple) -> list:
    return [
        (
            (False, 0)
            if value is None
            else (True, f"{value + 0.0:.7e}" if isinstance(value, float) else value)
        )
        for value in row
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
