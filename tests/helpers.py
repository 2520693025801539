"""Test helpers for collecting and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwatch.tasks import xlsx


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return value


def collect_dicts(frame: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts with timezone-aware timestamps."""
    return frame.toArrow().to_pylist()


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    records = [
        tuple(row[name] for name in columns or frame.columns)
        for row in collect_dicts(frame)
    ]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def to_multiset(records: list[dict]) -> Counter:
    """Convert rows to a multiset, normalizing their values for comparison."""
    return Counter(
        tuple((name, _normalize_value(value)) for name, value in row.items())
        for row in records
    )


def assert_same_rows(actual_df: DataFrame, expected: list[dict]) -> None:
    """Assert that rows, duplicate counts and column order match, ignoring row order."""
    actual_counts = to_multiset(collect_dicts(actual_df))
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (unexpected or missing), (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:2]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:2]}"
    )


def run_sql(input_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in an input directory."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def count_scanned_rows(frame: DataFrame, column: str) -> int:
    """Execute a DataFrame and sum the output rows of all file scans that read `column`."""
    with settings(frame.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = frame.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if column in scan.schema().fieldNames()
    )


def corrupt_files(*files: Path) -> None:
    """Overwrite files with zeros so that a job fails if it opens any of them."""
    assert files
    for file in files:
        file.write_bytes(bytes(file.stat().st_size))


def sheet_rows(content: bytes) -> tuple[list[str], list[dict[str, str]]]:
    """Return the first sheet's headers and each row's populated cells keyed by header."""
    header_row, *data_rows = dict(xlsx.read_first_sheet(content)).values()
    headers = {column: text for column, _, text in header_row}
    return [*headers.values()], [
        {headers[column]: text for column, _, text in row} for row in data_rows
    ]


def evaluate_column_function(
    spark, column_fn, values: list, data_type=pa.string()
) -> list:
    """Apply a column function to `values` and return the results in input order."""
    table = pa.table(
        {"index": range(len(values)), "value": pa.array(values, data_type)}
    )
    result_df = spark.createDataFrame(table).select(
        "index", column_fn("value").alias("result")
    )
    return [
        row["result"]
        for row in sorted(collect_dicts(result_df), key=lambda row: row["index"])
    ]


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop(*_args, **_kwargs):
    """Raise `Stopped` to simulate the job being killed at the patched step."""
    raise Stopped
