"""Write and read small tables without Spark, and compare results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lumaframe.schema import TABLE_SCHEMAS


@contextmanager
def sql_settings(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Temporarily override ``spark.sql`` settings."""
    original_settings = {name: spark.conf.get(f"spark.sql.{name}") for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(f"spark.sql.{name}", value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(f"spark.sql.{name}", value)


def write_part(path: Path, table_name: str, rows: list) -> None:
    """Write tuples or dicts as one Parquet file with the declared schema of ``table_name``."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: list) -> str:
    for name, rows in tables.items():
        write_part(folder / f"{name}.parquet", name, rows)
    return str(folder)


def read_rows(folder: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame, *order_by: str) -> list[dict]:
    rows = df.toArrow().to_pylist()
    return (
        sorted(rows, key=lambda row: [row[name] for name in order_by])
        if order_by
        else rows
    )


def read_text_lines(folder: Path) -> list[str]:
    """Return the lines of a text output, reading its part files in name order."""
    return [
        line
        for part in sorted(folder.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def is_close(actual, expected, tolerance: float = 1e-9) -> bool:
    if isinstance(expected, np.ndarray):
        values = np.asarray(actual, float)
        same_size = values.size == expected.size
        return same_size and np.allclose(
            values.ravel(), expected.ravel(), 1e-9, tolerance, equal_nan=True
        )
    if isinstance(expected, list) and isinstance(actual, list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(expected, float) and isinstance(actual, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance=1e-9
) -> None:
    """Assert the rows match in any order. Integer and string columns must form a unique key."""

    def sort_key(row: dict) -> list:
        return [
            (name, str(row[name]))
            for name in sorted(row)
            if isinstance(row[name], int | str)
        ]

    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        for name in expected_row:
            assert is_close(
                actual_row[name], expected_row[name], tolerance
            ), f"{name} differs at {sort_key(expected_row)}"
