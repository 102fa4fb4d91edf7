"""Test helpers for building small DataFrames and comparing results."""

import json
import math
import os
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.sources.tables import SCHEMAS

START_TIME = datetime(2020, 2, 24)


class Stopped(Exception):
    """Raised to simulate a process crash."""


def stop(*_) -> None:
    raise Stopped


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows. `schema` is a DDL string or a table name in `SCHEMAS`."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_archive_df(
    spark: SparkSession,
    table_name: str,
    lines: Iterable[str | tuple],
    first_id: int = 0,
) -> DataFrame:
    """Create a DataFrame of raw lines received one hour apart. Tuple entries are (hour or feed, line)."""
    rows = [
        (
            line_id,
            START_TIME + timedelta(hours=line_id),
            *(line if isinstance(line, tuple) else (line,)),
        )
        for line_id, line in enumerate(lines, first_id)
    ]
    return create_df(spark, rows, table_name)


def write_text_file(path: Path, lines: Iterable[str]) -> str:
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def make_weight_line(period: str, topic_id: int, term_id: str, weight: float) -> str:
    return json.dumps(
        {"period": period, "termId": term_id, "topicId": topic_id, "weight": weight}
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("\n+- == Initial Plan ==")[0]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view over each Parquet table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        connection.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create_view(name)
    return connection


def collect_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        return list(
            zip(
                *(column.to_pylist() for column in result.toArrow().columns),
                strict=True,
            )
        )
    return [tuple(row) for row in result]


def assert_rows_equal(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, including duplicates. Floats may differ by `tolerance`, relative or absolute."""
    actual_rows, expected_rows = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = all(
            _is_close(x, y, tolerance)
            for x, y in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(x, y, tolerance: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(x) and math.isnan(y)
        )
    return x == y
