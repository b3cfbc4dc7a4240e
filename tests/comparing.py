"""Helpers for comparing results with each other and against DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.sources.tables import SCHEMAS, table_path


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return type(left) is type(right) and left == right


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows sorted by non-float columns first, so floating-point error doesn't affect the order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, value)
            for value, is_float in zip(row, float_mask)
            if not is_float
        ]
        return exact_key, [
            f"{value or 0:.6g}{value is None}"
            for value, is_float in zip(row, float_mask)
            if is_float
        ]

    float_mask = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    return sorted(zip(*table.to_pydict().values()), key=sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return sorted(
        (row[0] for row in df.select(column).collect()),
        key=lambda value: (value is not None, value),
    )


def read_all_files(folder: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def sum_shuffle_metric(df, metric: str) -> int:
    """Sum `metric` over all shuffles in the executed plan. `df` must already have been collected."""

    def sum_subtree(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return sum_subtree(plan.plan())
        node_value = (
            plan.metrics().apply(metric).value() if plan.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(plan.children().apply(i)) for i in range(plan.children().size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


def count_operator_output_rows(df, operator: str, description_filter: str = "") -> int:
    """Count the output rows of `operator` plan nodes whose description contains `description_filter`.

    `df` must already have been collected.
    """

    def sum_subtree(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return sum_subtree(plan.plan())
        is_match = (
            operator in plan.nodeName() and description_filter in plan.simpleString(100)
        )
        node_rows = plan.metrics().apply("numOutputRows").value() if is_match else 0
        return node_rows + sum(
            sum_subtree(plan.children().apply(i)) for i in range(plan.children().size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())
