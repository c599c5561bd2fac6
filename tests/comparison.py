"""Helpers for comparing a DataFrame with DuckDB's result on the same Parquet tables."""

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import redirect_stdout
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tests.builders import TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _to_arrow(result).columns)))


def get_physical_plan(result: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        result.explain(mode)
    return stdout.getvalue()


class ShuffleMetrics(NamedTuple):
    rows: int
    size: int


def get_shuffle_metrics(result: DataFrame | StreamingQuery) -> list[ShuffleMetrics]:
    """Return the rows and bytes written by each shuffle of a collected DataFrame or a stream's last micro-batch."""
    if isinstance(result, StreamingQuery):
        return list(
            _iter_shuffle_metrics(
                result._jsq.streamingQuery().lastExecution().executedPlan()
            )
        )
    return list(_iter_shuffle_metrics(result._jdf.queryExecution().executedPlan()))


def _iter_shuffle_metrics(node) -> Iterator[ShuffleMetrics]:
    if node.nodeName() == "Exchange":
        yield ShuffleMetrics(
            *(
                node.metrics().apply(f"shuffle{unit}Written").value()
                for unit in ("Records", "Bytes")
            )
        )
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_shuffle_metrics(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        yield from _iter_shuffle_metrics(node.plan())
    for child_index in range(node.children().size()):
        yield from _iter_shuffle_metrics(node.children().apply(child_index))


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, data_dir: str | Path
) -> None:
    actual = _to_arrow(result)
    expected = run_sql(statement, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_rows(expected))


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, with a float tolerance to allow for summation order."""
    actual = sorted(collect_rows(result), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]
