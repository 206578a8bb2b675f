"""Helpers for building small test inputs and comparing results."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from collabgraph import Graph, schemas
from collabgraph.sources.batch_table import BatchTable
from tests.samples import make_arrow_table


def collect_rows(table) -> list[tuple]:
    """Collect the rows of a DataFrame or an Arrow table as tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows and their duplicate counts match in any order, comparing floats to nine significant digits."""
    actual_counts = _to_multiset(collect_rows(actual))
    expected_counts = _to_multiset(expected)
    missing = list(expected_counts - actual_counts)
    extra = list(actual_counts - expected_counts)
    assert not (
        missing or extra
    ), f"{len(missing)} missing: {missing[:3]}; {len(extra)} extra: {extra[:3]}"


def make_graph(spark, edges) -> Graph:
    """Build a graph with one paper per edge and an empty authors table."""
    collabs = [(src, dest, f"p{i}", None) for i, (src, dest) in enumerate(edges)]
    return Graph(Graph.empty(spark).authors, make_df(spark, collabs, schemas.COLLABS))


def make_df(spark, rows, schema) -> DataFrame:
    """Create a JVM-backed DataFrame, so that reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def parametrize_queries(*queries):
    """Parametrize a test over `queries`, exposing each query's output through the `result` fixture."""
    return pytest.mark.parametrize(
        "query", queries, ids=[query.__name__ for query in queries]
    )


def fail_writes_to(monkeypatch, table_name: str) -> None:
    """Make every write to the batch table `table_name` raise InterruptedError."""
    original_write = BatchTable._write

    def failing_write(table, *args):
        if table.path.endswith(table_name):
            raise InterruptedError
        return original_write(table, *args)

    monkeypatch.setattr(BatchTable, "_write", failing_write)


def _to_multiset(rows) -> Counter:
    return Counter(tuple(map(_comparable, row)) for row in rows)


def _comparable(value):
    if isinstance(value, list):
        return tuple(value)
    return float(f"{value:.9g}") if isinstance(value, float) else value
