"""Tests for map_reduce with user-defined mappers and reducers."""

import math

import pytest
from pyspark.errors import PythonException

from lodesift.operators.map_reduce import map_reduce
from tests.helpers import collect_as_dict, rows, table

COUNT_SCHEMAS = {
    "key_schema": "k long",
    "value_schema": "v long",
    "result_schema": "n long",
}


def test_matrix_product_with_composite_keys_and_values(spark):
    m = [[2, 0, 1], [1, 3, 1]]
    n = [[1, 4], [2, 1], [1, 1]]
    cells = [
        (side, i, j, value)
        for side, matrix in (("m", m), ("n", n))
        for i, row in enumerate(matrix)
        for j, value in enumerate(row)
    ]

    def map_to_output_cells(cell):
        for output_index in range(2):
            if cell["side"] == "m":
                yield (cell["i"], output_index), (cell["j"], cell["value"])
            else:
                yield (output_index, cell["j"]), (cell["i"], cell["value"])

    def compute_dot_product(_key, values):
        factors = [value for _, value in values]
        return sum(a * b for a, b in zip(factors[::2], factors[1::2]))

    product_df = map_reduce(
        table(spark, "side string, i long, j long, value long", cells),
        map_to_output_cells,
        compute_dot_product,
        key_schema="i long, j long",
        value_schema="inner long, value long",
        result_schema="value long",
    )
    assert collect_as_dict(product_df) == {(0, 0): 3, (0, 1): 9, (1, 0): 8, (1, 1): 8}


def test_hot_key_receives_all_values_sorted_across_batches(spark):
    def count_and_check_sorted(_key, values):
        received = list(values)
        return len(received), received == sorted(received)

    result_df = map_reduce(
        spark.range(90_000),
        lambda row: [(min(row["id"] % 3, 1), -(row["id"] // 3))],
        count_and_check_sorted,
        **COUNT_SCHEMAS | {"result_schema": "n long, is_sorted boolean"},
    )
    assert rows(result_df) == [(0, 30_000, True), (1, 60_000, True)]


def test_combiner_emits_one_value_per_task(spark):
    result_df = map_reduce(
        spark.range(0, 1000, numPartitions=4),
        lambda row: [(0, row["id"])],
        lambda _key, partial_sums: list(partial_sums),
        combiner=lambda _key, values: sum(values),
        **COUNT_SCHEMAS | {"result_schema": "sums array<long>"},
    )
    assert rows(result_df) == [
        (0, tuple(sum(range(start, start + 250)) for start in range(0, 1000, 250)))
    ]


def test_supports_null_and_nan_keys_and_early_reducer_exit(spark):
    records = [(None, 2), (None, 1), (math.nan, 4), (math.nan, 3), (0.0, 6), (-0.0, 5)]
    result_df = map_reduce(
        table(spark, "k double, v long", records),
        lambda row: [(row["k"], row["v"])],
        lambda _key, values: next(iter(values)),
        **COUNT_SCHEMAS | {"key_schema": "k double"},
    )
    assert rows(result_df, "n") == [(1,), (3,), (5,)]


@pytest.mark.parametrize(
    ("mapper", "reducer"),
    [
        (lambda row: [(1 // row["id"], 1)], lambda key, values: 1),
        (lambda row: [(row["id"], 1)], lambda key, values: 1 // key),
    ],
    ids=["mapper", "reducer"],
)
def test_mapper_and_reducer_exceptions_propagate(spark, mapper, reducer):
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        map_reduce(spark.range(5), mapper, reducer, **COUNT_SCHEMAS)
