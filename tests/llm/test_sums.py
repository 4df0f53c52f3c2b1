"""Tests for tree aggregation of per-task partial sums."""

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.sums import PARTIAL_SUM_SCHEMA, tree_sum, to_partial_sum_batch
from tests.support import make_df


@pytest.mark.parametrize("gathered_bytes", [1, 1 << 20])
def test_tree_sum_is_correct_at_any_depth(spark, gathered_bytes):
    arrays = np.random.default_rng(0).integers(0, 1000, (37, 3, 2)).astype(np.float64)
    partial_sums = spark.createDataFrame(
        pa.Table.from_batches(
            [
                to_partial_sum_batch(*indexed_array)
                for indexed_array in enumerate(arrays)
            ]
        )
    )
    assert np.array_equal(
        tree_sum(partial_sums, len(arrays), arrays[0], gathered_bytes),
        arrays.sum(axis=0),
    )


def test_tree_sum_of_empty_input_returns_zeros(spark):
    assert tree_sum(
        make_df(spark, PARTIAL_SUM_SCHEMA, []), 9, np.ones(2), gathered_bytes=1
    ).tolist() == [0, 0]
