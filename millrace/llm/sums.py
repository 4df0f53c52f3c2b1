"""Sum per-task arrays with a tree aggregation instead of collecting them all to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.llm.frames import get_num_blocks

PARTIAL_SUM_SCHEMA = "part long, values binary"

_MAX_COLLECT_BYTES = 64 << 20
_MIN_FAN_IN = 4


def to_partial_sum_batch(part_id: int, values: np.ndarray) -> pa.RecordBatch:
    """Serialize one task's array as a single-row record batch for :func:`tree_sum`."""
    return pa.record_batch(
        {
            "part": pa.array([part_id], pa.int64()),
            "values": pa.array([values.tobytes()], pa.binary()),
        }
    )


def tree_sum(
    partial_sums: DataFrame,
    num_parts: int,
    template: np.ndarray,
    gathered_bytes: int = _MAX_COLLECT_BYTES,
) -> np.ndarray:
    """Sum arrays that have part ids below ``num_parts`` and the shape and dtype of ``template``.

    Tree aggregation limits the input of each task and the driver to ``gathered_bytes`` or four arrays, whichever is larger.
    """
    shape, dtype = template.shape, template.dtype
    fan_in = max(_MIN_FAN_IN, gathered_bytes // max(template.nbytes, 1))

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        arrays = (
            np.frombuffer(values.as_buffer(), dtype)
            for batch in batches
            for values in batch["values"]
        )
        return sum((array.reshape(shape) for array in arrays), np.zeros(shape, dtype))

    def sum_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield to_partial_sum_batch(key[0].as_py(), sum_batches(batches))

    while num_parts > fan_in:
        num_parts = get_num_blocks(num_parts, fan_in)
        partial_sums = (
            partial_sums.withColumn("part", col("part") % num_parts)
            .groupBy("part")
            .applyInArrow(sum_group, PARTIAL_SUM_SCHEMA)
        )
    return sum_batches(partial_sums.toArrow().to_batches())
