"""Chronological splits, look-back windows and fixed-length sequences.

All operators use ``row_no``, the row's position in its series, so time gaps are ignored. For look-back windows, each
series is partitioned into blocks that overlap with the preceding rows. Tasks process only one block at a time.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.functions.numbers import ColumnOrName, as_column, floor_div
from millrace.functions.times import time_bucket_index
from millrace.operators.running import BLOCK_ROWS, with_row_numbers
from millrace.operators.series import MILL_KEYS
from millrace.session import materialize

TRAIN, TEST = "train", "test"
TRAIN_PERCENT = 70
WINDOW_BLOCK_ROWS = 8_192

_BLOCK = "_block"


def training_size(total: ColumnOrName) -> Column:
    """Return the training set size for ``total`` items, rounded down."""
    return floor_div(as_column(total) * TRAIN_PERCENT, 100)


def subset_for_position(position: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the subset label (train or test) for a zero-based position."""
    return when(as_column(position) < training_size(total), TRAIN).otherwise(TEST)


def is_training() -> Column:
    return col("subset") == TRAIN


def is_last_of_subset() -> Column:
    """Return whether a row from :func:`chronological_split` is the last of the training or test period."""
    return (col("row_no") + 1).isin(training_size("n_rows"), col("n_rows"))


def with_time_row_numbers(
    matrix: DataFrame, seconds: int, keys: Sequence[str] = MILL_KEYS
) -> DataFrame:
    """Add ``row_no`` and ``n_rows`` to series that have at most one row every ``seconds``."""
    return with_row_numbers(
        matrix, keys, ["ts"], time_bucket_index("ts", seconds * BLOCK_ROWS)
    )


def chronological_split(
    matrix: DataFrame, seconds: int, keys: Sequence[str] = MILL_KEYS
) -> DataFrame:
    """Number rows in time order and add ``subset``: train for the first 70% of each series, test for the rest."""
    numbered_df = with_time_row_numbers(materialize(matrix), seconds, keys)
    return materialize(
        numbered_df.withColumn("subset", subset_for_position("row_no", "n_rows"))
    )


def lag_name(signal: str, lag: int) -> str:
    return f"{signal}_lag{lag}"


def lag_names(signals: Sequence[str], look_back: int) -> list[str]:
    """Return the names of the columns added by :func:`with_lags`, largest lag first."""
    return [
        lag_name(signal, lag) for lag in range(look_back, 0, -1) for signal in signals
    ]


def with_lags(
    df: DataFrame,
    keys: Sequence[str],
    signals: Sequence[str],
    look_back: int,
    block_rows: int = WINDOW_BLOCK_ROWS,
) -> DataFrame:
    """Add lag columns for each signal, dropping rows without a full window. Intended for short look-backs."""
    spec = Window.partitionBy(_BLOCK, *keys).orderBy("row_no")
    lags = {
        lag_name(name, lag): F.lag(name, lag).over(spec)
        for lag in range(look_back, 0, -1)
        for name in signals
    }
    return _evaluate_full_windows(df, spec, look_back, block_rows, lags)


def with_window_arrays(
    df: DataFrame,
    keys: Sequence[str],
    signals: Sequence[str],
    look_back: int,
    block_rows: int = WINDOW_BLOCK_ROWS,
) -> DataFrame:
    """Add the previous ``look_back`` rows as ``window[row][signal]``, oldest first, dropping incomplete windows.

    Intended for external trainers. The output is ``look_back`` times the input size; :func:`map_windows` uses
    zero-copy views instead.
    """
    spec = Window.partitionBy(_BLOCK, *keys).orderBy("row_no")
    window_array = collect_list(array(*signals)).over(spec.rowsBetween(-look_back, -1))
    return _evaluate_full_windows(
        df, spec, look_back, block_rows, {"window": window_array}
    )


@dataclass(frozen=True)
class WindowBatch:
    """The look-back window samples for one block.

    Attributes:
        history: Signal values for the preceding overlap rows and the block itself, indexed as ``[row, signal]``.
        first: Index of the first sample in ``history``; all later rows are also samples.
        look_back: Window length in rows.
    """

    history: np.ndarray
    first: int
    look_back: int

    @property
    def inputs(self) -> np.ndarray:
        """A ``[sample, row, signal]`` view of the rows before each sample, oldest first."""
        preceding = self.history[self.first - self.look_back : -1]
        return sliding_window_view(preceding, self.look_back, axis=0).transpose(0, 2, 1)


def map_windows(
    df: DataFrame,
    keys: Sequence[str],
    signals: Sequence[str],
    look_back: int,
    compute: Callable[[WindowBatch], Mapping[str, np.ndarray]],
    result_schema: str,
    history_rows: int = 0,
    block_rows: int = WINDOW_BLOCK_ROWS,
) -> DataFrame:
    """Apply ``compute`` to all look-back windows, one block at a time.

    Args:
        df: Series with ``row_no`` and ``ts`` columns.
        keys: Partition columns; windows never cross partitions.
        signals: Columns to include in each window, in order.
        look_back: Window length in rows.
        compute: Function returning one scalar or vector per sample for each column in ``result_schema``.
        result_schema: DDL schema of the computed columns.
        history_rows: Number of preceding rows to include with each block, if greater than ``look_back``.
        block_rows: Number of samples per block.

    Returns:
        Rows that have a full window, with the window's ``first_ts`` and ``last_ts`` and the computed columns.
    """
    input_columns = df.columns
    computed_schema = StructType.fromDDL(result_schema)
    bounds_schema = StructType.fromDDL("first_ts timestamp, last_ts timestamp")
    schema = StructType([*df.schema, *bounds_schema, *computed_schema]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("row_no")
        n_overlap = int(
            np.searchsorted(
                block["row_no"].to_numpy(), block[_BLOCK][0].as_py() * block_rows
            )
        )
        start = max(n_overlap, look_back)
        n_samples = block.num_rows - start
        if n_samples <= 0:
            return arrow_schema.empty_table()
        results = compute(
            WindowBatch(
                np.column_stack([block[name].to_numpy() for name in signals]),
                start,
                look_back,
            )
        )
        columns = [block[name].slice(start) for name in input_columns]
        columns += [
            block["ts"].slice(start - look_back, n_samples),
            block["ts"].slice(start - 1, n_samples),
        ]
        columns += [_to_arrow(results[name]) for name in computed_schema.names]
        return pa.table(columns, names=schema.names).cast(arrow_schema)

    blocks_df = _assign_overlapping_blocks(
        df, look_back, max(look_back, history_rows), block_rows
    )
    return blocks_df.groupBy(_BLOCK, *keys).applyInArrow(process_block, schema)


def with_sequences(df: DataFrame, length: int) -> DataFrame:
    """Split numbered series into sequences, adding ``sequence_no``, ``step_no`` and a per-sequence ``subset``.

    At least one trailing row of each series is excluded, so that every sequence is followed by another row.
    """
    sequence_no = floor_div("row_no", length)
    n_sequences = floor_div(col("n_rows") - 1, length)
    return df.where(sequence_no < n_sequences).withColumns(
        {
            "sequence_no": sequence_no,
            "step_no": (col("row_no") % length).cast("int"),
            "subset": subset_for_position(sequence_no, n_sequences),
        }
    )


def sequence_records(
    steps_df: DataFrame, keys: Sequence[str], inputs: Sequence[str], target: str
) -> DataFrame:
    """Return one record per sequence, with ``times``, ``inputs[step][signal]`` and ``targets`` in step order."""
    step = struct(
        "step_no", "ts", array(*inputs).alias("inputs"), col(target).alias("target")
    )
    records = steps_df.groupBy(*keys, "sequence_no", "subset").agg(
        sort_array(collect_list(step)).alias("steps")
    )
    array_columns = {
        "times": col("steps.ts"),
        "inputs": col("steps.inputs"),
        "targets": col("steps.target"),
    }
    return records.withColumns(array_columns).drop("steps")


def chunk_series(
    df: DataFrame, keys: Sequence[str], length: int, overlap: int = 0
) -> DataFrame:
    """Split numbered series into ordered ``rows`` arrays: ``overlap`` preceding rows, then up to ``length`` new rows.

    Every row with at least ``overlap`` preceding rows appears as a new row in exactly one chunk.
    """
    row = struct(
        "row_no", *[name for name in df.columns if name not in (*keys, "row_no")]
    )
    blocks = _assign_overlapping_blocks(df, length, overlap, length).groupBy(
        _BLOCK, *keys
    )
    return (
        blocks.agg(sort_array(collect_list(row)).alias("rows"))
        .where(size("rows") > overlap)
        .drop(_BLOCK)
    )


def _assign_overlapping_blocks(
    df: DataFrame, look_back: int, overlap: int, block_rows: int
) -> DataFrame:
    """Assign each row to its own block and replicate it to every block starting at most ``overlap`` rows later."""
    if look_back < 1:
        raise ValueError(f"look_back must be at least 1, not {look_back}")
    block_ids = sequence(
        floor_div("row_no", block_rows), floor_div(col("row_no") + overlap, block_rows)
    )
    return df.withColumn(_BLOCK, explode(block_ids))


def _evaluate_full_windows(
    df: DataFrame,
    spec: WindowSpec,
    look_back: int,
    block_rows: int,
    columns: Mapping[str, Column],
) -> DataFrame:
    """Evaluate window columns per block, dropping the first ``look_back`` rows (overlap or incomplete windows)."""
    df = _assign_overlapping_blocks(df, look_back, look_back, block_rows)
    df = df.withColumns({**columns, "_place": row_number().over(spec)})
    return df.where(col("_place") > look_back).drop(_BLOCK, "_place")


def _to_arrow(values: np.ndarray) -> pa.Array:
    return (
        pa.array(values)
        if values.ndim == 1
        else pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1])
    )
