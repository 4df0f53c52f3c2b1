"""Read text files as numbered lines: ``mill_id, file_name, line_no, line_text``.

A file is split across tasks, so a line's number depends on input splits that other tasks read. A lightweight first
pass counts the lines in each split and keeps the few header and trailer candidates. The parsing pass then assigns line
numbers on the fly. The full text is never persisted or shuffled.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from millrace.session import broadcast_if_small, materialize, pinned
from millrace.sources.files import Files, default_mill_id, file_key_columns, read_files
from millrace.sources.tables import load_table

FILE_KEYS = ("mill_id", "file_name")
TEXT_FORMAT = {"format": "text", "lineSep": "\n"}

_SPLIT_KEYS = ["path", "split_start"]


class Outlined(NamedTuple):
    """All ``rows`` of a set of files, plus an ``outline``: a subset that includes each file's header and last row."""

    rows: DataFrame
    outline: DataFrame

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Outlined":
        return Outlined(func(self.rows), func(self.outline))


def read_lines(
    spark: SparkSession, source: Files | DataFrame, suffix: str = ""
) -> DataFrame:
    """Read the lines of files whose name ends in ``suffix``, from a directory or from a DataFrame of lines."""
    return read_lines_with_boundaries(spark, source, suffix).rows


def read_lines_with_boundaries(
    spark: SparkSession,
    source: Files | DataFrame,
    suffix: str = "",
    head_lines: int = 0,
    is_filled: Column | None = None,
) -> Outlined:
    """Read all lines along with each file's boundary lines.

    These include at least the first ``head_lines`` lines, the last line, and the last line matching ``is_filled``.
    """
    if isinstance(source, DataFrame):
        lines = (
            source
            if "mill_id" in source.columns
            else source.withColumn("mill_id", default_mill_id())
        )
        lines = lines.where(col("file_name").endswith(suffix)).select(
            *FILE_KEYS, "line_no", "line_text"
        )
        return Outlined(lines, lines)

    # Spark assigns consecutive ids within a split, and they are stable across passes over a pinned scan.
    text = read_files(spark, source, suffix, TEXT_FORMAT).withColumnRenamed(
        "value", "line_text"
    )
    text = pinned(text.withColumn("id", monotonically_increasing_id()))
    boundary_lines = (
        materialize(_select_boundary_lines(text, head_lines, is_filled))
        if head_lines
        else text
    )
    id_ranges = boundary_lines.groupBy(*_SPLIT_KEYS).agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    preceding_splits = (
        Window.partitionBy("path")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines_before = coalesce(
        F.sum(col("last_id") - col("first_id") + 1).over(preceding_splits), lit(0)
    )
    offset = (lines_before - col("first_id")).alias("shift")
    splits = broadcast_if_small(
        id_ranges.select(
            *_SPLIT_KEYS, offset, *file_key_columns(spark, source, col("path"))
        )
    )
    columns = [*FILE_KEYS, (col("id") + col("shift")).alias("line_no"), "line_text"]
    return Outlined(text, boundary_lines).transform(
        lambda df: df.join(splits, _SPLIT_KEYS).select(*columns)
    )


def load_lines(
    spark: SparkSession, data_dir: str, table: str, folder: str
) -> DataFrame:
    """Load a standard table of file lines, filtered to one folder."""
    return (
        load_table(spark, data_dir, table).where(col("folder") == folder).drop("folder")
    )


def _select_boundary_lines(
    text: DataFrame, head_lines: int, is_filled: Column | None
) -> DataFrame:
    """Keep the first ``head_lines`` lines, the last line and the last ``is_filled`` line per split and Arrow batch."""

    def take_boundary_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_changes = [
                pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _SPLIT_KEYS
            ]
            boundaries = (
                np.flatnonzero(pc.or_(*key_changes).to_numpy(zero_copy_only=False)) + 1
            )
            first_idx = np.append(0, boundaries)
            last_idx = np.append(boundaries, len(batch)) - 1
            head_idx = np.minimum(
                first_idx[:, None] + np.arange(head_lines), last_idx[:, None]
            )
            last_filled_idx = np.maximum.accumulate(
                np.arange(len(batch))
                * batch["is_filled"].to_numpy(zero_copy_only=False)
            )
            yield batch.take(
                np.unique(
                    np.concatenate(
                        [head_idx.ravel(), last_idx, last_filled_idx[last_idx]]
                    )
                )
            )

    flagged = text.withColumn(
        "is_filled", lit(True) if is_filled is None else is_filled
    )
    return flagged.mapInArrow(take_boundary_rows, flagged.schema).drop("is_filled")
