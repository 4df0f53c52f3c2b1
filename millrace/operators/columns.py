"""Common column transformations shared across jobs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, when

from millrace.functions.numbers import (
    any_not_null,
    finite_or_null,
    is_finite,
    round_float_noise,
)


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed text, evaluating each only once per row.

    Catalyst inlines a regular column's expression into every filter that references it. It cannot inline generator
    output, so the columns are produced by a generator that yields exactly one row.
    """
    return df.select(
        "*",
        inline(array(struct(*[value.alias(name) for name, value in columns.items()]))),
    )


def nullify_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN and infinite values in the given columns with null."""
    return df.withColumns({name: finite_or_null(name) for name in columns})


def round_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Round the given columns to remove floating-point noise."""
    return df.withColumns({name: round_float_noise(name) for name in columns})


def drop_empty_rows(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace non-finite values in ``fields`` with null, then drop rows where all of those fields are null."""
    return nullify_non_finite(df, fields).where(any_not_null(fields))


def to_long(
    df: DataFrame, id_cols: Sequence[str], signal_cols: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per finite value, with columns ``id_cols``, ``signal_name`` and ``value``."""
    return df.unpivot(list(id_cols), list(signal_cols), "signal_name", "value").where(
        is_finite("value")
    )


def to_wide(
    long_df: DataFrame, id_cols: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Pivot to one column per field. Expects at most one ``reading`` per ``id_cols`` and ``field_name``."""
    columns = [
        F.max(when(col("field_name") == name, col("reading"))).alias(name)
        for name in fields
    ]
    return long_df.groupBy(*id_cols).agg(*columns)
