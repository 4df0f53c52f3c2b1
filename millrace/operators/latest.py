"""Last-write-wins deduplication. Both functions aggregate by default, so hot keys are reduced before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    max_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import TimestampType

from millrace.functions.numbers import ColumnOrName, as_column


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key.

    When duplicates are rare, partial aggregation costs an extra sort and saves nothing. Pass some or all of the keys
    as ``partition_by`` to shuffle the rows unaggregated and sort them only once.
    """
    df = df.repartition(*partition_by) if partition_by else df
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    # Both paths sort by the keys, which is fastest with a high-cardinality leading key, so put timestamps first.
    sort_keys = sorted(
        keys, key=lambda name: df.schema[name].dataType != TimestampType()
    )
    if partition_by:
        rank = row_number().over(
            Window.partitionBy(*sort_keys).orderBy(*map(desc, order_by))
        )
        return (
            df.withColumn("_rank", rank)
            .where(col("_rank") == 1)
            .select(*keys, *value_cols)
        )
    latest = max_by(
        struct(*value_cols), struct(*order_by) if len(order_by) > 1 else order_by[0]
    )
    return (
        df.groupBy(*sort_keys).agg(latest.alias("_winner")).select(*keys, "_winner.*")
    )


def get_latest_fields(
    df: DataFrame,
    keys: Sequence[str],
    order_by: ColumnOrName,
    fields: Sequence[str],
    stamps: bool = False,
) -> DataFrame:
    """Return the latest non-null value per key and field, by the bigint ``order_by``, in which nulls sort lowest.

    If ``stamps`` is set, column ``stamp_of(field)`` holds the ``order_by`` value of the selected write.
    """
    order_by = as_column(order_by)
    sort_key = coalesce(order_by, lit(-(2**63)))
    aggs = [
        max_by(name, when(isnotnull(name), sort_key)).alias(name) for name in fields
    ]
    if stamps:
        aggs += [
            F.max(when(isnotnull(name), order_by)).alias(stamp_of(name))
            for name in fields
        ]
    return df.groupBy(*keys).agg(*aggs)


def stamp_of(field: str) -> str:
    """Return the name of the version column that records which write set a field."""
    return f"{field}_stamp"
