"""DataFrame helpers that let the operators handle nulls, duplicate rows and arbitrary extra columns."""

import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    forall,
    lit,
    pmod,
    struct,
    translate,
    xxhash64,
)

from millrace.llm.arrays import RUN_BYTES, iter_text_batches
from millrace.session import broadcast_if_small, materialize

_PARTITIONS_PER_SUMMARY_FILE = 32


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, batch_bytes: int = RUN_BYTES
) -> Column:
    """Apply ``func`` to batches of whole texts, treating nulls as empty. It must return one value per text."""

    @arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch) for batch in iter_text_batches(texts, batch_bytes)]
        )

    return apply_in_batches("text")


def build_row_key(*content_cols: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same ``doc_id`` but different content."""
    return struct(col("doc_id").alias("id"), xxhash64(*content_cols).alias("content"))


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def checkpoint_summary(df: DataFrame) -> DataFrame:
    """Checkpoint a result that is far smaller than the corpus, without writing a small file per shuffle partition."""
    return materialize(_repartition_for_checkpoint(df))


def checkpoint_for_join(df: DataFrame) -> DataFrame:
    """Checkpoint one side of a join like :func:`checkpoint_summary`, and broadcast it if it is under the size limit."""
    return broadcast_if_small(_repartition_for_checkpoint(df))


def join_array_column(
    docs: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left-join the arrays in ``lookup_df`` (key, array) as ``output_col``. Unmatched rows get an empty array.

    The lookup table is broadcast if it is small, to avoid shuffling the texts.
    """
    key_col = get_unused_column_name(docs, "found_key")
    array_col = get_unused_column_name(docs, "found")
    joined_df = docs.join(
        checkpoint_for_join(lookup_df).toDF(key_col, array_col),
        join_key == col(key_col),
        "left",
    )
    return joined_df.withColumn(output_col, coalesce(array_col, array())).drop(
        key_col, array_col
    )


def get_num_blocks(num_rows: int, rows_per_block: int) -> int:
    """Return the number of blocks needed to hold ``num_rows`` rows, with a minimum of one."""
    return max(1, -(-num_rows // rows_per_block))


def hash_to_block(key: Column | str, num_blocks: Column | int) -> Column:
    """Hash-partition keys evenly and deterministically into block ids in ``[0, num_blocks)``."""
    return pmod(xxhash64(key), lit(num_blocks))


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector of doubles is non-null and has only finite components."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def _repartition_for_checkpoint(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    num_partitions = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        // _PARTITIONS_PER_SUMMARY_FILE
    )
    return df.repartition(max(num_partitions, spark.sparkContext.defaultParallelism))
