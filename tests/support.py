"""Shared test helpers."""

import os
import time
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.schemas import TABLE_SCHEMAS

START = datetime(2024, 3, 12, tzinfo=UTC)


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build a table from tuples or mappings (missing keys become null); ``schema`` is DDL or a standard table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all standard tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def write_input_file(input_dir: Path, table: pa.Table) -> None:
    """Write a Parquet file with a modification time strictly later than those of the previous files."""
    file_index = len(list(input_dir.iterdir()))
    pq.write_table(table, input_dir / f"{file_index}.parquet")
    os.utime(input_dir / f"{file_index}.parquet", (1e9 + file_index, 1e9 + file_index))


def await_next_batch(query: StreamingQuery) -> None:
    """Block until a micro-batch that started after this call has completed."""
    start_time = datetime.now(UTC)
    deadline = time.monotonic() + 180
    while (
        not query.lastProgress
        or datetime.fromisoformat(query.lastProgress.timestamp) < start_time
    ):
        assert not query.awaitTermination(0.1) and time.monotonic() < deadline


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts every row read, including re-reads."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def run_sql(sql: str, folder: str, **dataframes: DataFrame) -> pa.Table:
    """Run DuckDB SQL against the standard tables in ``folder`` and the given DataFrames, registered by name."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        for name, df in dataframes.items():
            conn.register(name, df.toArrow())
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = _normalize_table(df.select(*columns) if columns else df)
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles may differ by about 1e-9."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n-- differs from --\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.is_null().equals(
            right.is_null()
        ), f"{name} is null in different rows"
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-12, atol=1.1e-9, err_msg=name
            )
        else:
            assert left.equals(
                right
            ), f"{name} differs: {left.combine_chunks().diff(right.combine_chunks())}"


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_type = pa.timestamp("us", "UTC")
    return table.cast(
        pa.schema(
            [
                (f.name, utc_type if pa.types.is_timestamp(f.type) else f.type)
                for f in table.schema
            ]
        )
    )
