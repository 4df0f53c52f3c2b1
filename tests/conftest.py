"""Shared fixtures, including a small local Spark session configured to expose bugs that would occur on a cluster."""

import random
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from millrace.session import LOCAL_DEFAULTS, build_session
from millrace.sources.tables import table_path
from tests.odd_tables import make_edge_case_tables
from tests.support import write_input_file, write_tables

TEST_SETTINGS = {
    "spark.driver.memory": "4g",
    # Tests are too short to benefit from the optimizing JIT compiler.
    "spark.driver.extraJavaOptions": f"{LOCAL_DEFAULTS['spark.driver.extraJavaOptions']} -XX:TieredStopAtLevel=1",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "4",
    # Spread even tiny inputs over several tasks, so that tests exercise partition boundaries.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    # A zone with daylight saving and a half-hour offset exposes any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("millrace-tests", "local[4]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session config for one test and restore it afterwards."""
    original_conf = {}

    def override(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def run_with_interruptions(spark, odd_dir, inbox, target, monkeypatch):
    """Stream an edge-case table as three files, crashing after the second batch and then restarting."""

    def run(start: Callable, table: str, order: tuple[str, ...] = ()) -> None:
        rows = pq.read_table(table_path(odd_dir, table))
        rows = rows.take(random.Random(5).sample(range(len(rows)), len(rows)))
        rows = rows.sort_by([(name, "ascending") for name in order]) if order else rows
        rows_per_file = len(rows) // 3
        start_query = partial(
            start, spark, str(inbox), target=target, poll_seconds=None, max_files=1
        )

        write_input_file(inbox, rows[:rows_per_file])
        write_input_file(inbox, rows[rows_per_file : 2 * rows_per_file])
        original_foreach_batch = DataStreamWriter.foreachBatch

        def crash_after_second_batch(writer, process_batch):
            return original_foreach_batch(
                writer,
                lambda batch, batch_id: (
                    process_batch(batch, batch_id),
                    1 / (batch_id - 1),
                ),
            )

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="ZeroDivisionError"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", crash_after_second_batch)
            start_query().awaitTermination()
        write_input_file(inbox, rows[2 * rows_per_file :])
        start_query().awaitTermination()

    return run
