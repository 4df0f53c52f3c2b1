"""Tests that larger inputs increase task count rather than task size, without unnecessary shuffles or sorts."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from millrace import session
from millrace.plans import historian, machine_logs, refiners
from millrace.plans.maintenance import read_stored
from millrace.sinks.point_table import PointTable, TableSpec
from millrace.sources.workbooks import read_workbook_rows
from millrace.streaming import tags
from tests.support import (
    make_arrow_table,
    at,
    write_input_file,
    make_df,
    collect_sorted_rows,
    write_files,
)
from tests.test_ingest import make_sheet_xml, workbook

PARTITIONS = "spark.sql.shuffle.partitions"
SHARE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def written_plans(monkeypatch, plan_of) -> dict[str, str]:
    """Capture the query plan of each table's latest write, keyed by table path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans[path.rpartition("/version=")[0]] = plan_of(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def get_file_row_counts(table_dir: str) -> list[int]:
    return [
        pq.read_metadata(path).num_rows
        for path in Path(table_dir).glob("version=*/**/*.parquet")
    ]


@pytest.mark.parametrize("start", [tags.start_minute_means, tags.start_settled_means])
def test_deduplication_partition_count_scales_with_batch_size(
    spark, inbox, target, monkeypatch, written_plans, start
):
    monkeypatch.setattr(session, "TASK_ROWS", 20, raising=False)
    write_input_file(
        inbox,
        make_arrow_table(
            "tag_readings",
            2 * [(n, 1, "LB", at(n), "a", "1", at(n)) for n in range(90)],
        ),
    )
    start(spark, str(inbox), target, poll_seconds=None).awaitTermination()
    plan = written_plans[f"{target}/readings"]
    assert plan.index(") Exchange") < plan.index(") HashAggregate")
    assert ", 9), REPARTITION_BY_COL" in plan
    assert collect_sorted_rows(
        read_stored(spark, f"{target}/readings"), "reading_id"
    ) == [(n,) for n in range(90)]


def test_large_partition_is_split_into_bounded_files(
    spark, target, monkeypatch, set_conf
):
    monkeypatch.setattr(session, "TASK_SHUFFLE_BYTES", 20_000, raising=False)
    set_conf(SHARE, "64MB")
    points_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "timestamp_seconds(id) AS ts", "id AS x"
    )
    PointTable(spark, target, TableSpec("ts timestamp, x double", ["ts"])).put(
        points_df
    )
    assert (
        sum(get_file_row_counts(target)) == 40_000
        and max(get_file_row_counts(target)) <= 10_000
    )
    assert spark.conf.get(SHARE) == "64MB"


def test_bounded_tasks_keeps_smaller_advisory_size_and_restores_config_on_error(
    spark, set_conf
):
    set_conf(SHARE, "8k")
    set_conf(PARTITIONS, 4)
    with pytest.raises(ZeroDivisionError), session.bounded_tasks(
        spark, 6 * session.TASK_ROWS + 1
    ):
        assert (spark.conf.get(PARTITIONS), spark.conf.get(SHARE)) == ("7", "8k")
        raise ZeroDivisionError
    assert spark.conf.get(PARTITIONS) == "4"


def test_single_workbook_is_sorted_and_written_by_multiple_tasks(
    spark, tmp_path, target
):
    source = write_files(
        tmp_path / "in",
        {"a.xlsx": workbook(make_sheet_xml(*[[n, n + 0.5] for n in range(2_000)]))},
    )
    cells_df = machine_logs.ingest_workbook_cells(spark, source, target)
    expected = [(n, col_no, n + col_no / 2) for n in range(2_000) for col_no in (0, 1)]
    assert collect_sorted_rows(cells_df, "row_no", "col_no", "cell_number") == expected
    assert max(get_file_row_counts(target)) < 0.6 * len(expected)


def test_largest_workbooks_are_parsed_in_separate_tasks(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.openCostInBytes", "4m")
    files = {
        f"{n}.xlsx": workbook(make_sheet_xml(*[[n]] * (500 if n < 4 else 1)))
        for n in range(16)
    }
    rows_df = read_workbook_rows(spark, write_files(tmp_path, files), "Data")
    partition_sizes = [
        count for _, count in rows_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2_012 and max(partition_sizes) < 1_000


def store_two_loads(spark, store_path: str) -> None:
    """Upsert an export with tags a and b, and a workbook that corrects the first point of tag a."""
    export_points = [
        (1, "a", at(0), 1.0, "x", 5, 3),
        (1, "b", at(0), 2.0, "x", 5, 4),
        (1, "b", at(15), 3.0, "x", 6, 4),
    ]
    corrections = [(1, "a", at(0), 8.0, "w", 5, 3), (1, "a", at(0), 9.0, "w", 6, 3)]
    for points, sheet in ((corrections, 0), (export_points, None)):
        historian.upsert_points(
            make_df(spark, historian.TAG_POINTS.schema, points),
            store_path,
            "refiner",
            sheet,
        )


def test_upsert_and_split_each_sort_points_once_before_write(
    spark, tmp_path, target, written_plans
):
    store_two_loads(spark, store_path := str(tmp_path / "store"))
    dictionary_rows = [
        (1, "LB_A", "a", "kw1"),
        (2, "LB_A", "b", "kw1"),
        (3, "LB_A", "b", "kw2"),
    ]
    split_df = refiners.split_store(
        spark, store_path, make_df(spark, "tag_dictionary", dictionary_rows), target
    )
    assert collect_sorted_rows(split_df, "ts", "kw1", "kw2") == [
        (at(0), 9.0, 2.0),
        (at(15), 3.0, 3.0),
    ]
    # The second sort in each plan orders the rows for the output files.
    assert [
        written_plans[table].count(") Sort\n") for table in (store_path, target)
    ] == [2, 2]


def test_tags_with_same_entry_id_are_ranked_by_file_line_and_cell(
    spark, tmp_path, target
):
    store_two_loads(spark, store_path := str(tmp_path / "store"))
    dictionary_df = make_df(
        spark, "tag_dictionary", [(1, "LB_A", "a", "kw1"), (1, "LB_A", "b", "kw1")]
    )
    assert collect_sorted_rows(
        refiners.split_store(spark, store_path, dictionary_df, target), "ts", "kw1"
    ) == [(at(0), 2.0), (at(15), 3.0)]


def test_forward_fill_avoids_batch_checkpoint_and_deduplication_shuffle(
    spark, inbox, target, monkeypatch, written_plans
):
    valid_values = {2: "1", 50: "2"}
    readings = [
        (n, 1, "LB", at(-n), "a", valid_values.get(n, "Bad Input"), at(0))
        for n in range(200)
    ]
    write_input_file(inbox, make_arrow_table("tag_readings", 2 * readings))
    checkpoint_calls = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpoint_calls.append(df.columns) or original_checkpoint(df),
    )
    tags.start_carry_last_good(
        spark, str(inbox), target, poll_seconds=None
    ).awaitTermination()
    assert checkpoint_calls == []
    assert "hashpartitioning(mill_id" in written_plans[target]
    assert not re.search(r"hashpartitioning\([^)]*reading_id", written_plans[target])
    expected = [(n, 1.0 + (n >= 50), n not in valid_values) for n in range(2, 200)]
    assert (
        collect_sorted_rows(
            read_stored(spark, target), "reading_id", "reading", "is_carried"
        )
        == expected
    )
