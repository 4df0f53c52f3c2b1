"""Tests for wide table schema evolution, read through this library and an external reader."""

from pathlib import Path

import duckdb
import pytest

from millrace.functions.times import Period
from millrace.plans.wide_feeds import (
    TooManyTagsError,
    load_wide_period,
    read_wide_table,
    report_wide_columns,
    wide_table_growth,
)
from millrace.plans.wide_feeds_sql import COLUMN_GROWTH
from millrace.sinks.folders import HadoopPath
from millrace.sinks.wide_table import WideTable
from tests.support import (
    assert_same_rows,
    at,
    data_dir,
    make_df,
    collect_sorted_rows,
    run_sql,
)


def readings(spark, *rows: tuple):
    """Build a tag readings DataFrame for mill 1 from (feed, second, tag, value) tuples."""
    records = [
        (n, 1, feed, at(second), tag, str(value), at(0))
        for n, (feed, second, tag, value) in enumerate(rows)
    ]
    return make_df(spark, "tag_readings", records)


def test_growth_report_matches_reference_sql(spark, odd_dir):
    for input_dir in (data_dir("sf0.001"), odd_dir):
        assert_same_rows(
            wide_table_growth(spark, input_dir), run_sql(COLUMN_GROWTH, input_dir)
        )


def test_schema_evolution_exposes_column_per_tag_to_any_reader_without_rewriting_files(
    spark, target, plan_of
):
    source_df = readings(
        spark,
        ("LB", 0, "A.b", 1),
        ("LB", 0.5, "A.b", 2),
        ("LB", 5, "a b", 3),
        ("LB", 5, "ts", 4),
    )
    load_wide_period(spark, source_df, target, end=at(5))
    original_files = {
        path: path.read_bytes() for path in Path(target).rglob("*.parquet")
    }
    load_wide_period(spark, source_df, target, start=at(5))
    assert all(path.read_bytes() == content for path, content in original_files.items())

    expected = [(None, 3.0, 4.0), (2.0, None, None)]
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{target}/feed=LB", mergeSchema=True),
            "a_b",
            "a_b_2",
            "ts_2",
        )
        == expected
    )
    duckdb_result = duckdb.read_parquet(
        f"{target}/feed=LB/*/*.parquet", union_by_name=True
    ).to_arrow_table()
    assert (
        collect_sorted_rows(duckdb_result.select(["a_b", "a_b_2", "ts_2"])) == expected
    )
    single_tag_df = read_wide_table(spark, target, "LB", ["a b"])
    assert "ReadSchema: struct<mill_id:bigint,ts:timestamp,a_b_2:double>" in plan_of(
        single_tag_df
    )
    assert spark.read.parquet(f"{target}/feed=LB/load=2").schema["a_b_2"].metadata == {
        "comment": "a b"
    }


def test_edge_case_tag_and_feed_names_do_not_collide(spark, target):
    tags = [
        "",
        " ",
        "x",
        "X",
        "x_2",
        "x ",
        "`x`",
        "7",
        "é",
        "mill_id",
        "load",
        "feed",
        "y" * 400,
        "y" * 401,
    ]
    tags_by_feed = {"": tags, "../a b": ["x"], "f" * 300: ["x"]}
    rows = [
        (feed, 0, tag, value)
        for feed, feed_tags in tags_by_feed.items()
        for value, tag in enumerate(feed_tags)
    ]
    load_wide_period(spark, readings(spark, *rows), target)
    actual = collect_sorted_rows(
        report_wide_columns(spark, target), "feed", "n_null", "tag_id", "mean_value"
    )
    assert actual == sorted(rows)


def test_repeated_overlapping_and_interrupted_loads_do_not_duplicate_rows(
    spark, target, monkeypatch
):
    source_df = readings(
        spark,
        ("LB", 0, "a", 1),
        ("LB", 1.25, "a", 1),
        ("LB", 1.75, "a", 3),
        ("LB", 2, "b", 5),
    )
    for _ in range(2):
        load_wide_period(spark, source_df, target, end=at(1.5))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HadoopPath, "move_to", lambda *_: 1 / 0)
        load_wide_period(spark, source_df, target, start=at(1))
    assert read_wide_table(spark, target, "LB").columns == ["mill_id", "ts", "a"]
    load_wide_period(spark, source_df, target, start=at(1))
    assert collect_sorted_rows(report_wide_columns(spark, target)) == [
        ("LB", "a", 1, 2, 1, 2.0),
        ("LB", "b", 2, 1, 2, 5.0),
    ]


def test_exceeding_max_tags_raises_before_writing(spark, target):
    with pytest.raises(TooManyTagsError):
        load_wide_period(
            spark,
            readings(spark, *[("LB", 0, tag, 1) for tag in "abc"]),
            target,
            max_tags=2,
        )
    assert not Path(target).exists()


def test_second_concurrent_writer_of_same_load_fails(spark, target):
    schema = "mill_id long, second timestamp, tag_id string, reading double, rank int"
    cells_df = make_df(spark, schema, [(1, at(0), "a", 1, 0)])
    first_writer = WideTable(spark, target)
    second_writer = WideTable(spark, target)
    first_writer.append(cells_df, ["a"])
    with pytest.raises(OSError, match="could not move"):
        second_writer.append(cells_df, ["a"])
    assert WideTable(spark, target).read().count() == 1


@pytest.mark.parametrize(
    "start, end, closed, seconds",
    [
        (0, 2, "start", (0, 2)),
        (0.5, 2.5, "start", (1, 3)),
        (0, 2, "both", (0, 3)),
        (0, 2.5, "end", (1, 3)),
    ],
)
def test_whole_seconds_covers_seconds_starting_within_period(
    start, end, closed, seconds
):
    assert Period(at(start), at(end), closed).whole_seconds() == Period(
        *map(at, seconds), "start"
    )
