import math
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error, rand, timestamp_seconds

from millrace.functions.times import DAY, HOUR, Period
from millrace.plans.maintenance import compact_table
from millrace.sinks import folders, point_table
from millrace.sinks.exports import export_csv, read_export
from millrace.sinks.point_table import PointTable, TableSpec
from tests.support import assert_same_rows, at, make_df, collect_sorted_rows

ROW_UPSERT_SPEC = TableSpec(
    "name string, ts timestamp, write_id bigint, a double, b double",
    keys=["name", "ts"],
    precedence=["write_id"],
    period="day",
    split_by="name",
)
FIELD_UPSERT_SPEC = replace(ROW_UPSERT_SPEC, per_field=True)


@pytest.fixture
def writes(spark):
    return lambda *rows: make_df(spark, ROW_UPSERT_SPEC.schema, rows)


def list_versions(target: str) -> list[int]:
    return sorted(
        int(path.name.partition("=")[2]) for path in Path(target).glob("version=*")
    )


def test_empty_table_reads_as_empty_dataframe(spark, target, writes):
    table = PointTable(spark, target, ROW_UPSERT_SPEC)
    assert_same_rows(table.read(), writes())
    table.upsert(writes())
    assert_same_rows(PointTable.open(spark, target).read(), writes())


def test_upsert_keeps_highest_precedence_and_breaks_ties_by_latest_write(
    spark, target, writes
):
    table = PointTable(spark, target, ROW_UPSERT_SPEC)
    table.upsert(
        writes(
            ("x", at(0), 5, 5.0, None),
            ("x", at(0), 4, 4.0, 4.0),
            (None, None, 1, 1.0, 1.0),
        )
    )
    table.upsert(writes(("x", at(0), 3, 3.0, 3.0), (None, None, 1, 2.0, 2.0)))
    assert collect_sorted_rows(table.read()) == [
        (None, None, 1, 2.0, 2.0),
        ("x", at(0), 5, 5.0, None),
    ]


def test_compaction_preserves_per_field_precedence(spark, target, writes):
    table = PointTable(spark, target, FIELD_UPSERT_SPEC)
    table.upsert(writes(("x", at(0), 9, 9.0, None)))
    table.upsert(writes(("x", at(0), 1, 1.0, 1.0)))
    table.compact()
    assert collect_sorted_rows(
        spark.read.parquet(f"{target}/version=000003"), "a", "b"
    ) == [(9.0, 1.0)]
    table.upsert(writes(("x", at(0), 5, 5.0, 5.0)))
    table.put(writes(("x", at(0), None, 0.0, 0.0)))
    assert collect_sorted_rows(table.read()) == [("x", at(0), 9.0, 5.0)]
    assert table.superseded() == [
        f"{target}/version=000002",
        f"{target}/version=000001",
    ]


def test_compaction_rewrites_only_partitions_with_multiple_writes(
    spark, target, writes
):
    table = PointTable(spark, target, ROW_UPSERT_SPEC)
    table.put(writes(*[("x", at(day * DAY), 1, 1.0, 1.0) for day in range(3)]))
    table.put(writes(("x", at(DAY), 2, 2.0, 2.0)))
    table.compact()
    table.compact()
    expected = [(at(0), 1.0), (at(DAY), 2.0), (at(2 * DAY), 1.0)]
    assert list_versions(target) == [1, 2, 3]
    assert collect_sorted_rows(
        spark.read.parquet(f"{target}/version=000003"), "ts", "a"
    ) == [(at(DAY), 2.0)]
    assert collect_sorted_rows(table.read(), "ts", "a") == expected
    assert table.superseded() == [
        f"{target}/version=000002",
        f"{target}/version=000001/period=2024-03-13",
    ]
    assert not any(
        superseded_dir in path
        for superseded_dir in table.superseded()
        for path in table.read().inputFiles()
    )
    table.compact(whole=True)
    assert (
        collect_sorted_rows(spark.read.parquet(f"{target}/version=000004"), "ts", "a")
        == expected
    )


def test_rewritten_partition_stays_superseded_after_compacting_recent_versions(
    spark, target, writes, monkeypatch
):
    monkeypatch.setattr(point_table, "MAX_LIVE_VERSIONS", 3)
    monkeypatch.setattr(
        point_table, "_small_recent", lambda live_versions: live_versions[:2]
    )
    table = PointTable(spark, target, ROW_UPSERT_SPEC)
    table.put(writes(("x", at(0), 1, 1.0, 1.0), ("x", at(DAY), 1, 0.0, 0.0)))
    table.put(writes(("x", at(DAY), 2, 2.0, 2.0)))
    table.compact()
    for day in (3, 4):
        table.put(writes(("x", at(day * DAY), 1, float(day), 0.0)))
    assert collect_sorted_rows(table.read(), "a") == [(1.0,), (2.0,), (3.0,), (4.0,)]
    assert {
        f"{target}/version=000003",
        f"{target}/version=000001/period=2024-03-13",
    } <= set(table.superseded())


def test_uncommitted_write_is_invisible_and_does_not_block_later_writes(
    spark, target, writes, monkeypatch
):
    table = PointTable(spark, target, ROW_UPSERT_SPEC)
    table.upsert(writes(("x", at(0), 1, 1.0, 1.0)))
    with pytest.raises(SparkRuntimeException):
        table.upsert(
            writes(("x", at(0), 8, 8.0, 8.0))
            .repartition(1)
            .withColumn("b", raise_error("lost executor"))
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(folders.HadoopPath, "write_json", lambda *_: 1 / 0)
        table.upsert(writes(("x", at(0), 9, 9.0, 9.0)))
    assert collect_sorted_rows(table.read(), "a") == [(1.0,)]
    table.upsert(writes(("x", at(0), 2, 2.0, 2.0)))
    assert collect_sorted_rows(table.read(), "a") == [(2.0,)]


@pytest.mark.parametrize("buckets", [None, 3])
def test_read_filters_by_edge_case_key_values(spark, target, writes, buckets):
    names = ["", "007", "a/b", "a_b", "é" * 300, "__HIVE_DEFAULT_PARTITION__", None]
    table = PointTable(spark, target, replace(ROW_UPSERT_SPEC, buckets=buckets))
    table.put(
        writes(
            *[(name, at(day * DAY), 1, 1.0, 1.0) for name in names for day in (0, 1)]
        )
    )
    assert table.read().count() == 2 * len(names)
    for name in names[:-1]:
        assert collect_sorted_rows(
            table.read(Period(start=at(1)), only=[name]), "name", "ts"
        ) == [(name, at(DAY))]
    assert all(
        "period=2024-03-13" in path
        for path in table.read(Period(start=at(DAY))).inputFiles()
    )


def test_read_touched_returns_only_updated_time_buckets(spark, target, writes):
    table = PointTable(spark, target, ROW_UPSERT_SPEC)
    table.put(
        writes(
            *[
                (name, at(second), 1, 1.0, 1.0)
                for name in ("x", None)
                for second in (0, 5, HOUR, DAY)
            ]
        )
    )
    table.put(writes((None, at(5), 2, 2.0, 2.0), ("x", at(2 * DAY), 2, 2.0, 2.0)))
    touched_rows = collect_sorted_rows(
        table.read_touched(["name"], HOUR), "name", "ts", "a"
    )
    assert touched_rows == [
        (None, at(0), 1.0),
        (None, at(5), 2.0),
        ("x", at(2 * DAY), 2.0),
    ]


def test_auto_compaction_of_small_writes_deletes_only_versions_from_current_run(
    spark, target, writes, monkeypatch
):
    monkeypatch.setattr(point_table, "MAX_LIVE_VERSIONS", 4)
    monkeypatch.setattr(folders, "GRACE_SECONDS", 0)
    table = PointTable(spark, target, ROW_UPSERT_SPEC)
    for i in range(8):
        table.put(writes(("x", at(i % 3), 1, float(i), 0.0)))
        if i == 0:
            # Clear the in-process record of version 1 so it looks like an earlier run wrote it.
            folders._published_versions.pop(target)
    assert collect_sorted_rows(table.read(), "ts", "a") == [
        (at(0), 6.0),
        (at(1), 7.0),
        (at(2), 5.0),
    ]
    assert list_versions(target) == [1, 9, 10]
    assert table.superseded() == [f"{target}/version=000001"]


def test_compaction_aborts_on_concurrent_write(spark, target, writes, monkeypatch):
    table = PointTable(spark, target, ROW_UPSERT_SPEC)
    for name in "ab":
        table.put(writes((name, at(0), 1, 1.0, 1.0)))
    original_publish = folders.Versions.publish

    def publish_after_concurrent_write(*args, **kwargs):
        monkeypatch.undo()
        table.put(writes(("c", at(0), 1, 1.0, 1.0)))
        return original_publish(*args, **kwargs)

    monkeypatch.setattr(folders.Versions, "publish", publish_after_concurrent_write)
    with pytest.raises(folders.ConcurrentWriteError):
        table.compact()
    assert collect_sorted_rows(table.read(), "name") == [("a",), ("b",), ("c",)]


def test_schema_evolution_adds_column(spark, target, writes):
    PointTable(spark, target, FIELD_UPSERT_SPEC).put(
        writes(("x", at(0), 1, 1.0, 1.0), ("y", at(0), 1, 1.0, 1.0))
    )
    evolved_table = PointTable(
        spark,
        target,
        replace(FIELD_UPSERT_SPEC, schema=f"{FIELD_UPSERT_SPEC.schema}, c double"),
    )
    evolved_table.put(writes(("x", at(0), 2, None, None)).withColumn("c", lit(2.0)))
    assert collect_sorted_rows(
        PointTable.open(spark, target).read(), "name", "a", "c"
    ) == [("x", 1.0, 2.0), ("y", 1.0, None)]


def test_put_rejects_incompatible_spec_and_missing_key_columns(spark, target, writes):
    PointTable(spark, target, ROW_UPSERT_SPEC).put(writes())
    with pytest.raises(ValueError, match="different kind of table"):
        PointTable(spark, target, FIELD_UPSERT_SPEC).put(writes())
    with pytest.raises(ValueError, match="key columns"):
        PointTable(spark, target, ROW_UPSERT_SPEC).put(writes().drop("ts"))


def test_csv_export_is_replaced_on_rerun_and_round_trips_exactly(spark, target, writes):
    export_csv(writes(("old", at(0), 1, 1.0, 1.0)), target)
    df = writes(
        (' a,"b" ', at(1e-6), -(2**63), 0.1 + 0.2, -math.inf),
        (None, at(-40_000 * DAY), None, 5e-324, None),
    )
    assert collect_sorted_rows(
        export_csv(df, target, order_by=["ts"])
    ) == collect_sorted_rows(df)
    assert collect_sorted_rows(
        read_export(spark, target, df.schema)
    ) == collect_sorted_rows(df)
    assert spark.read.csv(target, header=True).count() == 2
    [(superseded_path,)] = collect_sorted_rows(compact_table(spark, target))
    assert collect_sorted_rows(
        read_export(spark, superseded_path, df.schema), "name"
    ) == [("old",)]


@pytest.mark.parametrize(
    "spec", [ROW_UPSERT_SPEC, FIELD_UPSERT_SPEC], ids=["by row", "by field"]
)
def test_late_rows_are_merged_without_shuffling_unchanged_rows(
    spark, target, writes, spec
):
    table = PointTable(spark, target, spec)
    columns = {
        "name": lit(None),
        "ts": timestamp_seconds("id"),
        "write_id": lit(5),
        "a": rand(1),
    }
    table.put(spark.range(20_000).withColumns(columns))
    first_ts, second_ts = (
        datetime.fromtimestamp(epoch_seconds, UTC) for epoch_seconds in (0, 1)
    )
    table.put(
        writes(
            (None, first_ts, 6, 7.0, None),
            (None, second_ts, 4, 8.0, None),
            ("new", first_ts, 1, 9.0, None),
        )
    )
    merged_df = table.read()
    assert [a for (a,) in collect_sorted_rows(merged_df, "a")][19_999:] == [7.0, 9.0]
    unchanged_rows_plan = (
        merged_df._jdf.queryExecution().optimizedPlan().children().head().toString()
    )
    assert "LeftAnti" in unchanged_rows_plan and "Aggregate" not in unchanged_rows_plan


def test_time_range_filter_stays_selective_for_batch_spanning_many_hours(spark, writes):
    seconds = [2 * HOUR * i for i in range(100)] + [400 * HOUR]
    time_filter = point_table._build_time_range_filter(
        writes(*[("a", at(second), 1, 1.0, 1.0) for second in seconds]), "ts", 1
    )
    candidates_df = writes(
        *[("a", at(second), 1, 1.0, 1.0) for second in [*seconds, -HOUR, 300 * HOUR]]
    )
    assert collect_sorted_rows(candidates_df.where(time_filter), "ts") == [
        (at(second),) for second in seconds
    ]
