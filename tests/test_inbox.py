"""Tests for incremental inbox ingestion tracked by a ledger. All file contents, including corrupt files, are synthetic."""

from contextlib import contextmanager
from functools import partial
from urllib.parse import unquote

import pytest

from millrace.plans import historian
from millrace.plans import inbox as inbox_module
from millrace.plans.inbox import LEDGER, read_ledger, sweep_inbox
from millrace.plans.inbox_sql import TEXT_FILE_LEDGER
from millrace.plans.maintenance import read_quarantine, read_stored
from millrace.session import bounded_tasks
from millrace.sinks.point_table import PointTable
from millrace.sources.files import Selection
from millrace.streaming.historian import start_folder_watch
from tests.support import (
    assert_same_rows,
    at,
    await_next_batch,
    with_read_counter,
    data_dir,
    collect_sorted_rows,
    run_sql,
    write_files,
)
from tests.test_ingest import make_sheet_xml, workbook


def plain(tag: str, *seconds: int) -> str:
    return "".join(
        [
            f"time,{tag}\n",
            *[f"{at(second):%Y-%m-%d %H:%M:%S},{second}\n" for second in seconds],
        ]
    )


@pytest.fixture
def sweep(spark, inbox, target):
    return partial(sweep_inbox, spark, str(inbox), target, f"{target}-ledger")


@pytest.fixture
def opened(monkeypatch) -> list[list[str]]:
    """Record the names of the files read by each load."""
    loads = []

    def record_selection(folder: str, uris: list[str]) -> Selection:
        loads.append(sorted(unquote(uri.rpartition("/")[2]) for uri in uris))
        return Selection(folder, uris)

    monkeypatch.setattr(inbox_module, "Selection", record_selection)
    return loads


def test_ledger_for_sample_exports_matches_reference_sql(inbox, sweep):
    files_sql = """
        SELECT folder || '/mill_id=' || mill_id || '/' || file_name,
               string_agg(line_text || chr(10), '' ORDER BY line_no)
        FROM historian_files GROUP BY ALL
    """
    write_files(
        inbox, dict(collect_sorted_rows(run_sql(files_sql, data_dir("sf0.001"))))
    )
    assert_same_rows(
        sweep().drop("sweep_no"), run_sql(TEXT_FILE_LEDGER, data_dir("sf0.001"))
    )


def test_each_file_is_recorded_once_and_never_reprocessed(
    spark, inbox, target, sweep, opened
):
    assert sweep().isEmpty()
    corrupt_workbook = workbook("").replace(b"xl/workbook.xml", b"xl/workbook.bad")
    initial_files = {
        "plain/a[1] %20+.csv": plain("x", 0, 15, 15),
        "plain/none.csv": "",
        "plain/c.CSV": plain("y", 0),
    }
    write_files(
        inbox,
        initial_files
        | {
            "workbook/bad.xlsx": corrupt_workbook,
            "workbook/empty.xlsx": b"",
            "other/d.csv": plain("z", 0),
        },
    )
    sweep()
    write_files(
        inbox,
        {"plain/_b.csv": plain("x", 15, 30), "plain/none.csv": plain("changed", 0)},
    )
    sweep()
    assert collect_sorted_rows(sweep().drop("mill_id")) == [
        ("plain", "_b.csv", 3, "loaded", 2, at(15), at(30)),
        ("plain", "a[1] %20+.csv", 2, "loaded", 2, at(0), at(15)),
        ("plain", "c.CSV", 2, "skipped", 0, None, None),
        ("plain", "none.csv", 2, "loaded", 0, None, None),
        ("workbook", "bad.xlsx", 2, "unreadable", 0, None, None),
        ("workbook", "empty.xlsx", 2, "unreadable", 0, None, None),
    ]
    assert opened == [
        ["a[1] %20+.csv", "none.csv"],
        ["bad.xlsx", "empty.xlsx"],
        ["_b.csv"],
    ]
    assert collect_sorted_rows(read_stored(spark, target), "tag_id", "reading") == [
        ("x", 0),
        ("x", 15),
        ("x", 30),
    ]
    assert collect_sorted_rows(read_quarantine(spark, target), "file_name") == [
        ("bad.xlsx",)
    ]


def test_single_scan_computes_ledger_stats_and_write_size_for_malformed_files(
    inbox, sweep, monkeypatch
):
    counters, row_counts = [], []

    @contextmanager
    def export_points_with_counter(*args):
        with historian.export_points(*args) as points_df:
            points_df, counter = with_read_counter(points_df)
            counters.append(counter)
            yield points_df

    def bounded_tasks_spy(spark, n_rows: int):
        row_counts.append(n_rows)
        return bounded_tasks(spark, n_rows)

    monkeypatch.setattr(inbox_module, "export_points", export_points_with_counter)
    monkeypatch.setattr(historian, "bounded_tasks", bounded_tasks_spy)
    duplicate_column_csv = (
        f"time,x,x,,y\n{at(15):%Y-%m-%d %H:%M:%S},1,2,3,\n,4,5,6,7\n\n"
    )
    write_files(
        inbox,
        {
            "plain/a.csv": plain("x", 0, 15, 15),
            "plain/b.csv": duplicate_column_csv,
            "line/c.csv": "banner\n",
        },
    )
    assert collect_sorted_rows(
        sweep(), "file_name", "n_points", "first_ts", "last_ts"
    ) == [
        ("a.csv", 2, at(0), at(15)),
        ("b.csv", 1, at(15), at(15)),
        ("c.csv", 0, None, None),
    ]
    assert row_counts == [0, 5] and [counter.value for counter in counters] == [
        0,
        2 * 5,
    ]


def test_interrupted_sweep_records_only_committed_files_and_resumes(
    spark, inbox, target, sweep, opened, monkeypatch
):
    write_files(inbox, {f"plain/{i}.csv": plain("x", i) for i in range(40)})
    original_upsert = PointTable.upsert

    def fail_second_load(table: PointTable, writes):
        assert table.spec is LEDGER or len(opened) < 2, "stopped"
        return original_upsert(table, writes)

    with monkeypatch.context() as patch, pytest.raises(AssertionError, match="stopped"):
        patch.setattr(PointTable, "upsert", fail_second_load)
        sweep(max_files=20)
    assert collect_sorted_rows(read_ledger(spark, f"{target}-ledger"), "file_name") == [
        (name,) for name in opened[0]
    ]
    assert collect_sorted_rows(sweep(), "sweep_no", "n_points") == [(1, 1)] * 40
    assert opened[2] == opened[1] and read_stored(spark, target).count() == 40


def test_folder_watch_loads_single_hidden_file_and_skips_it_after_restart(
    spark, inbox, target, tmp_path, opened
):
    query = start_folder_watch(spark, str(inbox), target, poll_seconds=0.2)
    await_next_batch(query)
    write_files(tmp_path, {"_b.csv": plain("x", 7)})
    (tmp_path / "_b.csv").rename(inbox / "_b.csv")
    await_next_batch(query)
    query.stop()
    assert collect_sorted_rows(read_stored(spark, target), "reading") == [(7,)]
    start_folder_watch(spark, str(inbox), target, poll_seconds=None).awaitTermination()
    assert opened == [["_b.csv"]]


def test_folder_watch_loads_workbooks(spark, inbox, target):
    write_files(
        inbox, {".a.xlsx": workbook(make_sheet_xml(["time", "x"], [45363, 2.5]))}
    )
    start_folder_watch(
        spark, str(inbox), target, poll_seconds=None, sheet="Data"
    ).awaitTermination()
    assert collect_sorted_rows(
        read_ledger(spark, f"{target}/ledger"), "file_name", "first_ts"
    ) == [(".a.xlsx", at(0))]
