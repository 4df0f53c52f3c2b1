"""Tests for file listing and line numbering. All file contents are synthetic."""

import random
from pathlib import Path
from urllib.parse import unquote

import pytest

from millrace.plans import bulk, historian
from millrace.session import pinned, get_shared_dir
from millrace.sinks.exports import export_csv
from millrace.sinks.folders import HadoopPath
from millrace.sources import lines
from millrace.sources.listing import list_files
from millrace.sources.tables import read_csv
from tests.support import (
    assert_same_rows,
    at,
    with_read_counter,
    make_df,
    collect_sorted_rows,
    write_files,
)

FILE_TREE = {
    "a b+%.csv": "1",
    "_é": "22",
    ".x/y": "",
    "one/two/three/four/_deep": "4444",
    "one/[b]{c}*": "5",
}
IGNORED_FILES = {
    "_SUCCESS": "",
    ".a.crc": "x",
    "one/_temporary/0/part": "x",
    "b._COPYING_": "x",
}


def listed(spark, folder: str) -> dict[str, int]:
    return {
        unquote(rel_path): size
        for rel_path, size in collect_sorted_rows(
            list_files(spark, folder), "place", "size"
        )
    }


def get_checkpoint_file_sizes(spark) -> dict[str, int]:
    """Return the size of each checkpoint file of this session only, since other sessions may use the same shared directory."""
    get_shared_dir(spark)
    return dict(
        collect_sorted_rows(
            list_files(spark, spark.sparkContext.getCheckpointDir()), "place", "size"
        )
    )


def test_executors_list_files_recursively_including_special_names(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(HadoopPath, "files")
    folder = write_files(tmp_path / "my földer", FILE_TREE | IGNORED_FILES)
    assert listed(spark, folder) == {
        f"/{name}": len(text) for name, text in FILE_TREE.items()
    }
    assert listed(spark, f"{folder}/_é") == {"": 2}
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{folder}/*")


def test_hadoop_only_filesystem_listing_matches_local_listing(spark, tmp_path):
    folder = write_files(tmp_path / "in", FILE_TREE | IGNORED_FILES)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.listed.link./in", Path(folder).as_uri()
    )
    assert listed(spark, "viewfs://listed/in") == listed(spark, folder)


def test_read_csv_includes_hidden_files_and_skips_overwritten_exports(spark, tmp_path):
    for value in (0, 1):
        export_csv(make_df(spark, "x int", [(value,)]), str(tmp_path / "in"))
    folder = write_files(
        tmp_path / "in", {"_b.csv": "x\n2\n", ".c.csv": "x\n3\n", ".DS_Store": "junk"}
    )
    assert collect_sorted_rows(read_csv(spark, folder, "x int")) == [(1,), (2,), (3,)]
    assert collect_sorted_rows(read_csv(spark, f"{folder}/_b.csv", "x int")) == [(2,)]
    assert collect_sorted_rows(
        read_csv(
            spark, write_files(tmp_path / "alone", {"_b.csv": "y,X\n1,2\n"}), "x int"
        )
    ) == [(2,)]


@pytest.mark.parametrize("has_header", [False, True])
def test_load_scans_text_twice_without_checkpointing_it(
    spark, tmp_path, target, monkeypatch, has_header
):
    counters, rng = [], random.Random(0)

    def pinned_with_counter(scan_df):
        counted_df, counter = with_read_counter(pinned(scan_df))
        counters.append(counter)
        return counted_df

    monkeypatch.setattr(lines, "pinned", pinned_with_counter)
    body = [
        f"{n},{rng.randbytes(500).hex()},{at(n):%Y-%m-%d %H:%M:%S},{n}"
        for n in range(3_000)
    ]
    source = write_files(
        tmp_path / "in", {"a.csv": "\n".join(["", "", "", ",,time,x", *body])}
    )
    existing_files = get_checkpoint_file_sizes(spark)
    if has_header:
        assert (
            historian.ingest_exports(spark, source, target, "refiner").count() == 2_999
        )
    else:
        assert bulk.load_datasets(spark, source, target).count() == 3_000
    assert [counter.value for counter in counters] == [2 * 3_004]
    assert (
        sum(
            size
            for path, size in get_checkpoint_file_sizes(spark).items()
            if path not in existing_files
        )
        < 50_000
    )


def test_line_numbers_are_stable_when_split_size_changes_between_scans(
    spark, tmp_path, set_conf
):
    source = write_files(
        tmp_path / "in", dict.fromkeys("ab", "\n".join(map(str, range(2_000))))
    )
    set_conf("spark.sql.files.maxPartitionBytes", 3_000)
    lines_df = lines.read_lines(spark, source)
    set_conf("spark.sql.files.maxPartitionBytes", 700)
    assert collect_sorted_rows(lines_df) == [
        (0, name, line_no, str(line_no)) for name in "ab" for line_no in range(2_000)
    ]


def test_header_and_trailer_are_detected_across_splits_and_batches(
    spark, tmp_path, set_conf
):
    body = [f",,{at(15 * n):%Y-%m-%d %H:%M:%S},{n}" + "\n" * (n % 9) for n in range(12)]
    text = "\n".join(
        ["a long banner " * 9, "", "another " * 12, ",,time,x", *body, *["note"] * 40]
    )
    source = write_files(
        tmp_path / "in", {"mill_id=1/a.csv": text, "mill_id=2/a.csv": text}
    )
    expected = historian.ingest_exports(
        spark, source, str(tmp_path / "whole"), "line"
    ).toArrow()
    set_conf("spark.sql.files.maxPartitionBytes", 100)
    set_conf("spark.sql.files.openCostInBytes", 1)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    assert_same_rows(
        historian.ingest_exports(spark, source, str(tmp_path / "cut"), "line"), expected
    )
    assert len(expected) == 2 * 11
