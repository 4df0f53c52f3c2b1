"""Tests for the file ingestion jobs. All file contents, including corrupt cells, are synthetic."""

import csv
import gzip
import io
import re
import zipfile
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from millrace.functions.times import HOUR
from millrace.plans import (
    bulk,
    dump,
    dump_sql,
    historian,
    line,
    line_exports,
    line_exports_sql,
    machine_logs,
    refiners,
    refiners_sql,
    wire_press,
    wire_press_sql,
)
from millrace.plans.maintenance import read_quarantine, read_stored
from millrace.schemas import DCS_SIGNALS
from millrace.sources.lines import load_lines, read_lines
from millrace.sources.sheets import SheetLayout, read_sheets
from millrace.sources.tables import CSV_WRITE_OPTIONS, load_table, table_path
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_files,
)

BANNER = "export\n\nstep,15s\n"


def workbook(
    rows_xml: str, shared_strings: tuple[str, ...] = (), from_1904: bool = False
) -> bytes:
    """Build an XLSX workbook whose second sheet (Data) precedes the first (Cover) in the archive."""
    namespaces = 'xmlns="urn:sheet" xmlns:r="urn:links"'
    parts = {
        "xl/workbook.xml": f'<workbook {namespaces}><workbookPr date1904="{from_1904:d}"/><sheets>'
        '<sheet name="Cover" r:id="c"/><sheet name="Data" r:id="d"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="d" Type="x/worksheet" Target="/xl/one.xml"/>'
        '<Relationship Id="c" Type="x/worksheet" Target="two.xml"/>'
        '<Relationship Id="s" Type="x/sharedStrings" Target="strings.xml"/></Relationships>',
        "xl/strings.xml": f"<sst {namespaces}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
        "xl/one.xml": f"<worksheet {namespaces}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/two.xml": f"<worksheet {namespaces}><sheetData><row><c><v>0</v></c></row></sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_sheet_xml(*rows: list) -> str:
    def make_cell_xml(value) -> str:
        return f'<c t="{"str" if isinstance(value, str) else "n"}"><v>{value}</v></c>'

    return "".join(f"<row>{''.join(map(make_cell_xml, row))}</row>" for row in rows)


def test_line_numbers_are_preserved_when_file_is_split_across_tasks(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", 1_000)
    set_conf("spark.sql.files.openCostInBytes", 1)
    large_file_lines = [f"{line_no}é\r" * (line_no % 4) for line_no in range(1_500)]
    files = {
        "mill_id=7/sub dir/a+%20b.txt": "\n".join(large_file_lines),
        "b.txt.gz": gzip.compress(b"x\n\n"),
        "empty.txt": "",
    }
    expected = [(0, "b.txt.gz", 0, "x"), (0, "b.txt.gz", 1, "")]
    expected += [
        (7, "sub dir/a+%20b.txt", line_no, text)
        for line_no, text in enumerate(large_file_lines)
    ]
    assert (
        collect_sorted_rows(
            read_lines(spark, write_files(tmp_path / "my exports", files))
        )
        == expected
    )


def test_files_are_filtered_by_suffix_only(spark, tmp_path):
    names = [
        "_a b+%.csv",
        ".b.csv",
        "_old/c.csv",
        "_d=1.csv",
        "e.csv",
        "_metadata.csv",
        "_metadata/k.csv",
    ]
    other_files = {
        "_f.txt": "no",
        "_temporary/0/g.csv": "no",
        "file_name=h%3A/i.csv": "h:i.csv",
    }
    source = write_files(
        tmp_path / "in",
        {**{f"mill_id=2/{name}": name for name in names}, **other_files},
    )
    result = collect_sorted_rows(
        read_lines(spark, source, ".csv"), "mill_id", "file_name", "line_text"
    )
    assert result == [
        (0, "h:i.csv", "h:i.csv"),
        *sorted((2, name, name) for name in names),
    ]


def test_refiner_exports_are_upserted_and_invalid_cells_quarantined(
    spark, tmp_path, target
):
    later_csv = (
        BANNER
        + ",,time,a,,b\n,,2024-03-12 00:00:00,1,9,Shutdown\n,,soon,2,9,2\n,,2024-03-12 00:00:15,x,9,3\nend"
    )
    earlier_csv = (
        BANNER + ",,time,b,a\n,,2024-03-12 00:00:00,5,6\n,,2024-03-12 00:00:30,7,7\n"
    )
    first_source = write_files(
        tmp_path / "first",
        {"mill_id=1/b.csv": later_csv, "mill_id=1/c.CSV": earlier_csv},
    )
    second_source = write_files(
        tmp_path / "second",
        {"mill_id=1/a.csv": earlier_csv, "mill_id=1/b.csv": later_csv},
    )
    historian.ingest_exports(spark, first_source, target, "refiner")
    points_df = historian.ingest_exports(spark, second_source, target, "refiner")
    assert collect_sorted_rows(points_df) == [
        (1, "a", at(0), 1.0),
        (1, "b", at(0), 5.0),
        (1, "b", at(15), 3.0),
    ]
    assert collect_sorted_rows(
        read_quarantine(spark, target),
        "file_name",
        "line_no",
        "cell_no",
        "reason",
        "text",
    ) == [
        ("b.csv", 5, 2, "bad_time", "soon"),
        ("b.csv", 6, 3, "bad_value", "x"),
    ]


def test_line_exports_ignore_notes_and_drop_last_data_line(spark, tmp_path, target):
    text = (
        BANNER
        + ",,time,a,b,c,d\n,,2024-03-12 00:00:00,1, ,,4\n\n,,2024-03-12 00:00:15,2\nnote,,,,,,note\n"
    )
    points_df = historian.ingest_exports(
        spark, write_files(tmp_path / "in", {"a.csv": text}), target, "line"
    )
    assert collect_sorted_rows(points_df) == [(0, "a", at(0), 1.0)]
    assert read_quarantine(spark, target).isEmpty()


def test_strict_audit_raises_only_on_rejected_cells(spark, tmp_path):
    def run_audit(cell):
        source = write_files(
            tmp_path, {"a.csv": BANNER + f",,time,a\n,,2024-03-12 00:00:00,{cell}\nend"}
        )
        return historian.audit_exports(spark, source, strict=True)

    assert collect_sorted_rows(run_audit("No Data")) == [(0, "a", "No Data", 1, 1)]
    with pytest.raises(historian.RejectedCellsError):
        run_audit("no data")


def test_tab_logs_forward_fill_in_line_order_but_not_across_files(
    spark, tmp_path, target
):
    files = {
        "a": "Date\tx\ty\r\n2024-03-12 02:01\t1\tbad\r\nnever\t5\t5\r\n2024-03-12 02:00\r\n",
        "b": "Date\tx\r\n2024-03-12 02:02\tbad\r\n",
    }
    points_df = machine_logs.ingest_tab_logs(
        spark, write_files(tmp_path / "in", files), target, zone="+02:00"
    )
    assert collect_sorted_rows(points_df) == [
        (0, "x", at(0), 1.0, True),
        (0, "x", at(60), 1.0, False),
    ]
    assert collect_sorted_rows(
        read_quarantine(spark, target), "file_name", "line_no"
    ) == [("a", 2)]


@pytest.mark.parametrize("sheet", [1, "Data"])
def test_workbook_cells_preserve_position_and_text(spark, tmp_path, target, sheet):
    shared_strings = (
        "<t> a &amp; 수 </t>",
        "<r><t>bo</t></r><r><t>ld_x000D__x005F_x0041_</t></r><rPh><t>hint</t></rPh>",
    )
    rows_xml = (
        '<row r="2"><c r="B2" t="s"><v>1</v></c><c t="s"><v>0</v></c><c r="D2" s="3"/><c r="AB2"><v>4.5E4</v></c></row>'
        '<row><c t="inlineStr"><is><t>7</t></is></c><c t="e"><f>1/0</f><v>#DIV/0!</v></c></row><row r="9"/>'
    )
    source = write_files(
        tmp_path / "in",
        {
            "mill_id=3/a.xlsx": workbook(rows_xml, shared_strings),
            "notes.txt": "not a workbook",
        },
    )
    assert collect_sorted_rows(
        machine_logs.ingest_workbook_cells(spark, source, target, sheet)
    ) == [
        (3, "a.xlsx", 1, 1, None, "bold\r_x0041_"),
        (3, "a.xlsx", 1, 2, None, " a & 수 "),
        (3, "a.xlsx", 1, 27, 45_000.0, None),
        (3, "a.xlsx", 2, 0, None, "7"),
        (3, "a.xlsx", 2, 1, None, "#DIV/0!"),
    ]


@pytest.mark.parametrize(
    "content, sheet",
    [(b"no zip", 0), (workbook(""), "Missing")],
    ids=["corrupt", "no sheet"],
)
def test_unreadable_workbook_error_includes_file_name(
    spark, tmp_path, target, content, sheet
):
    with pytest.raises(PythonException, match="cannot read sheet .* of a.xlsx"):
        machine_logs.ingest_workbook_cells(
            spark, write_files(tmp_path / "in", {"a.xlsx": content}), target, sheet
        )


def test_log_workbooks_support_1900_and_1904_date_systems(spark, tmp_path, target):
    files = {
        "a.xlsx": workbook(
            make_sheet_xml(
                [], [], ["Date", "x"], [45363, 1.5], [45363.5, "I/O Timeout"]
            )
        ),
        "b.xlsx": workbook(
            make_sheet_xml([], [], ["Date", "y"], [45363 - 1462, 2]), from_1904=True
        ),
    }
    points_df = machine_logs.ingest_serial_sheets(
        spark, write_files(tmp_path / "in", files), target, sheet=1
    )
    assert collect_sorted_rows(points_df, "tag_id", "ts", "reading") == [
        ("x", at(0), 1.5),
        ("x", at(12 * HOUR), 1.5),
        ("y", at(0), 2),
    ]


def test_builds_energy_report_from_refiner_workbooks(spark, tmp_path, target):
    data = [
        ["time", "flow", "motor"],
        [45363, 1250, 300],
        ["2024-03-12 00:00:15", 1250, "oops"],
        [45363.01, 1, 1],
    ]
    content = workbook(
        make_sheet_xml([], [], [], *[["", "", *row] for row in data], [])
    )
    source = write_files(tmp_path / "in", {"a.xlsx": content})
    dictionary_df = make_df(
        spark,
        "tag_dictionary",
        [(1, "LB_A", "flow", "flow_m"), (2, "LB_A", "motor", "kw1")],
    )
    for _ in range(2):
        report_df = refiners.energy_from_exports(
            spark, source, dictionary_df, target, sheet="Data"
        )
    assert collect_sorted_rows(report_df) == [(0, "LB_A", at(0), 2, 50.0, 50.0, 0.0)]
    assert collect_sorted_rows(read_stored(spark, target), "kw1", "prod", "kw_bu1") == [
        (None, 50.0, 0.0),
        (300.0, 50.0, 100.0),
    ]
    assert collect_sorted_rows(read_quarantine(spark, target), "text") == [("oops",)]


def test_workbook_exports_distinguish_cell_types_and_quarantine_corrupt_files(
    spark, tmp_path, target
):
    data = [
        ["time", "a", 7, "b"],
        [45363 - 1462, 1, 2, " 3 "],
        ["43901", 4],
        [2957004, 5],
    ]
    invalid_row_xml = '<row><c r="C8"><v>43901.5</v></c><c t="b"><v>1</v></c><c/><c t="e"><v>#N/A</v></c></row>'
    rows_xml = (
        make_sheet_xml([], [], [], *[["", "", *row] for row in data])
        + invalid_row_xml
        + make_sheet_xml([" "], [])
    )
    files = {
        "_a.xlsx": workbook(rows_xml, from_1904=True),
        "~$a.xlsx": b"lock",
        "cut.xlsx": workbook(rows_xml + "<row>"),
    }
    points_df = historian.ingest_exports(
        spark, write_files(tmp_path / "in", files), target, "refiner", sheet=1
    )
    assert collect_sorted_rows(points_df) == [
        (0, "a", at(0), 1.0),
        (0, "b", at(0), 3.0),
    ]
    assert collect_sorted_rows(
        read_quarantine(spark, target), "file_name", "line_no", "reason"
    ) == [
        ("_a.xlsx", 5, "bad_time"),
        ("_a.xlsx", 6, "bad_time"),
        ("_a.xlsx", 7, "bad_value"),
        ("_a.xlsx", 7, "bad_value"),
        ("cut.xlsx", None, "unreadable_file"),
        ("~$a.xlsx", None, "unreadable_file"),
    ]


def test_incremental_store_split_matches_full_export_split(
    spark, odd_dir, tmp_path, target
):
    store_path = str(tmp_path / "store")
    dictionary_path = table_path(odd_dir, "tag_dictionary")
    historian.ingest_exports(
        spark,
        load_lines(spark, odd_dir, "historian_files", "refiner"),
        store_path,
        "refiner",
    )
    for filters in ({"start": at(HOUR)}, {"end": at(HOUR - 1)}, {"refiners": ["LB_A"]}):
        written_df = refiners.split_store(
            spark, store_path, dictionary_path, target, **filters
        )
    assert set(collect_sorted_rows(written_df, "refiner")) == {("LB_A",)}
    assert_same_rows(
        read_stored(spark, target).select(written_df.columns),
        run_sql(refiners_sql.REFINER_SPLIT, odd_dir),
    )


def test_line_exports_and_line_jobs_produce_same_monthly_profile(
    spark, odd_dir, tmp_path, target
):
    sources = [
        load_lines(spark, odd_dir, "historian_files", folder)
        for folder in ("plain", "line")
    ]
    expected = run_sql(line_exports_sql.EXPORTS_MONTHLY_PROFILE, odd_dir)
    assert "kwh_per_ton" in expected["signal_name"].to_pylist()
    for period in ({}, {"start": at(HOUR), "end": at(HOUR + 30)}):
        assert_same_rows(
            line_exports.profile_line_exports(spark, *sources, target, **period),
            expected,
        )

    wide_path = str(tmp_path / "wide")
    production_path = table_path(odd_dir, "production_points")
    line_exports.build_line_points(spark, f"{target}/points", wide_path)
    assert_same_rows(
        line.store_monthly_profile(
            spark, wide_path, production_path, target, ["power_m"]
        ),
        expected,
    )


def test_press_file_ingestion_respects_line_range(spark, tmp_path, target):
    lines = [
        "heading",
        "2024-03-12 00:00:00,4..2,4...2" + ",1" * 7 + ",remark",
        "2024-03-12 08:00:00," + ",1" * 8,
    ]
    source = write_files(
        tmp_path / "in",
        {"press.csv": "\n".join([*lines, "2024-03-12 16:00:00" + ",1" * 9])},
    )
    samples_df = wire_press.ingest_press_files(spark, source, target, last_line=2)
    assert collect_sorted_rows(samples_df) == [(0, at(0), 4.2, None, *[1.0] * 7)]
    assert collect_sorted_rows(
        read_quarantine(spark, target), "line_no", "cell_no", "text"
    ) == [(1, 2, "4...2")]


def test_press_files_can_be_loaded_incrementally_in_any_order(spark, odd_dir, target):
    lines_df = load_table(spark, odd_dir, "press_files")
    ranges_path = table_path(odd_dir, "press_ranges")
    for name in ("_c.csv", "a.csv", "B", "_c.csv"):
        samples_df = wire_press.ingest_press_files(
            spark, lines_df.where(lines_df.file_name == name), target, ranges_path
        )
    assert_same_rows(samples_df, run_sql(wire_press_sql.PRESS_FILE_SAMPLES, odd_dir))


def test_each_dataset_is_written_to_its_own_partition(spark, tmp_path, target):
    bulk.load_datasets(
        spark,
        write_files(tmp_path / "in", {"a": "5,1,2\nkey,3,3\n", "b": "5,4,x\n"}),
        target,
    )
    assert collect_sorted_rows(read_stored(spark, target), "dataset", "reading") == [
        ("dataSet_0", 4.0),
        ("dataSet_1", 2.0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{target}/version=*/period=*/part=dataSet_1"), "reading"
    ) == [(2.0,)]
    assert collect_sorted_rows(read_quarantine(spark, target), "cell_no", "text") == [
        (0, "key"),
        (2, "x"),
    ]


def test_analysis_rows_get_sequential_timestamps_and_keep_all_columns(
    spark, tmp_path, target
):
    for new_file in ({"t.csv": "B1,X,B1\n1,2,3\n\n"}, {"T.x.csv": "A1\n4\n"}):
        source = write_files(tmp_path / "in", new_file)
        result_df = bulk.load_analysis_tables(
            spark, source, target, first_second=int(at(0).timestamp())
        )
    expected = [
        (at(0), "T", 4.0, None),
        (at(1), "t", None, 1.0),
        (at(2), "t", None, None),
    ]
    assert collect_sorted_rows(result_df, "ts", "table_name", "a1", "b1") == expected
    assert read_stored(spark, target, end=at(1), only=["t"]).first().fields == {
        "B1": 1.0,
        "X": 2.0,
    }


@pytest.fixture
def dump_csv(spark, odd_dir, tmp_path):
    """Write the edge-case DCS dump as CSV files with reordered, uppercased columns and an extra column to ignore."""
    dump_df = load_table(spark, odd_dir, "dcs_dump")
    dump_df = dump_df.selectExpr(
        "'a, b' AS note",
        *[f"{name} AS {name.upper()}" for name in sorted(dump_df.columns)],
    )
    dump_df.repartition(3).write.options(**CSV_WRITE_OPTIONS).csv(
        str(tmp_path / "dump")
    )
    return str(tmp_path / "dump")


def test_split_sorted_writes_numbered_sorted_files_with_fixed_row_count(
    spark, odd_dir, dump_csv, target
):
    dump.split_sorted(spark, dump_csv, target, rows_per_file=90)
    row_positions = collect_sorted_rows(
        dump.split_sorted(spark, dump_csv, target, rows_per_file=150),
        "file_no",
        "row_in_file",
        "row_id",
    )
    expected = run_sql(
        "SELECT row_id, dc1_lev FROM dcs_dump ORDER BY ts NULLS LAST, row_id", odd_dir
    ).to_pydict()
    assert row_positions == [
        (*divmod(position, 150), row_id)
        for position, row_id in enumerate(expected["row_id"])
    ]

    paths = sorted(Path(target).glob("*.csv"))
    rows_by_file = [
        list(csv.DictReader(path.read_text().splitlines())) for path in paths
    ]
    assert [path.name[:10] for path in paths] == [
        "part-00000",
        "part-00001",
        "part-00002",
    ]
    assert [len(rows) for rows in rows_by_file] == [150, 150, 100]
    assert list(rows_by_file[0][0]) == ["mill_id", "ts", *DCS_SIGNALS]
    written_values = [
        float(row["dc1_lev"]) if row["dc1_lev"] else None
        for rows in rows_by_file
        for row in rows
    ]
    assert list(map(repr, written_values)) == list(map(repr, expected["dc1_lev"]))


def test_split_sorted_output_is_unchanged_when_driver_boundary_limit_is_exceeded(
    spark, dump_csv, tmp_path, monkeypatch
):
    def split_and_read(max_boundaries: int) -> list[tuple[str, str]]:
        dump.split_sorted(
            spark,
            dump_csv,
            str(tmp_path / str(max_boundaries)),
            rows_per_file=90,
            max_borders=max_boundaries,
        )
        return [
            (path.name[:10], path.read_text())
            for path in sorted((tmp_path / str(max_boundaries)).glob("*.csv"))
        ]

    expected_files = split_and_read(5)
    monkeypatch.delattr(dump, "_last_not_after")
    assert len(expected_files) == 5 and split_and_read(4) == expected_files


def test_load_dump_is_idempotent(spark, odd_dir, dump_csv, target):
    dump.load_dump(spark, dump_csv, target)
    assert_same_rows(
        dump.load_dump(spark, dump_csv, target),
        run_sql(dump_sql.RUNNING_POINTS, odd_dir),
    )


def test_raw_dump_loads_without_id_columns_and_can_be_downsampled(
    spark, tmp_path, target
):
    header = ",".join([*reversed(dump.RAW_HEADERS), "_ARRIVAL_TIME"])
    rows = [
        (100, "00", "x"),
        (200, "00", "x"),
        (99.9, "00", "x"),
        (300, "00", ""),
        (400, "00.500000", "x"),
    ]
    lines = [
        f"{value}," * 23 + f"2024-03-12 09:00:{second},{arrival}"
        for value, second, arrival in rows
    ]
    source = write_files(
        tmp_path / "in",
        {"a.csv": "\r\n".join([header, *lines, "NaN,oops," + lines[0][8:]])},
    )
    for _ in range(2):
        points_df = dump.load_raw_dumps(spark, source, target, mill=4, zone="+09:00")
    assert collect_sorted_rows(points_df, "mill_id", "ts", "line_no", "hs_stm") == [
        (4, at(0), 2, 200),
        (4, at(0.5), 5, 400),
    ]
    assert collect_sorted_rows(
        read_quarantine(spark, target), "line_no", "cell_no", "text"
    ) == [(6, 1, "oops")]
    assert collect_sorted_rows(
        dump.export_downsampled(spark, target, str(tmp_path / "means")), "mean_hs_stm"
    ) == [(300,)]

    write_files(tmp_path / "in", {"b.csv": header.replace("HS_STM", "hs_stm")})
    with pytest.raises(
        dump.IncompleteHeaderError, match="b.csv of mill 0 lacks HS_STM"
    ):
        dump.load_raw_dumps(spark, source, target)


def test_malformed_raw_dump_lines_are_dropped_or_quarantined_per_cell(
    spark, tmp_path, target
):
    def make_line(second: int, first_value: str = "100", suffix: str = ",x") -> str:
        return f"{at(second):%Y-%m-%d %H:%M:%S},{first_value}{',100' * 22}{suffix}"

    valid_lines = [
        make_line(0),
        make_line(0),
        make_line(1, suffix=",x,,"),
        make_line(2, " 1e2 "),
    ]
    dropped_lines = [
        "",
        make_line(0, suffix=""),
        make_line(0, suffix=","),
        make_line(0, ""),
        make_line(0, "-Infinity"),
        make_line(0)[:30],
    ]
    quarantined_lines = [
        make_line(0, "1e999"),
        make_line(0, "12d"),
        f"noon{make_line(0)[19:]}",
        make_line(0, "?")[19:],
    ]
    header = ",".join([*dump.RAW_HEADERS, "_ARRIVAL_TIME"])
    files = {
        "a.csv": "\n".join([header, *valid_lines, *dropped_lines, *quarantined_lines]),
        "b.csv": header,
        "c.csv": "",
    }
    points_df = dump.load_raw_dumps(spark, write_files(tmp_path / "in", files), target)
    assert collect_sorted_rows(points_df, "ts", "line_no", DCS_SIGNALS[0]) == [
        (at(0), 2, 100),
        (at(1), 3, 100),
        (at(2), 4, 100),
    ]
    assert collect_sorted_rows(
        read_quarantine(spark, target), "line_no", "cell_no", "reason", "text"
    ) == [
        (11, 1, "bad_value", "1e999"),
        (12, 1, "bad_value", "12d"),
        (13, 0, "bad_time", "noon"),
        (14, 1, "bad_time", "?"),
    ]


def test_raw_dump_codegen_stays_below_jit_method_size_limit(
    spark, tmp_path, set_conf, capsys
):
    set_conf("spark.sql.adaptive.enabled", "false")
    source = write_files(tmp_path / "in", {"a.csv": ",".join(dump.RAW_HEADERS)})
    dump._parse_raw_dump(
        read_sheets(spark, source, SheetLayout(header_line=0)), "UTC"
    ).explain("codegen")
    assert (
        max(
            map(int, re.findall(r"maxMethodCodeSize:([0-9]+)", capsys.readouterr().out))
        )
        < 8_000
    )
