"""Tests for batch job outputs and for results that SQL reference queries cannot fully express."""

import csv
import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, flatten, lit

from millrace.cli import build_parser, discover_jobs, main
from millrace.functions.times import DAY
from millrace.plans import (
    bulk,
    bulk_sql,
    correlations,
    correlations_sql,
    electricity,
    electricity_sql,
    line,
    line_sql,
    refiners,
    tag_merge,
    tag_merge_sql,
    training_sets,
)
from millrace.plans.maintenance import read_quarantine, read_result, read_stored
from millrace.schemas import METER_FIELDS
from millrace.sinks.exports import read_export
from millrace.sources.lines import load_lines
from millrace.sources.notifications import from_broker_records
from millrace.sources.tables import table_path
from tests.odd_tables import make_notification
from tests.support import (
    assert_same_rows,
    at,
    data_dir,
    make_df,
    collect_sorted_rows,
    run_sql,
)


def refiner_writes(spark, *writes):
    rows = [
        {
            "write_id": write_id,
            "mill_id": 1,
            "refiner": refiner,
            "ts": at(second),
            **fields,
        }
        for write_id, refiner, second, fields in writes
    ]
    return make_df(spark, "refiner_points", rows)


def test_overlapping_write_batches_are_deduplicated(spark, target):
    first = (1, "LB_A", 0, {"kw1": 1, "kw2": 1})
    second = (2, "LB_A", 0, {"kw1": 2})
    third = (3, "LB_A", 0, {})
    for batch in ([second, third], [first, second]):
        refiners.load_writes(
            spark, refiner_writes(spark, *batch), target, keep_ledger=True
        )
    assert collect_sorted_rows(
        refiners.read_with_write_counts(spark, target), "n_writes", "kw1", "kw2"
    ) == [(2, 2.0, 1.0)]


def test_late_measurements_overwrite_interpolated_values(spark, target):
    measured = [
        (5, "LB_A", 0, {"kw1": 0}),
        (6, "LB_A", 45, {"kw1": 3}),
        (7, "LB_A", 7, {"kw1": 99}),
    ]
    untouched = [(8, "NB_A", 0, {"kw1": 0}), (9, "NB_A", 30, {"kw1": 2})]
    refiners.load_writes(spark, refiner_writes(spark, *measured, *untouched), target)
    assert collect_sorted_rows(
        refiners.fill_gaps(spark, target, ["LB_A"]), "ts", "kw1"
    ) == [(at(15), 1.0), (at(30), 2.0)]

    refiners.load_writes(
        spark, refiner_writes(spark, (1, "LB_A", 30, {"kw1": 10})), target
    )
    refiners.fill_gaps(spark, target, ["LB_A"])
    assert [
        kw1
        for *_, kw1 in collect_sorted_rows(
            read_stored(spark, target), "refiner", "ts", "kw1"
        )
    ] == [0, 99, 5, 10, 3, 0, 2]


def test_fill_gaps_by_period_matches_full_run_and_is_idempotent(spark, target):
    writes = [
        (1, "LB_A", 0, {"kw1": 0}),
        (2, "LB_A", 15, {"am2": 0.5}),
        (3, "LB_A", 60, {"kw1": 40, "am2": 5}),
    ]
    refiners.load_writes(spark, refiner_writes(spark, *writes), target)
    assert collect_sorted_rows(
        refiners.fill_gaps(spark, target, start=at(45)), "ts"
    ) == [(at(45),)]
    for period in ({"end": at(44)}, {}, {"start": at(20), "end": at(40)}):
        refiners.fill_gaps(spark, target, **period)
        assert collect_sorted_rows(read_stored(spark, target), "kw1", "am2") == [
            (0, None),
            (10, 0),
            (20, 2),
            (30, 3),
            (40, 5),
        ]


def test_fill_gaps_prunes_partitions_beyond_nearest_anchors(spark, target):
    values = {
        -400: {"kw1": 9},
        -200: {"kw1": 9, "con": 4},
        -40: {"kw1": 0},
        120: {"kw1": 16},
        300: {"kw1": 9},
    }
    refiners.load_writes(
        spark,
        refiner_writes(spark, *[(n, "LB_A", n * DAY, v) for n, v in values.items()]),
        target,
    )
    assert collect_sorted_rows(
        refiners.fill_gaps(spark, target, start=at(0), end=at(0)), "kw1", "con"
    ) == [(4, 4)]

    # Corrupt the monthly partitions beyond the interpolation anchors so that reading them fails the job.
    for day in (-400, 120, 300):
        [path] = Path(target).glob(
            f"version=*/period={at(day * DAY):%Y-%m}/*/*.parquet"
        )
        path.write_text("damaged on purpose")
    refiners.load_writes(
        spark, refiner_writes(spark, (1, "LB_A", 40 * DAY, {"kw1": 2})), target
    )
    assert collect_sorted_rows(
        refiners.fill_gaps(spark, target, start=at(0), end=at(0)), "kw1", "con"
    ) == [(1, 4)]


def test_export_load_overwrites_logged_writes_and_derives_metrics_from_merged_point(
    spark, target
):
    refiners.load_writes(
        spark,
        refiner_writes(spark, (9, "LB_A", 0, {"flow_m": 1000, "kw1": 480})),
        target,
    )
    export = ["", "", "", ",,time,flow", ",,2024-03-12 00:00:00,2000", "end"]
    lines_df = make_df(
        spark,
        "historian_files",
        [(1, "refiner", "a.csv", *line) for line in enumerate(export)],
    )
    refiners.energy_from_exports(
        spark,
        lines_df,
        make_df(spark, "tag_dictionary", [(1, "LB_A", "flow", "flow_m")]),
        target,
    )
    assert collect_sorted_rows(
        read_stored(spark, target), "flow_m", "prod", "kw_bu1"
    ) == [(2000, 80, 100)]
    for write_id, expected_flow in ((8, 2000), (10, 5)):
        refiners.load_writes(
            spark, refiner_writes(spark, (write_id, "LB_A", 0, {"flow_m": 5})), target
        )
        assert collect_sorted_rows(read_stored(spark, target), "flow_m") == [
            (expected_flow,)
        ]


def test_partial_month_rerun_leaves_profile_unchanged(spark, odd_dir, target):
    sources = table_path(odd_dir, "line_points"), table_path(
        odd_dir, "production_points"
    )
    full_df = line.store_monthly_profile(spark, *sources, target)
    rerun_df = line.store_monthly_profile(
        spark, *sources, target, start="2023-03-01 05:00", end="2023-05-01"
    )
    assert_same_rows(rerun_df, full_df)


def test_energy_metrics_preserve_measurements_and_reflect_corrections(spark, target):
    writes = [
        (1, "LB_A", 0, {"flow_m": 1, "kw1": 300, "am1": 7}),
        (2, "LB_A", 15, {"flow_m": 1}),
    ]
    for batch in (writes, [(3, "LB_A", 0, {"flow_m": 1250})]):
        refiners.load_writes(spark, refiner_writes(spark, *batch), target)
        refiners.add_production(spark, target, end=at(0))
    refiners.add_unit_power(spark, target, end=at(0))
    stored = collect_sorted_rows(
        read_stored(spark, target), "ts", "am1", "prod", "kw_bu1", "kw_bu2"
    )
    assert stored == [(at(0), 7.0, 50.0, 100.0, 0.0), (at(15), None, None, None, None)]


def test_incremental_merge_is_idempotent(spark, odd_dir, target):
    for _ in range(2):
        merged_df = tag_merge.merge_increment(
            spark, *tag_merge.load_standard_inputs(spark, odd_dir), target
        )
    assert collect_sorted_rows(merged_df.select("run_no").distinct()) == [(1,)]
    assert_same_rows(
        merged_df.drop("run_no"), run_sql(tag_merge_sql.COMPLETE_SECONDS, odd_dir)
    )


def test_overlapping_backfills_match_single_backfill(spark, odd_dir, target):
    for start, end in ((at(1), at(9 * DAY)), (at(-DAY), at(2))):
        archive_df = tag_merge.backfill_archive(
            spark, *tag_merge.load_standard_inputs(spark, odd_dir), target, start, end
        )
    assert_same_rows(archive_df, run_sql(tag_merge_sql.BACKFILLED_ARCHIVE, odd_dir))
    rejected = collect_sorted_rows(
        read_quarantine(spark, target), "reading_id", "reason"
    )
    assert len(dict(rejected)) == len(rejected)
    assert {reason for _, reason in rejected} == {
        "no_time",
        "no_tag",
        "bad_value",
        "unknown_tag",
    }


def test_energy_job_reports_first_count_mismatch_per_mill(spark, odd_dir, target):
    sources = table_path(odd_dir, "line_points"), table_path(
        odd_dir, "production_points"
    )
    line.store_energy_per_ton(spark, *sources, target)
    schema = (
        "mill_id bigint, period_start timestamp, n_power bigint, n_production bigint"
    )
    stopped_df = read_export(spark, f"{target}/stopped", schema)
    mismatch_sql = f"SELECT mill_id, min(period_start) AS period_start FROM ({line_sql.PERIOD_COUNTS}) WHERE NOT counts_match"
    assert_same_rows(
        stopped_df.select("mill_id", "period_start"),
        run_sql(f"{mismatch_sql} GROUP BY 1", odd_dir),
    )
    assert collect_sorted_rows(stopped_df, "mill_id") == [(1,), (5,), (6,)]


def test_sum_sample_has_exact_size_and_uniform_distribution(spark, target):
    input_dir = data_dir("sf0.01")
    rows = run_sql(bulk_sql.SAMPLE_CANDIDATES, input_dir).to_pylist()
    candidates = {(row["file_name"], row["line_no"]): row for row in rows}
    sizes = Counter(row["table_name"] for row in candidates.values())
    sample = collect_sorted_rows(
        bulk.sample_sums(
            spark, load_lines(spark, input_dir, "bulk_files", "analysis"), target
        )
    )
    assert (
        sample
        == sorted(set(sample))
        == collect_sorted_rows(bulk.analysis_sum_sample(spark, input_dir))
    )
    assert Counter(row[2] for row in sample) == {
        table: 1_000 for table, size in sizes.items() if size >= 1_000
    }
    assert all(
        candidates[name, line_no]["calc"] == calc for name, line_no, _, calc in sample
    )
    decile_counts = Counter(
        (table, candidates[name, line_no]["position"] * 10 // sizes[table])
        for name, line_no, table, _ in sample
    )
    assert len(decile_counts) == len(sample) / 100 and all(
        45 <= count <= 160 for count in decile_counts.values()
    )
    too_small_df = read_result(spark, target, "too_small")
    assert (
        dict(collect_sorted_rows(too_small_df))
        == {table: size for table, size in sizes.items() if size < 1_000}
        != {}
    )


def test_sampling_is_limited_to_first_points_of_each_table(spark, target):
    files = {
        "t.b": ["A1", "5", "6"],
        "t.a": ["B1,A1", "1,2", ",", "x,4"],
        "u": ["C1", "1"],
    }
    lines_df = make_df(
        spark,
        "bulk_files",
        [("", name, *row) for name, texts in files.items() for row in enumerate(texts)],
    )
    assert collect_sorted_rows(
        bulk.sample_sums(spark, lines_df, target, first_points=3, size=3), "calc"
    ) == [(3.0,), (4.0,), (5.0,)]
    assert collect_sorted_rows(read_result(spark, target, "too_small")) == [("u", 0)]


def test_approximate_medians_are_within_rank_error_bound(spark, odd_dir):
    check_sql = f"""
        SELECT coalesce(n_points = count(*) AND min_value = min(value) AND max_value = max(value)
               AND count_if(value < median_approx) <= 0.501 * n_points
               AND count_if(value > median_approx) <= 0.501 * n_points, false)
        FROM ({line_sql.MONTHLY_VALUES}) FULL JOIN found USING (mill_id, signal_name, month_start)
        GROUP BY mill_id, signal_name, month_start, n_points, min_value, max_value
    """
    for input_dir in (data_dir("sf0.01"), odd_dir):
        assert set(
            collect_sorted_rows(
                run_sql(
                    check_sql,
                    input_dir,
                    found=line.monthly_median_approx(spark, input_dir),
                )
            )
        ) == {(True,)}
    ramp_df = spark.range(0, 200_000, 1, 7).selectExpr(
        "1 AS mill_id", "timestamp_seconds(id) AS ts", "double(id) AS x"
    )
    assert line.approximate_monthly_medians(
        ramp_df, ["x"]
    ).first().median_approx == pytest.approx(100_000, abs=200)


def test_approximate_spearman_is_close_to_exact(spark, odd_dir):
    report_sql = correlations_sql.FULL_RESOLUTION_POWER_CORRELATION
    exact_sql = f"SELECT mill_id, signal_name, n_pairs, spearman FROM ({report_sql})"
    for input_dir in (data_dir("sf0.01"), odd_dir):
        expected = [
            (*row[:3], pytest.approx(row[3], abs=0.01))
            for row in collect_sorted_rows(run_sql(exact_sql, input_dir))
        ]
        assert (
            collect_sorted_rows(correlations.dcs_spearman_approx(spark, input_dir))
            == expected
        )


def test_correlation_report_is_sorted_by_mill_and_rank(spark, odd_dir, target):
    source = table_path(odd_dir, "line_points")
    correlations.report_line_correlation(
        spark, source, target, "flow_m", ["temp_m", "gap_m", "vib_m"], seconds=7_200
    )
    files = sorted(Path(target).glob("*.csv"))
    rows = [
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    ]
    order = [(row["mill_id"], row["pearson_rank"]) for row in rows]
    assert order == [(mill, rank) for mill in "12345" for rank in "123"]


def test_stored_window_sums_match_checksums(spark, odd_dir, target):
    samples_df = training_sets.store_steam_windows(
        spark, table_path(odd_dir, "dcs_dump"), target, "disp_gap", look_back=4
    )
    window_sum = aggregate(flatten("window"), lit(0.0), lambda acc, x: acc + x).alias(
        "window_sum"
    )
    checksums_df = training_sets.lookback_windows(
        spark, odd_dir, "disp_gap", look_back=4
    )
    assert collect_sorted_rows(
        samples_df.select(F.size("window"), F.size(flatten("window"))).distinct()
    ) == [(4, 4 * 23)]
    totals_df = samples_df.select("mill_id", "ts", "target", window_sum)
    assert_same_rows(totals_df, checksums_df.select(*totals_df.columns))


def test_meter_json_documents_match_source_reports(spark, odd_dir):
    for input_dir in (data_dir("sf0.001"), odd_dir):
        expected = []
        for report in run_sql(
            f"{electricity_sql.FINITE_METER_REPORTS} ORDER BY report_id", input_dir
        ).to_pylist():
            tags = {
                "id": report["meter_id"],
                "equip": report["equip"],
                "factory": report["factory"],
            }
            tags = {
                name: str(value) for name, value in tags.items() if value is not None
            }
            fields = {
                name: report[name] for name in METER_FIELDS if report[name] is not None
            }
            document = {"measurement": "power", "tags": tags, "fields": fields}
            expected.append(
                (
                    report["report_id"],
                    document,
                    report["equip"],
                    len(fields),
                    report["active_power"],
                )
            )
        actual = collect_sorted_rows(electricity.meter_points_json(spark, input_dir))
        assert [
            (report_id, json.loads(body), *decoded)
            for report_id, body, *decoded in actual
        ] == expected


def test_converts_broker_records_to_bus_messages(spark):
    records = [
        (make_notification().encode(), "t", 1, 0, at(0)),
        (b"\xff", "t", 0, 1, at(1)),
    ]
    records = make_df(
        spark,
        "value binary, topic string, partition int, offset bigint, timestamp timestamp",
        records,
    )
    assert collect_sorted_rows(
        electricity.rejected_messages(from_broker_records(records))
    ) == [(65_536, at(1), "not_json")]


def test_cli_runs_job_and_reads_output_table(spark, odd_dir, target, tmp_path, capsys):
    input_args = [
        "--line",
        table_path(odd_dir, "line_points"),
        "--production",
        table_path(odd_dir, "production_points"),
    ]
    for signal in ("temp_m", "flow_m"):
        main(
            [
                "store-monthly-profile",
                *input_args,
                "--target",
                target,
                "--signals",
                signal,
                "--start",
                "2024-03-01",
            ]
        )
    main(["compact-table", "--table", target])
    assert "version=000002" in capsys.readouterr().out
    main(
        [
            "read-stored",
            "--table",
            target,
            "--only",
            "temp_m",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "mill_id", "signal_name"
    ) == [(5, "temp_m")]


def test_cli_options_match_job_signatures():
    names = [job.__name__ for job in discover_jobs()]
    assert len(names) == len(set(names))
    parse = build_parser().parse_args
    path_args = ["--source", "7", "--target", "t"]
    options = parse(
        ["start-folder-watch", *path_args, "--poll-seconds", "none", "--max-files", "3"]
    )
    assert (options.source, options.poll_seconds, options.max_files, options.kind) == (
        "7",
        None,
        3,
        "plain",
    )
    assert [
        parse(["ingest-workbook-cells", *path_args, "--sheet", sheet]).sheet
        for sheet in ("2", "Log")
    ] == [2, "Log"]
    assert parse(["audit-exports", "--source", "s", "--strict"]).strict
