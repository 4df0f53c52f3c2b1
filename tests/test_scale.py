"""Tests for the query plan properties that let jobs scale to 1000x the data volume."""

from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    repeat,
    spark_partition_id,
)

from millrace.functions.times import DAY
from millrace.operators.interpolation import interpolate_grid
from millrace.operators.running import (
    last_non_null,
    with_row_numbers,
    with_running_columns,
)
from millrace.operators.sampling import exact_sample
from millrace.operators.windows import with_lags
from millrace.plans import (
    bulk,
    electricity,
    feeds,
    historian,
    line,
    machine_logs,
    refiners,
    tag_merge,
)
from millrace.session import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    materialize,
    measured,
    get_shared_dir,
)
from millrace.sources.lines import load_lines
from millrace.sources.tables import load_table, stream_table, table_path
from millrace.streaming.tags import start_tag_merge
from tests.support import assert_same_rows, at, with_read_counter, data_dir, make_df


def largest_task_share(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = [
        row["count"]
        for row in materialize(df).groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_range_scan_pushes_down_filters_and_prunes_columns(spark, plan_of):
    plan = plan_of(line.field_range_scan(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(ts," in plan and "LessThanOrEqual(ts," in plan
    assert "ReadSchema: struct<mill_id:bigint,ts:timestamp,power_m:double>" in plan
    assert "Exchange" not in plan


def test_multi_field_scan_filters_and_partially_aggregates_before_single_shuffle(
    spark, plan_of
):
    plan = plan_of(refiners.multi_field_scan(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(ts," in plan and "am1" not in plan
    assert "partial_max_by" in plan and plan.count(") Exchange") == 1


def test_incremental_merge_pushes_down_watermark_and_keeps_new_mills(
    spark, plan_of, odd_dir
):
    watermarks_df = make_df(
        spark, "mill_id bigint, ts timestamp", [(1, at(0)), (3, at(DAY))]
    )
    readings_df = load_table(spark, odd_dir, "tag_readings").where("ts IS NOT NULL")
    filtered_df = tag_merge.filter_after_watermarks(readings_df, watermarks_df)
    assert "Or(GreaterThanOrEqual(ts," in plan_of(filtered_df)
    assert (
        filtered_df.where("mill_id = 2").count()
        == readings_df.where("mill_id = 2").count()
    )


def test_incremental_merge_plan_does_not_enumerate_new_mills(spark, plan_of):
    schema = "mill_id bigint, ts timestamp"
    known_mill = 700_500
    new_mill_rows = [
        (mill_id, at(0)) for mill_id in range(700_000, 701_000) if mill_id != known_mill
    ]
    readings_df = make_df(
        spark,
        schema,
        [
            *new_mill_rows,
            (known_mill, at(0)),
            (known_mill, at(DAY)),
            (known_mill, at(2 * DAY)),
        ],
    )
    filtered_df = tag_merge.filter_after_watermarks(
        materialize(readings_df), make_df(spark, schema, [(known_mill, at(DAY))])
    )
    plan = plan_of(filtered_df)
    assert "700999" in plan and "700001" not in plan
    assert_same_rows(
        filtered_df.select("mill_id", "ts"),
        make_df(spark, schema, [*new_mill_rows, (known_mill, at(2 * DAY))]),
    )


@pytest.mark.parametrize(
    "load, table, folder, scans",
    [
        (bulk.load_datasets, "bulk_files", "datasets", 1),
        (machine_logs.ingest_tab_logs, "log_files", "tab", 2),
        (
            partial(historian.ingest_exports, kind="refiner"),
            "historian_files",
            "refiner",
            2,
        ),
    ],
    ids=["datasets", "logs", "exports"],
)
def test_load_scans_lines_at_most_once_for_headers_and_once_for_cells(
    spark, odd_dir, target, load, table, folder, scans
):
    lines_df = load_lines(spark, odd_dir, table, folder)
    source_df, rows_read = with_read_counter(lines_df)
    load(spark, source_df, target)
    assert rows_read.value == scans * lines_df.count()


def test_streaming_merge_scans_micro_batch_once(spark, odd_dir, target):
    source_df, rows_read = with_read_counter(
        stream_table(spark, table_path(odd_dir, "tag_readings"), "tag_readings")
    )
    start_tag_merge(
        spark,
        source_df,
        table_path(odd_dir, "tag_dictionary"),
        target,
        poll_seconds=None,
    ).awaitTermination()
    assert rows_read.value == load_table(spark, odd_dir, "tag_readings").count()


def test_json_payload_is_parsed_once(spark, plan_of):
    assert (
        plan_of(electricity.main_load_heartbeat(spark, data_dir("sf0.001"))).count(
            "parseJson"
        )
        == 1
    )


def test_rank_limits_apply_before_shuffle(spark, plan_of):
    sample_df = exact_sample(
        spark.range(10_000).withColumn("key", col("id") % 2),
        ["key"],
        ["id"],
        1_000,
        seed=0,
    )
    for df in (sample_df, feeds.feed_high_water_marks(spark, data_dir("sf0.001"))):
        assert ", Partial" in plan_of(df)


def test_measured_counts_each_row_once_and_does_not_break_ml_models(spark):
    aggregations = {"rows": count("*"), "mean": avg("id")}
    assert measured(spark.range(9).where("id < 0").distinct(), **aggregations)[1] == {
        "rows": 0,
        "mean": None,
    }
    df, metrics = measured(spark.range(100).repartitionByRange(3, "id"), **aggregations)
    assert metrics == {"rows": 100, "mean": 49.5}
    train_df = df.select(
        array_to_vector(array("id")).alias("features"), col("id").alias("label")
    )
    assert (
        len(LinearRegression(regParam=0.1).fit(train_df).transform(train_df).collect())
        == 100
    )


def test_broadcast_if_small_respects_size_limit(spark, plan_of, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = spark.range(100).withColumn("text", repeat(lit("x"), 100))
    for limit, is_broadcast in ((20_000, True), (10_000, False)):
        set_conf(BROADCAST_LIMIT_SETTING, limit)
        assert (
            "Broadcast"
            in plan_of(spark.range(10).join(broadcast_if_small(lookup_df), "id"))
        ) == is_broadcast


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_row_numbers(
            df.withColumnRenamed("row_no", "id"), ["key"], ["ts", "id"]
        ),
        lambda df: with_running_columns(
            df, ["key"], ["ts", "row_no"], {"last": last_non_null("row_no")}
        ),
        lambda df: with_lags(df, ["key"], ["row_no"], 3, block_rows=1_000),
    ],
    ids=["numbering", "carrying", "lags"],
)
def test_skewed_key_with_single_timestamp_is_distributed_across_tasks(spark, operator):
    skewed_df = materialize(
        spark.range(60_000).selectExpr("id AS row_no", "1 AS key", "0 AS ts")
    )
    assert largest_task_share(operator(skewed_df)) < 0.6


def test_long_gap_interpolation_is_distributed_across_tasks(spark):
    points_df = make_df(
        spark,
        "key int, ts timestamp, x double",
        [(1, at(0), 0.0), (1, at(30 * DAY), 1.0)],
    )
    assert (
        largest_task_share(
            interpolate_grid(points_df, ["key"], ["x"], 15, block_rows=2_000)
        )
        < 0.6
    )


def test_results_are_unchanged_after_losing_all_shuffle_output(spark):
    df = spark.range(0, 20_000, 1, 7).selectExpr(
        "xxhash64(id) AS position", "IF(id % 50 = 0, id, NULL) AS value"
    )
    result_df = with_running_columns(
        with_row_numbers(df, [], ["position"]),
        [],
        ["position"],
        {"last": last_non_null("value")},
    )
    expected = result_df.toArrow()
    sc = spark._jsc.sc()
    sc.env().mapOutputTracker().removeOutputsOnHost(
        sc.env().blockManager().blockManagerId().host()
    )
    assert_same_rows(result_df, expected)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=stub_context, conf={}))
