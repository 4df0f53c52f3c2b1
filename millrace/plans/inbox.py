"""Incrementally ingest an inbox of historian exports, tracking the status of each file in a ledger table.

    <inbox>/refiner/mill_id=7/...    banner-style refiner exports
    <inbox>/line/mill_id=7/...       banner-style de-inking line exports
    <inbox>/plain/mill_id=7/...      CSV files with a plain header
    <inbox>/workbook/mill_id=7/...   refiner exports on the first sheet of a workbook

The executors list the inbox and anti-join it with the ledger. Only the names of new files are collected to the driver,
in bounded batches, and only those files are opened. A file is recorded after its points are stored, so an interrupted
run is safe to retry. Files must be moved into the inbox atomically; a file that changes later is not reprocessed.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from millrace.operators.series import union_series
from millrace.plans.historian import LAYOUTS, ExportKind, export_points, upsert_points
from millrace.session import materialize, measured, summarized
from millrace.sinks.folders import Versions
from millrace.sinks.point_table import PointTable, TableSpec
from millrace.sources.files import Selection, file_key_columns
from millrace.sources.lines import FILE_KEYS
from millrace.sources.listing import list_files
from millrace.sources.workbooks import WORKBOOK_SUFFIX

FILES_PER_LOAD = 10_000

_FILE_STATS_SCHEMA = "n_points bigint, first_ts timestamp, last_ts timestamp"

LEDGER = TableSpec(
    f"mill_id bigint, folder string, file_name string, sweep_no int, status string, {_FILE_STATS_SCHEMA}",
    keys=["mill_id", "folder", "file_name"],
    time=None,
)


class FolderSpec(NamedTuple):
    """The file format of an inbox folder: the export type and, for workbooks, the ``sheet`` to read."""

    kind: ExportKind
    sheet: int | str | None = None

    @property
    def suffix(self) -> str:
        return LAYOUTS[self.kind].suffix if self.sheet is None else WORKBOOK_SUFFIX


FOLDER_SPECS = {
    "refiner": FolderSpec("refiner"),
    "line": FolderSpec("line"),
    "plain": FolderSpec("plain"),
    "workbook": FolderSpec("refiner", sheet=0),
}


def sweep_inbox(
    spark: SparkSession,
    inbox: str,
    store: str,
    ledger: str,
    zone: str = "UTC",
    max_files: int = FILES_PER_LOAD,
) -> DataFrame:
    """Load inbox files that are not yet in the ledger into the point store, and return the ledger.

    A file's ``status`` is ``skipped`` if its extension is not the one expected for its folder, ``unreadable`` for a
    corrupt workbook, and otherwise ``loaded``. Its point count includes points overridden by another file. Files are
    loaded in batches of approximately ``max_files``.
    """
    Inbox(spark, inbox, store, ledger, FOLDER_SPECS, zone).sweep(max_files)
    return read_ledger(spark, ledger)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Return the sweep number, status, point count and time range of every processed file."""
    return PointTable(spark, ledger, LEDGER).read()


class Inbox(NamedTuple):
    """A directory of exports with its point store and ledger.

    ``trays`` maps subfolder names to their specs; the key "" refers to the entire directory.
    """

    spark: SparkSession
    path: str
    store: str
    ledger: str
    trays: Mapping[str, FolderSpec]
    zone: str = "UTC"

    def sweep(self, max_files: int | None = None) -> None:
        """Load all new files and record them in the ledger. Sweeps are numbered from 1; a retry reuses its number."""
        sweep_log = Versions(self.spark, f"{self.ledger.rstrip('/')}/sweeps")
        previous = sweep_log.latest()
        sweep_no = previous.manifest["sweep_no"] + 1 if previous else 1
        pending_files, metrics = measured(self.new_files(), n_files=count("*"))
        n_batches = math.ceil(metrics["n_files"] / (max_files or FILES_PER_LOAD))
        for batch_no in range(n_batches):
            entries = self._load(
                pending_files.where(pmod(xxhash64("uri"), lit(n_batches)) == batch_no)
            )
            PointTable(self.spark, self.ledger, LEDGER).upsert(
                entries.withColumn("sweep_no", lit(sweep_no))
            )
        sweep_log.publish(lambda _: metrics, based_on=previous, sweep_no=sweep_no)
        sweep_log.retire([previous] if previous else [])

    def new_files(self) -> DataFrame:
        """List the files not yet in the ledger, with ``uri``, ``size`` and ``fits`` (has the expected extension)."""
        all_files = materialize(list_files(self.spark, self.path, spread_levels=2))
        files_by_folder = [
            all_files.where(col("place").startswith(f"/{folder}/" if folder else ""))
            .select(
                "uri",
                "size",
                *file_key_columns(self.spark, self._path_of(folder), col("uri")),
            )
            .withColumns(
                {"folder": lit(folder), "fits": col("file_name").endswith(spec.suffix)}
            )
            for folder, spec in self.trays.items()
        ]
        return union_series(*files_by_folder).join(
            read_ledger(self.spark, self.ledger), list(LEDGER.keys), "left_anti"
        )

    def _load(self, files: DataFrame) -> DataFrame:
        """Upsert the points from a bounded batch of files, and return the files' ledger entries."""
        file_stats = [
            self.spark.createDataFrame([], f"{LEDGER.schema}, error string").drop(
                "sweep_no", "status"
            )
        ]
        for folder, uris in sorted(
            files.where("fits").groupBy("folder").agg(collect_list("uri")).collect()
        ):
            file_stats.append(
                self._load_tray(folder, uris).withColumn("folder", lit(folder))
            )
        # Spark's readers skip empty files, but an empty workbook must be reported as corrupt.
        is_corrupt = isnotnull("error") | (
            (col("size") == 0) & col("file_name").endswith(WORKBOOK_SUFFIX)
        )
        status = (
            when(~col("fits"), "skipped")
            .when(is_corrupt, "unreadable")
            .otherwise("loaded")
        )
        entries = files.join(union_series(*file_stats), list(LEDGER.keys), "left")
        return entries.withColumns(
            {"status": status, "n_points": coalesce("n_points", lit(0))}
        )

    def _load_tray(self, folder: str, uris: list[str]) -> DataFrame:
        """Upsert the points from ``uris`` in one folder, and return a row per file that has points or an ``error``."""
        (kind, sheet), files, corrupt_files = (
            self.trays[folder],
            Selection(self._path_of(folder), uris),
            [],
        )
        with export_points(
            self.spark, files, self.store, kind, self.zone, sheet, corrupt_files.append
        ) as points:
            file_stats, n_rows = summarized(points, _compute_file_stats)
            upsert_points(points, self.store, kind, sheet, n_rows)
            return union_series(file_stats, *corrupt_files)

    def _path_of(self, folder: str) -> str:
        return f"{self.path.rstrip('/')}/{folder}"


def _compute_file_stats(points: DataFrame) -> DataFrame:
    ts_bounds = F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    return points.groupBy(*FILE_KEYS).agg(
        count_distinct("tag_id", "ts").alias("n_points"), *ts_bounds
    )
