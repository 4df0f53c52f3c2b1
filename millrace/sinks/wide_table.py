"""Append-only wide table with one row per mill and second, and one Parquet column per tag.

    <table>/load=3/*.parquet          mill_id, ts and the tag columns known as of this load
    <table>/load=3/_columns.json      column catalog: each column's tag and the load that added it
    <table>/load=3/_beside/<name>/    sidecar tables committed atomically with the rows

Each load is written to a staging directory, committed by rename, and immutable afterwards. Later loads may add columns
through standard Parquet schema evolution: any reader that merges schemas sees them all, with nulls in the older rows.
"""

import hashlib
import itertools
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by
from pyspark.sql.types import StructType

from millrace.sinks.folders import HadoopPath

ROW_KEYS = ("mill_id", "ts")

_LOAD = "load"
_CATALOG = "_columns.json"
_BESIDE = "_beside"
_RESERVED_COLUMNS = (*ROW_KEYS, _LOAD, "feed")
_MAX_NAME_LENGTH = 64


class TagColumn(NamedTuple):
    """Catalog entry that maps a tag to its column and records the load that added it."""

    tag_id: str
    column_name: str
    added_in_load: int


class WideTable:
    """Snapshot of the table at open time. If two jobs append the same load, one fails without changing the table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.last_load = max(
            map(int, HadoopPath(spark, path).partition_values(_LOAD)), default=0
        )
        catalog = (
            HadoopPath(spark, f"{self._folder(self.last_load)}/{_CATALOG}").read_json()
            if self.last_load
            else []
        )
        self.columns = [TagColumn(**entry) for entry in catalog]

    @classmethod
    def of_feed(cls, spark: SparkSession, target: str, feed: str) -> "WideTable":
        """Open the table at ``<target>/feed=<name>``. Long names are truncated and suffixed with a hash."""
        name = quote(feed, safe="")
        if len(name) > _MAX_NAME_LENGTH:
            name = f"{name[:_MAX_NAME_LENGTH]}-{hashlib.sha256(feed.encode()).hexdigest()[:32]}"
        return cls(spark, f"{target.rstrip('/')}/feed={name}")

    def read(self, tags: Sequence[str] | None = None) -> DataFrame:
        """Read ``mill_id``, ``ts`` and the columns for the given tags (default: all). Other columns are pruned."""
        columns_by_tag = {column.tag_id: column for column in self.columns}
        if unknown_tags := [tag for tag in tags or () if tag not in columns_by_tag]:
            raise KeyError(f"{self.path} has no column for {unknown_tags}")
        schema = _build_schema(
            self.columns if tags is None else [columns_by_tag[tag] for tag in tags]
        )
        return (
            self.spark.read.schema(schema)
            .parquet(*[self.path] * bool(self.last_load))
            .drop(_LOAD)
        )

    def read_beside(self, name: str, schema: str, last_only: bool = False) -> DataFrame:
        """Read a sidecar table from all loads, or from the latest load only."""
        sidecar_path = (
            f"{self._folder(self.last_load if last_only else '*')}/{_BESIDE}/{name}"
        )
        return self.spark.read.schema(schema).parquet(
            *[sidecar_path] * bool(self.last_load)
        )

    def append(
        self,
        readings: DataFrame,
        tags: Sequence[str],
        load_no: int | None = None,
        beside: Callable[[DataFrame], Mapping[str, DataFrame]] = lambda df: {},
    ) -> None:
        """Pivot readings by mill and second and append them as a new load, adding a column for each new tag.

        Args:
            readings: ``mill_id``, ``second``, ``tag_id``, ``reading`` and ``rank``. Duplicates keep the highest rank.
            tags: The tags to store.
            load_no: The load number, which must exceed the latest one. Defaults to the next number.
            beside: Callback that takes the written rows and returns the sidecar tables to commit with them.
        """
        load_no = load_no or self.last_load + 1
        if load_no <= self.last_load:
            raise ValueError(
                f"{self.path} already has load {self.last_load}; load {load_no} cannot follow it"
            )
        columns = _extend_columns(self.columns, tags, load_no)
        pivoted = readings.groupBy("mill_id", "second").pivot(
            "tag_id", [column.tag_id for column in columns]
        )
        schema = _build_schema(columns)
        wide_df = pivoted.agg(max_by("reading", "rank")).toDF(*schema.names)
        wide_df = wide_df.select(
            *[
                col(field.name).alias(field.name, metadata=field.metadata)
                for field in schema
            ]
        )

        staging_dir = f"{self.path}/_draft-{uuid.uuid4().hex}"
        wide_df.sortWithinPartitions("ts", "mill_id").write.parquet(staging_dir)
        for name, sidecar_df in beside(
            self.spark.read.schema(schema).parquet(f"{staging_dir}/*.parquet")
        ).items():
            sidecar_df.write.parquet(f"{staging_dir}/{_BESIDE}/{name}")
        HadoopPath(self.spark, f"{staging_dir}/{_CATALOG}").write_json(
            [column._asdict() for column in columns]
        )
        HadoopPath(self.spark, staging_dir).move_to(self._folder(load_no))
        self.last_load, self.columns = load_no, columns

    def _folder(self, load_no: int | str) -> str:
        return f"{self.path}/{_LOAD}={load_no}"


def column_name(tag: str, used_names: Collection[str]) -> str:
    """Normalize a tag to a readable column name that needs no quoting, adding a numeric suffix on collision."""
    stem = re.sub(r"[^a-z0-9]+", "_", tag.lower()).strip("_")[:_MAX_NAME_LENGTH]
    stem = stem if stem[:1].isalpha() else f"tag_{stem}".rstrip("_")
    candidates = itertools.chain(
        [stem], (f"{stem}_{number}" for number in itertools.count(2))
    )
    return next(
        name
        for name in candidates
        if name not in used_names and name not in _RESERVED_COLUMNS
    )


def _extend_columns(
    columns: Sequence[TagColumn], tags: Sequence[str], load_no: int
) -> list[TagColumn]:
    by_tag = {column.tag_id: column for column in columns}
    used_names = {column.column_name for column in columns}
    for tag in tags:
        if tag not in by_tag:
            by_tag[tag] = TagColumn(tag, column_name(tag, used_names), load_no)
            used_names.add(by_tag[tag].column_name)
    return list(by_tag.values())


def _build_schema(columns: Sequence[TagColumn]) -> StructType:
    schema = StructType().add("mill_id", "long").add("ts", "timestamp")
    for column in columns:
        schema.add(column.column_name, "double", metadata={"comment": column.tag_id})
    return schema
