"""Merge-on-read upserts on plain Parquet.

An upsert deduplicates its batch by key and publishes it as a new version. It does not read or rewrite existing data,
so its cost is proportional to the batch size, and it is idempotent. Reads merge versions by key, but only for period
partitions that appear in more than one version. Compaction persists that merge and leaves other partitions untouched.

    <table>/version=000007/period=2024-03/part=LB_A/*.parquet
"""

import dataclasses
import operator
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce
from itertools import pairwise, takewhile
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    max_by,
    pmod,
    regexp_replace,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from millrace.functions.times import (
    ALL_TIME,
    HOUR,
    Period,
    as_utc,
    time_bucket_index,
    to_utc_date,
)
from millrace.operators.latest import get_latest_fields, get_latest_rows, stamp_of
from millrace.session import bounded_tasks, broadcast_if_small, materialize
from millrace.sinks.folders import VERSION_COLUMN, HadoopPath, Version, Versions

# Once this many versions are live, the next write first compacts the small recent ones.
MAX_LIVE_VERSIONS = 16

# A version this many times larger than all overlapping versions combined is merged without being shuffled.
BULK_RATIO = 16

_MAX_FILTER_RANGES = 64
_PERIOD, _PART = "period", "part"
_PERIOD_LENGTH = {"month": len("2024-03"), "day": len("2024-03-01")}


@dataclasses.dataclass(frozen=True)
class TableSpec:
    """The schema, conflict resolution rules and partitioning of a table.

    Attributes:
        schema: DDL for all columns. Columns that are neither keys nor precedence columns are called fields.
        keys: Primary key columns that identify a point. Keys are compared null-safely.
        precedence: Ordering columns. The highest-ranked write for a key wins, and ties go to the later upsert.
        per_field: Resolve each field independently, so that a null never overwrites a value. ``precedence`` must
            then be at most one bigint column, and writes with a null precedence rank lowest.
        time: Optional timestamp key column used to partition the table by period.
        period: Granularity of the period partitions.
        split_by: Key column used for subpartitioning, so that each value can be read separately.
        buckets: Number of hash partitions for a high-cardinality ``split_by`` key.
    """

    schema: str
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    per_field: bool = False
    time: str | None = "ts"
    period: Literal["month", "day"] = "month"
    split_by: str | None = None
    buckets: int | None = None

    def __post_init__(self):
        object.__setattr__(self, "keys", tuple(self.keys))
        object.__setattr__(self, "precedence", tuple(self.precedence))
        if not {self.time, self.split_by} <= {*self.keys, None}:
            raise ValueError("time and split_by must be among the keys")
        if self.per_field and len(self.precedence) > 1:
            raise ValueError("a per-field table has at most one precedence column")

    def extends(self, stored_spec: "TableSpec") -> bool:
        """Return whether this spec matches ``stored_spec`` except for added fields, which are null in older rows."""
        old_fields, new_fields = (
            set(StructType.fromDDL(spec.schema)) for spec in (stored_spec, self)
        )
        return (
            old_fields <= new_fields
            and dataclasses.replace(stored_spec, schema=self.schema) == self
        )


class PointTable:
    """A table with one row per key, created on first write.

    Set ``few_repeats`` when batches have few duplicate keys, so that row-level upserts skip the pre-shuffle sort.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, few_repeats: bool = False
    ):
        self.spark = spark
        self.spec = spec
        self._few_repeats = few_repeats
        self._versions = Versions(spark, path)
        self._declared = StructType.fromDDL(spec.schema)
        self.fields = [
            name
            for name in self._declared.names
            if name not in (*spec.keys, *spec.precedence)
        ]
        self._order = [col(name) for name in spec.precedence] or [lit(0).cast("bigint")]
        self._stored = self._declared
        if spec.per_field:
            stamp_fields = [
                StructField(stamp_of(name), LongType()) for name in self.fields
            ]
            self._stored = StructType(
                [self._declared[name] for name in (*spec.keys, *self.fields)]
                + stamp_fields
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PointTable":
        """Open an existing table, loading the spec from its manifest."""
        return cls(spark, path, _get_table_spec(Versions(spark, path).current()))

    def upsert(self, batch_df: DataFrame) -> DataFrame:
        """Upsert a batch that may contain duplicate keys, and return it deduplicated (not merged with stored rows).

        Schema columns missing from the batch are filled with null, and extra columns are ignored.
        """
        spec = self.spec
        batch_df = self._conform(batch_df)
        if spec.per_field:
            return self._append(
                get_latest_fields(
                    batch_df, spec.keys, self._order[0], self.fields, stamps=True
                )
            )
        # Without fields, only exact duplicates are dropped, so a map-side reduce would buffer a task's entire input.
        shuffle_by = spec.keys if self._few_repeats or not self.fields else ()
        return self._append(
            get_latest_rows(batch_df, spec.keys, self._order, shuffle_by)
        )

    def put(
        self, points: DataFrame, stamps: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Upsert a batch whose keys are already unique, skipping the deduplication shuffle of :meth:`upsert`.

        In a per-field table, ``stamps`` overrides the row's precedence for individual fields.
        """
        return self._append(self._as_stored(points, stamps))

    def override(
        self, points: DataFrame, only: Collection[str] | None = None
    ) -> DataFrame:
        """Like :meth:`put`, but also overwrite higher-precedence values. For time-partitioned per-field tables.

        New values inherit the stored precedence when it is higher, so a write that ranks higher still can replace
        them. Pass the batch's ``split_by`` values as ``only`` to avoid reading other partitions.
        """
        if not self._live():
            return self.put(points)
        points = materialize(points)
        key = struct(*self.spec.keys)
        epoch_seconds = unix_seconds(self.spec.time)
        bounds = points.agg(F.min(epoch_seconds), F.max(epoch_seconds) + 1).first()
        stored_df = self.read(
            Period(*[datetime.fromtimestamp(bound or 0, UTC) for bound in bounds]),
            only,
            stamps=True,
        )
        stored_stamps_df = stored_df.select(
            key.alias("_key"), *map(stamp_of, self.fields)
        )
        stamps = {
            name: greatest(stamp_of(name), self._order[0]) for name in self.fields
        }
        return self.put(
            points.join(stored_stamps_df, key == col("_key"), "left"), stamps
        )

    def replace(self, points: DataFrame) -> None:
        """Overwrite the entire table with ``points``, which must have unique keys."""
        self._publish(self._as_stored(points), replacing=self._live())

    def read(
        self,
        period: Period = ALL_TIME,
        only: Collection[str] | None = None,
        stamps: bool = False,
        together: Sequence[str] = (),
    ) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame.

        Args:
            period: Read only this time range.
            only: Read only these values of the ``split_by`` key.
            stamps: In a per-field table, include the precedence of the write that set each field.
            together: In a row-level table, shuffle the merge by these columns instead of the full key, so that a
                downstream aggregation on them finds each group in one partition. Group sizes must be bounded.
        """
        if (period != ALL_TIME and not self.spec.time) or (
            only is not None and not self.spec.split_by
        ):
            raise ValueError(
                f"{self._versions.path} is not laid out for that selection; filter the result instead"
            )
        predicate = lit(True) if period == ALL_TIME else period.holds(self.spec.time)
        if only is not None:
            predicate &= col(_PART).isin([self._part_of(lit(value)) for value in only])
            predicate &= col(self.spec.split_by).isin(list(only))
        points = self._merged(
            self._live(),
            self._reached_by(period),
            lambda rows: rows.where(predicate),
            together,
        )
        return points if stamps else self._without_stamps(points)

    def count_unmerged(self, period: Period = ALL_TIME) -> int:
        """Return an upper bound on the rows that a read of ``period`` must merge, using only the Parquet footers."""
        partition_paths = [
            f"{version.path}/{_PERIOD}={name}"
            for version in self._live()
            for name in filter(self._reached_by(period), version.manifest["periods"])
        ]
        return self._scan(partition_paths).count()

    def read_touched(self, group_by: Sequence[str], seconds: int) -> DataFrame:
        """Read all points in the (``group_by``, time bucket) groups affected by the latest write.

        These are the rows an incremental aggregation must recompute. A time bucket must not span two periods.
        """
        live_versions = self._live()
        latest_df = self._merged(live_versions[:1])
        periods = set(live_versions[0].manifest["periods"])
        if all(
            periods.isdisjoint(version.manifest["periods"])
            for version in live_versions[1:]
        ):
            return self._without_stamps(latest_df)
        group_key = struct(
            *group_by, time_bucket_index(self.spec.time, seconds).alias("bucket")
        )
        affected_df = latest_df.select(group_key.alias("touched")).distinct()
        time_filter = _build_time_range_filter(latest_df, self.spec.time, seconds)

        def filter_affected(rows: DataFrame) -> DataFrame:
            return rows.where(time_filter).join(
                affected_df, group_key == col("touched"), "left_semi"
            )

        return self._without_stamps(
            self._merged(live_versions, periods.__contains__, filter_affected)
        )

    def compact(self, whole: bool = False) -> None:
        """Rewrite the partitions that appear in multiple versions, so that reads no longer need to merge them.

        With ``whole``, all partitions are rewritten, and the latest version holds the full table as plain Parquet.
        """
        live_versions = self._live()
        version_counts = Counter(
            name for version in live_versions for name in version.manifest["periods"]
        )
        periods = {name for name, count in version_counts.items() if whole or count > 1}
        if periods and len(live_versions) > 1:
            replaced = list(
                takewhile(
                    lambda version: periods.issuperset(version.manifest["periods"]),
                    live_versions,
                )
            )
            self._publish(
                self._merged(live_versions, periods.__contains__),
                replaced,
                rewrites=periods,
                based_on=live_versions[0],
            )

    def superseded(self) -> list[str]:
        """List the directories that new reads no longer use. They can be deleted once in-flight reads finish."""
        live = {version.number: version for version in self._live()}
        unused = [
            number
            for number in self._versions.numbers()
            if number < max(live, default=0) and number not in live
        ]
        rewritten_paths = [
            f"{version.path}/{_PERIOD}={name}"
            for version in live.values()
            for name in HadoopPath(self.spark, version.path).partition_values(_PERIOD)
            if name not in version.manifest["periods"]
        ]
        return [*map(self._versions.folder, unused), *rewritten_paths]

    def _live(self) -> list[Version]:
        """Return the versions that are not superseded, newest first, excluding their since-rewritten partitions."""
        live: list[Version] = []
        rewritten_periods: set[str] = set()
        for number in self._versions.numbers():
            if (not live or number < _get_oldest_covered_version(live[-1])) and (
                version := self._versions.get(number)
            ):
                periods = [
                    name
                    for name in version.manifest["periods"]
                    if name not in rewritten_periods
                ]
                live.append(
                    dataclasses.replace(
                        version, manifest={**version.manifest, "periods": periods}
                    )
                )
                rewritten_periods.update(_get_rewritten_partitions(version))
        if live and not self.spec.extends(_get_table_spec(live[0])):
            raise ValueError(f"{self._versions.path} holds a different kind of table")
        return live

    def _reached_by(self, period: Period) -> Callable[[str], bool]:
        """Return a partition pruning predicate that checks, by name, whether a partition may overlap ``period``."""
        length = _PERIOD_LENGTH[self.spec.period]
        first = (
            as_utc(period.start).date().isoformat()[:length] if period.start else None
        )
        last = as_utc(period.end).date().isoformat()[:length] if period.end else None
        return lambda name: (first or name) <= name <= (last or name)

    def _conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        input_cols = set(df.columns)
        if missing := [name for name in self.spec.keys if name not in input_cols]:
            raise ValueError(f"the batch lacks the key columns {missing}")
        return df.selectExpr(
            *[
                f"CAST({field.name if field.name in input_cols else 'NULL'} AS {field.dataType.simpleString()}) {field.name}"
                for field in self._declared
            ],
            *extra_cols,
        )

    def _as_stored(
        self, points: DataFrame, stamps: Mapping[str, Column] | None = None
    ) -> DataFrame:
        if not self.spec.per_field:
            return self._conform(points)
        overrides = {
            stamp_of(name): stamp.cast("bigint")
            for name, stamp in (stamps or {}).items()
        }
        ranks = {
            name: col(stamp_of(name)) if stamp_of(name) in overrides else self._order[0]
            for name in self.fields
        }
        df = self._conform(points.withColumns(overrides), *overrides)
        return df.withColumns(
            {
                stamp_of(name): when(isnotnull(name), rank)
                for name, rank in ranks.items()
            }
        )

    def _append(self, points: DataFrame) -> DataFrame:
        live_versions = self._live()
        if len(live_versions) >= MAX_LIVE_VERSIONS:
            to_compact = _small_recent(live_versions)
            self._publish(self._merged(to_compact), replacing=to_compact)
        return self._without_stamps(self._merged([self._publish(points)]))

    def _publish(
        self,
        points: DataFrame,
        replacing: Sequence[Version] = (),
        rewrites: Collection[str] = (),
        based_on: Version | None = None,
    ) -> Version:
        """Publish a version that supersedes the ``replacing`` versions and all older rows in ``rewrites`` periods."""
        spec = self.spec
        date = to_utc_date(spec.time).cast("string") if spec.time else lit("all")
        partition_cols = {
            _PERIOD: coalesce(
                date.substr(1, _PERIOD_LENGTH[spec.period]), lit("untimed")
            )
        }
        if spec.split_by:
            partition_cols[_PART] = self._part_of(col(spec.split_by))
        df = points.select(*self._stored.names).withColumns(partition_cols)
        if spec.time or spec.split_by:
            # Rebalancing coalesces small partitions into one task and splits large ones across several.
            df = df.hint("rebalance", *partition_cols).sortWithinPartitions(
                *partition_cols, spec.time or spec.keys[0]
            )
        else:
            # There is only one output partition, so rebalance by key to parallelize the write.
            df = df.hint("rebalance", *spec.keys).sortWithinPartitions(
                *partition_cols, *spec.keys
            )

        def write_version(folder: str) -> dict:
            with bounded_tasks(df.sparkSession):
                df.write.partitionBy(*partition_cols).parquet(folder)
            output_path = HadoopPath(self.spark, folder)
            return {
                "periods": output_path.partition_values(_PERIOD),
                "bytes": output_path.size(),
            }

        based_on, replaces_from = (
            (replacing[0], _get_oldest_covered_version(replacing[-1]))
            if replacing
            else (based_on, None)
        )
        rewrites = sorted(
            set(rewrites).union(*map(_get_rewritten_partitions, replacing))
        )
        version = self._versions.publish(
            write_version,
            based_on,
            spec=dataclasses.asdict(spec),
            replaces_from=replaces_from,
            rewrites=rewrites,
        )
        self._versions.retire(replacing)
        return version

    def _part_of(self, value: Column) -> Column:
        """Map a key value to a path-safe partition value. Collisions are possible, so the key is stored as well."""
        if self.spec.buckets:
            return pmod(xxhash64(value), lit(self.spec.buckets)).cast("string")
        return regexp_replace(
            coalesce(value, lit("")).substr(1, 64), r"\W|\A_|\A\z", "-"
        )

    def _merged(
        self,
        versions: Sequence[Version],
        partition_filter: Callable[[str], bool] = lambda name: True,
        prefilter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        together: Sequence[str] = (),
    ) -> DataFrame:
        """Merge ``versions`` into one row per key. ``prefilter`` runs first and must keep or drop all rows of a key."""
        sizes_by_period = defaultdict(dict)
        for version in versions:
            for name in filter(partition_filter, version.manifest["periods"]):
                sizes_by_period[name][f"{version.path}/{_PERIOD}={name}"] = (
                    version.manifest["bytes"]
                )
        disjoint_paths = []
        base_paths = []
        delta_paths = []
        for sizes in sizes_by_period.values():
            largest, *others = sorted(sizes, key=sizes.get, reverse=True)
            exceeds_bulk_ratio = sizes[largest] > BULK_RATIO * sum(
                map(sizes.get, others)
            )
            (
                disjoint_paths
                if not others
                else base_paths if exceeds_bulk_ratio else delta_paths
            ).append(largest)
            delta_paths += others

        dfs = (
            [prefilter(self._scan(disjoint_paths))]
            if disjoint_paths or not delta_paths
            else []
        )
        if delta_paths:
            candidates_df = prefilter(self._scan(delta_paths))
            if base_paths:
                base_df = prefilter(self._scan(base_paths))
                key = struct(*self.spec.keys)
                delta_keys_df = broadcast_if_small(
                    candidates_df.select(key.alias("_key"))
                )
                dfs.append(base_df.join(delta_keys_df, key == col("_key"), "left_anti"))
                candidates_df = candidates_df.unionByName(
                    base_df.join(delta_keys_df, key == col("_key"), "left_semi")
                )
            dfs.append(self._resolve(candidates_df, together or self.spec.keys))
        return reduce(DataFrame.union, [df.select(*self._stored.names) for df in dfs])

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = (
            StructType(list(self._stored))
            .add(VERSION_COLUMN, "long")
            .add(_PERIOD, "string")
            .add(_PART, "string")
        )
        reader = self.spark.read.schema(schema)
        return (
            reader.option("basePath", self._versions.path) if paths else reader
        ).parquet(*paths)

    def _resolve(self, rows: DataFrame, together: Sequence[str]) -> DataFrame:
        if not self.spec.per_field:
            # Keys are unique within each version, so a map-side reduce would gain little.
            return get_latest_rows(
                rows.drop(_PERIOD, _PART),
                self.spec.keys,
                [*self.spec.precedence, VERSION_COLUMN],
                together,
            )
        latest_values = [
            max_by(
                name, when(isnotnull(name), struct(stamp_of(name), VERSION_COLUMN))
            ).alias(name)
            for name in self.fields
        ]
        latest_stamps = [
            F.max(stamp_of(name)).alias(stamp_of(name)) for name in self.fields
        ]
        return rows.groupBy(*self.spec.keys).agg(*latest_values, *latest_stamps)

    def _without_stamps(self, points: DataFrame) -> DataFrame:
        return (
            points.drop(*map(stamp_of, self.fields)) if self.spec.per_field else points
        )


def _build_time_range_filter(points: DataFrame, time: str, seconds: int) -> Column:
    """Build a predicate that covers all time buckets in ``points`` and skips the largest gaps between hours of data."""
    bucket = time_bucket_index(time, seconds)
    hourly_df = points.groupBy(time_bucket_index(time, HOUR)).agg(
        F.min(bucket) * seconds, (F.max(bucket) + 1) * seconds
    )
    _, starts, ends = zip(*sorted(hourly_df.collect()), strict=True)
    gap_indices = sorted(range(1, len(starts)), key=lambda i: ends[i - 1] - starts[i])[
        : _MAX_FILTER_RANGES - 1
    ]
    spans = [
        (starts[first], ends[stop - 1])
        for first, stop in pairwise([0, *sorted(gap_indices), len(starts)])
    ]
    predicates = [
        col(time).between(*(timestamp_seconds(lit(bound)) for bound in span))
        for span in spans
    ]
    return reduce(operator.or_, predicates)


def _get_table_spec(version: Version) -> TableSpec:
    if "spec" not in version.manifest:
        raise ValueError(
            f"{version.path} is an export or a report, not a table of points"
        )
    return TableSpec(**version.manifest["spec"])


def _get_oldest_covered_version(version: Version) -> int:
    return version.manifest["replaces_from"] or version.number


def _get_rewritten_partitions(version: Version) -> Sequence[str]:
    return version.manifest.get("rewrites", ())


def _small_recent(live_versions: Sequence[Version]) -> Sequence[Version]:
    """Select recent versions for size-tiered compaction, so that large old versions are rarely rewritten.

    Takes the newest half, then adds older versions until one is over twice the size of all newer ones combined.
    """
    sizes = [version.manifest["bytes"] for version in live_versions]
    count = len(live_versions) // 2
    while count < len(live_versions) and sizes[count] <= 2 * sum(sizes[:count]):
        count += 1
    return live_versions[:count]
