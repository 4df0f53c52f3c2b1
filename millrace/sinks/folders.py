"""Versioned output directories with atomic commits.

Spark's overwrite mode deletes the old output before writing the new one, and its append mode exposes files one at a
time. Here, each write goes to a new ``version=N`` directory and is committed by writing its manifest, so a job can
fail at any point without corrupting existing data. Each path supports only one writer at a time.
"""

import json
import logging
import re
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

VERSION_COLUMN = "version"
_MANIFEST_FILE = "_manifest.json"

# Retention period for superseded versions, so that in-flight reads can finish.
GRACE_SECONDS = 6 * 3_600

# Per path: the versions published by this process, and the retirement time of those it has since retired.
_published_versions: dict[str, set[int]] = defaultdict(set)
_retired_versions: dict[str, dict[int, float]] = defaultdict(dict)


class ConcurrentWriteError(RuntimeError):
    """Raised when two jobs write to the same path concurrently. The failed write was not committed; retry it."""


class HadoopPath:
    """A path on any Hadoop-compatible file system available to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, using the default file system if the path has no scheme."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def size(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def partition_values(self, column: str) -> list[str]:
        """Return the sorted values of the ``column=value`` partition directories directly under this path."""
        if not self.exists():
            return []
        paths = self._paths_of(self._fs.listStatus(self._path))
        return sorted(
            match[1]
            for path in paths
            if (match := re.search(rf"/{column}=([^/]+)\Z", path))
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths matching ``pattern`` under this directory, including those Spark treats as hidden."""
        matches = self._fs.globStatus(
            self._path_class(f"{escape_glob(self._path.toString())}/{pattern}")
        )
        return [] if matches is None else self._paths_of(matches)

    def files(self) -> Iterator[tuple[str, int]]:
        """Yield the relative path and size of this file, or recursively of every file under this directory."""
        root = self._fs.makeQualified(self._path).toString().rstrip("/")
        statuses = self._fs.listFiles(self._path, True)
        while statuses.hasNext():
            status = statuses.next()
            yield status.getPath().toString()[len(root) :], status.getLen()

    def move_to(self, path: str) -> None:
        destination = self._path_class(path)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(self._path, destination):
            raise OSError(f"could not move {self._path.toString()} to {path}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Write JSON to a temporary file and rename it, so that readers never see a partial file."""
        temp_path = self._path.suffix(".draft")
        stream = self._fs.create(temp_path)
        try:
            stream.write(bytearray(json.dumps(value).encode()))
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"could not publish {self._path.toString()}")

    def _paths_of(self, statuses: Any) -> list[str]:
        return self._as_texts(
            getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        )

    def _as_texts(self, java_array: Any) -> list[str]:
        # Join in the JVM: streams create thousands of directories, and a Py4J call each would dominate a micro-batch.
        joined = (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(java_array)
            .mkString("\0")
        )
        return joined.split("\0") if joined else []


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def write_once(rows: DataFrame, folder: str, compression: str | None = None) -> None:
    """Atomically write ``rows`` to ``folder`` as Parquet. Does nothing if it exists, so retries are idempotent."""
    spark, (parent, _, _) = rows.sparkSession, folder.rpartition("/")
    if not HadoopPath(spark, folder).exists():
        staging_dir = f"{parent}/_draft-{uuid.uuid4().hex}"
        rows.write.parquet(staging_dir, compression=compression)
        HadoopPath(spark, staging_dir).move_to(folder)


@dataclass(frozen=True)
class Version:
    """A published version directory and its manifest."""

    number: int
    path: str
    manifest: Mapping[str, Any]


class Versions:
    """The log of versions published under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def publish(
        self,
        write_fn: Callable[[str], Mapping[str, Any] | None],
        based_on: Version | None = None,
        **manifest: Any,
    ) -> Version:
        """Call ``write_fn`` on a new version directory and commit it. Its return value is merged into the manifest.

        The commit is aborted if another job has published since ``based_on``, which defaults to the latest version at
        the start of this call.
        """
        based_on = based_on or self.latest()
        number = max(self.numbers(), default=0) + 1
        folder = self.folder(number)
        manifest.update(write_fn(folder) or {})
        if self.latest() != based_on:
            raise ConcurrentWriteError(
                f"another job wrote to {self.path} meanwhile; nothing was published"
            )
        HadoopPath(self.spark, f"{folder}/{_MANIFEST_FILE}").write_json(manifest)
        _published_versions[self.path].add(number)
        log.info("published %s", folder)
        return Version(number, folder, manifest)

    def retire(self, superseded: Iterable[Version]) -> None:
        """Mark ``superseded`` versions for deletion, and delete retired versions whose grace period has expired.

        This bounds the storage used by long-running streams. Only versions published by the current process are
        deleted; the operator is responsible for cleaning up versions from other runs.
        """
        published = _published_versions[self.path]
        retired = _retired_versions[self.path]
        now = time.monotonic()
        for number in [
            number
            for number, retired_at in retired.items()
            if now - retired_at >= GRACE_SECONDS
        ]:
            HadoopPath(self.spark, self.folder(number)).remove()
            del retired[number]
            log.info("removed %s", self.folder(number))
        for number in published.intersection(version.number for version in superseded):
            published.remove(number)
            retired[number] = now

    def publish_tables(
        self, manifest: Mapping[str, Any] | None = None, /, **tables: DataFrame
    ) -> dict[str, DataFrame]:
        """Publish several Parquet tables as a single version, one subdirectory each, and read them back."""

        def write_tables(folder: str) -> None:
            for name, table in tables.items():
                table.write.parquet(f"{folder}/{name}")

        folder = self.publish(write_tables, **(manifest or {})).path
        return {
            name: self.spark.read.schema(df.schema).parquet(f"{folder}/{name}")
            for name, df in tables.items()
        }

    def folder(self, number: int) -> str:
        return f"{self.path}/{VERSION_COLUMN}={number:06d}"

    def numbers(self) -> list[int]:
        """Return all version numbers, newest first, including those of uncommitted writes."""
        return sorted(
            map(
                int, HadoopPath(self.spark, self.path).partition_values(VERSION_COLUMN)
            ),
            reverse=True,
        )

    def get(self, number: int) -> Version | None:
        manifest_path = HadoopPath(
            self.spark, f"{self.folder(number)}/{_MANIFEST_FILE}"
        )
        return (
            Version(number, self.folder(number), manifest_path.read_json())
            if manifest_path.exists()
            else None
        )

    def newest_first(self) -> Iterator[Version]:
        return filter(None, map(self.get, self.numbers()))

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def current(self) -> Version:
        """Return the latest version, or raise ``FileNotFoundError`` if none has been published."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return version

    def read_table(self, name: str) -> DataFrame:
        """Read a table written by :meth:`publish_tables` from the current version."""
        return self.spark.read.parquet(f"{self.current().path}/{name}")

    def read_all(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the union of a table across all published versions. Intended for append-only outputs."""
        manifests = HadoopPath(self.spark, self.path).glob(
            f"{VERSION_COLUMN}=*/{_MANIFEST_FILE}"
        )
        return self.spark.read.schema(schema).parquet(
            *[path.removesuffix(_MANIFEST_FILE) + name for path in manifests]
        )
