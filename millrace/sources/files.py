"""Read files recursively, filtered only by suffix, and derive ``mill_id`` and ``file_name`` from their paths.

A ``mill_id=<n>`` partition directory in a file's path identifies its mill; the default is mill 0.
``file_name`` is the rest of the path, relative to the source directory. A name that the file system does not support
can be written as ``file_name=<percent-encoded name>``, split across nested directories if it is long.
"""

import posixpath
import re
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    try_url_decode,
    unhex,
    url_decode,
    when,
)

from millrace.sinks.folders import HadoopPath, escape_glob
from millrace.sources.listing import list_files

DEFAULT_MILL_ID = 0
ENCODED_NAME_PREFIX = "file_name="

_SCHEME_AND_HOST_PATTERN = r"\A[^/]+:(//[^/]*)?"
_MILL_PARTITION_PATTERN = r"(?<![^/])mill_id=(-?[0-9]+)/"
# URI segments that Spark skips as hidden. It exempts partitions, and directories named like Parquet summary files.
_HIDDEN_NAME_PATTERN = r"/(\.|_(?!(common_)?metadata[^/]*/|[^/]*(=|%3D)))"
_MOUNT_ALIAS_PATTERN = r"\Aviewfs://hidden-[0-9a-f]+/([0-9a-f]+)"


class Selection(NamedTuple):
    """An explicit list of file URIs under a directory. A job given a selection opens only those files."""

    folder: str
    uris: Sequence[str]


Files = str | Selection


def read_files(
    spark: SparkSession, files: Files, suffix: str, file_format: Mapping[str, str]
) -> DataFrame:
    """Read the selected files, or all files under a directory that end in ``suffix``.

    Adds ``path`` (the file's URI) and ``split_start`` (the byte offset of the input split) to each row.
    """
    options = {**file_format, "recursiveFileLookup": "true"}
    if isinstance(files, Selection):
        hidden = {
            uri
            for uri in files.uris
            if re.search(rf"{_HIDDEN_NAME_PATTERN}[^/]*\Z", uri)
        }
        visible = [escape_glob(unquote(uri)) for uri in files.uris if uri not in hidden]
    else:
        hidden, visible, options["pathGlobFilter"] = (
            list_hidden_files(spark, files, suffix),
            files,
            f"*{suffix}",
        )
    dfs = [_with_file_metadata(spark.read.load(visible, **options))]
    if hidden:
        real_uri = unhex(regexp_extract("path", _MOUNT_ALIAS_PATTERN, 1)).cast("string")
        dfs.append(
            _with_file_metadata(
                read_hidden_files(spark, sorted(hidden), file_format)
            ).withColumn("path", real_uri)
        )
    return reduce(DataFrame.union, dfs)


def list_hidden_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """List the URIs of files that Spark skips because their name or a parent directory starts with ``_`` or ``.``."""
    # A single-file source has an empty relative path, so check its file name instead.
    rel_path = when(col("place") != "", col("place")).otherwise(
        regexp_extract("uri", r"/[^/]*\z", 0)
    )
    is_hidden = (
        rel_path.endswith(quote(suffix))
        & rel_path.rlike(_HIDDEN_NAME_PATTERN)
        & (col("size") > 0)
    )
    return [
        uri
        for (uri,) in list_files(spark, folder).where(is_hidden).select("uri").collect()
    ]


def read_hidden_files(
    spark: SparkSession, uris: Sequence[str], file_format: Mapping[str, Any]
) -> DataFrame:
    """Read hidden files in place under aliases that Spark accepts, using a ViewFS mount table scoped to this read."""
    mount_table = f"hidden-{uuid.uuid4().hex}"
    aliases = {
        f"/{uri.encode().hex()}{re.sub(r'[^.a-z0-9]', '', posixpath.splitext(uri)[1])}": uri
        for uri in uris
    }
    options = {
        f"fs.viewfs.mounttable.{mount_table}.link.{alias}": uri
        for alias, uri in aliases.items()
    }
    options["fs.viewfs.impl.disable.cache"] = "true"
    return spark.read.load(
        [f"viewfs://{mount_table}{alias}" for alias in aliases],
        **file_format,
        **options,
    )


def file_key_columns(spark: SparkSession, files: Files, uri: Column) -> list[Column]:
    """Derive the ``mill_id`` and ``file_name`` columns from the URI of a file in ``files``."""
    root = HadoopPath(spark, files.folder if isinstance(files, Selection) else files)
    path = url_decode(
        replace(regexp_replace(uri, _SCHEME_AND_HOST_PATTERN, ""), lit("+"), lit("%2B"))
    )
    mill_id = regexp_extract(path, _MILL_PARTITION_PATTERN, 1).try_cast("bigint")
    name = regexp_replace(
        substr(path, lit(len(_get_base_path(root)) + 2)), _MILL_PARTITION_PATTERN, ""
    )
    decoded = try_url_decode(
        when(
            name.startswith(ENCODED_NAME_PREFIX),
            regexp_replace(name, f"^{ENCODED_NAME_PREFIX}|/", ""),
        )
    )
    return [
        coalesce(mill_id, default_mill_id()).alias("mill_id"),
        coalesce(decoded, name).alias("file_name"),
    ]


def default_mill_id() -> Column:
    return lit(DEFAULT_MILL_ID).cast("bigint")


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "path": col("_metadata.file_path"),
            "split_start": col("_metadata.file_block_start"),
        }
    )


def _get_base_path(root: HadoopPath) -> str:
    """Return the path that file names are relative to."""
    base = unquote(urlsplit(root.uri()).path)
    return base.rpartition("/")[0] if root.is_file() else base.rstrip("/")
