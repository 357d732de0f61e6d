"""Shared scratch storage and file utilities for any Hadoop-compatible file system.

Data is never overwritten. Replacement output is written to the next numbered version directory,
so a failed write leaves the last successful version intact.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillstar.errors import SourceUnavailableError, TillstarError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_VERSION_NAME = re.compile(r"version-(\d{6})")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise TillstarError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tillstar-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def unique_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:12]}"


def unique_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/tillstar/{unique_name(label)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the data survives executor loss."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, label: str = "rows", compact: bool = False
) -> DataFrame:
    """Materialize `rows` as Parquet. Unlike `checkpoint`, this provides accurate size statistics and column pruning."""
    return store(rows, unique_scratch_path(rows.sparkSession, label), compact)


def store(rows: DataFrame, path: str, compact: bool = False) -> DataFrame:
    """Write `rows` as a new Parquet table and read it back. `compact` enables zstd compression for text-heavy data."""
    table_writer = writer(rows)
    (table_writer.option("compression", "zstd") if compact else table_writer).save(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer (Parquet by default) that creates the `_SUCCESS` marker checked by `is_write_complete`."""
    return rows.write.format("parquet").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at `path` has the `_SUCCESS` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the output path for the next version of `folder`."""
    return _version_path(
        folder, max(_list_version_numbers(spark, folder), default=0) + 1
    )


def current_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest successfully written version of `folder`, or None if there is none."""
    paths = (
        _version_path(folder, version)
        for version in reversed(_list_version_numbers(spark, folder))
    )
    return next((path for path in paths if is_write_complete(spark, path)), None)


def _version_path(folder: str, version: int) -> str:
    return f"{folder}/version-{version:06}"


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    return [
        int(match[1])
        for match in map(_VERSION_NAME.fullmatch, list_names(spark, folder))
        if match
    ]


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return `path`, raising `SourceUnavailableError` if it does not exist."""
    if not exists(spark, path):
        raise SourceUnavailableError(f"{path} does not exist")
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, which is independent of the working directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of entries directly under `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Recursively find paths under `folder` whose names match a glob. Only matching paths are fetched from the JVM."""
    paths, glob_prefix = [], re.sub(r"[][{}*?\\]", r"\\\g<0>", folder.rstrip("/"))

    def list_matches(glob: str) -> list[JavaObject]:
        fs, hadoop_path = _resolve_hadoop_path(spark, glob)
        return fs.globStatus(hadoop_path) or []

    while list_matches(f"{glob_prefix}/*"):
        paths += [
            status.getPath().toString()
            for status in list_matches(f"{glob_prefix}/{pattern}")
        ]
        glob_prefix += "/*"
    return sorted(set(paths))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller created earlier in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{path}.{unique_name('draft')}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
