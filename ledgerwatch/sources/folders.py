"""File and directory utilities for Hadoop-compatible file systems."""

import hashlib
import json
import re
import uuid
from typing import Any

import pyarrow as pa
import pyarrow.fs
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def is_same_path(spark: SparkSession, one: str, other: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    resolved_paths = [_resolve_hadoop_path(spark, path) for path in (one, other)]
    return len({fs.makeQualified(path).toString() for fs, path in resolved_paths}) == 1


def is_hidden(name: str) -> bool:
    """Return whether Spark treats this file or directory name as hidden."""
    return name.startswith(("_", "."))


def file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes, or 0 for a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen() if status.isFile() else 0


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def _list_visible_statuses(fs, hadoop_path) -> dict:
    statuses = {
        status.getPath().getName(): status for status in fs.listStatus(hadoop_path)
    }
    return {name: status for name, status in statuses.items() if not is_hidden(name)}


def get_segment_fingerprints(spark: SparkSession, table: str) -> dict[str, str]:
    """Return a change detection fingerprint for each top-level file and partition of a table.

    A single-file table uses the key ''. Partitions without data files are skipped.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, table)
    if not fs.exists(hadoop_path):
        return {}
    jvm = spark._jvm
    table_status = fs.getFileStatus(hadoop_path)
    fingerprints = {}
    for name, status in (
        {"": table_status}
        if table_status.isFile()
        else _list_visible_statuses(fs, hadoop_path)
    ).items():
        path = status.getPath()
        if status.isFile():
            metadata = [status.getLen(), status.getModificationTime()]
        else:
            # Fetch a partition's file names in bulk to avoid several Py4J calls per file.
            paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
            serialized_paths = jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
            file_names = f",{serialized_paths[1:-1]}".split(f",{path.toString()}/")[1:]
            if not (
                data_files := sorted(file for file in file_names if not is_hidden(file))
            ):
                continue
            metadata = [fs.getContentSummary(path).getLength(), data_files]
        fingerprints[name] = hashlib.sha256(
            json.dumps([name, metadata]).encode()
        ).hexdigest()[:32]
    return fingerprints


def get_commit_time(spark: SparkSession, table: str) -> int | None:
    """Return a table's last commit time, or `None` if its `_SUCCESS` marker is missing or stale."""
    fs, hadoop_path = _resolve_hadoop_path(spark, table)
    if is_file(spark, table):
        return fs.getFileStatus(hadoop_path).getModificationTime()
    if not exists(spark, f"{table}/_SUCCESS"):
        return None
    commit_time = fs.getFileStatus(
        hadoop_path.suffix("/_SUCCESS")
    ).getModificationTime()
    pending_dirs = [hadoop_path]
    while pending_dirs:
        for status in _list_visible_statuses(fs, pending_dirs.pop()).values():
            if status.isDirectory():
                pending_dirs.append(status.getPath())
            elif status.getModificationTime() > commit_time:
                return None
    return commit_time


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically create a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"{path} could not be created")


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a work directory created by the current job."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def resolve_arrow_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that PyArrow can open on the executors.

    Fails fast with `OSError` if the storage is accessible only through Hadoop.
    """
    try:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        uri = fs.makeQualified(hadoop_path).toUri().toASCIIString()
        uri = re.sub(r"^s3[an]:", "s3:", uri)
        pyarrow.fs.FileSystem.from_uri(uri)
    except (Py4JJavaError, pa.ArrowException) as error:
        raise OSError(f"tasks cannot open files in {path}") from error
    return uri
