"""Helpers for small control files (schemas, markers, configs) on Hadoop-compatible file systems."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

POINTER_FILES = ("current-0.json", "current-1.json")


def join_path(folder: str, *parts: str) -> str:
    """Join ``parts`` onto ``folder``. An empty ``folder`` is rejected rather than treated as the root."""
    if not folder:
        raise ValueError(f"no folder was given for {'/'.join(parts)}")
    return "/".join([str(folder).rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def get_path_fingerprint(spark: SparkSession, path: str) -> list[int] | None:
    """Return a fingerprint that changes when a file, table or model is rewritten, or None if it does not exist.

    Folders have no reliable modification time on object stores, so that of Spark's ``_SUCCESS`` marker is used instead.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    candidate_paths = (
        path,
        join_path(path, "_SUCCESS"),
        join_path(path, "metadata", "_SUCCESS"),
    )
    statuses = (
        fs.getFileStatus(_resolve_hadoop_path(spark, p)[1])
        for p in candidate_paths
        if exists(spark, p)
    )
    summary = fs.getContentSummary(hadoop_path)
    return [
        summary.getFileCount(),
        summary.getLength(),
        *(s.getModificationTime() for s in statuses if s.isFile()),
    ]


def make_session_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a folder that is deleted on application exit, and return a callback that deletes it earlier.

    The folder must not already exist, so that cleanup cannot delete unrelated data.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)

    return cleanup


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"there is no file {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a JSON file, creating parent folders as needed."""
    payload = json.dumps(content, indent=2).encode()
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(payload)
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> Any:
    """Read a JSON completion marker, returning None if it is missing or partially written."""
    try:
        return json.loads(read_text(spark, path))
    except (FileNotFoundError, json.JSONDecodeError):
        return None


def _read_latest_pointer(spark: SparkSession, folder: str) -> tuple[int, Any]:
    pointers = (read_marker(spark, join_path(folder, name)) for name in POINTER_FILES)
    return max(
        ((pointer["number"], pointer["content"]) for pointer in pointers if pointer),
        default=(0, None),
    )


def read_pointer(spark: SparkSession, folder: str) -> Any:
    """Return the content of the last complete ``switch_pointer`` write to this folder, or None."""
    return _read_latest_pointer(spark, folder)[1]


def switch_pointer(spark: SparkSession, folder: str, content: Any) -> None:
    """Atomically update the folder's current-state pointer. Concurrent writers are not supported.

    Writes alternate between two files, so a crash mid-write leaves the other intact. Unlike a rename, this is safe
    on any storage system.
    """
    version = _read_latest_pointer(spark, folder)[0] + 1
    write_json(
        spark,
        join_path(folder, POINTER_FILES[version % 2]),
        {"number": version, "content": content},
    )
