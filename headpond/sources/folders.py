"""File system helpers that work on any storage Spark is configured for."""

from __future__ import annotations

import hashlib
import json
import re
import uuid

from pyspark.sql import SparkSession

COMMIT_MARKER = "_COMMITTED"
# URI scheme rewrites that let Arrow open paths returned by Spark.
ARROW_SCHEME_REWRITES = {"^s3[an]:": "s3:", "^file:/+": "/"}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and root that Spark would resolve."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_path(spark: SparkSession, path: str) -> str:
    """Convert a path to the form that Python tasks can open with Arrow."""
    path = qualify_path(spark, path)
    for pattern, replacement in ARROW_SCHEME_REWRITES.items():
        path = re.sub(pattern, replacement, path)
    return path


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file or folder is replaced, or files in it are added or removed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    state = f"{qualify_path(spark, path)} {summary.getLength()} {summary.getFileCount()} {modified_at}"
    return hashlib.sha256(state.encode()).hexdigest()[:16]


def is_committed(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{COMMIT_MARKER}")


def commit(spark: SparkSession, folder: str, **metadata) -> None:
    """Atomically write a folder's commit marker and metadata. Fails if another writer has already committed it."""
    fs, marker_path = _get_fs_and_path(spark, f"{folder}/{COMMIT_MARKER}")
    if not metadata:
        fs.create(marker_path, False).close()
        return
    _, temp_path = _get_fs_and_path(spark, f"{folder}/_draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    stream.write(bytearray(json.dumps(metadata).encode()))
    stream.close()
    if fs.exists(marker_path) or not fs.rename(temp_path, marker_path):
        raise FileExistsError(f"{folder} has been committed by another writer.")


def read_commit_metadata(spark: SparkSession, folder: str) -> dict:
    """Read the metadata stored in a folder's commit marker."""
    fs, marker_path = _get_fs_and_path(spark, f"{folder}/{COMMIT_MARKER}")
    stream = fs.open(marker_path)
    metadata_bytes = bytes(stream.readAllBytes())
    stream.close()
    return json.loads(metadata_bytes or "{}")


def list_committed_partitions(
    spark: SparkSession, path: str, partition_column: str
) -> list[int]:
    """Return the values N of the committed partitions ``path/partition_column=N`` in ascending order."""
    fs, pattern = _get_fs_and_path(
        spark, f"{path}/{partition_column}=*/{COMMIT_MARKER}"
    )
    markers = fs.globStatus(pattern) or []
    return sorted(
        int(marker.getPath().getParent().getName().partition("=")[2])
        for marker in markers
    )
