"""Write results as CSV, JSON lines or Parquet, and read them back with explicit schemas.

Each writer overwrites its target table, so rerunning a job leaves no stale rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from headpond.sources import csv_index, folders

CSV_SPLIT_BYTES = 64 * 2**20
# RFC 4180 quoting without trimming preserves quotes, backslashes, line breaks and surrounding whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}


def _overwrite_writer(rows: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    _overwrite_writer(rows, partition_by).options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str,
    keep_empty: bool = False,
) -> DataFrame:
    """Read CSV columns by position, without schema inference. Empty strings become null unless ``keep_empty`` is set.

    Spark reads each multiline CSV file in a single task, so files too large for that are split using a record index.
    """
    paths = [paths] if isinstance(paths, str) else paths
    total_bytes = sum(folders.size_in_bytes(spark, path) for path in paths)
    if total_bytes > 2 * CSV_SPLIT_BYTES:
        files = csv_index.list_files(spark, paths)
        num_tasks = total_bytes // CSV_SPLIT_BYTES
        if not files.filter(f"length > {2 * CSV_SPLIT_BYTES}").isEmpty():
            index = csv_index.record_index(files, CSV_SPLIT_BYTES, num_tasks)
            return csv_index.read_indexed(
                index, spark.read.schema(schema).csv([]).schema, keep_empty, num_tasks
            )
    # Empty strings are written quoted and nulls as empty fields. The reader needs a nullValue to distinguish them.
    null_options = {"nullValue": uuid.uuid4().hex} if keep_empty else {}
    return (
        spark.read.schema(schema)
        .options(multiLine="true", **_CSV_OPTIONS, **null_options)
        .csv(paths)
    )


def write_json(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    _overwrite_writer(rows, partition_by).options(
        ignoreNullFields="false", timeZone="UTC"
    ).json(path)


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: int | str
) -> DataFrame:
    """Write a table and return a DataFrame that reads it back, so downstream steps do not recompute it."""
    _overwrite_writer(rows, partition_by).options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the columns in ``schema``, returning an empty DataFrame if the table does not exist yet."""
    return spark.read.schema(schema).parquet(
        *([path] if folders.exists(spark, path) else [])
    )
