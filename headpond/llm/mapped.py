"""Share arrays between tasks through memory-mapped files in the shared folder.

No array data passes through the driver. Workers on the same machine share the mapped pages and
load only the pages they access.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.kernels.batches import concat_ranges
from headpond.llm.arrays import groups
from headpond.session import get_shared_dir
from headpond.sources import folders

MAX_OPEN_FILES = 8192
MAX_COPIED_BYTES = 64 * 2**30
SPARK_XXHASH_SEED = 42


def as_row(arrays: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    """Wrap arrays of arbitrary lengths as the list columns of a single-row batch, without copying."""
    return pa.record_batch(
        {
            key: pa.LargeListArray.from_arrays([0, len(a)], a)
            for key, a in arrays.items()
        }
    )


class MappedFolder(NamedTuple):
    """A folder of Arrow files, each with a few named arrays."""

    uri: str

    @property
    def mounted_at(self) -> str | None:
        path = self.uri.removeprefix("file:")
        return "/" + path.lstrip("/") if path.startswith("/") else None

    def write(self, name: str, **arrays: np.ndarray | pa.Array) -> None:
        """Write the arrays to a file atomically, so that task retries are safe."""
        filesystem, folder = fs.FileSystem.from_uri(self.mounted_at or self.uri)
        row = as_row(arrays)
        temp_path = f"{folder}/draft-{uuid.uuid4().hex}"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, row.schema
        ) as writer:
            writer.write(row)
        filesystem.move(temp_path, f"{folder}/{name}.arrow")

    def read(self, name: str) -> dict[str, pa.Array]:
        """Memory-map a mounted file or this executor's local copy, falling back to a remote read."""
        local_dir = self.mounted_at or SparkFiles.get(self.uri.rpartition("/")[2])
        is_local = os.path.isdir(local_dir)
        filesystem, folder = (
            (fs.LocalFileSystem(use_mmap=True), local_dir)
            if is_local
            else fs.FileSystem.from_uri(self.uri)
        )
        with filesystem.open_input_file(f"{folder}/{name}.arrow") as source:
            row = pa.ipc.open_file(source).get_batch(0)
        return {key: row[key].values for key in row.schema.names}

    def reader(self) -> Callable[[str], dict[str, pa.Array]]:
        """Return a cached :meth:`read` that keeps files mapped, for use within a single task."""
        return functools.lru_cache(MAX_OPEN_FILES)(self.read)


def create_mapped_folder(
    spark: SparkSession, parent_dir: str | None = None
) -> MappedFolder:
    """Return a uniquely named folder under ``parent_dir``, which defaults to the session's shared folder."""
    return MappedFolder(
        f"{parent_dir or get_shared_dir(spark)}/arrays-{uuid.uuid4().hex}"
    )


def publish_folder(spark: SparkSession, folder: MappedFolder) -> None:
    """Make a fully written folder available to executors. Unmounted folders cannot be mapped, so they are copied."""
    if folder.mounted_at:
        return
    if folders.size_in_bytes(spark, folder.uri) > MAX_COPIED_BYTES:
        raise ValueError(
            f"{folder.uri} is too large to copy to every executor; name a folder that they all mount."
        )
    spark.sparkContext.addFile(folder.uri, recursive=True)


def spark_xxhash64(keys: pa.Array) -> np.ndarray:
    """Hash each string, matching the output of Spark's ``xxhash64``."""
    encoded = keys.cast(pa.large_binary()).to_pylist()
    return np.array(
        [xxhash.xxh64_intdigest(key, SPARK_XXHASH_SEED) for key in encoded], np.uint64
    ).view(np.int64)


class DigestIndex(NamedTuple):
    """A sharded index from string keys to integer lists. Each shard is sorted by the keys' 64-bit xxHash."""

    folder: MappedFolder
    shards: int

    def prober(self) -> Callable[[pa.Array], pa.Array]:
        """Return a per-task lookup function that maps keys to their lists, or to null for missing keys.

        Candidates are found by binary search on the digest, then compared by key to rule out hash collisions.
        """
        read = self.folder.reader()

        def probe(keys: pa.Array) -> pa.Array:
            digests = spark_xxhash64(keys)
            values = [pa.nulls(1, pa.list_(pa.int32()))]
            value_idx = np.zeros(len(keys), int)
            offset = 1
            for shard, key_idx in groups(digests % self.shards):
                shard_data = read(str(shard))
                start, end = (
                    shard_data["digest"].to_numpy().searchsorted(digests[key_idx], side)
                    for side in ("left", "right")
                )
                key_idx, entry_idx = np.repeat(key_idx, end - start), concat_ranges(
                    start, end - start
                )
                is_match = np.asarray(
                    pc.equal(shard_data["key"].take(entry_idx), keys.take(key_idx)),
                    bool,
                )
                values.append(shard_data["value"].take(entry_idx[is_match]))
                value_idx[key_idx[is_match]] = offset + np.arange(is_match.sum())
                offset += is_match.sum()
            return pa.concat_arrays(values).take(value_idx)

        return probe


def build_digest_index(
    entries: DataFrame, shards: int, parent_dir: str | None = None
) -> DigestIndex:
    """Index rows with a unique string ``key`` and an ``array<int>`` ``value``. Each shard is written by one task."""
    spark = entries.sparkSession
    folder = create_mapped_folder(spark, parent_dir)
    schema = pa.schema(
        {"digest": pa.int64(), "key": pa.large_string(), "value": pa.list_(pa.int32())}
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        shard_data = rows.select(schema.names).drop_null().cast(schema)
        folder.write(
            str(rows["shard"][0]),
            **{name: shard_data[name].combine_chunks() for name in schema.names},
        )
        yield pa.record_batch({"entries": [len(shard_data)]})

    hashed = entries.select(F.xxhash64("key").alias("digest"), "key", "value")
    partitioned = partition_by_shard(
        hashed.withColumn("shard", F.pmod("digest", F.lit(shards))), shards
    )
    partitioned.sortWithinPartitions("digest").mapInArrow(
        write_shard, "entries bigint"
    ).agg(F.sum("entries")).collect()
    publish_folder(spark, folder)
    return DigestIndex(folder, shards)


def partition_by_shard(df: DataFrame, shards: int) -> DataFrame:
    """Create one partition per ``shard``, each with a null placeholder row so that empty shards are still written."""
    placeholders = df.sparkSession.range(shards, numPartitions=1).toDF("shard")
    return df.unionByName(placeholders, allowMissingColumns=True).repartitionById(
        shards, F.col("shard").cast("int")
    )
