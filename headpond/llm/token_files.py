"""Store token ids in Parquet files that support selective reads by training jobs.

Each row is a document, with its ids in a list column. Files, row groups and pages are all sorted by document,
and Parquet indexes every page by its first row and its min/max values. Reading a range of documents or tokens
therefore opens only the matching files and decodes only the matching pages, and a metadata-only read skips
the ids entirely.

Token offsets start at 0 in each file, so tasks write independently. A manifest records each file's global offset.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headpond.kernels.batches import unnest
from headpond.llm.arrays import to_list_array
from headpond.llm.bpe import CachingEncoder, Vocabulary
from headpond.llm.columns import limit_arrow_batch_size, column_named, sanitize_text
from headpond.llm.text import slice_text_batches
from headpond.session import resolve_output_dir, task_count

MANIFEST_SCHEMA = """shard int, file_name string, n_docs bigint, first_doc_id bigint, last_doc_id bigint,
                     n_tokens bigint, first_token bigint"""
# Broadcasting a manifest with this many files takes tens of megabytes. Larger manifests use a shuffle join.
MAX_BROADCAST_FILES = 2**20


class FileLayout(NamedTuple):
    """Parquet layout settings. ``dictionary`` suits natural text; ``delta`` pages decode without a dictionary page."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 * 2**20
    row_group_docs: int = 2**16
    page_tokens: int = 2**15
    page_docs: int = 128

    def options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("The encoding must be 'dictionary' or 'delta'.")
        return {
            "compression": "zstd",
            "maxRecordsPerFile": 0,
            # Parquet v2 delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 8 * 2**20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.block.row.count.limit": self.row_group_docs,
            "parquet.page.value.count.threshold": self.page_tokens,
            "parquet.page.row.count.limit": self.page_docs,
            # Document lengths vary too much for the writer to estimate when a page will be full.
            "parquet.page.size.check.estimate": False,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


class TokenFiles:
    """Token file reader. Returns doc_id, ``start`` (global token offset), n_tokens, ids, and ``metadata`` if present.

    Column pruning applies: only the columns selected from the result are read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def manifest(self) -> DataFrame:
        """Return one row per file, with its document and token ranges. The manifest is written last."""
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.path}/manifest")

    def read(self) -> DataFrame:
        """Read all documents."""
        return self._placed(
            self.spark.read.parquet(f"{self.path}/tokens"), self.manifest()
        )

    def read_documents(self, first_id: int, last_id: int) -> DataFrame:
        """Read the documents with ids from ``first_id`` to ``last_id``, inclusive."""
        files = self.manifest().filter(
            f"first_doc_id <= {last_id} AND last_doc_id >= {first_id}"
        )
        return self._placed(
            self._open(files).filter(F.col("doc_id").between(first_id, last_id)), files
        )

    def read_tokens(self, start: int, end: int) -> DataFrame:
        """Read the documents that overlap the token range ``[start, end)``, trimmed to that range."""
        files = self.manifest().filter(
            f"first_token < {end} AND first_token + n_tokens > {start} AND {start} < {end}"
        )
        rows = self._open(files)
        first, last = files.selectExpr(
            "min(struct(shard, first_token))", "max(struct(shard, first_token))"
        ).first()
        if first:
            # Compare stored columns directly so the predicates can be pushed down to the page indexes.
            rows = rows.filter(
                f"shard > {first.shard} OR end_in_file > {start - first.first_token}"
            )
            rows = rows.filter(
                f"shard < {last.shard} OR start_in_file < {end - last.first_token}"
            )
        slice_start = f"greatest(start, {start})"
        slice_end = f"least(start + n_tokens, {end})"
        ids = f"slice(ids, int({slice_start} - start) + 1, int({slice_end} - {slice_start}))"
        trimmed = {
            "start": slice_start,
            "n_tokens": f"{slice_end} - {slice_start}",
            "ids": ids,
        }
        return self._placed(rows, files).withColumns(
            {name: F.expr(value) for name, value in trimmed.items()}
        )

    def _open(self, files: DataFrame) -> DataFrame:
        """Read the files named by the given manifest rows, without listing any other files."""
        paths = [
            f"{self.path}/tokens/{name}"
            for (name,) in files.select("file_name").collect()
        ]
        return (
            self.spark.read.parquet(*paths)
            if paths
            else self.spark.read.parquet(f"{self.path}/tokens").limit(0)
        )

    @staticmethod
    def _placed(rows: DataFrame, files: DataFrame) -> DataFrame:
        offsets = files.select("shard", "first_token")
        return rows.join(
            F.broadcast(offsets) if offsets.count() <= MAX_BROADCAST_FILES else offsets,
            "shard",
        ).selectExpr(
            "doc_id",
            "first_token + start_in_file AS start",
            "end_in_file - start_in_file AS n_tokens",
            *(name for name in ("ids", "metadata") if name in rows.columns),
        )


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    out_dir: str | None = None,
    end_id: int = 0,
    metadata: Sequence[str] = (),
    layout: FileLayout = FileLayout(),
    max_files: int | None = None,
) -> TokenFiles:
    """Tokenize each row of ``docs`` (doc_id, text), append ``end_id``, and write the ids sorted by doc_id.

    ``out_dir`` must not already contain token files; it defaults to a new directory under the shared directory.
    The ``metadata`` columns are stored alongside the ids in one struct to avoid name collisions. At most
    ``max_files`` files are written, by default one per shuffle partition.

    Null or empty text yields only the end id, and long text is never split across rows. Every row is written: null
    ids sort first, and duplicate ids are ordered by text hash. Empty input produces a readable, empty dataset.
    """
    spark = docs.sparkSession
    options = layout.options()
    limit_arrow_batch_size(spark)
    token_files = TokenFiles(spark, resolve_output_dir(spark, out_dir))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachingEncoder(vocabulary)
        file_offset = 0
        for batch in slice_text_batches(batches):
            ids, text_starts = unnest(encoder.encode(batch["text"]))
            bounds = text_starts + np.arange(len(text_starts))
            terminated_ids = to_list_array(
                np.insert(ids.to_numpy(), text_starts[1:], end_id), bounds
            )
            passthrough_cols = {
                name: batch[name] for name in batch.schema.names if name != "text"
            }
            offset_cols = {
                "start_in_file": file_offset + bounds[:-1],
                "end_in_file": file_offset + bounds[1:],
            }
            yield pa.record_batch(
                {**passthrough_cols, **offset_cols, "ids": terminated_ids}
            )
            file_offset += bounds[-1]

    metadata_cols = (
        [F.struct(*map(column_named, metadata)).alias("metadata")] if metadata else []
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        sanitize_text("text").alias("text"),
        *metadata_cols,
    )
    sort_keys = "doc_id", F.xxhash64("text")
    sharded = texts.repartitionByRange(
        max_files or task_count(spark), *sort_keys
    ).withColumn("shard", F.spark_partition_id())
    token_cols = (
        "0L AS start_in_file",
        "0L AS end_in_file",
        "cast(NULL AS array<int>) AS ids",
    )
    encoded = sharded.sortWithinPartitions(*sort_keys).mapInArrow(
        encode, sharded.selectExpr("* EXCEPT (text)", *token_cols).schema
    )
    encoded.write.options(**options).parquet(f"{token_files.path}/tokens")

    stored = spark.read.schema(encoded.schema).parquet(f"{token_files.path}/tokens")
    agg_exprs = (
        "count(*) AS n_docs",
        "min(doc_id) AS first_doc_id",
        "max(doc_id) AS last_doc_id",
    )
    file_stats = stored.groupBy(
        "shard", F.col("_metadata.file_name").alias("file_name")
    ).agg(*map(F.expr, agg_exprs), F.expr("max(end_in_file) AS n_tokens"))
    first_token = F.sum("n_tokens").over(
        Window.partitionBy(F.lit(0)).orderBy("shard")
    ) - F.col("n_tokens")
    file_stats.withColumn("first_token", first_token).write.parquet(
        f"{token_files.path}/manifest"
    )
    return token_files


def compute_checksums(documents: DataFrame) -> DataFrame:
    """Return doc_id, start, n_tokens and the CRC-32 of the ids (as little-endian uint32) for token file rows."""

    def checksum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bounds = unnest(batch["ids"])
            ids_uint32 = ids.to_numpy().astype("<u4")
            checksums = [
                zlib.crc32(ids_uint32[start:end])
                for start, end in pairwise(bounds.tolist())
            ]
            yield batch.set_column(3, "ids_crc32", pa.array(checksums, pa.int64()))

    limit_arrow_batch_size(documents.sparkSession)
    rows = documents.select("doc_id", "start", "n_tokens", "ids")
    return rows.mapInArrow(
        checksum_batches,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )
