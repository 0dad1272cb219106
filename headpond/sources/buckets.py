"""A Parquet table with one row per key, where an update rewrites only the affected buckets."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headpond.sources import folders
from headpond.sources.sinks import read_parquet, write_parquet

# IDs that arrive together tend to be close in value, so each run of consecutive IDs shares a bucket.
IDS_PER_RUN = 4096
NUM_BUCKETS = 4096


def compute_bucket_id(key: Sequence[str], num_buckets: int = NUM_BUCKETS) -> Column:
    """Return the bucket ID for each row. The last column of ``key`` must be a numeric ID."""
    return F.expr(
        f"int(pmod(xxhash64({', '.join(key)} div {IDS_PER_RUN}), {num_buckets}))"
    )


class BucketedTable:
    """A single-writer table at ``path`` with a write-ahead journal. The last column of ``key`` must be a numeric ID.

    An update takes effect once it is committed to the journal. Its buckets are then copied into the
    table. If the copy is interrupted, it is replayed the next time the table is opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        num_buckets: int = NUM_BUCKETS,
    ):
        self.spark = spark
        self.path = path
        self._bucket = compute_bucket_id(key, num_buckets)
        self._finish()

    def version(self) -> int:
        """Return the number of committed updates."""
        return max(
            folders.list_committed_partitions(
                self.spark, f"{self.path}_journal", "update"
            ),
            default=0,
        )

    def read(self, schema: StructType) -> DataFrame:
        """Read the columns in ``schema``, plus the ``bucket`` partition column."""
        return read_parquet(
            self.spark, self.path, StructType([*schema]).add("bucket", "integer")
        )

    def update(
        self, changes: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the buckets affected by ``changes`` with the result of applying ``merge`` to their stored rows."""
        affected_buckets = [
            bucket for (bucket,) in changes.select(self._bucket).distinct().collect()
        ]
        merged = merge(
            self.read(changes.schema)
            .filter(F.col("bucket").isin(affected_buckets))
            .drop("bucket")
        )
        write_parquet(merged, f"{self.path}_journal/rows")
        folders.commit(self.spark, f"{self.path}_journal/update={self.version() + 1}")
        self._finish()

    def _finish(self) -> None:
        applied_path = f"{self.path}_journal/update={self.version()}/applied"
        if self.version() and not folders.is_committed(self.spark, applied_path):
            rows = self.spark.read.parquet(f"{self.path}_journal/rows").withColumn(
                "bucket", self._bucket
            )
            writer = rows.hint("rebalance", "bucket").write.partitionBy("bucket")
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.path)
            folders.commit(self.spark, applied_path)
