"""Join a narrow link table to the wide rows it references, without shuffling the wide rows.

The links are shuffled to match a bucketed table of the rows. Bucketing by the join key would require a shuffle on
write, or one file per task per bucket. Instead, rows are bucketed by their current partition, and links look up
their bucket through the table's key columns.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.operators.salting import skew_safe_join
from headpond.session import materialize, get_shared_dir, stage_to_parquet, task_count

# Rows with more links than this are replicated to their links, so no single task produces all pairs for a hot key.
MAX_BROADCAST_LINKS = 1_000
# Spark's default limit on buckets per table.
MAX_BUCKETS = 100_000
LABELS_TRIED_PER_BUCKET = 32


def _find_bucket_labels(spark: SparkSession, buckets: int) -> list[int]:
    """Find integers that each hash to a different bucket."""
    candidates = spark.range(LABELS_TRIED_PER_BUCKET * buckets)
    return sorted(
        label
        for _, label in candidates.groupBy(F.expr(f"pmod(hash(id), {buckets})"))
        .min("id")
        .collect()
    )


@contextmanager
def _temp_bucketed_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the rows as a table bucketed by ``_bucket``, one file per task, and drop it from the catalog on exit.

    The table is read in a separate session that allows co-partitioning on a subset of the join keys.
    """
    spark = rows.sparkSession
    name = f"bucketed_{uuid.uuid4().hex}"
    buckets = min(task_count(spark), MAX_BUCKETS)
    labels = _find_bucket_labels(spark, buckets)
    label = f"bigint(array({', '.join(map(str, labels))})[spark_partition_id() % {len(labels)}])"
    writer = rows.withColumn("_bucket", F.expr(label)).write.bucketBy(
        buckets, "_bucket"
    )
    writer.saveAsTable(name, format="parquet", path=f"{get_shared_dir(spark)}/{name}")
    try:
        session = spark.newSession()
        session.conf.set("spark.sql.requireAllClusterKeysForCoPartition", False)
        session.conf.set("spark.sql.shuffle.partitions", buckets)
        session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
        yield session.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def _join_in_buckets(links: DataFrame, table: DataFrame, key: list[str]) -> DataFrame:
    links_with_bucket = stage_to_parquet(links, table.sparkSession).join(
        table.select(*key, "_bucket"), key
    )
    joined = table.join(links_with_bucket.hint("merge"), ["_bucket", *key]).drop(
        "_bucket"
    )
    return stage_to_parquet(joined, links.sparkSession)


def join_on_unique_key(
    links: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Inner join ``links`` to ``rows`` on ``key``, which must be unique in ``rows``.

    Both inputs and the result are evaluated eagerly, exactly once. Keys containing a null never match.
    """
    key, links = list(key), materialize(links)
    link_counts = links.groupBy(*key).agg(F.expr("count(*) AS _links"))
    hot_keys = stage_to_parquet(
        link_counts.filter(f"_links > {MAX_BROADCAST_LINKS}").drop("_links")
    )
    with _temp_bucketed_table(rows) as table:
        if hot_keys.isEmpty():
            return _join_in_buckets(links, table, key)
        non_skewed = _join_in_buckets(
            skew_safe_join(links, hot_keys, key, "left_anti"), table, key
        )
        return non_skewed.unionByName(
            skew_safe_join(links, _join_in_buckets(hot_keys, table, key), key)
        )
