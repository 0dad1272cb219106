"""Joins that distribute a skewed key across tasks where adaptive query execution (AQE) alone would not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headpond.session import task_count

ROWS_PER_PART = 128


def skew_safe_join(
    rows: DataFrame, aggregated: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a table aggregated by the join key.

    AQE measures a join's partitions and splits only the skewed ones, so nothing else is replicated. However, it
    does so only if both sides come directly from a shuffle and no downstream step requires their partitioning.
    Adding a hash of the key to the join keys satisfies both conditions.
    """
    rows, aggregated = (
        df.withColumn("_key_hash", F.hash(*on)) for df in (rows, aggregated)
    )
    return rows.join(aggregated, [*on, "_key_hash"], how).drop("_key_hash")


def pair_up(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_id: str
) -> DataFrame:
    """Run a salted inner join of two tables that may both be skewed on the same key. ``right`` is read twice.

    AQE detects skew by input size in bytes, so it misses a key with little input that yields millions of pairs.
    For such keys, left rows are salted by a hash of ``left_id`` and right rows are replicated for each salt value.
    """
    num_tasks = task_count(left.sparkSession)
    salt_count_sql = (
        f"least({4 * num_tasks}, ceil(count(*) / {ROWS_PER_PART})) AS _parts"
    )
    hot_keys = right.groupBy(*on).agg(F.expr(salt_count_sql)).filter("_parts > 1")

    def add_salt(rows: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_count = skew_safe_join(rows, hot_keys, on, "left").fillna(1, "_parts")
        return with_salt_count.selectExpr(
            "* EXCEPT (_parts)", f"{salt_sql} AS _salt"
        ).repartition(num_tasks, *on, "_salt")

    salted_left = add_salt(left, f"pmod(xxhash64({left_id}), _parts)")
    replicated_right = add_salt(right, "explode(sequence(0, _parts - 1))")
    return salted_left.join(replicated_right.hint("merge"), [*on, "_salt"]).drop(
        "_salt"
    )
