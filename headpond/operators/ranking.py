"""Per-group order statistics that stay parallel when group sizes are heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headpond.operators.salting import skew_safe_join
from headpond.session import materialize


def _window_spec_sql(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their row number in ``place``.

    Spark applies the window group limit in each task before the shuffle, so few rows per group are shuffled.
    """
    return df.selectExpr(
        "*", f"row_number() OVER ({_window_spec_sql(group_by, order_by)}) AS place"
    ).filter(f"place <= {count}")


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group. Nulls in the ``group_by`` columns compare as equal."""
    return top_n_per_group(df, group_by, order_by, 1).drop("place")


def min_rows_with_ties(
    df: DataFrame, group_by: Sequence[str], value_col: str, small_groups: bool = False
) -> DataFrame:
    """Return the rows with the minimum ``value_col`` in each group, including ties.

    A window sends all of a group's ties to one task, so it is used only when ``small_groups`` is set.
    """
    if small_groups:
        ranked = df.selectExpr(
            "*", f"rank() OVER ({_window_spec_sql(group_by, [value_col])}) AS _rank"
        )
        return ranked.filter("_rank = 1").drop("_rank")
    df = materialize(df)
    return df.join(
        df.groupBy(*group_by).agg(F.min(value_col).alias(value_col)),
        [*group_by, value_col],
        "left_semi",
    )


def exact_median(df: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's non-null count (``total``) and exact ``median`` for values from a bounded set.

    A histogram of the floored values locates the median buckets, so only the values in those buckets are sorted.
    """

    def find_median_buckets(
        histogram: DataFrame, bucket_col: str, offset_sql: str, total_sql: str
    ) -> DataFrame:
        cumulative_sql = f"{offset_sql} + sum(times) OVER ({_window_spec_sql(group_by, [bucket_col])}) AS up_to"
        ranked = histogram.selectExpr(
            *group_by, bucket_col, "times", cumulative_sql, f"{total_sql} AS total"
        )
        return ranked.filter("2 * up_to >= total AND 2 * (up_to - times) <= total")

    group_window = f"OVER (PARTITION BY {', '.join(group_by)})"
    frequency = F.expr("count(*) AS times")
    values = df.filter(f"{value_col} IS NOT NULL").selectExpr(
        *group_by, value_col, f"floor({value_col}) AS whole"
    )
    median_buckets = find_median_buckets(
        values.groupBy(*group_by, "whole").agg(frequency),
        "whole",
        "0",
        f"sum(times) {group_window}",
    )
    candidates = skew_safe_join(
        values,
        median_buckets.selectExpr(
            *group_by, "whole", "up_to - times AS before", "total"
        ),
        [*group_by, "whole"],
    )
    value_counts = candidates.groupBy(*group_by, value_col, "before", "total").agg(
        frequency
    )
    median_values = find_median_buckets(
        value_counts, value_col, f"min(before) {group_window}", "total"
    )
    return median_values.groupBy(*group_by, "total").agg(
        F.expr(f"(min({value_col}) + max({value_col})) / 2 AS median")
    )


def assign_chunks(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows into roughly equal chunks, one per task, and add the partition id as ``chunk``."""
    return materialize(
        df.repartitionByRange(*group_by, *order_by).selectExpr(
            "*", "spark_partition_id() AS chunk"
        )
    )


def with_lag_lead(
    chunked: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_sql: str,
    count_condition: str = "true",
) -> DataFrame:
    """Add the ``previous`` and ``next`` values of ``value_sql``, and ``position``, a running count per group.

    Only rows that satisfy ``count_condition`` are counted. To avoid processing a whole group in one task, the
    windows run within the chunks from :func:`assign_chunks`, and one summary row per chunk propagates values
    across chunk boundaries. ``order_by`` must be unique within a group.
    """
    sort_key = f"struct({', '.join(order_by)})"
    across_chunks = _window_spec_sql(group_by, ["chunk"])
    within_chunk = _window_spec_sql([*group_by, "chunk"], order_by)
    agg_exprs = (
        f"count_if({count_condition}) AS tally",
        f"min_by({value_sql}, {sort_key}) AS head",
        f"max_by({value_sql}, {sort_key}) AS tail",
    )
    chunk_boundaries = (
        chunked.groupBy(*group_by, "chunk")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            *group_by,
            "chunk",
            f"sum(tally) OVER ({across_chunks}) - tally AS _before",
            f"lag(tail) OVER ({across_chunks}) AS _tail_before",
            f"lead(head) OVER ({across_chunks}) AS _head_after",
        )
    )
    return chunked.join(chunk_boundaries, [*group_by, "chunk"]).selectExpr(
        "* EXCEPT (_before, _tail_before, _head_after)",
        f"_before + count_if({count_condition}) OVER ({within_chunk}) AS position",
        f"if(lag(chunk) OVER ({within_chunk}) IS NULL, _tail_before, lag({value_sql}) OVER ({within_chunk})) AS previous",
        f"if(lead(chunk) OVER ({within_chunk}) IS NULL, _head_after, lead({value_sql}) OVER ({within_chunk})) AS next",
    )


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group. Scales to arbitrarily large groups."""
    numbered = with_lag_lead(
        assign_chunks(df, group_by, order_by), group_by, order_by, "chunk"
    )
    return numbered.drop("chunk", "previous", "next")
