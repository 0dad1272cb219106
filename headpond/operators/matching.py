"""Greedy one-to-one matching of points to shapes, closest pairs first, without enumerating all pairs in range.

Candidates are generated per *site*: either a single point or a dense group of points with identical coordinates.
The points of a dense site share one candidate list and are assigned shapes in id order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headpond.functions.sql import double
from headpond.kernels.greedy import settle
from headpond.operators import clouds
from headpond.operators.nearest import Proximity
from headpond.operators.ranking import with_row_number
from headpond.operators.salting import skew_safe_join
from headpond.session import run_in_parallel, materialize, stage_to_parquet, task_count

INITIAL_CANDIDATE_COUNT = 16
CANDIDATE_GROWTH_FACTOR = 8
DENSE_SITE_POINTS = 12
PAIRS_PER_PART = 2_000_000
# Below this threshold, an extra round costs more than matching all pairs in a single task.
MIN_PAIRS_PER_PARTITION = 8_000

_MATCH_ORDER = ("distance_m", "shape", "site")
# Spatial partitioning resolves most pairs in one round. Partitioning by match order resolves co-located conflicts.
_BY_PLACE = ("floor(x * 8)", "y", "site", "distance_m")
_BY_ORDER = ("floor(x)", "floor(y)", *_MATCH_ORDER)


def _assign_sites(points: DataFrame) -> DataFrame:
    """Assign each ``point`` to a ``site`` and flag dense sites with ``is_crowd``."""
    location_counts = points.groupBy("x", "y").agg(
        F.expr("min(point) AS first"), F.expr("count(*) AS points")
    )
    joined = skew_safe_join(
        points,
        location_counts.filter(f"points > {DENSE_SITE_POINTS}"),
        ["x", "y"],
        "left",
    )
    return joined.selectExpr(
        "point",
        "coalesce(first, point) AS site",
        "first IS NOT NULL AS is_crowd",
        "x",
        "y",
    )


def _lists(
    shapes: DataFrame, sites: DataFrame, radius_m: float, length: int
) -> DataFrame:
    """Return up to ``length`` nearest shapes per site. ``ends_list`` flags the end of a possibly truncated list."""
    sites = sites.select("site", "is_crowd", "x", "y")
    nearest = (
        Proximity(shapes, sites, "shape", "site", radius_m)
        .first_shapes(length)
        .join(sites, "site")
    )
    return stage_to_parquet(
        nearest.selectExpr(
            *_MATCH_ORDER,
            "is_crowd",
            "x",
            "y",
            "place",
            f"place = {length} AS ends_list",
        )
    )


def _with_site_queues(pairs: DataFrame, unmatched_points: DataFrame) -> DataFrame:
    """Add ``joining``, the point enqueued at a site's n-th pair: its n-th unmatched point, or its last if it has fewer."""
    single_point_pairs = pairs.filter("NOT is_crowd").selectExpr(
        *_MATCH_ORDER, "site AS joining", "x", "y"
    )
    if (
        dense_points := unmatched_points.filter("is_crowd").select("site", "point")
    ).isEmpty():
        return single_point_pairs
    ranked_pairs, ranked_points = run_in_parallel(
        pairs.sparkSession,
        lambda: with_row_number(
            pairs.filter("is_crowd"), ["site"], ["distance_m", "shape"]
        ),
        lambda: with_row_number(dense_points, ["site"], ["point"]),
    )
    id_bounds = dense_points.groupBy("site").agg(
        F.expr("min(point) AS first"), F.expr("max(point) AS last")
    )
    queued_pairs = skew_safe_join(
        ranked_pairs.join(ranked_points, ["site", "position"], "left"),
        id_bounds,
        ["site"],
    )
    return single_point_pairs.union(
        queued_pairs.selectExpr(
            "distance_m", "shape", "first", "coalesce(point, last)", "x", "y"
        )
    )


def _with_cross_partition_bounds(partitioned: DataFrame) -> DataFrame:
    """For each site and shape in a partition, append its earliest pair from any other partition."""
    endpoints = partitioned.selectExpr(
        "part", *_MATCH_ORDER, "stack(2, 'shape', shape, 'site', site) AS (fenced, id)"
    )
    earliest = endpoints.groupBy("fenced", "id", "part").agg(
        F.expr(f"min(struct({', '.join(_MATCH_ORDER)})) AS pair")
    )
    window = "PARTITION BY fenced, id ORDER BY pair"
    bound_sql = f"if(row_number() OVER ({window}) = 1, lead(pair) OVER ({window}), first(pair) OVER ({window}))"
    bounds = earliest.selectExpr("part", "fenced", f"{bound_sql} AS pair").filter(
        "pair IS NOT NULL"
    )
    return partitioned.unionByName(
        bounds.selectExpr("part", "fenced", "pair.*", "pair.site AS joining")
    )


def _match_within_partitions(
    queued_pairs: DataFrame, num_partitions: int, cut: Sequence[str]
) -> DataFrame:
    """Match greedily within bounded partitions. The globally earliest pair always matches, guaranteeing progress."""
    range_partitioned = queued_pairs.repartitionByRange(
        num_partitions, *map(F.expr, cut)
    )
    partitioned = range_partitioned.selectExpr(
        *_MATCH_ORDER,
        "joining",
        "string(NULL) AS fenced",
        "spark_partition_id() AS part",
    )
    if num_partitions > 1:
        partitioned = _with_cross_partition_bounds(
            materialize(partitioned)
        ).repartitionById(num_partitions, "part")
    sorted_pairs = partitioned.drop("part").sortWithinPartitions(*_MATCH_ORDER)
    return stage_to_parquet(
        sorted_pairs.mapInArrow(settle, "distance_m double, shape bigint, point bigint")
    )


def _greedy_match(pairs: DataFrame, unmatched_points: DataFrame) -> DataFrame:
    """Return the greedy matches among the candidate pairs.

    Rounds use spatial partitioning, with one partition per task. If such a round fails to halve the number of
    pairs, the next one partitions by match order.
    """
    matches, spatial_threshold = [], math.inf
    while True:
        pair_count = pairs.count()
        use_spatial = pair_count <= spatial_threshold
        parallelism = (
            min(task_count(pairs.sparkSession), pair_count // MIN_PAIRS_PER_PARTITION)
            if use_spatial
            else 1
        )
        num_partitions = max(1, parallelism, math.ceil(pair_count / PAIRS_PER_PART))
        matches.append(
            _match_within_partitions(
                _with_site_queues(pairs, unmatched_points),
                num_partitions,
                _BY_PLACE if use_spatial else _BY_ORDER,
            )
        )
        if num_partitions == 1:
            return reduce(DataFrame.union, matches)
        pairs, unmatched_points = _remove_matched(matches[-1], pairs, unmatched_points)
        spatial_threshold = pair_count / 2 if use_spatial else math.inf


def _remove_matched(
    matches: DataFrame, pairs: DataFrame, unmatched_points: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate pairs and unmatched points that remain after applying ``matches``."""
    unmatched_points = stage_to_parquet(
        unmatched_points.join(matches, "point", "left_anti")
    )
    return (
        stage_to_parquet(
            pairs.join(unmatched_points, "site", "left_semi").join(
                matches, "shape", "left_anti"
            )
        ),
        unmatched_points,
    )


def match_closest_first(
    shapes: DataFrame, points: DataFrame, shape_id: str, point_id: str, radius_m: float
) -> DataFrame:
    """Match pairs within ``radius_m`` in (distance, shape, point) order, skipping already matched shapes and points.

    Each site starts with only a few nearest shapes as candidates, since later pairs cannot affect a site that is
    fully matched within its list. If any sites exhaust their lists, the matches made before the first list was
    exhausted are final, and those sites get longer lists from the remaining shapes. When many neighbouring sites
    are exhausted, each list would grow to the number of such sites, so ``clouds`` matches them first.
    ``first_choice`` flags points matched to their nearest shape.
    """
    shapes = shapes.withColumnRenamed(shape_id, "shape")
    candidate_count = INITIAL_CANDIDATE_COUNT
    unmatched_points = all_points = stage_to_parquet(
        _assign_sites(points.selectExpr(f"{point_id} AS point", "x", "y"))
    )
    pairs = initial_pairs = _lists(
        shapes, unmatched_points.filter("point = site"), radius_m, candidate_count
    )
    last_candidates = pairs.filter("ends_list")
    final_matches = []
    while True:
        matches = _greedy_match(pairs, unmatched_points)
        # Bucket sites by their number of unmatched points, rounded up to a power of two.
        unmatched_by_site = unmatched_points.join(
            matches, "point", "left_anti"
        ).groupBy("site")
        exhausted_sites = stage_to_parquet(
            last_candidates.join(
                unmatched_by_site.agg(
                    F.expr("bigint(pow(2, ceil(log2(count(*))))) AS need")
                ),
                "site",
            )
        )
        buckets = (
            exhausted_sites.groupBy("need")
            .agg(F.count("*"), F.expr("min(struct(distance_m, shape))"))
            .collect()
        )
        if not buckets:
            break
        distance, shape = min(last_candidate for _, _, last_candidate in buckets)
        before_cutoff = f"distance_m < {double(distance)} OR (distance_m = {double(distance)} AND shape < {shape})"
        final_matches.append(matches.filter(before_cutoff))
        pairs, unmatched_points = _remove_matched(
            final_matches[-1],
            pairs.join(exhausted_sites, "site", "left_anti"),
            unmatched_points,
        )
        last_candidates = last_candidates.join(exhausted_sites, "site", "left_anti")
        unmatched_shapes = shapes.join(
            reduce(DataFrame.union, final_matches), "shape", "left_anti"
        )
        if sum(site_count for _, site_count, _ in buckets) >= clouds.CLOUD_SITES:
            final_matches.append(
                clouds.match_dense_cells(
                    unmatched_shapes, unmatched_points, exhausted_sites, radius_m
                )
            )
            pairs, unmatched_points = _remove_matched(
                final_matches[-1], pairs, unmatched_points
            )
            unmatched_shapes = unmatched_shapes.join(
                final_matches[-1], "shape", "left_anti"
            )
            exhausted_sites = exhausted_sites.join(
                unmatched_points, "site", "left_semi"
            )
        candidate_count = min(
            CANDIDATE_GROWTH_FACTOR * candidate_count,
            2 * candidate_count
            + sum(demand * site_count for demand, site_count, _ in buckets),
        )
        for demand, _, _ in buckets:
            expanded_pairs = _lists(
                unmatched_shapes,
                exhausted_sites.filter(f"need = {demand}"),
                radius_m,
                candidate_count + 2 * demand,
            )
            pairs = pairs.unionByName(expanded_pairs)
            last_candidates = last_candidates.unionByName(
                expanded_pairs.filter("ends_list")
            )
    nearest = all_points.join(
        initial_pairs.filter("place = 1").selectExpr("site", "shape AS nearest"), "site"
    )
    return (
        reduce(DataFrame.union, final_matches, matches)
        .join(nearest, "point")
        .selectExpr(
            f"point AS {point_id}",
            f"shape AS {shape_id}",
            "distance_m",
            "shape = nearest AS first_choice",
        )
    )
