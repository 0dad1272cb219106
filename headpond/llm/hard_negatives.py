"""Exact hard negative mining using candidate lists shared by similar anchors (MAXIMUS; Abuzaid et al., 2019).

Anchors are clustered by direction. A member's angle to a candidate is at least the centroid's angle minus the
cluster's angular radius, which gives an upper bound on the candidate's score for all members. Candidates are sorted
by this bound once per cluster, and each member scans that list until the bound falls below its score threshold.

Anchors are partitioned into lanes and candidates into shards, both of bounded size, and a task searches one shard
for one lane. Shards are processed in waves of increasing size, and each wave raises the score floors for the next.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from headpond.kernels.batches import offsets_to_run_ids, concat_ranges, unnest
from headpond.llm.arrays import groups
from headpond.llm.best_lists import TopKLists
from headpond.llm.vectors import SCORE_LIMIT, inner_products, l2_norms, matrix
from headpond.operators.ranking import first_per_group, top_n_per_group
from headpond.operators.salting import skew_safe_join
from headpond.session import stage_to_parquet, task_count

SHARD_COMPONENTS = 2**22
LANE_COMPONENTS = 2**20
# Minimum vectors in a shard for each result it returns per band, regardless of the task count.
VECTORS_PER_RESULT = 64
# Minimum vector width assumed when sizing lanes and shards, to account for per-row overhead.
MIN_WIDTH = 32
WAVE_GROWTH = 8
KMEANS_ITERATIONS = 6
FIRST_STEP_VECTORS = 64
STEP_SCORES = 2**18
# Safety margin in radians, well above the rounding error of an angle.
ANGLE_TOLERANCE = 1e-6
RESULTS_SCHEMA = "anchor_id bigint, band_id bigint, vec_id bigint, score bigint"


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length. A zero vector scores 0 in any direction, so it is mapped to the first axis."""
    norms = l2_norms(vectors)
    directions = vectors / np.where(norms > 0, norms, 1)[:, None]
    directions[norms == 0, 0] = 1
    return directions


def spherical_kmeans(vectors: np.ndarray) -> np.ndarray:
    """Assign each vector to one of at most sqrt(n) clusters, using spherical k-means with farthest-first seeding."""
    directions = _directions(vectors)
    seeds = []
    max_similarity = np.full(len(vectors), -2.0)
    for _ in range(math.isqrt(len(vectors))):
        seeds.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, directions @ directions[seeds[-1]])
    centroids = directions[seeds]
    for _ in range(KMEANS_ITERATIONS):
        cluster_ids = (directions @ centroids.T).argmax(axis=1)
        centroids = _directions(
            np.array(
                [directions[members].sum(axis=0) for _, members in groups(cluster_ids)]
            )
        )
    return cluster_ids


class VectorRows(NamedTuple):
    """A columnar batch of anchors or candidates within a task."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int) -> VectorRows:
        return cls(
            table["vec_id"].to_numpy(),
            table["label"].to_numpy(),
            matrix(table["vector"], width),
        )

    def take(self, places: np.ndarray) -> VectorRows:
        return VectorRows(*(column[places] for column in self))


class ScoreBands(NamedTuple):
    """The score ranges to search, with the start offset of each anchor's ranges."""

    floors: np.ndarray
    ceilings: np.ndarray
    starts: np.ndarray


class CandidateShard:
    """A shard of candidates, searched by each cluster in turn. ``scored`` counts the inner products computed."""

    def __init__(self, candidates: VectorRows):
        self.candidates = candidates.take(np.argsort(candidates.ids))
        self.scored = 0
        self._directions, self._lengths = _directions(
            self.candidates.vectors
        ), l2_norms(self.candidates.vectors)

    def shared_list(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate indices and bounds, highest first. A member scores at most its norm times the bound."""
        directions = _directions(members)
        [centroid] = _directions(directions.sum(axis=0, keepdims=True))
        radius = np.arccos((directions @ centroid).min().clip(-1, 1)) + ANGLE_TOLERANCE
        bounds = self._lengths * np.cos(
            (np.arccos((self._directions @ centroid).clip(-1, 1)) - radius).clip(min=0)
        )
        order = np.argsort(-bounds, kind="stable")
        return order, bounds[order] + ANGLE_TOLERANCE * abs(bounds[order])

    def walk(
        self, members: VectorRows, bands: ScoreBands, same_label: bool, size: int
    ) -> np.ndarray:
        """Return the band, score and id of the top ``size`` candidates in each band of one cluster's members."""
        (order, bounds), top_k = self.shared_list(members.vectors), TopKLists(
            bands.floors, size
        )
        norms = l2_norms(members.vectors)
        max_scores = np.maximum.reduceat(bands.ceilings, bands.starts[:-1])
        offset = 0
        while offset < len(order):
            min_scores = np.minimum.reduceat(top_k.floors, bands.starts[:-1])
            if not len(active := np.flatnonzero(norms * bounds[offset] >= min_scores)):
                break
            batch_size = min(
                FIRST_STEP_VECTORS + offset, max(1, STEP_SCORES // len(active))
            )
            anchors = members.take(active)
            batch = self.candidates.take(order[offset : offset + batch_size])
            mask = ((anchors.labels[:, None] == batch.labels) == same_label) & (
                anchors.ids[:, None] != batch.ids
            )
            scores = inner_products(anchors.vectors, batch.vectors, mask)
            row, column = np.nonzero(
                mask
                & (scores >= min_scores[active, None])
                & (scores <= max_scores[active, None])
            )
            counts = np.diff(bands.starts)[active[row]]
            band = concat_ranges(bands.starts[active[row]], counts)
            band_scores = np.repeat(scores[row, column], counts)
            eligible = band_scores <= bands.ceilings[band]
            top_k.offer(
                band[eligible],
                band_scores[eligible],
                np.repeat(batch.ids[column], counts)[eligible],
            )
            top_k.settle()
            offset, self.scored = offset + batch_size, self.scored + scores.size
        return top_k.settle()


def _search_shard(
    lane: pa.Table, shard: CandidateShard, same_label: bool, size: int
) -> Iterator[np.ndarray]:
    """Search a shard for each cluster in a lane, and yield the results as the columns of ``RESULTS_SCHEMA``."""
    for _, indices in groups(lane["cluster"].to_numpy()):
        cluster = lane.take(indices)
        members = VectorRows.of(cluster, shard.candidates.vectors.shape[1])
        flat_bands, band_starts = unnest(cluster["bands"].combine_chunks())
        band_ids, *limits = (column.to_numpy() for column in flat_bands.flatten())
        band, scores, ids = shard.walk(
            members, ScoreBands(*limits, band_starts), same_label, size
        )
        yield np.stack(
            [
                members.ids[offsets_to_run_ids(band_starts)[band]],
                band_ids[band],
                ids,
                scores,
            ]
        )


def _top_k_per_band(
    anchors: DataFrame,
    bands: DataFrame,
    candidates: DataFrame,
    same_label: bool,
    size: int,
) -> DataFrame:
    """Return the top ``size`` (vec_id, score, place) for each row of ``bands`` (anchor_id, band_id, floor, ceiling).

    Rows are only compared within a scope: a hash bucket of the label if labels must match, otherwise one global scope.
    """
    n_tasks = task_count(anchors.sparkSession)
    n_candidates, width = candidates.selectExpr(
        "count(*)", "greatest(1, max(size(vector)))"
    ).first()
    lane_size, shard_size = (
        math.ceil(limit / max(width, MIN_WIDTH))
        for limit in (LANE_COMPONENTS, SHARD_COMPONENTS)
    )
    shard_size = min(
        shard_size, max(VECTORS_PER_RESULT * size, math.ceil(n_candidates / n_tasks))
    )
    scope = F.pmod(
        F.xxhash64("label"), F.lit(n_candidates // shard_size + 1 if same_label else 1)
    )
    anchors = anchors.withColumn("scope", scope)
    candidates = candidates.withColumn("scope", scope)
    lane_counts = anchors.groupBy("scope").agg(
        F.expr(f"ceil(count(*) / {lane_size}) AS lanes")
    )
    shard_counts = candidates.groupBy("scope").agg(
        F.expr(f"ceil(count(*) / {shard_size}) AS shards")
    )
    layout = stage_to_parquet(lane_counts.join(shard_counts, "scope"))
    max_lanes, max_shards = layout.selectExpr(
        "coalesce(max(lanes), 1)", "coalesce(max(shards), 1)"
    ).first()

    def add_clusters(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("vec_id")
        return lane.append_column(
            "cluster", pa.array(spherical_kmeans(matrix(lane["vector"], width)))
        )

    def search_cogroup(lane: pa.Table, shard: pa.Table) -> pa.Table:
        results = (
            _search_shard(
                lane, CandidateShard(VectorRows.of(shard, width)), same_label, size
            )
            if len(lane) and len(shard)
            else []
        )
        return pa.table(
            list(np.hstack([np.empty((4, 0), np.int64), *results])),
            RESULTS_SCHEMA.split()[::2],
        )

    def group_by_lane_shard(rows: DataFrame) -> GroupedData:
        # This stage is compute-heavy for its data size, so the shuffle partitions must not be coalesced.
        return rows.repartition(n_tasks, "scope", "lane", "shard").groupBy(
            "scope", "lane", "shard"
        )

    lane_anchors = skew_safe_join(anchors, layout, ["scope"]).selectExpr(
        "*", "pmod(xxhash64(vec_id), lanes) AS lane"
    )
    schema = lane_anchors.selectExpr("*", "0L AS cluster").schema
    clustered = stage_to_parquet(
        lane_anchors.groupBy("scope", "lane").applyInArrow(add_clusters, schema)
    )
    replicated_candidates = skew_safe_join(candidates, layout, ["scope"]).selectExpr(
        "* EXCEPT (lanes, shards)",
        "pmod(xxhash64(vec_id), shards) AS shard",
        "explode(sequence(0, lanes - 1)) AS lane",
    )
    top_k = None
    start = 0
    end = max(WAVE_GROWTH, math.ceil(n_tasks / max_lanes))
    while start < max_shards:
        band_list = F.expr("collect_list(struct(band_id, floor, ceiling)) AS bands")
        anchors_with_bands = clustered.join(
            bands.groupBy(F.col("anchor_id").alias("vec_id")).agg(band_list), "vec_id"
        )
        wave_anchors = anchors_with_bands.filter(f"shards > {start}").selectExpr(
            "* EXCEPT (lanes, shards)",
            f"explode(sequence({start}L, least({end}, shards) - 1)) AS shard",
        )
        wave_candidates = replicated_candidates.filter(
            f"shard >= {start} AND shard < {end}"
        )
        results = (
            group_by_lane_shard(wave_anchors)
            .cogroup(group_by_lane_shard(wave_candidates))
            .applyInArrow(search_cogroup, RESULTS_SCHEMA)
        )
        merged = results if top_k is None else results.union(top_k.drop("place"))
        top_k = stage_to_parquet(
            top_n_per_group(
                merged, ["anchor_id", "band_id"], ["score DESC", "vec_id"], size
            )
        )
        bands = bands.join(
            top_k.filter(f"place = {size}"), ["anchor_id", "band_id"], "left"
        ).selectExpr(
            "anchor_id", "band_id", "coalesce(score, floor) AS floor", "ceiling"
        )
        start, end = end, end * WAVE_GROWTH
    return top_k


def _prepare_labelled_vectors(rows: DataFrame) -> DataFrame:
    valid_rows = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "bigint(label) AS label", "vector"
    ).dropna()
    return stage_to_parquet(
        first_per_group(valid_rows, ["vec_id"], ["label", "vector"])
    )


def mine_hard_negatives(
    candidates: DataFrame,
    anchors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 10,
    percent_range: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Return training triples with anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Both inputs have vec_id, label and an integer vector, as returned by ``vectors.quantise_embeddings``. Candidates
    are ranked by descending inner product with the anchor, with ties broken by id. An anchor's positives are the top
    ``n_positives`` other rows with the same label. Each is paired with the top ``n_negatives`` rows of other labels
    that score within ``percent_range`` of its score, inclusive: higher scores are likely false negatives, and lower
    ones are too easy. A positive with a negative score therefore gets no negatives.

    If fewer rows qualify, all are returned, and empty input gives an empty result. Rows with a null id, label or
    vector are dropped. Rows are deduplicated by id, keeping the smallest (label, vector). Shorter vectors are
    zero-padded. A score of 2^62 or more raises an error.
    """
    candidates = _prepare_labelled_vectors(candidates)
    anchors = _prepare_labelled_vectors(anchors)
    limits = f"{-SCORE_LIMIT}L AS floor", f"{SCORE_LIMIT}L AS ceiling"
    unbounded_bands = anchors.selectExpr(
        "vec_id AS anchor_id", "0L AS band_id", *limits
    )
    positives = _top_k_per_band(
        anchors, unbounded_bands, candidates, True, n_positives
    ).selectExpr("anchor_id", "vec_id AS band_id", "score AS positive_score")
    low, high = (
        f"cast(positive_score AS decimal(19)) * {percent} / 100"
        for percent in percent_range
    )
    bands = positives.selectExpr(
        "*", f"bigint(ceil({low})) AS floor", f"bigint(floor({high})) AS ceiling"
    )
    negatives = _top_k_per_band(
        anchors, bands.filter("floor <= ceiling"), candidates, False, n_negatives
    )
    return negatives.join(positives, ["anchor_id", "band_id"]).selectExpr(
        "anchor_id",
        "band_id AS positive_id",
        "place AS rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
