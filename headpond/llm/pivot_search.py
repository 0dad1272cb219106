"""Exact top-k inner product search using a pivot-distance index (iDistance; Jagadish et al., 2005).

Vectors are keyed by their nearest pivot and distance from it, then partitioned into pages in key order. The
triangle inequality gives an upper bound on the scores in each annulus around a pivot. A query first searches the
page for its own key, then only pages with an annulus whose bound is at least its k-th score. Within a page,
annuli are scanned in descending order of bound until none can change the result.

Queries are shuffled to pages, so there may be any number of both. Each page is one row of packed integers.
After the initial page search, nearby queries are packed into blocks, each sent to every page any member needs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from headpond.kernels.batches import concat_ranges, starts
from headpond.llm.arrays import differs_from_previous, groups, splitmix64
from headpond.llm.columns import limit_arrow_batch_size, sample_by_hash
from headpond.llm.vectors import (
    SCORE_LIMIT,
    inner_products,
    l2_norms,
    matrix,
    pack_integers,
    unpacked,
)
from headpond.operators.salting import skew_safe_join
from headpond.session import materialize, stage_to_parquet, task_count

ANNULI_PER_PIVOT = 16
VECTORS_PER_PIVOT = 1024
MAX_PIVOTS = 1024
PIVOT_FIT_ITERATIONS = 8
PAGE_COMPONENTS = 2**20
MIN_PAGE_VECTORS = 64
VECTORS_PER_CHUNK = 256
QUERIES_PER_LANE = 4096
ROWS_PER_SLICE = 128
SCORE_SENTINEL = -SCORE_LIMIT
PAGE_SCHEMA = pa.schema(
    {"page": pa.int64(), "ids": pa.binary(), "vectors": pa.binary()}
    | dict.fromkeys(("number", "size"), pa.list_(pa.int64()))
    | dict.fromkeys(("inner", "outer", "longest"), pa.list_(pa.float64()))
)
QUERY_BLOCK_SCHEMA = pa.schema(
    dict.fromkeys(("ids", "vectors", "floors"), pa.binary())
    | dict.fromkeys(("visitor", "query_count", "pairs_in_reach"), pa.int64())
    | {"pages": pa.list_(pa.int64())}
)
SEARCH_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(("query_id", "vec_id", "score"), pa.int64())
)


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        (
            l2_norms(points)[:, None] ** 2
            - 2 * points @ pivots.T
            + l2_norms(pivots) ** 2
        ).clip(min=0)
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, ROWS_PER_SLICE)
        for batch in batches
        for offset in range(0, len(batch), ROWS_PER_SLICE)
    )


class Pivots(NamedTuple):
    """Pivot points and the radii that separate consecutive annuli."""

    points: np.ndarray
    radii: np.ndarray

    @classmethod
    def fitted(cls, sample: np.ndarray, count: int) -> Pivots:
        """Fit pivots as k-means centroids. The choice of pivots affects search speed, but not results."""
        points = np.unique(sample[:count], axis=0).astype(float)
        for _ in range(PIVOT_FIT_ITERATIONS):
            nearest = _pivot_distances(sample, points).argmin(axis=1)
            points = np.array(
                [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
            )
        quantiles = np.arange(1, ANNULI_PER_PIVOT) / ANNULI_PER_PIVOT
        return cls(
            points, np.quantile(_pivot_distances(sample, points).min(axis=1), quantiles)
        )

    def matrix(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return matrix(column, self.points.shape[1])

    def unpacked(self, packed: pa.ChunkedArray) -> np.ndarray:
        return unpacked(packed).reshape(-1, self.points.shape[1])

    def keys(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's annulus id (ordered by pivot, then radius) and its distance to the nearest pivot."""
        distances = _pivot_distances(vectors, self.points)
        min_distances = distances.min(axis=1)
        return (
            distances.argmin(axis=1) * ANNULI_PER_PIVOT
            + np.searchsorted(self.radii, min_distances),
            min_distances,
        )

    def bounds(self, queries: np.ndarray, annuli: AnnulusStats) -> np.ndarray:
        """Return an upper bound on the score for each query and annulus, allowing for rounding errors."""
        pivot_ids = annuli.number // ANNULI_PER_PIVOT
        query_norms = l2_norms(queries)[:, None]
        distances = _pivot_distances(queries, self.points)[:, pivot_ids]
        gap = np.maximum(annuli.inner - distances, distances - annuli.outer).clip(min=0)
        distance_bound = (query_norms**2 + annuli.longest**2 - gap**2) / 2
        pivot_bound = (queries @ self.points.T)[
            :, pivot_ids
        ] + query_norms * annuli.outer
        tolerance = (
            1e-6
            * (query_norms + annuli.longest + l2_norms(self.points)[pivot_ids]) ** 2
        )
        return (
            np.minimum(
                np.minimum(distance_bound, pivot_bound), query_norms * annuli.longest
            )
            + tolerance
        )


class AnnulusStats(NamedTuple):
    """Statistics per set of vectors: annulus id, vector count, minimum and maximum pivot distance, and maximum norm."""

    number: np.ndarray
    size: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray


class QueryBatch(NamedTuple):
    """Queries within a task, each with a minimum score threshold for candidates (``floors``)."""

    ids: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray

    def take(self, places: np.ndarray) -> QueryBatch:
        return QueryBatch(*(column[places] for column in self))


class PivotIndex(NamedTuple):
    """The index ``pages``, one row each, and a directory of at most 16,384 annuli."""

    pages: DataFrame
    pivots: Pivots
    annuli: AnnulusStats
    page_size: int


def _pack_page(pivots: Pivots, entries: pa.Table) -> pa.Table:
    """Pack a page's entries into one row in key order, with :class:`AnnulusStats` for each search chunk."""
    entries = entries.sort_by([("annulus", "ascending"), ("distance", "ascending")])
    ids, annulus, distance, norms = (
        entries[name].to_numpy() for name in ("vec_id", "annulus", "distance", "length")
    )
    chunk_starts = np.flatnonzero(
        differs_from_previous(annulus)
        | (np.arange(len(entries)) % VECTORS_PER_CHUNK == 0)
    )
    chunk_ends = np.append(chunk_starts[1:], len(entries))
    max_norms = np.maximum.reduceat(norms, chunk_starts)
    chunk_stats = AnnulusStats(
        annulus[chunk_starts],
        chunk_ends - chunk_starts,
        distance[chunk_starts],
        distance[chunk_ends - 1],
        max_norms,
    )
    page = {
        "page": entries["page"][0].as_py(),
        "ids": pack_integers(ids),
        "vectors": pack_integers(pivots.matrix(entries["vector"])),
    }
    return pa.Table.from_pylist([page | chunk_stats._asdict()], PAGE_SCHEMA)


def build_index(vectors: DataFrame, sample_size: int = 8192) -> PivotIndex:
    """Index all of ``vectors`` (vec_id, vector), with pivots fitted to at most ``sample_size`` of them.

    Duplicate rows are indexed once. Shorter vectors are zero-padded.
    """
    spark = vectors.sparkSession
    limit_arrow_batch_size(spark)
    vectors = stage_to_parquet(vectors.select("vec_id", "vector").distinct())
    count, dim = vectors.selectExpr(
        "count(*)", "greatest(1, max(size(vector)))"
    ).first()
    sampled_rows = sample_by_hash(
        vectors, min(sample_size, math.ceil(4 * PAGE_COMPONENTS / dim)), "vec_id"
    )
    sample = (
        matrix(sampled_rows.toArrow()["vector"], dim) if count else np.zeros((1, dim))
    )
    pivots = Pivots.fitted(sample, min(MAX_PIVOTS, count // VECTORS_PER_PIVOT + 4))

    def add_index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            points = pivots.matrix(batch["vector"])
            columns = [*batch.columns, *pivots.keys(points), l2_norms(points)]
            yield pa.record_batch(
                columns, ["vec_id", "vector", "annulus", "distance", "length"]
            )

    schema = "vec_id bigint, vector array<bigint>, annulus bigint, distance double, length double"
    keyed_vectors = stage_to_parquet(vectors.mapInArrow(add_index_keys, schema))
    annulus_stats = keyed_vectors.groupBy("annulus").agg(
        F.count("*"), F.min("distance"), F.max("distance"), F.max("length")
    )
    annuli = AnnulusStats(
        *(
            column.to_numpy()
            for column in annulus_stats.toArrow().sort_by("annulus").columns
        )
    )
    page_size = math.ceil(
        min(PAGE_COMPONENTS / dim, max(MIN_PAGE_VECTORS, count / task_count(spark)))
    )
    # Hash-distribute each annulus over the pages it spans, so even identical vectors cannot cause skew.
    directory = pa.table(
        {
            "annulus": annuli.number,
            "first": starts(annuli.size)[:-1],
            "size": annuli.size,
        }
    )
    with_offsets = keyed_vectors.join(
        F.broadcast(spark.createDataFrame(directory)), "annulus"
    )
    page_expr = f"(first + pmod(xxhash64(vec_id), size)) div {page_size} AS page"
    by_page = with_offsets.selectExpr("* EXCEPT (first, size)", page_expr).groupBy(
        "page"
    )
    pages = by_page.applyInArrow(
        lambda entries: _pack_page(pivots, entries), from_arrow_schema(PAGE_SCHEMA)
    )
    # A checkpoint is read row by row, whereas a Parquet scan would decode thousands of pages at once.
    return PivotIndex(materialize(pages), pivots, annuli, page_size)


def _search_page(
    pivots: Pivots, queries: QueryBatch, page: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scores and ids of each query's top k entries in a page that meet its score threshold."""
    best_scores = np.full((len(queries.ids), k), SCORE_SENTINEL)
    best_ids = np.zeros((len(queries.ids), k), np.int64)
    if not len(queries.ids) or not len(page):
        return best_scores, best_ids
    ids = unpacked(page["ids"])
    page_vectors = pivots.unpacked(page["vectors"])
    thresholds = queries.floors.copy()
    chunk_stats = AnnulusStats(
        *(page[name][0].values.to_numpy() for name in AnnulusStats._fields)
    )
    bounds = pivots.bounds(queries.vectors, chunk_stats)
    chunk_starts = starts(chunk_stats.size)
    for chunk in np.argsort(-bounds.max(axis=0)):
        if bounds[:, chunk].max() < thresholds.min():
            break
        rows = np.flatnonzero(bounds[:, chunk] >= thresholds)
        chunk_slice = slice(*chunk_starts[chunk : chunk + 2])
        if not len(rows):
            continue
        is_not_self = queries.ids[rows, None] != ids[chunk_slice]
        scores = inner_products(
            queries.vectors[rows], page_vectors[chunk_slice], is_not_self
        )
        scores[(scores < thresholds[rows, None]) | ~is_not_self] = SCORE_SENTINEL
        has_candidates = (scores > SCORE_SENTINEL).any(axis=1)
        rows, scores = rows[has_candidates], scores[has_candidates]
        candidate_ids = np.hstack(
            [best_ids[rows], np.broadcast_to(ids[chunk_slice], scores.shape)]
        )
        scores = np.hstack([best_scores[rows], scores])
        order = np.lexsort((candidate_ids, -scores))[:, :k]
        best_scores[rows], best_ids[rows] = (
            np.take_along_axis(values, order, 1) for values in (scores, candidate_ids)
        )
        thresholds[rows] = np.maximum(thresholds[rows], best_scores[rows, -1])
    return best_scores, best_ids


def _map_pages(
    index: PivotIndex, probes: DataFrame, search_fn: Callable, schema: pa.Schema
) -> DataFrame:
    """Call ``search_fn`` on each page and its ``probes`` (page, visitor, query_count), salted into bounded-size lanes."""
    lane_counts = probes.groupBy("page").agg(
        F.expr(f"ceil(sum(query_count) / {QUERIES_PER_LANE}) AS lanes")
    )

    def group_by_lane(rows: DataFrame, lane_expr: str) -> GroupedData:
        salted = skew_safe_join(rows, lane_counts, ["page"]).selectExpr(
            "* EXCEPT (lanes)", f"{lane_expr} AS lane"
        )
        # These partitions are small but compute-intensive, so the shuffle must not be coalesced.
        return salted.repartition(
            task_count(rows.sparkSession), "page", "lane"
        ).groupBy("page", "lane")

    salted_probes = group_by_lane(probes, "pmod(xxhash64(visitor), lanes)")
    replicated_pages = group_by_lane(index.pages, "explode(sequence(0, lanes - 1))")
    return salted_probes.cogroup(replicated_pages).applyInArrow(
        search_fn, from_arrow_schema(schema)
    )


def _build_query_blocks(index: PivotIndex, queries: DataFrame, k: int) -> DataFrame:
    """Pack nearby queries into blocks, with score thresholds from their initial page and the ``pages`` left after pruning."""
    _, pivots, annuli, page_size = index
    annulus_offsets = starts(annuli.size)
    first_pages = annulus_offsets[:-1] // page_size
    page_counts = (annulus_offsets[1:] - 1) // page_size - first_pages + 1

    def assign_initial_page(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            annulus_indices = np.searchsorted(
                annuli.number, pivots.keys(pivots.matrix(batch["vector"]))[0]
            )
            hashes = (
                splitmix64(batch["visitor"].to_numpy().view(np.uint64)) >> 1
            ).view(np.int64)
            positions = (
                annulus_offsets[annulus_indices]
                + hashes % np.append(annuli.size, 1)[annulus_indices]
            )
            yield batch.append_column("page", pa.array(positions // page_size))

    def pack_block(query_batch: QueryBatch) -> dict:
        is_candidate = (
            pivots.bounds(query_batch.vectors, annuli) >= query_batch.floors[:, None]
        )
        needs_scan = is_candidate.any(axis=0)
        return {
            name: pack_integers(values)
            for name, values in query_batch._asdict().items()
        } | {
            "visitor": query_batch.ids.min(),
            "query_count": len(query_batch.ids),
            "pairs_in_reach": is_candidate.sum(axis=0) @ annuli.size,
            "pages": np.unique(
                concat_ranges(first_pages[needs_scan], page_counts[needs_scan])
            ),
        }

    def probe_initial_page(lane: pa.Table, page: pa.Table) -> pa.Table:
        lane = lane.sort_by("visitor")
        query_batch = QueryBatch(
            lane["visitor"].to_numpy(),
            pivots.matrix(lane["vector"]),
            np.full(len(lane), SCORE_SENTINEL),
        )
        query_batch = query_batch._replace(
            floors=_search_page(pivots, query_batch, page, k)[0][:, -1]
        )
        blocks = [
            pack_block(query_batch.take(indices[offset : offset + ROWS_PER_SLICE]))
            for _, indices in groups(
                pivots.keys(query_batch.vectors)[0] // ANNULI_PER_PIVOT
            )
            for offset in range(0, len(indices), ROWS_PER_SLICE)
        ]
        return pa.Table.from_pylist(blocks, QUERY_BLOCK_SCHEMA)

    distinct_queries = queries.selectExpr("vec_id AS visitor", "vector").distinct()
    probes = stage_to_parquet(
        distinct_queries.mapInArrow(
            assign_initial_page, "visitor bigint, vector array<bigint>, page bigint"
        )
    )
    return stage_to_parquet(
        _map_pages(
            index,
            probes.withColumn("query_count", F.lit(1)),
            probe_initial_page,
            QUERY_BLOCK_SCHEMA,
        )
    )


def estimate_scan_fraction(index: PivotIndex, queries: DataFrame, k: int) -> float:
    """Return the fraction of query-entry pairs not pruned after each query's initial page, or 0 if there are no pairs.

    This searches one page per query and estimates how close :func:`top_k` will come to a brute-force scan.
    """
    fraction_expr = f"coalesce(try_divide(sum(double(pairs_in_reach)), sum(query_count) * {index.annuli.size.sum()}D), 0D)"
    return _build_query_blocks(index, queries, k).selectExpr(fraction_expr).first()[0]


def top_k(index: PivotIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return the k highest inner products for each of ``queries`` (vec_id, vector) as query_id, rank, vec_id and score.

    The entry with the query's own id is excluded. Ties go to the smaller id, and if there are fewer than k
    candidates, all are returned. Queries are deduplicated. A score of 2^62 or more raises an error.
    """
    pivots = index.pivots

    def search_blocks(blocks: pa.Table, page: pa.Table) -> pa.Table:
        query_batch = QueryBatch(
            unpacked(blocks["ids"]),
            pivots.unpacked(blocks["vectors"]),
            unpacked(blocks["floors"]),
        )
        scores, ids = _search_page(pivots, query_batch, page, k)
        hits = np.nonzero(scores > SCORE_SENTINEL)
        return pa.table(
            [query_batch.ids[hits[0]], ids[hits], scores[hits]],
            schema=SEARCH_RESULT_SCHEMA,
        )

    probes = _build_query_blocks(index, queries, k).selectExpr(
        "* EXCEPT (pages)", "explode(pages) AS page"
    )
    candidates = _map_pages(index, probes, search_blocks, SEARCH_RESULT_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
