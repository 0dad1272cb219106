import math
from operator import mul

import numpy as np
import pyarrow as pa
import pytest

from headpond.llm import jobs, pivot_search
from headpond.llm.jobs_sql import NEAREST_VECTORS_SQL
from headpond.llm.vectors import pack_integers, quantise_embeddings, unpacked
from tests.llm.corpus import make_dataframe, collect_sorted_rows, run_duckdb_query

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(4, 8))
    return list(
        enumerate(
            (
                centroids[np.arange(count) % 4] + 0.05 * rng.normal(size=(count, 8))
            ).tolist()
        )
    )


def brute_force(rows, k):
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    expected = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 7 == 0):
        scored = [
            (-sum(map(mul, vectors[query_id], vector)), n)
            for n, vector in vectors.items()
            if n != query_id
        ]
        expected += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(expected, key=repr)


def search(spark, rows, k):
    vectors = quantise_embeddings(make_dataframe(spark, rows, EMBEDDINGS_SCHEMA))
    return collect_sorted_rows(
        pivot_search.top_k(
            pivot_search.build_index(vectors), vectors.filter("vec_id % 7 = 0"), k
        )
    )


def test_matches_brute_force_with_many_ties_and_edge_case_rows(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(pivot_search, "PAGE_COMPONENTS", 800)
    monkeypatch.setattr(pivot_search, "QUERIES_PER_LANE", 20)
    rows = make_clustered_vectors(600)
    rows += [(1000 + i, rows[0][1]) for i in range(300)]
    rows += [
        (-7, [0.0] * 8),
        (-14, []),
        (-21, [1.0, -1.0]),
        (-28, [-3 * x for x in rows[1][1]]),
        rows[7],
    ]
    invalid_rows = [
        (-35, None),
        (-42, [1.0, None]),
        (-49, [math.nan]),
        (-56, [math.inf]),
        (None, [1.0]),
    ]
    assert search(spark, rows + invalid_rows, 5) == brute_force(rows, 5)


def test_scores_are_exact_beyond_float_precision(spark):
    rows = [(vec_id, [2.0**21 + 1 / 256, vec_id / 256]) for vec_id in range(20)]
    assert search(spark, rows, 3) == brute_force(rows, 3)


def test_accepts_large_norm_vectors_unless_scores_overflow(spark):
    rows = [(0, [1.0, 1.0]), (7, [9e6, 0.0]), (2, [1.0, 0.5])]
    assert search(spark, rows, 5) == brute_force(rows, 5)
    with pytest.raises(Exception, match="does not fit"):
        search(spark, [*rows, (3, [1e30, 0.0])], 5)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, count):
    assert search(spark, make_clustered_vectors(count), 5) == brute_force(
        make_clustered_vectors(count), 5
    )


def test_bounds_prune_other_clusters(spark):
    rows = make_clustered_vectors(800)
    index = pivot_search.build_index(
        quantise_embeddings(make_dataframe(spark, rows, EMBEDDINGS_SCHEMA))
    )
    vectors = np.floor(256 * np.array([vector for _, vector in rows]))
    score_thresholds = np.sort(vectors @ vectors.T)[:, -6]
    candidate_mask = (
        index.pivots.bounds(vectors, index.annuli) >= score_thresholds[:, None]
    )
    assert (candidate_mask @ index.annuli.size).mean() < 0.5 * len(rows)


@pytest.mark.parametrize(
    ("values", "size"),
    [
        ([], 1),
        ([-128, 127], 1),
        ([128], 2),
        ([-129], 2),
        ([2**15], 4),
        ([-(2**31) - 1], 8),
        ([-(2**63), 2**63 - 1], 8),
    ],
)
def test_packed_integers_use_minimal_width_and_round_trip(values, size):
    packed = pack_integers(np.array(values, np.int64))
    assert len(packed) == 1 + size * len(values)
    assert unpacked(
        pa.array([packed, pack_integers(np.array([7])), packed])
    ).tolist() == [*values, 7, *values]


def test_query_blocks_are_routed_to_pages_in_their_cluster(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "PAGE_COMPONENTS", 1600)
    vectors = quantise_embeddings(
        make_dataframe(spark, make_clustered_vectors(4000), EMBEDDINGS_SCHEMA)
    )
    index = pivot_search.build_index(vectors)
    blocks = pivot_search._build_query_blocks(index, vectors, 5).toArrow()
    assert (
        sorted(unpacked(blocks["ids"]))
        == sorted(unpacked(index.pages.toArrow()["ids"]))
        == list(range(4000))
    )
    assert index.pages.count() == 20 and len(blocks) < 60
    assert np.mean([len(pages) for pages in blocks["pages"]]) < 10
    assert 0 < pivot_search.estimate_scan_fraction(index, vectors, 5) < 0.5


def test_empty_index_returns_no_results(spark):
    index = pivot_search.build_index(
        quantise_embeddings(make_dataframe(spark, [], EMBEDDINGS_SCHEMA))
    )
    queries = quantise_embeddings(
        make_dataframe(spark, make_clustered_vectors(9), EMBEDDINGS_SCHEMA)
    )
    assert collect_sorted_rows(pivot_search.top_k(index, queries, 5)) == []
    assert pivot_search.estimate_scan_fraction(index, queries, 5) == 0


def test_job_matches_reference_sql(spark, sample_dir):
    assert collect_sorted_rows(
        jobs.find_nearest_vectors(spark, sample_dir)
    ) == run_duckdb_query(NEAREST_VECTORS_SQL, sample_dir, "embeddings")
