import math
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headpond.llm import hard_negatives, jobs
from headpond.llm.hard_negatives import (
    ScoreBands,
    VectorRows,
    CandidateShard,
    spherical_kmeans,
)
from headpond.llm.jobs_sql import HARD_NEGATIVES_SQL
from tests.llm.corpus import make_dataframe, collect_sorted_rows, run_duckdb_query

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "label": pa.int32(), "embedding": pa.list_(pa.float64())}
)
VECTORS = st.lists(
    st.lists(st.integers(-9, 9), min_size=3, max_size=3), min_size=1, max_size=12
).map(np.array)


def make_clustered_vectors(count, centres=6, noise=0.5):
    rng = np.random.default_rng(0)
    return rng.normal(size=(centres, 8))[
        np.arange(count) % centres
    ] + noise * rng.normal(size=(count, 8))


def brute_force(rows):
    vectors = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in rows
    }
    expected = []
    for anchor_id, (label, anchor) in (
        (n, row) for n, row in vectors.items() if n % 7 == 0
    ):
        scores = {
            n: sum(map(mul, anchor, vector))
            for n, (_, vector) in vectors.items()
            if n != anchor_id
        }
        ranked_ids = sorted(scores, key=lambda n: (-scores[n], n))
        negative_ids = [n for n in ranked_ids if vectors[n][0] != label]
        for positive_id in [n for n in ranked_ids if vectors[n][0] == label][:5]:
            hard_negative_ids = [
                n
                for n in negative_ids
                if 30 * scores[positive_id]
                <= 100 * scores[n]
                <= 90 * scores[positive_id]
            ]
            expected += [
                (anchor_id, positive_id, rank, n, scores[positive_id], scores[n])
                for rank, n in enumerate(hard_negative_ids[:10], 1)
            ]
    return sorted(expected, key=repr)


def mine_triples(spark, rows):
    return collect_sorted_rows(
        jobs.build_training_triples(
            make_dataframe(spark, rows, EMBEDDINGS_SCHEMA), anchor_step=7
        )
    )


def test_sharded_search_matches_brute_force_with_duplicate_vectors_and_edge_cases(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(hard_negatives, "SHARD_COMPONENTS", 32 * 100)
    monkeypatch.setattr(hard_negatives, "LANE_COMPONENTS", 32 * 50)
    monkeypatch.setattr(hard_negatives, "WAVE_GROWTH", 2)
    rows = [
        (n, min(n % 9, 4), vector)
        for n, vector in enumerate(make_clustered_vectors(500).tolist())
    ]
    rows += [
        (1000 + n, n % 2, [x * (0.5 if n % 2 else 1) for x in rows[0][2]])
        for n in range(250)
    ]
    rows += [
        (-7, 0, [0.0] * 8),
        (-14, 1, []),
        (-21, 2, [1.0, -1.0]),
        (-28, 77, rows[3][2]),
        rows[7],
    ]
    rows += [(-70, 88, rows[1][2]), (-71, 88, [-x for x in rows[1][2]])]
    invalid_rows = [
        (-35, 0, None),
        (-42, 0, [1.0, None]),
        (-49, 0, [math.nan]),
        (-56, 0, [-math.inf]),
    ]
    invalid_rows += [
        (-63, None, rows[0][2]),
        (None, 0, rows[0][2]),
        (14, 99, rows[0][2]),
    ]
    expected = brute_force(rows)
    assert mine_triples(spark, rows + invalid_rows) == expected
    assert {-7, -14, -21} <= (anchor_ids := {row[0] for row in expected}) and not {
        -28,
        -70,
    } & anchor_ids


def test_score_range_is_inclusive_and_exact_beyond_float_precision(spark):
    candidate_specs = [(1, 0, 100), (2, 1, 91), (3, 1, 90), (4, 1, 30), (5, 1, 29)]
    rows = [(0, 0, [2.0**22 + 1 / 256, 1 / 256])] + [
        (n, label, [percent * 2.0**15, 0.0]) for n, label, percent in candidate_specs
    ]
    rows += [(6, 1, [90 * 2.0**15, 1 / 256]), (8, 1, [30 * 2.0**15, -1 / 256])]
    assert mine_triples(spark, rows) == brute_force(rows) and [
        row[3] for row in brute_force(rows)
    ] == [3, 4]


@pytest.mark.parametrize("labels", [[], [0], [0, 0], [0, 1]])
def test_returns_no_triples_for_too_few_rows(spark, labels):
    assert (
        mine_triples(spark, [(n, label, [1.0, 0.5]) for n, label in enumerate(labels)])
        == []
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(VECTORS, VECTORS)
def test_member_scores_do_not_exceed_cluster_upper_bound(members, candidates):
    ids = np.arange(len(candidates))
    order, bounds = CandidateShard(VectorRows(ids, ids, candidates)).shared_list(
        members
    )
    assert (np.diff(bounds) <= 0).all()
    assert (
        members @ candidates[order].T
        <= np.linalg.norm(members, axis=1)[:, None] * bounds
    ).all()


def test_search_terminates_early_with_exact_top_k_on_clustered_vectors():
    ids = np.arange(20_000)
    rows = VectorRows(
        ids,
        0 * ids,
        np.floor(256 * make_clustered_vectors(len(ids), centres=15, noise=0.1)).astype(
            np.int64
        ),
    )
    shard = CandidateShard(rows)
    anchors = rows.take(ids[:400])
    cluster_ids = spherical_kmeans(anchors.vectors)
    for members in (
        anchors.take(np.flatnonzero(cluster_ids == cluster_id))
        for cluster_id in np.unique(cluster_ids)
    ):
        limits = np.full(len(members.ids), 2**62)
        _, scores, _ = shard.walk(
            members, ScoreBands(-limits, limits, np.arange(len(limits) + 1)), True, 5
        )
        all_scores = np.where(
            members.ids[:, None] == ids, -(2**62), members.vectors @ rows.vectors.T
        )
        assert (scores.reshape(-1, 5) == np.sort(all_scores)[:, :-6:-1]).all()
    assert shard.scored < 0.2 * len(anchors.ids) * len(ids)


def test_job_matches_reference_sql(spark, sample_dir):
    assert collect_sorted_rows(
        jobs.build_hard_negatives(spark, sample_dir)
    ) == run_duckdb_query(HARD_NEGATIVES_SQL, sample_dir, "embeddings")
