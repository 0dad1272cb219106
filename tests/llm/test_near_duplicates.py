import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from headpond.llm import jobs, lookups
from headpond.llm import near_duplicates as operator
from headpond.llm.shingles import (
    EMPTY_BIN,
    ShingleSets,
    similarity_component_roots,
    candidate_component_roots,
)
from tests.llm.corpus import (
    replace_random_words,
    make_dataframe,
    make_edge_case_docs,
    generate_text,
    collect_sorted_rows,
    split_words,
)


def brute_force(rows):
    def extract_shingles(text):
        words = split_words(text)
        return {
            tuple(words[start : start + 5])
            for start in range(max(1, len(words) - 4))
            if words
        }

    shingle_sets = {
        doc_id: extract_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    components, inverted_index = {
        doc_id: {doc_id} for doc_id in shingle_sets
    }, defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if (
                100 * overlap
                >= 75 * (len(shingles) + len(shingle_sets[other_id]) - overlap)
                and other_id not in components[doc_id]
            ):
                components |= dict.fromkeys(
                    merged := components[doc_id] | components[other_id], merged
                )
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    roots = {doc_id: min(component) for doc_id, component in components.items()}
    expected = [
        (
            doc_id,
            len(extract_shingles(text)),
            roots.get(doc_id),
            roots.get(doc_id) == doc_id,
        )
        for doc_id, text in rows
    ]
    return sorted(expected, key=repr)


def spy_on_tile_sizes(monkeypatch, func_name):
    """Patch the named function and return a list that records the tile sizes for each call."""
    sizes = []
    original_func = getattr(operator, func_name)

    def spy(df, tiles, similarity):
        sizes.append([row["count"] for row in tiles.groupBy("tile").count().collect()])
        return original_func(df, tiles, similarity)

    monkeypatch.setattr(operator, func_name, spy)
    return sizes


def make_form_text(seed, num_fields=10, num_choices=40):
    """Generate a synthetic form from a 200-word template, filling each field from a small set of values."""
    rng = random.Random(seed)
    words = generate_text(7, 200).split()
    for field in range(num_fields):
        words[10 + 19 * field] = f"value{field}x{rng.randrange(num_choices)}"
    return " ".join(words)


def test_matches_brute_force_with_edge_cases(spark, many_tasks):
    words = generate_text(1, 400).split()
    rows = [(i, " ".join(words[8 * i : 8 * i + 100])) for i in range(30)]
    at_threshold_words = generate_text(2, 44).split()
    rows += [
        (40, " ".join(at_threshold_words)),
        (41, " ".join(at_threshold_words[:34])),
    ]
    below_threshold_words = generate_text(3, 44).split()
    rows += [
        (42, " ".join(below_threshold_words)),
        (43, " ".join(below_threshold_words[:33])),
    ]
    rows += [
        (-5, "Three short WORDS"),
        (50, "three\tshort\nwords "),
        (51, "three short"),
        (52, "É"),
        (53, "é"),
    ]
    rows += [
        (60, "a " * 500),
        (61, "a " * 5),
        (62, "a " * 4),
        (63, replace_random_words(generate_text(-1, 60_000), 1, 900)),
        (64, ""),
    ]
    rows += [*make_edge_case_docs(), (None, "three short words")]
    assert collect_sorted_rows(
        operator.find_near_duplicates(make_dataframe(spark, rows))
    ) == brute_force(rows)


@pytest.mark.parametrize("mapped_shards", [lookups.MAX_MAPPED_SHARDS, 1])
def test_skewed_groups_match_brute_force_with_bounded_tiles(
    spark, many_tasks, monkeypatch, mapped_shards
):
    monkeypatch.setattr(lookups, "MAX_MAPPED_SHARDS", mapped_shards)
    base_text = generate_text(1, 150)
    passage = generate_text(2, 90)
    rows = [(i, generate_text(0, 80)) for i in range(500)]
    rows += [
        (1000 + i, replace_random_words(base_text, i, 1 + i % 6)) for i in range(400)
    ]
    rows += [
        (2000 + i, f"{passage} {generate_text(100 + i, 8 + i % 70)}")
        for i in range(600)
    ]
    screening_sizes = spy_on_tile_sizes(monkeypatch, "_screened")
    verification_sizes = spy_on_tile_sizes(monkeypatch, "_confirmed_links")
    monkeypatch.setattr(operator, "BLOCK_DOCS", 16)
    assert collect_sorted_rows(
        operator.find_near_duplicates(make_dataframe(spark, rows))
    ) == brute_force(rows)
    for tile_sizes in (screening_sizes, verification_sizes):
        assert len(tile_sizes) == 2 and all(
            max(sizes) < 64 and sum(sizes) < 25 * len(rows) for sizes in tile_sizes
        )


def test_templated_texts_are_fetched_only_for_candidate_matches(spark, monkeypatch):
    texts = [make_form_text(seed) for seed in range(8000)]
    # Each field appears in five shingles, so two forms are near-duplicates if and only if at least five fields match.
    field_values = np.unique(
        [text.split()[10::19] for text in texts], return_inverse=True
    )[1].reshape(len(texts), -1)
    expected = np.arange(len(texts))
    for doc_values in field_values:
        component_mask = np.isin(
            expected, expected[(field_values == doc_values).sum(axis=1) >= 5]
        )
        expected[component_mask] = expected[component_mask].min()
    verification_sizes = spy_on_tile_sizes(monkeypatch, "_confirmed_links")
    result_df = operator.find_near_duplicates(
        make_dataframe(spark, list(enumerate(texts)))
    )
    assert dict(collect_sorted_rows(result_df, "doc_id", "component_id")) == dict(
        enumerate(expected)
    )
    assert len(texts) - len(set(expected)) > 20 and sum(
        map(sum, verification_sizes)
    ) < len(texts)


@pytest.mark.parametrize("percent", [20, 75, 100])
def test_bitmap_filter_has_no_false_negatives_and_prunes_most_non_matches_across_widths(
    percent,
):
    words = generate_text(5, 1200).split()
    confusion_matrix = Counter()
    for size in [1, 2, 8, 9, 16, 17, 64, 65, 80, 300, 520]:
        threshold = size * percent // 100
        for overlap in {
            max(1, count)
            for count in (threshold // 2, threshold - 1, threshold, threshold + 1, size)
        }:
            shingle_sets = ShingleSets.from_arrow(
                pa.array([" ".join(words[: count + 4]) for count in (size, overlap)]), 5
            )
            bitmaps = shingle_sets.bitmaps().to_pylist()
            is_match = similarity_component_roots(shingle_sets.split(), percent)[1] == 0
            confusion_matrix[
                is_match,
                candidate_component_roots(
                    bitmaps, shingle_sets.sizes, np.arange(2), percent
                )[1]
                == 0,
            ] += 1
            assert candidate_component_roots(
                bitmaps, shingle_sets.sizes, np.zeros(2), percent
            ).tolist() == [0, 1]
    assert (
        confusion_matrix[True, False] == 0
        and confusion_matrix[True, True] > 10
        and confusion_matrix[False, False] > confusion_matrix[False, True]
    )


def test_document_in_many_large_groups_is_assigned_to_two_tiles(spark):
    docs_df = spark.range(8000).selectExpr(
        "id AS doc_id", "100L AS n_shingles", "32L AS blocks"
    )
    tiles = collect_sorted_rows(
        operator._build_initial_tiles(
            docs_df.selectExpr("*", "explode(sequence(0L, 29L)) AS group")
        )
    )
    assert Counter(doc_id for _, doc_id in tiles) == dict.fromkeys(range(8000), 2)
    assert max(Counter(tile for tile, _ in tiles).values()) < 2 * operator.BLOCK_DOCS


@pytest.mark.parametrize("length", [12, 40, 2000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(length):
    texts = []
    for seed in range(200):
        words = generate_text(seed, length + 4).split()
        texts += [" ".join(words), " ".join(words[length // 4 :])]
    sketches = ShingleSets.from_arrow(pa.array([*texts, "one"]), 5).sketches(128)
    jaccard_estimates = (sketches[:-1:2] == sketches[1::2]).mean(axis=1)
    assert (sketches != EMPTY_BIN).all()
    assert jaccard_estimates.mean() == pytest.approx(
        0.75, abs=0.01
    ) and jaccard_estimates.std() < 1.15 * np.sqrt(0.75 * 0.25 / 128)


def test_drop_near_duplicates_preserves_columns_and_deduplicates_identical_rows(spark):
    docs_df = make_dataframe(
        spark, [(1, "a b"), (1, "a b"), (2, "A B"), (3, None), (None, "a b")]
    )
    deduped_df = operator.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_sorted_rows(
        deduped_df, "doc_id"
    ) == [(1,), (3,), (None,)]


def test_empty_table(spark):
    assert (
        collect_sorted_rows(operator.find_near_duplicates(make_dataframe(spark, [])))
        == []
    )


def test_job_matches_brute_force(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = brute_force([(doc["doc_id"], doc["text"]) for doc in docs])
    assert (
        collect_sorted_rows(jobs.find_near_duplicate_groups(spark, sample_dir))
        == expected
    )
