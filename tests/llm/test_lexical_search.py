import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headpond.llm import jobs, lexical_search
from headpond.llm.jobs_sql import TOP_DOCUMENTS_SQL
from headpond.llm.lexical_search import (
    Bm25,
    build_automaton,
    count_terms,
    rank_documents,
)
from tests.llm.corpus import (
    ASCII_LOWERCASE_TABLE,
    make_dataframe,
    make_edge_case_docs,
    generate_text,
    collect_sorted_rows,
    run_duckdb_query,
)

ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
TEXTS = st.text("aAb1É é_\n\0 日😀", max_size=30)


def extract_terms(text):
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )


def brute_force(docs, items, k, k1=20, b=50):
    doc_terms = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    terms_by_item = defaultdict(set)
    total_terms = sum(terms.total() for _, terms in doc_terms)
    doc_freq = Counter(term for _, terms in doc_terms for term in terms)
    for item_id, text in items:
        terms_by_item[item_id].update(extract_terms(text))

    def bm25_score(query_terms, tf):
        length_norm = 100 - b + b * tf.total() * len(doc_terms) // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in query_terms & tf.keys()
        )

    expected = []
    for item_id, query_terms in terms_by_item.items():
        ranked = sorted(
            (-bm25_score(query_terms, tf), doc_id)
            for doc_id, tf in doc_terms
            if doc_id is not None
        )[:k]
        expected += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked, 1)
            if neg_score
        ]
    return sorted(expected, key=repr)


@pytest.fixture(scope="module")
def tables():
    docs = [
        (n, f"The {generate_text(n, 5 + n % 80)}, the end") for n in range(200)
    ] + make_edge_case_docs()
    docs += [(1000 - n, f"the {generate_text(3, 8)}") for n in range(100)]
    items = [
        (n, f"THE {generate_text(n, 12)} {generate_text(n, 3)}") for n in range(12)
    ]
    items += [
        (20, None),
        (21, ""),
        (22, "?!"),
        (23, "unheard"),
        (24, "ÀB c, 日本語 àb"),
        (25, "x" * 100_000),
    ]
    items += [
        (26, generate_text(-1, 5000)),
        (27, generate_text(-2, 30)),
        (28, generate_text(-3, 30)),
        (None, "end"),
        (1, "end"),
        items[2],
    ]
    return docs, items


def test_matches_brute_force_with_many_ties_and_edge_cases(
    spark, tables, many_tasks, monkeypatch
):
    monkeypatch.setattr(lexical_search, "STEP_SCORES", 500)
    docs, items = tables
    assert collect_sorted_rows(
        rank_documents(
            make_dataframe(spark, docs), make_dataframe(spark, items, ITEMS_SCHEMA)
        )
    ) == brute_force(docs, items, 50)


def test_batches_items_over_broadcast_limit_with_custom_bm25_params(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(lexical_search, "MAX_ITEM_TERMS", 60)
    batch_sizes, original_build = [], build_automaton
    monkeypatch.setattr(
        lexical_search,
        "build_automaton",
        lambda terms: batch_sizes.append(len(terms)) or original_build(terms),
    )
    docs, items = tables[0], tables[1][:8]
    ranked_df = rank_documents(
        make_dataframe(spark, docs),
        make_dataframe(spark, items, ITEMS_SCHEMA),
        3,
        Bm25(12, 75),
    )
    assert (
        collect_sorted_rows(ranked_df) == brute_force(docs, items, 3, 12, 75)
        and len(batch_sizes) > 1
        and max(batch_sizes) <= 60
    )


@pytest.mark.parametrize(
    "docs, items",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "-")], [(1, "a")])],
)
def test_returns_no_rows_for_tables_without_terms(spark, docs, items):
    ranked_df = rank_documents(
        make_dataframe(spark, docs), make_dataframe(spark, items, ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(ranked_df) == []
    assert ranked_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=6), TEXTS)
def test_automaton_counts_whole_terms_only(texts, item):
    terms = sorted({"a", "ab", "é", *extract_terms(item)})
    count_rows = pa.table(
        count_terms(build_automaton(terms), pa.array(texts))
    ).to_pylist()
    for text, row in zip(texts, count_rows, strict=True):
        assert row["length"] == len(extract_terms(text))
        actual = {
            terms[term_id]: count for term_id, count in zip(row["terms"], row["counts"])
        }
        assert actual == Counter(term for term in extract_terms(text) if term in terms)


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(TOP_DOCUMENTS_SQL, sample_dir, "documents", "benchmark")
    assert (
        collect_sorted_rows(jobs.retrieve_top_documents(spark, sample_dir))
        == expected
        != []
    )
