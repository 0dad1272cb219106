import re

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from headpond.llm import decontamination, jobs
from headpond.llm.tiling import greedy_string_tiling
from tests.llm.corpus import (
    make_dataframe,
    make_edge_case_docs,
    generate_text,
    collect_sorted_rows,
)

ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def brute_force_tiles(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(pattern_start, text_start):
        pairs = enumerate(
            zip(pattern[pattern_start:] + [object()], text[text_start:] + [object()])
        )
        return next(
            offset
            for offset, (pattern_token, text_token) in pairs
            if pattern_token != text_token
        )

    while True:
        starts = [
            (i, j)
            for i, pattern_token in enumerate(pattern)
            for j, text_token in enumerate(text)
            if pattern_token == text_token
        ]
        pattern_start, text_start = max(
            starts, key=lambda pair: match_length(*pair), default=(0, 0)
        )
        if (size := match_length(pattern_start, text_start)) < min_match:
            return tiles
        tiles.append((pattern_start, text_start, size))
        (
            pattern[pattern_start : pattern_start + size],
            text[text_start : text_start + size],
        ) = [object()] * size, [object()] * size


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.lists(st.integers(0, 2), max_size=60),
    st.integers(1, 5),
)
def test_tiles_match_brute_force(pattern, text, min_match):
    assert greedy_string_tiling(pattern, text, min_match) == brute_force_tiles(
        pattern, text, min_match
    )


def test_pairs_match_brute_force_with_reordered_passages_and_edge_cases(
    spark, many_tasks
):
    words = generate_text(11, 40).split()
    filler = generate_text(12, 30)

    def excerpt(start, end):
        return " ".join(words[start:end])

    items = [
        (1, excerpt(0, 40)),
        (1, excerpt(0, 40)),
        (None, generate_text(13, 10)),
        (3, None),
        (4, ""),
        (5, excerpt(0, 4)),
    ]
    items += [(6, f"{generate_text(14, 6)} " * 3), (7, "Größe straße über naïve café")]
    docs = [
        (1, f"{filler} {excerpt(0, 40)}"),
        (
            2,
            f"{excerpt(30, 40)} {filler} {excerpt(0, 12)}.\n{filler} {excerpt(14, 22)}",
        ),
        (3, "!! “".join(words).upper()),
        (4, excerpt(0, 20)),
        (5, excerpt(0, 19)),
        (6, f"{excerpt(0, 10)} {filler} " * 5),
        (7, " ".join(reversed(words))),
        (8, f"{generate_text(14, 6)} {filler} {generate_text(13, 10)}"),
        (9, "GRÖSSE STRASSE ÜBER NAÏVE CAFÉ"),
    ]
    expected = []
    for item_id, item_text in set(items):
        for doc_id, text in docs:
            pattern = re.findall(r"\w+", (item_text or "").casefold())
            tiles = brute_force_tiles(
                pattern, re.findall(r"\w+", text.casefold()), min(5, len(pattern) or 1)
            )
            if (
                tiles
                and (coverage := sum(tile[2] for tile in tiles) / len(pattern)) >= 0.5
            ):
                expected.append(
                    (
                        doc_id,
                        item_id,
                        coverage,
                        [dict(zip(decontamination.TILE_FIELDS, t)) for t in tiles],
                    )
                )
    docs_df = make_dataframe(
        spark, [*docs, docs[0], (None, excerpt(0, 40)), *make_edge_case_docs()]
    )
    assert collect_sorted_rows(
        decontamination.find_contaminated_pairs(
            docs_df, make_dataframe(spark, items, ITEMS_SCHEMA)
        )
    ) == sorted(expected, key=repr)
    assert {row[0] for row in expected} == {1, 2, 3, 4, 5, 6, 8, 9}
    assert {row[0] for row in expected if row[1] != 5} == {1, 2, 3, 4, 8, 9}


def test_detects_short_items_and_cjk_text(spark):
    items = [
        (1, "Capital of Peru?"),
        (2, "Quetzalcoatlus"),
        (3, "长江是中国最长的河流，全长六千多公里。"),
        (4, "?!"),
    ]
    docs = [
        (1, f"{generate_text(1, 9)} the capital of PERU is Lima"),
        (2, "capital of Chile, south of Peru"),
        (3, "quetzalcoatlus"),
        (4, "书上说长江是中国最长的河流，全长六千多公里。对吗"),
        (5, "全长六千多公里的那条河很有名。长江是中国最长的河流"),
        (6, "黄河也是中国的一条很长的河?!"),
    ]
    pairs_df = decontamination.find_contaminated_pairs(
        make_dataframe(spark, docs), make_dataframe(spark, items, ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(pairs_df, "doc_id", "item_id", "coverage") == [
        (1, 1, 1.0),
        (3, 2, 1.0),
        (4, 3, 1.0),
        (5, 3, 1.0),
    ]


def test_common_phrase_generates_no_candidate_pairs(spark, many_tasks, monkeypatch):
    common_phrase = "which of the following is true"
    pair_counts = []
    original_candidates = decontamination._candidates

    def candidates_spy(*args):
        pair_counts.append(original_candidates(*args).count())
        return original_candidates(*args)

    monkeypatch.setattr(decontamination, "_candidates", candidates_spy)
    items = [
        (item_id, f"{common_phrase} {generate_text(item_id % 100, 20)}")
        for item_id in range(101)
    ]
    docs = [
        (doc_id, f"{generate_text(500 + doc_id, 20)} {common_phrase}")
        for doc_id in range(200)
    ] + [(-1, items[0][1])]
    flagged_df = decontamination.flag_contamination(
        make_dataframe(spark, docs), make_dataframe(spark, items, ITEMS_SCHEMA)
    )
    clean_rows = [(doc_id, False, 0, None, 0.0, 0) for doc_id in range(200)]
    assert collect_sorted_rows(flagged_df) == sorted(
        [(-1, True, 2, 0, 1.0, 1), *clean_rows], key=repr
    ) and pair_counts == [2]


def test_empty_tables(spark):
    text = generate_text(1, 20)
    assert (
        collect_sorted_rows(
            decontamination.flag_contamination(
                make_dataframe(spark, []),
                make_dataframe(spark, [(1, text)], ITEMS_SCHEMA),
            )
        )
        == []
    )
    flagged_df = decontamination.flag_contamination(
        make_dataframe(spark, [(1, text)]), make_dataframe(spark, [], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(flagged_df, "doc_id", "contaminated") == [(1, False)]


def test_job_flags_documents_containing_benchmark_items(spark, sample_dir):
    def read_normalized_texts(table_name):
        table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        return dict(
            zip(
                table[0].to_pylist(),
                (
                    " ".join(re.findall(r"\w+", str(t).casefold()))
                    for t in table["text"]
                ),
            )
        )

    items = read_normalized_texts("benchmark").values()
    contaminated_ids = {
        doc_id
        for doc_id, text in read_normalized_texts("documents").items()
        if any(item in text for item in items)
    }
    flagged_df = jobs.detect_benchmark_contamination(spark, sample_dir).filter(
        "contaminated"
    )
    assert (
        contaminated_ids
        and {row.doc_id for row in flagged_df.collect()} == contaminated_ids
    )
