from collections import defaultdict

from headpond.llm import jobs, line_dedup
from headpond.llm.jobs_sql import LINE_DEDUP_SQL
from tests.compare import explain_plan
from tests.llm.corpus import (
    ASCII_LOWERCASE_TABLE,
    make_dataframe,
    make_edge_case_docs,
    generate_text,
    collect_sorted_rows,
    run_duckdb_query,
)


def brute_force(rows):
    def normalize_line(line):
        return line.strip(" \t\n\v\f\r").translate(ASCII_LOWERCASE_TABLE)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n") if doc_id is not None else ():
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    canonical_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or canonical_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return sorted(expected, key=repr)


def test_matches_brute_force_with_skewed_lines_and_edge_cases(spark, many_tasks):
    frequent_line = generate_text(1, 12)
    five_doc_line = "Five Documents Hold This Line, In Any Case"
    four_doc_line = generate_text(3, 12)
    rows = [
        (n, f"{generate_text(n, 9)}\n{frequent_line}\nshort line\n{'é' * (39 + n % 2)}")
        for n in range(-50, 400)
    ]
    rows += [
        (500, five_doc_line),
        (501, f" {five_doc_line.upper()}\r"),
        (502, f"\t{five_doc_line}\n"),
        (503, five_doc_line),
        (504, f"{five_doc_line}\n\n{five_doc_line}"),
    ]
    rows += [(510 + n % 4, f"{four_doc_line}\n{four_doc_line}") for n in range(8)] + [
        (None, four_doc_line),
        (None, frequent_line),
    ]
    rows += [
        (
            -99,
            "\n".join(
                frequent_line if n % 150 in (0, 63, 64) else str(n) for n in range(5000)
            ),
        ),
        (-98, "É" * 40),
    ]
    rows += make_edge_case_docs()
    assert collect_sorted_rows(
        line_dedup.dedup_lines(make_dataframe(spark, rows))
    ) == brute_force(rows)


def test_sparse_bitmaps_store_only_words_with_dropped_lines(spark):
    line = generate_text(1, 12)
    rows = [(0, "\n" * 129 + line), *((n, line) for n in range(1, 5))]
    bitmaps = {
        doc_id: bitmap
        for doc_id, _, bitmap in collect_sorted_rows(
            line_dedup.build_keep_bitmaps(make_dataframe(spark, rows))
        )
    }
    assert bitmaps == {0: [{"word": 2, "bits": ~2}]} | dict.fromkeys(
        (1, 2, 3), [{"word": 0, "bits": ~1}]
    )


def test_empty_table(spark):
    assert collect_sorted_rows(line_dedup.dedup_lines(make_dataframe(spark, []))) == []


def test_job_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result_df = jobs.summarize_line_dedup(spark, sample_dir)
    plan = explain_plan(result_df)
    assert "rangepartitioning" in plan and "Python" not in plan and "Arrow" not in plan
    assert collect_sorted_rows(result_df) == run_duckdb_query(
        LINE_DEDUP_SQL, sample_dir, "documents"
    )
