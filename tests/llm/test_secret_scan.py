"""All credentials in these tests are synthetic, generated with a seeded RNG."""

import math
import random
import string
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from headpond.llm import jobs, secret_scan
from headpond.llm.secret_scan import (
    build_word_dictionary,
    find_candidates,
    scan_secrets,
    train_secret_filter,
)
from tests.llm.corpus import (
    make_dataframe,
    make_edge_case_docs,
    generate_text,
    collect_sorted_rows,
)

FILES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
ENGLISH_WORDS = ["river", "garden", "window", "yellow", "market", "button"]


def make_labeled_example(doc_id):
    """Build a row with a secret if doc_id % 6 < 2, else a false positive that differs in one random forest signal."""
    rng = random.Random(doc_id)
    random_token = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 40))
    )
    digest = f"{rng.getrandbits(160):040x}"
    line, path = [
        (f'api_key = "{random_token}"', "src/settings.py"),
        (f"token: {digest}", "deploy/prod.yaml"),
        (f"commit {digest}", "deploy/prod.yaml"),
        (f'api_key = "{random_token}"', "tests/fixtures.py"),
        (
            f'api_key = "{"".join(word.title() for word in rng.choices(ENGLISH_WORDS, k=5))}"',
            "src/settings.py",
        ),
        (f"token: {rng.choice('x0*') * 40}", "deploy/prod.yaml"),
    ][doc_id % 6]
    return (
        doc_id,
        f"{generate_text(doc_id, 5)} {line} {generate_text(-doc_id, 5)}",
        path,
    )


@pytest.fixture(scope="module")
def labelled(spark):
    findings = find_candidates(
        make_dataframe(
            spark, [make_labeled_example(doc_id) for doc_id in range(600)], FILES_SCHEMA
        )
    )
    return findings.withColumn("is_secret", F.expr("doc_id % 6 < 2"))


@pytest.fixture(scope="module")
def model(labelled):
    return train_secret_filter(labelled, ENGLISH_WORDS, trees=15)


def test_classifies_held_out_findings_accurately(spark, model):
    findings = scan_secrets(
        make_dataframe(
            spark,
            [make_labeled_example(doc_id) for doc_id in range(600, 900)],
            FILES_SCHEMA,
        ),
        model,
    )
    predictions = collect_sorted_rows(findings, "doc_id", "is_secret")
    assert (
        len(predictions) == 300
        and np.mean([is_secret == (n % 6 < 2) for n, is_secret in predictions]) >= 0.98
    )
    assert "value" not in findings.columns


def test_feature_selection_excludes_spuriously_correlated_words(model):
    line_and_path_words = "api commit credential deploy fixtures key prod py settings src tests token yaml".split()
    assert {"<commit", "/fixtures"} <= set(model.context_words)
    assert {word[1:] for word in model.context_words} <= set(line_and_path_words)


def test_candidates_have_expected_kinds_and_offsets(spark):
    body = "QUJD" * 16 + "\n" + "RUZH" * 4 + "=="
    text = (
        f"é😀 Password='hunter22', ftp://me:s3cr3t@host, id 0123456789abcdef0123 but not internationalisations-today\n"
        f"-----BEGIN RSA PRIVATE KEY-----\n{body}\n-----END RSA PRIVATE KEY-----"
    )
    candidates = sorted(
        collect_sorted_rows(
            find_candidates(make_dataframe(spark, [(1, text, None)], FILES_SCHEMA)),
            "start",
            "end",
            "kind",
            "value",
        )
    )
    assert all(text[start:end] == value for start, end, _, value in candidates)
    assert [row[2:] for row in candidates] == [
        ("assignment", "hunter22"),
        ("url_password", "s3cr3t"),
        ("opaque", "0123456789abcdef0123"),
        ("private_key", body),
    ]


def test_extracts_value_from_every_assignment_syntax(spark):
    names = [
        "password",
        "PASSWORD2",
        "db_pwd_of_the_second_replica",
        '"api-key-eu"',
        "config['secret']",
        "X-Token",
    ]
    operators = [
        f"{padding}{op}{padding}"
        for padding in ("", " ", "\t", " " * 90)
        for op in ("=", ":", ":=", "=>")
    ]
    lines = [
        "".join(parts)
        for parts in product(
            names, operators, ["hunter22x", '"hunter22x"', "'hunter22x',"]
        )
    ]
    docs = make_dataframe(
        spark,
        [(doc_id, f"é {line} next", None) for doc_id, line in enumerate(lines)],
        FILES_SCHEMA,
    )
    expected = [
        (doc_id, "é " + line.partition("hunter")[0], "hunter22x")
        for doc_id, line in enumerate(lines)
    ]
    assert (
        sorted(collect_sorted_rows(find_candidates(docs), "doc_id", "before", "value"))
        == expected
    )


def compute_reference_features(finding, context_words):
    value, context_tokens = finding.value, {
        f"/{word}" for word in finding.path.replace("/", " ").replace(".", " ").split()
    }
    contexts = finding.before, finding.after
    before, after = (
        "".join(c if c.isalpha() else " " for c in context).lower().split()
        for context in contexts
    )
    context_tokens |= {f"<{word}" for word in before[-3:]} | {
        f">{word}" for word in after[:3]
    }
    context_tokens |= {"=credential"} if {"key", "token"} & set(before[-3:]) else set()
    words = [*secret_scan.PLACEHOLDER_WORDS, *ENGLISH_WORDS]
    covered_offsets = set()
    for offset, word in product(range(len(value)), words):
        covered_offsets.update(
            range(offset, offset + len(word))
            if value.lower().startswith(word, offset)
            else ()
        )
    bigrams = list(zip(value, value[1:]))
    char_probs = [value.count(c) / len(value) for c in set(value)]
    char_classes = [str.islower, str.isupper, str.isdigit, lambda c: not c.isalnum()]
    return [
        len(value),
        round(-sum(p * math.log2(p) for p in char_probs)),
        round(4 * len(covered_offsets) / len(value)),
        round(2 * np.mean([abs(ord(a) - ord(b)) <= 1 for a, b in bigrams])),
        *(
            math.ceil(
                2 * np.mean([first_class(a) and second_class(b) for a, b in bigrams])
            )
            for first_class, second_class in product(char_classes, char_classes)
        ),
        *(word in context_tokens for word in context_words),
    ]


def test_features_match_reference_implementation(labelled, model):
    feature_rows = labelled.withColumn(
        "features", secret_scan._features(ENGLISH_WORDS, model.context_words)
    ).collect()
    assert [row.features for row in feature_rows] == [
        compute_reference_features(row, model.context_words) for row in feature_rows
    ]


def test_feature_selection_keeps_all_predictive_context_words(spark):
    rows = [(f"folder{'x' * (i % 60)}", "", "", float(i % 2)) for i in range(1200)]
    assert (
        len(
            secret_scan._select_context_words(
                spark.createDataFrame(rows, ["path", "before", "after", "label"]), 0.5
            )
        )
        == 60
    )


def test_job_trains_on_findings_table_and_rejects_false_positives(
    spark, labelled, tmp_path
):
    docs = [
        dict(zip(FILES_SCHEMA.names, make_labeled_example(doc_id)))
        for doc_id in range(600, 720)
    ]
    pq.write_table(
        pa.Table.from_pylist(docs, FILES_SCHEMA), tmp_path / "documents.parquet"
    )
    pq.write_table(labelled.toArrow(), tmp_path / "findings.parquet")
    predictions = collect_sorted_rows(
        jobs.scan_for_secrets(spark, str(tmp_path)), "doc_id", "is_secret"
    )
    assert (
        len(predictions) == len(docs)
        and np.mean([is_secret == (n % 6 < 2) for n, is_secret in predictions]) >= 0.98
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    _, text, path = make_labeled_example(0)
    rows = [(*row, None) for row in make_edge_case_docs()] + [
        (None, text, path),
        *[(1, f"{generate_text(1, 50_000)} {text}", path)] * 2,
    ]
    findings = scan_secrets(make_dataframe(spark, rows, FILES_SCHEMA), model)
    assert collect_sorted_rows(findings, "doc_id", "is_secret") == [
        (1, True),
        (1, True),
        (None, True),
    ]
    assert (
        collect_sorted_rows(
            scan_secrets(make_dataframe(spark, [], FILES_SCHEMA), model)
        )
        == []
    )


@pytest.mark.parametrize(
    ("condition", "score"), [("false", 1.0), ("NOT is_secret", 0.0)]
)
def test_handles_empty_or_single_class_training_data(spark, labelled, condition, score):
    findings = scan_secrets(
        make_dataframe(spark, [make_labeled_example(0)], FILES_SCHEMA),
        train_secret_filter(labelled.filter(condition)),
    )
    assert collect_sorted_rows(findings, "score") == [(score,)]


def test_dictionary_counts_words_across_all_documents(spark):
    docs = make_dataframe(
        spark,
        [
            (1, "River river, an an garden 1234 1234 once"),
            (2, "RIVER garden market market"),
            (3, None),
        ],
    )
    assert build_word_dictionary(docs) == [
        "garden",
        "market",
        "river",
    ] and build_word_dictionary(docs, min_share=0.3) == ["river"]
    assert build_word_dictionary(make_dataframe(spark, [])) == []
