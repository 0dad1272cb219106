"""End-to-end tests for the corpus pipeline. The toxic examples are synthetic test data."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from headpond.llm.jobs import TOKENIZER_FILE
from headpond.session import stage_to_parquet
from tests.llm.corpus import (
    replace_random_words,
    make_dataframe,
    make_edge_case_docs,
    generate_text,
    collect_sorted_rows,
)

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
NOTICE = generate_text(-10, 60)
ITEM = generate_text(-11, 30).split()
CLEAN_TEXTS = {i: generate_text(100 + i, 80) for i in range(120)}
INJECTED_TEXTS = {
    **{200 + i: f"{generate_text(300 + i, 40)} idiot moron idiot" for i in range(40)},
    **{300 + i: f"{generate_text(400 + i, 50)}\n{NOTICE}" for i in range(6)},
    298: NOTICE,
    299: f"{NOTICE}\n \n{NOTICE}\n",
    400: CLEAN_TEXTS[0],
    401: replace_random_words(CLEAN_TEXTS[1], 1, 1),
    500: " ".join([*ITEM[15:], generate_text(500, 50), *ITEM[:15]]),
}
EXPECTED_TEXTS = (
    CLEAN_TEXTS
    | {300 + i: generate_text(400 + i, 50) for i in range(5)}
    | {305: INJECTED_TEXTS[305]}
)


def make_document_rows(rows):
    return [
        (doc_id, text, None, "made-up", text and len(text) or None)
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_TEXTS | INJECTED_TEXTS
    toxic_labels = pa.array(
        [int("idiot" in text) for text in texts.values()], pa.int32()
    )
    pq.write_table(
        pa.table(
            list(zip(*make_document_rows(texts.items()))), schema=DOCUMENTS_SCHEMA
        ),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": list(texts), "toxic": toxic_labels}),
        corpus_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [" ".join(ITEM)]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_removes_injected_content_and_keeps_clean_documents(spark, data_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    actual = collect_sorted_rows(corpus_pipeline.run(spark, data_dir), "doc_id", "ids")
    assert actual == sorted(
        (
            (doc_id, tokenizer.encode(text).ids)
            for doc_id, text in EXPECTED_TEXTS.items()
        ),
        key=repr,
    )


@pytest.mark.parametrize("rows", [make_edge_case_docs(), []], ids=["odd", "empty"])
def test_stages_preserve_schema_and_edge_case_rows(spark, data_dir, rows):
    input_df = docs_df = make_dataframe(
        spark, make_document_rows(rows), DOCUMENTS_SCHEMA
    ).withColumns({"a`b": F.lit(1), "c.d e": F.lit(2)})
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for _, apply_filter in filter_stages:
        docs_df = stage_to_parquet(apply_filter(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
    expected = sorted(
        {(doc_id, text, None if text is None else len(text)) for doc_id, text in rows},
        key=repr,
    )
    assert collect_sorted_rows(docs_df, "doc_id", "text", "n_chars") == expected
    assert encode(spark, docs_df, data_dir).count() == len(expected)
