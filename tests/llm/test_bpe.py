import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from headpond.llm import bpe, jobs
from headpond.llm.text import TextBuffer
from tests.llm.corpus import (
    make_dataframe,
    make_edge_case_docs,
    generate_text,
    collect_sorted_rows,
)

TEXT_FRAGMENTS = [
    *" \n\t\r'sta1.é日😀\0\x1c\x85\u00a0\u180e\u2028\u3000\u0301",
    "  ",
    "'ll",
    " the",
    "ing",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=25
).map("".join)
TOKEN_IDS_SCHEMA = pa.schema({"n": pa.int64(), "ids": pa.list_(pa.int32())})


@pytest.fixture(scope="module")
def vocabulary(spark):
    return jobs.load_default_vocabulary(spark)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.CachingEncoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(st.lists(TEXTS, min_size=1), st.randoms())
def test_chunked_encoding_matches_reference_for_any_chunk_boundaries(
    encoder, library, strings, rng
):
    texts = TextBuffer.from_arrow(pa.array(strings))
    char_offsets = np.flatnonzero(texts.data & 0xC0 != 0x80)
    chunks = texts.cut_at(
        char_offsets[
            np.random.default_rng(rng.getrandbits(32)).random(len(char_offsets)) < 0.15
        ]
    )
    token_ids = encoder.join(texts, chunks, encoder.encode(chunks.to_arrow()))
    assert token_ids.to_pylist() == [
        encode_with_reference(library, text) for text in strings
    ]


def test_reuses_shared_passage_and_round_trips_edge_cases(spark, vocabulary, library):
    passage = generate_text(0, 1500)
    mixed_text = "".join(random.Random(0).choices(TEXT_FRAGMENTS, k=4000))
    rows = [
        (n, f"{generate_text(n, n)} {passage}\n{mixed_text[n:]}") for n in range(1, 6)
    ] + make_edge_case_docs()
    encoded_df = bpe.encode_texts(make_dataframe(spark, rows), vocabulary).withColumn(
        "text", bpe.decode_ids("ids", vocabulary)
    )
    actual = collect_sorted_rows(encoded_df, "doc_id", "ids", "text", "reused_bytes")
    assert [row[:3] for row in actual] == sorted(
        ((n, encode_with_reference(library, t), t or "") for n, t in rows), key=repr
    )
    assert all(
        reused_bytes > 0.7 * len(passage.encode()) for *_, reused_bytes in actual[:5]
    )


def test_token_ids_do_not_depend_on_cache_size(spark, vocabulary, library):
    docs_df = make_dataframe(
        spark, [(1, generate_text(0, 500)), (2, generate_text(0, 500))]
    )
    encoded_df = bpe.encode_texts(
        docs_df,
        vocabulary,
        bpe.encode_repeated_chunks(docs_df, vocabulary, max_bytes=0),
    )
    assert collect_sorted_rows(encoded_df) == [
        (doc_id, encode_with_reference(library, generate_text(0, 500)), 0)
        for doc_id in (1, 2)
    ]


def test_decoding_matches_reference_for_arbitrary_ids(spark, vocabulary, library):
    rng = random.Random(0)
    id_lists = [[rng.randrange(300) for _ in range(20)] for _ in range(200)] + [
        [],
        [50256, 60000, 64],
    ]
    ids_df = make_dataframe(
        spark, list(enumerate([*id_lists, None, [None, -1]])), TOKEN_IDS_SCHEMA
    )
    actual = [
        text
        for _, text in sorted(
            collect_sorted_rows(ids_df, "n", bpe.decode_ids("ids", vocabulary))
        )
    ]
    assert actual == [
        library.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", ""]


def test_handles_empty_table_and_null_text(spark, vocabulary):
    assert (
        collect_sorted_rows(bpe.encode_texts(make_dataframe(spark, []), vocabulary))
        == []
    )
    assert collect_sorted_rows(
        bpe.round_trip(make_dataframe(spark, [(1, None)]), vocabulary)
    ) == [(1, b"", 0, "")]


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_job_matches_reference_tokenizer(spark, sample_dir, library):
    expected = []
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = encode_with_reference(library, doc["text"])
        payloads = (
            np.array(ids, "<u4").tobytes(),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_rows(
        jobs.run_token_round_trips(spark, sample_dir).drop("reused_bytes")
    ) == sorted(expected, key=repr)
