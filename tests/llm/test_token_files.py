import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from headpond.llm import jobs, token_files
from headpond.llm.token_files import FileLayout, TokenFiles, write_token_files
from headpond.llm.word_cache import WordCache
from tests.compare import explain_plan, count_scanned_rows
from tests.llm.corpus import (
    make_dataframe,
    make_edge_case_docs,
    generate_text,
    collect_sorted_rows,
)

SMALL_LAYOUT = FileLayout(row_group_docs=100, page_tokens=1000, page_docs=10)
DOCS = [(n * 7 % 600, generate_text(n, 20 + n % 50)) for n in range(600)] + [
    (-1, "a<|endoftext|>b"),
    *make_edge_case_docs(),
]


def encode_docs(docs):
    """Tokenize documents into (doc_id, start, n_tokens, ids) rows in file order."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    docs = sorted(docs, key=lambda doc: (doc[0] is not None, doc[0]))
    token_ids = [
        [*encoded.ids, 0]
        for encoded in tokenizer.encode_batch(
            [t or "" for _, t in docs], add_special_tokens=False
        )
    ]
    return list(
        zip(
            (doc_id for doc_id, _ in docs),
            accumulate(map(len, token_ids), initial=0),
            map(len, token_ids),
            token_ids,
        )
    )


def list_token_files(dataset):
    return sorted(Path(dataset.path.removeprefix("file:"), "tokens").glob("*.parquet"))


@pytest.fixture(scope="module")
def vocabulary(spark):
    return jobs.load_default_vocabulary(spark)


@pytest.fixture(scope="module")
def expected():
    return encode_docs(DOCS)


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def encoding(request):
    return request.param


@pytest.fixture(scope="module")
def written(spark, vocabulary, encoding):
    docs = make_dataframe(spark, DOCS).withColumn("odd`na.me", F.col("doc_id") + 1)
    layout = SMALL_LAYOUT._replace(encoding=encoding)
    return TokenFiles(
        spark,
        write_token_files(
            docs, vocabulary, metadata=["ids", "odd`na.me"], layout=layout
        ).path,
    )


def test_token_ids_round_trip_in_order_with_spark_and_pyarrow(
    written, expected, monkeypatch
):
    assert collect_sorted_rows(
        written.read(), "doc_id", "start", "n_tokens", "ids"
    ) == sorted(expected, key=repr)
    stored = pa.concat_tables(map(pq.read_table, list_token_files(written))).to_pydict()
    assert len(list_token_files(written)) == 3 and stored["ids"] == [
        ids for *_, ids in expected
    ]
    assert stored["metadata"][-1] == {
        "ids": "unrelated",
        "odd`na.me": stored["doc_id"][-1] + 1,
    }
    monkeypatch.setattr(token_files, "MAX_BROADCAST_FILES", 2)
    assert collect_sorted_rows(
        written.read(), "doc_id", "start", "n_tokens", "ids"
    ) == sorted(expected, key=repr)


def test_files_have_expected_encoding_row_groups_and_page_indexes(written, encoding):
    for footer in map(pq.read_metadata, list_token_files(written)):
        row_groups = [footer.row_group(i) for i in range(footer.num_row_groups)]
        assert (
            [group.num_rows for group in row_groups[:-1]]
            == [100] * (len(row_groups) - 1)
            != []
        )
        columns = {
            column.path_in_schema: column
            for column in map(row_groups[0].column, range(footer.num_columns))
        }
        expected_encoding = {
            "dictionary": "RLE_DICTIONARY",
            "delta": "DELTA_BINARY_PACKED",
        }[encoding]
        assert expected_encoding in columns["ids.list.element"].encodings
        assert all(
            column.has_offset_index and column.has_column_index
            for column in columns.values()
        )


def test_partial_reads_prune_files_pages_and_columns(written, expected):
    subset_df = written.read_documents(250, 259).drop("metadata")
    assert collect_sorted_rows(subset_df) == [
        row for row in expected if row[0] in range(250, 260)
    ]
    assert (
        sum("/tokens/" in file for file in subset_df.inputFiles()) == 1
        and count_scanned_rows(subset_df) <= 2 * SMALL_LAYOUT.page_docs
    )
    assert "ids" not in explain_plan(
        written.read().select("doc_id", "start", "n_tokens")
    )
    assert (
        collect_sorted_rows(written.read_documents(700, 800))
        == collect_sorted_rows(written.read_documents(10**6, 10**7))
        == []
    )


def test_reads_arbitrary_token_ranges(written, expected):
    all_tokens = [token for *_, ids in expected for token in ids]
    for start, end in [
        (0, 1),
        (5000, 5400),
        (20_000, 90_000),
        (len(all_tokens) - 3, 10**12),
        (7, 7),
        (10**9, 10**10),
    ]:
        slices = sorted(
            collect_sorted_rows(
                written.read_tokens(start, end), "start", "n_tokens", "ids"
            )
        )
        assert [token for *_, ids in slices for token in ids] == all_tokens[start:end]
        assert all(
            ids == all_tokens[offset : offset + count] != []
            for offset, count, ids in slices
        )
    assert (
        count_scanned_rows(written.read_tokens(5000, 5400))
        <= 2 * SMALL_LAYOUT.page_docs
    )


def test_empty_table_round_trips_and_existing_output_path_raises(
    spark, vocabulary, tmp_path
):
    empty_dataset = write_token_files(
        make_dataframe(spark, []), vocabulary, str(tmp_path)
    )
    assert (
        collect_sorted_rows(token_files.compute_checksums(empty_dataset.read()))
        == collect_sorted_rows(empty_dataset.read_tokens(0, 9))
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(make_dataframe(spark, DOCS[:1]), vocabulary, str(tmp_path))


def test_word_cache_has_no_false_hits_and_resets_when_full():
    cache, hits = WordCache(16), 0
    for start in range(0, 200, 5):
        words = pa.array([f"w{n}" for n in range(start, start + 10)], pa.large_string())
        ids = pa.array(
            [[n] * (n % 2 + 1) for n in range(start, start + 10)], pa.list_(pa.int32())
        )
        cached = cache.get(words).to_pylist()
        assert (
            all(
                cached_ids in (None, expected_ids)
                for cached_ids, expected_ids in zip(cached, ids.to_pylist())
            )
            and cached[5:] == [None] * 5
        )
        hits += 10 - cached.count(None)
        cache.put(words, ids)
    assert hits > 150


def test_job_matches_reference_tokenizer(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    rows = encode_docs(zip(docs["doc_id"], docs["text"]))
    expected_checksums = [
        (*doc_fields, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *doc_fields, ids in rows
    ]
    assert collect_sorted_rows(
        jobs.write_and_checksum_token_files(spark, sample_dir)
    ) == sorted(expected_checksums, key=repr)
