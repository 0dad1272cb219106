"""Byte-level BPE encoding and decoding that encodes text repeated across the corpus only once.

Content-defined chunking with a rolling hash splits a passage the same way wherever it occurs. Spark counts the
chunks, encodes each repeated one, and stores the token ids for workers to memory-map. Each text is then assembled
from the ids of its chunks. These can be wrong near a chunk boundary, so the surrounding text is re-encoded, out to
the nearest position on each side where both encodings agree exactly.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from headpond.kernels.batches import concat_ranges, starts, unnest
from headpond.llm.arrays import slice_by_size, find_sorted, to_list_array
from headpond.llm.bit_filter import build_bloom_filter, probe_bloom_filter
from headpond.llm.columns import select_id_and_text
from headpond.llm.mapped import DigestIndex, build_digest_index, spark_xxhash64
from headpond.llm.text import ByteSpans, TextBuffer, slice_text_batches, iter_row_slices
from headpond.llm.word_cache import WordCache
from headpond.session import stage_to_parquet

WINDOW_BYTES = 16
WINDOW_WEIGHTS = np.uint64(0x9E3779B185EBCA87), np.uint64(0xC2B2AE3D27D4EB4F)
TARGET_CHUNK_BYTES = 384
MIN_CHUNK_BYTES = 64
SHARD_BYTES = 16 * 2**20
CACHE_FILL_BYTES = 2**17
DECODE_BATCH_IDS = 2**18
MAX_CACHED_WORDS = 1_500_000
IS_ASCII_ALNUM = np.array([bytes([byte]).isalnum() for byte in range(256)])
# Bytes that a byte-level vocabulary maps to the same code point. The rest are mapped in order from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Vocabulary(NamedTuple):
    """A tokenizer and the bytes of each of its token ids.

    The tokenizer is broadcast so that it is built once per worker. Building one per task would leak its cache each
    time. ``caches`` is broadcast empty and holds state shared between tasks on the same worker.
    """

    tokenizer: Broadcast[Tokenizer]
    token_bytes: Broadcast[pa.Array]
    caches: Broadcast[dict[int, WordCache]]


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a ``tokenizers`` JSON file. It must define a byte-level BPE that does not modify the input text."""
    tokenizer_json = Path(path).read_text("utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        (config["model"]["type"], config["normalizer"], pre_tokenizer.get("type"))
        != ("BPE", None, "ByteLevel")
        or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
        != (False, True)
        or any(
            config["model"].get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    non_printable = sorted(set(range(256)).difference(PRINTABLE_BYTES))
    byte_decoder = {byte: byte for byte in PRINTABLE_BYTES} | dict(
        enumerate(non_printable, 256)
    )
    bytes_by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in config["model"]["vocab"].items()
    }
    bytes_by_id |= {token["id"]: token["content"].encode() for token in added_tokens}
    token_bytes = pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.large_binary(),
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return Vocabulary(*map(spark.sparkContext.broadcast, (tokenizer, token_bytes, {})))


def split_into_chunks(texts: TextBuffer) -> ByteSpans:
    """Split texts at character boundaries where the rolling hash of the preceding bytes is below a threshold."""
    num_windows = len(texts.data) - WINDOW_BYTES
    if num_windows <= 0:
        return texts.cut_at(texts.bounds)
    half_windows = np.ndarray(num_windows + 8, "<u8", texts.data, strides=(1,))
    hashes = (
        half_windows[:-8] * WINDOW_WEIGHTS[0] + half_windows[8:] * WINDOW_WEIGHTS[1]
    )
    candidates = np.flatnonzero(hashes < 2**64 // TARGET_CHUNK_BYTES) + WINDOW_BYTES
    text_start = texts.bounds[np.searchsorted(texts.bounds, candidates, "right") - 1]
    gaps = candidates - np.maximum(text_start, np.append(0, candidates)[:-1])
    return texts.cut_at(
        candidates[(gaps >= MIN_CHUNK_BYTES) & (texts.data[candidates] & 0xC0 != 0x80)]
    )


def split_into_words(texts: TextBuffer) -> ByteSpans:
    """Split between a visible character and whitespace, and before a period or comma that follows a letter or digit.

    No token spans these boundaries, so each side can be encoded independently.
    """
    next_bytes = texts.data[1:]
    spaces = np.flatnonzero((next_bytes == ord(" ")) | (next_bytes == ord("\n")))
    punctuation = np.flatnonzero((next_bytes == ord(".")) | (next_bytes == ord(",")))
    is_visible = texts.bytes_where(
        lambda char: char.isprintable() and not char.isspace()
    )
    return texts.cut_at(
        np.append(
            spaces[is_visible[spaces]],
            punctuation[IS_ASCII_ALNUM[texts.data[punctuation]]],
        )
        + 1
    )


def _fill_nulls(values: pa.Array, replacements: pa.Array) -> pa.Array:
    """Fill the nulls in ``values`` with successive elements of ``replacements``."""
    is_null = np.asarray(values.is_null(), bool)
    indices = np.where(
        is_null, len(values) + np.cumsum(is_null) - 1, np.arange(len(values))
    )
    return pa.concat_arrays([values, replacements]).take(indices)


class CachingEncoder:
    """A per-task encoder backed by a bounded per-worker word cache. Cached words include their leading space."""

    def __init__(self, vocabulary: Vocabulary):
        # Disable tokenizer threads: a task has one core, and each thread would keep its own heap.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = vocabulary.tokenizer.value
        caches = vocabulary.caches.value
        self.token_sizes = np.diff(
            TextBuffer.from_arrow(vocabulary.token_bytes.value).bounds
        )
        self.cache = caches.get(MAX_CACHED_WORDS) or caches.setdefault(
            MAX_CACHED_WORDS, WordCache(MAX_CACHED_WORDS)
        )

    def encode(self, column: pa.Array) -> pa.Array:
        """Encode each text independently and return its token ids."""
        words = split_into_words(TextBuffer.from_arrow(column))
        dict_encoded = words.to_arrow().dictionary_encode()
        ids_by_word = self.cache.get(dict_encoded.dictionary)
        if len(misses := dict_encoded.dictionary.filter(ids_by_word.is_null())):
            new_ids = pa.concat_arrays(
                [
                    self._learn(misses[rows])
                    for rows in iter_row_slices(misses, CACHE_FILL_BYTES)
                ]
            )
            self.cache.put(misses, new_ids)
            ids_by_word = _fill_nulls(ids_by_word, new_ids)
        ids, word_offsets = unnest(ids_by_word.take(dict_encoded.indices))
        return to_list_array(ids, word_offsets[words.text_starts])

    def _learn(self, words: pa.Array) -> pa.Array:
        """Tokenize words that are missing from the cache.

        The tokenizer is faster on long inputs, so words stay joined wherever :func:`split_into_words` would split them.
        """
        data, bounds = TextBuffer.from_arrow(words)
        joined = TextBuffer(data, bounds[[0, -1]])
        segments = (
            joined.cut_at(
                bounds[find_sorted(split_into_words(joined).begins, bounds) < 0]
            )
            .to_arrow()
            .to_pylist()
        )
        [encoded] = self.tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )
        return self._split(np.array(encoded.ids, np.int32), bounds)

    def _split(self, ids: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
        return to_list_array(
            ids, np.searchsorted(starts(self.token_sizes[ids]), byte_offsets)
        )

    def join(
        self, texts: TextBuffer, chunks: ByteSpans, chunk_ids: pa.Array
    ) -> pa.Array:
        """Assemble each text's token ids from its chunks, re-encoding words that span a chunk boundary."""
        ids = unnest(chunk_ids)[0].to_numpy()
        words = split_into_words(texts)
        boundary_words = np.searchsorted(words.begins, chunks.begins, "right") - 1
        spanning_words = np.unique(
            boundary_words[words.begins[boundary_words] < chunks.begins]
        )
        windows = words._replace(
            begins=words.begins[spanning_words], ends=words.ends[spanning_words]
        )
        new_ids, new_offsets = unnest(self.encode(windows.to_arrow()))
        begins, ends = np.searchsorted(
            starts(self.token_sizes[ids]), [windows.begins, windows.ends]
        )
        # Interleave ranges of chunk ids with the re-encoded window ids, which are appended to the same array.
        sources = np.stack([np.append(0, ends), len(ids) + new_offsets], axis=1)
        sizes = np.stack(
            [
                np.append(begins, len(ids)) - sources[:, 0],
                np.append(np.diff(new_offsets), 0),
            ],
            axis=1,
        )
        return self._split(
            np.append(ids, new_ids)[concat_ranges(sources.ravel(), sizes.ravel())],
            texts.bounds,
        )


def _select_repeated_digests(texts: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """Return the digests of the most frequently repeated chunks that fit in ``max_bytes``, and their total size."""

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            chunks = split_into_chunks(TextBuffer.from_arrow(batch["text"]))
            yield pa.record_batch(
                {
                    "digest": spark_xxhash64(chunks.to_arrow()),
                    "size": chunks.ends - chunks.begins,
                }
            )

    counts = (
        texts.mapInArrow(hash_chunks, "digest bigint, size bigint")
        .groupBy("digest", "size")
        .count()
    )
    # Bucket chunks by log2 of their count, then split each bucket into 16 tiers by digest.
    repeated = stage_to_parquet(
        counts.filter("count > 1").withColumn(
            "tier", F.expr("16 * floor(log2(count)) + (digest & 15)")
        )
    )
    min_tier, total_bytes = math.inf, 0
    for tier, tier_bytes in sorted(
        repeated.groupBy("tier").sum("size").collect(), reverse=True
    ):
        if total_bytes + tier_bytes > max_bytes:
            break
        min_tier = tier
        total_bytes = total_bytes + tier_bytes
    return repeated.filter(F.col("tier") >= min_tier).select("digest"), total_bytes


def encode_repeated_chunks(
    docs: DataFrame, vocabulary: Vocabulary, max_bytes: int = 4 * 2**30
) -> DigestIndex:
    """Deduplicate, encode and index the chunks that occur more than once in ``docs`` (doc_id, text).

    If they exceed ``max_bytes``, the least frequent are left to be encoded inline, which gives the same token ids.
    """
    texts = select_id_and_text(docs).select("text")
    digests, total_bytes = _select_repeated_digests(texts, max_bytes)
    bloom_filter = build_bloom_filter(digests)

    def filter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            chunks = split_into_chunks(TextBuffer.from_arrow(batch["text"])).to_arrow()
            candidates = chunks.take(
                probe_bloom_filter(
                    bloom_filter.value, spark_xxhash64(chunks).view(np.uint64)
                )
            )
            yield pa.record_batch({"text": candidates.unique().cast(pa.string())})

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_text_batches(batches):
            encoder = encoder or CachingEncoder(vocabulary)
            yield pa.record_batch(
                {"key": batch["text"], "value": encoder.encode(batch["text"])}
            )

    entries = (
        texts.mapInArrow(filter_chunks, "text string")
        .distinct()
        .mapInArrow(encode_chunks, "key string, value array<int>")
    )
    return build_digest_index(
        entries,
        max(
            docs.sparkSession.sparkContext.defaultParallelism,
            total_bytes // SHARD_BYTES,
        ),
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, store: DigestIndex
) -> Iterator[pa.RecordBatch]:
    encoder = CachingEncoder(vocabulary)
    probe = store.prober()
    for batch in slice_text_batches(batches):
        texts = TextBuffer.from_arrow(batch["text"])
        chunks = split_into_chunks(texts)
        stored_ids = probe(chunks.to_arrow())
        is_miss = np.asarray(stored_ids.is_null(), bool)
        chunk_ids = _fill_nulls(
            stored_ids, encoder.encode(chunks.to_arrow().filter(is_miss))
        )
        reused_bytes = np.diff(
            starts((chunks.ends - chunks.begins) * ~is_miss)[chunks.text_starts]
        )
        ids = encoder.join(texts, chunks, chunk_ids)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": ids, "reused_bytes": reused_bytes}
        )


def _decode_column(column: pa.Array, token_bytes: pa.Array) -> pa.Array:
    def ids_to_bytes(id_lists: pa.Array) -> list[bytes]:
        ids, text_offsets = unnest(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        tokens = TextBuffer.from_arrow(
            token_bytes.take(pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes))))
        )
        return (
            TextBuffer(tokens.data, tokens.bounds[text_offsets])
            .to_arrow()
            .cast(pa.large_binary())
            .to_pylist()
        )

    slices = slice_by_size(np.diff(unnest(column)[1]), DECODE_BATCH_IDS)
    return pa.array(
        [
            text.decode(errors="replace")
            for rows in slices
            for text in ids_to_bytes(column[rows])
        ],
        pa.string(),
    )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, store: DigestIndex | None = None
) -> DataFrame:
    """Tokenize each row of ``docs`` (doc_id, text), returning its ``ids`` and the ``reused_bytes`` found in ``store``.

    The ids match the tokenizer's own output, with no special tokens added; null or empty text yields no ids.
    ``store`` comes from :func:`encode_repeated_chunks` and is built from ``docs`` by default. The only text that is
    shuffled is the repeated chunks.
    """
    encode = partial(
        _encode_batches,
        vocabulary=vocabulary,
        store=store or encode_repeated_chunks(docs, vocabulary),
    )
    return select_id_and_text(docs).mapInArrow(
        encode, "doc_id bigint, ids array<int>, reused_bytes bigint"
    )


def decode_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a column of token ids to text, including special tokens.

    A null array is treated as empty. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return _decode_column(column, vocabulary.token_bytes.value)

    return decode(ids)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, store: DigestIndex | None = None
) -> DataFrame:
    """Encode like :func:`encode_texts`, but pack ``ids`` as little-endian 32-bit integers and add the ``decoded`` text.

    Encoding and decoding share one Python worker; a separate decoding step would start a second one.
    """
    store = store or encode_repeated_chunks(docs, vocabulary)

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _encode_batches(batches, vocabulary, store):
            ids, text_offsets = unnest(batch["ids"])
            packed = (
                TextBuffer(
                    ids.to_numpy().astype("<u4").view(np.uint8), 4 * text_offsets
                )
                .to_arrow()
                .cast(pa.binary())
            )
            decoded = _decode_column(batch["ids"], vocabulary.token_bytes.value)
            yield batch.set_column(1, "ids", packed).append_column("decoded", decoded)

    schema = "doc_id bigint, ids binary, reused_bytes bigint, decoded string"
    return select_id_and_text(docs).mapInArrow(encode_and_decode, schema)
