"""Score texts with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Training counts every n-gram without pruning, using one shuffle per order, and writes the counts as sorted hash
arrays. Scoring memory-maps these arrays and needs no shuffle as long as a worker can map the whole model.
For larger models, batches of keys are shuffled to the workers that map their shards (see ``lookups``).

Tokenization splits on ASCII whitespace, lowercases A-Z and appends one end token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.kernels.batches import starts
from headpond.llm.arrays import hash_rows, downcast_unsigned
from headpond.llm.columns import select_id_and_text
from headpond.llm.lookups import Block, BlockSource
from headpond.llm.mapped import create_mapped_folder
from headpond.llm.tallies import (
    SumTable,
    PartialSums,
    shuffle_partial_sums,
    choose_shard_count,
    totals,
)
from headpond.llm.text import SLICE_BYTES, slice_text_batches, tokenize_whitespace

SCORE_SLICE_BYTES = 2 * 2**20
TEXT_BYTES_PER_WORD_ROW = 32
END_TOKEN_HASH = 0
UNKNOWN_ID, START_ID, FIRST_WORD_ID = range(3)
# Standard discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Each lower-order n-gram has five sums. The first is its continuation count: the number of distinct preceding
# tokens. The rest aggregate the n-grams that extend it: their total count, the total of counts above 1,
# the number with a count of 2, and the number with a count above 2.
NUM_CONTEXT_SUMS = 5
SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


class NgramOrder(NamedTuple):
    """The n-gram table for one order, its total count, and its counts of counts for 1, 2, 3, 4 and 5+."""

    table: SumTable
    total: int
    counts_of_counts: tuple[int, ...]

    @property
    def discounts(self) -> np.ndarray:
        """The discounts for counts of 1, 2 and 3+."""
        n = np.array(self.counts_of_counts[:4], float)
        counts = np.arange(1, 4)
        if n.all():
            estimates = (
                counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
            )
            if (estimates > 0).all():
                return estimates
        return np.array(FALLBACK_DISCOUNTS)


class LanguageModel(NamedTuple):
    """A model's table locations and summary statistics. ``vocabulary`` stores each token's count and id."""

    vocabulary: SumTable
    token_count: int
    distinct_tokens: int
    orders: list[NgramOrder]


def _tokenize(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and each text's start offset in tokens."""
    words = tokenize_whitespace(column)
    tokens = pa.array(
        np.insert(words.hashes(), words.text_starts[1:], END_TOKEN_HASH)
    ).dictionary_encode()
    return (
        tokens.dictionary.to_numpy(),
        tokens.indices.to_numpy(),
        words.text_starts + np.arange(len(column) + 1),
    )


def _pad_with_start_tokens(
    ids: np.ndarray, text_starts: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` start tokens to each text. Return the padded ids and the original tokens' positions."""
    padded = downcast_unsigned(
        np.insert(ids, np.repeat(text_starts[:-1], order - 1), START_ID)
    )
    return padded, np.flatnonzero(padded != START_ID)


def _token_blocks(
    batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[Block]:
    for batch in slice_text_batches(batches, limit):
        hashes, indices, text_starts = _tokenize(batch["text"])
        yield {
            "doc_id": batch["doc_id"],
            "hashes": hashes,
            "places": indices,
            "text_starts": text_starts,
        }


def _word_keys(block: Block) -> list[np.ndarray]:
    return [hash_rows([block["hashes"]])]


def _ngram_keys(ids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hash keys of the n-grams ending at each position, for n = 1, 2, and so on."""
    keys = np.zeros(len(ids), np.uint64)
    while True:
        yield (keys := hash_rows([np.roll(keys, 1) + ids]))


def _count_vocabulary(
    texts: DataFrame, parent_dir: str | None
) -> tuple[SumTable, int, int]:
    spark = texts.sparkSession
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = choose_shard_count(spark, text_bytes // TEXT_BYTES_PER_WORD_ROW)
    table = SumTable(
        create_mapped_folder(spark, parent_dir), "words", shards, sum_count=2
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[PartialSums]:
        for batch in slice_text_batches(batches):
            hashes, indices, _ = _tokenize(batch["text"])
            yield PartialSums([hashes], [downcast_unsigned(np.bincount(indices))])

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, (items, (counts,)) = totals(batches, 1, 1)
        # Frequent words get small ids, which keeps shuffled n-grams small.
        ranks = np.argsort(np.argsort(-counts.astype(int), kind="stable"))
        table.write(
            shard,
            PartialSums(
                items,
                [counts, downcast_unsigned(FIRST_WORD_ID + ranks * shards + shard)],
            ),
        )
        yield pa.record_batch({"tokens": [int(counts.sum())], "words": [len(counts)]})

    shard_stats = shuffle_partial_sums(texts, count_tokens, shards).mapInArrow(
        write_shard, "tokens bigint, words bigint"
    )
    token_count, distinct_tokens = shard_stats.groupBy().sum().first()
    return table, token_count, distinct_tokens


def _lower_order_counts(ngrams: PartialSums) -> PartialSums:
    """Compute the partial sums that distinct n-grams contribute to their suffixes and contexts.

    At the highest order, a context is extended exactly as often as it occurs as a suffix. Its total is therefore
    accumulated on the suffix row, which saves a context row for the many singleton n-grams. The exception is a
    context made of start tokens, which never occurs as a suffix.
    """
    counts = ngrams.sums[0]
    is_highest = len(ngrams.sums) == 1
    zeros = np.zeros(len(counts), np.uint8)
    needs_total = (ngrams.items[-2] == START_ID) | (not is_highest)
    suffix_sums = PartialSums(
        ngrams.items[1:], [counts > 0, counts * is_highest, zeros, zeros, zeros]
    )
    context_sums = PartialSums(
        ngrams.items[:-1],
        [zeros, counts * needs_total, counts * (counts > 1), counts == 2, counts > 2],
    )
    return PartialSums.joined(
        suffix_sums, context_sums.take(needs_total | (counts > 1))
    )


def _make_store_and_reduce(
    table: SumTable, length: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[PartialSums]]:
    def store_and_reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[PartialSums]:
        shard, ngrams = totals(batches, length, table.sum_count)
        table.write(shard, ngrams)
        if length > 1:
            yield _lower_order_counts(ngrams)

    return store_and_reduce


def _collect_order_stats(
    spark: SparkSession, tables: list[SumTable]
) -> list[NgramOrder]:
    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for table_id, table in enumerate(tables):
                counts = table.all_sums(shard)[:, 0]
                stats = [
                    table_id,
                    counts.sum(),
                    *np.bincount(counts.clip(max=5), minlength=6)[1:],
                ]
                yield pa.record_batch([[int(stat)] for stat in stats], columns)

    columns = ["number", "total", "once", "twice", "thrice", "four_times", "more_often"]
    shard_stats = spark.range(tables[0].shards).mapInArrow(
        summarize_shards, ", ".join(f"{name} bigint" for name in columns)
    )
    rows = sorted(shard_stats.groupBy("number").sum(*columns[1:]).collect())
    return [
        NgramOrder(tables[table_id], total, tuple(counts))
        for table_id, total, *counts in rows
    ]


def train_language_model(
    docs: DataFrame, order: int = 3, model_dir: str | None = None
) -> LanguageModel:
    """Train a model on ``docs`` (doc_id, text) and write it to a new folder under ``model_dir``.

    ``model_dir`` defaults to the shared folder. Rows are not deduplicated, so duplicates count each time.
    Empty input produces a model that contains only the unknown token.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    vocabulary, token_count, distinct_tokens = _count_vocabulary(
        texts.select("text"), model_dir
    )
    folder = create_mapped_folder(spark, model_dir)
    shards = choose_shard_count(spark, token_count)
    tables = [
        SumTable(
            folder,
            f"grams_of_{length}",
            shards,
            1 if length == order else NUM_CONTEXT_SUMS,
            key_bytes=4,
        )
        for length in range(1, order + 1)
    ]

    def extract_highest_order_ngrams(
        block: Block, sums: Iterator[np.ndarray]
    ) -> PartialSums:
        ids, positions = _pad_with_start_tokens(
            next(sums)[block["places"], 1], block["text_starts"], order
        )
        return PartialSums(
            [ids[positions - lag] for lag in reversed(range(order))],
            [np.ones(len(positions), np.uint8)],
        )

    rows, count_ngrams = BlockSource(texts, _token_blocks).looked_up(
        [vocabulary], _word_keys, extract_highest_order_ngrams
    )
    for length, table in reversed(list(enumerate(tables, 1))):
        rows = shuffle_partial_sums(rows, count_ngrams, shards)
        count_ngrams = _make_store_and_reduce(table, length)
    rows.mapInArrow(count_ngrams, "nothing int").write.format("noop").mode(
        "append"
    ).save()
    return LanguageModel(
        vocabulary, token_count, distinct_tokens, _collect_order_stats(spark, tables)
    )


def _token_probabilities(
    model: LanguageModel, sums_by_order: Iterator[np.ndarray], tokens: np.ndarray
) -> np.ndarray:
    """Compute each token's probability, interpolating from the uniform distribution up to the highest order."""
    probabilities = np.full(len(tokens), 1 / (model.distinct_tokens + 1))
    _, total, (n1, n2, *n3_plus) = model.orders[0]
    context_sums = np.array([[0, total, total - n1, n2, sum(n3_plus)]])
    for order, sums in zip(model.orders, sums_by_order):
        d1, d2, d3_plus = order.discounts
        counts = sums[tokens, 0]
        total = context_sums[:, 1]
        discounted = counts - np.array([0, d1, d2, d3_plus])[counts.clip(max=3)]
        backoff_mass = context_sums @ np.array([0, d1, -d1, d2, d3_plus])
        probabilities = np.where(
            total > 0,
            (discounted + backoff_mass * probabilities) / total.clip(min=1),
            probabilities,
        )
        context_sums = sums.take(tokens - 1, axis=0)
    return probabilities


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the token count, in-vocabulary token count and scores for each row of ``docs`` (doc_id, text).

    ``score`` is the model's log10 probability of the whole text, and ``perplexity`` is derived from it.
    ``base_score`` is the log10 probability under a unigram model with add-one smoothing. A null or empty text
    consists of just the end token.
    """

    def encode_block(block: Block, sums: Iterator[np.ndarray]) -> Block:
        (counts, ids), text_starts = next(sums)[block["places"]].T, block["text_starts"]
        unigram_log_probs = np.log10(
            (counts + 1) / (model.token_count + model.distinct_tokens + 1)
        )
        return {
            "doc_id": block["doc_id"],
            "n_tokens": np.diff(text_starts),
            "n_known": np.add.reduceat(counts.clip(max=1), text_starts[:-1]),
            "base_score": np.add.reduceat(unigram_log_probs, text_starts[:-1]),
            "ids": _pad_with_start_tokens(ids, text_starts, len(model.orders))[0],
        }

    def score_block(block: Block, sums: Iterator[np.ndarray]) -> pa.RecordBatch:
        log_probs = np.log10(
            _token_probabilities(model, sums, np.flatnonzero(block["ids"] != START_ID))
        )
        doc_columns = {name: column for name, column in block.items() if name != "ids"}
        return pa.record_batch(
            {
                **doc_columns,
                "score": np.add.reduceat(log_probs, starts(block["n_tokens"])[:-1]),
            }
        )

    rows, score_partition = (
        BlockSource(
            select_id_and_text(docs), partial(_token_blocks, limit=SCORE_SLICE_BYTES)
        )
        .looked_up([model.vocabulary], _word_keys, encode_block)
        .looked_up(
            [order.table for order in model.orders],
            lambda block: _ngram_keys(block["ids"]),
            score_block,
        )
    )
    scores = rows.mapInArrow(score_partition, SCORES_SCHEMA)
    return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
