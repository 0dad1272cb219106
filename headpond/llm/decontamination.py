"""Detect documents that contain much of a benchmark item, even if it is fragmented or reordered.

A seed is an n-gram of ``min_match`` words, or the whole item if it is shorter. The corpus is scanned once and reduced
to the spans whose seeds pass a bounded-size Bloom filter of the benchmark seeds. Documents are joined to items on seed,
and each candidate pair is verified with greedy string tiling. Neither table has to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headpond.kernels.batches import concat_ranges, starts
from headpond.llm.arrays import differs_from_previous, groups, hash_rows, to_list_array
from headpond.llm.bit_filter import build_bloom_filter, probe_bloom_filter
from headpond.llm.columns import select_id_and_text, sanitize_text
from headpond.llm.text import tokenize_alphanumeric, slice_text_batches
from headpond.llm.tiling import TEXT_MARK, greedy_string_tiling
from headpond.operators.salting import skew_safe_join
from headpond.session import stage_to_parquet

TILE_FIELDS = ("item_word", "doc_word", "length")
TILES_TYPE = "array<struct<item_word: bigint, doc_word: bigint, length: bigint>>"
# Scripts that are written without spaces, in which each character counts as a word.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


def _tokenize(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the start offset of each text."""
    words = tokenize_alphanumeric(
        pc.replace_substring_regex(column, UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )
    return words.hashes() >> 1, words.text_starts


def _hash_seeds(tokens: np.ndarray, seed_starts: np.ndarray, size: int) -> np.ndarray:
    return hash_rows(tokens[offset:][seed_starts] for offset in range(size))


def _tokenize_benchmark(benchmark: DataFrame, min_match: int) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            tokens, text_starts = _tokenize(batch["text"])
            seed_sizes = np.diff(text_starts).clip(1, min_match)
            seed_counts = np.diff(text_starts) - seed_sizes + 1
            seed_starts = concat_ranges(text_starts[:-1], seed_counts)
            seeds = np.zeros(seed_counts.sum(), np.uint64)
            for size, indices in groups(np.repeat(seed_sizes, seed_counts)):
                seeds[indices] = _hash_seeds(tokens, seed_starts[indices], size)
            tokenized = batch.drop_columns("text").append_column(
                "item_tokens", to_list_array(tokens, text_starts)
            )
            yield tokenized.append_column(
                "seeds", to_list_array(seeds, starts(seed_counts))
            )

    texts = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    ).distinct()
    keyed = texts.selectExpr("xxhash64(item_id, text) AS item_key", "*")
    return keyed.mapInArrow(
        tokenize_batches,
        "item_key bigint, item_id bigint, item_tokens array<bigint>, seeds array<bigint>",
    )


def _extract_candidate_excerpts(
    texts: DataFrame, items: DataFrame, min_match: int
) -> DataFrame:
    """Return the seeds that pass the Bloom filter, with their tokens and positions, for each document with a hit."""
    seed_filter = build_bloom_filter(items.selectExpr("explode(seeds)"))
    [seed_sizes] = items.selectExpr(
        f"collect_set(nullif(least(size(item_tokens), {min_match}), 0))"
    ).first()

    def find_hits(
        tokens: np.ndarray, text_starts: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        seed_starts = concat_ranges(
            text_starts[:-1], (np.diff(text_starts) - size + 1).clip(min=0)
        )
        is_hit = probe_bloom_filter(
            seed_filter.value, seeds := _hash_seeds(tokens, seed_starts, size)
        )
        return (
            seed_starts[is_hit],
            seeds[is_hit],
            (seed_starts[is_hit, None] + np.arange(size)).ravel(),
        )

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            tokens, text_starts = _tokenize(batch["text"])
            hits_by_size = [
                find_hits(tokens, text_starts, size)
                for size in sorted(seed_sizes) or [min_match]
            ]
            seed_starts, seeds, covered = map(np.concatenate, zip(*hits_by_size))
            order, covered = np.argsort(seed_starts, kind="stable"), np.unique(covered)
            hit_starts, covered_starts = (
                np.searchsorted(idx, text_starts)
                for idx in (seed_starts[order], covered)
            )
            columns = {
                "doc_id": batch["doc_id"],
                "seeds": to_list_array(seeds[order], hit_starts),
                "tokens": to_list_array(tokens[covered], covered_starts),
                "positions": to_list_array(
                    covered - np.repeat(text_starts[:-1], np.diff(covered_starts)),
                    covered_starts,
                ),
            }
            if len(seeds):
                yield pa.record_batch(columns).filter(np.diff(hit_starts) > 0)

    schema = "doc_id bigint, seeds array<bigint>, tokens array<bigint>, positions array<bigint>"
    return texts.filter("doc_id IS NOT NULL").mapInArrow(extract_excerpts, schema)


def _candidates(
    excerpts: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the document-item pairs that share a seed, ignoring high-frequency seeds.

    An item's most frequent seeds are excluded from the join as long as they cannot reach ``min_coverage`` on their
    own. No contaminated pair is lost, and a stock phrase shared by all items generates no candidates.
    """
    doc_seeds = excerpts.selectExpr("doc_id", "explode(array_distinct(seeds)) AS seed")
    item_seeds = items.selectExpr(
        "item_key", "size(item_tokens) AS words", "posexplode(seeds) AS (first, seed)"
    )
    matched = stage_to_parquet(
        skew_safe_join(
            item_seeds,
            doc_seeds.groupBy("seed").agg(F.expr("count(*) AS holders")),
            ["seed"],
        )
    )
    words = matched.withColumn(
        "word",
        F.expr(f"explode(sequence(first, first + least(words, {min_match}) - 1))"),
    )
    word_freqs = words.groupBy("item_key", "words", "word").agg(
        F.expr("max(holders) AS holders")
    )
    n_covered = F.row_number().over(
        Window.partitionBy("item_key").orderBy(F.desc("holders"))
    )
    coverage_met = word_freqs.withColumn("covered", n_covered).filter(
        F.col("covered") / F.col("words") >= min_coverage
    )
    cutoffs = coverage_met.groupBy("item_key").agg(
        F.expr("max(holders) AS most_holders")
    )
    selective_seeds = (
        matched.join(cutoffs, "item_key")
        .filter("holders <= most_holders")
        .select("seed", "item_key")
        .distinct()
    )
    return (
        skew_safe_join(doc_seeds, selective_seeds, ["seed"])
        .select("doc_id", "item_key")
        .distinct()
    )


def find_contaminated_pairs(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Return (doc_id, item_id, coverage, tiles) for each pair whose tiles cover at least ``min_coverage`` of the item.

    ``docs`` has doc_id and text, and ``benchmark`` has item_id and text. Words are case-insensitive alphanumeric runs,
    or single characters in scripts without spaces. A tile is a match of ``min_match`` or more consecutive words, with
    its start position on both sides. Shorter items must match in full, and items that are null or have no words match
    nothing. Duplicate rows count once, and documents with a null id are skipped.
    """

    def compute_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles_type = pa.list_(pa.struct(dict.fromkeys(TILE_FIELDS, pa.int64())))
        for batch in batches:
            pair_tiles = []
            for pair in zip(batch["item_tokens"], batch["tokens"], batch["positions"]):
                pattern, tokens, positions = (
                    scalar.values.to_numpy() for scalar in pair
                )
                gaps = np.flatnonzero(
                    differs_from_previous(positions - np.arange(len(positions)))
                )
                text, positions = np.insert(tokens, gaps, TEXT_MARK), np.insert(
                    positions, gaps, 0
                )
                tiles = greedy_string_tiling(
                    pattern.tolist(), text.tolist(), min(min_match, len(pattern))
                )
                pair_tiles.append(
                    [
                        (item_idx, positions[text_idx], length)
                        for item_idx, text_idx, length in tiles
                    ]
                )
            yield batch.select(["doc_id", "item_id", "words"]).append_column(
                "tiles", pa.array(pair_tiles, tiles_type)
            )

    items = stage_to_parquet(_tokenize_benchmark(benchmark, min_match))
    excerpts = stage_to_parquet(
        _extract_candidate_excerpts(
            select_id_and_text(docs), items, min_match
        ).distinct()
    )
    pairs = _candidates(excerpts, items, min_match, min_coverage)
    pairs_with_tokens = pairs.join(excerpts.drop("seeds"), "doc_id").join(
        items.drop("seeds"), "item_key"
    )
    tiled = pairs_with_tokens.withColumn("words", F.size("item_tokens")).mapInArrow(
        compute_tiles, f"doc_id bigint, item_id bigint, words int, tiles {TILES_TYPE}"
    )
    coverage = (
        "aggregate(tiles, 0L, (sum, tile) -> sum + tile.length) / words AS coverage"
    )
    return tiled.selectExpr("doc_id", "item_id", coverage, "tiles").filter(
        F.col("coverage") >= min_coverage
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Return a ``contaminated`` flag and matching item count per row of ``docs``, using :func:`find_contaminated_pairs`.

    ``item_id``, ``coverage`` and ``n_tiles`` describe the item with the highest coverage, with ties broken by
    smallest id. For a clean document they are null, 0 and 0.
    """
    pairs = find_contaminated_pairs(docs, benchmark, min_match, min_coverage)
    best_match = F.expr(
        "min(struct(-coverage AS negated, item_id, size(tiles) AS n_tiles)) AS best"
    )
    doc_matches = pairs.groupBy("doc_id").agg(F.expr("count(*) AS n_items"), best_match)
    return (
        select_id_and_text(docs)
        .select("doc_id")
        .join(doc_matches, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0L) AS n_items",
            "best.item_id",
            "coalesce(-best.negated, 0D) AS coverage",
            "coalesce(best.n_tiles, 0) AS n_tiles",
        )
    )
