"""Rank documents against many query items with BM25, scanning the texts instead of indexing them.

The items' terms are compiled into an Aho-Corasick automaton and broadcast. Each term is wrapped in delimiters and
every non-term character is normalized to the delimiter, so only whole terms match. A single pass over a text then
yields its term frequencies. Posting lists map each matched term to the items that contain it, and each task keeps
only the top k documents per item, so neither texts nor postings are ever shuffled.

A term is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headpond.kernels.batches import offsets_to_run_ids, concat_ranges, starts, unnest
from headpond.llm.arrays import slice_by_size, to_list_array
from headpond.llm.best_lists import TopKLists
from headpond.llm.columns import ascii_lower, select_id_and_text, sanitize_text
from headpond.llm.text import TextBuffer, slice_text_batches
from headpond.operators.ranking import top_n_per_group
from headpond.session import stage_to_parquet

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TERM_DELIMITER = b" "
NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else TERM_DELIMITER[0]
    for byte in range(256)
).lower()
# Per-broadcast limits on the total bytes of distinct terms and the number of (item, term) pairs.
MAX_TERM_BYTES = 2**21
MAX_ITEM_TERMS = 2**22
STEP_SCORES = 2**19
MERGE_FAN_IN = 64
RESULTS_SCHEMA = "item_id bigint, doc_id bigint, score bigint"


class Bm25(NamedTuple):
    """BM25 parameters, with k1 in tenths and b in percent so that scores are integers and ties are exact."""

    k1_tenths: int = 20
    b_percent: int = 50


class ItemPostings(NamedTuple):
    """Posting lists from terms to items. ``starts`` holds each term's offset into ``places``, which indexes ``ids``."""

    ids: pa.Array
    starts: np.ndarray
    places: np.ndarray


def build_automaton(terms: list[str]) -> ahocorasick.Automaton:
    """Build an automaton over UTF-8 bytes that outputs the index of each matched term."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for term_id, term in enumerate(terms):
        automaton.add_word(
            (TERM_DELIMITER + term.encode() + TERM_DELIMITER).decode("latin-1"), term_id
        )
    automaton.make_automaton()
    return automaton


def count_terms(
    automaton: ahocorasick.Automaton, column: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    """Return each text's ``length`` in terms, the ids of its matched ``terms``, and their ``counts``."""
    data, offsets = TextBuffer.from_arrow(column)
    normalized = np.insert(data, offsets, 0).tobytes().translate(NORMALIZATION_TABLE)
    boundaries = offsets + np.arange(len(offsets))
    in_term = np.frombuffer(normalized, np.uint8) != TERM_DELIMITER[0]
    matches = np.fromiter(
        chain.from_iterable(automaton.iter(normalized.decode("latin-1"))), np.int64
    )
    text_idx = offsets_to_run_ids(np.searchsorted(matches[::2], boundaries, "right"))
    pairs, counts = np.unique(text_idx << 32 | matches[1::2], return_counts=True)
    text_starts = np.searchsorted(pairs, np.arange(len(offsets)) << 32)
    return {
        "length": np.diff(
            np.searchsorted(np.flatnonzero(in_term[1:] > in_term[:-1]), boundaries)
        ),
        "terms": to_list_array(pairs.astype(np.int32), text_starts),
        "counts": to_list_array(counts.astype(np.int32), text_starts),
    }


def _split_for_broadcast(pairs: DataFrame, depth: int = 0) -> Iterator[pa.Table]:
    """Recursively split (item_id, term) pairs by item hash until each chunk fits a broadcast or has one item."""
    count_exprs = "count(*)", "count(DISTINCT xxhash64(item_id))"
    pair_count, item_count = pairs.selectExpr(*count_exprs).first()
    [term_bytes] = (
        pairs.select("term")
        .distinct()
        .selectExpr("coalesce(sum(octet_length(term)), 0)")
        .first()
    )
    if item_count > 1 and (pair_count > MAX_ITEM_TERMS or term_bytes > MAX_TERM_BYTES):
        for bit in (0, 1):
            yield from _split_for_broadcast(
                pairs.filter(f"bit_get(xxhash64(item_id), {depth}) = {bit}"), depth + 1
            )
    elif pair_count:
        yield pairs.toArrow()


def _scan(texts: DataFrame, terms: list[str]) -> DataFrame:
    """Apply :func:`count_terms` to every document and drop those whose length is zero."""
    automaton = texts.sparkSession.sparkContext.broadcast(build_automaton(terms))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **count_terms(automaton.value, batch["text"]),
                }
            )

    schema = "doc_id bigint, length bigint, terms array<int>, counts array<int>"
    term_freqs = stage_to_parquet(
        texts.mapInArrow(scan_partition, schema).filter("length > 0")
    )
    automaton.unpersist()
    return term_freqs


def _idf_weights(term_freqs: DataFrame, documents: int, term_count: int) -> np.ndarray:
    """Compute each term's inverse document frequency, in thousandths."""
    doc_freqs = term_freqs.selectExpr("explode(terms) AS term").groupBy("term").count()
    idf = doc_freqs.selectExpr(
        "term", f"floor(1000D * ln({2 * documents + 2}D / (2 * count + 1))) AS weight"
    ).toArrow()
    weights = np.zeros(term_count, np.int64)
    weights[idf["term"].to_numpy()] = idf["weight"].to_numpy()
    return weights


def _score_batch(
    top_k: TopKLists, batch: pa.RecordBatch, items: ItemPostings, weights: np.ndarray
) -> None:
    """Score a batch of documents against all items and update ``top_k``, working in chunks to bound memory."""
    (terms, text_starts), counts = unnest(batch["terms"]), unnest(batch["counts"])[
        0
    ].to_numpy().astype(np.int64)
    terms = terms.to_numpy()
    text_idx = offsets_to_run_ids(text_starts)
    item_count = len(items.ids)
    term_scores = weights[terms] * (
        10**9 * counts // (1000 * counts + batch["damping"].to_numpy()[text_idx])
    )
    fan_out = items.starts[terms + 1] - items.starts[terms]
    for chunk in slice_by_size(
        np.diff(starts(fan_out)[text_starts]) + item_count, STEP_SCORES
    ):
        hits = slice(*text_starts[[chunk.start, chunk.stop]])
        scores = np.zeros((chunk.stop - chunk.start, item_count), np.int64)
        item_idx = items.places[concat_ranges(items.starts[terms[hits]], fan_out[hits])]
        flat_idx = (
            np.repeat((text_idx[hits] - chunk.start) * item_count, fan_out[hits])
            + item_idx
        )
        np.add.at(scores.ravel(), flat_idx, np.repeat(term_scores[hits], fan_out[hits]))
        row_idx, item_idx = np.nonzero(scores >= top_k.floors)
        top_k.offer(
            item_idx,
            scores[row_idx, item_idx],
            batch["doc_id"].to_numpy()[chunk][row_idx],
        )


def _top_k_per_partition(
    texts: DataFrame, pairs: pa.Table, k: int, bm25: Bm25
) -> DataFrame:
    """Return each partition's top k documents for every item in ``pairs``."""
    pairs = pairs.sort_by("term")
    terms, item_ids = (
        pairs[name].combine_chunks().dictionary_encode("encode")
        for name in ("term", "item_id")
    )
    term_freqs = _scan(texts, terms.dictionary.to_pylist())
    doc_count, total_length = term_freqs.selectExpr(
        "count(*)", "coalesce(sum(length), 1)"
    ).first()
    postings = (
        item_ids.dictionary,
        starts(np.bincount(terms.indices)),
        item_ids.indices.to_numpy(),
    )
    lookups = texts.sparkSession.sparkContext.broadcast(
        (postings, _idf_weights(term_freqs, doc_count, len(terms.dictionary)))
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = ItemPostings(*lookups.value[0])
        weights = lookups.value[1]
        top_k = TopKLists(np.ones(len(items.ids)), k)
        for batch in batches:
            _score_batch(top_k, batch, items, weights)
        item_idx, scores, doc_ids = top_k.settle()
        yield pa.record_batch(
            {"item_id": items.ids.take(item_idx), "doc_id": doc_ids, "score": scores}
        )

    length_norm = f"({bm25.b_percent} * cast(length AS decimal(12)) * {doc_count}BD) div {total_length}BD"
    damping = f"{bm25.k1_tenths} * ({100 - bm25.b_percent} + {length_norm}) AS damping"
    candidates = term_freqs.filter("doc_id IS NOT NULL AND size(terms) > 0").selectExpr(
        "doc_id", damping, "terms", "counts"
    )
    return candidates.mapInArrow(score_partition, RESULTS_SCHEMA)


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 50, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return the top k ``docs`` (doc_id, text) for each of ``items`` (item_id, text), as item_id, rank, doc_id, score.

    Each distinct term of an item adds ``w * (10^9 * tf div (1000 * tf + k1_tenths * m))``. Here ``w`` is
    floor(1000 * ln((2N + 2) / (2 df + 1))) and ``m`` is ``100 - b + b * n * N div L``, for a document of n terms
    in a corpus of N documents and L total terms. Only positive scores are returned, and ties are broken by doc_id.

    A null or empty text has no terms: such a document is excluded from corpus statistics, and such an item matches
    nothing. ``docs`` is not deduplicated, so duplicate rows are counted and ranked separately; rows with a null id
    are counted but not ranked. Rows of ``items`` with the same id, including null, form one item. If either input
    is empty, so is the result. If the items exceed one broadcast, they are split into chunks and the texts are
    scanned once per chunk, with the same result.
    """
    terms = F.array_distinct(
        F.regexp_extract_all(ascii_lower(sanitize_text("text")), F.lit(TERM_PATTERN), 0)
    )
    pairs = stage_to_parquet(
        items.select(
            F.col("item_id").cast("bigint"), F.explode(terms).alias("term")
        ).distinct()
    )
    texts = select_id_and_text(docs)
    order_by = ["score DESC", "doc_id"]

    def merge_candidates(candidates: DataFrame) -> DataFrame:
        """Take a partial top k per salted key, so that no single task receives all of an item's candidates."""
        salted = candidates.withColumn(
            "way", F.expr(f"pmod(xxhash64(doc_id), {MERGE_FAN_IN})")
        )
        return stage_to_parquet(
            top_n_per_group(salted, ["item_id", "way"], order_by, k).drop(
                "way", "place"
            )
        )

    empty_result = pairs.selectExpr("item_id", "0L AS doc_id", "0L AS score").limit(0)
    chunk_results = (
        merge_candidates(_top_k_per_partition(texts, chunk, k, bm25))
        for chunk in _split_for_broadcast(pairs)
    )
    top_k = top_n_per_group(
        reduce(DataFrame.union, chunk_results, empty_result), ["item_id"], order_by, k
    )
    return top_k.selectExpr("item_id", "place AS rank", "doc_id", "score")
