"""Cluster near-duplicate documents using LSH banding, then verify candidates on their full shingle sets.

Candidate pairs are never materialized as rows. Documents that share an LSH bucket are compared in bounded-size
batches (tiles), and each tile emits at most one edge per document. Cost is roughly linear in cluster size:

1. Documents with identical shingle sets are deduplicated to one representative.
2. A document is assigned to at most two of its oversized groups (those too large for one tile). This is enough
   to connect a large cluster of near-duplicates.
3. If such a group still spans several components, e.g. when its documents only share a passage, an exact prefix
   filter (Xiao et al., 2008) finds the documents that may have more edges. They are compared with all candidates.

Tiles are prefiltered using bitmaps of one or two bytes per shingle, which prune most pairs with no false negatives.
Only the remaining candidates' texts are shuffled, which avoids replicating texts that just share a template.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headpond.llm.arrays import hash_rows, to_list_array, splitmix64
from headpond.llm.bit_filter import prefilter_by_ids
from headpond.llm.columns import select_id_and_text
from headpond.llm.lookups import Block, BlockSource
from headpond.llm.mapped import create_mapped_folder
from headpond.llm.shingles import (
    ShingleSets,
    similarity_component_roots,
    candidate_component_roots,
)
from headpond.llm.tallies import (
    SumTable,
    PartialSums,
    shuffle_partial_sums,
    choose_shard_count,
    totals,
)
from headpond.llm.text import slice_text_batches
from headpond.operators.components import connected_components, with_component
from headpond.operators.salting import skew_safe_join
from headpond.session import stage_to_parquet

SET = ("n_shingles", "high", "low")
SKETCH_SLICE_BYTES = 2 * 2**20
BLOCK_DOCS = 256
BLOCK_SHINGLES = 500_000
LINKS_SCHEMA = pa.schema({"doc_id": pa.int64(), "other_id": pa.int64()})


class SimilarityConfig(NamedTuple):
    """Shingle size, similarity threshold and LSH banding parameters.

    The default bands miss about five in a million pairs at the threshold itself, and far fewer above it.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_width: int = 4


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = similarity.bands
        band_width = similarity.band_width
        for batch in slice_text_batches(batches, SKETCH_SLICE_BYTES):
            shingle_sets = ShingleSets.from_arrow(
                batch["text"], similarity.shingle_words
            )
            buckets = hash_rows(
                shingle_sets.sketches(bands * band_width).reshape(-1, band_width).T
            )
            columns = [
                batch["doc_id"],
                shingle_sets.sizes,
                *shingle_sets.fingerprints(),
            ]
            columns.append(to_list_array(buckets, bands * np.arange(len(batch) + 1)))
            yield pa.record_batch(columns, ["doc_id", *SET, "buckets"])

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, high bigint, low bigint, buckets array<bigint>",
    )


def _blocks(condition: str = "true") -> str:
    """Return a SQL aggregate for the number of blocks needed, based on document and shingle counts."""
    load = f"least(0.5D, greatest(1D / {BLOCK_DOCS}, n_shingles / {BLOCK_SHINGLES}))"
    return f"ceil(sum(if({condition}, {load}, 0D)))"


def _group_lsh_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with their ``group`` and its size in ``blocks``.

    Buckets with the same minimum id form one group.
    """
    members = representatives.selectExpr(
        "doc_id", "n_shingles", "explode(buckets) AS bucket"
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.expr("min(doc_id) AS group"), F.expr("count(*) AS size"))
        .filter("size > 1")
    )
    grouped = stage_to_parquet(
        skew_safe_join(members, shared_buckets, ["bucket"])
        .select("group", "doc_id", "n_shingles")
        .distinct()
    )
    # Staging gives Spark the aggregate's size, so it can broadcast a small one and avoid shuffling either side.
    large_groups = stage_to_parquet(
        grouped.groupBy("group")
        .agg(F.expr(f"{_blocks()} AS blocks"))
        .filter("blocks > 1")
    )
    return stage_to_parquet(
        grouped.join(large_groups, "group", "left").fillna(1, "blocks")
    )


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per small group, and hash-partition large groups into tiles.

    Among its large groups, a document is assigned to the one with the lowest id and to one chosen by hash.
    """
    group_choices = F.expr(
        "array(min(group), min_by(group, xxhash64(doc_id, group))) AS groups"
    )
    selected_groups = (
        members.filter("blocks > 1").groupBy("doc_id", "n_shingles").agg(group_choices)
    )
    assigned = stage_to_parquet(
        selected_groups.selectExpr(
            "doc_id", "n_shingles", "posexplode(groups) AS (deal, group)"
        )
    )
    with_block_counts = assigned.join(
        stage_to_parquet(
            assigned.groupBy("group", "deal").agg(F.expr(f"{_blocks()} AS blocks"))
        ),
        ["group", "deal"],
    )
    large_group_tiles = with_block_counts.selectExpr(
        "xxhash64(group, deal, pmod(xxhash64(doc_id, group, deal), blocks)) AS tile",
        "doc_id",
    )
    return large_group_tiles.union(
        members.filter("blocks = 1").selectExpr("xxhash64(group)", "doc_id")
    )


def _compute_shingle_bitmaps(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def build_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = ShingleSets.from_arrow(
                batch["text"], similarity.shingle_words
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingle_sets.sizes,
                    "bitmap": shingle_sets.bitmaps(),
                }
            )

    return texts.mapInArrow(
        build_bitmaps, "doc_id bigint, n_shingles bigint, bitmap binary"
    )


def _screened(
    bitmaps: DataFrame, tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prefilter ``tiles`` by bitmap, splitting them into sub-tiles connected by candidate cross-component edges.

    A sub-tile's id is a hash of its members, so one that occurs in several tiles is verified only once.
    """
    columns = ["tile", "doc_id", "n_shingles", "component_id", "bitmap"]

    def prefilter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, tile_rows in groupby(rows, itemgetter(0)):
            _, *numeric_columns, tile_bitmaps = zip(*dict.fromkeys(tile_rows))
            ids, sizes, components = np.array(numeric_columns)
            roots = candidate_component_roots(
                tile_bitmaps, sizes, components, similarity.percent
            )
            if (has_candidates := np.bincount(roots)[roots] > 1).any():
                tile_ids = np.zeros(len(ids), np.uint64)
                np.add.at(tile_ids, roots, splitmix64(ids.view(np.uint64)))
                yield pa.record_batch(
                    {
                        "tile": tile_ids[roots[has_candidates]].view(np.int64),
                        "doc_id": ids[has_candidates],
                    }
                )

    partitioned = bitmaps.join(tiles, "doc_id").select(*columns).repartition("tile")
    return stage_to_parquet(
        partitioned.sortWithinPartitions("tile")
        .mapInArrow(prefilter_tiles, "tile bigint, doc_id bigint")
        .distinct()
    )


def _confirmed_links(
    texts: DataFrame, tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges that span the connected components within each of ``tiles`` (tile, doc_id)."""

    def iter_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in slice_text_batches(batches):
            shingle_sets = ShingleSets.from_arrow(
                batch["text"], similarity.shingle_words
            )
            yield from zip(
                batch["tile"].to_pylist(),
                batch["doc_id"].to_pylist(),
                shingle_sets.split(),
            )

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(iter_shingle_sets(batches), itemgetter(0)):
            shingles_by_id = {doc_id: shingles for _, doc_id, shingles in rows}
            ids = np.array(list(shingles_by_id))
            roots = ids[
                similarity_component_roots(
                    list(shingles_by_id.values()), similarity.percent
                )
            ]
            if (is_linked := roots != ids).any():
                yield pa.record_batch([ids[is_linked], roots[is_linked]], LINKS_SCHEMA)

    partitioned = (
        texts.join(tiles, "doc_id").select("tile", "doc_id", "text").repartition("tile")
    )
    return partitioned.sortWithinPartitions("tile").mapInArrow(
        verify_tiles, "doc_id bigint, other_id bigint"
    )


def _select_rare_shingles(
    texts: DataFrame, shingle_count: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's rarest shingles as ``bucket``, with the ``largest`` set size it could match through each."""
    spark = texts.sparkSession
    passthrough_columns = ["doc_id", "n_shingles", "component_id"]
    frequency_table = SumTable(
        create_mapped_folder(spark),
        "shingles",
        choose_shard_count(spark, shingle_count),
        sum_count=1,
    )

    def iter_shingle_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for batch in slice_text_batches(batches):
            shingle_sets = ShingleSets.from_arrow(
                batch["text"], similarity.shingle_words
            )
            yield {
                **shingle_sets._asdict(),
                **{name: batch[name].to_numpy() for name in passthrough_columns},
            }

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[PartialSums]:
        return (
            PartialSums([block["hashes"]], [np.ones(len(block["hashes"]), np.uint8)])
            for block in iter_shingle_blocks(batches)
        )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, counts = totals(batches, 1, 1)
        frequency_table.write(shard, counts.take(counts.sums[0] > 1))
        yield pa.record_batch({"shard": [shard]})

    def select_rarest(block: Block, sums: Iterator[np.ndarray]) -> pa.RecordBatch:
        shingle_sets = ShingleSets(*map(block.get, ShingleSets._fields))
        percent = similarity.percent
        rows, shingles, overlaps = shingle_sets.rarest(next(sums)[:, 0], percent)
        columns = {name: block[name][rows] for name in passthrough_columns} | {
            "bucket": shingles.view(np.int64)
        }
        return pa.record_batch(
            columns
            | {
                "largest": overlaps * (100 + percent) // percent
                - shingle_sets.sizes[rows]
            }
        )

    shuffle_partial_sums(texts, count_shingles, frequency_table.shards).mapInArrow(
        write_shard, "shard bigint"
    ).count()
    rows, select_fn = BlockSource(texts, iter_shingle_blocks).looked_up(
        [frequency_table], lambda block: [hash_rows([block["hashes"]])], select_rarest
    )
    return rows.mapInArrow(
        select_fn,
        ", ".join(
            f"{name} bigint" for name in (*passthrough_columns, "bucket", "largest")
        ),
    )


def _build_remaining_tiles(rare_shingles: DataFrame) -> DataFrame:
    """Build tiles that cover every cross-component candidate pair sharing a rare shingle.

    Buckets are grouped by their most frequent component, whose blocks need not be compared with each other.
    """
    by_component = rare_shingles.groupBy("bucket", "component_id").agg(
        F.expr("count(*) AS size"),
        F.expr("min(n_shingles) AS fewest"),
        F.expr("max(largest) AS most"),
    )
    bucket_stats = by_component.groupBy("bucket").agg(
        F.expr("max(struct(size, component_id)).component_id AS group"),
        F.expr("min(fewest) AS fewest"),
        F.expr("max(most) AS most"),
        F.expr("count(*) AS components"),
    )
    candidates = skew_safe_join(
        rare_shingles, bucket_stats.filter("components > 1"), ["bucket"]
    ).filter("largest >= fewest AND n_shingles <= most")
    members = stage_to_parquet(
        candidates.selectExpr(
            "group", "doc_id", "n_shingles", "component_id = group AS inside"
        ).distinct()
    )
    block_counts = members.groupBy("group").agg(
        F.expr(f"{_blocks('NOT inside')} AS outer_blocks"),
        F.expr(f"{_blocks('inside')} AS inner_blocks"),
    )
    block_pairs = skew_safe_join(
        members, block_counts.filter("outer_blocks > 0"), ["group"]
    ).selectExpr(
        "group",
        "doc_id",
        "if(inside, outer_blocks, 0) + pmod(xxhash64(doc_id), if(inside, inner_blocks, outer_blocks)) AS block",
        "explode(sequence(0, outer_blocks + if(inside, 0, inner_blocks) - 1)) AS partner",
    )
    return block_pairs.selectExpr(
        "xxhash64(group, least(block, partner), greatest(block, partner)) AS tile",
        "doc_id",
    )


def _find_components(
    texts: DataFrame, representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    members = _group_lsh_buckets(representatives)
    candidates = stage_to_parquet(prefilter_by_ids(texts, members.select("doc_id")))
    bitmaps = stage_to_parquet(_compute_shingle_bitmaps(candidates, similarity))
    tiles = _screened(
        bitmaps.withColumn("component_id", F.col("doc_id")),
        _build_initial_tiles(members),
        similarity,
    )
    components = connected_components(
        stage_to_parquet(_confirmed_links(candidates, tiles, similarity))
    )

    large_group_members = with_component(
        members.filter("blocks > 1"), "doc_id", components, "component_id"
    )
    unresolved_groups = (
        large_group_members.groupBy("group")
        .agg(F.expr("min(component_id) < max(component_id) AS divided"))
        .filter("divided")
    )
    unresolved_docs = (
        large_group_members.join(stage_to_parquet(unresolved_groups), "group")
        .select("doc_id", "n_shingles", "component_id")
        .distinct()
    )
    unresolved_docs = stage_to_parquet(unresolved_docs)
    if not (shingle_count := unresolved_docs.agg(F.sum("n_shingles")).first()[0]):
        return components
    unresolved_texts = stage_to_parquet(candidates.join(unresolved_docs, "doc_id"))
    tiles = _build_remaining_tiles(
        stage_to_parquet(
            _select_rare_shingles(unresolved_texts, shingle_count, similarity)
        )
    )
    tiles = _screened(
        bitmaps.join(unresolved_docs.drop("n_shingles"), "doc_id"), tiles, similarity
    )
    texts_to_verify = prefilter_by_ids(unresolved_texts, tiles.select("doc_id"))
    return connected_components(
        stage_to_parquet(_confirmed_links(texts_to_verify, tiles, similarity)).union(
            components
        )
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each row of ``docs`` (doc_id, text).

    Text is tokenized on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hashes.
    A component's id is its smallest doc_id, which is the document kept. Null texts and texts without words match
    nothing. Rows with a null id also match nothing and are kept with a null component. Duplicate rows count as
    one document.
    """
    texts = select_id_and_text(docs)
    sketches = stage_to_parquet(_compute_sketches(texts, similarity))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representative_aggs = F.expr("min(doc_id) AS doc_id"), F.expr(
        "first(buckets) AS buckets"
    )
    representatives = stage_to_parquet(
        valid_sketches.groupBy(*SET).agg(*representative_aggs)
    )
    components = _find_components(texts, representatives, similarity)
    components_by_set = with_component(
        representatives.drop("buckets"), "doc_id", components, "component_id"
    ).drop("doc_id")
    return skew_safe_join(sketches, components_by_set, SET, "left").selectExpr(
        "doc_id",
        "n_shingles",
        "if(doc_id IS NULL, NULL, coalesce(component_id, doc_id)) AS component_id",
        "coalesce(doc_id = component_id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all columns and one row per non-null id."""
    by_id = (
        find_near_duplicates(docs, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    doc_stats = by_id.agg(F.expr("bool_or(kept) AS kept"), F.expr("count(*) AS copies"))
    affected = stage_to_parquet(
        doc_stats.filter("NOT kept OR copies > 1").drop("copies")
    )
    join_condition = docs["doc_id"] == affected["doc_id"]
    duplicate_ids = affected.filter("kept")
    unaffected = docs.join(affected, join_condition, "left_anti")
    if duplicate_ids.isEmpty():
        return unaffected
    return unaffected.union(
        docs.join(duplicate_ids, join_condition, "left_semi").dropDuplicates(["doc_id"])
    )
