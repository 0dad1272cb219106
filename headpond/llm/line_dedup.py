"""Deduplicate lines repeated across many documents. Only line hashes are sorted, and only bitmaps are joined back.

Implemented entirely in Spark SQL, so no rows are serialized to Python.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headpond.functions.sql import let
from headpond.llm.columns import ascii_lower, column_named
from headpond.session import stage_to_parquet, task_count

WHITE_SPACE = " \t\n\v\f\r"
SPLIT_LINES_EXPR = r"split(coalesce(text, ''), '\n', -1)"
HASH_COLUMNS = ("high", "low")
HOT_KEYS_PER_TASK = 4
SAMPLES_PER_HOT_KEY = 50


def _hash_line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the 128-bit key hash, doc_id and position of each line whose trimmed length is at least ``min_length``."""
    lines = docs.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", f"posexplode({SPLIT_LINES_EXPR}) AS (position, line)"
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(
        F.length("line") >= min_length
    )
    keyed = trimmed.withColumn("key", ascii_lower(F.col("line")))
    return keyed.selectExpr(
        "xxhash64(0, key) AS high", "xxhash64(1, key) AS low", "doc_id", "position"
    )


def _aggregate_hot_keys(occurrences: DataFrame) -> DataFrame:
    """Compute exact aggregates for the few hot keys that would cause partition skew.

    Hot keys are detected by sampling. Missing one slows the sort but does not change the result.
    """
    max_hot_keys = HOT_KEYS_PER_TASK * task_count(occurrences.sparkSession)
    fraction = min(
        1.0, max_hot_keys * SAMPLES_PER_HOT_KEY / max(1, occurrences.count())
    )
    sampled = occurrences.sample(fraction, seed=0).groupBy(*HASH_COLUMNS).count()
    hot_keys = (
        sampled.filter(F.col("count") >= SAMPLES_PER_HOT_KEY)
        .orderBy(F.desc("count"), *HASH_COLUMNS)
        .limit(max_hot_keys)
    )
    hot_occurrences = occurrences.join(
        F.broadcast(hot_keys), list(HASH_COLUMNS), "left_semi"
    )
    aggregates = F.expr("max(doc_id) AS first_doc"), F.expr(
        "count(DISTINCT doc_id) AS holders"
    )
    return stage_to_parquet(hot_occurrences.groupBy(*HASH_COLUMNS).agg(*aggregates))


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 40, min_docs: int = 5
) -> DataFrame:
    """Return ``n_dropped`` and the ``keep`` bitmap for each document in ``docs`` (doc_id, text) with lines to drop.

    The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at least
    ``min_length`` code points and appears in at least ``min_docs`` documents, all its occurrences are kept in the
    document with the largest id and dropped elsewhere. Duplicate rows count as one document, and rows with a null
    id are ignored.

    Line i is kept if bit i % 64 of word i // 64 is set. ``keep`` lists only the words with an unset bit, in order.
    """
    occurrences = stage_to_parquet(_hash_line_occurrences(docs, min_length))
    with_hot_stats = occurrences.join(
        F.broadcast(_aggregate_hot_keys(occurrences)), list(HASH_COLUMNS), "left"
    )
    # Salt hot keys with doc_id so that range partitioning can split them across partitions.
    salted = with_hot_stats.withColumn(
        "run", F.expr("if(holders IS NULL, 0, doc_id)")
    ).repartitionByRange(*HASH_COLUMNS, "run")
    window = Window.partitionBy(*HASH_COLUMNS, "run").orderBy(
        F.desc("doc_id"), "position"
    )
    flagged = salted.withColumn(
        "opens_doc", ~F.lag("doc_id").over(window).eqNullSafe(F.col("doc_id"))
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregates = {
        "holders": F.count_if("opens_doc").over(full_window),
        "first_doc": F.first("doc_id").over(full_window),
    }
    with_stats = flagged.withColumns(
        {name: F.coalesce(name, aggregate) for name, aggregate in aggregates.items()}
    )
    duplicates = with_stats.filter(f"holders >= {min_docs} AND doc_id < first_doc")
    bitmap_words = duplicates.groupBy(
        "doc_id", F.expr("int(position div 64) AS word")
    ).agg(F.expr("~bit_or(shiftleft(1L, position % 64)) AS bits"))
    return bitmap_words.groupBy("doc_id").agg(
        F.expr("sum(bit_count(~bits)) AS n_dropped"),
        F.expr("sort_array(collect_list(struct(word, bits))) AS keep"),
    )


def _filter_lines(bitmap_col: str) -> Column:
    """Filter the lines of ``text`` by the bitmap in ``bitmap_col``. A null bitmap leaves the text unchanged."""
    gap = f"entry.word - if(place = 0, 0, {bitmap_col}[place - 1].word + 1)"
    dense_bitmap = f"flatten(transform({bitmap_col}, (entry, place) -> concat(array_repeat(-1L, {gap}), array(entry.bits))))"
    is_bit_set = "bit_get(coalesce(get(words, int(place div 64)), -1L), place % 64) = 1"
    filtered_lines = let(
        "words",
        dense_bitmap,
        f"filter({SPLIT_LINES_EXPR}, (line, place) -> {is_bit_set})",
    )
    return F.expr(
        rf"if({bitmap_col} IS NULL, text, array_join({filtered_lines}, '\n'))"
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, drop_emptied: bool = False
) -> DataFrame:
    """Filter the lines of ``text`` by ``bitmaps``, preserving all columns of ``docs``. A null text stays null.

    With ``drop_emptied``, also drop documents that had lines removed and are left with only whitespace.
    All other rows are kept.
    """
    bitmap_col = f"keep_{uuid.uuid4().hex}"
    joined = docs.join(
        bitmaps.select("doc_id", F.col("keep").alias(bitmap_col)), "doc_id", "left"
    )
    filtered = joined.withColumn("text", _filter_lines(bitmap_col))
    if drop_emptied:
        filtered = filtered.filter(
            F.isnull(bitmap_col) | (F.btrim("text", F.lit(WHITE_SPACE)) != "")
        )
    return filtered.select(*map(column_named, docs.columns))


def dedup_lines(docs: DataFrame, min_length: int = 40, min_docs: int = 5) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the deduplicated ``text`` for each row.

    See :func:`build_keep_bitmaps` for the deduplication rules. A null or empty text counts as one empty line.
    If all of a document's lines are dropped, its text is empty.
    """
    texts = docs.selectExpr("doc_id", "coalesce(string(text), '') AS text")
    return texts.join(
        build_keep_bitmaps(texts, min_length, min_docs), "doc_id", "left"
    ).select(
        "doc_id",
        F.expr(
            r"bigint(octet_length(text) - octet_length(replace(text, '\n')) + 1) AS n_lines"
        ),
        F.expr("coalesce(n_dropped, 0L) AS n_dropped"),
        _filter_lines("keep").alias("text"),
    )
