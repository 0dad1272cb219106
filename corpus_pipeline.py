"""Training corpus pipeline: toxicity filtering, line and near-duplicate removal, decontamination and BPE encoding.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last preserve
their input columns, regardless of name. Null and empty texts pass every filter. Rows with a null id are scored
and encoded, but excluded from comparisons with other rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.llm import bpe, jobs
from headpond.llm.columns import limit_arrow_batch_size
from headpond.llm.decontamination import find_contaminated_pairs
from headpond.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from headpond.llm.near_duplicates import drop_near_duplicates
from headpond.llm.tables import read_repartitioned, read_table
from headpond.llm.toxicity import toxicity_score
from headpond.session import stage_to_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    limit_arrow_batch_size(spark)
    return docs.filter(
        toxicity_score(jobs.build_toxicity_model(spark, sf_dir))
        < jobs.TOXICITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents, keeping each in one. Drop documents this empties."""
    deduped_df = apply_bitmaps(docs, build_keep_bitmaps(docs), drop_emptied=True)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the smallest id."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    contaminated_df = stage_to_parquet(
        find_contaminated_pairs(docs, read_table(spark, sf_dir, "benchmark")).select(
            "doc_id"
        )
    )
    return docs.join(
        contaminated_df, docs["doc_id"] == contaminated_df["doc_id"], "left_anti"
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return its token ``ids`` and token count."""
    encoded_df = bpe.encode_texts(docs, jobs.load_default_vocabulary(spark))
    return encoded_df.selectExpr("doc_id", "bigint(size(ids)) AS n_tokens", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_to_parquet(stage_fn(spark, docs, sf_dir))
    return docs
