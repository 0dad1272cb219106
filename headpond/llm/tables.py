"""Schemas and readers for the corpus tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headpond.sources import folders
from headpond.sources.tables import SMALL_BYTES_PER_CORE

# The first column of each table is its id.
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "findings": "doc_id bigint, path string, before string, value string, after string, is_secret boolean",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning a single small file across all cores."""
    df = read_table(spark, data_dir, name)
    path = f"{data_dir}/{name}.parquet"
    cores = spark.sparkContext.defaultParallelism
    if (
        folders.is_file(spark, path)
        and folders.size_in_bytes(spark, path) < cores * SMALL_BYTES_PER_CORE
    ):
        return df.repartition(cores, df.columns[0])
    return df
