"""Column expressions and DataFrame helpers shared by several operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``BATCH_BYTES``, unless the session already configures a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def sanitize_text(name: str) -> Column:
    """Cast the column to valid UTF-8 text and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, and limit the Arrow batch size for Python tasks."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using ``lower`` as a fast path for all-ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def host_and_path(name: str) -> tuple[Column, Column]:
    """Extract a URL's host (from the first ``://`` to ``/``, ``?`` or ``#``) and path. Both are empty if unmatched."""
    host, path = (
        F.regexp_extract(sanitize_text(name), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold using the CRC-32 of its id as a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def sample_by_hash(df: DataFrame, sample_size: int, *key_columns: str) -> DataFrame:
    """Deterministically sample the ``sample_size`` rows with the lowest hash of ``key_columns``. Scans ``df`` twice.

    Rows are prefiltered by a hash threshold. With only a limit, every task would send ``sample_size`` rows to one task.
    """
    fraction = (2 * sample_size + 100) / max(1, df.count())
    key_hash = F.xxhash64(*key_columns)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *df.columns)
        .limit(sample_size)
    )
