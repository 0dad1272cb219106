"""A size-bounded Bloom filter, built with Spark and probed with vectorized lookups inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 2**22
# The low bits of a hash select a 64-bit word, and three 6-bit fields in its high bits each select a bit in that word.
BIT_SHIFTS = (40, 46, 52)


def build_bloom_filter(hashes: DataFrame) -> Broadcast[np.ndarray]:
    """Build and broadcast a Bloom filter of at most 32 MiB from one column of 64-bit hashes, which is scanned twice.

    The false positive rate rises for very large inputs, but there are no false negatives.
    """
    num_words = min(MAX_WORDS, 2 ** hashes.count().bit_length())
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in BIT_SHIFTS
    )
    words = (
        hashes.toDF("hash")
        .groupBy(F.expr(f"hash & {num_words - 1}"))
        .agg(F.expr(f"bit_or({mask_sql})"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[words[0].to_numpy()] = words[1].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bloom_filter.view(np.uint64))


def probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the filter."""
    words = bloom_filter[(hashes & np.uint64(len(bloom_filter) - 1)).view(np.int64)]
    is_match = np.uint64(1)
    for shift in BIT_SHIFTS:
        is_match = is_match & words >> (hashes >> shift & 63)
    return np.flatnonzero(is_match)


def prefilter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter ``df`` to rows whose id is in the single column of ``ids``, without a shuffle. Allows false positives."""
    [id_column] = ids.columns
    bloom_filter = build_bloom_filter(ids.select(F.xxhash64(id_column)))

    @F.arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        is_match = np.zeros(len(hashes), bool)
        is_match[
            probe_bloom_filter(bloom_filter.value, hashes.to_numpy().view(np.uint64))
        ] = True
        return pa.array(is_match)

    return df.filter(might_contain(F.xxhash64(id_column)))
