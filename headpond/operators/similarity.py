"""Fuzzy-match texts at most two edits apart per group, using blocking to avoid comparing all pairs in large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from headpond.operators.salting import skew_safe_join, pair_up
from headpond.session import materialize

MAX_EDIT_DISTANCE = 2
MAX_BRUTE_FORCE_TEXTS = 32
MAX_SHORT_TEXT_LENGTH = 32


def is_similar(text: str, other: str) -> str:
    """Build a SQL predicate for a Levenshtein distance of at most two code points. False if either text is null."""
    return f"coalesce(levenshtein({text}, {other}, {MAX_EDIT_DISTANCE}) >= 0, false)"


def _blocking_keys_sql(text: str) -> str:
    """Build a SQL array of hashed blocking keys. Similar texts always share at least one key.

    Similar short texts become equal after deleting up to two characters from each. Long texts are split into
    three segments, at least one of which appears unchanged in the other text, offset by at most two positions.
    """

    def deletion_variants_sql(source: str) -> str:
        return f"transform(sequence(1, length({source}) + 1), i -> overlay({source}, '', i, 1))"

    deletion_hashes = f"transform(flatten(transform({deletion_variants_sql(text)}, shorter -> {deletion_variants_sql('shorter')})), rest -> xxhash64(rest))"
    segment_hash = f"xxhash64(whole, k, substring({text}, int(k * (whole div 3) + 1 + shift), int(whole div 3)))"
    lengths = f"sequence(length({text}) - {MAX_EDIT_DISTANCE}, length({text}) + {MAX_EDIT_DISTANCE})"
    segment_hashes = f"""flatten(flatten(transform({lengths}, whole ->
        transform(sequence(0, 2), k -> transform(sequence(-{MAX_EDIT_DISTANCE}, {MAX_EDIT_DISTANCE}), shift -> {segment_hash})))))"""
    return f"""array_union(if(length({text}) <= {MAX_SHORT_TEXT_LENGTH + MAX_EDIT_DISTANCE}, {deletion_hashes}, array()),
                           if(length({text}) > {MAX_SHORT_TEXT_LENGTH}, {segment_hashes}, array()))"""


def find_similar_texts(
    rows: DataFrame, group_keys: Sequence[str], text: str
) -> DataFrame:
    """Pair each distinct ``text`` with every similar ``other_<text>`` in its group, including itself."""
    texts = rows.filter(f"{text} IS NOT NULL").select(*group_keys, text).distinct()
    with_counts = skew_safe_join(texts, texts.groupBy(*group_keys).count(), group_keys)
    signature_expr = f"explode(if(count <= {MAX_BRUTE_FORCE_TEXTS}, array(0L), {_blocking_keys_sql(text)})) AS signature"
    signatures = materialize(with_counts.selectExpr(*group_keys, text, signature_expr))
    candidates = pair_up(
        signatures,
        signatures.withColumnRenamed(text, f"other_{text}"),
        [*group_keys, "signature"],
        text,
    )
    return (
        candidates.filter(is_similar(text, f"other_{text}"))
        .drop("signature")
        .distinct()
    )
