"""Detect credentials in text. Broad regexes find candidates, and a random forest filters out false positives.

The forest is trained on manually labelled findings. Its features include a value's length, character class
transitions and dictionary coverage, along with tokens from its path and surrounding text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise, product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from headpond.functions.sql import double
from headpond.llm.columns import (
    limit_arrow_batch_size,
    sample_by_hash,
    select_id_and_text,
    sanitize_text,
)
from headpond.llm.text import tokenize_alphanumeric, slice_text_batches
from headpond.session import stage_to_parquet

CREDENTIAL_NAME_PATTERN = r"(?i:passw(?:or)?d|pwd|secret|token|credential|(?:api|access|auth|private)[ _-]?key)"
# Regex for each kind of finding. Its only capture group is the value. When matches overlap, the leftmost is used.
PATTERNS = {
    "private_key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s([A-Za-z0-9+/=\s]{31,}[A-Za-z0-9+/=])",
    "url_password": r"://[^\s/:@]*:([^\s/@]{4,})@",
    "assignment": CREDENTIAL_NAME_PATTERN
    + r"""[\w-]*["']?\]?[ \t]*[:=]{1,2}>?[ \t]*["']?([^\s"',;]{6,})""",
    "cloud_key": r"\b(AKIA[A-Z0-9]{16})\b",
    "opaque": r"([A-Za-z0-9+/_-]{20,}(?:\.[A-Za-z0-9_-]{10,})*={0,2})",
}
COMBINED_PATTERN = "|".join(PATTERNS.values())
# Common words in placeholders and source code, treated as dictionary words regardless of the corpus.
PLACEHOLDER_WORDS = """
    access account admin change client config default dummy environ example false here insert none null password
    placeholder redacted replace sample secret service string test token true user value your
""".split()
PLAIN_WORDS_PATTERN = re.compile(
    r"(?:[A-Z]?[a-z]++|[A-Z]++)(?:[/_-](?:[A-Z]?[a-z]++|[A-Z]++))*"
)
CONTEXT_CHARACTERS = 64
CONTEXT_WORD_COUNT = 3
WORD_LENGTHS = range(4, 17)
COUNT_SLICE_BYTES = 8 * 2**20
FINDINGS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
    }
)


class SecretFilter(NamedTuple):
    """A random forest and its feature vocabularies. Single-class training data gives a ``constant`` score instead."""

    dictionary: Sequence[str]
    context_words: Sequence[str]
    forest: RandomForestClassificationModel | None
    constant: float


def _iter_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    """Yield (kind, match) pairs. If a long credential name matches as opaque, its assignment takes precedence."""
    pattern = re.compile(COMBINED_PATTERN, re.ASCII)
    name_pattern = re.compile(CREDENTIAL_NAME_PATTERN)
    kinds = ["", *PATTERNS]
    pos = 0
    while match := pattern.search(text, pos):
        if kinds[match.lastindex] == "opaque" and (
            name_match := name_pattern.search(text, *match.span())
        ):
            assignment_match = pattern.match(text, name_match.start())
            match = (
                assignment_match
                if assignment_match
                and kinds[assignment_match.lastindex] == "assignment"
                else match
            )
        yield kinds[match.lastindex], match
        pos = match.end()


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return the candidate credentials in ``docs`` (doc_id, text and the column named by ``path_col``).

    Each finding has a ``kind``, a ``value``, zero-based start and end offsets in code points, and the text
    ``before`` and ``after`` it. Rows are scanned independently. Null text yields no findings, and a null path
    becomes an empty string.
    """

    def extract_findings(row: dict) -> Iterator[dict]:
        text = row.pop("text")
        for kind, match in _iter_matches(text):
            start, end = match.span(match.lastindex)
            if kind != "opaque" or not PLAIN_WORDS_PATTERN.fullmatch(text, start, end):
                before = text[max(0, match.start() - CONTEXT_CHARACTERS) : start]
                after = text[end : end + CONTEXT_CHARACTERS]
                yield dict(
                    row,
                    start=start,
                    end=end,
                    kind=kind,
                    before=before,
                    value=text[start:end],
                    after=after,
                )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            matching_rows = batch.filter(
                pc.match_substring_regex(batch["text"], COMBINED_PATTERN)
            )
            findings = [
                finding
                for row in matching_rows.to_pylist()
                for finding in extract_findings(row)
            ]
            yield pa.RecordBatch.from_pylist(findings, FINDINGS_SCHEMA)

    limit_arrow_batch_size(docs.sparkSession)
    input_df = docs.select(
        F.col("doc_id").cast("bigint"),
        sanitize_text(path_col).alias("path"),
        sanitize_text("text").alias("text"),
    )
    return input_df.mapInArrow(scan_partition, from_arrow_schema(FINDINGS_SCHEMA))


def build_word_dictionary(docs: DataFrame, min_share: float = 2e-6) -> list[str]:
    """Return the corpus words that occur at least twice and have a relative frequency of at least ``min_share``.

    The relative threshold keeps the dictionary stable as the corpus grows and caps it at 1 / ``min_share`` words.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, COUNT_SLICE_BYTES):
            token_chunks = [
                tokenize_alphanumeric(chunk["text"]).to_arrow()
                for chunk in slice_text_batches([batch])
            ]
            words, counts = pa.chunked_array(token_chunks).value_counts().flatten()
            is_word = pc.and_(
                pc.ascii_is_alpha(words),
                pc.is_in(pc.binary_length(words), pa.array(WORD_LENGTHS)),
            )
            yield pa.record_batch(
                {"word": words.cast(pa.string()), "count": counts}
            ).filter(is_word)

    partial_counts = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(count_words, "word string, count bigint")
    )
    word_counts = stage_to_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    min_count = max(2, min_share * (word_counts.agg(F.sum("count")).first()[0] or 0))
    return sorted(
        word_counts.where(F.col("count") >= min_count).toArrow()["word"].to_pylist()
    )


def _value_features(value: str, dictionary: ahocorasick.Automaton) -> list[float]:
    """Return length, entropy, dictionary coverage, repeated or sequential character rate, and class transition rates.

    All features except length are quantized, e.g. a transition is absent, present or dominant. Finer values vary
    by chance among random strings of the same kind, so trees would overfit to them instead of learning the context.
    """
    char_classes = [
        "a" if c.islower() else "A" if c.isupper() else "9" if c.isdigit() else "-"
        for c in value
    ]
    char_count = max(1, len(value))
    pair_count = max(1, len(value) - 1)
    transitions = Counter(pairwise(char_classes))
    covered = {
        pos
        for end, length in dictionary.iter(value.lower())
        for pos in range(end - length, end)
    }
    return [
        len(value),
        round(
            -sum(
                count / char_count * math.log2(count / char_count)
                for count in Counter(value).values()
            )
        ),
        round(4 * len(covered) / char_count),
        round(
            2
            * sum(
                abs(ord(first) - ord(second)) <= 1 for first, second in pairwise(value)
            )
            / pair_count
        ),
        *(
            math.ceil(2 * transitions[pair] / pair_count)
            for pair in product("aA9-", repeat=2)
        ),
    ]


def _context_tokens() -> Column:
    """Return a finding's path tokens and the nearest tokens before and after it on its line, prefixed by source.

    Any preceding credential name also emits one shared token, so the feature can be learned from few labels.
    """

    def tokenize_sql(text_expr: str) -> str:
        camel_case_split = (
            f"regexp_replace(coalesce({text_expr}, ''), '([a-z])([A-Z])', '$1 $2')"
        )
        return rf"regexp_extract_all(lower({camel_case_split}), r'\p{{L}}+', 0)"

    before, after = tokenize_sql(r"substring_index(before, '\n', -1)"), tokenize_sql(
        r"substring_index(after, '\n', 1)"
    )
    before, after = (
        f"slice({side}, 1, {CONTEXT_WORD_COUNT})"
        for side in (f"reverse({before})", after)
    )
    credential_token = f"if(array_join(reverse({before}), ' ') RLIKE '{CREDENTIAL_NAME_PATTERN}', array('credential'), array())"
    tokens_by_prefix = {
        "/": tokenize_sql("path"),
        "<": before,
        ">": after,
        "=": credential_token,
    }
    prefixed_tokens = (
        f"transform({tokens}, word -> '{prefix}' || word)"
        for prefix, tokens in tokens_by_prefix.items()
    )
    return F.expr(f"array_distinct(concat({', '.join(prefixed_tokens)}))")


def _features(dictionary: Sequence[str], context_words: Sequence[str]) -> Column:
    @F.arrow_udf("array<double>")
    def extract_features(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in (*PLACEHOLDER_WORDS, *dictionary):
            automaton.add_word(word)
        automaton.make_automaton()
        for values, contexts in batches:
            rows = zip(values.to_pylist(), map(set, contexts.to_pylist()))
            features = [
                _value_features(value, automaton)
                + [float(w in context) for w in context_words]
                for value, context in rows
            ]
            yield pa.array(features, pa.list_(pa.float64()))

    return extract_features(sanitize_text("value"), _context_tokens())


def _select_context_words(sample: DataFrame, positive_rate: float) -> list[str]:
    """Select the context words most associated with either label, ranked by z-score against ``positive_rate``.

    Among n words, z-scores up to sqrt(2 ln n) occur by chance. Those words are excluded to avoid overfitting.
    """
    expected, variance = (
        f"count(*) * {double(rate)}"
        for rate in (positive_rate, positive_rate * (1 - positive_rate))
    )
    z_score = F.expr(
        f"round(abs(sum(label) - {expected}) / sqrt({variance}), 6) AS leaning"
    )
    word_scores = (
        sample.select("label", F.explode(_context_tokens()).alias("word"))
        .groupBy("word")
        .agg(z_score)
    )
    significant_words = word_scores.where(
        F.col("leaning") > math.sqrt(2 * math.log(max(1, word_scores.count())))
    )
    return [
        row["word"]
        for row in significant_words.orderBy(F.desc("leaning"), "word").collect()
    ]


def train_secret_filter(
    findings: DataFrame,
    dictionary: Sequence[str] = (),
    max_examples: int = 20_000,
    trees: int = 40,
) -> SecretFilter:
    """Train on a hash-based sample of up to ``max_examples`` ``findings`` (path, before, value, after, is_secret).

    Context words significantly associated with either label become features. Rows with a null label are ignored.
    If no rows are labelled, the model classifies every finding as a secret.
    """
    labelled = findings.where("is_secret IS NOT NULL").select(
        "value",
        "path",
        "before",
        "after",
        F.col("is_secret").cast("double").alias("label"),
    )
    sample = stage_to_parquet(
        sample_by_hash(
            stage_to_parquet(labelled), max_examples, *labelled.columns
        ).withColumn("draw", F.xxhash64("*"))
    )
    min_label, max_label, positive_rate = sample.selectExpr(
        "min(label)", "max(label)", "avg(label)"
    ).first()
    if min_label == max_label:
        return SecretFilter(
            dictionary, [], None, 1.0 if min_label is None else min_label
        )
    context_words = _select_context_words(sample, positive_rate)
    # Random forest sampling depends on partitioning, so partition deterministically for reproducible results.
    partitioned = sample.repartitionById(
        8, F.expr("int(pmod(draw, 8))")
    ).sortWithinPartitions("draw")
    training_df = partitioned.select(
        array_to_vector(_features(dictionary, context_words)).alias("features"), "label"
    ).persist()
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=12, featureSubsetStrategy="0.25", seed=0
    ).fit(training_df)
    training_df.unpersist()
    return SecretFilter(dictionary, context_words, forest, math.nan)


def classify_findings(findings: DataFrame, model: SecretFilter) -> DataFrame:
    """Add a ``score`` in [0, 1] and ``is_secret`` (score >= 0.5) to the output of :func:`find_candidates`."""
    if model.forest is None:
        scored = findings.withColumn("score", F.lit(model.constant))
    else:
        features = array_to_vector(_features(model.dictionary, model.context_words))
        predictions = model.forest.transform(
            findings.select(*FINDINGS_SCHEMA.names, features.alias("features"))
        )
        scored = predictions.withColumn("score", vector_to_array("probability")[1])
    return scored.select(
        *FINDINGS_SCHEMA.names, "score", F.expr("score >= 0.5 AS is_secret")
    )


def scan_secrets(
    docs: DataFrame, model: SecretFilter, path_col: str = "source"
) -> DataFrame:
    """Return the location, kind, score and prediction of each finding in ``docs``. Matched values are omitted."""
    return classify_findings(find_candidates(docs, path_col), model).drop(
        "before", "value", "after"
    )
