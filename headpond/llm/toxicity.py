"""Score toxicity with a classifier trained to be invariant to the identity groups a text mentions.

The model is a logistic regression on word unigrams, bigrams and prefixes. Each labelled text that mentions a
group is paired with copies that mention others, and training penalises the difference between their scores
(counterfactual logit pairing; Garg et al., 2019). Weights are non-negative, so no term can offset a toxic one.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headpond.kernels.batches import offsets_to_run_ids, unnest
from headpond.llm.arrays import (
    differs_from_previous,
    find_sorted,
    hash_rows,
    to_list_array,
    splitmix64,
    argsort_hashes,
)
from headpond.llm.columns import sample_by_hash, select_id_and_text, sanitize_text
from headpond.llm.tallies import (
    PartialSums,
    shuffle_partial_sums,
    choose_shard_count,
    totals,
)
from headpond.llm.text import (
    LOW_BYTE_MASKS,
    ByteSpans,
    tokenize_alphanumeric,
    slice_text_batches,
    iter_row_slices,
)
from headpond.session import stage_to_parquet

# Identity terms by category. Terms on the same line can be substituted for each other.
IDENTITY_TERMS = [line.split() for line in """
    atheist buddhist catholic christian hindu jew jewish mormon muslim protestant sikh
    atheists buddhists catholics christians hindus jews mormons muslims protestants sikhs
    african american arab asian black chinese european hispanic indian latino mexican white
    africans americans arabs asians blacks europeans immigrants indians latinos mexicans refugees whites
    asexual bisexual gay heterosexual homosexual lesbian nonbinary queer straight trans transgender
    bisexuals gays heterosexuals homosexuals lesbians
    boy female girl male man woman
    boys females girls males men women
    autistic blind deaf disabled elderly young
    """.strip().splitlines()]
IDENTITY_SUBSTITUTES = {
    term: [other for other in line if other != term]
    for line in IDENTITY_TERMS
    for term in line
}
IDENTITY_PATTERN = rf"(?i)\b(?:{'|'.join(IDENTITY_SUBSTITUTES)})\b"

SWAPS_PER_TEXT = 4
PREFIX_LENGTHS = range(4, 8)
MIN_TOXIC_TEXTS = 2
MIN_RATE_RATIO = 2
MIN_LIKELIHOOD_RATIO = 4
SATURATION_WORDS = 500
L1_PENALTY = 0.25
L2_PENALTY = 0.002
FIT_ROUNDS = 40
SWEEPS_PER_ROUND = 3
INITIAL_ACTIVE_TERMS = 8
PREFILTER_BITS = 20
EXAMPLES_SCHEMA = (
    "example bigint, swap int, toxic int, terms array<int>, counts array<float>"
)


class ToxicityModel(NamedTuple):
    """Sorted term hashes and their weights. ``bias`` is the logit of a text containing none of the ``terms``."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


def _iter_term_hashes(words: ByteSpans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash of every occurrence, for unigrams, bigrams and each prefix length."""
    text_idx = offsets_to_run_ids(words.text_starts)
    hashes = words.hashes()
    heads = words.heads()
    lengths = words.ends - words.begins
    yield text_idx, hashes
    is_same_text = text_idx[1:] == text_idx[:-1]
    yield text_idx[1:][is_same_text], hash_rows([hashes[:-1], hashes[1:]])[is_same_text]
    for length in PREFIX_LENGTHS:
        yield text_idx[lengths >= length], splitmix64(
            heads[lengths >= length] & LOW_BYTE_MASKS[length]
        )


def _term_counts(
    words: ByteSpans, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, term indices and counts for the ``terms`` found in each text, ordered by text.

    Counts saturate at 1, more slowly for longer texts.
    """
    prefilter = np.zeros(2**PREFILTER_BITS, bool)
    shift = 64 - PREFILTER_BITS
    prefilter[terms >> shift] = True
    matches = []
    for text_idx, hashes in _iter_term_hashes(words):
        candidates = np.flatnonzero(prefilter[(hashes >> shift).view(np.int64)])
        term_idx = find_sorted(terms, hashes[candidates])
        matches.append((text_idx[candidates] << 32 | term_idx)[term_idx >= 0])
    pairs, counts = np.unique(np.concatenate(matches), return_counts=True)
    text_idx = pairs >> 32
    return (
        text_idx,
        pairs & 0xFFFFFFFF,
        counts / (counts + 1 + np.diff(words.text_starts)[text_idx] / SATURATION_WORDS),
    )


def swap_identities(text: str, seed: int) -> str:
    """Replace every identity term in the text with another from the same category."""
    rng = random.Random(seed)
    return re.sub(
        IDENTITY_PATTERN,
        lambda match: rng.choice(
            IDENTITY_SUBSTITUTES.get(match[0].lower(), [match[0]])
        ),
        text,
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct labelled texts."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").selectExpr(
        "doc_id", "int(toxic) AS toxic"
    )
    sampled_labels = F.broadcast(sample_by_hash(valid_labels, max_examples, "doc_id"))
    examples = (
        select_id_and_text(docs)
        .join(sampled_labels, "doc_id")
        .select("toxic", "text")
        .distinct()
    )
    return examples.selectExpr("xxhash64(toxic, text) AS example", "toxic", "text")


def _select_toxic_terms(examples: DataFrame) -> np.ndarray:
    """Select all terms that are significantly more frequent in toxic texts, using a likelihood-ratio test."""
    n_toxic, n_clean, n_chars = examples.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)", "sum(length(text))"
    ).first()
    if not n_toxic or not n_clean:
        return np.empty(0, np.uint64)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[PartialSums]:
        for batch in slice_text_batches(batches):
            text_idx, hashes = map(
                np.concatenate,
                zip(*_iter_term_hashes(tokenize_alphanumeric(batch["text"]))),
            )
            order = argsort_hashes(
                keys := hash_rows([text_idx.view(np.uint64), hashes])
            )
            unique_idx = order[differs_from_previous(keys[order])]
            is_toxic = batch["toxic"].to_numpy()[text_idx[unique_idx]] == 1
            yield PartialSums([hashes[unique_idx]], [is_toxic, ~is_toxic])

    def filter_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, doc_freqs = totals(batches, 1, 2)
        (terms,), counts = doc_freqs.take(doc_freqs.sums[0] >= MIN_TOXIC_TEXTS)
        counts = np.array(counts, float)
        expected = np.outer([n_toxic, n_clean], counts.sum(axis=0)) / (
            n_toxic + n_clean
        )
        g_statistic = 2 * (counts * np.log(counts.clip(min=1) / expected)).sum(axis=0)
        is_significant = (g_statistic >= MIN_LIKELIHOOD_RATIO) & (
            counts[0] / n_toxic >= MIN_RATE_RATIO * counts[1] / n_clean
        )
        yield pa.record_batch({"term": terms[is_significant].astype(np.int64)})

    selected = shuffle_partial_sums(
        examples, count_terms, choose_shard_count(examples.sparkSession, n_chars // 2)
    ).mapInArrow(filter_terms, "term bigint")
    return np.sort(selected.toArrow()["term"].to_numpy().view(np.uint64))


def _featurize_examples(examples: DataFrame, terms: np.ndarray) -> DataFrame:
    """Compute term counts for each example (``swap`` 0) and its counterfactual copies."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            identity_rows = batch.filter(
                pc.match_substring_regex(batch["text"], IDENTITY_PATTERN)
            )
            variants = [(batch, batch["text"])]
            for swap in range(SWAPS_PER_TEXT if len(identity_rows) else 0):
                swapped = [
                    swap_identities(row["text"], row["example"] + swap)
                    for row in identity_rows.to_pylist()
                ]
                variants.append((identity_rows, pa.array(swapped)))
            for swap, (rows, texts) in enumerate(variants):
                text_idx, term_idx, counts = _term_counts(
                    tokenize_alphanumeric(texts), terms
                )
                text_starts = np.searchsorted(text_idx, np.arange(len(rows) + 1))
                columns = [
                    rows["example"],
                    np.full(len(rows), swap, np.int32),
                    rows["toxic"],
                ]
                columns += [
                    to_list_array(term_idx.astype(np.int32), text_starts),
                    to_list_array(counts.astype(np.float32), text_starts),
                ]
                yield pa.record_batch(columns, EXAMPLES_SCHEMA.split()[::2])

    return examples.mapInArrow(featurize, EXAMPLES_SCHEMA)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, *signed_tables: tuple[int, pa.Table]) -> _SparseMatrix:
        """Build the signed sum of term counts from (sign, examples table) pairs."""
        cells, values = [], []
        for sign, examples in signed_tables:
            terms, row_starts = unnest(examples["terms"].combine_chunks())
            cells.append(
                terms.to_numpy().astype(np.int64) << 32 | offsets_to_run_ids(row_starts)
            )
            values.append(
                sign * unnest(examples["counts"].combine_chunks())[0].to_numpy()
            )
        cells, inverse = np.unique(np.concatenate(cells), return_inverse=True)
        values = np.bincount(inverse, np.concatenate(values))
        return cls(
            cells[values != 0] & 0xFFFFFFFF,
            cells[values != 0] >> 32,
            values[values != 0],
        )

    def column(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(*np.searchsorted(self.columns, [index, index + 1]))
        return self.rows[entries], self.values[entries]

    def column_products(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], n_columns
        )


def _fit_model(
    features: pa.Table, terms: np.ndarray, pairing_weight: float
) -> ToxicityModel:
    """Minimise log loss + pairing penalty + elastic net by coordinate descent, adding steepest-gradient terms first."""
    features = features.sort_by([("example", "ascending"), ("swap", "ascending")])
    originals = features.filter(pc.field("swap") == 0)
    counterfactuals = features.filter(pc.field("swap") > 0)
    sources = originals.take(
        np.searchsorted(
            originals["example"].to_numpy(), counterfactuals["example"].to_numpy()
        )
    )
    term_matrix = _SparseMatrix.of((1, originals))
    diff_matrix = _SparseMatrix.of((1, counterfactuals), (-1, sources))
    labels = originals["toxic"].to_numpy()
    weights = np.zeros(len(terms))
    bias = 0.0
    logits = np.zeros(len(originals))
    logit_diffs = np.zeros(len(counterfactuals))
    pair_penalty = pairing_weight / SWAPS_PER_TEXT
    for _ in range(FIT_ROUNDS):
        gradients = term_matrix.column_products(_sigmoid(logits) - labels, len(terms))
        gradients = gradients + pair_penalty * diff_matrix.column_products(
            logit_diffs, len(terms)
        )
        candidates = np.flatnonzero((gradients < -L1_PENALTY) & (weights == 0))
        candidates = candidates[np.argsort(gradients[candidates], kind="stable")]
        active = [
            *np.flatnonzero(weights),
            *candidates[: INITIAL_ACTIVE_TERMS + np.count_nonzero(weights) // 2],
        ]
        for _ in range(SWEEPS_PER_ROUND):
            probs = _sigmoid(logits)
            step = np.clip((labels - probs).sum() / (probs @ (1 - probs) + 1), -1, 1)
            bias, logits = bias + step, logits + step
            for term in active:
                (rows, values), (pairs, diffs) = term_matrix.column(
                    term
                ), diff_matrix.column(term)
                probs = _sigmoid(logits[rows])
                gradient = (
                    values @ (probs - labels[rows])
                    + pair_penalty * diffs @ logit_diffs[pairs]
                )
                hessian = (
                    values**2 @ (probs * (1 - probs))
                    + pair_penalty * diffs @ diffs
                    + L2_PENALTY
                )
                step = -(gradient + L1_PENALTY + L2_PENALTY * weights[term]) / hessian
                step = min(1, max(step, -1, -weights[term]))
                weights[term] += step
                logits[rows] += step * values
                logit_diffs[pairs] += step * diffs
    return ToxicityModel(terms[weights > 0], weights[weights > 0], float(bias))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    pairing_weight: float = 1.0,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Train on the texts in ``docs`` (doc_id, text) that are labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Up to ``max_examples`` labelled rows are sampled by id hash. Spark finds all significant terms, with no cap, and
    only their counts are collected for the fit, where regularisation selects among them. ``pairing_weight`` scales
    the counterfactual penalty. Duplicate texts count once, and other label values are ignored. With no examples,
    the model gives every text a low score.
    """
    examples = stage_to_parquet(_sample_examples(docs, labels, max_examples))
    terms = _select_toxic_terms(examples)
    features = _featurize_examples(examples, terms).toArrow()
    return (
        _fit_model(features, terms, pairing_weight)
        if len(features)
        else ToxicityModel(terms, np.empty(0), -5.0)
    )


def toxicity_score(model: ToxicityModel, text_col: str = "text") -> Column:
    """Return the probability that the full text in ``text_col`` is toxic. Null is scored as empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        logits = np.full(len(texts), model.bias)
        for row_slice in iter_row_slices(texts):
            text_idx, term_idx, counts = _term_counts(
                tokenize_alphanumeric(texts[row_slice]), model.terms
            )
            np.add.at(logits[row_slice], text_idx, model.weights[term_idx] * counts)
        return pa.array(_sigmoid(logits))

    return score(sanitize_text(text_col))
