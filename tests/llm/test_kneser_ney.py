import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from headpond.llm import jobs, kneser_ney, lookups, tallies
from headpond.llm.kneser_ney import score_texts, train_language_model
from tests.compare import explain_plan
from tests.llm.corpus import (
    make_dataframe,
    make_edge_case_docs,
    collect_sorted_rows,
    split_words,
)

START, END = 0, 1


class BruteForceModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(
            token for text in texts for token in [*split_words(text), END]
        )
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in reversed(range(1, order)):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {}
        self.totals = Counter()
        self.taken = defaultdict(float)
        for length, counts in self.counts.items():
            n = Counter(counts.values())
            estimates = [0]
            if n[1] and n[2] and n[3] and n[4]:
                estimates = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
            self.discounts[length] = [
                0,
                *(estimates if min(estimates) > 0 else (0.5, 1, 1.5)),
            ]
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.taken[ngram[:-1]] += self.discounts[length][min(count, 3)]

    def grams(self, text):
        tokens = [START] * (self.order - 1) + split_words(text) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        total = self.totals[ngram[:-1]]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + self.taken[ngram[:-1]] * lower_order_prob) / total
            if total
            else lower_order_prob
        )

    def scores(self, text):
        counts = [self.words[ngram[-1]] for ngram in self.grams(text)]
        smoothed_total = self.words.total() + len(self.words) + 1
        base_score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        score = sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))
        return len(counts), sum(map(bool, counts)), base_score, score


def generate_markov_text(seed):
    """Generate synthetic text in which each word is usually determined by the previous one."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(rng.randint(0, 60)):
        word_ids.append(
            (7 * word_ids[-1] + 1) % 40
            if rng.random() < 0.6
            else int(rng.paretovariate(0.5))
        )
    return " ".join(f"W{word_id}" for word_id in word_ids[1:])


def assert_equals_brute_force(spark, train_rows, eval_rows, order):
    model = train_language_model(make_dataframe(spark, train_rows), order)
    reference_model = BruteForceModel([text for _, text in train_rows], order)
    texts = dict(eval_rows)
    actual = collect_sorted_rows(
        score_texts(make_dataframe(spark, eval_rows), model).drop("perplexity")
    )
    assert len(actual) == len(eval_rows)
    for doc_id, *scores in actual:
        assert scores == pytest.approx(reference_model.scores(texts[doc_id]), rel=1e-9)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_matches_brute_force_with_edge_cases(spark, order):
    rows = [(doc_id, generate_markov_text(doc_id)) for doc_id in range(300)]
    assert_equals_brute_force(
        spark,
        rows[:250] + make_edge_case_docs(),
        rows + make_edge_case_docs() + [(-1, "never seen")],
        order,
    )


def test_large_model_matches_brute_force_with_multistage_aggregation_and_shuffle_lookup(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_MAPPED_SHARDS", 1)
    monkeypatch.setattr(kneser_ney, "SCORE_SLICE_BYTES", 2000)
    monkeypatch.setattr(tallies, "ROWS_PER_SHARD", 500)
    monkeypatch.setattr(tallies, "FAN_OUT", 2)
    rows = [(doc_id, generate_markov_text(doc_id)) for doc_id in range(120)]
    assert_equals_brute_force(spark, rows[:100], [*rows, rows[0], (None, None)], 3)


def test_shuffle_lookup_does_not_explode_keys_or_copy_text(spark, monkeypatch, stages):
    model = train_language_model(
        make_dataframe(
            spark, [(doc_id, generate_markov_text(doc_id)) for doc_id in range(50)]
        )
    )
    docs_df = make_dataframe(
        spark, [(1, generate_markov_text(1)), *make_edge_case_docs()]
    )
    mapped_lookup_rows = collect_sorted_rows(score_texts(docs_df, model))
    monkeypatch.setattr(lookups, "MAX_MAPPED_SHARDS", 1)
    shuffle_lookup_df = score_texts(docs_df, model)
    assert (
        collect_sorted_rows(shuffle_lookup_df) == mapped_lookup_rows
        and collect_sorted_rows(score_texts(make_dataframe(spark, []), model)) == []
    )
    assert not any(
        node in plan
        for plan in [*stages, explain_plan(shuffle_lookup_df)]
        for node in ("Generate", "Join", "Aggregate")
    )
    assert "text#" not in explain_plan(shuffle_lookup_df)


def test_tiny_and_empty_tables(spark):
    assert_equals_brute_force(spark, [], [(1, "a b"), (2, None)], 3)
    assert_equals_brute_force(spark, [(1, "a")], [], 2)


def test_probabilities_sum_to_one():
    model = BruteForceModel([generate_markov_text(seed) for seed in range(200)], 3)
    for context in [(START, START), ("w1", "w8"), ("unseen", "w1"), ("w1", "unseen")]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, "unseen"]
        ) == pytest.approx(1)


def test_job_excludes_held_out_split_from_training(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    held_out = {
        doc["doc_id"]: doc["text"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2
    }
    reference_model = BruteForceModel(
        [doc["text"] for doc in docs if doc["doc_id"] not in held_out], 3
    )
    actual = jobs.score_with_language_model(spark, sample_dir).collect()
    assert (
        len(actual) == len(docs)
        and {row.doc_id for row in actual if row.held_out} == held_out.keys()
    )
    for row in (row for row in actual if row.held_out):
        assert row.train_tokens == reference_model.words.total()
        scores = [row.n_tokens, row.n_known, row.base_score, row.score]
        assert scores == pytest.approx(
            reference_model.scores(held_out[row.doc_id]), rel=1e-9
        )
