"""Jobs that run the operators over a data directory with the corpus preparation settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.llm import (
    bpe,
    kneser_ney,
    pivot_search,
    secret_scan,
    token_files,
    toxicity,
    url_filter,
)
from headpond.llm.columns import assign_fold, select_id_and_text
from headpond.llm.decontamination import flag_contamination
from headpond.llm.hard_negatives import mine_hard_negatives
from headpond.llm.lexical_search import rank_documents
from headpond.llm.line_dedup import dedup_lines
from headpond.llm.near_duplicates import find_near_duplicates
from headpond.llm.page_differencing import extract_main_text
from headpond.llm.tables import read_repartitioned, read_table
from headpond.llm.vectors import quantise_embeddings

TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.5
# Each rule is (host, path, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_repartitioned(spark, data_dir, "pages"))


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains at least half of a benchmark item."""
    return flag_contamination(
        read_repartitioned(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's probability under a trigram model trained on the corpus with one seventh held out."""
    docs = read_repartitioned(spark, data_dir, "documents")
    held_out = assign_fold(7).eqNullSafe(2)
    model = kneser_ney.train_language_model(docs.filter(~held_out))
    return kneser_ney.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.token_count).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's retained document."""
    return find_near_duplicates(read_repartitioned(spark, data_dir, "documents"))


def scan_for_secrets(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Find candidate credentials in the documents and classify them with a forest trained on ``labelled`` findings.

    ``labelled`` defaults to the ``findings`` table in ``data_dir``.
    """
    docs = read_repartitioned(spark, data_dir, "documents")
    labelled = read_table(spark, data_dir, "findings") if labelled is None else labelled
    return secret_scan.scan_secrets(
        docs,
        secret_scan.train_secret_filter(
            labelled, secret_scan.build_word_dictionary(docs)
        ),
    )


def find_nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Return the top k other vectors by inner product for each vector whose id is a multiple of ``query_step``."""
    vectors = quantise_embeddings(read_table(spark, data_dir, "embeddings"))
    return pivot_search.top_k(
        pivot_search.build_index(vectors),
        vectors.filter(F.col("vec_id") % query_step == 0),
        k,
    )


def summarize_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate lines dropped from each document and a digest of the remaining text."""
    deduplicated = dedup_lines(read_repartitioned(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    rules = spark.range(1, numPartitions=1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, r)) for r in URL_RULES)))
    )
    index = url_filter.build_rule_index(rules.toDF("host", "path", "verdict"))
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), index)


def load_default_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Vocabulary:
    """Load the corpus tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.load_vocabulary(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )


def run_token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    vocabulary = load_default_vocabulary(spark, tokenizer_dir)
    return bpe.round_trip(
        read_repartitioned(spark, data_dir, "documents"), vocabulary
    ).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "reused_bytes",
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out one fifth for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(assign_fold(5) != 0)
    return toxicity.train_toxicity_model(
        read_table(spark, data_dir, "documents"), train_labels
    )


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    score = toxicity.toxicity_score(build_toxicity_model(spark, data_dir))
    texts = select_id_and_text(read_repartitioned(spark, data_dir, "documents"))
    scored = texts.select(
        "doc_id", assign_fold(5).eqNullSafe(0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def build_training_triples(embeddings: DataFrame, anchor_step: int = 100) -> DataFrame:
    """Mine positives and hard negatives from (vec_id, embedding, label) for each id divisible by ``anchor_step``."""
    vectors = quantise_embeddings(embeddings, "label")
    return mine_hard_negatives(
        vectors, vectors.filter(F.col("vec_id") % anchor_step == 0)
    )


def build_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`build_training_triples` on the ``embeddings`` table in ``data_dir``."""
    return build_training_triples(read_table(spark, data_dir, "embeddings"))


def write_and_checksum_token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files for all documents, then read them back and return each document's location and checksum."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = load_default_vocabulary(spark, tokenizer_dir)
    output_files = token_files.write_token_files(
        docs, vocabulary, out_dir, metadata=["lang", "source"]
    )
    return token_files.compute_checksums(output_files.read())


def retrieve_top_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by lexical relevance for each benchmark item."""
    return rank_documents(
        read_repartitioned(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
