"""Classify URLs against allowlists and blocklists of any size, stored as sorted digest arrays that workers memory-map.

The URLs are read once and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headpond.kernels.batches import offsets_to_run_ids, concat_ranges, starts, unnest
from headpond.llm.arrays import differs_from_previous
from headpond.llm.columns import (
    ascii_lower,
    limit_arrow_batch_size,
    host_and_path,
    sanitize_text,
)
from headpond.llm.mapped import DigestIndex, build_digest_index
from headpond.llm.text import TextBuffer

ENTRIES_PER_SHARD = 1_000_000
VERDICTS = ("allow", "block")
# This character never appears in a host or path, so it distinguishes host keys from rule keys.
HOST_MARKER = "#"
CLASSIFIED_URLS_SCHEMA = (
    "page_id bigint, host string, path string, rule string, verdict string"
)


class RuleIndex(NamedTuple):
    """An index of verdicts by rule and rule path lengths by host, plus the maximum number of labels in a host."""

    entries: DigestIndex
    most_labels: int


def build_rule_index(rules: DataFrame, index_dir: str | None = None) -> RuleIndex:
    """Index ``rules`` (host, path, verdict) in a new directory under ``index_dir`` (default: the shared directory).

    A null path is treated as empty. If a rule has both verdicts, block takes precedence. Rules that cannot match
    any URL, or whose verdict is neither allow nor block, are dropped.
    """
    cleaned = rules.select(
        ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    valid = cleaned.filter(F.col("verdict").isin(*VERDICTS)).filter(
        r"host RLIKE r'^[^/?#]+\z' AND path RLIKE r'^(/[^?#]*)?\z'"
    )
    n_rules, max_labels = valid.selectExpr(
        "count(*)", "max(size(split(host, '[.]')))"
    ).first()
    verdicts = valid.groupBy(F.expr("host || path AS key")).agg(
        F.expr("array(max(int(verdict = 'block'))) AS value")
    )
    hosts = valid.groupBy(F.expr(f"host || '{HOST_MARKER}' AS key")).agg(
        F.expr("collect_set(octet_length(path))")
    )
    n_shards = max(1, math.ceil(2 * n_rules / ENTRIES_PER_SHARD))
    return RuleIndex(
        build_digest_index(verdicts.union(hosts), n_shards, index_dir), max_labels or 1
    )


def _match_longest_rules(
    batch: pa.RecordBatch, probe: Callable[[pa.Array], pa.Array]
) -> tuple[pa.Array, pa.Array]:
    """Return each row's longest matching rule and its verdict index, or nulls if no rule matches."""
    domains, domain_starts = unnest(batch["domains"])
    encoded_domains = domains.dictionary_encode()
    lengths_by_domain = probe(
        pc.binary_join_element_wise(encoded_domains.dictionary, HOST_MARKER, "")
    )
    lengths, length_starts = unnest(lengths_by_domain.take(encoded_domains.indices))
    paths = TextBuffer.from_arrow(batch["path"])
    domain_idx = offsets_to_run_ids(length_starts)
    row_idx = offsets_to_run_ids(domain_starts)[domain_idx]
    lengths = np.minimum(lengths.to_numpy(), np.diff(paths.bounds)[row_idx])
    prefixes = TextBuffer(
        paths.data[concat_ranges(paths.bounds[row_idx], lengths)], starts(lengths)
    ).to_arrow()
    rules = pc.binary_join_element_wise(
        domains.take(domain_idx), prefixes.cast(pa.string()), ""
    )
    verdicts = pc.list_element(probe(rules), 0)
    matches = np.flatnonzero(verdicts.is_valid())
    ranked = matches[
        np.lexsort(
            (
                -domain_idx[matches],
                -pc.utf8_length(rules.take(matches)).to_numpy(),
                row_idx[matches],
            )
        )
    ]
    best_matches = ranked[differs_from_previous(row_idx[ranked])]
    rule_idx = np.full(len(batch), -1)
    rule_idx[row_idx[best_matches]] = best_matches
    rule_idx = pa.array(rule_idx, mask=rule_idx < 0)
    return rules.take(rule_idx), verdicts.take(rule_idx)


def judge_urls(pages: DataFrame, index: RuleIndex, default: str = "allow") -> DataFrame:
    """Return the ``host``, ``path``, matching ``rule`` and ``verdict`` for each row of ``pages`` (page_id, url).

    A rule matches its host and all subdomains when its path is a prefix of the URL path. The longest rule applies,
    with ties broken by the longer host. If no rule matches, the rule is null and the verdict is ``default``.
    A null URL, or one without ``://``, has an empty host and path.
    """

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe = index.entries.prober()
        for batch in batches:
            rules, verdicts = _match_longest_rules(batch, probe)
            classified = batch.drop_columns("domains").append_column("rule", rules)
            yield classified.append_column(
                "verdict", pa.array(VERDICTS).take(verdicts).fill_null(default)
            )

    limit_arrow_batch_size(pages.sparkSession)
    label_counts = f"sequence(1, least({index.most_labels}, size(split(host, '[.]'))))"
    parsed = pages.select(F.col("page_id").cast("bigint"), *host_and_path("url"))
    domains = F.expr(
        f"transform({label_counts}, count -> substring_index(host, '.', -count))"
    )
    return parsed.withColumn("domains", domains).mapInArrow(
        classify, CLASSIFIED_URLS_SCHEMA
    )
