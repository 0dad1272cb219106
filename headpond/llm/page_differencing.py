"""Extract each page's main text by removing boilerplate lines shared with neighbouring pages of the same site.

Pages are range-partitioned by host and path, so a large host is spread evenly over many tasks. Each range also
receives the few pages just outside it, so a page's neighbours do not depend on the partition boundaries.
Each page is parsed once, and only its lines are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, deque
from collections.abc import Hashable, Iterator, Sequence
from itertools import batched, chain, groupby, islice
from math import isqrt
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from headpond.llm.columns import limit_arrow_batch_size, host_and_path, sanitize_text
from headpond.llm.html_lines import Line, Page, parse_page
from headpond.session import task_count

NUM_NEIGHBOURS = 6
DUPLICATE_OVERLAP_RATIO = 0.8
PAGES_PER_BATCH = 256
PARSED_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "is_own": pa.bool_(),
        "key": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "title": pa.string(),
        "in_article": pa.bool_(),
        "text": pa.string(),
        "places": pa.list_(pa.int64()),
    }
)
EXTRACTED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "n_shared_lines": pa.int64(),
    }
)


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> set[int]:
    """Return the positions in ``left`` of a longest common subsequence with ``right``.

    Uses the bit-parallel algorithm (Hyyro, 2004): each dynamic programming row is one integer, with a bit unset
    where the length increases. Only checkpoint rows are stored; the rest are recomputed during backtracking.
    """
    shared = set(left).intersection(right)
    positions = [position for position, item in enumerate(left) if item in shared]
    right, match_masks = [item for item in right if item in shared], {}
    for bit, position in enumerate(positions):
        offset, mask = match_masks.get(left[position], (bit, 0))
        match_masks[left[position]] = offset, mask | 1 << bit - offset
    full_mask = (1 << len(positions)) - 1
    stride = isqrt(len(right)) + 1

    def iter_dp_rows(row: int, items: Sequence[Hashable]) -> Iterator[int]:
        yield row
        for offset, mask in map(match_masks.get, items):
            matched = row & mask << offset
            yield (row := (row + matched | row - matched) & full_mask)

    aligned, end = set(), len(positions)
    for segment, checkpoint_row in reversed(
        list(enumerate(islice(iter_dp_rows(full_mask, right), 0, None, stride)))
    ):
        items = right[segment * stride : (segment + 1) * stride]
        rows = list(iter_dp_rows(checkpoint_row, items))
        for item, prev_row, next_row in reversed(list(zip(items, rows, rows[1:]))):
            offset, mask = match_masks[item]
            prefix_mask = (1 << end) - 1
            if (next_row & prefix_mask).bit_count() < (
                prev_row & prefix_mask
            ).bit_count():
                end = (mask << offset & prefix_mask).bit_length() - 1
                aligned.add(positions[end])
    return aligned


def find_content_slots(page: Page, neighbours: Sequence[Page]) -> list[list[Line]]:
    """Return the runs of consecutive lines left after removing those that align with a neighbour's.

    Neighbours that duplicate the page reveal nothing about the template and are skipped. Two articles may also
    share a sentence, so a line at the same markup location as page-specific text is removed only if all remaining
    neighbours have it. Inside a marked-up article, removal requires a full ``NUM_NEIGHBOURS`` matches.
    """
    total_chars = sum(len(line.text) for line in page.lines)
    alignments = []
    for neighbour in neighbours:
        aligned = longest_common_subsequence(page.lines, neighbour.lines)
        shared_chars = sum(len(page.lines[position].text) for position in aligned)
        if shared_chars < total_chars * (
            DUPLICATE_OVERLAP_RATIO
            if page.title and neighbour.title == page.title
            else 1
        ):
            alignments.append(aligned)
    votes = Counter(chain.from_iterable(alignments))
    unique_chars = Counter()
    for position, line in enumerate(page.lines):
        unique_chars[line.place] += len(line.text) * (position not in votes)

    def get_vote_threshold(line: Line) -> int:
        return (
            NUM_NEIGHBOURS
            if page.in_article
            else max(1, len(alignments)) if unique_chars[line.place] else 1
        )

    runs = groupby(
        enumerate(page.lines),
        lambda indexed_line: votes[indexed_line[0]]
        < get_vote_threshold(indexed_line[1]),
    )
    return [[line for _, line in run] for is_content, run in runs if is_content]


def extract_main_lines(
    page: Page, slots: list[list[Line]], neighbours: Sequence[Page]
) -> list[Line]:
    """Return the lines of the content slots from the page's headline to the end of its body.

    Teasers and comments also vary between pages, but occupy other slots. The body is the markup location with
    the most text across the page and its neighbours. For a marked-up article, all slots are kept.
    """
    if slots and not page.in_article:
        chars_by_location = Counter()
        for line in {line for other in (page, *neighbours) for line in other.lines}:
            chars_by_location[line.place] += len(line.text)
        body_location = max(
            (line.place for slot in slots for line in slot), key=chars_by_location.get
        )
        body_indices = [
            i
            for i, slot in enumerate(slots)
            if any(line.place == body_location for line in slot)
        ]
        headline_indices = [
            i
            for i, slot in enumerate(slots)
            if any(line.text in page.title for line in slot)
        ]
        slots = slots[min(body_indices + headline_indices) : body_indices[-1] + 1]
    return list(chain.from_iterable(slots))


class KeyRanges(NamedTuple):
    """The first key of each range, and its lower and upper bounds extended to include neighbouring pages."""

    firsts: list[str]
    lowest: list[str]
    highest: list[str]

    def needing(self, key: str) -> Iterator[tuple[int, bool]]:
        """Yield the index of each range whose extended bounds contain ``key``, and whether it owns the key."""
        owner = bisect_right(self.firsts, key) - 1
        return (
            (i, i == owner)
            for i in range(
                bisect_left(self.highest, key), bisect_right(self.lowest, key)
            )
        )


def _compute_key_ranges(keys: DataFrame) -> KeyRanges:
    """Partition the keys into one range per task. Only the few keys at each range boundary are collected."""

    def get_boundary_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        head, tail = [], deque(maxlen=NUM_NEIGHBOURS)
        for batch in batches:
            head_remaining = NUM_NEIGHBOURS - len(head)
            head += batch["key"][:head_remaining].to_pylist()
            tail.extend(batch["key"][head_remaining:][-NUM_NEIGHBOURS:].to_pylist())
        if head:
            yield pa.record_batch({"keys": [[*head, *tail]]})

    sorted_keys = keys.repartitionByRange(
        task_count(keys.sparkSession), "key"
    ).sortWithinPartitions("key")
    partitions = sorted(
        row["keys"]
        for row in sorted_keys.mapInArrow(
            get_boundary_keys, "keys array<string>"
        ).collect()
    )
    boundary_keys = list(chain.from_iterable(partitions))
    return KeyRanges(
        [part[0] for part in partitions],
        [
            boundary_keys[max(0, bisect_left(boundary_keys, part[0]) - NUM_NEIGHBOURS)]
            for part in partitions
        ],
        [
            boundary_keys[
                min(
                    len(boundary_keys),
                    bisect_right(boundary_keys, part[-1]) + NUM_NEIGHBOURS,
                )
                - 1
            ]
            for part in partitions
        ],
    )


def _iter_with_neighbours(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, list[Page]]]:
    """Yield each row owned by a sorted range with its same-host neighbours, ranked by common path prefix, then distance."""

    def iter_rows() -> Iterator[dict]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            lines = list(map(Line, row.pop("text").split("\n"), row["places"]))
            folders = row["key"].rpartition("#")[0].split("/")[:-1]
            yield row | {
                "page": Page(row["title"], row["in_article"], lines),
                "folders": folders,
            }

    window = deque([None] * 2 * NUM_NEIGHBOURS, 2 * NUM_NEIGHBOURS + 1)
    for next_row in chain(iter_rows(), [None] * NUM_NEIGHBOURS):
        window.append(next_row)
        if (row := window[NUM_NEIGHBOURS]) and row["is_own"]:
            ranked = sorted(
                (
                    -len(commonprefix([row["folders"], other["folders"]])),
                    abs(i - NUM_NEIGHBOURS),
                    i,
                )
                for i, other in enumerate(window)
                if other
                and other is not row
                and other["folders"][0] == row["folders"][0] != ""
            )
            yield row, [window[i]["page"] for *_, i in ranked[:NUM_NEIGHBOURS]]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``text``, ``n_chars`` and ``n_shared_lines`` removed for each row of ``pages`` (page_id, url, html).

    The text has one line per block, with character references decoded and whitespace collapsed. Null or malformed
    HTML yields any recoverable text, possibly none. If a page has no host, is the only page on its host, or has
    only duplicates as neighbours, just the boilerplate identified by its markup is removed. Pages with the same
    host and path are ordered by a hash of their ids, and ties between neighbours go to the earlier page.
    """
    limit_arrow_batch_size(pages.sparkSession)
    host, path = host_and_path("url")
    sort_key = F.concat(
        host,
        F.coalesce(F.nullif(path, F.lit("")), F.lit("/")),
        F.expr("'#' || hex(xxhash64(page_id))"),
    )
    columns = (
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        sanitize_text("html").alias("html"),
    )
    keyed_pages = pages.select(sort_key.alias("key"), *columns)
    ranges = _compute_key_ranges(keyed_pages.select("key"))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed_rows = []
            for row in batch.to_pylist():
                title, in_article, lines = parse_page(row.pop("html"))
                row |= {
                    "title": title,
                    "in_article": in_article,
                    "places": [line.place for line in lines],
                }
                row["text"] = "\n".join(line.text for line in lines)
                parsed_rows += [
                    row | {"range": range_id, "is_own": is_owner}
                    for range_id, is_owner in ranges.needing(row["key"])
                ]
            yield pa.RecordBatch.from_pylist(parsed_rows, PARSED_SCHEMA)

    def extract_row(row: dict, neighbours: list[Page]) -> dict:
        slots = find_content_slots(row["page"], neighbours)
        text = "\n".join(
            line.text for line in extract_main_lines(row["page"], slots, neighbours)
        )
        return row | {
            "text": text,
            "n_shared_lines": len(row["places"]) - sum(map(len, slots)),
        }

    def remove_boilerplate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(_iter_with_neighbours(batches), PAGES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(
                [extract_row(*page) for page in chunk], EXTRACTED_SCHEMA
            )

    partitioned = keyed_pages.mapInArrow(
        parse_batches, from_arrow_schema(PARSED_SCHEMA)
    ).repartitionById(max(1, len(ranges.firsts)), "range")
    texts = partitioned.sortWithinPartitions("key").mapInArrow(
        remove_boilerplate, from_arrow_schema(EXTRACTED_SCHEMA)
    )
    return texts.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_shared_lines"
    )
