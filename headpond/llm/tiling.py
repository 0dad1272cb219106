"""Greedy string tiling by running Karp-Rabin matching (Wise, 1993), for one pair of token sequences."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import eq

MODULUS = 2**61 - 1
BASE = 1_000_003
# Sentinels that overwrite tiled tokens, one per sequence. Tokens are non-negative, so these never match.
PATTERN_MARK, TEXT_MARK = -1, -2


def _rolling_hashes(tokens: list[int], window_size: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin rolling hash of each window of ``window_size`` tokens."""
    weight = pow(BASE, window_size, MODULUS)
    window_hash = 0
    for end, token in enumerate(tokens, 1):
        window_hash = (
            window_hash * BASE
            + token
            - (tokens[end - window_size - 1] * weight if end > window_size else 0)
        ) % MODULUS
        if end >= window_size:
            yield end - window_size, window_hash


def _find_maximal_matches(
    pattern: list[int], text: list[int], search_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield maximal matches of at least ``search_length`` untiled tokens as (-length, pattern start, text start)."""
    pattern_index = defaultdict(lambda: defaultdict(list))
    for pattern_start, window_hash in _rolling_hashes(pattern, search_length):
        pattern_index[window_hash][
            pattern[pattern_start - 1] if pattern_start else PATTERN_MARK
        ].append(pattern_start)
    for text_start, window_hash in _rolling_hashes(text, search_length):
        if window_hash not in pattern_index:
            continue
        prev_token = text[text_start - 1] if text_start else TEXT_MARK
        for pattern_start in (
            start
            for token, positions in pattern_index[window_hash].items()
            if token != prev_token
            for start in positions
        ):
            if (
                pattern[pattern_start : pattern_start + search_length]
                == text[text_start : text_start + search_length]
            ):
                length = search_length
                max_length = min(len(pattern) - pattern_start, len(text) - text_start)
                while (
                    length < max_length
                    and pattern[pattern_start + length] == text[text_start + length]
                ):
                    length += 1
                yield -length, pattern_start, text_start


def greedy_string_tiling(
    pattern: list[int], text: list[int], min_match: int
) -> list[tuple[int, int, int]]:
    """Return non-overlapping matches as (pattern start, text start, length), longest first, then by earliest start.

    Each pass halves the search length, down to ``min_match``.
    """
    pattern = list(pattern)
    text = list(text)
    tiles = []
    untiled_count = search_length = min(len(pattern), len(text))
    while untiled_count >= min_match:
        matches = sorted(_find_maximal_matches(pattern, text, search_length))
        while matches and untiled_count >= search_length:
            neg_length, pattern_start, text_start = heapq.heappop(matches)
            pattern_slice = slice(pattern_start, pattern_start - neg_length)
            text_slice = slice(text_start, text_start - neg_length)
            if pattern[pattern_slice] == text[text_slice]:
                tiles.append((pattern_start, text_start, -neg_length))
                pattern[pattern_slice], text[text_slice] = [
                    PATTERN_MARK
                ] * -neg_length, [TEXT_MARK] * -neg_length
                untiled_count += neg_length
                continue
            # This match overlaps an existing tile. Requeue any untiled segments that are still long enough.
            for is_untiled, segment in groupby(
                map(eq, pattern[pattern_slice], text[text_slice])
            ):
                length = len(list(segment))
                if is_untiled and length >= search_length:
                    heapq.heappush(matches, (-length, pattern_start, text_start))
                pattern_start = pattern_start + length
                text_start = text_start + length
        if search_length == min_match:
            break
        search_length = max(search_length // 2, min_match)
    return tiles
