"""Greedy matching over one sorted partition of candidate pairs."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa


def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``distance_m, shape, point`` matches that no other partition can change.

    Input rows are ``distance_m, shape, site, joining, fenced``. ``site`` is identified by its lowest unmatched point,
    and ``joining`` is added to the site's queue the first time it is seen. A ``fenced`` row is a placeholder for a
    pair in another partition: from that row on, that side is unresolved, as is anything it could then match.
    """
    rows = (
        row
        for batch in batches
        for row in zip(
            *(c.to_numpy(zero_copy_only=False).tolist() for c in batch.columns)
        )
    )
    queues = defaultdict(deque)
    seen_points = set()
    matched_shapes = set()
    unresolved_shapes = set()
    unresolved_sites = set()
    matches = []
    for (distance, shape), tied_rows in groupby(rows, itemgetter(0, 1)):
        candidates = []
        for _, _, site, point, fenced_side in tied_rows:
            if fenced_side:
                unresolved_sites.add(site)
            elif point not in seen_points:
                seen_points.add(point)
                queues[site].append(point)
            if fenced_side == "shape" or (not fenced_side and queues[site]):
                candidates.append(
                    (site if site in unresolved_sites else queues[site][0], site)
                )
        if shape in matched_shapes or not candidates:
            continue
        _, site = min(candidates)
        if shape in unresolved_shapes or site in unresolved_sites:
            unresolved_shapes.add(shape)
            unresolved_sites.update(candidate_site for _, candidate_site in candidates)
        else:
            matched_shapes.add(shape)
            matches.append((distance, shape, queues[site].popleft()))
    if matches:
        yield pa.record_batch(
            list(zip(*matches)), names=["distance_m", "shape", "point"]
        )
