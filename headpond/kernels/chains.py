"""Greedy matching within one bounded neighbourhood, using nearest-neighbour chains (Eppstein et al., 2017).

An unmatched shape and point that are mutual nearest neighbours are always a match. Following nearest-neighbour
links reaches such a pair, and takes about three searches per match regardless of the number of candidates.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from headpond.kernels.distance import TIE_TOLERANCE_M, Zone, split_by_zone

MATCHES_SCHEMA = pa.schema(
    {"distance_m": pa.float64(), "shape": pa.int64(), "point": pa.int64()}
)
NO_MATCH = (math.inf, -1)


def _nearest_candidate_mask(
    centre_distances: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return a mask of the bounding circles that may contain the nearest neighbour, assuming none is empty."""
    return (
        centre_distances - radii
        <= np.min(centre_distances + radii, initial=np.inf) + 2 * TIE_TOLERANCE_M
    )


def _select_nearest(distances: np.ndarray, rows: np.ndarray) -> tuple[float, int]:
    return (
        (min_distance := distances.min(), rows[distances == min_distance].min())
        if len(rows)
        else NO_MATCH
    )


class _BlockIndex:
    """Spatial index of n circles that tracks the unmatched ones in about sqrt(n) blocks with bounding circles."""

    def __init__(self, rows: np.ndarray, centres: np.ndarray, radii: np.ndarray):
        def split(indices: np.ndarray, coords: np.ndarray) -> list[np.ndarray]:
            return np.array_split(
                indices[np.argsort(coords[indices])], int(len(rows) ** 0.25) + 1
            )

        self.members = [
            block
            for strip in split(rows, centres.real)
            for block in split(strip, centres.imag)
            if len(block)
        ]
        self.centres = np.array(
            [centres[block].mean() for block in self.members], complex
        )
        self.radii = np.array(
            [
                max(abs(centres[b] - centre) + radii[b])
                for b, centre in zip(self.members, self.centres)
            ]
        )
        self.block_of = {
            row: block_id
            for block_id, block in enumerate(self.members)
            for row in block.tolist()
        }
        self.open = np.arange(len(self.members))

    def near(self, centre_distances: np.ndarray) -> np.ndarray:
        """Return nearest-neighbour candidates, given the query's distance to each non-empty block's centre."""
        candidate_blocks = self.open[
            _nearest_candidate_mask(centre_distances, self.radii[self.open])
        ]
        return np.concatenate(
            [self.members[block] for block in candidate_blocks] or [candidate_blocks]
        )

    def take(self, row: int, successor: int | None = None) -> None:
        """Remove a row from the index, replacing it with a co-located ``successor`` if one is given."""
        if (block := self.block_of.pop(row, None)) is None:
            return
        members = self.members[block]
        if successor is not None:
            members[members == row], self.block_of[successor] = successor, block
        elif len(members) > 1:
            self.members[block] = members[members != row]
        else:
            self.open = self.open[self.open != block]


class _NearestNeighbourSearch:
    """Find the nearest unmatched neighbour in one projected CRS as (distance, row). Ties go to the lower row."""

    def __init__(self, zone: Zone):
        self.zone = zone
        self.place_of = {row: idx for idx, row in enumerate(zone.point_rows.tolist())}
        self.shapes = _BlockIndex(
            np.flatnonzero(np.isfinite(zone.radii)), zone.centres, zone.radii
        )
        # Index only the first point at each location and queue the duplicates as its successors.
        order = np.argsort(zone.degrees, kind="stable")
        is_duplicate = np.diff(zone.degrees[order]) == 0
        self.successors = dict(
            zip(order[:-1][is_duplicate].tolist(), order[1:][is_duplicate].tolist())
        )
        self.points = _BlockIndex(
            order[np.append(True, ~is_duplicate)], zone.points, np.zeros(len(order))
        )
        zone.points = np.append(zone.points, self.points.centres)

    def nearest_shape(self, point: int) -> tuple[float, int]:
        zone, point_idx = self.zone, self.place_of[point]
        rows = self.shapes.near(
            abs(self.shapes.centres[self.shapes.open] - zone.points[point_idx])
        )
        rows = rows[
            _nearest_candidate_mask(
                abs(zone.centres[rows] - zone.points[point_idx]), zone.radii[rows]
            )
        ]
        return _select_nearest(zone.measure(rows, np.full(len(rows), point_idx)), rows)

    def nearest_point(self, shape: int) -> tuple[float, int]:
        def measure_distances(point_indices: np.ndarray) -> np.ndarray:
            return self.zone.measure(np.full(len(point_indices), shape), point_indices)

        point_indices = self.points.near(
            measure_distances(len(self.place_of) + self.points.open)
        )
        return _select_nearest(
            measure_distances(point_indices), self.zone.point_rows[point_indices]
        )

    def take(self, shape: int, point: int) -> None:
        self.shapes.take(shape)
        if (point_idx := self.place_of.get(point)) is not None:
            self.points.take(point_idx, self.successors.get(point_idx))


def find_mutual_matches(
    shapes: pa.Table, points: pa.Table, radius_m: float
) -> pa.Table:
    """Return the greedy matches found by following chains from the points marked ``is_start``.

    ``is_inner`` marks rows whose candidates are all present in the input. A chain that reaches any other row is
    abandoned, so every returned match is also valid for the full dataset.
    """
    if not len(shapes) or not len(points):
        return MATCHES_SCHEMA.empty_table()
    shapes, points = shapes.sort_by("shape"), points.sort_by("point")
    searches = [_NearestNeighbourSearch(zone) for zone in split_by_zone(shapes, points)]
    find_nearest = (
        lambda point: next(
            search for search in searches if point in search.place_of
        ).nearest_shape(point),
        lambda shape: min(search.nearest_point(shape) for search in searches),
    )
    can_query = [table["is_inner"].to_numpy().copy() for table in (points, shapes)]
    matches = []
    for start in np.flatnonzero(points["is_start"]):
        # A chain alternates between points (even indices) and shapes (odd indices).
        chain = [start]
        while chain:
            side = (len(chain) - 1) % 2
            distance, neighbour = (
                find_nearest[side](chain[-1])
                if can_query[side][chain[-1]]
                else NO_MATCH
            )
            if distance > radius_m:
                can_query[0][chain[::2]] = can_query[1][chain[1::2]] = False
                break
            if len(chain) == 1 or neighbour != chain[-2]:
                chain.append(neighbour)
                continue
            shape, point = (chain[-1], neighbour) if side else (neighbour, chain[-1])
            del chain[-2:]
            can_query[0][point] = False
            for search in searches:
                search.take(shape, point)
            matches.append(
                (
                    distance,
                    shapes["shape"][shape].as_py(),
                    points["point"][point].as_py(),
                )
            )
    return (
        pa.table(list(zip(*matches)), schema=MATCHES_SCHEMA)
        if matches
        else MATCHES_SCHEMA.empty_table()
    )
