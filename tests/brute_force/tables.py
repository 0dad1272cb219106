"""Input tables loaded as Python rows, plus small relational helpers."""

import math
import re
from collections import defaultdict
from datetime import timedelta
from functools import cached_property
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

from tests.brute_force import plane

LAYERS = ("waterbodies", "counties", "dams")


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def words(text):
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def fold(text):
    return None if text is None else " ".join(words(text)).lower()


def is_finite(value):
    return value is not None and math.isfinite(value)


def total_water_area(waterbodies):
    return float(sum(w.areasqkm for w in waterbodies if is_finite(w.areasqkm)))


def get_week_start(timestamp):
    return timestamp.date() - timedelta(timestamp.weekday())


def label_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def with_shape(row, identifier, shape):
    row.id, row.shape, row.box = (
        identifier,
        shape,
        plane.bounds(shape) if shape else None,
    )
    return row


def point_shape(row):
    return [[(row.x, row.y)]] if plane.is_valid_coordinate(row.x, row.y) else []


class Layer(list):
    """Rows with non-empty geometry, sorted by ID."""

    def __init__(self, rows):
        super().__init__(
            sorted((row for row in rows if row.shape), key=lambda row: row.id)
        )
        self.boxes = np.array([row.box for row in self]).reshape(-1, 4)

    def near(self, box):
        return [
            self[i]
            for i in np.flatnonzero(
                (self.boxes[:, :2] <= box[2:]).all(1)
                & (self.boxes[:, 2:] >= box[:2]).all(1)
            )
        ]

    def meeting(self, shape):
        return (
            [
                row
                for row in self.near(plane.bounds(shape))
                if plane.shapes_intersect(shape, row.shape)
            ]
            if shape
            else []
        )


class Tables:
    def __init__(self, data_dir):
        def read(name):
            return [
                SimpleNamespace(**row)
                for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
            ]

        self.all_waterbodies = [
            with_shape(w, w.wb_id, plane.get_usable_rings(w.rings))
            for w in read("waterbodies")
        ]
        self.all_counties = [
            with_shape(c, c.county_id, plane.get_usable_rings(c.rings))
            for c in read("counties")
        ]
        self.all_dams = [with_shape(d, d.dam_id, point_shape(d)) for d in read("dams")]
        self.waterbodies, self.counties, self.dams = map(
            Layer, (self.all_waterbodies, self.all_counties, self.all_dams)
        )
        self.grids = {grid.wb_id: grid for grid in read("waterbody_grids")}
        self.requests = read("aoi_requests")
        self.deliveries = read("feature_responses")
        edits = {
            e.edit_id: with_shape(e, e.edit_id, point_shape(e))
            for e in read("dam_edits")
        }
        self.edits = sorted(
            (e for e in edits.values() if e.edit_kind in ("upsert", "delete")),
            key=lambda e: (e.edited_at, e.id),
        )

    @cached_property
    def layers(self):
        return dict(zip(LAYERS, (self.waterbodies, self.counties, self.dams)))
