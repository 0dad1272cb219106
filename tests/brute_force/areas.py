"""Reference implementations of the jobs on requests and their areas of interest (AOIs)."""

import math
import re
from collections import Counter
from functools import cached_property
from itertools import combinations
from types import SimpleNamespace

import numpy as np

from tests.brute_force import plane
from tests.brute_force.layers import LayerJobs
from tests.brute_force.tables import (
    Layer,
    group_by_key,
    label_connected_components,
    with_shape,
    words,
)


def parse_buffer_distance(text):
    """Return the parsed distance and the effective buffer, both in metres, and the validation error, if any."""
    number, unit, *_ = [*(words(text) or ["0"]), "km"]
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", number, re.ASCII
    ) or math.isinf(float(number)):
        return None, None, "bad_number"
    for prefix, metres in (("km", 1000), ("kilo", 1000), ("mi", 1609.34), ("m", 1)):
        if unit.lower().startswith(prefix):
            return (
                float(number) * metres,
                max(0.0, float(number) * metres) if text else 5000.0,
                None,
            )
    return None, None, "bad_unit"


def parse_request_boxes(request):
    """Return the source of a request's rectangles and a ``(box, validation error)`` pair for each one."""
    if request.bbox is not None:
        source, raw_boxes = "bbox", [request.bbox]
    elif request.rects:
        source = "rects"
        raw_boxes = [
            list(rect.values()) if rect else [None] * 4 for rect in request.rects
        ]
    else:
        source = "default"
        raw_boxes = [[-120.0, 34.5, -117.0, 36.5]]
    boxes = []
    for box in raw_boxes:
        if len(box) != 4:
            boxes.append(([None] * 4, "wrong_length"))
        elif not (
            plane.is_valid_coordinate(*box[:2]) and plane.is_valid_coordinate(*box[2:])
        ):
            boxes.append(([None] * 4, "out_of_range"))
        elif box[0] == box[2] or box[1] == box[3]:
            boxes.append(([None] * 4, "flat"))
        else:
            boxes.append((plane.total_bounds([box]), None))
    return source, boxes


def build_area(request):
    buffer, boxes = (
        parse_buffer_distance(request.buffer_text)[1],
        parse_request_boxes(request)[1],
    )
    if buffer is None or any(error for _, error in boxes):
        return None
    boxes = [box for box, _ in boxes]
    srid = plane.zone(*plane.box_center(plane.total_bounds(boxes)))
    parts = []
    for ring in map(plane.box_ring, boxes):
        corners = plane.project(ring, srid)
        buffered_ring = []
        for i in range(4 if buffer else 0):
            in_edge = corners[i] - corners[i - 1]
            out_edge = corners[(i + 1) % 4] - corners[i]
            directions = (
                -1j
                * in_edge
                / abs(in_edge)
                * np.exp(1j * np.angle(out_edge / in_edge) * np.arange(17) / 16)
            )
            buffered_ring += plane.unproject(
                corners[i] + buffer * directions, srid, ring[i]
            )
        parts.append(buffered_ring or ring)
    return with_shape(
        SimpleNamespace(request=request, boxes=boxes, buffer=buffer, srid=srid),
        request.aoi_id,
        parts,
    )


def deduplicate_by_key(rows, key):
    return list({key(row): row for row in reversed(rows)}.values())


class AreaRun:
    """Waterbody, county and dam links within one AOI. Lists are sorted by id."""

    def __init__(self, area, waterbodies, counties, dams):
        self.id, self.counties = area.id, counties
        clipped = [
            (w, plane.ClippedShape(w.shape, area.shape))
            for w in waterbodies.near(area.box)
        ]
        self.clipped = [(w, geom) for w, geom in clipped if geom.pieces]
        self.dams = dams.meeting(area.shape)
        self.srid = (
            plane.zone(
                *plane.box_center(plane.total_bounds(g.box for _, g in self.clipped))
            )
            if self.clipped
            else None
        )

    @cached_property
    def waterbody_counties(self):
        return [
            (w, c)
            for w, geom in self.clipped
            for c in [c for c in self.counties.near(geom.box) if geom.meets(c.shape)]
            or [None]
        ]

    @cached_property
    def distances(self):
        points = [d.shape[0][0] for d in self.dams]
        projected = (
            plane.project(points, self.srid) if self.clipped and points else None
        )
        rows = [
            geom.distances(points, projected, self.srid)
            for _, geom in self.clipped
            if points
        ]
        return np.array(rows).reshape(len(self.clipped), len(points))

    @cached_property
    def pairs(self):
        nearest = np.nonzero(
            self.distances == self.distances.min(1, initial=10000, keepdims=True)
        )
        return [
            (*self.clipped[i], self.dams[j], float(self.distances[i, j]))
            for i, j in zip(*nearest)
        ]

    @cached_property
    def sites(self):
        return [
            (w, d, *(round(v, 7) for v in geom.size_and_centroid()[1]))
            for w, geom, d, _ in self.pairs
        ]

    @cached_property
    def viability(self):
        return [
            (d, c, w)
            for d, column in zip(self.dams, self.distances.T)
            for c in self.counties.meeting(d.shape) or [None]
            for w in [
                self.clipped[i][0]
                for i in np.flatnonzero(column == column.min(initial=10000))
            ]
            or [None]
        ]


def get_county_values(county):
    return (county.county_name, county.geoid) if county else (None, None)


def build_viability_row(d, c, w, output_county):
    dam_values = (
        d.dam_name,
        d.river_or_stream,
        d.latitude,
        d.longitude,
        d.county_name,
        d.state_name,
        d.owner_types,
        d.primary_owner_type,
    )
    waterbody_values = (w.gnis_name, w.ftype, w.areasqkm) if w else (None, None, None)
    return (
        d.id,
        c and c.id,
        w and w.id,
        *dam_values,
        d.federal_id,
        *waterbody_values,
        *get_county_values(output_county),
    )


def build_final_viability_rows(run):
    for d, c, w in run.viability:
        row = build_viability_row(
            d, c, w, run.waterbody_counties[0][1] if run.clipped else c
        )
        yield row[:7] + row[8:]


class AreaJobs(LayerJobs):
    @cached_property
    def areas(self):
        return {area.id: area for area in map(build_area, self.requests) if area}

    @cached_property
    def runs(self):
        return [AreaRun(area, *self.layers.values()) for area in self.areas.values()]

    @cached_property
    def fetched(self):
        return {
            (area.id, layer): rows.meeting([plane.box_ring(area.box)])
            for area in self.areas.values()
            for layer, rows in self.layers.items()
        }

    def aoi_distance_m(self):
        return [
            (r.aoi_id, *parse_buffer_distance(r.buffer_text)) for r in self.requests
        ]

    def aoi_rects(self):
        for request in self.requests:
            source, boxes = parse_request_boxes(request)
            yield from (
                (request.aoi_id, i, source, *box, error)
                for i, (box, error) in enumerate(boxes)
            )

    def aoi_buffer(self):
        for area in self.areas.values():
            for ring_index, ring in enumerate(area.shape):
                for i, vertex in enumerate(ring):
                    yield area.id, ring_index, *divmod(i, len(ring) // 4), (
                        area.srid if area.buffer else None
                    ), *vertex

    def aoi_envelope(self):
        for r in self.requests:
            yield (
                (r.aoi_id, True, *self.areas[r.aoi_id].box, 4326)
                if r.aoi_id in self.areas
                else (r.aoi_id, False, *[None] * 5)
            )

    def union_of_parts(self):
        for area in self.areas.values():
            component_ids = label_connected_components(
                area.boxes,
                [
                    pair
                    for pair in combinations(area.boxes, 2)
                    if plane.boxes_overlap(*pair)
                ],
            )
            rings = list(map(plane.box_ring, area.boxes))
            yield (
                area.id,
                len(rings),
                len(set(component_ids.values())),
                plane.swept_area(rings, sum),
                plane.swept_area(rings, any),
            )

    def utm_zone_by_aoi(self):
        return [
            (
                run.id,
                self.areas[run.id].srid,
                run.srid,
                3857 in (run.srid, self.areas[run.id].srid),
            )
            for run in self.runs
        ]

    def envelope_filter(self):
        return [(*key, row.id) for key, rows in self.fetched.items() for row in rows]

    def clip_polygons(self):
        for run in self.runs:
            area = self.areas[run.id]
            counties = [
                (c, plane.ClippedShape(c.shape, area.shape))
                for c in self.counties.meeting(area.shape)
            ]
            for layer, clipped in (
                ("waterbodies", run.clipped),
                ("counties", counties),
            ):
                for row, geom in clipped:
                    total_area = plane.size_and_centroid(
                        map(plane.moments, row.shape), row.box
                    )[0]
                    share = (
                        round(geom.size_and_centroid()[0] / total_area, 6)
                        if total_area
                        else None
                    )
                    yield run.id, layer, row.id, share, *geom.box, getattr(
                        row, "areasqkm", None
                    )

    def waterbody_county_table(self):
        for run in self.runs:
            for w, c in run.waterbody_counties:
                yield run.id, w.id, c and c.id, w.gnis_name, w.ftype, w.fcode, w.areasqkm, *get_county_values(
                    c
                )

    def dam_export_table(self):
        return [
            (run.id, d.id, d.federal_id, d.dam_name, d.x, d.y, f"POINT ({d.x} {d.y})")
            for run in self.runs
            for d in run.dams
        ]

    def nearest_dam_inner(self):
        return [
            (run.id, w.id, d.id, w.gnis_name, d.dam_name, run.srid, m)
            for run in self.runs
            for w, _, d, m in run.pairs
        ]

    def pair_clean_table(self):
        rows = [
            (
                run.id,
                w.id,
                d.id,
                w.gnis_name,
                w.ftype,
                w.areasqkm,
                d.dam_name,
                d.state_name,
                d.county_name,
                d.purpose,
                d.owner_names,
                m,
            )
            for run in self.runs
            for w, _, d, m in run.pairs
        ]
        return deduplicate_by_key(rows, lambda row: (row[0], row[3], row[6]))

    def dataset_template_table(self):
        rows = [
            (
                run.id,
                w.id,
                d.id,
                w.gnis_name,
                x,
                y,
                d.owner_names,
                d.owner_names,
                *[None] * 21,
            )
            for run in self.runs
            for w, d, x, y in run.sites
        ]
        return deduplicate_by_key(rows, lambda row: (row[0], *row[3:]))

    def viability_table(self):
        return [
            (run.id, *build_viability_row(d, c, w, c))
            for run in self.runs
            for d, c, w in run.viability
        ]

    def county_overwrite(self):
        return [
            (run.id, *row)
            for run in self.runs
            for row in build_final_viability_rows(run)
        ]

    def link_one_area(self, bbox, buffer):
        area = build_area(
            SimpleNamespace(aoi_id=1, bbox=bbox, rects=None, buffer_text=buffer)
        )
        has_water = self.waterbodies.meeting([plane.box_ring(area.box)])
        return (
            build_final_viability_rows(AreaRun(area, *self.layers.values()))
            if has_water
            else []
        )

    def csv_readback(self):
        for row in self.waterbody_county_table():
            yield (
                "waterbody_county_table",
                row[0],
                None,
                row[1],
                row[2],
                row[3] or None,
                row[6],
                row[7] or None,
                row[8] or None,
            )
        for row in self.viability_table():
            yield (
                "viability_table",
                row[0],
                row[1],
                row[3],
                row[2],
                row[4] or None,
                row[15],
                row[16] or None,
                row[17] or None,
            )

    def layer_sink(self):
        for run in self.runs:
            if run.clipped:
                box = plane.total_bounds(geom.box for _, geom in run.clipped)
                yield run.id, "nhd_with_counties", len(run.waterbody_counties), len(
                    run.clipped
                ), 4326, *box
            if run.dams:
                yield (
                    run.id,
                    "nid_dams",
                    len(run.dams),
                    len(run.dams),
                    4326,
                    *plane.total_bounds(d.box for d in run.dams),
                )

    def clip_points(self):
        return [(run.id, d.id, d.x, d.y) for run in self.runs for d in run.dams]

    def dedup_pair_keep_first(self):
        for run in self.runs:
            for names, pairs in group_by_key(
                run.pairs, lambda pair: (pair[0].gnis_name, pair[2].dam_name)
            ).items():
                w, _, d, distance = pairs[0]
                yield run.id, *names, w.id, d.id, len(pairs), distance, min(
                    pair[3] for pair in pairs
                )

    def dedup_template_keep_first(self):
        for run in self.runs:
            for key, sites in group_by_key(
                run.sites, lambda s: (s[0].gnis_name, *s[2:], s[1].owner_names)
            ).items():
                yield run.id, *key, sites[0][0].id, sites[0][1].id, len(sites)

    @cached_property
    def table_sizes(self):
        jobs = {
            "waterbody_county": self.waterbody_county_table,
            "dams": self.dam_export_table,
            "pairs": self.nearest_dam_inner,
            "clean_pairs": self.pair_clean_table,
            "site_template": self.dataset_template_table,
            "viability": self.county_overwrite,
        }
        return {name: Counter(row[0] for row in job()) for name, job in jobs.items()}

    def csv_sinks(self):
        return [
            (aoi_id, name, count)
            for name, sizes in self.table_sizes.items()
            for aoi_id, count in sizes.items()
        ]

    def link_run_from_layers(self):
        for aoi_id in (r.aoi_id for r in self.requests):
            if self.fetched.get((aoi_id, "waterbodies")):
                counts = [len(self.fetched[aoi_id, layer]) for layer in self.layers]
                yield aoi_id, True, None, *counts, *(
                    sizes[aoi_id] for sizes in self.table_sizes.values()
                )
            else:
                yield aoi_id, False, (
                    "no_waterbodies" if aoi_id in self.areas else "invalid_request"
                ), *[0] * 9

    def empty_gate(self):
        for aoi_id, _, run_error, _, _, _, *sizes in self.link_run_from_layers():
            for name, count in zip(self.table_sizes, sizes):
                lacks_water = not sizes[0] and name not in ("dams", "viability")
                reason = (
                    "no_waterbody_in_area"
                    if lacks_water
                    else "no_pair_in_reach" if sizes[1] else "no_dam_in_area"
                )
                yield aoi_id, name, count > 0, None if count else run_error or reason

    def stream_request_links(self):
        yield from (
            (r.aoi_id, False, 0, 0, 0, None)
            for r in self.requests
            if r.aoi_id not in self.areas
        )
        for run in self.runs:
            yield (
                run.id,
                True,
                len(run.clipped),
                len(run.dams),
                len(run.pairs),
                max((pair[3] for pair in run.pairs), default=None),
            )

    def unlinked_waterbodies(self):
        for run in self.runs:
            for waterbody_id in {w.id for w, _ in run.clipped} - {
                pair[0].id for pair in run.pairs
            }:
                distance, _, d = self.by_waterbody.get(
                    waterbody_id, [(None, None, None)]
                )[0]
                yield run.id, waterbody_id, (
                    "too_far" if run.dams else "no_dam_in_area"
                ), d and d.id, distance

    def county_overwrite_impact(self):
        for run in (run for run in self.runs if run.clipped and run.dams):
            output_county = run.waterbody_counties[0][1]
            covering = [
                {c.id for c in self.counties.meeting(d.shape)} for d in run.dams
            ]
            mismatch_count = sum(
                output_county.id not in ids if output_county else bool(ids)
                for ids in covering
            )
            yield run.id, output_county and output_county.id, len(run.dams), len(
                set().union(*covering)
            ), mismatch_count

    def aoi_overlap_pairs(self):
        areas = Layer(self.areas.values())
        dams = {run.id: {d.id for d in run.dams} for run in self.runs}
        return [
            (a.id, b.id, len(dams[a.id] & dams[b.id]))
            for a in areas
            for b in areas.meeting(a.shape)
            if a.id < b.id
        ]

    def fetch_tile_plan(self, caps=(5000, 200)):
        def split(path, box, cap):
            count, (x, y) = len(self.waterbodies.near(box)), plane.box_center(box)
            if count < cap or len(path) == 13:
                return [(path, count, *box)]
            quadrants = (
                (box[0], box[1], x, y),
                (x, box[1], box[2], y),
                (box[0], y, x, box[3]),
                (x, y, box[2], box[3]),
            )
            return [
                tile
                for digit, quadrant in enumerate(quadrants)
                for tile in split(f"{path}{digit}", quadrant, cap)
            ]

        return [
            (area.id, cap, *tile)
            for area in self.areas.values()
            for cap in caps
            for tile in split("r", area.box, cap)
        ]
