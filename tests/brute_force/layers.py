"""Reference implementations of the jobs that process entire layers."""

import statistics
from collections import Counter
from functools import cached_property
from itertools import combinations, pairwise

import numpy as np

from tests.brute_force import plane
from tests.brute_force.tables import (
    Tables,
    fold,
    group_by_key,
    is_finite,
    label_connected_components,
    total_water_area,
)


def get_ties_for_first(pairs):
    return [pair for pair in pairs if pair[0] == pairs[0][0]]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                    previous_row[j] + (char_a != char_b),
                )
            )
    return row[-1]


class LayerJobs(Tables):
    def pairs_within(self, points, radius):
        """Return all ``(distance, waterbody, point)`` tuples within ``radius``, sorted by distance, then by ids."""
        pairs = []
        for srid, members in group_by_key(
            (p for p in points if p.shape), lambda p: plane.zone(p.x, p.y)
        ).items():
            coords = np.array([(p.x, p.y) for p in members])
            projected = plane.project(coords, srid)
            margin = np.stack(
                [0.3 / np.cos(np.radians(coords[:, 1])), np.full(len(coords), 0.3)], 1
            )
            for w in self.waterbodies:
                candidates = np.flatnonzero(
                    (
                        (coords + margin >= w.box[:2]) & (coords - margin <= w.box[2:])
                    ).all(1)
                )
                if len(candidates):
                    distances = zip(
                        plane.distances(w.shape, projected[candidates], srid).tolist(),
                        candidates,
                    )
                    pairs += [
                        (distance, w, members[i])
                        for distance, i in distances
                        if distance <= radius
                    ]
        return sorted(pairs, key=lambda pair: (pair[0], pair[1].id, pair[2].id))

    @cached_property
    def wide_pairs(self):
        return self.pairs_within(self.dams, 20000)

    @cached_property
    def pairs(self):
        return [pair for pair in self.wide_pairs if pair[0] <= 10000]

    @cached_property
    def by_waterbody(self):
        return dict(group_by_key(self.pairs, lambda pair: pair[1].id))

    @cached_property
    def by_dam(self):
        return dict(group_by_key(self.pairs, lambda pair: pair[2].id))

    @cached_property
    def links(self):
        return [
            pair
            for pairs in self.by_waterbody.values()
            for pair in get_ties_for_first(pairs)
        ]

    @cached_property
    def counties_of(self):
        return {w.id: self.counties.meeting(w.shape) for w in self.all_waterbodies}

    @cached_property
    def waterbodies_in(self):
        by_county = group_by_key(
            ((c.id, w) for w in self.waterbodies for c in self.counties_of[w.id]),
            lambda pair: pair[0],
        )
        return {c.id: [w for _, w in by_county[c.id]] for c in self.all_counties}

    def waterbody_county_left(self):
        for w in self.all_waterbodies:
            for c in self.counties_of[w.id] or [None]:
                yield w.id, c and c.id, w.gnis_name, c and c.county_name, c and c.geoid

    def dam_county_left(self):
        for d in self.all_dams:
            for c in self.counties.meeting(d.shape) or [None]:
                yield d.id, c and c.id, d.dam_name, c and c.county_name, c and c.geoid

    def nearest_waterbody_left(self):
        for d in self.all_dams:
            for distance, w, _ in get_ties_for_first(
                self.by_dam.get(d.id, [(None, None, d)])
            ):
                yield d.id, w and w.id, w and w.gnis_name, (
                    plane.zone(d.x, d.y) if d.shape else None
                ), distance

    def nearest_dam_whole_layer(self):
        return [
            (w.id, d.id, distance, distance == self.by_dam[d.id][0][0])
            for distance, w, d in self.links
        ]

    def nearest_three_dams(self):
        for pairs in self.by_waterbody.values():
            yield from (
                (w.id, rank, d.id, distance, len(pairs))
                for rank, (distance, w, d) in enumerate(pairs[:3], 1)
            )

    def nearest_dam_unbounded(self):
        for w in self.waterbodies:
            distances = plane.great_circle_distance(
                plane.box_center(w.box), self.dams.boxes[:, :2]
            )
            yield (
                (w.id, self.dams[distances.argmin()].id, float(distances.min()))
                if self.dams
                else (w.id, None, None)
            )

    def one_to_one_links(self):
        matched_waterbody_ids = set()
        matched_dam_ids = set()
        for distance, w, d in self.pairs:
            if w.id not in matched_waterbody_ids and d.id not in matched_dam_ids:
                matched_waterbody_ids.add(w.id)
                matched_dam_ids.add(d.id)
                yield d.id, w.id, distance, self.by_dam[d.id][0][1] is w

    def drop_null_geometry(self):
        return [
            (layer, row.id, *row.box)
            for layer, rows in self.layers.items()
            for row in rows
        ]

    def reproject(self):
        for layer, rows in self.layers.items():
            for row in rows:
                for target, srid in (
                    ("local", plane.zone(*plane.box_center(row.box))),
                    ("mercator", 3857),
                ):
                    xy = plane.project([v for ring in row.shape for v in ring], srid)
                    yield (
                        layer,
                        row.id,
                        target,
                        srid,
                        len(xy),
                        xy.real.min(),
                        xy.imag.min(),
                        xy.real.max(),
                        xy.imag.max(),
                    )

    def centroid_lonlat(self):
        for w in self.all_waterbodies:
            yield (
                w.id,
                len(w.shape),
                *(
                    plane.size_and_centroid(map(plane.moments, w.shape), w.box)[1]
                    if w.shape
                    else (None, None)
                ),
            )

    def waterbody_county_shares(self):
        for w in self.waterbodies:
            total_area, shares = (
                plane.size_and_centroid(map(plane.moments, w.shape), w.box)[0],
                {},
            )
            for c in self.counties_of[w.id]:
                needs_clipping = any(
                    plane.covers_point(w.shape, ring[0]) for ring in c.shape
                ) or plane.boundaries_intersect(w.shape, c.shape)
                intersection_area = sum(
                    (
                        abs(
                            plane.swept_area(
                                [ring, *c.shape],
                                lambda windings: windings[0] * (windings[1:] % 2).any(),
                            )
                        )
                        if needs_clipping
                        else float(abs(plane.moments(ring)[0]))
                        * plane.covers_point(c.shape, ring[0])
                    )
                    for ring in w.shape
                )
                shares[c.id] = (
                    round(intersection_area / total_area, 6) if total_area else None
                )
            for county_id, share in shares.items():
                apportioned = (
                    None if None in (share, w.areasqkm) else share * w.areasqkm
                )
                yield w.id, county_id, share, apportioned, county_id == min(
                    shares, key=lambda c: (-(shares[c] or 0), c)
                )

    def county_water_dam_summary(self):
        by_county = group_by_key(
            ((c.id, d) for d in self.dams for c in self.counties.meeting(d.shape)),
            lambda pair: pair[0],
        )
        for c in self.all_counties:
            waterbodies, dams = self.waterbodies_in[c.id], [
                d for _, d in by_county[c.id]
            ]
            linked = sum(d.id in self.by_dam for d in dams)
            high_hazard = sum(fold(d.hazard) == "high" for d in dams)
            yield c.id, c.geoid, len(waterbodies), total_water_area(waterbodies), len(
                dams
            ), linked, high_hazard

    def basin_link_summary(self):
        for basin, members in group_by_key(
            self.all_waterbodies, lambda w: w.huc8
        ).items():
            nearest = [
                get_ties_for_first(self.by_waterbody[w.id])
                for w in members
                if w.id in self.by_waterbody
            ]
            median = (
                statistics.median(pairs[0][0] for pairs in nearest) if nearest else None
            )
            largest_id = min(
                ((-w.areasqkm, w.id) for w in members if is_finite(w.areasqkm)),
                default=(None, None),
            )[1]
            yield (
                basin,
                len(members),
                len(nearest),
                len({d.id for pairs in nearest for _, _, d in pairs}),
                median,
                largest_id,
            )

    def link_radius_sweep(self):
        nearest = {
            key: get_ties_for_first(pairs)
            for key, pairs in group_by_key(
                self.wide_pairs, lambda pair: pair[1].id
            ).items()
        }
        for ftype, members in group_by_key(self.waterbodies, lambda w: w.ftype).items():
            for radius in (100, 500, 1000, 2000, 5000, 10000, 20000):
                linked = [
                    nearest[w.id]
                    for w in members
                    if w.id in nearest and nearest[w.id][0][0] <= radius
                ]
                mean = (
                    statistics.fmean(pairs[0][0] for pairs in linked)
                    if linked
                    else None
                )
                yield radius, ftype, len(members), len(linked), sum(
                    map(len, linked)
                ), mean

    def top_sites_per_county(self):
        for county_id, waterbodies in self.waterbodies_in.items():
            sites = [
                w
                for w in waterbodies
                if is_finite(w.areasqkm)
                and w.areasqkm > 0
                and w.id in self.by_waterbody
            ]
            for rank, w in enumerate(
                sorted(sites, key=lambda w: (-w.areasqkm, w.id))[:5], 1
            ):
                distance, _, d = self.by_waterbody[w.id][0]
                yield county_id, rank, w.id, w.gnis_name, w.areasqkm, d.id, d.owner_names, distance

    def water_by_owner_type(self):
        keyed_links = [
            ((d.state_name, owner_type), w, d)
            for _, w, d in self.links
            for owner_type in {fold(item) for item in (d.owner_types or "").split(";")}
            - {""}
            or {"unknown"}
        ]
        for key, links in group_by_key(keyed_links, lambda link: link[0]).items():
            waterbodies = {w.id: w for _, w, _ in links}
            yield *key, len({d.id for _, _, d in links}), len(
                waterbodies
            ), total_water_area(waterbodies.values())

    def county_neighbours(self):
        shared = Counter(
            (a.id, b.id)
            for counties in self.counties_of.values()
            for a, b in combinations(counties, 2)
        )
        adjacent = {
            (c.id, other.id)
            for c in self.counties
            for other in self.counties.meeting(c.shape)
            if c.id < other.id
        }
        return [
            (*pair, pair in adjacent, shared[pair]) for pair in adjacent | set(shared)
        ]

    def geometry_audit(self):
        for layer, rows in (
            ("waterbodies", self.all_waterbodies),
            ("counties", self.all_counties),
        ):
            for row in rows:
                unclosed = sum(ring[0] != ring[-1] for ring in row.shape)
                dup_vertex_rings = sum(
                    any(a == b for a, b in pairwise(ring)) for ring in row.shape
                )
                self_intersecting = sum(
                    any(plane.crossing_pairs(plane.ring_edges(ring)))
                    for ring in row.shape
                )
                yield (
                    layer,
                    row.id,
                    len(row.rings or []),
                    len(row.shape),
                    unclosed,
                    dup_vertex_rings,
                    self_intersecting,
                    bool(row.shape),
                )

    def dam_county_mismatch(self):
        def normalize_county(name):
            return name and fold(name).removesuffix(" county")

        for d in self.all_dams:
            covering = self.counties.meeting(d.shape)
            matching = [
                c
                for c in covering
                if normalize_county(c.county_name) == normalize_county(d.county_name)
            ]
            if not covering or not fold(d.county_name):
                yield d.id, (
                    "unstated" if covering else "no_county" if d.shape else "unlocated"
                ), None, len(covering)
            else:
                yield d.id, "match" if matching else "mismatch", (matching or covering)[
                    0
                ].id, len(covering)

    def dams_around(self, dam, radius):
        dists = plane.great_circle_distance((dam.x, dam.y), self.dams.boxes[:, :2])
        return [
            (float(dists[i]), self.dams[i])
            for i in np.flatnonzero(dists <= radius)
            if self.dams[i] is not dam
        ]

    def duplicate_dam_pairs(self):
        for d in self.dams:
            for distance, other in self.dams_around(d, 250):
                same_federal_id = bool(fold(d.federal_id)) and fold(
                    d.federal_id
                ) == fold(other.federal_id)
                names = fold(d.dam_name), fold(other.dam_name)
                similar_name = all(names) and edit_distance(*names) <= 2
                if d.id < other.id and (same_federal_id or similar_name):
                    yield d.id, other.id, distance, same_federal_id, similar_name

    def dam_clusters(self):
        neighbours = {
            d.id: [
                (distance, other.id) for distance, other in self.dams_around(d, 2000)
            ]
            for d in self.dams
        }
        cores = {dam_id for dam_id, others in neighbours.items() if len(others) >= 3}
        labels = label_connected_components(
            cores, [(a, b) for a in cores for _, b in neighbours[a] if b in cores]
        )
        for dam_id in neighbours.keys() - cores:
            if core_neighbours := [
                pair for pair in neighbours[dam_id] if pair[1] in cores
            ]:
                labels[dam_id] = labels[min(core_neighbours)[1]]
        for label, members in group_by_key(
            self.dams, lambda d: labels.get(d.id)
        ).items():
            box = (
                [None] * 4
                if label is None
                else plane.total_bounds(d.box for d in members)
            )
            yield from (
                (
                    d.id,
                    "alone" if label is None else "core" if d.id in cores else "edge",
                    label,
                    *box,
                )
                for d in members
            )

    @cached_property
    def complexes(self):
        edges = [
            (w.id, o.id)
            for w in self.waterbodies
            for o in self.waterbodies.near(w.box)
            if w.id < o.id and plane.shapes_intersect(w.shape, o.shape)
        ]
        component_ids = label_connected_components(
            [w.id for w in self.waterbodies], edges
        )
        return group_by_key(self.waterbodies, lambda w: component_ids[w.id])

    def connected_waterbodies(self):
        return [
            (w.id, label, len(members))
            for label, members in self.complexes.items()
            for w in members
        ]

    def dissolve_water_complexes(self):
        for label, members in self.complexes.items():
            rings = [ring for w in members for ring in w.shape]
            yield label, len(members), plane.swept_area(
                rings, lambda windings: (windings % 2).any()
            ), *plane.bounds(rings)

    def water_share(self, county):
        offset = len(county.shape)
        rings = county.shape + [
            ring for w in self.waterbodies_in[county.id] for ring in w.shape
        ]
        county_area = plane.swept_area(
            county.shape, lambda windings: (windings % 2).any()
        )
        return (
            county_area
            and plane.swept_area(
                rings,
                lambda windings: (windings[:offset] % 2).any()
                and (windings[offset:] % 2).any(),
            )
            / county_area
        )
