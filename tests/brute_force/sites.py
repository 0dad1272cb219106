"""Reference implementations of the site inventory, waterbody dimensions and published layers."""

from collections import Counter
from functools import cached_property

import numpy as np

from tests.brute_force import plane
from tests.brute_force.areas import AreaJobs, AreaRun
from tests.brute_force.tables import Layer, fold, is_finite, with_shape


def rings_in_degrees(waterbody, grid):
    def to_degrees(ring):
        grid_params = list(vars(grid).values())[2:] if grid else [None]
        vertices = [(vertex or [])[:2] for vertex in ring or []]
        if not (all(map(is_finite, grid_params)) and min(grid_params[2:]) > 0):
            return ring
        if not all(
            len(vertex) == 2
            and all(map(is_finite, vertex))
            and max(map(abs, vertex)) > 360
            for vertex in vertices
        ):
            return ring
        return [
            [
                (x - grid_params[0]) / grid_params[2],
                (y - grid_params[1]) / grid_params[3],
            ]
            for x, y in vertices
        ]

    return plane.get_usable_rings([to_degrees(ring) for ring in waterbody.rings or []])


def covered_area(rings, masks=()):
    ring_count = len(rings)
    return plane.swept_area(
        [*rings, *masks],
        lambda windings: (windings[:ring_count] % 2).any()
        and (not masks or (windings[ring_count:] % 2).any()),
    )


def get_dimension_and_bounds(clipped, has_area):
    """Return a clipped shape's topological dimension and bounds, ignoring isolated lower-dimensional parts."""
    segments = [
        edge
        for path in clipped.pieces
        for edge in plane.ring_edges(path)
        if edge[0] != edge[1]
    ]
    if not has_area:
        return int(bool(segments)), *plane.bounds(segments or clipped.pieces)

    def borders_area(a, b):
        edge_point = complex(*plane.interpolate_point(a, b, 0.4))
        direction = complex(*b) - complex(*a)
        offset_points = [
            edge_point + sign * 1e-10j * direction / abs(direction) for sign in (-1, 1)
        ]
        return any(
            all(
                plane.covers_point(rings, (p.real, p.imag))
                for rings in (clipped.rings, clipped.parts)
            )
            for p in offset_points
        )

    return 2, *plane.bounds([segment for segment in segments if borders_area(*segment)])


class SiteJobs(AreaJobs):
    def site_inventory(self):
        def get_most_common(values):
            counts = Counter(value for value in values if fold(value))
            return max(counts, key=counts.get, default=None)

        for site_id, members in self.complexes.items():
            pairs = [pair for w in members for pair in self.by_waterbody.get(w.id, [])]
            if pairs:
                distance, _, dam = min(pairs, key=lambda pair: (pair[0], pair[2].id))
                name_and_type = get_most_common(
                    w.gnis_name for w in members
                ), get_most_common(w.ftype for w in members)
                center = plane.box_center(plane.total_bounds(w.box for w in members))
                geoids = {
                    county.geoid for w in members for county in self.counties_of[w.id]
                } - {None}
                yield site_id, len(members), *name_and_type, *center, ";".join(
                    sorted(geoids)
                ), dam.id, distance, dam.owner_names

    def waterbody_dimensions(self):
        for w in self.waterbodies:
            srid = plane.zone(*plane.box_center(w.box))
            rings = [plane.project(ring, srid) for ring in w.shape]
            area = covered_area(
                [
                    [(vertex.real, vertex.imag) for vertex in ring.tolist()]
                    for ring in rings
                ]
            )
            points = np.unique(np.concatenate(rings) - rings[0][0])
            # The minimum-width strip is aligned with a convex hull edge, so trace the hull by gift wrapping.
            current, heading, widths = points[0], -1j, []
            while len(points) > 1 and not (widths and current == points[0]):
                candidates = points[points != current]
                next_vertex = candidates[
                    np.argmin(abs(np.angle((candidates - current) / heading)))
                ]
                current, heading = next_vertex, (next_vertex - current) / abs(
                    next_vertex - current
                )
                widths.append(np.ptp((points / heading).imag))
            sqkm = area / 1e6 if area >= 1 else 0.0
            width = float(min(widths, default=0))
            shoreline = sum(abs(ring - np.roll(ring, 1)).sum() for ring in rings)
            length = max(abs(points - point).max() for point in points)
            ratio = w.areasqkm / sqkm if sqkm and is_finite(w.areasqkm) else None
            yield w.id, srid, sqkm, shoreline, length, width * (width >= 0.01), ratio

    @cached_property
    def published(self):
        """Expected rows of both published layers, without geometry and with the covered area as the last column."""
        waterbodies = Layer(
            with_shape(type(w)(), w.id, rings_in_degrees(w, self.grids.get(w.id)))
            for w in self.all_waterbodies
        )
        rows = []
        for area in self.areas.values():
            run, measurements = AreaRun(area, waterbodies, self.counties, self.dams), {}
            for w, clipped in run.clipped:
                covered_size = covered_area(
                    w.shape, () if clipped.is_whole else area.shape
                )
                measurements[w.id] = (
                    *get_dimension_and_bounds(clipped, covered_size > 1e-17),
                    covered_size,
                )
            for w, c in run.waterbody_counties:
                rows.append(
                    (
                        run.id,
                        "nhd_with_counties",
                        w.id,
                        c and c.id,
                        4326,
                        *measurements[w.id],
                    )
                )
            rows += [
                (run.id, "nid_dams", d.id, None, 4326, 0, *d.box, 0.0) for d in run.dams
            ]
        return rows
