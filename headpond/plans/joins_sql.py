"""DuckDB SQL versions of the whole-layer joins. Every pair with overlapping bounds is tested edge by edge."""

from __future__ import annotations


def _vertices_sql(table: str, id_column: str) -> str:
    return f"""
    SELECT id, ring_no, generate_subscripts(ring, 1) AS place, unnest(ring)[1] AS x, unnest(ring)[2] AS y
    FROM (SELECT {id_column} AS id, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM {table})
    WHERE len(ring) >= 3 AND len(list_filter(ring, lambda v: abs(v[1]) <= 180 AND abs(v[2]) <= 89)) = len(ring)"""


def _edges_sql(vertices: str, ring_key: str = "id, ring_no") -> str:
    return f"""
    SELECT *, coalesce(lead(x) OVER along, first(x) OVER along) AS x2,
              coalesce(lead(y) OVER along, first(y) OVER along) AS y2
    FROM ({vertices}) WINDOW along AS (PARTITION BY {ring_key} ORDER BY place)"""


def _bounds_sql(edges: str) -> str:
    return f"SELECT id, min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax FROM {edges} GROUP BY id"


def _orientation_sql(edge: str, x: str, y: str) -> str:
    return f"sign(({edge}.x2 - {edge}.x) * ({y} - {edge}.y) - ({edge}.y2 - {edge}.y) * ({x} - {edge}.x))"


def _project_to_metres_sql(subquery: str) -> str:
    """Build SQL that projects each row's ``x, y`` to its ``srid``, using the fourth-order Krueger series."""
    coefficients = (
        8.377318206303529e-4,
        7.608527714248998e-7,
        1.1976380015605232e-9,
        2.4433761945220637e-12,
    )
    easting_terms = " + ".join(
        f"{c:.16e} * cos({2 * j} * xi) * sinh({2 * j} * eta)"
        for j, c in enumerate(coefficients, 1)
    )
    northing_terms = " + ".join(
        f"{c:.16e} * sin({2 * j} * xi) * cosh({2 * j} * eta)"
        for j, c in enumerate(coefficients, 1)
    )
    return f"""
    SELECT * REPLACE (
        if(srid = 3857, 6378137 * radians(x), 6364902.166165086e0 * (eta + {easting_terms})) AS x,
        if(srid = 3857, 6378137 * atanh(sine), 6364902.166165086e0 * (xi + {northing_terms})) AS y)
    FROM (SELECT *, sin(radians(y)) AS sine, radians(x - (srid % 100 * 6 - 183)) AS turn,
                 sinh(atanh(sine) - 0.08181919084262149e0 * atanh(0.08181919084262149e0 * sine)) AS slope,
                 atan2(slope, cos(turn)) AS xi, atanh(sin(turn) / sqrt(1 + slope * slope)) AS eta
          FROM ({subquery}))"""


_IS_INSIDE = f"count(*) FILTER ((e.y > py) != (e.y2 > py) AND {_orientation_sql('e', 'px', 'py')} = sign(e.y2 - e.y)) % 2 = 1"
_IS_ON_EDGE = f"""bool_or({_orientation_sql('e', 'px', 'py')} = 0 AND px BETWEEN least(e.x, e.x2) AND greatest(e.x, e.x2)
    AND py BETWEEN least(e.y, e.y2) AND greatest(e.y, e.y2))"""

DAM_COUNTIES_SQL = f"""
WITH border AS ({_edges_sql(_vertices_sql("counties", "county_id"))}), covered AS (
    SELECT DISTINCT dam_id, id AS county_id
    FROM (SELECT dam_id, x AS px, y AS py FROM dams)
    JOIN ({_bounds_sql("border")}) ON px BETWEEN xmin AND xmax AND py BETWEEN ymin AND ymax
    JOIN border e USING (id)
    GROUP BY dam_id, id, ring_no HAVING {_IS_INSIDE} OR {_IS_ON_EDGE}
)
SELECT dam_id, county_id, dam_name, c.county_name, geoid
FROM dams LEFT JOIN covered USING (dam_id) LEFT JOIN counties c USING (county_id)
"""

WATERBODY_COUNTIES_SQL = f"""
WITH shore AS ({_edges_sql(_vertices_sql("waterbodies", "wb_id"))}), border AS ({_edges_sql(_vertices_sql("counties", "county_id"))}),
near AS (
    SELECT w.id AS wb_id, c.id AS county_id FROM ({_bounds_sql("shore")}) w JOIN ({_bounds_sql("border")}) c
    ON w.xmin <= c.xmax AND c.xmin <= w.xmax AND w.ymin <= c.ymax AND c.ymin <= w.ymax
), met AS (
    SELECT wb_id, county_id FROM near JOIN shore w ON w.id = wb_id JOIN border c ON c.id = county_id
    WHERE greatest(least(w.x, w.x2), least(c.x, c.x2)) <= least(greatest(w.x, w.x2), greatest(c.x, c.x2))
      AND greatest(least(w.y, w.y2), least(c.y, c.y2)) <= least(greatest(w.y, w.y2), greatest(c.y, c.y2))
      AND {_orientation_sql("w", "c.x", "c.y")} * {_orientation_sql("w", "c.x2", "c.y2")} <= 0
      AND {_orientation_sql("c", "w.x", "w.y")} * {_orientation_sql("c", "w.x2", "w.y2")} <= 0
    UNION
    SELECT wb_id, county_id
    FROM (SELECT DISTINCT near.*, x AS px, y AS py FROM near JOIN shore ON id = wb_id AND place = 1)
    JOIN border e ON e.id = county_id GROUP BY wb_id, county_id, px, py, ring_no HAVING {_IS_INSIDE}
    UNION
    SELECT wb_id, county_id
    FROM (SELECT DISTINCT near.*, x AS px, y AS py FROM near JOIN border ON id = county_id AND place = 1)
    JOIN shore e ON e.id = wb_id GROUP BY wb_id, county_id, px, py, ring_no HAVING {_IS_INSIDE}
)
SELECT wb_id, county_id, gnis_name, county_name, geoid
FROM waterbodies LEFT JOIN met USING (wb_id) LEFT JOIN counties USING (county_id)
"""

NEAREST_WATERBODIES_SQL = f"""
WITH vertices AS ({_vertices_sql("waterbodies", "wb_id")}), zoned AS (
    SELECT dam_id, x, y, CAST(if(y > 84 OR y < -80, 3857,
           least(60, floor((x + 180) / 6) + 1) + if(y < 0, 32700, 32600)) AS INT) AS srid
    FROM dams WHERE abs(x) <= 180 AND abs(y) <= 89
), near AS (
    SELECT dam_id, srid, id FROM (SELECT *, 0.11 / cos(radians(y)) AS run FROM zoned) JOIN ({_bounds_sql("vertices")})
    ON x + run >= xmin AND x - run <= xmax AND y + 0.1 >= ymin AND y - 0.1 <= ymax
), shore AS (
    {_edges_sql(_project_to_metres_sql("FROM vertices JOIN (SELECT DISTINCT id, srid FROM near) USING (id)"), "id, srid, ring_no")}
), rings AS (
    SELECT dam_id, id, if({_IS_INSIDE}, 0,
           round(min(sqrt(pow(x + t * (x2 - x) - px, 2) + pow(y + t * (y2 - y) - py, 2))), 3)) AS dist_m
    FROM (SELECT *, greatest(0, least(1, ((px - x) * (x2 - x) + (py - y) * (y2 - y))
                                         / nullif(pow(x2 - x, 2) + pow(y2 - y, 2), 0))) AS t
          FROM near JOIN (SELECT dam_id, x AS px, y AS py FROM ({_project_to_metres_sql("FROM zoned")})) USING (dam_id)
          JOIN shore USING (id, srid)) e
    GROUP BY dam_id, id, ring_no
), nearest AS (
    SELECT DISTINCT dam_id, id AS wb_id, dist_m FROM rings WHERE dist_m <= 10000
    QUALIFY rank() OVER (PARTITION BY dam_id ORDER BY dist_m) = 1
)
SELECT dam_id, wb_id, gnis_name, srid, dist_m
FROM dams LEFT JOIN zoned USING (dam_id) LEFT JOIN nearest USING (dam_id) LEFT JOIN waterbodies USING (wb_id)
"""
