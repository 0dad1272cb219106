"""Group features spatially: connected components of intersecting shapes, and density-based clusters of points."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headpond.functions import geometry, projection
from headpond.functions.geometry import (
    BOUNDS_COLUMNS,
    BBOX_CENTER_EXPRS,
    TOTAL_BOUNDS_EXPRS,
)
from headpond.functions.sql import double, evaluate_once
from headpond.operators.components import connected_components, with_component
from headpond.operators.grid import AXES_3D, box_join
from headpond.operators.nearest import nearest_within_radius
from headpond.operators.ranking import first_per_group
from headpond.operators.salting import skew_safe_join, pair_up
from headpond.operators.search import explode_grid_cells
from headpond.operators.spatial import (
    filter_intersecting_pairs,
    find_intersecting_pairs,
)
from headpond.session import run_in_parallel, materialize

SHAPE_CELL_DEGREES = 1 / 128
MIN_HOTSPOT_SHAPES = 32

_SIZED_CELL_KEY = ("spot_level", "spot_x", "spot_y")


def _with_sized_cells(shapes: DataFrame) -> DataFrame:
    """Bucket shapes by size and location, using the similarly sized cell that contains each bounding box center."""
    return shapes.selectExpr(
        "*",
        "floor(log2(greatest(xmax - xmin, ymax - ymin, 1e-9))) AS spot_level",
        "pow(2, spot_level) AS scale",
        f"floor({BBOX_CENTER_EXPRS[0]} / scale) AS spot_x",
        f"floor({BBOX_CENTER_EXPRS[1]} / scale) AS spot_y",
    )


def _link_by_shared_points(hotspot_shapes: DataFrame, id_column: str) -> DataFrame:
    """Link each shape to the lowest-ID shape that covers the same lattice point or starts at the same vertex."""
    indices = {
        axis: f"sequence(floor({axis}min / scale * 2), floor({axis}max / scale * 2))"
        for axis in "xy"
    }
    lattice = f"""flatten(transform({indices['x']}, i ->
        transform({indices['y']}, j -> named_struct('x', i * scale / 2, 'y', j * scale / 2))))"""
    covered_points = f"filter({lattice}, probe -> {geometry.covers_point('outline', 'probe.x', 'probe.y')})"
    with_edges = hotspot_shapes.selectExpr(
        "*", evaluate_once(outline=geometry.to_edges("rings"))
    )
    points = materialize(
        with_edges.selectExpr(
            id_column, f"inline(array_append({covered_points}, rings[0][0]))"
        )
    )
    min_ids = points.groupBy("x", "y").agg(F.expr(f"min({id_column}) AS lowest"))
    return skew_safe_join(points, min_ids.hint("merge"), ["x", "y"]).select(
        id_column, "lowest"
    )


def _link_across_groups(grouped: DataFrame, id_column: str) -> DataFrame:
    """Find intersecting pairs of shapes in different groups without generating within-group pairs."""
    boxes = grouped.selectExpr(
        id_column,
        "group",
        *_SIZED_CELL_KEY,
        *BOUNDS_COLUMNS,
        f"{geometry.vertex_count('rings')} AS vertices",
    )
    other_boxes = boxes.selectExpr(
        *(f"{name} AS other_{name}" for name in boxes.columns)
    )
    bucket_keys = [f"other_{name}" for name in ("group", *_SIZED_CELL_KEY)]
    bucket_bounds = (
        boxes.groupBy("group", *_SIZED_CELL_KEY)
        .agg(*map(F.expr, TOTAL_BOUNDS_EXPRS))
        .toDF(*bucket_keys, *BOUNDS_COLUMNS)
    )
    bucket_matches = box_join(
        boxes,
        materialize(bucket_bounds),
        [id_column],
        SHAPE_CELL_DEGREES,
        where="group < other_group",
    )
    candidates = (
        pair_up(bucket_matches, other_boxes, bucket_keys, id_column)
        .filter(
            "xmin <= other_xmax AND other_xmin <= xmax AND ymin <= other_ymax AND other_ymin <= ymax"
        )
        .selectExpr(
            f"if(vertices <= other_vertices, {id_column}, other_{id_column}) AS {id_column}",
            f"if(vertices <= other_vertices, other_{id_column}, {id_column}) AS other_id",
        )
    )
    return filter_intersecting_pairs(candidates, grouped, id_column)


def intersecting_components(shapes: DataFrame, id_column: str) -> DataFrame:
    """Return the connected components of intersecting shapes, in the format of ``connected_components``.

    In a hotspot with many overlapping shapes, such as duplicates of one lake, nearly all pairs intersect. These
    shapes are therefore first linked through shared points, at linear cost. The hotspot, point and component tables
    grow with the layer, so none of them is broadcast.
    """
    bucketed = _with_sized_cells(shapes)
    hotspots = (
        bucketed.groupBy(*_SIZED_CELL_KEY)
        .count()
        .filter(f"count > {MIN_HOTSPOT_SHAPES}")
    )
    no_hotspots, pairs = run_in_parallel(
        shapes.sparkSession,
        hotspots.isEmpty,
        lambda: find_intersecting_pairs(shapes, id_column, SHAPE_CELL_DEGREES),
    )
    if no_hotspots:
        return connected_components(pairs)
    hotspot_shapes = skew_safe_join(
        bucketed, hotspots.hint("merge"), _SIZED_CELL_KEY, "left_semi"
    )
    hotspot_components = connected_components(
        _link_by_shared_points(hotspot_shapes, id_column)
    )
    grouped = materialize(
        with_component(bucketed, id_column, hotspot_components.hint("merge"), "group")
    )
    return connected_components(
        hotspot_components.union(_link_across_groups(grouped, id_column))
    )


def _cluster_core_points(core_points: DataFrame, radius_m: float) -> DataFrame:
    """Assign a ``cluster_id`` to each core ``point``.

    Cells are sized so that all core points in a cell are neighbours. Two cells are connected if any of their core
    points are within the radius, which needs only nearest-neighbour searches rather than an all-pairs comparison.
    """
    cell_keys = [f"cell_{axis}" for axis in AXES_3D]
    cell_size = double(radius_m / math.sqrt(3))
    bucketed = core_points.selectExpr(
        "*",
        *(
            f"floor({coord} / {cell_size}) AS cell_{axis}"
            for axis, coord in projection.to_cartesian("x", "y").items()
        ),
    )
    cell_ids = bucketed.groupBy(*cell_keys).agg(F.expr("min(point) AS patch"))
    members = materialize(skew_safe_join(bucketed, cell_ids, cell_keys))
    representatives = members.filter("point = patch").select("patch", *cell_keys)
    nearby_cells = explode_grid_cells(
        representatives.toDF("own_patch", *AXES_3D),
        1,
        {axis: (f"{axis} - 2", f"{axis} + 2") for axis in AXES_3D},
    )
    cell_pairs = (
        nearby_cells.join(representatives, cell_keys)
        .filter("own_patch < patch")
        .select("own_patch", "patch")
    )
    query_points = materialize(
        members.selectExpr("point", "x", "y", "patch AS own_patch").join(
            cell_pairs, "own_patch"
        )
    )
    cross_cell_edges = nearest_within_radius(
        query_points,
        members.withColumnRenamed("point", "other"),
        "point",
        "other",
        radius_m,
        on=["patch"],
    )
    components = connected_components(
        cross_cell_edges.select("point", "other").union(
            members.select("point", "patch")
        )
    )
    return with_component(members.select("point"), "point", components, "cluster_id")


def density_clusters(
    points: DataFrame, id_column: str, radius_m: float, min_neighbours: int
) -> DataFrame:
    """Run DBSCAN on geographic points (``x, y``), adding ``role`` and ``cluster_id`` columns.

    A 'core' point has at least ``min_neighbours`` others within the radius. Neighbouring core points form a cluster
    identified by their minimum ID. A border point ('edge') joins its nearest core point. The rest are noise ('alone').
    """
    query_points, candidates = (
        points.selectExpr(f"{id_column} AS {name}", "x", "y")
        for name in ("point", "other")
    )
    neighbours = materialize(
        nearest_within_radius(
            query_points,
            candidates,
            "point",
            "other",
            radius_m,
            count=min_neighbours + 1,
        )
    )
    core_points = query_points.join(
        neighbours.filter(f"place > {min_neighbours}"), "point", "left_semi"
    )
    clusters = materialize(_cluster_core_points(core_points, radius_m))
    # Non-core points have fewer neighbours than the search limit, so their neighbour lists are complete.
    border_candidates = neighbours.join(clusters, "point", "left_anti").join(
        clusters.withColumnRenamed("point", "other"), "other"
    )
    border_points = first_per_group(
        border_candidates.drop("place"), ["point"], ["distance_m", "other"]
    ).selectExpr("point", "cluster_id", "'edge' AS role")
    roles = border_points.union(
        clusters.selectExpr("point", "cluster_id", "'core'")
    ).withColumnRenamed("point", id_column)
    return points.join(roles, id_column, "left").fillna("alone", "role")
