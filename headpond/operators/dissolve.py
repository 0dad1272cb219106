"""Dissolve each group of shapes into polygons, with a bounded number of vertices per union step."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from headpond.functions import geometry
from headpond.functions.geometry import POLYGONS_TYPE, SHAPE_TYPE, TOTAL_BOUNDS_EXPRS
from headpond.functions.sql import evaluate_once
from headpond.kernels import cutting
from headpond.operators.ranking import with_row_number
from headpond.operators.salting import skew_safe_join
from headpond.session import materialize, task_count

VERTICES_PER_UNION = 8192
BATCHES_PER_MERGE = 8
# Adjacent tiles may round the same boundary crossing differently; the error is far below this tolerance.
SEAM_TOLERANCE_DEGREES = 1e-11


def union_regions(regions: str, window: str = f"cast(NULL AS {SHAPE_TYPE})") -> Column:
    """Union an array of even-odd regions into polygons, clipped to the ring of ``window`` if given."""
    polygons_type = DataType.fromDDL(POLYGONS_TYPE)
    arrow_type = to_arrow_type(polygons_type)

    def union_batch(groups: pa.Array, windows: pa.Array) -> pa.Array:
        return cutting.union_groups(groups, windows).cast(arrow_type)

    return F.arrow_udf(union_batch, polygons_type)(F.expr(regions), F.expr(window))


def _tile_edge(axis: str, index: str) -> str:
    """Return SQL for the coordinate of a tile edge. The outermost edges are padded beyond the group's extent."""
    inner_edge = f"{axis}min + ({axis}max - {axis}min) * ({index}) / tiles"
    return f"CASE {index} WHEN 0 THEN {axis}min - 1 WHEN tiles THEN {axis}max + 1 ELSE {inner_edge} END"


def _clip_rings_to_tiles(shapes: DataFrame, group: str) -> DataFrame:
    """Clip each distinct ring to every tile of its group that it may overlap. Small groups use a single tile."""
    tiles_per_axis = f"int(ceil(sqrt(sum({geometry.vertex_count('rings')}) / {VERTICES_PER_UNION}))) AS tiles"
    extents = shapes.groupBy(group).agg(
        *map(F.expr, (tiles_per_axis, *TOTAL_BOUNDS_EXPRS))
    )
    distinct_rings = shapes.selectExpr(group, "explode(rings) AS ring").distinct()
    rings = skew_safe_join(
        distinct_rings.selectExpr(group, "array(ring) AS region"), extents, [group]
    )
    for axis in "xy":
        first, last = (
            f"coalesce(try_divide({bound_fn}(region[0].{axis}) - {axis}min, {axis}max - {axis}min), 0) * tiles"
            for bound_fn in ("array_min", "array_max")
        )
        tile_indices = f"sequence(greatest(0, floor({first} - 1e-6)), least(tiles - 1, floor({last} + 1e-6)))"
        trimmed = geometry.trim_to_strip("region", axis, f"low_{axis}", f"high_{axis}")
        rings = (
            rings.selectExpr("*", f"explode({tile_indices}) AS tile_{axis}")
            .selectExpr(
                "*",
                f"{_tile_edge(axis, f'tile_{axis}')} AS low_{axis}",
                f"{_tile_edge(axis, f'tile_{axis} + 1')} AS high_{axis}",
            )
            .selectExpr(
                "* EXCEPT (region)",
                evaluate_once(region=f"if(tiles > 1, {trimmed}, region)"),
            )
            .where("size(region) > 0")
        )
    window = f"if(tiles > 1, array({geometry.bbox_to_ring('low_x', 'low_y', 'high_x', 'high_y')}), NULL)"
    return rings.selectExpr(group, "tile_x", "tile_y", f"{window} AS window", "region")


def dissolve(shapes: DataFrame, group: str) -> DataFrame:
    """Union shapes into ``polygons``, with holes, per ``group, tile_x, tile_y``, clipped to the tile's ``window``.

    Large groups are split into disjoint tiles. If overlapping shapes still leave a tile with too many vertices,
    they are unioned in batches and the partial results are merged by tree reduction.
    """
    tile_keys = [group, "tile_x", "tile_y"]
    rings = materialize(_clip_rings_to_tiles(shapes, group))
    batch_counts = rings.groupBy(*tile_keys).agg(
        F.expr(f"ceil(sum(size(region[0])) / {VERTICES_PER_UNION}) AS batches")
    )
    pending = skew_safe_join(rings, batch_counts, tile_keys).selectExpr(
        "*", "pmod(xxhash64(region), batches) AS batch"
    )
    results = []
    while True:
        # Small partitions can be CPU-heavy here, so prevent shuffle coalescing.
        batches = pending.repartition(
            task_count(shapes.sparkSession), *tile_keys, "batch"
        )
        grouped = batches.groupBy(*tile_keys, "batch", "batches").agg(
            F.expr("collect_list(region) AS regions"), F.expr("first(window) AS window")
        )
        merged = materialize(
            grouped.withColumn("polygons", union_regions("regions", "window")).drop(
                "regions"
            )
        )
        results.append(
            merged.where("batches = 1").select(*tile_keys, "window", "polygons")
        )
        if merged.where("batches > 1").isEmpty():
            return reduce(DataFrame.union, results)
        pending = merged.where("batches > 1").selectExpr(
            *tile_keys,
            "window",
            "flatten(polygons) AS region",
            f"ceil(batches / {BATCHES_PER_MERGE}) AS batches",
            f"batch div {BATCHES_PER_MERGE} AS batch",
        )


def _cancel_seam_edges(seams: DataFrame, group: str) -> DataFrame:
    """Cancel opposing edges ``a, b`` along tile seams, keeping segments with polygon interior on only one side."""
    endpoints = seams.selectExpr(
        group,
        "a.x = b.x AS upright",
        "if(a.x = b.x, a.x, a.y) AS cut",
        "stack(2, if(a.x = b.x, a.y, a.x), 1, if(a.x = b.x, b.y, b.x), -1) AS (start, step)",
    )
    seam_window = f"PARTITION BY {group}, upright, cut ORDER BY start"
    spans = endpoints.selectExpr(
        "*",
        f"sum(step) OVER ({seam_window}) AS heading",
        f"lead(start) OVER ({seam_window}) AS stop",
    )
    vertex = "named_struct('x', if(upright, cut, at), 'y', if(upright, at, cut))"
    return spans.where(
        f"heading != 0 AND stop - start > {SEAM_TOLERANCE_DEGREES}"
    ).selectExpr(
        group,
        f"transform(if(heading > 0, array(start, stop), array(stop, start)), at -> {vertex}) AS path",
    )


def extract_boundary(tiles: DataFrame, group: str) -> DataFrame:
    """Extract each group's boundary from :func:`dissolve` output as numbered paths with the interior on their left.

    Shared edges along tile seams cancel out. A ring that crosses no seam becomes a single closed ``path``.
    """
    on_tile_edge = " OR ".join(
        f"(a.{axis} = b.{axis} AND array_contains(window[0].{axis}, a.{axis}))"
        for axis in "xy"
    )
    is_seam = (
        f"zip_with(loop, {geometry.next_vertices('loop')}, (a, b) -> {on_tile_edge})"
    )
    rings = tiles.selectExpr(
        group, "window", "explode(flatten(polygons)) AS loop"
    ).selectExpr(
        group,
        "loop",
        evaluate_once(
            seams=f"array_compact(transform({is_seam}, (seam, i) -> if(seam, i, NULL)))"
        ),
    )
    vertex_indices = (
        "sequence(seam + 1, coalesce(get(seams, k + 1), seams[0] + size(loop)))"
    )
    open_paths = f"transform(seams, (seam, k) -> transform({vertex_indices}, i -> loop[i % size(loop)]))"
    closed_path = "array(loop || slice(loop, 1, 1))"
    endpoints = "struct(loop[i] AS a, loop[(i + 1) % size(loop)] AS b)"
    paths = rings.selectExpr(
        group, f"explode(if(size(seams) = 0, {closed_path}, {open_paths})) AS path"
    )
    seams = rings.selectExpr(group, f"inline(transform(seams, i -> {endpoints}))")
    boundary_paths = paths.where("size(path) > 1").union(
        _cancel_seam_edges(seams, group)
    )
    numbered = with_row_number(
        boundary_paths.withColumn("start", F.slice("path", 1, 2)), [group], ["start"]
    )
    return numbered.selectExpr(group, "position AS stretch_no", "path")
