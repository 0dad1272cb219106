"""Subtract one set of boxes from another, returning disjoint boxes. Implemented entirely in Spark SQL.

A box is a half-open range of integer cells on each axis, so the result is exact. The plane is tiled adaptively, with
smaller tiles where box edges are dense. Each tile is split into vertical slabs and swept from south to north.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headpond.operators.salting import skew_safe_join
from headpond.session import stage_to_parquet

SIDES = ("west", "south", "east", "north")
BOXES_PER_TILE = 128
# Tile side lengths as base-2 exponents, from the coarsest tiles down to single cells.
TILE_SIZES = range(28, -1, -4)

_TILE_KEY = ("tile_size", "tile_x", "tile_y")


def _split_into_tiles(boxes: DataFrame, on: Sequence[str], size: int) -> DataFrame:
    """Clip boxes to tiles of side ``2**size`` and deduplicate the fragments."""
    for axis, low, high in (("x", "west", "east"), ("y", "south", "north")):
        tile_indices = (
            f"sequence(shiftright({low}, {size}), shiftright({high} - 1, {size}))"
        )
        start = f"tile_{axis} * {2**size}"
        end = f"(tile_{axis} + 1) * {2**size}"
        clipped_bounds = {
            low: F.expr(f"greatest({low}, {start})"),
            high: F.expr(f"least({high}, {end})"),
        }
        boxes = boxes.withColumn(
            f"tile_{axis}", F.expr(f"explode({tile_indices})")
        ).withColumns(clipped_bounds)
    is_whole = f"least(east - west, north - south) = {2**size} AS is_whole"
    return boxes.selectExpr(
        *on, f"{size} AS tile_size", "tile_x", "tile_y", *SIDES, "is_cover", is_whole
    ).distinct()


def _split_into_bounded_tiles(boxes: DataFrame, on: Sequence[str]) -> DataFrame:
    """Subdivide tiles to at most ``BOXES_PER_TILE`` fragments each, pruning those that cannot affect the result."""
    tile_keys, results = [*on, *_TILE_KEY], []
    for size in TILE_SIZES:
        fragments = stage_to_parquet(_split_into_tiles(boxes, on, size))
        tile_stats = fragments.groupBy(*tile_keys).agg(
            F.expr("any(NOT is_cover) AND NOT any(is_cover AND is_whole) AS is_open"),
            F.expr("any(is_whole) AS is_all_wanted"),
            F.expr(
                f"if(any(is_whole), 1 + count_if(is_cover), count(*)) > {BOXES_PER_TILE} AS is_crowded"
            ),
        )
        relevant = skew_safe_join(
            fragments, tile_stats.filter("is_open"), tile_keys
        ).filter("is_cover OR is_whole OR NOT is_all_wanted")
        results.append(relevant.filter("NOT is_crowded"))
        if tile_stats.filter("is_open AND is_crowded").isEmpty():
            break
        boxes = relevant.filter("is_crowded")
    return reduce(DataFrame.union, results)


def subtract_boxes(
    targets: DataFrame, covers: DataFrame, on: Sequence[str]
) -> DataFrame:
    """For each ``on`` key, return disjoint boxes containing exactly the cells in ``targets`` but not in ``covers``.

    Both inputs and the result have the ``on`` and ``SIDES`` columns. ``east`` and ``north`` are exclusive bounds.
    """
    tile_keys = [*on, *_TILE_KEY]
    boxes = targets.selectExpr(*on, *SIDES, "false AS is_cover").union(
        covers.selectExpr(*on, *SIDES, "true")
    )
    boxes_agg = F.expr(f"collect_list(struct({', '.join(SIDES)}, is_cover)) AS boxes")
    tiles = _split_into_bounded_tiles(boxes, on).groupBy(*tile_keys).agg(boxes_agg)
    slab_bounds = "inline(transform(slice(cuts, 2, size(cuts)), (cut, i) -> struct(cuts[i] AS west, cut AS east)))"
    with_cuts = tiles.selectExpr(
        "*", "sort_array(array_distinct(boxes.west || boxes.east)) AS cuts"
    )
    slabs = with_cuts.selectExpr(*tile_keys, "boxes", slab_bounds)
    slab_boxes = slabs.selectExpr(
        "*",
        "explode(filter(boxes, box -> box.west <= west AND east <= box.east)) AS box",
    )
    # One cover outweighs all target boxes in a tile, so a positive sum marks an uncovered target cell.
    weighted = slab_boxes.selectExpr(
        "*", f"if(box.is_cover, -{BOXES_PER_TILE}, 1) AS weight"
    )
    events = weighted.selectExpr(
        *tile_keys,
        "west",
        "east",
        "stack(2, box.south, weight, box.north, -weight) AS (south, step)",
    )
    deltas = (
        events.repartition(*tile_keys)
        .groupBy(*tile_keys, "west", "east", "south")
        .agg(F.expr("sum(step) AS step"))
    )
    sweep_window = f"OVER (PARTITION BY {', '.join(tile_keys)}, west ORDER BY south)"
    transitions = deltas.selectExpr("*", f"sum(step) {sweep_window} AS depth").filter(
        "(depth > 0) != (depth - step > 0)"
    )
    spans = transitions.selectExpr("*", f"lead(south) {sweep_window} AS north").filter(
        "depth > 0"
    )
    merge_window = (
        f"OVER (PARTITION BY {', '.join(tile_keys)}, south, north ORDER BY west)"
    )
    # Gaps and islands: contiguous spans have the same cumulative gap width.
    islands = spans.selectExpr(
        "*", f"east - sum(east - west) {merge_window} AS skipped"
    )
    merged_bounds = F.expr("min(west) AS west"), F.expr("max(east) AS east")
    return (
        islands.groupBy(*tile_keys, "south", "north", "skipped")
        .agg(*merged_bounds)
        .select(*on, *SIDES)
    )
