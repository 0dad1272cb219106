"""Bounding-box overlap join, implemented as an equi-join on grid cells. All spatial joins here build on it.

The two sides are handled differently:

* A *feature* (the large side) is assigned to the cell containing its lower corner, on the finest grid level
  whose cells are at least twice its size. It is shuffled at most once and each pair is found once, so no
  deduplication is needed.
* A *region* is replicated, as a *tile*, to each cell that could hold an overlapping feature. If it has ``rings``,
  each tile keeps only the locally relevant vertices, so a long boundary is not scanned for every feature.
  A region too wide for the base grid starts on a coarser level, its *home level*.

A small aggregation over both sides selects the join strategy. If the tiles are small enough, they are broadcast.
Otherwise both sides are shuffled, and cells that hold more than one task's share of either side are salted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headpond.functions import geometry
from headpond.functions.sql import double, alias_expressions
from headpond.session import materialize, task_count

AXES_2D = ("x", "y")
AXES_3D = ("x", "y", "z")
LEVEL_RATIO = 4
MAX_REGION_CELLS_PER_AXIS = 128
# Tiles are broadcast if their estimated size before trimming is within this limit.
MAX_BROADCAST_BYTES = 256 * 2**20
BYTES_PER_TILE = 256
BYTES_PER_EDGE = 64


@dataclass(frozen=True)
class _Grid:
    cell: float
    on: Sequence[str]
    axes: Sequence[str]

    @property
    def keys(self) -> list[str]:
        return [*self.on, "_home", "_level", *(f"_cell_{axis}" for axis in self.axes)]

    @property
    def sides(self) -> list[str]:
        return [axis + suffix for axis in self.axes for suffix in ("min", "max")]

    @property
    def extent(self) -> str:
        return (
            "greatest("
            + ", ".join(f"{axis}max - {axis}min" for axis in self.axes)
            + ")"
        )

    @property
    def cell_size(self) -> str:
        return f"({double(self.cell)} * pow({LEVEL_RATIO}, _level))"

    def level(self, max_cells: float) -> str:
        """Return SQL for the finest level at which the row's bounding box spans at most ``max_cells`` cells."""
        return f"int(greatest(0, ceil(log({LEVEL_RATIO}, {self.extent} / {double(self.cell * max_cells)}))))"

    def cells(self, axis: str, margin: str = "0") -> str:
        """Return SQL for the cell indices a box spans on ``axis``, with its lower bound extended by ``margin``."""
        return f"sequence(floor(({axis}min - {margin}) / {self.cell_size}), floor({axis}max / {self.cell_size}))"

    def place_features(
        self, features: DataFrame, home_levels: Sequence[int]
    ) -> DataFrame:
        home_expr = (
            str(home_levels[0])
            if len(home_levels) == 1
            else f"explode(array({', '.join(map(str, home_levels))}))"
        )
        cell_exprs = {
            f"_cell_{axis}": f"floor({axis}min / {self.cell_size})"
            for axis in self.axes
        }
        return features.selectExpr("*", f"{home_expr} AS _home").selectExpr(
            "*",
            f"greatest(_home, {self.level(0.5)}) AS _level",
            *alias_expressions(cell_exprs),
        )

    def take_stock(
        self, features: DataFrame, regions: DataFrame
    ) -> tuple[list[tuple[int, int, float]], float]:
        """Return the active (home level, level, max feature extent) tuples and an upper bound on total tile bytes."""
        edge_count = (
            geometry.vertex_count("rings") if "rings" in regions.columns else "0"
        )
        attributes = ", ".join(
            name for name in regions.columns if name not in (*self.sides, "rings")
        )
        tile_count = " * ".join(f"(size({self.cells(axis)}) + 1)" for axis in self.axes)
        row_bytes = f"({BYTES_PER_TILE} + {BYTES_PER_EDGE}D * {edge_count} + octet_length(to_json(struct({attributes}))))"
        combined = features.selectExpr(
            "true AS is_feature",
            f"{self.level(0.5)} AS level",
            f"{self.extent} AS size",
        ).union(
            regions.selectExpr("*", "_home AS _level").selectExpr(
                "false", "_home", f"{row_bytes} * {tile_count}"
            )
        )
        stats = combined.groupBy("is_feature", "level").agg(
            F.expr("max(size) AS extent"), F.expr("sum(size) AS bytes")
        )
        stats = sorted(stats.collect())
        home_levels = [row.level for row in stats if not row.is_feature] or [0]
        feature_sizes = [
            (row.level, row.extent) for row in stats if row.is_feature
        ] or [(0, 0.0)]
        extents = {
            (home, max(home, level)): extent
            for home in home_levels
            for level, extent in feature_sizes
        }
        tile_bytes = sum(row.bytes for row in stats if not row.is_feature) * len(
            feature_sizes
        )
        return [(*levels, extent) for levels, extent in extents.items()], tile_bytes

    def place_regions(
        self, regions: DataFrame, active_levels: Sequence[tuple[int, int, float]]
    ) -> DataFrame:
        # Pad the margin so that rounding cannot exclude a feature that barely touches the region.
        level_structs = ", ".join(
            f"struct({home}, {level}, {double(extent * 1.001)})"
            for home, level, extent in active_levels
        )
        tiles = regions.selectExpr(
            "*", f"inline(array({level_structs})) AS (_for, _level, _margin)"
        ).filter("_for = _home")
        has_rings = "rings" in regions.columns
        for axis in self.axes:
            tiles = tiles.selectExpr(
                "*", f"explode({self.cells(axis, '_margin')}) AS _cell_{axis}"
            )
            if has_rings:
                trimmed = geometry.trim_to_strip("rings", axis, "_low", "_high")
                tiles = tiles.selectExpr(
                    "*",
                    f"(_cell_{axis} - 0.001D) * {self.cell_size} AS _low",
                    f"(_cell_{axis} + 1.001D) * {self.cell_size} + _margin AS _high",
                ).selectExpr("* EXCEPT (rings, _low, _high)", f"{trimmed} AS rings")
        return tiles.selectExpr(
            f"* EXCEPT (_for, _margin, {', '.join(self.sides + ['rings'] * has_rings)})",
            *(f"{side} AS region_{side}" for side in self.sides),
            *(["rings AS outline"] if has_rings else []),
        )

    def hot_cells(self, placed: DataFrame, tiles: DataFrame) -> DataFrame:
        """Return the cells holding more than one task's share of either side, with salt bucket counts for each side.

        Counts are exact, so there are at most twice as many hot cells as tasks. When both sides are skewed their
        bucket counts multiply, so each side needs fewer.
        """
        combined = placed.selectExpr(*self.keys, "1 AS feature").union(
            tiles.selectExpr(*self.keys, "0")
        )
        counts = materialize(
            combined.groupBy(*self.keys).agg(
                F.expr("sum(feature) AS a"), F.expr("sum(1 - feature) AS b")
            )
        )
        num_tasks = task_count(placed.sparkSession)
        totals = counts.selectExpr("sum(a)", "sum(b)").first()
        feature_load, region_load = (
            f"({side} * {double(num_tasks / (total or 1))})"
            for side, total in zip("ab", totals)
        )
        return counts.filter(f"{feature_load} > 1 OR {region_load} > 1").selectExpr(
            *self.keys,
            f"int(ceil(if({region_load} > 1, sqrt({feature_load}), {feature_load}))) AS _feature_parts",
            f"int(ceil(if({feature_load} > 1, sqrt({region_load}), {region_load}))) AS _region_parts",
        )

    def salt(
        self, rows: DataFrame, hot_cells: DataFrame, own: str, other: str
    ) -> DataFrame:
        """Hash rows in hot cells into this side's salt buckets and replicate them across the other side's buckets."""
        hash_columns = ", ".join(
            column for column, dtype in rows.dtypes if "<" not in dtype
        )
        return rows.join(F.broadcast(hot_cells), self.keys, "left").selectExpr(
            *rows.columns,
            f"int(pmod(xxhash64({hash_columns}), greatest(1, _{own}_parts))) AS _{own}_salt",
            f"explode(sequence(0, greatest(1, _{other}_parts) - 1)) AS _{other}_salt",
        )


def box_join(
    features: DataFrame,
    regions: DataFrame,
    key: Sequence[str],
    cell_size: float,
    *,
    on: Sequence[str] = (),
    axes: Sequence[str] = AXES_2D,
    where: str = "true",
    keep_unmatched: bool = False,
    feature_boxes: DataFrame | None = None,
) -> DataFrame:
    """Join features to regions whose bounding boxes overlap or touch theirs. Both inputs are scanned twice.

    Args:
        features: rows with ``<axis>min`` and ``<axis>max`` for each axis.
        regions: rows with the same bounds columns, returned as ``region_<axis>min`` and so on. Their
            ``rings``, if any, are returned as an ``outline`` that is exact within the feature's bounding box.
        key: the columns that identify a feature.
        cell_size: side length of a base grid cell, ideally somewhat smaller than a typical region.
        on: additional equi-join keys.
        where: an additional join predicate, evaluated only for overlapping boxes.
        keep_unmatched: keep unmatched features with null region columns, as in a left join.
        feature_boxes: the features' bounds and ``on`` columns, for planning. ``features`` is then read only to join.
    """
    grid = _Grid(cell_size, on, axes)
    boxes = features if feature_boxes is None else feature_boxes
    regions = regions.selectExpr(
        "*", f"{grid.level(MAX_REGION_CELLS_PER_AXIS)} AS _home"
    )
    active_levels, tile_bytes = grid.take_stock(boxes, regions)
    home_levels = sorted({home for home, _, _ in active_levels})
    placed, tiles, join_keys = (
        grid.place_features(features, home_levels),
        grid.place_regions(regions, active_levels),
        grid.keys,
    )
    if len(home_levels) == 1:
        # Catalyst folds constants out of the join keys, which would shuffle the repartitioned tiles a second time.
        join_keys.remove("_home")

    # Catalyst estimates the tiles' size from their source regions, so choose the join strategy explicitly.
    can_broadcast = tile_bytes <= MAX_BROADCAST_BYTES
    is_placed_once = len(home_levels) == 1
    if not can_broadcast:
        hot_cells = grid.hot_cells(
            grid.place_features(boxes, home_levels),
            grid.place_regions(regions.drop("rings"), active_levels),
        )
        placed = grid.salt(placed, hot_cells, "feature", "region")
        tiles = grid.salt(tiles, hot_cells, "region", "feature")
        join_keys += ["_feature_salt", "_region_salt"]
        is_placed_once = (
            is_placed_once
            and keep_unmatched
            and hot_cells.filter("_region_parts > 1").isEmpty()
        )
        tiles = tiles.repartition(*join_keys)
    tiles = tiles if "_home" in join_keys else tiles.drop("_home")
    # Edges hold three times as many values as rings, so convert only after any shuffle.
    if "rings" in regions.columns:
        tiles = tiles.withColumn("outline", F.expr(geometry.to_edges("outline")))
    tiles = tiles.withColumnsRenamed({name: f"_tile{name}" for name in join_keys}).hint(
        "broadcast" if can_broadcast else "merge"
    )

    same_cell = " AND ".join(f"{name} = _tile{name}" for name in join_keys)
    overlap = " AND ".join(
        f"{axis}min <= region_{axis}max AND region_{axis}min <= {axis}max"
        for axis in axes
    )
    # A direct left join is only correct if features are not replicated.
    use_left_join = keep_unmatched and is_placed_once
    pairs = placed.join(
        tiles,
        F.expr(f"{same_cell} AND {overlap} AND ({where})"),
        "left" if use_left_join else "inner",
    )
    pairs = pairs.drop(
        "_home", *join_keys[len(on) :], *(f"_tile{name}" for name in join_keys)
    )
    if keep_unmatched and not use_left_join:
        return features.join(
            pairs.drop(*(set(features.columns) - set(key))), list(key), "left"
        )
    return pairs
