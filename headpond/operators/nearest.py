"""Nearest-neighbour joins in metres: shape-to-point in projected coordinates, and point-to-point on the sphere.

Spark co-groups neighbouring features (see ``search``), distances are computed in one vectorised step per group,
and a window selects the nearest across groups. Candidate pairs are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headpond.functions import geometry, projection
from headpond.functions.geometry import BOUNDS_COLUMNS
from headpond.functions.sql import double, alias_expressions, evaluate_once
from headpond.kernels import distance
from headpond.operators.grid import AXES_3D
from headpond.operators.ranking import top_n_per_group, min_rows_with_ties
from headpond.operators.search import (
    HierarchicalSearch,
    GridPlan,
    CoGroups,
    explode_grid_cells,
)
from headpond.operators.shapes import filter_valid_coordinates, with_bounds
from headpond.operators.spatial import prefilter_by_bounds
from headpond.session import computed_once, run_in_parallel, materialize

LINK_DISTANCE_M = 10_000.0
MIN_GRID_CELL_M = 5_000.0
INITIAL_GLOBE_RADIUS_M = 60_000.0
GLOBE_RADIUS_GROWTH = 16
# A search duplicates a shape for at most this many tied points, which bounds each group's output size.
MAX_RESOLVED_TIES = 4

_VERTEX_COUNT_SQL = geometry.vertex_count("rings")
UNBOUNDED_WINDOW = {
    "west": "double('-inf')",
    "south": "double('-inf')",
    "east": "double('inf')",
    "north": "double('inf')",
}


def _compute_pair_distances(
    groups: CoGroups,
    find_pairs: Callable[..., Iterator[distance.Pairs]],
    left_cols: Sequence[str],
    right_cols: Sequence[str],
) -> DataFrame:
    """Apply ``find_pairs`` to each group and return ``left_cols``, ``right_cols`` and ``distance_m`` per pair."""

    def build_pair_columns(left_rows: pa.Table, right_rows: pa.Table) -> list:
        left_idx, right_idx, distances = map(
            np.concatenate, zip(*find_pairs(left_rows, right_rows))
        )
        return [
            *left_rows.select(left_cols).take(left_idx).columns,
            *right_rows.select(right_cols).take(right_idx).columns,
            distances,
        ]

    fields = [
        *(groups.left.schema[name] for name in left_cols),
        *(groups.right.schema[name] for name in right_cols),
    ]
    return groups.apply(
        build_pair_columns, StructType(fields).add("distance_m", "double").toNullable()
    )


def _nearest_in_group(
    shapes: pa.Table, points: pa.Table, radius_m: float, per_shape: bool
) -> tuple[np.ndarray, ...]:
    """Return row indices, distances, and the ``settled`` and ``brings_shape`` masks for a group's nearest pairs.

    A shape's pairs are resolved (``settled``) if there are at most ``MAX_RESOLVED_TIES`` and the shape is in no
    other group. Otherwise only its first pair includes the shape's columns.
    """
    shape_idx, point_idx, distances = map(
        np.concatenate,
        zip(*distance.near_pairs(shapes, points, radius_m, 1, per_shape)),
    )
    if not per_shape:
        return shape_idx, point_idx, distances, *np.zeros((2, len(shape_idx)), bool)
    min_distances = np.full(len(shapes), np.inf)
    np.minimum.at(min_distances, shape_idx, distances)
    shape_idx, point_idx, distances = (
        column[distances == min_distances[shape_idx]]
        for column in (shape_idx, point_idx, distances)
    )
    in_single_group = np.isinf(
        [shapes[side].to_numpy() for side in UNBOUNDED_WINDOW]
    ).all(0)
    if "is_copied" in shapes.column_names:
        in_single_group &= ~shapes["is_copied"].to_numpy()
    is_resolved = in_single_group[shape_idx] & (
        np.bincount(shape_idx)[shape_idx] <= MAX_RESOLVED_TIES
    )
    includes_shape = is_resolved.copy()
    includes_shape[np.unique(shape_idx, return_index=True)[1]] = True
    return shape_idx, point_idx, distances, is_resolved, includes_shape


def _bounding_discs(df: DataFrame, shape_sql: str) -> DataFrame:
    """Compute each shape's bounding disc in the row's ``srid``, dropping rows whose projection is not finite."""
    passthrough_cols = [name for name in df.columns if name not in ("rings", "x", "y")]
    projected = df.withColumn(
        "rings", projection.project_shape(shape_sql, "srid")
    ).selectExpr(*passthrough_cols, evaluate_once(rings="rings"))
    return (
        with_bounds(projected)
        .filter(
            f"greatest({', '.join(f'abs({side})' for side in BOUNDS_COLUMNS)}) < 1e10"
        )
        .selectExpr(
            *passthrough_cols,
            "(xmin + xmax) / 2 AS x",
            "(ymin + ymax) / 2 AS y",
            "hypot(xmax - xmin, ymax - ymin) / 2 AS r",
        )
    )


class Proximity:
    """Nearest-neighbour search between shapes and points within a maximum distance.

    Distances are measured in the point's projected coordinate system, to the nearest location covered by the
    shape, and rounded to millimetres. Equal distances tie and the radius is inclusive. Results contain the
    ``scope`` columns, both ids, ``srid`` and ``distance_m``.

    Args:
        shapes: DataFrame with ``shape_id``, ``rings`` and bounds. It is read several times.
        points: DataFrame with ``point_id``, ``x`` and ``y``. Each point is measured in its own zone.
        scope: equi-join keys between shapes and points. If set, points may supply their own ``srid``.
        both_ways: compute nearest points and nearest shapes in a single search, for callers that need both.
        carried: passthrough columns of the shapes and of the points, for :meth:`nearest_rows`.
    """

    def __init__(
        self,
        shapes: DataFrame,
        points: DataFrame,
        shape_id: str,
        point_id: str,
        radius_m: float = LINK_DISTANCE_M,
        scope: Sequence[str] = (),
        both_ways: bool = False,
        carried: tuple[Sequence[str], Sequence[str]] = ((), ()),
    ):
        if not 0 <= radius_m < math.inf:
            raise ValueError(
                f"The distance limit must be a finite number of metres, not {radius_m}."
            )
        self.shape_id = shape_id
        self.point_id = point_id
        self.radius_m = radius_m
        self.scope = list(scope)
        self.shape_key = [*scope, shape_id]
        self.point_key = [*scope, point_id]
        self.both_ways = both_ways
        self.carried = carried
        extra_cols = [name for name in carried[0] if name != "rings"]
        self.shape_rows = shapes.selectExpr(
            *self.shape_key,
            "rings",
            *geometry.expand_bounds(projection.EDGE_CURVATURE_MARGIN_DEGREES),
            *extra_cols,
        )
        srid = (
            "srid"
            if scope and "srid" in points.columns
            else f"{projection.zone('x', 'y')} AS srid"
        )
        self.point_rows = filter_valid_coordinates(points).selectExpr(
            *self.point_key, "x", "y", srid, *carried[1]
        )
        self.shapes, self.points = self.shape_rows.drop(
            *extra_cols
        ), self.point_rows.drop(*carried[1])

    def vertex_count(self) -> float:
        """Return the shapes' approximate vertex count, reusing the grid plan's count when available."""
        return (
            self._grid.vertices
            if self._grid
            else self.shapes.selectExpr(f"sum({_VERTEX_COUNT_SQL})").first()[0]
        )

    def nearest_points(self) -> DataFrame:
        """Return each shape's nearest points within the radius, including ties."""
        return self._nearest(self.shape_key, per_shape=True)

    def nearest_rows(self) -> tuple[DataFrame, DataFrame, DataFrame] | None:
        """Like :meth:`nearest_points`, but attach the ``carried`` columns to most pairs without a join.

        Returns the pairs with those columns, the pairs without them, and the shapes of the latter.
        Returns None if every pair would need a join.
        """
        if not (any(self.carried) and self._grid):
            return None
        candidates, (shape_cols, point_cols) = (
            self._found_in_cells.filter("per_shape"),
            self.carried,
        )
        flag_cols = ("per_shape", "settled", "brings_shape")
        unresolved = candidates.filter("NOT settled")
        pairs = min_rows_with_ties(
            unresolved.drop(*flag_cols, *shape_cols, *point_cols),
            self.shape_key,
            "distance_m",
            self._grid.few_partners,
        )
        shapes = (
            unresolved.filter("brings_shape")
            .select(*self.shape_key, *shape_cols)
            .dropDuplicates(self.shape_key)
        )
        return candidates.filter("settled").drop(*flag_cols), pairs, shapes

    def nearest_shapes(self) -> DataFrame:
        """Return each point's nearest shapes within the radius, including ties."""
        if self.both_ways and self._grid:
            return self._nearest(self.point_key, per_shape=False)
        return self._in_parts(
            lambda search: search._nearest(self.point_key, per_shape=False)
        )

    def first_points(self, count: int = 1) -> DataFrame:
        """Return each shape's ``count`` nearest points in range, ranked in ``place``. Ties go to the lower id."""
        # Among points with identical coordinates, only the lowest ids can rank in the top ``count``.
        eligible_points = top_n_per_group(
            self.points, [*self.scope, "srid", "x", "y"], [self.point_id], count
        ).drop("place")
        candidates = self._candidates(eligible_points, count, per_shape=True)
        return top_n_per_group(
            candidates, self.shape_key, ["distance_m", self.point_id], count
        )

    def first_shapes(self, count: int = 1) -> DataFrame:
        """Return each point's ``count`` nearest shapes in range, ranked in ``place``. Ties go to the lower id."""
        candidates = self._in_parts(
            lambda search: search._candidates(search.points, count, per_shape=False)
        )
        return top_n_per_group(
            candidates, self.point_key, ["distance_m", self.shape_id], count
        )

    def points_in_reach(self) -> DataFrame:
        """Count the points within the radius of each shape as ``in_reach``, omitting shapes with none."""
        key, radius_m = self.shape_key, self.radius_m
        if self._grid:
            groups = self._grid_groups(self.points, self.shapes)
            partial_counts = []
        else:
            disc_groups, bulk_counts = self._descent(
                self.points, per_shape=True
            ).to_the_limit()
            groups = self._with_geometry(
                disc_groups.left, disc_groups.right, disc_groups.key
            )
            partial_counts = [bulk_counts]

        def count_group(shapes: pa.Table, points: pa.Table) -> list:
            return [
                *(shapes[name] for name in key),
                distance.count_points_within_radius(shapes, points, radius_m),
            ]

        schema = (
            StructType([self.shapes.schema[name] for name in key])
            .add("members", "long")
            .toNullable()
        )
        counts = reduce(
            DataFrame.union, partial_counts, groups.apply(count_group, schema)
        )
        return (
            counts.filter("members > 0")
            .groupBy(*key)
            .agg(F.expr("sum(members) AS in_reach"))
        )

    def _nearest(self, key: Sequence[str], per_shape: bool) -> DataFrame:
        if self.both_ways and self._grid:
            candidates = self._found_in_cells.filter(f"per_shape = {per_shape}")
            candidates = candidates.select(
                *self.shape_key, self.point_id, "srid", "distance_m"
            )
        else:
            candidates = self._candidates(self.points, 1, per_shape)
        return min_rows_with_ties(
            candidates, key, "distance_m", bool(self._grid and self._grid.few_partners)
        )

    @computed_once
    def _found_in_cells(self) -> DataFrame:
        """Each cell's nearest pairs per shape, and per point if ``both_ways`` is set, shuffling the rings only once."""
        groups = self._grid_groups(self.point_rows, self.shape_rows)
        radius_m = self.radius_m
        column_sets = (self.shape_key, [self.point_id, "srid"], *self.carried)
        directions = (True, False)[: 1 + self.both_ways]

        def find_nearest_pairs(shapes: pa.Table, points: pa.Table) -> list:
            results = [
                _nearest_in_group(shapes, points, radius_m, per_shape)
                for per_shape in directions
            ]
            shape_idx, point_idx, distances, is_resolved, includes_shape = map(
                np.concatenate, zip(*results)
            )
            row_indices = (
                shape_idx,
                point_idx,
                pa.array(shape_idx, mask=~includes_shape),
                pa.array(point_idx, mask=~is_resolved),
            )
            tables = (
                rows.select(cols).take(idx)
                for rows, cols, idx in zip(
                    (shapes, points) * 2, column_sets, row_indices
                )
            )
            per_shape = np.arange(len(shape_idx)) < len(results[0][0])
            return [
                *(column for table in tables for column in table.columns),
                distances,
                per_shape,
                is_resolved,
                includes_shape,
            ]

        input_schemas = (groups.left.schema, groups.right.schema) * 2
        schema = StructType(
            [
                input_schema[name]
                for input_schema, cols in zip(input_schemas, column_sets)
                for name in cols
            ]
        )
        schema.add("distance_m", "double").add("per_shape", "boolean")
        schema.add("settled", "boolean").add("brings_shape", "boolean")
        return materialize(groups.apply(find_nearest_pairs, schema.toNullable()))

    def _candidates(self, points: DataFrame, count: int, per_shape: bool) -> DataFrame:
        if self._grid:
            groups = self._grid_groups(points, self.shapes)
        else:
            disc_groups = self._descent(points, per_shape).to_nearest(count)
            sides = (
                (disc_groups.left, disc_groups.right)
                if per_shape
                else (disc_groups.right, disc_groups.left)
            )
            groups = self._with_geometry(*sides, disc_groups.key)
        find_pairs = partial(
            distance.near_pairs,
            radius_m=self.radius_m,
            count=count,
            per_shape=per_shape,
        )
        return _compute_pair_distances(
            groups, find_pairs, self.shape_key, [self.point_id, "srid"]
        )

    def _in_parts(self, run_search: Callable[[Proximity], DataFrame]) -> DataFrame:
        """Apply ``run_search`` to each sub-search and union the results.

        Sub-searches run concurrently because the small stages of a hierarchical search leave cores idle.
        """
        if len(self._parts) == 1:
            return run_search(self)
        jobs = (
            lambda search=search: materialize(run_search(search))
            for search in self._parts
        )
        return reduce(
            DataFrame.unionByName, run_in_parallel(self.points.sparkSession, *jobs)
        )

    @computed_once
    def _parts(self) -> list[Proximity]:
        """Sub-searches for the points near dense cells and for the rest, each with all shapes in range.

        Salting a dense cell still compares all its pairs, while hierarchical search is expensive on sparse data.
        Splitting the points lets each subset use the strategy that suits it.
        """
        cells = self._cells
        if (self._grid and not self._grid.needs_salt) or (
            dense_cells := cells.crowds()
        ) is None:
            return [self]
        cell_size = double(self._cell_degrees)
        key = list(cells.key)
        cell_exprs = {f"cell_{axis}": f"floor({axis} / {cell_size})" for axis in "xy"}
        points_in_range = cells.right.join(F.broadcast(dense_cells), key, "left_semi")
        nearby_cells = F.broadcast(
            materialize(
                points_in_range.selectExpr(
                    *self.scope, *alias_expressions(cell_exprs)
                ).distinct()
            )
        )
        points = self.points.selectExpr("*", *alias_expressions(cell_exprs))
        dense_points = materialize(
            points.join(nearby_cells, key, "left_semi").drop(*cell_exprs)
        )
        sparse_points = points.join(nearby_cells, key, "left_anti").drop(*cell_exprs)

        (west, east), (south, north) = self._reach.values()
        dense_shapes = prefilter_by_bounds(
            self.shapes,
            dense_points.selectExpr(west, south, east, north).toDF(*BOUNDS_COLUMNS),
        )
        # No sparse point is in range of a dense cell, so the sparse search can skip shapes fully contained in one.
        join_conditions = [f"own.{name} = crowd.{name}" for name in self.scope]
        join_conditions += [
            f"floor(own.{side} / {cell_size}) = crowd.cell_{side[0]}"
            for side in BOUNDS_COLUMNS
        ]
        sparse_shapes = self.shapes.alias("own").join(
            F.broadcast(dense_cells.toDF(*key).alias("crowd")),
            F.expr(" AND ".join(join_conditions)),
            "left_anti",
        )
        return [
            Proximity(*sides, self.shape_id, self.point_id, self.radius_m, self.scope)
            for sides in (
                (materialize(dense_shapes), dense_points),
                (sparse_shapes, sparse_points),
            )
        ]

    @property
    def _reach(self) -> dict[str, tuple[str, str]]:
        """SQL expressions for the lower and upper bounds of a point's search area on each axis, in degrees."""
        dx, dy = projection.max_degree_span(
            self.radius_m + distance.TIE_TOLERANCE_M, "y"
        )
        return {"x": (f"x - {dx}", f"x + {dx}"), "y": (f"y - {dy}", f"y + {dy}")}

    @property
    def _cell_degrees(self) -> float:
        """The cell size in degrees, rounded up to a power of two so that cell boundaries are exact."""
        metres = max(2 * self.radius_m, MIN_GRID_CELL_M)
        return 2.0 ** math.ceil(math.log2(metres / projection.MIN_METRES_PER_DEGREE))

    @property
    def _cells(self) -> CoGroups:
        """Co-groups for grid planning: shapes keyed by their lower-left cell, and points by every cell in range."""
        cell_size = double(self._cell_degrees)
        shape_cells = self.shapes.selectExpr(
            "*",
            f"floor(xmin / {cell_size}) AS cell_x",
            f"floor(ymin / {cell_size}) AS cell_y",
        )
        point_cells = explode_grid_cells(self.points, self._cell_degrees, self._reach)
        return CoGroups(
            shape_cells,
            point_cells,
            [*self.scope, "cell_x", "cell_y"],
            _VERTEX_COUNT_SQL,
        )

    @computed_once
    def _grid(self) -> GridPlan | None:
        cell_size = double(self._cell_degrees)
        return self._cells.fit_grid(
            f"(floor(xmax / {cell_size}) - cell_x + 1) * (floor(ymax / {cell_size}) - cell_y + 1)"
        )

    def _grid_groups(self, points: DataFrame, shapes: DataFrame) -> CoGroups:
        """Co-group by grid cell, assigning shapes to the cells they overlap and points to the cells in range.

        A shape that spans several cells is compared with a disjoint window of points in each, avoiding duplicate pairs.
        """
        cell_size = self._grid.scale * self._cell_degrees
        window = {}
        for axis, low, high in (("x", "west", "east"), ("y", "south", "north")):
            start = f"cell_{axis} * {double(cell_size)}"
            end = f"(cell_{axis} + 1) * {double(cell_size)}"
            window[low] = f"if({axis}min < {start}, {start}, {UNBOUNDED_WINDOW[low]})"
            window[high] = f"if({axis}max >= {end}, {end}, {UNBOUNDED_WINDOW[high]})"
        shapes = explode_grid_cells(
            shapes, cell_size, {"x": ("xmin", "xmax"), "y": ("ymin", "ymax")}
        )
        shapes = shapes.selectExpr(
            f"* EXCEPT ({', '.join(BOUNDS_COLUMNS)})", *alias_expressions(window)
        )
        groups = CoGroups(
            shapes,
            explode_grid_cells(points, cell_size, self._reach),
            [*self.scope, "cell_x", "cell_y"],
            _VERTEX_COUNT_SQL,
        )
        return groups.bounded(self.shape_id, self.point_id, self._grid)

    @computed_once
    def _shape_discs(self) -> DataFrame:
        if self.scope:
            shapes_with_srid = self.shapes.join(
                self.points.select(*self.scope, "srid").distinct(), self.scope
            )
        else:
            shapes_with_srid = self.shapes.selectExpr(
                "*", f"explode({projection.utm_zones_within(self.radius_m)}) AS srid"
            )
        return materialize(
            _bounding_discs(shapes_with_srid.drop(*BOUNDS_COLUMNS), "rings")
        )

    def _descent(self, points: DataFrame, per_shape: bool) -> HierarchicalSearch:
        points_with_lon_lat = points.selectExpr("*", "x AS longitude", "y AS latitude")
        shapes, points = run_in_parallel(
            points.sparkSession,
            lambda: self._shape_discs,
            lambda: materialize(
                _bounding_discs(points_with_lon_lat, "array(array(struct(x, y)))")
            ),
        )
        on = [*self.scope, "srid"]
        if per_shape:
            return HierarchicalSearch(
                shapes, points, self.shape_key, self.point_id, self.radius_m, on
            )
        return HierarchicalSearch(
            points, shapes, self.point_key, self.shape_id, self.radius_m, on
        )

    def _with_geometry(
        self, shape_discs: DataFrame, point_discs: DataFrame, key: Sequence[str]
    ) -> CoGroups:
        rings = self.shapes.selectExpr(
            *self.shape_key, "rings", *alias_expressions(UNBOUNDED_WINDOW)
        ).hint("merge")
        shapes = materialize(
            shape_discs.select(*key, self.shape_id).join(rings, self.shape_key)
        )
        points = point_discs.selectExpr(
            *key, self.point_id, "longitude AS x", "latitude AS y"
        )
        return CoGroups(shapes, points, key, _VERTEX_COUNT_SQL).bounded(
            self.shape_id, self.point_id
        )


def nearest_within_radius(
    queries: DataFrame,
    targets: DataFrame,
    query_id: str,
    target_id: str,
    radius_m: float,
    count: int = 1,
    on: Sequence[str] = (),
) -> DataFrame:
    """Return each query point's ``count`` nearest targets within a great-circle distance, ranked in ``place``.

    Both inputs have ``x, y`` in degrees and are read several times. Ties go to the lower target id.
    """
    cartesian_exprs = [*alias_expressions(projection.to_cartesian("x", "y")), "0D AS r"]
    query_key = [*on, query_id]
    queries = queries.selectExpr(*query_key, *cartesian_exprs)
    targets = top_n_per_group(targets, [*on, "x", "y"], [target_id], count).selectExpr(
        *on, target_id, *cartesian_exprs
    )

    def group_by_cell(size: float) -> CoGroups:
        search_radius = double(radius_m + distance.TIE_TOLERANCE_M)
        return CoGroups(
            explode_grid_cells(queries, size, {axis: (axis, axis) for axis in AXES_3D}),
            explode_grid_cells(
                targets,
                size,
                {
                    axis: (f"{axis} - {search_radius}", f"{axis} + {search_radius}")
                    for axis in AXES_3D
                },
            ),
            [*on, *(f"cell_{axis}" for axis in AXES_3D)],
        )

    cell_size = max(2 * radius_m, MIN_GRID_CELL_M)
    if grid := group_by_cell(cell_size).fit_grid():
        groups = group_by_cell(grid.scale * cell_size).bounded(
            query_id, target_id, grid
        )
    else:
        search = HierarchicalSearch(
            queries, materialize(targets), query_key, target_id, radius_m, on, AXES_3D
        )
        groups = search.to_nearest(count).bounded(query_id, target_id)
    chords = _compute_pair_distances(
        groups,
        partial(distance.near_chords, radius_m=radius_m, count=count),
        query_key,
        [target_id],
    )
    arcs = chords.selectExpr(
        *query_key,
        target_id,
        f"{projection.chord_to_arc_m('distance_m')} AS distance_m",
    )
    return top_n_per_group(
        arcs.filter(f"distance_m <= {double(radius_m)}"),
        query_key,
        ["distance_m", target_id],
        count,
    )


def nearest_unbounded(
    queries: DataFrame, targets: DataFrame, query_id: str, target_id: str
) -> DataFrame:
    """Return each query point's nearest target at any distance, with nulls only if there are no targets.

    The search radius grows for unmatched queries until it covers the globe.
    """
    matches, radius_m = [], INITIAL_GLOBE_RADIUS_M
    pending = materialize(queries.select(query_id, "x", "y"))
    while True:
        matches.append(
            materialize(
                nearest_within_radius(
                    pending, targets, query_id, target_id, radius_m
                ).drop("place")
            )
        )
        pending = materialize(pending.join(matches[-1], query_id, "left_anti"))
        if radius_m > math.pi * projection.MEAN_RADIUS_M or pending.isEmpty():
            return reduce(DataFrame.union, matches).unionByName(
                pending.select(query_id), allowMissingColumns=True
            )
        radius_m *= GLOBE_RADIUS_GROWTH
