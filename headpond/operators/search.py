"""Co-group features into bounded-size groups for distance searches, regardless of spatial skew.

Sparse features are grouped on a uniform grid. Where a grid would produce too many candidate pairs, the targets
are aggregated into hierarchical cells, and each query traverses them top-down: it expands only the dense
cells that may still contain a match, and is routed to the few leaf cells that remain.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from headpond.functions.sql import double, alias_expressions
from headpond.kernels.distance import TIE_TOLERANCE_M
from headpond.operators.grid import AXES_2D, box_join
from headpond.session import materialize, task_count

# Above these thresholds, a uniform grid costs more than a hierarchical search.
GRID_PAIRS_PER_ROW = 2_000
GRID_COPIES_PER_ROW = 8
# Cells with more pairs are hot keys. Their search strategy is chosen separately from that of the other cells.
CROWD_PAIRS = 1_000_000
# The fixed overhead per group is roughly the cost of comparing this many pairs.
MIN_PAIRS_PER_GROUP = 100_000
# If any group exceeds either limit, all large groups are split by salting.
MAX_GROUP_PAIRS = 20_000_000
MAX_GROUP_VERTICES = 1_000_000
VERTICES_PER_PART = 20_000
POINTS_PER_PART = 2_000
VERTICES_PER_BUNDLE = 100_000
BUNDLES_PER_TASK = 12
MAX_BROADCAST_KEYS = 200_000
# The hierarchical search subdivides cells with more than LEAF_TARGETS targets by BITS_PER_LEVEL bits per axis.
LEAF_TARGETS = 512
BITS_PER_LEVEL = 2
MAX_DEPTH = 10
MIN_CELL_M = 100.0


def explode_grid_cells(
    rows: DataFrame, size: float, axis_ranges: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Explode each row into one row per grid cell (``cell_<axis>``) within its range on every axis."""
    for axis, (low, high) in axis_ranges.items():
        cells = f"sequence(floor(({low}) / {double(size)}), floor(({high}) / {double(size)}))"
        rows = rows.selectExpr("*", f"explode({cells}) AS cell_{axis}")
    return rows


@dataclass(frozen=True)
class GridPlan:
    """Execution settings for a grid search, derived from per-cell statistics.

    Attributes:
        vertices: total vertex count across both sides.
        scale: factor by which sparse cells are enlarged to amortise the fixed overhead per group.
        needs_salt: whether any cell is too large for a single task.
        few_partners: whether every row has few enough candidates to rank in a single task.
        few_right_cells: whether the right side's cell keys can be broadcast and filter out most of the left side.
    """

    vertices: float
    scale: int
    needs_salt: bool
    few_partners: bool
    few_right_cells: bool


@dataclass(frozen=True)
class CoGroups:
    """Two DataFrames whose rows are compared within groups that share the same ``key``.

    Attributes:
        left_weight: SQL expression for a left row's vertex count. Each right row has one vertex.
        vertices: total vertex count across both DataFrames, once computed.
    """

    left: DataFrame
    right: DataFrame
    key: Sequence[str]
    left_weight: str = "1"
    vertices: float = 0

    def _sizes(self, left_copies: str = "1") -> DataFrame:
        """Count each group's left rows (``a``), right rows (``b``), and left-side vertices and grid copies."""
        metrics = {
            "a": "1D",
            "b": "0D",
            "weight": self.left_weight,
            "copies": left_copies,
        }
        left = self.left.selectExpr(*self.key, *alias_expressions(metrics))
        combined = left.union(self.right.selectExpr(*self.key, "0D", "1D", "0", "0"))
        sum_exprs = (f"sum({name}) AS {name}" for name in metrics)
        return combined.groupBy(*self.key).agg(
            *map(F.expr, sum_exprs), F.expr("max(copies) AS widest")
        )

    def fit_grid(self, left_copies: str = "1") -> GridPlan | None:
        """Plan a search over groups keyed by grid cell. Return None if it would produce too many pairs or copies."""
        agg_exprs = {
            "groups": "count_if(a * b > 0)",
            "right_cells": "count_if(b > 0)",
            "rows": "sum(a + b)",
            "idle_rows": "sum(if(b = 0, a, 0))",
            "vertices": "sum(weight + b)",
            "pairs": "sum(a * b)",
            "copies": "sum(copies)",
            "most_vertices": "max(weight + b)",
            "most_pairs": "max(a * b)",
            "most_partners": "greatest(9 * max(a), max(widest) * max(b))",
        }
        [stats] = (
            self._sizes(left_copies)
            .selectExpr(*alias_expressions(agg_exprs))
            .fillna(0)
            .collect()
        )
        if stats.pairs > GRID_PAIRS_PER_ROW * stats.rows + MAX_GROUP_PAIRS:
            return None
        if stats.copies > GRID_COPIES_PER_ROW * stats.rows:
            return None
        valid_scales = [
            scale
            for scale in (1, 2, 4)
            if stats.most_vertices * scale**2 <= MAX_GROUP_VERTICES
            and stats.most_pairs * scale**3 <= MAX_GROUP_PAIRS
            and (
                scale == 1
                or stats.pairs * scale**3 <= MIN_PAIRS_PER_GROUP * stats.groups
            )
        ]
        few_right_cells = (
            stats.right_cells <= MAX_BROADCAST_KEYS and 2 * stats.idle_rows > stats.rows
        )
        return GridPlan(
            vertices=stats.vertices,
            scale=1 if few_right_cells else max(valid_scales, default=1),
            needs_salt=not valid_scales,
            few_partners=stats.most_partners <= MAX_GROUP_VERTICES,
            few_right_cells=few_right_cells,
        )

    def crowds(self) -> DataFrame | None:
        """Return the hot keys (over ``CROWD_PAIRS`` pairs), or None if there are none or too many to broadcast."""
        hot_keys = materialize(
            self._sizes().where(f"a * b > {CROWD_PAIRS}").select(*self.key)
        )
        return hot_keys if 0 < hot_keys.count() <= MAX_BROADCAST_KEYS else None

    def bounded(
        self, left_id: str, right_id: str, plan: GridPlan | None = None
    ) -> CoGroups:
        """Regroup the same candidate pairs so that each group fits in a single task."""
        groups = self
        if plan and plan.few_right_cells:
            right_keys = F.broadcast(self.right.select(*self.key).distinct())
            groups = replace(
                self, left=self.left.join(right_keys, list(self.key), "left_semi")
            )
        if plan and not plan.needs_salt:
            return replace(groups, vertices=plan.vertices)
        return groups._salted(left_id, right_id)

    def _salted(self, left_id: str, right_id: str) -> CoGroups:
        """Salt large groups on both sides. Each pair still occurs exactly once; ``is_copied`` flags replicated rows."""
        part_counts = {
            "left_parts": f"ceil(weight / {VERTICES_PER_PART})",
            "right_parts": f"ceil(b / {POINTS_PER_PART})",
        }
        sizes = materialize(
            self._sizes().selectExpr("*", *alias_expressions(part_counts))
        )
        is_large = "left_parts > 1 OR right_parts > 1"
        vertex_count_expr = "coalesce(sum(weight * greatest(right_parts, 1) + b * greatest(left_parts, 1)), 0)"
        [(vertices, large_group_count)] = sizes.selectExpr(
            vertex_count_expr, f"count_if({is_large})"
        ).collect()
        large_groups = sizes.where(is_large).select(*self.key, *part_counts)
        if large_group_count <= MAX_BROADCAST_KEYS:
            large_groups = F.broadcast(large_groups)

        def add_salt(
            df: DataFrame, id_column: str, side: str, other_side: str
        ) -> DataFrame:
            with_counts = df.join(large_groups, list(self.key), "left").fillna(
                1, list(part_counts)
            )
            return with_counts.where(f"{other_side}_parts > 0").selectExpr(
                f"* EXCEPT ({', '.join(part_counts)})",
                f"{other_side}_parts > 1 AS is_copied",
                f"pmod(xxhash64({id_column}), {side}_parts) AS {side}_part",
                f"explode(sequence(0L, {other_side}_parts - 1)) AS {other_side}_part",
            )

        left = add_salt(self.left, left_id, "left", "right")
        right = add_salt(self.right, right_id, "right", "left")
        return CoGroups(
            left,
            right,
            [*self.key, "left_part", "right_part"],
            self.left_weight,
            vertices,
        )

    def apply(
        self, compare: Callable[[pa.Table, pa.Table], Sequence], schema: StructType
    ) -> DataFrame:
        """Apply ``compare``, which returns the columns of ``schema``, to each bounded group with rows on both sides.

        Most groups are tiny, so they are sent to the Python workers in batches.
        """
        key = list(self.key)
        arrow_schema = to_arrow_schema(schema)

        def compare_batch(left: pa.Table, right: pa.Table) -> pa.Table:
            left_idx, right_idx = (
                table.select(key).to_pandas(use_threads=False).groupby(key).indices
                for table in (left, right)
            )
            results = (
                compare(left.take(left_idx[k]), right.take(right_idx[k]))
                for k in left_idx.keys() & right_idx.keys()
            )
            tables = (
                pa.table(list(columns), schema=arrow_schema) for columns in results
            )
            return pa.concat_tables(
                [arrow_schema.empty_table(), *tables]
            ).combine_chunks()

        num_batches = max(
            BUNDLES_PER_TASK * task_count(self.left.sparkSession),
            int(self.vertices // VERTICES_PER_BUNDLE),
        )
        batch_expr = f"pmod(xxhash64({', '.join(key)}), {num_batches}L) AS bundle"
        # toDF assigns new column IDs, avoiding ambiguous references when one side is derived from the other.
        left, right = (
            df.toDF(*df.columns).selectExpr("*", batch_expr).groupBy("bundle")
            for df in (self.left, self.right)
        )
        return left.cogroup(right).applyInArrow(compare_batch, schema)


def _norm_sql(components: Sequence[str]) -> str:
    return (
        "sqrt("
        + " + ".join(f"({component}) * ({component})" for component in components)
        + ")"
    )


@dataclass(frozen=True)
class HierarchicalSearch:
    """Route queries to small groups of candidate targets using a hierarchical grid.

    Queries and targets are *bounding circles*: a centre in metres (one column per axis) and a radius ``r`` that
    encloses the whole feature. Both DataFrames are read several times. Other columns are passed through.

    Attributes:
        query_key: columns that identify a query. A query may have one bounding circle per value of ``on``.
        target_id: column that identifies a target among those with the same ``on`` values.
        on: equi-join keys between queries and targets.
    """

    queries: DataFrame
    targets: DataFrame
    query_key: Sequence[str]
    target_id: str
    radius_m: float
    on: Sequence[str] = ()
    axes: Sequence[str] = AXES_2D

    def to_nearest(self, count: int) -> CoGroups:
        """Co-group each query with candidates that include its ``count`` nearest targets within the radius, plus ties."""
        query_window = f"PARTITION BY {', '.join(self.query_key)}"

        def prune(frontier: DataFrame) -> DataFrame:
            upper_bound = "one_within"
            if count > 1:
                running_count = f"sum(members) OVER ({query_window} ORDER BY all_within ROWS UNBOUNDED PRECEDING)"
                frontier = frontier.selectExpr("*", f"{running_count} AS seen")
                upper_bound = f"if(seen >= {count}, all_within, NULL)"
            new_bound = f"least(bound, min({upper_bound}) OVER ({query_window}) + {double(TIE_TOLERANCE_M)}) AS bound"
            return (
                frontier.selectExpr("* EXCEPT (bound)", new_bound)
                .where("none_within <= bound")
                .drop("seen")
            )

        return self._descend(prune)

    def to_the_limit(self) -> tuple[CoGroups, DataFrame]:
        """Return the groups that straddle each query's radius, and the ``members`` counts of those fully inside it."""
        within_radius = f"all_within <= {double(self.radius_m)}"
        contained_counts = []

        def count_and_prune_contained(frontier: DataFrame) -> DataFrame:
            contained_counts.append(
                frontier.where(within_radius).select(*self.query_key, "members")
            )
            return frontier.where(f"NOT {within_radius}")

        return self._descend(count_and_prune_contained), reduce(
            DataFrame.union, contained_counts
        )

    @property
    def _cell(self) -> float:
        return max(self.radius_m, MIN_CELL_M)

    @property
    def _key(self) -> list[str]:
        return [*self.on, "level", *(f"cell_{axis}" for axis in self.axes)]

    def _in_cells(self, targets: DataFrame, level: int) -> DataFrame:
        finest_cell_size = double(self._cell / 2 ** (BITS_PER_LEVEL * MAX_DEPTH))
        shift = BITS_PER_LEVEL * (MAX_DEPTH - level)
        cells = {
            f"cell_{axis}": f"shiftright(floor({axis} / {finest_cell_size}), {shift})"
            for axis in self.axes
        }
        return targets.drop("level", *cells).selectExpr(
            "*", f"{level} AS level", *alias_expressions(cells)
        )

    def _summarise(self, targets: DataFrame) -> DataFrame:
        """Compute each cell's target count, extent and representative target, and flag the cells to subdivide."""
        has_distinct_centres = " OR ".join(
            f"min({axis}) < max({axis})" for axis in self.axes
        )
        agg_exprs = {
            "members": "count(*)",
            "crowded": f"count(*) > {LEAF_TARGETS} AND ({has_distinct_centres}) AND level < {MAX_DEPTH}",
            **{
                f"one_{name}": f"min_by({name}, {self.target_id})"
                for name in (*self.axes, "r")
            },
            **{f"low_{axis}": f"min({axis} - r)" for axis in self.axes},
            **{f"high_{axis}": f"max({axis} + r)" for axis in self.axes},
        }
        return materialize(
            targets.groupBy(*self._key).agg(*map(F.expr, alias_expressions(agg_exprs)))
        )

    def _with_limits(self, frontier: DataFrame) -> DataFrame:
        """Add lower and upper bounds on the distance from a query to a cell's targets, and drop out-of-range cells."""
        min_distance = _norm_sql(
            [
                f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0D)"
                for axis in self.axes
            ]
        )
        max_distance = _norm_sql(
            [
                f"greatest({axis} - low_{axis}, high_{axis} - {axis})"
                for axis in self.axes
            ]
        )
        summary_columns = [
            "one_r",
            *(
                f"{prefix}_{axis}"
                for prefix in ("one", "low", "high")
                for axis in self.axes
            ),
        ]
        return frontier.selectExpr(
            f"* EXCEPT ({', '.join(summary_columns)})",
            f"{min_distance} - r AS none_within",
            f"{_norm_sql([f'{axis} - one_{axis}' for axis in self.axes])} + r + one_r AS one_within",
            f"{max_distance} + r AS all_within",
        ).where("none_within <= bound")

    def _top_cells_in_reach(self, cells: DataFrame) -> DataFrame:
        radius = double(self.radius_m + TIE_TOLERANCE_M)
        query_bounds, buffered_bounds = {}, {}
        for axis in self.axes:
            query_bounds |= {f"{axis}min": f"{axis} - r", f"{axis}max": f"{axis} + r"}
            buffered_bounds |= {
                f"{axis}min": f"low_{axis} - {radius}",
                f"{axis}max": f"high_{axis} + {radius}",
            }
        queries = self.queries.selectExpr(
            "*", f"{radius} AS bound", *alias_expressions(query_bounds)
        )
        pairs = box_join(
            queries,
            cells.selectExpr("*", *alias_expressions(buffered_bounds)),
            self.query_key,
            self._cell,
            on=self.on,
            axes=self.axes,
        )
        return pairs.drop(
            *query_bounds, *(f"region_{side}" for side in buffered_bounds)
        )

    def _descend(self, prune: Callable[[DataFrame], DataFrame]) -> CoGroups:
        def build_frontier(pairs: DataFrame) -> DataFrame:
            return materialize(
                prune(self._with_limits(pairs)).drop(
                    "members", "none_within", "one_within", "all_within"
                )
            )

        parent_keys = {
            f"parent_{axis}": f"shiftright(cell_{axis}, {BITS_PER_LEVEL})"
            for axis in self.axes
        }
        targets = [self._in_cells(self.targets, 0)]
        cells = self._summarise(targets[0])
        frontiers = [build_frontier(self._top_cells_in_reach(cells))]
        while cells.where("crowded").count():
            dense_cell_targets = targets[-1].join(
                cells.where("crowded"), self._key, "left_semi"
            )
            targets.append(
                materialize(self._in_cells(dense_cell_targets, len(targets)))
            )
            cells = self._summarise(targets[-1])
            parents = frontiers[-1].where("crowded").drop("crowded", "level")
            parents = parents.withColumnsRenamed(
                {f"cell_{axis}": f"parent_{axis}" for axis in self.axes}
            )
            children = parents.join(
                cells.selectExpr("*", *alias_expressions(parent_keys)),
                [*self.on, *parent_keys],
            )
            frontiers.append(build_frontier(children.drop(*parent_keys)))
        leaf_queries = (
            reduce(DataFrame.unionByName, frontiers)
            .where("NOT crowded")
            .drop("crowded", "bound")
        )
        return CoGroups(leaf_queries, reduce(DataFrame.unionByName, targets), self._key)
