"""Match dense point clusters ("clouds") that compete for the same shapes, without enumerating all candidate pairs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from headpond.functions import geometry, projection
from headpond.functions.geometry import BOUNDS_COLUMNS, TOTAL_BOUNDS_EXPRS
from headpond.functions.sql import alias_expressions
from headpond.kernels.chains import find_mutual_matches
from headpond.kernels.distance import TIE_TOLERANCE_M
from headpond.operators.grid import box_join
from headpond.operators.nearest import UNBOUNDED_WINDOW
from headpond.operators.salting import skew_safe_join
from headpond.operators.spatial import CELL_DEGREES, with_point_bounds
from headpond.session import stage_to_parquet, task_count

CLOUD_SITES = 128
MAX_CLOUD_VERTICES = 2_000_000

_CELL_ID_SQL = f"(floor(x / {CELL_DEGREES}D) << 16) + floor(y / {CELL_DEGREES}D)"
_IS_INNER_SQL = "core.xmin <= xmin AND xmax <= core.xmax AND core.ymin <= ymin AND ymax <= core.ymax AS is_inner"


def _expand_bounds(distance_m: float) -> list[str]:
    """Return SQL expressions that expand a row's bounding box by at least ``distance_m``."""
    dx, dy = projection.max_degree_span(
        distance_m + TIE_TOLERANCE_M, "greatest(-ymin, ymax)"
    )
    return alias_expressions(
        {
            "xmin": f"xmin - {dx}",
            "ymin": f"ymin - {dy}",
            "xmax": f"xmax + {dx}",
            "ymax": f"ymax + {dy}",
        }
    )


def match_dense_cells(
    shapes: DataFrame, points: DataFrame, sites: DataFrame, radius_m: float
) -> DataFrame:
    """Return greedy matches (``distance_m, shape, point``) around each cell with at least ``CLOUD_SITES`` sites.

    ``shapes`` and ``points`` must hold all unmatched rows. Each cluster's task receives its candidates, the rows
    competing for them, and those rows' candidates. Every returned match is final. The caller handles the remainder,
    including any cluster whose neighbourhood is too large for one task.
    """
    cells = with_point_bounds(sites).groupBy(F.expr(f"{_CELL_ID_SQL} AS cloud"))
    dense_cells = cells.agg(
        *map(F.expr, ("count(*) AS sites", *TOTAL_BOUNDS_EXPRS))
    ).filter(f"sites >= {CLOUD_SITES}")
    core_bounds = dense_cells.selectExpr("cloud", *_expand_bounds(2 * radius_m))
    windows = stage_to_parquet(
        core_bounds.selectExpr(
            "cloud",
            f"struct({', '.join(BOUNDS_COLUMNS)}) AS core",
            *_expand_bounds(radius_m),
        )
    )
    schema = "distance_m double, shape bigint, point bigint"
    if windows.isEmpty():
        return sites.sparkSession.createDataFrame([], schema)

    padded_shapes = shapes.selectExpr(
        "shape",
        "rings",
        *geometry.expand_bounds(projection.EDGE_CURVATURE_MARGIN_DEGREES),
    )
    shapes = box_join(padded_shapes, windows, ["shape"], CELL_DEGREES).selectExpr(
        "cloud", "shape", "rings", _IS_INNER_SQL, *alias_expressions(UNBOUNDED_WINDOW)
    )
    points = box_join(
        with_point_bounds(points), windows, ["point"], CELL_DEGREES
    ).selectExpr(
        "cloud",
        "point",
        "x",
        "y",
        _IS_INNER_SQL,
        f"{projection.zone('x', 'y')} AS srid",
        f"cloud = {_CELL_ID_SQL} AS is_start",
    )
    vertex_counts = shapes.selectExpr(
        "cloud", f"{geometry.vertex_count('rings')} AS n"
    ).union(points.selectExpr("cloud", "1"))
    eligible_cells = stage_to_parquet(
        vertex_counts.groupBy("cloud")
        .agg(F.expr("sum(n) AS n"))
        .filter(f"n <= {MAX_CLOUD_VERTICES}")
        .drop("n")
    )

    def match(shape_rows: pa.Table, point_rows: pa.Table) -> pa.Table:
        return find_mutual_matches(shape_rows, point_rows, radius_m)

    def group_by_cell(df: DataFrame) -> GroupedData:
        # Each cogroup side needs its own key column. Small partitions can be CPU-heavy, so prevent shuffle coalescing.
        keyed = skew_safe_join(df, eligible_cells, ["cloud"]).withColumnRenamed(
            "cloud", "key"
        )
        return keyed.repartition(task_count(df.sparkSession), "key").groupBy("key")

    return stage_to_parquet(
        group_by_cell(shapes)
        .cogroup(group_by_cell(points))
        .applyInArrow(match, schema)
        .distinct()
    )
