"""Convert source rows into the shape and point DataFrames used by the spatial operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from headpond.functions import geometry
from headpond.functions.geometry import MAX_LATITUDE, MAX_LONGITUDE
from headpond.functions.sql import alias_expressions


def with_bounds(shapes: DataFrame) -> DataFrame:
    """Add the bounding box (``xmin, ymin, xmax, ymax``) of the ``rings`` column."""
    return shapes.selectExpr("*", *alias_expressions(geometry.bounds("flatten(rings)")))


def to_shapes(df: DataFrame, keep_shapeless: bool = False) -> DataFrame:
    """Replace the raw ``rings`` with the usable ones and add their bounding box.

    Rows with no usable ring are dropped, or kept with null rings and bounds if ``keep_shapeless`` is set.
    """
    generator = "explode_outer" if keep_shapeless else "explode"
    non_empty_shapes = (
        f"filter(array({geometry.to_shape('rings')}), shape -> size(shape) > 0)"
    )
    return with_bounds(
        df.selectExpr("* EXCEPT (rings)", f"{generator}({non_empty_shapes}) AS rings")
    )


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Keep rows whose ``x, y`` are a valid longitude and latitude. The filter supports Parquet predicate pushdown."""
    return df.filter(
        f"x BETWEEN -{MAX_LONGITUDE} AND {MAX_LONGITUDE} AND y BETWEEN -{MAX_LATITUDE} AND {MAX_LATITUDE}"
    )


def explode_edges(rings: DataFrame) -> DataFrame:
    """Explode the ``ring`` column into one row per edge, with ``edge_no`` and the endpoints ``a`` and ``b``."""
    start_vertices = rings.selectExpr("*", "posexplode(ring) AS (edge_no, a)")
    return start_vertices.selectExpr(
        "* EXCEPT (ring)", "ring[(edge_no + 1) % size(ring)] AS b"
    )


def find_self_intersections(rings: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``key`` of each ``ring`` in which two edges cross at a point interior to both.

    A single-pass check skips star-shaped rings. The rest have their edges self-joined on a per-ring grid,
    which is finer for rings with more vertices.
    """
    candidates = rings.selectExpr(
        *key,
        f"explode(filter(array(ring), r -> NOT {geometry.is_star_shaped('r')})) AS ring",
    )
    extent = "greatest(array_max(ring.x) - array_min(ring.x), array_max(ring.y) - array_min(ring.y), 1e-9)"
    edges = explode_edges(
        candidates.selectExpr("*", f"{extent} / sqrt(size(ring) / 8) AS cell")
    ).filter("a != b")
    for axis in "xy":
        cells = f"sequence(floor(a.{axis} / cell), floor(b.{axis} / cell))"
        edges = edges.selectExpr("*", f"explode({cells}) AS cell_{axis}")
    join_keys = [*key, "cell_x", "cell_y"]
    edges = edges.select(*join_keys, "edge_no", "a", "b")
    edge = ("a.x", "a.y", "b.x", "b.y")
    other = ("c.x", "c.y", "d.x", "d.y")
    pairs = edges.join(
        edges.toDF(*join_keys, "other_no", "c", "d").hint("merge"), join_keys
    )
    is_crossing = f"edge_no < other_no AND {geometry.straddle_sign(edge, other)} < 0 AND {geometry.straddle_sign(other, edge)} < 0"
    return pairs.filter(is_crossing).select(*key).distinct()
