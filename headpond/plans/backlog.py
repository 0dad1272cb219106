"""Compute the fetch backlog, reusing a complete response for one area across all areas that overlap it.

Envelopes are closed boxes rounded to seven decimals. They are compared as ranges of grid cells, where even indices are
grid lines and odd indices are the intervals between them. This keeps edges exact, even for zero-area envelopes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.functions.geometry import BOUNDS_COLUMNS, DEGREE_DECIMALS, round_degrees
from headpond.functions.sql import alias_expressions, string_array_literal
from headpond.operators.boxes import SIDES, subtract_boxes
from headpond.operators.grid import box_join
from headpond.operators.salting import skew_safe_join
from headpond.operators.spatial import CELL_DEGREES, REGION_BOUNDS, intersects_box_sql
from headpond.session import run_in_parallel, materialize, resolve_output_dir
from headpond.sources import responses
from headpond.sources.layers import load_areas
from headpond.sources.responses import IS_GOOD, HAS_BOUNDS, RECORD_CAP, SERIES_KEY
from headpond.sources.sinks import write_parquet
from headpond.sources.tables import LAYERS

# Requests with the same layer and envelope are deduplicated and processed as one extent.
_EXTENT_KEY = ["layer_name", *BOUNDS_COLUMNS]


def _bounds_to_cells(bounds: Sequence[str]) -> list[str]:
    return [
        f"2 * bigint(round({side} * 1e{DEGREE_DECIMALS})) + {int(side.endswith('max'))}"
        for side in bounds
    ]


def _cells_to_degrees(cells: str) -> str:
    return f"shiftright({cells}, 1) / 1e{DEGREE_DECIMALS}"


def _area_sql(sides: Sequence[str]) -> str:
    west, south, east, north = (f"shiftright({side}, 1)" for side in sides)
    return f"({east} - {west}) * ({north} - {south})"


def _join_overlapping(
    features: DataFrame, extents: DataFrame, condition: str = "true"
) -> DataFrame:
    return box_join(
        features, extents, [], CELL_DEGREES, on=["layer_name"], where=condition
    )


def _aggregate_per_extent(pairs: DataFrame, *agg_exprs: str) -> DataFrame:
    aggregated = pairs.groupBy("layer_name", *REGION_BOUNDS).agg(
        *map(F.expr, agg_exprs)
    )
    return aggregated.withColumnsRenamed(dict(zip(REGION_BOUNDS, BOUNDS_COLUMNS)))


def _find_coverage_gaps(extents: DataFrame, covered: DataFrame) -> DataFrame:
    """Return each uncovered box paired with every extent it overlaps, with the ``SIDES`` of their intersection."""
    cell_exprs = alias_expressions(dict(zip(SIDES, _bounds_to_cells(BOUNDS_COLUMNS))))
    uncovered = subtract_boxes(
        *(df.selectExpr("layer_name", *cell_exprs) for df in (extents, covered)),
        ["layer_name"],
    )
    gap_boxes = materialize(
        uncovered.selectExpr(
            "*",
            *alias_expressions(
                dict(zip(BOUNDS_COLUMNS, map(_cells_to_degrees, SIDES)))
            ),
        )
    )
    clip_specs = zip(
        SIDES,
        ("greatest", "greatest", "least", "least"),
        _bounds_to_cells(REGION_BOUNDS),
    )
    clipped = _join_overlapping(gap_boxes, extents).withColumns(
        {side: F.expr(f"{func}({side}, {bound})") for side, func, bound in clip_specs}
    )
    return materialize(clipped.filter("west < east AND south < north"))


def fetch_backlog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each valid request and layer: it has its 'own' complete response, can 'reuse' others, or needs a 'fetch'.

    A response is complete if it is current, successful and not truncated, in which case it covers its request's whole
    envelope. Each row includes the uncovered fraction of the envelope, the bounds of that gap, and the number of
    distinct features that complete responses already provide for the envelope.

    ``fetch_boxes`` lists each layer's gaps once, as non-overlapping boxes. ``reusable`` maps each request to the
    ``source_id`` of every covered envelope it intersects, and ``complete_responses`` maps that id to its responses.
    """
    out_dir, current_responses = resolve_output_dir(
        spark, out_dir
    ), responses.read_current_responses(spark, data_dir, LAYERS)
    features = responses.explode_features(
        current_responses.filter(f"{IS_GOOD} AND NOT limit_exceeded")
    )
    areas, response_features = run_in_parallel(
        spark,
        lambda: load_areas(spark, data_dir),
        lambda: materialize(
            features.select(
                *SERIES_KEY,
                "response_id",
                "feature_no",
                "object_id",
                "rings",
                *BOUNDS_COLUMNS,
            )
        ),
    )
    requests = areas.selectExpr(
        "aoi_id",
        f"explode({string_array_literal(LAYERS)}) AS layer_name",
        *round_degrees(*BOUNDS_COLUMNS),
    )
    response_counts = response_features.groupBy(*SERIES_KEY, "response_id").agg(
        F.expr("count(feature_no) AS feature_count")
    )
    complete = materialize(
        response_counts.filter(f"feature_count < {RECORD_CAP}").join(
            requests, list(SERIES_KEY)
        )
    )
    extents, covered = run_in_parallel(
        spark,
        lambda: materialize(requests.select(*_EXTENT_KEY).distinct()),
        lambda: materialize(
            complete.groupBy(*_EXTENT_KEY).agg(F.expr("min(response_id) AS source_id"))
        ),
    )

    def count_features() -> DataFrame:
        fetched = response_features.filter(
            f"{HAS_BOUNDS} AND object_id IS NOT NULL"
        ).join(complete, "response_id", "left_semi")
        deduplicated = materialize(
            fetched.select(*_EXTENT_KEY, "object_id", "rings").distinct()
        )
        return _aggregate_per_extent(
            _join_overlapping(deduplicated, extents, intersects_box_sql()),
            "count(DISTINCT object_id) AS on_hand",
        )

    def write_reusable_responses() -> None:
        sources = (
            _join_overlapping(covered, extents)
            .select("layer_name", *REGION_BOUNDS, "source_id")
            .toDF(*_EXTENT_KEY, "source_id")
        )
        write_parquet(
            skew_safe_join(requests, sources, _EXTENT_KEY).select(
                *SERIES_KEY, "source_id"
            ),
            f"{out_dir}/reusable",
        )
        write_parquet(
            skew_safe_join(complete, covered, _EXTENT_KEY),
            f"{out_dir}/complete_responses",
        )

    def write_and_summarize_gaps() -> DataFrame:
        gap_parts = _find_coverage_gaps(extents, covered)
        is_degenerate = "region_xmin = region_xmax OR region_ymin = region_ymax"
        # A zero-area box is just the edge of another box, unless its enclosing envelope also has zero area.
        to_fetch = gap_parts.filter(f"(xmin < xmax AND ymin < ymax) OR {is_degenerate}")
        write_parquet(
            to_fetch.select(*_EXTENT_KEY).distinct(), f"{out_dir}/fetch_boxes"
        )
        bound_exprs = map(
            _cells_to_degrees, ("min(west)", "min(south)", "max(east)", "max(north)")
        )
        bounds = ", ".join(alias_expressions(dict(zip(BOUNDS_COLUMNS, bound_exprs))))
        return _aggregate_per_extent(
            gap_parts,
            f"sum({_area_sql(SIDES)}) AS gap_area",
            f"struct({bounds}) AS gap",
        )

    feature_counts, gaps, _ = run_in_parallel(
        spark, count_features, write_and_summarize_gaps, write_reusable_responses
    )
    coverage = skew_safe_join(
        skew_safe_join(requests, gaps, _EXTENT_KEY, "left"),
        feature_counts,
        _EXTENT_KEY,
        "left",
    )
    return coverage.join(
        complete.select(*SERIES_KEY, "response_id"), list(SERIES_KEY), "left"
    ).selectExpr(
        *SERIES_KEY,
        "CASE WHEN response_id IS NOT NULL THEN 'own' WHEN gap IS NULL THEN 'reuse' ELSE 'fetch' END AS status",
        f"try_divide(coalesce(gap_area, 0), {_area_sql(_bounds_to_cells(BOUNDS_COLUMNS))}) AS gap_share",
        "gap.*",
        "coalesce(on_hand, 0) AS features_on_hand",
    )
