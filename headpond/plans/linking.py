"""Core link job: join waterbodies, counties and dams within each requested area to build the output tables.

:class:`AreaLinks` defines the spatial operations and table schemas. ``StoredLinks`` and ``LandedLinks``
load the features and map their attributes to table columns.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headpond.functions import geometry, projection, wkt
from headpond.functions.geometry import (
    BOUNDS_COLUMNS,
    DEGREE_DECIMALS,
    BBOX_CENTER_EXPRS,
)
from headpond.functions.sql import evaluate_once
from headpond.kernels.utm import WEB_MERCATOR
from headpond.operators.attaching import join_on_unique_key
from headpond.operators.nearest import LINK_DISTANCE_M, Proximity
from headpond.operators.ranking import first_per_group
from headpond.operators.salting import skew_safe_join
from headpond.operators.shapes import with_bounds
from headpond.operators.spatial import point_in_polygon_join, meeting
from headpond.operators.validity import parts_wkb, point_wkb, with_geometry_parts
from headpond.plans.layouts import (
    CLEAN_PAIRS,
    DAM_EXPORT,
    DRAFT_VIABILITY,
    RAW_PAIRS,
    SITE_TEMPLATE,
    VIABILITY,
    WATERBODY_COUNTY,
    TableLayout,
)
from headpond.session import computed_once, run_in_parallel, materialize
from headpond.sources import responses
from headpond.sources.tables import SCHEMAS

# Deduplication keys.
CLEAN_PAIR_KEY = ("aoi_id", "waterbody_name", "dam_name")
SITE_KEY = ("aoi_id", "name_of_water_body", "longitude", "latitude", "water_owner")
# A shuffle join of rings to links is faster. Above about 1 GB, a bucketed table keeps the rings off executor disks.
MAX_SHUFFLED_VERTICES = 50_000_000

_PAIR_SHAPE_COLUMNS = ("waterbody", "rings", "cut_mass")


def link_zones(clipped: DataFrame) -> DataFrame:
    """Return each area's ``srid`` for distances: the zone at the centre of its clipped waterbodies' bounding box."""
    zone_expr = projection.zone(
        "(min(xmin) + max(xmax)) / 2", "(min(ymin) + max(ymax)) / 2"
    )
    return clipped.groupBy("aoi_id").agg(F.expr(f"{zone_expr} AS srid"))


class AreaLinks(ABC):
    """Links for a set of requests. Intermediate results are computed lazily and memoized.

    A feature's attributes are stored in a single column: ``waterbody``, ``county`` or ``dam``.
    """

    wb_id: str
    county_id: str
    dam_id: str
    county_scope: Sequence[str]
    # Whether the attributes are simple and small enough to pass through the nearest-neighbour search.
    has_plain_attributes = False

    def __init__(
        self, validated_requests: DataFrame, max_distance_m: float = LINK_DISTANCE_M
    ):
        self.spark = validated_requests.sparkSession
        self.requests = validated_requests
        self.max_distance_m = max_distance_m
        self.is_full_run = False
        self.has_layers = True

    @property
    @abstractmethod
    def log(self) -> DataFrame:
        """The run log, with one row per request: ``aoi_id, ok, nhd_count, county_count, nid_count, reason``."""

    @property
    @abstractmethod
    def waterbodies(self) -> DataFrame:
        """The waterbodies clipped to each area."""

    @property
    @abstractmethod
    def dams(self) -> DataFrame:
        """The dams that intersect each area."""

    @property
    @abstractmethod
    def counties(self) -> DataFrame:
        """County geometries. They need no clipping because everything joined to them lies within the area."""

    @abstractmethod
    def describe(self, links: DataFrame, layout: TableLayout) -> DataFrame:
        """Add the columns of ``layout`` that are derived from feature attributes."""

    @abstractmethod
    def all_attributes(self, column: str) -> str:
        """Return a SQL expression that selects all attributes in ``column`` in a CSV-compatible form."""

    def failed_replies(self) -> DataFrame:
        """Return the failed service responses. Empty unless the features were read from responses."""
        return responses.get_failed_responses(
            responses.with_status(
                self.spark.read.schema(SCHEMAS["feature_responses"]).parquet()
            )
        )

    def exports(
        self, with_layers: bool = True
    ) -> dict[TableLayout, Callable[[], DataFrame]]:
        """Return builders for the six tables of a full run. After this call, both nearest joins share one search.

        The waterbody-county join retains geometries for :meth:`waterbody_layer` only if ``with_layers`` is true.
        """
        self.is_full_run, self.has_layers = True, with_layers
        return {
            WATERBODY_COUNTY: self.waterbody_county_table,
            DAM_EXPORT: self.dam_table,
            RAW_PAIRS: self.raw_pair_table,
            CLEAN_PAIRS: self.clean_pair_table,
            SITE_TEMPLATE: self.site_template_table,
            VIABILITY: lambda: self.viability,
        }

    @computed_once
    def proximity(self) -> Proximity:
        waterbodies, dams = run_in_parallel(
            self.spark, lambda: self.waterbodies, lambda: self.dams
        )
        # An area without waterbodies has no zone, and no distances are computed for its dams.
        dams_with_srid = skew_safe_join(
            dams, link_zones(waterbodies), ["aoi_id"], "left"
        ).fillna(WEB_MERCATOR, "srid")
        passthrough_columns = (
            (_PAIR_SHAPE_COLUMNS, ["dam"]) if self.has_plain_attributes else ((), ())
        )
        return Proximity(
            waterbodies,
            dams_with_srid,
            self.wb_id,
            self.dam_id,
            self.max_distance_m,
            ["aoi_id"],
            self.is_full_run,
            passthrough_columns,
        )

    @computed_once
    def waterbody_counties(self) -> DataFrame:
        """The clipped waterbodies left-joined to the counties they intersect."""
        waterbodies, _ = run_in_parallel(
            self.spark, lambda: self.waterbodies, lambda: self.counties
        )
        joined = self._with_counties(waterbodies)
        table_columns = ("aoi_id", self.wb_id, self.county_id, "waterbody", "county")
        return materialize(joined if self.has_layers else joined.select(*table_columns))

    def _with_dams(self, links: DataFrame) -> DataFrame:
        return links.join(
            self.dams.select("aoi_id", self.dam_id, "dam"), ["aoi_id", self.dam_id]
        )

    def pairs_without_shapes(self) -> DataFrame:
        """Return the rows of :attr:`pairs` with both sides' attributes and the distance, but no geometry."""
        join_keys = ["aoi_id", self.wb_id]
        return self._with_dams(self.proximity.nearest_points()).join(
            self.waterbodies.select(*join_keys, "waterbody"), join_keys
        )

    @computed_once
    def pairs(self) -> DataFrame:
        """Each clipped waterbody paired with its nearest dams in the area, with their ``distance_m``."""
        join_keys = ["aoi_id", self.wb_id]
        search_result = self.proximity.nearest_rows()
        resolved_pairs, links, shapes = search_result or (
            None,
            self.proximity.nearest_points(),
            self.waterbodies,
        )
        links = self._with_dams(links)
        shapes = shapes.select(*join_keys, *_PAIR_SHAPE_COLUMNS)
        exceeds_shuffle_limit = self.proximity.vertex_count() > MAX_SHUFFLED_VERTICES
        joined = (
            join_on_unique_key(links, shapes, join_keys)
            if exceeds_shuffle_limit
            else materialize(links.join(shapes, join_keys))
        )
        return joined.unionByName(resolved_pairs) if search_result else joined

    def dam_counties(self) -> DataFrame:
        """Left-join each area's dams to the counties that cover them."""
        dams, counties = run_in_parallel(
            self.spark, lambda: self.dams, lambda: self.counties
        )
        return point_in_polygon_join(
            dams,
            counties,
            ["aoi_id", self.dam_id],
            on=self.county_scope,
            keep_unmatched=True,
        )

    def first_waterbody_counties(self) -> DataFrame:
        """Compute :attr:`waterbody_counties` for each area's first waterbody, without joining the others."""
        waterbodies, _ = run_in_parallel(
            self.spark, lambda: self.waterbodies, lambda: self.counties
        )
        return self._with_counties(
            materialize(first_per_group(waterbodies, ["aoi_id"], [self.wb_id]))
        )

    def _with_counties(self, waterbodies: DataFrame) -> DataFrame:
        return meeting(
            waterbodies,
            self.counties,
            ["aoi_id", self.wb_id],
            on=self.county_scope,
            keep_unmatched=True,
        )

    def waterbody_county_table(self) -> DataFrame:
        enriched = self.describe(self.waterbody_counties, WATERBODY_COUNTY)
        return enriched.select(
            "aoi_id", self.wb_id, self.county_id, *WATERBODY_COUNTY.columns
        )

    def dam_table(self) -> DataFrame:
        return self.dams.selectExpr(
            "aoi_id",
            self.dam_id,
            self.all_attributes("dam"),
            "x",
            "y",
            f"{wkt.point_wkt('x', 'y')} AS geometry",
        )

    def raw_pair_table(self) -> DataFrame:
        return self.pairs.selectExpr(
            "aoi_id",
            self.wb_id,
            self.dam_id,
            self.all_attributes("waterbody"),
            f"{wkt.shape_wkt('rings')} AS geometry",
            self.all_attributes("dam"),
            "srid",
            "distance_m",
        )

    def named_pairs(self) -> DataFrame:
        """Return all pairs in the clean pairs schema, before deduplication."""
        return self.describe(self.pairs, CLEAN_PAIRS).select(
            "aoi_id", self.wb_id, self.dam_id, *CLEAN_PAIRS.columns
        )

    def clean_pair_table(self) -> DataFrame:
        """Deduplicate pairs by area and names, keeping the first in source order (not necessarily the closest)."""
        return first_per_group(
            self.named_pairs(), CLEAN_PAIR_KEY, [self.wb_id, self.dam_id]
        )

    def sites(self) -> DataFrame:
        """Return all pairs with the site template columns that a run populates."""
        pairs_with_centroids = with_bounds(self.pairs).selectExpr(
            "*",
            evaluate_once(
                mass=f"coalesce(cut_mass, {geometry.area_and_centroid('rings')})"
            ),
        )
        return self.describe(pairs_with_centroids, SITE_TEMPLATE).selectExpr(
            "aoi_id",
            self.wb_id,
            self.dam_id,
            "name_of_water_body",
            f"round(coalesce(mass.x, {BBOX_CENTER_EXPRS[0]}), {DEGREE_DECIMALS}) AS longitude",
            f"round(coalesce(mass.y, {BBOX_CENTER_EXPRS[1]}), {DEGREE_DECIMALS}) AS latitude",
            "water_owner AS water_ownership_information",
            "water_owner",
        )

    def site_template_table(self) -> DataFrame:
        """Deduplicate sites by area, waterbody name, centroid and dam owner, keeping the first in source order."""
        deduplicated = first_per_group(
            self.sites(), SITE_KEY, [self.wb_id, self.dam_id]
        )
        missing_columns = [
            name for name in SITE_TEMPLATE.columns if name not in deduplicated.columns
        ]
        return deduplicated.selectExpr(
            "*", *(f"string(NULL) AS {name}" for name in missing_columns)
        )

    def draft_viability_table(self) -> DataFrame:
        """Left-join each dam to the counties that cover it and to its nearest clipped waterbodies."""
        dam_counties, nearest = run_in_parallel(
            self.spark, self.dam_counties, lambda: self.proximity.nearest_shapes()
        )
        nearest_waterbodies = nearest.join(
            self.waterbodies.select("aoi_id", self.wb_id, "waterbody"),
            ["aoi_id", self.wb_id],
        )
        enriched = self.describe(
            dam_counties.join(nearest_waterbodies, ["aoi_id", self.dam_id], "left"),
            DRAFT_VIABILITY,
        )
        return enriched.select(
            "aoi_id", self.dam_id, self.county_id, self.wb_id, *DRAFT_VIABILITY.columns
        )

    def area_counties(self, waterbody_counties: DataFrame) -> DataFrame:
        """Return each area's representative county, taken from its first waterbody-county row."""
        first_rows = first_per_group(
            waterbody_counties, ["aoi_id"], [self.wb_id, self.county_id]
        )
        return self.describe(first_rows, WATERBODY_COUNTY).select(
            "aoi_id", self.county_id, "county_name", "county_geoid"
        )

    @computed_once
    def viability(self) -> DataFrame:
        """The final viability table for a run that also writes the waterbody-county table."""
        return materialize(self._with_area_county(lambda: self.waterbody_counties))

    def viability_table(self) -> DataFrame:
        """Build the final viability table without computing the full waterbody-county join."""
        return self._with_area_county(self.first_waterbody_counties)

    def _with_area_county(
        self, get_waterbody_counties: Callable[[], DataFrame]
    ) -> DataFrame:
        """Replace each dam's county in the draft table with its area's county, unless the area has no waterbodies."""
        draft, waterbody_counties = run_in_parallel(
            self.spark, self.draft_viability_table, get_waterbody_counties
        )
        area_counties = self.area_counties(waterbody_counties).selectExpr(
            "aoi_id", "struct(county_name, county_geoid) AS chosen"
        )
        column_exprs = [
            (
                f"if(chosen IS NULL, {name}, chosen.{name}) AS {name}"
                if name.startswith("county_")
                else name
            )
            for name in VIABILITY.columns
        ]
        return skew_safe_join(draft, area_counties, ["aoi_id"], "left").selectExpr(
            "aoi_id", self.dam_id, self.county_id, self.wb_id, *column_exprs
        )

    def waterbody_layer(self, keep_contacts: bool = True) -> DataFrame:
        """Return clipped waterbodies as valid WKB, with counties. See :func:`with_geometry_parts` for ``keep_contacts``."""
        return (
            with_geometry_parts(self.waterbody_counties, keep_contacts)
            .withColumn("geometry", parts_wkb())
            .selectExpr(
                "aoi_id",
                self.wb_id,
                self.county_id,
                self.all_attributes("waterbody"),
                self.all_attributes("county"),
                f"{projection.WGS84} AS srid",
                "geometry",
                "CASE WHEN size(polygons) > 0 THEN 2 WHEN size(lines) > 0 THEN 1 ELSE 0 END AS dimension",
                f"{geometry.polygons_area('polygons')} AS covered_size",
                f"struct({', '.join(BOUNDS_COLUMNS)}) AS bbox",
            )
        )

    def dam_layer(self) -> DataFrame:
        bbox = F.expr("struct(x AS xmin, y AS ymin, x AS xmax, y AS ymax)")
        return self.dam_table().withColumns(
            {"geometry": point_wkb(), "srid": F.lit(projection.WGS84), "bbox": bbox}
        )
