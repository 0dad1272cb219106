"""The link job over complete, stored layers, using a spatial join to select each area's features."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.functions import geometry
from headpond.functions.geometry import BOUNDS_COLUMNS
from headpond.functions.sql import alias_expressions
from headpond.operators.areas import build_areas
from headpond.operators.clip import apply_clip_mask, with_clip_mask
from headpond.operators.grid import box_join
from headpond.operators.nearest import LINK_DISTANCE_M
from headpond.operators.shapes import filter_valid_coordinates, to_shapes
from headpond.operators.spatial import (
    CELL_DEGREES,
    point_in_polygon_join,
    meeting,
    intersects_box_sql,
    with_point_bounds,
    prefilter_by_bounds,
)
from headpond.plans.layouts import (
    CLEAN_PAIRS,
    DRAFT_VIABILITY,
    SITE_TEMPLATE,
    WATERBODY_COUNTY,
    TableLayout,
)
from headpond.plans.linking import AreaLinks
from headpond.session import computed_once, run_in_parallel, materialize
from headpond.sources.layers import scan_requests
from headpond.sources.place_store import SpatialLayerStore
from headpond.sources.tables import (
    COUNTIES,
    DAMS,
    WATERBODIES,
    get_id_column,
    is_small_table,
    read_spread,
    read_table,
)

_WATERBODY_COLUMNS = {
    "waterbody_name": "waterbody.gnis_name",
    "waterbody_areasqkm": "waterbody.areasqkm",
}
_COUNTY_COLUMNS = {"county_name": "county.county_name", "county_geoid": "county.geoid"}
_DAM_COLUMNS = {"dam_name": "dam.dam_name", "dam_state": "dam.state_name"}

_COLUMN_SOURCES = {
    WATERBODY_COUNTY: {
        **_WATERBODY_COLUMNS,
        **_COUNTY_COLUMNS,
        "nhd_ftype": "waterbody.ftype",
        "nhd_fcode": "waterbody.fcode",
    },
    CLEAN_PAIRS: {
        **_WATERBODY_COLUMNS,
        **_DAM_COLUMNS,
        "waterbody_ftype": "waterbody.ftype",
        "dam_county": "dam.county_name",
        "dam_purpose": "dam.purpose",
        "dam_owner": "dam.owner_names",
    },
    SITE_TEMPLATE: {
        "name_of_water_body": "waterbody.gnis_name",
        "water_owner": "dam.owner_names",
    },
    DRAFT_VIABILITY: {
        **_DAM_COLUMNS,
        **_COUNTY_COLUMNS,
        "dam_river": "dam.river_or_stream",
        "dam_latitude": "dam.latitude",
        "dam_longitude": "dam.longitude",
        "dam_county_from_nid": "dam.county_name",
        "dam_owner_types": "dam.owner_types",
        "dam_primary_owner_type": "dam.primary_owner_type",
        "dam_federal_id": "dam.federal_id",
        "waterbody_gnis_name": "waterbody.gnis_name",
        "waterbody_type": "waterbody.ftype",
        "waterbody_areasqkm": "waterbody.areasqkm",
    },
}
_LAYER_ALIASES = {WATERBODIES: "waterbody", COUNTIES: "county", DAMS: "dam"}


class StoredLayers:
    """Reader for the waterbody, county and dam layers, reusable across request batches.

    Args:
        tables: read only the attributes that these tables need. Defaults to all attributes.
        store: read from this store, which prunes blocks far from the areas, instead of scanning ``data_dir``.
        replaced: per-layer overrides for ``data_dir``, given as shapes or as dams with valid coordinates.
        window: bounding box containing all areas. Features outside it are filtered out during the scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        tables: Sequence[TableLayout] | None = None,
        store: SpatialLayerStore | None = None,
        replaced: Mapping[str, DataFrame] | None = None,
        window: Sequence[float] | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = tables
        self.store = store
        self.replaced = replaced or {}
        self.window = window

    def _scan(self, layer: str) -> DataFrame:
        if layer == DAMS:
            df = with_point_bounds(
                filter_valid_coordinates(read_table(self.spark, self.data_dir, layer))
            )
        else:
            df = to_shapes(
                (read_table if self.window else read_spread)(
                    self.spark, self.data_dir, layer
                )
            )
        return df.filter(geometry.overlaps_bbox(self.window)) if self.window else df

    def is_scanned_whole(self, layer: str) -> bool:
        return not (layer in self.replaced or self.store or self.window)

    def is_dealt_whole(self, layer: str) -> bool:
        """Return whether a polygon layer is fully scanned and small enough to be repartitioned for parallelism."""
        return self.is_scanned_whole(layer) and is_small_table(
            self.spark, self.data_dir, layer
        )

    @computed_once
    def waterbody_boxes(self) -> DataFrame:
        """Bounding boxes of all scanned waterbodies, reused to plan each batch's join."""
        return materialize(self._scan(WATERBODIES).select(*BOUNDS_COLUMNS))

    def near(self, layer: str, get_areas: Callable[[], DataFrame]) -> DataFrame:
        """Return a superset of the layer's features near the areas, with attributes packed into a struct column."""
        if layer in self.replaced:
            df = self.replaced[layer]
        elif self.store:
            df = self.store.near(layer, get_areas()).drop("block_id")
        else:
            df = self._scan(layer)
        id_column = get_id_column(layer)
        alias = _LAYER_ALIASES[layer]
        geometry_columns = ("x", "y") if layer == DAMS else ("rings", *BOUNDS_COLUMNS)
        attribute_columns = [
            name
            for name in df.columns
            if name not in (id_column, *geometry_columns, *BOUNDS_COLUMNS)
        ]
        if self.tables is not None:
            required_fields = {
                source
                for layout in self.tables
                for source in _COLUMN_SOURCES[layout].values()
            }
            attribute_columns = [
                name
                for name in attribute_columns
                if f"{alias}.{name}" in required_fields
            ]
        return df.selectExpr(
            id_column,
            f"struct({', '.join(attribute_columns)}) AS {alias}",
            *geometry_columns,
        )


class StoredLinks(AreaLinks):
    """Links for a batch of requests over :class:`StoredLayers`.

    With ``require_water``, as in a full run, a request with no waterbodies in its envelope yields no dams either.
    """

    wb_id, county_id, dam_id = "wb_id", "county_id", "dam_id"
    county_scope = ()
    has_plain_attributes = True

    def __init__(
        self,
        validated_requests: DataFrame,
        layers: StoredLayers,
        max_distance_m: float = LINK_DISTANCE_M,
        require_water: bool = False,
    ):
        super().__init__(validated_requests, max_distance_m)
        self.layers = layers
        self.require_water = require_water

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        tables: Sequence[TableLayout] | None = None,
        max_distance_m: float = LINK_DISTANCE_M,
    ) -> StoredLinks:
        """Build links for all requests in ``data_dir``, with the attributes needed by ``tables`` (all by default)."""
        return cls(
            scan_requests(spark, data_dir),
            StoredLayers(spark, data_dir, tables),
            max_distance_m,
        )

    @computed_once
    def areas(self) -> DataFrame:
        return materialize(build_areas(self.requests))

    @computed_once
    def nearby_waterbodies(self) -> DataFrame:
        """Candidate waterbodies for the join to the areas, read from the source unless a scan window has reduced them.

        A small layer is materialized in full, without waiting for the areas.
        """
        if self.layers.is_dealt_whole(WATERBODIES):
            return run_in_parallel(
                self.spark,
                lambda: materialize(self._near(WATERBODIES)),
                lambda: self.areas,
            )[0]
        shapes, areas = run_in_parallel(
            self.spark, partial(self._near, WATERBODIES), lambda: self.areas
        )
        candidates = prefilter_by_bounds(shapes, areas)
        return materialize(candidates) if self.layers.window else candidates

    def _join_waterbodies(
        self, get_regions: Callable[[], DataFrame], where: str = "true"
    ) -> DataFrame:
        shapes, boxes = self.nearby_waterbodies, None
        if self.layers.is_scanned_whole(WATERBODIES) and not self.layers.is_dealt_whole(
            WATERBODIES
        ):
            boxes = prefilter_by_bounds(self.layers.waterbody_boxes, self.areas)
        return box_join(
            shapes,
            get_regions(),
            ["wb_id"],
            CELL_DEGREES,
            where=where,
            feature_boxes=boxes,
        )

    @computed_once
    def nearby_dams(self) -> DataFrame:
        return self._near(DAMS)

    def _near(self, layer: str) -> DataFrame:
        return self.layers.near(layer, lambda: self.areas)

    @computed_once
    def placed_waterbodies(self) -> DataFrame:
        """Candidate area-waterbody pairs with their clip mask and an ``in_envelope`` flag for the log."""
        pairs = self._join_waterbodies(lambda: self.areas).selectExpr(
            "*", f"{intersects_box_sql()} AS in_envelope"
        )
        return materialize(
            with_clip_mask(pairs).withColumn(
                "waterbody", F.expr("if(rings IS NULL, NULL, waterbody)")
            )
        )

    def in_envelopes(self) -> DataFrame:
        """Return ``aoi_id, layer_name, feature_id`` for every feature that an area's envelope query would match."""
        return self._in_envelopes(
            lambda: self._join_waterbodies(
                lambda: self.areas.select("aoi_id", *BOUNDS_COLUMNS),
                intersects_box_sql(),
            )
        )

    def _in_envelopes(self, find_waterbodies: Callable[[], DataFrame]) -> DataFrame:
        envelopes = self.areas.select("aoi_id", *BOUNDS_COLUMNS)
        envelope_polygons = envelopes.selectExpr(
            "*", f"array({geometry.bbox_to_ring(*BOUNDS_COLUMNS)}) AS rings"
        )
        waterbodies, counties, dams = run_in_parallel(
            self.spark,
            find_waterbodies,
            lambda: meeting(envelope_polygons, self.counties, ["aoi_id"]),
            lambda: box_join(
                with_point_bounds(self.nearby_dams), envelopes, ["dam_id"], CELL_DEGREES
            ),
        )
        return (
            waterbodies.selectExpr(
                "aoi_id", f"'{WATERBODIES}' AS layer_name", "wb_id AS feature_id"
            )
            .union(counties.selectExpr("aoi_id", f"'{COUNTIES}'", "county_id"))
            .union(dams.selectExpr("aoi_id", f"'{DAMS}'", "dam_id"))
        )

    @computed_once
    def log(self) -> DataFrame:
        layers = {"nhd_count": WATERBODIES, "county_count": COUNTIES, "nid_count": DAMS}
        count_exprs = alias_expressions(
            {
                column: f"count_if(layer_name = '{layer}')"
                for column, layer in layers.items()
            }
        )
        features = self._in_envelopes(
            lambda: self.placed_waterbodies.filter("in_envelope")
        )
        feature_counts = features.groupBy("aoi_id").agg(*map(F.expr, count_exprs))
        entries = self.requests.join(
            feature_counts.filter("nhd_count > 0"), "aoi_id", "left"
        ).selectExpr(
            "aoi_id",
            "nhd_count IS NOT NULL AS ok",
            *(f"coalesce({column}, 0) AS {column}" for column in layers),
            """CASE WHEN problem IS NOT NULL THEN 'invalid_request'
                    WHEN nhd_count IS NULL THEN 'no_waterbodies' END AS reason""",
        )
        return materialize(entries)

    @computed_once
    def waterbodies(self) -> DataFrame:
        return apply_clip_mask(self.placed_waterbodies.drop("in_envelope"))

    @computed_once
    def dams(self) -> DataFrame:
        dams_in_areas = point_in_polygon_join(self.nearby_dams, self.areas, ["dam_id"])
        return materialize(
            dams_in_areas.join(self.log.filter("ok"), "aoi_id", "left_semi")
            if self.require_water
            else dams_in_areas
        )

    @computed_once
    def counties(self) -> DataFrame:
        return materialize(self._near(COUNTIES))

    def describe(self, links: DataFrame, layout: TableLayout) -> DataFrame:
        return links.selectExpr("*", *alias_expressions(_COLUMN_SOURCES[layout]))

    def all_attributes(self, column: str) -> str:
        return f"{column}.*"
