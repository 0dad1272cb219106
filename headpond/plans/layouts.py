"""Layouts of the six tables exported by a link run, with the headers that downstream consumers expect."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TableLayout:
    """Layout of an exported table. Its DataFrame has the id columns followed by the headers in snake case."""

    name: str
    headings: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [re.sub("[^a-z0-9]+", "_", heading.lower()) for heading in self.headings]

    def with_headings(self, df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed(dict(zip(self.columns, self.headings)))


# These two tables include every source attribute under its original name.
DAM_EXPORT = TableLayout("dams")
RAW_PAIRS = TableLayout("pairs")

WATERBODY_COUNTY = TableLayout(
    "waterbody_county",
    (
        "Waterbody_Name",
        "NHD_FTYPE",
        "NHD_FCODE",
        "Waterbody_AreaSqKm",
        "County_Name",
        "County_GEOID",
    ),
)

CLEAN_PAIRS = TableLayout(
    "clean_pairs",
    (
        "Waterbody_Name",
        "Waterbody_FType",
        "Waterbody_AreaSqKm",
        "Dam_Name",
        "Dam_State",
        "Dam_County",
        "Dam_Purpose",
        "Dam_Owner",
        "Distance_m",
    ),
)

DRAFT_VIABILITY = TableLayout(
    "draft_viability",
    (
        "Dam_Name",
        "Dam_River",
        "Dam_Latitude",
        "Dam_Longitude",
        "Dam_County_From_NID",
        "Dam_State",
        "Dam_Owner_Types",
        "Dam_Primary_Owner_Type",
        "Dam_Federal_ID",
        "Waterbody_GNIS_Name",
        "Waterbody_Type",
        "Waterbody_AreaSqKm",
        "County_Name",
        "County_GEOID",
    ),
)

VIABILITY = TableLayout(
    "viability",
    tuple(name for name in DRAFT_VIABILITY.headings if name != "Dam_County_From_NID"),
)

# The site inventory form. The run populates the first five columns; field staff fill in the rest.
SITE_TEMPLATE = TableLayout(
    "site_template",
    (
        "Name of water body",
        "Longitude",
        "Latitude",
        "Water ownership information",
        "Water owner",
        "Electrical utility company service territory",
        "Water Agency Districts service territory",
        "ISO Service territory",
        "Regional Electricity Costs",
        "Regional Power purchase agreement (PPA) averages",
        "Census areas",
        "Tribal lands",
        "Land Parcel Data",
        "Sensitive habitats",
        "Water bird migratory areas",
        "Fish Presence and type",
        "Other Protected/inaccessible/otherwise unviable lands",
        "Border ID",
        "Type ID",
        "Recreation",
        "Bathymetry Data",
        "Dimensional information",
        "Dry-up status",
        "Max and minimum water level",
        "Algae presence",
        "Water Temperature",
    ),
)

WATERBODY_LAYER = "nhd_with_counties"
DAM_LAYER = "nid_dams"
