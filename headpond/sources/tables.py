"""Schemas and readers for the input tables, each a Parquet file or folder at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headpond.sources import folders

WATERBODIES, COUNTIES, DAMS = LAYERS = ("waterbodies", "counties", "dams")
RAW_RINGS_TYPE = "array<array<array<double>>>"

# The first column of each table is its ID.
SCHEMAS = {
    "waterbodies": f"""
        wb_id bigint, permanent_identifier string, huc8 string, gnis_id string, gnis_name string, ftype string,
        fcode int, areasqkm double, elevation double, fdate timestamp, rings {RAW_RINGS_TYPE}""",
    "counties": f"""
        county_id bigint, geoid string, county_name string, state_name string, population bigint,
        rings {RAW_RINGS_TYPE}""",
    "dams": """
        dam_id bigint, federal_id string, dam_name string, owner_names string, owner_types string,
        primary_owner_type string, purpose string, river_or_stream string, county_name string, state_name string,
        year_completed int, height_ft double, storage_acft double, hazard string,
        latitude double, longitude double, x double, y double""",
    "aoi_requests": """
        aoi_id bigint, requested_at timestamp, bbox array<double>,
        rects array<struct<xmin: double, ymin: double, xmax: double, ymax: double>>, buffer_text string""",
    "feature_responses": """
        response_id bigint, aoi_id bigint, layer_name string, fetched_at timestamp, http_status int,
        payload string""",
    "dam_edits": """
        edit_id bigint, dam_id bigint, edit_kind string, edited_at timestamp, landed_at timestamp,
        dam_name string, owner_types string, hazard string, x double, y double""",
    "waterbody_grids": """
        wb_id bigint, grid_name string, false_easting double, false_northing double, metres_per_lon double,
        metres_per_lat double""",
}

SMALL_BYTES_PER_CORE = 32 * 2**20
ROW_ADDRESS_COLUMNS = ("_file", "_row")
# Enough for a bitmap of about 270 million rows, which is a broadcast of about 200 MB.
MAX_BITMAP_WORDS = 2**22


def get_id_column(name: str) -> str:
    return SCHEMAS[name].split()[0]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def is_small_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a table is too small to give every core a file split."""
    num_cores = spark.sparkContext.defaultParallelism
    return (
        folders.size_in_bytes(spark, f"{data_dir}/{name}.parquet")
        < num_cores * SMALL_BYTES_PER_CORE
    )


def read_spread(
    spark: SparkSession,
    data_dir: str,
    name: str,
    choose: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read a table for expensive per-row work, optionally filtered by ``choose`` (see :func:`filter_by_row_address`).

    Small tables are repartitioned across all cores. Large tables are not shuffled.
    """
    rows = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    rows = filter_by_row_address(rows, choose) if choose else rows
    return (
        rows.repartition(num_cores, get_id_column(name))
        if is_small_table(spark, data_dir, name)
        else rows
    )


def filter_by_row_address(
    scan: DataFrame, choose: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter a Parquet scan to the rows selected by ``choose``, shuffling only the columns that it uses.

    ``choose`` receives the rows with their ``ROW_ADDRESS_COLUMNS``. The selected addresses form a bitmap that
    filters a second scan. Full rows are shuffled only if the bitmap is too large to broadcast.
    """
    with_address = scan.selectExpr(
        "*", "xxhash64(_metadata.file_path) AS _file", "_metadata.row_index AS _row"
    )
    with_address = with_address.selectExpr(
        "*", "_row >> 6 AS _word", "shiftleft(1L, int(_row & 63)) AS _bit"
    )
    bitmap = (
        choose(with_address)
        .groupBy("_file", "_word")
        .agg(F.expr("bit_or(_bit) AS _bits"))
    )
    # The count is cheap because Parquet stores row counts in its footers.
    can_broadcast = scan.count() // 64 + len(scan.inputFiles()) <= MAX_BITMAP_WORDS
    joined = with_address.join(
        F.broadcast(bitmap) if can_broadcast else bitmap, ["_file", "_word"]
    )
    return joined.filter("(_bits & _bit) != 0").select(*scan.columns)


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of incoming files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    # The file source requires a folder or a glob pattern, so match a single file with a glob.
    return reader.parquet(
        f"{data_dir}/{{{name}}}.parquet" if folders.is_file(spark, path) else path
    )


def split_by_time(
    rows: DataFrame, column: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split rows into consecutive periods: before the first cutoff, between cutoffs, and from the last one onward."""
    period = sum(
        ((F.col(column) >= F.lit(cutoff)).cast("int") for cutoff in cutoffs), F.lit(0)
    )
    return [rows.filter(period == i) for i in range(len(cutoffs) + 1)]
