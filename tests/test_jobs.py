"""Test each job on the synthetic dataset against its brute-force or SQL reference."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from headpond.plans import (
    complexes,
    dam_quality,
    joins,
    joins_sql,
    replies,
    requests,
    sites,
    summaries,
)
from headpond.sources.tables import SCHEMAS
from tests.compare import assert_columns, assert_rows

JOBS_WITH_SQL = {
    joins.waterbody_county_left: joins_sql.WATERBODY_COUNTIES_SQL,
    joins.dam_county_left: joins_sql.DAM_COUNTIES_SQL,
    joins.nearest_waterbody_left: joins_sql.NEAREST_WATERBODIES_SQL,
    requests.aoi_distance_m: requests.BUFFER_DISTANCE_SQL,
    summaries.water_density_grid: summaries.WATER_DENSITY_SQL,
    dam_quality.dam_coordinate_audit: dam_quality.COORDINATE_AUDIT_SQL,
    dam_quality.duplicate_dam_pairs: dam_quality.DUPLICATE_DAMS_SQL,
}


@pytest.fixture(scope="module")
def results(request, spark, world_dir):
    """Run the selected jobs concurrently, since each spends most of its time waiting on small stages."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            job: pool.submit(lambda job_fn: job_fn(spark, world_dir).toArrow(), job)
            for job in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables, files", [("world_dir", "/*"), ("sample_dir", "")])
def test_job_matches_reference_sql(job, tables, files, spark, request):
    data_dir = request.getfixturevalue(tables)
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        conn.sql(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet{files}')"
        )
    table = job(spark, data_dir).toArrow()
    assert_columns(job.__name__, table)
    assert_rows(table, conn.sql(JOBS_WITH_SQL[job]).fetchall())
