"""Streams give the batch answer however their input is cut, repeated or interrupted."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from headpond.streaming import links, replies, runner
from tests import world
from tests.compare import assert_rows, run_concurrently

STREAMED_TABLES = {
    links.stream_request_links: ["aoi_requests"],
    links.stream_dam_edit_links: ["dam_edits"],
    links.stream_stale_areas: ["dam_edits"],
    replies.stream_response_ingest: ["feature_responses"],
    replies.stream_fetch_status: ["feature_responses"],
    replies.stream_overdue_fetches: ["feature_responses", "aoi_requests"],
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Each stream sees half its rows, then fails just after writing from the other half, and is run again."""
    write, stopped = runner.write_parquet, set()

    def write_then_stop(rows, path):
        write(rows, path)
        job_folder, _, part = path.rsplit("/", 2)
        if part == "batch=1" and job_folder not in stopped:
            stopped.add(job_folder)
            raise InterruptedError

    def run(job):
        folder, tables = folders[job], world.build()
        arguments = spark, str(folder), str(folder / "out")
        shuffled = {
            name: random.Random(1).sample(tables[name], len(tables[name]))
            for name in STREAMED_TABLES[job]
        }
        world.write_tables(
            folder, **tables | {name: rows[::2] for name, rows in shuffled.items()}
        )
        job(*arguments)
        for name, rows in shuffled.items():
            world.write_table(folder, name, rows[1::2], "part-1")
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            job(*arguments)
        return job(*arguments).toArrow(), folder / "out" / job.__name__.removeprefix(
            "stream_"
        )

    folders = {job: tmp_path_factory.mktemp(job.__name__) for job in STREAMED_TABLES}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runner, "write_parquet", write_then_stop)
        return dict(zip(folders, run_concurrently(run, folders)))


def test_the_written_tables_hold_each_row_once(outcomes, brute_force):
    def written(job, table, *columns):
        return pq.read_table(outcomes[job][1] / table, columns=list(columns))

    statuses = [row[:2] for row in brute_force.stream_fetch_status()]
    assert_rows(
        written(replies.stream_fetch_status, "status", "aoi_id", "status"), statuses
    )
    pairs = [(*row[:3], row[-1]) for row in brute_force.nearest_dam_inner()]
    assert_rows(
        written(
            links.stream_request_links,
            "pairs",
            "aoi_id",
            "wb_id",
            "dam_id",
            "distance_m",
        ),
        pairs,
    )
    for layer in brute_force.layers:
        features = [
            (r.response_id, f.id, *f.box)
            for r in brute_force.good
            if r.layer_name == layer
            for f in r.kept
        ]
        columns = ("response_id", "feature_no", "xmin", "ymin", "xmax", "ymax")
        assert_rows(written(replies.stream_response_ingest, layer, *columns), features)
