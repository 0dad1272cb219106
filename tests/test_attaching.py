"""Test joining links to wide rows through a bucketed table without shuffling the wide rows."""

import re
from collections import Counter

import pytest

from headpond.operators import attaching
from headpond.plans import linking
from headpond.plans.stored_links import StoredLinks

JOIN_KEY = ["area", "lake"]


def make_lakes_df(spark, num_partitions):
    ids_df = spark.range(0, 3000, 1, num_partitions)
    return ids_df.selectExpr(
        "id % 7 AS area", "nullif(id, 9) AS lake", "sequence(id, id + 50) AS rings"
    )


def make_links_df(spark, lake_expr):
    ids_df = spark.range(0, 4000, 1, 4).selectExpr(f"{lake_expr} AS lake", "id AS dam")
    return ids_df.selectExpr("lake % 7 AS area", "nullif(lake, 9) AS lake", "dam")


def collect_row_counts(df):
    return Counter(map(repr, df.select(*sorted(df.columns)).collect()))


@pytest.mark.parametrize("tasks", [1, 3, 8])
def test_matches_inner_join_without_shuffling_wide_rows(spark, stages, tasks):
    links = make_links_df(spark, "3 * (id div 3)")
    lakes = make_lakes_df(spark, tasks)
    assert collect_row_counts(
        attaching.join_on_unique_key(links, lakes, JOIN_KEY)
    ) == collect_row_counts(links.join(lakes, JOIN_KEY))
    exchange_inputs = re.findall(r"Exchange\nInput.*", stages[-1])
    assert "SortMergeJoin" in stages[-1] and "Bucketed: true" in stages[-1]
    assert exchange_inputs and not any(
        "rings" in columns for columns in exchange_inputs
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("bucketed")
    ]


def test_each_task_writes_one_file_and_buckets_are_balanced(spark):
    with attaching._temp_bucketed_table(make_lakes_df(spark, 6)) as table:
        files_per_bucket = Counter(
            re.search(r"_(\d+)\.c000", path)[1] for path in table.inputFiles()
        )
    assert list(files_per_bucket.values()) == [2, 2, 2]


def test_skewed_key_is_joined_outside_its_bucket(spark, monkeypatch):
    link_counts = []
    original_join = attaching._join_in_buckets

    def join_spy(links, table, key):
        link_counts.append(links.count())
        return original_join(links, table, key)

    monkeypatch.setattr(attaching, "_join_in_buckets", join_spy)
    links = make_links_df(spark, "if(id < 2000, id, 2500)")
    lakes = make_lakes_df(spark, 3)
    assert collect_row_counts(
        attaching.join_on_unique_key(links, lakes, JOIN_KEY)
    ) == collect_row_counts(links.join(lakes, JOIN_KEY)) and link_counts == [2000, 1]


def test_join_is_empty_when_either_input_is_empty(spark):
    links = make_links_df(spark, "id")
    lakes = make_lakes_df(spark, 2)
    assert attaching.join_on_unique_key(links.limit(0), lakes, JOIN_KEY).isEmpty()
    assert attaching.join_on_unique_key(links, lakes.limit(0), JOIN_KEY).isEmpty()


def test_bucketed_and_shuffle_joins_return_same_pairs(
    spark, world_dir, stages, monkeypatch
):
    shuffled = StoredLinks.read(spark, world_dir).raw_pair_table()
    monkeypatch.setattr(linking, "MAX_SHUFFLED_VERTICES", 0)
    bucketed = StoredLinks.read(spark, world_dir).raw_pair_table()
    assert "Bucketed: true" in stages[-1] and bucketed.columns == shuffled.columns
    assert (
        collect_row_counts(bucketed) == collect_row_counts(shuffled)
        and not shuffled.isEmpty()
    )
