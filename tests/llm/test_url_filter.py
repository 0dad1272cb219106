import random

import numpy as np
import pyarrow as pa

from headpond.llm import jobs
from headpond.llm.jobs_sql import URL_VERDICTS_SQL
from headpond.llm.mapped import (
    DigestIndex,
    MappedFolder,
    build_digest_index,
    spark_xxhash64,
)
from headpond.llm.url_filter import build_rule_index, judge_urls
from tests.compare import explain_plan
from tests.llm.corpus import make_dataframe, collect_sorted_rows, run_duckdb_query

PAGES_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string()})
RULES_SCHEMA = pa.schema(dict.fromkeys(("host", "path", "verdict"), pa.string()))


def run_url_filter(spark, urls, rules, **options):
    result = judge_urls(
        make_dataframe(spark, list(enumerate(urls)), PAGES_SCHEMA),
        build_rule_index(make_dataframe(spark, rules, RULES_SCHEMA)),
        **options,
    )
    return [row[1:] for row in sorted(collect_sorted_rows(result))]


def test_parses_and_classifies_example_urls(spark):
    long_host = "a." * 20_000 + "net"
    expected = {
        "https://WWW.Example.NET/en/a?b=/de/": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/#top": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?x=/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://É.example.com/de/://org/fr/": (
            "É.example.com",
            "/de/://org/fr/",
            "example.com/de/",
            "block",
        ),
        "x://example.com/deé": ("example.com", "/deé", None, "allow"),
        f"x://{long_host}/": (long_host, "/", "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert run_url_filter(spark, list(expected), jobs.URL_RULES) == list(
        expected.values()
    )


def test_matches_brute_force_with_many_rules(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        path = "".join(rng.choices(["/", "a", "é"], k=rng.randint(0, 4)))
        return ".".join(rng.choices("abc", k=rng.randint(1, 4))), path and "/" + path

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(150)
    }
    url_parts = [generate_host_and_path() for _ in range(400)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                host,
                path,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "block"),
            )
        )
    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    assert (
        run_url_filter(
            spark,
            [f"x://{host}{path}" for host, path in url_parts],
            rule_rows,
            default="block",
        )
        == expected
    )


def test_handles_edge_case_rules_and_empty_input(spark):
    rules = [
        ("A.com", None, "allow"),
        ("a.com", "", "block"),
        (None, "/", "block"),
        ("b.com", "/", None),
    ]
    actual = run_url_filter(spark, ["x://a.com", "x://b.com/"], rules * 2)
    assert [row[2:] for row in actual] == [("a.com", "block"), (None, "allow")]
    assert run_url_filter(spark, ["x://a.com/"], []) == [("a.com", "/", None, "allow")]
    assert run_url_filter(spark, [], rules) == []


def test_classifies_every_row_including_duplicates_and_null_ids(spark):
    pages = make_dataframe(
        spark,
        [(1, "x://a.net/"), (1, "x://a.net/"), (None, "x://a.net/")],
        PAGES_SCHEMA,
    )
    result = judge_urls(
        pages, build_rule_index(make_dataframe(spark, jobs.URL_RULES, RULES_SCHEMA))
    )
    assert collect_sorted_rows(result, "page_id", "verdict") == [
        (1, "block"),
        (1, "block"),
        (None, "block"),
    ]


def test_resolves_hash_collisions_by_comparing_keys(tmp_path):
    keys = pa.array(["listed", "absent"])
    digests = np.repeat(spark_xxhash64(keys), [2, 1])
    order = np.argsort(digests)
    folder = MappedFolder(str(tmp_path))
    stored = pa.array(["other", "listed", "third"], pa.large_string()), pa.array(
        [[1], [2], [3]], pa.list_(pa.int32())
    )
    folder.write(
        "0",
        digest=digests[order],
        key=stored[0].take(order),
        value=stored[1].take(order),
    )
    assert DigestIndex(folder, 1).prober()(keys).to_pylist() == [[2], None]


def test_sharded_index_finds_every_key(spark):
    entries = spark.range(20).selectExpr("'é' || id AS key", "array(int(id)) AS value")
    actual = build_digest_index(entries, shards=16).prober()(
        pa.array([f"é{i}" for i in range(22)])
    )
    assert actual.to_pylist() == [[i] for i in range(20)] + [None, None]


def test_job_matches_reference_sql_without_shuffle(spark, sample_dir):
    result = jobs.classify_urls(spark, sample_dir)
    assert "Exchange" not in explain_plan(result) and "html" not in explain_plan(result)
    assert collect_sorted_rows(result) == run_duckdb_query(
        URL_VERDICTS_SQL, sample_dir, "pages"
    )
