"""Test data generators and helpers. All prose is synthetic, built from random syllables."""

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wé zö".split()
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
DOCS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
# Column names the operators use internally, added to inputs to catch name collisions.
COLLIDING_COLUMN_NAMES = """
    bucket component component_id count coverage features group hash high host ids item_id keep kept key label line
    n_dropped n_lines n_shingles page path place position range rule score seed shard tile value vector word words
""".split()


def generate_text(seed, count):
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 5))) for _ in range(count)
    )


def replace_random_words(text, seed, count):
    """Return the text with ``count`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), count):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_docs(first_id=9000):
    """Return rows with null, empty, blank, very long and unusual Unicode text, plus a duplicate row and a null ID."""
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        generate_text(-1, 60_000),
        "x" * 100_000,
        "\0 ÀB\u00a0c 日本語 😀 İ ß\n\n",
        generate_text(-2, 30),
    ]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[-1], (None, generate_text(-3, 30))]


def split_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )


def make_dataframe(spark, rows, schema=DOCS_SCHEMA):
    """Build a multi-partition DataFrame from the rows, with extra columns to test for name collisions."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {
        name: F.lit("unrelated")
        for name in COLLIDING_COLUMN_NAMES
        if name not in schema.names
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def collect_sorted_rows(df, *columns):
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=repr)


def run_duckdb_query(sql, data_dir, *tables):
    with duckdb.connect() as conn:
        for table in tables:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sorted(conn.sql(sql).fetchall(), key=repr)
