import html
import random
import re
from os.path import commonprefix

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headpond.llm import jobs
from headpond.llm.html_lines import parse_page
from headpond.llm.page_differencing import longest_common_subsequence, extract_main_text
from tests.llm.corpus import make_dataframe, generate_text, collect_sorted_rows

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def extract_page_texts(spark, pages):
    result = extract_main_text(
        make_dataframe(
            spark,
            [(page_id, *page) for page_id, page in enumerate(pages)],
            PAGES_SCHEMA,
        )
    )
    return [text for _, text in sorted(collect_sorted_rows(result, "page_id", "text"))]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(0, 5), max_size=40), st.lists(st.integers(0, 5), max_size=40)
)
def test_alignment_is_a_longest_common_subsequence(left, right):
    lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, left_item in enumerate(left):
        for j, right_item in enumerate(right):
            lengths[i + 1][j + 1] = max(
                lengths[i][j] + (left_item == right_item),
                lengths[i][j + 1],
                lengths[i + 1][j],
            )
    aligned = sorted(longest_common_subsequence(left, right))
    right_iter = iter(right)
    assert len(aligned) == lengths[-1][-1] and all(
        left[position] in right_iter for position in aligned
    )


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<p> a \n\t b&amp;c &lt;i&gt; &#233;<b>d</b> <p>e<br>f",
            ["a b&c <i> éd", "e", "f"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><p title="a>b">1 < 2<style>p{}',
            ["1 < 2"],
        ),
        (
            "<header><h1>Site</h1></header><nav>n</nav>text<form>f</form><aside>a</aside><footer>f</footer>",
            ["text"],
        ),
        (
            "x<article><header><h1>T</h1>by me</header><p><a href=/>b</a><div id=userComments><p>c",
            ["T", "b"],
        ),
        (
            "<div class='has-sidebar'><p class=ad>buy<p>text<p hidden>h<p style='display: none'>h</div>",
            ["text"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/b>Blog</a></div><ul><li class=promo>p<li>item</ul>",
            ["item"],
        ),
        (
            "<article>teaser</article><article><h1>T</h1>a<article>reply</article>b</article>",
            ["T", "a", "b"],
        ),
        (
            "<div class=site-header>Site</div><div class=post-header><h1>T</h1></div>a",
            ["T", "a"],
        ),
        (
            "<form><div>top</div><main><p>text</main></form><aside><article>teaser</article></aside>",
            ["text"],
        ),
        (
            "</div></p><svg/><p>&nbsp;<p>&#" + "9" * 5000 + ";<p>cut <a href='",
            ["\ufffd", "cut"],
        ),
    ],
)
def test_parse_page_extracts_content_lines(source, expected):
    assert [line.text for line in parse_page(source).lines] == expected


ARTICLE = "<h1>Title</h1><p>The first part.<p>The second part."
BOILERPLATE = f"<div class=sidebar>More</div><ol class=comment-list><li><article>{'A reply. ' * 9}</article></ol>"


@pytest.mark.parametrize(
    "source",
    [
        f"<div>Site</div><div class='content-sidebar-wrap'><article>{ARTICLE}</article>{BOILERPLATE}</div>",
        f"<article class='post comments-open'>{ARTICLE}<div class=share>Share it</div></article>{BOILERPLATE}",
        f"<body><form><nav>Home</nav><div>{ARTICLE}</div>{BOILERPLATE}</form></body>",
        "<form><h2>Title</h2><p>The first part.<div class=ad>Buy</div><p>The second part.</form>",
        "<article><h1>Title</h1><p>The first part.<section id='social-impact'>The second part.</section>"
        "<section id=comments>A reply.</section></article>",
        f"<div class=sidebar-wrap><div class=header-fixed><article>{ARTICLE}</article></div></div>",
        f"<div>{ARTICLE}</div>{BOILERPLATE}",
    ],
)
def test_preserves_main_content_wrapped_in_boilerplate_markup(source):
    assert [line.text for line in parse_page(source).lines] == [
        "Title",
        "The first part.",
        "The second part.",
    ]


def test_boilerplate_only_page_has_no_text():
    assert not parse_page(
        "<div class=cookie>We use them</div><article><div class=ad>Buy</div></article><form>Go"
    ).lines


def make_templated_page(section, lines):
    """Build an HTML page whose boilerplate cannot be identified from its markup."""
    body = "".join(f"<p>{line}</p>" for line in lines)
    return f"<div class=a>The {section} desk</div><div class=b>{body}<p>Thanks for reading</p></div><div>Imprint</div>"


@pytest.mark.parametrize("tasks", [1, 17])
def test_removes_unmarked_boilerplate_regardless_of_partitioning(spark, tasks):
    articles = [
        [
            generate_text(n, 12),
            *(["A line of some articles."] if n % 3 else []),
            generate_text(-n, 9),
        ]
        for n in range(1, 61)
    ]
    sections = ["news"] * 50 + ["sport"] * 3 + ["arts"] * 7
    pages = [
        (f"http://big.test/{s}/{n}", make_templated_page(s, lines))
        for n, (s, lines) in enumerate(zip(sections, articles))
    ]
    pages += [
        ("https://BIG.test/news/7?print=1", pages[7][1]),
        ("http://lone.test/", make_templated_page("news", ["Own"])),
    ]
    pages += [
        (f"http://pair.test/{name}", make_templated_page("news", [name]))
        for name in ("first", "second")
    ]
    expected = ["\n".join(lines) for lines in [*articles, articles[7]]]
    expected += ["The news desk\nOwn\nThanks for reading\nImprint", "first", "second"]
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        assert extract_page_texts(spark, pages) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def brute_force_texts(articles):
    """Compute the expected texts, assuming shared lines have the same order on every page and so always align."""
    texts = {}
    for url, lines in articles.items():
        site_urls = sorted(
            other_url
            for other_url in articles
            if other_url.split("/")[2] == url.split("/")[2]
        )

        def distance_key(other_url):
            prefix_length = len(
                commonprefix([url.split("/")[:-1], other_url.split("/")[:-1]])
            )
            return (
                -prefix_length,
                abs(site_urls.index(other_url) - site_urls.index(url)),
                other_url,
            )

        neighbours = sorted(set(site_urls) - {url}, key=distance_key)[:6]
        texts[url] = "\n".join(
            line
            for line in lines
            if sum(line in articles[other_url] for other_url in neighbours) < 6
        )
    return list(texts.values())


@pytest.mark.parametrize("tasks", [1, 4, 23])
def test_pairing_and_voting_match_brute_force(spark, tasks):
    rng, articles = random.Random(tasks), {}
    for page_id in range(150):
        host, segments = rng.choice("aaaabbc"), rng.choices("xy", k=rng.randint(0, 3))
        shared_lines = [
            f"Notice of {'/'.join(segments[:depth])}."
            for depth in range(len(segments) + 1)
        ]
        url = "/".join(
            [f"http://{host}.test", *segments, f"{rng.choice('0z')}{page_id:03}"]
        )
        articles[url] = [
            generate_text(page_id, 6),
            *(line for line in shared_lines if rng.random() < 0.93),
        ]
    expected = brute_force_texts(articles)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        assert (
            extract_page_texts(
                spark,
                [
                    (url, f"<article><p>{'<p>'.join(lines)}")
                    for url, lines in articles.items()
                ],
            )
            == expected
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert 20 < sum("Notice" in text for text in expected) < 140


def test_marked_article_drops_only_lines_shared_by_all_neighbours(spark):
    articles = [
        [generate_text(n, 8), *(["Shared by a few."] if n < 4 else [])]
        for n in range(9)
    ]
    sources = [
        f"<article><p>{'<p>'.join(lines)}<p>Follow us!</article>" for lines in articles
    ]
    assert extract_page_texts(
        spark, [(f"x://a.test/{n}", s) for n, s in enumerate(sources)]
    ) == list(map("\n".join, articles))


def test_removes_unmarked_teasers_and_comments_unique_to_each_page(spark):
    articles = [
        [
            generate_text(n, 4),
            generate_text(100 + n, 40),
            generate_text(200 + n, 30),
            generate_text(300 + n, 3),
        ]
        for n in range(5)
    ]
    sources = [
        f"<title>{title}</title><div class=k>{generate_text(-n, 9)}</div><div>News</div><h2>{title}</h2><div>Print</div>"
        f"<p>{first}<p>{second}<ul><li>{item}</ul><h3>Readers say</h3><div class=q><p>{generate_text(-10 - n, 25 * n)}</div>"
        for n, (title, first, second, item) in enumerate(articles)
    ]
    assert extract_page_texts(
        spark, [(f"x://a.test/{n}", s) for n, s in enumerate(sources)]
    ) == list(map("\n".join, articles))


def test_handles_edge_case_rows_and_empty_input(spark):
    long_page_lines = [generate_text(seed, 5) for seed in range(5000)]
    rows = [
        (1, None, "<p>é😀"),
        (2, None, "<p>é😀<p>b"),
        (3, "x://a/", None),
        (None, "x://a/1", ""),
    ]
    rows += [(4, "x://b/", "<p>c")] * 2 + [
        (5, "x://a/2", "<div>" * 5000 + "<p>".join(long_page_lines))
    ]
    expected = [
        (1, "é😀"),
        (2, "é😀\nb"),
        (3, ""),
        (4, "c"),
        (4, "c"),
        (5, "\n".join(long_page_lines)),
        (None, ""),
    ]
    actual = collect_sorted_rows(
        extract_main_text(make_dataframe(spark, rows, PAGES_SCHEMA)),
        "page_id",
        "text",
        "n_chars",
    )
    assert actual == [(page_id, text, len(text)) for page_id, text in expected]
    assert extract_page_texts(spark, []) == []


def test_job_extracts_article_text(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        expected.append(
            (
                page["page_id"],
                "\n".join(
                    " ".join(html.unescape(b).split()) for b in blocks if b.strip()
                ),
            )
        )
    assert collect_sorted_rows(
        jobs.extract_main_texts(spark, sample_dir), "page_id", "text"
    ) == sorted(expected, key=repr)
