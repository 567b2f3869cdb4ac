import html
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyward.llm import queries
from tallyward.llm.html_blocks import extract_content_blocks
from tallyward.llm.html_extraction import extract_main_text, suffix_array
from tests.llm.support import generate_text, read_stored_rows
from tests.support import assert_same_rows, collect_rows


def extract(spark, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    clashing_df = pages.withColumns(
        dict.fromkeys(["text", "host", "part", "parts", "lot"], F.lit(1))
    )
    return collect_rows(extract_main_text(clashing_df, **options), "page_id", "text")


def make_article_paragraphs(page_id: int) -> list[str]:
    return [
        generate_text(3 * page_id + i, length) for i, length in enumerate([5, 60, 30])
    ]


def make_non_semantic_page(page_id: int, blocks: list[str]) -> str:
    """Build a page without semantic markup, so boilerplate is detectable only by repetition."""
    paragraphs = "".join(f"<p>{block}</p>" for block in blocks[1:])
    return (
        "<div class=a><div>Home</div><div>World news</div></div>"
        f"<div class=b>Offer: {generate_text(-1000 - page_id % 3, 9)}</div>"
        f"<div class=c><h1>{blocks[0]}</h1>{paragraphs}<p>Thank you for reading us today.</p></div>"
        f"<div class=d>All rights are reserved by the owners of this site. Page {page_id}</div>"
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a\n <b>b</b>c<br>d<p>e &amp;lt; &#233;&copy;", ["a bc d", "e &lt; é©"]),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- c -->bare",
            ["bare"],
        ),
        (
            "<nav>n</nav><header><h1>site</h1></header><p>x<aside>s</aside><footer>f",
            ["x"],
        ),
        (
            "<p>out</p><article><header><h1>T</h1>by me</header><p>x</article>",
            ["T", "x"],
        ),
        (
            "<article>x<div class=adBox>a</div><form>f</form><p hidden>h</p>y</article>",
            ["x", "y"],
        ),
        ("<main>x<div id=comments><article>reader</article></div></main>", ["x"]),
        ("<body class=nav><div class=has-sidebar><h2 id=related>x</h2></div>", ["x"]),
        ("<form><p>search</p><main><p>x</p></main></form>", ["x"]),
        (
            "<ul><li><a href=/>Home</a><li>see <a href=/>it</a> here</ul>",
            ["see it here"],
        ),
        ("<table><tr><td class=menu>m<td>x<tr><td>y</table>", ["x", "y"]),
        (
            "<form class=sidebar-layout><article><h1>T</h1>x<p class=ad>a</article>y",
            ["T", "x"],
        ),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="overlong references"
        ),
        ("<div>outside</div><article></article>", []),
        ("<![bogus[ x ]]></p></div>1 < 2", ["1 < 2"]),
        pytest.param("<div>" * 5000 + "deep", ["deep"], id="deep nesting"),
    ],
)
def test_extracts_content_blocks_from_single_page(page, expected):
    assert [block.text for block in extract_content_blocks(page)] == expected


def test_repeated_tags_are_classified_by_context_and_attributes():
    page = "<p class=x>a<nav><p class=x>b</nav><p class=x hidden>c<p><a name=n>d</a><p><a href=n>e"
    for _ in range(2):
        assert [block.text for block in extract_content_blocks(page)] == ["a", "d"]


@pytest.mark.parametrize("depth", [1, 3, 6, 400])
def test_suffix_array_matches_naive_sort(depth):
    tokens = np.random.default_rng(0).integers(3, size=300)
    prefixes = [tuple(tokens[start : start + depth]) for start in range(len(tokens))]
    starts, intervals = suffix_array(tokens, depth)
    assert starts.tolist() == sorted(range(len(tokens)), key=prefixes.__getitem__)
    assert intervals.tolist() == [
        sorted(set(prefixes)).index(prefixes[start]) for start in starts
    ]


@pytest.mark.parametrize("spacing", [1, 1 << 24])
def test_suffix_array_sorts_rare_repeats_with_small_and_large_token_ids(spacing):
    tokens = np.random.default_rng(1).integers(100, size=300) * spacing
    tokens[200:220], tokens[-4:] = tokens[10:30], tokens[10:14]
    prefixes = [tuple(tokens[start : start + 6]) for start in range(len(tokens))]
    starts, intervals = suffix_array(tokens, 6)
    assert starts.tolist() == sorted(range(len(tokens)), key=prefixes.__getitem__)
    assert intervals.tolist() == [
        sorted(set(prefixes)).index(prefixes[start]) for start in starts
    ]


def test_long_articles_are_not_exploded_to_one_row_per_word(spark, monkeypatch):
    df_class, captured_dfs = type(spark.range(0)), []
    map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(*args):
        captured_dfs.append(map_in_arrow(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    articles = {
        page_id: [
            *make_article_paragraphs(page_id),
            generate_text(1000 + page_id, 5000),
        ]
        for page_id in range(12)
    }
    rows = [
        (n, f"http://a.example/{n}", make_non_semantic_page(n, blocks))
        for n, blocks in articles.items()
    ]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    expected = [(page_id, "\n\n".join(blocks)) for page_id, blocks in articles.items()]
    assert_same_rows(
        collect_rows(extract_main_text(pages), "page_id", "text"), expected
    )
    assert 12 < sum(df.count() for df in captured_dfs) < 12 * 5000 / 10


@pytest.mark.parametrize("group_bytes", [80_000, 1 << 20])
def test_removes_repeated_boilerplate_and_keeps_duplicate_articles(spark, group_bytes):
    articles = {page_id: make_article_paragraphs(page_id) for page_id in range(120)}
    articles |= {
        page_id: [*make_article_paragraphs(0), f"Update {page_id}"]
        for page_id in range(120, 180)
    }
    articles[7] = [*make_article_paragraphs(7), make_article_paragraphs(8)[1]]
    rows = [
        (n, f"https://News.example:80/{n}", make_non_semantic_page(n, blocks))
        for n, blocks in articles.items()
    ]
    expected = [(page_id, "\n\n".join(blocks)) for page_id, blocks in articles.items()]
    assert_same_rows(extract(spark, rows, group_bytes=group_bytes), expected)


@pytest.mark.parametrize("group_bytes", [300, 6000, 1 << 20])
def test_removes_low_frequency_boilerplate_regardless_of_group_size(spark, group_bytes):
    def make_page(page_id: int) -> str:
        menu = f"<div class=e>{generate_text(-2000 - page_id // 2, 12)}</div>"
        return menu + make_non_semantic_page(page_id, make_article_paragraphs(page_id))

    rows = [(n, f"http://a.example/{n}", make_page(n)) for n in range(40)]
    rows += [(40, "http://a.example/", None), (41, "http://b.example/", make_page(0))]
    expected = [(n, "\n\n".join(make_article_paragraphs(n))) for n in range(40)]
    expected += [
        (40, ""),
        (41, "\n\n".join(block.text for block in extract_content_blocks(make_page(0)))),
    ]
    assert_same_rows(extract(spark, rows, group_bytes=group_bytes), expected)


def test_boilerplate_thresholds_apply_across_entire_host(spark_as_if_large):
    page_counts = {"closing": 16, "credit": 15, "box": 5, "quote": 4}
    shared_blocks = {
        name: generate_text(-3000 - count, 8) for name, count in page_counts.items()
    }

    def make_blocks(page_id: int) -> dict[str, str]:
        blocks = {}
        for position, (name, count) in enumerate(page_counts.items()):
            blocks[f"before {name}"] = generate_text(10 * page_id + position, 40)
            blocks |= {name: shared_blocks[name]} if page_id < count else {}
        return blocks

    rows, expected = [], []
    # Page 20 is duplicated, so only 20 pages count as original and 16 meets the frequency threshold.
    for page_id in [*range(20), *[20] * 6]:
        blocks = make_blocks(page_id) | (
            {"credit": shared_blocks["credit"]} if page_id == 20 else {}
        )
        classes = {"box": " class=box", "quote": " class=quote"}
        page = "".join(
            f"<p{classes.get(name, '')}>{text}" for name, text in blocks.items()
        )
        rows.append(
            (page_id, f"http://a.example/{len(rows)}", f"<article>{page}</article>")
        )
        expected_blocks = (
            text for name, text in blocks.items() if name not in ("closing", "box")
        )
        expected.append((page_id, "\n\n".join(expected_blocks)))
    for group_bytes in (3000, 1 << 20):
        assert_same_rows(
            extract(spark_as_if_large, rows, group_bytes=group_bytes), expected
        )


def test_boilerplate_is_detected_independently_per_host(spark):
    rows = [
        (
            n,
            f"http://site{n}.example/",
            make_non_semantic_page(n, make_article_paragraphs(n)),
        )
        for n in range(6)
    ]
    assert all(
        text.startswith("Home\n\nWorld news") for _, text in extract(spark, rows)
    )


def test_handles_edge_case_rows(spark_as_if_large):
    long_text = generate_text(1, 100_000)
    duplicate_page = f"<p>{generate_text(2, 30)}</p>"
    rows = [
        (1, "http://a.example/", None),
        (2, "http://a.example/", ""),
        (None, None, "<p>no id and no host"),
        (3, "not a url", "<p>fine"),
        *[(4, "http://b.example/", duplicate_page)] * 7,
        (5, "http://c.example/", f"<article>{long_text}</article>"),
        (6, "http://c.example/", "<article> </article>"),
    ]
    expected = [
        (1, ""),
        (2, ""),
        (None, "no id and no host"),
        (3, "fine"),
        (5, long_text),
        (6, ""),
    ]
    assert_same_rows(
        extract(spark_as_if_large, rows), expected + [(4, generate_text(2, 30))] * 7
    )


def test_handles_empty_input(spark):
    assert extract(spark, []) == []


def test_extract_pages_returns_exact_article_text(spark, clinic):
    expected = []
    for page_id, url, page in read_stored_rows(
        clinic, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.extract_pages(spark, clinic).collect(), expected)
