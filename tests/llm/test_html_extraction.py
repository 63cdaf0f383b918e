"""Tests for main text extraction on synthetic sites, with and without semantic markup."""

import re
import time
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epiloom.llm import queries
from epiloom.llm.html_extraction import find_equivalence_classes, extract_main_text
from epiloom.llm.html_tokens import tokenize_page
from epiloom.llm.page_template import extract_article_blocks
from epiloom.llm.tables import SCHEMAS, read_table
from tests.llm.samples import random_text, with_conflicting_columns

BOILERPLATE = random_text(999, 400)
CALL_TO_ACTION = "Tell a friend. " * 20
QUOTATION = "A sentence that many articles quote."


def make_paragraphs(page: int) -> list[str]:
    return [random_text(100 * page + n, 25) for n in range(1 + page % 4)]


def as_html(blocks: list[str]) -> str:
    return "".join(f"<p>{block}</p>" for block in blocks)


def make_unlabelled_page(page: int) -> str:
    """Build a page whose boilerplate is longer than the article and detectable only by repetition across pages."""
    promo = "<div class=k>Try us for a month</div>" * (page % 2)
    return (
        f"<div class=a><div>Home</div><div>About us</div></div><div class=b>{BOILERPLATE}</div>"
        f"<div class='c post-{page}'>{as_html(make_paragraphs(page))}{promo}<div class=d>{CALL_TO_ACTION}</div></div>"
        f"<div class=e>Visitor {page}</div>"
    )


def make_labelled_page(page: int) -> str:
    comments = "".join(
        f"<article class=comment><p>{random_text(page + n + 5000, 90)}</p></article>"
        for n in range(page % 3)
    )
    return (
        f"<html><head><title>T{page}</title></head><body><div class='wrap has-sidebar'><header>Site</header>"
        f"<div id=cookie-notice>We bake {page}</div><nav><a href=/>Start {page}</a></nav><main><article>"
        f"<h1>Story {page}</h1><div class=ad>Buy {page}</div>{as_html(make_paragraphs(page))}<form>Mail <input></form>"
        f"</article><section id=comments>{comments}</section></main><aside>See {page}</aside><footer>Bye</footer></div>"
    )


def make_grid_page(page: int) -> str:
    """Build a page with three columns sharing a base class name. Page 7 has a two-part article."""
    parts = "".join(
        f"<div class=part>{as_html(make_paragraphs(page))}</div>"
        for _ in range(1 + (page == 7))
    )
    columns = [
        f"<div class=col-2><p>{random_text(-page - 1, 9)}",
        f"<div class=col-8>{parts}",
        "<div class='col-2 side'>Hi",
    ]
    return "</div>".join(columns)


def extract_single_page_blocks(html: str) -> list[str]:
    return extract_article_blocks(tokenize_page(html), None)


@pytest.fixture(scope="module")
def extracted(frame):
    pages = [
        (page, f"https://Plain.example/{page}", make_unlabelled_page(page))
        for page in range(12)
    ]
    pages += [
        (100 + page, f"http://news.example:80/{page}", make_labelled_page(page))
        for page in range(12)
    ]
    pages += [
        (
            200 + page,
            f"http://q.example/{page}",
            as_html([QUOTATION, *make_paragraphs(page)]),
        )
        for page in range(8)
    ]
    pages += [
        (300 + page, f"http://mirror.example/{page}", make_labelled_page(3))
        for page in range(5)
    ]
    pages += [
        (
            600 + page,
            f"http://edits.example/{page}",
            as_html([*make_paragraphs(3), f"v{page}"]),
        )
        for page in range(4)
    ]
    pages += [
        (500 + page, f"http://grid.example/{page}", make_grid_page(page))
        for page in range(24)
    ]
    pages += [
        (400, "http://single.example/", make_labelled_page(2)),
        (
            401,
            "https://plain.example/other",
            "<section><p>Another layout</p></section>",
        ),
        (402, None, "<p>No address</p>"),
        (403, "http://news.example/x", None),
        (404, "nonsense", ""),
        (None, "http://x.example/", "bare text"),
        (405, "u", "<p>twice"),
        (405, "u", "<p>twice"),
        (
            406,
            "http://long.example/",
            as_html([random_text(n, 50) for n in range(3000)]),
        ),
    ]
    rows = extract_main_text(
        with_conflicting_columns(frame(SCHEMAS["pages"], *pages))
    ).collect()
    assert len(rows) == len(pages)
    return {row.page_id: row.text.split("\n\n") for row in rows}


def test_template_removes_unlabelled_boilerplate(extracted):
    assert all(extracted[page] == make_paragraphs(page) for page in range(12))
    assert extract_single_page_blocks(make_unlabelled_page(1)) == [BOILERPLATE]


def test_removes_labelled_boilerplate_and_comments_with_or_without_template(extracted):
    assert all(
        extracted[100 + page] == [f"Story {page}", *make_paragraphs(page)]
        for page in range(12)
    )
    assert extracted[400] == ["Story 2", *make_paragraphs(2)]


def test_distinguishes_same_name_containers_by_position_and_keeps_multipart_articles(
    extracted,
):
    assert all(
        extracted[500 + page] == make_paragraphs(page) * (1 + (page == 7))
        for page in range(24)
    )


def test_shared_article_text_is_not_treated_as_template(extracted):
    assert all(
        extracted[200 + page] == [QUOTATION, *make_paragraphs(page)]
        for page in range(8)
    )
    assert all(
        extracted[300 + page] == ["Story 3", *make_paragraphs(3)] for page in range(5)
    )
    assert all(
        extracted[600 + page] == [*make_paragraphs(3), f"v{page}"] for page in range(4)
    )


def test_handles_edge_case_pages(extracted, frame):
    actual = [extracted[page] for page in (401, 402, 403, 404, None, 405)]
    assert actual == [
        ["Another layout"],
        ["No address"],
        [""],
        [""],
        ["bare text"],
        ["twice"],
    ]
    assert extracted[406] == [random_text(n, 50) for n in range(3000)]
    assert extract_main_text(frame(SCHEMAS["pages"])).count() == 0


def test_equivalence_classes_group_tokens_by_occurrence_vector(frame):
    pages = frame(
        SCHEMAS["pages"],
        *((page, f"http://h/{page}", make_unlabelled_page(page)) for page in range(12)),
    )
    classes = (
        find_equivalence_classes(pages).groupBy("vector", "pages").count().collect()
    )
    assert sorted((row.pages, row["count"]) for row in classes) == [
        (6, 2),
        (12, 1),
        (12, 12),
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp; b&#33; &lt;p&gt;\n\t c<p>d<br>e", ["a & b! <p> c", "d e"]),
        ("<p>un<b>bro</b>ken <a href='x>y'>link</a></p>", ["unbroken link"]),
        (
            "<p>a<script>var t='</p>x'</script>b<!-- <p>no --><STYLE>p{}</STYLE>c",
            ["abc"],
        ),
        ("<ul><li>one<li>two</ul></div>tail 1 < 2", ["one", "two", "tail 1 < 2"]),
        (
            "<article><p>kept<div class=share>no</div><table><tr><td>x<td>y</table>",
            ["kept", "x", "y"],
        ),
        (
            "<h1>Title</h1><div>tiny</div><div><p>" + "word " * 30,
            ["Title", " ".join(["word"] * 30)],
        ),
        (
            "<div><h1>Site</h1></div><article><h1>Story</h1><p>text</article>",
            ["Story", "text"],
        ),
        (
            "<article><p>text<ul><li><a>More</a><li><a>Most</a></ul><div><p><a>source</a></div>",
            ["text", "source"],
        ),
        ("<nav>menu</nav><article></article><footer>end</footer>", []),
    ],
)
def test_parses_markup_like_a_browser(html, blocks):
    assert extract_single_page_blocks(html) == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/!-=\"' ax&;", "<p", "</div>", "<div", "<li>", "<script>", "<!--"]
        )
    ).map("".join)
)
def test_arbitrary_markup_yields_non_empty_trimmed_blocks(html):
    assert all(
        block and block == " ".join(block.split())
        for block in extract_single_page_blocks(html)
    )


@pytest.mark.parametrize(
    "fragment", ["<div>x", "<a b='", "<script ", "</div>", "<!--", "<", "<svg/>"]
)
def test_parses_malformed_markup_in_linear_time(fragment):
    start_time = time.process_time()
    extract_single_page_blocks(fragment * 50_000)
    assert time.process_time() - start_time < 10


def test_job_extracts_every_article(spark, corpus_dir):
    def parse_article(html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        texts = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = read_table(spark, corpus_dir, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            parse_article(page.html),
            len(parse_article(page.html)),
        )
        for page in pages
    ]
    assert sorted(
        map(tuple, queries.page_articles(spark, corpus_dir).collect())
    ) == sorted(expected)
