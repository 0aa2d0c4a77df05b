"""Tests for main text extraction. All pages and hosts defined here are synthetic."""

import html
import re

import pytest

from countinghouse.llm import queries
from countinghouse.llm.main_text import extract_main_text, learn_host_paths
from countinghouse.llm.page_layout import Page
from tests.support import rows, sql_rows

PAGES_SCHEMA = "page_id long, url string, html string"
LINKS_HTML = "<a href=/a>One</a> <a href=/b>Two</a> <a href=/c>Three</a>"


@pytest.mark.parametrize(
    "markup, expected",
    [
        (
            "<p>a&amp;b &lt;i&gt;\n &#233;<br>c<p>un<b>bro</b>ken",
            "a&b <i> é c unbroken",
        ),
        (
            "<title>t</title><script>x='</p>'</script><!-- <p>no --><STYLE>p{}</STYLE>yes",
            "yes",
        ),
        (
            "<header><h1>Site</h1></header><nav>n</nav><main>yes</main><footer>long text",
            "yes",
        ),
        (
            "<article><header><h1>Title</h1></header><div><p>Body</div></article>",
            "Title Body",
        ),
        (
            "<article>a<div class='ad-slot'>buy<div>now</div></div>b<form>f</form></article>",
            "a b",
        ),
        (
            "<div><p>yes<div id=comments><article>a far longer comment</article></div></div>",
            "yes",
        ),
        ("<p>a <span class=promo>x<span>y</span>z</span> b<p hidden>c<p>d", "a b d"),
        (
            "<div class=cookieBanner>We use cookies</div><div class=has-sidebar>yes</div>",
            "yes",
        ),
        (
            "<form><div class=sidebar-wrap><h1>T</h1><p>yes<aside>no</aside></div></form>",
            "T yes",
        ),
        (
            f"<article>see <a href='x>y'>this</a><ul><li>{LINKS_HTML}</ul></article>",
            "see this",
        ),
        (
            "<article><table><tr><td>1<td>2<tr><td>3</table>1 < 2</article>",
            "1 2 3 1 < 2",
        ),
        ("<nav>only</nav><footer>furniture</footer>", ""),
        ("</div>text<a href='cut off", "text"),
        pytest.param(
            f"a &#{'9' * 5000}; &#{'0' * 5000}98;", "a \ufffd b", id="long numbers"
        ),
        pytest.param("<div>" * 20_000 + "deep" + "<a " * 20_000, "deep", id="deep"),
    ],
)
def test_extracts_text_from_single_page(markup, expected):
    page = Page(markup)
    assert page.text([page.best()] if page.containers else []) == expected


@pytest.mark.parametrize(
    "layout",
    [
        "<div class='layout sidebar-left'><article><h2>Title</h2>{body}</article></div>",
        "<form><div class=content><h2>Title</h2>{body}</div><div class=ad>buy</div></form>",
        "<article class='post comments-open'><h2>Title</h2>{body}</article>",
        "<div class=post><header><h1>Title</h1></header>{body}</div>",
        "<div><header class=entry-header><h1>Title</h1></header>{body}</div>",
        "<header><h1>Site</h1></header><main><header><h1>Title</h1></header>{body}</main>",
        "<nav><a href=/>Home</a><main><h1>Title</h1>{body}</main>",
        "<main><h1>Title</h1>{body}<i aria-hidden=true>x</i><p aria-label=Advertisement>y</main>",
        "<div><h1>Title</h1><div class=entry-content>{body}</div></div>",
        "<div><div><h1>Title</h1></div>\n<div>{body}</div></div>",
        "<div><h1>Site</h1></div><div class=content><h2>Title</h2>{body}</div>",
        "<div><h1>Title</h1>{body}</div><div class=x7><h3>8 answers</h3>{signed}</div>",
        "<main><article><h1>Title</h1>{body}</article><section>{articles}</section></main>",
        "<article><h1>Title</h1>{body}<section>{articles}</section></article>",
        "<article class=page><article><h1>Title</h1>{body}</article></article>",
        "<div class=sidebar>{articles}</div><div><h2>Title</h2>{body}</div>",
    ],
)
def test_extracts_only_title_and_body(layout, prose):
    body = prose.text(40)
    comments = [prose.text(50) for _ in range(8)]
    comment_divs = "".join(
        f"<div><b>reader</b><p>{comment}</p></div>" for comment in comments
    )
    comment_articles = "".join(
        f"<article><p>{comment}</p></article>" for comment in comments
    )
    page = Page(
        layout.format(
            body=f"<p>{body}</p>", signed=comment_divs, articles=comment_articles
        )
    )
    assert page.text([page.best()]) == f"Title {body}"


@pytest.mark.parametrize(
    "layout, part",
    [
        (
            "<main><div><h1>Title</h1><p>{}</p></div><div>{}</div></main>",
            "<h2>Part</h2><p>{}",
        ),
        (
            "<article><div><h1>Title</h1><p>{}</p></div><div>{}</div></article>",
            "<b>Part</b><p>{}",
        ),
        ("<div><h1>Title</h1><p>{}</p><div>{}</div></div>", "<b>Part</b><p>{}"),
    ],
)
def test_article_sections_are_not_treated_as_comments(layout, part, prose):
    intro, *sections = (prose.text(40) for _ in range(4))
    page = Page(
        layout.format(
            intro, "".join(f"<div>{part.format(text)}</div>" for text in sections)
        )
    )
    assert page.text([page.best()]) == " Part ".join([f"Title {intro}", *sections])


def test_preserves_document_order_for_malformed_html(prose):
    tag_names = "div article main h1 h2 p header nav form li a".split()
    tags = [
        *(f"<{name}>" for name in tag_names),
        *(f"</{name}>" for name in tag_names),
        "<div class=post>",
    ]
    for _ in range(2000):
        page = Page(
            "".join(prose.choice(tags) + prose.choice(["", f"{n} "]) for n in range(30))
        )
        numbers = [int(word) for word in page.text(page.containers).split()]
        assert numbers == sorted(set(numbers))


def test_learned_host_paths_override_per_page_heuristic(table, prose, nothing_is_small):
    boilerplate = prose.text(40)
    articles = [prose.text(90) for _ in range(3)] + [prose.text(3) for _ in range(30)]
    markup = "<div class='box b{}'><p>{}</p></div><div class=low><p>{}</p></div>"
    pages = [
        (
            page_id,
            f"https://Site.example:80/{page_id}",
            markup.format(page_id, article, boilerplate),
        )
        for page_id, article in enumerate(articles)
    ]
    pages += [
        (page_id, "http://site.example/", f"<main>second template {page_id}</main>")
        for page_id in (40, 41)
    ]
    pages = table(PAGES_SCHEMA, *pages, (50, "http://alone.example/", pages[-3][2]))
    assert rows(learn_host_paths(pages)) == [
        ("site.example", ["body/div.b#.box", "body/main"])
    ]
    texts = [text for _, text in rows(extract_main_text(pages), "page_id", "text")]
    assert texts == [*articles, "second template 40", "second template 41", boilerplate]


@pytest.mark.parametrize(
    "block, sizes, other_size",
    [
        ("<div class=block>", (40, 40, 40), 5),
        ("<div class=block>", (5, 200, 5), 5),
        ("<div class=block>", (20, 20, 20), 300),
        ("<div>", (40, 40, 40), 5),
    ],
)
def test_extracts_full_multi_block_article_among_single_block_pages(
    table, prose, block, sizes, other_size
):
    def wrap_in_blocks(*texts):
        return (
            "<div>"
            + "".join(f"{block}<p>{text}</p></div>" for text in texts)
            + "</div>"
        )

    single_block_texts = [prose.text(60) for _ in range(4)]
    parts = [prose.text(size) for size in sizes]
    multi_block_html = f"{wrap_in_blocks(*parts)}{wrap_in_blocks('stray')}<div class=low>{prose.text(other_size)}</div>"
    html_pages = [*map(wrap_in_blocks, single_block_texts), multi_block_html]
    pages_df = table(
        PAGES_SCHEMA,
        *(
            (page_id, "//site.example/", markup)
            for page_id, markup in enumerate(html_pages)
        ),
    )
    texts = [text for _, text in rows(extract_main_text(pages_df), "page_id", "text")]
    assert texts == [*single_block_texts, " ".join(parts)]


def test_edge_case_rows(table, prose):
    long_text = prose.text(400_000)
    pages = [
        (None, None, "<p>a"),
        (1, "//h", None),
        (2, "junk", ""),
        (3, "//h", f"<p>{long_text}"),
    ]
    pages += [(4, "//g", "<div>one</div><footer>x</footer><div>two</div>")] * 2
    pages = table(
        f"{PAGES_SCHEMA}, host int, text int, paths int",
        *((*page, 0, 0, 0) for page in pages),
    )
    texts = [text for _, text in rows(extract_main_text(pages), "page_id", "text")]
    assert texts == ["a", "", "", long_text, "one two", "one two"]
    assert extract_main_text(table(PAGES_SCHEMA)).isEmpty()


def test_sample_main_text_matches_article_elements(spark, sample_dir):
    expected = []
    for page_id, url, markup in sql_rows(sample_dir, "FROM pages ORDER BY page_id"):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert rows(queries.main_texts(spark, sample_dir)) == expected
