"""All pages here are made up for the tests."""

import time

import pytest
from pyspark.sql import functions as F

from statloom.llm.extraction import extract_articles, extract_host, find_consensus_paths
from statloom.llm.markup import ParsedPage
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text
from tests.support import rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
MENU = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ("home", "news", "about")
)
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav><ul>{menu}</ul></nav><main><article><header><h1>{title}</h1>
        <p>by someone</p></header>{body}<aside>{other}</aside><form><p>Sign up</p><input></form></article>
        <section id="comments"><article><p>{other}</article></section></main><footer>{other}</footer>""",
    "named": """<div id="topBar">{menu}</div><div class="page has-sidebar"><div class="post post-{n}"><h1>{title}</h1>
        <div class="ad-slot">{other}</div>{body}<span class="share">Pass it on</span></div>
        <div class="sidebar"><p>{other}</div></div><div class="cookie_notice">{other}</div>""",
    "nameless": """<div><ul>{menu}</ul></div><div><h1>{title}</h1>{body}<ul>{menu}</ul></div>
        <div><div><p>{other}</div><div><p>{other}</div></div><div>small print</div>""",
    "blog": """<div class="site-header">{other}</div><div class="item"><div class="post-header"><h1>{title}</h1>today
        </div><div class="content side-left">{body}</div></div><div class="post-comments"><p>Nice.</div>""",
    "tables": """<table><tr><td><ul>{menu}</ul><td><h1>{title}</h1>{body}<td><p>{other}<tr><td>small print</table>""",
    "wrapped": """<form><div class="menu">{menu}</div><h1>{title}</h1><div class="k9">{body}</div>
        <div role="contentinfo">{other}</div></form>""",
}


def page(layout, n, paragraphs, other_text):
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    inner_html = layout.format(
        menu=MENU, title=f"Title {n}", body=body, other=other_text, n=n
    )
    return f"<!DOCTYPE html><html><head><title>Tab</title><style>p{{}}</style></head><body class='p{n}'>{inner_html}"


def extract_texts(pages_df, **options):
    return dict(rows(extract_articles(pages_df, **options), "page_id", "article.text"))


def test_extracts_articles_from_mixed_layouts_on_shared_hosts(table):
    articles = {
        n: [generate_text(10 * n + i, 40 + 5 * i) for i in range(1 + n % 4)]
        for n in range(60)
    }
    layouts = list(LAYOUTS.values())
    page_rows = [
        (
            n,
            f"http://h{n // 20}.example",
            page(layouts[n % 6], n, articles[n], generate_text(-n, 25)),
        )
        for n in articles
    ]
    expected = {
        n: "\n\n".join([f"Title {n}", *paragraphs])
        for n, paragraphs in articles.items()
    }
    assert extract_texts(table(PAGES_SCHEMA, *page_rows).repartition(3)) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_host_consensus_selects_article_over_longer_comments(
    table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("statloom.workspace.MAX_BROADCAST_BYTES", broadcast_bytes)
    layout = '<div class="qa-{n}">{body}</div><div class="zx"><p>{other}</div>'
    outlier_html = page(layout, 0, ["Short."], generate_text(0, 200))
    typical_rows = [
        (
            n,
            f"http://WWW.One.example:80/{n}",
            page(layout, n, [generate_text(n, 50)], "Nice."),
        )
        for n in range(1, 4)
    ]
    pages_df = table(
        PAGES_SCHEMA,
        (0, "https://one.example/0", outlier_html),
        *typical_rows,
        (8, "https://two.example", outlier_html),
        (9, None, outlier_html),
    )
    outliers_df = extract_articles(pages_df).filter("page_id in (0, 8, 9)")
    actual = rows(outliers_df, "page_id", "article.text", "article.by_consensus")
    assert actual == [
        (0, "Short.", True),
        (8, generate_text(0, 200), False),
        (9, generate_text(0, 200), False),
    ]
    assert rows(find_consensus_paths(pages_df), "host", "paths") == [
        ("one.example", ["~body>div.qa-#"])
    ]
    assert extract_texts(
        pages_df.filter("page_id = 0"), winners=find_consensus_paths(pages_df)
    ) == {0: "Short."}


def test_removes_boilerplate_with_german_french_and_spanish_class_names(table):
    class_names = [
        ("werbung", "post-kommentare"),
        ("publicite", "post-commentaires"),
        ("publicidad", "post-comentarios"),
    ]
    layouts = [
        f"<article><div class={ad_class}>Buy</div>{{body}}<div class={comments_class}>{{other}}</div>"
        for ad_class, comments_class in class_names
    ]
    page_rows = [
        (n, f"http://h{n}.example", page(layout, n, ["the text"], generate_text(n, 80)))
        for n, layout in enumerate(layouts)
    ]
    assert extract_texts(table(PAGES_SCHEMA, *page_rows)) == dict.fromkeys(
        range(3), "the text"
    )


def test_minority_template_keeps_its_own_content_path(table):
    layouts = ["{body}"] * 5 + ['<div class="k">{body}</div>{other}'] * 2
    pages_df = table(
        PAGES_SCHEMA,
        *[
            (n, "http://h.example", page(layout, n, ["the text"], "x"))
            for n, layout in enumerate(layouts)
        ],
    )
    assert set(extract_texts(pages_df).values()) == {"the text"}


def test_tied_vote_falls_back_to_per_page_extraction(table):
    layout = '<div class="a">{body}</div><div class="b"><p>{other}</div>'
    text_pairs = [("long enough", "x"), ("x", "long enough")] * 2
    pages_df = table(
        PAGES_SCHEMA,
        *[
            (n, "http://h.example", page(layout, n, [a], b))
            for n, (a, b) in enumerate(text_pairs)
        ],
    )
    assert (
        set(extract_texts(pages_df).values()) == {"long enough"}
        and find_consensus_paths(pages_df).isEmpty()
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#x1F600;\n\t c", ["a &lt; b é😀 c"]),
        (
            "<p><b>un<i>bro</i>ken<br>line<p>next</b> one</p>tail",
            ["unbroken line", "next one", "tail"],
        ),
        (
            '<p title="a > b">1 < 2<!-- <p>no --></p><script>"</p>no"</SCRIPT >3',
            ["1 < 2", "3"],
        ),
        (
            "<p>a<span hidden>no<span>no</span>no</span>b<button>no</button><div style='display: none'>no",
            ["ab"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul>d</ul><hr>e</div></span>f",
            ["a", "b", "c", "d", "e", "f"],
        ),
        ('<pre>x  = 1 <span class="comment"># kept</span></pre>', ["x = 1 # kept"]),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};<a href='cut", ["A�"]),
    ],
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert [block.text for block in ParsedPage(html).blocks] == blocks


@pytest.mark.parametrize(
    "piece", ["<div>x", "<b>", "</i>", "<a b='", "<!--", "<script ", "< ", "<p a=  "]
)
def test_pathological_html_parses_in_linear_time(table, piece):
    start = time.perf_counter()
    assert (
        len(extract_texts(table(PAGES_SCHEMA, (1, "http://h.example", piece * 50_000))))
        == 1
    )
    assert time.perf_counter() - start < 30


def test_handles_edge_case_pages(table):
    paragraphs = [generate_text(n, 100) for n in range(3000)]
    edge_case_rows = [
        (1, None, None),
        (2, "", ""),
        (3, "no url", "just text"),
        (
            None,
            "http://h.example",
            "<nav>menu</nav><div class=ad>buy</div><footer>end</footer>",
        ),
        *[(5, "http://h.example", "<article><p>twice</article>")] * 2,
        (6, "http://h.example", page("<article>{body}</article>", 6, paragraphs, "")),
    ]
    pages_df = table(PAGES_SCHEMA, *edge_case_rows).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "page", "paths", "article"], F.lit("mine"))
    )
    result_df = extract_articles(pages_df)
    expected = [
        (None, ""),
        (1, ""),
        (2, ""),
        (3, "just text"),
        (5, "twice"),
        (5, "twice"),
        (6, "\n\n".join(paragraphs)),
    ]
    assert rows(result_df, "page_id", "article.text") == expected
    assert result_df.columns == pages_df.columns and set(
        rows(result_df, "host", "page", "paths")
    ) == {("mine",) * 3}
    assert extract_texts(table(PAGES_SCHEMA)) == {}


def test_extract_host(table):
    urls = {
        "HTTPS://me@www.A.example:1/x@y": "a.example",
        "//b.example?q=//c": "b.example",
        "/just/a//path": None,
    }
    assert (
        dict(
            rows(
                table("url string", *zip(urls)).select(
                    "url", extract_host(F.col("url"))
                )
            )
        )
        == urls
    )
