import html
import random
import re

import pytest

from tablesmith.execution import create_local_df
from tablesmith.llm.__main__ import main
from tablesmith.llm.html_lines import Line, extract_lines
from tablesmith.llm.html_text import extract_article_lines, find_text_regions
from tablesmith.llm.queries import page_articles
from tablesmith.sources.tables import read_table
from tests.llm.corpus import generate_text, read_parquet_rows, with_conflicting_columns

BLOCKS = ["A title", generate_text(1, 60), "Short.", generate_text(2, 80), "The end."]
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "".join(PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(i, 6)}</a></li>' for i in range(12))
    + "</ul>"
)
NOTE = generate_text(3, 20)
COMMENT = generate_text(4, 400)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article><header>{TITLE}</header>{BODY}"
    f"<footer>{NOTE}</footer></article><aside><p>{COMMENT}</p></aside><form><p>{NOTE}</p></form>",
    "named": f'<div id="topBanner">{NOTE}</div><div class="page has-sidebar">{TITLE}{BODY}'
    f'<div class="comment-list"><p>{COMMENT}</p></div></div><p class="cookie-notice">{NOTE}<p hidden>{NOTE}',
    "nameless": f"<div>{LINKS}</div><div>{NOTE}</div><div>{TITLE}{BODY}</div><div><p>{NOTE}</p>{LINKS}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{BODY}<td><p>{NOTE}<tr><td>{NOTE}</table>",
    "flat": f"{LINKS}{TITLE}{BODY}{LINKS}",
    "interrupted": f"<div>{TITLE}{''.join(PARAGRAPHS[:3])}<div><div>Buy now</div></div>{LINKS}{PARAGRAPHS[3]}</div>",
    "sections": f"<div>{TITLE}<div>{''.join(PARAGRAPHS[:2])}</div><div>{''.join(PARAGRAPHS[2:])}</div></div>",
    "boxed paragraphs": f"<div>{TITLE}{''.join(f'<div class=box>{paragraph}</div>' for paragraph in PARAGRAPHS)}</div>"
    f"<div><div class=box><p>{COMMENT}</p></div></div>",
    "teasers": f"<article><p>{NOTE}</p></article><article>{TITLE}{BODY}</article><article><p>{NOTE}</p></article>",
    "all in a form": f"<form><div>{LINKS}</div><div>{TITLE}{BODY}</div></form>",
    "misnamed": f'<div class="right-sidebar"><article class="comments-open">{TITLE}{BODY}</article>'
    f'<div class="sidebar"><h1>More</h1>{COMMENT}</div></div>',
    "wrapper with adverts on": f'<div class="page ads-enabled"><nav>{LINKS}</nav><article>{TITLE}{BODY}</article>'
    f'<div class="comments"><article><h2>Said</h2><p>{COMMENT}</p></article></div></div><div>{NOTE}</div>',
    "wrapper with a header": f'<div class="site sticky-header"><article>{TITLE}{BODY}</article></div>',
    "topic": f'<div><h1>Site</h1></div><article class="post topic-social"><h2>{BLOCKS[0]}</h2>{BODY}</article>',
    "form under a subtitle": f"<div>{NOTE}</div><form><div>{LINKS}</div><div><h2>{BLOCKS[0]}</h2>{BODY}</div></form>",
    "named sections": f'<article>{TITLE}{PARAGRAPHS[0]}<section id="discussion">{PARAGRAPHS[1]}</section>'
    f'<div class="gpt-ad">{NOTE}</div><section id="related-work">{PARAGRAPHS[2]}</section>'
    f'<section id="binary-search">{PARAGRAPHS[3]}</section><section id="comments">{COMMENT}</section></article>',
    "unclosed": f"<header>{LINKS}<main></span></div><H1>{BLOCKS[0]}</H1>{BODY.replace('</p>', '<b><br>')}",
}


def extract_blocks(page: str) -> list[str]:
    return [line.text for line in extract_article_lines(extract_lines(page))]


def test_page_articles_extracts_article_element_text(spark, corpus_dir):
    expected = []
    for page in read_parquet_rows(corpus_dir, "pages"):
        parts = re.split(
            r"</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(page_articles(spark, corpus_dir).collect()) == sorted(expected)


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("gap", ["", "\n\n    "], ids=["minified", "indented"])
def test_extracts_article_from_each_layout(layout, gap):
    page = f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_blocks(page.replace("><", f">{gap}<")) == BLOCKS


def reference_line_blocks(page: str) -> list[str]:
    """Return the lines of the region with the most text.

    Removes links, puts each block tag on its own line, and splits regions at three blank lines.
    """
    formatted_html = re.sub(
        "</?(div|p|li)>", "\n\\g<0>\n", re.sub("<a .*?</a>", "", page)
    ).replace("\n\n", "\n")
    regions = (
        list(filter(None, region.split("\n")))
        for region in re.sub("<[^>]*>", "", formatted_html).split("\n" * 4)
    )
    return max(regions, key=lambda region: sum(map(len, region)))


@pytest.mark.parametrize("seed", range(20))
def test_extraction_uses_text_density_without_semantic_hints(seed):
    rng = random.Random(seed)
    sections = (
        [
            generate_text(rng.random(), rng.randint(5, 90))
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(4)
    )
    parts = [
        *(f"<p>{'</p><p>'.join(section)}</p>" for section in sections),
        LINKS,
        LINKS,
    ]
    page = "".join(f"<div><div>{part}</div></div>" for part in rng.sample(parts, 6))
    assert (
        extract_blocks(page)
        == reference_line_blocks(page)
        != [line.text for line in extract_lines(page) if line.length]
    )


def test_text_regions_split_at_fully_blank_windows():
    lines = [Line(str(length), length) for length in (5, 0, 0, 90, 20, 0, 0, 0, 7)]
    assert [(region.length, region.peak) for region in find_text_regions(lines, 3)] == [
        (115, 110),
        (7, 7),
    ]


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F600; &amp;amp;\n\t x&nbsp;y</p>",
            ["a&b <i> é😀 &amp; x y"],
        ),
        (
            '<p>un<b>broken</b>, <a href="/" title="a > b">linked</a> text</p>',
            ["unbroken, linked text"],
        ),
        (
            '<p>a<script>"</p><p>no"</script><style>p{}</style><!-- <p>no -->b</p>',
            ["ab"],
        ),
        ("<div>one<br>line<br> <br/>two</div>", ["one line", "two"]),
        ('<pre>x = 1 <span class="comment"># why</span></pre>', ["x = 1 # why"]),
        ("1 < 2 and 3 > 2", ["1 < 2 and 3 > 2"]),
        ("<p>kept</p><!-- never closed <p>no", ["kept"]),
        (f"<p>&#{'9' * 5000};</p>", ["\ufffd"]),
        ("<div><p>first</p></div><div><div><p>equal</p></div></div>", ["first"]),
        (
            '<p>The <span class="search-highlight">vaccine</span> is not safe.</p>',
            ["The vaccine is not safe."],
        ),
        (
            "<p>a<p>See <a href>the full report on water</a> now.<p>b",
            ["a", "See the full report on water now.", "b"],
        ),
        (
            "<p>a<h2><a href=#b>Linked</a></h2><p>b<p><a href=/>Source</a><p>c",
            ["a", "Linked", "b", "Source", "c"],
        ),
        (
            f"<article><p>a{'<li><a href=/>ref</a>' * 4}<p>b<p><a href=/>c</a></article>",
            ["a", *["ref"] * 4, "b", "c"],
        ),
        ("<p>a<script src=https://x.org/a/>var secret = 1;</script>b</p>", ["ab"]),
        ('<script src="a"/><p>kept</p><script>no</script>', ["kept"]),
        (
            f'<div class="ad">{COMMENT}</div><article></article><footer>{NOTE}</footer>',
            [],
        ),
        ("<header><h1>Site</h1><p>Its motto</p></header><article></article>", []),
        ('<div class="x-ad">' * 400 + "<article>deep</article>", ["deep"]),
        (f"<nav>menu</nav>{LINKS}", []),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extraction_handles_markup_edge_cases(page, blocks):
    assert extract_blocks(page) == blocks


def test_page_articles_handles_edge_case_pages(spark, tmp_path):
    nested_html = "<div>" * 30_000 + "<p><b>deep" * 30_000 + "</i>" * 30_000
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", "<p>😀</p>"),
        (2, "u", "<p>😀</p>"),
        (3, "u", nested_html),
    ]
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )
    pages_df.selectExpr("*", "1 AS text", "'x' AS n_chars").write.parquet(
        f"{tmp_path}/odd/pages.parquet"
    )
    pages_df.limit(0).write.parquet(f"{tmp_path}/empty/pages.parquet")
    nested_text = "\n\n".join(["deep"] * 30_000)
    expected = [
        (None, None, "", 0),
        (1, "u", "", 0),
        (2, "u", "😀", 1),
        (2, "u", "😀", 1),
        (3, "u", nested_text, len(nested_text)),
    ]
    assert (
        page_articles(spark, f"{tmp_path}/odd").orderBy("page_id").collect() == expected
    )
    assert page_articles(spark, f"{tmp_path}/empty").collect() == []


def test_cli_writes_query_result(spark, corpus_dir, tmp_path):
    main(["page_articles", corpus_dir, str(tmp_path)])
    assert read_table(spark, f"{tmp_path}/page_articles").count() == len(
        read_parquet_rows(corpus_dir, "pages")
    )
