"""Tests for main-text extraction. All sites and pages are synthetic."""

import math
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from factorloom.llm import dom, jobs, site_style
from factorloom.llm.dom import parse
from tests.llm.corpora import make_random_text, unordered, with_conflicting_columns

MARKUP_FRAGMENTS = [
    "<p>",
    "</p>",
    "<div hidden>",
    "</div>",
    "<li>",
    "<script>",
    "<!--",
    "<![",
    "<a href>",
    "&#",
    "x ",
    "<",
]
# Articles with a heading, a paragraph, a sub-heading and another paragraph, in markup that resembles boilerplate.
MISLEADING_TEMPLATES = [
    '<div class="content has-sidebar"><article><h2>{0}</h2><p>{1}<h3>{2}</h3><p>{3}</article><aside>{4}</aside></div>',
    '<div class="layout-sidebar"><div><h2>{0}</h2><p>{1}<h3>{2}</h3><p>{3}</div><div id=sidebar><h4>{4}</h4>{4}</div>',
    '<article class="post category-social-media tag-cookies"><h2>{0}</h2><p>{1}<h3>{2}</h3><p>{3}</article>',
    "<form><nav>{4}</nav><div><h2>{0}</h2><p>{1}<h3>{2}</h3><p>{3}</div><div class=ad>{4}</div></form>",
    *(
        f'<article><h1>{{0}}</h1><p>{{1}}<section id="{section_id}"><h2>{{2}}</h2><p>{{3}}</section></article>'
        for section_id in (
            "related-work",
            "market-share",
            "social-history",
            "ad-hoc-networks",
        )
    ),
    '<article><h1>{0}</h1><p>{1}<h2 class="anchored"><a href="#more">{2}</a></h2><p>{3}</article>',
    '<article><h1>{0}</h1><p>{1}<h2>{2}</h2><p>{3}<div id="disqus_thread"><h3>{4}</h3><p>{4}{4}{4}</div></article>',
    '<article><h1>{0}</h1><div class="share-box">Share {2}</div><p>{1}<h2>{2}</h2><p>{3}</article>',
]


def extract_without_site_style(html):
    return site_style.extract_page_text(parse(html), 0, {}, 0.75)


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    )


def article(page_number):
    return [
        make_random_text(("title", page_number), 5),
        *(make_random_text((page_number, n), 30) for n in range(1 + page_number % 3)),
        "Thank you.",
    ]


def make_non_semantic_page(page_number, blocks):
    """Build a page with no semantic markup to identify the article."""
    paragraphs = "".join(f"<p>{block}" for block in blocks[1:])
    return f"""
        <div class=a1>Welcome to the site, visitor {page_number}</div>
        <div class=b2><h2>{blocks[0]}</h2><div class=c3>{make_random_text(("advert", page_number % 3), 12)}</div>{paragraphs}</div>
        <div class=d4><p>{make_random_text("terms", 150)}</p><p>Page {page_number}</p></div>"""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a &amp;\n b&#33;&nbsp;<b>c</b>d<p>e<br>f", "a & b! cd\ne\nf"),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c --><p>a<span hidden>b</span>c",
            "ac",
        ),
        ("<p hidden>a<p>b<button>c</button>", "b"),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>a</p><footer>f</footer>",
            "T\na",
        ),
        (
            "<main><h1>T</h1><ul><li>a<li><a href=x>b</a></ul><table><tr><td>c<td>d</table></main>e",
            "T\na\nb\nc\nd",
        ),
        (
            "<div><p>short</div><div id=userComments><article><p>a much longer remark</article></div>",
            "short",
        ),
        (
            "<form><div class='has-sidebar'><h1>Title</h1><p>text</p><form>Search</form></div></form>",
            "Title\ntext",
        ),
        (
            "<ul><li><a href=a>Home</a><li><a href=b>About</a></ul><div><p>text</div>",
            "text",
        ),
        (
            "<div><h1>T</h1><p>the article</div><div><div>a remark</div><div>a reply</div></div>",
            "T\nthe article",
        ),
        (
            "<section><h1>T</h1><p>first part</section><section><p>more</section>",
            "T\nfirst part\nmore",
        ),
        (
            "<nav>menu</nav><div class=ad>buy</div><article></article><footer>end</footer>",
            "",
        ),
        ("just <![odd]> text", "just text"),
        ("<P Title='a>b'>1 < 2 <img alt=\"<p>\">and 3 > 2</P >", "1 < 2 and 3 > 2"),
        ("<p>a<svg/>b<script src='x'/>c<SCRIPT>if (a<b) '<!--'</Script >d", "abcd"),
        ("<p>a<!-->b<!-- <p>c --!>d<?e f?>g<!-- left open <p>h", "abdg"),
        ("<p>a&#9;b\N{IDEOGRAPHIC SPACE}c  d<p>e<span class='cut", "a b c d\ne"),
        ("<div><a href=/home/>Home</a></div><div><p>text</div>", "text"),
        pytest.param(
            "&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}", id="endless"
        ),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
    ],
)
def test_extracts_single_page_using_markup_heuristics(html, text):
    assert extract_without_site_style(html) == text


@pytest.mark.parametrize("opener", ["<a ", "<!--", '<a b="', "<a b= ", "<script>"])
def test_parses_long_unclosed_markup_in_one_pass(opener):
    assert extract_without_site_style("<p>text" + opener * 200_000) == "text"


def test_parser_pickles_by_value_for_executors_without_the_library():
    cloudpickle.register_pickle_by_value(dom)
    try:
        unpickled_parse = cloudpickle.loads(cloudpickle.dumps(parse))
    finally:
        cloudpickle.unregister_pickle_by_value(dom)
    assert [
        block.text for block in unpickled_parse("<div class=new><p>a &amp; b").blocks
    ] == ["a & b"]


@settings(max_examples=300)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_normalises_whitespace_for_arbitrary_markup(html):
    assert all(
        line == " ".join(line.split())
        for line in extract_without_site_style(html).split("\n")
    )


def test_style_tree_removes_site_boilerplate(spark):
    cases = [
        (
            n,
            f"https://one.example:80/{n}",
            make_non_semantic_page(n, article(n)),
            article(n),
        )
        for n in range(20)
    ]
    cases += [
        (
            100 + n,
            f"http://ONE.example/copy{n}",
            make_non_semantic_page(n, article(0)),
            article(0),
        )
        for n in range(15)
    ]
    long_article = [make_random_text(("long", n), 50) for n in range(4000)]
    cases += [
        (
            None,
            "//one.example/long",
            make_non_semantic_page(1, long_article),
            long_article,
        ),
        cases[0],
    ]
    cases += [
        (n, "https://twins.example", f"<nav>{n}</nav><p>same", ["same"])
        for n in range(2)
    ]
    cases += [
        (7, None, "<p>no host", ["no host"]),
        (8, "https://one.example/8", None, []),
        (None, None, "", []),
    ]
    pages_df = pages(spark, [case[:3] for case in cases])
    expected = [
        (*case[:2], "\n".join(case[3]), len("\n".join(case[3]))) for case in cases
    ]
    assert unordered(site_style.extract_main_text(pages_df).collect()) == unordered(
        expected
    )
    assert make_random_text("terms", 150) in extract_without_site_style(cases[0][2])


def test_preserves_articles_in_misleading_markup_with_and_without_style_tree(spark):
    rows, expected = [], []
    for host, template in enumerate(MISLEADING_TEMPLATES):
        for page_number in range(20):
            blocks = [
                make_random_text((host, page_number, index), word_count)
                for index, word_count in enumerate([4, 40, 3, 12, 25])
            ]
            rows.append(
                (
                    len(rows),
                    f"https://{host}.example/{page_number}",
                    template.format(*blocks),
                )
            )
            expected.append("\n".join(blocks[:4]))
    assert [extract_without_site_style(html) for *_, html in rows] == expected
    assert [
        row.text
        for row in sorted(site_style.extract_main_text(pages(spark, rows)).collect())
    ] == expected


def test_style_tree_resolves_ambiguous_class_names(spark):
    def make_page(seed, notice):
        return f"<article><h1>{make_random_text(seed, 4)}</h1><p>{make_random_text(-seed, 90)}<div class=notice>{notice}</div></article>"

    unique_notice_rows = [
        (n, "https://own.example", make_page(n, make_random_text(("notice", n), 50)))
        for n in range(1, 9)
    ]
    repeated_notice_rows = [
        (n, "https://repeated.example", make_page(n, make_random_text("notice", 50)))
        for n in range(9, 17)
    ]
    actual = sorted(
        site_style.extract_main_text(
            pages(spark, unique_notice_rows + repeated_notice_rows)
        ).collect()
    )
    assert [row.text.count("\n") for row in actual] == [2] * 8 + [1] * 8


def test_selects_first_branch_as_main_content_on_tie():
    assert (
        extract_without_site_style(
            "<article class=a><p>one</article><article class=b><p>two</article>"
        )
        == "one"
    )


def test_importance_scores_match_reference_style_tree(spark):
    html_pages = [
        make_non_semantic_page(n, article(n)) + "<div class=e5>Sale</div>" * (n % 3)
        for n in range(12)
    ]
    style_counts = defaultdict(Counter)
    line_lengths = defaultdict(lambda: defaultdict(list))
    for page in map(parse, html_pages):
        paths = [()]
        for branch in page.branches[1:]:
            prefix = (*paths[branch.parent], branch.label)
            paths.append((*prefix, sum(path[:-1] == prefix for path in paths)))
        for path, branch in zip(paths, page.branches):
            style_counts[path][tuple(branch.style)] += 1
        for block in page.blocks:
            line_lengths[paths[block.branch]][re.sub(r"\d+", "0", block.text)].append(
                len(block.text)
            )
    expected = []
    for path, counts in style_counts.items():
        n, length_groups = counts.total(), line_lengths[path].values()
        style_entropy = sum(
            count / n * math.log(n / count, n) for count in counts.values()
        )
        content_entropy = sum(
            sum(lengths) * math.log(len(lengths), n) for lengths in length_groups
        ) / max(sum(map(sum, length_groups)), 1)
        expected.append((n, round(style_entropy, 6), round(1 - content_entropy, 6)))
    tree_df = site_style.build_style_tree(
        pages(
            spark, [(n, "http://a.example", html) for n, html in enumerate(html_pages)]
        )
    )
    assert sorted(row[1:] for row in tree_df.collect()) == sorted(expected)


def test_job_extracts_article_element_from_every_sample_page(spark, medium_market):
    pages_pdf = pd.read_parquet(f"{medium_market}/pages.parquet").sort_values("page_id")
    articles = (
        parse(re.search("<article>.*</article>", html, re.DOTALL)[0])
        for html in pages_pdf.html
    )
    expected = ["\n".join(block.text for block in page.blocks) for page in articles]
    assert [
        row.text for row in sorted(jobs.main_texts(spark, medium_market).collect())
    ] == expected


def test_importance_entropy_uses_page_count_as_log_base(spark):
    bodies = ["<p>aa", "<p>aa<p>bb", "<p>cc", "<p>dd<p>ee"]
    tree_df = site_style.build_style_tree(
        pages(spark, [(n, "http://a.example", body) for n, body in enumerate(bodies)])
    )
    assert [row[1:] for row in tree_df.collect()] == [
        pytest.approx((4, 0.5, 1 - 0.5 * 4 / 12), abs=1e-6)
    ]


def test_empty_input_returns_no_rows(spark):
    assert site_style.extract_main_text(pages(spark, [])).collect() == []
