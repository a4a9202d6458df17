"""Tests for main text extraction and wrapper induction. All pages, comments and hosts are synthetic."""

import html
import pickle
import random
import re
import time
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from headworks.llm import queries
from headworks.llm.main_text import extract_main_text, infer_wrappers, main_text
from headworks.llm.markup import Page
from headworks.llm.wrappers import format_expression, build_page_expression, merge
from headworks.operators import joins
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    sort_rows,
    prose,
    collect_sorted_rows,
)
from tests.support import SMALL, create_df

LAYOUTS = {
    "semantic": """<header><h1>The Site</h1>{menu}</header><main><article><header><h1>{title}</h1></header>{body}
        <div class="share-bar">{noise}</div><section id="comments">{comments}</section></article></main>
        <aside>{noise}</aside><footer>{notice}</footer>""",
    "named classes": """<form id="page"><div class="layout has-sidebar"><div class="topNav">{menu}</div>
        <div class="cookie-banner">{notice}</div><div class="post post-{number}"><h1>{title}</h1>
        <div class="entry">{body}<div class="ad-slot">{noise}</div></div></div>
        <div class="comment-list">{comments}</div><div id="sidebar"><p>{noise}</p></div></div></form>""",
    "meaningless classes": """<div class="q">{menu}</div><div class="z"><p>{notice}</p></div><div class="k">
        <h1>{title}</h1><div class="v">Follow us for more</div><div class="j">{body}</div></div>
        <div class="x">{comments}</div><div class="w">{noise}</div>""",
    "no classes": """<div>{menu}</div><div><p>{notice}</p></div><div><h2>{title}</h2>{body}</div><div>{noise}</div>""",
    "table": """<table><tr><td colspan=2>{notice}<tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td>{noise}</table>""",
    "title apart": """<h1>{title}</h1><div class="a">{menu}</div><div class="b">{body}</div>
        <div class="c">{noise}</div>""",
}


def make_line(seed: int, n_words: int) -> str:
    return " ".join(prose(seed, n_words).split())


def make_page_and_article(layout: str, seed: int) -> tuple[str, str]:
    title = make_line(seed, 5)
    blocks = [make_line(100 * seed + i, 25) for i in range(1 + seed % 5)]
    block_templates = [
        "<p>{}</p>",
        "<p>{}",
        "<ul><li>{}</ul>",
        "<h3>{}</h3>",
        "<blockquote><p>{}</p></blockquote>",
    ]
    comment_template = '<div class="r"><div class="n">{}</div><p>{}</p></div>'
    sections = {
        "body": "".join(
            block_templates[i * seed % 5].format(block)
            for i, block in enumerate(blocks)
        ),
        "menu": "<ul>"
        + "".join(f'<li><a href="/{i}">{make_line(seed + i, 2)}</a>' for i in range(5))
        + "</ul>",
        "comments": "".join(
            comment_template.format(make_line(i, 2), make_line(seed - i, 40))
            for i in range(seed % 4)
        ),
    }
    page = LAYOUTS[layout].format(
        number=seed,
        title=title,
        notice=make_line(0, 90),
        noise=make_line(-seed, 9),
        **sections,
    )
    return page, "\n".join([title, *blocks])


def induce_wrapper(*pages: str):
    return reduce(merge, (build_page_expression(Page(page).root) for page in pages))


def make_pages_df(spark, rows):
    pages_df = create_df(spark, "page_id bigint, url string, html string", rows)
    return pages_df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in ("text", "group", *CONFLICTING_COLUMN_NAMES)
        ),
    )


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        (
            ["<div>Hi</div><td>a</td>", "<div>Hi</div><td>b</td>"],
            "<div>#constant</div><td>#text</td>",
        ),
        (
            ["<div>a</div>", "<nav>x</nav><div>b</div>"],
            "(<nav!>#constant</nav>)?<div>#text</div>",
        ),
        (["<div>a</div>", "<div>b</div><div>c</div>"], "(<div>#text</div>)+"),
        (
            ["<th>k<td>1", "<th>k<td>2<th>k<td>3", "<th>k<td>4"],
            "(<th>#constant</th><td>#text</td>)+",
        ),
        (
            ["<tr><td>1</tr>", "<tr><td>2<td>3</tr><tr><td>4</tr>"],
            "(<tr>(<td>#text</td>)+</tr>)+",
        ),
    ],
)
def test_mismatches_become_slots_optional_groups_and_repeated_groups(pages, expected):
    assert (
        re.sub(r"\((#\w+)\)\+", r"\1", format_expression(induce_wrapper(*pages)))
        == f"<html>{expected}</html>"
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_seen_and_unseen_pages(layout):
    pages, articles = zip(
        *(make_page_and_article(layout, seed) for seed in range(1, 21))
    )
    wrapper = induce_wrapper(*pages[:8])
    assert tuple(main_text(page, wrapper) for page in pages) == articles


def test_wrapper_is_required_to_distinguish_long_notice_from_short_article():
    pages, articles = zip(
        *(make_page_and_article("no classes", seed) for seed in (5, 10))
    )
    assert (
        main_text(pages[0])
        != articles[0]
        == main_text(pages[0], induce_wrapper(*pages))
    )


@pytest.mark.parametrize("layout", ["semantic", "named classes"])
def test_extracts_article_from_single_page_and_duplicate_pages(layout):
    page, article = make_page_and_article(layout, 3)
    assert main_text(page) == main_text(page, induce_wrapper(*[page] * 5)) == article


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;amp;&nbsp;b\n &#x1F6B0; &lt;p&gt;</p><p> </p><P>c",
            "a &amp; b 🚰 <p>\nc",
        ),
        (
            '<p title="a>b">1 < 2, <b>bo</b>ld <a href=x>link</a><br>next',
            "1 < 2, bold link\nnext",
        ),
        (
            '<p>a<script>"</p>"</script><!-- <p>no --><span class="ad">b<span>u</span>y</span> b<style>p{}',
            "a b",
        ),
        ("</div>bare</p> text<div hidden>secret</div><p", "bare\ntext"),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        (
            "<article><h1>T</h1><section><p>a</p></section><table><tr><td>b<td>c</table></article>",
            "T\na\nb\nc",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        (
            '<div><button>Menu</div><p>a <svg/>b <select><option>no</select>c<script id="<">no</script>',
            "a b c",
        ),
        ("<p>&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
        (
            '<div class="post-body ads-enabled">a</div><div class="post comment">no</div>',
            "a",
        ),
        (
            '<div><div class="part"><p>first</div><div class="part"><p>second</div></div><div>x</div>',
            "first\nsecond",
        ),
    ],
    ids=range(11),
)
def test_markup_is_repaired_decoded_and_stripped(markup, text):
    assert main_text(markup) == text


@pytest.mark.parametrize(
    ("insert", "blocks"),
    [
        ("<script src=/a/b/>no</script>", []),
        ("<script src='a'/>", []),
        ("<script data-note=it's>no</script>", []),
        ("<script>'<script>'</SCRIPT defer>", []),
        ("<!-->", []),
        ("<!-- no --!>", []),
        (
            '<div style="visibility: hidden">no</div><div STYLE="DISPLAY:NONE">no</div>',
            [],
        ),
        (
            "<button><div>no</div></button><video><p>no</p></video><svg><svg></svg><text>no</text></svg>",
            [],
        ),
        ("<p>&#" + "0" * 5000 + "65;", ["A"]),
        (
            '<p><code>x <span class="comment"># why</span></code><span class="comment">no</span>',
            ["x # why"],
        ),
        ('<h2 id="social-impact">Social impact</h2>', ["Social impact"]),
        ("<p>Seen <relative-time>today</relative-time> here</p>", ["Seen today here"]),
        ('<promo-box class="ad"><p>no</promo-box>', []),
        ("<header><h2>Part two</h2><p>By nobody</p></header>", ["Part two"]),
    ],
    ids=range(14),
)
def test_embedded_markup_does_not_leak_into_or_truncate_article(insert, blocks):
    text = main_text(
        f"<article><h1>Title</h1><p>before</p>{insert}<p>after</p></article>"
    )
    assert text.splitlines() == ["Title", "before", *blocks, "after"]


def make_irregular_html_rows(seed: int) -> str:
    return "".join(
        f'<div class="{css_class}">text</div>'
        for css_class in random.Random(seed).choices("wxyz", k=3000)
    )


ADVERSARIAL_PAGES = {
    "irregular lists": "".join(
        f'<aside class="list">{make_irregular_html_rows(seed)}</aside>'
        for seed in range(4)
    ),
    "many titles": "".join(
        f'<aside class="{"x".join(str(i))}"><h1>text</h1></aside>'
        for i in range(10_000)
    ),
    "unclosed controls": "<label>" * 200_000,
    "long class": '<nav class="' + "a" * 100_000 + '1a">text</nav>',
}


@pytest.mark.parametrize("kind", ADVERSARIAL_PAGES)
def test_adversarial_page_is_processed_within_time_limit(kind):
    start_time = time.process_time()
    assert (
        main_text(
            f"<article><h1>Title</h1><p>body</p></article>{ADVERSARIAL_PAGES[kind]}"
        )
        == "Title\nbody"
    )
    assert time.process_time() - start_time < 20


TAGS = [
    "div",
    "div class=a",
    "p",
    "li",
    "td",
    "h1",
    "article",
    "header",
    "form",
    "a href=x",
]
tag_soup = st.lists(
    st.sampled_from(
        [*(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")), *"xyz<&"]
    ),
    max_size=60,
)


@settings(max_examples=300, deadline=None)
@given(st.lists(tag_soup.map("".join), min_size=2, max_size=5))
def test_tag_soup_output_is_a_subsequence_of_page_blocks(pages):
    wrapper = induce_wrapper(*pages[1:])
    for page in pages:
        blocks = (block.text for block in Page(page).blocks)
        assert all(line in blocks for line in main_text(page, wrapper).splitlines())


@pytest.mark.parametrize(
    "max_broadcast_bytes", [0, 10**9], ids=["shuffled", "broadcast"]
)
def test_handles_multiple_hosts_and_edge_case_rows(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    long_article_lines = [make_line(seed, 10) for seed in range(5000)]
    rows = [
        (
            page_id,
            f"https://{'sS'[page_id % 2]}ite{site}.example:80/{page_id}",
            *make_page_and_article(layout, page_id),
        )
        for site, layout in enumerate(LAYOUTS)
        for page_id in range(1, 9)
    ]
    rows += [
        rows[0],
        (None, None, "<p>lost", "lost"),
        (90, "::", None, ""),
        (91, "http://site0.example", "", ""),
    ]
    rows.append(
        (
            92,
            "long.example/a",
            "<article><p>" + "<p>".join(long_article_lines),
            "\n".join(long_article_lines),
        )
    )
    pages_df = make_pages_df(spark, [row[:3] for row in rows])
    assert collect_sorted_rows(
        extract_main_text(pages_df, infer_wrappers(pages_df))
    ) == sort_rows((*row[:2], row[3]) for row in rows)


def test_wrapper_is_independent_of_partitioning_and_preserves_text_at_max_nodes(spark):
    samples = [make_page_and_article("named classes", seed) for seed in range(40)]
    pages_df = make_pages_df(
        spark,
        [
            (page_id, "http://a.example", page)
            for page_id, (page, _) in enumerate(samples)
        ],
    )
    single_partition, multi_partition = (
        pickle.loads(infer_wrappers(pages_df.repartition(n)).first().wrapper)
        for n in (1, 5)
    )
    assert single_partition == multi_partition
    extracted_df = extract_main_text(
        pages_df, infer_wrappers(pages_df, max_nodes=35)
    ).orderBy("page_id")
    assert [row.text for row in extracted_df.collect()] == [
        article for _, article in samples
    ]


def test_pages_exceeding_max_nodes_still_share_a_wrapper(spark):
    samples = [make_page_and_article("no classes", seed) for seed in range(1, 21)]
    pages_df = make_pages_df(
        spark,
        [
            (page_id, "http://a.example", page)
            for page_id, (page, _) in enumerate(samples)
        ],
    )
    extracted_df = extract_main_text(
        pages_df, infer_wrappers(pages_df, max_nodes=10)
    ).orderBy("page_id")
    assert [row.text for row in extracted_df.collect()] == [
        article for _, article in samples
    ]


@pytest.mark.parametrize(
    "max_broadcast_bytes", [0, 10**9], ids=["shuffled", "broadcast"]
)
def test_host_split_across_multiple_wrappers_preserves_char_counts(
    spark, monkeypatch, max_broadcast_bytes
):
    def count_chars(node) -> int:
        return node.slot.chars if node.slot else sum(map(count_chars, node.body))

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    samples = [
        (f'<div class="{prose(layout_id, 1, "jkqvwxz")}">{page}</div>', article)
        for layout_id in range(400)
        for page, article in (
            make_page_and_article("no classes", 5 * layout_id + offset)
            for offset in (5, 6, 7)
        )
    ]
    pages_df = make_pages_df(
        spark,
        [
            (page_id, "http://a.example", page)
            for page_id, (page, _) in enumerate(samples)
        ],
    )
    wrappers_df = infer_wrappers(pages_df)
    extracted = extract_main_text(pages_df, wrappers_df).orderBy("page_id").collect()
    assert sum(
        row.text == article
        for row, (_, article) in zip(extracted, samples, strict=True)
    ) == len(samples)
    stored_wrappers = [
        pickle.loads(row.wrapper) for row in wrappers_df.collect() if row.wrapper
    ]
    assert len(stored_wrappers) > 1 and sum(map(count_chars, stored_wrappers)) == sum(
        count_chars(induce_wrapper(page)) for page, _ in samples
    )


def test_empty_input_returns_no_rows(spark):
    pages_df = make_pages_df(spark, [])
    assert extract_main_text(pages_df, infer_wrappers(pages_df)).collect() == []


def test_extracted_text_matches_article_element_on_sample_pages(spark):
    source_df = queries.read_table(spark, SMALL, "pages")
    pages = (
        queries.wrapper_extraction(spark, SMALL).join(source_df, "page_id").collect()
    )
    assert len(pages) == 250
    for page in pages:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        assert page.text == "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert page.n_chars == len(page.text)
