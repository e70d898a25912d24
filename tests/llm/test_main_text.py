"""Tests that main text extraction recovers the exact article from templated pages.

All sites and their content are synthetic test data.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import collect_list, sort_array

from daybook.llm.jobs import page_main_texts
from daybook.llm.main_text import _PageTree, extract_main_text
from daybook.llm.page_outline import CLOSE, TEXT, outline
from daybook.llm.site_templates import (
    _distinct_outlines,
    _frequent_classes,
    infer_templates,
    build_layout_templates,
)
from tests.llm.support import (
    generate_words,
    read_sample_rows,
    table,
    text,
    with_extra_columns,
)
from tests.support.compare import assert_rows, collect_rows, sample_dir

PAGES_SCHEMA = "page_id long, url string, html string"
MENU = "".join(f'<li><a href="/{word}">{word}</a>' for word in generate_words(1, 8))
BOILERPLATE = text(generate_words(2, 300))
TAGS = "<p> </p> <div> </div> <nav> <li> <td> <h1> <main> <article> </article> <svg> <!-- <script>"

LAYOUTS = {
    "semantic": (
        "<header><h1>Daily Site</h1></header><nav><ul>{menu}</ul></nav><main><article><header>"
        "<h1>{title}</h1></header>{body}<div class='ad-slot'>{advert}</div><footer>Filed</footer>"
        "</article><section id=comments><article><p>{comment}</article></section></main>"
        "<aside>{advert}</aside><form><label>Mail</label><input></form><footer>{small}</footer>"
    ),
    "named": (
        "<form><div class='page has-sidebar'><div id=cookieNotice>{small}</div><div class=post>"
        "<div class=post-header><h1>{title}</h1></div><div class=text>{body}</div></div>"
        "<div class=sidebar><p>{advert}</div><div class=comment>{comment}</div></div></form>"
    ),
    "unnamed": (
        "<div class=x1><ul>{menu}</ul></div><div class=x2><h3>{title}</h3>{body}<div class=x3>"
        "Please support us</div><ul>{menu}</ul></div><div class=x4>{advert}</div>"
        "<div class=x5><p>{small}</p></div>"
    ),
    "table": (
        "<table><tr><td class=l><ul>{menu}</ul><td class=m><h1>{title}</h1>{body}"
        "<td class=r>{advert}<tr><td colspan=3>{small}</table>"
    ),
}


def generate_page(layout, seed):
    title, *paragraphs = (
        text(generate_words(100 * seed + n, 8 + 20 * n)) for n in range(3 + seed % 3)
    )
    body_html = LAYOUTS[layout].format(
        menu=MENU,
        small=BOILERPLATE,
        title=title,
        body="".join(f"\n  <p>{paragraph}</p>" for paragraph in paragraphs),
        advert=text(generate_words(-seed, 12)),
        comment=text(generate_words(seed + 5000, 400)),
    )
    page = f"<!DOCTYPE html><html><head><title>{title}</title></head><body>{body_html}</body></html>"
    return page, "\n\n".join([title, *paragraphs])


def extract_single_page(page):
    return _PageTree(outline(page), {}).article()


def test_extracts_articles_from_every_layout(spark):
    cases = [
        (layout, *generate_page(layout, seed))
        for layout in LAYOUTS
        for seed in range(1, 7)
    ]
    empty_fields = dict.fromkeys(("title", "body", "advert"), "")
    cases.append(
        (
            "table",
            LAYOUTS["table"].format(menu=MENU, small=BOILERPLATE, **empty_fields),
            "",
        )
    )
    rows = [
        (n, f"https://{layout}.example/{n}", page)
        for n, (layout, page, _) in enumerate(cases)
    ]
    result_df = extract_main_text(table(spark, PAGES_SCHEMA, rows).repartition(3))
    assert_rows(
        result_df.select("page_id", "text"),
        [(n, case[2]) for n, case in enumerate(cases)],
    )


# Pairs of (trailing article markup, text blocks expected to be extracted from it).
ENDINGS = [
    (
        "<p>It closed at <span class=share-price>{own}</span> today.",
        ["It closed at {own} today."],
    ),
    (
        "<section id=related-work><h2>On {own}</h2><p>{own}</section>",
        ["On {own}", "{own}"],
    ),
    ("<pre>x = 1 <span class=hljs-comment># {own}</span></pre>", ["x = 1 # {own}"]),
    (
        "<ul><li><a href=a>A {own}</a><li><a href=b>B {own}</a></ul>",
        ["A {own}", "B {own}"],
    ),
    ("<div class=more><h2>On {own}</h2><p>{own}</div>", ["On {own}", "{own}"]),
    (
        "<div class=rest><p>1 {own}<p>2 {own}<p>3 {own}</div>",
        ["1 {own}", "2 {own}", "3 {own}"],
    ),
    ("<div class=wide><table><tr><td>{own}</table></div>", ["{own}"]),
    ("<div class=talk><p>{own}</div>", []),
    (
        "<div class=talk><h3>3 comments</h3>"
        + "<div class=c><p>{own}</div>" * 3
        + "</div>",
        [],
    ),
    (
        "<ul class=related-teasers><li><a href=a>A {own}</a><li><a href=b>B {own}</a></ul>",
        [],
    ),
    ("<p class=share-bar>Share {own}", []),
]


def test_template_identifies_boilerplate_inside_articles(spark):
    rows, expected = [], []
    authors_note = ("<p class=notice>{own}", ["{own}"])
    for site, seed in product(range(len(ENDINGS)), range(6)):
        title, unique_text, *body = (
            text(generate_words(100 * seed + size, size)) for size in (5, 4, 40, 50)
        )
        ending, blocks = ENDINGS[site] if seed else authors_note
        inner_html = f"<h1>{title}</h1><p>{body[0]}<p>{body[1]}</p>{ending.format(own=unique_text)}"
        rows.append(
            (
                len(rows),
                f"//{site}.example",
                f"<ul>{MENU}</ul><article>{inner_html}</article>",
            )
        )
        expected.append("\n\n".join([title, *body, *blocks]).format(own=unique_text))
    result_df = extract_main_text(table(spark, PAGES_SCHEMA, rows))
    assert_rows(result_df.select("page_id", "text"), enumerate(expected))


def test_refetched_article_is_not_treated_as_boilerplate(spark):
    body = [text(generate_words(seed, 40)) for seed in (1, 2)]
    page = "<div class=a><p>{}<p>{}</div><div class=b>Fetched at 10:0{}</div>"
    rows = [(minute, "//site.example", page.format(*body, minute)) for minute in (0, 5)]
    result_df = extract_main_text(table(spark, PAGES_SCHEMA, rows))
    assert_rows(result_df.select("text"), [("\n\n".join(body),)] * 2)


def test_equivalence_classes_match_reference_occurrence_vectors(spark):
    cases = [generate_page(layout, seed) for layout in LAYOUTS for seed in range(1, 6)]
    pages = [[entry.token for entry in outline(page)] for page, _ in cases]
    tags = {
        entry.token
        for page, _ in cases
        for entry in outline(page)
        if entry.kind != TEXT
    }
    tokens_by_vector = defaultdict(list)
    for token in sorted(set().union(*pages)):
        tokens_by_vector[tuple(page.count(token) for page in pages)].append(token)
    expected = [
        (tokens,)
        for vector, tokens in tokens_by_vector.items()
        if sum(map(bool, vector)) >= 2
        and len(tokens) > 1
        and not tags.isdisjoint(tokens)
    ]
    classes_df = _frequent_classes(
        _distinct_outlines(make_single_host_df(spark, cases)), 2
    )
    result_df = classes_df.groupBy("class_id").agg(sort_array(collect_list("token")))
    assert_rows(result_df.drop("class_id"), expected)


def generate_section_page(section, seed):
    page, article = generate_page("unnamed", seed)
    return page.replace("class=x", f"class=s{section}x"), article


def make_single_host_df(spark, cases):
    rows = [(n, f"https://site.example/{n}", page) for n, (page, _) in enumerate(cases)]
    return table(spark, PAGES_SCHEMA, rows)


@pytest.mark.parametrize(
    "sizes", [[100, 6], [6] * 6], ids=["small section", "six layouts"]
)
def test_infers_layout_template_regardless_of_share_of_host_pages(spark, sizes):
    sections = [section for section, size in enumerate(sizes) for _ in range(size)]
    cases = [
        generate_section_page(section, seed) for seed, section in enumerate(sections, 1)
    ]
    result_df = extract_main_text(make_single_host_df(spark, cases))
    assert_rows(
        result_df.select("page_id", "text"),
        [(n, case[1]) for n, case in enumerate(cases)],
    )


def test_unseen_page_gets_only_matching_subset_of_large_template(spark):
    training_df = make_single_host_df(
        spark, [generate_section_page(seed // 6, seed) for seed in range(6, 186)]
    )
    templates_df, (page, article) = infer_templates(training_df), generate_section_page(
        7, 500
    )
    unseen_df = make_single_host_df(spark, [(page, article)])
    (layout_row,) = build_layout_templates(unseen_df, templates_df).collect()
    assert len(json.loads(layout_row.template)) <= len(outline(page))
    assert_rows(extract_main_text(unseen_df, templates_df).select("text"), [(article,)])


def test_duplicated_article_with_rare_tag_is_not_treated_as_boilerplate(spark):
    cases = [generate_page("unnamed", seed) for seed in range(1, 31)]
    page, article = generate_page("unnamed", 40)
    page = page.replace(
        "<div class=x3>", "<blockquote>Quoted</blockquote><div class=x3>"
    )
    cases += [
        (page.replace("x4>", f"x4>Offer {n} "), f"{article}\n\nQuoted")
        for n in range(3)
    ]
    result_df = extract_main_text(make_single_host_df(spark, cases))
    assert_rows(
        result_df.select("page_id", "text"),
        [(n, case[1]) for n, case in enumerate(cases)],
    )


def test_unnamed_layout_returns_boilerplate_without_template():
    assert extract_single_page(generate_page("unnamed", 3)[0]) == [BOILERPLATE]


def test_template_nests_classes_and_excludes_inconsistently_ordered_ones(spark):
    def build_page(index):
        sale_section = "<section><h2>Sale</h2></section>" * (index % 2)
        swapped = ["<h3>Left</h3>", "<h4>Right</h4>"][:: 1 if index else -1] * (
            index < 2
        )
        return f"<div><h1>Story {index}</h1>{sale_section}{''.join(swapped)}<address>Us</address></div>"

    rows = [
        (index, "http://WWW.site.example:80/a", build_page(index % 6))
        for index in range(12)
    ]
    template = {
        row.token: row
        for row in infer_templates(table(spark, PAGES_SCHEMA, rows)).collect()
    }
    blocks = {
        entry.text: template.get(entry.token)
        for entry in outline(build_page(1))
        if entry.text
    }
    assert [block_text for block_text, row in blocks.items() if row] == ["Sale", "Us"]
    assert {row.host for row in template.values()} == {"www.site.example"}
    assert (blocks["Us"].pages, blocks["Sale"].pages) == (6, 3)
    assert (blocks["Us"].parent_class, blocks["Sale"].parent_class) == (
        None,
        blocks["Us"].class_id,
    )


def test_class_surrounding_more_frequent_class_is_split_and_retained(spark):
    def build_page(index):
        top, bottom = (
            f"<section class={word}>{word}</section>" * (index > 0) for word in "TB"
        )
        return f"{top}<div>Story {index}</div>{bottom}"

    rows = [(index, "http://site.example", build_page(index)) for index in range(4)]
    template = {
        row.token for row in infer_templates(table(spark, PAGES_SCHEMA, rows)).collect()
    }
    assert (
        "".join(
            entry.text for entry in outline(build_page(1)) if entry.token in template
        )
        == "TB"
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a &amp;lt; b&#33; &eacute;\n\t<b>bo</b>ld<br>line",
            ["a &lt; b! é bold line"],
        ),
        ("<P>one<p title='a>b'>two<!-- <p>no --></P>1 < 2", ["one", "two", "1 < 2"]),
        (
            "<script>'</p><p>x'</script><style>p{}</style><p>a<noscript>b</noscript>",
            ["a"],
        ),
        (
            "<p>a<span class=ad>b<span>c</span>d</span> e<button>f</button><p hidden>g",
            ["abcd e"],
        ),
        ("<div>a<ul><li>b<ol><li>c</ol><li>d</ul>e</div>", ["a", "b", "c", "d", "e"]),
        (
            "<article><p><a href=x>all link</a><p>plain<p>cut <a hr",
            ["all link", "plain", "cut"],
        ),
        (
            "<h1>T</h1><div><section><p>one one</section><section><p>2",
            ["T", "one one", "2"],
        ),
        ("<h2 id=social-life>Social life</h2><p>text", ["Social life", "text"]),
        ("<nav>only a menu</nav>", []),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(10),
)
def test_parses_malformed_html_like_a_browser(page, blocks):
    assert extract_single_page(page) == blocks


@pytest.mark.parametrize(
    "page",
    [
        "<div><a href=a>Home</a> | <a href=b>News</a></div><h1>{}</h1><p>{}<p>{}",
        "<div class=k><h1>{}</h1><p>{}<p>{}</div><div class=q>{comment}{comment}{comment}</div>",
        "<div role=main><div><h1>{}</h1><p>{}<p>{}</div></div>{comment}",
        "<table><tr><td><a href=a>Home</a><td><b>{}</b><br><br>{}<br> <br>{}<td>Advert</table>",
        "<div><h1>{}</h1><p>{}<p>{}</div><div><article><h3>Next</h3><p>Teaser</article></div>",
        "<div><h2>{}</h2><div class=a><p>{}</div><div class=ad>x</div><div class=b><p>{}</div>",
    ],
    ids=[
        "link bar",
        "unnamed comments",
        "role",
        "line breaks",
        "teaser",
        "split by an advert",
    ],
)
def test_extracts_article_from_single_page(page):
    blocks = ["Title", text(generate_words(1, 60)), text(generate_words(2, 20))]
    comment = f"<div class=c><p>{text(generate_words(3, 150))}</div>"
    assert extract_single_page(page.format(*blocks, comment=comment)) == blocks


@settings(max_examples=500)
@given(st.lists(st.sampled_from([*"<>/='\" a&;", *TAGS.split()])))
def test_outline_is_balanced_for_arbitrary_markup(fragments):
    kinds = [entry.kind for entry in outline("".join(fragments)) if entry.kind != TEXT]
    assert 2 * kinds.count(CLOSE) == len(kinds)
    assert all(extract_single_page("".join(fragments)))


def test_handles_duplicates_recurring_sentences_and_edge_case_rows(spark):
    page, article = generate_page("semantic", 1)
    cases = [(n, "http://copies.example/", page, article) for n in (1, 1, 2, 3, None)]
    cases += [
        (
            n,
            "http://sign.example/",
            f"<div><p>Story {n}<p>Yours</div>",
            f"Story {n}\n\nYours",
        )
        for n in range(10, 16)
    ]
    cases += [
        (20, None, page, article),
        (21, "no url", None, ""),
        (22, "http://a.example", "", ""),
    ]
    cases += [
        (23, "http://a.example", "<p>long</p>" * 50_000, "\n\n".join(["long"] * 50_000))
    ]
    rows = [case[:3] for case in cases]
    pages_df = with_extra_columns(
        table(spark, PAGES_SCHEMA, rows), "host", "template", "text"
    )
    assert_rows(extract_main_text(pages_df), [(*case[:2], case[3]) for case in cases])


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).count() == 0


def extract_article_element_text(page):
    inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(part).split())
        for part in re.split("<[^>]*>", inner_html)
    )
    return "\n\n".join(filter(None, blocks))


def test_extracts_sample_articles_without_semantic_tags_or_attributes(spark):
    def strip_semantic_markup(page):
        def make_hashed_class(match):
            return f'class="x{zlib.crc32(match[0].encode())}x"'

        page = re.sub(r'\b(?:class|id|role)="[^"]*"', make_hashed_class, page)
        semantic_tag_pattern = (
            "(?:article|aside|footer|form|header|main|nav|section)\\b"
        )
        page = re.sub(
            f"<{semantic_tag_pattern}",
            lambda match: f"<div {make_hashed_class(match)}",
            page,
        )
        return re.sub(f"</{semantic_tag_pattern}", "</div", page)

    sample = read_sample_rows("pages", "sf0.1")
    rows = [
        (row["page_id"], row["url"], strip_semantic_markup(row["html"]))
        for row in sample
    ]
    text_by_id = dict(
        collect_rows(
            extract_main_text(table(spark, PAGES_SCHEMA, rows)), "page_id", "text"
        )
    )
    exact_matches = sum(
        text_by_id[row["page_id"]] == extract_article_element_text(row["html"])
        for row in sample
    )
    assert exact_matches >= 0.95 * len(sample)


def test_job_returns_article_element_text_for_every_sample_page(spark):
    texts = {
        row["page_id"]: extract_article_element_text(row["html"])
        for row in read_sample_rows("pages", "sf0.01")
    }
    result_df = page_main_texts(spark, sample_dir("sf0.01")).drop("url")
    assert_rows(
        result_df,
        [(page_id, content, len(content)) for page_id, content in texts.items()],
    )
