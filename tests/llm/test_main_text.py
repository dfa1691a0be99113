"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re
from statistics import fmean
from unittest.mock import patch

import pytest

from tests.compare import collect_rows, collect_sorted_rows
from tests.llm.texts import (
    generate_prose,
    generate_random_texts,
    with_conflicting_columns,
    write_tables,
)
from whistlebook.llm.corpus import read_table
from whistlebook.llm.html_blocks import HEADINGS, TEXT_TAGS, Page
from whistlebook.llm.main_text import (
    SMOOTHING_FACTOR,
    PUNCTUATION,
    extract_article_blocks,
    block_paths,
    path_ratios,
)
from whistlebook.llm.queries import page_articles
from whistlebook.sources.constants import create_literal_df

ONE, TWO, THREE, *OTHER = (generate_prose(seed, 36) for seed in range(8))
NAV_LINKS_HTML = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}<p>Short.</p><h2>Part</h2><ul><li>first<li>second</ul><blockquote>{TWO}</blockquote>"
EXPECTED_BLOCKS = ["Title", ONE, "Short.", "Part", "first", "second", TWO]
REPLIES_HTML = "".join(
    f'<div class="c"><div class="who">Reader</div><p>{text}</p></div>' for text in OTHER
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav><ul>{NAV_LINKS_HTML}</ul></nav><main><article>{ARTICLE_HTML}"
    f'<div class="ad-slot">{THREE}</div><form><p>Sign up, today.</p></form></article>'
    f'<section id="comments"><article>{REPLIES_HTML}</article></section></main><aside>{THREE}</aside><footer>{THREE}',
    "meaningless classes": f'<div class="k"><ul>{NAV_LINKS_HTML}</ul></div><div class="q">{THREE}</div><div class="w">'
    f'<div class="x">{ARTICLE_HTML}</div><div class="y"><h3>More</h3><p>{THREE}</p></div></div><div class="z">{REPLIES_HTML}</div>',
    "bare divs": f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>{ARTICLE_HTML}<div><ul>{NAV_LINKS_HTML}</ul></div></div><div><p>{THREE}</p></div>",
    "unclosed button": f"<nav><button>Menu</nav><div><span hidden>{THREE}</div><div>{ARTICLE_HTML}</div>",
    "blocks in a fallback": f"<div>{ARTICLE_HTML}<noscript><div><p>Turn on scripts.</p></div>{THREE}</noscript></div>",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<td>{THREE}<tr><td>Imprint</table>",
    "flat": f'<div><a href="/">Home</a></div><div>Log in</div>{ARTICLE_HTML}<div>Top</div>',
    "wrapped": f'<form><div class="content-sidebar-wrap"><div class="post has-comments">{ARTICLE_HTML}</div>'
    f'<div class="sideBar sidebar">{THREE}</div><div hidden>{THREE}</div></div></form>',
}

TEXTS = [generate_prose(seed, 36) for seed in range(20, 25)]
A, B, C, D, E = (f"<p>{text}</p>" for text in TEXTS)
BOILERPLATE_HTML = "<div>Log in</div><div>Print</div>"
SHORT_COMMENTS_HTML = "<div><div>Nice post, thanks!</div><div>I agree.</div></div><div><div><p>First!</p></div></div>"

# In every case, the article consists of exactly the headline T and the five paragraphs.
ARTICLE_CASES = {
    "lead and body": f'<div id="content"><h1>T</h1><div class="lead">{A}</div><div class="text">{B}{C}{D}{E}</div>',
    "body and ending": f'<div><h2>T</h2><div class="k">{A}{B}{C}{D}</div><div class="l">{E}</div></div>',
    "lead beside the headline": f'<div><div class="k"><h1>T</h1>{A}</div><div>{B}{C}{D}{E}</div></div>',
    "split by an advert": f'<main><h1>T</h1><div>{A}{B}</div><div class="ad">{THREE}</div><div>{C}{D}{E}</div></main>',
    "styling classes": f'<article><h1>T</h1><div class="prose overflow-hidden">{A}{B}{C}{D}{E}</div></article>',
    "topical ids": f'<article><h1 id="social">T</h1>{A}{B}{C}<section id="related-work">{D}{E}</section></article>',
    "inline adverts": f'<article><h1>T</h1>{A}<span class="advertisement">Buy now.</span>{B}{C}'
    f'<div class="adsbygoogle">{THREE}</div>{D}{E}</article>',
    "clutter in an article": f"<article>{BOILERPLATE_HTML}<h1>T</h1>{A}{B}<div>Share</div>{C}{D}{E}{SHORT_COMMENTS_HTML}</article>",
    "long signed comments": f"<article><h1>T</h1>{A}{B}{C}{D}{E}<h3>Comments</h3>{REPLIES_HTML}</article>",
    "nested comments": f"<article><h1>T</h1>{A}{B}{C}{D}{E}<section><article><p>{THREE}</article></section></article>",
    "longer names": f'<div class="ad-free"><h1>T</h1>{A}{B}<div class="ad-leaderboard">{THREE}</div>{C}{D}{E}'
    f'<div class="cookie-policy-banner">{THREE}</div></div>',
    "no marks at all": f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>{BOILERPLATE_HTML}<h1>T</h1>{A}{B}{C}{D}{E}{SHORT_COMMENTS_HTML}</div>",
}


def extracted(page):
    return [block.text for block in extract_article_blocks(Page(page))]


def patch_constant_ratios():
    return patch(
        "whistlebook.llm.main_text.path_ratios",
        lambda _, paths: dict.fromkeys(paths, 20.0),
    )


def brute_force_path_ratios(page, paths):
    indices = range(len(paths))

    def path_mean(value_fn, i):
        return fmean(value_fn(j) for j in indices if paths[j] == paths[i])

    def smoothed_ratio(count_fn, i):
        def raw_ratio(j):
            return (
                path_mean(lambda k: count_fn(page.blocks[k]), j) * paths[j].weight
                if j in indices
                else 0
            )

        tag = page.blocks[i].element.tag
        container = page.blocks[i].element.container
        is_linked = paths[i].is_linked
        neighbour_ratios = [raw_ratio(j) for j in range(container.first, container.end)]
        if tag in TEXT_TAGS and not is_linked:
            neighbour_ratios.append(
                min(raw_ratio(container.first - 1), raw_ratio(container.end))
            )
            if tag != "p" and container.parent:
                neighbour_ratios += map(
                    raw_ratio, range(container.parent.first, container.parent.end)
                )
        skip_smoothing = (
            paths[i].weight < 1
            or is_linked
            and tag not in {*HEADINGS, "p", "blockquote"}
        )
        return (
            raw_ratio(i)
            if skip_smoothing
            else max(raw_ratio(i), SMOOTHING_FACTOR * max(neighbour_ratios))
        )

    def combined_ratio(i):
        length = path_mean(
            lambda j: smoothed_ratio(lambda block: block.plain_chars, j), i
        )
        punctuation = path_mean(
            lambda j: smoothed_ratio(
                lambda block: 1 + sum(char in PUNCTUATION for char in block.text), j
            ),
            i,
        )
        return (length * punctuation) ** 0.5

    return {paths[i]: combined_ratio(i) for i in indices}


@pytest.mark.parametrize("name", ARTICLE_CASES)
def test_extracts_full_article_across_containers_without_boilerplate(name):
    assert extracted(ARTICLE_CASES[name]) == ["T", *TEXTS]


def test_keeps_short_and_linked_article_blocks():
    quote = '<blockquote>See <a href="/x">the whole report of the committee</a></blockquote>'
    note = '<div class="n"><p>Mind this.</p></div>'
    table = '<div class="w"><table><tr><td>1<td>2</table></div>'
    expected = [
        "T",
        TEXTS[0],
        "See the whole report of the committee",
        TEXTS[1],
        "Mind this.",
        TEXTS[2],
        "1",
        "2",
    ]
    assert (
        extracted(
            f'<article><h1><a href="/t">T</a></h1>{A}{quote}{B}{note}{C}{table}</article>'
        )
        == expected
    )


def test_path_ratios_match_brute_force():
    for page in map(Page, (ARTICLE_CASES | LAYOUTS).values()):
        assert path_ratios(page, block_paths(page)) == pytest.approx(
            brute_force_path_ratios(page, block_paths(page))
        )


def test_extraction_depends_on_path_ratios(spark, corpus_dir):
    corpus_rows = collect_rows(read_table(spark, corpus_dir, "pages"), "html")
    pages = [ARTICLE_CASES["no marks at all"], *(page for (page,) in corpus_rows)]
    articles = list(map(extracted, pages))
    with patch_constant_ratios():
        assert all(extracted(page) != article for page, article in zip(pages, articles))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<!DOCTYPE html><head><title>T</title><style>p{}</style><script>a="</p><p>x"</script></head><!-- <p>no -->'
    assert extracted(head + LAYOUTS[layout]) == EXPECTED_BLOCKS


@pytest.mark.parametrize(
    "body",
    [
        f'<h1>Title</h1><div class="t">{ONE}<br><br>{TWO}</div>',
        f'<div><h1>Title</h1><div class="t">{ONE}</div><div class="t">{TWO}</div></div>',
        f"<div><h1>Title</h1><section><p>{ONE}</section><section><p>{TWO}</section></div>",
        f"<article><header><h1>Title</h1></header><div><p>{ONE}<p>{TWO}</div><footer>Tags</footer></article>",
    ],
)
def test_handles_alternative_paragraph_markup(body):
    assert extracted(
        f'<div><ul>{NAV_LINKS_HTML}</ul></div>{body}<div class="f">{THREE}</div>'
    ) == ["Title", ONE, TWO]


def test_prefers_article_without_headline_over_unlabelled_comments():
    page = f'<div class="ad-free"><main><div class="x"><p>{ONE}<p>{TWO}</div><div class="z">{REPLIES_HTML}</div></main>'
    assert extracted(page) == [ONE, TWO]


def test_handles_html_entities_whitespace_and_inline_markup():
    page = '<p>\n A&amp;B,\t&lt;b&gt; <b>bo</b>ld&nbsp; &#233;&#x1F600; with <a href="x">a link</a>. </p>'
    assert extracted(page) == ["A&B, <b> bold é😀 with a link."]


def test_malformed_html_does_not_raise():
    parts = [
        "<",
        ">",
        "</",
        "p",
        "div",
        "<p>",
        "</div>",
        "<li>",
        "<td>",
        "<![",
        "<!--",
        "&#",
        "9" * 3000,
        '"',
        "x. ",
    ]
    parts += [" ", "<main>", "<h1>", "<a href>"]
    for page in generate_random_texts(parts, 2000, 15):
        assert all(text == text.strip() != "" for text in extracted(page))
    assert extracted("<div>" * 20_000 + ONE) == [ONE]


def test_page_articles_on_corpus_and_edge_case_rows(spark, corpus_dir, tmp_path):
    def extract_expected_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<[^>]+>", inner_html)
                ),
            )
        )

    corpus_rows = collect_sorted_rows(read_table(spark, corpus_dir, "pages"))
    edge_cases = {
        None: "",
        "": "",
        f"<nav>{ONE}</nav>": "",
        f"<p>{ONE}" * 20_000: "\n".join([ONE] * 20_000),
    }
    rows = (
        [(None, None, "é")] * 2
        + corpus_rows
        + [(1000 + i, None, page) for i, page in enumerate(edge_cases)]
    )
    texts = [
        "é",
        "é",
        *(extract_expected_text(page) for _, _, page in corpus_rows),
        *edge_cases.values(),
    ]
    pages = with_conflicting_columns(
        create_literal_df(spark, rows, "page_id bigint, url string, html string")
    )
    result = page_articles(spark, write_tables(tmp_path, pages=pages))
    assert collect_sorted_rows(result) == [
        (page_id, url, text, len(text)) for (page_id, url, _), text in zip(rows, texts)
    ]
    assert page_articles(
        spark, write_tables(tmp_path / "none", pages=pages.limit(0))
    ).isEmpty()
