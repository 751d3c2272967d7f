"""Tests for min-cut optimality and full article extraction from synthetic pages with varied layouts."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import join_words, generate_words, with_conflicting_columns
from tests.support import read_table_rows
from wardline.llm.jobs import page_main_text
from wardline.llm.main_text import BlockLabeller, extract_main_text, fit_block_labeller
from wardline.llm.min_cut import find_source_side
from wardline.llm.page_blocks import extract_blocks
from wardline.operators.frames import inline_table

PAGE_SCHEMA = "page_id bigint, url string, html string"
LAYOUTS = [
    "<header><h1>{junk}</h1>{menu}</header><main><article><header><h1>{title}</h1></header>{body}"
    "<footer>{junk}</footer></article><section id='comments'><article><p>{rant}</p></article></section></main>"
    "<aside><p>{rant}</p></aside>",
    "<div id=cookieBar>{junk}</div><div class='content-sidebar-wrap'><div class='post tag-social'><h1>{title}</h1>"
    "<div class='ad-slot'>{junk}</div><div>{body}</div></div><div class=sidebar><p>{junk}</div></div>",
    "<div class=x1>{menu}</div><div class=x2><h1>{title}</h1>{body}</div><div class=x3><div><a href=/u>{junk}</a>"
    "<p>{junk}</p></div><div><a href=/u>{junk}</a><p>{junk}</p></div></div><div class=x4>&copy; {junk}</div>",
    "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td><a href=/ad>{junk}</a><tr><td colspan=3>{junk}</table>",
    "<form id=page>{menu}<div><h1>{title}</h1>{lines}</div><div role=contentinfo>{junk}</div></form>",
    "<nav>{menu}</nav><article><h1>{title}</h1>{body}<ul><li><a href=/1>{junk}</a><li><a href=/2>{junk}</a></ul>"
    "<form><label>{junk}</label><button>Send</button></form></article><div><p>{rant}</p></div>",
    "{menu}<h1>{title}</h1><div class=x1>{opening}</div><div class=ad>{junk}</div><div class=x1>{rest}</div>"
    "<div class=x2>{junk}</div><div class=x3>{junk}</div>",
    "<article class='post comments-open'><h1>{title}</h1>{body}</article><div id=comments><p>{rant}<p>{rant}</div>",
    "<h1>{title}</h1><div class=content-sidebar-wrap><article>{body}</article><div class=sidebar><p>{rant}</div></div>",
    "<form>{menu}<div><h2>{title}</h2>{body}</div></form><div>{junk}</div>",
    "<div class='widget Blog'><h3>{title}</h3><div>{body}</div></div><div class='widget Text'><h2>Us</h2>{junk}</div>",
    "<article><h1>{title}</h1>{body}<div><h3>3 Comments</h3><div><p>{rant}</div><div><p>{junk}</div></div></article>",
    "<div><h2>{title}</h2>{body}</div><div><div><h2>Comments (2)</h2></div><p>{rant}<p>{rant}</div>",
    "<article><h1>{title}</h1><section id=discussion>{opening}</section><section id=related-work>{rest}</section>"
    "<section id=related><h2>More</h2>{menu}</section><section id=comments><p>{rant}</section></article>",
    "<article><h1>{title}</h1><div class='js-share-text'>{body}</div><div class=share><p>{junk}</div></article>",
]
# Held out from training; the class names and IDs carry no semantic hints.
NON_SEMANTIC_LAYOUTS = [
    "<div class=k>{menu}</div><div class=q><div class=r><h2>{title}</h2>{body}</div><div class=s><h4>Also</h4>{menu}"
    "<p>{junk}</div></div><div class=t><span>{junk}</span></div>",
    "<div id=a1><div id=a2>{junk}</div>{menu}</div><section class=zz><header><h1>{title}</h1></header>{body}</section>"
    "<section class=zy><div><b>{junk}</b></div></section>",
    "<center>{menu}</center><div class=w><h3>{title}</h3><div class=v>{lines}</div></div><div class=u>{junk}</div>",
    "<div><div><div><h1>{title}</h1></div><div>{body}</div></div><div><div><a href=/u>x</a><p>{junk}</div></div></div>",
]


def generate_page(seed, layouts=LAYOUTS):
    title = join_words(generate_words(seed, 6))
    paragraphs = [
        join_words(generate_words((seed, size), size)) + "."
        for size in (60, 1, 25, 40, 2)
    ]
    parts = {
        "title": title,
        "body": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        "opening": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[:3]),
        "rest": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[3:]),
        "lines": "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs),
        "menu": "<ul>"
        + "".join(
            f'<li><a href="/{word}">{word}</a></li>'
            for word in generate_words(-seed, 6)
        )
        + "</ul>",
        "junk": join_words(generate_words(("junk", seed), 12)) + ".",
        "rant": join_words(generate_words(("rant", seed), 150)) + ".",
    }
    return (
        f"<html><body>{layouts[seed % len(layouts)].format(**parts)}</body></html>",
        " ".join([title, *paragraphs]),
    )


def extract_text_untrained(page):
    return " ".join(BlockLabeller().content(extract_blocks(page)))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_finds_optimal_labelling(gains, edges):
    def score_labelling(labels):
        cut_cost = sum(capacity for u, v, capacity in edges if labels[u] != labels[v])
        return sum(
            gain for gain, is_selected in zip(gains, labels, strict=True) if is_selected
        ) - cut_cost, -sum(labels)

    assert score_labelling(find_source_side(gains, edges)) == max(
        map(score_labelling, product([False, True], repeat=len(gains)))
    )


def test_smoothing_keeps_low_scoring_block_between_content_blocks():
    paragraph = f"<p>{join_words(generate_words(0, 60))}.</p>"
    blocks = extract_blocks(
        f"<div>{paragraph}<p><a href=/source>source</a></p>{paragraph}</div>"
    )
    assert "source" in BlockLabeller().content(
        blocks
    ) and "source" not in BlockLabeller(smoothness=0).content(blocks)


def test_high_smoothness_overrides_boilerplate_markup():
    paragraph = f"<p>{join_words(generate_words(0, 60))}.</p>"
    blocks = extract_blocks(
        f"<article>{paragraph}<p class=notice>Mind the gap.</p>{paragraph}</article>"
    )
    assert [
        len(BlockLabeller(smoothness=smoothness).content(blocks))
        for smoothness in (3, 6)
    ] == [2, 3]


def test_boilerplate_only_page_has_no_main_text():
    assert (
        extract_text_untrained(
            "<nav><p>Home</nav><div class=cookie><p>We use some.</div><footer><p>A.<p>B.</footer>"
        )
        == ""
    )


@pytest.mark.parametrize("seed", range(len(LAYOUTS)))
def test_untrained_labeller_extracts_article_from_each_layout(seed):
    page, article = generate_page(seed)
    assert extract_text_untrained(page) == article


def test_trained_labeller_generalizes_to_held_out_pages(spark):
    examples = {
        seed: generate_page(seed, LAYOUTS if seed < 90 else NON_SEMANTIC_LAYOUTS)
        for seed in range(110)
    }
    pages = inline_table(
        spark, [(seed, None, page) for seed, (page, _) in examples.items()], PAGE_SCHEMA
    )
    labeller = fit_block_labeller(pages.filter("page_id < 60"))
    assert labeller != BlockLabeller()
    texts_df = extract_main_text(pages.filter("page_id >= 60"), labeller).select(
        "page_id", "text"
    )
    assert dict(texts_df.collect()) == {
        seed: examples[seed][1] for seed in range(60, 110)
    }


@pytest.mark.parametrize(
    ("inside", "expected"),
    [
        ("<p>a&amp;amp;b &lt;p&gt; &#233;&#x1F600;</p>", "a&amp;b <p> é😀"),
        ("<P> un<b>bro</b>ken\n\t line<BR/>next <p>1 < 2", "unbroken line next 1 < 2"),
        (
            "<p title='a > b'>x<!-- <p>no --><script>'</p>'</script><style>p{}</style>y</p>",
            "xy",
        ),
        (
            "<p>seen</p><p hidden>no</p><div style='display: none'><p>no</div><svg><text>no</text></svg>",
            "seen",
        ),
        (
            "<p title='not hidden here'>seen</p><pre><span class=comment># code</span></pre>",
            "seen # code",
        ),
        (
            "<ul><li>one<li>two</ul></div></span><table><tr><td>three<td>four</table><p class=",
            "one two three four",
        ),
        ("<h2 id=binary-search>Binary search</h2><p>halves", "Binary search halves"),
        (
            "<table><thead class=table-header><tr><th>name<tbody><tr><td>value</table>",
            "name value",
        ),
        (
            "<p>text<h2>2 Replies</h2><p>no<h2>Appendix</h2><p>more",
            "text Appendix more",
        ),
    ],
)
def test_markup_edge_cases(inside, expected):
    assert (
        extract_text_untrained(f"<!DOCTYPE html><title>no</title><article>{inside}")
        == expected
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<", "<a href='", "<!--", "<ul><li>x", "</p>", "<b>x", "&#9", "<script "],
)
def test_parses_long_malformed_markup_in_linear_time(piece):
    assert isinstance(extract_text_untrained(piece * 50_000), str)


def test_decodes_oversized_numeric_character_references():
    assert (
        extract_text_untrained(f"<article>&#{'9' * 5000}; &#{'0' * 5000}65;</article>")
        == "� A"
    )


def test_sample_pages(spark, sample_data):
    def extract_article_text(page):
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", page.split("article>")[1].removesuffix("</"))
            ).split()
        )

    pages = read_table_rows(sample_data, "pages")
    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in pages
    ]
    assert sorted(page_main_text(spark, sample_data).collect()) == sorted(expected)


def test_edge_case_rows_and_empty_table(spark):
    rows = [(None, None, None), (1, "u", ""), (1, "u", ""), (2, "u", "plain 😀")]
    rows.append((3, "u", "<p>two words</p>" * 30_000))
    pages = with_conflicting_columns(inline_table(spark, rows, PAGE_SCHEMA))
    result_df = extract_main_text(pages, fit_block_labeller(pages)).orderBy("page_id")
    expected = [("", 0)] * 3 + [("plain 😀", 7), ("two wor", 299_999)]
    assert [(row.text[:7], row.n_chars) for row in result_df.collect()] == expected
    assert (
        extract_main_text(pages.limit(0), fit_block_labeller(pages.limit(0))).collect()
        == []
    )
