"""Tests for diff-based main text extraction on synthetic sites and fixture pages."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelwise.llm import page_text, queries
from reelwise.llm.alignment import find_lcs_positions
from reelwise.llm.html_lines import FURNITURE, extract_text_lines
from reelwise.llm.page_text import extract_main_text
from reelwise.sources.sinks import literal_frame
from tests.llm.support import generate_text, read_fixture_rows, with_conflicting_columns
from tests.support import assert_same_rows, data_folder


def make_pages(spark, rows):
    return literal_frame(spark, rows, "page_id long, url string, html string")


def make_non_semantic_page(section: str, *paragraphs: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    blocks = [
        "Home",
        f"All about {section}",
        *paragraphs,
        "We use biscuits.",
        f"More {section}",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


def test_extracts_exact_article_text_from_fixture_pages(spark):
    def extract_article(markup: str) -> str:
        inner_html = re.search("(?s)<article>(.*)</article>", markup)[1].replace(
            "<b>", ""
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        (row["page_id"], row["url"]): extract_article(row["html"])
        for row in read_fixture_rows("pages", "sf0.01")
    }
    actual = queries.page_main_texts(spark, data_folder("sf0.01")).collect()
    assert_same_rows(
        (row[:4] for row in actual), ((*key, t, len(t)) for key, t in expected.items())
    )
    assert any(row.n_shared_lines for row in actual)


@pytest.mark.parametrize("ranges", [1, 2, 7, 40])
def test_diffing_alone_removes_boilerplate_across_partition_boundaries(
    spark, monkeypatch, ranges
):
    monkeypatch.setattr(page_text, "full_width", lambda _: ranges)
    rng, rows, expected = random.Random(1), [], []
    for i in range(24):
        # Each section has exactly two pages, four positions apart.
        section = f"{i // 8}.{i % 4}"
        paragraphs = [generate_text(rng, 20), generate_text(rng, 9)]
        host = rng.choice(["http://Big.example:80", "https://big.example"])
        rows.append(
            (-i, f"{host}/{i:02d}", make_non_semantic_page(section, *paragraphs))
        )
        expected.append((-i, " ".join(paragraphs), 4, 0))
    assert_same_rows(extract_main_text(make_pages(spark, rows)).drop("url"), expected)


def test_diffing_ignores_other_hosts_and_duplicate_pages(spark):
    story = make_non_semantic_page("news", "A story.")
    other_story = make_non_semantic_page("news", "Another story.")
    rows = [(0, "http://a.example/1", story), (1, "http://b.example/1", other_story)]
    rows += [(2, "http://c.example/1", story), (3, "http://c.example/1", story)]
    rows += [(4, None, story), (5, "", other_story)]
    actual = extract_main_text(make_pages(spark, rows)).collect()
    assert len(actual) == 6
    assert all("story." in row.text and not row.n_shared_lines for row in actual)


def test_keeps_shared_lines_only_in_article_paragraphs(spark):
    markup = "<article><h1>{}</h1><p>As the saying goes.</p><div>Tell a friend</div></article>"
    rows = [(n, f"http://a.example/{n}", markup.format(f"Title {n}")) for n in range(2)]
    result_df = extract_main_text(make_pages(spark, rows)).select("text")
    assert_same_rows(result_df, [(f"Title {n} As the saying goes.",) for n in range(2)])


@pytest.mark.parametrize(
    "markup, expected",
    [
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style>x<!-- y -->",
            ["x"],
        ),
        (
            "<p>un<b>bro<i>ken<br>a &amp;amp; b&#233;\n\t c<p>d</b></q>",
            ["unbroken", "a &amp; bé c", "d"],
        ),
        (
            "<header>h</header><article><header>title</header><aside>s</aside></article>",
            ["title"],
        ),
        ("<p class='ad-slot'>buy<p>a <span class=promo>now</span> b", ["a", "b"]),
        (
            "<div class='has-sidebar'>a<div id=comments><article>c</article></div></div>",
            ["a"],
        ),
        ("<form>name<main>a</main></form><div hidden>b</div><![if x]>c", ["a", "c"]),
    ],
)
def test_extracts_content_lines_from_markup(markup, expected):
    assert [
        line.text for line in extract_text_lines(markup) if line.zone != FURNITURE
    ] == expected


def test_overlong_character_references_are_decoded():
    (line,) = extract_text_lines(f"&#{'0' * 5000}65;&#{'9' * 5000};")
    assert line.text == "A\N{REPLACEMENT CHARACTER}"


@given(
    st.lists(
        st.sampled_from([*"<>/![]-?&#;=' ", "p", "b", "script", "main", "class", "x1"])
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        line.text == line.text.strip() != ""
        for line in extract_text_lines("".join(fragments))
    )


@given(st.text("abcd", max_size=14), st.text("abce", max_size=14))
def test_alignment_is_a_longest_common_subsequence(left, right):
    lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, left_char in enumerate(left):
        for j, right_char in enumerate(right):
            diagonal = lengths[i][j] + (left_char == right_char)
            lengths[i + 1][j + 1] = max(diagonal, lengths[i][j + 1], lengths[i + 1][j])
    positions = find_lcs_positions(left, right)
    remaining = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lengths[-1][-1]
    assert all(left[pos] in remaining for pos in positions)


def test_handles_nulls_duplicates_long_pages_conflicting_columns_and_empty_input(spark):
    paragraphs = [f"Paragraph {i}." for i in range(30_000)]
    short_page = (None, "http://a.example/2", make_non_semantic_page("news", "Brief."))
    rows = [
        (1, "http://a.example/1", make_non_semantic_page("news", *paragraphs)),
        short_page,
        short_page,
        short_page,
    ]
    rows += [
        (3, None, None),
        (4, "http://b.example", ""),
        (5, "not a url", "<div>" * 50_000),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(
            make_pages(spark, rows), "key", "part", "text", "place"
        )
    )
    expected = [(1, " ".join(paragraphs)), (None, "Brief."), (3, ""), (4, ""), (5, "")]
    assert_same_rows(result_df.select("page_id", "text"), expected)
    assert extract_main_text(make_pages(spark, [])).isEmpty()
