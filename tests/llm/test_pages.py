"""Main text of pages with comments, notices, wrappers and teasers. All pages are made up for the tests."""

from __future__ import annotations

import pytest

from campusflow.llm.html_text import extract_text, main_text

MENU = "<nav><a href=/>Home</a> <a href=/b>Books</a></nav>"
FOOT = "<footer>About us <a href=/c>Contact</a></footer>"
STORY = [" ".join(f"word{i}x{n}" for n in range(40)) for i in range(8)]
PARAGRAPHS = "".join(f"<p>{p}</p>" for p in STORY)
LONG = " ".join(f"remark{n}" for n in range(90))


@pytest.mark.parametrize("start,end", [("<article>", "</article>"), ("<div>", "</div>"), ("<div class='post'>", "</div>")])
@pytest.mark.parametrize("part", ["div class=comments", "section id=cookie-notice", "aside", "div class='ad banner'"])
def test_long_blocks_of_comments_and_notices_are_left_out(start, end, part):
    other = f"<{part}><p>{LONG}</p><p>{LONG}</p></{part.split()[0]}>"
    for page in (MENU + start + PARAGRAPHS + end + other + FOOT, MENU + other + start + PARAGRAPHS + end + FOOT):
        assert main_text(page).split("\n") == STORY


def test_more_comments_than_article():
    remarks = f"<p>{LONG}</p>" * 20
    assert main_text(f"{MENU}<div>{PARAGRAPHS}</div><div class=comments>{remarks}</div>{FOOT}").split("\n") == STORY


def test_an_article_in_a_part_with_a_misleading_class():
    for name in ("post-content widget", "promo", "sidebar-page"):
        assert main_text(f"{MENU}<div class='{name}'>{PARAGRAPHS}</div>{FOOT}").split("\n") == STORY
        both = f"{MENU}<div class='{name}'>{PARAGRAPHS}<div class=comments>{LONG}</div></div>{FOOT}"
        assert main_text(both).split("\n") == STORY


def test_a_short_last_paragraph_before_the_footer():
    last = "That is how the long journey ended."
    assert main_text(f"{MENU}<div>{PARAGRAPHS}<p>{last}</p></div>{FOOT}").split("\n") == [*STORY, last]


def test_a_teaser_does_not_stand_for_the_article():
    teaser = "<article><h3>Read next</h3><p>Ten ways to tie a knot</p></article>"
    found = main_text(f"{MENU}<div>{PARAGRAPHS}</div>{teaser}{FOOT}").split("\n")
    assert found[: len(STORY)] == STORY


def test_quotes_in_attributes():
    assert main_text(f"<p data-x=it's>{STORY[0]}</p><p title='a > b' id=\"c>d\">{STORY[1]}</p>").split("\n") == STORY[:2]
    assert main_text("<p a=\"" * 2000) == main_text("<p a='x" * 2000) == ""


def test_tables_with_repeats_long_pages_and_a_clashing_column(spark):
    page, long = f"{MENU}<div>{PARAGRAPHS}</div>{FOOT}", f"<article>{PARAGRAPHS * 500}</article>"
    rows = [(1, page, "x"), (1, page, "x"), (2, None, None), (3, "", "x"), (None, long, None)]
    pages = spark.createDataFrame(rows, "page_id int, html string, text string")
    found = sorted((r.page_id or 0, r.text) for r in extract_text(pages).collect())
    assert found == [(0, "\n".join(STORY * 500)), (1, "\n".join(STORY)), (1, "\n".join(STORY)), (2, ""), (3, "")]
    assert extract_text(pages.limit(0)).count() == 0
