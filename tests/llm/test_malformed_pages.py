"""Pages with faults that browsers forgive keep all of their text and none of their markup."""

from __future__ import annotations

import pytest

from paperlens.llm.page_text import Page

ARTICLE = "<article><h1>Title</h1><p>First part.</p><p>Second part.</p></article>"
TEXT = "Title\nFirst part.\nSecond part."


@pytest.mark.parametrize(
    "before, shown",
    [
        ("<svg/>", ""),
        ("<svg><path d='M0'/></svg>", ""),
        ("<button>Open", "Open"),
        ("<div><button>Open</div><button>Close</button>", "Open"),
        ("<select><option>One", "One"),
        ("<noscript>Scripts are off", "Scripts are off"),
        ("<button>Open</button><select><option>One</select>", ""),
        ("<p data-a=it's>Note</p>", "Note"),
        ('<p class="a"">Note</p>', "Note"),
        ("<p title='1 > 0' class=a>Note</p>", "Note"),
        ('<a href=/x?q="y>Link</a>', "Link"),
        ("<head><title>x</title><body>", ""),
        ("<script>if (a < b) '</p>'</script>", ""),
    ],
)
def test_nothing_is_lost(before, shown):
    for after in ("", '<footer id="end">It\'s over</footer>'):
        page = Page(f"<html>{before}{ARTICLE}{after}")
        want = [shown, TEXT, "It's over" if after else ""]
        assert page.text([True] * len(page.tags)) == "\n".join(t for t in want if t)


def test_raw_text_that_is_never_closed_ends_with_the_page():
    page = Page(f"{ARTICLE}<script>var x = '<p>no</p>'")
    assert page.text([True] * len(page.tags)) == TEXT
