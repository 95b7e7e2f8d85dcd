"""Tests for main-text extraction. All pages are synthetic."""

import html
import re

import pytest

from chalkline.llm.main_text import extract_main_text, extract_page_text
from chalkline.llm.queries import page_texts
from tests.llm.corpus import read_column_by_id, frame, with_conflicting_columns
from tests.results import collect_by_key, values

FIRST_PARAGRAPH = "The river rose overnight, flooding the lower town. Nobody was hurt, officials said, but roads are shut."
SECOND_PARAGRAPH = (
    "By noon, the water had begun to fall."
    " Shops, schools and the clinic should open again on Monday, they hope."
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><h2>After</h2><ul><li>Boats<li>Sandbags</ul><p>{SECOND_PARAGRAPH}</p><p>End</p>"
ARTICLE = f"<h1>Flood</h1>{BODY}"
EXPECTED = "\n\n".join(
    ["Flood", FIRST_PARAGRAPH, "After", "Boats", "Sandbags", SECOND_PARAGRAPH, "End"]
)
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News, views, and more.</a></ul>"
COMMENT = "I was there, and it was much worse than this says."

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE}</article>"
    f"<section id=comments><article><p>{COMMENT * 20}</p></article></section></main>"
    f"<aside><p>{FIRST_PARAGRAPH}</p></aside>",
    "named": f"<body class='has-sidebar'><div id=siteHeader>Site</div><div class='cookie-bar'>{FIRST_PARAGRAPH}</div>"
    f"<div class='post category-social'>{ARTICLE}<div class=share>Share this.</div></div>"
    f"<div class=sidebar><p>{SECOND_PARAGRAPH * 3}</p></div><form><p>{FIRST_PARAGRAPH}</p></form>",
    "anonymous": f"<div class=a>{MENU}</div><div class=b>Buy now, pay later!</div>"
    f"<div class=c>{ARTICLE}</div>"
    f"<div class=d><h3>Replies</h3>{f'<div><b>Al</b><p>{COMMENT}</p></div>' * 9}</div>"
    "<div class=e>© Site, 2020.</div>",
    "boxed": f"<div>Offer!</div><div><h1>Flood</h1><div><p>{FIRST_PARAGRAPH}</p></div><h2>After</h2>"
    f"<ul><li>Boats<li>Sandbags</ul><div><p>{SECOND_PARAGRAPH}</p></div><div><p>End</p></div></div>",
    "misnamed": f"<div class='page ads-enabled'><article>{ARTICLE}</article></div>"
    f"<div class=comments><p>{COMMENT * 20}<p>{COMMENT}</div>",
    "level": f"<div><h1>Flood</h1><div>{BODY}</div></div>"
    f"<div>{f'<div><b>Al</b><p>{COMMENT * 2}</p></div>' * 4}</div>",
    "about box": f"<div class=x>{ARTICLE}</div><div class=y><p>{COMMENT * 6}</p></div>",
    "continued": f"<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p></div><div>{BODY.partition('</p>')[2]}</div>",
    "table": f"<table><tr><td>{MENU}Advert<td>{ARTICLE}<tr><td>© Site</table>",
    "wrapped": f"<form><div class=content-sidebar><div>{ARTICLE}</div>"
    f"<div class=sidebar>{MENU}</div></div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout], 0.4) == EXPECTED


@pytest.mark.parametrize(
    "lead", ["By Al, on Monday", COMMENT, COMMENT * 2, COMMENT * 4]
)
def test_keeps_body_when_headline_has_lead_paragraph(lead):
    page = (
        f"<div class=top><h1>Flood</h1><p>{lead}</p></div><div class=rest>{BODY}</div>"
    )
    assert extract_page_text(page, 0.4).endswith(EXPECTED.removeprefix("Flood\n\n"))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;amp; b&nbsp;\n <i>c</i>d&#233;&#x1F600;", "a &amp; b cdé😀"),
        (
            "<p><b>one<br>two<p>three</b> four<br> <br>five",
            "one two\n\nthree four\n\nfive",
        ),
        (
            "<title>t</title><script>'</p><p>x'</script><!-- c --><p hidden>h</p><p>seen",
            "seen",
        ),
        ("</div></p><![bogus]><p>a < b &#" + "9" * 5000 + ";", "a < b \ufffd"),
        (
            "<article><header><h1>T</h1></header><div><p>Body, long enough.</p></div></article>",
            "T\n\nBody, long enough.",
        ),
        (
            "<nav>Menu</nav><div class=ad>Buy.</div><article></article><footer>Us</footer>",
            "",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<blockquote>quote " * 5000, "\n\n".join(["quote"] * 5000)),
    ],
    ids=[
        "references",
        "breaks",
        "unseen",
        "broken",
        "headline",
        "no article",
        "deep",
        "nested",
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert extract_page_text(page, 0.4) == text


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    actual = collect_by_key(page_texts(spark, sample_dir), "page_id", "text", "n_chars")
    for page_id, page in read_column_by_id(sample_dir, "pages", "html").items():
        article = page[page.index("<article>") : page.index("</article>")]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        assert actual[page_id] == (text, len(text))


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    pages = with_conflicting_columns(
        frame(spark, [(None,), ("",), ("a",), ("a",), (long_text,)], "html string"),
        "text",
    )
    assert values(extract_main_text(pages), "text") == [
        ("",),
        ("",),
        ("a",),
        ("a",),
        (long_text.strip(),),
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()
