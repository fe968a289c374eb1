"""Test main text extraction on synthetic page layouts and on the pages table."""

import html
import re

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from candlelake.llm import main_text, queries, tag_paths
from candlelake.llm.main_text import extract_main_text
from tests.llm.samples import with_conflicting_columns
from tests.support.bars import make_df, get_physical_plan, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"

FIRST_PARAGRAPH = "The river rose overnight, and by morning the fields, the road and the mill were gone."
SECOND_PARAGRAPH = (
    "Nobody was hurt, said the mayor. Repairs, which will take months, begin on Monday."
)
STORY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
MENU_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/news>All the news, every day.</a></ul>"
)
USER_COMMENT_HTML = (
    "<p>Well, I never. " + "This is a long, long remark, with commas. " * 20 + "</p>"
)

CASES = {
    "declared frames": (
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article><header><h1>Flood</h1>"
        f"</header>{STORY}<div class='ad-slot'>Buy boats, now.</div><footer>Filed.</footer>"
        f"</article><section id=comments><article>{USER_COMMENT_HTML}</article></section></main>"
        f"<aside>{USER_COMMENT_HTML}</aside><form><p>Write to us, please.</p></form><footer>Bye.</footer>",
        f"Flood\n{TEXT}",
    ),
    "nameless boxes": (
        f"<div><div class=a1>{MENU_HTML}</div><div class=b><p>We use biscuits.</p></div><div class=c>"
        f"<h2>Flood</h2>{STORY}<ul><li>Boots<li>Sand</ul><blockquote><p>Wet</p></blockquote></div>"
        "<div class=d><h3>More</h3><p>A short teaser.</p></div><div class=e>Bye.</div></div>",
        f"Flood\n{TEXT}\nBoots\nSand\nWet",
    ),
    "one box of lines under its heading": (
        f"<div><div class=a>Since 1999</div><h1>Flood</h1><div class=b>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}"
        "</div><div class=c>Bye.</div></div>",
        f"Flood\n{TEXT}",
    ),
    "named article beside nameless comments": (
        f"<div class=postBody>{STORY}</div><div class=x><div>{USER_COMMENT_HTML[:400]}</div></div>",
        TEXT,
    ),
    "paragraphs straight in the body": (
        f"<div>Since 1999</div>{MENU_HTML}{STORY}<ol><li>Boots</ol><div>Bye.</div>",
        f"{TEXT}\nBoots",
    ),
    "table layout": (
        f"<table><tr><td>{MENU_HTML}<td>{STORY}</table><div><div>Since 1999</div></div>",
        TEXT,
    ),
    "form around everything": (
        f"<form><div>{MENU_HTML}</div><div>{STORY}</div></form>",
        TEXT,
    ),
    "wrapper named after its sidebar": (
        f"<div class='page has-sidebar'><div>{STORY}</div></div><footer>Bye.</footer>",
        TEXT,
    ),
    "tiny article": (
        f"<div class=ad>{USER_COMMENT_HTML}</div><article><p>Hi</article>",
        "Hi",
    ),
    "markup": (
        "<title>T</title><style>p{}</style><script>a='<p>no</p>'</script><!-- <p>no</p> -->"
        "<P>Fi<b>sh</b> &amp;\n <a href=x>chips</a>&nbsp;&lt;3 &#233;&#x1F600; today"
        "<span hidden>no</span><p style='display: none'>no<p><b>Unclosed<br>line",
        "Fish & chips <3 é😀 today\nUnclosed\nline",
    ),
    "no markup": ("just  words", "just words"),
    "only a menu": (f"<nav>{MENU_HTML}</nav><footer>Bye.</footer>", ""),
    "deep": ("<div>" * 20_000 + STORY, TEXT),
    "long": (STORY * 10_000, "\n".join([TEXT] * 10_000)),
    "empty": ("", ""),
    "null": (None, ""),
    "empty article": (
        f"<div class=ad>{USER_COMMENT_HTML}</div><article></article><footer>Bye.</footer>",
        "",
    ),
    "tied paths": (
        f"<div class=a>{FIRST_PARAGRAPH}</div><div class=b>{FIRST_PARAGRAPH}</div>",
        f"{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}",
    ),
    "broken declarations and references": (
        f"<![foo bar]><![><p>one<![if x]> &#{'9' * 5000};&#{'0' * 5000}65; two<p>three",
        "one \ufffdA two\nthree",
    ),
    "frame words inside the article": (
        f"<article><h1><a href=/>Flood</a></h1>{STORY}<h2 id=market-share>Shares</h2>"
        "<section id=related-work><h2 id=related>Before</h2><p>It is <span class=ad>Buy</span>old."
        "</section><pre><code>x <span class=hljs-comment># y</span> <i class=comment>z</i></code>"
        f"</pre><div class=share-buttons>Share it.</div><div class=comments>{USER_COMMENT_HTML}</div>",
        f"Flood\n{TEXT}\nShares\nBefore\nIt is old.\nx # y z",
    ),
}

WRAPPED_PAGES = [
    f"<div class=content-sidebar-wrap><article>{STORY}</article><aside>{USER_COMMENT_HTML}</aside></div>",
    f"<div class='layout sidebar-right'><article>{STORY}</article><p class=sidebar>More.</div>",
    f"<div class='layout sidebar-right'>{STORY}</div>",
    f"<div class='widget Blog'><div class=post>{STORY}</div></div><div class=widget>{USER_COMMENT_HTML}",
    f"<main><article class='post comments-open'>{STORY}</article></main>",
    f"<main><article class='post topic-social'>{STORY}</article></main>",
    f"<article class='post sponsored'>{STORY}</article>",
    f"<form><div>{MENU_HTML}</div><div>{STORY}</div></form>",
    f"<form><article>{STORY}</article></form><div>Since 1999</div>",
]
CASES |= {
    body: (f"<nav>{MENU_HTML}</nav>{body}<footer>Bye.</footer>", TEXT)
    for body in WRAPPED_PAGES
}

MALFORMED_HTML_FRAGMENTS = "<![ <! <? </ < > ]]> <!-- --> &# &#x ; ' \" = 99999999999 \0 CDATA[ if x <p <div <a <svg"


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*MALFORMED_HTML_FRAGMENTS.split(" "), " ", " class=ad", "</article>"]
        ),
        max_size=25,
    )
)
def test_malformed_html_does_not_raise_or_drop_preceding_text(fragments):
    blocks = main_text._score_blocks(f"<article>{STORY}{''.join(fragments)}")
    assert [text for text, *_ in blocks[:2]] == [FIRST_PARAGRAPH, SECOND_PARAGRAPH]


def test_ratios_identify_article_without_boilerplate_lists(monkeypatch):
    for name in ("FRAME_WORDS", "FRAME_TAGS", "ARTICLE_WORDS"):
        monkeypatch.setattr(tag_paths, name, set())
    page = f"<nav>{MENU_HTML}</nav><div class=ad>Buy.</div><article>{STORY}</article><footer>Bye."
    blocks = main_text._score_blocks(page)
    scores = {
        text: (length * punctuation) ** 0.5 for text, length, punctuation, _ in blocks
    }
    assert [text for text in scores if scores[text] >= 0.4 * max(scores.values())] == [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


def test_extracts_main_text_across_layouts_and_edge_cases(spark):
    rows = [(None, name, page) for name, (page, _) in CASES.items()] + [
        (1, None, "x")
    ] * 2
    actual = collect_tuples(
        extract_main_text(with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows)))
    )
    assert {url: text for _, url, text, _ in actual[:-2]} == {
        name: text for name, (_, text) in CASES.items()
    }
    assert actual[-2:] == [(1, None, "x", 1)] * 2
    assert all(n_chars == len(text) for *_, text, n_chars in actual)
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).isEmpty()


def test_page_texts_extracts_articles_without_shuffle(spark, data_folder):
    def extract_article(page):
        blocks = re.split(
            "<p>|</h1>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = (
        pq.read_table(data_folder / "sf0.01/pages.parquet")
        .sort_by("page_id")
        .to_pylist()
    )
    result_df = queries.page_texts(spark, f"{data_folder}/sf0.01")
    assert collect_tuples(result_df, "page_id", "text") == [
        (p["page_id"], extract_article(p["html"])) for p in pages
    ]
    assert "Exchange" not in get_physical_plan(result_df)
