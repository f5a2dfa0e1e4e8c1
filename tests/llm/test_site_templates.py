"""All pages in this file are synthetic test data, and malformed HTML is intentional."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_rows
from tests.llm.corpus import (
    LONG_TEXT,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.page_layout import Page
from tickloom.llm.site_templates import TemplateRule, extract_main_text

MARKUP_CASES = {
    "<p>a<b>b</b> c<br>d<p>e\n\t f</p>g": "ab c d e f g",
    "&lt;p&gt; &amp;amp; &#233;&#x1F600; 1 < 2 &unknown;": "<p> &amp; é\U0001f600 1 < 2 &unknown;",
    '<title>t</title><script>x="</p>"</script ><style>p{}</style><!-- <p>c</p> -->kept': "kept",
    '<a title="a > b">link</a><!-- never closed <p>x': "link",
    "<header>site</header><article><header><h1>head</h1></header>body<footer>tags</footer></article>more": "head body",
    '<ul><li class="ad">buy<li>item</ul><p hidden>no<p>yes': "item yes",
    'before <span class="shareBar"><span>a</span>b</span>after': "before after",
    '<main>story<div id="comments"><article>first!</article></div><form>mail</form></main><aside>x</aside>': "story",
    '<form><div class="sidebar-layout"><main>wrapped</main><div class="sidebar">x</div></div></form>': "wrapped",
    '<div class="has-sidebar download">kept</div><div class="cookie-notice">gone</div>': "kept",
    "<div>the whole story is told in here</div><article>teaser</article>": "the whole story is told in here teaser",
    "<table><tr><td>a<td>b<tr><td>c</table></div></p>d": "a b c d",
    "<nav>only a menu</nav><article></article>": "",
    "&#" + "0" * 5000 + "65; &#" + "9" * 5000 + ";": "A \ufffd",
    "<div>" * 20_000 + "deep": "deep",
}

TAG_SOUP = '<p> </p> <li> <td> <nav> </nav> <article> </div> <a </a> class=ad > <!-- " = & x <h1>'.split()


def make_pages_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def make_unlabelled_page(menu: str, advert: str, *paragraphs: str) -> str:
    article = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div><a>{menu}</a></div><div>{advert}</div><div>{article}<div>Tell a friend</div></div>"


def test_extracts_exact_article_text_from_corpus(spark, archive):
    expected = []
    for page_id, url, page in read_table_rows(
        archive, "pages", "page_id", "url", "html"
    ):
        article = re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub(r"<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, archive).drop("n_recurring"), expected)


@pytest.mark.parametrize("use_markup", [True, False])
def test_removes_recurring_boilerplate_without_semantic_markup(spark, use_markup):
    articles = [
        [generate_text(i, 20), generate_text(-i - 1000, 20)] for i in range(300)
    ]
    articles += [
        [generate_text(i, 20), "A much quoted saying."] for i in range(300, 400)
    ]
    articles += [
        ["One story that is served at very many addresses.", "It stays."]
    ] * 2000
    rows = [
        (
            i,
            f"https://user@BIG.example:{i}/{i}",
            make_unlabelled_page("Home", f"Offer {i % 20}", *article),
        )
        for i, article in enumerate(articles)
    ]
    other_host_row = (
        -1,
        "http://small.example/",
        make_unlabelled_page("Home", "Offer 1", "Alone."),
    )
    texts = extract_main_text(
        make_pages_df(spark, [*rows, other_host_row]),
        TemplateRule(use_markup=use_markup),
    )
    expected = [
        *enumerate(map(" ".join, articles)),
        (-1, "Home Offer 1 Alone. Tell a friend"),
    ]
    assert_rows(texts.select("page_id", "text"), expected)


def test_removes_layout_specific_boilerplate_that_is_rare_across_host(spark):
    notice = "Free delivery this week"
    quote = "A much quoted saying."
    news = [generate_text(i, 20) for i in range(40)] + [
        f"{generate_text(40, 20)} <p>{notice}"
    ]
    shop = [generate_text(i, 20) for i in range(50, 56)] + [
        f"{generate_text(i, 20)} <p>{quote}" for i in range(56, 60)
    ]
    pages = [f"<main><p>{article}</main>" for article in news]
    pages += [f"<div><main><p>{article}<p>{notice}</main></div>" for article in shop]
    texts = extract_main_text(
        make_pages_df(
            spark, [(i, f"//big.example/{i}", page) for i, page in enumerate(pages)]
        )
    )
    assert_rows(
        texts.select("page_id", "text"),
        enumerate(article.replace("<p>", "") for article in news + shop),
    )


@pytest.mark.parametrize(
    "page, text", MARKUP_CASES.items(), ids=range(len(MARKUP_CASES))
)
def test_parses_markup_like_a_browser(page, text):
    assert Page(page).draft().text() == text


@given(st.lists(st.sampled_from(TAG_SOUP)))
def test_parser_tolerates_malformed_html(fragments):
    page = Page(" ".join(fragments))
    draft = page.draft()
    digests = {element.digest for element in page.elements}
    assert (
        draft.text() == " ".join(draft.text().split())
        and draft.text(digests, digests) == ""
    )


def test_edge_case_rows(spark):
    duplicates = [(3, "http://a.example/", "<p>same \U0001f600</p>")] * 4
    rows = [
        (1, None, None),
        (None, "no url", "<p>a</p>"),
        (2, "//a.example", ""),
        (4, "//b", LONG_TEXT),
        *duplicates,
    ]
    texts = ["", "a", "", LONG_TEXT, *["same \U0001f600"] * 4]
    expected = [(*row[:2], text, len(text), 0) for row, text in zip(rows, texts)]
    assert_rows(extract_main_text(make_pages_df(spark, rows)), expected)


def test_empty_input(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []
