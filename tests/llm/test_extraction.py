"""Main text of made-up pages whose parts are known."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millwright.llm import extraction
from millwright.llm.page_blocks import page_blocks

SCHEMA = "page_id long, url string, html string, text string, n_chars int"
ASIDES = {
    "menu": '<nav><ul><li><a href="/a">Home<li>News</ul></nav>',
    "header": "<header><div>The Daily Page</div></header>",
    "notice": '<div class="cookie-notice"><p>We use cookies.</p><button>OK</button></div>',
    "form": "<form><label>Mail</label><input name=q><p>Write to us</p></form>",
    "sidebar": '<aside><h2>More</h2><p>Other stories</p></aside><div id="sidebar">Links</div>',
    "advert": "<div class='ad'>Buy now &amp; save</div>",
    "comments": '<section id="comments"><div class="comment"><p>Nice text!</p></div></section>',
    "footer": "<footer>&copy; 2020 <p>Imprint</p></footer>",
}
ARTICLE = "<h1>A   title</h1><p>First <b>bold</b>\n text&nbsp;&lt;here&gt;.<p>Second<br>line.<ul><li>One<li>Two</ul>"
TEXT = "A title\nFirst bold text <here>.\nSecond line.\nOne\nTwo"


@pytest.fixture(scope="module")
def labeller(spark, medium_dir):
    return extraction.train_labeller(spark.read.parquet(f"{medium_dir}/pages.parquet"))


def test_main_text_without_the_rest(spark, labeller):
    pages = []
    for tag in ("article", "main", 'div class="content"'):
        main = f"<{tag}>{ARTICLE}</{tag.split()[0]}>"
        pages += [f"<html><body>{aside}{main}{ASIDES['footer']}" for aside in ASIDES.values()]
        pages.append(f"<html><body>{''.join(ASIDES.values())}{main}{''.join(ASIDES.values())}</body></html>")
        pages.append(f"<html><body><{tag}>{ARTICLE}{ASIDES['comments']}</{tag.split()[0]}></body></html>")
    rows = [(i, "u", html, "clash", 0) for i, html in enumerate(pages)]
    found = extraction.extract_text(spark.createDataFrame(rows, SCHEMA), labeller).collect()
    right = [r.text == TEXT and r.n_chars == len(TEXT) for r in found]
    assert len(right) == 30 and sum(right) >= 28


@pytest.mark.parametrize("paragraphs,ids", [(1, True), (1, False), (12_000, True)])
def test_learns_from_equal_and_from_long_pages(spark, paragraphs, ids):
    html = f"<html><body>{ASIDES['menu']}<article>{'<p>Some words</p>' * paragraphs}</article>{ASIDES['footer']}"
    pages = spark.range(3_000 if paragraphs == 1 else 30).withColumn("url", F.lit("u")).withColumn("html", F.lit(html))
    pages = pages.select((F.col("id") if ids else F.lit(None)).alias("page_id"), "url", "html")
    texts = {r.text for r in extraction.extract_text(pages).select("text").distinct().collect()}
    assert texts == {"\n".join(["Some words"] * paragraphs)}


def test_odd_pages(spark, labeller):
    long = "<article>" + "<p>word</p>" * 30_000 + "</article>"
    odd = [None, "", "<", "<p", "<!-- x", "<script>a</p>", "<article></article>", long, "<a '" * 3_000]
    table = spark.createDataFrame([(1, None, html, "", 0) for html in odd], SCHEMA)
    found = [r.text for r in extraction.extract_text(table, labeller).collect()]
    assert len(found) == len(odd)
    assert found[0] == found[1] == found[4] == found[5] == found[6] == ""
    assert found[7] == "\n".join(["word"] * 30_000)
    assert extraction.extract_text(table.limit(0)).count() == 0


def test_blocks():
    html = '<DIV CLASS="Side bar-x"><p>a <i>b</i>c<!-- <p> --> d<p title="<p>">e</div>f<style>g</style> &#x41;&amp;lt;'
    assert page_blocks(html) == [
        (("div", "#side", "#bar", "#x", "p"), "a bc d"),
        (("div", "#side", "#bar", "#x", "p"), "e"),
        ((), "f A&lt;"),
    ]


def test_text_after_icons_stays():
    for icon in ("<svg-icon name=x></svg-icon>", "<svg/>", '<svg class="x" />', "<svg><path/><text>no</text></svg>"):
        for rest in ("", "<svg></svg>"):
            assert [b.text for b in page_blocks(f"<p>a</p>{icon}<p>b</p>{rest}")] == ["a", "b"]
    assert [b.text for b in page_blocks("<title-bar>a</title-bar><p>b")] == ["a", "b"]
