import re
import time
from html import unescape

import pytest

from taxroll.llm.common import read_raw
from taxroll.llm.page_text import extract_text, main_text, page_texts


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>Hi", "Hi"), ("plain &lt;text&gt;", "plain <text>"),
    ("<nav><a href=x>Home</a></nav>", ""),
    ("<p class='ad'>Buy now<p>Real &amp;\n true&nbsp;text", "Real & true text"),
    ("<body><div id=menu>Home</div><h1>Title</h1><p>b c<br>d<p>e<div class='comments'><p>I agree</div></body>",
     "Title\nb c d\ne"),
    ("<div><a href=x>Home</a> <a href=y>Other</a></div><div><h1>T</h1><p>A long paragraph with the text of "
     "this page, which goes on.</p><p>End.</p></div><div>Imprint</div>",
     "T\nA long paragraph with the text of this page, which goes on.\nEnd."),
    ("<header>Site</header><article><header><h1>T</h1></header><p>One.</p><aside>Box</aside><form>Name</form>"
     "<ul><li>Two<li>Three</ul><script>var a='<p>';</script><p>Four</article><footer>Imprint",
     "T\nOne.\nTwo\nThree\nFour"),
    ("<div class='has-sidebar'><p>One.</p><div class='sidebar'>Box</div></div>", "One."),
    ("<div class='page no-comments'><article><p>One.</p></article></div>", "One."),
    ("<div class='sidebar-right'><form id=page><div class=menu>Home</div><article><p>One.</p><div class=share>Post"
     "</div></article><div class=comments><article class=comment>I agree</article></div></form></div>", "One."),
    ("<article>One.</article><div class=related><article>Other</article></div>", "One."),
    ("<div id=banner-page><main>One.</main></div><aside><article>Other", "One."),
    ("<div>One.</div><div class=comments><article class=comment>I agree</article></div>", "One."),
    ("<p>One <svg class='icon'/>two.<p>Three<svg><path/></svg>.<script src=x />var a</script>", "One two.\nThree."),
    ("<p title=\"a > b\">x</p><!-- <p>no</p> --><p title=it's>y</p>", "x\ny"),
    ("<article><div class=related-work>One.</div><p id=share-price>Two.<section class='social-history'>Three.</section>"
     "<div class='share-buttons'>Post</div></article><section class='replies'>I agree</section><div class='alert'>We use"
     " cookies</div><div class='consent-box'>Accept</div>", "One.\nTwo.\nThree."),
    (f"<form action=x><div class=menu>Home</div><input name=q><p>{'One two. ' * 20}</p><p>{'Three. ' * 30}</p></form>",
     f"{'One two. ' * 20}".strip() + "\n" + f"{'Three. ' * 30}".strip()),
    (f"<p>{'One two. ' * 20}</p><form>{'Terms of use. ' * 9}<button>Send</button></form>", ("One two. " * 20).strip()),
])
def test_pages(html, text):
    assert main_text(html) == text


def test_line_blocks_find_the_article_among_unmarked_blocks():
    """No tag, class or id tells these menus, teasers and imprints from the article."""
    links = "".join(f"<div><a href=/{n}>A section of this site, number {n}</a></div>" for n in range(30))
    short = "".join(f"<div>{word}</div>" for word in ("Imprint", "Contact", "2024"))
    text = [f"Paragraph {n} of the article runs on for a while, with some more words in it." * 3 for n in range(6)]
    page = f"<body>{links}<div><h1>Title</h1>{''.join(f'<p>{t}</p>' for t in text)}</div>{links}{short}</body>"
    assert main_text(page) == "\n".join(["Title", *text])


@pytest.mark.parametrize("part", ["<a '", "<a ' ", "<a b=\"", "<a \"'>", "<div>", "<b>", "<b><div></div>", "</x>", "<b></i>",
                                  "<div class=menu><p>", "<form>", "<", "<!-", "<p>x", "<script>"])
def test_time_grows_in_proportion_to_the_page(part):
    def seconds(copies):
        start = time.perf_counter()
        main_text(part * copies + "<p>end</p>")
        return time.perf_counter() - start

    seconds(100)
    assert seconds(20_000) < 40 * max(0.002, min(seconds(2_000) for _ in range(3)))


@pytest.mark.parametrize("tag", ["div", "section", "td"])
@pytest.mark.parametrize("words", [(50, 900, 50), (10, 9000, 20, 20), (60, 60, 60, 2000), (4000, 12, 50, 4000, 60)])
def test_one_long_paragraph_does_not_rule_out_others(tag, words):
    blocks = [" ".join(["words"] * n) for n in words]
    page = "<div>Home</div>" + "".join(f"<{tag}>{b}</{tag}>" for b in blocks) + "<div>Imprint</div>"
    assert main_text(page) == "\n".join(blocks)


def test_crawled_pages_give_their_articles_in_full(spark, root):
    pages = {r.page_id: r.html for r in read_raw(spark, root, "pages").collect()}
    found = page_texts(spark, root).collect()
    assert len(found) == len(pages)
    for row in found:
        article = re.search("<article>(.*?)</article>", pages[row.page_id], re.DOTALL)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert row.text == "\n".join(b for b in blocks if b)
        assert row.n_chars == len(row.text)


def test_other_columns_and_long_pages(spark):
    pages = spark.createDataFrame([(1, "<p>" + "word " * 300_000, "old"), (None, None, "old")],
                                  "page_id long, html string, text string")
    found = extract_text(pages)
    assert found.columns == ["page_id", "text"]
    assert sorted(len(r.text) for r in found.collect()) == [0, 1_499_999]
    assert extract_text(pages.limit(0)).collect() == []
