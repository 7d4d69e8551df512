"""Main text of web pages by line-block distribution.

Stripping the markup leaves one line per block element.  The lengths of the text on a few
neighbouring lines are summed; where the sums surge the article begins, where they dive it ends,
and the lines between are its text.  Both points then move outwards to the edges of the elements
they lie in, so that a short first heading or last paragraph stays.

Blocks that are never article text (menus, page headers, footers, sidebars, notices, adverts,
forms, scripts, comments) are stripped with the markup, by tag or by the words of their class, id
and role.  A block around the page's article is not one of them, whatever its name.  Text inside links counts nothing in the sums, so a list of links makes no surge.
"""

import re
from collections import defaultdict
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxroll.llm.common import read_raw

#: Elements whose content is code or data: it ends at the next closing tag of that name.  Of them,
#: only an svg can end within its opening tag.
RAW = frozenset({"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe"})
#: Elements that are never part of an article.
STRIPPED = frozenset({"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"})
#: Those that are stripped even around an article; a form may hold the whole page.
NEVER_WRAPPERS = STRIPPED - {"form"}
#: Words of a class, id or role that mark such a block.
STRIPPED_WORDS = frozenset({
    "ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation",
    "newsletter", "notice", "notices", "popup", "promo", "related", "replies", "responses", "share", "sharing",
    "sidebar", "social", "sponsor", "sponsored", "subscribe"})
#: Words that may stand beside them.  Any other one names a subject (``share-price``) or tells what a
#: block has or lacks (``has-sidebar``).
NEUTRAL_WORDS = frozenset({
    "", "a", "area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "col", "container",
    "content", "form", "global", "header", "icons", "inner", "item", "items", "js", "left", "links", "list", "main",
    "media", "message", "module", "outer", "page", "panel", "posts", "primary", "reader", "right", "secondary",
    "section", "signup", "site", "slot", "stories", "the", "thread", "top", "unit", "user", "widget", "wrap",
    "wrapper"})
#: Elements without content.
VOID = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
                  "track", "wbr"})
#: Elements that run on within a line; all others start a new one.
INLINE = frozenset({
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "br", "img", "wbr"})
#: Elements that an opening tag of a block ends by itself.
SELF_CLOSING = frozenset({"p", "li", "dt", "dd", "tr", "td", "th", "option"})
#: Elements that hold text of one kind; surge and dive points move out to their edges.
CONTAINERS = frozenset({"article", "main", "section", "div", "td", "body"})

#: Quotes count only after an equals sign, so a stray one does not hide what follows.  Nothing is
#: tried twice: a broken tag costs no more than its length.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>
                        |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>""", re.DOTALL | re.VERBOSE)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
RAW_ENDS = {tag: re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE) for tag in RAW}
#: Runs of text from this length on are sentences rather than labels.
SENTENCE = 80
WINDOW_LINES = 3
#: Longer lines count as this long in the sums: a paragraph is one, however long its neighbours are.
PARAGRAPH = 240


def is_marked(attributes: str) -> bool:
    """Whether a class, id or role names a block that is never article text."""
    names = " ".join(MARKS.findall(attributes)).lower().split() if attributes else ()
    return any(not STRIPPED_WORDS.isdisjoint(words) and STRIPPED_WORDS | NEUTRAL_WORDS >= words
               for words in (set(re.split(r"[^a-z]+", name)) for name in names))


def is_stripped(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is boilerplate.  The header of an article belongs to it."""
    if tag in STRIPPED or tag == "header" and not in_article:
        return True
    return tag not in ("html", "body", "article", "main") and is_marked(attributes)


def text_lines(html: str, wrappers: frozenset[int] = frozenset()) -> list[tuple[str, int, int]]:
    """The page's lines: text, length of the text outside links, number of the element around it.

    ``wrappers`` are places of opening tags whose elements are not stripped.  If the page's main
    element, or all its articles, turn out to lie in stripped blocks, the page is read again with
    the elements around them as wrappers.  Comments and teasers are often articles too, so one in
    a stripped block does not count beside an article outside.  A form with more paragraphs than
    the rest of the page is a wrapper too.
    """
    lines: list[tuple[str, int, int]] = []
    parts: list[str] = []
    open_tags: list[tuple[str, int]] = [("body", 0)]  # name, number of the container
    places = [0]  # of the open tags
    depths: dict[str, list[int]] = defaultdict(list)  # where each name is open
    blocks = [0]  # depths of the open tags that are not inline
    around: dict[str, set[int]] = {"main": set(), "article": set()}  # those stripped
    in_forms: dict[int, int] = defaultdict(int)  # characters of paragraphs in each stripped form
    article_kept = False
    linked = stripped = numbers = at = outside = 0
    last = html.rfind(">")

    def in_article() -> bool:
        return bool(depths["article"] or depths["main"])

    def end_line():
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                lines.append((text, max(0, len(text) - linked), open_tags[-1][1]))
            parts.clear()
        linked = 0

    def close(depth: int):
        """Ends the elements from ``depth`` on."""
        nonlocal stripped
        if blocks[-1] >= depth:
            end_line()
        while blocks[-1] >= depth:
            blocks.pop()
        for tag, _ in open_tags[depth:]:
            depths[tag].pop()
        del open_tags[depth:], places[depth:]
        if stripped >= depth:
            stripped = 0

    def add(text: str):
        nonlocal linked, outside
        length = len(text) if len(text) >= SENTENCE and not text.isspace() else 0
        if text and not stripped:
            parts.append(text)
            outside += length
            if any(t == "a" for t, _ in open_tags[-3:]):
                linked += len(text)
        elif length and open_tags[stripped][0] == "form":
            in_forms[places[stripped]] += length

    while at <= last and (found := MARKUP.search(html, at)):
        add(html[at:found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if depths[tag]:
                close(depths[tag][-1])
            continue
        if tag == "svg" and found[3].endswith("/"):
            continue
        if tag in RAW:
            end = RAW_ENDS[tag].search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag == "br":
            add(" ")
        if tag not in INLINE:
            if tag not in VOID:
                implied = blocks[-1]
                if implied and open_tags[implied][0] in SELF_CLOSING \
                        and (open_tags[implied][0] == "p" or open_tags[implied][0] == tag):
                    close(implied)
            end_line()
        if tag in VOID or found[3].endswith("/"):
            continue
        number = open_tags[-1][1]
        if tag in CONTAINERS and not in_article():
            numbers += 1  # what lies deeper in an article belongs to it
            number = numbers
        if tag == "main" or tag == "article" and not is_marked(found[3]):
            if stripped:
                around[tag].update(places[1:] if not around[tag] else places[stripped:])
            else:
                article_kept = True
        if not stripped and (tag in NEVER_WRAPPERS or at not in wrappers) and is_stripped(tag, found[3], in_article()):
            stripped = len(open_tags)
        if tag not in INLINE:
            blocks.append(len(open_tags))
        depths[tag].append(len(open_tags))
        open_tags.append((tag, number))
        places.append(at)
    add(html[at:])
    end_line()
    missed = around["main"] or (set() if article_kept else around["article"])
    form = max(in_forms, key=in_forms.__getitem__, default=None)
    if not missed and form is not None and in_forms[form] > outside and not article_kept:
        missed = {form}
    return lines if missed <= wrappers else text_lines(html, wrappers | missed)


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty if the page has no text."""
    lines = text_lines(html or "")
    if not lines:
        return ""
    lengths = [min(n, PARAGRAPH) for _, n, _ in lines]
    sums = [sum(lengths[i:i + WINDOW_LINES]) for i in range(len(lines))]
    peak = max(range(len(lines)), key=sums.__getitem__)
    longest = max(lengths)
    dense = [i for i, n in enumerate(lengths) if n >= longest / 8]
    surge = next((i for i in dense if sums[i] >= sums[peak] / 4), peak)
    dive = next((i for i in reversed(dense)
                 if sum(lengths[max(0, i - WINDOW_LINES + 1):i + 1]) >= sums[peak] / 4), peak)
    while surge and lines[surge - 1][2] == lines[surge][2]:
        surge -= 1
    while dive + 1 < len(lines) and lines[dive + 1][2] == lines[dive][2]:
        dive += 1
    return "\n".join(text for text, _, _ in lines[surge:dive + 1])


@F.pandas_udf(T.StringType())
def main_text_column(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None).astype(object)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` in ``text_col`` in place of the HTML.

    White space inside a block becomes one space, blocks are joined by line feeds, and character
    references are decoded.  NULL, empty and textless pages give an empty text.  A column that
    already has the name ``text_col`` is replaced.
    """
    keep = [c for c in pages.columns if c.lower() not in (html_col.lower(), text_col.lower())]
    return pages.select(*keep, main_text_column(F.col(html_col)).alias(text_col))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length for every crawled page."""
    pages = read_raw(spark, root, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
