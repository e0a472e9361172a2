"""The main text of web pages by tree scoring.

Every block of text passes points, for its length and commas, to the elements around it;
an element's points are discounted by the share of its text inside links. The best element
holds the article; siblings with enough points of their own belong to it as well, and so do
paragraphs, sections and headings beside it that read like text rather than links. Parts
marked as menus, headers, adverts, forms, comments and the like are left out beforehand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklab.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that never hold article text.
DROPPED = frozenset("""aside audio button canvas datalist dialog embed footer head iframe input label map menu nav noscript
    object option script select style svg template textarea title video""".split())
DROPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in class names and ids that mark such parts.
DROPPED_NAMES = frozenset("""ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    consent cookie cookies dialog disclaimer disqus donate footer form gdpr login masthead menu modal nav navbar navigation newsletter
    notice overlay pager pagination popup promo promoted promotion recommended related respond rss search share sharing sidebar
    signup skip social sponsor sponsored subscribe subscription tags toolbar topbar widget""".split())
MAIN = frozenset(["article", "main"])
#: Start tags that end an open element: a new paragraph ends the last one, a new list item the last item.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}, "body": {"head"}}
SCOPES = frozenset("html body table ul ol dl div section article main".split())

LEAST_LENGTH, LEVELS, SIBLING_SHARE = 25, 5, 0.2
#: A paragraph beside the article belongs to it if it is longer than this with few links, or a sentence without any.
LONG_PARAGRAPH, FEW_LINKS = 80, 0.25
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SENTENCE_END = re.compile(r"[.!?…]['\"”’»)]*(?:\s|$)|[。！？]")


class _Page(HTMLParser):
    """Elements in page order, each with its parent, and the blocks of text between their borders."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.marked, self.named = ["html"], [0], [False], [False]
        self._open_tags: Counter = Counter()
        self.open = [0]
        self.blocks: list[tuple[int, str, int]] = []
        self._text: list[str] = []
        self._linked = self._links = self._unread = 0
        self.feed(html)
        self.close()
        self._end_block()

    def parse_comment(self, i: int, report: bool = True) -> int:
        """The end of the comment at ``i``; one that is never closed takes the rest of the page."""
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag in BLOCKS:
            self._close("p", SCOPES)
            for other in CLOSES.get(tag, ()):
                self._close(other, SCOPES)
            self._end_block()
        if tag in VOID:
            return
        if tag == "body":
            self._close("head", frozenset())
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.marked.append(_is_marked(tag, dict(attrs)))
        self.named.append(_is_named(tag, dict(attrs)))
        self._open_tags[tag] += 1
        self.open.append(len(self.tags) - 1)
        self._links += tag == "a"
        self._unread += tag in DROPPED

    def handle_endtag(self, tag: str) -> None:
        self._close(tag, frozenset() if tag in SCOPES else SCOPES - {tag})

    def handle_data(self, data: str) -> None:
        if self._unread:
            return
        self._text.append(data)
        if self._links:
            self._linked += len(data)

    def _close(self, tag: str, within: frozenset[str]) -> None:
        """Close the innermost open ``tag`` and what it holds, unless one of ``within`` lies between."""
        if not self._open_tags[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[depth]]
            if name == tag:
                closed = [self.tags[i] for i in self.open[depth:]]
                if not BLOCKS.isdisjoint(closed):
                    self._end_block()
                self._open_tags.subtract(closed)
                self._links -= closed.count("a")
                self._unread -= sum(t in DROPPED for t in closed)
                del self.open[depth:]
                return
            if name in within:
                return

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self.open[-1], text, min(self._linked, len(text))))
        self._text, self._linked = [], 0


def _is_marked(tag: str, attrs: dict[str, str | None]) -> bool:
    if tag in DROPPED or "hidden" in attrs or attrs.get("aria-hidden") == "true":
        return True
    own = {"form"} if tag == "form" else set()
    if (attrs.get("role") or "").lower() in DROPPED_ROLES - own:
        return True
    return "none" in (attrs.get("style") or "") and bool(re.search(r"display\s*:\s*none", attrs["style"]))


def _is_named(tag: str, attrs: dict[str, str | None]) -> bool:
    """True if a class name or the id has a word that marks a part beside the article."""
    if tag in ("html", "body"):
        return False
    own = {"form"} if tag == "form" else set()
    names = re.sub(r"(has|no|with|without)[-_]\w+", "", f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower())
    return bool(names.strip()) and not (DROPPED_NAMES - own).isdisjoint(re.split(r"[^a-z]+", names))


def _leave_out_doubtful(page: _Page, holds_main: list[bool], out: list[bool]) -> None:
    """Mark forms and elements named like side parts in ``out``, except those around the main text.

    That is an article, or over half of the page's text outside links. On pages with an article names always count outside it.
    """
    plain = [0] * len(out)
    for at, text, in_links in page.blocks:
        plain[at] += 0 if out[at] else len(text) - in_links
    for i in range(len(out) - 1, 0, -1):
        plain[page.parents[i]] += plain[i]
    for i in range(1, len(out)):
        small = 2 * plain[i] <= plain[0]
        out[i] |= out[page.parents[i]] or not holds_main[i] and (
            page.tags[i] == "form" and small or page.named[i] and (small or holds_main[0]))


def main_text(html: str | None) -> str:
    """The article of a whole page: its blocks in page order, two line breaks between them; empty if there is none."""
    if not html:
        return ""
    page = _Page(html)
    n, parents, tags = len(page.tags), page.parents, page.tags
    holds_main = [t in MAIN for t in tags]
    for i in range(n - 1, 0, -1):
        holds_main[parents[i]] |= holds_main[i]
    in_main, out = [False] * n, [False] * n
    for i in range(1, n):
        up = parents[i]
        in_main[i] = in_main[up] or tags[i] in MAIN
        header = tags[i] == "header" and not in_main[i]
        out[i] = out[up] or (tags[i] in DROPPED or not holds_main[i]) and (page.marked[i] or header)
    if "form" in tags or any(page.named):
        _leave_out_doubtful(page, holds_main, out)
    blocks = [b for b in page.blocks if not out[b[0]]]
    if not blocks:
        return ""

    points, length, linked = [0.0] * n, [0] * n, [0] * n
    for at, text, in_links in blocks:
        length[at] += len(text)
        linked[at] += in_links
        if len(text) >= LEAST_LENGTH:
            own, up = 1 + text.count(",") + min(len(text) / 100, 3), at if tags[at] not in ("p", "pre", "td", "li") else parents[at]
            for level in range(LEVELS):
                points[up] += own / (1, 2, 6, 9, 12)[level]
                if not up:
                    break
                up = parents[up]
    for i in range(n - 1, 0, -1):
        length[parents[i]] += length[i]
        linked[parents[i]] += linked[i]
    score = [p * (1 - k / max(1, m)) for p, k, m in zip(points, linked, length)]
    best = max(range(n), key=lambda i: (score[i], tags[i] in MAIN and length[i] > 0, i))
    if not score[best]:
        best = max((i for i in range(n) if tags[i] in MAIN and length[i]), key=length.__getitem__, default=0)
    around = best
    while around and tags[around] not in MAIN:
        around = parents[around]
    best = around or best

    beside = [i for i in range(1, n) if best and parents[i] == parents[best] and length[i]]
    top = list(range(n))
    for i in range(1, n):
        top[i] = i if parents[i] == parents[best] else top[parents[i]]
    sentences = {top[at] for at, text, _ in blocks if _SENTENCE_END.search(text)} if tags[best] not in MAIN else set()
    kept, belongs = [i == best for i in range(n)], False
    for i in reversed(beside):
        few_links = linked[i] < FEW_LINKS * length[i]
        if i == best or score[i] >= max(10, SIBLING_SHARE * score[best]):
            belongs = True
        elif tags[best] in MAIN:
            belongs = False
        elif tags[i] in HEADINGS:
            belongs = belongs and few_links  # A heading goes with what follows it.
        else:
            belongs = tags[i] in ("p", "section") and (
                few_links and length[i] > LONG_PARAGRAPH or not linked[i] and i in sentences)
        kept[i] = belongs
    for i in range(1, n):
        kept[i] |= kept[parents[i]]
    return "\n\n".join(text for at, text, _ in blocks if kept[at])


def extracted(html: Column) -> Column:
    """The main text of a column of pages."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None)

    return texts(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row; a NULL or empty page has an empty text."""
    return pages.select("page_id", "url", extracted(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def main_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_texts(read_table(spark, data_dir, "pages"))
