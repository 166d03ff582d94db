"""Main text of web pages by scoring the page's tree.

Each paragraph earns points for its length and commas, less the share of its text inside links, and passes
them to its ancestors, half as many at each step up. The ancestor with most points holds the article; its
siblings are kept if they earned a good part of as much, or are headings or text of some length with few links. An
<article> around it is kept whole, and so is a container with text of its own beside it. Navigation, forms and the like
never count, nor does what is only named like them, unless the page has no other article.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SKIPPED = {"script", "style", "nav", "header", "footer", "aside", "form", "noscript", "template", "iframe", "svg", "object",
           "button", "select", "textarea", "head", "dialog", "menu", "canvas", "audio", "video"}
#: Words in a class, id or role that mark what is not the article.
ASIDE = re.compile(r"(?:^|[\s_-])(?<!has[_-])(?<!no[_-])(?<!with[_-])(?<!without[_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|"
                   r"disqus|footer|header|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|search|share|"
                   r"sharing|sidebar|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section",
          "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: A new one of these ends an open one in the same list, table or row.
ENDS_LIKE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = {"ul", "ol", "dl", "table"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Characters from which text beside the article's container belongs to it, and the most of them in links.
LONG, LINKED = 80, 0.25
ARTICLE = {"article": 25.0, "main": 25.0}
#: Points below which no article is found: less than a short sentence has.
LEAST = 1.2
PAGE = {"#page", "html", "body"}


class PageTree(HTMLParser):
    """Containers of a page as parallel lists, and its text blocks in page order."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.tags = [-1], ["#page"]
        self.named: set[int] = set()  # containers with a name that marks what is not the article
        self.open: list[tuple[str, int]] = [("#page", 0)]  # tag and container of each open element
        self.open_blocks: list[int] = []  # where the blocks among them are, so that unclosed inline tags cost nothing
        self.open_tags: Counter[str] = Counter()
        self.skip = self.link = 0
        self.blocks: list[tuple[int, str, int]] = []  # container, text, characters in links
        self.text: list[str] = []
        self.linked = 0
        self.feed(html.replace("<![", "<!-["))
        self.close()
        self.end_block()

    def end_block(self) -> None:
        if self.text:
            if text := " ".join("".join(self.text).split()):
                self.blocks.append((self.open[-1][1], text, self.linked))
            self.text, self.linked = [], 0

    def pop(self, to: int) -> None:
        """Close all elements opened since ``to`` of them were open."""
        if self.open_blocks and self.open_blocks[-1] >= to:
            self.end_block()
            del self.open_blocks[bisect_left(self.open_blocks, to):]
        for tag, container in self.open[to:]:
            self.open_tags[tag] -= 1
            self.skip -= container < 0
            self.link -= tag == "a"
        del self.open[to:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCKS:
            self.end_block()
            for k in reversed(self.open_blocks.copy()):
                name = self.open[k][0]
                if name == "p" or name in ENDS_LIKE.get(tag, ()):
                    self.pop(k)
                elif name in LISTS or tag not in ENDS_LIKE:
                    break
        if tag in EMPTY:
            return
        named = tag not in ("html", "body", "article", "main") and any(
            k in ("class", "id", "role") and v and ASIDE.search(v) for k, v in attrs if k != "id" or tag not in HEADINGS)
        if tag in SKIPPED or named and tag not in BLOCKS:
            self.end_block() if tag in BLOCKS or tag in SKIPPED else None
            self.skip += 1
            self.push(tag, -1)
            return
        container = self.open[-1][1]
        if tag in BLOCKS and (tag != "p" or named) and container >= 0:
            self.parent.append(container)
            self.tags.append(tag)
            container = len(self.tags) - 1
            if named:
                self.named.add(container)
        elif container < 0:
            self.skip += 1
        self.link += tag == "a"
        self.push(tag, container)

    def push(self, tag: str, container: int) -> None:
        if tag in BLOCKS:
            self.open_blocks.append(len(self.open))
        self.open_tags[tag] += 1
        self.open.append((tag, container))

    def handle_endtag(self, tag: str) -> None:
        if not self.open_tags[tag]:
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                self.pop(k)
                break

    def handle_data(self, data: str) -> None:
        if not self.skip:
            self.text.append(data)
            self.linked += len(data) if self.link else 0


def scores(page: PageTree, blocks: list[tuple[int, str, int]]) -> list[float]:
    """Points of each container from ``blocks``: a part of each paragraph's, half as much at each step up."""
    points = [0.0] * len(page.tags)
    for container, text, linked in blocks:
        gain = (1 + text.count(",") + min(len(text) / 100, 30)) * (1 - min(1.0, linked / len(text)))
        while container >= 0 and gain > 0.01:
            points[container] += gain
            container, gain = page.parent[container], gain / 2
    return points


def without_asides(page: PageTree) -> list[tuple[int, str, int]]:
    """The blocks outside containers that are named like comments, sidebars and the like, however long those are.

    If next to nothing is left, the page's article is in such a container, which then was misnamed: the one with most
    text stays, without what is named so inside it.
    """
    def left(forgiven: set[int]) -> list[tuple[int, str, int]]:
        gone = [False] * len(page.tags)
        for k in range(1, len(gone)):  # parents come before their children
            gone[k] = gone[page.parent[k]] or k in page.named and k not in forgiven
        return [block for block in page.blocks if not gone[block[0]]]

    forgiven: set[int] = set()
    blocks = left(forgiven)
    text = [0] * len(page.tags)  # characters outside links in a container and all that it holds
    for container, block, linked in page.blocks:
        text[container] += max(0, len(block) - linked)
    for k in range(len(text) - 1, 0, -1):
        text[page.parent[k]] += text[k]
    outermost = sorted(page.named, key=lambda k: (-text[k], k))  # what holds another has as much text and comes first
    for k in outermost:
        if text[k] == 0 or max(scores(page, blocks)) >= LEAST:
            break
        forgiven.add(k)
        blocks = left(forgiven)
    return blocks


def main_text(html: str) -> str:
    """The article's blocks in page order, one a line; empty if the page has no text outside its frame."""
    page = PageTree(html)
    blocks = without_asides(page)
    if not blocks:
        return ""
    earned = scores(page, blocks)
    points = [p + ARTICLE.get(tag, 0.0) * (p > 0) for p, tag in zip(earned, page.tags)]
    best = max(range(len(points)), key=lambda k: (points[k], -k))
    around = best
    while around > 0 and page.tags[around] != "article":
        around = page.parent[around]
    best = around if around > 0 else best
    prose = {container for container, text, linked in blocks if linked <= LINKED * len(text)}
    while page.tags[best] != "article" and page.tags[page.parent[best]] not in PAGE and page.parent[best] in prose:
        best = page.parent[best]  # text stands beside the container, so the article goes on there
    beside = page.parent[best]
    kept = {best} | {k for k in range(1, len(points)) if page.parent[k] == beside and earned[k] >= max(10, earned[best] / 4)}
    kept |= {container for container, text, linked in blocks if page.parent[container] == beside and linked <= LINKED * len(text)
             and (page.tags[container] in HEADINGS or page.tags[container] == "section" and len(text) >= LONG)}
    inside = [False] * len(points)
    for k in range(len(points)):
        inside[k] = k in kept or page.parent[k] >= 0 and inside[page.parent[k]]
    return "\n".join(text for container, text, linked in blocks
                     if inside[container] or container == beside and len(text) >= LONG and linked <= LINKED * len(text))


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of each row's whole ``html`` and its code points.

    Null and empty pages have an empty text. Broken markup is read as far as it goes; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [main_text(html.as_py() or "") for html in part.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark.read.parquet(f"{tables_dir}/pages.parquet"))
