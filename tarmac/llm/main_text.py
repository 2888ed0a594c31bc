"""The main text of web pages from flat text blocks.

A page is cut into blocks of text. Each has its word count and link density,
those of its neighbours, and whether the page marks it as part of its main
content or of something else. A decision tree, trained on a small labelled
table of such blocks, tells which blocks are the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Elements whose content is never text of the page.
HIDDEN = frozenset("head script style template noscript iframe object svg canvas audio video select textarea datalist".split())
#: Elements that hold something other than the article.
ASIDE = frozenset("nav footer aside menu dialog button".split())
MAIN = frozenset("article main".split())
#: Elements that start and end a block.
BLOCK = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark something other than the article.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promoted promotion banner "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar aside rail footer masthead complementary contentinfo "
    "cookie cookies consent gdpr notice notices alert popup modal overlay paywall subscribe subscription newsletter signup login "
    "comment comments commentlist disqus respond reply replies related recommended share sharing social widget widgets pagination pager".split()
)
REPLY_NAMES = frozenset("comment comments reply replies".split())
MAIN_NAMES = frozenset("article content main post entry story".split())

TABLE_COLUMNS = ("words", "link_density", "words_before", "links_before", "words_after", "links_after", "aside", "main", "page_has_main", "article")
#: Labelled blocks, made up after common page layouts. The last column says
#: whether the block belongs to the article. Blocks of all lengths, with few
#: links and many, stand in each part of the table, so that length decides only
#: on pages that do not mark their main content.
LABELLED_BLOCKS = (
    # In an element that holds something else.
    (6, 1.0, 0, 0.0, 6, 1.0, 1, 0, 1, 0),
    (1, 1.0, 1, 1.0, 1, 1.0, 1, 0, 1, 0),
    (1, 1.0, 1, 1.0, 40, 0.0, 1, 0, 0, 0),
    (12, 0.0, 1, 1.0, 8, 0.0, 1, 0, 1, 0),
    (45, 0.0, 3, 0.0, 60, 0.0, 1, 0, 1, 0),
    (80, 0.0, 60, 0.0, 4, 1.0, 1, 1, 1, 0),
    (30, 0.1, 90, 0.0, 30, 0.1, 1, 1, 1, 0),
    (9, 0.1, 70, 0.0, 0, 0.0, 1, 0, 1, 0),
    (2, 0.0, 2, 0.0, 2, 0.0, 1, 1, 1, 0),
    (150, 0.0, 4, 0.0, 9, 0.2, 1, 0, 0, 0),
    (500, 0.0, 80, 0.0, 80, 0.0, 1, 1, 1, 0),
    (250, 0.1, 0, 0.0, 0, 0.0, 1, 0, 0, 0),
    (25, 0.0, 60, 0.0, 60, 0.0, 1, 1, 1, 0),
    (110, 0.3, 110, 0.0, 5, 1.0, 1, 0, 0, 0),
    # In the main element of the page.
    (8, 0.0, 12, 0.0, 55, 0.0, 0, 1, 1, 1),
    (48, 0.0, 1, 1.0, 48, 0.0, 0, 1, 1, 1),
    (48, 0.0, 2, 0.0, 1, 0.0, 0, 1, 1, 1),
    (55, 0.0, 8, 0.0, 1, 0.0, 0, 1, 1, 1),
    (1, 0.0, 55, 0.0, 70, 0.0, 0, 1, 1, 1),
    (1, 1.0, 55, 0.0, 70, 0.1, 0, 1, 1, 1),
    (2, 0.0, 1, 0.0, 1, 0.0, 0, 1, 1, 1),
    (90, 0.1, 60, 0.0, 0, 0.0, 0, 1, 1, 1),
    (90, 0.2, 70, 0.0, 9, 0.0, 0, 1, 1, 1),
    (12, 1.0, 30, 0.0, 30, 0.0, 0, 1, 1, 1),
    (30, 1.0, 6, 1.0, 6, 1.0, 0, 1, 1, 1),
    (4, 1.0, 4, 1.0, 4, 1.0, 0, 1, 1, 1),
    (100, 0.0, 100, 0.0, 100, 0.0, 0, 1, 1, 1),
    (130, 0.0, 2, 1.0, 2, 1.0, 0, 1, 1, 1),
    (190, 0.5, 20, 0.0, 300, 0.0, 0, 1, 1, 1),
    (260, 0.0, 4, 0.0, 90, 0.3, 0, 1, 1, 1),
    (400, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1, 1),
    (3, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1, 1),
    # Beside the main element of the page.
    (5, 0.0, 5, 1.0, 12, 0.0, 0, 0, 1, 0),
    (40, 0.0, 5, 1.0, 12, 0.0, 0, 0, 1, 0),
    (90, 0.1, 60, 0.0, 0, 0.0, 0, 0, 1, 0),
    (48, 0.0, 2, 0.0, 1, 0.0, 0, 0, 1, 0),
    (2, 1.0, 2, 1.0, 2, 1.0, 0, 0, 1, 0),
    (100, 0.0, 100, 0.0, 100, 0.0, 0, 0, 1, 0),
    (130, 0.0, 2, 1.0, 2, 1.0, 0, 0, 1, 0),
    (260, 0.0, 4, 0.0, 90, 0.3, 0, 0, 1, 0),
    (400, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1, 0),
    (20, 0.0, 60, 0.0, 45, 0.0, 0, 0, 1, 0),
    # On a page that does not mark its main content.
    (60, 0.0, 8, 0.0, 45, 0.1, 0, 0, 0, 1),
    (25, 0.0, 60, 0.0, 45, 0.0, 0, 0, 0, 1),
    (120, 0.1, 3, 1.0, 2, 0.5, 0, 0, 0, 1),
    (7, 0.0, 2, 1.0, 80, 0.0, 0, 0, 0, 1),
    (4, 0.0, 70, 0.0, 60, 0.0, 0, 0, 0, 1),
    (1, 0.0, 0, 0.0, 50, 0.0, 0, 0, 0, 1),
    (2, 0.0, 3, 1.0, 45, 0.1, 0, 0, 0, 1),
    (18, 0.0, 0, 0.0, 0, 0.0, 0, 0, 0, 1),
    (22, 0.3, 3, 1.0, 4, 1.0, 0, 0, 0, 1),
    (50, 0.0, 60, 0.0, 1, 1.0, 0, 0, 0, 1),
    (90, 0.0, 1, 1.0, 1, 1.0, 0, 0, 0, 1),
    (90, 0.4, 20, 0.0, 20, 0.0, 0, 0, 0, 1),
    (160, 0.3, 90, 0.2, 90, 0.2, 0, 0, 0, 1),
    (300, 0.0, 300, 0.0, 6, 0.9, 0, 0, 0, 1),
    (500, 0.2, 5, 1.0, 0, 0.0, 0, 0, 0, 1),
    (20, 0.9, 2, 1.0, 3, 1.0, 0, 0, 0, 0),
    (3, 1.0, 3, 1.0, 60, 0.0, 0, 0, 0, 0),
    (5, 0.8, 90, 0.0, 4, 1.0, 0, 0, 0, 0),
    (35, 0.7, 60, 0.0, 3, 1.0, 0, 0, 0, 0),
    (120, 0.9, 60, 0.0, 60, 0.0, 0, 0, 0, 0),
    (4, 0.0, 3, 1.0, 3, 1.0, 0, 0, 0, 0),
    (3, 0.0, 4, 0.0, 2, 1.0, 0, 0, 0, 0),
    (2, 0.0, 0, 0.0, 3, 1.0, 0, 0, 0, 0),
)


@dataclass(frozen=True)
class Node:
    feature: int
    most: float
    low: Node | float
    high: Node | float


def train_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Node | float:
    """A classification tree: splits by Gini impurity until leaves are pure."""
    share = float(labels.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    impurity = lambda part: len(part) * part.mean() * (1 - part.mean()) if len(part) else 0.0
    splits = []
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for most in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= most
            splits.append((round(impurity(labels[low]) + impurity(labels[~low]), 9), feature, float(most)))
    if not splits:
        return share
    _, feature, most = min(splits)
    low = rows[:, feature] <= most
    return Node(feature, most, train_tree(rows[low], labels[low], depth - 1), train_tree(rows[~low], labels[~low], depth - 1))


@cache
def block_tree() -> Node | float:
    table = np.array(LABELLED_BLOCKS, float)
    return train_tree(table[:, :-1], table[:, -1])


def is_article(features: tuple[float, ...], tree: Node | float) -> bool:
    while isinstance(tree, Node):
        tree = tree.low if features[tree.feature] <= tree.most else tree.high
    return tree > 0.5


#: Words of a text block that is no label or hint of a form.
PARAGRAPH = 20

#: What holds outside all elements.
OUTSIDE = ("", False, False, False, ())


@dataclass
class Block:
    text: str
    words: int
    link_density: float
    aside: bool
    main: bool
    marks: tuple[int, ...] = ()


class BlockParser(HTMLParser):
    """Collects a page's text blocks. Elements left open end with the element
    around them; an end tag without a start is ignored.

    A form, or a name such as 'sidebar', marks all that an element holds as
    something other than the article, unless the element is a wrapper of the
    page's layout: one around its main element or first article, or one that
    holds most of the page's text and its title or, in a form, a paragraph.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, bool, bool, tuple[int, ...]]] = []  # name, hidden, aside, main, marks
        self.marks = 0
        self.forms: set[int] = set()
        self.around_main: set[int] = set()
        self.around_title: set[int] = set()
        self.found_main = False
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = False

    def _end_block(self) -> None:
        text = re.sub(r"\s+", " ", "".join(self.parts)).strip()
        if text:
            words = text.count(" ") + 1
            _, _, aside, main, marks = self.open[-1] if self.open else OUTSIDE
            self.blocks.append(Block(text, words, min(1.0, self.linked / words), aside, main, marks))
        self.parts.clear()
        self.linked, self.in_link = 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK:
            self._end_block()
            if tag == "p" and self.open and self.open[-1][0] == "p" or tag == "li" and self.open and self.open[-1][0] == "li":
                self.open.pop()
        if tag == "br":
            self.parts.append("\n")
        if tag == "a":
            self.in_link = True
        if tag in VOID or tag not in BLOCK and tag not in HIDDEN:
            return
        _, hidden, aside, main, marks = self.open[-1] if self.open else OUTSIDE
        if tag not in ("html", "body"):
            own = {k: v or "" for k, v in attrs}
            names = set(re.split("[^a-z0-9]+", " ".join(own.get(k, "") for k in ("class", "id", "role")).lower()))
            aside = aside or tag in ASIDE or tag == "header" and not main
            if tag in MAIN and not aside and (tag == "main" or not self.found_main) and not names & REPLY_NAMES:
                self.found_main = True
                self.around_main.update(marks)
            if tag == "h1":
                self.around_title.update(marks)
            if tag == "form" or tag not in MAIN and names & ASIDE_NAMES:
                self.marks += 1
                marks = (*marks, self.marks)
                if tag == "form":
                    self.forms.add(self.marks)
            main = main or tag in MAIN or bool(names & MAIN_NAMES) and not names & ASIDE_NAMES
            hidden = hidden or tag in HIDDEN or "hidden" in own or own.get("aria-hidden") == "true"
            hidden = hidden or "display:none" in own.get("style", "").replace(" ", "").lower()
        self.open.append((tag, hidden, aside, main, marks))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # outside SVG, HTML ignores the closing slash

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag not in BLOCK and tag not in HIDDEN:
            return
        self._end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][1]:
            return
        self.parts.append(data)
        if self.in_link:
            self.linked += len(data.split())

    def close(self) -> None:
        super().close()
        self._end_block()
        plain, longest = Counter(), Counter()
        for b in self.blocks:
            own = 0 if b.aside else b.words * (1 - b.link_density)
            for mark in (0, *b.marks):
                plain[mark] += own
                longest[mark] = max(longest[mark], own)
        wrappers = self.around_title | {m for m in self.forms if longest[m] >= PARAGRAPH}
        layout = self.around_main | {m for m in wrappers if 2 * plain[m] > plain[0]}
        for b in self.blocks:
            b.aside = b.aside or not layout.issuperset(b.marks)


def main_text(html: str, tree: Node | float) -> str:
    """The blocks of a page's article, in page order, one per line."""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    blocks = parser.blocks
    has_main = any(b.main and not b.aside for b in blocks)
    none = Block("", 0, 0.0, False, False)
    kept = []
    for i, b in enumerate(blocks):
        before, after = blocks[i - 1] if i else none, blocks[i + 1] if i + 1 < len(blocks) else none
        features = (b.words, b.link_density, before.words, before.link_density, after.words, after.link_density, b.aside, b.main, has_main)
        if is_article(features, tree):
            kept.append(b.text)
    return "\n".join(kept)


def with_main_text(pages: DataFrame, name: str = "text") -> DataFrame:
    """Add the main text of each page's ``html``. A null or empty page, or one
    without an article, gives an empty text. Other columns stay as they are;
    one already called ``name`` is replaced."""

    @arrow_udf("string")
    def extract(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tree = block_tree()
        for part in parts:
            yield pa.array([main_text(page, tree) if page else "" for page in part.to_pylist()], pa.string())

    return pages.withColumn(name, extract(F.col("html").cast("string")))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
