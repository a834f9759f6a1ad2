"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page is read as a flat list of text blocks. The tree sees each block's word count and link density,
those of the blocks before and after it, and whether the block lies in an element that is page
furniture or the article. Forms and elements with a name like furniture only count as such if they hold less than
half of the page's running text, as some pages put all they have into one. It is trained on the table below each time, which takes
milliseconds, so a changed row takes effect at once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.session import ship_library

# Elements that begin and end a block.
BLOCK = set(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is never text of the page.
HIDDEN = set("applet audio button canvas datalist embed head iframe math noscript object option script select style svg template textarea title video".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = set("aside dialog footer menu nav".split())
# Words of class, id and role that name page furniture.
FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies consent copyright disclaimer disqus footer header masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo promotion recommended related replies reply respond share sharing sidebar skip social sponsor "
    "sponsored subscribe teaser toolbar widget".split()
)

# Names of what readers write, which may be longer than the article.
COMMENT_NAMES = set("comment comments disqus replies reply respond".split())
# Elements whose end tag may be missing: which open ones they end, and within which element.
ENDS = {
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"td", "th", "tr"}, {"table"}),
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
}

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "furniture", "article")
# Typical blocks: the features above, then 1 for main text. Links are shares of the words.
LABELLED = """
6 1.0 0 0.0 8 0.0 1 0 0      8 0.0 6 1.0 9 0.0 1 0 0      30 0.0 5 1.0 40 0.0 1 0 0    12 0.1 50 0.0 0 0.0 1 0 0
3 0.0 60 0.0 4 0.0 1 1 0     45 0.0 80 0.0 30 0.0 1 1 0   7 1.0 20 0.0 6 1.0 1 1 0     1 0.0 90 0.0 0 0.0 1 0 0
9 0.0 8 0.0 60 0.0 0 1 1     80 0.0 9 0.0 45 0.1 0 1 1    1 0.0 70 0.0 1 0.0 0 1 1     4 0.0 1 0.0 90 0.0 0 1 1
5 1.0 60 0.0 70 0.0 0 1 1    30 0.4 12 0.0 0 0.0 0 1 1    2 1.0 3 1.0 2 1.0 0 1 0      150 0.0 0 0.0 0 0.0 0 1 1
1 1.0 0 0.0 1 1.0 0 0 0      2 1.0 1 1.0 1 1.0 0 0 0      4 1.0 3 1.0 40 0.0 0 0 0     20 0.9 4 1.0 25 0.8 0 0 0
3 0.0 2 1.0 3 1.0 0 0 0      5 0.0 4 1.0 0 0.0 0 0 0      8 0.5 3 1.0 5 0.7 0 0 0      6 0.0 0 0.0 4 1.0 0 0 0
60 0.0 8 0.0 50 0.0 0 0 1    40 0.1 60 0.0 5 1.0 0 0 1    25 0.0 2 1.0 70 0.0 0 0 1    90 0.2 40 0.0 35 0.0 0 0 1
7 0.0 60 0.0 50 0.0 0 0 1    4 0.0 35 0.0 80 0.0 0 0 1    9 0.0 3 1.0 70 0.0 0 0 1     3 0.0 90 0.1 40 0.0 0 0 1
18 0.0 30 0.0 3 1.0 0 0 1    22 0.0 0 0.0 0 0.0 0 0 1     5 0.0 0 0.0 0 0.0 0 0 1      30 0.3 25 0.0 28 0.0 0 0 1
8 0.0 0 0.0 9 0.0 0 1 1      3 0.0 3 0.0 3 0.0 0 1 1      8 0.0 5 1.0 4 1.0 0 1 1       2 0.0 2 0.0 0 0.0 0 1 1
4 1.0 3 1.0 40 0.0 0 1 0     7 0.0 0 0.0 12 0.0 0 1 1     5 0.0 4 1.0 0 0.0 0 1 1       6 0.0 0 0.0 4 1.0 0 1 1
20 0.9 4 1.0 25 0.8 0 1 0    1 1.0 0 0.0 1 1.0 0 1 1      3 0.0 2 1.0 3 1.0 0 1 1       8 0.5 3 1.0 5 0.7 0 1 1
4 1.0 60 0.0 3 1.0 0 0 0     12 0.8 45 0.0 6 1.0 0 0 0    3 1.0 30 0.0 0 0.0 0 0 0      9 1.0 80 0.1 7 0.0 0 0 0
"""


class _Blocks(HTMLParser):
    """Collects (text, words, words in links, furniture, in the article) of each block. Furniture is the
    number of the innermost element that may be furniture, or 0."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks, self.parts, self.linked = [], [], []
        self.open: list[tuple[str, bool, int, bool]] = []  # tag, hidden, furniture around it, article
        self.places: dict[str, list[int]] = defaultdict(list)  # of each tag in ``open``
        self.hidden = self.furniture = self.article = self.links = 0
        self.around, self.sure = [0], [False]  # for each possible furniture the one around it, and whether it is

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            links = len(" ".join(self.linked).split())
            self.blocks.append((text, len(text.split()), links, self.furniture, self.article > 0))
        self.parts, self.linked = [], []

    def _close(self, place: int) -> None:
        """End all elements from this place in ``open`` on."""
        while len(self.open) > place:
            tag, hidden, self.furniture, article = self.open.pop()
            self.places[tag].pop()
            self.hidden -= hidden
            self.article -= article
            self.links -= tag == "a"

    def _last(self, tags: set[str]) -> int:
        return max((self.places[t][-1] for t in tags if self.places[t]), default=-1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK:
            self.end_block()
            if self.open and self.open[-1][0] == "p":
                self._close(len(self.open) - 1)
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in ENDS:
            ended, within = ENDS[tag]
            limit = self._last(within)
            begun = [self.places[t][-1] for t in ended if self.places[t] and self.places[t][-1] > limit]
            if begun:
                self._close(min(begun))
        words = re.split(r"[^a-z]+", " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower())
        named = tag not in ("html", "body", "article", "main") and not FURNITURE_NAMES.isdisjoint(words)
        sure = tag == "header" and not self.article or tag in FURNITURE or named and not COMMENT_NAMES.isdisjoint(words)
        article = tag in ("article", "main") or "main" in words and tag in BLOCK
        self.places[tag].append(len(self.open))
        self.open.append((tag, tag in HIDDEN, self.furniture, article))
        self.hidden += tag in HIDDEN
        self.article += article
        self.links += tag == "a"
        if sure or named or tag == "form":
            self.around.append(self.furniture)
            self.sure.append(sure)
            self.furniture = len(self.around) - 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self.end_block()
        if self.places[tag]:
            self._close(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked.append(data)

    def in_furniture(self) -> list[bool]:
        """Whether each possible furniture is, or lies in, furniture."""
        held = [0] * len(self.around)
        for _, words, links, place, _ in self.blocks:
            held[place] += words - links
        for i in range(len(held) - 1, 0, -1):
            held[self.around[i]] += held[i]
        out = [False]
        for i in range(1, len(held)):
            out.append(out[self.around[i]] or self.sure[i] or 2 * held[i] < held[0] or not held[i])
        return out


def blocks(html: str) -> list[tuple[str, int, int, bool, bool]]:
    """Text blocks of a page in order: text, words, words in links, in furniture, in the article."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    furniture = parser.in_furniture()
    return [(text, words, links, furniture[place], article) for text, words, links, place, article in parser.blocks]


def block_features(found: list[tuple[str, int, int, bool, bool]]) -> np.ndarray:
    """One row of FEATURES for each block."""
    own = np.array([(words, links / words) for _, words, links, _, _ in found], float).reshape(-1, 2)
    around = np.pad(own, ((1, 1), (0, 0)))
    places = np.array([b[3:] for b in found], float).reshape(-1, 2)
    return np.hstack([own, around[:-2], around[2:], places])


def grow(x: np.ndarray, y: np.ndarray):
    """A decision tree: a class, or (feature, limit, tree up to the limit, tree above it).

    Each split leaves the least Gini impurity; leaves hold one class.
    """
    if y.min() == y.max():
        return bool(y[0])
    best = None
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for limit in (values[:-1] + values[1:]) / 2:
            low = x[:, f] <= limit
            impurity = sum(part.mean() * (1 - part.mean()) * len(part) for part in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, f, limit, low
    if best is None:
        return bool(y.mean() >= 0.5)
    _, f, limit, low = best
    return f, float(limit), grow(x[low], y[low]), grow(x[~low], y[~low])


def labelled_tree():
    """The tree for the table above."""
    rows = np.array(LABELLED.split(), float).reshape(-1, len(FEATURES) + 1)
    return grow(rows[:, :-1], rows[:, -1])


def classify(tree, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        f, limit, low, high = tree
        tree = low if row[f] <= limit else high
    return tree


def main_text(html: str | None, tree) -> str:
    """The page's main text: its blocks in order, joined by line breaks; empty for null."""
    found = blocks(html or "")
    return "\n".join(b[0] for b, row in zip(found, block_features(found), strict=True) if classify(tree, row))


def extract_text(pages: DataFrame) -> DataFrame:
    """Add text, the main text of html, and n_chars, its length; other columns stay but html.

    Null and empty pages have an empty text. Repeated rows are returned as often as they occur, and an empty
    table gives an empty one."""
    ship_library(pages.sparkSession)
    tree = labelled_tree()
    kept = [c for c in pages.columns if c not in ("html", "text", "n_chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(value.as_py(), tree) for value in batch.column("html")]
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=[*kept, "text", "n_chars"])

    schema = T.StructType([*(pages.schema[c] for c in kept), T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return pages.select(*kept, F.col("html").cast("string")).mapInArrow(run, schema)


def page_texts(spark, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
