"""Extract the main text of web pages.

A page is cut into flat text blocks at its block elements. Each block is described by its
word count and link density, those of its two neighbours, and by where it stands: inside or
outside of the article element, inside an element named for page furniture. A decision tree
trained on the labelled blocks below keeps or drops it: by place and furniture where the page
has an article element, else by furniture, the block's own words and links, and, for short
lines, its neighbours. Pages are independent, so the work
is one pass without a shuffle.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

from tablescrub.sources.tables import read_table

#: Elements whose content is never text of the page.
SILENT = "script|style|noscript|template|title|textarea|select|button|svg|math|iframe|object|canvas|audio|video"

#: The inside of a tag after its name; quotes open a value only after an equals sign.
_ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"
_TOKEN = re.compile(
    # A drawing that closes itself has no content.
    rf"<!--.*?(?:-->|\Z)|<(?:svg|math)\b{_ATTRIBUTES}(?<=/)>|<({SILENT})\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>|<[!?/][^>]*+>",
    re.S | re.I,
)

#: Elements that continue the text around them; all others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next of their kind begins.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

FURNITURE_TAGS = frozenset("nav header footer aside form menu dialog".split())
ARTICLE_TAGS = frozenset(("article", "main"))
_NAMED = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|header|masthead|footer|sidebars?|side|widget|"
    r"comments?|replies|respond|disqus|cookies?|consent|notices?|alert|gdpr|popup|modal|overlay|share|sharing|social|related|recommended|"
    r"newsletter|subscribe|signup|login|search|pagination|pager|complementary|contentinfo|navigation)"
)
#: Parts of names that only say where furniture stands or how it is built.
_NEUTRAL = r"(?:site|page|main|global|top|bottom|left|right|primary|secondary|list|links?|posts?|items?|box|bar|block|section|area|form|slot|unit|container|thread|reader|user|\d+)"
#: Whole names in class, id and role of page furniture: site-footer is one, has-sidebar and ad-free are not.
FURNITURE = re.compile(rf"(?:^|(?<=\s))(?:{_NEUTRAL}[_-]+)*{_NAMED}(?:[_-]+(?:{_NAMED}|{_NEUTRAL}))*(?!\S)", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: What the tree sees of a block; ``place`` is 1 inside an article element, -1 outside of one, 0 on pages without any.
FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "place", "furniture")

#: Labelled blocks: the features in this order, then 1 for main text. The rows are made up after common page layouts.
LABELLED = """
6 1.0 0 0.0 15 0.0 -1 1 0 | 1 1.0 1 1.0 1 1.0 -1 1 0 | 15 0.0 1 1.0 9 0.0 -1 1 0 | 3 0.0 40 0.0 0 0.0 -1 1 0
9 0.0 15 0.0 50 0.0 1 0 1 | 80 0.0 9 0.0 60 0.0 1 0 1 | 1 0.0 80 0.0 60 0.0 1 0 1 | 3 0.0 2 0.0 4 0.0 1 0 1
2 1.0 70 0.0 50 0.1 1 0 1 | 45 0.2 2 0.0 12 0.0 1 0 1 | 12 0.0 45 0.0 8 0.2 1 0 1 | 1 0.0 1 0.0 1 0.0 1 0 1
25 0.0 60 0.0 30 0.0 1 1 0 | 40 0.1 25 0.0 35 0.0 1 1 0 | 3 0.3 40 0.0 6 0.0 1 1 0 | 90 0.0 70 0.0 80 0.0 1 1 0
12 0.1 30 0.0 4 1.0 -1 0 0 | 60 0.0 10 0.0 20 0.0 -1 0 0 | 4 1.0 12 0.0 3 1.0 -1 0 0 | 2 0.0 5 0.5 90 0.0 -1 0 0
60 0.0 8 0.0 45 0.0 0 0 1 | 35 0.1 60 0.0 70 0.0 0 0 1 | 90 0.0 1 1.0 2 1.0 0 0 1 | 18 0.0 2 1.0 40 0.0 0 0 1
8 0.0 3 1.0 60 0.0 0 0 1 | 5 0.0 55 0.0 40 0.0 0 0 1 | 4 0.0 60 0.0 35 0.0 0 0 1 | 22 0.1 4 0.0 3 0.0 0 0 1
2 1.0 1 1.0 3 1.0 0 0 0 | 4 0.9 2 1.0 5 1.0 0 0 0 | 10 0.8 6 1.0 8 0.9 0 0 0 | 25 0.9 10 1.0 12 0.8 0 0 0
50 0.0 30 0.0 40 0.0 0 1 0 | 6 0.0 40 0.0 3 1.0 0 1 0 | 15 0.5 80 0.0 2 1.0 0 1 0 | 1 1.0 90 0.0 0 0.0 0 1 0
6 0.0 20 0.0 0 0.0 1 0 1 | 30 0.0 0 0.0 0 0.0 1 0 1 | 3 0.0 50 0.0 4 1.0 1 0 1 | 2 1.0 3 1.0 2 1.0 1 0 1
5 0.0 2 1.0 3 1.0 1 0 1 | 20 0.1 4 1.0 6 1.0 1 0 1 | 1 0.0 0 0.0 0 0.0 1 0 1 | 7 0.8 12 0.0 0 0.0 1 0 1
30 0.0 20 0.0 0 0.0 0 0 1 | 8 0.0 30 0.0 0 0.0 0 0 1 | 40 0.0 0 0.0 0 0.0 0 0 1 | 5 0.0 0 0.0 0 0.0 0 0 1
35 0.0 25 0.0 0 0.0 -1 0 0 | 70 0.1 40 0.0 50 0.0 -1 0 0 | 5 0.0 0 0.0 30 0.0 -1 0 0 | 20 0.0 2 1.0 3 1.0 -1 0 0
3 0.0 2 1.0 1 1.0 0 0 0 | 5 0.0 1 1.0 0 0.0 0 0 0 | 4 0.0 3 1.0 2 1.0 0 0 0 | 2 0.0 4 0.9 3 1.0 0 0 0
"""

#: Made-up blocks, as words and link density, that ``crossed_blocks`` puts next to each other.
PARAGRAPHS = ((300, 0.0), (60, 0.0), (25, 0.1), (12, 0.2))
LINES = ((5, 0.0), (2, 0.0))
LINKS = ((1, 1.0), (4, 0.9), (12, 0.8), (30, 0.7))
NEIGHBOURS = ((0, 0.0), (1, 1.0), (20, 0.9), (3, 0.0), (80, 0.0))


def crossed_blocks() -> list[list[float]]:
    """Labelled rows of every kind of block between all neighbours, in every place.

    Neighbours thus say nothing about paragraphs and links. Short lines are text next to a
    paragraph or away from links.
    """
    rows = []
    for own, before, after in product(PARAGRAPHS + LINES + LINKS, NEIGHBOURS, NEIGHBOURS):
        near_text = (80, 0.0) in (before, after) or before[1] + after[1] == 0
        for place, furniture in product((-1, 0, 1), (0, 1)):
            text = not furniture and (place == 1 or place == 0 and (own in PARAGRAPHS or own in LINES and near_text))
            rows.append([*map(float, (*own, *before, *after, place, furniture, text))])
    return rows


def train_tree(spark: SparkSession, labelled: str = LABELLED, depth: int = 10) -> tuple | float:
    """Fit a decision tree; inner nodes are (feature, threshold, left, right), leaves 0.0 or 1.0."""
    rows = [list(map(float, r.split())) for line in labelled.strip().splitlines() for r in line.split("|")] + crossed_blocks()
    table = spark.createDataFrame([(Vectors.dense(r[:-1]), r[-1]) for r in rows], ["features", "label"])
    model = DecisionTreeClassifier(maxDepth=depth, seed=1).fit(table)

    def node(n) -> tuple | float:
        if n.subtreeDepth() == 0:
            return n.prediction()
        return n.split().featureIndex(), n.split().threshold(), node(n.leftChild()), node(n.rightChild())

    return node(model._call_java("rootNode"))


def text_blocks(page: str) -> list[tuple[str, float, int, int]]:
    """(text, link density, inside an article, furniture) of each block, in page order.

    ``furniture`` is 1 inside of it, and 2 if only an element around the block's article is furniture.
    """
    blocks, text, linked = [], [], 0
    stack: list[tuple[str, bool, bool]] = []  # open elements that matter: name, article, furniture
    article = furniture = around = 0  # around: open furniture outside of the article
    in_link, at = False, 0

    def flush() -> None:
        nonlocal text, linked
        whole = " ".join(html.unescape("".join(text)).split())
        if whole:
            blocks.append((whole, min(1.0, linked / len(whole)), int(article > 0), 1 if furniture > around else 2 if around else 0))
        text, linked = [], 0

    def close(to: int) -> None:
        nonlocal article, furniture, around
        for _, a, f in stack[to:]:
            article, furniture = article - a, furniture - f
        if not article:
            around = 0
        del stack[to:]

    for m in _TOKEN.finditer(page):
        if m.start() > at:
            piece = page[at : m.start()]
            text.append(piece)
            if in_link:
                linked += len(piece.strip())
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not m[2]
        if tag == "br":
            text.append(" ")
        if tag not in INLINE:
            flush()
        if m[2]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    flush()
                    close(k)
                    break
            continue
        if tag in SELF_CLOSING and stack and stack[-1][0] == tag:
            close(len(stack) - 1)
        names = " ".join(filter(None, (x for g in _NAMES.findall(m[4]) for x in g))) if "=" in m[4] else ""
        is_article = tag in ARTICLE_TAGS
        # The header of an article holds its title.
        is_furniture = tag in FURNITURE_TAGS and not (tag == "header" and article) or bool(names and not is_article and tag not in ("html", "body") and FURNITURE.search(names))
        if tag not in VOID and (is_article or is_furniture or tag in ("div", "section", "span") and any(s[0] == tag for s in stack)):
            if is_furniture:
                flush()
            if is_article and not article:
                flush()
                around = furniture
            stack.append((tag, is_article, is_furniture))
            article, furniture = article + is_article, furniture + is_furniture
    if at < len(page):
        text.append(page[at:])
    flush()
    return blocks


def main_text(page: str | None, tree: tuple | float) -> str:
    """The blocks that the tree keeps, joined by empty lines."""
    blocks = text_blocks(page or "")
    has_article = any(b[2] for b in blocks)
    # Articles within furniture are teasers if others stand free; else the furniture is the page's layout.
    free_article = any(b[2] and not b[3] for b in blocks)
    sizes = [(0, 0.0), *((b[0].count(" ") + 1, b[1]) for b in blocks), (0, 0.0)]
    kept = []
    for i, (text, _, article, furniture) in enumerate(blocks, 1):
        features = (*sizes[i], *sizes[i - 1], *sizes[i + 1], 0 if not has_article else 1 if article else -1, int(furniture == 1 or furniture == 2 and free_article))
        node = tree
        while isinstance(node, tuple):
            node = node[2] if features[node[0]] <= node[1] else node[3]
        if node:
            kept.append(text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of (page_id, url, html).

    Character references are decoded and white space inside a block becomes one space. Null
    and empty pages, and pages of furniture alone, give an empty text. Unclosed elements and
    comments end where a browser would end them or with the page.
    """
    tree = train_tree(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), tree) for page in batch.column("html")]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, base_dir, "pages"))
