"""Main text of web pages, told from boilerplate block by block.

A page becomes a flat list of text blocks.  A decision tree, trained on a small
table of labelled blocks, keeps or drops each block by its word count and link
density, those of its neighbours, and the kind of region it stands in.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.executors import ship_by_value
from lakeshore.llm.tables import corpus, map_batches

# Regions a block can stand in.
BOILERPLATE, PLAIN, ARTICLE = 0, 1, 2

# Labelled blocks: words, link density, the same of the block before and the one after (0 words at either end of
# the page), region, and 1 for main text.
LABELLED = [
    # menus, footers, adverts, forms and comments in regions marked as such
    (1, 1.0, 0, 0.0, 1, 1.0, BOILERPLATE, 0), (12, 0.0, 1, 1.0, 9, 0.0, BOILERPLATE, 0), (60, 0.0, 40, 0.0, 55, 0.0, BOILERPLATE, 0),
    (25, 0.1, 80, 0.0, 0, 0.0, BOILERPLATE, 0), (3, 0.0, 15, 0.0, 2, 0.0, BOILERPLATE, 0), (180, 0.0, 90, 0.0, 4, 0.5, BOILERPLATE, 0),
    (8, 0.0, 120, 0.0, 130, 0.0, BOILERPLATE, 0), (40, 0.6, 3, 0.0, 60, 0.0, BOILERPLATE, 0),
    # headings, paragraphs and list items of an article, short ones included
    (9, 0.0, 11, 0.0, 70, 0.0, ARTICLE, 1), (1, 0.0, 90, 0.0, 60, 0.0, ARTICLE, 1), (2, 0.0, 1, 0.0, 1, 0.0, ARTICLE, 1),
    (75, 0.0, 9, 0.0, 82, 0.0, ARTICLE, 1), (64, 0.2, 70, 0.0, 55, 0.1, ARTICLE, 1), (30, 0.0, 40, 0.0, 12, 0.1, ARTICLE, 1),
    (400, 0.0, 8, 0.0, 20, 0.2, ARTICLE, 1), (5, 0.0, 6, 1.0, 0, 0.0, ARTICLE, 1), (14, 0.4, 45, 0.0, 50, 0.0, ARTICLE, 1),
    (6, 1.0, 50, 0.0, 65, 0.0, ARTICLE, 1), (1, 0.0, 0, 0.0, 0, 0.0, ARTICLE, 1),
    (6, 1.0, 20, 0.0, 12, 0.0, ARTICLE, 1), (10, 0.8, 8, 0.0, 5, 0.0, ARTICLE, 1), (3, 1.0, 30, 0.0, 0, 0.0, ARTICLE, 1),
    # lists of links inside an article
    (4, 1.0, 5, 1.0, 4, 1.0, ARTICLE, 0), (7, 1.0, 6, 1.0, 8, 1.0, ARTICLE, 0), (3, 1.0, 4, 1.0, 12, 0.9, ARTICLE, 0),
    # pages without marked regions: running text, and short blocks between it
    (45, 0.0, 7, 0.0, 60, 0.0, PLAIN, 1), (85, 0.1, 50, 0.0, 40, 0.0, PLAIN, 1), (22, 0.0, 65, 0.0, 3, 1.0, PLAIN, 1),
    (18, 0.0, 30, 0.0, 35, 0.0, PLAIN, 1), (7, 0.0, 2, 1.0, 60, 0.0, PLAIN, 1), (5, 0.0, 70, 0.0, 80, 0.0, PLAIN, 1),
    (150, 0.2, 0, 0.0, 0, 0.0, PLAIN, 1), (12, 0.0, 0, 0.0, 0, 0.0, PLAIN, 1), (30, 0.0, 0, 0.0, 0, 0.0, PLAIN, 1),
    (28, 0.0, 4, 1.0, 33, 0.0, PLAIN, 1), (90, 0.0, 3, 1.0, 2, 1.0, PLAIN, 1),
    (2, 0.0, 40, 0.0, 30, 0.0, PLAIN, 1), (4, 0.0, 25, 0.0, 20, 0.0, PLAIN, 1), (6, 0.0, 18, 0.0, 45, 0.0, PLAIN, 1),
    # their menus, notices and closing lines
    (1, 1.0, 1, 1.0, 1, 1.0, PLAIN, 0), (4, 1.0, 3, 1.0, 50, 0.0, PLAIN, 0), (3, 0.0, 2, 1.0, 1, 1.0, PLAIN, 0),
    (6, 0.0, 4, 1.0, 5, 0.0, PLAIN, 0), (8, 0.0, 3, 0.0, 0, 0.0, PLAIN, 0), (5, 0.5, 75, 0.0, 4, 1.0, PLAIN, 0),
    (30, 0.8, 60, 0.0, 5, 1.0, PLAIN, 0), (9, 1.0, 80, 0.0, 70, 0.0, PLAIN, 0), (2, 0.0, 0, 0.0, 3, 1.0, PLAIN, 0),
    (45, 0.9, 20, 0.8, 30, 0.9, PLAIN, 0), (7, 0.0, 40, 0.0, 0, 0.0, PLAIN, 0), (6, 0.0, 55, 0.0, 3, 0.0, PLAIN, 0),
]

# Elements whose content is never text of the page.
HIDDEN = "script style noscript template title textarea select iframe svg annotation object canvas audio video button"
# Elements that hold menus, forms and the like, and words of class, id or role that say the same of any element.
ASIDE_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu", "header"}
ASIDE_WORDS = set("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies
disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
promoted related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar
widget alert complementary""".split())
# After these, a class name such as with-sidebar says what stands beside the element, not what the element is.
BESIDE = {"with", "without", "has", "no"}
ARTICLE_TAGS = {"article", "main"}
ARTICLE_WORDS = {"article", "main", "content", "entry", "post", "story"}
INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span
strike strong sub sup time tt u var wbr
math merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup
mtable mtd mtext mtr munder munderover semantics""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>"']|"[^"]*"|'[^']*')*/>"""
    rf"|<({HIDDEN.replace(' ', '|')})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|</?[a-z][^>]*>|<[!?/][^>]*>""", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    words: int
    density: float
    region: int


def name_words(attributes: str) -> set[str]:
    """Words of the class names, id and role that say what an element is."""
    found = set()
    for name in " ".join(map("".join, ATTRIBUTE.findall(attributes))).lower().split():
        words = WORD.findall(name)
        words = words[:next((k for k, word in enumerate(words) if word in BESIDE), None)]
        # What a search found is content; its form is not.
        found.update(words if not {"result", "results"} & set(words) else set(words) - {"search"})
    return found


def region_of(tag: str, attributes: str, outer: int) -> int:
    """The region inside an element that stands in region ``outer``."""
    named = name_words(attributes) if attributes.strip() else set()
    if outer == BOILERPLATE or named & ASIDE_WORDS and tag not in ("body", "html", *ARTICLE_TAGS):
        return BOILERPLATE
    if tag in ASIDE_TAGS:
        # The header of an article holds its title.
        return outer if tag == "header" and outer == ARTICLE else BOILERPLATE
    return ARTICLE if tag in ARTICLE_TAGS or tag in ("div", "section", "td") and named & ARTICLE_WORDS else outer


def text_blocks(page: str) -> list[Block]:
    """The page's text between block-level tags, with references decoded and white space collapsed."""
    blocks: list[Block] = []
    opened: list[tuple[str, int]] = []
    parts: list[str] = []
    links: list[str] = []
    linked = False

    def close() -> None:
        words = html.unescape("".join(parts)).split()
        if words:
            inside = len(html.unescape(" ".join(links)).split())
            blocks.append(Block(" ".join(words), len(words), min(1.0, inside / len(words)), opened[-1][1] if opened else PLAIN))
        parts.clear()
        links.clear()

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at:token.start()])
            if linked:
                links.append(parts[-1])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            linked = not token[2]
        elif tag == "br":
            parts.append(" ")
        elif tag and tag not in INLINE or tag and not token[2] and token[4].strip() and region_of(tag, token[4], PLAIN) == BOILERPLATE:
            close()
            if token[2]:
                last = next((k for k in range(len(opened) - 1, -1, -1) if opened[k][0] == tag), None)
                if last is not None:
                    del opened[last:]
            elif tag not in VOID:
                # Paragraphs and list items end where the next one begins, closed or not.
                if tag in ("p", "li", "dt", "dd", "tr", "td") and opened and opened[-1][0] in (tag, "p"):
                    opened.pop()
                opened.append((tag, region_of(tag, token[4], opened[-1][1] if opened else PLAIN)))
        elif token[2] and opened and opened[-1][0] == tag:
            close()
            opened.pop()
    parts.append(page[at:])
    close()
    return blocks


def grow(rows: list[tuple]) -> tuple | int:
    """A decision tree on rows whose last value is the label: (feature, threshold, below, above), or a label."""
    labels = [row[-1] for row in rows]
    if len(set(labels)) == 1:
        return labels[0]
    impurity = lambda part: len(part) - sum(part.count(label) ** 2 for label in set(part)) / len(part)
    best = None
    for feature in range(len(rows[0]) - 1):
        values = sorted({row[feature] for row in rows})
        for low, high in zip(values, values[1:]):
            cut = (low + high) / 2
            score = impurity([r[-1] for r in rows if r[feature] < cut]) + impurity([r[-1] for r in rows if r[feature] >= cut])
            if best is None or score < best[0]:
                best = score, feature, cut
    if best is None:
        return max(set(labels), key=labels.count)
    _, feature, cut = best
    return feature, cut, grow([r for r in rows if r[feature] < cut]), grow([r for r in rows if r[feature] >= cut])


def main_text(page: str | None, tree: tuple | int) -> str:
    """The blocks that the tree labels as main text, in page order, joined by one blank."""
    blocks = text_blocks(page or "")
    kept, end = [], Block("", 0, 0.0, PLAIN)
    for before, block, after in zip([end, *blocks], blocks, [*blocks[1:], end]):
        features = block.words, block.density, before.words, before.density, after.words, after.density, block.region
        node = tree
        while isinstance(node, tuple):
            node = node[2] if features[node[0]] < node[1] else node[3]
        if node:
            kept.append(block.text)
    return " ".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, its main text and ``n_chars``.

    A page that is null, empty or all boilerplate has an empty text.
    """
    tree = grow(LABELLED)

    def extract(batch: pa.RecordBatch) -> dict:
        return {"page_id": batch.column("page_id"), "url": batch.column("url"),
                "text": [main_text(page.as_py(), tree) for page in batch.column("html")]}

    kind = pages.schema["page_id"].dataType.simpleString()
    found = map_batches(pages.select("page_id", "url", "html"), extract, f"page_id {kind}, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(corpus(spark, root, "pages"))


ship_by_value(__name__)
