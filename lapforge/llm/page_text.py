"""Main text of web pages by scoring the element tree.

Every paragraph passes points for its length and commas to the elements around
it, fewer with distance and with the share of its text that is links. The
element with the most points is the article's container; it is kept together
with those of its siblings that also carry points or hold running text, however
short. Menus, headers, footers, forms, buttons and scripts are left out wherever
they stand. Elements whose class, id or role speaks of sidebars, notices or adverts
count for a tenth, reader comments for next to nothing. Beside the article they are
left out, however long; where they hold the article itself, they stay.

Results for odd rows: NULL or empty HTML, and pages without text, give the
empty string; unclosed and stray tags are read as a browser would; text without
markup is one block; repeated pages are treated alike; an empty table gives an
empty result. Only the identifier, address and HTML columns are read.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lapforge.llm.common import table

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|svg|iframe|object|title|select)\b[^>]*(?:/>|>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(button|label)\b[^>]*>(?:(?!</?(?:p|div|section|article|main|body|h[1-6])\b).){0,300}?</\2\s*>"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|<[/!?a-z][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"\b(class|id|role|style|aria-hidden)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)

# Elements that start a new block of text; all others run on within one.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Elements that hold running text themselves, so that points go to what is around them.
PARAGRAPHS = set("p pre blockquote td dd li h1 h2 h3 h4 h5 h6 figcaption".split())
# A start tag of the first kind ends an open element of the second.
IMPLIED_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"},
}
NEVER_TEXT = set("nav aside footer form fieldset menu dialog search".split())
# Words in class, id or role that mark an element as no part of the article.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo promoted related replies reply respond search share sharing "
    "sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
COMMENT_WORDS = set("comment comments disqus replies reply respond".split())
# What follows such a word, as in "no-sidebar", stands elsewhere or is missing.
ELSEWHERE = re.compile(r"(?:^|[-_])(?:no|non|without|with|has)[-_].*")
NEVER_MARKED = set("html body main article p pre blockquote h1 h2 h3 h4 h5 h6".split())
MARKED_WEIGHT = 0.1
COMMENT_WEIGHT = 1e-6
# How many elements around a paragraph get points from it.
LEVELS = 8
SIBLING_SHARE = 0.2
SENTENCE_END = re.compile(r"[.!?:;…。！？][\"'”’»)\]]*$")


@dataclass(slots=True)
class Element:
    name: str
    parent: int
    left_out: bool
    in_article: bool = False
    marked: bool = False
    weight: float = 1.0
    prose: bool = False
    points: float = 0.0
    chars: int = 0
    linked: int = 0


@dataclass(slots=True)
class Block:
    element: int
    text: list[str] = field(default_factory=list)
    linked: int = 0


def _left_out(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is never part of the text: by its name, or as it is hidden."""
    if name in NEVER_TEXT or (name == "header" and not in_article):
        return True
    if name in ("html", "body", "main", "article"):
        return False
    for key, value in ATTRIBUTE.findall(attributes):
        value = value.strip("\"'").lower()
        if key.lower() == "style" and "display:none" in value.replace(" ", ""):
            return True
        if key.lower() == "aria-hidden" and value == "true":
            return True
    return False


def _mark(name: str, attributes: str) -> float:
    """What an element's text counts: less if class, id or role speak of something beside the article."""
    if name in NEVER_MARKED:
        return 1.0
    weight = 1.0
    for key, value in ATTRIBUTE.findall(attributes):
        if key.lower() not in ("class", "id", "role"):
            continue
        for label in value.strip("\"'").lower().split():
            words = re.split(r"[^a-z]+", ELSEWHERE.sub("", label))
            # A section's id of several words is a link target made from its heading.
            if name == "section" and key.lower() == "id" and len(words) > 1:
                continue
            if not COMMENT_WORDS.isdisjoint(words):
                return COMMENT_WEIGHT
            if not ASIDE_WORDS.isdisjoint(words):
                weight = MARKED_WEIGHT
    return weight


def parse(html: str) -> tuple[list[Element], list[Block]]:
    """Block-level elements of a page and its blocks of text, both in page order."""
    elements = [Element("", -1, False)]
    blocks: list[Block] = [Block(0)]
    top, links, end = 0, 0, 0
    unclosed: Counter[str] = Counter()

    def add(text: str) -> None:
        if text:
            blocks[-1].text.append(text)
            if links:
                blocks[-1].linked += len(text)

    for tag in MARKUP.finditer(html):
        add(html[end : tag.start()])
        end = tag.end()
        name = (tag[4] or "").lower()
        if not name:
            continue
        if name == "a":
            links = 0 if tag[3] else 1
        elif name == "br":
            add(" ")
        elif name in BLOCKS:
            links = 0
            if tag[3]:
                while unclosed[name]:
                    closed = elements[top]
                    unclosed[closed.name] -= 1
                    top = closed.parent
                    if closed.name == name:
                        break
            else:
                ends = IMPLIED_ENDS.get(name, ())
                for ended in ({"p", *ends}, set(ends)):
                    if elements[top].name in ended:
                        unclosed[elements[top].name] -= 1
                        top = elements[top].parent
                if name != "hr":
                    around = elements[top]
                    out = around.left_out or _left_out(name, tag[5], around.in_article)
                    weight = _mark(name, tag[5])
                    in_article = around.in_article or name in ("article", "main")
                    # However deep comments nest, they keep some weight.
                    elements.append(Element(name, top, out, in_article, weight < 1, max(around.weight * weight, 1e-9)))
                    unclosed[name] += 1
                    top = len(elements) - 1
            blocks.append(Block(top))
    add(html[end:])
    return elements, blocks


def main_text(html: str | None) -> str:
    """The article's blocks of text, joined by blank lines."""
    elements, blocks = parse(html or "")
    found: list[tuple[int, str]] = []
    for block in blocks:
        text = " ".join(unescape("".join(block.text)).split())
        if not text or elements[block.element].left_out:
            continue
        found.append((block.element, text))
        at = block.element
        elements[at].prose |= elements[at].name in ("p", "pre", "blockquote") or SENTENCE_END.search(text) is not None
        elements[at].chars += len(text)
        elements[at].linked += min(block.linked, len(text))
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(block.linked / len(text), 1))
        points *= elements[at].weight
        if elements[at].name in PARAGRAPHS:
            at = elements[at].parent
        for level in range(LEVELS):
            if at >= 0:
                elements[at].points += points / 2**level
                at = elements[at].parent
    if not found:
        return ""
    # An element comes after the one around it.
    for e in reversed(elements[1:]):
        around = elements[e.parent]
        around.chars, around.linked, around.prose = around.chars + e.chars, around.linked + e.linked, around.prose or e.prose
    for e in elements:
        e.points *= 1 - e.linked / max(e.chars, 1)
    best = max(range(len(elements)), key=lambda i: (elements[i].points, -i))
    enough = SIBLING_SHARE * elements[best].points
    # Elements that hold the best container stay, whatever they are called.
    around_best, at, in_marked = set(), best, elements[best].weight < 1
    while at >= 0:
        around_best.add(at)
        # An article element around the best container is the author's own boundary.
        if elements[at].name in ("article", "main"):
            best = at
        at = elements[at].parent
    # Elements with no text besides hide the container's siblings.
    while elements[best].parent > 0 and elements[elements[best].parent].chars == elements[best].chars:
        best = elements[best].parent
    around = elements[best].parent
    kept = [False] * len(elements)
    for i, e in enumerate(elements):
        # Where the article itself lies in a marked element, so may other parts of it.
        if e.marked and i not in around_best and (e.points < enough or not in_marked):
            continue
        sibling = e.parent == around and i > 0 and (
            e.points >= enough or ((e.prose or e.name in PARAGRAPHS) and e.linked * 2 < e.chars)
        )
        kept[i] = i == best or sibling or (e.parent >= 0 and kept[e.parent])
    return "\n\n".join(text for i, text in found if kept[i])


@F.pandas_udf(StringType())
def extract_text(html: pd.Series) -> pd.Series:
    return html.map(main_text, na_action=None)


def with_page_text(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``url`` of every page with its main ``text``."""
    return pages.select("page_id", "url", extract_text("html").alias("text"))


def run_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every page of a corpus folder."""
    return with_page_text(table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
