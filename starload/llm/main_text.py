"""Main text of web pages by scoring the element tree.

Elements that never hold article text (scripts, forms, menus, elements named as
adverts, comments and the like) are left out. Every paragraph then passes points
for its length and commas to the elements around it, halved at each step up. An
element's points are discounted by the share of its text that lies in links. The
best container, widened to the article around it, is kept whole, together with
headings and other siblings that carry text of their own.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starload.llm.text import map_rows

#: Comments, declarations, and tags with attributes; an unclosed comment runs to the end of the page.
#: A quote opens a value only right after an equals sign.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>", re.DOTALL
)
NAMED = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "blockquote", "body", "dd", "details", "div", "dl", "dt", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table",
    "tbody", "td", "tfoot", "th", "thead", "tr", "ul", "hr",
}
SKIPPED = RAW | {
    "head", "nav", "header", "footer", "aside", "form", "button", "select", "option", "fieldset", "label",
    "svg", "canvas", "object", "video", "audio", "menu", "dialog", "annotation", "annotation-xml",
}
#: Siblings of the article that belong to it unless they are mostly links.
TEXT_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "blockquote", "pre"}
#: Words in class, id or role values that mark menus, notices, adverts and reader comments.
UNWANTED = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo(?:tion)?|banner|sidebar|side|comments?|disqus|replies|"
    r"menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead|cookies?|consent|gdpr|notice|alert|popup|modal|"
    r"newsletter|subscribe|signup|login|share|sharing|social|related|recommended|widget|toolbar|pagination|pager|"
    r"complementary|contentinfo|search)(?:$|[\s_-]|\d)",
    re.IGNORECASE,
)
#: An open element of the first kind ends where one of the second begins.
ENDED_BY = {
    "p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"}, "option": {"option"},
}
SPACE = re.compile(r"\s+")


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None
    skipped: bool = False
    points: float = 0.0
    letters: int = 0
    linked: int = 0
    children: list[Element] = field(default_factory=list)


@dataclass
class Block:
    """Text between two block borders, with the block element that holds it."""

    owner: Element
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return SPACE.sub(" ", "".join(self.pieces)).strip()


def is_unwanted(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is left out for what it is or how it is named.

    Outside an article a part of a name is enough, as in `comment-list`. Inside one, names
    mostly tell what the text is about, as in `related-work`; there only containers
    with a whole name from the list go. Headings and paragraphs go for their class alone,
    and only outside.
    """
    if tag in SKIPPED or tag in {"html", "body", "article", "main"} or not attributes:
        return tag in SKIPPED
    is_text = tag in TEXT_TAGS
    for name, *values in NAMED.findall(attributes):
        value = "".join(values)
        if is_text and (in_article or name.lower() == "id"):
            continue
        if any(map(UNWANTED.fullmatch, value.split())) if is_text or in_article else UNWANTED.search(value):
            return True
    return False


def parse(page: str) -> tuple[Element, list[Block]]:
    """The element tree and its text blocks in page order; unclosed and stray tags are tolerated."""
    root = Element("html", None)
    stack, at, blocks = [root], 0, [Block(root)]

    def add_text(text: str) -> None:
        if text and not stack[-1].skipped:
            plain = html.unescape(text) if "&" in text else text
            blocks[-1].pieces.append(plain)
            if any(e.tag == "a" for e in stack):
                blocks[-1].linked += len(plain.strip())

    def owner() -> Element:
        return next(e for e in reversed(stack) if e.tag in BLOCKS or e is root)

    while m := MARKUP.search(page, at):
        add_text(page[at : m.start()])
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                block = any(e.tag in BLOCKS for e in stack[depth:])
                del stack[depth:]
                if block:
                    blocks.append(Block(owner()))
            continue
        if tag in BLOCKS or tag == "option":
            for depth in range(len(stack) - 1, 0, -1):
                if tag in ENDED_BY.get(stack[depth].tag, ()):
                    del stack[depth:]
                    break
                if stack[depth].tag in {"ul", "ol", "table", "dl", "div", "article", "section", "blockquote"}:
                    break
        if tag in EMPTY:
            if tag == "hr":
                blocks.append(Block(owner()))
            elif tag == "br":
                add_text(" ")
            continue
        unwanted = stack[-1].skipped or is_unwanted(tag, m[3], any(e.tag in {"article", "main"} for e in stack))
        element = Element(tag, stack[-1], unwanted)
        stack[-1].children.append(element)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>|\Z", re.IGNORECASE).search(page, at)
            at = end.end()
            continue
        if not m[3].endswith("/"):
            stack.append(element)
        if tag in BLOCKS:
            blocks.append(Block(owner()))
    rest = page[at:]
    cut = re.search(r"<[/A-Za-z!][^>]*\Z", rest)
    add_text(rest[: cut.start()] if cut else rest)
    return root, [b for b in blocks if b.pieces]


def score(texts: list[tuple[Block, str]]) -> None:
    """Pass each block's points up the tree, halved at each step after the first."""
    for block, text in texts:
        points = 1 + min(len(text) / 100, 10) + text.count(",")
        share, element = 1.0, block.owner.parent or block.owner
        while element:
            element.points += points * share
            share, element = share / 2, element.parent
        element = block.owner
        while element:
            element.letters += len(text)
            element.linked += min(block.linked, len(text))
            element = element.parent


def inside(element: Element, chosen: set[int]) -> bool:
    while element:
        if id(element) in chosen:
            return True
        element = element.parent
    return False


def link_share(element: Element) -> float:
    return element.linked / element.letters if element.letters else 0.0


def main_text(page: str | None) -> str:
    """The article of one page: its blocks in page order, one per line; empty for a null page."""
    root, blocks = parse(page or "")
    texts = [(b, t) for b in blocks if (t := b.text())]
    if not texts:
        return ""
    score(texts)
    candidates = {id(e): e for b, _ in texts for e in ancestors(b.owner)}.values()
    best = max(candidates, key=lambda e: e.points * (1 - link_share(e)))
    if best.tag in {"p", "li", "h1", "h2", "h3", "td", "tr"} and best.parent:
        best = best.parent
    most, best = best.points, enclosing_article(best)
    kept = {id(best)}
    for sibling in best.parent.children if best.parent else ():
        strong = sibling.points >= 0.2 * most and link_share(sibling) < 0.3
        prose = sibling.tag in TEXT_TAGS and link_share(sibling) < 0.25
        if sibling.letters and (strong or prose):
            kept.add(id(sibling))
    return "\n".join(t for b, t in texts if inside(b.owner, kept))


def enclosing_article(element: Element) -> Element:
    """The outermost article around an element, else the main element around it, else the element."""
    around = list(ancestors(element))[::-1]
    return next((e for tag in ("article", "main") for e in around if e.tag == tag), element)


def ancestors(element: Element | None):
    while element:
        yield element
        element = element.parent


def extract_main_text(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """Main text and its length in code points for every page (columns url and html).

    A null or empty page, and one without any text outside menus and the like,
    has an empty text. Repeated rows stay repeated; other columns are ignored.
    """
    schema = StructType().add(id_column, pages.schema[id_column].dataType)
    schema.add("url", "string").add("text", "string").add("n_chars", "long")

    def rows(key, url, page):
        text = main_text(page)
        yield key, url, text, len(text)

    return map_rows(pages, [id_column, "url", "html"], rows, schema)
