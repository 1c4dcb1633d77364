"""Parse a web page into text blocks, each linked to its chain of ancestor elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that structure the text within an article, as opposed to page layout containers.
TEXT_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure header hgroup li ol p pre section ul".split()
)
TABLE_TAGS = set("table tbody td tfoot th thead tr".split())
CONTAINER_TAGS = set(
    "address article aside center details dialog div fieldset footer form main menu nav search summary".split()
)
# Void elements, and elements whose content is not rendered as body text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = set(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)
_EMBEDDED_DOCUMENT_TAGS = {"iframe", "noframes", "noscript", "object", "template"}
_LIST_TAGS = ("dl", "ol", "table", "ul")
_BLOCK_TAGS = TEXT_TAGS | TABLE_TAGS | CONTAINER_TAGS
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(("tr", "tbody", "tfoot"), {"td", "th", "tr"}),
    **dict.fromkeys(HEADING_TAGS | {"p"}, HEADING_TAGS),
}
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element spanning the blocks in ``[start, end)``. ``names`` holds its class, id and role."""

    tag: str
    names: str
    parent: "Element | None"
    hidden: bool = False
    start: int = 0
    end: int = 0


@dataclass(frozen=True, slots=True)
class Block:
    """Text between two block boundaries, with its index in the page (``number``) and link density (``linked``)."""

    element: Element
    number: int
    text: str
    linked: float

    @property
    def unlinked_length(self) -> float:
        return len(self.text) * (1 - self.linked)


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements and text blocks of a page in document order. The first element is the root.

    Accepts any string: missing end tags are inferred and unmatched ones are ignored, much as in a browser.
    Content that a browser would not render produces no blocks.
    """
    parser = _BlockParser()
    # HTMLParser rejects most marked sections (which HTML treats as comments) and very long numeric references.
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("&#0", html.replace("<![", "<! [")))
    parser.close()
    parser.end_block()
    while parser.current:
        parser.close_element()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.current = Element("body", "", None)
        self.elements, self.blocks = [self.current], []
        self.open_tags = Counter()
        self.pieces = []
        self.linked_length = 0
        self.in_link = False
        # The tag of the element being skipped, and open tag counts for that element and its descendants.
        self.unseen_tag, self.unseen = None, Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen_tag and not self.ends_unseen(tag):
            self.unseen[tag] += 1
            return
        self.unseen_tag = None
        attributes = dict(attrs)
        hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                self.current.tag == "p"
                or self.current.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self.close_element()
            # Ignore heading ids: they repeat the heading text and say nothing about its role in the page.
            names = [
                attributes.get(key) or ""
                for key in ("class", "role", "id")[: 2 if tag in HEADING_TAGS else 3]
            ]
            hidden = bool(hidden or self.current.hidden)
            self.current = Element(
                tag, " ".join(names).strip(), self.current, hidden, len(self.blocks)
            )
            self.elements.append(self.current)
            self.open_tags[tag] += 1
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in _NON_RENDERED_TAGS or (
            hidden and tag not in _VOID_TAGS and tag not in ("html", "body")
        ):
            self.unseen_tag, self.unseen = tag, Counter([tag])
        elif tag == "a":
            self.in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if self.unseen_tag and self.unseen[tag]:
            self.unseen[tag] -= 1
            self.unseen_tag = self.unseen_tag if self.unseen[self.unseen_tag] else None
        elif tag == "a":
            self.in_link = False
        elif self.open_tags[tag]:
            self.unseen_tag = None
            self.end_block()
            while self.close_element() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not (self.unseen_tag or self.current.hidden):
            self.pieces.append(data)
            self.linked_length += len(data.strip()) if self.in_link else 0

    def ends_unseen(self, tag: str) -> bool:
        """Return whether a start tag implies that the skipped element is missing its end tag."""
        if self.unseen_tag in _EMBEDDED_DOCUMENT_TAGS:
            return False
        is_next_item = (
            tag == self.current.tag
            and tag in _IMPLICITLY_CLOSED_BY
            and not any(map(self.unseen.get, _LIST_TAGS))
        )
        return is_next_item or tag in ("article", "h1", "main")

    def close_element(self) -> str:
        self.current.end = len(self.blocks)
        tag, self.current = self.current.tag, self.current.parent
        self.open_tags[tag] -= 1
        self.in_link = self.in_link and tag not in ("li", "nav")
        return tag

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            link_density = (
                0
                if self.current.tag == "h1"
                else min(self.linked_length / len(text), 1)
            )
            self.blocks.append(
                Block(self.current, len(self.blocks), text, link_density)
            )
        self.pieces, self.linked_length = [], 0
