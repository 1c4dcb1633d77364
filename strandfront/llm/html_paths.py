"""Compute the tag path of each element and weight it by markup hints about its role in the page.

Hints only scale a path's ratios. No hint removes a block on its own.
"""

import re
from dataclasses import dataclass, replace
from functools import lru_cache

from strandfront.llm.html_blocks import (
    HEADING_TAGS,
    TABLE_TAGS,
    TEXT_TAGS,
    Block,
    Element,
)

_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav", "search"}
# Words in a class, id or role that indicate boilerplate, possible boilerplate and main content, respectively.
_BOILERPLATE_WORDS = set(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    complementary contentinfo cookie cookies copyright dialog disqus footer gdpr login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo replies reply respond share sharing sidebar signup
    sponsor sponsored subscribe toolbar topbar""".split()
)
_AMBIGUOUS_WORDS = set(
    "alert consent discussion foot hidden recommended related responses search side social widget".split()
)
_CONTENT_WORDS = set("article body content entry main post prose story text".split())
# Words that identify a part of an article.
_ARTICLE_PART_WORDS = _CONTENT_WORDS | set(
    """abstract callout caption chapter conclusion ending example footnotes intro introduction lead note outro
    paragraph quote references section standfirst summary tip warning""".split()
)
# Matches headings that introduce a reader comment section.
_COMMENT_LABEL_PATTERN = re.compile(
    r"(?i)[\d\W]*+((reader|user)s?\W+)?(comments|replies|responses|leave a (comment|reply))[\d\W]*"
)
_TAG_WEIGHT = 0.06
_FURNITURE_WEIGHT = 0.1
_DOUBTFUL_WEIGHT = 0.75

_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-cookies" describe the article rather than identify a page region.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(has|with|no|tag|category)[-_]\S+")


@dataclass(slots=True)
class ElementLocation:
    """The location of an element in the page structure.

    ``path`` is the ID of its tag path, and ``section`` is the path ID of its ``container``, the nearest layout
    element. ``depth`` counts the containers from the root, and ``named`` counts those with a class or id that
    does not identify an article part. ``is_part`` is true if the container is named as an article part.
    """

    container: Element
    path: int = 0
    section: int = 0
    depth: int = 0
    named: int = 0
    is_part: bool = False
    weight: float = 1.0
    article: Element | None = None
    declared: bool = False


def locate_elements(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, ElementLocation]:
    """Map each element to its location. A path segment is a tag, its names, and whether it contains a headline."""
    cum_headlines, cum_lengths = [0], [0.0]
    for block in blocks:
        cum_headlines.append(cum_headlines[-1] + (block.element.tag == "h1"))
        cum_lengths.append(cum_lengths[-1] + block.unlinked_length)
    main_ancestors = set()
    tokenize = lru_cache(_tokenize_names)
    for element in reversed(elements):
        if element.tag == "main" or element in main_ancestors:
            main_ancestors.add(element.parent)

    locations = {elements[0]: ElementLocation(elements[0])}
    path_ids = {}
    # Tracks, per element, whether its most recent child heading introduced a comment section.
    in_comment_section = {}
    for element in elements[1:]:
        parent_location, tag, names = (
            locations[element.parent],
            element.tag,
            tokenize(element.names),
        )
        has_headline = cum_headlines[element.end] > cum_headlines[element.start]
        has_most_text = (
            2 * (cum_lengths[element.end] - cum_lengths[element.start])
            > cum_lengths[-1]
        )
        if element in main_ancestors or (
            has_headline and (tag == "article" or (has_most_text and tag != "header"))
        ):
            weight = 1.0
        else:
            first_text = (
                blocks[element.start].text if element.start < element.end else ""
            )
            is_title_area = parent_location.declared or (
                has_headline and cum_headlines[-1] == 1 and parent_location.depth > 0
            )
            weight = _weight(tag, names, first_text, parent_location, is_title_area)
        if tag in HEADING_TAGS and element.start < element.end:
            in_comment_section[element.parent] = is_comment_label(blocks[element.start])
        elif tag != "p" and in_comment_section.get(element.parent):
            weight *= _FURNITURE_WEIGHT
        path_id = path_ids.setdefault(
            (parent_location.path, tag, names, has_headline, weight), len(path_ids) + 1
        )
        location = locations[element] = replace(
            parent_location, path=path_id, weight=parent_location.weight * weight
        )
        if tag not in TEXT_TAGS and tag not in TABLE_TAGS:
            location.container, location.section, location.depth = (
                element,
                path_id,
                parent_location.depth + 1,
            )
            location.is_part = any(name & _ARTICLE_PART_WORDS for name in names)
            location.named += bool(element.names) and not location.is_part
            location.declared |= tag in ("article", "main")
            location.article = element if tag == "article" else parent_location.article
        elif element.parent.tag == "td" and parent_location.article is None:
            # Treat a table cell with block-level children as a layout container.
            location.container, location.section, location.depth = (
                element.parent,
                parent_location.path,
                parent_location.depth + 1,
            )
    return locations


def _tokenize_names(names: str) -> tuple[frozenset[str], ...]:
    token_sets = (
        frozenset(map(str.lower, _NAME_WORD_PATTERN.findall(name)))
        for name in _MODIFIER_CLASS_PATTERN.sub("", names).split()
    )
    return tuple(filter(None, token_sets))


def _weight(
    tag: str,
    names: tuple[frozenset[str], ...],
    first_text: str,
    parent_location: ElementLocation,
    is_title_area: bool,
) -> float:
    """Return the likelihood that an element holds article content, relative to its parent."""
    words = frozenset().union(*names)
    is_header = tag == "header" or (
        "header" in words and words.isdisjoint(_CONTENT_WORDS)
    )
    if (
        tag in _BOILERPLATE_TAGS
        or (tag == "article" and parent_location.article)
        or (is_header and not is_title_area)
    ):
        return _TAG_WEIGHT
    if tag == "section" and _COMMENT_LABEL_PATTERN.fullmatch(first_text):
        return _FURNITURE_WEIGHT
    if words & _BOILERPLATE_WORDS:
        # Another name may mark the element as content, and a section's name may just be a slug of its heading.
        is_content = any(name <= _CONTENT_WORDS for name in names)
        is_anchor = tag == "section" and names == _tokenize_names(
            first_text[:80].replace(" ", "-")
        )
        return _DOUBTFUL_WEIGHT if is_content or is_anchor else _FURNITURE_WEIGHT
    return _DOUBTFUL_WEIGHT if words & _AMBIGUOUS_WORDS else 1.0


def is_comment_label(block: Block) -> bool:
    """Return whether a block is just a comment section label, such as "Leave a reply"."""
    return bool(_COMMENT_LABEL_PATTERN.fullmatch(block.text))
