"""Extract the main text of web pages using tag-path ratios.

Blocks with the same tag path from the root have the same role in a page, and the article's paths have the
most text and punctuation per node (Wu et al., "Web News Extraction via Path Ratios", 2013). The two ratios
are fused per path and summed per *section*, the group of paths under one container path. Each path's score is
then smoothed towards the best section with a Gaussian of the distance between them. As a result, headings, the
lead and the conclusion need little text to be kept, while an embedded box or a comment thread needs a lot.
A block is kept if the smoothed score of its path reaches a threshold.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from strandfront.llm.batches import slice_by_size
from strandfront.llm.columns import text_or_empty
from strandfront.llm.html_blocks import (
    HEADING_TAGS,
    TEXT_TAGS,
    Block,
    Element,
    parse_blocks,
)
from strandfront.llm.html_paths import (
    ElementLocation,
    is_comment_label,
    locate_elements,
)

_PUNCTUATION = ".,;:!?。，、！？।،"
_MAX_BATCH_BYTES = 1 << 22

# Score multipliers for a section inside <article> or <main>, and for one with paragraphs under a headline.
_DECLARED_WEIGHT, _HEADLINE_WEIGHT = 10, 4
# Minimum ratio * weight**2 for a section to qualify as the best. Boilerplate therefore needs a lot of text.
_MIN_RATIO = 0.4
# Paths whose fraction of non-link text is below this are down-weighted proportionally.
_UNLINKED_TEXT_RATIO = 0.6
# Repeated containers are treated as records (e.g. comments) if each has a block this short (e.g. an author name).
_BYLINE_LENGTH = 40
_MAX_BLOCKS_AFTER_HEADLINE = 4
# A box between paragraphs needs this fraction of the mean paragraph length to count as article text.
_BOX_TEXT_RATIO = 0.7
_SUPPORTING_CONTENT_TAGS = {"blockquote", "caption", "figcaption", "pre", "td", "th"}
# Terms of the distance to the best section. At 0.2 a section needs 4% of the best ratio, at 0.5 41%, at 1 136%.
_BESIDE = 0.1
_NAMED = 0.1
_LOOSE = 0.3
_NESTED = 0.4
_REPEATED = 0.9
_INSERTED = 1.0
_OUTSIDE = 1.5


def extract_main_text(
    pages: DataFrame, html: str = "html", text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add a ``text`` column with the ``main_text`` of each page, replacing any existing column of that name.

    Null pages and pages without an article yield an empty string. Pages are parsed in full at any length or depth.
    Rows are processed independently with no shuffle, so duplicates are preserved and empty input gives empty output.
    """

    @arrow_udf("string")
    def main_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(pc.binary_length(batch), _MAX_BATCH_BYTES):
                yield pa.array(
                    [
                        main_text(page, threshold)
                        for page in batch[row_slice].to_pylist()
                    ],
                    pa.string(),
                )

    return pages.withColumn(text, main_text_udf(make_valid_utf8(text_or_empty(html))))


def main_text(html: str, threshold: float = 0.5) -> str:
    """Return the blocks whose smoothed path score is at least ``threshold`` times the best, one per line.

    Blocks are in document order, and ties for the best section go to the first. Character references are decoded,
    whitespace is collapsed, and ``<br>`` ends a block.
    """
    elements, blocks = parse_blocks(html)
    locations = locate_elements(elements, blocks)
    blocks_by_section = defaultdict(list)
    for block in blocks:
        blocks_by_section[locations[block.element].section].append(block)
    sections = [
        _Section(section_blocks, locations)
        for section_blocks in blocks_by_section.values()
    ]
    eligible = [
        section
        for section in sections
        if section.ratio * section.place.weight**2 >= _MIN_RATIO
    ]
    if not eligible:
        return ""

    article, selected_blocks = (
        _Article.around(max(eligible, key=_Section.promise), blocks, locations),
        [],
    )
    for section in sections:
        for part, distance in article.distances(section, locations):
            smoothed_score = min(
                part.score / article.core.score, _HEADLINE_WEIGHT
            ) ** distance * math.exp(-(distance**2))
            for path_blocks, weight in part.paths:
                if smoothed_score * min(1, weight / article.core.weight) >= threshold:
                    selected_blocks += path_blocks
    selected_blocks.sort(key=lambda block: block.number)
    while selected_blocks and _is_subheading_with_content(selected_blocks[-1]):
        selected_blocks.pop()
    return "\n".join(block.text for block in selected_blocks)


class _Section:
    """The blocks under one container path, grouped into weighted ``paths``, with their summed ``ratio``."""

    def __init__(self, blocks: list[Block], locations: dict[Element, ElementLocation]):
        self.blocks = blocks
        blocks_by_path = defaultdict(list)
        self.containers = list(
            dict.fromkeys(locations[block.element].container for block in blocks)
        )
        self.place = locations[self.containers[0]]
        self.depth = locations[blocks[0].element].depth
        for block in blocks:
            blocks_by_path[locations[block.element].path].append(block)
        self.paths = [
            (
                path_blocks,
                locations[path_blocks[0].element].weight * _link_weight(path_blocks),
            )
            for path_blocks in blocks_by_path.values()
        ]
        self.n_prose = sum(block.element.tag not in HEADING_TAGS for block in blocks)
        self.is_chapter = (
            blocks[0].element.tag in ("h2", "h3")
            and self.n_prose > 0
            and not is_comment_label(blocks[0])
        )

        # An article counts as one node however its paragraphs are wrapped, whereas each record counts separately.
        n_contained = sum(
            container.end - container.start for container in self.containers
        )
        n_short = n_contained - sum(
            len(block.text) > _BYLINE_LENGTH for block in blocks
        )
        n_nodes = (
            len(self.containers)
            if n_short >= len(self.containers) and not self.is_chapter
            else 1
        )
        ratios = [
            _fused_ratio(path_blocks, n_nodes) * weight
            for path_blocks, weight in self.paths
        ]
        self.weight = self.paths[ratios.index(max(ratios))][1]
        self.ratio = sum(ratios) / self.place.weight if self.place.weight else 0.0
        self.score = self.ratio * (_DECLARED_WEIGHT if self.place.declared else 1)

    def promise(self) -> tuple[bool, float]:
        """Return a sort key that ranks how likely this section is to be the article body."""
        has_headline = self.n_prose > 1 and any(
            block.element.tag == "h1" for block in self.blocks
        )
        weighted_score = (
            self.score * self.place.weight * (_HEADLINE_WEIGHT if has_headline else 1)
        )
        return self.n_prose > 0 or self.place.declared, weighted_score


@dataclass(frozen=True)
class _Article:
    """The best section, the element containing it and its headline, and the range of block indices covered."""

    core: _Section
    root: Element
    span: range

    @classmethod
    def around(
        cls,
        core: _Section,
        blocks: list[Block],
        locations: dict[Element, ElementLocation],
    ) -> "_Article":
        first = core.blocks[0].number
        last = core.blocks[-1].number
        root = _find_common_ancestor(
            core.place.article or core.containers[0], first, last
        )
        headlines = [
            block
            for block in blocks[: last + 1]
            if block.element.tag == "h1" and locations[block.element].weight > 0.5
        ]
        if headlines and headlines[-1].number < root.start:
            ancestor = _find_common_ancestor(root, headlines[-1].number, last)
            is_near = (
                first - headlines[-1].number <= _MAX_BLOCKS_AFTER_HEADLINE + 1
                and not core.place.declared
            )
            if (
                is_near
                or locations[ancestor].declared
                or headlines[-1].number == root.start - 1
            ):
                return cls(core, ancestor, range(headlines[-1].number, ancestor.end))
        return cls(core, root, range(root.start, root.end))

    def distances(
        self, section: _Section, locations: dict[Element, ElementLocation]
    ) -> Iterator[tuple[_Section, float]]:
        """Yield the parts of a section inside and outside the span, each with its distance to the best section."""
        inside = [block for block in section.blocks if block.number in self.span]
        outside = [block for block in section.blocks if block.number not in self.span]
        if inside:
            part = _Section(inside, locations) if outside else section
            yield part, 0.0 if section is self.core else self._distance(part)
        if outside:
            part = _Section(outside, locations) if inside else section
            yield part, self._outer_distance(part)

    def _outer_distance(self, part: _Section) -> float:
        """Return the distance of a part outside the span.

        Unless an <article> has ended, the text may continue in the sibling containers that follow the root.
        """
        container = part.containers[0]
        has_content_hint = part.place.declared or part.place.is_part
        follows_root = (
            container.parent is self.root.parent and container.start >= self.root.end
        )
        if (
            self.core.place.article
            or not follows_root
            or (len(part.containers) > 1 and not part.place.is_part)
        ):
            return _OUTSIDE
        return (
            _BESIDE
            + _NAMED
            + (0 if has_content_hint else _NESTED)
            + _LOOSE * (part.blocks[0].element is container)
        )

    def _distance(self, part: _Section) -> float:
        core = self.core
        container = part.containers[0]
        part_start = part.blocks[0].number
        core_start = core.blocks[0].number
        core_end = core.blocks[-1].number
        tags = {block.element.tag for block in part.blocks}
        if (part_start < core_start and "h1" in tags) or (
            part_start < core.containers[-1].end and tags <= _SUPPORTING_CONTENT_TAGS
        ):
            return 0.0
        # If the article has no wrapper element, only plain paragraphs are likely to continue it.
        is_plain = part.blocks[0].element.tag == "p" or part.place.is_part
        unwrapped_penalty = _LOOSE * (
            self.root.parent is None and part_start > core_end and not is_plain
        )
        if part.depth < core.depth and container.start <= core_start < container.end:
            return unwrapped_penalty
        is_named = part_start > core_start and part.place.named > core.place.named
        if is_named and part_start < core_end:
            return (
                _BESIDE
                if tags <= TEXT_TAGS
                and ("p" not in tags or _resembles_article_text(part, core))
                else _INSERTED
            )
        if part.is_chapter and not unwrapped_penalty:
            return _BESIDE
        is_deeper = part.depth > core.depth
        is_repeated = len(part.containers) > 1 and part_start > core_end
        is_repeated = is_repeated and (is_named or not part.place.is_part)
        return (
            _BESIDE
            + unwrapped_penalty
            + _NAMED * (part_start > core_end)
            + is_deeper * (_NESTED * is_named + _REPEATED * is_repeated)
        )


def _resembles_article_text(part: _Section, core: _Section) -> bool:
    """Return whether a box has no links and about as much text as an average article block."""
    part_length, core_length = (
        sum(len(block.text) for block in section.blocks) for section in (part, core)
    )
    is_long = part_length / len(part.containers) >= _BOX_TEXT_RATIO * core_length / max(
        core.n_prose, 1
    )
    return is_long and not any(block.linked for block in part.blocks)


def _is_subheading_with_content(block: Block) -> bool:
    """Return whether a block is a subheading followed by content. A trailing one is dropped with that content."""
    return (
        block.element.tag in HEADING_TAGS - {"h1"}
        and block.number + 1 < block.element.parent.end
    )


def _find_common_ancestor(element: Element, first: int, last: int) -> Element:
    """Return the nearest ancestor, or the element itself, that contains the blocks at ``first`` and ``last``."""
    while not element.start <= first <= last < element.end:
        element = element.parent
    return element


def _link_weight(path_blocks: list[Block]) -> float:
    unlinked_ratio = sum(block.unlinked_length for block in path_blocks) / sum(
        len(block.text) for block in path_blocks
    )
    return (
        1.0
        if path_blocks[0].element.tag in HEADING_TAGS
        else min(1, unlinked_ratio / _UNLINKED_TEXT_RATIO)
    )


def _fused_ratio(path_blocks: list[Block], n_nodes: int) -> float:
    """Return the geometric mean of a path's per-node text length and punctuation count, excluding link text."""
    length = sum(block.unlinked_length for block in path_blocks)
    punctuation = sum(
        sum(map(block.text.count, _PUNCTUATION)) * (1 - block.linked)
        for block in path_blocks
    )
    return math.sqrt(length / n_nodes * (1 + punctuation / n_nodes))
