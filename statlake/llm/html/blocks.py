"""Parse a page into leaf blocks, and encode each block as a feature vector of its tag path and hashed words."""

import re
import zlib
from collections import Counter
from collections.abc import Sequence
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from statlake.llm.batches import lengths_to_offsets, split_words
from statlake.llm.expressions import WHITE_SPACE

# Tags grouped by their role in a page. Any tag that isn't a block tag is treated as inline.
PROSE_TAGS = (
    "p h1 h2 h3 h4 h5 h6 li dt dd td th caption blockquote pre figcaption".split()
)
BOILERPLATE_TAGS = "nav menu header footer aside form dialog button".split()
CONTAINER_TAGS = "main article section div center ul ol dl table tr figure details summary address fieldset".split()
BLOCK_TAGS = PROSE_TAGS + BOILERPLATE_TAGS + CONTAINER_TAGS
INVISIBLE_TAGS = set(
    "script style title template noscript iframe svg textarea select".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PAGE_TAGS = {"html", "head", "body"}
# The open elements that a start tag implicitly closes, since their end tags are optional in HTML.
IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "tr td th",
}

# Keywords in class names, ids and roles that commonly indicate an element's purpose.
BOILERPLATE_NAMES = re.compile(
    r"ads?|ad(vert|s?box|slot|sense|sby|unit)\w*|sponsor\w*|promo\w*|banner|(top|main|site|sub|side)?(nav|menu)\w*"
    r"|(bread)?crumbs?|masthead|(top|tool|side)bar|(site|page)?(header|footer)|hdr|ftr|foot|contentinfo|copyright|legal"
    r"|side|aside|rail|complementary|widgets?|related|recommend\w*|popular|trending|cookies?|consent|gdpr|notices?"
    r"|alert|popup|modal|dialog|newsletter|subscribe|signup|login|search|share|sharing|social|comments?|commentlist"
    r"|repl(y|ies)|respond|responses|discussion|disqus|feedback|teasers?|pagination|pager|byline|tags"
)
ARTICLE_NAMES = re.compile(r"article|post|entry|story")
CONTENT_NAMES = re.compile(r"content|main|text|body|prose")
# Class names that describe the surrounding page or the topic rather than the element itself.
INCIDENTAL_NAME = re.compile(r"\S*\b(has|with|no|tag|category)[-_]\S*")

# A tag path is a bitmask of these flags (FURNITURE marks boilerplate), one bit per block tag, and hashed names.
FURNITURE, ARTICLE, CONTENT, NEAREST_FURNITURE, LINK, UNSEEN = (
    1 << bit for bit in range(6)
)
TAG_BITS = {tag: UNSEEN << shift for shift, tag in enumerate(BLOCK_TAGS, 1)}
PATH_BITS = 80
NAME_BITS = 32
WORD_BUCKETS = 32
MEASURES = 15
FEATURES = PATH_BITS + len(BLOCK_TAGS) + WORD_BUCKETS + MEASURES


class Element(NamedTuple):
    """An open element. ``leaf`` is the nearest block tag; ``containers`` has the two nearest non-prose blocks' ids."""

    tag: str = ""
    path: int = 0
    leaf: str = "div"
    containers: tuple[int, int] = (0, 0)
    depth: int = 0


class Block(NamedTuple):
    """A run of text and its element. ``shared_depth`` is the number of ancestors shared with the previous block.

    ``has_lead`` is true if the first words are in their own inline element, like the author's name before a comment.
    """

    text: str
    link_share: float
    has_lead: bool
    shared_depth: int
    element: Element


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Extract the visible text runs between block tags, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html or "")
    parser.close()
    return parser.blocks


def featurize_blocks(pages: Sequence[Sequence[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of ``FEATURES`` values per block, and the row offsets of the pages."""
    blocks = [block for page in pages for block in page]
    block_counts = [len(page) for page in pages]
    page_ids = np.repeat(np.arange(len(pages)), block_counts)
    elements = [block.element for block in blocks]
    paths = np.frombuffer(
        b"".join(element.path.to_bytes(PATH_BITS // 8) for element in elements),
        np.uint8,
    )
    leaf_one_hot = np.eye(len(BLOCK_TAGS), dtype=np.uint8)[
        [BLOCK_TAGS.index(element.leaf) for element in elements]
    ]

    words = split_words(
        pa.array([block.text for block in blocks], pa.string()), WHITE_SPACE
    )
    lengths = np.diff(words.bounds)
    buckets = np.repeat(np.arange(len(blocks)) * WORD_BUCKETS, lengths) + (
        words.hashes() % WORD_BUCKETS
    ).astype(int)
    term_counts = np.bincount(buckets, minlength=len(blocks) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )

    def page_word_fraction(group_ids: np.ndarray) -> np.ndarray:
        _, groups = np.unique(page_ids << 32 | group_ids, return_inverse=True)
        return (
            np.bincount(groups, lengths)[groups]
            / np.bincount(page_ids, lengths)[page_ids]
        )

    containers = np.array([element.containers for element in elements], int).reshape(
        -1, 2
    )
    depths = np.array([element.depth for element in elements])
    shared_depths = np.array([block.shared_depth for block in blocks])
    levels_opened = depths - shared_depths
    levels_closed = depths - np.roll(shared_depths, -1)
    is_content = np.array(
        [
            bool(path & (ARTICLE | CONTENT)) and not path & FURNITURE
            for _, path, *_ in elements
        ],
        bool,
    )
    content_fraction = (
        np.bincount(page_ids, lengths * is_content)[page_ids]
        / np.bincount(page_ids, lengths)[page_ids]
    )
    measures = [
        is_content,
        content_fraction * ~is_content,
        np.log1p(lengths) / 2 - 1,
        [block.link_share for block in blocks],
        [block.has_lead for block in blocks],
        [block.text[-1] in ".!?" for block in blocks],
        *map(page_word_fraction, [np.arange(len(blocks)), *containers.T]),
        *(np.minimum(levels, 16) / 8 for levels in (depths, shared_depths)),
        *(
            levels > threshold
            for levels in (levels_opened, levels_closed)
            for threshold in (1, 2)
        ),
    ]
    features = [
        np.unpackbits(paths).reshape(-1, PATH_BITS),
        leaf_one_hot,
        term_counts / lengths[:, np.newaxis],
        np.transpose(measures),
    ]
    return np.hstack(features, dtype=np.float32), lengths_to_offsets(block_counts)


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element()]
        self._open_tags = Counter()
        self._containers = 0
        self._runs: list[tuple[str, Element]] = []
        self._shared_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.handle_data(" ")
        if tag in VOID_TAGS or tag in PAGE_TAGS:
            return
        if tag in TAG_BITS:
            self._end_block()
            while self._open[-1].leaf in ("p", *IMPLIED_END_TAGS.get(tag, "").split()):
                self.handle_endtag(self._open[-1].leaf)
        _, path, leaf, containers, depth = self._open[-1]
        if tag in TAG_BITS:
            leaf = tag
            depth = depth + 1
            path = _extend_path(path, tag, dict(attrs))
            if tag not in PROSE_TAGS or tag == "td":
                self._containers += 1
                containers = self._containers, containers[0]
        elif attrs and leaf not in PROSE_TAGS:
            # Outside prose blocks, an inline element may be a standalone page section.
            path = _extend_path(path, tag, dict(attrs))
        path |= LINK * (tag == "a") | UNSEEN * (
            tag in INVISIBLE_TAGS or bool(attrs) and _is_hidden(dict(attrs))
        )
        self._open.append(Element(tag, path, leaf, containers, depth))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in TAG_BITS:
            self._end_block()
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            self._open_tags[self._open.pop().tag] -= 1
        self._shared_depth = min(self._shared_depth, self._open[-1].depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].path & UNSEEN and (self._runs or data.strip()):
            self._runs.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base class raises on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # If the page was truncated inside a tag or comment, leave the incomplete markup unparsed.
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            super().close()
        self._end_block()

    def _end_block(self) -> None:
        if self._runs:
            raw_text = "".join(text for text, _ in self._runs)
            link_chars = sum(
                len(text) for text, element in self._runs if element.path & LINK
            )
            first = self._runs[0][1]
            has_lead = first.tag not in TAG_BITS and any(
                text.strip() for text, _ in self._runs[1:]
            )
            self.blocks.append(
                Block(
                    " ".join(raw_text.split()),
                    link_chars / len(raw_text),
                    has_lead,
                    self._shared_depth,
                    first,
                )
            )
            self._runs, self._shared_depth = [], first.depth


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", "")


def _extend_path(path: int, tag: str, attributes: dict[str, str | None]) -> int:
    attr_text = (
        " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        if attributes
        else ""
    )
    names = [
        name.lower()
        for name in re.findall(
            "[A-Z]?[a-z]+|[A-Z]+", INCIDENTAL_NAME.sub("", attr_text)
        )
    ]
    path |= TAG_BITS.get(tag, 0)
    for name in names:
        path |= 1 << (PATH_BITS - 1 - zlib.crc32(name.encode()) % NAME_BITS)
    # A header inside an article contains the headline, so it isn't boilerplate.
    boilerplate_hints = {
        *filter(BOILERPLATE_NAMES.fullmatch, names),
        *[tag] * (tag in BOILERPLATE_TAGS),
    }
    if boilerplate_hints - ({"header"} if path & ARTICLE else set()):
        return path | FURNITURE | NEAREST_FURNITURE
    for flag, pattern in ((ARTICLE, ARTICLE_NAMES), (CONTENT, CONTENT_NAMES)):
        if any(map(pattern.fullmatch, [tag, *names])):
            path = path & ~NEAREST_FURNITURE | flag
    return path
