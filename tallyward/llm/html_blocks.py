"""Parse an HTML page into leaf blocks and extract features from each block's ancestors and text."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Standard HTML elements, grouped by how they affect text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Start tag -> (sibling tags it implicitly closes, container tags that stop the search for a sibling).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "a": (("a",), ()),
}

# Page regions, with the tags and the `class`, `id` and `role` keywords that commonly identify them.
# If an element matches several regions, the first one listed takes precedence.
REGION_WORDS = {
    "comments": "comment comments commentlist reply replies responses discussion disqus",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion",
    "notice": "cookie cookies consent gdpr notice alert banner modal popup dialog paywall disclaimer",
    "form": "form newsletter subscribe signup login search",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toc skip",
    "sidebar": "aside sidebar side rail widget related recommended popular trending complementary teaser",
    "extras": "share sharing social tags byline meta toolbar",
    "footer": "footer foot contentinfo copyright legal colophon",
    "header": "header masthead topbar",
    "content": "article main content entry post story",
}
_REGIONS = list(REGION_WORDS)
# Includes "form" because some sites wrap the whole page in one.
_OPEN_REGIONS = ("none", "content", "form")
_CONTENT_MARKS = ("in:article", "in:main", "region:content")
_REGION_NUMBER = {
    word: idx
    for idx, words in enumerate(REGION_WORDS.values())
    for word in words.split()
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as "has-sidebar" or "tag-social" describe an element's layout or topic, not its region.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<!\S)(?:\S*[-_])?(?:has|with|no|tag|category)[-_]\S*"
)
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Element:
    """The context that text inherits from its enclosing element and that element's ancestors."""

    tag: str = ""
    block_tag: str = "body"
    container: int = 0
    outer_container: int = 0
    ancestors: frozenset[str] = frozenset()
    region: str = "none"
    # Whether it is marked as content inside a boilerplate region, such as a comment or a sidebar teaser.
    is_nested: bool = False
    is_link: bool = False
    is_unread: bool = False


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, with whitespace collapsed."""

    text: str
    link_chars: int
    element: Element


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return the blocks that contain visible text, in document order. Tolerates malformed HTML."""
    parser = _BlockParser()
    # HTMLParser raises on unknown marked sections and overlong numeric character references, so rewrite
    # them to match browser behaviour.
    html = _OVERLONG_CHAR_REFERENCE.sub("\ufffd", (html or "").replace("<![", "<!_["))
    parser.feed(html.removeprefix("\ufeff"))
    # If the page is truncated inside a tag or comment, don't flush the remaining buffer as text.
    if not re.match("<[!/a-zA-Z]", parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return the feature names for each block of a single page."""
    titles = [block.element for block in blocks if block.element.block_tag == "h1"]
    titles = [title for title in titles if "region:content" in title.ancestors]
    # If all titled content is nested, treat the enclosing region as a misleadingly named wrapper.
    is_wrapped = bool(titles) and all(title.is_nested for title in titles)
    eligible = [block for block in blocks if is_wrapped or not block.element.is_nested]
    markers = set().union(
        *(
            element.ancestors
            for element in titles or [block.element for block in eligible]
        )
    )
    marker = next((name for name in _CONTENT_MARKS if name in markers), None)

    container_scores = Counter()
    for block in eligible:
        if block.element.region in _OPEN_REGIONS:
            container_scores[block.element.container] += (
                len(block.text) - block.link_chars
            )
            container_scores[block.element.outer_container] += 0.6 * (
                len(block.text) - block.link_chars
            )
    main_container = max(container_scores, key=container_scores.get, default=None)

    features = []
    for block in blocks:
        element, text = block.element, block.text
        location = (
            "unmarked"
            if marker is None
            else "inside" if marker in element.ancestors else "outside"
        )
        location = "nested" if element.is_nested and not is_wrapped else location
        proximity = {element.outer_container: "near", element.container: "core"}.get(
            main_container, "far"
        )
        length_bucket = min(text.count(" ").bit_length(), 6)
        link_density_bucket = min(4 * block.link_chars // len(text), 3)
        features.append(
            [
                *element.ancestors,
                f"tag:{element.block_tag}",
                f"nearest:{element.region}",
                f"place:{location}",
                f"place:{location}/{proximity}",
                f"place:{location}/{element.region}",
                f"heading:{element.block_tag == 'h1'}/{location}/{element.region}",
                f"length:{length_bucket}",
                f"links:{link_density_bucket}/{element.block_tag == 'p'}",
                f"sentence:{text[-1] in '.!?…。'}",
                f"copyright:{'©' in text}",
            ]
        )
    return features


def _classify_region(tag: str, attributes: dict[str, str | None]) -> str | None:
    words = [tag]
    if attributes:
        names = " ".join(
            attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
        )
        words += [
            word.lower()
            for word in _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names))
        ]
    region_indices = [_REGION_NUMBER[word] for word in words if word in _REGION_NUMBER]
    return _REGIONS[min(region_indices)] if region_indices else None


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element()]
        self._depths: dict[str, list[int]] = {}
        self._containers = 0
        self._parts: list[str] = []
        self._link_chars = 0
        self._owner: Element | None = None
        self._after_break = False

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        paragraph_depth = self._depth_of("p")
        if (
            tag in BLOCK_TAGS
            and self._open[paragraph_depth].is_unread == self._open[-1].is_unread
        ):
            self._close_from(paragraph_depth)
        if tag in _IMPLIED_END_TAGS:
            sibling_depth, scope_depth = (
                max(map(self._depth_of, tags), default=0)
                for tags in _IMPLIED_END_TAGS[tag]
            )
            self._close_from(sibling_depth if sibling_depth > scope_depth else 0)
        parent = self._open[-1]
        if tag in VOID_TAGS:
            if tag == "hr" or (tag == "br" and self._after_break):
                self.end_block()
            elif tag == "br" and not parent.is_unread:
                self._parts.append(" ")
                self._after_break = True
            return

        attrs = dict(attributes)
        is_hidden = "hidden" in attrs or (
            "style" in attrs and _HIDDEN_STYLE.search(attrs["style"] or "")
        )
        element = Element(
            tag,
            parent.block_tag,
            parent.container,
            parent.outer_container,
            parent.ancestors,
            parent.region,
            parent.is_nested,
            parent.is_link or (tag == "a" and "href" in attrs),
            parent.is_unread or tag in SKIPPED_TAGS or bool(is_hidden),
        )
        if tag in BLOCK_TAGS and not element.is_unread:
            self.end_block()
            self._enter_block(element, _classify_region(tag, attrs))
        elif "class" in attrs:
            # Skip inline adverts here, since the model can only drop whole blocks.
            element.is_unread |= _classify_region(tag, attrs) == "advert"
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        depth = self._depth_of(tag)
        # A formatting element's end tag does not close a block that was opened inside it.
        is_formatting = (
            tag not in BLOCK_TAGS and tag != "a" and not self._open[depth].is_unread
        )
        if not (is_formatting and self._open[-1].tag in BLOCK_TAGS):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_unread:
            return
        self._parts.append(data)
        if data and not data.isspace():
            self._owner, self._after_break = self._owner or element, False
            self._link_chars += len(data.strip()) if element.is_link else 0

    def end_block(self) -> None:
        if self._owner:
            text = " ".join("".join(self._parts).split())
            self.blocks.append(
                Block(text, min(self._link_chars, len(text)), self._owner)
            )
        self._parts, self._link_chars, self._owner, self._after_break = (
            [],
            0,
            None,
            False,
        )

    def _enter_block(self, element: Element, region: str | None) -> None:
        tag = element.block_tag = element.tag
        if tag in ("html", "body"):
            return
        if tag in ("div", "td", "section") or tag in _REGION_NUMBER:
            self._containers += 1
            element.outer_container, element.container = (
                element.container,
                self._containers,
            )
        element.ancestors |= {f"in:{tag}"}
        if region:
            element.is_nested |= (
                region == "content" and element.region not in _OPEN_REGIONS
            )
            element.region = region
            element.ancestors |= {f"region:{region}"}

    def _depth_of(self, tag: str) -> int:
        """Return the stack depth of the innermost open `tag`, or 0 if none is open."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            element = self._open.pop()
            self._depths[element.tag].pop()
            if element.tag in BLOCK_TAGS and not element.is_unread:
                self.end_block()
