"""Parse a web page into text blocks, each with its tag path from the root."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements for prose and for page layout. All other elements are treated as inline.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre "
    "table tbody td tfoot th thead tr ul".split()
)
LAYOUT_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header legend main menu "
    "nav section summary".split()
)

# Void elements, and elements whose content is not rendered as page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea "
    "title video".split()
)

# Class or id words that identify an advert, which can appear even inside a paragraph.
ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts".split()
)

# Classes with these prefixes describe an element's contents or topic rather than its role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")

# Blocks with a link density above this threshold are treated as navigation.
_LINK_DENSITY_THRESHOLD = 0.5

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= {cell: {"td", "th"} for cell in ("td", "th")}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Very long numbers can exceed Python's int parsing limit and are invalid character references anyway.
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")

_MARKUP_START = re.compile("<[A-Za-z/!?]")


@dataclass(eq=False)
class TagPath:
    """A path from the root, shared by all elements with the same sequence of tags and `names`.

    `names` holds the words in an element's class, id and role. `holds_headline` is true if an
    element with this path is or contains the page's `h1` or `main`.
    """

    parent: "TagPath | None" = None
    tag: str = "body"
    names: frozenset[str] = frozenset()
    holds_headline: bool = False


class Block(NamedTuple):
    """A whitespace-normalized text block; `link_share` is the fraction of its text inside links."""

    path: TagPath
    text: str
    link_share: float

    @property
    def is_mostly_links(self) -> bool:
        return self.link_share > _LINK_DENSITY_THRESHOLD


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return all paths (parents first) and visible blocks (in document order). Accepts any string."""
    parser = _BlockReader()
    parser.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    return list(parser.paths.values()), parser.blocks


class _Element(NamedTuple):
    tag: str
    path: TagPath
    hidden: bool
    in_link: bool


class _BlockReader(HTMLParser):
    def __init__(self):
        super().__init__()
        self.paths: dict[tuple, TagPath] = {(): TagPath()}
        self.blocks: list[Block] = []
        self._open = [_Element("", self.paths[()], False, False)]
        self._open_tags = Counter()
        self._texts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        path = (
            self._begin_block(tag, attributes)
            if _is_block(tag)
            else self._open[-1].path
        )
        marked_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        parent = self._open[-1]
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        is_advert = (
            tag in ("a", "ins", "span")
            and _extract_attribute_words(attributes, "class") & ADVERT_NAMES
        )
        hidden = (
            parent.hidden or tag in _IGNORED_TAGS or bool(marked_hidden or is_advert)
        )
        self._open.append(_Element(tag, path, hidden, in_link))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            if _is_block(self._open[-1].tag):
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._texts.append(data)
            self._link_chars += len(data.strip()) if self._open[-1].in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class raises on unrecognized sections."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Finish parsing, discarding everything after an unterminated tag or comment as browsers do.

        The base class would rescan the remaining input from each later `<`, taking quadratic time.
        """
        if not _MARKUP_START.match(self.rawdata):
            super().close()
        self._end_block()

    def _begin_block(self, tag: str, attributes: dict[str, str]) -> TagPath:
        self._end_block()
        while (
            open_tag := self._open[-1].path.tag
        ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(open_tag)
        # Ignore the id of a paragraph or heading, since it is only a link anchor.
        attr_names = (
            ("class", "role")
            if tag in HEADING_TAGS or tag == "p"
            else ("class", "role", "id")
        )
        path = ancestor = self._path_to(
            tag, _extract_attribute_words(attributes, *attr_names)
        )
        while tag in ("h1", "main") and ancestor and not ancestor.holds_headline:
            ancestor.holds_headline = True
            ancestor = ancestor.parent
        return path

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            block = Block(
                self._open[-1].path, text, min(self._link_chars / len(text), 1)
            )
            if block.is_mostly_links and block.path.tag not in PROSE_TAGS:
                # Use a separate path so a link bar does not share the score of text in similar elements.
                block = block._replace(path=self._path_to("a"))
            self.blocks.append(block)
        self._texts, self._link_chars = [], 0

    def _path_to(self, tag: str, names: frozenset[str] = frozenset()) -> TagPath:
        path_key = self._open[-1].path, tag, names
        return self.paths.get(path_key) or self.paths.setdefault(
            path_key, TagPath(*path_key)
        )


def _extract_attribute_words(
    attributes: dict[str, str], *attr_names: str
) -> frozenset[str]:
    """Return the lowercase words in the given attributes, excluding descriptive classes."""
    attr_text = _DESCRIPTIVE_CLASS.sub(
        "", " ".join(attributes.get(name, "") for name in attr_names)
    )
    return frozenset(map(str.lower, _NAME_WORD.findall(attr_text)))


def _is_block(tag: str) -> bool:
    return tag in PROSE_TAGS or tag in LAYOUT_TAGS
