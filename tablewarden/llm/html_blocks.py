"""Parse possibly malformed HTML into text blocks, each with its path of block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from html import unescape
from itertools import pairwise
from typing import NamedTuple

# Block-level elements. All others are treated as inline.
CONTAINER_TAGS = frozenset(
    "article aside center dialog div fieldset footer form main menu nav".split()
)
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hgroup legend li ol p pre"
    " section summary table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Inline elements that have neither content nor an end tag.
VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Elements whose content is code, a control or a fallback, and is skipped up to their end tag.
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noembed noframes noscript object script select style svg template textarea title"
    " video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs"
    " comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus"
    " foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination paywall popup"
    " promo recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored"
    " subscribe toolbar topbar trending widget".split()
)
# Limit nesting depth, as browsers do. Deeper elements are merged into their parent; no text is lost.
MAX_DEPTH = 256
LINK_DENSITY_THRESHOLD = 0.6
# Maximum length of a line treated as the byline (author and date) of a user comment.
BYLINE_CHARS = 60

_LINE_BREAK_TAGS = CONTAINER_TAGS | TEXT_BLOCK_TAGS | {"br", "hr"}
_TAG_PATTERN = re.compile(
    r"""
    <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <[!?/][^>]*+>?
    """,
    re.DOTALL | re.VERBOSE,
)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for name in HIDDEN_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as has-sidebar or tag-social describe an element's contents or topic, not its role.
_MODIFIER_PATTERN = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*+(\d{1,8}|(?<=0))\d*")


@dataclass(eq=False)
class TagPath:
    """A root-to-element path of tags with their labels. Elements with equal paths share one instance."""

    parent: TagPath | None = None
    tag: str = ""
    # A container groups blocks. Paragraphs, lists and data tables just belong to their enclosing container.
    is_container: bool = True
    # A post is one of several repeated elements that each start with a byline, such as user comments.
    in_post: bool = False
    # Excluded paths are definitely boilerplate; suspect paths only have a hint of it, such as a label or a form.
    excluded: bool = False
    suspect: bool = False
    # A header outside any article. It may hold either the site title or the article title.
    is_masthead: bool = False
    children: dict[tuple, TagPath] = field(default_factory=dict)

    def child(
        self, markup: _Markup, is_container: bool = False, is_post: bool = False
    ) -> TagPath:
        """Get or create a child path. Unlabelled containers have no name to match on, so each gets its own path."""
        key = (markup, is_container, is_post)
        if key not in self.children or (
            is_container and not markup.label and not is_post
        ):
            is_masthead = markup.header and not self.article
            # By HTML convention, a nested article is a comment on the outer one.
            is_nested_article = (
                markup.tag == "article"
                and self.article is not None
                and self.article.tag == "article"
            )
            self.children[key] = TagPath(
                self,
                markup.tag,
                is_container,
                in_post=self.in_post or is_post,
                excluded=self.excluded
                or markup.hidden
                or markup.tag in BOILERPLATE_TAGS,
                suspect=markup.furniture or is_masthead or is_nested_article,
                is_masthead=is_masthead,
            )
        return self.children[key]

    @cached_property
    def lineage(self) -> list[TagPath]:
        """This path and all its prefixes, longest first."""
        paths = [self]
        while paths[-1].parent:
            paths.append(paths[-1].parent)
        return paths

    @cached_property
    def containers(self) -> list[TagPath]:
        """The containers on this path, from the innermost to the page root."""
        return [node for node in self.lineage if node.is_container]

    @cached_property
    def article(self) -> TagPath | None:
        """The innermost element on this path that is marked as ``article`` or ``main``, if any."""
        return next(
            (node for node in self.lineage if node.tag in ("article", "main")), None
        )


class Block(NamedTuple):
    """A text block and its tag path. The path ends in ``a`` if the block is mostly link text."""

    path: TagPath
    text: str


class _Markup(NamedTuple):
    """Element properties parsed from a start tag. ``label`` holds its CSS classes."""

    tag: str
    label: str = ""
    identifier: str = ""
    hidden: bool = False
    furniture: bool = False
    header: bool = False


_LINK_MARKUP = _Markup("a")
_INLINE_BOILERPLATE_MARKUP = _Markup("span", furniture=True)


@dataclass(eq=False)
class _Element:
    """A block-level element. Only access its cached properties after the whole page has been parsed."""

    parent: _Element | None = None
    tag: str = ""
    attributes: str = ""
    depth: int = 0
    # The children that contain text, and the first block in this subtree as (element, text).
    children: list[_Element] = field(default_factory=list)
    opening: tuple[_Element, str] | None = None
    has_several_blocks: bool = False

    def after_start(self, tag: str, attributes: str) -> _Element:
        parent = self
        while parent.tag == "p" or parent.tag in IMPLIED_END_TAGS.get(tag, ()):
            parent = parent.parent
        return (
            _Element(parent, tag, attributes, parent.depth + 1)
            if parent.depth < MAX_DEPTH
            else parent
        )

    def after_end(self, tag: str) -> _Element:
        """Close the nearest open ``tag`` and return its parent, or return ``self`` if the end tag is unmatched."""
        element = self
        while element and element.tag != tag:
            element = element.parent
        return element.parent if element else self

    def note_block(self, text: str) -> None:
        element = self
        while element.parent and not element.has_several_blocks:
            if element.opening:
                element.has_several_blocks = True
            else:
                element.opening = self, text
                element.parent.children.append(element)
            element = element.parent

    @cached_property
    def path(self) -> TagPath:
        if not self.parent:
            return TagPath()
        is_post = self._opens_with_byline and self._shape in self.parent._series
        return self.parent.path.child(
            _parse_markup(self.tag, self.attributes), self._is_container, is_post
        )

    @property
    def _is_container(self) -> bool:
        """Whether this groups blocks. Sections starting with a heading and repeated single-block wrappers do not."""
        is_grouping = self.tag in CONTAINER_TAGS or (
            self.tag == "section" and self.opening[0].tag not in HEADING_TAGS
        )
        if self.has_several_blocks:
            return is_grouping or self.tag == "td"
        return (
            is_grouping
            and self.parent.has_several_blocks
            and self._shape not in self.parent._series
        )

    @property
    def _opens_with_byline(self) -> bool:
        if not self.has_several_blocks or self.tag not in (
            "article",
            "div",
            "li",
            "section",
        ):
            return False
        first_element, text = self.opening
        is_byline = (
            len(text) <= BYLINE_CHARS
            and text[-1] not in ".!?"
            and first_element.tag not in ("h1", "h2", "h3")
        )
        return is_byline and any(child.tag in ("div", "p") for child in self.children)

    @cached_property
    def _shape(self) -> tuple:
        first_element = self.opening[0]
        label = _parse_markup(self.tag, self.attributes).label
        return (
            self.tag,
            label,
            first_element.tag,
            first_element.depth,
            self.has_several_blocks,
            self._opens_with_byline,
        )

    @cached_property
    def _series(self) -> set[tuple]:
        """The structural signatures shared by two consecutive children, or by at least three children overall."""
        signatures = [child._shape for child in self.children]
        consecutive = {
            signature
            for signature, next_signature in pairwise(signatures)
            if signature == next_signature
        }
        return consecutive | {
            signature for signature, count in Counter(signatures).items() if count > 2
        }


@dataclass(slots=True)
class _BlockBuffer:
    """Accumulates the current block's text and tracks how much of it is link text or inline boilerplate."""

    in_link: bool = False
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0
    only_furniture: bool = True
    # The outermost open inline element that is hidden or boilerplate, and the nesting depth of its tag.
    marked: _Markup | None = None
    nesting: int = 0

    def add_text(self, fragment: str) -> None:
        if self.marked and self.marked.hidden:
            return
        self.pieces.append(_decode_entities(fragment) if "&" in fragment else fragment)
        self.link_chars += len(self.pieces[-1].strip()) if self.in_link else 0
        self.only_furniture = self.only_furniture and (
            self.marked is not None or self.pieces[-1].isspace()
        )

    def add_tag(self, closing: str, tag: str, attributes: str) -> None:
        if tag == "a":
            self.in_link = not closing and "href" in attributes.lower()
        if self.marked:
            self.nesting += (-1 if closing else 1) * (tag == self.marked.tag)
            self.marked = self.marked if self.nesting else None
        elif (
            attributes
            and not closing
            and tag not in VOID_TAGS
            and tag not in ("html", "body")
        ):
            markup = _parse_markup(tag, attributes)
            if markup.hidden or markup.furniture:
                self.marked, self.nesting = markup, 1

    def leaf(self, text: str) -> _Markup | None:
        """Return the inline leaf of the block's path if the text is mostly links or entirely boilerplate."""
        if self.link_chars > LINK_DENSITY_THRESHOLD * len(text):
            return _LINK_MARKUP._replace(furniture=self.only_furniture)
        return _INLINE_BOILERPLATE_MARKUP if self.only_furniture else None


def extract_text_blocks(page: str) -> list[Block]:
    """Return the page's non-empty blocks in order, with entities decoded and whitespace collapsed."""
    raw_blocks: list[tuple[_Element, _Markup | None, str]] = []
    element, buffer = _Element(has_several_blocks=True), _BlockBuffer()
    for fragment, closing, tag, attributes in _iter_visible_tags(page):
        if fragment:
            buffer.add_text(fragment)
        if tag not in _LINE_BREAK_TAGS and not _is_custom_boilerplate_tag(tag):
            buffer.add_tag(closing, tag, attributes)
            continue
        if text := " ".join("".join(buffer.pieces).split()):
            element.note_block(text)
            raw_blocks.append((element, buffer.leaf(text), text))
        if tag not in ("br", "hr"):
            element = (
                element.after_end(tag)
                if closing
                else element.after_start(tag, attributes)
            )
        # An unclosed link must not turn the rest of the page into link text.
        buffer = _BlockBuffer(
            buffer.in_link
            and not (closing and (tag in CONTAINER_TAGS or tag in ("p", "li")))
        )
    return [
        Block(element.path.child(leaf) if leaf else element.path, text)
        for element, leaf, text in raw_blocks
    ]


def _iter_visible_tags(page: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield (preceding text, closing slash, name, attributes) per tag. The end of the page is emitted as ``br``."""
    position, unclosed_tags = 0, set()
    while tag_match := _TAG_PATTERN.search(page, position):
        closing, tag, attributes = tag_match.groups("")
        tag = tag.lower()
        yield page[position : tag_match.start()], closing, tag, attributes
        position = tag_match.end()
        if (
            tag in _END_TAG_PATTERNS
            and not closing
            and not attributes.endswith("/")
            and tag not in unclosed_tags
        ):
            if end_match := _END_TAG_PATTERNS[tag].search(page, position):
                position = end_match.end()
            elif tag in ("script", "style"):
                position = len(page)
            else:
                unclosed_tags.add(tag)
    yield page[position:], "", "br", ""


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating overlong numeric references.

    Python refuses to parse integers with thousands of digits, and eight digits already exceed every code point.
    """
    return unescape(
        _OVERLONG_CHARREF_PATTERN.sub(r"&#0\1", text) if "&#" in text else text
    )


def _is_custom_boilerplate_tag(tag: str) -> bool:
    """Return whether ``tag`` is a custom element named with a boilerplate keyword, such as ``cookie-banner``."""
    return "-" in tag and not BOILERPLATE_KEYWORDS.isdisjoint(tag.split("-"))


@lru_cache(maxsize=4096)
def _parse_markup(tag: str, attributes: str) -> _Markup:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    label_text = _MODIFIER_PATTERN.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    words = {word.lower() for word in _LABEL_WORD_PATTERN.findall(label_text)}
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return _Markup(
        tag=(
            values["role"]
            if tag in ("div", "section") and values.get("role") in ("article", "main")
            else tag
        ),
        label=" ".join(sorted(values.get("class", "").split())),
        identifier=values.get("id", ""),
        hidden=bool(hidden),
        furniture=tag == "form"
        or _is_custom_boilerplate_tag(tag)
        or not words.isdisjoint(BOILERPLATE_KEYWORDS),
        header=tag == "header" or "header" in words,
    )
