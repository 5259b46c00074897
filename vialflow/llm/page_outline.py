"""Parse a web page into block elements and text blocks, tolerating malformed HTML as a browser would."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
GENERATED_NAME = re.compile(r"\d[a-zA-Z]")
DIGITS = re.compile(r"\d+")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits, and eight digits already exceed the Unicode range.
LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Above this count, numbered siblings are treated as list items rather than layout sections.
MAX_LAYOUT_PARTS = 16

# HTML tags by category.
NON_RENDERED_TAGS = frozenset(
    "script style title textarea noscript template iframe noframes".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup legend li ol p pre summary".split(),
    "table th tr ul".split(),
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Keywords in a class, id or role attribute that indicate an element's purpose.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle adv advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer
    gdpr login masthead menu modal nav navigation newsletter notice pager pagination popup promo recommended related
    replies reply respond responses search share sharing side sidebar signup social sponsor sponsored subscribe tags
    toolbar topbar trending widget""".split()
)
HEADER_WORDS = frozenset("head header".split())
CONTENT_WORDS = frozenset(
    "article caption content entry figure intro lead main post quote standfirst story".split()
)
# A name that starts with one of these words describes a state or a topic, as in "has-sidebar".
STATE_WORDS = frozenset("category has no tag with".split())
# Position and layout affixes that are concatenated with the keywords above, as in "topnav" or "commentlist".
NAME_AFFIXES = re.compile(
    r"^(?:bottom|left|main|page|reader|right|site|sub|top|user)"
    r"|(?:area|bar|block|box|container|form|links|list|section|slot|unit|wrap|wrapper)$"
)
# Common headings of non-article sections.
BOILERPLATE_LABEL = re.compile(
    r"(?:(?:\d+ )?(?:reader |user )?(?:comments|replies)(?: \(\d+\))?|1 (?:comment|reply)|leave a (?:comment|reply)"
    r"|related(?: articles| links| posts| stories)?|share this(?: article| post| story)?"
    r"|advertisements?|sponsored(?: content| links)?):?",
    re.IGNORECASE,
)


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``role`` hashes its path of tags and names; ``blocks`` is the index range of its text blocks.

    ``purpose`` is inferred from its names: "furniture" (boilerplate), "header", "content", or "doubtful"
    (apparent boilerplate that may be a content wrapper).
    """

    tag: str
    parent: "Element | None"
    name: str
    purpose: str | None
    blocks: range
    children: list["Element"] = field(default_factory=list)
    role: int = 0
    furniture: bool = False
    in_header: bool = False
    in_content: bool = False


class Block(NamedTuple):
    """Text between block tags."""

    element: Element
    text: str
    link_chars: int
    links: int

    @property
    def token(self) -> int:
        """The hash of this text, seeded with its element's role."""
        return hash_token(self.text, self.element.role)


class Outline(NamedTuple):
    """A parsed page: elements (parents first), blocks in document order, the title and the headline's block index."""

    elements: list[Element]
    blocks: list[Block]
    title: str
    headline: int | None

    def holds_headline(self, element: Element) -> bool:
        """Return whether the page has a headline and ``element`` contains it."""
        return self.headline is not None and self.headline in element.blocks


def parse_outline(html: str) -> Outline:
    """Parse the whole page, regardless of nesting depth. Malformed markup never raises an error."""
    parser, pos, title = _OutlineParser(), 0, ""
    while match := MARKUP.search(html, pos):
        parser.text(html[pos : match.start()])
        pos, (closing, tag, attributes) = match.end(), match.groups("")
        tag = tag.lower()
        if closing:
            parser.end(tag)
        elif tag in NON_RENDERED_TAGS and not attributes.endswith("/"):
            end = (
                re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
                .search(html, pos)
                .start()
            )
            title = title or (
                _normalize_whitespace(_unescape_html(html[pos:end]))
                if tag == "title"
                else ""
            )
            pos = end
        elif tag:
            parser.start(tag, attributes)
    parser.text(html[pos:])
    parser.close_from(0)
    _assign_roles(parser.elements)
    _mark_labelled_boilerplate(parser.blocks, title)
    _propagate_purposes(parser.elements, parser.blocks, title)
    return Outline(
        parser.elements, parser.blocks, title, _find_headline(parser.blocks, title)
    )


def hash_token(text: str, parent_role: int = 0) -> int:
    """Return a 63-bit hash of ``text``, seeded with ``parent_role``."""
    return xxh3_64_intdigest(text.encode(), parent_role) >> 1


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    muted: bool
    in_link: bool


class _OutlineParser:
    """Tracks open elements on a stack and collects text into blocks."""

    def __init__(self):
        self.elements = [Element("body", None, "", None, range(0))]
        self.blocks = []
        self.stack = [_OpenElement("", self.elements[0], False, False)]
        # Index the depths of open elements by tag to avoid scanning the stack.
        self.open_tags = defaultdict(list)
        self.parts, self.link_chars, self.links = [], 0, 0

    def text(self, raw: str) -> None:
        if raw and not self.stack[-1].muted:
            self.parts.append(_unescape_html(raw))
            if self.stack[-1].in_link:
                self.link_chars += len(_normalize_whitespace(self.parts[-1]))
                self.links += 1

    def start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self._end_block()
            return
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_block()
            self._close_implied(tag)
        if attributes == "/" or attributes.endswith((" /", '"/', "'/")):
            return
        name, purpose, is_hidden, is_link = _classify_element(tag, attributes)
        _, element, parent_hidden, in_link = self.stack[-1]
        if is_block:
            element = Element(
                tag, element, name, purpose, range(len(self.blocks), len(self.blocks))
            )
            element.parent.children.append(element)
            self.elements.append(element)
        elif purpose in ("furniture", "doubtful"):
            # A custom element may wrap the whole page, and syntax-highlighted code uses spans named "comment".
            is_hidden = is_hidden or not (
                "-" in tag or self.open_tags["pre"] or self.open_tags["code"]
            )
        self.open_tags[tag].append(len(self.stack))
        self.stack.append(
            _OpenElement(tag, element, parent_hidden or is_hidden, in_link or is_link)
        )

    def end(self, tag: str) -> None:
        if tag in HEADING_TAGS:
            self._close(HEADING_TAGS, CONTAINER_TAGS)
        elif self.open_tags[tag]:
            self._close(
                {tag}, () if tag in BLOCK_TAGS or self.stack[-1].muted else BLOCK_TAGS
            )
        elif tag in BLOCK_TAGS or tag == "br":
            self._end_block()

    def close_from(self, depth: int) -> None:
        while len(self.stack) > depth:
            tag, element, _, _ = self.stack[-1]
            if tag in BLOCK_TAGS or not tag:
                self._end_block()
                element.blocks = range(element.blocks.start, len(self.blocks))
            self.stack.pop()
            if tag:
                self.open_tags[tag].pop()

    def _close_implied(self, tag: str) -> None:
        if self.open_tags["p"]:
            self._close({"p"}, ())
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])

    def _close(self, tags, boundary_tags) -> None:
        depth = self._innermost(tags)
        if depth and (
            depth == len(self.stack) - 1 or depth > self._innermost(boundary_tags)
        ):
            self.close_from(depth)

    def _innermost(self, tags) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self.open_tags.get(tag))),
            default=0,
        )

    def _end_block(self) -> None:
        if self.parts:
            element = self.stack[-1].element
            text = _normalize_whitespace("".join(self.parts))
            if text:
                self.blocks.append(Block(element, text, self.link_chars, self.links))
            self.parts, self.link_chars, self.links = [], 0, 0


def _unescape_html(raw: str) -> str:
    return unescape(LONG_CHAR_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw


def _normalize_whitespace(text: str) -> str:
    return " ".join(text.split())


def _classify_element(tag: str, attributes: str) -> tuple[str, str | None, bool, bool]:
    """Return an element's primary name, its inferred purpose, whether it is hidden, and whether it is a link."""
    primary_name, keywords, is_hidden, attrs = "", {tag}, False, {}
    if attributes:
        attrs = {
            key.lower(): "".join(value) for key, *value in ATTRIBUTE.findall(attributes)
        }
        names = " ".join(
            attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
        ).split()
        primary_name = names[0] if names else ""
        for name in names:
            words = (
                []
                if GENERATED_NAME.search(name)
                else [word.lower() for word in NAME_WORD.findall(name)]
            )
            # Skip heading ids, which are often generated from the heading text.
            if (
                words
                and words[0] not in STATE_WORDS
                and not (tag in HEADING_TAGS and name == attrs.get("id"))
            ):
                keywords.update(
                    words,
                    BOILERPLATE_WORDS.intersection(
                        NAME_AFFIXES.sub("", word) for word in words
                    ),
                )
        is_aria_boilerplate = attrs.get(
            "aria-hidden"
        ) == "true" or BOILERPLATE_LABEL.fullmatch(attrs.get("aria-label", ""))
        if is_aria_boilerplate and tag in CONTAINER_TAGS:
            keywords.add("aside")
        is_hidden = "hidden" in attrs or bool(
            INVISIBLE_STYLE.search(attrs.get("style", ""))
        )
    if tag in BOILERPLATE_TAGS or not keywords.isdisjoint(BOILERPLATE_WORDS):
        purpose = (
            "doubtful" if tag == "form" or keywords & CONTENT_WORDS else "furniture"
        )
    else:
        purpose = (
            "header"
            if keywords & HEADER_WORDS
            else "content" if keywords & CONTENT_WORDS else None
        )
    return primary_name, purpose, is_hidden, tag == "a" and "href" in attrs


def _assign_roles(elements: list[Element]) -> None:
    """Set each element's role to a hash of its parent's role, its tag and its name.

    Digits tend to be page-specific, so they are masked unless they distinguish sibling containers.
    Unnamed sibling containers are distinguished by their contents: text, other containers, or other blocks.
    """
    for parent in elements:
        sibling_groups = defaultdict(list)
        for child in parent.children:
            sibling_groups[
                child.tag, child.name and DIGITS.sub("#", child.name)
            ].append(child)
        for (tag, masked_name), siblings in sibling_groups.items():
            is_list = masked_name and len(siblings) > MAX_LAYOUT_PARTS
            is_ambiguous = len(siblings) > 1 and tag in ("div", "td") and not is_list
            for child in siblings:
                name = (
                    (child.name or _classify_children(child))
                    if is_ambiguous
                    else masked_name
                )
                child.role = hash_token(f"<{tag} {name}", parent.role)


def _classify_children(element: Element) -> str:
    tags = {child.tag for child in element.children}
    return (
        "(text)"
        if not tags
        else "(containers)" if tags <= CONTAINER_TAGS else "(blocks)"
    )


def _mark_labelled_boilerplate(blocks: list[Block], title: str) -> None:
    """Mark subheadings such as "3 comments", and the containers that start with them, as boilerplate."""
    cum_top_headings = list(
        accumulate((_is_top_heading(block, title) for block in blocks), initial=0)
    )
    for i, block in enumerate(blocks):
        heading = block.element
        container = block.element.parent
        if (
            heading.tag in HEADING_TAGS
            and BOILERPLATE_LABEL.fullmatch(block.text)
            and not _is_top_heading(block, title)
        ):
            heading.purpose = "furniture"
            starts_container = (
                container.parent
                and container.purpose is None
                and container.blocks.start == i
            )
            if (
                starts_container
                and cum_top_headings[container.blocks.stop] == cum_top_headings[i]
            ):
                container.purpose = "furniture"


def _is_top_heading(block: Block, title: str) -> bool:
    return block.element.tag == "h1" or (
        block.element.tag in HEADING_TAGS and title.startswith(block.text)
    )


def _count_content_chars(elements: list[Element], blocks: list[Block]) -> int:
    """Count the non-link characters outside elements whose names suggest boilerplate or a header."""
    excluded = set()
    for element in elements:
        if element.parent in excluded or element.purpose not in (None, "content"):
            excluded.add(element)
    return sum(
        len(block.text) - block.link_chars
        for block in blocks
        if block.element not in excluded
    )


def _propagate_purposes(
    elements: list[Element], blocks: list[Block], title: str
) -> None:
    """Propagate each element's purpose to its descendants.

    An element containing most of the text and a top heading is a wrapper, not boilerplate, regardless of its name.
    A "doubtful" element only needs to exceed the non-boilerplate text in length, and may contain content and
    boilerplate columns instead of a heading.
    """
    cum_chars = [0]
    cum_top_headings = [0]
    content_chars = _count_content_chars(elements, blocks)
    for block in blocks:
        cum_chars.append(cum_chars[-1] + len(block.text) - block.link_chars)
        cum_top_headings.append(cum_top_headings[-1] + _is_top_heading(block, title))
    for element in elements[1:]:
        parent = element.parent
        start = element.blocks.start
        stop = element.blocks.stop
        n_chars = cum_chars[stop] - cum_chars[start]
        has_top_heading = (
            cum_top_headings[stop] > cum_top_headings[start] and stop - start > 1
        )
        is_wrapper = has_top_heading and 2 * n_chars > cum_chars[-1]
        if element.purpose == "doubtful" and n_chars > content_chars:
            is_wrapper = has_top_heading or {"content", "furniture"} <= {
                child.purpose for child in element.children
            }
        element.furniture = parent.furniture or (
            element.purpose in ("furniture", "doubtful") and not is_wrapper
        )
        element.in_header = parent.in_header or (
            element.purpose == "header" and not is_wrapper
        )
        element.in_content = parent.in_content or element.purpose == "content"


def _find_headline(blocks: list[Block], title: str) -> int | None:
    """Return the index of the heading that best matches the title, or else the first ``h1`` outside the site header."""
    candidates = []
    for i, (element, text, link_chars, _) in enumerate(blocks):
        if element.tag in ("h1", "h2", "h3") and not element.furniture:
            match_len = (
                len(text)
                if text in title
                else len(title) if text.startswith(title) else 0
            )
            is_site_heading = not element.in_content and (
                element.in_header or link_chars == len(text)
            )
            if (match_len or element.tag == "h1") and not (
                is_site_heading and 2 * match_len <= len(title)
            ):
                candidates.append(
                    (is_site_heading, not element.in_content, -match_len, i)
                )
    return min(candidates)[-1] if candidates else None
