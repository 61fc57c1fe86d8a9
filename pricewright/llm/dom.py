"""Parse HTML into a simplified DOM: a tree of containers whose leaves hold text blocks."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby
from string import digits, punctuation
from typing import NamedTuple

from pricewright.llm.recursion import Recursion, run_trampoline

TEXT_TAG = "#text"

# Tag categories: structural containers, text block separators, void elements, and elements whose
# content is not rendered as text.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav "
    "ol section table td th tr ul".split()
)
PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)

# Tags, roles, and class or id words that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer "
    "header masthead menu modal nav navigation newsletter notice pagination popup promo related "
    "replies share sidebar social sponsor sponsored submenu subnav subscribe".split()
)
# Affixes that form compounds with boilerplate words, as in "topnav" and "commentlist".
POSITION_PREFIXES = "bottom global left main page right side site top".split()
LAYOUT_SUFFIXES = (
    "area bar block box container links list section slot unit wrap wrapper".split()
)
# A name with one of these words, such as "has-sidebar" or "tag-cookies", describes the layout or
# the topic rather than the element itself.
QUALIFIERS = frozenset("category closed has no open tag with without".split())
# Captions that identify a section as comments, related articles or an advertisement.
LIST_CAPTIONS = (
    *("comment", "comments", "reader comments", "user comments", "leave a comment"),
    *("replies", "leave a reply", "kommentare", "commentaires", "comentarios"),
    *(
        "related articles",
        "related posts",
        "related stories",
        "most read",
        "you may also like",
    ),
)
ADVERT_CAPTIONS = ("advertisement", "sponsored", "anzeige", "publicité", "publicidad")
# Words that mark a header as part of the article rather than boilerplate.
ARTICLE_WORDS = frozenset("article entry post story".split())

# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(script|style|title|textarea|iframe)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1\b[^>]*+>?|\Z))
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_COMPOUND_BOILERPLATE_PATTERN = re.compile(
    f"(?:{'|'.join(POSITION_PREFIXES)})?({'|'.join(sorted(BOILERPLATE_WORDS))})(?:{'|'.join(LAYOUT_SUFFIXES)})?"
)
_ADVERT_BLOCKS = 3
_SIBLING_RUN_THRESHOLD = 8


class Block(NamedTuple):
    text: str
    linked: int
    is_headline: bool
    is_paragraph: bool


@dataclass(eq=False)
class Node:
    """A container with ``children``, or a `TEXT_TAG` leaf with ``blocks``."""

    tag: str
    name: str = ""
    surrounds: bool = False
    children: list["Node"] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    @property
    def label(self) -> tuple[str, str]:
        return self.tag, self.name

    def walk(self) -> Iterator["Node"]:
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def all_blocks(self) -> list[Block]:
        return [block for node in self.walk() for block in node.blocks]


def parse_html(html: str) -> Node:
    """Parse arbitrary text as HTML, dropping hidden content and boilerplate."""
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        _, closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(html[position:])
    builder.end_block()
    run_trampoline(_prune(builder.root, False, _non_link_text_length(builder.root)))
    run_trampoline(_drop_boilerplate_sections(builder.root))
    return builder.root


class _OpenElement(NamedTuple):
    tag: str
    node: Node
    hidden: bool = False
    in_link: bool = False
    in_headline: bool = False
    innermost_block: str = ""


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Node("html")
        self._stack = [_OpenElement("", self.root)]
        self._open_tags = Counter()
        self._parts, self._linked = [], 0

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].hidden:
            self._parts.append(unescape(text))
            self._linked += len(self._parts[-1].strip()) * self._stack[-1].in_link

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            parent = self._stack[-1]
            if not parent.node.children or parent.node.children[-1].tag != TEXT_TAG:
                parent.node.children.append(Node(TEXT_TAG))
            is_paragraph = parent.innermost_block == "p"
            block = Block(
                text, min(self._linked, len(text)), parent.in_headline, is_paragraph
            )
            parent.node.children[-1].blocks.append(block)
        self._parts, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in CONTAINER_TAGS or tag in PARAGRAPH_TAGS
        if is_block or tag in ("br", "hr"):
            self.end_block()
        if (
            tag in VOID_TAGS
            or tag in ("html", "body")
            or not is_block
            and attributes.endswith("/")
        ):
            return
        while is_block and (open_tag := self._stack[-1].innermost_block) in {
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        }:
            self._pop_to(open_tag)

        name, is_boilerplate, is_hidden = _classify_element(tag, attributes)
        is_hidden = is_hidden or is_boilerplate and not is_block
        parent = self._stack[-1]
        if not (
            is_block or is_hidden or tag == "a" or parent.hidden and tag == parent.tag
        ):
            return
        node = parent.node
        if tag in CONTAINER_TAGS or is_block and (name or is_boilerplate):
            parent.node.children.append(node := Node(tag, name, is_boilerplate))
        in_link = parent.in_link or tag == "a" and "href" in attributes.lower()
        in_headline = parent.in_headline or tag == "h1"
        block_tag = tag if is_block else parent.innermost_block
        self._stack.append(
            _OpenElement(
                tag, node, parent.hidden or is_hidden, in_link, in_headline, block_tag
            )
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in CONTAINER_TAGS or tag in PARAGRAPH_TAGS:
            self.end_block()
        self._pop_to(tag)

    def _pop_to(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return


def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return an element's name, whether it is marked as boilerplate, and whether it is hidden."""
    values = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    names = [
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)] for name in names
    ]
    is_boilerplate = tag in BOILERPLATE_TAGS or any(
        map(_is_boilerplate_name, map(set, names))
    )
    is_hidden = (
        tag in NON_TEXT_TAGS
        or "hidden" in values
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return "-".join(names[0]) if names else "", is_boilerplate, bool(is_hidden)


def _is_boilerplate_name(words: set[str]) -> bool:
    keywords = {
        match[1]
        for match in map(_COMPOUND_BOILERPLATE_PATTERN.fullmatch, words)
        if match
    }
    keywords -= {"header"} if words & ARTICLE_WORDS else set()
    return bool(keywords) and not words & QUALIFIERS


def _non_link_text_length(node: Node) -> int:
    return sum(len(block.text) - block.linked for block in node.all_blocks())


def _prune(node: Node, in_article: bool, page_text_length: int) -> Recursion[None]:
    """Drop boilerplate and empty containers, and flatten long runs of same-label siblings."""
    retained = []
    for child in node.children:
        if not child.surrounds or _contains_article(
            child, in_article, page_text_length
        ):
            yield _prune(
                child, in_article or child.tag in ("article", "main"), page_text_length
            )
            if child.children or child.blocks:
                retained.append(child)
    node.children = []
    for _, siblings in groupby(retained, lambda child: child.label):
        if len(siblings := list(siblings)) > _SIBLING_RUN_THRESHOLD:
            siblings = [
                Node(
                    TEXT_TAG,
                    blocks=[
                        block for child in siblings for block in child.all_blocks()
                    ],
                )
            ]
        node.children += siblings


def _drop_boilerplate_sections(
    node: Node, in_article: bool = False, seen_paragraph: bool = False
) -> Recursion[bool]:
    """Drop nested articles and sections with a boilerplate caption when they follow a paragraph.

    Returns whether, at the end of the node, a paragraph has been seen since the last headline.
    """
    retained = []
    for child in node.children:
        is_article = child.tag == "article"
        is_boilerplate = seen_paragraph and (
            is_article and in_article or _has_boilerplate_caption(child)
        )
        if not is_boilerplate or any(block.is_headline for block in child.all_blocks()):
            retained.append(child)
            # Reset the flag at the start of each article.
            seen_paragraph = seen_paragraph and not is_article
            seen_paragraph = yield _drop_boilerplate_sections(
                child, in_article or is_article, seen_paragraph
            )
    node.children = [child for child in retained if child.children or child.blocks]
    for block in node.blocks:
        seen_paragraph = block.is_paragraph or seen_paragraph and not block.is_headline
    return seen_paragraph


def _has_boilerplate_caption(node: Node) -> bool:
    if not node.children or not (blocks := node.children[0].blocks) or blocks[0].linked:
        return False
    caption = blocks[0].text.strip(f" {digits}{punctuation}").lower()
    is_advert = caption in ADVERT_CAPTIONS and len(node.all_blocks()) <= _ADVERT_BLOCKS
    return is_advert or caption in LIST_CAPTIONS


def _contains_article(node: Node, in_article: bool, page_text_length: int) -> bool:
    """Return whether an element marked as boilerplate contains the article or its headline."""
    tags = {descendant.tag for descendant in node.walk()}
    if node.tag == "aside" or not any(block.is_headline for block in node.all_blocks()):
        return "main" in tags
    has_most_text = (
        node.tag in ("div", "form")
        and 2 * _non_link_text_length(node) > page_text_length
    )
    return in_article or has_most_text or bool(tags & {"article", "main"})
