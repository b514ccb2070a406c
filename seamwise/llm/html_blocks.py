"""Split an HTML page into leaf blocks: the runs of text between block-level tags, each with its tag path.

Malformed markup is handled much as in a browser. Parsing time is linear in page size, regardless of nesting depth.
"""

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

# Groups of equivalent tags that a tag path distinguishes. Other block tags are treated as `div`.
TAG_GROUPS = {
    "div": "div section center",
    "p": "p",
    "h1": "h1",
    "subheading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "quote": "blockquote pre",
    "figure": "figure figcaption",
}
# Keywords that indicate an element's purpose, matched against its tag and the words in its class, id or role.
CUES = {
    "main": "main",
    "article": "article articlebody",
    "content": "content entry post story",
    "header": "header masthead topbar banner",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toc toolbar skip",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side complementary widget related recommended popular trending share social tags",
    "notice": "notice cookie cookies consent gdpr dialog modal popup alert newsletter subscribe paywall disclaimer",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle promo sponsor sponsored",
    "form": "form search login signup",
    "control": "button label select option legend",
    "comments": "comment comments commentlist reply replies respond responses discussion disqus",
    "hidden": "hidden",
}
FEATURE_BITS = {name: 1 << i for i, name in enumerate([*TAG_GROUPS, *CUES])}
BOILERPLATE_MASK = sum(
    FEATURE_BITS[name] for name in CUES if name not in ("main", "article", "content")
)

_TAG_BITS = {
    tag: FEATURE_BITS[name] for name, tags in TAG_GROUPS.items() for tag in tags.split()
}
_CUE_BITS = {
    word: FEATURE_BITS[name] for name, words in CUES.items() for word in words.split()
}
# Some pages are wrapped entirely in a form or in a layout named after its sidebar, so a nested <main> clears those
# inherited bits. A nested <article> clears only the form bit.
_BITS_CLEARED_BY = {
    FEATURE_BITS["main"]: BOILERPLATE_MASK
    & ~FEATURE_BITS["hidden"]
    & ~FEATURE_BITS["comments"],
    FEATURE_BITS["article"]: FEATURE_BITS["form"],
}

_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd mark nobr picture q rp rt
    ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_NON_CONTAINER_TAGS = frozenset(
    "area base body col embed head hr html img input link meta param source track".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "option": ("option",),
}
_IMPLIED_END_TAGS |= {"td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr")}

_MARKUP = re.compile(
    r"""<(?:
        !-- (?: -?> | .*? (?:--!?>|\Z) )
      | (script|style|title|textarea|noscript|template|iframe|svg(?![^<>]*/>)) (?=[\s/>]) .*? (?:</\1\b[^>]*>?|\Z)
      | (/?) ([a-z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*) >?
      | [!?/] [^>]* >?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    """A parsed HTML element.

    `own` is the bitmask of its tag and cues, and `path` also includes inherited bits. The root has `number` 0.
    """

    tag: str
    own: int
    path: int
    depth: int
    number: int
    parent: int
    grandparent: int


class Block(NamedTuple):
    """A leaf text block. `shared_depth` is the depth of its lowest common ancestor with the previous block."""

    text: str
    link_chars: int
    element: Element
    shared_depth: int


def split_blocks(page: str) -> list[Block]:
    """Return a page's blocks in order, decoding entities, collapsing whitespace and skipping scripts and styles."""
    parser, pos = _BlockParser(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > pos:
            parser.add_text(page[pos : match.start()])
        pos = match.end()
        _, slash, tag, attributes = match.groups()
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(page[pos:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """A parser that tracks the stack of open elements and buffers text until the next block boundary."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [Element("", 0, 0, 0, 0, 0, 0)]
        self._n_open = Counter()
        self._n_elements = self._shared_depth = self._link_chars = 0
        self._texts: list[str] = []
        self._in_link = False
        # Per-tag count of open inline elements nested in an element with the same tag that is treated as a block.
        self._n_inner = Counter()

    def add_text(self, text: str) -> None:
        self._texts.append(
            html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
            if "&" in text
            else text
        )
        if self._in_link:
            self._link_chars += len(text)

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._texts.append(" ")
            return
        cue_bits = _attribute_cues(attributes) if attributes else 0
        if tag in _INLINE_TAGS and (
            tag in _NON_CONTAINER_TAGS or not cue_bits & BOILERPLATE_MASK
        ):
            self._n_inner[tag] += bool(self._n_open[tag])
        else:
            self.end_block()
            while (self._stack[-1].tag == "p" and tag in _TAG_BITS) or self._stack[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            if tag not in _NON_CONTAINER_TAGS and not attributes.endswith("/"):
                self._push(tag, cue_bits)
        self._in_link |= tag == "a"

    def close(self, tag: str) -> None:
        self._in_link &= tag in _INLINE_TAGS and tag != "a"
        if self._n_inner[tag]:
            self._n_inner[tag] -= 1
        elif self._n_open[tag]:
            self.end_block()
            while self._pop() != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self.end_block()

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                element = self._stack[-1]
                self.blocks.append(
                    Block(
                        text,
                        min(self._link_chars, len(text)),
                        element,
                        self._shared_depth,
                    )
                )
                self._shared_depth = element.depth
            self._texts, self._link_chars = [], 0

    def _push(self, tag: str, cue_bits: int) -> None:
        parent = self._stack[-1]
        tag_cue_bit = _CUE_BITS.get(tag, 0)
        element_bits = (
            _TAG_BITS.get(tag) or tag_cue_bit or FEATURE_BITS["div"]
        ) | cue_bits
        inherited_bits = parent.path & ~_BITS_CLEARED_BY.get(tag_cue_bit, 0)
        self._n_elements += 1
        self._n_open[tag] += 1
        element_ids = self._n_elements, parent.number, parent.parent
        self._stack.append(
            Element(
                tag,
                element_bits,
                inherited_bits | element_bits,
                parent.depth + 1,
                *element_ids,
            )
        )

    def _pop(self) -> str:
        element = self._stack.pop()
        self._n_open[element.tag] -= 1
        self._n_inner[element.tag] = 0
        self._shared_depth = min(self._shared_depth, element.depth - 1)
        return element.tag


@lru_cache(maxsize=4096)
def _attribute_cues(attributes: str) -> int:
    cue_bits = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for token in value.split():
                words = [word.lower() for word in _NAME_WORD.findall(token)]
                # Skip names like `has-sidebar` and `tag-social`, which do not describe the element itself.
                if {"has", "with", "no", "tag", "category"}.isdisjoint(words):
                    cue_bits |= sum({_CUE_BITS.get(word, 0) for word in words})
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            cue_bits |= FEATURE_BITS["hidden"]
    # Boilerplate cues take precedence in mixed names like `main-menu` or `comment-content`.
    return cue_bits & BOILERPLATE_MASK or cue_bits
