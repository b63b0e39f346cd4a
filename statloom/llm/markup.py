"""Parse HTML into nested block elements and their text blocks in one linear pass, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML elements grouped by their role in page layout.
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup legend
    li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
    )
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset(
    "audio button canvas datalist label object select svg video".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr")}
# Keywords in a class, id or role that indicate boilerplate: English, then German, French and Spanish.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus
    foot footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination
    popup promo recommended related replies reply respond search share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget
    fusszeile kommentare kopfzeile seitenleiste werbung
    commentaires entete partage publicite
    cabecera comentarios compartir publicidad""".split()
)

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(iframe|noscript|script|style|template|textarea|title)(?:\s[^<>]*)?(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|style", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" describe an element's contents or topic, not its role.
_MODIFIER_CLASS = re.compile(r"(?:^|[-_])(?:and|category|has|no|tag|with|without)[-_]")
# Keep at most 8 digits: longer numbers are invalid code points, and Python refuses to parse very long integers.
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class BlockElement:
    """An element that starts a new text block. `names` holds its classes, falling back to its id.

    `furniture` holds the tag or keywords that mark it as boilerplate.
    """

    tag: str
    names: tuple[str, ...]
    furniture: frozenset[str]
    parent: BlockElement | None


class TextBlock(NamedTuple):
    """A run of text within one block element. `linked` is the number of characters inside links."""

    box: BlockElement
    text: str
    linked: int


class _OpenElement(NamedTuple):
    tag: str
    box: BlockElement
    in_link: bool
    hidden: bool


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], frozenset[str], bool]:
    """Return a start tag's classes (or id), its boilerplate keywords, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes, ids, roles = (
        values.get(name, "").split() for name in ("class", "id", "role")
    )
    hints = " ".join(
        name for name in (*classes, *ids, *roles) if not _MODIFIER_CLASS.search(name)
    )
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return (
        tuple(classes or ids),
        _BOILERPLATE_KEYWORDS.intersection(map(str.lower, _WORD.findall(hints))),
        bool(hidden),
    )


class ParsedPage:
    """A page's block elements (`boxes`, parents first) and visible text (`blocks`, in document order).

    HTML entities in the text are decoded and whitespace is collapsed.
    """

    def __init__(self, html: str):
        self.boxes = [BlockElement("body", (), frozenset(), None)]
        self.blocks = []
        self._stack = [_OpenElement("", self.boxes[0], False, False)]
        self._places = defaultdict(list)
        self._pieces, self._linked, position = [], 0, 0
        for token in _TOKEN.finditer(html):
            if token.start() > position:
                self._read(html[position : token.start()])
            position = token.end()
            _, closing, tag, attributes = token.groups()
            if tag:
                self._meet(tag.lower(), bool(closing), attributes)
        self._read(html[position:])
        self._end_block()

    def _read(self, text: str) -> None:
        if not self._stack[-1].hidden:
            self._pieces.append(
                unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
            )
            if self._stack[-1].in_link:
                self._linked += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).lstrip("\ufeff").split()):
                self.blocks.append(
                    TextBlock(self._stack[-1].box, text, min(self._linked, len(text)))
                )
            self._pieces, self._linked = [], 0

    def _meet(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "br":
            self._read(" ")
        elif tag == "hr":
            self._end_block()
        elif is_end_tag:
            self._close(tag)
        elif tag not in _IGNORED_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            self._open(tag, attributes)

    def _open(self, tag: str, attributes: str) -> None:
        names, keywords, hidden = _parse_attributes(
            attributes if _RELEVANT_ATTRIBUTE.search(attributes) else ""
        )
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                (current := self._stack[-1].box.tag) == "p"
                or current in HEADING_TAGS
                or current in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(current)
            # Heading ids are derived from the heading text, so they do not indicate boilerplate.
            boilerplate_markers = (
                frozenset()
                if tag in HEADING_TAGS
                else keywords | (_BOILERPLATE_TAGS & {tag})
            )
            self.boxes.append(
                box := BlockElement(
                    tag, names, boilerplate_markers, self._stack[-1].box
                )
            )
        else:
            box = self._stack[-1].box
            hidden = (
                hidden or tag in _CONTROL_TAGS or bool(keywords) and not self._in_code()
            )
        parent = self._stack[-1]
        is_link = tag == "a" and "href" in attributes.lower()
        self._places[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(tag, box, parent.in_link or is_link, parent.hidden or hidden)
        )

    def _in_code(self) -> bool:
        return bool(self._places["pre"] or self._places["code"])

    def _close(self, tag: str) -> None:
        """Close an element and its open descendants. An inline end tag never closes a block element."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        stack_indices = self._places[tag]
        if stack_indices and (
            tag in _BLOCK_TAGS
            or self._stack[stack_indices[-1]].box is self._stack[-1].box
        ):
            for _ in range(len(self._stack) - stack_indices[-1]):
                self._places[self._stack.pop().tag].pop()
