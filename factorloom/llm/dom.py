"""Parse an HTML page into a tree of layout containers and their visible text blocks. Tolerates malformed markup."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

NO_HEADING = 7

# Elements that are always treated as containers.
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main menu nav section".split()
)
# Elements that are treated as layout outside an article, but as content inside it.
_LIST_AND_TABLE_TAGS = frozenset("dl ol table td ul".split())
# Other elements that start a new text block.
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd details dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 legend li p pre summary"
    " th tr".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _LIST_AND_TABLE_TAGS | _PARAGRAPH_TAGS
# Elements whose content is not rendered as text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to the <p> that every block element closes.
_IMPLIED_END_TAGS = {
    "dd": "dd dt",
    "dt": "dd dt",
    "li": "li",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
# Raw text elements, inside which only the matching end tag is parsed as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in "script style textarea title".split()
}
# Matches a tag (slash, name, attributes), comment or declaration. An unterminated one runs to the end of the page.
_MARKUP = re.compile(
    r"""<(?: (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,}")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class prefixes that describe a state or topic rather than an element's purpose, as in has-sidebar or tag-cookies.
_CLASS_MODIFIERS = frozenset("category has is no tag topic with without".split())
_HEADING_LEVELS = {f"h{level}": level for level in range(1, NO_HEADING)}
_TAG_CACHE_SIZE = 2**13
_MAX_CACHED_TAG_LENGTH = 200


@dataclass(slots=True)
class ContainerNode:
    """An element that groups text. ``names`` holds the words in its id, role and classes, minus digits and modifiers.

    ``label`` identifies the element among its siblings across pages.
    """

    parent: int
    tag: str
    classes: str
    names: tuple[str, ...]
    label: str
    style: list[str] = field(default_factory=list)


@dataclass(slots=True)
class Block:
    """Whitespace-normalized text, its container index (``branch``), whether it is mostly links, and its heading level."""

    branch: int
    text: str
    is_link: bool
    level: int


@dataclass
class Page:
    """Containers (``branches``) and blocks in document order. The root comes first, and parents precede children."""

    branches: list[ContainerNode]
    blocks: list[Block]


def parse(html: str) -> Page:
    """Parse a page in linear time, implicitly closing unclosed elements and ignoring unmatched end tags."""
    parser, position = _PageParser(), 0
    while markup := _MARKUP.search(html, position):
        if position < markup.start():
            parser.text(html[position : markup.start()])
        position = markup.end()
        slash, name, attributes = markup.groups()
        if slash:
            parser.end(name.lower())
        elif name:
            element = _tag_cache.get(markup[0]) or _cache_tag(
                markup[0], _parse_start_tag(name, attributes)
            )
            parser.start(element)
            if element.closes_itself:
                parser.end(element.tag)
            elif element.tag in _RAW_TEXT_ENDS:
                position = _RAW_TEXT_ENDS[element.tag].search(html, position).start()
    parser.text(html[position:])
    parser.end_block()
    return parser.page


@dataclass(frozen=True, slots=True)
class _StartTag:
    """A parsed start tag, independent of its position in the document."""

    tag: str
    classes: str
    names: tuple[str, ...]
    label: str
    ends: tuple[str, ...]
    is_link: bool
    hides: bool
    closes_itself: bool


def _parse_start_tag(name: str, raw_attributes: str) -> _StartTag:
    tag = name.lower()
    attributes = {
        key.lower(): _unescape_html("".join(value))
        for key, *value in _ATTRIBUTE.findall(raw_attributes)
    }
    identifiers = (
        " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
        if tag != "body"
        else ""
    )
    tokens = (
        [word.lower() for word in _NAME_WORD.findall(token)]
        for token in identifiers.split()
    )
    names = tuple(
        sorted(
            {
                word
                for words in tokens
                for word in words
                if len(words) == 1 or words[0] not in _CLASS_MODIFIERS
            }
        )
    )
    return _StartTag(
        tag=tag,
        classes=attributes.get("class", ""),
        names=names,
        label=".".join([tag, *names]),
        ends=("p", *_IMPLIED_END_TAGS.get(tag, "").split()),
        is_link="href" in attributes,
        hides=tag in _NON_CONTENT_TAGS
        or (
            tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and _is_hidden(attributes)
        ),
        closes_itself=bool(_SELF_CLOSING.search(raw_attributes[-2:])),
    )


# Cache parsed start tags, since pages from the same site repeat a small set of them.
_tag_cache: dict[str, _StartTag] = {}


def _cache_tag(raw_tag: str, element: _StartTag) -> _StartTag:
    if len(_tag_cache) >= _TAG_CACHE_SIZE:
        _tag_cache.clear()
    if len(raw_tag) <= _MAX_CACHED_TAG_LENGTH:
        _tag_cache[raw_tag] = element
    return element


class _PageParser:
    def __init__(self):
        self.page = Page([ContainerNode(-1, "html", "", (), "html")], [])
        self._open: list[tuple[str, int]] = [("", 0)]
        self._open_counts: dict[str, int] = defaultdict(int)
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False
        # The tag hiding the current text, its nesting count, and the depth of the block stack when it was opened.
        self._hider = ""
        self._hider_count = 0
        self._hider_depth = 0

    def start(self, element: _StartTag) -> None:
        if element.tag in _BLOCK_TAGS:
            self._open_block(element)
        elif element.tag in ("br", "hr"):
            self.end_block()
        elif element.tag == "a":
            self._in_link = element.is_link
        if self._hider_count:
            self._hider_count += element.tag == self._hider
        elif element.hides:
            self._hider, self._hider_count, self._hider_depth = (
                element.tag,
                1,
                len(self._open),
            )

    def end(self, tag: str) -> None:
        if self._hider_count and tag == self._hider:
            self._hider_count -= 1
        if tag == "a":
            self._in_link = False
        elif self._open_counts.get(tag):
            while self._close_block() != tag:
                continue

    def text(self, raw_text: str) -> None:
        if not self._hider_count:
            self._pieces.append(_unescape_html(raw_text))
            if self._in_link:
                self._link_chars += len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := _collapse_whitespace("".join(self._pieces)):
            tag, container_index = self._open[-1]
            level = _HEADING_LEVELS.get(tag, NO_HEADING)
            self.page.blocks.append(
                Block(container_index, text, 2 * self._link_chars > len(text), level)
            )
        self._pieces, self._link_chars = [], 0

    def _open_block(self, element: _StartTag) -> None:
        self.end_block()
        while self._open[-1][0] in element.ends:
            self._close_block()
        tag = element.tag
        containers = self.page.branches
        container_index = self._open[-1][1]
        containers[container_index].style.append(element.label)
        in_article = self._open_counts["article"] or self._open_counts["main"]
        if (
            tag in _CONTAINER_TAGS
            or element.classes
            or (tag in _LIST_AND_TABLE_TAGS and (element.names or not in_article))
        ):
            containers.append(
                ContainerNode(
                    container_index, tag, element.classes, element.names, element.label
                )
            )
            container_index = len(containers) - 1
        self._open.append((tag, container_index))
        self._open_counts[tag] += 1

    def _close_block(self) -> str:
        self.end_block()
        tag, _ = self._open.pop()
        self._open_counts[tag] -= 1
        self._in_link &= tag in _PARAGRAPH_TAGS and tag != "li"
        if len(self._open) < self._hider_depth:
            self._hider_count = self._hider_depth = 0
        return tag


def _unescape_html(raw_text: str) -> str:
    # Overlong numeric references can exceed Python's int parsing limit. Browsers render them as U+FFFD.
    return (
        unescape(_OVERLONG_CHAR_REF.sub("&#xFFFD", raw_text))
        if "&" in raw_text
        else raw_text
    )


def _collapse_whitespace(text: str) -> str:
    # The fast path is safe because space is the only printable whitespace character.
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    style_match = _HIDDEN_STYLE.search(attributes.get("style", ""))
    return (
        bool(style_match)
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
