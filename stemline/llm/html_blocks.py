"""Parse an HTML page into text blocks, each with the tag path of its enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Elements that start a new block. All others are treated as inline and excluded from tag paths.
BLOCK_TAGS = frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul
    """.split())
# Elements whose content is never part of the page text.
NON_CONTENT_TAGS = (
    "audio|button|canvas|datalist|iframe|noscript|object|script|select|style|svg|template|textarea"
    "|title|video"
)
# Void elements and document-level elements. Neither can mark text as inline boilerplate.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
PAGE_TAGS = frozenset("body head html".split())
# Keywords in an inline element's tag or class that identify an ad or a notice.
BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle advert advertisement adverts consent cookie gdpr newsletter promo sponsored
    """.split())
# Keywords in a tag, class name or id that identify the page's article.
ARTICLE_WORDS = frozenset("article entry post story".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<silent>{NON_CONTENT_TAGS})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</(?P=silent)\s*>|\Z)
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Generated names such as "css-1ad3f" can match keywords by accident.
_GENERATED_SUFFIX_RE = re.compile(r"\d[A-Za-z\d]*")
# Modifiers describe what a wrapper has or lacks; taxonomy classes give article categories and tags.
_MODIFIER_CLASS_RE = re.compile(r"(?<![A-Za-z])(?:has|no|with|without)[-_A-Z]\S*")
_TAXONOMY_CLASS_RE = re.compile(r"(?<![\w-])(?:category|tag)-\S*")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_RE = re.compile(r"&#\d{20,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``words`` holds its tag and the tokens of its class, id and role."""

    tag: str
    parent: Element | None = None
    path: int = 0
    words: frozenset[str] = frozenset()
    hidden: bool = False
    in_main: bool = False
    in_article: bool = False
    has_children: bool = False
    # has_title: an <h1> is a child or in its header. holds_title: its subtree has <h1> or <main>.
    has_title: bool = False
    holds_title: bool = False
    n_chars: int = 0

    @property
    def heads_article(self) -> bool:
        return "header" in self.words and (self.in_main or self.in_article)


class Block(NamedTuple):
    element: Element
    text: str
    n_linked: int


@dataclass
class Page:
    """Elements and blocks in document order. Tag paths are integer ids, with 0 for the root."""

    elements: list[Element] = field(default_factory=lambda: [Element("body")])
    blocks: list[Block] = field(default_factory=list)
    path_parents: list[int] = field(default_factory=lambda: [0])


def parse_page(html: str) -> Page:
    """Parse possibly malformed HTML into the text blocks that a browser would render."""
    parser, position = _PageParser(), 0
    for markup in _MARKUP_RE.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["tag"]:
            parser.add_tag(
                markup["tag"].lower(), bool(markup["closing"]), markup["attributes"]
            )
    parser.add_text(html[position:])
    return parser.finish()


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {name.lower(): value for name, value in _ATTRIBUTE_RE.findall(raw_attrs)}


def _tokenize_names(*names: str) -> list[str]:
    return [
        word.lower()
        for word in _NAME_WORD_RE.findall(_GENERATED_SUFFIX_RE.sub("", " ".join(names)))
    ]


def _role_words(tag: str, attrs: dict[str, str]) -> frozenset[str]:
    """Extract an element's role keywords. A modifier like "has-comments" does not mark a comment."""
    names = " ".join(attrs[name] for name in ("class", "id", "role") if name in attrs)
    if tag != "p":
        names = _MODIFIER_CLASS_RE.sub("", names)
    words = frozenset([tag, *_tokenize_names(_TAXONOMY_CLASS_RE.sub("", names))])
    return (
        words.union(_tokenize_names(names))
        if ARTICLE_WORDS.isdisjoint(words)
        else words
    )


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or bool(_HIDDEN_STYLE_RE.search(attrs.get("style", "")))


def _is_inline_boilerplate(tag: str, raw_attrs: str) -> bool:
    is_plain = not raw_attrs and "-" not in tag
    if is_plain or tag in VOID_TAGS or tag in PAGE_TAGS or raw_attrs.endswith("/"):
        return False
    attrs = _parse_attributes(raw_attrs)
    words = _tokenize_names(tag, attrs.get("class", ""))
    return _is_hidden(attrs) or not BOILERPLATE_WORDS.isdisjoint(words)


@dataclass(slots=True)
class _InlineBoilerplate:
    """An open inline element whose text is skipped. If left unclosed, it ends with ``parent``."""

    tag: str
    parent: Element
    depth: int = 1


class _PageParser:
    def __init__(self):
        self._page = Page()
        self._current = self._page.elements[0]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._n_linked = 0
        self._in_link = False
        self._insert: _InlineBoilerplate | None = None

    def add_text(self, raw: str) -> None:
        if self._insert:
            return
        text = unescape(_OVERLONG_CHARREF_RE.sub("�", raw)) if "&" in raw else raw
        self._pieces.append(text)
        if self._in_link:
            self._n_linked += len(text.strip())

    def add_tag(self, tag: str, is_closing: bool, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if is_closing:
                self._close(tag)
            else:
                self._open(tag, raw_attrs)
            return
        self._follow_insert(tag, is_closing, raw_attrs)
        if tag == "a":
            self._in_link = not is_closing and "href" in raw_attrs.lower()
        elif tag in ("br", "hr"):
            self._pieces.append(" ")

    def finish(self) -> Page:
        self._end_block()
        while self._current.parent:
            self._leave()
        # Layout columns often share the same tags, so the one with the title gets its own path.
        path_ids: dict[tuple, int] = {}
        for element in self._page.elements[1:]:
            path_key = (
                element.parent.path,
                element.tag,
                element.words,
                element.holds_title,
            )
            element.path = path_ids.setdefault(path_key, len(path_ids) + 1)
        self._page.path_parents += [parent for parent, *_ in path_ids]
        return self._page

    def _follow_insert(self, tag: str, is_closing: bool, raw_attrs: str) -> None:
        if not self._insert:
            if not is_closing and _is_inline_boilerplate(tag, raw_attrs):
                self._insert = _InlineBoilerplate(tag, self._current)
        elif tag == self._insert.tag:
            self._insert.depth += -1 if is_closing else 1
            if not self._insert.depth:
                self._insert = None

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._page.blocks.append(
                Block(self._current, text, min(self._n_linked, len(text)))
            )
            self._current.n_chars += len(text)
        self._pieces, self._n_linked = [], 0

    def _open(self, tag: str, raw_attrs: str) -> None:
        while self._current.tag == "p" or self._current.tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._leave()
        # An element that contains the article is a wrapper, even if its name suggests boilerplate.
        if tag in ("h1", "main"):
            self._insert = None
        parent = self._current
        attrs = _parse_attributes(raw_attrs)
        words = _role_words(tag, attrs)
        self._current = Element(
            tag,
            parent,
            words=words,
            hidden=_is_hidden(attrs),
            in_main=parent.in_main or tag == "main" or "main" in attrs.get("role", ""),
            in_article=parent.in_article or not ARTICLE_WORDS.isdisjoint(words),
            holds_title=tag in ("h1", "main"),
        )
        parent.has_children = True
        self._page.elements.append(self._current)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._leave()

    def _leave(self) -> None:
        element, self._current = self._current, self._current.parent
        self._open_tags[element.tag] -= 1
        self._in_link = False
        if self._insert and self._insert.parent is element:
            self._insert = None
        self._current.n_chars += element.n_chars
        self._current.holds_title |= element.holds_title
        is_title = element.tag == "h1" or (element.heads_article and element.has_title)
        self._current.has_title |= is_title
