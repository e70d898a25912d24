"""Parse HTML, including malformed HTML, into a flat sequence of block tags and text blocks.

Every tag and block gets a *token*: a hash of its path from the root and, for a block, its text.
The same text therefore has different tokens in a menu and in an article, and tokens are comparable
across all pages of a site.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

import xxhash

# Outline entry kinds. CONTAINER and all later kinds open an element.
TEXT, CLOSE, CONTAINER, MAIN, ARTICLE, PARAGRAPH, HEADING, HEADLINE = range(8)
# Markup-based classification: unmarked, generic box, or aside in increasing order of confidence.
UNMARKED, BOX, HINTED_ASIDE, NAMED_ASIDE, SURE_ASIDE = range(5)

# Maps each HTML block element to the entry kind of its start tag.
_TAG_KINDS = {
    **dict.fromkeys(
        "aside center details dialog div fieldset footer form header menu nav section table tbody "
        "td tfoot th thead tr".split(),
        CONTAINER,
    ),
    **dict.fromkeys(
        "address blockquote caption dd dl dt figcaption figure hgroup legend li ol p pre summary "
        "ul".split(),
        PARAGRAPH,
    ),
    **dict.fromkeys("h2 h3 h4 h5 h6".split(), HEADING),
    "main": MAIN,
    "article": ARTICLE,
    "h1": HEADLINE,
}
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Each start tag implicitly closes the listed elements, whose end tags may be omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys((*_HEADING_TAGS, "p"), _HEADING_TAGS),
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# End tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in ("iframe", "noscript", "script", "style", "textarea", "title")
}
# Elements that never contain article text, and class, id or role keywords that suggest an aside.
_ASIDE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template "
    "video".split()
)
_ADVERT_WORDS = frozenset("ad ads advert advertisement adverts".split())
ASIDE_WORDS = _ADVERT_WORDS.union(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe".split()
)
# Words that don't change a keyword's meaning: "share-bar" is an aside, "share-price" is not.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box buttons container entry icons inline item left "
    "links list main page panel post posts right section site slot stories top unit widget "
    "wrapper".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_TAGS_REMEMBERED = 20_000
_LONGEST_REMEMBERED = 200

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Class names that describe a state or a topic, not the element: "has-sidebar", "tag-social".
_MODIFIER_PATTERN = re.compile(r"(?:category|has|is|no|tag|with)[-_]")
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class OutlineEntry(NamedTuple):
    """A tag or a text block. ``aside`` excludes it when locating the article.

    For a block, ``links`` is the link count, ``linked`` the number of characters inside links, and
    ``weight`` the number outside them. For a start tag, ``mark`` classifies its own markup.
    """

    kind: int
    token: int
    aside: bool = False
    text: str = ""
    weight: int = 0
    linked: int = 0
    links: int = 0
    mark: int = UNMARKED


class _Element(NamedTuple):
    tag: str
    token: int
    is_block: bool
    is_silent: bool
    unnamed_children: dict[str, int]


class _TagInfo(NamedTuple):
    """Metadata parsed from a start tag. ``name`` identifies the element in paths."""

    name: str
    mark: int
    is_header: bool
    is_main: bool
    hidden: bool


class _TagInfoCache(dict):
    """Bounded parse cache for short start tags, which repeat across a site's pages."""

    def __missing__(self, start_tag: tuple[str, str]) -> _TagInfo:
        tag_info = _parse_start_tag(*start_tag)
        if len(self) >= _TAGS_REMEMBERED:
            self.clear()
        if sum(map(len, start_tag)) <= _LONGEST_REMEMBERED:
            self[start_tag] = tag_info
        return tag_info


_TAG_INFO_CACHE = _TagInfoCache()


def outline(page: str | None) -> list[OutlineEntry]:
    """Parse a page into outline entries under one root container, with every element closed.

    Character references are decoded and whitespace is collapsed in text blocks.
    """
    parser = _OutlineParser()
    page = page or ""
    position = 0
    while match := _MARKUP_PATTERN.search(page, position):
        parser.text(page[position : match.start()])
        position, (closing, tag, attributes) = match.end(), match.groups("")
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
        elif tag:
            parser.open(tag, attributes)
    parser.text(page[position:])
    return _propagate_aside_flags(parser.finish())


class _OutlineParser:
    """Collects entries, closing elements where a browser would."""

    def __init__(self) -> None:
        self.entries = [OutlineEntry(CONTAINER, 0)]
        self.stack = [_Element("#page", 0, True, False, {})]
        self.open_tags = Counter({"#page": 1})
        self.pieces: list[str] = []
        self.linked = 0
        self.links = 0
        self.in_link = False
        self.after_break = False

    def text(self, raw: str) -> None:
        if raw and not self.stack[-1].is_silent:
            # Very long numeric references can exceed Python's int digit limit and are invalid anyway.
            piece = (
                html.unescape(re.sub(r"&#\d{99,};?", "�", raw)) if "&" in raw else raw
            )
            self.pieces.append(piece)
            self.after_break = self.after_break and piece.isspace()
            self.linked += len(" ".join(piece.split())) if self.in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        # A heading's id is usually a slug of its text and carries no structural information.
        use_attributes = tag != "a" and tag not in _HEADING_TAGS
        tag_info = _TAG_INFO_CACHE[tag, attributes if use_attributes else ""]
        if tag == "a":
            self.in_link = "href" in attributes.lower()
            self.links += self.in_link
        elif tag == "hr" or (tag == "br" and self.after_break):
            self._end_block()
        elif tag == "br":
            self.text(" ")
            self.after_break = True
        elif tag in _TAG_KINDS:
            self._open_block(tag, tag_info)
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and not attributes.endswith("/")
        ):
            if tag in _ASIDE_TAGS or tag_info.hidden or self.stack[-1].is_silent:
                self._push(_Element(tag, self.stack[-1].token, False, True, {}))

    def close(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag in _TAG_KINDS:
            self._end_block()
        while self.open_tags[tag]:
            element = self.stack.pop()
            self.open_tags[element.tag] -= 1
            if element.is_block:
                self.entries.append(
                    OutlineEntry(CLOSE, _hash_path_step("</", element.token))
                )
                self.in_link = False
            if element.tag == tag:
                break

    def finish(self) -> list[OutlineEntry]:
        self._end_block()
        self.close("#page")
        return self.entries

    def _open_block(self, tag: str, tag_info: _TagInfo) -> None:
        self.close("p")
        while self.stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.close(self.stack[-1].tag)
        in_article = self.open_tags["article"] or self.open_tags["main"]
        mark = SURE_ASIDE if tag_info.is_header and not in_article else tag_info.mark
        parent, name = self.stack[-1], tag_info.name
        if not name and tag in ("div", "td"):
            # An unnamed element can only be identified by its position among its siblings.
            parent.unnamed_children[tag] = parent.unnamed_children.get(tag, 0) + 1
            name = str(parent.unnamed_children[tag])
        token = _hash_path_step(f"<{tag} {name}", parent.token)
        kind = MAIN if tag_info.is_main else _TAG_KINDS[tag]
        self.entries.append(OutlineEntry(kind, token, mark >= HINTED_ASIDE, mark=mark))
        self._push(_Element(tag, token, True, parent.is_silent or tag_info.hidden, {}))

    def _push(self, element: _Element) -> None:
        self.stack.append(element)
        self.open_tags[element.tag] += 1

    def _end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            token = _hash_path_step(text, self.stack[-1].token)
            linked = min(self.linked, len(text))
            weight = len(text) - linked
            self.entries.append(
                OutlineEntry(TEXT, token, False, text, weight, linked, self.links)
            )
        self.pieces, self.linked, self.links = [], 0, 0


def _hash_path_step(step: str, parent_token: int) -> int:
    return xxhash.xxh3_64_intdigest(step.encode(errors="replace"), parent_token) >> 1


def _classify_element(tag: str, labels: list[set[str]]) -> int:
    hints = [words for words in labels if not ASIDE_WORDS.isdisjoint(words)]
    strong_hints = [words for words in hints if words - ASIDE_WORDS <= _LAYOUT_WORDS]
    if tag in _ASIDE_TAGS or any(words & _ADVERT_WORDS for words in strong_hints):
        return SURE_ASIDE
    if strong_hints:
        return NAMED_ASIDE
    if hints and tag in ("div", "ol", "ul"):
        return HINTED_ASIDE
    return BOX if tag == "div" else UNMARKED


def _parse_start_tag(tag: str, attributes: str) -> _TagInfo:
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    non_modifiers = (name for name in names if not _MODIFIER_PATTERN.match(name))
    labels = [
        set(map(str.lower, _WORD_PATTERN.findall(name))) for name in non_modifiers
    ]
    words = set().union(*labels)
    return _TagInfo(
        name=re.sub(r"[-_]\d+$", "", names[0]) if names else "",
        mark=_classify_element(tag, labels),
        is_header="header" in (tag, *words) and _ARTICLE_WORDS.isdisjoint(words),
        is_main=values.get("role") == "main",
        hidden="hidden" in values
        or bool(_HIDDEN_STYLE_PATTERN.search(values.get("style", ""))),
    )


def _propagate_aside_flags(entries: list[OutlineEntry]) -> list[OutlineEntry]:
    """Propagate each element's ``aside`` flag to its descendants.

    Some sites wrap the whole page in a form, or in a layout named after its sidebar, so the flag
    is ignored on elements that contain ``main``, or a headline and most of the page's text.
    """
    page_weight = sum(entry.weight for entry in entries)
    weight = 0
    mains = 0
    headlines = 0
    stack, deltas = [], [0] * len(entries)
    for idx, entry in enumerate(entries):
        if entry.kind == CLOSE:
            start, weight_before, mains_before, headlines_before = stack.pop()
            has_most_text = 2 * (weight - weight_before) > page_weight
            wraps_article = has_most_text and headlines > headlines_before
            if entries[start].aside and mains == mains_before and not wraps_article:
                deltas[start], deltas[idx] = 1, -1
        elif entry.kind != TEXT:
            stack.append((idx, weight, mains, headlines))
        mains = mains + (entry.kind == MAIN)
        headlines = headlines + (entry.kind == HEADLINE)
        weight += entry.weight if entries[idx - 1].kind != HEADLINE else 0
    return [
        entry if entry.aside == (depth > 0) else entry._replace(aside=depth > 0)
        for entry, depth in zip(entries, accumulate(deltas))
    ]
