"""Tokenize a web page into block elements and text blocks, each with a role (its ancestor path)."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

ROOT = 0
TEXT = "#text"
# Element labels, derived from the tag and its class, id and role attributes. FURNITURE marks boilerplate.
PLAIN, CONTENT, FURNITURE = range(3)
# Plain containers with the same role are distinguished by sibling position, capped at this value.
_MAX_NUMBER = 8

# HTML tags by category: prose, boilerplate, layout, and elements without visible text.
PROSE_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre summary th ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_LAYOUT_TAGS = frozenset(
    "article center details div fieldset main section table tbody td tfoot thead tr".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _LAYOUT_TAGS
_HIDDEN_TAGS = "iframe|noscript|script|style|svg|template|textarea|title"
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in class, id and role attributes that indicate boilerplate around an article.
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright foot footer masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share side sidebar social sponsor sponsored
    subscribe toolbar topbar widget
""".split())

_TAG_REST = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:-->|\Z))|({_HIDDEN_TAGS})(?=[\s/>]){_TAG_REST}(?<!/)>.*?(?:</\1\b[^>]*+>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_TAG_REST})>?|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_NAMING_ATTRIBUTE = re.compile(
    r"""\s(class|id|role)\s*=\s*("[^"]*|'[^']*|\S+)""", re.IGNORECASE
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Token(NamedTuple):
    """An element or text block inside ``parent``. The ``key`` identifies the token across pages.

    An element's ``role`` is its key without the sibling position.
    """

    key: int
    parent: int
    tag: str
    label: int = PLAIN
    role: int = ROOT
    text: str = ""
    link_chars: int = 0


def tokenize_page(html: str | None) -> list[Token]:
    """Return a page's tokens in document order, with one token for an element's start and end tags.

    Drops comments, scripts, styles and inline markup, decodes character references, and collapses
    whitespace within each block. Missing end tags are inferred and unmatched ones are ignored.
    """
    tokens = []
    open_elements = [Token(ROOT, ROOT, "")]
    open_counts = dict.fromkeys(_BLOCK_TAGS, 0)
    sibling_counts = Counter()
    for text, link_chars, tag, attributes in _iter_text_blocks(html or ""):
        parent = open_elements[-1].key
        if text:
            tokens.append(
                Token(
                    _token_key(parent, f">{text}"),
                    parent,
                    TEXT,
                    text=text,
                    link_chars=link_chars,
                )
            )
        if tag in _BLOCK_TAGS:
            while open_elements[-1].tag == "p" or open_elements[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                open_counts[open_elements.pop().tag] -= 1
            element = _make_element_token(open_elements[-1].key, tag, attributes)
            if element.label == PLAIN and tag not in PROSE_TAGS:
                sibling_counts[element.key] += 1
                element = element._replace(
                    key=_token_key(
                        element.key, str(min(sibling_counts[element.key], _MAX_NUMBER))
                    )
                )
            open_elements.append(element)
            tokens.append(element)
            open_counts[tag] += 1
        elif open_counts.get(tag[1:]):
            remaining = open_counts[tag[1:]] - 1
            while open_counts[tag[1:]] > remaining:
                open_counts[open_elements.pop().tag] -= 1
    return tokens


def _iter_text_blocks(html: str) -> Iterator[tuple[str, int, str, str]]:
    """Yield each text block, its link character count, and the terminating block-level tag and its attributes."""
    parts = [*_MARKUP.split(html.removeprefix("\ufeff")), None, "hr", ""]
    fragments, link_chars, in_link = [], 0, False
    for fragment, tag, attributes in zip(parts[::4], parts[2::4], parts[3::4]):
        if fragment:
            fragments.append(unescape(fragment))
            link_chars += in_link * len(fragment)
        if not tag:
            continue
        tag = tag.lower()
        if tag.removeprefix("/") in _BLOCK_TAGS or tag == "hr":
            text = " ".join("".join(fragments).split())
            yield text, min(link_chars, len(text)), tag, attributes
            fragments, link_chars = [], 0
        elif tag in ("a", "/a"):
            in_link = tag == "a"
        elif tag == "br":
            fragments.append(" ")


def _make_element_token(parent: int, tag: str, attributes: str) -> Token:
    """Build a labeled token for an element.

    The role uses only the first class, id or role name, ignoring digits, since later names often vary by page.
    """
    names = [
        name
        for _, value in _NAMING_ATTRIBUTE.findall(attributes)
        for name in value.lstrip("\"'").split()
    ]
    name_words = [[word.lower() for word in _WORD.findall(name)] for name in names]
    if tag in ("article", "main") and not any(
        "comment" in words for words in name_words
    ):
        label = CONTENT
    elif tag in _BOILERPLATE_TAGS or any(
        _BOILERPLATE_WORDS.intersection(words) or words == ["header"]
        for words in name_words
    ):
        label = FURNITURE
    else:
        label = (
            CONTENT if ["main"] in name_words or ["article"] in name_words else PLAIN
        )
    role = _token_key(parent, f"{tag} {label} {name_words[:1]}")
    return Token(role, parent, tag, label, role)


def _token_key(parent: int, name: str) -> int:
    return xxh3_64_intdigest(name.encode(errors="replace"), parent) >> 1
