"""Tokenize HTML, even if malformed, into tags and text runs annotated with their page context."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

PROSE_BLOCKS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre ul".split()
)
LAYOUT_BLOCKS = frozenset(
    """address article aside body center details dialog div fieldset footer form header html main
    menu nav section summary table tbody td tfoot th thead tr""".split()
)
DIVIDERS = frozenset(("article", "main"))
_BLOCKS = PROSE_BLOCKS | LAYOUT_BLOCKS
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Void elements and formatting tags that are often left unclosed. Both are treated as childless.
_NON_NESTING_TAGS = frozenset(
    """area b base big br col em embed font head hr i img input link meta s small source strong
    track u wbr""".split()
)
# The open elements that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    **{name: [name] for name in ("a", "li", "option")},
    **dict.fromkeys(("dd", "dt"), ["dd", "dt"]),
    **dict.fromkeys(("td", "th"), ["td", "th"]),
    "tr": ["td", "th", "tr"],
}
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_HINTS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    discussion disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo recommended related replies reply share sharing sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_HINTS = frozenset("article entry post story".split())
# Modifier names such as "has-sidebar" or "tag-social" do not identify the element's role.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<!\S)(?:category|has|layout|no|tag|with|without)[-_]\S*"
)
# Maximum word count of a site heading and its tagline.
_TAGLINE_WORD_LIMIT = 30

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])\d*|[A-Z]?[a-z0-9]+")
_OVERLONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Token(NamedTuple):
    """A tag or a run of text.

    ``kind`` is the tag name; for text it is the enclosing block's tag, or ``link``. ``is_marked`` means
    the token is inside the page's article markup; it is a training label, never a feature. ``place``
    is ``dense`` in the element with the most prose, ``titled`` elsewhere under that element's
    title, and otherwise ``sparse``.
    """

    kind: str
    text: str | None
    n_words: int
    block: int
    is_marked: bool
    place: str


@dataclass(eq=False)
class _Element:
    name: str
    parent: "_Element | None" = None
    holder: "_Element | None" = None
    is_link: bool = False
    is_marked: bool = False
    in_article: bool = False
    is_furniture: bool = False
    looks_like_furniture: bool = False
    has_heading: bool = False
    has_main: bool = False
    n_words: int = 0


def tokenize(html: str) -> list[Token]:
    """Tokenize a page, collapsing boilerplate (menus, forms, ads) into tags of kind ``furniture``."""
    elements, events = _parse(html)
    prose_counts = _mark_boilerplate(elements, events)
    densest = max(prose_counts, key=prose_counts.get, default=None)
    dense_subtree = _collect_subtree(elements, densest)
    titled_range = _find_titled_content_range(events, densest, dense_subtree)
    article_subtree = _collect_subtree(elements, _find_marked_article(elements))

    tokens = []
    block = 0
    after_break = False
    after_divider = False
    for index, (element, name, text, n_words) in enumerate(events):
        is_block = name in _BLOCKS or (name == "br" and after_break)
        after_break = name == "br" or (after_break and not n_words)
        if element.is_furniture:
            if element.parent.is_furniture or name != element.name:
                continue
            element, name = element.parent, "furniture"
        elif name == element.name:
            element = element.parent
        block += is_block
        kind = name or ("link" if element.is_link else element.holder.name)
        # Dividers with no words between them form one boundary, so treat all but the first as divs.
        kind = "div" if after_divider and kind in DIVIDERS and name else kind
        after_divider = name in DIVIDERS or (after_divider and not n_words)
        place = (
            "dense"
            if element in dense_subtree
            else "titled" if index in titled_range else "sparse"
        )
        tokens.append(
            Token(kind, text, n_words, block, element in article_subtree, place)
        )
    return tokens


def _parse(html: str) -> tuple[list[_Element], list[tuple]]:
    """Parse HTML into elements (parents first) and (element, tag name, text, word count) events."""
    root = _Element("#page")
    root.holder = root
    elements = [root]
    stack = [root]
    open_counts = Counter()
    events = []
    position = 0

    def add_text(raw: str) -> None:
        text = unescape(_OVERLONG_NUMBER.sub(r"&#\1", raw)) if "&" in raw else raw
        words = text.split()
        # Some writing systems have no spaces, so also estimate the word count from the text length.
        events.append(
            (stack[-1], None, text, max(len(words), sum(map(len, words)) // 12))
        )

    def close_element(name: str) -> _Element:
        while True:
            closed = stack.pop()
            open_counts[closed.name] -= 1
            if closed.name == name:
                return closed

    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            add_text(html[position : markup.start()])
        position = markup.end()
        _, is_end_tag, name, attributes = markup.groups()
        if name is None:
            continue
        name = name.lower()
        if name in _NON_NESTING_TAGS or (is_end_tag and not open_counts[name]):
            events.append((stack[-1], name, None, 0))
        elif is_end_tag:
            events.append((close_element(name), name, None, 0))
        else:
            if name in _BLOCKS and stack[-1].holder.name == "p":
                close_element("p")
            for implied_tag in _IMPLIED_END_TAGS.get(name, ()):
                if implied_tag in (stack[-1].name, stack[-1].holder.name):
                    close_element(implied_tag)
            elements.append(_new_element(name, attributes, stack[-1]))
            events.append((elements[-1], name, None, 0))
            if name in _BLOCKS or name == "a" or not attributes.endswith("/"):
                stack.append(elements[-1])
                open_counts[name] += 1
    add_text(html[position:])
    return elements, events


def _new_element(name: str, attributes: str, parent: _Element) -> _Element:
    element = _Element(name, parent, is_link=parent.is_link or name == "a")
    element.holder = element if name in _BLOCKS else parent.holder
    element.in_article = parent.in_article or name == "article"
    element.is_marked = name in ("article", "main")
    element.is_furniture = name in _BOILERPLATE_TAGS or (
        name == "header" and not parent.in_article
    )
    # Treat a nested article as a user comment.
    element.looks_like_furniture = name == "form" or (
        name == "article" and parent.in_article
    )
    element.has_heading, element.has_main = name == "h1", name == "main"
    if attributes and name not in ("html", "body", "main"):
        values = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        identifiers = " ".join(values.get(key, "") for key in ("class", "id", "role"))
        hints = {
            part.lower()
            for part in _NAME_PART.findall(_DESCRIPTIVE_NAME.sub("", identifiers))
        }
        is_page_header = "header" in hints and not (
            element.in_article or hints & _ARTICLE_HINTS
        )
        element.looks_like_furniture |= is_page_header or bool(
            hints & _BOILERPLATE_HINTS
        )
        element.is_marked |= (
            values.get("role") == "main" or values.get("itemprop") == "articleBody"
        )
        style = values.get("style", "").replace(" ", "").lower()
        element.is_furniture |= "hidden" in values or "display:none" in style
    return element


def _mark_boilerplate(elements: list[_Element], events: list[tuple]) -> Counter:
    """Flag boilerplate elements in place and count the prose words directly in each remaining one."""
    for element, _, _, n_words in events:
        element.n_words += 0 if element.is_link else n_words
    page_words = sum(element.n_words for element in elements)
    for element in reversed(elements[1:]):
        if element.looks_like_furniture and not _wraps_article(element, page_words):
            element.is_furniture = True
        if not element.is_furniture:
            element.parent.n_words += element.n_words
            element.parent.has_heading |= element.has_heading
            element.parent.has_main |= element.has_main
    for element in elements[1:]:
        element.is_furniture |= element.parent.is_furniture

    prose_counts = Counter()
    for element, _, _, n_words in events:
        if n_words and not (element.is_link or element.is_furniture):
            block = element.holder
            prose_counts[
                block.parent if block.name in PROSE_BLOCKS else block
            ] += n_words
    return prose_counts


def _wraps_article(element: _Element, page_words: int) -> bool:
    """Return whether a form or misleadingly named container actually wraps the main content."""
    if element.has_heading or element.has_main:
        return element.n_words > min(page_words / 3, _TAGLINE_WORD_LIMIT)
    return element.name == "form" and element.n_words > max(
        2 * page_words / 3, _TAGLINE_WORD_LIMIT
    )


def _find_titled_content_range(
    events: list[tuple], densest: _Element | None, dense_subtree: set[_Element]
) -> range:
    """Return the event range from the densest element's title to the end of their common ancestor.

    The title is the nearest of the highest-level headings before the end of the dense subtree. If
    the lowest common ancestor is the page itself, the range ends with the dense subtree.
    """
    last_index = max(
        (i for i, event in enumerate(events) if event[0] in dense_subtree), default=0
    )
    heading_starts = {}
    for index, (element, *_) in enumerate(events[:last_index]):
        if element.name in _HEADINGS and not element.is_furniture:
            heading_starts.setdefault(element, index)
    if not heading_starts:
        return range(0)
    title = min(reversed(heading_starts), key=lambda heading: heading.name)
    ancestors = set(_iter_self_and_ancestors(densest))
    common_ancestor = next(
        element for element in _iter_self_and_ancestors(title) if element in ancestors
    )
    if common_ancestor.name not in ("#page", "html", "body"):
        ancestor_subtree = _collect_subtree(
            [event[0] for event in events], common_ancestor
        )
        last_index = max(
            i for i, event in enumerate(events) if event[0] in ancestor_subtree
        )
    ends_with_text = events[last_index][1] is None
    return range(heading_starts[title], last_index + ends_with_text)


def _iter_self_and_ancestors(element: _Element | None) -> Iterator[_Element]:
    while element:
        yield element
        element = element.parent


def _find_marked_article(elements: list[_Element]) -> _Element | None:
    """Return the innermost marked element containing the page's heading, or else most of its words."""
    best = None
    for element in elements:
        if element.is_marked and element.n_words and not element.is_furniture:
            if element.has_heading == (best is not None and best.has_heading):
                baseline = best or elements[0]
                min_ratio = (
                    1
                    if baseline.name == "article" and not element.parent.in_article
                    else 0.5
                )
                best = (
                    element if element.n_words > min_ratio * baseline.n_words else best
                )
            elif element.has_heading:
                best = element
    return best


def _collect_subtree(elements: list[_Element], root: _Element | None) -> set[_Element]:
    subtree = {root} - {None}
    subtree.update(element for element in elements if element.parent in subtree)
    return subtree
