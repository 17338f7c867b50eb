"""A lenient HTML parser that builds an element tree and flags boilerplate."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea title
    video""".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
# For elements whose end tag is optional: (open tags it implicitly closes, ancestors that limit the scope).
_AUTO_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

# Tags, landmark roles, and class or id words that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad advert advertisement advertising alert banner breadcrumb comment consent cookie disclaimer foot
    footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo recommended related replies reply share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
# Combined with one of these words, "header" indicates an article header rather than boilerplate.
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Classes such as "has-sidebar" or "tag-social" describe the page or topic, not the element itself.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"(?<![^\W_])[^\W_]*?\d[^\W\d_][^\W_]*")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element with its text nodes and child elements in document order."""

    tag: str
    classes: str = ""
    parent: Element | None = None
    is_link: bool = False
    is_furniture: bool = False
    content: list[Element | str] = field(default_factory=list)

    @property
    def children(self) -> list[Element]:
        return [item for item in self.content if isinstance(item, Element)]


def parse(html: str) -> list[Element]:
    """Parse HTML and return the visible elements in document order, starting with the body.

    As in a browser, an unterminated tag or comment at the end of the page is dropped.
    """
    # Python's parser fails on "<![" and oversized character references; the standard reads a comment and U+FFFD.
    sanitised_html = _OVERSIZED_CHAR_REFERENCE.sub(r"&#\1", html.replace("<![", "<!"))
    builder = _TreeBuilder()
    builder.feed(f"{sanitised_html} ")
    return builder.elements


class _TreeBuilder(HTMLParser):
    """Builds the element tree, auto-closing unclosed elements and ignoring unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body")]
        self._open = [self.elements[0]]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._unseen_from: int | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_TAGS:
            return
        if tag in BLOCK_TAGS:
            self._close(
                {"p", *HEADING_TAGS} if tag == "p" or tag in HEADING_TAGS else {"p"}
            )
        if tag in _AUTO_CLOSE_RULES:
            self._close(*_AUTO_CLOSE_RULES[tag])
        attributes = {name: value or "" for name, value in attrs}
        is_link = tag == "a" and "href" in attributes
        is_boilerplate = self._is_furniture(tag, attributes)
        element = Element(
            tag, attributes.get("class", ""), self._open[-1], is_link, is_boilerplate
        )
        if self._unseen_from is None and _is_hidden(tag, attributes):
            self._unseen_from = len(self._open)
        if self._unseen_from is None:
            self._open[-1].content.append(element)
            self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        if tag in _VOID_TAGS:
            self._close({tag})

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self._depths["p"]:
            self.handle_starttag("br", [])
        self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag})

    def handle_data(self, data: str) -> None:
        if self._unseen_from is None:
            self._open[-1].content.append(data)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str] = ()) -> None:
        """Close the innermost open element in ``tags`` and its descendants, unless one of ``scope_tags`` is deeper."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()
            if self._unseen_from is not None and self._unseen_from >= depth:
                self._unseen_from = None

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        """Detect boilerplate, ignoring heading ids (derived from the text) and syntax highlighting classes in code."""
        if self._innermost(("pre", "code")):
            return False
        names = [
            attributes.get("class", ""),
            "" if tag in HEADING_TAGS else attributes.get("id", ""),
        ]
        words = _tokenize_names(" ".join(names)) if any(names) else set()
        hints = words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
        if "header" in hints and (
            words & _ARTICLE_WORDS or self._innermost(("article", "main"))
        ):
            hints.remove("header")
        return bool(hints) or attributes.get("role") in _BOILERPLATE_ROLES


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def _tokenize_names(names: str) -> set[str]:
    """Split class names or an id into words and their singular forms, skipping generated names such as ``x7ad3``."""
    words = _NAME_WORD.findall(
        _GENERATED_NAME.sub("", _DESCRIPTIVE_CLASS.sub("", names))
    )
    return {
        form
        for word in map(str.lower, words)
        for form in (word, word.removesuffix("s"))
    }
