"""Parse HTML into a tree of block elements, with the text runs between them as leaf nodes."""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

LABEL_ATTRIBUTE = "data-label"
CONTENT, BOILERPLATE = "content", "boilerplate"

_TAGS_OF_KIND = {
    "text": "",
    "root": "",
    "division": "div section center details figure address hr",
    "article": "article",
    "main": "main",
    "header": "header hgroup",
    "chrome": "nav aside footer form menu dialog fieldset search",
    "title": "h1",
    "subtitle": "h2",
    "heading": "h3 h4 h5 h6 caption legend summary",
    "paragraph": "p pre blockquote figcaption",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
}
KINDS = tuple(_TAGS_OF_KIND)
_KIND_OF_TAG = {
    tag: kind for kind, tags in _TAGS_OF_KIND.items() for tag in tags.split()
}

_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED = frozenset({"html", "head", "body"})
_NON_CONTENT_TAGS = frozenset(
    "script style title template noscript svg iframe object canvas video audio".split()
)
_NON_CONTENT_TAGS |= {"button", "select", "textarea"}
# Each start tag implicitly closes an open element from the first tuple, unless one from the second is open inside it.
_IMPLIED_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}

# Keywords that identify page sections in class, id and role attributes.
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr
    legal login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond responses search share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar trending widget widgets""".split()
)
_CONTENT_NAMES = frozenset(
    "article body content entry main post prose story text".split()
)
_HEADER_NAMES = frozenset({"head", "header"})
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as has-sidebar or tag-social describe the surrounding page, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True)
class Node:
    """A DOM node. `end` is the index of the first node after its subtree; `hint` is the role its markup suggests."""

    kind: str
    parent: int
    depth: int
    end: int
    hint: str | None = None
    label: str | None = None
    text: str = ""
    link_chars: int = 0


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, starting with the root. Accepts any string, however malformed."""
    builder = _TreeBuilder()
    # HTMLParser rejects unknown marked sections, whereas browsers treat them as comments.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("root", 0, 0, 1)]
        self._current = 0
        # The stack of open elements with their nodes, if any, and each tag's indices in that stack.
        self._open: list[tuple[str, Node | None]] = []
        self._places: dict[str, list[int]] = defaultdict(list)
        self._node_places = [-1]
        self._silenced = 0
        self._in_link = False
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        kind = _KIND_OF_TAG.get(tag)
        if kind and not self._silenced:
            self._end_text()
            self._end_implied(("p",), ())
            if tag in _IMPLIED_ENDS:
                self._end_implied(*_IMPLIED_ENDS[tag])
        if tag == "br":
            self.handle_data(" ")
        if tag == "body":
            self.nodes[0].label = dict(attrs).get(LABEL_ATTRIBUTE)
        if tag in _VOID or tag in _IGNORED:
            return
        attributes = dict(attrs)
        hint = (
            BOILERPLATE
            if kind == "chrome"
            else _hint_from_attributes(attributes) if attributes else None
        )
        if hint == "header":
            kind = "header" if kind == "division" else kind
            hint = None
        node = None
        if not self._silenced and (kind or hint == BOILERPLATE and tag != "a"):
            self._end_text()
            node = self._add(
                kind or "division", hint=hint, label=attributes.get(LABEL_ATTRIBUTE)
            )
            self._current = len(self.nodes) - 1
            self._node_places.append(len(self._open))
        self._places[tag].append(len(self._open))
        self._open.append((tag, node))
        self._silenced += tag in _NON_CONTENT_TAGS
        if tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        indices = self._places[tag]
        # A misnested inline end tag must not close blocks opened after its start tag.
        if indices and (
            tag in _KIND_OF_TAG
            or tag in _NON_CONTENT_TAGS
            or indices[-1] >= self._node_places[-1]
        ):
            self._close_from(indices[-1])
        elif tag in ("p", "br") and not self._silenced:
            self._end_text()
        if tag == "a":
            self._in_link = False

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        if not self._silenced:
            self._pieces.append(data)
            # Count separators between links as link text.
            if self._in_link or self._link_chars and not any(map(str.isalnum, data)):
                self._link_chars += len(data)

    def close(self) -> None:
        super().close()
        self._close_from(0)
        self._end_text()
        self.nodes[0].end = len(self.nodes)

    def _add(self, kind: str, **fields) -> Node:
        self.nodes.append(
            Node(
                kind,
                self._current,
                self.nodes[self._current].depth + 1,
                len(self.nodes) + 1,
                **fields,
            )
        )
        return self.nodes[-1]

    def _end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._add(
                    "text", text=text, link_chars=min(self._link_chars, len(text))
                )
            self._pieces, self._link_chars = [], 0

    def _end_implied(self, tags: tuple[str, ...], scope_tags: tuple[str, ...]) -> None:
        stack_index = self._innermost(tags)
        if stack_index >= 0 and stack_index > self._innermost(scope_tags):
            self._close_from(stack_index)

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max([-1, *(self._places[tag][-1] for tag in tags if self._places[tag])])

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            tag, node = self._open.pop()
            self._places[tag].pop()
            self._silenced -= tag in _NON_CONTENT_TAGS
            self._in_link &= tag != "a"
            if node:
                self._end_text()
                self._node_places.pop()
                node.end, self._current = len(self.nodes), node.parent


def _hint_from_attributes(attributes: dict[str, str | None]) -> str | None:
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    ):
        return BOILERPLATE
    return _hint_from_names(
        " ".join(
            [attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")]
        )
    )


@lru_cache(maxsize=4096)
def _hint_from_names(names: str) -> str | None:
    words = {
        word.lower()
        for word in _NAME_WORD.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    }
    keyword_hints = (
        (_BOILERPLATE_NAMES, BOILERPLATE),
        (_HEADER_NAMES, "header"),
        (_CONTENT_NAMES, CONTENT),
    )
    return next((hint for keywords, hint in keyword_hints if words & keywords), None)
