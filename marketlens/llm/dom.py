"""Parse HTML pages into trees of block elements and text nodes, and extract per-node features."""

import html
import re
from collections.abc import Iterable
from functools import reduce
from itertools import groupby
from operator import itemgetter, or_

import numpy as np

# In annotated pages, this attribute labels an element's text as main content (1) or not (0).
# The innermost annotation takes precedence.
ANNOTATION_ATTRIBUTE = "data-main"

# Element categories, inferred from the tag name and from keywords in the class, id or role.
TAG_KINDS = {
    "article": "article main",
    "navigation": "nav menu",
    "header": "header",
    "footer": "footer",
    "aside": "aside dialog",
    "form": "form fieldset",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p blockquote pre",
    "list": "ul ol dl li dt dd",
    "table": "table tr td th",
    "figure": "figure figcaption",
}
WORD_KINDS = {
    "content": "article articlebody body blog content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tags toolbar topbar",
    "frame": "banner bottom colophon contentinfo copyright foot footer head header legal masthead",
    "side": "aside complementary popular rail recommended related side sidebar trending widget",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo promoted sponsor sponsored",
    "notice": "alert consent cookie cookies gdpr login modal newsletter notice paywall popup share social subscribe",
    "comments": "comment commentlist comments discussion disqus replies reply respond responses thread",
}
_KINDS = [*TAG_KINDS, *WORD_KINDS]
_TAG_BITS = {
    tag: 1 << _KINDS.index(kind)
    for kind, tags in TAG_KINDS.items()
    for tag in tags.split()
}
_WORD_BITS = {
    word: 1 << _KINDS.index(kind)
    for kind, words in WORD_KINDS.items()
    for word in words.split()
}
_BOILERPLATE_KINDS = {"navigation", "footer", "aside", "form", *WORD_KINDS} - {
    "content"
}
_BOILERPLATE_MASK = sum(1 << _KINDS.index(kind) for kind in _BOILERPLATE_KINDS)
_IS_TEXT, _IS_MAIN, _IS_NOT_MAIN, _IS_HIDDEN, _IS_CUSTOM_PART = (
    1 << len(_KINDS) + offset for offset in range(5)
)
# Inline elements with any of these flags get their own node.
_SEPARATE_NODE_MASK = 1 << _KINDS.index("advert") | _IS_HIDDEN | _IS_CUSTOM_PART

# All other elements, including unknown ones, are treated as inline.
_BLOCK_TAGS = frozenset(_TAG_BITS).union(
    "address caption center details dir div hgroup legend search section summary tbody tfoot thead".split()
)
_BREAK_TAGS = frozenset("body br head hr html".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Raw-text and widget elements never contribute page text. Raw-text content is not parsed as markup either.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\s*>|\Z", re.I)
    for tag in "iframe noscript script style textarea title".split()
}
_WIDGET_TAGS = frozenset("audio button canvas object select svg template video".split())
# Maps a start tag to the elements it implicitly closes while they are at the top of the stack.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "tr": ("p", "td", "th", "tr"),
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), ("p", "td", "th"))
# Match a tag as (slash, name, attributes), a comment or a declaration. No backtracking, so malformed HTML parses fast.
_TAG_PATTERN = (
    r"""(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
)
_MARKUP_PATTERN = re.compile(
    rf"<(?:{_TAG_PATTERN}|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)", re.S
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Names such as "has-comments" or "category-legal" are modifiers and do not identify the element's role.
_QUALIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|is|no|tag|topic|with|without)[-_]\S*", re.I
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class DomForest:
    """DOM nodes for a batch of pages, stored in document order so that each subtree is a contiguous range.

    Text in inline elements is merged into the enclosing block. Inline elements identified as ads get
    their own node so that they can be removed from the line. Unclosed tags and duplicate end tags are
    handled roughly as in a browser.
    """

    def __init__(self, pages: Iterable[str]):
        self.parents: list[int] = []
        self.texts: list[str] = []
        self._rows: list[tuple[int, int, int, int]] = []
        self._attribute_bits: dict[str, int] = {"": 0}
        # Maps each text node to its line number and untrimmed text.
        self._in_line: dict[int, tuple[int, str]] = {}
        roots = []
        for page in pages:
            roots.append(len(self.parents))
            self._parse(page)
        self.offsets = np.array([*roots, len(self.parents)])
        self._own, self._above, self._depths, self._link_chars = (
            np.array(self._rows, np.int64).reshape(-1, 4).T
        )

    def join(self, nodes: Iterable[int]) -> str:
        """Concatenate the text of the given nodes in order, with one line per block."""
        lines = groupby(
            (self._in_line[node] for node in nodes if node in self._in_line),
            itemgetter(0),
        )
        return "\n".join(
            " ".join("".join(text for _, text in parts).split()) for _, parts in lines
        )

    def features(self) -> np.ndarray:
        """Return the feature matrix, with shape ``(n_features, n_nodes)``."""
        parents, is_text = np.array(self.parents), self._own & _IS_TEXT > 0
        nodes = np.arange(len(parents))
        roots = np.repeat(self.offsets[:-1], np.diff(self.offsets))
        parents = np.where(parents < 0, nodes, parents)
        node_chars = np.fromiter(map(len, self.texts), np.int64, len(nodes))
        node_punct = np.array(
            [
                text.count(".") + text.count(",") + text.count("。")
                for text in self.texts
            ]
        )
        in_article = (self._own | self._above) & 1 << _KINDS.index("article") > 0
        is_title = self._own & 1 << _KINDS.index("title") > 0
        ends = self._subtree_ends()
        chars, link_chars, punct_count, block_count, article_chars, title_count = (
            _range_sums(values, nodes, ends)
            for values in (
                node_chars,
                self._link_chars,
                node_punct,
                is_text,
                node_chars * in_article,
                is_title,
            )
        )
        non_link_chars = chars - link_chars
        max_child_chars = np.zeros(len(nodes))
        np.maximum.at(
            max_child_chars, parents[parents != nodes], non_link_chars[parents != nodes]
        )
        sibling_count = np.bincount(parents, minlength=len(nodes))[parents]
        grandparents = parents[parents]
        metrics = [
            self._depths,
            chars,
            block_count,
            chars / (ends - nodes),
            chars / block_count.clip(1),
            link_chars / chars.clip(1),
            punct_count / chars.clip(1),
            title_count,
            *(
                non_link_chars / non_link_chars[ancestors].clip(1)
                for ancestors in (parents, roots)
            ),
            *(
                non_link_chars[ancestors] / non_link_chars[roots].clip(1)
                for ancestors in (parents, grandparents)
            ),
            *(
                link_chars[ancestors] / chars[ancestors].clip(1)
                for ancestors in (parents, grandparents)
            ),
            *(title_count[ancestors] for ancestors in (parents, grandparents, roots)),
            sibling_count,
            non_link_chars / max_child_chars[parents].clip(1),
            (nodes - parents) / (ends[parents] - parents),
            _range_sums(is_title, roots, nodes),
            _range_sums(node_chars, roots, nodes) / chars[roots].clip(1),
            article_chars / chars.clip(1),
            article_chars[roots] > 0,
            is_text,
        ]
        # A node with the title and much of the non-link text is the article or an ancestor, whatever its tag or class.
        wraps_article = (title_count > 0) & (3 * non_link_chars > non_link_chars[roots])
        is_boilerplate = self._own & _BOILERPLATE_MASK > 0
        is_main_article = (self._own & 1 << _KINDS.index("article") > 0) & (
            3 * non_link_chars > non_link_chars[roots]
        )
        metrics += [
            wraps_article,
            wraps_article[parents],
            _is_in_subtree(is_boilerplate & ~wraps_article & ~is_main_article, ends),
        ]
        for mask in (wraps_article, is_main_article):
            has_matching_sibling = (
                np.bincount(parents, mask & (parents != nodes), len(nodes))[parents]
                > mask
            )
            metrics.append(has_matching_sibling)
        kind_masks = [*(1 << bit for bit in range(len(_KINDS))), _BOILERPLATE_MASK]
        flags = [
            bits & kind_mask > 0
            for bits in (self._own, self._above)
            for kind_mask in kind_masks
        ]
        return np.array([*metrics, *flags], np.float32)

    def annotations(self) -> np.ndarray:
        """Return a mask of the nodes whose subtree contains text annotated as main content."""
        is_main = (self._own & _IS_TEXT > 0) & (self._above & _IS_MAIN > 0)
        return _range_sums(is_main, np.arange(len(is_main)), self._subtree_ends()) > 0

    def _subtree_ends(self) -> np.ndarray:
        ends = list(range(1, len(self.parents) + 1))
        for node in reversed(range(len(ends))):
            if (parent := self.parents[node]) >= 0 and ends[node] > ends[parent]:
                ends[parent] = ends[node]
        return np.array(ends)

    def _parse(self, page: str) -> None:
        # Stack of open elements as (tag, node, own and inherited flags), plus the open-element count per tag.
        stack = [("", len(self.parents), 0)]
        open_tags = {}
        self._add(-1, "", 0, 0, 0, 0)
        buffer = []
        link_chars = 0
        in_link = False
        position = 0
        line = 0
        while True:
            match = _MARKUP_PATTERN.search(page, position)
            if fragment := page[position : match.start() if match else None]:
                buffer.append(html.unescape(fragment))
                link_chars += len(buffer[-1]) if in_link else 0
            closing, tag, attributes = match.groups() if match else ("", "html", "")
            position = match.end() if match else None
            if not tag or (tag := tag.lower()) in _VOID_TAGS:
                continue
            if tag in _RAW_TEXT_END_PATTERNS:
                if not closing and not attributes.endswith("/"):
                    position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
                continue
            if tag == "a":
                in_link = not closing and "href" in attributes.lower()
            ends_line = tag in _BLOCK_TAGS or tag in _BREAK_TAGS
            node_bits = 0 if closing else self._bits_of(tag, attributes)
            if not ends_line and (
                attributes.endswith("/")
                or not (open_tags.get(tag) or node_bits & _SEPARATE_NODE_MASK)
            ):
                continue

            _, parent, ancestor_bits = stack[-1]
            if (
                buffer
                and not ancestor_bits & _IS_HIDDEN
                and (text := " ".join((raw_text := "".join(buffer)).split()))
            ):
                self._in_line[len(self.parents)] = (line, raw_text)
                self._add(
                    parent,
                    text,
                    _IS_TEXT,
                    ancestor_bits,
                    len(stack),
                    min(link_chars, len(text)),
                )
            buffer, link_chars, line = [], 0, line + ends_line
            if not match:
                return
            if closing:
                in_link = in_link and not ends_line
                if open_tags.get(tag):
                    while self._pop(stack, open_tags) != tag:
                        pass
            elif tag not in _BREAK_TAGS:
                self._open(tag, node_bits, stack, open_tags)

    def _bits_of(self, tag: str, attributes: str) -> int:
        if "-" in tag:
            # A custom element's tag name is as informative as a class name.
            attributes = f'role="{tag}" {attributes}'
        if attributes not in self._attribute_bits:
            self._attribute_bits[attributes] = _attribute_bits(attributes)
        bits = (
            _TAG_BITS.get(tag, 0)
            | self._attribute_bits[attributes]
            | (_IS_HIDDEN if tag in _WIDGET_TAGS else 0)
        )
        return (
            bits | _IS_CUSTOM_PART if "-" in tag and bits & _BOILERPLATE_MASK else bits
        )

    def _open(
        self, tag: str, node_bits: int, stack: list, open_tags: dict[str, int]
    ) -> None:
        if tag in _TAG_BITS:
            # These tags do not belong inside a widget, so treat any open widget as missing its end tag.
            while (
                open_tags.get("button")
                or open_tags.get("select")
                or open_tags.get("svg")
            ):
                self._pop(stack, open_tags)
        while tag in _BLOCK_TAGS and stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._pop(stack, open_tags)
        _, parent, ancestor_bits = stack[-1]
        stack.append(
            (
                tag,
                len(self.parents),
                (
                    ancestor_bits & ~_IS_MAIN
                    if node_bits & _IS_NOT_MAIN
                    else ancestor_bits
                )
                | node_bits,
            )
        )
        open_tags[tag] = open_tags.get(tag, 0) + 1
        self._add(parent, "", node_bits, ancestor_bits, len(stack) - 1, 0)

    @staticmethod
    def _pop(stack: list, open_tags: dict[str, int]) -> str:
        tag = stack.pop()[0]
        open_tags[tag] -= 1
        return tag

    def _add(
        self,
        parent: int,
        text: str,
        node_bits: int,
        ancestor_bits: int,
        depth: int,
        link_chars: int,
    ) -> None:
        self.parents.append(parent)
        self.texts.append(text)
        self._rows.append((node_bits, ancestor_bits, depth, link_chars))


def _attribute_bits(attributes: str) -> int:
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        values.get(name, "")
        for name in ("class", "id", "role", "itemprop", "aria-label")
    )
    bits = reduce(
        or_,
        (_WORD_BITS.get(word.lower(), 0) for word in _NAME_WORD_PATTERN.findall(names)),
        0,
    )
    hidden = "hidden" in values or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    return (
        bits
        | {"1": _IS_MAIN, "0": _IS_NOT_MAIN}.get(values.get(ANNOTATION_ATTRIBUTE), 0)
        | (_IS_HIDDEN if hidden else 0)
    )


def _is_in_subtree(is_selected: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the selected nodes and their descendants."""
    return (
        np.cumsum(
            is_selected - np.bincount(ends[is_selected], minlength=len(ends) + 1)[:-1]
        )
        > 0
    )


def _range_sums(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    prefix_sums = np.append(0, np.cumsum(values))
    return prefix_sums[stops] - prefix_sums[starts]
