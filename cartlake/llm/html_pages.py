"""Parse HTML, including malformed markup, into a sequence of tag and text tokens.

Elements identified as boilerplate by their tag, role or class are collapsed to a single tag. The
remaining tokens are converted to features, for which ``main_text`` learns weights.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# Every alternative also terminates at the end of the input, so unclosed markup is never rescanned.
MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</(?P=raw)(?:\s[^<>]*)?>|\Z)
    | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*) (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) (?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# HTML tags grouped by structural role.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer h1 h2 h3 h4
    h5 h6 header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
)
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
} | dict.fromkeys(("td", "th"), {"td", "th", "tr"})
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)

# Keywords in a class, id or role that indicate boilerplate, user comments or article content.
COMMENT_NAMES = frozenset(
    "comment comments commentlist discussion disqus replies reply respond responses".split()
)
BOILERPLATE_NAMES = COMMENT_NAMES | frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs complementary
    consent contentinfo cookie cookies copyright crumbs dialog disclaimer foot footer gdpr header login masthead
    menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
    search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
ARTICLE_NAMES = frozenset("article content entry main post story".split())
# Classes containing these words, such as "has-sidebar" or "tag-social", do not identify the element itself.
MODIFIERS = frozenset("category has layout no tag with without".split())

ARTICLE_NAME_BONUS = 3
PARENT_SCORE_WEIGHT = 0.6
MIN_UNTITLED_ARTICLE_SHARE = 0.25

Feature = tuple[str, str]


@dataclass(eq=False)
class Element:
    """An HTML element. After parsing, ``words`` and ``holds`` are aggregated over its descendants."""

    tag: str
    parent: Element | None
    names: frozenset[str] = frozenset()
    mark: str = ""
    hidden: bool = False
    in_link: bool = False
    in_article: bool = False
    block: Element | None = None
    words: int = 0
    holds: frozenset[str] = frozenset()
    dropped: bool = False


def _create_element(tag: str, attribute_text: str, parent: Element) -> Element:
    element = Element(tag, parent, mark=tag if tag in ("article", "main", "h1") else "")
    if attribute_text:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        identifiers = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        name_parts = (
            {part.lower() for part in NAME_PART_PATTERN.findall(name)}
            for name in identifiers.split()
        )
        element.names = frozenset().union(*filter(MODIFIERS.isdisjoint, name_parts))
        element.in_link = tag == "a" and "href" in attributes
        element.hidden = "hidden" in attributes or bool(
            HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        if attributes.get("itemprop") == "articleBody":
            element.mark = "article"
        elif attributes.get("role") in ("article", "main"):
            element.mark = attributes["role"]
    element.in_link |= parent.in_link
    element.in_article = parent.in_article or element.mark in ("article", "main")
    element.block = element if tag in BLOCK_TAGS else parent.block
    return element


def _is_boilerplate(element: Element, page_word_count: int) -> bool:
    """Return whether an element is hidden or marked as boilerplate, and does not wrap the main content."""
    signals = element.names & BOILERPLATE_NAMES
    if element.tag in BOILERPLATE_TAGS:
        signals |= {element.tag}
    if not (signals or element.hidden) or element.tag in ("html", "body", "main"):
        return False
    if element.in_article and signals == {"header"} and not element.hidden:
        return False
    if element.tag in BOILERPLATE_TAGS and element.tag != "form":
        wraps_content = "main" in element.holds or {"article", "h1"} <= element.holds
    elif signals & COMMENT_NAMES:
        wraps_content = bool(element.holds - {"article"})
    else:
        wraps_content = bool(element.holds) or (
            element.tag == "form" and element.words == page_word_count
        )
    return not (wraps_content and 2 * element.words >= page_word_count)


class Page:
    """A parsed HTML page. ``tokens`` holds (element, text, word count) tuples, where text is None for tags."""

    def __init__(self, source: str):
        self.root = Element("html", None)
        self.root.block = self.root
        self.elements: list[Element] = []
        tokens = self._read(source)
        for element in reversed(self.elements):
            if element.mark:
                element.holds |= {element.mark}
            if element.holds:
                element.parent.holds |= element.holds
            element.parent.words += element.words
        for element in self.elements:
            element.dropped = element.parent.dropped or _is_boilerplate(
                element, self.root.words
            )
        self.tokens = [
            (element, text, word_count)
            for element, text, word_count in tokens
            if not element.dropped or (text is None and not element.parent.dropped)
        ]

    def _read(self, source: str) -> list[tuple[Element, str | None, int]]:
        tokens, open_tags, current, position = [], Counter(), self.root, 0

        def add_text(raw: str) -> None:
            text = (
                html.unescape(OVERLONG_CHAR_REF_PATTERN.sub("�", raw))
                if "&" in raw
                else raw
            )
            word_count = len(text.split())
            current.words += 0 if current.in_link else word_count
            tokens.append((current, text, word_count))

        def close_tag(tag: str) -> None:
            nonlocal current
            closed_tag = None
            while closed_tag != tag:
                tokens.append((current, None, 0))
                closed_tag, current = current.tag, current.parent
                open_tags[closed_tag] -= 1

        for markup in MARKUP_PATTERN.finditer(source):
            if markup.start() > position:
                add_text(source[position : markup.start()])
            position = markup.end()
            if not markup["name"]:
                continue
            tag, attributes = markup["name"].lower(), markup["attributes"]
            if markup["closing"] and open_tags[tag]:
                close_tag(tag)
                continue
            if tag in BLOCK_TAGS and tag != "br":
                while current.block.tag == "p" or tag in IMPLICITLY_CLOSED_BY.get(
                    current.block.tag, ()
                ):
                    close_tag(current.block.tag)
            element = _create_element(tag, attributes, current)
            self.elements.append(element)
            tokens.append((element, None, 0))
            is_self_closing = attributes.endswith("/") and attributes[-2:-1] in (
                "",
                " ",
                '"',
                "'",
            )
            if not (markup["closing"] or is_self_closing or tag in VOID):
                current = element
                open_tags[tag] += 1
        add_text(source[position:])
        return tokens

    def _kept_words(self) -> Counter[Element]:
        word_counts = Counter()
        for element, _, count in self.tokens:
            if count and not element.in_link:
                word_counts[element] += count
        return word_counts

    def marked_article(self) -> Element | None:
        """Return the element that semantic markup identifies as the article or main content, if any."""
        word_counts = self._kept_words()
        for element in reversed(self.elements):
            if element in word_counts:
                word_counts[element.parent] += word_counts[element]

        def is_eligible(element: Element) -> bool:
            return (
                "h1" in element.holds
                or word_counts[element]
                >= MIN_UNTITLED_ARTICLE_SHARE * word_counts[self.root]
            )

        candidates = [
            e
            for e in self.elements
            if e.mark in ("article", "main") and word_counts[e] and is_eligible(e)
        ]
        return max(
            candidates,
            key=lambda e: (e.mark == "article", "h1" in e.holds, word_counts[e]),
            default=None,
        )

    def densest_container(self) -> Element:
        """Return the container with the best depth-weighted word count, regardless of the marked article."""
        density = self._kept_words()
        for element in reversed(self.elements):
            if element in density:
                density[element.parent] += density[element] * PARENT_SCORE_WEIGHT ** (
                    element.tag in CONTAINER_TAGS
                )

        def score_container(element: Element) -> float:
            return density[element] * ARTICLE_NAME_BONUS ** bool(
                element.names & ARTICLE_NAMES
            )

        containers = (
            element
            for element in self.elements
            if element.tag in CONTAINER_TAGS and density[element]
        )
        return max([*containers, self.root], key=score_container)

    def within(self, container: Element) -> list[bool]:
        """Return a token mask for ``container``, extended to an immediately preceding ``h1`` if it has none."""
        subtree = {container}
        for element in self.elements:
            if element.parent in subtree:
                subtree.add(element)
        mask = [element in subtree for element, _, _ in self.tokens]
        if "h1" not in container.holds:
            container_start = title_start = mask.index(True)
            for index in reversed(range(container_start)):
                element, _, word_count = self.tokens[index]
                if word_count and element.block.tag != "h1":
                    break
                title_start = index if word_count else title_start
            mask[title_start:container_start] = [True] * (container_start - title_start)
        return mask

    def parts(self, article: Element) -> list[str]:
        """Label each token as ``own`` (in ``article``), ``foreign`` (in another article) or ``unmarked``.

        A later sibling article without a title counts as a continuation, and its opening tag is labelled ``seam``.
        """
        labels = {self.root: "unmarked"}
        ancestors = set()
        ancestor = article
        while ancestor := ancestor.parent:
            ancestors.add(ancestor)
        pending_continuations = set()
        for element in self.elements:
            label = "own" if element is article else labels[element.parent]
            if (
                label == "unmarked"
                and element.mark == "article"
                and element not in ancestors
            ):
                is_continuation = (
                    article in labels
                    and element.parent is article.parent
                    and "h1" not in element.holds
                )
                label = "own" if is_continuation else "foreign"
                if is_continuation:
                    pending_continuations.add(element)
            labels[element] = label
        token_labels = []
        for (element, _, _), is_inside in zip(self.tokens, self.within(article)):
            token_labels.append(
                "own"
                if is_inside
                else "seam" if element in pending_continuations else labels[element]
            )
            pending_continuations.discard(element)
        return token_labels

    def features(self) -> list[Feature]:
        """Return each token's region relative to the densest container, and its token type."""
        features = []
        for (element, text, _), is_inside in zip(
            self.tokens, self.within(self.densest_container())
        ):
            region = "in densest" if is_inside else "beside densest"
            if text is not None:
                token_type = "link word" if element.in_link else "word"
                if element.block.tag == "li" and not element.block.words:
                    region = "link list"
            elif element.dropped:
                token_type = "furniture"
            elif element.tag in ("article", "main"):
                token_type = "div"
            else:
                token_type = element.tag if element.tag in BLOCK_TAGS else "inline"
            features.append((region, token_type))
        return features

    def text(self, start: int, end: int) -> str:
        """Return the text of the tokens in ``[start, end)``, expanded to block boundaries."""

        def is_block_boundary(index: int) -> bool:
            element, text, _ = self.tokens[index]
            return text is None and element.tag in BLOCK_TAGS

        while start > 0 and not is_block_boundary(start):
            start -= 1
        while end < len(self.tokens) and not is_block_boundary(end - 1):
            end += 1
        fragments = (
            self.tokens[index][1] or " " * is_block_boundary(index)
            for index in range(start, end)
        )
        return " ".join("".join(fragments).split())
