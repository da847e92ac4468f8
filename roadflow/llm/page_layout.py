"""Parse an HTML page into text blocks and containers, and score each container as a candidate for the article."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_128_hexdigest

# Match comments and raw text elements, then tags, then declarations. Unterminated markup extends to the end of input.
_TAG_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:-->|\Z))
        |(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_TAG_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*+)({_TAG_ATTRIBUTES_PATTERN})(?:>|\Z)
        |[!?/][^>]*(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Long numeric character references are truncated because Python rejects integer strings with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)

# HTML tags grouped by structural role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    """a abbr acronym audio b bdi bdo big button canvas cite code data del dfn em font i ins kbd label mark nobr object
    picture q rp rt ruby s samp select small span strike strong sub sup svg time tt u var video""".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre tbody tr ul".split()
)
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and ARIA roles that are never part of the article.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
# Class and ID words that suggest boilerplate. IDs may be generated from headings, so ambiguous words in an ID count
# only if its other words are layout or article words: "side-box" is flagged, but "side-effects" is not.
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs comment commentlist comments disqus footer
    gdpr masthead modal nav navbar newsletter pager pagination popup promo sidebar signup sponsored subscribe toolbar
    topbar widget""".split()
)
_AMBIGUOUS_BOILERPLATE_WORDS = set(
    """alert aside banner consent cookie cookies copyright discussion foot header menu navigation notice related replies
    reply respond share sharing side social sponsor""".split()
)
_LAYOUT_WORDS = set(
    """area articles bar block bottom box buttons col column container icons inner item left links list page panel posts
    right section site stories top wrap wrapper""".split()
)
# Words that suggest article content.
_ARTICLE_WORDS = set("article articlebody content entry main post story".split())
# Modifier classes such as "has-sidebar" and "comments-open" describe the page rather than the element.
_MODIFIER_PATTERN = re.compile(
    r"(?:category|has|is|layout|no|tag|with|without)[-_]|.*[-_](?:(?:and|has|with)[-_]|(?:closed|enabled|layout|open)$)"
)

# Longer paths are replaced by their hash in descendant paths to avoid quadratic memory use on deeply nested pages.
_MAX_LITERAL_PATH_LENGTH = 240
_NESTED_SCORE_RATIO = 0.6
_ARTICLE_BONUS, _HINT_BONUS = 3.0, 1.5
# Penalty for suspected boilerplate: subtract the length of a typical notice, then down-weight the remaining score.
_NOTICE_CHARS, _SHARE_OF_SUSPECT = 200, 0.02
_SUSPECT, _TRUSTED, _OPEN = range(3)


class Element:
    """An open or closed HTML element. `path` identifies it and its ancestors by tag and class, with numbers stripped.

    An element suspected of being boilerplate acts as a text boundary (`screen`): its text is excluded from ancestor
    containers. Containers inside it can still be selected, but are penalized while its status (`standing`) is
    `_SUSPECT`. The status becomes `_TRUSTED` if article content starts inside it, or `_OPEN` if it turns out to wrap
    the article, in which case its text propagates to its ancestors. The root is the outermost boundary.
    """

    def __init__(
        self, tag: str, attributes: str, parent: "Element | None", block_index: int
    ):
        self.tag = tag
        self.parent = parent
        self.first = block_index
        self.end = block_index
        self.marks = features = _extract_element_features(tag, attributes)
        self.bonus = (
            _ARTICLE_BONUS
            if tag == "article"
            else _HINT_BONUS if features.is_hinted else 1.0
        )
        self.is_clutter = (
            features.is_clutter or features.is_suspect and tag in _INLINE_TAGS
        )
        self.in_article = tag == "article"
        self.in_header = tag == "header"
        self.path, self.depth, self.root, self.screen, self.standing = (
            "",
            0,
            self,
            self,
            _OPEN,
        )
        self.holds_article = tag in ("article", "main")
        self.follows_story = False
        self.has_story = False
        if parent:
            prefix = (
                parent.path
                if len(parent.path) <= _MAX_LITERAL_PATH_LENGTH
                else f"#{xxh3_128_hexdigest(parent.path.encode())}"
            )
            self.path = f"{prefix}/{features.step}"
            self.depth = parent.depth + 1
            self.root, self.screen, self.standing = (
                parent.root,
                self if features.is_suspect else parent.screen,
                _SUSPECT,
            )
            self.follows_story = (
                self.root.has_story
                or parent.screen.has_story
                or parent.screen.follows_story
            )
            self.is_clutter |= parent.is_clutter and tag != "main"
            self.in_article |= parent.in_article
            self.in_header |= parent.in_header and not self.holds_article
        self.chars = self.link_chars = self.links = 0
        self.score = 0.0
        self.parts: dict[str, list[float]] = {}

    @property
    def is_container(self) -> bool:
        return self.tag not in _PROSE_TAGS and self.tag not in _INLINE_TAGS

    @property
    def is_headline(self) -> bool:
        return self.in_article and self.tag in _HEADING_TAGS

    @property
    def text_screen(self) -> "Element":
        """The boundary for this element's own text. Article headlines skip header boundaries inside the article."""
        boundary = self.screen
        while (
            self.is_headline and boundary.marks.is_header and boundary.parent.in_article
        ):
            boundary = boundary.parent.screen
        return boundary

    def note_landmark(self) -> None:
        """Promote enclosing boundaries: `_OPEN` for the main element or article title, `_TRUSTED` at article start."""
        starts_article = self.tag in ("article", "h1")
        is_title = self.tag == "h1" and self.in_article
        if (
            self.is_clutter
            or not (starts_article or self.marks.is_story)
            or self.in_header
            and not self.in_article
        ):
            return
        boundary = self.text_screen
        boundary.has_story |= starts_article
        self.root.has_story |= is_title
        status = (
            _OPEN
            if is_title or self.marks.is_main
            else _SUSPECT if boundary.follows_story else _TRUSTED
        )
        while boundary.standing < status:
            boundary.standing, boundary = status, boundary.parent.screen


class TextBlock(NamedTuple):
    """A run of text, its enclosing tag, and the depth of the outermost container that can include it."""

    tag: str
    text: str
    depth: int


class ParsedPage:
    """A leniently parsed HTML page. Unclosed tags end with their parent, and unmatched end tags are ignored."""

    def __init__(self, html: str):
        self.containers: list[Element] = []
        self._blocks: list[TextBlock] = []
        self._open = [Element("", "", None, 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0

        parts = iter(_MARKUP_PATTERN.split(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html)))
        self._pieces.append(unescape(next(parts)))
        for _, closing, tag, attributes, text in zip(parts, parts, parts, parts, parts):
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text and not self._open[-1].is_clutter:
                self._pieces.append(unescape(text))
                self._link_chars += (
                    len(self._pieces[-1].strip()) if self._in_link else 0
                )
        while self._open:
            self._close()

    def best(self, containers: list[Element] | None = None) -> Element:
        """Return the highest-scoring container, preferring the innermost on ties.

        If `containers` is given, select among them without applying the boilerplate penalty.
        """
        if containers:
            return max(
                containers, key=lambda container: container.score * container.bonus
            )
        trusted = [
            container
            for container in self.containers
            if container.screen.standing != _SUSPECT
        ]
        if any(container.tag == "article" for container in trusted):
            return self.best(trusted)

        def compute_adjusted_score(container: Element) -> float:
            if container.screen.standing != _SUSPECT:
                return container.score * container.bonus
            return (
                (container.score - _NOTICE_CHARS) * container.bonus * _SHARE_OF_SUSPECT
            )

        return max(self.containers, key=compute_adjusted_score)

    def text(self, container: Element) -> str:
        """Join a container's text blocks, prepending the immediately preceding `h1` if it has none of its own."""
        blocks = [
            block
            for block in self._blocks[container.first : container.end]
            if block.depth <= container.depth
        ]
        if blocks and container.parent and all(block.tag != "h1" for block in blocks):
            preceding_blocks = self._blocks[container.parent.first : container.first]
            title_candidates = [
                block for block in preceding_blocks if block.depth < container.depth
            ][-1:]
            blocks = [block for block in title_candidates if block.tag == "h1"] + blocks
        return " ".join(block.text for block in blocks)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or tag == "svg"
            and attributes.endswith("/")
        ):
            if tag in ("br", "hr"):
                self._pieces.append(" ")
            return
        if tag == "a":
            self._in_link = "href" in attributes.lower()
            self._open[-1].links += self._in_link
        if tag in _INLINE_TAGS:
            features = _extract_element_features(tag, attributes)
            if not (
                self._open[-1].is_clutter or features.is_clutter or features.is_suspect
            ):
                return
        else:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _CLOSED_BY_SIBLING.get(tag, ()):
                self._close()
        self._open.append(Element(tag, attributes, self._open[-1], len(self._blocks)))
        self._open[-1].note_landmark()
        self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag == "a" or tag not in _INLINE_TAGS:
            self._in_link = False
        if self._open_tags[tag]:
            while self._close().tag != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _end_block(self) -> None:
        if not self._pieces:
            return
        element = self._open[-1]
        text = " ".join("".join(self._pieces).split())
        # Drop text inside a header unless it is an article headline.
        if text and (element.is_headline or not element.in_header):
            self._blocks.append(TextBlock(element.tag, text, element.text_screen.depth))
            element.chars += len(text)
            element.link_chars += self._link_chars
            element.score += max(len(text) - self._link_chars, 0.1)
        self._pieces, self._link_chars = [], 0

    def _close(self) -> Element:
        """Close the innermost element and propagate its score, unless it is boilerplate or a non-`_OPEN` boundary."""
        if self._open[-1].tag not in _INLINE_TAGS:
            self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.is_clutter:
            return element
        if element.holds_article and element.parent:
            element.parent.holds_article = True
        elif self._is_menu_or_form(element):
            del self._blocks[element.first :]
            while self.containers and self.containers[-1].end > element.first:
                self.containers.pop()
            return element

        element.end = len(self._blocks)
        # Sibling containers of the same kind are likely sections of one article, so they count in full. A single one
        # is more likely the article itself, so its contribution is discounted outside an <article>.
        for scores in element.parts.values():
            element.score += sum(scores) * (
                1 if len(scores) > 1 or element.in_article else _NESTED_SCORE_RATIO
            )
        if element.is_container:
            self.containers.append(element)
        if element.parent and (
            element.screen is not element or element.standing == _OPEN
        ):
            self._hand_up(element, element.parent)
        return element

    def _hand_up(self, element: Element, parent: Element) -> None:
        if element.screen is element:
            self._blocks[element.first :] = [
                (
                    block._replace(depth=parent.screen.depth)
                    if block.depth == element.depth
                    else block
                )
                for block in self._blocks[element.first :]
            ]
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.links += element.links
        if element.tag == "h1":
            parent.bonus = max(parent.bonus, _HINT_BONUS)
        if not element.is_container:
            parent.score += element.score
        elif element.score:
            group_key = (
                element.marks.step
                if element.marks.step not in ("div", "td")
                else str(element.first)
            )
            parent.parts.setdefault(group_key, []).append(element.score)

    def _is_menu_or_form(self, element: Element) -> bool:
        """Return whether the element is a form or a menu, detected by high link density.

        Link lists within an article are exempt, as are forms containing an `h1`, which are assumed to wrap the page.
        """
        if element.tag == "form":
            return all(block.tag != "h1" for block in self._blocks[element.first :])
        if element.tag in ("ol", "ul"):
            may_be_menu = not (
                element.in_article or element.parent.bonus > 1 and element.parent.score
            )
        else:
            may_be_menu = element.tag in ("div", "td")
        return (
            may_be_menu
            and element.links >= 3
            and element.link_chars >= 0.9 * (element.chars - 3 * element.links)
        )


class ElementFeatures(NamedTuple):
    """An element's path segment (`step`) and the classification flags derived from its tag and attributes."""

    step: str
    is_clutter: bool
    is_main: bool
    is_story: bool
    is_hinted: bool
    is_suspect: bool = False
    is_header: bool = False


def _extract_element_features(tag: str, attributes: str) -> ElementFeatures:
    if not attributes:
        return ElementFeatures(tag, tag in _BOILERPLATE_TAGS, *[tag == "main"] * 3)
    attrs = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = [
        name
        for key in ("class", "id", "itemprop")
        for name in attrs.get(key, "").split()
        if not _MODIFIER_PATTERN.match(name)
    ]
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS or is_hidden or attrs.get("role") in _BOILERPLATE_ROLES
    )
    is_main = "main" in (tag, attrs.get("role"))
    # A heading's ID is usually generated from its text, so it does not indicate the element's role.
    if not names or tag in _HEADING_TAGS:
        return ElementFeatures(tag, is_boilerplate, *[is_main] * 3)

    words_by_name = {
        name: set(re.findall("[a-z]+", name)) - _LAYOUT_WORDS for name in names
    }
    if (
        not (id_words := words_by_name.get(attrs.get("id"), set()))
        <= _AMBIGUOUS_BOILERPLATE_WORDS | _ARTICLE_WORDS
    ):
        id_words -= _AMBIGUOUS_BOILERPLATE_WORDS
    words = set().union(*words_by_name.values())
    boilerplate_words = words & (_BOILERPLATE_WORDS | _AMBIGUOUS_BOILERPLATE_WORDS)
    return ElementFeatures(
        ".".join(
            [
                tag,
                *sorted({re.sub(r"(?<=[-_])\d+$|\d{3,}", "", name) for name in names}),
            ]
        ),
        is_boilerplate,
        is_main,
        is_story=is_main
        or any(
            name_words and name_words <= _ARTICLE_WORDS
            for name_words in words_by_name.values()
        ),
        is_hinted=is_main or not words.isdisjoint(_ARTICLE_WORDS),
        is_suspect=bool(boilerplate_words) and not is_main,
        is_header=boilerplate_words == {"header"},
    )
