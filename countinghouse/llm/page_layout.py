"""Parse an HTML page into scored text containers, removing boilerplate around the main content."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# HTML tags grouped by their role in text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = set("article center div form main section td".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = CONTAINER_TAGS | set(
    """address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer
    h1 h2 h3 h4 h5 h6 header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th
    thead tr ul""".split()
)
BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer form header menu nav object select svg template
    video""".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keywords in a class, id or role that indicate boilerplate or main content.
BOILERPLATE_KEYWORDS = set(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies dialog disclaimer disqus
    footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies reply share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
ARTICLE_KEYWORDS = set("article entry post story".split())
CONTENT_KEYWORDS = ARTICLE_KEYWORDS | set("body content main text".split())
# Boilerplate markers that sites also use on whole-page wrappers.
LAYOUT_MARKERS = {"form", "sidebar"}

# Fraction of a container's score propagated to its parent, so that the parent ranks higher only if
# it adds substantial text.
SCORE_PROPAGATION_FACTOR = 0.7
# Score multipliers for a container's tag, a content keyword, and containing the title.
TAG_BONUS = {"article": 2.0, "main": 1.5}
NAME_BONUS = 1.25
TITLE_BONUS = 1.5
# Minimum link count and link density for a list or container to count as a menu.
MENU_LINKS, MENU_LINK_SHARE = 3, 0.8
# Minimum post count and fraction of text in posts for a comment thread after an article.
THREAD_POSTS, THREAD_POST_SHARE = 2, 0.8
# Minimum length of an article (which also needs a title), and maximum length of a post's byline.
STORY_CHARACTERS, BYLINE_CHARACTERS = 140, 60
# Maximum number of containers in a path; the innermost ones are kept.
MAX_PATH_DEPTH = 8

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    | (script|style|title|noscript|textarea|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | [!?][^>]*(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTES = (
    "class",
    "id",
    "role",
    "style",
    "hidden",
    "aria-label",
    "aria-hidden",
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes such as has-sidebar or tag-menu describe the page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(has|no|with|without|is|tag|category|author)[-_]|comments?[-_](open|closed|enabled|disabled)",
    re.IGNORECASE,
)
# Truncate long character references: eight digits already exceed the Unicode range, and Python
# refuses to parse integers with thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMBERED_PART_PATTERN = re.compile(r"[0-9][0-9a-z]*")


@dataclass
class Element:
    """An HTML element with its range of text fragments and aggregate statistics for its subtree."""

    tag: str
    steps: tuple[str, ...]
    start: int = 0
    end: int = 0
    containers_before: int = 0
    title_start: int | None = None
    follows_story: bool = False
    is_furniture: bool = False
    is_header: bool = False
    is_layout: bool = False
    is_named_content: bool = False
    is_named_story: bool = False
    weight: float = 0.0
    characters: int = 0
    link_characters: int = 0
    links: int = 0
    posts: int = 0
    post_characters: int = 0
    has_own_title: bool = False
    opens_with_heading: bool = False
    opens_with_byline: bool = False
    holds: frozenset[str] = frozenset()

    @property
    def path(self) -> str:
        """The DOM path of tags and names, without sibling indices and with numbers masked."""
        return "/".join(self.steps)

    @property
    def score(self) -> float:
        """The length of non-link text, discounted by nesting depth and multiplied by bonuses."""
        bonus = TAG_BONUS.get(self.tag, NAME_BONUS if self.is_named_content else 1.0)
        return self.weight * bonus * (TITLE_BONUS if self.has_own_title else 1.0)

    @property
    def is_story(self) -> bool:
        """Whether the element has the title, paragraphs and length of a complete article."""
        return {"h1", "p"} <= self.holds and self.characters >= STORY_CHARACTERS

    @property
    def is_menu(self) -> bool:
        """Whether the element is a list or container consisting mostly of links."""
        return (
            self.links >= MENU_LINKS
            and self.tag in ("div", "ol", "section", "table", "td", "ul")
            and self.link_characters >= MENU_LINK_SHARE * self.characters
        )

    @property
    def is_thread(self) -> bool:
        """Whether the element is structured like a comment or teaser list after the article."""
        return (
            self.posts >= THREAD_POSTS
            and self.follows_story
            and not self.is_named_content
            and "h1" not in self.holds
            and self.post_characters >= THREAD_POST_SHARE * self.characters
        )


class Page:
    """A page's non-empty text containers. Parsing accepts any markup and runs in linear time."""

    def __init__(self, html: str):
        self._read(html, unwrap=False)
        if not self.containers:
            self._read(html, unwrap=True)

    def best(self) -> Element | None:
        """Return the highest-scoring container; ties go to the one that closes first."""
        return max(self.containers, key=lambda container: container.score, default=None)

    def at(self, path: str) -> list[Element]:
        """Return the containers at ``path`` that make up the article, in closing order.

        If their name has a content keyword, return all matches. Otherwise return the top-scoring
        match, its siblings if they share a name, and all matches inside the page's best container.
        """
        containers = self.containers
        matches = [
            i for i, container in enumerate(containers) if container.path == path
        ]
        if len(matches) > 1 and not containers[matches[0]].is_named_content:
            best_match = max(matches, key=lambda i: containers[i].score)
            best_overall = max(
                range(len(containers)), key=lambda i: containers[i].score
            )
            has_name = containers[best_match].steps[-1] != containers[best_match].tag
            roots = best_overall, self._parent(best_match) if has_name else best_match
            matches = [
                i for i in matches if any(self._holds(root, i) for root in roots)
            ]
        return [containers[i] for i in matches]

    def text(self, containers: list[Element]) -> str:
        """Return the containers' text in document order, with whitespace collapsed."""
        parts, cursor = [], 0
        for container in sorted(containers, key=lambda container: container.start):
            parts.append(
                "".join(self._pieces[max(container.start, cursor) : container.end])
            )
            cursor = max(cursor, container.end)
        return " ".join(" ".join(parts).split())

    def _holds(self, outer: int, inner: int) -> bool:
        """Return whether ``outer`` is ``inner`` or its ancestor. Both index ``containers``."""
        return self.containers[outer].containers_before <= inner <= outer

    def _parent(self, inner: int) -> int:
        candidates = range(inner + 1, len(self.containers))
        return next((outer for outer in candidates if self._holds(outer, inner)), inner)

    def _read(self, html: str, unwrap: bool) -> None:
        """Parse the HTML. With ``unwrap``, treat a form or sidebar with content as a wrapper."""
        self.containers: list[Element] = []
        self._pieces: list[str] = []
        self._open, self._open_tags, self._in_link = (
            [Element("body", ("body",))],
            Counter(),
            False,
        )
        self._unwrap, self._has_story, self._in_article_text = unwrap, False, False
        # Start index of the most recent title; reset as soon as any text follows it.
        self._title_start: int | None = None
        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position, (_, closing, tag, attributes) = match.end(), match.groups()
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[position:])
        while self._open:
            self._close()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text))
        self._pieces.append(text)
        if not (length := len(text.strip())):
            return
        element, self._title_start = self._open[-1], None
        element.characters += length
        if self._in_link:
            element.link_characters += length
        else:
            element.weight += length

    def _start(self, tag: str, attributes: str) -> None:
        while tag in IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
            self._close()
        if tag in BLOCK_TAGS:
            self._pieces.append(" ")
        if (
            tag in VOID_TAGS
            or tag in ("html", "body")
            or (tag not in BLOCK_TAGS and attributes[-1:] == "/")
        ):
            return
        if tag == "a":
            self._in_link = "href" in attributes.lower()
            self._open[-1].links += self._in_link
        names, is_hidden = _parse_attributes(attributes)
        words = {
            word.lower() for name in names for word in _NAME_WORD_PATTERN.findall(name)
        }
        markers = words & BOILERPLATE_KEYWORDS | {tag} & BOILERPLATE_TAGS
        if not (tag in BLOCK_TAGS or markers or is_hidden or self._open_tags[tag]):
            return
        steps = self._open[-1].steps
        if tag in CONTAINER_TAGS:
            masked_names = sorted(
                {_NUMBERED_PART_PATTERN.sub("#", name.lower()) for name in names}
            )
            steps = (*steps[1 - MAX_PATH_DEPTH :], ".".join([tag, *masked_names]))
        element = Element(
            tag, steps, len(self._pieces), containers_before=len(self.containers)
        )
        element.title_start, element.follows_story = self._title_start, self._has_story
        # By HTML convention, a nested <article> is a comment on the outer one.
        is_comment = tag == "article" and self._in_article_text
        element.is_furniture = (
            is_hidden or is_comment or (bool(markers) and tag != "main")
        )
        element.is_header = markers == {"header"} and not is_hidden
        element.is_layout = markers <= LAYOUT_MARKERS and not is_hidden
        element.is_named_content = not words.isdisjoint(CONTENT_KEYWORDS)
        element.is_named_story = not words.isdisjoint(ARTICLE_KEYWORDS)
        element.has_own_title, element.opens_with_heading = (
            tag == "h1",
            tag in HEADING_TAGS,
        )
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a" or tag in CONTAINER_TAGS:
            self._in_link = False
        if self._open_tags[tag]:
            while self._close().tag != tag:
                pass
        elif tag in BLOCK_TAGS:
            self._pieces.append(" ")

    def _close(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        element.end = len(self._pieces)
        if self._is_boilerplate(element):
            del (
                self._pieces[element.start :],
                self.containers[element.containers_before :],
            )
            self._title_start, self._has_story = None, element.follows_story
        else:
            self._keep(element)
        if not self._open_tags["article"]:
            self._in_article_text = False
        if element.tag in BLOCK_TAGS:
            self._pieces.append(" ")
        return element

    def _keep(self, element: Element) -> None:
        is_container = element.tag in CONTAINER_TAGS or not self._open
        if is_container and element.characters:
            # Include an immediately preceding title unless the container has its own heading.
            if element.title_start is not None and not element.opens_with_heading:
                element.start = (
                    element.start if "h1" in element.holds else element.title_start
                )
            self.containers.append(element)
            self._has_story |= element.is_story and not self._open_tags["article"]
        elif element.tag == "h1" and element.weight:
            self._title_start = element.start
        if self._open:
            parent = self._open[-1]
            _add_to_parent(parent, element, is_container)
            self._in_article_text |= parent.tag == "article" and parent.is_story

    def _is_boilerplate(self, element: Element) -> bool:
        if not element.is_furniture:
            return element.is_menu or element.is_thread
        if element.is_header and element.has_own_title:
            in_content = self._open_tags["article"] or self._open_tags["main"]
            if in_content or element.is_named_story or self._open[-1].is_named_story:
                return False
        # Boilerplate cannot validly contain <main>, so this element must be missing its end tag.
        if element.tag in BLOCK_TAGS and "main" in element.holds:
            return False
        # Some sites wrap the whole page in a form or in an element with "sidebar" in its name.
        may_wrap = element.tag in CONTAINER_TAGS and not element.is_header
        is_wrapper = (
            self._unwrap and element.is_layout and {"content", "p"} <= element.holds
        )
        return not (may_wrap and (is_wrapper or {"h1", "p"} <= element.holds))


def _add_to_parent(parent: Element, child: Element, is_container: bool) -> None:
    if not parent.characters:
        parent.opens_with_heading |= child.opens_with_heading
    elif parent.characters <= min(BYLINE_CHARACTERS, child.characters):
        parent.opens_with_byline = not parent.opens_with_heading
    has_byline = child.opens_with_byline and child.tag in ("div", "li")
    if (has_byline or child.tag == "article") and "h1" not in child.holds:
        parent.posts += 1
        parent.post_characters += child.characters
    parent.weight += child.weight * (SCORE_PROPAGATION_FACTOR if is_container else 1.0)
    parent.characters += child.characters
    parent.link_characters += child.link_characters
    parent.links += child.links
    parent.has_own_title |= child.has_own_title and not is_container
    parent.holds |= child.holds | {child.tag} & {"main", "h1", "p"}
    if child.tag == "article" or child.is_named_content:
        parent.holds |= {"content"}


def _parse_attributes(source: str) -> tuple[list[str], bool]:
    """Return an element's names (classes, id, role, one-word aria-label) and its hidden flag."""
    if not source:
        return [], False
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(source)
    }
    if values.keys().isdisjoint(_RELEVANT_ATTRIBUTES):
        return [], False
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    if (label := values.get("aria-label", "")).isalpha():
        names.append(label)
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(values.get("style", "")))
    )
    return [
        name for name in names if not _MODIFIER_CLASS_PATTERN.match(name)
    ], is_hidden
