"""Split possibly malformed HTML into blocks of visible text, each with the tag path of its enclosing elements."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

# Tag categories, based on the HTML standard.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rb rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_BREAK_TAGS = frozenset("br hr".split())
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead", "tbody"),
    "option": ("option",),
}

# Multipliers on a path's odds of being content. DECLARED applies to boilerplate tags and hidden elements, NAMED to
# elements whose class, id or role marks them as boilerplate, and HINTED to those whose names only suggest it.
DECLARED, NAMED, HINTED = 1e-6, 1 / 256, 1 / 3

# Words in class names, ids and ARIA roles that commonly indicate boilerplate.
_COMMENT_WORDS = frozenset("comment comments replies reply".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle advert advertisement adverts alertdialog breadcrumb breadcrumbs commentlist contentinfo disqus "
    "footer masthead menubar nav navbar newsletter pagination popup promo sidebar signup sponsored subnav subscribe "
    "toolbar topnav widget".split()
)
# These words have other common meanings (e.g. `share-price`), so they only mark boilerplate at the end of a name.
_AMBIGUOUS_BOILERPLATE_WORDS = frozenset(
    "advertising alert aside banner complementary consent cookie cookies copyright dialog foot gdpr menu modal "
    "navigation notice recommended related respond share sharing social sponsor".split()
)
# Words that mark a header as part of the article, e.g. `entry-header`.
_ARTICLE_WORDS = frozenset("article content entry post story".split())
# Modifier classes describe a layout, topic or state rather than the element itself.
_MODIFIER_CLASS = re.compile(
    r"^(?:category|has|layout|no|tag|with)-|-(?:closed|disabled|enabled|open)$", re.I
)
_HEADING_WORD = re.compile(r"[^\W\d]+")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|<!--.*?(?:-->|\Z)|<[!?][^>]*+>?""",
    re.S,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}


@dataclass(eq=False)
class TagPath:
    """A root-to-leaf path of block elements and their classes, with its prior `odds` of being content.

    Identical paths within a page share one instance, except that each `article` element starts a new subtree.
    """

    tag: str = ""
    parent: "TagPath | None" = None
    depth: int = 0
    odds: float = 1.0
    article: "TagPath | None" = None
    in_main: bool = False
    children: dict[tuple, "TagPath"] = field(default_factory=dict)

    def child(self, tag: str, attributes: str) -> "TagPath":
        """Get or create the path for a child element."""
        classes, names, is_hidden = _parse_attributes(tag, attributes)
        odds = (
            DECLARED
            if is_hidden or tag in _BOILERPLATE_TAGS
            else self._odds_by_name(tag, names)
        )
        key = tag, classes, odds
        if key not in self.children or tag == "article":
            # Ancestors of `main` are layout wrappers regardless of their names, so their odds are not inherited.
            odds = (
                (DECLARED if is_hidden else 1.0) if tag == "main" else self.odds * odds
            )
            path = TagPath(
                tag,
                self,
                self.depth + 1,
                odds,
                self.article,
                self.in_main or tag == "main",
            )
            if tag == "article":
                path.article = path
            self.children[key] = path
        return self.children[key]

    def _odds_by_name(self, tag: str, names: list[list[str]]) -> float:
        """Return the odds multiplier for a child element, based on its tag and its class, id and role names.

        A nested article is treated as a user comment, and a header outside any article as the site header.
        Some sites wrap the whole page in a form or add a sidebar class to the content, so these are only weak signals.
        """
        words = {word for name in names for word in name}
        if self.article and tag in ("article", "form"):
            return NAMED
        if (
            not (self.article or self.in_main)
            and "header" in (tag, *words)
            and _ARTICLE_WORDS.isdisjoint(words)
        ):
            return NAMED
        if not _BOILERPLATE_WORDS.isdisjoint(words) or any(
            name[-1] in _AMBIGUOUS_BOILERPLATE_WORDS for name in names
        ):
            return (
                HINTED
                if any(_ARTICLE_WORDS.issuperset(name) for name in names)
                else NAMED
            )
        # Sections are exempt because their names are usually generated from their headings.
        return (
            HINTED
            if tag == "form"
            or tag != "section"
            and not _AMBIGUOUS_BOILERPLATE_WORDS.isdisjoint(words)
            else 1.0
        )


@dataclass(eq=False, frozen=True, slots=True)
class Element:
    """An element on a tag path. A comments section is one synthetic element that stores its `heading` tag."""

    path: TagPath
    parent: "Element | None" = None
    heading: str = ""


@dataclass(frozen=True)
class Block:
    """A text block with entities decoded and whitespace collapsed. `linked` counts the characters inside links."""

    element: Element
    text: str
    linked: int

    @property
    def path(self) -> TagPath:
        return self.element.path


def iter_text_blocks(html: str) -> Iterator[Block]:
    """Yield a page's non-empty text blocks in order, skipping scripts, styles, comments, controls and the title."""
    stack = _OpenElements()
    fragments, link_chars, in_link = [], 0, False
    for text, is_end, tag, attributes in _tokenize(html):
        element = stack.innermost
        if text and not stack.muted:
            fragments.append(unescape(text))
            link_chars += len(fragments[-1].strip()) if in_link else 0
        if tag == "a" or is_end and tag in ("p", "li", "td", "nav"):
            in_link = not is_end and "href" in attributes.lower()

        if not tag or (stack.end(tag) if is_end else stack.start(tag, attributes)):
            block_text = " ".join("".join(fragments).split())
            if (
                is_end
                and tag == element.path.tag
                and _is_comments_heading(tag, block_text)
            ):
                stack.start_comments(tag)
            elif block_text:
                yield Block(element, block_text, min(link_chars, len(block_text)))
            fragments, link_chars = [], 0


def _is_comments_heading(tag: str, text: str) -> bool:
    """Return whether a block is a subheading such as "12 Comments" or "Leave a reply"."""
    words = (
        _HEADING_WORD.findall(text.lower())
        if tag in HEADING_TAGS and tag != "h1"
        else []
    )
    return 0 < len(words) <= 3 and words[-1] in _COMMENT_WORDS


class _OpenElements:
    """Stack of open elements: the `innermost` block and the `muted` elements inside it, whose text is skipped.

    Controls and hidden or boilerplate inline elements are skipped without splitting the surrounding sentence.
    `start` and `end` return whether the tag ends the current text block.
    """

    def __init__(self):
        self.innermost = Element(TagPath())
        self.muted: list[str] = []
        self._counts = Counter()

    def start(self, tag: str, attributes: str) -> bool:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return False
        is_inline = tag in _INLINE_TAGS or tag in _CONTROL_TAGS
        if tag in _BREAK_TAGS or _is_self_closing(attributes):
            return not is_inline and not self.muted
        if not is_inline and not (
            self.muted and any(self._counts[control] for control in _CONTROL_TAGS)
        ):
            while self._is_ended_by(tag):
                self._leave()

        if (
            self.muted
            or tag in _CONTROL_TAGS
            or is_inline
            and self._is_aside(tag, attributes)
        ):
            self.muted.append(tag)
        elif is_inline:
            return False
        else:
            self.innermost = Element(
                self.innermost.path.child(tag, attributes), self.innermost
            )
        self._counts[tag] += 1
        return not self.muted

    def start_comments(self, heading_tag: str) -> None:
        """Open a comments section, which ends with its parent or at the next heading of equal or higher rank."""
        self.innermost = Element(
            self.innermost.path.child("", "class=comments"), self.innermost, heading_tag
        )

    def end(self, tag: str) -> bool:
        previous = self.innermost
        while self._counts[tag] and self._leave() != tag:
            pass
        # Browsers ignore unmatched end tags, except for `</p>` and `</br>`.
        return self.innermost is not previous or tag in ("p", "br") and not self.muted

    def _is_ended_by(self, tag: str) -> bool:
        open_tag = self.innermost.path.tag
        return (
            open_tag == "p"
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            or tag in HEADING_TAGS
            and tag <= self.innermost.heading
        )

    def _is_aside(self, tag: str, attributes: str) -> bool:
        """Return whether an inline element is hidden or has a name made up entirely of boilerplate words.

        Names are ignored inside `pre`, where classes such as `comment` are used for syntax highlighting.
        """
        _, names, is_hidden = _parse_attributes(tag, attributes)
        is_boilerplate = any(
            all(
                word in _BOILERPLATE_WORDS or word in _AMBIGUOUS_BOILERPLATE_WORDS
                for word in name
            )
            for name in names
        )
        return is_hidden or is_boilerplate and not self._counts["pre"]

    def _leave(self) -> str:
        if self.muted:
            closed_tag = self.muted.pop()
        else:
            closed_tag, self.innermost = self.innermost.path.tag, self.innermost.parent
        self._counts[closed_tag] -= 1
        return closed_tag


def _tokenize(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is_end, tag, attributes) for each tag, then the trailing text with an empty tag."""
    position, text = 0, ""
    while match := _MARKUP.search(html, position):
        text += html[position : match.start()]
        position = match.end()
        if match[2]:
            tag = match[2].lower()
            if tag not in _END_TAG_PATTERNS:
                yield text, bool(match[1]), tag, match[3]
                text = ""
            elif not match[1] and not _is_self_closing(match[3]):
                position = _END_TAG_PATTERNS[tag].search(html, position).end()
    yield text + html[position:], False, "", ""


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends with a slash that is not part of an unquoted value such as `href=/shop/`."""
    return attributes.endswith("/") and not attributes[-2:-1].strip().strip("\"'")


def _parse_attributes(tag: str, attributes: str) -> tuple[str, list[list[str]], bool]:
    """Return an element's classes without digits, the words of each class, id and role, and whether it is hidden."""
    if not attributes:
        return "", [], False
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore the id of headings and inline elements, since it is an anchor generated from their text.
    name_attributes = (
        ("class", "role")
        if tag in HEADING_TAGS or tag in _INLINE_TAGS
        else ("class", "id", "role")
    )
    names = " ".join(values.get(attribute, "") for attribute in name_attributes).split()
    words = [
        [word.lower() for word in _NAME_WORD.findall(name)]
        for name in names
        if not _MODIFIER_CLASS.search(name)
    ]
    style = values.get("style", "").lower().replace(" ", "")
    is_hidden_by_style = "display:none" in style or "visibility:hidden" in style
    is_hidden = (
        is_hidden_by_style or "hidden" in values or values.get("aria-hidden") == "true"
    )
    return (
        re.sub(r"\d+", "", values.get("class", "").lower()),
        list(filter(None, words)),
        is_hidden,
    )
