"""Parse HTML pages into block elements and text blocks, tolerating malformed markup as a browser does."""

import html
import re

# Maps each element role to the keywords that indicate it in a tag name or an id, class or role attribute.
ROLE_WORDS = {
    "content": "article main content entry post story",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar",
    "header": "header masthead",
    "footer": "footer contentinfo copyright colophon",
    "sidebar": "aside sidebar complementary widget related recommended trending popular",
    "advert": "ad ads advert advertisement advertising sponsor sponsored promo banner",
    "notice": "dialog cookie cookies consent gdpr notice alert popup modal disclaimer",
    "form": "form newsletter subscribe signup login search",
    "comments": "comment comments reply replies discussion",
    "extras": "share sharing social byline tags",
}
ROLES = {role: 1 << bit for bit, role in enumerate(ROLE_WORDS)}
_ROLE_OF_WORD = {
    word: ROLES[role] for role, words in ROLE_WORDS.items() for word in words.split()
}

# Block-level tags, grouped by shape (structural category).
SHAPE_TAGS = {
    "container": "div section header footer nav aside form fieldset figure details dialog center address hgroup",
    "landmark": "article main",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p pre blockquote figcaption summary caption legend",
    "list": "ul ol dl menu li dt dd",
    "table": "table thead tbody tfoot tr td th",
}
SHAPES = {shape: shape_id for shape_id, shape in enumerate(SHAPE_TAGS)}
_SHAPE_OF_TAG = {
    tag: SHAPES[shape] for shape, tags in SHAPE_TAGS.items() for tag in tags.split()
}

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set("template svg select button object canvas audio video".split())
_RAW_TEXT_TAGS = "script style title textarea noscript iframe".split()
_RAW_TEXT_END = {tag: re.compile(rf"</{tag}\b|\Z", re.I) for tag in _RAW_TEXT_TAGS}

# Matches a comment, a declaration or a tag. For tags, captures the end-tag slash, name and attributes.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?|"""
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Truncate long numeric references: int() rejects thousands of digits, and eight already exceed the Unicode range.
_LONG_NUMERIC_CHARREF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class DomForest:
    """DOM nodes of multiple pages in document order, so the subtree of node ``i`` is ``range(i, ends[i])``.

    Each page has its own root. Text blocks are leaves and inherit the shape of their parent element.
    """

    def __init__(self, pages: list[str]):
        self.roots: list[int] = []
        self.texts: list[str] = []
        self.ends: list[int] = []
        # Per node: parent (itself for a root), depth, shape, roles, link text length and tag count.
        self.facts: list[tuple[int, ...]] = []
        for page in pages:
            self._read(page)

    def _read(self, page: str) -> None:
        self.roots.append(len(self.facts))
        # Stack of open elements: tag, node (None if hidden) and whether it is inside a content element.
        self._open: list[tuple[str, int | None, bool]] = []
        self._open_tags: dict[str, int] = {}
        self._pieces: list[str] = []
        self._linked = self._tags = self._in_link = 0
        self._push("", self._add(len(self.facts), SHAPES["container"]), False)
        position = 0
        while markup := _MARKUP.search(page, position):
            self._text(page[position : markup.start()])
            position, (is_end_tag, tag, attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_END and not attributes.endswith("/"):
                position = _RAW_TEXT_END[tag].search(page, position).start()
            elif tag:
                self._start(tag, attributes)
        self._text(page[position:])
        self._end("")

    def _add(self, parent: int, shape: int, roles: int = 0, text: str = "") -> int:
        link_length = min(self._linked, len(text))
        tag_count = self._tags + (not text)
        self.facts.append(
            (parent, len(self._open), shape, roles, link_length, tag_count)
        )
        self.texts.append(text)
        self.ends.append(len(self.facts))
        return len(self.facts) - 1

    def _text(self, raw_text: str) -> None:
        if raw_text and self._open[-1][1] is not None:
            self._pieces.append(
                html.unescape(_LONG_NUMERIC_CHARREF.sub(r"&#\1", raw_text))
            )
            self._linked += len(self._pieces[-1]) * self._in_link

    def _end_block(self) -> None:
        node = self._open[-1][1]
        if node is not None:
            if text := " ".join("".join(self._pieces).split()):
                self._add(node, self.facts[node][2], text=text)
            self._pieces, self._linked, self._tags = [], 0, 0

    def _start(self, tag: str, attributes: str) -> None:
        roles, is_hidden = _parse_attributes(attributes)
        # Treat a custom element, such as <site-footer>, as a container if its name implies a role.
        shape = _SHAPE_OF_TAG.get(
            tag, SHAPES["container"] if "-" in tag and _infer_roles(tag) else None
        )
        if shape is not None or tag in ("br", "hr"):
            while tag != "br" and (
                self._open[-1][0] == "p"
                or self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._end(self._open[-1][0])
            self._end_block()
        _, parent, in_content = self._open[-1]
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (tag not in _SHAPE_OF_TAG and attributes.endswith("/"))
        ):
            self._tags += 1
        elif parent is None or is_hidden or tag in _IGNORED_TAGS:
            self._push(tag, None, in_content)
        elif shape is not None:
            # Drop the header role inside an article, where a header holds the article's own title.
            roles = (roles | _infer_roles(tag)) & ~(ROLES["header"] * in_content)
            self._push(
                tag,
                self._add(parent, shape, roles),
                in_content or bool(roles & ROLES["content"]),
            )
        else:
            self._tags += 1
            self._in_link |= tag == "a" and "href" in attributes.lower()

    def _push(self, tag: str, node: int | None, in_content: bool) -> None:
        self._open.append((tag, node, in_content))
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        self._in_link &= tag != "a" and tag not in _SHAPE_OF_TAG
        closed_tag = None
        while closed_tag != tag and self._open_tags.get(tag):
            self._end_block()
            closed_tag, node, _ = self._open.pop()
            self._open_tags[closed_tag] -= 1
            if node is not None:
                self.ends[node] = len(self.facts)


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the role bitmask inferred from an element's attributes, and whether the element is hidden."""
    roles, is_hidden = 0, False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("id", "class", "role"):
            roles |= _infer_roles(value)
        is_hidden = (
            is_hidden
            or name == "hidden"
            or (name == "style" and bool(_INVISIBLE_STYLE.search(value)))
        )
    return roles, is_hidden


def _infer_roles(name: str) -> int:
    roles = 0
    for word in _NAME_WORD.findall(name):
        roles |= _ROLE_OF_WORD.get(word.lower(), 0)
    return roles
