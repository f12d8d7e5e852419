"""Parse possibly malformed HTML into a tree of blocks and text nodes."""

import html
import re
from dataclasses import dataclass, field
from functools import lru_cache

TEXT = "#text"

# Element categories, based on the HTML standard.
_NON_RENDERED_TAGS_PATTERN = "iframe|noscript|script|style|svg|template|textarea|title"
_DOCUMENT_TAGS = {"base", "body", "head", "html", "link", "meta"}
_VOID_TAGS = {
    "area",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "param",
    "source",
    "track",
    "wbr",
}
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Open elements that each start tag implicitly closes, in addition to ``p``.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "option": {"option"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header label menu nav select".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer header masthead menu modal"
    " nav navbar navigation newsletter notice pager pagination popup promo related replies share"
    " sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
MAIN_TAGS = {"article", "main"}

# Names such as ``has-sidebar`` or ``tag-cookies`` describe an element's properties, not its role.
_PROPERTY_NAME = re.compile(
    r"(?:has|no|with|without|tag|category)[-_].*|.*[-_](?:allowed|closed|disabled|enabled)"
    r"|comments[-_]open"
)

# Elements nested deeper than this still split text nodes, but do not create blocks.
_MAX_DEPTH = 64

# Every alternative can terminate at the end of the input, so nothing is scanned twice.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
        | ({_NON_RENDERED_TAGS_PATTERN})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
        | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NAME_PART = re.compile(r"(?<![A-Za-z0-9])([A-Za-z]++)[0-9]*+(?![A-Za-z])")


@dataclass(slots=True, eq=False)
class Block:
    """A block-level element, or a text node between such elements.

    Attributes:
        tag: Tag name, or ``TEXT`` for a text node.
        label: Signature shared across pages of one template: the tag and the first class or id.
        is_furniture: Whether the markup identifies this block as boilerplate.
        children: Child blocks.
        text: Text content, with character references decoded and whitespace collapsed.
        linked: Number of text characters inside links.
    """

    tag: str
    label: str
    is_furniture: bool = False
    children: list["Block"] = field(default_factory=list)
    text: str = ""
    linked: int = 0


def parse(page: str) -> Block:
    """Parse an HTML page into a block tree in linear time."""
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            builder.add_text(page[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(page[position:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [Block("page", "page")]
        self._tags = [""]
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = False

    def add_text(self, raw_text: str) -> None:
        try:
            text = html.unescape(raw_text)
        except ValueError:
            # A numeric character reference exceeded Python's digit limit for int conversion.
            text = html.unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", raw_text))
        self._pieces.append(text)
        if self._in_link:
            self._linked += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._pieces.append(" ")
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in _VOID_TAGS:
            if tag not in _INLINE_TAGS:
                self._end_text()
        elif tag not in _DOCUMENT_TAGS:
            in_main = not MAIN_TAGS.isdisjoint(self._tags)
            label, is_boilerplate = _classify_element(tag, attributes, in_main)
            # Per the HTML standard, a nested article is a comment or related content.
            is_boilerplate |= tag == "article" and tag in self._tags
            if tag not in _INLINE_TAGS:
                self._end_text()
                while self._tags[-1] == "p" or self._tags[-1] in _IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    self._end_block()
                self._begin_block(Block(tag, label, is_boilerplate))
            elif is_boilerplate and "pre" not in self._tags or tag in self._tags:
                self._end_text()
                self._begin_block(Block(tag, label, is_boilerplate))

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in self._tags:
            self._end_text()
            while self._end_block() != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self._end_text()

    def finish(self) -> Block:
        self._end_text()
        while len(self._open) > 1:
            self._end_block()
        return self._open[0]

    def _begin_block(self, block: Block) -> None:
        if len(self._open) < _MAX_DEPTH:
            self._open.append(block)
            self._tags.append(block.tag)

    def _end_block(self) -> str:
        """Close the innermost open block and return its tag.

        Blocks without text are dropped. An unnamed ``div`` is labelled by its first child's tag.
        """
        block = self._open.pop()
        if block.children:
            if block.label == "div":
                block.label = f"div>{block.children[0].tag}"
            self._open[-1].children.append(block)
        self._in_link = False
        return self._tags.pop()

    def _end_text(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block = Block(TEXT, TEXT, text=text, linked=min(self._linked, len(text)))
            self._open[-1].children.append(block)
        self._pieces, self._linked = [], 0


@lru_cache(4096)
def _classify_element(tag: str, attributes: str, in_main: bool) -> tuple[str, bool]:
    """Return an element's label and boilerplate flag. Headers in the main content are exempt."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    role_names = " ".join(
        name for name in names.split() if not _PROPERTY_NAME.fullmatch(name)
    )
    words = {
        word.lower()
        for word in _NAME_WORD.findall(" ".join(_NAME_PART.findall(role_names)))
    }
    markers = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    first_name = "".join(re.sub("[0-9]+", "", names).split()[:1])
    label = f"{tag}.{first_name}" if first_name else tag
    return label, is_hidden or bool(markers - {"header"} if in_main else markers)
