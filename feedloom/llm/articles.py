"""Extract a page's article text using its site's wrapper (the learned page template)."""

from collections import Counter, defaultdict
from collections.abc import Iterator

from feedloom.llm.html_tree import HEADING_TAGS, MAIN_TAGS, TEXT, Block
from feedloom.llm.wrappers import Term

# Tags used for page layout rather than article content.
_LAYOUT_TAGS = {
    *MAIN_TAGS,
    "center",
    "div",
    "form",
    "section",
    "table",
    "tbody",
    "td",
    "tr",
}

# Weight multipliers for text that is identical on every page, text in repeated records such as
# comments, and text marked up as the page's main content.
_CONSTANT_WEIGHT = 0.05
_RECORD_WEIGHT = 0.25
_MAIN_WEIGHT = 4.0

# The search descends into a block that has at least this fraction of its parent's weight.
_DOMINANT_SHARE = 0.6

# A slot with at least this link density (fraction of characters in links) is treated as a menu.
_MENU_SHARE = 0.6

# Text within an article counts as boilerplate only if it is constant over at least this many pages.
_MIN_PAGES_FOR_CONSTANT = 4


def extract_article_text(page: Block, wrapper: Term) -> str:
    """Return the article's text nodes in document order, joined by single spaces.

    The article is the region whose wrapper slots contain the most text that varies across pages,
    so it is found even on a page where it is shorter than the surrounding content.
    """
    return " ".join(block.text for block in _ArticleExtractor(page, wrapper).article())


class _ArticleExtractor:
    def __init__(self, page: Block, wrapper: Term) -> None:
        self._page = page
        self._slots: dict[Block, Term] = {}
        self._match(page, wrapper)
        self._uses = Counter(self._slots.values())
        self._plain = _count_non_link_chars(page)
        self._weights: dict[Block, float] = {}
        self._weigh(page)

    def article(self) -> list[Block]:
        parent = region = self._page
        while child := self._dominant_child(region):
            parent, region = region, child
        if region is parent or any(self._headlines(region)):
            text_nodes = list(self._texts(region))
        else:
            text_nodes = list(self._texts_around(region, parent.children))

        content = [
            node
            for node in text_nodes
            if not self._is_constant(node, _MIN_PAGES_FOR_CONSTANT)
        ]
        # If most of the text appears on every page, the pages are duplicates of one article.
        is_mostly_content = 2 * sum(len(t.text) for t in content) > sum(
            len(t.text) for t in text_nodes
        )
        return content if is_mostly_content else text_nodes

    def _texts_around(self, body: Block, siblings: list[Block]) -> Iterator[Block]:
        """Yield text nodes from the headline through the body, plus siblings that continue it."""
        body_index = start = siblings.index(body)
        candidates = [
            (i, self._headline_in(block))
            for i, block in enumerate(siblings[:body_index])
        ]
        if candidates := [(i, headline) for i, headline in candidates if headline]:
            i, headline = min(reversed(candidates), key=lambda pair: pair[1].tag)
            start = i + 1
            yield from (
                node
                for node in _iter_text_nodes(headline)
                if not self._is_constant(node, 2)
            )
        for i, block in enumerate(siblings):
            is_continuation = _is_same_container_type(block, body) and (
                i > body_index or not candidates
            )
            if block in self._weights and (start <= i <= body_index or is_continuation):
                yield from self._texts(block)

    def _headline_in(self, block: Block) -> Block | None:
        """Find the block's headline. In a page header it must vary, to rule out the site name."""
        if block in self._weights:
            return (
                block
                if block.tag in HEADING_TAGS
                else [None, *self._headlines(block)][-1]
            )
        for node in _walk(block) if "header" in block.label.lower() else ():
            if node.tag == "h1" and all(map(self._varies, _iter_text_nodes(node))):
                return node
        return None

    def _match(self, block: Block, term: Term | None) -> None:
        """Match siblings to same-label terms in order, reusing the last term for any extras."""
        if block.tag == TEXT:
            self._slots[block] = term or Term.of(block)
            return
        terms_by_label = defaultdict(list)
        for child in term.children if term else ():
            for member in child.members():
                terms_by_label[member.label].append(member)
        for child in block.children:
            terms = terms_by_label[child.label] or [None]
            self._match(child, terms.pop(0) if len(terms) > 1 else terms[0])

    def _weigh(self, block: Block) -> float:
        """Recursively assign weights, skipping blocks that cannot be part of the article."""
        if block.tag == TEXT:
            slot = self._slots[block]
            weight = slot.plain / slot.pages / self._uses[slot]
            weight *= _CONSTANT_WEIGHT if self._is_constant(block, 2) else 1
        elif block.is_furniture and not self._wraps_page(block):
            return 0
        else:
            record_labels = _find_record_labels(block)
            weight = sum(
                self._weigh(child)
                * (_RECORD_WEIGHT if child.label in record_labels else 1)
                for child in block.children
            )
            weight *= _MAIN_WEIGHT if block.tag in MAIN_TAGS else 1
        self._weights[block] = weight
        return weight

    def _wraps_page(self, block: Block) -> bool:
        """Check whether a block named like boilerplate (``has-sidebar``) contains the article."""
        if block.tag not in _LAYOUT_TAGS:
            return False
        tags = {node.tag for node in _walk(block)}
        has_article = "main" in tags or {"h1", "p"} <= tags
        return has_article and 2 * _count_non_link_chars(block) > self._plain

    def _dominant_child(self, block: Block) -> Block | None:
        children = [child for child in block.children if child in self._weights]
        if block.tag == "article" or {"h1", "p"} <= {child.tag for child in children}:
            return None
        record_labels = _find_record_labels(block)
        weights = {
            child: self._weights[child]
            * (_RECORD_WEIGHT if child.label in record_labels else 1)
            for child in children
        }
        best = max(children, key=weights.get, default=None)
        if best is None or best.tag not in _LAYOUT_TAGS or best.label in record_labels:
            return None
        return (
            best if weights[best] >= _DOMINANT_SHARE * sum(weights.values()) else None
        )

    def _texts(self, block: Block, in_headline: bool = False) -> Iterator[Block]:
        if block.tag == TEXT:
            slot = self._slots[block]
            if in_headline or slot.linked < _MENU_SHARE * (slot.linked + slot.plain):
                yield block
        for child in block.children:
            if child in self._weights:
                yield from self._texts(child, in_headline or block.tag == "h1")

    def _headlines(self, block: Block) -> Iterator[Block]:
        return (
            node for node in _walk(block) if node.tag == "h1" and node in self._weights
        )

    def _varies(self, node: Block) -> bool:
        return self._slots[node].pages > 1 and not self._is_constant(node, 2)

    def _is_constant(self, node: Block, min_pages: int) -> bool:
        slot = self._slots[node]
        return slot.pages >= min_pages and slot.always_holds(node.text)


def _walk(block: Block) -> Iterator[Block]:
    stack = [block]
    while stack:
        yield (block := stack.pop())
        stack += reversed(block.children)


def _iter_text_nodes(block: Block) -> Iterator[Block]:
    return (node for node in _walk(block) if node.tag == TEXT)


def _is_same_container_type(block: Block, body: Block) -> bool:
    """Check whether both are sections, or divs with the same name. Unnamed divs are ambiguous."""
    has_same_div_label = block.label == body.label and block.label.startswith("div.")
    return (
        has_same_div_label
        or block.tag == body.tag == "section"
        and not _find_record_labels(block)
    )


def _count_non_link_chars(block: Block) -> int:
    return sum(len(node.text) - node.linked for node in _walk(block))


def _find_record_labels(block: Block) -> set[str]:
    """Return the labels that repeat among children that have multiple children of their own."""
    labels = [child.label for child in block.children if len(child.children) > 1]
    return (
        {label for label, count in Counter(labels).items() if count > 1}
        if labels
        else set()
    )
