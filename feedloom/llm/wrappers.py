"""Wrapper induction: infer a union-free regular expression that describes a site's pages.

Each page yields an initial wrapper. Aligning two wrappers produces one that matches the pages of
both, as in Crescenzi, Mecca and Merialdo, "RoadRunner" (2001): mismatched texts become slots, and
blocks present on only one side become repeated groups where possible, or optional terms otherwise.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import xxhash

from feedloom.llm.html_tree import HEADING_TAGS, TEXT, Block

REPEAT = "+"

# These labels are inherently repeatable, so they are grouped without requiring a mismatch.
_TEXT_FLOW_LABELS = {TEXT, "dd", "dt", "li", "p", "tr", *HEADING_TAGS}

# Longer sibling lists collapse into one repeated group to bound the cost of alignment.
_MAX_SIBLINGS = 48

# The least frequent terms beyond this limit are pruned. Their blocks are classified independently.
_MAX_TERMS = 2000


@dataclass(slots=True, eq=False)
class Term:
    """A wrapper node: an element, a text slot or a repeated group.

    Attributes:
        label: The label of the blocks it matches, or ``REPEAT``.
        children: Ordered child terms. A group's children have distinct labels and are not groups.
        optional: Whether the term is missing from its position on at least one page.
        pages: The number of pages containing the term.
        plain: The slot's total number of non-link characters across those pages.
        linked: The slot's total number of link characters across those pages.
        constants: Hashes of the texts that appear in the slot on all of those pages.
    """

    label: str
    children: list["Term"] = field(default_factory=list)
    optional: bool = False
    pages: int = 1
    plain: int = 0
    linked: int = 0
    constants: set[int] = field(default_factory=set)

    @classmethod
    def of(cls, block: Block) -> "Term":
        """Build a wrapper from a single page or block."""
        if block.tag == TEXT:
            plain_chars = len(block.text) - block.linked
            constants = {_fingerprint(block.text)}
            return cls(
                TEXT, plain=plain_chars, linked=block.linked, constants=constants
            )
        return cls(
            block.label, _collapse_repeats([cls.of(child) for child in block.children])
        )

    @classmethod
    def from_json(cls, text: str) -> "Term":
        """Deserialize a wrapper written by ``to_json``."""

        def from_list(label: str, children: list, *stats) -> Term:
            return cls(
                label,
                [from_list(*child) for child in children],
                *stats[:-1],
                set(stats[-1]),
            )

        return from_list(*json.loads(text))

    def to_json(self) -> str:
        """Serialize the wrapper as nested JSON arrays."""

        def to_list(term: Term) -> list:
            stats = (
                term.optional,
                term.pages,
                term.plain,
                term.linked,
                sorted(term.constants),
            )
            return [term.label, [to_list(child) for child in term.children], *stats]

        return json.dumps(to_list(self), separators=(",", ":"))

    def __str__(self) -> str:
        inner = " ".join(map(str, self.children))
        if self.label == REPEAT:
            return f"({inner}){'*' if self.optional else '+'}"
        return (f"{self.label}[{inner}]" if inner else self.label) + "?" * self.optional

    def members(self) -> list["Term"]:
        """Return the children of a repeated group, or ``[self]`` for any other term."""
        return self.children if self.label == REPEAT else [self]

    def always_holds(self, text: str) -> bool:
        """Return whether this slot contained ``text`` on every page where the slot appeared."""
        return bool(self.constants) and _fingerprint(text) in self.constants

    def generalize(self, other: "Term", same_pages: bool = False) -> None:
        """Merge a term with the same label into this one in place. Do not reuse ``other`` afterward.

        Set ``same_pages`` when both terms occur on the same pages rather than on different ones.
        """
        if self.label == REPEAT:
            self.children = _merge_by_label(self.children + other.children, same_pages)
        elif self.label != TEXT:
            pairs = _align_terms(self.children, other.children)
            self.children = _collapse_repeats(
                [_merge_aligned_terms(*pair, same_pages) for pair in pairs]
            )
        self.optional |= other.optional
        self.plain += other.plain
        self.linked += other.linked
        if not same_pages:
            self.pages += other.pages
            self.constants &= other.constants
        elif other.pages > self.pages:
            self.pages, self.constants = other.pages, other.constants
        elif other.pages == self.pages:
            self.constants |= other.constants

    def forget_rarest(self) -> None:
        """Prune the least frequent terms to bound the wrapper's size, even for dissimilar pages."""
        page_counts = sorted((term.pages for term in self._walk()), reverse=True)
        if len(page_counts) > _MAX_TERMS:
            for term in reversed(list(self._walk())):
                frequent = (
                    child
                    for child in term.children
                    if child.pages > page_counts[_MAX_TERMS]
                )
                term.children = [child for child in frequent if child.members()]

    def _walk(self) -> Iterator["Term"]:
        yield self
        for child in self.children:
            yield from child._walk()


def _fingerprint(text: str) -> int:
    return xxhash.xxh32_intdigest(text.encode())


def _get_labels(term: Term) -> set[str]:
    return {member.label for member in term.members()}


def _align_terms(
    left: list[Term], right: list[Term]
) -> Iterable[tuple[Term | None, Term | None]]:
    """Align terms that share a label by longest common subsequence, pairing the rest with None."""
    left_labels = [*map(_get_labels, left)]
    right_labels = [*map(_get_labels, right)]
    if left_labels == right_labels:
        return zip(left, right)
    lcs = [[0] * (len(right_labels) + 1) for _ in range(len(left_labels) + 1)]
    for i in reversed(range(len(left_labels))):
        for j in reversed(range(len(right_labels))):
            match_length = (
                lcs[i + 1][j + 1] + 1 if left_labels[i] & right_labels[j] else 0
            )
            lcs[i][j] = max(match_length, lcs[i + 1][j], lcs[i][j + 1])
    pairs, i, j = [], 0, 0
    while i < len(left_labels) and j < len(right_labels):
        take_left = (
            bool(left_labels[i] & right_labels[j]) or lcs[i + 1][j] >= lcs[i][j + 1]
        )
        take_right = bool(left_labels[i] & right_labels[j]) or not take_left
        pairs.append((left[i] if take_left else None, right[j] if take_right else None))
        i, j = i + take_left, j + take_right
    return pairs + [(term, None) for term in left[i:] + right[j:]]


def _merge_aligned_terms(
    left: Term | None, right: Term | None, same_pages: bool
) -> Term:
    if left is None or right is None:
        unmatched = left or right
        unmatched.optional = True
        return unmatched
    if REPEAT in (left.label, right.label):
        left, right = (
            Term(REPEAT, t.members(), t.optional, t.pages) for t in (left, right)
        )
    left.generalize(right, same_pages)
    return left


def _collapse_repeats(siblings: list[Term]) -> list[Term]:
    """Group the terms from one occurrence of a label through the next, if their count can vary."""
    if len(siblings) < 2:
        return siblings
    collapsed: list[Term] = []
    for index, term in enumerate(siblings):
        collapsed.append(term)
        for start in reversed(range(len(collapsed) - 1)):
            span = collapsed[start:]
            if shared_labels := _get_labels(span[0]) & _get_labels(span[-1]):
                count_varies = all(t.optional for t in span[1:]) or all(
                    t.optional for t in span[:-1]
                )
                if not count_varies and shared_labels.isdisjoint(_TEXT_FLOW_LABELS):
                    break
                collapsed[start:] = [_build_repeat_term(span)]
        if len(collapsed) > _MAX_SIBLINGS:
            return [_build_repeat_term(collapsed + siblings[index + 1 :])]
    return collapsed


def _build_repeat_term(terms: list[Term]) -> Term:
    optional = all(term.optional for term in terms)
    page_count = max(term.pages for term in terms)
    members = _merge_by_label(
        [member for term in terms for member in term.members()], same_pages=True
    )
    return Term(REPEAT, members, optional, page_count)


def _merge_by_label(members: list[Term], same_pages: bool) -> list[Term]:
    """Merge members by label. If several remain, mark all optional: ``(a? b?)+`` avoids a union."""
    merged: dict[str, Term] = {}
    for term in members:
        if merged.setdefault(term.label, term) is not term:
            merged[term.label].generalize(term, same_pages)
    for term in merged.values():
        term.optional = len(merged) > 1
    return list(merged.values())
