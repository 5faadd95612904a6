"""Site wrappers as union-free regular expressions (Crescenzi, Mecca and Merialdo, 2001).

A wrapper is a nested sequence of elements and text slots, in which groups may be optional or
repeated, but there is no alternation. A single page is a wrapper that matches itself. Aligning it
with another generalises it: slots whose texts differ become variable, elements present on only one
side become optional, and consecutive occurrences of a sequence become a repeated group.

Malformed pages can nest thousands of elements deep, so this module avoids recursion.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from lineflow.llm.markup import HEADING_TAGS, TextBlock

SLOT_LABEL = "#text"
VARIABLE_DIGEST = 0

# Body text elements. They can appear in any order, so a consecutive run is treated as one group.
PROSE_TAGS = HEADING_TAGS | {
    SLOT_LABEL,
    "blockquote",
    "dl",
    "figure",
    "ol",
    "p",
    "pre",
    "ul",
}
# Without a class attribute, these tags carry no information about their content.
GENERIC_TAGS = frozenset({"div", "table", "td", "tr"})
_MAX_GROUP_LENGTH = 4


@dataclass(eq=False)
class Term:
    """A node of a wrapper tree: an element with its children in ``parts``, or a text slot.

    A repeated group is a run of ``repeated`` terms, of which all but the first are ``joined``.
    ``pages`` counts the pages that contain the term. A slot also sums their total (``chars``) and
    link (``linked``) character counts, and keeps a ``digest`` of their text until two of them
    differ. While a single page is parsed, ``blocks`` holds the indices of a slot's text blocks.
    """

    label: str
    optional: bool = False
    repeated: bool = False
    joined: bool = False
    pages: int = 0
    chars: int = 0
    linked: int = 0
    digest: int = VARIABLE_DIGEST
    parts: list["Term"] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)

    @property
    def tag(self) -> str:
        return self.label.partition(" ")[0]

    def walk(self) -> list["Term"]:
        """Return this term and all its descendants in breadth-first order."""
        terms = [self]
        for term in terms:
            terms.extend(term.parts)
        return terms

    def slots(self) -> list["Term"]:
        """Return the text slots, in an order that is stable across pages with the same structure."""
        return [term for term in self.walk() if term.label == SLOT_LABEL]

    def to_json(self) -> str:
        def serialise_term(term: Term) -> list:
            flags = (int(flag) for flag in (term.optional, term.repeated, term.joined))
            stats = term.pages, term.chars, term.linked, term.digest
            return [term.label, *flags, *stats, len(term.parts)]

        return json.dumps(
            [serialise_term(term) for term in self.walk()], separators=(",", ":")
        )

    @staticmethod
    def from_json(text: str) -> "Term":
        records = json.loads(text)
        terms = [Term(*record[:-1]) for record in records]
        start = 1
        for term, (*_, num_children) in zip(terms, records):
            term.parts, start = (
                terms[start : start + num_children],
                start + num_children,
            )
        return terms[0]

    def __str__(self) -> str:
        """Render the term's content as an expression, such as ``(<li>#variable</li>)+``."""
        rendered = {
            slot: "#variable" if slot.digest == VARIABLE_DIGEST else "#fixed"
            for slot in self.slots()
        }
        for term in reversed(self.walk()):
            groups: list[tuple[bool, list[str]]] = []
            for child in term.parts:
                text = rendered.pop(child)
                text = (
                    text
                    if child.label == SLOT_LABEL
                    else f"<{child.label}>{text}</{child.tag}>"
                )
                if not (child.joined and groups and groups[-1][0]):
                    groups.append((child.repeated, []))
                groups[-1][1].append(f"({text})?" if child.optional else text)
            group_exprs = (
                f"({''.join(items)})+" if is_repeated else "".join(items)
                for is_repeated, items in groups
            )
            rendered.setdefault(term, "".join(group_exprs))
        return rendered[self]


def build_page_wrapper(
    tokens: Iterable[str | TextBlock | None],
) -> tuple[Term, list[TextBlock]]:
    """Return the wrapper of a single page, with repeats collapsed, and the page's text blocks."""
    stack, blocks = [Term("page")], []
    for token in tokens:
        if token is None:
            _collapse_repeats(stack.pop())
        elif isinstance(token, str):
            stack[-1].parts.append(element := Term(token))
            stack.append(element)
        else:
            stack[-1].parts.append(Term(SLOT_LABEL, blocks=[len(blocks)]))
            blocks.append(token)
    _collapse_repeats(stack[0])
    return stack[0], blocks


def generalise(wrapper: Term, sample: Term) -> Term:
    """Generalise ``wrapper`` in place to match everything ``sample`` does. Do not reuse ``sample``."""
    pairs = [(wrapper, sample)]
    for term, other in pairs:
        term.optional |= other.optional
        term.repeated |= other.repeated
        term.joined |= other.joined
        term.pages += other.pages
        term.chars += other.chars
        term.linked += other.linked
        term.blocks += other.blocks
        if term.digest != other.digest:
            term.digest = VARIABLE_DIGEST

        aligned, term.parts = _align_terms(term.parts, other.parts), []
        for left, right in aligned:
            term.parts.append(left or right)
            if left and right:
                pairs.append((left, right))
            else:
                term.parts[-1].optional = True
    return wrapper


def annotate_from_wrapper(wrapper: Term, sample: Term) -> Term:
    """Annotate each term of ``sample`` with the flags and statistics of its matching wrapper term."""
    pairs = [(wrapper, sample)]
    for wrapper_term, term in pairs:
        term.optional |= wrapper_term.optional
        term.repeated |= wrapper_term.repeated
        term.pages, term.chars, term.linked = (
            wrapper_term.pages,
            wrapper_term.chars,
            wrapper_term.linked,
        )
        if term.digest != wrapper_term.digest:
            term.digest = VARIABLE_DIGEST
        pairs += filter(all, _align_terms(wrapper_term.parts, term.parts))
    return sample


def _collapse_repeats(element: Term) -> None:
    """Merge consecutive similar sequences of children into repeated groups."""
    if len(element.parts) < 2:
        return
    children: list[Term] = []
    prose_run: dict[str, Term] = {}
    for term in element.parts:
        if term.label in prose_run:
            generalise(prose_run[term.label], term)
            start = children.index(
                prose_run[term.label], len(children) - len(prose_run)
            )
            _mark_repeated(children[start:], optional=start < len(children) - 1)
            continue
        children.append(term)
        prose_run = prose_run | {term.label: term} if term.label in PROSE_TAGS else {}
        for size in range(1, min(_MAX_GROUP_LENGTH, len(children) // 2) + 1):
            first = children[-2 * size : -size]
            second = children[-size:]
            if all(map(_is_similar, first, second)):
                children[-2 * size :] = map(generalise, first, second)
                _mark_repeated(first, optional=False)
                prose_run = {
                    child.label: child
                    for child in children[len(children) - len(prose_run) :]
                }
                break
    element.parts = children


def _mark_repeated(group: list[Term], optional: bool) -> None:
    for index, term in enumerate(group):
        term.repeated = True
        term.joined |= index > 0
        term.optional |= optional


def _is_similar(one: Term, other: Term) -> bool:
    return one.label == other.label and (
        one.label not in GENERIC_TAGS
        or _get_content_labels(one) == _get_content_labels(other)
    )


def _get_content_labels(term: Term) -> set[str]:
    """Return the labels of a term's children, replacing generic elements with their content."""
    descendants = list(term.parts)
    for node in descendants:
        descendants += node.parts if node.label in GENERIC_TAGS else ()
    return {node.label for node in descendants} - GENERIC_TAGS


def _align_terms(
    left: list[Term], right: list[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Align two sequences in order, maximising structural overlap. Unmatched terms pair with None."""
    labels = [term.label for term in left]
    if labels == [term.label for term in right]:
        if len(set(labels)) == len(labels) or all(map(_is_similar, left, right)):
            yield from zip(left, right)
            return
    i = j = 0
    for next_i, next_j in [*_find_weighted_lcs(left, right), (len(left), len(right))]:
        yield from ((term, None) for term in left[i:next_i])
        yield from ((None, term) for term in right[j:next_j])
        i, j = next_i + 1, next_j + 1
        yield from zip(left[next_i:i], right[next_j:j])


def _find_weighted_lcs(
    left: list[Term], right: list[Term]
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of the maximum-weight common subsequence, skipping unshared labels up front."""
    common_labels = {term.label for term in left} & {term.label for term in right}
    rows, columns = (
        [
            (index, term.label, _get_content_labels(term))
            for index, term in enumerate(side)
            if term.label in common_labels
        ]
        for side in (left, right)
    )

    def match_score(i: int, j: int) -> int:
        (_, left_label, left_content), (_, right_label, right_content) = (
            rows[i],
            columns[j],
        )
        return (
            1 + len(left_content & right_content) if left_label == right_label else -1
        )

    scores = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    for i in reversed(range(len(rows))):
        for j in reversed(range(len(columns))):
            scores[i][j] = max(
                scores[i + 1][j + 1] + match_score(i, j),
                scores[i + 1][j],
                scores[i][j + 1],
            )

    i = j = 0
    while i < len(rows) and j < len(columns):
        if scores[i][j] == scores[i + 1][j + 1] + match_score(i, j):
            yield rows[i][0], columns[j][0]
            i, j = i + 1, j + 1
        elif scores[i][j] == scores[i + 1][j]:
            i += 1
        else:
            j += 1
