"""Find the text slots that hold a page's main content, using statistics from the site's wrapper.

Text that is identical on all pages is template, link text is navigation, and the article is the
region with most of the remaining text. Explicit boilerplate markup, such as ``<nav>`` or
``class="comments"``, is trusted, because comments and ads vary across pages just as articles do. A
keyword within a class name, as in ``related-work``, is a weak signal that variable prose overrides.
"""

import re
from typing import NamedTuple

from lineflow.llm.markup import HEADING_TAGS
from lineflow.llm.wrappers import (
    GENERIC_TAGS,
    PROSE_TAGS,
    SLOT_LABEL,
    VARIABLE_DIGEST,
    Term,
)

# Tags, and keywords in classes, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select template "
    "video".split()
)
_STRONG_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment "
    "comments complementary contentinfo dialog disqus footer masthead menu modal nav navbar "
    "navigation pager pagination popup promo replies reply sidebar signup sponsor sponsored "
    "toolbar topbar widget".split()
)
_BOILERPLATE_KEYWORDS = _STRONG_BOILERPLATE_KEYWORDS | frozenset(
    "consent cookie cookies copyright foot gdpr newsletter notice related share sharing social "
    "subscribe".split()
)
# Class keywords that describe an element's layout rather than its purpose.
_LAYOUT_KEYWORDS = frozenset(
    "area articles bar block body bottom box button buttons container content inner item items "
    "left link links list outer panel posts right section slot stories text thread top unit wrap "
    "wrapper".split()
)
# Classes such as ``has-sidebar`` describe an element's contents or topic, not the element.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|tag|(?:\S*[-_])?(?:has|no|with|without))[-_]\S*"
    r"|(?<!\S)comments?[-_](?:closed|disabled|enabled|open)(?!\S)"
)
# Tags that sites use to wrap an entire page, with any class name.
_CONTAINER_TAGS = frozenset({"div", "form", "section", "table", "td"})
# Tags that may consist of a single link, so link density is checked on their container instead.
_TEXT_ITEM_TAGS = frozenset({"blockquote", "dd", "dt", "li", "p", "td", "th", "tr"})
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Minimum number of pages with identical text for that text to count as template.
MIN_TEMPLATE_PAGES = 3
_MAX_LINK_DENSITY = 0.7
_HEADLINE_BONUS = 4


class _RegionStats(NamedTuple):
    """Text statistics for a node's subtree, with character counts averaged over the site's pages.

    ``variable`` counts text that is neither template nor link text. Of that, ``body`` is the text
    outside headings, and ``prose`` is the text inside prose elements.
    """

    chars: float = 0
    linked: float = 0
    variable: float = 0
    body: float = 0
    prose: float = 0
    titles: int = 0
    headlines: int = 0
    landmarks: int = 0

    @property
    def weight(self) -> float:
        """Content score. Template text only breaks ties, e.g. when all pages are identical."""
        return self.variable + (self.chars - self.linked) / 1000

    @property
    def leads(self) -> bool:
        """Whether the region has a headline and most of its variable text is body text."""
        return self.headlines > 0 and 2 * self.body > self.variable


RegionStatsByTerm = dict[Term, _RegionStats]


def find_article_slots(page: Term) -> set[Term]:
    """Return the article's text slots from a page parsed with its site's wrapper."""
    article_nodes = _find_terms_in_articles(page)
    slots = set()
    stats_by_node = _compute_region_stats(page, article_nodes)
    queue = _find_article_parts(page, stats_by_node)
    for node, parent, skip_template in queue:
        stats = stats_by_node[node]
        is_authored = _is_authored_content(node, parent)
        skip_template &= not is_authored
        allow_links = (
            is_authored
            or node.tag in _TEXT_ITEM_TAGS
            or (node in article_nodes and _is_plain_element(node))
        )
        if node.label == SLOT_LABEL:
            slots.update(() if skip_template and _is_template_text(node) else [node])
        elif node.tag in HEADING_TAGS:
            slots.update(
                descendant
                for descendant in _walk_content(node, stats_by_node)
                if descendant.label == SLOT_LABEL
            )
        elif allow_links or stats.linked <= _MAX_LINK_DENSITY * stats.chars:
            queue += (
                (child, node, skip_template)
                for child in node.parts
                if child in stats_by_node
            )
    return slots


def _find_article_parts(
    page: Term, stats_by_node: RegionStatsByTerm
) -> list[tuple[Term, Term, bool]]:
    """Search the page top-down for the nodes that make up the article.

    Return tuples of the node, the parent to evaluate it against, and whether to skip template text.
    """
    article_parts = []
    queue = [(page, stats_by_node[page].body > 0)]
    for node, skip_template in queue:
        children = [child for child in node.parts if child in stats_by_node]
        containers = [child for child in children if child.tag not in PROSE_TAGS]
        prose_nodes = [child for child in children if child.tag in PROSE_TAGS]
        if landmark_containers := [
            container
            for container in containers
            if stats_by_node[container].landmarks and node.tag != "article"
        ]:
            best = max(
                landmark_containers,
                key=lambda container: stats_by_node[container].weight,
            )
            queue.append((best, stats_by_node[best].body > 0))
            continue
        prose_weight = sum(
            stats_by_node[child].weight
            for child in prose_nodes
            if child.tag not in HEADING_TAGS
        )
        is_body = (
            node.tag == "article"
            or node.repeated
            or 3 * prose_weight >= stats_by_node[node].weight
        )
        if is_body or not containers:
            article_parts += ((child, node, skip_template) for child in children)
            continue
        best = max(
            containers,
            key=lambda container: _score_container(container, stats_by_node[container]),
        )
        for container in containers:
            if container is best or (
                container.label == best.label and container.label not in GENERIC_TAGS
            ):
                queue.append((container, skip_template))
            elif not stats_by_node[best].headlines:
                titles = (
                    descendant
                    for descendant in _walk_content(container, stats_by_node)
                    if descendant.tag == "h1"
                )
                prose_nodes += (
                    title for title in titles if stats_by_node[title].variable
                )
        article_parts += (
            (prose_node, prose_node, skip_template) for prose_node in prose_nodes
        )
    return article_parts


def _walk_content(root: Term, stats_by_node: RegionStatsByTerm) -> list[Term]:
    """Return ``root`` and its descendants in breadth-first order, skipping boilerplate."""
    nodes = [root]
    for node in nodes:
        nodes += (child for child in node.parts if child in stats_by_node)
    return nodes


def _find_terms_in_articles(page: Term) -> set[Term]:
    article_nodes = set()
    for node in page.walk():
        if node in article_nodes or node.tag == "article":
            article_nodes.update(node.parts)
    return article_nodes


def _is_template_text(slot: Term) -> bool:
    return slot.digest != VARIABLE_DIGEST and slot.pages >= MIN_TEMPLATE_PAGES


def _is_plain_element(node: Term) -> bool:
    """Return whether the node is a prose element (quote, list, etc.) or table with no class."""
    return node.label != SLOT_LABEL and (
        node.label in PROSE_TAGS or node.label == "table"
    )


def _is_authored_content(node: Term, parent: Term) -> bool:
    """Return whether the node is a plain element that appears in only some articles.

    If its text is identical in all of them, they are duplicate articles and it is not template.
    """
    return _is_plain_element(node) and bool(node.optional) and node.pages < parent.pages


def _score_container(container: Term, stats: _RegionStats) -> float:
    """Score a container, boosting ``<article>`` elements and those with a headline and body."""
    return stats.weight * (
        _HEADLINE_BONUS if container.tag == "article" or stats.leads else 1
    )


def _compute_region_stats(page: Term, article_nodes: set[Term]) -> RegionStatsByTerm:
    """Compute region statistics for each node in the page that is not itself boilerplate.

    A page container can look like boilerplate, e.g. a page-wide form or ``class="sidebar-left"``.
    It is kept if it supplies the page's missing headline and most of its text.
    """

    def collect_stats(keep_page_containers: bool) -> RegionStatsByTerm:
        stats_by_node = {}
        for node in reversed(page.walk()):
            stats = _aggregate_region_stats(
                node,
                [
                    stats_by_node[child]
                    for child in node.parts
                    if child in stats_by_node
                ],
            )
            is_hidden = "hidden" in node.label.split()[1:]
            is_page_container = (
                keep_page_containers
                and node.tag in _CONTAINER_TAGS
                and stats.leads
                and not is_hidden
            )
            is_boilerplate = is_hidden or _is_boilerplate(
                node, stats, node in article_nodes
            )
            if stats.landmarks or is_page_container or not is_boilerplate:
                stats_by_node[node] = stats
        return stats_by_node

    strict_stats = collect_stats(keep_page_containers=False)
    if strict_stats[page].headlines or strict_stats[page].landmarks:
        return strict_stats
    lenient_stats = collect_stats(keep_page_containers=True)
    return (
        lenient_stats
        if lenient_stats[page].weight > 2 * strict_stats[page].weight
        else strict_stats
    )


def _aggregate_region_stats(
    node: Term, child_stats: list[_RegionStats]
) -> _RegionStats:
    if node.label == SLOT_LABEL:
        chars = node.chars / node.pages
        link_chars = node.linked / node.pages
        variable_chars = 0 if _is_template_text(node) else chars - link_chars
        return _RegionStats(
            chars, link_chars, variable=variable_chars, body=variable_chars
        )
    total = _RegionStats(*map(sum, zip(*child_stats)))
    tag = node.tag
    return total._replace(
        body=0 if tag in HEADING_TAGS else total.body,
        prose=(
            0
            if tag in HEADING_TAGS
            else total.body if tag in _TEXT_ITEM_TAGS | PROSE_TAGS else total.prose
        ),
        titles=total.titles + (tag == "h1"),
        headlines=total.headlines + (tag == "h1" and total.variable > 0),
        landmarks=total.landmarks
        + (tag == "main" or (tag == "article" and total.titles > 0)),
    )


def _is_boilerplate(node: Term, stats: _RegionStats, in_article: bool) -> bool:
    tag, *names = _DESCRIPTIVE_CLASS_PATTERN.sub("", node.label).split(" ")
    tokenized_names = [
        [
            word
            for word in map(str.lower, _WORD_PATTERN.findall(name))
            if word not in _LAYOUT_KEYWORDS
        ]
        for name in names
    ]
    if tag == "header" or any("header" in words for words in tokenized_names):
        if not (in_article or stats.headlines):
            return True
    keyword_matches = [
        words
        for words in tokenized_names
        if not _BOILERPLATE_KEYWORDS.isdisjoint(words)
    ]
    strong_signals = (
        words[-1] in _STRONG_BOILERPLATE_KEYWORDS or _BOILERPLATE_KEYWORDS >= set(words)
        for words in keyword_matches
    )
    is_mostly_prose = stats.prose > stats.linked
    return (
        tag in _BOILERPLATE_TAGS
        or any(strong_signals)
        or (bool(keyword_matches) and not is_mostly_prose)
    )
