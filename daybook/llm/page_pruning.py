"""Select the elements that contain a page's main text, based on node importance scores.

Elements are identified by their index in document order, so parents precede their children.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from daybook.llm.page_tree import (
    ARTICLE_TAGS,
    FURNITURE,
    HEADING_TAGS,
    UNMARKED,
    Element,
)

# Per-style decay factor for the weight of a node's content relative to its presentation.
_ATTENUATION = 0.9
# Fraction of the main text's importance a subtree needs, inside and outside the main container.
_INNER_SHARE, _OUTER_SHARE = 0.25, 0.8
_MIN_IMPORTANCE = 0.05
# At or above this importance, a node's text counts as page-specific rather than site boilerplate.
_UNIQUE_CONTENT_IMPORTANCE = 0.5
# A section consists of duplicates if less than this fraction of a page's unique text varies in it.
_DUPLICATE_RATIO = 0.1
# A form is a page wrapper if it has links or an article and more than this fraction of all text.
_FRAME_RATIO = 0.9
# Prose up to this length may be just a byline, with the article still to follow.
_BYLINE_CHARS = 100


class Importance(NamedTuple):
    """Importance scores of a node. The defaults apply if its site has too few pages to score it."""

    content: float = 1.0
    presentation: float = 0.0
    n_styles: int = 0


def compute_main_text_mask(
    elements: Sequence[Element],
    site_scores: Mapping[int, Importance],
    section_scores: Mapping[int, Importance],
    trust_markup: bool,
) -> list[bool]:
    """Return one flag per element indicating whether its direct text blocks are main text."""
    scores = _resolve_importances(elements, site_scores, section_scores)
    eligible = (
        _find_eligible_elements(elements, scores)
        if trust_markup
        else range(len(elements))
    )
    prose_chars = {i: _count_prose_chars(elements[i]) for i in eligible}
    # The main text is the node with the most weighted prose. Even boilerplate gets a small weight.
    weights = {
        i: chars * (scores[i].content + _MIN_IMPORTANCE)
        for i, chars in prose_chars.items()
    }
    main_idx, main_weight = _find_max_weight_element(elements, weights)
    if not main_weight:
        return [False] * len(elements)

    importance = _composite_importances(elements, scores, prose_chars)
    main_path = _with_ancestors(
        elements,
        (i for i in prose_chars if elements[i].node == elements[main_idx].node),
    )
    retained = {-1}
    inner = {
        elements[main_idx].parent if elements[main_idx].tag in ("p", "li") else main_idx
    }
    mask = []
    for i, element in enumerate(elements):
        if element.parent in inner or element.in_article:
            inner.add(i)
        is_heading = element.tag in HEADING_TAGS and i in inner and element.parent > 0
        ratio = _INNER_SHARE if i in inner else _OUTER_SHARE
        threshold = ratio * (scores[main_idx].content + _MIN_IMPORTANCE)
        if element.parent in retained and (
            i in main_path or is_heading or importance[i] >= threshold
        ):
            retained.add(i)
        # Text directly inside a wrapper of the main text must meet the threshold on its own.
        is_wrapper = i in main_path and element.node != elements[main_idx].node
        is_wrapper_noise = is_wrapper and weights.get(i, 0) < threshold * element.chars
        mask.append(i in retained and i in prose_chars and not is_wrapper_noise)
    return mask


def _resolve_importances(
    elements: Sequence[Element],
    site_scores: Mapping[int, Importance],
    section_scores: Mapping[int, Importance],
) -> list[Importance]:
    """Return each element's section-level importance.

    Falls back to site-level importance if there is no section or it consists of duplicate pages.
    """

    def count_unique_chars(scores: list[Importance]) -> int:
        unique = (
            i
            for i, score in enumerate(scores)
            if score.content >= _UNIQUE_CONTENT_IMPORTANCE
        )
        return sum(
            _count_prose_chars(elements[i]) for i in unique if priors[i] == UNMARKED
        )

    in_site = [site_scores.get(element.node) or Importance() for element in elements]
    if not section_scores or section_scores == site_scores:
        return in_site
    in_section = [section_scores[el.node] for el in elements]
    priors = _propagate_priors(elements, set())
    return (
        in_section
        if count_unique_chars(in_section)
        > _DUPLICATE_RATIO * count_unique_chars(in_site)
        else in_site
    )


def _count_prose_chars(element: Element) -> int:
    """Count prose characters. Links count inside an article, but indicate navigation elsewhere."""
    return element.chars if element.in_article else _count_non_link_chars(element)


def _count_non_link_chars(element: Element) -> int:
    return max(element.chars - element.link_chars, 0)


def _find_max_weight_element(
    elements: Sequence[Element], weights: Mapping[int, float]
) -> tuple[int, float]:
    """Return the top element of the highest-weight node and the node's weight. First wins ties."""
    node_weights = Counter()
    for i, weight in weights.items():
        node_weights[elements[i].node] += weight
    best = max(
        weights, key=lambda i: (node_weights[elements[i].node], weights[i]), default=0
    )
    return best, node_weights[elements[best].node]


def _composite_importances(
    elements: Sequence[Element],
    scores: Sequence[Importance],
    prose_chars: Mapping[int, int],
) -> list[float]:
    """Compute mean content importance per subtree, by characters, boosted where styles vary."""
    chars = _subtree_sums(
        elements, [el.chars * (i in prose_chars) for i, el in enumerate(elements)]
    )
    content = [0.0] * (len(elements) + 1)
    importance = [0.0] * len(elements)
    for i in reversed(range(len(elements))):
        content[i] += prose_chars.get(i, 0) * (scores[i].content + _MIN_IMPORTANCE)
        mean = content[i] / (chars[i] or 1)
        gain = (1 - _ATTENUATION ** scores[i].n_styles) * max(
            scores[i].presentation - mean, 0
        )
        importance[i] = mean + gain
        content[elements[i].parent] += importance[i] * chars[i]
    return importance


def _find_eligible_elements(
    elements: Sequence[Element], scores: Sequence[Importance]
) -> list[int]:
    """Return the elements not marked as boilerplate, after overriding misleading markup.

    The result is restricted to ``main`` and ``article`` where those contain text. An article
    without a title uses the one that precedes it in ``main``.
    """
    overrides = _find_wrappers(elements) | _find_unique_article_parts(elements, scores)
    overrides |= _find_mislabeled_main_text(
        elements, scores, _propagate_priors(elements, overrides)
    )
    eligible = [
        i
        for i, prior in enumerate(_propagate_priors(elements, overrides))
        if prior == UNMARKED
    ]
    boilerplate = _find_captioned_boilerplate(elements, scores, eligible)
    in_main = _narrow_to_tag(
        elements, [i for i in eligible if i not in boilerplate], "main"
    )
    teasers = _find_teasers(elements, scores, in_main)
    in_article = _narrow_to_tag(
        elements, [i for i in in_main if i not in teasers], "article"
    )
    titles = [i for i in in_main if elements[i].tag == "h1" and elements[i].in_article]
    return (
        [titles[-1], *in_article]
        if titles and titles[-1] < in_article[0]
        else in_article
    )


def _narrow_to_tag(
    elements: Sequence[Element], indices: list[int], tag: str
) -> list[int]:
    """Filter ``indices`` to elements within ``tag``, unless that would leave no text."""
    inside = _with_descendants(elements, _find_by_tag(elements, tag))
    narrowed = [i for i in indices if i in inside]
    return narrowed if any(elements[i].chars for i in narrowed) else indices


def _find_captioned_boilerplate(
    elements: Sequence[Element], scores: Sequence[Importance], eligible: list[int]
) -> set[int]:
    """Find unmarked comments and ads: page-specific text under a caption repeated across the site.

    An article's own "Comments" heading is not matched, because other pages have different headings
    in that position. A matching container has no title. It either has one paragraph, shorter than
    the prose outside the containers, or follows such prose and starts with a heading. This
    preserves discussion-only pages, and article paragraphs that follow an empty ad slot.
    """
    captions = [
        i
        for i in eligible
        if elements[i].is_caption and _count_non_link_chars(elements[i])
    ]
    if not (
        captions := [
            i for i in captions if scores[i].content < _UNIQUE_CONTENT_IMPORTANCE
        ]
    ):
        return set()
    unique_chars = [0] * len(elements)
    for i in eligible:
        if (
            scores[i].content >= _UNIQUE_CONTENT_IMPORTANCE
            and elements[i].tag not in HEADING_TAGS
        ):
            unique_chars[i] = _count_non_link_chars(elements[i])
    subtree_chars = _subtree_sums(elements, unique_chars)
    n_paragraphs = _subtree_sums(elements, map(bool, unique_chars))
    title_ancestors = _with_ancestors(elements, _find_by_tag(elements, "h1", "main"))
    containers = {
        i: c
        for i, c in _find_caption_containers(elements, captions).items()
        if c not in title_ancestors
    }
    in_container = _with_descendants(elements, set(containers.values()))
    chars_before = list(
        accumulate(
            0 if i in in_container else chars for i, chars in enumerate(unique_chars)
        )
    )

    def is_boilerplate(caption: int, container: int) -> bool:
        follows_prose = (
            elements[caption].tag in HEADING_TAGS
            and chars_before[container] > _BYLINE_CHARS
        )
        is_short = (
            n_paragraphs[container] == 1 and subtree_chars[container] < chars_before[-1]
        )
        return is_short or (follows_prose and n_paragraphs[container] > 0)

    return _with_descendants(
        elements, {c for i, c in containers.items() if is_boilerplate(i, c)}
    )


def _find_caption_containers(
    elements: Sequence[Element], captions: Iterable[int]
) -> dict[int, int]:
    """Map each caption to its nearest ancestor with more text, if that starts with the caption."""
    sizes = [element.chars for element in elements]
    chars = _subtree_sums(elements, sizes)
    offsets = list(accumulate(sizes, initial=0))
    containers = [0]
    for i, (parent, *_) in enumerate(elements[1:], start=1):
        containers.append(parent if chars[parent] > chars[i] else containers[parent])
    return {
        i: containers[i]
        for i in captions
        if containers[i] and offsets[containers[i]] == offsets[i]
    }


def _find_teasers(
    elements: Sequence[Element], scores: Sequence[Importance], eligible: list[int]
) -> set[int]:
    """Find teaser cards linking to other pages, when the main text is not inside an ``article``.

    Teasers are two or more articles that all start with a link and are each shorter than the titled
    text outside them. Pages that only list articles therefore keep them.
    """
    articles = _find_by_tag(elements, "article").intersection(eligible)
    if len(articles) < 2:
        return set()
    card_by_element = {}
    card_chars = Counter()
    outside_cards = []
    for i in eligible:
        element = elements[i]
        if i in articles or element.parent in card_by_element:
            card = card_by_element[i] = card_by_element.get(element.parent, i)
            if _count_non_link_chars(element) and not card_chars[card]:
                return set()
            card_chars[card] += element.chars
        elif scores[i].content >= _UNIQUE_CONTENT_IMPORTANCE:
            outside_cards.append(i)
    has_title = any(elements[i].tag == "h1" for i in outside_cards)
    is_longer = sum(_count_non_link_chars(elements[i]) for i in outside_cards) > max(
        card_chars.values(), default=0
    )
    return set(card_by_element) if has_title and is_longer else set()


def _find_wrappers(elements: Sequence[Element]) -> set[int]:
    """Find page-wide forms and elements that wrap ``main``, or the title and most of the text."""
    chars = _subtree_sums(elements, [element.chars for element in elements])
    title_ancestors = _with_ancestors(elements, _find_by_tag(elements, "h1"))
    containers = title_ancestors & _find_by_tag(elements, "article", "div", "form")
    large_containers = [i for i in containers if chars[i] > chars[0] / 2]
    page_forms = {
        i for i in _find_by_tag(elements, "form") if chars[i] > _FRAME_RATIO * chars[0]
    }
    if page_forms:
        links_or_articles = (
            i for i, el in enumerate(elements) if el.link_chars or el.in_article
        )
        page_forms &= _with_ancestors(elements, links_or_articles)
    return _with_ancestors(
        elements, [*_find_by_tag(elements, "main"), *large_containers, *page_forms]
    )


def _find_unique_article_parts(
    elements: Sequence[Element], scores: Sequence[Importance]
) -> set[int]:
    """Find article elements that are named like page chrome but scored as page-specific."""
    in_article = _with_descendants(elements, _find_by_tag(elements, "article"))
    candidates = [i for i in in_article if elements[i].prior == FURNITURE]
    if not candidates:
        return set()
    chars = _subtree_sums(elements, [element.chars for element in elements])
    weights = (score.content if score.n_styles else 0 for score in scores)
    unique_chars = _subtree_sums(
        elements, (_count_non_link_chars(el) * w for el, w in zip(elements, weights))
    )
    return {i for i in candidates if unique_chars[i] > _OUTER_SHARE * chars[i]}


def _find_mislabeled_main_text(
    elements: Sequence[Element], scores: Sequence[Importance], priors: Sequence[float]
) -> set[int]:
    """Find any marked branch whose unique prose outweighs all unmarked prose despite its prior.

    The branch must be inside the page's article. If there is no unmarked article, a branch with
    measured importance also qualifies, as does titled page chrome on a page with no other content.
    """

    def compute_weights(indices: Iterable[int]) -> dict[int, float]:
        unique = (
            i
            for i in sorted(indices)
            if scores[i].content >= _UNIQUE_CONTENT_IMPORTANCE
        )
        return {
            i: _count_prose_chars(elements[i]) * scores[i].content * priors[i]
            for i in unique
        }

    unmarked = {i for i, prior in enumerate(priors) if prior == UNMARKED}
    in_main, in_article = (
        _with_descendants(elements, unmarked & _find_by_tag(elements, t))
        for t in ARTICLE_TAGS
    )
    fallback_candidates = {
        i for i, el in enumerate(elements) if el.in_article or scores[i].n_styles
    }
    weights = compute_weights(unmarked | (in_article or in_main or fallback_candidates))
    # Duplicate pages make an article look like boilerplate. Don't let its comments outrank it.
    weights |= {i: elements[i].chars for i in sorted(in_article & unmarked)}
    if not (in_article or in_main or any(weights.values())):
        title_ancestors = _with_ancestors(elements, _find_by_tag(elements, "h1", "h2"))
        weights = compute_weights(
            _with_descendants(
                elements, {i for i in title_ancestors if priors[i] == FURNITURE}
            )
        )
    main_idx, main_weight = _find_max_weight_element(elements, weights)
    main_elements = (
        i
        for i in weights
        if main_weight and elements[i].node == elements[main_idx].node
    )
    return _with_ancestors(elements, main_elements)


def _propagate_priors(elements: Sequence[Element], overrides: set[int]) -> list[float]:
    """Return the minimum prior of each element and its ancestors. ``overrides`` are unmarked."""
    priors = [UNMARKED]
    for i, element in enumerate(elements[1:], start=1):
        priors.append(
            min(priors[element.parent], UNMARKED if i in overrides else element.prior)
        )
    return priors


def _subtree_sums(elements: Sequence[Element], values: Iterable[float]) -> list[float]:
    sums = list(values)
    for i in range(len(elements) - 1, 0, -1):
        sums[elements[i].parent] += sums[i]
    return sums


def _find_by_tag(elements: Sequence[Element], *tags: str) -> set[int]:
    return {i for i, element in enumerate(elements) if element.tag in tags}


def _with_descendants(elements: Sequence[Element], roots: set[int]) -> set[int]:
    result = set(roots)
    for i in range(min(roots, default=len(elements)), len(elements)):
        if elements[i].parent in result:
            result.add(i)
    return result


def _with_ancestors(elements: Sequence[Element], indices: Iterable[int]) -> set[int]:
    result = set()
    for i in indices:
        while i >= 0 and i not in result:
            result.add(i)
            i = elements[i].parent
    return result
