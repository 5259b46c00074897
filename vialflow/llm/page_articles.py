"""Article extraction: select the headline and the template's main slot, and remove the surrounding boilerplate."""

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

from vialflow.llm.page_outline import HEADING_TAGS, Element, Outline
from vialflow.llm.page_templates import (
    Template,
    block_weights,
    infer_single_page_template,
)

MAX_LINK_DENSITY = 0.7
# A slot that reaches this fraction of the main slot's score may also be part of the article.
SECONDARY_SLOT_SCORE_RATIO = 0.5


def extract_article_blocks(
    page: Outline, template: Template | None
) -> tuple[list[str], bool]:
    """Return the article's text blocks in order, and whether the page matched the site template.

    If the page does not match, fall back to a template inferred from that page alone.
    """
    template_matched = template is not None and _matches_template(
        page, set(template.roles)
    )
    fixed_tokens = set(template.fixed if template else ())
    if not template_matched:
        template = infer_single_page_template(page)
    main_elements = _find_main_elements(page, template.slots, fixed_tokens)
    if (
        page.headline is None
        and main_elements[0].role in template.sidelines
        and not main_elements[0].in_content
    ):
        return [], template_matched

    block_indices = _find_article_block_indices(page, main_elements)
    boilerplate = _find_boilerplate_elements(
        page, main_elements, block_indices, template
    )
    article_texts = [
        block.text
        for block in map(page.blocks.__getitem__, block_indices)
        if not (
            block.element.furniture
            or block.element in boilerplate
            or (fixed_tokens and block.token in fixed_tokens)
        )
        and (not block.element.in_header or block.element.tag in HEADING_TAGS)
    ]
    return article_texts, template_matched


def _matches_template(page: Outline, roles: set[int]) -> bool:
    """Return whether the headline and most of the text, by weight, have known roles."""
    known_mask = [block.element.role in roles for block in page.blocks]
    if page.headline is not None and not known_mask[page.headline]:
        return False
    return (
        all(known_mask)
        or sum(
            weight if known else -weight
            for known, weight in zip(known_mask, block_weights(page))
        )
        > 0
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_main_elements(
    page: Outline, slots: list[int], fixed_tokens: set[int]
) -> list[Element]:
    """Return the elements in the highest-ranked slot present on the page.

    Among multiple candidates, prefer the one containing the headline, then the one with the highest weight.
    Include its siblings if they share a name, are sections, or act as paragraphs.
    """
    slot_ranks = {slot: rank for rank, slot in enumerate(slots)}
    best_role = min(
        (element.role for element in page.elements),
        key=lambda role: slot_ranks.get(role, len(slot_ranks)),
    )
    candidates = [element for element in page.elements if element.role == best_role]
    if len(candidates) == 1:
        return candidates
    weights = [
        0 if block.token in fixed_tokens else weight
        for block, weight in zip(page.blocks, block_weights(page))
    ]

    def score_candidate(element: Element) -> tuple[bool, float]:
        return page.holds_headline(element) and len(element.blocks) > 1, sum(
            weights[i] for i in element.blocks
        )

    main = max(candidates, key=score_candidate)
    is_paragraph = (
        main.tag == "div" and not main.children and main.parent is not page.elements[0]
    )
    if main.tag == "section" or is_paragraph or (main.name and main.tag == "div"):
        return [element for element in candidates if element.parent is main.parent]
    return [main]


def _find_article_block_indices(
    page: Outline, main_elements: list[Element]
) -> list[int]:
    """Return the block indices of the enclosing ``article``, or else the main elements, plus any preceding headline."""
    article = next(
        (
            element
            for element in _iter_self_and_ancestors(main_elements[0])
            if element.tag == "article"
        ),
        None,
    )
    indices = (
        article.blocks
        if article
        else range(main_elements[0].blocks.start, main_elements[-1].blocks.stop)
    )
    headline_idx = page.headline
    root = page.elements[0]
    if headline_idx is None or headline_idx >= indices.stop:
        return list(indices)
    headline_parent = page.blocks[headline_idx].element.parent
    if main_elements[0] is root or (
        headline_parent is main_elements[0].parent and not article
    ):
        return list(
            range(
                headline_idx,
                (
                    indices.stop
                    if headline_parent is root
                    else max(headline_parent.blocks.stop, indices.stop)
                ),
            )
        )
    return sorted({headline_idx, *indices})


def _find_secondary_slots(
    page: Outline, main_element: Element, template: Template
) -> set[int]:
    """Return the slots that score close to this page's main slot, ignoring the site's other layouts."""
    scores = dict(zip(template.slots, template.scores))
    role_counts = Counter(element.role for element in page.elements)
    min_score = SECONDARY_SLOT_SCORE_RATIO * scores[main_element.role]
    return {
        slot
        for slot, score in scores.items()
        if score >= min_score and role_counts[slot] == 1
    }


def _find_boilerplate_elements(
    page: Outline,
    main_elements: list[Element],
    block_indices: list[int],
    template: Template,
) -> set[Element]:
    """Return link lists, template modules and containers after the article's last block, with their descendants."""
    protected = {*main_elements, *_iter_self_and_ancestors(main_elements[0])}
    secondary_slots = _find_secondary_slots(page, main_elements[0], template)
    module_slots = {
        *template.modules,
        *(slot for slot in template.fixtures if slot not in secondary_slots),
    }
    candidates = [
        element
        for element in page.elements
        if element not in protected and not page.holds_headline(element)
    ]
    auxiliary_elements = set()
    for element in candidates:
        is_auxiliary = (
            element.tag == "div"
            and element.purpose != "content"
            and element.role not in secondary_slots
        )
        # An unclosed div becomes the parent of the next div with the same name, which continues the same text.
        is_continuation = element.name and (element.tag, element.name) == (
            element.parent.tag,
            element.parent.name,
        )
        if (
            is_auxiliary and not is_continuation
        ) or element.parent in auxiliary_elements:
            auxiliary_elements.add(element)
    last_body_idx = max(
        (i for i in block_indices if page.blocks[i].element not in auxiliary_elements),
        default=-1,
    )
    has_body = last_body_idx not in (-1, page.headline)

    boilerplate = set()
    link_lists = set(_find_link_lists(page))
    for element in candidates:
        is_trailing = (
            has_body
            and element in auxiliary_elements
            and element.blocks.start > last_body_idx
            and element.name
        )
        is_module = element.role in module_slots and element.purpose != "content"
        if (
            element.parent in boilerplate
            or is_trailing
            or is_module
            or element in link_lists
        ):
            boilerplate.add(element)
    return boilerplate


def _find_link_lists(page: Outline) -> Iterator[Element]:
    cum_links = list(accumulate((block.links for block in page.blocks), initial=0))
    cum_link_chars = list(
        accumulate((block.link_chars for block in page.blocks), initial=0)
    )
    cum_chars = list(accumulate((len(block.text) for block in page.blocks), initial=0))
    for element in page.elements:
        start = element.blocks.start
        stop = element.blocks.stop
        has_links = cum_links[stop] - cum_links[start] >= (
            1 if element.tag == "div" else 2
        )
        if has_links and cum_link_chars[stop] - cum_link_chars[
            start
        ] > MAX_LINK_DENSITY * (cum_chars[stop] - cum_chars[start]):
            yield element
