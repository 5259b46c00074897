"""Site template inference from nested equivalence classes.

A token is an element identified by its role (its path from the root), or a text within such a role. Tokens with
the same occurrence count on each page of a site form an equivalence class (Arasu and Garcia-Molina, 2003) and
come from the same template fragment. Regions not explained by a valid class are slots; one holds the article.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from vialflow.llm.page_outline import CONTAINER_TAGS, HEADING_TAGS, Outline, hash_token

# Minimum number of pages needed to conclude that a text or container always co-occurs with an ancestor.
MIN_PAGES_FOR_MEMBERSHIP = 4
# Decay scales: text weight falls with character distance from the headline, or else from the top of the page.
CHARS_FROM_HEADLINE = 300
CHARS_FROM_TOP = 1500
# Slot weight multipliers.
BEFORE_HEADLINE_WEIGHT = 0.25
IN_RECORDS_WEIGHT = 0.25
RECURRING_WEIGHT = 0.1
CONTENT_HINT_WEIGHT = 4

TOKEN_KIND_BY_TAG = {
    **dict.fromkeys(CONTAINER_TAGS, "box"),
    "td": "cell",
    **dict.fromkeys(HEADING_TAGS, "heading"),
}


class Token(NamedTuple):
    """A token with statistics aggregated across pages. ``kind`` is "text", "heading", "box", "cell" or "element"."""

    token: int
    parent: int | None
    kind: str
    pages: int
    fewest: int
    most: int
    weight: float
    over_headline: int
    has_blocks: bool
    in_several_stories: bool


class Template(NamedTuple):
    """The known ``roles``, the ``fixed`` text tokens, and the ``slots`` ranked from most to least article-like.

    ``scores`` is aligned with ``slots``. Among the slots, ``modules`` are boilerplate even inside an article,
    ``fixtures`` appear wherever the template is used, and ``sidelines`` co-occur with a higher-ranked slot on
    most of their pages.
    """

    roles: list[int]
    fixed: list[int]
    slots: list[int]
    modules: list[int]
    fixtures: list[int]
    sidelines: list[int]
    scores: list[float]


class SlotAssignment(NamedTuple):
    """A token's slot and its contribution to that slot's aggregates."""

    token: int
    slot: int
    slot_pages: int
    repeats: bool
    standing: bool
    own: float = 0.0
    recurring: float = 0.0
    is_field: bool = False
    is_fixed: bool = False


@dataclass
class Slot:
    """A container and its text, excluding text in nested slots. A repeating slot has no nested slots."""

    token: int
    pages: int
    repeats: bool
    standing: bool
    own: float = 0
    recurring: float = 0
    fields: int = 0
    fixed: bool = False

    @property
    def is_records(self) -> bool:
        """Whether the slot holds repeated multi-field records, such as a list of reader comments."""
        return self.repeats and self.fields > 1

    @property
    def score(self) -> float:
        """How article-like the slot is, averaged over the pages that contain it."""
        weight = (self.own + RECURRING_WEIGHT * self.recurring) * (
            IN_RECORDS_WEIGHT if self.is_records else 1
        )
        return round(weight / self.pages, 9)


def fingerprint_article(page: Outline) -> int:
    """Return a hash shared by duplicates of an article, so their text is not mistaken for template text."""
    if page.headline is not None:
        return hash_token(page.title + page.blocks[page.headline].text)
    return hash_token(
        " ".join(block.text for block in page.blocks if not block.element.furniture)
    )


def block_weights(page: Outline) -> Iterator[float]:
    """Yield a weight for each block, measuring the evidence that its container is the article."""
    chars_seen, headline_idx = 0, page.headline or 0
    headline_parent = (
        page.blocks[headline_idx].element.parent if page.headline is not None else None
    )
    decay_scale = CHARS_FROM_HEADLINE if headline_parent else CHARS_FROM_TOP
    for i, (element, text, link_chars, _) in enumerate(page.blocks):
        chars_seen = 0 if i == headline_idx else chars_seen
        n_chars = (
            0
            if element.furniture or element.in_header
            else max(len(text) - link_chars, 0)
        )
        weight = math.log1p(n_chars / (decay_scale + chars_seen))
        chars_seen += n_chars
        if i < headline_idx or i == page.headline:
            weight *= BEFORE_HEADLINE_WEIGHT
        elif headline_parent and i in headline_parent.blocks:
            weight *= CONTENT_HINT_WEIGHT
        yield weight * (CONTENT_HINT_WEIGHT if element.in_content else 1)


def extract_tokens(page: Outline) -> list[Token]:
    """Return the distinct tokens of a page."""
    parent_and_kind = {}
    counts = Counter()
    weights = defaultdict(float)
    headline_roles = set()
    for element in page.elements:
        parent_and_kind[element.role] = (
            element.parent and element.parent.role,
            TOKEN_KIND_BY_TAG.get(element.tag, "element"),
        )
        counts[element.role] += 1
        if page.holds_headline(element):
            headline_roles.add(element.role)
    for block, weight in zip(page.blocks, block_weights(page)):
        if not block.element.furniture:
            token = block.token
            parent_and_kind[token] = block.element.role, "text"
            counts[token] += 1
            weights[token] += weight
            weights[block.element.role] += weight
    parent_roles = {element.role for element in page.elements if element.children}
    return [
        Token(
            token,
            *parent_and_kind[token],
            1,
            n,
            n,
            weights[token],
            int(token in headline_roles),
            token in parent_roles,
            False,
        )
        for token, n in counts.items()
    ]


def infer_single_page_template(page: Outline) -> Template:
    """Infer a template from a single page."""
    slots = {}
    assignments = list(
        assign_slots((token.most, token) for token in extract_tokens(page))
    )
    for assignment in assignments:
        slot = slots.setdefault(
            assignment.slot,
            Slot(
                assignment.slot,
                assignment.slot_pages,
                assignment.repeats,
                assignment.standing,
            ),
        )
        slot.own += assignment.own
        slot.fields += assignment.is_field
    return build_page_template(
        page, [assignment.token for assignment in assignments], {}, slots.values()
    )


def build_page_template(
    page: Outline,
    roles: list[int],
    fixed_token_slots: Mapping[int, int],
    site_slots: Collection[Slot],
) -> Template:
    """Build the site template as it applies to ``page``. ``fixed_token_slots`` maps each fixed text token to its slot.

    Only the site's tokens that occur on this page or on more than half of all pages are required.
    """

    def rank_key(slot: Slot) -> tuple:
        return slot.pages == 1, -slot.score, slot.token

    page_roles = {element.role for element in page.elements}
    total_pages = max(slot.pages for slot in site_slots)
    slots = sorted(
        (slot for slot in site_slots if slot.token in page_roles), key=rank_key
    )
    relevant_slots = sorted(
        (
            slot
            for slot in site_slots
            if slot.token in page_roles or 2 * slot.pages > total_pages
        ),
        key=rank_key,
    )
    outranked_slots, max_pages_seen = [], 0
    for slot in relevant_slots:
        if 2 * (slot.pages + max_pages_seen - total_pages) > slot.pages:
            outranked_slots.append(slot)
        max_pages_seen = max(max_pages_seen, slot.pages)

    # If most pages are versions of one article, do not treat its text as part of the template.
    best_slot = slots[0]
    versioned_slot = (
        best_slot.token
        if best_slot.recurring > best_slot.own and best_slot not in outranked_slots
        else None
    )

    def is_static(slot: Slot) -> bool:
        return slot.standing or (slot.fixed and slot.token != versioned_slot)

    module_slots = [
        slot
        for slot in slots
        if slot.is_records
        or slot.recurring > slot.own
        or (slot.repeats and is_static(slot))
    ]
    return Template(
        roles,
        [token for token, slot in fixed_token_slots.items() if slot != versioned_slot],
        *(
            [slot.token for slot in group]
            for group in (
                slots,
                module_slots,
                filter(is_static, slots),
                outranked_slots,
            )
        ),
        [slot.score for slot in slots],
    )


def assign_slots(
    classified_tokens: Iterable[tuple[Hashable, Token]],
) -> Iterator[SlotAssignment]:
    """Build a tree from (equivalence class key, token) pairs and assign each token to a slot, top-down.

    A class is only valid for tokens anchored to markup: a text that shares its class with no ancestor element
    is a passage that some pages happen to have in common, and remains content. A token's assignment depends only
    on its ancestors, so the tokens of any page containing it give the same result as those of the whole site.
    """
    class_by_token = {}
    children_by_parent = defaultdict(list)
    for class_key, token in sorted(classified_tokens, key=lambda pair: pair[1].token):
        class_by_token[token.token] = class_key
        children_by_parent[token.parent].append(token)
    (root,) = children_by_parent[None]
    stack = [(root, Slot(root.token, root.pages, False, False), frozenset())]
    while stack:
        element, slot, ancestor_classes = stack.pop()
        element_class = class_by_token[element.token]
        children = children_by_parent.get(element.token, [])
        if element.kind in ("box", "cell") and not slot.repeats:
            has_headline = 2 * element.over_headline > element.pages
            cooccurs_with_slot = (
                element_class == class_by_token[slot.token]
                and element.pages >= MIN_PAGES_FOR_MEMBERSHIP
            )
            # Layout table cells appear on every page, unlike the cells of a table inside an article.
            is_sitewide = element.pages == root.pages and (
                element.has_blocks or element.pages >= MIN_PAGES_FOR_MEMBERSHIP
            )
            # A layout table used on only some pages must be outside any container and have blocks in its cells.
            is_layout = element.fewest == element.most and (
                is_sitewide or (element.has_blocks and slot.token == root.token)
            )
            if element.kind == "box" or has_headline or is_layout:
                slot = Slot(
                    element.token,
                    element.pages,
                    element.most > 1 and not has_headline,
                    cooccurs_with_slot,
                )

        slot_attrs = slot.token, slot.pages, slot.repeats, slot.standing
        is_field = (
            element.weight > 0
            and element.kind != "heading"
            and element_class == class_by_token[slot.token]
        )
        yield SlotAssignment(
            element.token, *slot_attrs, own=element.weight, is_field=is_field
        )
        for child in children:
            if child.kind != "text":
                stack.append((child, slot, ancestor_classes | {element_class}))
            elif child.in_several_stories:
                in_ancestor_class = (
                    class_by_token[child.token] in ancestor_classes
                    and child.pages >= MIN_PAGES_FOR_MEMBERSHIP
                )
                is_fixed = (
                    in_ancestor_class or class_by_token[child.token] == element_class
                )
                yield SlotAssignment(
                    child.token,
                    *slot_attrs,
                    own=-child.weight,
                    recurring=child.weight,
                    is_fixed=is_fixed,
                )
