"""Assign each block of a page to a region, based on semantic tags and conventional class names."""

from __future__ import annotations

import re
from collections.abc import Sequence
from enum import IntEnum
from functools import lru_cache

from shopstrata.llm.html_blocks import Block, Element

# Tags, and keywords in class, id and role attributes, that commonly identify boilerplate or article content.
BOILERPLATE_TAGS = {*"aside dialog footer form header menu nav".split()}
BOILERPLATE_NAMES = {
    *"nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar search".split(),
    *"header masthead banner footer contentinfo copyright sidebar aside complementary widget".split(),
    *"ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo promotion".split(),
    *"notice notification alert cookie cookies consent gdpr disclaimer popup modal dialog".split(),
    *"newsletter subscribe signup login share sharing social related recommended trending".split(),
    *"comment comments disqus reply replies respond".split(),
}
CONTENT_NAMES = {*"article content entry main post story".split()}
# Classes with these prefixes, such as has-sidebar or tag-social, describe the page rather than the element.
STATE_NAMES = {*"has with without no is tag category layout".split()}

_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_MIN_ARTICLE_SHARE = 0.25


class Role(IntEnum):
    """An element's role as inferred from its markup. Among content roles, higher values are more specific."""

    FURNITURE = -1
    NONE = 0
    NAMED_CONTENT = 1
    MAIN = 2
    ARTICLE = 3


class Region(IntEnum):
    """The page region containing a block. ``UNMARKED`` applies to pages without article markup."""

    FURNITURE = 0
    BESIDE_ARTICLE = 1
    UNMARKED = 2
    ARTICLE = 3


def is_furniture(element: Element) -> bool:
    return _infer_role(element.tag, element.names) is Role.FURNITURE


def assign_regions(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> list[Region]:
    roles = [_infer_role(element.tag, element.names) for element in elements]
    text_lengths, has_title_or_main = _subtree_totals(elements, blocks)
    is_boilerplate = [False] * len(elements)
    effective_roles = [Role.NONE] * len(elements)
    for element in elements[1:]:
        index = element.number
        parent = element.parent.number
        if (
            roles[index] is Role.FURNITURE
            and has_title_or_main[index]
            and element.tag not in BOILERPLATE_TAGS - {"form"}
        ):
            # An article containing the title, or a wrapper around most of the page, is not boilerplate despite its name.
            if element.tag == "article" or 2 * text_lengths[index] > text_lengths[0]:
                roles[index] = Role.ARTICLE if element.tag == "article" else Role.NONE
        is_boilerplate[index] = is_boilerplate[parent] or roles[index] is Role.FURNITURE
        effective_roles[index] = (
            effective_roles[parent]
            if is_boilerplate[index]
            else max(effective_roles[parent], roles[index])
        )
        # Keep the article's title even when it is nested in a header element.
        is_boilerplate[index] &= not (
            element.tag == "h1" and effective_roles[index] >= Role.MAIN
        )

    article_role = _select_article_role(
        [block for block in blocks if not is_boilerplate[block.element.number]],
        effective_roles,
    )

    def get_region(element_index: int) -> Region:
        if is_boilerplate[element_index]:
            return Region.FURNITURE
        if article_role is Role.NONE:
            return Region.UNMARKED
        return (
            Region.ARTICLE
            if effective_roles[element_index] >= article_role
            else Region.BESIDE_ARTICLE
        )

    return [get_region(block.element.number) for block in blocks]


def _select_article_role(
    blocks: Sequence[Block], effective_roles: Sequence[Role]
) -> Role:
    """Return the most specific role that covers the title or enough of the unlinked text to rule out teasers."""
    min_length = _MIN_ARTICLE_SHARE * sum(map(_unlinked_text_length, blocks))
    for role in (Role.ARTICLE, Role.MAIN, Role.NAMED_CONTENT):
        covered = [
            block for block in blocks if effective_roles[block.element.number] >= role
        ]
        if sum(map(_unlinked_text_length, covered)) > min_length or any(
            block.element.tag == "h1" for block in covered
        ):
            return role
    return Role.NONE


def _subtree_totals(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> tuple[list[float], list[bool]]:
    """Return the unlinked text length of each element's subtree, and whether it contains an ``h1`` or ``main``."""
    text_lengths = [0.0] * len(elements)
    has_title_or_main = [element.tag in ("h1", "main") for element in elements]
    for block in blocks:
        text_lengths[block.element.number] += _unlinked_text_length(block)
    for element in reversed(elements[1:]):
        text_lengths[element.parent.number] += text_lengths[element.number]
        has_title_or_main[element.parent.number] |= has_title_or_main[element.number]
    return text_lengths, has_title_or_main


def _unlinked_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


@lru_cache(maxsize=1 << 14)
def _infer_role(tag: str, names: str) -> Role:
    if tag in ("html", "body"):
        return Role.NONE
    if tag == "main":
        return Role.MAIN
    tokenized_names = (
        [part.lower() for part in _NAME_PARTS.findall(name)] for name in names.split()
    )
    words = {
        part
        for parts in tokenized_names
        if STATE_NAMES.isdisjoint(parts[:1])
        for part in parts
    }
    if tag in BOILERPLATE_TAGS or words & BOILERPLATE_NAMES:
        return Role.FURNITURE
    if tag == "article":
        return Role.ARTICLE
    return Role.NAMED_CONTENT if words & CONTENT_NAMES else Role.NONE
