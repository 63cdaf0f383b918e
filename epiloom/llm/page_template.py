"""Infer a host's page template from token equivalence classes and use it to extract article text."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple

from epiloom.llm.html_tokens import CONTENT, FURNITURE, PROSE_TAGS, ROOT, TEXT, Token

# Fraction of an element's slot (non-template) text a child must exceed to be selected as the article container.
_DOMINANT_SHARE = 0.6
_MENU_LINK_SHARE = 0.7


class TokenStats(NamedTuple):
    """A token in an equivalence class, with statistics summed over the pages that contain it."""

    key: int
    parent: int
    tag: str
    label: int
    role: int
    vector: int
    pages: int
    occurrences: int
    position: int
    chars: int


class Template(NamedTuple):
    """A host's article location and the ordered token keys of each valid class that contains static text.

    ``container`` is an element key if several sibling elements share its role, and the role itself otherwise.
    """

    container: int
    headlines: list[int]
    classes: list[list[int]]


def infer_template(members: Iterable[TokenStats]) -> Template:
    """Treat the text of properly nested classes as static and locate the container of the remaining slots."""
    members = sorted(
        members, key=lambda member: (member.position / member.pages, member.key)
    )
    elements = {member.key: member for member in members if member.tag != TEXT}
    by_vector = defaultdict(list)
    for member in members:
        by_vector[member.vector].append(member)
    classes = [
        valid
        for tokens in by_vector.values()
        if (valid := _get_nested_members(tokens, elements))
    ]
    all_chars = Counter({key: element.chars for key, element in elements.items()})
    slot_chars = all_chars.copy()
    for member in chain.from_iterable(classes):
        slot_chars[member.parent] -= member.chars if member.tag == TEXT else 0
    if _are_near_duplicates(elements, all_chars, slot_chars):
        return Template(*_locate_main_content(elements, all_chars), [])
    text_classes = [
        tokens for tokens in classes if any(member.tag == TEXT for member in tokens)
    ]
    return Template(
        *_locate_main_content(elements, slot_chars),
        [[member.key for member in tokens] for tokens in text_classes],
    )


def compute_page_token_stats(tokens: list[Token]) -> list[TokenStats]:
    """Return statistics for a page's root element and each distinct token. ``chars`` excludes link text."""
    counts = Counter([ROOT])
    chars = Counter()
    first_seen = {ROOT: (0, Token(ROOT, ROOT, ""))}
    for position, token in enumerate(tokens, 1):
        counts[token.key] += 1
        first_seen.setdefault(token.key, (position, token))
        if token.text:
            chars[token.key] += len(token.text) - token.link_chars
            chars[token.parent] += len(token.text) - token.link_chars
    return [
        TokenStats(
            key,
            token.parent,
            token.tag,
            token.label,
            token.role,
            counts[key],
            1,
            counts[key],
            position,
            chars[key],
        )
        for key, (position, token) in first_seen.items()
    ]


def extract_article_blocks(tokens: list[Token], template: Template | None) -> list[str]:
    """Return the text blocks of a page's article, excluding static template text.

    Falls back to single-page detection if there is no template or the page lacks the template's container.
    """
    position_by_key = {
        key: index
        for index, key in enumerate(dict.fromkeys(token.key for token in tokens))
    }
    static_keys = (
        {
            key
            for keys in template.classes
            if _is_in_order(keys, position_by_key)
            for key in keys
        }
        if template
        else set()
    )
    elements = {token.key: token for token in tokens if token.tag != TEXT}
    slots = [token for token in tokens if token.text and token.key not in static_keys]
    slot_chars = Counter()
    for slot in slots:
        slot_chars[slot.parent] += len(slot.text) - slot.link_chars
    has_container = template and any(
        template.container in (key, element.role) for key, element in elements.items()
    )
    if has_container:
        container = template.container
        headlines = template.headlines
    else:
        page_stats = {
            member.key: member
            for member in compute_page_token_stats(tokens)
            if member.tag != TEXT
        }
        container, headlines = _locate_main_content(page_stats, slot_chars)

    included = {container, *headlines}
    excluded = _find_boilerplate(elements, slot_chars) | _find_nav_menus(
        elements, tokens
    )
    for key, element in elements.items():
        if element.role == container or (
            element.parent in included and key not in excluded
        ):
            included.add(key)
    blocks = [slot.text for slot in slots if slot.parent in included]
    # A page with a different layout and only static text is a widely duplicated article, so retry without the template.
    return (
        extract_article_blocks(tokens, None)
        if static_keys and not has_container and not blocks
        else blocks
    )


def _get_nested_members(
    tokens: list[TokenStats], elements: dict[int, TokenStats]
) -> list[TokenStats]:
    """Return the valid members of a class: its elements and the text tokens properly nested in them.

    Text found in only some occurrences of an element, such as one paragraph of an article, would break the
    nesting of that element's class. It is treated as coincidentally shared content, as is a class with no elements.
    """
    class_keys = {member.key for member in tokens}
    class_chars = Counter()
    for member in tokens:
        class_chars[member.parent] += member.chars if member.tag == TEXT else 0

    def is_properly_nested(text: TokenStats) -> bool:
        if text.parent not in class_keys:
            return False
        parent = elements[text.parent]
        return (
            parent.occurrences <= text.occurrences
            or class_chars[parent.key] == parent.chars
        )

    return [
        member for member in tokens if member.tag != TEXT or is_properly_nested(member)
    ]


def _are_near_duplicates(
    elements: dict[int, TokenStats], all_chars: Counter, slot_chars: Counter
) -> bool:
    """Check whether no text varies or the labelled content barely does, so repetition cannot reveal a template."""
    non_boilerplate = _get_content_elements(elements, all_chars)
    content_keys = set()
    for key in non_boilerplate:
        if elements[key].label == CONTENT or elements[key].parent in content_keys:
            content_keys.add(key)
    is_content_static = (
        sum(4 * slot_chars[key] - all_chars[key] for key in content_keys) < 0
    )
    return is_content_static or not any(
        slot_chars[key] for key in (ROOT, *non_boilerplate)
    )


def _is_in_order(keys: list[int], position_by_key: dict[int, int]) -> bool:
    positions = [position_by_key.get(key) for key in keys if key != ROOT]
    return None not in positions and positions == sorted(positions)


def _traverse_top_down(
    elements: dict[int, TokenStats | Token],
) -> tuple[list[int], dict[int, list[int]]]:
    """Return the root's descendant keys in breadth-first order and a mapping from each key to its children."""
    children = defaultdict(list)
    for key, element in elements.items():
        if key != ROOT:
            children[element.parent].append(key)
    order = list(children[ROOT])
    for key in order:
        order += children[key]
    return order, children


def _find_boilerplate(
    elements: dict[int, TokenStats | Token], slot_chars: Counter
) -> set[int]:
    """Return the keys labelled as boilerplate, except wrappers containing an h1 or main and most of the text."""
    subtree_chars = Counter(slot_chars)
    main_ancestors = set()
    for key in reversed(_traverse_top_down(elements)[0]):
        subtree_chars[elements[key].parent] += subtree_chars[key]
        if key in main_ancestors or elements[key].tag in ("h1", "main"):
            main_ancestors.add(elements[key].parent)
    wrappers = {
        key
        for key in main_ancestors
        if subtree_chars[key] > _DOMINANT_SHARE * subtree_chars[ROOT]
    }
    return {
        key
        for key, element in elements.items()
        if element.label == FURNITURE and key not in wrappers
    }


def _find_nav_menus(elements: dict[int, Token], tokens: list[Token]) -> set[int]:
    """Return the keys of lists and containers with high link density."""
    link_excess = Counter()
    for token in tokens:
        link_excess[token.parent] += token.link_chars - _MENU_LINK_SHARE * len(
            token.text
        )
    for key, element in reversed(elements.items()):
        # A link-only paragraph or heading must not cause its parent to be classified as a menu.
        link_excess[element.parent] += (
            min(link_excess[key], 0) if element.tag in ("p", "h1") else link_excess[key]
        )
    containers = (
        key
        for key, element in elements.items()
        if element.tag in ("ul", "ol") or element.tag not in PROSE_TAGS
    )
    return {
        key
        for key in containers
        if link_excess[key] > 0 and elements[key].tag not in ("td", "tr")
    }


def _get_content_elements(
    elements: dict[int, TokenStats], slot_chars: Counter
) -> list[int]:
    """Return the keys of elements outside all boilerplate subtrees, in breadth-first order."""
    order = _traverse_top_down(elements)[0]
    boilerplate = _find_boilerplate(elements, slot_chars)
    for key in order:
        if elements[key].parent in boilerplate:
            boilerplate.add(key)
    return [key for key in order if key not in boilerplate]


def _locate_main_content(
    elements: dict[int, TokenStats], slot_chars: Counter
) -> tuple[int, list[int]]:
    """Descend the tree while a non-repeating child dominates the slot text or is labelled as content.

    Returns the final container's key or role and, if it contains no headline, the headlines found outside it.
    """
    non_boilerplate = _get_content_elements(elements, slot_chars)
    _, children = _traverse_top_down({key: elements[key] for key in non_boilerplate})
    subtree_chars = Counter(slot_chars)
    labelled_chars = Counter()
    for key in reversed(non_boilerplate):
        element = elements[key]
        if element.label == CONTENT and element.occurrences < 2 * element.pages:
            labelled_chars[key] = subtree_chars[key]
        subtree_chars[element.parent] += subtree_chars[key]
        labelled_chars[element.parent] += labelled_chars[key]

    container = selector = ROOT
    while container == ROOT or elements[container].tag != "article":
        siblings = [elements[key] for key in children[container]]
        candidates = _get_candidate_containers(siblings, children)
        best = max(
            candidates,
            key=lambda key: subtree_chars[key] + 3 * labelled_chars[key],
            default=None,
        )
        if (
            best is None
            or subtree_chars[best] + 3 * labelled_chars[best]
            <= _DOMINANT_SHARE * subtree_chars[container]
        ):
            break
        container, role = best, elements[best].role
        selector = (
            best if sum(sibling.role == role for sibling in siblings) > 1 else role
        )
    headlines = [
        key
        for key in non_boilerplate
        if elements[key].tag == "h1" and subtree_chars[key] > 0
    ]
    subtree = [container]
    for key in subtree:
        subtree += children[key]
    return selector, headlines if set(subtree).isdisjoint(headlines) else []


def _get_candidate_containers(
    siblings: list[TokenStats], children: dict[int, list[int]]
) -> list[int]:
    """Return containers with a fixed position. Elements that repeat or vary in count are only content fragments."""
    page_counts_by_role = defaultdict(list)
    for element in siblings:
        page_counts_by_role[element.role].append(element.pages)

    def is_fragment(element: TokenStats) -> bool:
        page_counts = page_counts_by_role[element.role]
        is_repeated = len(page_counts) > 1 and (
            min(page_counts) < max(page_counts) or not children[element.key]
        )
        return (
            is_repeated
            or element.tag in PROSE_TAGS
            or element.occurrences >= 2 * element.pages
        )

    return [element.key for element in siblings if not is_fragment(element)]
