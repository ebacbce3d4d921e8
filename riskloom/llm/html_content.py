"""Extract the main text of a parsed page by removing subtrees that recur across its site.

Template detection misses boilerplate that varies by page, such as reader comments, and cannot work
on single-page sites. Markup heuristics cover those cases.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Set

from riskloom.llm.html_tree import BLOCK_BREAK, HEADING_TAGS, LINE_BREAK, Element, Page

MAX_LINK_DENSITY = 0.5
# Down-weight sitewide text so it is chosen as the article only when there is little other text.
SITEWIDE_PROSE_WEIGHT = 0.2

# Tags, ARIA roles and class name tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright foot footer masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# A class name that starts with one of these describes the page, as in 'has-sidebar'.
_MODIFIER_WORDS = frozenset("category has no tag with".split())
_PROSE_TAGS = HEADING_TAGS | set("blockquote dd dl dt li ol p pre ul".split())

_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_BLOCK_END = re.compile(rf"{BLOCK_BREAK}+|{LINE_BREAK}\s*{LINE_BREAK}")


def subtree_digests(page: Page) -> list[int]:
    """Return the sorted, distinct hashes of the page's block subtrees that contain text."""
    return sorted({e.digest for e in page.elements[1:] if e.chars and e.block is e})


def extract_page_text(
    page: Page, recurring: Set[int], sitewide: Set[int]
) -> tuple[str, int]:
    """Return the article text, one block per line, and the number of template subtrees removed.

    ``recurring`` subtrees are removed outside the article. Article text may legitimately be quoted
    on several pages, so inside it only ``sitewide`` subtrees are removed, and only if the article
    would not become empty.
    """
    boilerplate = _find_boilerplate(page.elements)
    visible = _exclude_subtrees(page.elements, boilerplate)
    scopes = _find_content_scopes(visible)
    containers = [_find_main_container(scope, visible, sitewide) for scope in scopes]
    inside = _descendants(page.elements, containers)
    ancestors = _ancestors(containers)

    outside = [
        e
        for e in page.elements
        if e not in inside and e not in ancestors and e.block is e
    ]
    templates = [e for e in outside if e.digest in recurring]
    link_lists = [e for e in outside if e.link_chars > MAX_LINK_DENSITY * e.chars]
    inner_templates = [e for e in inside - ancestors if e.digest in sitewide]
    if inner_templates and _render_text(
        page, containers, boilerplate + inner_templates
    ):
        templates += inner_templates
    return _render_text(page, scopes, boilerplate + templates + link_lists), len(
        _outermost(templates)
    )


def _find_boilerplate(elements: list[Element]) -> list[Element]:
    """Return the elements whose tags or attributes indicate boilerplate."""
    articles = [e for e in elements if e.tag == "article"]
    main_elements = [e for e in elements if e.tag == "main"]
    h1_ancestors = _ancestors(e for e in elements if e.tag == "h1")
    # A form or an element with a misleading class name may wrap the whole page.
    wrappers = _ancestors(main_elements + [e for e in articles if e in h1_ancestors])
    content_elements = _descendants(elements, articles + main_elements)

    def is_boilerplate(element: Element) -> bool:
        attributes = _parse_attributes(element)
        if element.tag in BOILERPLATE_TAGS or _is_hidden_or_secondary(attributes):
            return True
        if element in wrappers or element.tag in ("html", "body"):
            return False
        tokens = _attribute_tokens(attributes)
        if element.tag == "header" or "header" in tokens:
            return not (element in content_elements and element in h1_ancestors)
        return element.tag == "form" or not BOILERPLATE_WORDS.isdisjoint(tokens)

    candidate_tags = BOILERPLATE_TAGS | {"form", "header"}
    candidates = (
        e for e in elements if e.chars and (e.attributes or e.tag in candidate_tags)
    )
    return list(filter(is_boilerplate, candidates))


def _parse_attributes(element: Element) -> dict[str, str]:
    pairs = _ATTRIBUTE.findall(element.attributes)
    return {name.lower(): value.strip("\"'") for name, value in pairs}


def _is_hidden_or_secondary(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "").lower()
        or attributes.get("role", "").lower() in BOILERPLATE_ROLES
    )


def _attribute_tokens(attributes: dict[str, str]) -> set[str]:
    tokens = set()
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if words and words[0] not in _MODIFIER_WORDS:
            tokens.update(words)
    return tokens


def _find_content_scopes(visible: list[Element]) -> list[Element]:
    """Return the articles, preferring those with an h1; fall back to main, then the whole page."""
    articles = _outermost(e for e in visible if e.tag == "article" and e.chars)
    h1_ancestors = _ancestors(e for e in visible if e.tag == "h1")
    return (
        [article for article in articles if article in h1_ancestors]
        or articles
        or [e for e in visible if e.tag == "main" and e.chars][:1]
        or visible[:1]
    )


def _find_main_container(
    scope: Element, visible: list[Element], sitewide: Set[int]
) -> Element:
    """Return ``scope`` if it is an article, else the container in it with the most direct prose."""
    if scope.tag == "article":
        return scope
    in_scope = _descendants(visible, [scope])
    container_of, scores = {}, Counter()
    for element in filter(in_scope.__contains__, visible):
        belongs_to_parent = element.tag in _PROSE_TAGS or element.block is not element
        container = container_of[element.parent] if belongs_to_parent else element
        container_of[element] = container
        weight = SITEWIDE_PROSE_WEIGHT if element.digest in sitewide else 1
        scores[container] += weight * element.own_chars
    return max(scores, key=scores.get)


def _render_text(page: Page, scopes: list[Element], excluded: list[Element]) -> str:
    runs = list(page.runs)
    for element in _outermost(excluded):
        runs[element.start : element.end] = [""] * (element.end - element.start)
    text = BLOCK_BREAK.join("".join(runs[scope.start : scope.end]) for scope in scopes)
    blocks = (
        " ".join(block.replace(LINE_BREAK, " ").split())
        for block in _BLOCK_END.split(text)
    )
    return "\n".join(filter(None, blocks))


def _ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    ancestors = set()
    for element in elements:
        while element and element not in ancestors:
            ancestors.add(element)
            element = element.parent
    return ancestors


def _descendants(elements: list[Element], roots: list[Element]) -> set[Element]:
    """Return ``roots`` and their descendants in ``elements``, which must be in document order."""
    descendants = set(roots)
    for element in elements:
        if element.parent in descendants:
            descendants.add(element)
    return descendants


def _exclude_subtrees(elements: list[Element], roots: list[Element]) -> list[Element]:
    excluded = _descendants(elements, roots)
    return [element for element in elements if element not in excluded]


def _outermost(elements: Iterable[Element]) -> list[Element]:
    roots: list[Element] = []
    for element in sorted(elements, key=lambda e: (e.start, -e.end)):
        if not roots or element.start >= roots[-1].end:
            roots.append(element)
    return roots
