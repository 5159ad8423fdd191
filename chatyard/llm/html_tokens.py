"""Tokenize possibly malformed HTML into tags and text runs, classified by kind for scoring."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

TAG_GROUPS = {
    "paragraph": "p blockquote pre",
    "heading": "h1 h2 h3 h4 h5 h6",
    "link": "a",
    "break": "br",
    "list": "ul ol dl figure hr",
    "item": "li dt dd caption figcaption",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "box": "div section center address details summary fieldset legend hgroup header footer"
    " nav aside form menu dialog",
    "frame": "html body main article",
}
#: Any other tag is ``inline``. A container (``box``) with no words collapses to one ``empty`` tag,
#: and a boilerplate element to one ``furniture`` tag, regardless of its contents. A ``text_box``
#: has no nested blocks, a ``title_box`` is the innermost container with both a main heading and
#: body text, and a ``part`` is a container that is a direct child of a ``title_box``.
TAG_KINDS = (
    *TAG_GROUPS,
    "inline",
    "empty",
    "furniture",
    "text_box",
    "title_box",
    "part",
)
WORD_KINDS = ("prose_word", "heading_word", "item_word", "link_word", "loose_word")
#: Token locations: in the declared article (``article``), in the main content or on a page that
#: declares none (``open``), or outside the declared content (``beside``).
ZONES = ("article", "open", "beside")

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "head nav aside header footer form button select menu dialog svg canvas object template".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog disclaimer discussion foot
    footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply search share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
# ARIA roles and class/id keywords that mark an element as the main content.
_MAIN_CONTENT_NAMES = frozenset("article content entry main post story".split())
# Terms for reader comments in English, German, French and Spanish.
_COMMENTS_PATTERN = "comments?|repl(?:y|ies)|kommentare?|commentaires?|comentarios?"
#: Matches a comment count or prompt. The bare word is excluded, as it may be a section's topic.
_COMMENTS_HEADING = re.compile(
    rf"(?:\d+|no|readers?'?|leave a|add a|post a) (?:{_COMMENTS_PATTERN}):?|(?:{_COMMENTS_PATTERN}) ?\(\d+\):?",
    re.IGNORECASE,
)

#: Up to this many words around a main heading are treated as a byline or menu, not body text.
_TITLE_BLOCK_WORDS = 30
#: Headings with more tokens than this are too long to be just a comment count.
_HEADING_TOKENS = 16
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEAD_TAGS = frozenset("base link meta template".split())
#: Elements that are implicitly closed by the next start tag with the same name.
_IMPLICITLY_CLOSED_TAGS = frozenset("a li dt dd td th tr option".split())
_TAG_TO_GROUP = {
    tag: group for group, tags in TAG_GROUPS.items() for tag in tags.split()
}
_INLINE_GROUPS = frozenset({"link", "break", "inline"})
_GROUP_TO_WORD_KIND = {
    "paragraph": "prose_word",
    "heading": "heading_word",
    "item": "item_word",
    "cell": "item_word",
}

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
#: Modifier classes like "has-sidebar" or "tag-social", which do not identify an element's role.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<![\w-])(?:has|with|without|no|tag|category)[-_][\w-]*"
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Overlong numeric references are invalid code points and can exceed Python's int parsing limit.
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Token:
    """A tag or a run of text that starts at ``offset`` in the page."""

    kind: str
    offset: int
    text: str = ""
    words: int = 0
    ends_block: bool = False
    zone: str = "open"


@dataclass(slots=True)
class _Element:
    tag: str
    names: frozenset[str]
    #: Token kind for text directly inside this element.
    word_kind: str
    #: Index of the parent element's first token.
    parent: int
    #: Token range, from ``first`` (inclusive) to ``last`` (exclusive).
    first: int
    last: int = 0


class _ContentStats:
    """Word and tag counts per element, computed from prefix sums over a page's tokens."""

    def __init__(self, tokens: list[Token], elements: list[_Element]) -> None:
        start_tags = dict.fromkeys(range(len(tokens))) | {
            e.first: e.tag for e in elements
        }
        metrics = {
            "words": (token.words for token in tokens),
            "prose": (
                token.words if token.kind == "prose_word" else 0 for token in tokens
            ),
            "block tags": (token.ends_block for token in tokens),
            "titles": (tag == "h1" for tag in start_tags.values()),
            "mains": (tag == "main" for tag in start_tags.values()),
        }
        self._before = {
            metric: [0, *accumulate(counts)] for metric, counts in metrics.items()
        }
        self.words = self._before["words"][-1]

    def count(self, metric: str, element: _Element) -> int:
        return self.between(metric, element.first, element.last)

    def between(self, metric: str, start: int, end: int) -> int:
        return self._before[metric][end] - self._before[metric][start]


def tokenize(page: str) -> list[Token]:
    """Return a page's tokens in document order, skipping comments, scripts and styles."""
    tokens, elements = _parse(page)
    stats = _ContentStats(tokens, elements)
    _mark_comments(tokens, elements, stats)
    filtered_tokens, elements = _collapse_boilerplate(tokens, elements, stats)
    _classify_containers(tokens, elements, stats)
    _mark_zones(tokens, elements, stats)
    return filtered_tokens


def _mark_comments(
    tokens: list[Token], elements: list[_Element], stats: _ContentStats
) -> None:
    """Mark reader comments identifiable only by their position after a title and body text.

    This covers an article nested in the one with the title (the HTML standard's markup for a
    comment), and a heading like "3 comments" along with the rest of its parent element.
    """
    end_tag_indices = {element.first: element.last - 1 for element in elements}
    title = outer_article = None
    for element in elements:
        if element.tag == "h1":
            title = element
        elif element.tag == "article" and not (
            outer_article and element.last <= outer_article.last
        ):
            outer_article = element
        elif (
            title
            and stats.between("prose", title.last, element.first) > _TITLE_BLOCK_WORDS
        ):
            if element.tag == "article" and outer_article.first < title.first:
                element.names |= {"comments"}
            elif _is_comments_heading(tokens, element):
                end = end_tag_indices.get(element.parent, len(tokens))
                if not any(
                    stats.between(x, element.first, end) for x in ("titles", "mains")
                ):
                    element.names, element.last = element.names | {"comments"}, end


def _is_comments_heading(tokens: list[Token], element: _Element) -> bool:
    if (
        tokens[element.first].kind != "heading"
        or element.last - element.first > _HEADING_TOKENS
    ):
        return False
    words = "".join(
        token.text for token in tokens[element.first : element.last]
    ).split()
    return bool(_COMMENTS_HEADING.fullmatch(" ".join(words)))


def _collapse_boilerplate(
    tokens: list[Token], elements: list[_Element], stats: _ContentStats
) -> tuple[list[Token], list[_Element]]:
    """Collapse each boilerplate element and each empty container into a single token."""
    filtered_tokens = []
    remaining_elements = []
    cursor = 0
    article_end = 0
    for element in elements:
        start = element.first
        end = element.last
        n_words = stats.count("words", element)
        if start < cursor:
            continue
        # Keep content wrappers with names like "sidebar-left", and an article's own header.
        is_main_content = 2 * n_words > stats.words or end <= article_end
        has_title = is_main_content and stats.count("titles", element)
        has_content = has_title or stats.count("mains", element)
        is_boilerplate = _is_boilerplate(element) and not has_content
        if is_boilerplate or (not n_words and tokens[start].kind == "box"):
            filtered_tokens += tokens[cursor : start + 1]
            tokens[start].kind, cursor = "furniture" if is_boilerplate else "empty", end
            for token in tokens[start:end]:
                token.words = 0
        else:
            remaining_elements.append(element)
            if _declared_zone(element):
                article_end = max(article_end, end)
    return filtered_tokens + tokens[cursor:], remaining_elements


def _classify_containers(
    tokens: list[Token], elements: list[_Element], stats: _ContentStats
) -> None:
    """Classify containers by content. Table cells with nested blocks count as layout containers."""
    title_containers = set()
    innermost_start = len(tokens)
    for element in reversed(elements):
        has_title = stats.count("titles", element) and element.last <= innermost_start
        if has_title and stats.count("words", element) > _TITLE_BLOCK_WORDS:
            innermost_start = element.first
            if element.tag not in ("html", "body"):
                title_containers.add(element.first)
    for element in elements:
        is_leaf = stats.count("block tags", element) <= 2
        if tokens[element.first].kind == "box" or (element.tag == "td" and not is_leaf):
            kind = (
                "text_box"
                if is_leaf
                else "part" if element.parent in title_containers else "box"
            )
            kind = "title_box" if element.first in title_containers else kind
            tokens[element.first].kind = tokens[element.last - 1].kind = kind


def _is_boilerplate(element: _Element) -> bool:
    has_keyword = element.tag not in (
        "html",
        "body",
    ) and not _BOILERPLATE_NAMES.isdisjoint(element.names)
    return has_keyword or element.tag in _BOILERPLATE_TAGS or "hidden" in element.names


def _declared_zone(element: _Element) -> str | None:
    if element.tag == "article":
        return "article"
    return (
        "open"
        if element.tag == "main" or not _MAIN_CONTENT_NAMES.isdisjoint(element.names)
        else None
    )


def _mark_zones(
    tokens: list[Token], elements: list[_Element], stats: _ContentStats
) -> None:
    """Assign token zones from the top-ranked main content candidate, if any is plausible."""
    cumulative_words = [
        0,
        *accumulate(t.words * (t.kind != "link_word") for t in tokens),
    ]

    def score_candidate(element: _Element) -> tuple[bool, bool, bool, int]:
        n_words = cumulative_words[element.last] - cumulative_words[element.first]
        has_title = stats.count("titles", element) > 0
        is_article = element.tag == "article"
        has_semantic_markup = element.tag == "main" or (is_article and has_title)
        is_plausible = (
            has_semantic_markup and n_words > 0
        ) or 4 * n_words > cumulative_words[-1]
        return is_plausible, has_title, is_article, n_words

    best = max(filter(_declared_zone, elements), key=score_candidate, default=None)
    if best and score_candidate(best)[0]:
        zone = _declared_zone(best)
        for index, token in enumerate(tokens):
            token.zone = zone if best.first <= index < best.last else "beside"


def _parse(page: str) -> tuple[list[Token], list[_Element]]:
    """Return all tokens, including implied end tags, and the elements in start tag order."""
    tokens: list[Token] = []
    elements: list[_Element] = []
    stack = [_Element("", frozenset(), "loose_word", -1, -1)]
    open_tags = Counter()

    def add_tag(tag: str, offset: int) -> None:
        group = _TAG_TO_GROUP.get(tag, "inline")
        tokens.append(Token(group, offset, ends_block=group not in _INLINE_GROUPS))

    def close_tag(tag: str, offset: int) -> None:
        while True:
            element = stack.pop()
            add_tag(element.tag, offset)
            element.last = len(tokens)
            open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def add_text(start: int, end: int) -> None:
        if start < end:
            text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", page[start:end]))
            tokens.append(Token(stack[-1].word_kind, start, text, len(text.split())))

    position = 0
    for markup in _MARKUP.finditer(page):
        add_text(position, markup.start())
        position = markup.end()
        if not markup["tag"]:
            continue
        tag, offset = markup["tag"].lower(), markup.start()
        if markup["end"]:
            (close_tag if open_tags[tag] else add_tag)(tag, offset)
            continue
        group = _TAG_TO_GROUP.get(tag, "inline")
        if open_tags["head"] and tag not in _HEAD_TAGS:
            close_tag("head", offset)
        if open_tags["p"] and group not in _INLINE_GROUPS:
            close_tag("p", offset)
        if stack[-1].tag == tag and tag in _IMPLICITLY_CLOSED_TAGS:
            close_tag(tag, offset)
        is_self_closing = group == "inline" and markup["attributes"].endswith("/")
        if tag not in _VOID_TAGS and not is_self_closing:
            names = _extract_attribute_words(markup["attributes"])
            word_kind = _word_kind(group, stack[-1].word_kind)
            stack.append(_Element(tag, names, word_kind, stack[-1].first, len(tokens)))
            elements.append(stack[-1])
            open_tags[tag] += 1
        add_tag(tag, offset)
    add_text(position, len(page))
    close_tag("", len(page))
    return tokens, elements


def _word_kind(group: str, parent_kind: str) -> str:
    if group == "link" and parent_kind != "prose_word":
        return "link_word"
    if group in _INLINE_GROUPS or parent_kind == "link_word":
        return parent_kind
    return _GROUP_TO_WORD_KIND.get(group, "loose_word")


def _extract_attribute_words(attributes: str) -> frozenset[str]:
    """Return the words in class, id, role and itemprop, plus ``hidden`` for hidden elements."""
    names = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            parts = _NAME_PART.findall(_DESCRIPTIVE_NAME.sub("", value))
            names.update({part.lower() for part in parts} - {"hidden"})
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            names.add("hidden")
    return frozenset(names)
