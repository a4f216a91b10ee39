"""Parse an HTML page into a tree of block elements and score its containers to locate the article."""

import html
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator

from surveil.llm.html_element import INLINE_TAGS, LAYOUT_TAGS, Element

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr", "td", "th"}}
_INVALID_MAIN_ANCESTORS = ("aside", "footer", "header", "nav")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    rf"""(?P<text>[^<]++|<(?![a-z/!?]))
    | <(?P<raw>script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>]){_ATTRIBUTES}
      (?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
    | <(?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    | <!--(?:-?>|.*?(?:--!?>|\Z)) | <[^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_SCORE_PROPAGATION_FACTOR = 0.6
_TITLE_BONUS = 2.0
_MARKED_BONUS = 2.0
_SUSPECT_PENALTY = 0.1


class Page:
    """A parsed HTML page with ``elements`` and text ``blocks`` in document order. Tolerates unclosed and stray tags."""

    def __init__(self, markup: str):
        self.elements = [Element(None, "body")]
        self.blocks: list[tuple[Element, str]] = []
        self._current = self.elements[0]
        self._n_open = Counter()
        self._pieces = []
        self._in_link = False
        self._awaits_body: Element | None = None
        for text, _, is_end, tag, attributes in _TOKEN.findall(markup):
            if text:
                self._add_text(
                    html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
            elif is_end:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._end_block()
        self._add_up()

    def best_container(self) -> Element | None:
        """Return the highest-scoring container or its enclosing ``<article>``, or None if no score is positive."""
        best = max(self.elements, key=_score_element)
        if _score_element(best) <= 0:
            return None
        ancestor = best
        while ancestor and ancestor.tag != "article" and not ancestor.is_furniture:
            ancestor = ancestor.parent
        return ancestor if ancestor and ancestor.tag == "article" else best

    def blocks_under(
        self, path: int, boilerplate_paths: Collection[int] = ()
    ) -> Iterator[tuple[Element, str]]:
        """Return the blocks in the containers at ``path``, excluding boilerplate elements and ``boilerplate_paths``."""
        containers = [
            element
            for element in self.elements
            if element.path == path and not element.is_excluded
        ]
        best = max(
            containers,
            key=lambda element: element.score + element.title_bonus,
            default=None,
        )
        # A path ending in an unnamed layout element can't distinguish the article from its siblings.
        is_generic = best and best.tag in LAYOUT_TAGS and not best.names
        containers = (
            [best]
            if is_generic
            else [element for element in containers if element.classes == best.classes]
        )
        included = set(containers)
        n_chars = sum(element.n_chars for element in containers)
        title_and_lead = {
            element
            for element in self._title_and_lead(included)
            if element.parent.path not in boilerplate_paths
        }
        for element in self.elements:
            if element.is_excluded or element.path in boilerplate_paths:
                continue
            is_boilerplate = (
                element.is_furniture
                or element.is_insert
                and 2 * element.n_chars < n_chars
            )
            if (
                element in title_and_lead
                or element.parent in included
                and not (is_boilerplate or element.is_link_list)
            ):
                included.add(element)
        return ((element, text) for element, text in self.blocks if element in included)

    def _title_and_lead(self, containers: set[Element]) -> set[Element]:
        """Find the title and lead among the siblings of ``containers``, in a preceding container or in their header."""
        parents = {element.parent for element in containers} - {None, self.elements[0]}
        needs_title = not any(element.has_title for element in containers | parents)
        content = set(containers)
        headers = set()
        title_and_lead = set()
        title_parent = None
        for element in self.elements:
            parent = element.parent
            may_contain_title = (
                needs_title
                and parent in parents
                and (parent.is_marked or not element.is_furniture)
            )
            if element in containers:
                title_parent, needs_title = None, False
            elif element.tag == "h1" and (parent in parents or parent in headers):
                title_and_lead.add(element)
                title_parent = parent
            elif parent and parent is title_parent and element.may_be_lead:
                title_and_lead.add(element)
            elif parent in headers or may_contain_title:
                headers.add(element)
            elif parent in content:
                (headers if element.is_furniture else content).add(element)
        return title_and_lead

    def _add_text(self, text: str) -> None:
        # Inline elements are only added to the tree when their text should be dropped.
        if self._current.tag not in INLINE_TAGS:
            self._pieces.append(text)
            if self._in_link:
                self._current.n_link_chars += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
            self._current.n_links += 1
        if tag in ("br", "hr"):
            self._pieces.append(" ")
        elif tag in INLINE_TAGS:
            self._start_inline(tag, attributes)
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "head", "body")
            and not (tag == "svg" and attributes[-1:] == "/")
        ):
            self._end_block()
            while tag == "main" and any(map(self._n_open.get, _INVALID_MAIN_ANCESTORS)):
                self._close()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self._close()
            self._current.has_title |= tag == "h1"
            # A table header row is content, even if it is named "header".
            self._current.is_furniture &= tag != "th"
            self._open(Element(self._current, tag, attributes))

    def _start_inline(self, tag: str, attributes: str) -> None:
        # Inside <pre>, a class such as "comment" is only syntax highlighting.
        may_be_hidden = not self._n_open["pre"] and any(
            name in attributes for name in ("class", "hidden", "style")
        )
        if self._n_open[tag] or may_be_hidden:
            element = Element(self._current, tag, attributes)
            if (
                self._n_open[tag]
                or element.is_furniture
                or element.is_excluded != self._current.is_excluded
            ):
                self._open(element)

    def _end(self, tag: str) -> None:
        self._in_link &= tag in INLINE_TAGS and tag != "a"
        if tag not in INLINE_TAGS:
            self._end_block()
        if self._n_open[tag]:
            while self._close().tag != tag:
                pass

    def _open(self, element: Element) -> None:
        self.elements.append(element)
        self._current, element.first_block = element, len(self.blocks)
        self._n_open[element.tag] += 1

    def _close(self) -> Element:
        if self._current.tag not in INLINE_TAGS:
            self._end_block()
        closed, self._current = self._current, self._current.parent
        self._n_open[closed.tag] -= 1
        return closed

    def _end_block(self) -> None:
        if self._pieces:
            text, self._pieces, owner = (
                " ".join("".join(self._pieces).split()),
                [],
                self._current,
            )
            while owner.tag in INLINE_TAGS:
                owner = owner.parent
            if text:
                self._add_block(owner, text)

    def _add_block(self, owner: Element, text: str) -> None:
        container = owner if owner.is_container else owner.parent
        if container.first_block == len(self.blocks):
            container.read_opening(owner.tag, text)
        if owner.tag == "h1":
            self._awaits_body = container
        elif owner.tag == "p" and not (
            container.is_excluded
            or container.in_furniture
            or container.is_named_lead
            or owner.is_named_lead
        ):
            container.follows_title |= (
                bool(container.parent)
                and container.parent is self._awaits_body
                and not container.is_insert
            )
            self._awaits_body = None
        self.blocks.append((owner, text))
        owner.n_chars += len(text)

    def _add_up(self) -> None:
        """Score elements by non-link text length and propagate the scores up the tree.

        A container gets its paragraphs' scores plus a fraction of its best child path's score. A wrapper can therefore
        outscore its children by combining sections of the same kind, but not by summing unrelated ones.
        """
        parent_paths = {
            element.parent.path
            for element in self.elements[1:]
            if element.tag not in INLINE_TAGS
        }
        sibling_counts = Counter(
            (element.parent, element.path) for element in self.elements
        )
        child_scores = defaultdict(Counter)
        for element in self.elements:
            element.score = element.n_chars - element.n_link_chars
            # Treat text-only sibling divs with the same path as paragraphs.
            if (
                element.tag == "div"
                and element.path not in parent_paths
                and sibling_counts[element.parent, element.path] > 1
            ):
                element.is_container = False
        for element in reversed(self.elements):
            parent = element.parent
            is_body = (
                element.follows_title
                and sibling_counts[parent, element.path] == 1
                and parent is not self.elements[0]
            )
            element.title_bonus = (
                _TITLE_BONUS * element.score * (element.has_title or is_body)
            )
            if element in child_scores:
                element.score += _SCORE_PROPAGATION_FACTOR * max(
                    child_scores[element].values()
                )
            if parent and not (element.is_excluded or element.is_furniture):
                if element.is_container:
                    child_scores[parent][
                        element.path, element.classes, element.has_title
                    ] += element.score
                else:
                    parent.score += element.score
                parent.n_chars += element.n_chars
                parent.n_link_chars += element.n_link_chars
                parent.n_links += element.n_links


def _score_element(element: Element) -> float:
    """Score an element as a candidate article container.

    Inside boilerplate, only article-like elements get a (penalized) score, in case the boilerplate name is misleading.
    """
    is_article_like = (
        element.in_marked or element.has_title and not element.is_furniture
    )
    if (
        not element.is_container
        or element.is_excluded
        or element.in_furniture
        and not is_article_like
    ):
        return 0
    factor = (
        _SUSPECT_PENALTY
        if element.in_furniture
        else _MARKED_BONUS if element.in_marked else 1
    )
    return (element.score + element.title_bonus) * factor
