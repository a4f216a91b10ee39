"""Classify HTML elements as content or boilerplate from their tag, attributes and leading text."""

import re
import string

from xxhash import xxh64_intdigest

# HTML element categories.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var".split()
)
LAYOUT_TAGS = frozenset(["div", "td"])
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "p pre blockquote address ul ol li dl dt dd figure figcaption table caption thead tbody tfoot tr th".split()
)
_NON_BOILERPLATE_TAGS = _HEADING_TAGS | frozenset(["main", "thead", "th"])
_NON_ARTICLE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_NON_ARTICLE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog navigation search".split()
)

# Keywords matched against class, id and itemprop attributes.
_COMMENT_WORDS = re.compile(
    "comments?|commentlist|discussion|disqus|replies|reply|respond|responses"
)
_BOILERPLATE_WORDS = re.compile(
    "ads?|adv|advert.*|adsense|banner|breadcrumbs?|consent|cookies?|copyright|disclaimer|foot(er)?|gdpr|header|"
    "masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|promo|promotion|"
    "recommended|related|share|sharing|side(bar)?|signup|social|sponsor.*|subscribe|toolbar|topbar|widget"
)
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
_LEAD_WORDS = frozenset("intro lead lede standfirst subtitle summary".split())
# Modifier classes such as "has-sidebar" or "tag-social" are ignored because they don't describe the element's role.
_MODIFIERS = frozenset("category has no tag with without".split())
# State classes such as "comments-open" or "ad-free" are likewise ignored on elements marked as articles.
_STATES = frozenset("allowed closed disabled enabled free off on open".split())

# Leading labels of comment sections and ads, in English, French, German and Spanish.
_COMMENTS_LABEL = re.compile(
    r"(?i)[\d ]{0,9}((reader |readers' )?comments|leave a (comment|reply)|commentaires|kommentare|comentarios)"
    r"[\d ():]{0,12}|\d{1,9} (comment|repl(y|ies)|responses?)"
)
_ADVERT_LABEL = re.compile(
    r"(?i)(advert|advertisement|sponsored( content)?|publicité|anzeige|werbung|publicidad):?"
)

_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD = re.compile(r"[A-Z]?[a-z\d]+|[A-Z]+(?![a-z])")
# Page-specific numbers, as in "post-4711". The numbers in "col-8" or "c42" are part of the template.
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d{3,}")
_ANY_NUMBER = re.compile(r"\d+")

_LINK_DENSITY_THRESHOLD = 0.8
# Minimum length of a lead paragraph with no class or id. Shorter ones below the title are treated as bylines.
_LEAD_CHARS = 80


class Element:
    """An HTML element. ``path`` is a hash of the tags, classes and ids from the root down, ignoring serial numbers.

    ``is_excluded`` marks elements that are never article text. ``is_furniture`` marks boilerplate, used only if the
    page has no better content. ``is_insert`` marks embedded content, dropped if it is the smaller part of an article.
    """

    def __init__(self, parent: "Element | None", tag: str, attributes: str = ""):
        self.parent, self.tag = parent, tag
        self.is_container = tag not in _TEXT_BLOCK_TAGS and tag not in INLINE_TAGS
        self.is_excluded = tag in _NON_ARTICLE_TAGS
        self.is_furniture = tag in ("header", "form")
        self.is_insert = tag == "article"
        self.is_marked = tag in ("article", "main")
        self.classes = ""
        self.has_title = self.follows_title = self.is_named_lead = False
        self.names = self._read_attributes(attributes) if attributes else ""
        self.path = xxh64_intdigest(tag + self.names, parent.path if parent else 0) >> 1
        self.is_excluded |= bool(parent) and parent.is_excluded
        self.in_furniture = self.is_furniture or bool(parent) and parent.in_furniture
        self.in_marked = not self.is_furniture and (
            self.is_marked or bool(parent) and parent.in_marked
        )
        self.first_block = self.n_chars = self.n_link_chars = self.n_links = (
            self.score
        ) = self.title_bonus = 0

    def read_opening(self, tag: str, text: str) -> None:
        """Detect ads and comment sections from the ``text`` and enclosing ``tag`` of the element's first block."""
        self.is_insert |= bool(_ADVERT_LABEL.fullmatch(text))
        if (
            tag in _HEADING_TAGS
            and tag != "h1"
            and self.parent
            and self.tag not in ("article", "main")
        ):
            self.is_excluded |= bool(_COMMENTS_LABEL.fullmatch(text))

    def _read_attributes(self, attributes: str) -> str:
        """Set classification flags from the attributes and return the normalized classes and id."""
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        self.classes, element_id = attrs.get("class", ""), attrs.get("id", "")
        if self.classes or self.tag not in LAYOUT_TAGS:
            element_id = _ANY_NUMBER.sub("0", element_id)
        names = f"{self.classes} {element_id} {attrs.get('itemprop', '')}".split()
        names = [name for name in names if _MODIFIERS.isdisjoint(_words(name))]
        if self.is_marked or not _ARTICLE_WORDS.isdisjoint(names):
            names = [name for name in names if _STATES.isdisjoint(_words(name)[-1:])]
        words = _words(" ".join(names))
        role = attrs.get("role")
        if self.tag not in _NON_BOILERPLATE_TAGS:
            self.is_excluded |= any(map(_COMMENT_WORDS.fullmatch, words))
            self.is_furniture |= any(map(_BOILERPLATE_WORDS.fullmatch, words))
        self.is_excluded |= (
            role in _NON_ARTICLE_ROLES
            or "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
        )
        self.is_excluded |= bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
        self.is_marked |= role in ("article", "main") or not _ARTICLE_WORDS.isdisjoint(
            words
        )
        self.is_named_lead = not _LEAD_WORDS.isdisjoint(words)
        # Below a title, a section's id is an anchor generated from its heading, not part of the template.
        if (
            self.tag == "section"
            and self.parent.has_title
            and not (self.is_furniture or self.is_marked)
        ):
            names = [name for name in names if name != element_id]
        return "".join(sorted({"." + _SERIAL_NUMBER.sub("0", name) for name in names}))

    @property
    def is_part(self) -> bool:
        """Whether this element could be a template component separate from the body text."""
        return self.is_container or bool(self.names) and self.tag not in _HEADING_TAGS

    @property
    def is_link_list(self) -> bool:
        """Whether this element has high link density or is a ``div`` containing only a single link."""
        if self.n_links == 1:
            return (
                self.tag == "div"
                and self.is_container
                and self.n_link_chars >= self.n_chars
            )
        is_list = self.is_container or self.tag in ("div", "ul", "ol")
        return (
            is_list
            and self.n_links > 1
            and self.n_link_chars >= _LINK_DENSITY_THRESHOLD * self.n_chars
        )

    @property
    def may_be_lead(self) -> bool:
        """Whether this element qualifies as the article's lead when it appears between the title and the body."""
        is_prose = (
            self.tag == "p"
            and not self.names
            and self.n_chars - self.n_link_chars >= _LEAD_CHARS
        )
        return (self.is_named_lead or is_prose) and not self.is_furniture


def _words(names: str) -> list[str]:
    return [word.lower().rstrip(string.digits) for word in _NAME_WORD.findall(names)]
