"""Parse HTML into a tree of layout elements and a list of text blocks. Tolerates invalid markup."""

import html
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import xxhash

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (script|style|title|textarea|noscript|noframes|noembed|iframe)(?=[\s/>])
        (?:(?:[^>]*["'\s])?/>|.*?(?:</\1\b[^>]*>?|\Z))
      | (/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)>?
      | [!?/][^>]*>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")
# Captions that introduce user comments or ads.
_CAPTION_PATTERN = re.compile(
    r"""(?: (?:\d+\s)? (?:readers?'?\s|user\s)? (?:comments?|repl(?:y|ies)|responses?)
            (?:\s\(\d+\))?
          | ads? | advert(?:isement)?s? | sponsored(?:\s(?:content|links?))?
        ):?""",
    re.IGNORECASE | re.VERBOSE,
)

ARTICLE_TAGS = ("main", "article")
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Layout containers. Siblings with the same label are distinguished by position.
_CONTAINER_TAGS = frozenset(
    "aside center details dialog div dl fieldset footer form header hgroup main menu nav ol "
    "section table tbody td tfoot thead tr ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address article blockquote caption dd dt figcaption figure legend li p pre summary th".split(),
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_IGNORED_TAGS = _VOID_TAGS | {"html", "head", "body"}
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Controls, graphics and media players. They contain labels or fallback content, never prose.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Tags and ARIA roles that explicitly mark content as outside the article.
_ASIDE_TAGS = frozenset("aside dialog footer form menu nav".split())
_ASIDE_ROLES = frozenset(
    "alertdialog banner complementary contentinfo dialog menu menubar navigation search "
    "toolbar".split()
)
# Keywords in class names and ids, grouped into user comments, ads, page chrome, and neutral words
# that carry no signal on their own.
_COMMENT_WORDS = frozenset("comment commentlist comments disqus replies".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_PAGE_CHROME_WORDS = frozenset(
    "alert banner breadcrumb breadcrumbs consent cookie cookies dialog foot footer masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup related share sidebar signup "
    "social subscribe topbar".split()
)
_NEUTRAL_WORDS = frozenset(
    "area article articles bar block body bottom box buttons container content form global icons "
    "inline inner item items js leaderboard left links list main mobile page panel post posts "
    "primary reader right secondary section site slot stories text thread top unit user widget "
    "wrap wrapper".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | _ADVERT_WORDS | _PAGE_CHROME_WORDS
_PAGE_HEADER_NAMES = frozenset(
    "global-header header main-header site-header top-header".split()
)
_CODE_TAGS = frozenset("code kbd samp".split())

# Prior odds that an element contains the main text, relative to an unmarked element. Comments and
# ads (CHANGING) vary between pages like articles, so overriding their prior takes far more text.
UNMARKED = 1.0
FURNITURE = 0.1
CHANGING = 0.001
DECLARED = 0.0


class Element(NamedTuple):
    """A parsed element. ``node`` hashes its tree path and matches across pages with one layout.

    An element with the role ``main`` or ``article`` uses that role as its ``tag``. ``is_caption``
    is true if its direct text is only a caption introducing comments or an ad.
    """

    parent: int
    node: int
    tag: str
    prior: float
    in_article: bool
    chars: int
    link_chars: int
    is_caption: bool


class _TagHints(NamedTuple):
    """Hints parsed from a start tag. ``names`` are the class and id words in the node's label."""

    role: str
    names: Sequence[str] = ()
    prior: float = UNMARKED
    is_hidden: bool = False


class PageTree:
    """A parsed page: ``elements`` in document order and ``blocks`` as (element index, text) pairs.

    The root has node ``site`` and parent -1. Hidden elements and their text are omitted, and a
    hidden inline element does not split its block. The one exception is a wrapper that hides the
    page content until a script has loaded (the "veil"), which is treated as visible.
    """

    def __init__(self, source: str, site: int = 0):
        parts = _MARKUP_PATTERN.split(source.removeprefix("\ufeff"))
        self._read(parts, site, lifted_veil=None)
        if (hidden_wrapper := self._veil()) is not None:
            self._read(parts, site, lifted_veil=hidden_wrapper)
        self.elements = [el.finished() for el in self._shown]

    def styles(self) -> dict[int, dict[str, int]]:
        """Return the child labels of each node, in order of first appearance."""
        styles = defaultdict(dict)
        for el in self._shown:
            styles[el.node].update(el.child_labels)
        return styles

    def _read(
        self, parts: list[str | None], site: int, lifted_veil: int | None
    ) -> None:
        self.blocks: list[tuple[int, str]] = []
        self._open, self._open_tags = (
            _Open(None, 0, site, "body", _TagHints("body")),
            Counter(),
        )
        self._shown, self._pieces = [self._open], []
        self._in_link = self._in_code = False
        self._lifted_veil, self._veils, self._hidden_chars = lifted_veil, [], Counter()
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                self._add_tag(tag.lower(), attributes, is_end=bool(slash))
            if text:
                self._add_text(text)
        self._end_block()

    def _veil(self) -> int | None:
        """Return the node of the hidden wrapper around a title or article, if any.

        Applies only if the page has no visible heading or article, and the wrapper contains more
        text than the visible prose.
        """
        if not self._veils:
            return None
        visible = [el for el in self._shown if not el.is_aside]
        if any(el.tag in HEADING_TAGS or el.role == "article" for el in visible):
            return None
        hidden_wrapper = max(self._veils, key=self._hidden_chars.__getitem__)
        prose_chars = sum(max(el.chars - el.link_chars, 0) for el in visible)
        return (
            hidden_wrapper if self._hidden_chars[hidden_wrapper] > prose_chars else None
        )

    def _add_text(self, text: str) -> None:
        if self._open.number is None:
            self._hidden_chars[self._open.hidden_by] += len(text.strip())
            return
        if "&" in text:
            text = html.unescape(_LONG_CHAR_REF_PATTERN.sub(_truncate_char_ref, text))
        self._pieces.append(text)
        if self._in_link:
            self._open.link_chars += len(text.strip())

    def _add_tag(self, tag: str, attributes: str, is_end: bool) -> None:
        if tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        elif tag in _CODE_TAGS:
            self._in_code = not is_end
        if tag in ("br", "hr"):
            self._add_text(" ")
        elif is_end:
            if tag == self._open.tag and self._open.n_nested:
                self._open.n_nested -= 1
            elif self._open_tags[tag]:
                while self._close() != tag:
                    pass
            elif tag in _BLOCK_TAGS:
                self._end_block()
        elif tag not in _IGNORED_TAGS and (
            tag in _BLOCK_TAGS or not attributes.endswith("/")
        ):
            hints = self._marks(tag, attributes)
            if hints.is_hidden or hints.prior < UNMARKED or hints.role in _BLOCK_TAGS:
                self._start(tag, hints)
            elif tag == self._open.tag:
                self._open.n_nested += 1

    def _marks(self, tag: str, attributes: str) -> _TagHints:
        in_article = self._open.in_article
        is_page_header = tag == "header" and not (
            in_article or self._open.tag == "section"
        )
        is_aside = tag in _ASIDE_TAGS or is_page_header
        if not attributes:
            return _TagHints(
                tag, (), DECLARED if is_aside else UNMARKED, tag in _NON_TEXT_TAGS
            )
        attrs = {
            key.lower(): value.strip("'\"")
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        names = list(map(_split_name, attrs.get("class", "").split()))
        if id_words := _split_name(attrs.get("id", "")):
            # Ids on headings and article sections are anchors derived from their titles.
            is_section = tag == "section" or ["section"] in names
            is_anchor = tag not in _CONTAINER_TAGS or (is_section and in_article)
            if not is_anchor or (
                is_section and not _COMMENT_WORDS.isdisjoint(id_words)
            ):
                names.append(id_words)
        if self._in_code or tag == "pre" or self._open_tags["pre"]:
            names = []
        priors = list(map(_get_name_prior, names))
        if tag in _BLOCK_TAGS and (
            semantic_label := attrs.get("itemprop") or attrs.get("aria-label")
        ):
            priors.append(_get_name_prior(_split_name(semantic_label)))
        if (
            tag == "div"
            and not in_article
            and _PAGE_HEADER_NAMES.intersection(map("-".join, names))
        ):
            priors.append(FURNITURE)
        role = attrs.get("role", "").lower()
        if is_aside or role in _ASIDE_ROLES:
            priors.append(DECLARED)
        return _TagHints(
            role if role in ARTICLE_TAGS else tag,
            [word for name in names for word in name],
            min(priors, default=UNMARKED),
            tag in _NON_TEXT_TAGS or _is_hidden(attrs),
        )

    def _start(self, tag: str, hints: _TagHints) -> None:
        while tag in _BLOCK_TAGS and (
            self._open.tag in HEADING_TAGS
            or self._open.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ()))
        ):
            self._close()
        parent = self._open
        label = " ".join([tag, *hints.names])
        ordinal = parent.child_labels[label] = parent.child_labels.get(label, 0) + 1
        path_segment = f"{label} {ordinal}" if tag in _CONTAINER_TAGS else label
        node = xxhash.xxh64_intdigest(path_segment.encode(), parent.node) >> 1
        is_hidden = parent.number is None or (
            hints.is_hidden and node != self._lifted_veil
        )
        number = None if is_hidden else len(self._shown)
        element = _Open(parent, number, node, tag, hints)
        if element.hidden_by is not None and hints.role in (*ARTICLE_TAGS, "h1"):
            self._veils.append(element.hidden_by)
        if element.breaks_block:
            self._end_block()
        self._open = element
        self._open_tags[tag] += 1
        if number is not None:
            self._shown.append(self._open)

    def _close(self) -> str:
        if self._open.breaks_block:
            self._end_block()
            self._in_link = self._in_code = False
        closed, self._open = self._open, self._open.parent
        self._open_tags[closed.tag] -= 1
        return closed.tag

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append((self._open.number, text))
                self._open.is_caption = not self._open.chars and bool(
                    _CAPTION_PATTERN.fullmatch(text)
                )
                self._open.chars += len(text)
            self._pieces.clear()


class _Open:
    """Mutable state of an element during parsing. ``number`` is its index, or None if hidden.

    ``n_nested`` counts the plain inline elements with the same tag that are open inside it.
    ``hidden_by`` is the node whose attributes alone hide it, or None if it is excluded anyway.
    """

    def __init__(
        self,
        parent: "_Open | None",
        number: int | None,
        node: int,
        tag: str,
        hints: _TagHints,
    ):
        self.parent = parent
        self.number = number
        self.node = node
        self.tag = tag
        self.role, self.prior = hints.role, hints.prior
        self.in_article = hints.role in ARTICLE_TAGS or bool(
            parent and parent.in_article
        )
        self.breaks_block = number is not None or (
            tag in _BLOCK_TAGS and parent.number is not None
        )
        self.child_labels: dict[str, int] = {}
        self.chars = self.link_chars = self.n_nested = 0
        self.is_aside = hints.prior < UNMARKED or bool(parent and parent.is_aside)
        self.is_caption, self.hidden_by = False, None
        if number is None and not self.is_aside and tag not in _NON_TEXT_TAGS:
            if parent.number is not None:
                self.hidden_by = node
            elif not hints.is_hidden:
                self.hidden_by = parent.hidden_by

    def finished(self) -> Element:
        parent = self.parent.number if self.parent else -1
        text_stats = self.chars, self.link_chars, self.is_caption
        return Element(
            parent, self.node, self.role, self.prior, self.in_article, *text_stats
        )


def _is_hidden(attributes: dict[str, str]) -> bool:
    """Check if an element is hidden. ``until-found`` content is only collapsed, so it is kept."""
    is_hidden = attributes.get("hidden", "until-found") != "until-found"
    return is_hidden or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))


def _split_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]


def _get_name_prior(name: list[str]) -> float:
    """Return the prior for a name that has been split into words.

    The whole name must indicate boilerplate: ``related-posts`` does, ``related-work`` doesn't.
    Single letters, as in ``c-ad`` or ``ad-300x250``, are ignored.
    """
    keywords = {word for word in name if len(word) > 1} - _NEUTRAL_WORDS
    if not keywords or keywords - _BOILERPLATE_WORDS:
        return UNMARKED
    return CHANGING if keywords & (_COMMENT_WORDS | _ADVERT_WORDS) else FURNITURE


def _truncate_char_ref(reference: re.Match) -> str:
    """Truncate a numeric character reference to stay within Python's integer parsing limit.

    Eight significant digits already exceed the largest code point.
    """
    return f"&#0{reference[1].lstrip('0')[:8]}"
