"""Parse HTML into a flat list of text blocks, each linked to its DOM element. Tolerates malformed HTML."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import xxhash

# Text-content elements and the containers that group them. Both act as block boundaries.
TEXT_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav section td".split()
)
BLOCK_TAGS = TEXT_TAGS | CONTAINER_TAGS
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class/id/role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg template".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adsbygoogle adsense adslot advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies dialog "
    "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply respond share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
# Boilerplate tags that may wrap the article: a page-level form or an unclosed header.
WRAPPER_TAGS = frozenset(["form", "header"])
# Minimum word count for text under a heading to count as prose rather than a byline.
MIN_PROSE_WORDS = 25
# Weight given to words marked as main content when searching for the article.
ARTICLE_MARKUP_WEIGHT = 8

MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
      | [!?][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# A class such as "has-sidebar" or "tag-social" describes the page, not the element.
DESCRIPTIVE_NAME = re.compile(
    r"(?<!\S)\S*?(?<![^\s_-])(?:has|with|no|is|tag|category)[_-]\S*"
)


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element. ``slot`` hashes its tag and class path, which is shared by pages with the same template.

    ``box`` is the nearest container and ``article`` the nearest element marked as main content.
    ``fixture`` is the nearest element flagged as boilerplate (``furniture``). If that element has ``may_wrap``
    set, it could wrap the article, so the flag is tentative.
    """

    tag: str
    parent: "Element | None" = None
    slot: int = 0
    furniture: bool = False
    box: "Element | None" = None
    article: "Element | None" = None
    fixture: "Element | None" = None
    may_wrap: bool = False


@dataclass(slots=True, eq=False)
class Block:
    """A text block. ``linked`` is its link density: the fraction of the text inside links."""

    text: str
    words: int
    linked: float
    element: Element


def parse_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with HTML entities decoded and whitespace collapsed."""
    parser = _Parser()
    parts = MARKUP.split(html)
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.add_text(text)
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(parts[-1])
    return parser.finish()


class _Parser:
    """HTML parser that tracks only block elements, links and inline boilerplate on its open-element stack."""

    def __init__(self):
        root = Element("")
        root.box = root
        self.top = root
        self.elements = []
        self.depths = Counter()
        self.blocks = []
        self.pieces = []
        self.linked = 0
        self.after_break = False

    def add_text(self, text: str) -> None:
        if self.top.furniture and self.top.tag not in BLOCK_TAGS:
            return
        self.pieces.append(text := unescape(text))
        self.linked += len(text.strip()) if self.depths["a"] else 0
        self.after_break = self.after_break and text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            # A single line break is whitespace; two in a row end a paragraph.
            self.pieces.append(" ")
            if self.after_break:
                self._end_block()
            self.after_break = True
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_block()
            self.close("p")
        while self.top.tag in IMPLIED_END_TAGS.get(tag, ()):
            self.close(self.top.tag)
        if tag in VOID_TAGS or not is_block and tag != "a" and attributes.endswith("/"):
            return
        name, is_boilerplate, is_main, is_hidden = _classify_element(tag, attributes)
        if is_block or is_boilerplate or tag == "a" and "href" in attributes.lower():
            self._push(tag, name, is_boilerplate, is_main, is_block)
            self.top.may_wrap = not is_hidden and (
                tag in WRAPPER_TAGS or tag not in BOILERPLATE_TAGS
            )

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        while self.depths[tag]:
            closed, self.top = self.top, self.top.parent
            self.depths[closed.tag] -= 1
            if closed.tag == tag:
                closed.may_wrap &= tag != "header"
                break

    def finish(self) -> list[Block]:
        self._end_block()
        for element in self.elements:
            boilerplate_ancestor = element.parent.fixture
            element.fixture = element if element.furniture else boilerplate_ancestor
            element.may_wrap &= (
                boilerplate_ancestor is None or boilerplate_ancestor.may_wrap
            )
        wrapper = _find_article_wrapper(self.blocks)
        while wrapper:
            wrapper.furniture, wrapper = False, wrapper.parent.fixture
        for element in self.elements:
            element.furniture = element.furniture or element.parent.furniture
        return self.blocks

    def _push(
        self, tag: str, name: str, is_boilerplate: bool, is_main: bool, is_block: bool
    ) -> None:
        parent = self.top
        if tag == "header" and (
            parent.article or not ARTICLE_WORDS.isdisjoint(name.split())
        ):
            is_boilerplate = False
        elif tag == "article" and self.depths["article"]:
            # Per the HTML spec, a nested article represents a comment on the outer one.
            is_boilerplate = True
        path_hash = xxhash.xxh64_intdigest(f"{tag} {name}".encode(), parent.slot)
        element = Element(
            tag, parent, path_hash, is_boilerplate, parent.box, parent.article
        )
        if not is_block:
            element.furniture = (
                is_boilerplate or parent.furniture and parent.tag not in BLOCK_TAGS
            )
        if tag in CONTAINER_TAGS:
            element.box = element
        if is_main:
            element.article = element
        if tag == "main" or tag == "h1" and self.depths["form"]:
            _unmark_content_wrappers(element)
        self.top = element
        self.elements.append(element)
        self.depths[tag] += 1

    def _end_block(self) -> None:
        if self.pieces:
            if words := "".join(self.pieces).split():
                text = " ".join(words)
                self.blocks.append(
                    Block(text, len(words), self.linked / len(text), self.top)
                )
            self.pieces, self.linked, self.after_break = [], 0, False


def _unmark_content_wrappers(element: Element) -> None:
    """Clear the boilerplate flag on all ancestors of ``<main>``, or on any form enclosing the headline."""
    ancestor = element
    while ancestor := ancestor.parent:
        if element.tag == "main" or ancestor.tag == "form":
            ancestor.furniture = False


def _find_article_wrapper(blocks: list[Block]) -> Element | None:
    """Find a container that looks like boilerplate (e.g. ``content-sidebar-wrap``) but holds the article.

    It must have a headline followed by more prose than the non-boilerplate part of the page contains.
    Return None if that part has its own headline followed by text.
    """
    with_headline, scores = set(), Counter()
    for block in blocks:
        element = block.element
        candidate = block.element.fixture
        if (
            element.tag == "h1"
            or element.tag == "h2"
            and (candidate is None or candidate.tag == "form")
        ):
            with_headline.add(candidate)
        elif candidate is None and None in with_headline:
            return None
        elif candidate is None or candidate in with_headline and candidate.may_wrap:
            scores[candidate] += (
                block.words
                * max(1 - block.linked, 0)
                * (ARTICLE_MARKUP_WEIGHT if element.article else 1)
            )
    best = max(scores, key=scores.get, default=None)
    return best if scores[best] >= MIN_PROSE_WORDS else None


def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool, bool]:
    """Return ``(name, is_boilerplate, is_main, is_hidden)`` for an element, with digits stripped from the name."""
    is_boilerplate = tag in BOILERPLATE_TAGS
    is_main = tag in ("article", "main")
    if not attributes or tag in ("html", "body"):
        return "", is_boilerplate, is_main, False
    values = {
        key.lower(): "".join(value) for key, *value in ATTRIBUTE.findall(attributes)
    }
    if values.keys() <= {"href"}:
        return "", is_boilerplate, is_main, False
    names = DESCRIPTIVE_NAME.sub(
        "", " ".join(values.get(key, "") for key in ("class", "id", "role", "itemprop"))
    )
    words = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names)]
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    # aria-hidden is only a hint, since it is also set on page content behind an open dialog.
    has_boilerplate_hint = values.get(
        "aria-hidden"
    ) == "true" or not BOILERPLATE_WORDS.isdisjoint(words)
    is_main = (
        is_main
        or values.get("role") == "main"
        or values.get("itemprop") == "articleBody"
    )
    return (
        " ".join(words),
        is_boilerplate or is_hidden or tag != "main" and has_boilerplate_hint,
        is_main,
        is_hidden,
    )
