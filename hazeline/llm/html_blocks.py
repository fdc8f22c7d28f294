"""Parse an HTML page into text blocks, each labelled with its tag path from the root."""

import re
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements that structure body text, and those that divide a page into regions.
TEXT_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
REGION_TAGS = frozenset(
    """article aside center details dialog div fieldset footer form header main menu nav section
    table tbody td tfoot th thead tr""".split()
)
BLOCK_TAGS = TEXT_TAGS | REGION_TAGS
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not page text, or is by definition not main content.
IGNORED_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer iframe menu nav noembed noframes noscript
    object script select style svg template textarea title video""".split()
)
IGNORED_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
# Words in a class or id attribute that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright disqus footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sharing
    sidebar social sponsor sponsored subscribe toolbar topbar""".split()
)
# A class or id starting with one of these describes a state or a topic, as in "has-sidebar".
QUALIFIER_WORDS = frozenset("category has is no tag with without".split())

# Maps a start tag to the open elements it implicitly closes and the elements that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}
_NAME_WORDS = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_DIGITS = re.compile(r"\d+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# int() raises on thousands of digits; code points with more than seven are out of range anyway.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class TagPath:
    """A node in the trie of block-element paths, with children keyed by tag and class/id."""

    tag: str
    parent: "TagPath | None" = None
    article: "TagPath | None" = None
    children: dict[tuple[str, str], "TagPath"] = field(default_factory=dict)


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    path: TagPath
    parent: "_Element | None" = None
    silent: bool = False
    furniture: bool = False
    holds_headline: bool = False


@dataclass(slots=True)
class TextBlock:
    """The text between two block boundaries, with its count of link characters."""

    text: str
    link_chars: int
    path: TagPath


def parse_blocks(html: str) -> tuple[list[TextBlock], list[TagPath]]:
    """Return the candidate content blocks in document order, and all tag paths, parents first."""
    parser = _BlockParser()
    parser.feed(
        _LONG_CHAR_REFERENCE.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    # close() would emit a truncated tag or comment at the end of the page as text.
    if not _MARKUP_START.match(parser.rawdata):
        parser.close()
    return parser.blocks(), parser.paths


def _is_ignored_element(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in IGNORED_TAGS
        or attributes.get("role") in IGNORED_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def _tokenize_names(names: str) -> set[str]:
    """Split class names and ids such as "site-footer" or "cookieBar" into lowercase words."""
    tokenized = (
        [word.lower() for word in _NAME_WORDS.findall(name)] for name in names.split()
    )
    return {
        word for words in tokenized for word in words if words[0] not in QUALIFIER_WORDS
    }


class _BlockParser(HTMLParser):
    """HTML parser that tracks open elements and tolerates missing or unmatched end tags.

    Error recovery approximates browser behaviour.
    """

    def __init__(self):
        super().__init__()
        self.paths = [TagPath("html")]
        self._elements = [_Element("html", self.paths[0])]
        self._open = list(self._elements)
        self._depths: dict[str, list[int]] = {}
        self._runs: list[list[tuple[str, bool, _Element]]] = [[]]

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS or tag == "hr":
            self._end_open({"p"}, IGNORED_TAGS)
            self._break()
        if tag in _IMPLIED_END_TAGS:
            self._end_open(*_IMPLIED_END_TAGS[tag])
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attributes})

    def handle_endtag(self, tag: str) -> None:
        if tag == "p":
            self._break()
        self._end_open(HEADINGS if tag in HEADINGS else {tag}, ())

    def handle_data(self, data: str) -> None:
        if not self._open[-1].silent:
            self._runs[-1].append((data, "a" in self._depths, self._open[-1]))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a comment, since the base parser raises on unknown section types."""
        return self.parse_bogus_comment(start, report)

    def blocks(self) -> list[TextBlock]:
        """Return the non-boilerplate text blocks, excluding forms unless they wrap all the text."""
        blocks = self._blocks_outside(
            lambda element: element.furniture or element.tag == "form"
        )
        if blocks:
            return blocks
        form_blocks = self._blocks_outside(lambda element: element.furniture)
        return (
            form_blocks if any(block.path.tag == "p" for block in form_blocks) else []
        )

    def _blocks_outside(
        self, should_exclude: Callable[[_Element], bool]
    ) -> list[TextBlock]:
        excluded = set()
        for element in self._elements:
            if element.parent in excluded or (
                should_exclude(element) and not element.holds_headline
            ):
                excluded.add(element)
        blocks = []
        for run in self._runs:
            run = [fragment for fragment in run if fragment[2] not in excluded]
            if text := " ".join("".join(data for data, _, _ in run).split()):
                link_chars = sum(
                    len(" ".join(data.split())) + 1
                    for data, is_link, _ in run
                    if is_link
                )
                blocks.append(
                    TextBlock(text, min(link_chars, len(text)), run[0][2].path)
                )
        return blocks

    def _break(self) -> None:
        if self._runs[-1] and not self._open[-1].silent:
            self._runs.append([])

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '')}"
        element = _Element(tag, parent.path, parent)
        if tag in BLOCK_TAGS:
            element.path = self._extend(parent.path, tag, class_and_id)
        in_article = "article" in self._depths or "main" in self._depths
        element.silent = (
            parent.silent
            or _is_ignored_element(tag, attributes)
            or (tag == "header" and not in_article)
        )
        if attributes and "pre" not in self._depths and "code" not in self._depths:
            # The id of a heading or section is often just a slug of its title, so ignore it.
            id_is_slug = tag in HEADINGS or (
                tag == "section" and "-" in attributes.get("id", "")
            )
            words = _tokenize_names(
                attributes.get("class", "") if id_is_slug else class_and_id
            )
            element.furniture = bool(words & BOILERPLATE_WORDS) or (
                "header" in words and not in_article
            )
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(element)
        self._elements.append(element)
        # Ancestors of the headline or main element wrap the article, whatever their class or id.
        if not element.silent and (
            tag in ("h1", "main") or attributes.get("role") == "main"
        ):
            while element is not None and not element.holds_headline:
                element.holds_headline, element = True, element.parent

    def _extend(self, path: TagPath, tag: str, class_and_id: str) -> TagPath:
        key = tag, _DIGITS.sub("", class_and_id) if tag in TEXT_TAGS else class_and_id
        if key not in path.children:
            path.children[key] = child = TagPath(tag, path)
            child.article = child if tag == "article" else path.article
            self.paths.append(child)
        return path.children[key]

    def _end_open(self, tags: Collection[str], stop_tags: Collection[str]) -> None:
        """Close the innermost open element in ``tags``, unless one of ``stop_tags`` is open in it."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(stop_tags):
            while len(self._open) > depth:
                tag = self._open[-1].tag
                if tag in BLOCK_TAGS:
                    self._break()
                self._open.pop()
                self._depths[tag].pop()
                if not self._depths[tag]:
                    del self._depths[tag]

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )
