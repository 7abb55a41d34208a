"""Split a web page into its visible text blocks, in linear time even for malformed HTML."""

import re
import sys
from bisect import bisect_left
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Page zones, inferred from the markup.
UNMARKED, BOILERPLATE, BODY, ARTICLE = range(4)

# HTML elements grouped by how they are parsed and rendered.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and class, id and role keywords that commonly identify page zones.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus footer"
    " gdpr login masthead menu menubar modal nav navbar navigation newsletter notice pager"
    " pagination popup promo recommended related replies reply search share sharing sidebar signup"
    " social sponsor sponsored subscribe toolbar widget".split()
)
BODY_WORDS = frozenset("article articlebody content entry main post story".split())
# Common advert labels and comment section headings in English, German, French and Spanish.
ADVERT_LABELS = frozenset(
    "advertisement sponsored anzeige werbung publicité publicidad".split()
)
COMMENTS_HEADING_PATTERN = re.compile(
    r"[\d\W]*+(?:(?:reader |user )?comments?|replies|responses|leave a (?:comment|reply)"
    r"|kommentare?|commentaires?|comentarios?)[\d\W]*+",
    re.IGNORECASE,
)

# Minimum non-link characters for text to count as main content rather than a caption or tagline.
STORY_CHARS = 150

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:--!?>|\Z)
    | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
TITLE_PATTERN = re.compile("<title[^<>]*+>([^<]*+)", re.IGNORECASE)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's role.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*"
)
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Eight digits already exceed the largest code point, and int() rejects very long digit strings.
LONG_CHAR_REF_PATTERN = re.compile("&#([0-9]{9,})")


@dataclass(eq=False)
class Element:
    """A DOM node, including the state inherited from its ancestors."""

    tag: str
    container: "Element | None" = None
    depth: int = 0
    zone: int = UNMARKED
    is_hidden: bool = False
    is_link: bool = False
    has_end_tag: bool = False
    article: "Element | None" = None
    # Indices of the blocks in this element; an unclosed element contains all subsequent blocks.
    blocks: range = range(sys.maxsize)


class Block(NamedTuple):
    """A run of text with its innermost enclosing block element and its link density.

    A headline is an ``<h1>``, or any heading that makes up at least half of the page title.
    """

    text: str
    element: Element
    zone: int
    link_density: float
    is_headline: bool

    @property
    def prose(self) -> float:
        """The number of non-link characters."""
        return len(self.text) * (1 - self.link_density)


def _tokenize_html(html: str) -> Iterator[tuple[str, str]]:
    """Yield (tag, attributes) for tags and ("", text) for text. End tags are prefixed with "/"."""
    position = 0
    while match := MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            yield "", html[position : match.start()]
        position = match.end()
        tag = (match["tag"] or "").lower()
        if tag in RAW_TEXT_END_PATTERNS and not match["slash"]:
            if not match["attributes"].endswith("/"):
                position = RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        elif tag:
            yield match["slash"] + tag, match["attributes"]
    yield "", html[position:]


def _decoded(text: str) -> str:
    def truncate_char_ref(match: re.Match) -> str:
        return "&#" + (match[1].lstrip("0")[:8] or "0")

    return (
        unescape(LONG_CHAR_REF_PATTERN.sub(truncate_char_ref, text))
        if "&" in text
        else text
    )


def _classify_zone(
    tag: str, attributes: dict[str, str], parent_zone: int, is_wrapper: bool
) -> int:
    if tag in ("html", "body"):
        return parent_zone
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, BODY)
    # Ignore multi-word heading ids such as "related-work": they are slugs of the heading text.
    is_anchor = (
        tag in HEADING_TAGS
        and len(NAME_WORD_PATTERN.findall(attributes.get("id", ""))) > 1
    )
    hint_attrs = (
        ("class", "role", "itemprop")
        if is_anchor
        else ("class", "id", "role", "itemprop")
    )
    hints = " ".join(attributes.get(name, "") for name in hint_attrs)
    words = {
        word.lower()
        for word in NAME_WORD_PATTERN.findall(MODIFIER_CLASS_PATTERN.sub("", hints))
    }
    is_page_header = parent_zone == UNMARKED and (tag == "header" or "header" in words)
    is_boilerplate = (
        tag in BOILERPLATE_TAGS or words & BOILERPLATE_WORDS or is_page_header
    )
    if parent_zone == BOILERPLATE or (is_boilerplate and not is_wrapper):
        return BOILERPLATE
    return (
        ARTICLE
        if tag == "article"
        else max(parent_zone, BODY if words & BODY_WORDS else UNMARKED)
    )


class _BlockParser:
    """Tracks the stack of open elements and collects the text between block element boundaries.

    Elements whose indices are in ``wrapper_indices`` are not classified as boilerplate.
    """

    def __init__(
        self,
        tokens: list[tuple[str, str]],
        title: str,
        wrapper_indices: Container[int] = (),
    ):
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._title = title
        self._wrappers = wrapper_indices
        self._open = [Element("html")]
        self._open_tags = Counter()
        self._runs: list[tuple[str, Element]] = []
        for tag, content in tokens:
            if not tag:
                self.text(_decoded(content))
            elif tag.startswith("/"):
                self.end(tag[1:])
            else:
                self.start(tag, content)
        self.end_block()

    def _block_element(self) -> Element:
        current = self._open[-1]
        return current if current.tag in BLOCK_TAGS else current.container

    def text(self, text: str) -> None:
        if not self._open[-1].is_hidden:
            self._runs.append((text, self._open[-1]))

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while self._block_element().tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self.end(self._block_element().tag)
        elif tag == "br":
            self.text(" ")
        elif tag == "a":
            self.end("a")
        if tag in VOID_TAGS or (tag in NON_TEXT_TAGS and raw_attrs.endswith("/")):
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        parent = self._open[-1]
        container = self._block_element()
        is_hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        element = Element(
            tag,
            container,
            container.depth + 1,
            _classify_zone(
                tag, attributes, parent.zone, len(self.elements) in self._wrappers
            ),
            is_hidden=parent.is_hidden or tag in NON_TEXT_TAGS or bool(is_hidden),
            is_link=parent.is_link or (tag == "a" and "href" in attributes),
            blocks=range(len(self.blocks), sys.maxsize),
        )
        element.article = element if tag == "article" else parent.article
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        if tag in BLOCK_TAGS:
            self.end_block()
        # An inline element's end tag cannot close block elements that were opened inside it.
        while (
            tag in BLOCK_TAGS
            or tag in NON_TEXT_TAGS
            or self._open[-1].tag not in BLOCK_TAGS
        ):
            closed = self._open.pop()
            closed.blocks = range(closed.blocks.start, len(self.blocks))
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                closed.has_end_tag = True
                break

    def end_block(self) -> None:
        runs, self._runs = self._runs, []
        if text := " ".join("".join(run for run, _ in runs).split()):
            run_lengths = [
                (len(run.strip()), element) for run, element in runs if run.strip()
            ]
            link_chars = sum(
                length for length, element in run_lengths if element.is_link
            )
            zones = {element.zone for _, element in run_lengths}
            element = self._block_element()
            zone = zones.pop() if len(zones) == 1 else element.zone
            if self._opens_comments(text, element):
                zone = element.container.zone = BOILERPLATE
            elif element.tag not in HEADING_TAGS and text.lower() in ADVERT_LABELS:
                zone = BOILERPLATE
            link_density = link_chars / sum(length for length, _ in run_lengths)
            is_headline = element.tag == "h1" or self._repeats_title(text, element)
            self.blocks.append(Block(text, element, zone, link_density, is_headline))

    def _opens_comments(self, text: str, element: Element) -> bool:
        """Return whether the next block is a heading marking its container as a comment section."""
        is_subheading = element.tag in HEADING_TAGS and element.tag != "h1"
        starts_section = (
            is_subheading and element.container.blocks.start == len(self.blocks) > 0
        )
        return starts_section and bool(COMMENTS_HEADING_PATTERN.fullmatch(text))

    def _repeats_title(self, text: str, element: Element) -> bool:
        is_long_enough = element.tag in HEADING_TAGS and 2 * len(text) >= len(
            self._title
        )
        return is_long_enough and text in self._title


def _unwrap_page_forms(tokens: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Drop the start tag of forms containing an h1 or article, as some sites wrap pages in one."""
    wrapper_positions, form_position = set(), None
    for position, (tag, _) in enumerate(tokens):
        if tag in ("form", "/form"):
            form_position = position if tag == "form" else None
        elif tag in ("h1", "article"):
            wrapper_positions.add(form_position)
    return [
        token
        for position, token in enumerate(tokens)
        if position not in wrapper_positions
    ]


def _wrappers(blocks: list[Block], elements: list[Element]) -> set[int]:
    """Return the indices of elements that look like boilerplate but wrap the only main content.

    These are layout containers with a name such as "sidebar-right", or unclosed menus.
    """
    content_blocks = [block for block in blocks if block.zone != BOILERPLATE]
    has_article = any(block.zone == ARTICLE for block in content_blocks)
    if has_article or sum(block.prose for block in content_blocks) >= STORY_CHARS:
        return set()
    headline_indices = [
        *(i for i, block in enumerate(blocks) if block.is_headline),
        len(blocks),
    ]
    prefix_sums = [0, *accumulate(block.prose for block in blocks)]

    def is_wrapper(element: Element) -> bool:
        is_explicit = element.has_end_tag and element.tag in {
            "header",
            *BOILERPLATE_TAGS,
        }
        headline_idx = headline_indices[
            bisect_left(headline_indices, element.blocks.start)
        ]
        prose_chars = (
            prefix_sums[min(element.blocks.stop, len(blocks))]
            - prefix_sums[headline_idx]
        )
        return (
            element.zone == BOILERPLATE
            and not is_explicit
            and prose_chars >= STORY_CHARS
        )

    return {i for i, element in enumerate(elements) if is_wrapper(element)}


def extract_text_blocks(html: str) -> list[Block]:
    """Return text blocks in document order, with entities decoded and whitespace normalised."""
    tokens = _unwrap_page_forms(
        list(_tokenize_html(html.removeprefix(BYTE_ORDER_MARK)))
    )
    title = (
        " ".join(_decoded(match[1]).split())
        if (match := TITLE_PATTERN.search(html))
        else ""
    )
    parser = _BlockParser(tokens, title)
    if wrapper_indices := _wrappers(parser.blocks, parser.elements):
        parser = _BlockParser(tokens, title, wrapper_indices)
    return parser.blocks
