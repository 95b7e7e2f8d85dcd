"""Parse an HTML page into text blocks, each with its root-to-leaf tag path."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
_NON_CONTENT_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe label menu nav noscript object script select style svg
    template textarea title video""".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    **dict.fromkeys({"p", *HEADING_TAGS}, HEADING_TAGS),
}

# Keywords in class, id and role attributes that identify boilerplate widgets and page layout.
_WIDGET_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog breadcrumb breadcrumbs
    comment commentlist comments consent cookie cookies dialog disclaimer disqus gdpr modal newsletter notice
    pagination popup promo recommended related replies reply respond share sharing signup social sponsor
    sponsored subscribe""".split()
)
_LAYOUT_KEYWORDS = frozenset(
    """aside banner complementary contentinfo foot footer masthead menu nav navbar navigation search side
    sidebar toolbar topbar widget""".split()
)
_STATE_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")
_CLASS_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_CLASS_PATTERN = re.compile(r"[A-Za-z0-9]*[0-9][A-Za-z][A-Za-z0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits. No valid code point exceeds eight digits anyway.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(eq=False)
class Element:
    """A block-level element. Elements with the same tags and class tokens from the root share a ``path``."""

    tag: str
    parent: "Element | None" = None
    path: int = 0
    in_article: bool = False
    is_frame: bool = False
    is_insert: bool = False
    children: int = 0


@dataclass
class Block:
    """A contiguous span of text containing no block-level tags."""

    element: Element
    text: str
    link_chars: int


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements and text blocks in document order, excluding hidden and non-content text."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but some HTMLParser versions reject unknown ones.
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html).replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


def _tokenize_class_names(class_names: str) -> frozenset[str]:
    """Split class names into lowercase tokens, skipping state classes and auto-generated segments."""
    filtered_names = (
        name for name in class_names.split() if not name.startswith(_STATE_PREFIXES)
    )
    parts = (
        part
        for name in filtered_names
        for part in re.split("[-_]", name)
        if not _GENERATED_CLASS_PATTERN.match(part)
    )
    return frozenset(
        token.lower() for part in parts for token in _CLASS_WORD_PATTERN.findall(part)
    )


class _BlockParser(HTMLParser):
    """HTML parser that tracks the stack of open tags and handles implied end tags."""

    def __init__(self):
        super().__init__()
        self.elements, self.blocks = [Element("")], []
        self._stack = [("", self.elements[0], False)]
        self._depths = defaultdict(list)
        self._paths = {}
        self._parts = []
        self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                current_tag := self._stack[-1][1].tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(current_tag)
        elif tag == "br":
            self._break_line()
        if tag not in _VOID_TAGS:
            self._open(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag):
        self._in_link &= tag != "a"
        if not self._depths[tag]:
            return
        _, element, is_hidden = self._stack[self._depths[tag][-1]]
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag in _BLOCK_TAGS or is_hidden or element is self._stack[-1][1]:
            self._close(tag)

    def handle_data(self, data):
        if not self._stack[-1][2] and not (
            data.isspace() and self._parts[-1:] == [None]
        ):
            self._parts.append(data)
            if self._in_link:
                self._link_chars += len(" ".join(data.split()))

    def end_block(self):
        """Flush the text buffered since the last block boundary into a new block."""
        if text := " ".join("".join(part or " " for part in self._parts).split()):
            element = self._stack[-1][1]
            element.children += 1
            self.blocks.append(Block(element, text, self._link_chars))
        self._parts, self._link_chars = [], 0

    def _break_line(self):
        """Treat a single line break as whitespace and two consecutive breaks as the end of a block."""
        if self._parts[-1:] == [None]:
            self.end_block()
        else:
            self._parts.append(None)

    def _open(self, tag: str, attributes: dict[str, str]):
        _, element, is_hidden = self._stack[-1]
        class_tokens = attr_tokens = frozenset()
        if (
            attributes
            and tag not in ("html", "body", "main")
            and not self._depths["pre"]
        ):
            class_tokens = _tokenize_class_names(attributes.get("class", ""))
            element_id = "" if tag in HEADING_TAGS else attributes.get("id", "")
            attr_tokens = class_tokens | _tokenize_class_names(
                f"{element_id} {attributes.get('role', '')}"
            )
            is_hidden |= "hidden" in attributes or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
            )
        is_widget = bool(attr_tokens & _WIDGET_KEYWORDS)
        is_hidden |= tag in _NON_CONTENT_TAGS or (is_widget and tag not in _BLOCK_TAGS)
        self._in_link |= tag == "a" and "href" in attributes
        if tag in _BLOCK_TAGS:
            path_id = self._paths.setdefault(
                (element.path, tag, class_tokens), len(self._paths) + 1
            )
            in_article = (
                element.in_article
                or tag in ("article", "main")
                or attributes.get("role") == "main"
            )
            is_site_header = "header" in {tag, *attr_tokens} and not in_article
            is_layout = (
                tag == "form" or is_site_header or bool(attr_tokens & _LAYOUT_KEYWORDS)
            )
            element.children += 1
            element = Element(tag, element, path_id, in_article, is_layout, is_widget)
            self.elements.append(element)
        self._depths[tag].append(len(self._stack))
        self._stack.append((tag, element, is_hidden))

    def _close(self, tag: str):
        depth = self._depths[tag][-1]
        while len(self._stack) > depth:
            self._depths[self._stack.pop()[0]].pop()
        self._in_link &= bool(self._depths["a"])
